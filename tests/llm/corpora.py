"""Small synthetic corpora and plain Python helpers for reading and tokenizing text."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallymart.sources.tables import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of English documents from a single source, with IDs starting at 0."""
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    return create_local_df(spark, rows, DOCUMENT_SCHEMA)


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    """Read a sample Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words that are very unlikely to repeat."""
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7))
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of ``num_words`` random words."""
    return " ".join(generate_words(random.Random(seed), num_words))
