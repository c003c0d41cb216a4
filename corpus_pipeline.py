"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory.
All stages except the last preserve the input schema, including any extra columns.
Every stage supports empty input.

Run as a job that resumes after the last completed stage when restarted::

    spark-submit corpus_pipeline.py --input hdfs:///corpus --warehouse hdfs:///training
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallymart.llm.exact_dedup import drop_exact_duplicates
from tallymart.llm.mixing import cyclic_weights, mix_sources
from tallymart.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from tallymart.llm.packing import pack_documents, assemble_sequences
from tallymart.llm.quality_rules import drop_repetitive
from tallymart.llm.stages import run_stages, build_stage_report
from tallymart.llm.tokens import resolve_tokenizer_path
from tallymart.session import build_session
from tallymart.sources.warehouse import Warehouse


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or under 20 words, including null and empty texts."""
    return drop_repetitive(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest ID.

    Null text is treated as empty. Identical rows are also deduplicated.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (80% similarity on 5-word shingles).

    Texts with no words are retained without clustering. Identical rows are also deduplicated.
    """
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using weights 1, 2 and 3, assigned cyclically to sources in name order.

    The total word count is roughly preserved, and each document is sampled at most three times.
    Copies keep their ``doc_id``. A null source sorts last, and null text counts as zero words.
    """
    return mix_sources(docs, cyclic_weights([1, 2, 3]), share=1, max_rate=3)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into chunks and assign each chunk a position in a 2048-token sequence.

    Copies of a document are packed independently. Null text produces only the EOS token.
    """
    return pack_documents(docs, resolve_tokenizer_path(), capacity=2048, end_id=0)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each output as Parquet."""
    return run_stages(Warehouse.scratch(spark), STAGES, sf_dir)


def build_training_dataset(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Write each stage's output and the assembled sequences, and return row counts and paths.

    Stages that a previous run completed for the same documents are skipped.
    """
    stages = [
        *STAGES,
        ("sequences", lambda spark, chunks_df, _: assemble_sequences(chunks_df)),
    ]
    run_stages(warehouse, stages, data_dir)
    return build_stage_report(warehouse, stages)


def main() -> None:
    """Run :func:`build_training_dataset` in a dedicated Spark session and print its report."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training sequences."
    )
    parser.add_argument(
        "--input", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder for the stages' results"
    )
    args = parser.parse_args()
    with build_session("tallymart corpus") as spark:
        build_training_dataset(Warehouse(spark, args.warehouse), args.input).show(
            truncate=False
        )


if __name__ == "__main__":
    main()
