"""Queries that run each operator on a full table in a data directory and return per-row metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    transform,
    xxhash64,
)

from tallymart.llm import (
    exact_dedup,
    host_reputation,
    mixing,
    near_dedup,
    packing,
    perplexity,
    pii,
    quality_rules,
    sharding,
    toxicity,
)
from tallymart.llm.frames import filter_by_ids
from tallymart.llm.pii_examples import generate_synthetic_examples
from tallymart.llm.tokens import tokenize_documents, resolve_tokenizer_path
from tallymart.llm.urls import UrlRule
from tallymart.llm.words import text_or_empty, word_count
from tallymart.scratch import materialize
from tallymart.sources.tables import ensure_min_parallelism, read_table

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning if there are fewer input splits than cores."""
    return ensure_min_parallelism(read_table(spark, data_dir, "documents"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return their positions and checksums."""
    chunks = tokenize_documents(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(),
        max_length=2048,
        end_id=0,
    )
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity=2048
    )


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document perplexity with a trigram model trained on those labelled as high quality.

    The 90% of documents with the lowest perplexity in each language are marked as ``kept``.
    """
    docs = read_documents(spark, data_dir)
    high_quality_labels = read_table(spark, data_dir, "labels").filter("quality = 1")
    model = perplexity.train_language_model(
        filter_by_ids(docs.select("doc_id", "text"), high_quality_labels)
    )
    scored = perplexity.with_perplexity(docs, model, quantile=0.9)
    return scored.select("doc_id", "lang", "perplexity", "threshold", "kept")


def minimax_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 16 shards balanced by byte size, co-locating duplicates."""
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.stored_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    assignments = sharding.assign_shards(
        materialize(doc_metadata), 16, col("size"), col("text_hash")
    )
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = docs.select("doc_id", "source", word_count().alias("size"))
    weights = mixing.cyclic_weights([1, 2, 3])
    mix = mixing.with_copy_counts(
        materialize(doc_sizes), weights, share=1, max_rate=3, size=col("size")
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 80% Jaccard threshold on 4-word shingles."""
    similarity = near_dedup.SimilarityConfig(words=4, percent=80)
    return near_dedup.find_near_duplicate_groups(
        read_documents(spark, data_dir), similarity
    )


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repeat counts, and whether it passes the rules."""
    base_failed = expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return quality_rules.with_repetition(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        quality_rules.word_char_count().alias("word_chars"),
        quality_rules.symbol_count().alias("n_symbols"),
        quality_rules.duplicate_line_count().alias("n_dup_lines"),
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        "longest_repeat",
    )


def host_reputation_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by URL rules, falling back to host reputation."""
    pages = read_table(spark, data_dir, "pages")
    reputation = host_reputation.fit_reputation(host_reputation.label_pages(pages))
    urls = pages.select("page_id", "url")
    return host_reputation.with_url_verdicts(urls, reputation, URL_RULES).drop("url")


def ordinal_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 to 3) and the resulting ``toxic`` flag.

    Documents labelled as toxic get grade 1, rising to 2 at three offensive words and 3 at ten.
    """
    docs = read_documents(spark, data_dir)
    grades = read_table(spark, data_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    model = toxicity.train_toxicity(docs, grades, escalate_at=(3, 10))
    return toxicity.with_toxicity(docs, model).select("doc_id", "severity", "toxic")


def progressive_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep per group."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", exact_dedup.content_hash().alias("text_sha256")
    )
    return exact_dedup.with_exact_groups(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


PROGRESSIVE_EXACT_DEDUP_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (copies ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept,
       text_sha256
FROM hashed
WINDOW copies AS (PARTITION BY text_sha256)
"""


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a hash of its regex matches."""
    tagger = pii.train_tagger(generate_synthetic_examples(spark))
    pattern_findings = F.filter("findings", lambda finding: finding["by_pattern"])

    def count_matches(kind: str) -> Column:
        return size(
            F.filter(pattern_findings, lambda finding: finding["kind"] == kind)
        ).cast("long")

    return pii.with_pii_findings(read_documents(spark, data_dir), tagger).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in pii.PATTERN_KINDS),
        sha2(_format_findings(pattern_findings), 256).alias("base_sha256"),
        _format_findings(col("findings")).alias("spans"),
    )


def _format_findings(findings: Column) -> Column:
    spans = transform(
        findings,
        lambda finding: concat_ws(
            ":", finding["kind"], finding["start"], finding["end"]
        ),
    )
    return array_join(spans, ",")
