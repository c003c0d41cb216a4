"""Exact copies, found by progressive refinement in plain SQL.

Texts are equal if they are the same without their white space. Most documents are proved unique by
their length, or else by a hash of their beginning. Only the others are hashed whole and grouped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tallymart.llm.frames import split_by_bloom_filter, unwrap_rows, wrap_rows
from tallymart.llm.words import WHITESPACE_PATTERN, text_or_empty
from tallymart.operators.relational import lookup_join
from tallymart.scratch import materialize, temporary_folder


def remove_whitespace(text: Column | str = "text") -> Column:
    """The text without spaces, tabs and line breaks; null is empty."""
    return regexp_replace(text_or_empty(text), WHITESPACE_PATTERN, "")


def content_hash(text: Column | str = "text") -> Column:
    """The SHA-256 of the :func:`normalised` text, in lower-case hex."""
    return sha2(remove_whitespace(text), 256)


def drop_exact_duplicates(docs: DataFrame, prefix_chars: int = 256) -> DataFrame:
    """One row for each distinct text, with all its columns unchanged.

    The row with the most code points stays, then the one with the smallest ``doc_id``, null last.
    Of repeated rows one stays. Null, empty and blank texts are equal. No rows give no rows. Texts
    that the first two steps prove unique are never shuffled.
    """
    suspects, unique = _split_candidates(docs, prefix_chars)
    ranked = wrap_rows(suspects, digest=unhex(content_hash()), rank=_dedup_sort_key())
    best = ranked.groupBy("digest").agg(min_by("row", "rank").alias("row"))
    return unique.union(unwrap_rows(best))


def with_exact_groups(docs: DataFrame, prefix_chars: int = 256) -> DataFrame:
    """Every row without its ``text``, and with ``keep_id``, ``group_size`` and ``kept``.

    Exactly one row of each group is kept, by the rules of :func:`drop_exact_copies`; repeated rows
    all count in ``group_size``. Other columns are carried along, except any named like the results.
    """
    suspects, unique = _split_candidates(docs, prefix_chars)
    ranked = wrap_rows(
        suspects,
        digest=unhex(content_hash()),
        rank=_dedup_sort_key(monotonically_increasing_id()),
    )
    members = materialize(ranked.withColumn("row", col("row").dropFields("text")))
    groups = members.groupBy("digest").agg(
        F.min("rank").alias("best"), count("*").alias("group_size")
    )
    copies = lookup_join(
        members, materialize(groups), ["digest"], ["rank"]
    ).withColumns({"keep_id": col("best.doc_id"), "kept": col("rank") == col("best")})
    alone = wrap_rows(
        unique.drop("text"),
        keep_id=col("doc_id"),
        group_size=lit(1).cast("long"),
        kept=lit(True),
    )
    results = "keep_id", "group_size", "kept"
    return unwrap_rows(alone, *results).union(unwrap_rows(copies, *results))


def find_candidate_ids(
    docs: DataFrame, prefix_chars: int, folder: str | None = None
) -> DataFrame:
    """The ``doc_id`` of every row that shares both its length and its beginning with another."""
    outlines = docs.select("doc_id", remove_whitespace().alias("content")).select(
        "doc_id",
        octet_length("content").alias("length"),
        xxhash64(substring("content", 1, prefix_chars)).alias("prefix"),
        monotonically_increasing_id().alias("number"),
    )
    same_length = _drop_singletons(materialize(outlines, folder), "length")
    return _drop_singletons(same_length, "length", "prefix").select("doc_id")


def _split_candidates(
    docs: DataFrame, prefix_chars: int
) -> tuple[DataFrame, DataFrame]:
    with temporary_folder(docs.sparkSession) as folder:
        return split_by_bloom_filter(
            docs, find_candidate_ids(docs, prefix_chars, folder)
        )


def _drop_singletons(rows: DataFrame, *keys: str) -> DataFrame:
    """Take away the rows that are alone under ``keys``. Joining by row leaves no key hot."""
    groups = rows.groupBy(*keys).agg(
        count("*").alias("rows"), F.min("number").alias("number")
    )
    return rows.join(groups.filter("rows = 1").select("number"), "number", "anti")


def _dedup_sort_key(*tie_breaks: Column) -> Column:
    shortness = -length(text_or_empty())
    return struct(shortness.alias("shortness"), isnull("doc_id"), "doc_id", *tie_breaks)
