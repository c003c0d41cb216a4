import pyarrow as pa
import pyarrow.parquet as pq

from tallymart.llm import queries
from tallymart.llm.exact_dedup import (
    drop_exact_duplicates,
    find_candidate_ids,
    with_exact_groups,
)
from tests.comparing import assert_matches_sql
from tests.helpers import physical_plan, rows, setting
from tests.llm.corpora import make_documents_df

TEXTS = [
    "ab cd",
    "a b\tc\nd",
    "abc d ",
    "Abcd",
    "ab cd",
    None,
    "",
    " \r",
    "abce",
    "a b c d",
]


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        groups_df = with_exact_groups(make_documents_df(spark, TEXTS), prefix_chars=2)
        actual = rows(groups_df, "doc_id", "keep_id", "group_size", "kept")
    keep_ids = [1, 1, 1, 3, 4, 7, 7, 7, 8, 1]
    group_sizes = [4, 4, 4, 1, 1, 3, 3, 3, 1, 4]
    assert actual == [
        (n, keep_ids[n], group_sizes[n], keep_ids[n] == n) for n in range(len(TEXTS))
    ]


def test_deduplication_leaves_retained_rows_unchanged(spark):
    deduplicated_df = drop_exact_duplicates(
        make_documents_df(spark, TEXTS), prefix_chars=2
    )
    assert rows(deduplicated_df, "doc_id", "text") == [
        (n, TEXTS[n]) for n in (1, 3, 4, 7, 8)
    ]
    assert "Python" not in physical_plan(deduplicated_df)


def test_full_hash_candidates_require_matching_length_and_prefix(spark):
    texts = ["abcx", "abcy", "xbcd", "abcde", "a b c x"]
    assert rows(
        find_candidate_ids(make_documents_df(spark, texts), prefix_chars=3)
    ) == [(0,), (1,), (4,)]


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.progressive_exact_dedup(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, queries.PROGRESSIVE_EXACT_DEDUP_SQL)


def test_query_matches_reference_sql_on_edge_cases(spark, tmp_path):
    texts = [
        None,
        "",
        " \t",
        "a b",
        "ab",
        "a\nb",
        "a\N{NO-BREAK SPACE}b",
        "é" * 999,
        "é " * 999,
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    result_df = queries.progressive_exact_dedup(spark, str(tmp_path))
    assert_matches_sql(result_df, str(tmp_path), queries.PROGRESSIVE_EXACT_DEDUP_SQL)
