"""Test all operators and stages on nulls, duplicates, long text, column conflicts and empty input."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import col, concat, expr, left, lit

import corpus_pipeline
from tallymart.llm.exact_dedup import with_exact_groups
from tallymart.llm.host_reputation import fit_reputation, with_url_verdicts
from tallymart.llm.mixing import cyclic_weights, with_copy_counts
from tallymart.llm.perplexity import train_language_model, with_perplexity
from tallymart.llm.pii import train_tagger, with_pii_findings
from tallymart.llm.pii_examples import generate_synthetic_examples
from tallymart.llm.quality_rules import with_repetition
from tallymart.llm.sharding import assign_shards
from tallymart.llm.toxicity import train_toxicity, with_toxicity
from tallymart.scratch import materialize
from tallymart.sources.tables import create_local_df
from tests.helpers import rows
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_text

LONG_TEXT = generate_text(9, 100_000) + " last@example.org"
ROWS = [
    (1, generate_text(1, 30), "en", "web"),
    (1, generate_text(1, 30), "en", "web"),
    (1, generate_text(2, 30), "en", "web"),
    (None, generate_text(1, 30), None, None),
    (None, generate_text(3, 30), None, None),
    (2, None, "en", None),
    (3, "", None, "empty"),
    (3, "", None, "empty"),
    (4, LONG_TEXT, "en", "web"),
    (None, None, None, None),
]
CONFLICTING_COLUMNS = (
    "row KEPT size rank word mask identity count key a.b __salt".split()
)


def url_verdicts(docs):
    pages_df = docs.withColumn("url", concat(lit("http://"), "text"))
    reputation = fit_reputation(pages_df.withColumn("bad", col("doc_id") == 4))
    return with_url_verdicts(pages_df, reputation).drop("url")


def toxicity(docs):
    grades_df = docs.select("doc_id", (col("doc_id") % 2).alias("grade"))
    return with_toxicity(docs, train_toxicity(docs, grades_df, escalate_at=(2,)))


def personal_data(docs):
    return with_pii_findings(
        docs, train_tagger(generate_synthetic_examples(docs.sparkSession, 100))
    )


# Operator name -> (transform, SQL expression to check, expected value for each row in ROWS).
OPERATORS = {
    "repetition": (with_repetition, "n_words", [30] * 5 + [0, 0, 0, 100_001, 0]),
    "shards": (
        partial(assign_shards, shards=2),
        "size",
        [240] * 5 + [1, 1, 1, len(LONG_TEXT) + 1, 1],
    ),
    "exact_groups": (with_exact_groups, "group_size", [3, 3, 1, 3, 1, 4, 4, 4, 1, 4]),
    "copies": (
        lambda docs: with_copy_counts(docs, cyclic_weights([1])),
        "int(round(rate))",
        [1, 1, 1, 3, 3, 3, 0, 0, 1, 3],
    ),
    "perplexity": (
        lambda docs: with_perplexity(docs, train_language_model(docs), quantile=1),
        "kept",
        [True] * 5 + [False, False, False, True, False],
    ),
    "urls": (url_verdicts, "verdict", ["allow"] * 10),
    "toxicity": (toxicity, "isnotnull(severity)", [True] * 10),
    "personal_data": (personal_data, "size(findings)", [0] * 8 + [1, 0]),
}

# Indices into ROWS of the rows that each filter stage retains.
KEPT = {
    "quality_rules": [0, 1, 2, 3, 4, 8],
    "exact_dedup": [0, 2, 4, 5, 8],
    "near_dedup": [0, 2, 4, 5, 6, 8, 9],
}


@pytest.fixture(scope="module")
def odd(spark):
    docs = create_local_df(spark, ROWS, DOCUMENT_SCHEMA).withColumn(
        "start", left("text", lit(9))
    )
    return materialize(
        docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_annotates_every_row_and_preserves_other_columns(odd, name):
    transform, check_expr, expected_values = OPERATORS[name]
    result_df = transform(odd)
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    result_rows = (
        result_df.drop("text").withColumn("figure", expr(check_expr)).collect()
    )
    expected_rows = [
        (row[0], row[1] and row[1][:9], value)
        for row, value in zip(ROWS, expected_values)
    ]
    assert Counter(
        (row.doc_id, row.start, row.figure) for row in result_rows
    ) == Counter(expected_rows)
    assert all(
        result_rows[0][column] == column
        for column in {*CONFLICTING_COLUMNS} - {"KEPT", "size"}
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_empty_input(odd, name):
    assert OPERATORS[name][0](odd.filter("doc_id < 0")).collect() == []


@pytest.mark.parametrize("name", KEPT)
def test_filter_stage_preserves_schema_and_retained_rows(spark, odd, name):
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, odd, "")
    assert filtered_df.dtypes == odd.dtypes
    result_rows = filtered_df.collect()
    assert Counter(row[:4] for row in result_rows) == Counter(
        ROWS[index] for index in KEPT[name]
    )
    assert all(list(row[5:]) == CONFLICTING_COLUMNS for row in result_rows)


def test_mixing_resamples_rows_and_preserves_schema(spark, odd):
    mixed_df = corpus_pipeline.mixing(spark, odd, "")
    assert mixed_df.dtypes == odd.dtypes
    assert dict(rows(mixed_df.groupBy("source").count())) == {None: 12, "web": 4}


def test_packing_includes_every_row(spark, odd):
    first_pieces_df = corpus_pipeline.packing(spark, odd, "").filter("piece = 0")
    assert rows(first_pieces_df, "doc_id") == rows(odd, "doc_id")


def test_duplicate_rows_get_unique_slots_and_dedup_keeps_one(odd):
    assert rows(assign_shards(odd, 1), "slot") == [(slot,) for slot in range(len(ROWS))]
    assert with_exact_groups(odd).filter("kept").count() == len(KEPT["exact_dedup"])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, odd, name, stage):
    assert stage(spark, odd.filter("doc_id < 0"), "").collect() == []
