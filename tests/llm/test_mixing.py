from collections import Counter
from math import ceil, floor, sqrt

import pytest
from pyspark.sql.functions import col, lit, when

from tallymart.llm import queries
from tallymart.llm.mixing import (
    cyclic_weights,
    mix_sources,
    named_weights,
    compute_sampling_rates,
    with_copy_counts,
)
from tallymart.sources.tables import create_local_df
from tests.helpers import physical_plan, rows, setting
from tests.llm.corpora import read_sample_rows, words_of


def reference_mixing_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: 1 + index % 3 for index, name in enumerate(names)}
    capped = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(weights[name] for name in names if name not in capped)
        targets = {
            name: remaining_budget * weights[name] / uncapped_weight
            for name in names
            if name not in capped
        }
        newly_capped = {
            name: 3 * sizes[name] for name in targets if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


@pytest.fixture
def corpus(spark):
    source = when(col("id") < 3000, "web").when(col("id") < 3800, "books")
    columns = (
        col("id").alias("doc_id"),
        lit("two words").alias("text"),
        source.alias("source"),
    )
    return spark.range(4000).select(*columns)


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {
        "B": 9000,
        "a": 10,
        "b": 900,
        "é": 0,
        "Ａ": 700,
        "😀": 2000,
        None: 5,
        "": 300,
    }
    sizes_df = create_local_df(spark, sizes.items(), "source string, size long")
    actual = dict(
        rows(
            compute_sampling_rates(sizes_df, cyclic_weights([1, 2, 3])),
            "source",
            "target",
        )
    )
    assert actual == pytest.approx(reference_mixing_targets(sizes))


def test_mix_is_under_budget_when_all_weighted_sources_are_capped(spark):
    sizes_df = create_local_df(
        spark, [("a", 10), ("b", 20), ("c", 70)], "source string, size long"
    )
    rates_df = compute_sampling_rates(
        sizes_df, named_weights({"a": 1, "b": 5}), max_rate=2
    )
    assert rows(rates_df) == [
        ("a", 10, 20.0, 2.0),
        ("b", 20, 40.0, 2.0),
        ("c", 70, 0.0, 0.0),
    ]


def test_copy_count_is_floor_or_ceil_of_sampling_rate(corpus):
    mixed_df = mix_sources(corpus, named_weights({"web": 3, "books": 4, None: 1}))
    assert mixed_df.columns == corpus.columns
    assert "Python" not in physical_plan(mixed_df)
    copy_counts = Counter(rows(mixed_df, "source", "doc_id"))
    for source, doc_count, rate in (
        ("web", 3000, 0.5),
        ("books", 800, 2.5),
        (None, 200, 2.5),
    ):
        source_copy_counts = [
            count for (name, _), count in copy_counts.items() if name == source
        ]
        assert set(source_copy_counts) <= {floor(rate), ceil(rate)}
        assert abs(sum(source_copy_counts) - doc_count * rate) < 2 * sqrt(doc_count)


def test_sampling_depends_on_seed_but_not_on_physical_plan(spark, corpus):
    def sample_copy_counts(docs_df, seed):
        return rows(
            with_copy_counts(docs_df, named_weights({}, default=1), seed=seed),
            "doc_id",
            "copies",
        )

    baseline = sample_copy_counts(corpus, 0)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert sample_copy_counts(corpus.repartition(5), 0) == baseline
    assert sample_copy_counts(corpus, 1) != baseline


def test_query_approximates_targets_on_sample_data(spark, sample_dir):
    samples = read_sample_rows(sample_dir)
    docs = {
        doc["doc_id"]: (doc["source"], len(words_of(doc["text"]))) for doc in samples
    }
    sizes = Counter()
    sums_of_squares = Counter()
    sampled_sizes = Counter()
    for source, size in docs.values():
        sizes[source] += size
        sums_of_squares[source] += size**2
    targets = reference_mixing_targets(sizes)
    result_rows = queries.source_mix(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in result_rows) == sorted(docs)
    for row in result_rows:
        source, size = docs[row.doc_id]
        assert row[1:4] == (size, sizes[source], pytest.approx(targets[source]))
        assert row.taken in (0, size, 2 * size, 3 * size)
        sampled_sizes[source] += row.taken
    assert all(
        abs(sampled_sizes[name] - targets[name]) <= 2 * sqrt(sums_of_squares[name])
        for name in sizes
    )
