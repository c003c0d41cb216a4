import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from tallymart.operators.relational import (
    lookup_join,
    salted_join,
    estimate_size_in_bytes,
    split_by_keys,
    with_preceding_weight,
)
from tallymart.scratch import materialize
from tests.helpers import physical_plan, rows, setting

NUM_FACTS = 3000

BROADCAST_THRESHOLDS = {"BroadcastHashJoin": "10MB", "SortMergeJoin": "10b"}


@pytest.fixture(params=BROADCAST_THRESHOLDS)
def join(spark, request):
    """Yield each join strategy with a broadcast threshold that should trigger it."""
    with setting(
        spark,
        "spark.sql.autoBroadcastJoinThreshold",
        BROADCAST_THRESHOLDS[request.param],
    ):
        yield request.param


def get_join_strategy(df) -> str:
    return re.search(r"\w+Join", physical_plan(df))[0]


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which two thirds of the rows have a null join key."""
    return spark.range(NUM_FACTS).selectExpr(
        "id", "IF(id % 3 = 0, string(id % 4), NULL) AS key"
    )


@pytest.fixture
def labels(spark):
    return spark.createDataFrame(
        [(None, "none"), ("1", "one"), ("9", "unused")], ["key", "label"]
    )


def test_size_estimate_uses_row_size_not_file_size(spark):
    long_names_df = materialize(
        spark.range(10_000).selectExpr("repeat('я', 500) AS name")
    )
    assert estimate_size_in_bytes(long_names_df) > 10_000 * 1000
    assert estimate_size_in_bytes(long_names_df.filter("name IS NULL")) == 0


def test_split_by_keys_is_null_safe_and_broadcasts_only_small_key_sets(
    facts, labels, join
):
    matched_df, unmatched_df = split_by_keys(labels, facts, ["key"])
    assert get_join_strategy(matched_df) == get_join_strategy(unmatched_df) == join
    assert rows(matched_df, "label") == [("none",), ("one",)]
    assert rows(unmatched_df, "label") == [("unused",)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_null_safe_join_for_each_strategy(facts, labels, how, join):
    joined_df = lookup_join(facts, labels, ["key"], ["id"], how)
    expected_df = facts.join(labels, facts.key.eqNullSafe(labels.key), how).drop(
        labels.key
    )
    assert get_join_strategy(joined_df) == join
    assert rows(joined_df) == rows(expected_df)


def test_salted_join_spreads_hot_key_across_partitions_and_preserves_rows(
    spark, facts, labels
):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = salted_join(
            facts, labels, ["key"], ["id"], "left", facts_per_salt=60
        )
        partition_sizes = rows(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert max(partition_sizes) < (NUM_FACTS / 3,)
    assert rows(joined_df) == rows(lookup_join(facts, labels, ["key"], ["id"], "left"))


def test_salted_join_leaves_no_scratch_directory(facts, labels, tmp_path, monkeypatch):
    monkeypatch.setattr("tallymart.scratch.shared_folder", lambda spark: str(tmp_path))
    assert (
        salted_join(facts, labels, ["key"], ["id"], "left", facts_per_salt=60).count()
        == NUM_FACTS
    )
    assert list(tmp_path.iterdir()) == []


def test_bucketed_prefix_sum_matches_single_window(facts):
    bucket = expr("id DIV 100")
    actual_df = with_preceding_weight(
        facts, "key", bucket, order=["id"], weight=col("id")
    )
    key_window = Window.partitionBy("key")
    preceding_weight = F.sum("id").over(key_window.orderBy("id")) - col("id")
    expected_df = facts.select("id", preceding_weight, F.sum("id").over(key_window))
    assert rows(actual_df, "id", "weight_ahead", "group_weight") == rows(expected_df)
