"""Tests for upserting batches that are large or small relative to the current reports table."""

from tallymart.plans.layout import DEATHS
from tallymart.sources import warehouse as storage
from tests.helpers import rows
from tests.plans.test_reports import merge

STORED_REPORTS = [
    (n, place, f"2023-03-0{n}", 10, "2023-04-02")
    for n in range(1, 9)
    for place in (None, "N")
]
BATCH_REPORTS = [
    (20, None, "2023-03-01", 11, "2023-04-03"),
    (21, "N", "2023-03-01", 9, "2023-04-01"),
]


def test_large_batch_is_merged_in_one_shuffle(warehouse, no_broadcast, written_plans):
    merge(warehouse, STORED_REPORTS, followers=[])
    merge(warehouse, BATCH_REPORTS + STORED_REPORTS, followers=[])
    plan = written_plans[DEATHS.reports][-1]
    assert plan.count(" Exchange ") == 1
    current_df = warehouse.read(DEATHS.reports)
    assert rows(current_df, "value", "load_no") == [(10, 1)] * 15 + [(11, 2)]


def test_small_batch_preserves_unmatched_rows_in_partition(warehouse):
    other_reports = [
        (n, f"P{n}", "2023-03-01", 10, "2023-04-02") for n in range(30, 50)
    ]
    merge(warehouse, STORED_REPORTS + other_reports, followers=[])
    merge(warehouse, BATCH_REPORTS, followers=[])
    current_df = warehouse.read(DEATHS.reports).filter("obs_day = 20230301")
    assert rows(current_df, "value") == [(10,)] * 21 + [(11,)]


def test_skewed_partition_is_split_into_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(storage, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(storage, "ROWS_PER_OPENING", 10)
    df = spark.range(20_000).selectExpr("id", "least(id DIV 10, 5) AS day")
    sizes = storage.partition_sizes(df, "day")
    repartitioned_df, _ = storage.repartition_by_size(df, "day", sizes, ["id"])
    rows_per_task = dict(
        repartitioned_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(rows_per_task.values()) == 20_000 and max(rows_per_task.values()) < 1200
