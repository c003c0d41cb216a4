"""Test partition sizing when reshaping wide tables."""

from datetime import date

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tallymart.functions.dates import TABLE_HEADER_FORMAT
from tallymart.operators import reshape
from tallymart.sources.yearly import WideTable
from tests.helpers import rows

BLOCKS_PER_TASK = 100


def patch_task_size_limits(monkeypatch):
    monkeypatch.setattr(reshape, "BLOCKS_PER_TASK", BLOCKS_PER_TASK)
    monkeypatch.setattr(reshape, "FEWEST_BLOCKS_PER_TASK", 10)


def make_two_month_table(spark, num_rows, place="string(id)"):
    df = spark.range(num_rows, numPartitions=4).selectExpr(
        f"{place} AS country",
        "string(id) AS date_1_31_20",
        f"string({num_rows} - id) AS date_7_2_20",
    )
    return WideTable.classify(
        df, "raw_2020.csv", 2020, TABLE_HEADER_FORMAT, columnar=True
    )


def task_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize("places", [500, 2000])
def test_partition_size_stays_bounded_as_place_count_grows(spark, monkeypatch, places):
    patch_task_size_limits(monkeypatch)
    sizes = task_sizes(reshape.long_rows(make_two_month_table(spark, places)))
    assert sum(sizes) == 2 * places
    assert max(sizes) < 1.5 * BLOCKS_PER_TASK


def test_place_exceeding_task_size_limit_is_fully_deduplicated(spark, monkeypatch):
    patch_task_size_limits(monkeypatch)
    table = make_two_month_table(spark, 1000, place="IF(id % 2 = 0, NULL, ' ')")
    assert rows(reshape.long_rows(table)) == [
        (None, date(2020, 1, 31), 999),
        (None, date(2020, 7, 2), 1000),
    ]
    assert (
        rows(reshape.build_partitioned_blocks(table, listings=lit(1)), "listings")
        == [(1000,)] * 2
    )


def test_empty_table_produces_no_blocks(spark):
    assert rows(reshape.build_partitioned_blocks(make_two_month_table(spark, 0))) == []
