"""Tests for per-task buffering and open files during partitioned writes."""

import time

import pyarrow as pa

from tallymart.scratch import MAX_OPEN_FILES, OPEN_FILES_SETTING
from tallymart.session import map_concurrently
from tallymart.sources.warehouse import Table
from tests.helpers import rows


def test_task_starts_writing_before_consuming_all_input(spark, warehouse, tmp_path):
    def yield_batches_then_file_count(_):
        for _ in range(3):
            yield pa.record_batch({"files": [0] * 20_000, "month": [1, 2] * 10_000})
        deadline = time.monotonic() + 30
        while (
            len(files := list(tmp_path.rglob("*.parquet"))) < 2
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        yield pa.record_batch({"files": [len(files)], "month": [3]})

    table = Table("stage", "monthly", "month")
    single_partition_df = spark.range(1, numPartitions=1)
    df = single_partition_df.mapInArrow(
        yield_batches_then_file_count, "files long, month long"
    )
    with warehouse.load() as load:
        load.replace(table, df)
    assert rows(warehouse.snapshot().read(table, [3]), "files") == [(2,)]


def test_concurrent_writes_of_many_partitions_preserve_rows_and_restore_config(
    spark, warehouse
):
    tables = [Table("stage", name, "day") for name in ("one", "other")]
    df = spark.range(500, numPartitions=1).selectExpr(
        "id", f"id % {MAX_OPEN_FILES + 3} AS day"
    )
    with warehouse.load() as load:
        map_concurrently(spark, lambda table: load.replace(table, df), tables)
    assert [rows(warehouse.read(table)) for table in tables] == [rows(df)] * 2
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None
