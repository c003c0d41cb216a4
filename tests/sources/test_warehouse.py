from threading import Barrier

import pytest
from pyspark.sql import functions as F

from tallymart.errors import ConcurrentLoadError, LayoutError
from tallymart.session import map_concurrently
from tallymart.sources.warehouse import Table, Warehouse
from tests.helpers import rows

UNPARTITIONED_TABLE = Table("mart", "whole")
PARTITIONED_TABLE = Table("stage", "yearly", partition_by="year")


@pytest.fixture
def values(spark):
    return lambda *records: spark.createDataFrame(
        records, "value int, year int"
    ).coalesce(1)


def test_multi_table_load_commits_atomically(warehouse, values):
    with warehouse.load() as load:
        load.replace(UNPARTITIONED_TABLE, values((1, 2020)))
        load.replace(PARTITIONED_TABLE, load.read(UNPARTITIONED_TABLE))
        assert warehouse.snapshot().stored_tables() == []
    assert (
        rows(warehouse.read(UNPARTITIONED_TABLE))
        == rows(warehouse.read(PARTITIONED_TABLE))
        == [(1, 2020)]
    )


def test_failed_load_preserves_existing_rows(warehouse, values):
    with warehouse.load() as load:
        load.replace(UNPARTITIONED_TABLE, values((1, 2020)))
    with pytest.raises(InterruptedError), warehouse.load() as load:
        load.replace(UNPARTITIONED_TABLE, values((2, 2020)))
        raise InterruptedError
    assert rows(warehouse.read(UNPARTITIONED_TABLE)) == [(1, 2020)]
    assert len(warehouse.unused_paths()) == 1


def test_reader_snapshot_is_isolated_from_later_loads(warehouse, values):
    with warehouse.load() as load:
        load.replace(PARTITIONED_TABLE, values((1, 2020), (2, 2021)))
    snapshot_df = warehouse.read(PARTITIONED_TABLE)
    with warehouse.load() as load:
        load.replace(PARTITIONED_TABLE, values((3, 2021)))
    assert rows(snapshot_df) == [(1, 2020), (2, 2021)]
    assert rows(warehouse.read(PARTITIONED_TABLE)) == [(3, 2021)]


def test_replace_partitions_does_not_rewrite_other_partitions(warehouse, values):
    with warehouse.load() as load:
        load.replace(PARTITIONED_TABLE, values((1, 2020), (2, 2021), (3, 2022)))
    original_files = warehouse.snapshot().read(PARTITIONED_TABLE, [2020]).inputFiles()
    with warehouse.load() as load:
        load.replace_partitions(PARTITIONED_TABLE, values((9, 2021)), [2021, 2022])
    assert rows(warehouse.read(PARTITIONED_TABLE)) == [(1, 2020), (9, 2021)]
    assert (
        warehouse.snapshot().read(PARTITIONED_TABLE, [2020]).inputFiles()
        == original_files
    )


def test_unused_paths_lists_only_unreferenced_paths(warehouse, values):
    assert warehouse.unused_paths() == []
    for value, year in [(1, 2020), (2, 2021), (3, 2021)]:
        with warehouse.load() as load:
            load.replace_partitions(PARTITIONED_TABLE, values((value, year)), [year])
    *commit_files, data_dir = warehouse.unused_paths()
    assert commit_files == [
        f"{warehouse.root}/_commits/000000000{version}.json" for version in (1, 2)
    ]
    assert rows(warehouse.spark.read.parquet(data_dir)) == [(2, 2021)]


def test_merge_deduplicates_only_affected_partitions(warehouse, values):
    def get_max_per_year(df):
        return (
            df.groupBy("year")
            .agg(F.max("value").alias("value"))
            .select("value", "year")
        )

    with warehouse.load() as load:
        load.replace(PARTITIONED_TABLE, values((1, 2020), (2, 2020), (5, 2021)))
        assert load.merge(
            PARTITIONED_TABLE, values((4, 2021), (7, 2022)), get_max_per_year
        ) == [2021, 2022]
    assert rows(warehouse.read(PARTITIONED_TABLE)) == [
        (1, 2020),
        (2, 2020),
        (5, 2021),
        (7, 2022),
    ]


@pytest.mark.parametrize("table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=str)
def test_missing_table_raises_and_empty_table_is_readable(warehouse, values, table):
    with pytest.raises(LookupError, match="has not been loaded"):
        warehouse.read(table)
    with warehouse.load() as load:
        load.replace(table, values())
    assert warehouse.read(table).dtypes == [("value", "int"), ("year", "int")]
    assert warehouse.read(table).isEmpty()


def test_concurrent_loads_of_different_tables_both_commit(warehouse, values):
    with warehouse.load() as outer_load:
        outer_load.replace(UNPARTITIONED_TABLE, values((1, 2020)))
        with warehouse.load() as inner_load:
            inner_load.replace(PARTITIONED_TABLE, values((2, 2020)))
    assert warehouse.snapshot().stored_tables() == [
        UNPARTITIONED_TABLE,
        PARTITIONED_TABLE,
    ]


def test_load_fails_on_read_write_conflict(warehouse, values):
    with warehouse.load() as load:
        load.replace(PARTITIONED_TABLE, values((1, 2020)))
    with pytest.raises(ConcurrentLoadError), warehouse.load() as outer_load:
        outer_load.replace(UNPARTITIONED_TABLE, outer_load.read(PARTITIONED_TABLE))
        with warehouse.load() as inner_load:
            inner_load.replace(PARTITIONED_TABLE, values((2, 2020)))
    assert not warehouse.snapshot().has(UNPARTITIONED_TABLE)


def test_catalog_is_synced_after_every_commit(spark, tmp_path, catalog, values):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"), catalog)
    for records in ([(1, 2020), (2, 2021)], [(3, 2021), (4, 2022)]):
        with warehouse.load() as load:
            load.replace(UNPARTITIONED_TABLE, values(*records))
            load.replace(PARTITIONED_TABLE, values(*records))
        for table in (UNPARTITIONED_TABLE, PARTITIONED_TABLE):
            assert rows(spark.table(catalog.name(table.layer, table.name))) == records
    assert sorted(catalog.schemas()) == ["mart", "raw", "stage"]


def test_concurrent_commits_are_all_registered_in_catalog(spark, tmp_path, catalog):
    warehouse = Warehouse(spark, str(tmp_path), catalog)
    commit_barrier = Barrier(4, timeout=120)

    def load_table(name: str) -> None:
        with warehouse.load() as load:
            load.replace(Table("mart", name), spark.range(1))
            commit_barrier.wait()

    map_concurrently(spark, load_table, "abcd")
    assert sorted(catalog.tables("mart")) == list("abcd")


def test_catalog_reflects_column_type_change(spark, tmp_path, catalog):
    warehouse = Warehouse(spark, str(tmp_path), catalog)
    for value in (1, 2**40):
        with warehouse.load() as load:
            load.replace(UNPARTITIONED_TABLE, spark.sql(f"SELECT {value} AS value"))
        assert rows(
            spark.table(
                catalog.name(UNPARTITIONED_TABLE.layer, UNPARTITIONED_TABLE.name)
            )
        ) == [(value,)]


def test_version_column_is_not_overwritten_by_partition_discovery(spark, warehouse):
    releases_df = spark.sql("SELECT 'first' AS version, 2020 AS year")
    with warehouse.load() as load:
        load.replace(Table("raw", "releases"), releases_df)
    assert rows(warehouse.read(Table("raw", "releases"))) == [("first", 2020)]
    with pytest.raises(LayoutError, match="named version"), warehouse.load() as load:
        load.replace(Table("stage", "releases", "year"), releases_df)
