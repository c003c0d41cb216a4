from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tallymart.errors import VerificationError
from tallymart.sources.database import Database, RangePartitioning
from tests.helpers import physical_plan, rows


@pytest.fixture
def named(spark):
    return lambda *pairs: spark.createDataFrame(pairs, "id int, name string").coalesce(
        1
    )


@pytest.fixture(autouse=True)
def raw_schema(database):
    database.create_schemas(["raw"])


def test_append_adds_rows_and_overwrite_replaces_them(database, named):
    for _ in range(2):
        database.append(named((1, "Юля"), (None, None)), "raw.names")
    assert rows(database.read("raw.names")) == [(None, None)] * 2 + [(1, "Юля")] * 2
    database.overwrite(named((2, "")), "raw.names")
    assert rows(database.read("raw.names")) == [(2, "")]
    assert database.tables("raw") == ["names"]


def test_upsert_replaces_only_matching_keys(database, named):
    database.upsert(named((1, "a"), (2, "b")), "raw.names", "id")
    database.upsert(named((2, "c"), (3, "d")), "raw.names", "id")
    assert rows(database.read("raw.names")) == [(1, "a"), (2, "c"), (3, "d")]


def test_task_retry_does_not_duplicate_rows_in_target(database, named, monkeypatch):
    original_insert = Database.insert
    insert_counts = iter([2, 1])

    def insert_with_retry(self, df, table):
        for _ in range(next(insert_counts)):
            original_insert(self, df, table)

    monkeypatch.setattr(Database, "insert", insert_with_retry)
    database.append(named((1, "a")), "raw.names")
    assert rows(database.read("raw.names")) == [(1, "a")]


def test_persistently_corrupted_write_fails_verification(database, named, monkeypatch):
    database.append(named((1, "old")), "raw.names")
    original_insert = Database.insert
    monkeypatch.setattr(
        Database,
        "insert",
        lambda self, df, table: original_insert(self, df.fillna(""), table),
    )
    with pytest.raises(VerificationError):
        database.overwrite(named((1, None)), "raw.names")
    assert rows(database.read("raw.names")) == [(1, "old")]
    assert database.tables("raw") == ["names"]


def test_recreate_is_atomic_across_tables(spark, database, named):
    database.recreate({"raw.a": named((1, "old")), "raw.b": named((1, "old"))})
    with pytest.raises(Exception, match="broken source"):
        failing_df = spark.sql("SELECT int(raise_error('broken source')) AS id")
        database.recreate({"raw.a": named((2, "new")), "raw.b": failing_df})
    assert rows(database.read("raw.a")) == [(1, "old")]
    database.recreate({"raw.a": spark.range(2), "raw.b": named()})
    assert rows(database.read("raw.a")) == [(0,), (1,)]
    assert rows(database.read("raw.b")) == []
    assert database.tables("raw") == ["a", "b"]


@pytest.mark.parametrize(
    "ranges",
    [
        None,
        RangePartitioning("day"),
        RangePartitioning("day", "2023-03-10", "2023-03-20"),
    ],
)
def test_range_partitioned_read_returns_each_row_once(spark, database, ranges):
    days = [
        (None,),
        (date(2020, 1, 1),),
        *((date(2023, 3, day),) for day in range(1, 30)),
    ]
    database.append(spark.createDataFrame(days, "day date"), "raw.days")
    df = database.read("raw.days", ranges)
    assert df.rdd.getNumPartitions() == database.connections
    assert rows(df) == days


def test_outlier_ids_do_not_skew_read_partitions(spark, database):
    ids = [
        (None,),
        (-(2**63),),
        *((3 * number,) for number in range(-9000, 9000, 20)),
        (2**62,),
    ]
    database.append(spark.createDataFrame(ids, "id bigint"), "raw.ids")
    df = database.read("raw.ids")
    assert rows(df) == ids
    assert max(rows(df.groupBy(spark_partition_id()).count(), "count")) < (
        len(ids) / 2,
    )


def test_read_pushes_down_filters_and_prunes_columns(database, named):
    database.append(named((1, "a")), "raw.names")
    plan = physical_plan(database.read("raw.names").filter("id > 0").select("id"))
    assert "*GreaterThan(id,0)" in plan
    assert "ReadSchema: struct<id:int>" in plan


def test_rejects_sql_injection_in_table_name(database):
    with pytest.raises(ValueError, match="plain name"):
        database.read("raw.names; DROP TABLE raw.names")


def test_repr_omits_credentials(spark):
    # The password is a dummy value for this test.
    database = Database(
        spark, "jdbc:postgresql:stats?password=swordfish", {"user": "swordfish"}
    )
    assert "swordfish" not in repr(database)


def test_value_shifted_into_null_column_fails_verification(
    spark, database, monkeypatch
):
    original_insert = Database.insert

    def insert_swapped_columns(self, df, table):
        original_insert(self, df.select("b", "a").toDF("a", "b"), table)

    monkeypatch.setattr(Database, "insert", insert_swapped_columns)
    with pytest.raises(VerificationError):
        database.append(spark.sql("SELECT 'x' AS a, string(NULL) AS b"), "raw.pairs")


def test_read_selects_most_balanced_partition_column(spark, database):
    columns = "7 AS constant", "IF(id % 3 = 0, NULL, id) AS sparse", "id * id AS square"
    database.insert(spark.range(4000).selectExpr(*columns), "raw.numbers")
    df = Database(spark, database.url, connections=8).read("raw.numbers")
    by_partition = df.groupBy(spark_partition_id())
    _, lower_bounds, upper_bounds, sizes = zip(
        *rows(by_partition.agg(F.min("square"), F.max("square"), count("*")))
    )
    assert sum(sizes) == 4000 and max(sizes) < 800
    assert all(
        upper < next_lower for upper, next_lower in zip(upper_bounds, lower_bounds[1:])
    )


@pytest.mark.parametrize("collation", ["UCS_BASIC", "TERRITORY_BASED"])
def test_string_only_table_is_partitioned_under_any_collation(
    spark, database, collation
):
    settings = f"_{collation};territory=en_US;collation={collation};"
    collated_db = Database(spark, database.url.replace(";", settings), connections=4)
    collated_db.execute('CREATE TABLE words ("note" CLOB, "word" VARCHAR(40))')
    # Synthetic test data: two suffixes would break out of a SQL string literal if unescaped.
    suffixes = ("", "' OR ''='", "\\", "ё")
    words = [
        f"{prefix}{n}{suffix}"
        for prefix in "aBcD"
        for n in range(40)
        for suffix in suffixes
    ]
    input_rows = [("note", word) for word in ["", "'", *sorted(words)]]
    collated_db.insert(
        spark.createDataFrame(input_rows, "note string, word string"), "words"
    )
    collated_db.execute("INSERT INTO words VALUES (NULL, NULL)")
    df = collated_db.read("words")
    assert rows(df) == [(None, None), *input_rows]
    assert max(rows(df.groupBy(spark_partition_id()).count(), "count")) < (
        0.8 * len(input_rows),
    )


def test_direct_connections_load_configured_jdbc_driver(spark, database):
    def make_database(driver: str) -> Database:
        return Database(spark, database.url, {"driver": driver})

    assert (
        "raw" in make_database("org.apache.derby.iapi.jdbc.AutoloadedDriver").schemas()
    )
    with pytest.raises(Exception, match="ClassNotFoundException: org.example.Absent"):
        make_database("org.example.Absent").schemas()
