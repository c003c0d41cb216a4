"""Check that metadata listings are consistent between Spark and database catalogs."""

import pytest
from pyspark.errors import AnalysisException

from tallymart.sources.catalog import (
    LAYERS,
    DatabaseCatalog,
    SparkCatalog,
    list_columns,
    list_databases,
    list_schemas,
    list_tables,
    user_schemas,
)
from tests.helpers import rows

COLUMNS_DDL = "(id BIGINT, name VARCHAR(20) DEFAULT 'nobody')"


@pytest.fixture(params=["spark", "database"])
def filled(request, spark, tmp_path, catalog, database):
    """Return a catalog with two raw tables whose names match the same LIKE pattern."""
    spark.range(1).createOrReplaceTempView("a_view")
    if request.param == "spark":
        catalog.create_schemas(LAYERS, str(tmp_path))
        source = catalog
        raw_schema = catalog.name("raw")
        execute_sql = spark.sql
    else:
        database.create_schemas(LAYERS)
        source = DatabaseCatalog(database)
        raw_schema = "raw"
        execute_sql = database.execute
    execute_sql(f"CREATE TABLE {raw_schema}.all_users {COLUMNS_DDL}")
    execute_sql(f"CREATE TABLE {raw_schema}.allxusers (other INT)")
    execute_sql(
        f"INSERT INTO {raw_schema}.all_users VALUES (1, 'a'), (1, 'a'), (NULL, NULL)"
    )
    return source


def test_lists_databases_schemas_and_tables(spark, filled):
    assert rows(list_databases(spark, filled, sizes=True).drop("database_name")) == [
        (True, 2, 3)
    ]
    assert rows(list_schemas(spark, filled)) == [
        ("mart", 1, 0),
        ("raw", 2, 2),
        ("stage", 3, 0),
    ]
    assert rows(list_tables(spark, filled)) == [
        ("raw", "all_users", 1, 2, 3),
        ("raw", "allxusers", 2, 1, 0),
    ]
    assert rows(list_tables(spark, filled, ["mart"])) == []


def test_list_columns_includes_length_and_default(spark, filled):
    columns_df = list_columns(spark, filled, "raw", ["all_users"])
    assert [name.lower() for (name,) in rows(columns_df, "column_name")] == [
        "id",
        "name",
    ]
    assert rows(columns_df.drop("column_name")) == [
        ("all_users", 1, "bigint", True, None, None),
        ("all_users", 2, "varchar", True, 20, "'nobody'"),
    ]


def test_missing_schema_or_table_raises(spark, filled):
    with pytest.raises((AnalysisException, LookupError)):
        list_tables(spark, filled, ["absent"])
    with pytest.raises((AnalysisException, LookupError)):
        list_columns(spark, filled, "raw", ["absent"])


def test_list_databases_skips_row_counts_by_default(spark, filled, monkeypatch):
    monkeypatch.delattr(type(filled), "row_count")
    assert rows(list_databases(spark, filled).drop("database_name")) == [(True,)]


def test_catalog_excludes_only_its_own_system_schemas(spark, database, tmp_path):
    catalog = SparkCatalog(spark)
    catalog.create_schemas(["app", "sys"], str(tmp_path))
    assert {"app", "sys", "default"} & set(user_schemas(catalog)) == {"app", "sys"}
    database.execute("CREATE TABLE app.orders (id INT)")
    assert rows(list_tables(spark, DatabaseCatalog(database))) == [
        ("app", "orders", 1, 1, 0)
    ]
