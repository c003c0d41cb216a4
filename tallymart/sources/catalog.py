"""Catalog metadata for Spark and JDBC sources: databases, schemas, tables and columns.

Failed lookups raise an error instead of returning an empty list.
"""

import json
import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallymart.functions.names import quoted
from tallymart.operators.relational import union_all
from tallymart.sources.database import Database
from tallymart.sources.tables import create_local_df

LAYERS = ("raw", "stage", "mart")

# The java.sql.Types codes of CHAR, VARCHAR, LONGVARCHAR and CLOB.
JDBC_TEXT_TYPES = (1, 12, -1, 2005)

# The column size that JDBC reports for unbounded text columns.
JDBC_UNLIMITED = 2**31 - 1

TABLE_LISTING_SCHEMA = "schema_name string, table_name string, row_no int, column_count int, row_count bigint"
COLUMN_LISTING_SCHEMA = (
    "table_name string, ordinal_position int, column_name string, data_type string, "
    "is_nullable boolean, character_maximum_length bigint, column_default string"
)


class ColumnInfo(NamedTuple):
    """Catalog metadata for a single column."""

    name: str
    data_type: str
    nullable: bool
    max_length: int | None
    default: str | None


@dataclass(frozen=True)
class SparkCatalog:
    """Wrapper around the Spark session catalog.

    A ``prefix`` such as ``test_`` namespaces a set of layers. It is prepended to input schema
    names and stripped from returned names; schemas without it are not listed.
    """

    spark: SparkSession
    prefix: str = ""

    def current_database(self) -> str:
        """Return the session's current catalog, Spark's equivalent of a database."""
        return self.spark.catalog.currentCatalog()

    def databases(self) -> list[str]:
        """List the catalogs available to the session."""
        return [row.catalog for row in self.spark.sql("SHOW CATALOGS").collect()]

    def schemas(self) -> list[str]:
        """List the schemas that match the prefix, with the prefix stripped."""
        names = [row.namespace for row in self.spark.sql("SHOW SCHEMAS").collect()]
        return [
            name.removeprefix(self.prefix)
            for name in names
            if name.startswith(self.prefix)
        ]

    def built_in_schemas(self) -> tuple[Collection[str], str | None]:
        """Return Spark's system schemas and default schema, or neither if a prefix is set."""
        return ((), None) if self.prefix else (("global_temp",), "default")

    def tables(self, schema: str) -> list[str]:
        """List the tables in a schema, excluding temporary views."""
        rows = self.spark.sql(f"SHOW TABLES IN {self.name(schema)}").collect()
        return [row.tableName for row in rows if not row.isTemporary]

    def columns(self, schema: str, table: str) -> list[ColumnInfo]:
        """Return a table's column metadata in column order."""
        name, columns = self.name(schema, table), []
        # Only plain DESCRIBE distinguishes CHAR and VARCHAR from STRING.
        describe_rows = self.spark.sql(f"DESCRIBE {name}").collect()
        for row, column in zip(describe_rows, self._describe(name)["columns"]):
            match = re.fullmatch(r"(char|varchar)\(([0-9]+)\)", row.data_type)
            data_type, length = (
                (match[1], int(match[2])) if match else (row.data_type, None)
            )
            default = column.get("default")
            columns.append(
                ColumnInfo(row.col_name, data_type, column["nullable"], length, default)
            )
        return columns

    def row_count(self, schema: str, table: str) -> DataFrame:
        """Return a single-row DataFrame with the table's ``row_count``."""
        return self.spark.table(self.name(schema, table)).selectExpr(
            "count(*) AS row_count"
        )

    def name(self, schema: str, *table: str) -> str:
        """Return the quoted, qualified name of a schema or table."""
        return ".".join(map(quoted, [self.prefix + schema, *table]))

    def create_schemas(self, schemas: Iterable[str], root: str) -> None:
        """Create any missing schemas, each located at ``<root>/<schema>``."""
        for schema in schemas:
            location = _literal(f"{root}/{schema}")
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.name(schema)} LOCATION {location}"
            )

    def point_table(
        self,
        schema: str,
        table: str,
        columns: StructType,
        location: str,
        subdirs: Mapping[str, str],
        partition_by: str | None = None,
        in_place: Collection[str] = (),
    ) -> None:
        """Create or update an external Parquet table without modifying its data files.

        ``subdirs`` are relative to ``location``: one per partition value, or a single one if
        unpartitioned. No DDL is issued for already registered directories listed in ``in_place``.
        """
        name = self.name(schema, table)
        paths = {
            value: _literal(f"{location}/{subdir}") for value, subdir in subdirs.items()
        }
        root = _literal(location) if partition_by else next(iter(paths.values()))
        exists = self._keep_if_alike(name, columns)
        if not exists:
            fields = ", ".join(
                f"{quoted(c.name)} {c.dataType.simpleString()}" for c in columns
            )
            clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
            self.spark.sql(
                f"CREATE TABLE {name} ({fields}) USING parquet {clause} LOCATION {root}"
            )
        if partition_by:
            moved = {
                value for value, subdir in subdirs.items() if subdir not in in_place
            }
            self._point_partitions(name, partition_by, paths, moved)
        elif exists:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {root}")
        self.spark.catalog.refreshTable(name)

    def _keep_if_alike(self, name: str, expected_schema: StructType) -> bool:
        """Return whether the external table exists with this schema; drop it on a mismatch."""
        if not self.spark.catalog.tableExists(name):
            return False
        if self._describe(name)["type"] != "EXTERNAL":
            raise ValueError(
                f"{name} exists and is not an external table; use a schema prefix"
            )
        if _types_by_name(self.spark.table(name).schema) == _types_by_name(
            expected_schema
        ):
            return True
        self.spark.sql(f"DROP TABLE {name}")
        return False

    def _point_partitions(
        self, name: str, column: str, paths: Mapping[str, str], moved: set[str]
    ) -> None:
        rows = self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        existing = {row.partition.removeprefix(f"{column}=") for row in rows}
        spec = {
            value: f"PARTITION ({column} = {value})" for value in existing | set(paths)
        }
        changes = [
            f"{spec[value]} SET LOCATION {paths[value]}" for value in existing & moved
        ]
        if added := [
            f"{spec[value]} LOCATION {paths[value]}" for value in set(paths) - existing
        ]:
            changes.append(f"ADD {' '.join(added)}")
        if removed := [spec[value] for value in existing - set(paths)]:
            changes.append(f"DROP {', '.join(removed)}")
        for change in changes:
            self.spark.sql(f"ALTER TABLE {name} {change}")

    def _describe(self, name: str) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0]
        )


def _types_by_name(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class DatabaseCatalog:
    """Relational database catalog backed by JDBC metadata."""

    database: Database

    def current_database(self) -> str:
        """Return the name of the connected database."""
        with self.database.connect() as connection:
            return (
                connection.getCatalog()
                or connection.getMetaData().getURL().rsplit(":")[-1]
            )

    def databases(self) -> list[str]:
        """List the server's databases, excluding templates."""
        query = self.database.dialect.list_databases
        if query is None:
            return [self.current_database()]
        return [row[0] for row in self.database.query(query).collect()]

    def schemas(self) -> list[str]:
        """List all schemas."""
        return self.database.schemas()

    def built_in_schemas(self) -> tuple[Collection[str], str | None]:
        """Return the dialect's system schemas and default schema."""
        return (
            self.database.dialect.system_schemas,
            self.database.dialect.default_schema,
        )

    def tables(self, schema: str) -> list[str]:
        """List the tables and views in a schema."""
        if schema.lower() not in self.schemas():
            raise LookupError(f"The database has no schema {schema}")
        return self.database.tables(schema)

    def columns(self, schema: str, table: str) -> list[ColumnInfo]:
        """Return a table's column metadata in column order, using native type names."""
        fields = (
            "COLUMN_NAME TYPE_NAME IS_NULLABLE DATA_TYPE COLUMN_SIZE COLUMN_DEF".split()
        )
        metadata = self.database.column_metadata(schema, table, fields)
        if not metadata:
            raise LookupError(f"The database has no table {schema}.{table}")
        return [
            ColumnInfo(
                name,
                type_name.lower(),
                nullable != "NO",
                (
                    size
                    if type_code in JDBC_TEXT_TYPES and size < JDBC_UNLIMITED
                    else None
                ),
                default,
            )
            for name, type_name, nullable, type_code, size, default in metadata
        ]

    def row_count(self, schema: str, table: str) -> DataFrame:
        """Return a single-row DataFrame with the ``row_count``, computed in the database."""
        return self.database.row_count(f"{schema}.{table}")


type Catalog = SparkCatalog | DatabaseCatalog


def user_schemas(catalog: Catalog) -> list[str]:
    """Return sorted schema names, excluding system schemas and the default schema if empty."""
    system, default = catalog.built_in_schemas()
    names = set(catalog.schemas()) - set(system)
    return sorted(name for name in names if name != default or catalog.tables(name))


def list_databases(
    spark: SparkSession, catalog: Catalog, sizes: bool = False
) -> DataFrame:
    """List the visible databases.

    With ``sizes``, add table and row counts for the current database, the only one accessible.
    """
    current = catalog.current_database()
    rows = [(name, name == current) for name in sorted(catalog.databases())]
    databases_df = create_local_df(
        spark, rows, "database_name string, is_current boolean"
    )
    if not sizes:
        return databases_df
    counts_df = list_tables(spark, catalog).selectExpr(
        "true AS is_current",
        "count(*) AS table_count",
        "zeroifnull(sum(row_count)) AS row_count",
    )
    joined_df = databases_df.join(counts_df, "is_current", "left")
    return joined_df.select("database_name", "is_current", "table_count", "row_count")


def list_schemas(spark: SparkSession, catalog: Catalog) -> DataFrame:
    """List the :func:`user_schemas` with their table counts, numbered in name order."""
    rows = [
        (schema, row_no, len(catalog.tables(schema)))
        for row_no, schema in enumerate(user_schemas(catalog), start=1)
    ]
    return create_local_df(
        spark, rows, "schema_name string, row_no int, table_count int"
    )


def list_tables(
    spark: SparkSession, catalog: Catalog, schemas: Iterable[str] | None = None
) -> DataFrame:
    """List the tables in ``schemas`` (default: all user schemas) with column and row counts.

    Tables are numbered in name order within each schema.
    """
    table_dfs = [
        catalog.row_count(schema, table).select(
            lit(schema).alias("schema_name"),
            lit(table).alias("table_name"),
            lit(row_no).alias("row_no"),
            lit(len(catalog.columns(schema, table))).alias("column_count"),
            "row_count",
        )
        for schema in (user_schemas(catalog) if schemas is None else schemas)
        for row_no, table in enumerate(sorted(catalog.tables(schema)), start=1)
    ]
    return (
        union_all(table_dfs)
        if table_dfs
        else create_local_df(spark, [], TABLE_LISTING_SCHEMA)
    )


def list_columns(
    spark: SparkSession, catalog: Catalog, schema: str, tables: Iterable[str]
) -> DataFrame:
    """List the columns of ``tables`` in order: name, type, nullability, max length and default."""
    rows = [
        (table, position, *column)
        for table in tables
        for position, column in enumerate(catalog.columns(schema, table), start=1)
    ]
    return create_local_df(spark, rows, COLUMN_LISTING_SCHEMA)
