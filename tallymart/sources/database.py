"""Parallel reads and atomic writes for relational database tables over JDBC.

Spark's JDBC writer commits each task independently, so a failed job leaves a partial write and a
task retried after executor loss can insert duplicates. To avoid this, rows are written to a
staging table, read back and verified, and then promoted to the target table in a single
transaction.
"""

import logging
import uuid
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql.functions import col, lit, regexp_substr
from pyspark.sql.types import DateType, IntegralType, StructField

from tallymart.errors import VerificationError
from tallymart.functions.names import checked_identifier, quoted

logger = logging.getLogger(__name__)

MAX_STAGING_ATTEMPTS = 3

# Number of rows sampled per connection to choose the partition boundaries of a read.
PROBE_ROWS = 200

# Text types that can be compared with any string literal, which excludes LOBs and enums.
COMPARABLE_TEXT_TYPES = ("bpchar", "char", "nchar", "nvarchar", "varchar", "varchar2")

# String prefix used as a partition boundary. It is inlined in SQL, so no quotes or backslashes.
TEXT_BOUNDARY_PATTERN = r"^[\p{L}\p{N} .:/@_-]{1,64}"

DRIVER_REGISTRY = "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry"


@dataclass(frozen=True)
class Dialect:
    """Vendor-specific SQL syntax and catalog settings."""

    rename_table: str = "ALTER TABLE {table} RENAME TO {name}"
    list_databases: str | None = None
    random: str = "RAND()"
    system_schemas: tuple[str, ...] = ("information_schema",)
    default_schema: str | None = None
    comparable_text: tuple[str, ...] = COMPARABLE_TEXT_TYPES


DIALECTS = {
    "derby": Dialect(
        rename_table="RENAME TABLE {table} TO {name}",
        random="RANDOM()",
        system_schemas=tuple(
            "nullid sqlj sys syscat syscs_diag syscs_util sysfun sysibm sysproc sysstat".split()
        ),
        default_schema="app",
    ),
    "postgresql": Dialect(
        list_databases="SELECT datname FROM pg_database WHERE NOT datistemplate",
        random="RANDOM()",
        system_schemas=("information_schema", "pg_catalog", "pg_toast"),
        default_schema="public",
        comparable_text=(*COMPARABLE_TEXT_TYPES, "text"),
    ),
}


@dataclass(frozen=True)
class RangePartitioning:
    """Partitioning of a read into equal-width ranges of a numeric or date ``column``.

    The bounds only determine partition boundaries; out-of-range and null rows are still read. An
    omitted bound is queried from the table. For skewed data, pass the range that holds most rows.
    """

    column: str
    lower: int | date | str | None = None
    upper: int | date | str | None = None


@dataclass(frozen=True)
class Database:
    """JDBC client for a relational database.

    ``properties`` holds ``user``, ``password`` and any other JDBC or Spark option, and is excluded
    from the repr. ``connections`` caps the concurrent connections per read or write. Table names
    take the form ``table`` or ``schema.table``, using unquoted identifiers.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @property
    def dialect(self) -> Dialect:
        """The SQL dialect inferred from the JDBC URL."""
        return DIALECTS.get(self.url.split(":")[1], Dialect())

    def read(self, table: str, ranges: RangePartitioning | None = None) -> DataFrame:
        """Read a table in parallel over multiple connections.

        Without ``ranges``, rows are sampled in the database and the read is partitioned on the
        quantiles of the integer, date or text column that splits the sample most evenly.
        """
        source = _validate_table_name(table)
        return self._read_ranges(source, ranges) if ranges else self._read_split(source)

    def read_matching(self, table: str, key_table: str, key: str) -> DataFrame:
        """Read rows of ``table`` whose ``key`` is in ``key_table``, as a pushed-down semi join."""
        column = _quote_column(key)
        predicate = (
            f"{column} IN (SELECT {column} FROM {_validate_table_name(key_table)})"
        )
        return self._read_split(
            f"(SELECT * FROM {_validate_table_name(table)} WHERE {predicate}) matching"
        )

    def query(self, statement: str) -> DataFrame:
        """Run a SELECT in the database over a single connection. Intended for small results."""
        return self._reader().option("query", statement).load()

    def row_count(self, table: str) -> DataFrame:
        """Return a single-row DataFrame with the ``row_count``, computed in the database."""
        count_df = self.query(
            f"SELECT COUNT(*) AS row_count FROM {_validate_table_name(table)}"
        )
        return count_df.selectExpr("bigint(row_count) AS row_count")

    def append(self, df: DataFrame, table: str) -> None:
        """Append ``df`` to a table, creating the table if it does not exist."""
        with self.staged(df, table) as staging:
            self._promote(staging, table, df.columns)

    def overwrite(self, df: DataFrame, table: str) -> None:
        """Replace all rows in a table, preserving its grants, indexes and views."""
        with self.staged(df, table) as staging:
            self._promote(staging, table, df.columns, f"DELETE FROM {table}")

    def upsert(self, df: DataFrame, table: str, key: str) -> None:
        """Upsert ``df`` into a table, replacing existing rows with the same non-null ``key``."""
        with self.staged(df, table, index=key) as staging:
            predicate = (
                f"{_quote_column(key)} IN (SELECT {_quote_column(key)} FROM {staging})"
            )
            self._promote(
                staging, table, df.columns, f"DELETE FROM {table} WHERE {predicate}"
            )

    def recreate(self, dfs_by_table: Mapping[str, DataFrame]) -> None:
        """Drop and replace multiple tables in a single transaction.

        Staging tables are renamed into place, so columns may change and no rows are copied.
        """
        swap_statements = []
        with ExitStack() as stack:
            for table, df in dfs_by_table.items():
                staging = stack.enter_context(self.staged(df, table))
                if self.has_table(table):
                    swap_statements.append(f"DROP TABLE {table}")
                swap_statements.append(self._rename(staging, table))
            self.execute(*swap_statements)

    @contextmanager
    def staged(
        self, df: DataFrame, target: str, index: str | None = None
    ) -> Iterator[str]:
        """Yield a temporary staging table with a verified copy of ``df``, in ``target``'s schema.

        ``df`` is evaluated twice and must be deterministic. A copy that fails verification is
        dropped and rewritten. Pass the join key as ``index``, or the database may scan the staging
        table once for every row of the other table.
        """
        staging = f"{_validate_table_name(target)}_{uuid.uuid4().hex[:12]}"
        expected = _fingerprint(df)
        try:
            for _ in range(MAX_STAGING_ATTEMPTS):
                self.insert(df, staging)
                found = _fingerprint(self.read(staging).to(df.schema.toNullable()))
                if found == expected:
                    break
                logger.warning(
                    "Discarding %s, which holds %s and not %s", staging, found, expected
                )
                self.execute(f"DROP TABLE {staging}")
            else:
                raise VerificationError(
                    f"Wrote {expected} for {target}, but read back {found}"
                )
            if index:
                self.execute(
                    f"CREATE INDEX key_{uuid.uuid4().hex} ON {staging} ({_quote_column(index)})"
                )
            yield staging
        finally:
            if self.has_table(staging):
                self.execute(f"DROP TABLE {staging}")

    def insert(self, df: DataFrame, table: str) -> None:
        """Append ``df`` directly with Spark's JDBC writer, without atomicity or verification."""
        options = {"numPartitions": str(self.connections), **self.properties}
        df.write.jdbc(self.url, _validate_table_name(table), "append", options)

    def create_schemas(self, schemas: Iterable[str]) -> None:
        """Create any missing schemas."""
        existing = self.schemas()
        missing = [
            checked_identifier(name) for name in schemas if name.lower() not in existing
        ]
        self.execute(*(f"CREATE SCHEMA {name}" for name in missing))

    def schemas(self) -> list[str]:
        """List all schema names in lowercase."""
        with self.connect() as connection:
            rows = _fetch(connection.getMetaData().getSchemas(), ["TABLE_SCHEM"])
        return [name.lower() for (name,) in rows]

    def tables(self, schema: str) -> list[str]:
        """List a schema's table and view names in lowercase."""
        with self.connect() as connection:
            metadata = connection.getMetaData()
            normalized_schema = _normalize_identifier_case(metadata, schema)
            result_set = metadata.getTables(None, normalized_schema, None, None)
            rows = _fetch(result_set, ["TABLE_SCHEM", "TABLE_NAME", "TABLE_TYPE"])
        return [
            name.lower()
            for table_schema, name, table_type in rows
            if table_schema == normalized_schema
            and str(table_type).endswith(("TABLE", "VIEW"))
        ]

    def has_table(self, table: str) -> bool:
        """Return whether a table exists."""
        schema, _, name = table.rpartition(".")
        if not schema:
            with self.connect() as connection:
                schema = connection.getSchema()
        return name.lower() in self.tables(schema)

    def column_metadata(
        self, schema: str, table: str, fields: Sequence[str]
    ) -> list[tuple]:
        """Return the JDBC metadata ``fields`` for each column of a table, in column order."""
        with self.connect() as connection:
            metadata = connection.getMetaData()
            table_id = (
                _normalize_identifier_case(metadata, schema),
                _normalize_identifier_case(metadata, table),
            )
            result_set = metadata.getColumns(None, *table_id, None)
            rows = _fetch(result_set, ["TABLE_SCHEM", "TABLE_NAME", *fields])
        # Metadata lookups treat an underscore as a wildcard, so filter to exact matches.
        return [row[2:] for row in rows if row[:2] == table_id]

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        with self.connect() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()

    @contextmanager
    def connect(self) -> Iterator:
        """Yield a JDBC connection for operations Spark lacks. Uncommitted changes roll back."""
        jvm = self.spark._jvm
        if "driver" in self.properties:
            # This also finds drivers supplied only through spark.jars.
            getattr(jvm, DRIVER_REGISTRY).register(self.properties["driver"])
        java_props = getattr(jvm, "java.util.Properties")()
        for name, value in self.properties.items():
            java_props.setProperty(name, value)
        connection = getattr(jvm, "java.sql.DriverManager").getConnection(
            self.url, java_props
        )
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()

    def _reader(self) -> DataFrameReader:
        options = {"url": self.url, "fetchsize": 10_000, "preferTimestampNTZ": True}
        return self.spark.read.format("jdbc").options(**{**options, **self.properties})

    def _read_split(self, source: str) -> DataFrame:
        df = self._reader().option("dbtable", source).load()
        int_date_cols = [
            c.name for c in df.schema if isinstance(c.dataType, IntegralType | DateType)
        ]
        text_cols = [
            c.name for c in df.schema if _type_name(c) in self.dialect.comparable_text
        ]
        candidates = int_date_cols + text_cols
        if not candidates or self.connections == 1:
            return df
        sample_rows = self._probe(source, int_date_cols, text_cols)
        values = {name: [row[name] for row in sample_rows] for name in candidates}
        bounds = {
            name: _quantile_boundaries(values[name], self.connections)
            for name in candidates
        }
        split_col = min(
            candidates, key=lambda name: _max_partition_size(values[name], bounds[name])
        )
        if predicates := _range_predicates(_quote_column(split_col), bounds[split_col]):
            return self._reader().jdbc(self.url, source, predicates=predicates)
        return df

    def _probe(
        self, source: str, int_date_cols: list[str], text_cols: list[str]
    ) -> list[Row]:
        sample_size = PROBE_ROWS * self.connections
        (total,) = self.query(f"SELECT COUNT(*) AS row_count FROM {source}").first()
        predicate = (
            f"{self.dialect.random} < {sample_size / max(int(total), sample_size):.15f}"
        )
        names = ", ".join(map(_quote_column, int_date_cols + text_cols))
        sample_df = self.query(f"SELECT {names} FROM {source} WHERE {predicate}")
        prefixes = {
            name: regexp_substr(col(quoted(name)), lit(TEXT_BOUNDARY_PATTERN))
            for name in text_cols
        }
        return sample_df.withColumns(prefixes).take(2 * sample_size)

    def _read_ranges(self, source: str, ranges: RangePartitioning) -> DataFrame:
        reader = self._reader().option("dbtable", source)
        ranges = self._with_bounds(source, ranges)
        if ranges.lower is None or ranges.upper is None:
            return reader.load()
        return reader.options(
            partitionColumn=ranges.column,
            lowerBound=str(ranges.lower),
            upperBound=str(ranges.upper),
            numPartitions=self.connections,
        ).load()

    def _with_bounds(self, table: str, ranges: RangePartitioning) -> RangePartitioning:
        if ranges.lower is not None and ranges.upper is not None:
            return ranges
        column = _quote_column(ranges.column)
        low, high = self.query(
            f"SELECT MIN({column}) lo, MAX({column}) hi FROM {table}"
        ).first()
        return RangePartitioning(
            ranges.column,
            low if ranges.lower is None else ranges.lower,
            high if ranges.upper is None else ranges.upper,
        )

    def _promote(
        self, staging: str, table: str, columns: Sequence[str], *pre_actions: str
    ) -> None:
        if not self.has_table(table):
            self.execute(self._rename(staging, table))
            return
        names = ", ".join(map(_quote_column, columns))
        self.execute(
            *pre_actions, f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging}"
        )

    def _rename(self, staging: str, table: str) -> str:
        return self.dialect.rename_table.format(
            table=staging, name=table.rpartition(".")[2]
        )


def _validate_table_name(table: str) -> str:
    return ".".join(map(checked_identifier, table.split(".", 1)))


def _quote_column(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _type_name(column: StructField) -> str:
    """Return the column's native database type name."""
    return column.metadata.get("jdbcClientType", "").lower()


def _quantile_boundaries(values: Sequence, n: int) -> list:
    """Return the distinct lower bounds of ``n`` partitions, except the first. Nulls sort first."""
    non_null = sorted(value for value in values if value is not None)
    if not non_null:
        return []
    null_count = len(values) - len(non_null)
    return sorted(
        {non_null[max(len(values) * i // n - null_count, 0)] for i in range(1, n)}
    )


def _max_partition_size(values: Sequence, bounds: Sequence) -> int:
    sizes = Counter(
        0 if value is None else bisect_right(bounds, value) for value in values
    )
    return max(sizes.values(), default=0)


def _range_predicates(column: str, bounds: Sequence[int | date | str]) -> list[str]:
    """Build partition predicates such that each row matches exactly one; empty without ``bounds``.

    Each predicate repeats all earlier bounds, since the database collation may order strings
    differently from Python.
    """
    if not bounds:
        return []
    upper, lower = (
        [f"{column} {op} {_literal(bound)}" for bound in bounds] for op in ("<", ">=")
    )
    conjunctions = (lower[:i] + upper[i : i + 1] for i in range(1, len(bounds) + 1))
    return [f"{upper[0]} OR {column} IS NULL", *map(" AND ".join, conjunctions)]


def _literal(value: int | date | str) -> str:
    if isinstance(value, date):
        return f"CAST('{value}' AS DATE)"
    return f"'{value}'" if isinstance(value, str) else str(value)


def _normalize_identifier_case(metadata, name: str) -> str:
    return name.upper() if metadata.storesUpperCaseIdentifiers() else name.lower()


def _fetch(result_set, fields: Sequence[str]) -> list[tuple]:
    rows = []
    while result_set.next():
        rows.append(tuple(result_set.getObject(name) for name in fields))
    return rows


def _fingerprint(df: DataFrame) -> Row:
    """Return the row count and an order-independent checksum that is sensitive to duplicates."""
    # xxhash64 skips nulls, so without these flags a value shifted into a null column is undetected.
    null_flags = ", ".join(f"isnull({quoted(name)})" for name in df.columns)
    checksum = f"sum(CAST(xxhash64(*, {null_flags}) AS DECIMAL(38))) AS checksum"
    return df.selectExpr("count(*) AS rows", checksum).first()
