"""Transactional Parquet storage for the raw, stage and mart layers.

Overwriting a Parquet folder in place deletes the old rows before the new ones are fully written,
and cannot update two tables atomically. A load therefore writes to new folders, and commits by
adding one small record that lists the current folder of every table and partition::

    <root>/stage/deaths/version=<id>/obs_month=202103/part-....parquet
    <root>/mart/deaths_monthly/version=<id>/part-....parquet
    <root>/_commits/0000000007.json

Readers use the latest commit record, so they never see files from a failed or in-progress load.
Stored data is never deleted; see :meth:`Warehouse.unused_paths`.
"""

import json
import logging
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, expr, row_number, xxhash64
from pyspark.sql.types import StructType

from tallymart import files
from tallymart.errors import ConcurrentLoadError, LayoutError
from tallymart.functions.names import quoted
from tallymart.operators.relational import fits_broadcast, split_by_join, split_by_keys
from tallymart.scratch import (
    materialize,
    create_scratch_folder,
    temporary_folder,
    write_partitioned,
)
from tallymart.session import map_concurrently
from tallymart.sources.catalog import LAYERS, SparkCatalog
from tallymart.sources.tables import create_local_df

logger = logging.getLogger(__name__)

# Placeholder partition key for the single folder of an unpartitioned table.
WHOLE = ""

# Range-partition new rows above this partition count, or every task would write a file to each.
FILES_PER_TASK = 16

# Approximate maximum rows per task, and the cost of opening a file expressed in rows.
ROWS_PER_TASK = 1_000_000
ROWS_PER_OPENING = 10_000

# Above this ratio of existing to incoming rows, unmatched rows are worth copying without a shuffle.
COPY_RATIO = 4

# File renames are atomic, but on a local file system they overwrite an existing destination.
_COMMIT_LOCK = threading.Lock()


@dataclass(frozen=True)
class Table:
    """A table in a warehouse layer, optionally partitioned by a non-null integer column.

    A ``wide`` table is written without Parquet dictionary encoding, which nearly doubles the write
    time when there are hundreds of columns.
    """

    layer: str
    name: str
    partition_by: str | None = None
    wide: bool = False

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


class Snapshot:
    """The tables as of one commit. DataFrames read from it are not affected by later loads."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        latest = files.last_name(spark, f"{root}/_commits/*.json")
        record = (
            json.loads(files.read_text(spark, f"{root}/_commits/{latest}"))
            if latest
            else {}
        )
        self.number: int = record.get("number", 0)
        self.tables: dict[str, dict] = record.get("tables", {})
        self.notes: dict[str, dict] = record.get("notes", {})

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return str(table) in self.tables

    def partitions(self, table: Table) -> list[int]:
        """Return the sorted partition values, or an empty list if the table does not exist."""
        return sorted(map(int, self._folders(table)))

    def versions(self, table: Table) -> dict[str, str]:
        """Return each partition's version ID, which changes whenever the partition is written."""
        return {
            value: _version(folder) for value, folder in self._folders(table).items()
        }

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to the given ``partitions``."""
        if not self.has(table):
            raise LookupError(f"{table} has not been loaded into {self.root}")
        schema = StructType.fromJson(self.tables[str(table)]["schema"])
        paths = [
            f"{self.location(table)}/{path}" for path in self._paths(table, partitions)
        ]
        if not paths:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema)
        if table.partition_by:
            reader = reader.option("basePath", self.location(table))
        return reader.parquet(*paths).selectExpr(*map(quoted, schema.names))

    def in_session(self, spark: SparkSession) -> "Snapshot":
        """Return a copy of this snapshot whose queries use another session's configuration."""
        snapshot = copy(self)
        snapshot.spark = spark
        return snapshot

    def location(self, table: Table) -> str:
        """Return the base path that contains all versions of the table."""
        return f"{self.root}/{table.layer}/{table.name}"

    def stored_tables(self) -> list[Table]:
        """Return all tables, sorted by name."""
        entries = sorted(self.tables.items())
        return [
            Table(*name.split("."), entry["partition_by"]) for name, entry in entries
        ]

    def _folders(self, table: Table) -> dict[str, str]:
        entry = self.tables.get(str(table), {})
        if entry and entry["partition_by"] != table.partition_by:
            raise LayoutError(
                f"{table} is stored in another layout; load it into a new warehouse"
            )
        return entry.get("folders", {})

    def _paths(self, table: Table, partitions: Collection[int] | None) -> list[str]:
        """Return partition paths, using the version folder if all its partitions are selected.

        This keeps the path list short; a long one makes Spark run a separate file listing job.
        """
        folders = self._folders(table).items()
        paths = [
            path
            for value, path in folders
            if partitions is None or int(value) in partitions
        ]
        counts = Counter(map(_version, paths))
        written_counts = self.tables[str(table)].get("parts", {})
        complete = {
            version
            for version in counts
            if counts[version] == written_counts.get(version)
        }
        return sorted(
            complete | {path for path in paths if _version(path) not in complete}
        )


class Load(Snapshot):
    """A transaction whose writes are committed atomically. A load reads its own writes.

    Its methods may be called from multiple threads, for different tables or partitions.
    """

    def __init__(self, spark: SparkSession, root: str, scratch: str) -> None:
        super().__init__(spark, root)
        self.scratch = scratch
        self._tables_before, self._notes_before = dict(self.tables), dict(self.notes)
        self._used: set[str] = set()
        self._lock = threading.Lock()

    def has(self, table: Table) -> bool:
        """Return whether the table exists, and track it for conflict detection at commit time."""
        self._used.add(str(table))
        return super().has(table)

    def materialize(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize ``df`` for reuse until the load ends."""
        return materialize(df, self.scratch, partition_by)

    def create_if_missing(self, table: Table, like: DataFrame) -> None:
        """Create an empty partitioned table with the schema of ``like`` if it does not exist."""
        if not self.has(table):
            self._record(table, like, written={}, replaced=())

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        if table.partition_by:
            written = self._write_partitioned(table, df)
        else:
            written = {WHOLE: self._write(table, df)}
        self._record(table, df, written, replaced=self._folders(table))

    def replace_partitions(
        self, table: Table, df: DataFrame, values: Collection[int]
    ) -> None:
        """Overwrite the partitions in ``values`` with ``df``. All its rows must belong to them."""
        if len(values) == 1:
            # Spark would sort the rows by a partition column even if it has a single value.
            (value,) = values
            data_df = df.drop(table.partition_by)
            written = {
                str(value): self._write(
                    table, data_df, f"/{table.partition_by}={value}"
                )
            }
        else:
            written = self._write_partitioned(table, df)
        self._record(table, df, written, replaced=[str(value) for value in values])

    def replace_from(self, table: Table, df: DataFrame, min_value: int) -> None:
        """Overwrite all partitions at or above ``min_value`` with the matching rows of ``df``."""
        written = self._write_partitioned(
            table, df.filter(df[table.partition_by] >= min_value)
        )
        replaced = [value for value in self._folders(table) if int(value) >= min_value]
        self._record(table, df, written, replaced)

    def merge(
        self,
        table: Table,
        source_df: DataFrame,
        resolve_conflicts: Callable[[DataFrame], DataFrame],
        keys: Sequence[str] = (),
    ) -> list[int]:
        """Merge rows into a partitioned table and return the affected partitions.

        Only those are read and rewritten. ``resolve_conflicts`` takes the source rows plus existing
        rows with matching ``keys`` and returns the rows to keep. Unmatched rows are copied as is.
        """
        partitions = partition_values(source_df, table.partition_by)
        unmatched = None
        if self._holds_any(table, partitions):
            target_df = self.read(table, partitions)
            matched, unmatched = split_by_keys(
                target_df, source_df, keys or [table.partition_by]
            )
            source_df = source_df.unionByName(matched)
        self._rewrite(table, partitions, resolve_conflicts(source_df), unmatched)
        return partitions

    def upsert(
        self,
        table: Table,
        source_df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column],
    ) -> list[int]:
        """Upsert on ``keys``, keeping the source or existing row that ranks first by ``order_by``.

        The keys must determine the partition. Only partitions with source rows are rewritten, using
        one shuffle and one sort. Return the affected partitions.
        """
        column, unmatched = table.partition_by, None
        sizes = partition_sizes(source_df, column)
        target_sizes: Counter[int] = Counter()
        if self._holds_any(table, sizes):
            target_df = self.read(table, sizes)
            keys_df = source_df.select(*keys)
            target_sizes = partition_sizes(target_df, column)
            if target_sizes.total() > COPY_RATIO * sizes.total() and fits_broadcast(
                keys_df, sizes.total()
            ):
                target_df, unmatched = split_by_join(target_df, broadcast(keys_df))
            source_df = source_df.unionByName(target_df)
        shuffle_sizes = sizes + target_sizes if unmatched is None else sizes
        repartitioned_df, window_keys = repartition_by_size(
            source_df, column, shuffle_sizes, keys
        )
        rank = row_number().over(Window.partitionBy(*window_keys).orderBy(*order_by))
        deduped = repartitioned_df.withColumn("__rank", rank).filter("__rank = 1")
        deduped = deduped.select(*map(quoted, source_df.columns))
        self.replace_partitions(
            table,
            deduped if unmatched is None else unmatched.unionByName(deduped),
            sizes,
        )
        return sorted(sizes)

    def replace_rows(
        self,
        table: Table,
        deletes_df: DataFrame,
        keys: Sequence[str],
        inserts_df: DataFrame,
    ) -> list[int]:
        """Delete the rows that match ``deletes_df`` on ``keys``, then insert ``inserts_df``.

        The partitions present in ``deletes_df`` are rewritten and returned. They must include the
        partitions of all inserted rows.
        """
        partitions = partition_values(deletes_df, table.partition_by)
        unmatched = None
        if self._holds_any(table, partitions):
            _, unmatched = split_by_keys(self.read(table, partitions), deletes_df, keys)
        self._rewrite(table, partitions, inserts_df, unmatched)
        return partitions

    def drop(self, table: Table) -> None:
        """Drop the table as of this commit, without deleting its files."""
        if self.has(table):
            del self.tables[str(table)]

    def _holds_any(self, table: Table, values: Collection[int]) -> bool:
        return self.has(table) and not set(values).isdisjoint(self.partitions(table))

    def _rewrite(
        self,
        table: Table,
        values: Collection[int],
        new: DataFrame,
        copied: DataFrame | None,
    ) -> None:
        if len(values) > FILES_PER_TASK:
            cores = self.spark.sparkContext.defaultParallelism
            new = new.repartitionByRange(
                cores, table.partition_by, xxhash64(*new.columns)
            )
        self.replace_partitions(
            table, new if copied is None else copied.unionByName(new), values
        )

    def _write(self, table: Table, df: DataFrame, subfolder: str = "") -> str:
        folder = f"{_new_version()}{subfolder}"
        writer = df.write.option("parquet.enable.dictionary", not table.wide)
        writer.parquet(f"{self.location(table)}/{folder}")
        return folder

    def _write_partitioned(self, table: Table, df: DataFrame) -> dict[str, str]:
        version = _new_version()
        prefix = f"{table.partition_by}="
        write_partitioned(df, f"{self.location(table)}/{version}", table.partition_by)
        names = files.list_file_names(self.spark, f"{self.location(table)}/{version}")
        return {
            n.removeprefix(prefix): f"{version}/{n}"
            for n in names
            if n.startswith(prefix)
        }

    def _record(
        self,
        table: Table,
        df: DataFrame,
        written: dict[str, str],
        replaced: Collection[str],
    ) -> None:
        # Partition discovery would fill such a column from the version=<id> folder name.
        if table.partition_by and "version" in map(str.lower, df.columns):
            raise LayoutError(
                f"{table} is partitioned, and cannot have a column named version"
            )
        logger.info("Wrote %s", table)
        with self._lock:
            retained = {
                key: path
                for key, path in self._folders(table).items()
                if key not in replaced
            }
            counts = self.tables.get(str(table), {}).get("parts", {})
            counts = {
                version: counts.get(version)
                for version in map(_version, retained.values())
            }
            self._used.add(str(table))
            self.tables[str(table)] = {
                "partition_by": table.partition_by,
                "folders": retained | written,
                "parts": counts | dict(Counter(map(_version, written.values()))),
                "schema": df.schema.toNullable().jsonValue(),
            }

    def on_top_of(self, latest: Snapshot) -> dict | None:
        """Build the commit record that follows ``latest``, or return None if nothing changed."""
        if self.tables == self._tables_before and self.notes == self._notes_before:
            return None
        for name in self._used:
            if latest.tables.get(name) != self._tables_before.get(name):
                raise ConcurrentLoadError(f"{name} was changed by another load")
        theirs = {
            name: entry
            for name, entry in latest.tables.items()
            if name not in self._used
        }
        ours = {
            name: entry for name, entry in self.tables.items() if name in self._used
        }
        notes = {
            k: note
            for k, note in self.notes.items()
            if note != self._notes_before.get(k)
        }
        return {
            "number": latest.number + 1,
            "notes": latest.notes | notes,
            "tables": theirs | ours,
        }


class Warehouse:
    """The raw, stage and mart layers stored under ``root``.

    If a ``catalog`` is given, the raw, stage and mart schemas are created in it if missing, and
    every commit updates their table locations for SQL readers.
    """

    def __init__(
        self, spark: SparkSession, root: str, catalog: SparkCatalog | None = None
    ) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.catalog = catalog
        self._registered: dict[str, dict] = {}
        self._catalog_lock = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder, kept until application exit."""
        return cls(spark, create_scratch_folder(spark))

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, for consistent reads across tables."""
        return Snapshot(self.spark, self.root)

    def read(self, table: Table) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(table)

    @contextmanager
    def load(self) -> Iterator[Load]:
        """Start a load and commit it when the block exits, unless an exception is raised."""
        with temporary_folder(self.spark) as scratch:
            load = Load(self.spark, self.root, scratch)
            yield load
            self.commit(load)

    def commit(self, load: Load) -> None:
        """Commit a load. Loads that use different tables may run concurrently."""
        with _COMMIT_LOCK:
            while record := load.on_top_of(self.snapshot()):
                name = _record_name(record["number"])
                if files.create_text_file_atomically(
                    self.spark, f"{self.root}/_commits", name, json.dumps(record)
                ):
                    logger.info("Committed load %d in %s", record["number"], self.root)
                    break
        if self.catalog:
            self.register_tables()

    def register_tables(self) -> None:
        """Sync the catalog with the latest commit, e.g. in a new session without a metastore."""
        with self._catalog_lock:
            if not self._registered:
                self.catalog.create_schemas(LAYERS, self.root)
            snapshot = self.snapshot()
            map_concurrently(
                self.spark, partial(self._register, snapshot), snapshot.stored_tables()
            )

    def _register(self, snapshot: Snapshot, table: Table) -> None:
        entry = snapshot.tables[str(table)]
        previous = self._registered.get(str(table), {})
        if entry != previous:
            self.catalog.point_table(
                table.layer,
                table.name,
                StructType.fromJson(entry["schema"]),
                snapshot.location(table),
                entry["folders"],
                table.partition_by,
                in_place=set(previous.get("folders", {}).values()),
            )
            self._registered[str(table)] = entry

    def unused_paths(self) -> list[str]:
        """List old commit records and unreferenced version folders for retention cleanup.

        The folders come from overwritten data and failed loads, but also from loads still running.
        """
        snapshot = self.snapshot()
        log_dir = f"{self.root}/_commits"
        records = files.list_file_names(self.spark, log_dir) if snapshot.number else []
        unused = [
            f"{log_dir}/{name}"
            for name in records
            if name < _record_name(snapshot.number)
        ]
        for table in snapshot.stored_tables():
            location = snapshot.location(table)
            active_versions = set(snapshot.versions(table).values())
            names = files.list_file_names(self.spark, location)
            unused += [
                f"{location}/{name}" for name in names if name not in active_versions
            ]
        return unused


def partition_values(df: DataFrame, column: str) -> list[int]:
    """Return the sorted distinct values of a partition column, such as years or months."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def partition_sizes(df: DataFrame, column: str) -> Counter[int]:
    """Return the row count for each value of a partition column."""
    return Counter(dict(df.groupBy(column).count().collect()))


def repartition_by_size(
    df: DataFrame, column: str, sizes: Mapping[int, int], keys: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Repartition into balanced tasks of bounded size, with as few as possible per table partition.

    ``sizes`` gives the approximate row count for each value of ``column``. Rows with equal ``keys``
    in a table partition are colocated. Also return the window keys, including helper columns, that
    group these rows without another shuffle and leave them sorted by table partition.
    """
    spark, values = df.sparkSession, sorted(sizes)
    offsets = list(
        accumulate((sizes[value] + ROWS_PER_OPENING for value in values), initial=0)
    )
    total = max(offsets[-1], 1)
    cores = spark.sparkContext.defaultParallelism
    num_tasks = min(
        cores * ceil(total / ROWS_PER_TASK / cores), ceil(total / ROWS_PER_OPENING)
    )
    ranges = [(value, offset, sizes[value]) for value, offset in zip(values, offsets)]
    ranges = create_local_df(spark, ranges, "__value long, __start long, __rows long")
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    task_id = expr(
        f"int((__start + pmod({key_hash}, __rows)) DIV {ceil(total / num_tasks)})"
    )
    repartitioned_df = (
        df.join(broadcast(ranges), col(column) == col("__value"), "left")
        .select(*map(quoted, df.columns), task_id.alias("__task"))
        .repartitionById(num_tasks, "__task")
    )
    # A nearly unique numeric sort key avoids most string comparisons during the sort.
    order = expr(
        f"shiftleft(bigint({quoted(column)}), 32) + shiftrightunsigned({key_hash}, 32)"
    )
    return repartitioned_df.withColumn("__order", order), [
        "__order",
        "__task",
        *map(quoted, keys),
    ]


def _record_name(number: int) -> str:
    return f"{number:010}.json"


def _version(folder: str) -> str:
    return folder.partition("/")[0]


def _new_version() -> str:
    return f"version=v{uuid.uuid4().hex}"
