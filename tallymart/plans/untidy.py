"""Ingest delimited files into the raw layer as is, tolerating malformed headers and rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.names import checked_identifier
from tallymart.operators.untidy import (
    compute_column_stats,
    normalize_ragged_rows,
    parse_header_columns,
)
from tallymart.sources.warehouse import Snapshot, Table, Warehouse


@dataclass(frozen=True)
class UntidyFiles:
    """A set of files with arbitrary headers, stored in three tables prefixed with ``name``."""

    name: str

    def __post_init__(self) -> None:
        checked_identifier(self.name)

    @property
    def columns(self) -> Table:
        """The table of each file's header fields and their normalized column names."""
        return Table("raw", f"{self.name}_columns")

    @property
    def rows(self) -> Table:
        """The table of data rows, each with one field per column of its file."""
        return Table("raw", f"{self.name}_rows")

    @property
    def ragged_lines(self) -> Table:
        """The table holding the full text of lines whose field count differs from the header's."""
        return Table("stage", f"{self.name}_ragged_lines")

    def load(
        self, warehouse: Warehouse, lines: DataFrame, separator: str = ","
    ) -> None:
        """Parse ``lines`` and overwrite all three tables."""
        with warehouse.load() as load:
            load.replace(self.columns, parse_header_columns(lines, separator))
            load.replace(
                self.rows,
                normalize_ragged_rows(lines, load.read(self.columns), separator),
            )
            ragged = (
                load.read(self.rows).filter("ragged_line IS NOT NULL").drop("fields")
            )
            load.replace(
                self.ragged_lines, ragged.withColumnRenamed("ragged_line", "line_text")
            )

    def read_file(self, snapshot: Snapshot, file_path: str) -> DataFrame:
        """Return one file's rows as string columns, using its stored column names."""
        file_filter = F.col("file_path") == file_path
        columns = (
            snapshot.read(self.columns).filter(file_filter).orderBy("ordinal").collect()
        )
        if not columns:
            raise LookupError(f"{self.columns} has no file {file_path}")
        fields = [
            F.col("fields")[col.ordinal - 1].alias(col.column_name) for col in columns
        ]
        return snapshot.read(self.rows).filter(file_filter).select(*fields)

    def accounts(self, snapshot: Snapshot) -> DataFrame:
        """Return row and field counts for each column of each file."""
        return compute_column_stats(
            snapshot.read(self.columns), snapshot.read(self.rows)
        )
