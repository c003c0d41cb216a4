"""Yearly wide-format files: one row per place, one column per day, running totals as strings."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from tallymart.errors import LayoutError
from tallymart.files import list_file_names
from tallymart.functions.dates import (
    FILE_HEADER_FORMAT,
    TABLE_HEADER_FORMAT,
    DateFormat,
)
from tallymart.functions.names import PLACE_COLUMNS, quoted, to_snake_case
from tallymart.session import map_concurrently
from tallymart.sources.delimited import (
    RAGGED_LINE,
    CsvFormat,
    read_csv_with_ragged_lines,
)

YEARLY_CSV = CsvFormat(separator=";")
YEARLY_NAME = re.compile(r"raw_([0-9]{4})\.(csv|parquet)")


@dataclass(frozen=True)
class WideTable:
    """One year of source data and its column metadata.

    ``lines`` has one row per source line, and may flag malformed ones in ``ragged_line``.
    ``keys`` maps each key column name to its header, and ``days`` maps each date to its header,
    both in column order. ``columnar`` indicates whether the source supports column pruning.
    """

    lines: DataFrame
    source_file: str
    year: int
    keys: Mapping[str, str]
    days: Mapping[date, str]
    date_format: DateFormat
    columnar: bool

    @classmethod
    def classify(
        cls,
        df: DataFrame,
        source_file: str,
        year: int,
        date_fmt: DateFormat,
        columnar: bool,
    ) -> Self:
        """Classify headers that parse as dates as date columns, and all others as key columns."""
        parsed = {
            header: date_fmt.parse(header)
            for header in df.columns
            if header != RAGGED_LINE
        }
        keys = {
            to_snake_case(header): header for header, day in parsed.items() if not day
        }
        days = {day: header for header, day in parsed.items() if day}
        if not keys or not days:
            raise LayoutError(
                f"{source_file} has {len(keys)} key and {len(days)} date columns, and needs both. "
                f"Check the separator and the date format {date_fmt.pattern}."
            )
        if len(keys) + len(days) < len(parsed):
            raise LayoutError(f"{source_file} has two headers for one key or one day")
        out_of_range = [header for day, header in days.items() if day.year != year]
        if out_of_range:
            raise LayoutError(
                f"{source_file} has dates outside {year}, such as {out_of_range[0]}"
            )
        return cls(df, source_file, year, keys, days, date_fmt, columnar)

    @cached_property
    def frame(self) -> DataFrame:
        """The well-formed rows. Ragged lines may have totals shifted into the wrong date column."""
        if RAGGED_LINE not in self.lines.columns:
            return self.lines
        return self.lines.filter(isnull(RAGGED_LINE)).drop(RAGGED_LINE)

    def key_columns(self) -> list[str]:
        """Return SQL expressions that alias the raw key columns to their normalized names."""
        return [
            f"{quoted(header)} AS {quoted(name)}" for name, header in self.keys.items()
        ]

    def cells(self) -> str:
        """Return a SQL array expression of the raw date column values, in column order."""
        return f"array({', '.join(map(quoted, self.days.values()))})"

    def months(self, at_a_time: int = 1) -> list[dict[date, str]]:
        """Split ``days`` into groups of ``at_a_time`` calendar months."""
        groups: dict[int, dict[date, str]] = {}
        for day, header in self.days.items():
            groups.setdefault((day.month - 1) // at_a_time, {})[day] = header
        return list(groups.values())

    def scans(self) -> list[Self]:
        """Split the table into groups of date columns that can be scanned efficiently.

        Whole-stage codegen applies to scans of up to 100 columns and decodes only the values it
        needs. Columnar sources are therefore scanned by quarter; text sources are read in one pass.
        """
        if not self.columnar:
            return [self]
        return [replace(self, days=days) for days in self.months(at_a_time=3)]

    def until(self, end_date: date) -> Self:
        """Prune the date columns after ``end_date`` so that they are never read.

        Spark cannot turn a filter on the unpivoted date into column pruning by itself.
        """
        return replace(
            self, days={day: h for day, h in self.days.items() if day <= end_date}
        )

    def with_origin(self) -> DataFrame:
        """Return all source rows with ``source_file`` and ``source_year`` lineage columns added."""
        lineage = {"source_file": lit(self.source_file), "source_year": lit(self.year)}
        return self.lines.withColumns(lineage)


@dataclass(frozen=True)
class YearlyFolder:
    """A folder of ``raw_<year>.csv`` files, or of ``raw_<year>.parquet`` copies of them.

    Either may be a single file or a folder of part files. Each year is scanned separately, because
    a combined scan would apply one year's date headers to the totals of all years.
    """

    spark: SparkSession
    path: str
    csv_format: CsvFormat = YEARLY_CSV
    csv_dates: DateFormat = FILE_HEADER_FORMAT

    @cached_property
    def _names(self) -> dict[int, str]:
        matches = list(
            filter(
                None, map(YEARLY_NAME.fullmatch, list_file_names(self.spark, self.path))
            )
        )
        names = {int(match[1]): match[0] for match in matches}
        if not names:
            raise FileNotFoundError(
                f"{self.path} holds no raw_<year>.csv or raw_<year>.parquet"
            )
        if len(names) < len(matches):
            raise LayoutError(f"{self.path} holds a year both as CSV and as Parquet")
        return names

    @property
    def years(self) -> list[int]:
        """The available years in ascending order, determined without opening any file."""
        return sorted(self._names)

    def read(self, year: int) -> WideTable:
        """Read the source file for one year."""
        if year not in self._names:
            raise FileNotFoundError(f"{self.path} holds no file for {year}")
        return self.read_file(self._names[year], year)

    def read_file(self, name: str, year: int) -> WideTable:
        """Read a source file with any name, such as a corrected file."""
        path = f"{self.path}/{name}"
        if name.endswith(".parquet"):
            df = self.spark.read.parquet(path)
            csv_name = f"{name.removesuffix('.parquet')}.csv"
            return WideTable.classify(
                df, csv_name, year, TABLE_HEADER_FORMAT, columnar=True
            )
        df = read_csv_with_ragged_lines(self.spark, path, self.csv_format)
        return WideTable.classify(df, name, year, self.csv_dates, columnar=False)

    def read_all(self, years: Iterable[int] | None = None) -> list[WideTable]:
        """Read the source files for ``years``, defaulting to all available years."""
        selected_years = self.years if years is None else sorted(set(years))
        return map_concurrently(self.spark, self.read, selected_years)

    def read_until(self, end_date: date) -> list[WideTable]:
        """Read the data up to and including ``end_date``, skipping files for later years.

        If ``end_date`` precedes all dates, return the first year's table with no rows.
        """
        tables = self.read_all(year for year in self.years if year <= end_date.year)
        if pruned := [
            table.until(end_date) for table in tables if min(table.days) <= end_date
        ]:
            return pruned
        first = self.read(self.years[0])
        return [replace(first, lines=first.lines.filter("false"))]


def shared_keys(tables: Sequence[WideTable]) -> list[str]:
    """Return the key columns, which must be the same in all tables, ignoring order."""
    if len({frozenset(table.keys) for table in tables}) > 1:
        raise LayoutError("The yearly files do not all have the same key columns")
    return list(tables[0].keys)


def require_place_keys(tables: Sequence[WideTable]) -> Sequence[WideTable]:
    """Validate that the key columns are exactly country and province, and return ``tables``."""
    if set(keys := shared_keys(tables)) != set(PLACE_COLUMNS):
        raise LayoutError(
            f"The yearly files have keys {keys}, not {list(PLACE_COLUMNS)}"
        )
    return tables


def calendar_span(tables: Iterable[WideTable]) -> tuple[date, date]:
    """Return the earliest and latest dates across the tables' date columns."""
    days = [day for table in tables for day in table.days]
    return min(days), max(days)
