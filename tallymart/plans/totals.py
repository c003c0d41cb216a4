"""Sources of cumulative totals for analyses: yearly files or the warehouse layers.

Files may identify places by any key columns. Totals are always deduplicated on the full key. The
keys after the country are then combined into one name for analyses, so distinct places never merge.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, year

from tallymart.functions.dates import date_to_month_key
from tallymart.functions.names import standardize_place_columns
from tallymart.operators.marts import build_place_mart
from tallymart.operators.reshape import (
    long_rows_to_blocks,
    build_month_blocks,
    parse_month_counts,
    extract_month_ends,
)
from tallymart.operators.series import accumulate_across_years, build_place_series
from tallymart.plans.layout import Measure
from tallymart.plans.marts import read_month_ends_before
from tallymart.plans.stage import read_current_totals, stage_keys
from tallymart.sources.warehouse import Snapshot
from tallymart.sources.yearly import WideTable, calendar_span, shared_keys


class Totals(ABC):
    """Cumulative totals by place and day."""

    @property
    @abstractmethod
    def keys(self) -> list[str]:
        """The key columns that identify a place in the source files."""

    @abstractmethod
    def calendar(self) -> tuple[date, date]:
        """Return the date range as ``(first_day, last_day)``."""

    @abstractmethod
    def keyed_blocks(self) -> DataFrame:
        """Return the month blocks, keyed by :attr:`keys`."""

    @abstractmethod
    def keyed_months(self) -> DataFrame:
        """Return month-end totals and monthly counts, keyed by :attr:`keys`."""

    def blocks(self) -> DataFrame:
        """Return each place's totals, one row per month."""
        return standardize_place_columns(self.keyed_blocks(), self.keys)

    def months(self) -> DataFrame:
        """Return each place's month-end totals and monthly counts."""
        return standardize_place_columns(self.keyed_months(), self.keys)

    def series(self) -> DataFrame:
        """Return each place's full time series of totals."""
        return build_place_series(self.blocks())

    def years(self) -> range:
        """Return the years spanned by :meth:`calendar`."""
        first_day, last_day = self.calendar()
        return range(first_day.year, last_day.year + 1)


@dataclass(frozen=True)
class FileTotals(Totals):
    """Totals read directly from yearly files."""

    tables: Sequence[WideTable]

    @property
    def keys(self) -> list[str]:
        return shared_keys(self.tables)

    def calendar(self) -> tuple[date, date]:
        return calendar_span(self.tables)

    def keyed_blocks(self) -> DataFrame:
        keys = self.keys
        return build_month_blocks(parse_month_counts(self.tables), keys)

    def keyed_months(self) -> DataFrame:
        keys = self.keys
        return build_place_mart(extract_month_ends(self.tables, keys), keys)


@dataclass(frozen=True)
class WarehouseTotals(Totals):
    """Totals read from a warehouse, including all reloads and reports; no source file is read.

    Blocks and series can be restricted to a date range, which prunes the stage table to those
    months. Earlier data is reduced to each year's last total, taken from the place mart, so that
    increments within the range are unaffected.
    """

    snapshot: Snapshot
    measure: Measure
    first_day: date = date.min
    last_day: date = date.max

    @property
    def keys(self) -> list[str]:
        return stage_keys(self.snapshot.read(self.measure.stage, []))

    def calendar(self) -> tuple[date, date]:
        totals = read_current_totals(self.snapshot, self.measure)
        first_day, last_day = totals.agg(F.min("obs_date"), F.max("obs_date")).first()
        if first_day is None:
            raise LookupError(f"{self.measure.stage} holds no total")
        return first_day, last_day

    def keyed_blocks(self) -> DataFrame:
        df = read_current_totals(self.snapshot, self.measure)
        keys = self.keys
        month_range = date_to_month_key(self.first_day), date_to_month_key(
            self.last_day
        )
        df = df.filter(
            col("obs_month").between(*month_range) & (df.obs_date <= self.last_day)
        )
        if self.first_day > date.min:
            prior_month_ends = read_month_ends_before(
                self.snapshot, self.measure, month_range[0]
            )
            latest_per_year = prior_month_ends.groupBy(
                *keys, year("level_date").alias("source_year")
            ).agg(
                F.max("level_date").alias("obs_date"),
                max_by("level_end", "level_date").alias("value"),
            )
            df = df.drop("obs_month").unionByName(latest_per_year)
        return long_rows_to_blocks(df, keys)

    def keyed_months(self) -> DataFrame:
        month_ends = read_month_ends_before(
            self.snapshot, self.measure, date_to_month_key(date.max) + 1
        )
        return build_place_mart(month_ends, self.keys, self.measure.restart_yearly)

    def series(self) -> DataFrame:
        """Return each place's series, cumulative across years even if stored totals reset."""
        series = super().series()
        return (
            accumulate_across_years(series) if self.measure.restart_yearly else series
        )
