"""Helpers for building small test inputs and collecting results as Python values."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from textwrap import dedent

from pyspark.sql import DataFrame, SparkSession

from tallymart.sources.tables import REPORT_SCHEMA
from tallymart.sources.warehouse import Snapshot, Table
from tallymart.sources.yearly import YearlyFolder

SERIES_SCHEMA = "country_region string, province_state string, days array<date>, totals array<bigint>"


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df``, or only the given columns, as tuples sorted with nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(v is not None, v) for v in row]
    )


def write_text(path: Path, text: str) -> str:
    """Dedent ``text``, write it to a file and return the file's path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(dedent(text).lstrip("\n"), encoding="utf-8")
    return str(path)


def make_yearly_folder(
    spark: SparkSession, folder: Path, csv_by_year: Mapping[int, str]
) -> YearlyFolder:
    """Write one CSV file per year and return the folder as a ``YearlyFolder``."""
    for year, text in csv_by_year.items():
        write_text(folder / f"raw_{year}.csv", text)
    return YearlyFolder(spark, str(folder))


def make_series_df(
    spark: SparkSession, totals_by_province: Mapping[str, Mapping[date, int]]
) -> DataFrame:
    """Build a DataFrame with one time series per province of a single country."""
    records = [
        ("Ardel", province, list(series), list(series.values()))
        for province, series in totals_by_province.items()
    ]
    return spark.createDataFrame(records, SERIES_SCHEMA)


def make_reports_df(spark: SparkSession, reports: Iterable[tuple]) -> DataFrame:
    """Build one country's reports from ``(id, province, day, deaths, issued_at)`` tuples."""
    records = [
        (
            report_id,
            "Ardel",
            province,
            day and date.fromisoformat(day),
            None,
            deaths,
            datetime.fromisoformat(issued_at),
        )
        for report_id, province, day, deaths, issued_at in reports
    ]
    return spark.createDataFrame(records, REPORT_SCHEMA).coalesce(1)


def get_changed_partitions(
    before: Snapshot, after: Snapshot, table: Table
) -> list[int]:
    """Return the partitions of a table that were written or dropped between two snapshots."""
    changed = before.versions(table).items() ^ after.versions(table).items()
    return sorted({int(partition) for partition, _ in changed})


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL config value, restoring it on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)
