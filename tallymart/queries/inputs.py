"""Spark readers and reference SQL fragments shared by most queries."""

from collections.abc import Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymart.plans.totals import FileTotals, WarehouseTotals, Totals
from tallymart.sources.yearly import WideTable, YearlyFolder

# A query's source of totals: a data directory of yearly files, or the warehouse layers.
type Source = str | WarehouseTotals


def read_totals(spark: SparkSession, source: Source) -> Totals:
    """Read all totals from a source."""
    if isinstance(source, WarehouseTotals):
        return source
    return FileTotals(read_years(spark, source))


def read_totals_for_period(
    spark: SparkSession, source: Source, first_day: date, last_day: date
) -> Totals:
    """Read the totals needed to compute a period's increments, excluding any after ``last_day``."""
    if isinstance(source, WarehouseTotals):
        return replace(source, first_day=first_day, last_day=last_day)
    return FileTotals(YearlyFolder(spark, source).read_until(last_day))


def read_years(spark: SparkSession, data_dir: str) -> list[WideTable]:
    """Read all yearly files in a data directory."""
    return YearlyFolder(spark, data_dir).read_all()


def read_redelivery(spark: SparkSession, data_dir: str, year: int) -> WideTable:
    """Read the corrected file that was resent for a year."""
    return YearlyFolder(spark, data_dir).read_file(f"resent_{year}.parquet", year)


def build_series(tables: Iterable[WideTable]) -> DataFrame:
    """Build each place's full time series of totals."""
    return FileTotals(list(tables)).series()


def build_monthly_counts(tables: Iterable[WideTable]) -> DataFrame:
    """Build each place's month-end totals and monthly counts, keyed as in the source files."""
    return FileTotals(list(tables)).keyed_months()


YEARS = (2020, 2021, 2022, 2023)
YEAR_TABLES = tuple(f"raw_{year}" for year in YEARS)

PLACE_SQL = "country_region, province_state"
CLEAN_PLACE_SQL = """
    nullif(trim(country_region, ' '), '') AS country_region,
    nullif(trim(province_state, ' '), '') AS province_state
"""
COUNT_SQL = "CASE WHEN regexp_full_match(raw_value, ' *[0-9]{1,12} *') THEN raw_value::BIGINT END"
REJECTION_SQL = """CASE
    WHEN regexp_full_match(raw_value, ' *-[0-9]+ *') THEN 'negative'
    WHEN regexp_full_match(raw_value, ' *[0-9]{13,} *') THEN 'too_long'
    ELSE 'not_a_count'
END"""


def same_place_sql(left: str, right: str) -> str:
    """Build a null-safe join condition on the place keys of two relations."""
    keys = PLACE_SQL.split(", ")
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in keys
    )


def increments_sql(totals: str, series: str = PLACE_SQL) -> str:
    """Build a SELECT that adds the previous total, increment and period columns to ``totals``."""
    return f"""
    SELECT *,
        year(obs_date)::INT AS year,
        month(obs_date)::INT AS month,
        date_trunc('week', obs_date)::DATE AS week_start,
        lag(obs_date) OVER history AS previous_date,
        lag(value) OVER history AS previous_value,
        value - coalesce(lag(value) OVER history, 0) AS new_count
    FROM {totals}
    WINDOW history AS (PARTITION BY {series} ORDER BY obs_date)
    """


def yearly_sql(tables: Iterable[str] = YEAR_TABLES) -> str:
    """Build a WITH clause that defines ``cells``, ``stage``, ``totals`` and ``increments``."""
    unpivoted = " UNION ALL ".join(
        f"""SELECT '{table}.csv' AS source_file, *
        FROM {table} UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS('^date_')))"""
        for table in tables
    )
    return f"""
    WITH cells AS (
        SELECT source_file, {CLEAN_PLACE_SQL}, raw_value, {COUNT_SQL} AS number,
            replace(column_name[6:], '_', '/') AS header,
            strptime(column_name, 'date_%m_%d_%y')::DATE AS obs_date,
            2000 + column_name[-2:]::INT AS source_year,
            coalesce(trim(raw_value, ' '), '') = '' AS blank
        FROM ({unpivoted})
    ),
    stage AS (
        SELECT {PLACE_SQL}, obs_date, max(number) AS value, source_year FROM cells GROUP BY ALL
    ),
    totals AS (SELECT {PLACE_SQL}, obs_date, value FROM stage WHERE value IS NOT NULL),
    increments AS ({increments_sql("totals")})
    """


YEARLY_SQL = yearly_sql()

# Additional CTEs: the deduplicated messages, and the latest valid report per place and day.
REPORTS_SQL = f"""
    messages AS (
        SELECT DISTINCT report_id, {CLEAN_PLACE_SQL}, obs_date, cases, deaths, reported_at
        FROM daily_reports
    ),
    standing AS (
        SELECT {PLACE_SQL}, obs_date, deaths AS value, report_id, reported_at
        FROM messages
        WHERE obs_date IS NOT NULL AND deaths >= 0
        QUALIFY 1 = row_number() OVER (
            PARTITION BY {PLACE_SQL}, obs_date ORDER BY reported_at DESC, report_id DESC
        )
    )
"""


def merged_sql(yearly_ctes: str) -> str:
    """Extend a :func:`yearly_sql` clause with the totals before and after applying reports."""
    return f"""{yearly_ctes}, {REPORTS_SQL},
    merged AS (
        SELECT {PLACE_SQL}, obs_date, max(filed) AS old_value,
            coalesce(max(reported), max(filed)) AS value
        FROM (
            SELECT {PLACE_SQL}, obs_date, value AS filed, NULL AS reported FROM totals
            UNION ALL
            SELECT {PLACE_SQL}, obs_date, NULL, value FROM standing
        )
        GROUP BY ALL
    )
    """


MERGED_SQL = merged_sql(YEARLY_SQL)
