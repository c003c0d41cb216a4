"""Queries on the content, timeliness and consistency of the daily reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymart.functions.names import with_clean_place
from tallymart.operators import reports
from tallymart.plans.totals import FileTotals
from tallymart.queries.inputs import (
    PLACE_SQL,
    REPORTS_SQL,
    YEARLY_SQL,
    read_years,
    same_place_sql,
)
from tallymart.sources.tables import read_table
from tallymart.sources.yearly import require_place_keys

CUTOFFS = (date(2023, 4, 1), date(2023, 5, 1), date(2023, 6, 1), date(2023, 7, 1))

CASE_FATALITY_AS_OF_SQL = f"""
    WITH {REPORTS_SQL},
    cutoffs AS (SELECT unnest({[str(cutoff) for cutoff in CUTOFFS]})::DATE AS as_of),
    known AS (
        SELECT *
        FROM messages JOIN cutoffs ON reported_at < as_of
        WHERE obs_date IS NOT NULL AND cases >= 0 AND deaths >= 0
        QUALIFY 1 = row_number() OVER (
            PARTITION BY as_of, {PLACE_SQL} ORDER BY obs_date DESC, reported_at DESC, report_id DESC
        )
    )
    SELECT as_of, country_region, count(*) AS places, sum(cases)::BIGINT AS cases,
        sum(deaths)::BIGINT AS deaths, sum(deaths) / nullif(sum(cases), 0) AS fatality_ratio
    FROM known
    GROUP BY ALL
"""


def case_fatality_as_of(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = CUTOFFS
) -> DataFrame:
    """Compute point-in-time cases, deaths and case fatality ratio by country for each cutoff."""
    return reports.fatality_as_of(_read_reports(spark, data_dir), cutoffs)


CASE_DEATH_LAG_SQL = f"""
    WITH {REPORTS_SQL},
    winners AS (
        SELECT * FROM messages
        WHERE obs_date IS NOT NULL AND cases >= 0 AND deaths >= 0
        QUALIFY 1 = row_number() OVER (
            PARTITION BY {PLACE_SQL}, obs_date ORDER BY reported_at DESC, report_id DESC
        )
    ),
    changes AS (
        SELECT country_region, obs_date, cases - lag(cases) OVER history AS new_cases,
            deaths - lag(deaths) OVER history AS new_deaths
        FROM winners
        WINDOW history AS (PARTITION BY {PLACE_SQL} ORDER BY obs_date)
        QUALIFY lag(obs_date) OVER history = obs_date - 1
    ),
    days AS (
        SELECT country_region, obs_date, sum(new_cases) AS cases, sum(new_deaths) AS deaths
        FROM changes
        GROUP BY ALL
    )
    SELECT a.country_region, (b.obs_date - a.obs_date)::INT AS lag_days,
        count(*)::INT AS pair_count,
        CASE WHEN min(a.cases) < max(a.cases) AND min(b.deaths) < max(b.deaths)
            THEN corr(a.cases, b.deaths) END AS correlation
    FROM days a JOIN days b ON a.country_region IS NOT DISTINCT FROM b.country_region
        AND b.obs_date BETWEEN a.obs_date AND a.obs_date + 28
    GROUP BY a.country_region, lag_days
    HAVING pair_count >= 20
"""


def case_death_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate new cases with subsequent new deaths by country, at lags of up to four weeks."""
    return reports.lagged_correlations(
        reports.country_days(_read_reports(spark, data_dir))
    )


REPORT_DELAY_PROFILE_SQL = f"""
    WITH {REPORTS_SQL},
    delays AS (
        SELECT country_region, (min(reported_at)::DATE - obs_date)::INT AS delay_days
        FROM messages
        WHERE obs_date IS NOT NULL AND deaths >= 0
        GROUP BY {PLACE_SQL}, obs_date
    )
    SELECT DISTINCT *, count(*) OVER (PARTITION BY country_region, delay_days) AS place_days,
        cume_dist() OVER (PARTITION BY country_region ORDER BY delay_days) AS known_share
    FROM delays
"""


def report_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile reporting delays by country to show how incomplete the most recent days are."""
    return reports.delay_profile(_read_reports(spark, data_dir), "deaths")


REPORT_FILE_AGREEMENT_SQL = f"""{YEARLY_SQL}, {REPORTS_SQL}
    SELECT r.country_region, count(*) AS compared_days,
        count(*) FILTER (r.value > f.value) AS higher_days,
        count(*) FILTER (r.value < f.value) AS lower_days,
        max(abs(r.value - f.value)) AS largest_difference
    FROM standing r JOIN totals f ON {same_place_sql("r", "f")} AND r.obs_date = f.obs_date
    GROUP BY ALL
"""


def report_file_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize mismatches between daily reports and yearly files by country, before merging."""
    blocks_df = FileTotals(require_place_keys(read_years(spark, data_dir))).blocks()
    return reports.file_agreement(_read_reports(spark, data_dir), blocks_df, "deaths")


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_clean_place(read_table(spark, data_dir, "daily_reports"))
