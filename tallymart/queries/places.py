"""Queries for each place's daily time series and derived metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallymart.functions.names import COUNTRY, PROVINCE
from tallymart.operators import places, series, sketches
from tallymart.plans.export import write_sample
from tallymart.plans.layout import DEATHS
from tallymart.queries.inputs import (
    PLACE_SQL,
    YEARLY_SQL,
    Source,
    same_place_sql,
    read_totals_for_period,
    read_totals,
)
from tallymart.sources.warehouse import Warehouse

DAILY_INCREMENT_SQL = f"""{YEARLY_SQL}
    SELECT {PLACE_SQL}, obs_date, value, new_count, (obs_date - previous_date)::INT AS days_covered
    FROM increments
"""


def daily_increment(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each place's running totals to daily increments, across gaps and yearly files."""
    return series.compute_daily_increments(read_totals(spark, source).series())


SELECT_SERIES_SQL = f"""{YEARLY_SQL}
    SELECT {PLACE_SQL}, obs_date, value, new_count
    FROM increments
    WHERE country_region = 'Tarvonesk' AND obs_date BETWEEN '2020-12-15' AND '2021-02-15'
"""


def select_series(
    spark: SparkSession,
    source: Source,
    country: str = "Tarvonesk",
    first_day: date = date(2020, 12, 15),
    last_day: date = date(2021, 2, 15),
) -> DataFrame:
    """Return one country's daily series for a date range.

    The country filter is pushed down to the scan, and later files and columns are pruned. Earlier
    ones are still read because the first increment depends on the last total before the range.
    A warehouse source provides that total from its place mart.
    """
    totals = read_totals_for_period(spark, source, first_day, last_day)
    daily_df = series.compute_daily_increments(
        totals.series().filter(col(COUNTRY) == country)
    )
    return daily_df.filter(col("obs_date") >= first_day).drop("days_covered")


MOVING_AVERAGE_SQL = f"""{YEARLY_SQL}
    SELECT {PLACE_SQL}, obs_date, new_count,
        (count(*) OVER week)::INT AS window_days, avg(new_count) OVER week AS avg_7d
    FROM increments
    WINDOW week AS (PARTITION BY {PLACE_SQL} ORDER BY obs_date RANGE INTERVAL 6 DAYS PRECEDING)
"""


def moving_average(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each place's trailing average of daily new deaths over seven calendar days."""
    return series.compute_moving_averages(read_totals(spark, source).series())


SERIES_STATS_SQL = f"""{YEARLY_SQL}
    SELECT {PLACE_SQL}, count(*) AS day_count, min(new_count) AS min_count,
        max(new_count) AS max_count, avg(new_count) AS mean_count,
        stddev_samp(new_count) AS stddev_count, quantile_cont(new_count, 0.5) AS median_count,
        quantile_cont(new_count, 0.95) AS p95_count
    FROM increments
    GROUP BY ALL
"""


def series_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute count, range, mean, stddev and exact percentiles of daily new deaths by place."""
    return series.compute_increment_statistics(read_totals(spark, source).series())


SERIES_GAP_FILL_SQL = f"""{YEARLY_SQL},
    calendar AS (
        SELECT {PLACE_SQL},
            unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS day
        FROM totals
        GROUP BY {PLACE_SQL}
    ),
    around AS (
        SELECT calendar.*, value,
            max(obs_date) OVER back AS date_before, arg_max(value, obs_date) OVER back AS before,
            min(obs_date) OVER ahead AS date_after, arg_min(value, obs_date) OVER ahead AS after
        FROM calendar LEFT JOIN totals ON {same_place_sql("calendar", "totals")} AND obs_date = day
        WINDOW
            back AS (PARTITION BY calendar.country_region, calendar.province_state ORDER BY day),
            ahead AS (
                PARTITION BY calendar.country_region, calendar.province_state ORDER BY day DESC
            )
    )
    SELECT {PLACE_SQL}, day AS obs_date, value IS NOT NULL AS observed, before AS carried_value,
        coalesce(
            value, before + (after - before) * (day - date_before) / (date_after - date_before)
        ) AS interpolated_value
    FROM around
"""


def series_gap_fill(spark: SparkSession, source: Source) -> DataFrame:
    """Fill gaps in each place's daily series with forward-filled and interpolated totals."""
    return series.fill_missing_days(read_totals(spark, source).series())


LATEST_SNAPSHOT_SQL = f"""{YEARLY_SQL},
    dated AS (SELECT *, (SELECT max(obs_date) FROM cells) - obs_date AS age FROM increments)
    SELECT {PLACE_SQL}, arg_max(value, obs_date) AS last_total, min(age)::INT AS stale_days,
        coalesce(sum(new_count) FILTER (age < 28), 0)::BIGINT AS new_28d,
        max(new_count) AS peak_count,
        first(obs_date ORDER BY new_count DESC, obs_date) AS peak_date,
        (rank() OVER (PARTITION BY country_region ORDER BY last_total DESC))::INT AS country_rank
    FROM dated
    GROUP BY {PLACE_SQL}
"""


def latest_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Return each place's dashboard metrics as of the latest date in the source."""
    totals = read_totals(spark, source)
    _, as_of_date = totals.calendar()
    return places.build_place_snapshots(totals.series(), as_of_date)


PLACE_WEEKS_SQL = f"""{YEARLY_SQL},
    weeks AS (
        SELECT {PLACE_SQL}, week_start, sum(new_count)::BIGINT AS new_count
        FROM increments
        GROUP BY ALL
    )
"""

OUTBREAK_WAVES_SQL = f"""{PLACE_WEEKS_SQL},
    high AS (FROM weeks QUALIFY new_count > avg(new_count) OVER (PARTITION BY {PLACE_SQL})),
    marked AS (
        SELECT *, week_start - 7 IS DISTINCT FROM lag(week_start) OVER history AS starts_wave
        FROM high
        WINDOW history AS (PARTITION BY {PLACE_SQL} ORDER BY week_start)
    ),
    numbered AS (
        SELECT *, sum(starts_wave::INT) OVER (PARTITION BY {PLACE_SQL} ORDER BY week_start) AS wave
        FROM marked
    )
    SELECT {PLACE_SQL}, min(week_start) AS first_week, count(*)::INT AS week_count,
        sum(new_count)::BIGINT AS new_count,
        first(week_start ORDER BY new_count DESC, week_start) AS peak_week
    FROM numbered
    GROUP BY {PLACE_SQL}, wave
    HAVING count(*) >= 3
"""


def outbreak_waves(spark: SparkSession, source: Source) -> DataFrame:
    """Detect each place's runs of three or more above-average weeks, with total and peak week."""
    return places.detect_waves(read_totals(spark, source).series())


def approx_increment_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate median and upper percentiles of per-place daily new deaths, by country and year."""
    return sketches.estimate_increment_percentiles(read_totals(spark, source).series())


def approx_affected_places(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct count of places with new deaths by month, by year and overall."""
    return sketches.estimate_affected_places(read_totals(spark, source).series())


def stratified_place_sample(
    spark: SparkSession, source: Source, seed: int = 0
) -> DataFrame:
    """Write series for a reproducible 10% sample of places per country and return those places."""
    warehouse = Warehouse.scratch(spark)
    write_sample(warehouse, DEATHS, read_totals(spark, source).blocks(), seed=seed)
    return (
        warehouse.read(DEATHS.sample)
        .groupBy(COUNTRY, "draw_no", "country_places", PROVINCE)
        .agg(count("*").cast("int").alias("observed_days"))
    )
