"""Per-place time series and the daily and weekly metrics derived from them.

A *series* DataFrame has one row per place, with the arrays ``days`` (the dates that have a total,
ascending) and ``totals``. The date range bounds their length. Lookbacks use array indexing instead
of a sorted window over daily rows, and the data stays partitioned by place, so nothing in this
module shuffles after :func:`build_place_series`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    collect_list,
    datediff,
    element_at,
    expr,
    flatten,
    size,
    sort_array,
    trunc,
)

from tallymart.functions.names import PLACE_COLUMNS
from tallymart.functions.statistics import sorted_percentile


def build_place_series(
    blocks: DataFrame, keys: Sequence[str] = PLACE_COLUMNS
) -> DataFrame:
    """Concatenate month blocks into one series per place. Places without totals get empty arrays."""
    month_struct = expr("""struct(
            month_start,
            array_compact(transform(totals, (total, i) -> IF(total IS NULL, NULL, month_start + i)))
                AS days,
            array_compact(totals) AS totals
        )""")
    return (
        blocks.select(*keys, month_struct.alias("__month"))
        .repartition(*keys)
        .groupBy(*keys)
        .agg(sort_array(collect_list("__month")).alias("__months"))
        .select(
            *keys,
            flatten("__months.days").alias("days"),
            flatten("__months.totals").alias("totals"),
        )
    )


def accumulate_across_years(series: DataFrame) -> DataFrame:
    """Convert year-to-date totals to the all-time cumulative totals that other operators expect.

    Each total is offset by the sum of the place's closing totals for all earlier years.
    """
    is_year_end_sql = "year(get(days, i + 1)) > year(total.days)"
    closing_totals_sql = (
        f"filter(arrays_zip(days, totals), (total, i) -> {is_year_end_sql})"
    )
    cumulative_sql = """zip_with(days, totals, (day, total) -> aggregate(
        closings, total, (sum, closing) -> sum + IF(closing.days < day, closing.totals, 0)
    ))"""
    return (
        # The generator prevents Spark from recomputing the closing totals for every day.
        series.withColumn("closings", expr(f"explode(array({closing_totals_sql}))"))
        .withColumn("totals", expr(cumulative_sql))
        .drop("closings")
    )


def with_increments(series: DataFrame) -> DataFrame:
    """Add an ``increments`` array of differences between consecutive totals, starting from zero."""
    increments_sql = (
        "transform(totals, (total, i) -> total - coalesce(get(totals, i - 1), 0))"
    )
    return series.withColumn("increments", expr(increments_sql))


def steps(series: DataFrame) -> DataFrame:
    """Explode each series into one row per observation, paired with the previous observation.

    Adds ``step`` (the array index), ``obs_date``, ``value``, ``previous_date``, ``previous_value``
    and ``new_count``. The array columns are retained; drop them before writing.
    """
    return series.selectExpr("*", "posexplode(totals) AS (step, value)").selectExpr(
        "*",
        "days[step] AS obs_date",
        "get(days, step - 1) AS previous_date",
        "get(totals, step - 1) AS previous_value",
        "value - coalesce(get(totals, step - 1), 0) AS new_count",
    )


def with_lookback_steps(
    daily: DataFrame, start_date_sql: str, max_days: int
) -> DataFrame:
    """Add ``earlier_steps``, the number of prior observations on or after a start date.

    ``daily`` is the output of :func:`steps`. ``start_date_sql`` is a SQL expression for the start
    date, which must be at most ``max_days`` days before ``obs_date``.
    """
    indicators = [
        f"IF(get(days, step - {lag}) >= {start_date_sql}, 1, 0)"
        for lag in range(1, max_days + 1)
    ]
    return daily.withColumn("earlier_steps", expr(" + ".join(indicators) or "0"))


# Sum of the current and lookback increments, which reduces to the difference of two totals.
LOOKBACK_INCREASE_SQL = "(value - coalesce(get(totals, step - earlier_steps - 1), 0))"


def compute_daily_increments(series: DataFrame) -> DataFrame:
    """Return each total with its increment and the number of days the increment covers."""
    days_covered = datediff("obs_date", "previous_date").alias("days_covered")
    return steps(series).select(
        *PLACE_COLUMNS, "obs_date", "value", "new_count", days_covered
    )


def compute_weekly_increments(series: DataFrame) -> DataFrame:
    """Return one row per place and Monday-to-Sunday week that has an observation.

    ``new_count`` is the sum of the week's increments, and ``skipped_weeks`` is the number of
    immediately preceding weeks with no observations.
    """
    week_ends = (
        steps(series)
        .withColumn("week_start", trunc("obs_date", "week"))
        .filter("coalesce(get(days, step + 1) >= week_start + 7, true)")
    )
    previous_end_sql = "get(days, step - earlier_steps - 1)"
    return with_lookback_steps(week_ends, "week_start", 6).selectExpr(
        *PLACE_COLUMNS,
        "week_start",
        f"{LOOKBACK_INCREASE_SQL} AS new_count",
        f"coalesce(int((datediff(week_start, {previous_end_sql}) - 1) DIV 7), 0) AS skipped_weeks",
    )


def compute_moving_averages(series: DataFrame, days: int = 7) -> DataFrame:
    """Compute the mean increment over the trailing ``days`` calendar days for each observation."""
    windows = with_lookback_steps(steps(series), f"obs_date - {days - 1}", days - 1)
    return windows.selectExpr(
        *PLACE_COLUMNS,
        "obs_date",
        "new_count",
        "earlier_steps + 1 AS window_days",
        f"{LOOKBACK_INCREASE_SQL} / (earlier_steps + 1) AS avg_{days}d",
    )


def fill_missing_days(series: DataFrame) -> DataFrame:
    """Return every day in a place's observed range, with forward-filled and interpolated totals."""
    return (
        steps(series)
        .withColumn("span", expr("coalesce(datediff(obs_date, previous_date), 1)"))
        .withColumn("elapsed", expr("explode(sequence(1, span))"))
        .selectExpr(
            *PLACE_COLUMNS,
            "obs_date - (span - elapsed) AS obs_date",
            "elapsed = span AS observed",
            "IF(elapsed = span, value, previous_value) AS carried_value",
            """IF(elapsed = span, value, previous_value + (value - previous_value) * elapsed / span)
                AS interpolated_value""",
        )
    )


def compute_increment_statistics(series: DataFrame) -> DataFrame:
    """Compute count, range, mean, sample stddev and exact percentiles of increments per place."""
    sum_of_squares_sql = "aggregate(ascending, 0D, (sum, x) -> sum + (x - mean_count) * (x - mean_count))"
    return (
        with_increments(series.filter("size(totals) > 0"))
        .selectExpr(
            *PLACE_COLUMNS,
            "sort_array(increments) AS ascending",
            "bigint(size(totals)) AS day_count",
            "element_at(totals, -1) / size(totals) AS mean_count",
        )
        .select(
            *PLACE_COLUMNS,
            "day_count",
            element_at("ascending", 1).alias("min_count"),
            element_at("ascending", -1).alias("max_count"),
            "mean_count",
            expr(
                f"sqrt(try_divide({sum_of_squares_sql}, day_count - 1)) AS stddev_count"
            ),
            sorted_percentile("ascending", 0.5).alias("median_count"),
            sorted_percentile("ascending", 0.95).alias("p95_count"),
        )
    )


def compute_period_statistics(series: DataFrame, first_day: date) -> DataFrame:
    """Return each place's last total and its increment count, sum and median from ``first_day``."""
    period_increments_sql = (
        f"filter(increments, (increment, i) -> days[i] >= DATE'{first_day}')"
    )
    return (
        with_increments(series.filter(array_max("days") >= first_day))
        .selectExpr(
            *PLACE_COLUMNS,
            "totals",
            f"sort_array({period_increments_sql}) AS ascending",
        )
        .select(
            *PLACE_COLUMNS,
            size("ascending").alias("day_count"),
            element_at("totals", -1).alias("last_total"),
            expr(
                "aggregate(ascending, 0L, (sum, increment) -> sum + increment) AS new_count"
            ),
            sorted_percentile("ascending", 0.5).alias("median_count"),
        )
    )
