"""Data quality checks for missing days, downward revisions, spikes and year boundaries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    count_distinct,
    datediff,
    explode,
    expr,
    max_by,
    min_by,
    size,
    struct,
    trunc,
    when,
)

from tallymart.functions.dates import year_and_month
from tallymart.functions.names import PLACE_COLUMNS
from tallymart.functions.statistics import array_sum, sorted_percentile
from tallymart.operators.series import steps, with_lookback_steps, with_increments


def compute_quality_scores(
    series: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute date coverage and downward revision metrics for each place."""
    calendar_days = (last_day - first_day).days + 1
    gaps_sql = "transform(days, (day, i) -> datediff(day, get(days, i - 1)) - 1)"
    return (
        with_increments(series)
        .withColumn("falls", expr("filter(increments, change -> change < 0)"))
        .select(
            *PLACE_COLUMNS,
            array_min("days").alias("first_date"),
            array_max("days").alias("last_date"),
            size("days").alias("observed_days"),
            (calendar_days - size("days")).alias("missing_days"),
            expr(f"coalesce(array_max({gaps_sql}), 0) AS longest_gap"),
            size("falls").alias("fall_days"),
            (-array_sum("falls")).alias("fall_sum"),
        )
    )


def find_gaps(series: DataFrame) -> DataFrame:
    """Find each range of missing days between consecutive observations of a place."""
    return (
        steps(series)
        .selectExpr(
            *PLACE_COLUMNS,
            "previous_date + 1 AS gap_start",
            "obs_date - 1 AS gap_end",
            "datediff(obs_date, previous_date) - 1 AS gap_days",
            "previous_value AS value_before",
            "value AS value_after",
        )
        .filter("gap_days > 0")
    )


def find_downward_revisions(series: DataFrame) -> DataFrame:
    """Find each decrease in a total and the first date it recovers to its previous value."""
    recovery_dates_sql = (
        "filter(days, (day, i) -> i > step AND totals[i] >= previous_value)"
    )
    return (
        steps(series)
        .filter("value < previous_value")
        .selectExpr(
            *PLACE_COLUMNS,
            "obs_date",
            "value",
            "previous_date",
            "previous_value",
            f"get({recovery_dates_sql}, 0) AS recovered_on",
        )
    )


def compute_clamped_monthly_counts(series: DataFrame) -> DataFrame:
    """Sum positive, negative and net increments by month, clamping per place and day."""
    return (
        steps(series)
        .groupBy(trunc("obs_date", "month").alias("month_start"))
        .agg(
            expr("sum(greatest(new_count, 0)) AS clamped_count"),
            expr("sum(least(new_count, 0)) AS revised_count"),
            F.sum("new_count").alias("new_count"),
            count_distinct(when(col("new_count") < 0, struct(*PLACE_COLUMNS))).alias(
                "places"
            ),
        )
        .select(
            *year_and_month("month_start"),
            "clamped_count",
            "revised_count",
            "new_count",
            col("places").alias("revised_places"),
        )
    )


def compute_prorated_monthly_counts(series: DataFrame) -> DataFrame:
    """Compute monthly counts as reported and with increments prorated over the days they cover.

    After a reporting gap, a place's entire increment is dated on its next observation. Increments
    are pre-aggregated by date range, so the calendar bounds the number of rows to explode.
    """
    first_day = expr("coalesce(previous_date + 1, obs_date) AS first_day")
    months_sql = "sequence(trunc(first_day, 'month'), trunc(obs_date, 'month'), INTERVAL 1 MONTH)"
    overlap_days_sql = "datediff(least(obs_date, last_day(month_start)), greatest(first_day, month_start)) + 1"
    return (
        steps(series)
        .groupBy(first_day, "obs_date")
        .agg(F.sum("new_count").alias("gain"))
        .withColumn("month_start", explode(expr(months_sql)))
        .withColumn(
            "share", expr(overlap_days_sql) / (datediff("obs_date", "first_day") + 1)
        )
        .groupBy(*year_and_month("month_start"))
        .agg(
            expr("sum(IF(obs_date <= last_day(month_start), gain, 0)) AS new_count"),
            expr("sum(gain * share) AS prorated_count"),
        )
    )


def detect_spikes(
    series: DataFrame,
    window_days: int = 28,
    min_history: int = 14,
    min_count: int = 10,
    factor: float = 10,
) -> DataFrame:
    """Find increments above both ``min_count`` and ``factor`` times the trailing median.

    The median is taken over the place's increments in the previous ``window_days`` days. The
    window must contain at least ``min_history`` increments.
    """
    candidates = steps(with_increments(series)).filter(col("new_count") > min_count)
    history_sql = (
        "sort_array(slice(increments, step - earlier_steps + 1, earlier_steps))"
    )
    return (
        with_lookback_steps(candidates, f"obs_date - {window_days}", window_days)
        # The generator blocks predicate pushdown, so each history is sorted only once.
        .selectExpr(
            *PLACE_COLUMNS,
            "obs_date",
            "new_count",
            f"explode(array({history_sql})) AS history",
        )
        .withColumn("history_days", size("history"))
        .withColumn("history_median", sorted_percentile("history", 0.5))
        .filter(col("history_days") >= min_history)
        .filter(col("new_count") > factor * col("history_median"))
        .drop("history")
    )


def classify_year_boundaries(blocks: DataFrame, years: Sequence[int]) -> DataFrame:
    """Classify how each place's total changes at the start of each year, using its month blocks.

    An opening total below half of the previous year's closing total is treated as a counter reset.
    """
    # Each month with a total is an opening candidate for its year and a closing one for the next.
    candidates_sql = """stack(
        2,
        year(month_start), month_start, observed[0], NULL, NULL,
        year(month_start) + 1, NULL, NULL, month_start, element_at(observed, -1)
    ) AS (year, opening_month, opening_value, closing_month, closing_value)"""
    boundary_kind_sql = """CASE
        WHEN closing_value IS NULL THEN 'appeared'
        WHEN opening_value IS NULL THEN 'vanished'
        WHEN opening_value >= closing_value THEN 'carried'
        WHEN 2 * opening_value < closing_value THEN 'restarted'
        ELSE 'revised'
    END"""
    return (
        blocks.filter("array_max(totals) IS NOT NULL")
        .withColumn("observed", array_compact("totals"))
        .selectExpr(*PLACE_COLUMNS, candidates_sql)
        .filter(col("year").isin(list(years)))
        .groupBy(*PLACE_COLUMNS, "year")
        .agg(
            max_by("closing_value", "closing_month").alias("closing_value"),
            min_by("opening_value", "opening_month").alias("opening_value"),
        )
        .withColumn("boundary_kind", expr(boundary_kind_sql))
    )
