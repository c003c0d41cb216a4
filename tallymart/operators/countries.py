"""Daily and weekly aggregates by country.

Partial aggregation sums places within each task before the shuffle, so large countries cause no
skew: the window functions process one row per country and day or week.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    expr,
    lead,
    lit,
    unix_date,
    weekday,
)

from tallymart.functions.names import COUNTRY
from tallymart.functions.statistics import safe_divide
from tallymart.operators.series import steps, compute_weekly_increments


def daily_curves(series: DataFrame, end_date: date) -> DataFrame:
    """Return each country's daily total and new count from its first report through ``end_date``.

    The running sum of the increments equals the sum of each place's latest total, so non-reporting
    places are forward-filled without generating rows for their missing days.
    """
    country_window = Window.partitionBy(COUNTRY).orderBy("obs_date")
    valid_until = coalesce(
        date_sub(lead("obs_date").over(country_window), 1), lit(end_date)
    )
    return (
        steps(series)
        .groupBy(COUNTRY, "obs_date")
        .agg(F.sum("new_count").alias("new_count"), count("*").alias("places"))
        .withColumns(
            {
                "total_count": F.sum("new_count").over(country_window),
                "holds_until": valid_until,
            }
        )
        .withColumn(
            "days_on", expr("explode(sequence(0, datediff(holds_until, obs_date)))")
        )
        .selectExpr(
            COUNTRY,
            "obs_date + days_on AS obs_date",
            "total_count",
            "IF(days_on = 0, new_count, 0) AS new_count",
            "IF(days_on = 0, places, 0) AS reporting_places",
        )
    )


def country_weeks(series: DataFrame) -> DataFrame:
    """Sum each country's new counts for every Monday-to-Sunday week with a reported total."""
    grouped = compute_weekly_increments(series).groupBy(COUNTRY, "week_start")
    return grouped.agg(F.sum("new_count").alias("new_count"))


def weekly_growth(weekly_counts: DataFrame) -> DataFrame:
    """Add week-over-week growth and share of the global count to :func:`country_weeks` output."""
    country_window = Window.partitionBy(COUNTRY).orderBy(unix_date("week_start"))
    week_window = Window.partitionBy("week_start")
    new_count = col("new_count")
    return weekly_counts.withColumns(
        {
            "growth_factor": safe_divide(
                new_count, F.max(new_count).over(country_window.rangeBetween(-7, -7))
            ),
            "world_share": safe_divide(new_count, F.sum(new_count).over(week_window)),
        }
    )


def weekday_shares(series: DataFrame) -> DataFrame:
    """Compute the distribution of each country's increments by weekday (1 = Monday).

    Increments after a reporting gap span several days and are excluded.
    """
    country_total = F.sum("new_count").over(Window.partitionBy(COUNTRY))
    return (
        steps(series)
        .filter("previous_date = obs_date - 1")
        .groupBy(COUNTRY, (weekday("obs_date") + 1).alias("weekday_no"))
        .agg(
            count("*").alias("place_days"),
            count_if(col("new_count") == 0).alias("zero_days"),
            F.sum("new_count").alias("new_count"),
        )
        .withColumn("weekday_share", safe_divide(col("new_count"), country_total))
    )
