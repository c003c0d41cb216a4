"""Per-place dashboard metrics, wave detection and stratified sampling."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    desc,
    lit,
    min_by,
    row_number,
    shiftright,
    struct,
)

from tallymart.functions.names import COUNTRY, PLACE_COLUMNS, PROVINCE, place_hash
from tallymart.operators.relational import lookup_join, with_preceding_weight
from tallymart.operators.series import compute_weekly_increments, with_increments
from tallymart.scratch import materialize

# Totals fit in 40 bits, so a country has at most 2**20 bands of 2**20 distinct totals.
TOTAL_BAND_BITS = 20

# The top 12 bits of the 64-bit sampling hash split a country into 4096 uniform bands.
SAMPLE_HASH_BAND_BITS = 52


def build_place_snapshots(
    series: DataFrame, as_of_date: date, recent_days: int = 28
) -> DataFrame:
    """Return each place's latest total, staleness, recent count, peak day and country rank."""
    recent_dates_sql = f"filter(days, day -> day > DATE'{as_of_date}' - {recent_days})"
    baseline_sql = f"coalesce(try_element_at(totals, -size({recent_dates_sql}) - 1), 0)"
    metrics = with_increments(series.filter("size(totals) > 0")).selectExpr(
        *PLACE_COLUMNS,
        "element_at(totals, -1) AS last_total",
        f"datediff(DATE'{as_of_date}', element_at(days, -1)) AS stale_days",
        f"element_at(totals, -1) - {baseline_sql} AS new_{recent_days}d",
        "array_max(increments) AS peak_count",
        "element_at(days, int(array_position(increments, array_max(increments)))) AS peak_date",
    )
    return _with_country_rank(materialize(metrics))


def _with_country_rank(places: DataFrame) -> DataFrame:
    """Add ``country_rank``, ranking distinct totals instead of places to avoid skew from ties."""
    distinct_totals = with_preceding_weight(
        places.groupBy(COUNTRY, "last_total").count(),
        group=COUNTRY,
        band=-shiftright("last_total", TOTAL_BAND_BITS),
        order=[desc("last_total")],
        weight=col("count"),
    )
    ranks = distinct_totals.selectExpr(
        COUNTRY, "last_total", "int(weight_ahead + 1) AS country_rank"
    )
    return lookup_join(
        places, materialize(ranks), [COUNTRY, "last_total"], spread_by=[PROVINCE]
    )


def detect_waves(series: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Find runs of at least ``min_weeks`` consecutive weeks above the place's mean weekly count."""
    window = Window.partitionBy(*PLACE_COLUMNS)
    above_mean = col("new_count") * count("*").over(window) > F.sum("new_count").over(
        window
    )
    # Gaps and islands: week_start minus 7 days per row number is constant for consecutive weeks.
    run_key = date_sub(
        "week_start", 7 * row_number().over(window.orderBy("week_start"))
    )
    return (
        compute_weekly_increments(series)
        .withColumn("high", above_mean)
        .filter("high")
        .withColumn("run", run_key)
        .groupBy(*PLACE_COLUMNS, "run")
        .agg(
            F.min("week_start").alias("first_week"),
            count("*").cast("int").alias("week_count"),
            F.sum("new_count").alias("new_count"),
            min_by("week_start", struct(-col("new_count"), "week_start")).alias(
                "peak_week"
            ),
        )
        .filter(col("week_count") >= min_weeks)
        .drop("run")
    )


def sample_places_by_country(
    places: DataFrame, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Uniformly sample one in ``one_in`` places from each country, with a minimum of one.

    ``places`` must have one row per place and is scanned twice. Places are ordered by a hash of
    their names and ``seed``, so the sample is independent of row order, partitioning and retries.
    """
    ranked = with_preceding_weight(
        places.select(*PLACE_COLUMNS, place_hash(seed).alias("lot")),
        group=COUNTRY,
        band=shiftright("lot", SAMPLE_HASH_BAND_BITS),
        order=["lot", PROVINCE],
        weight=lit(1),
    )
    return ranked.filter(col("weight_ahead") * one_in < col("group_weight")).selectExpr(
        *PLACE_COLUMNS,
        "int(weight_ahead + 1) AS draw_no",
        "group_weight AS country_places",
    )
