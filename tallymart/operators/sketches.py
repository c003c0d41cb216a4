"""Approximate aggregates using mergeable sketches, whose size is independent of group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    year,
)

from tallymart.functions.dates import year_and_month
from tallymart.functions.names import COUNTRY, place_hash
from tallymart.operators.marts import period_grain
from tallymart.operators.series import steps

PERCENTILES = (50, 90, 99)

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

# 2**14 registers give a standard error of about 0.8 percent.
HLL_REGISTER_BITS = 14


def estimate_increment_percentiles(series: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of daily increments by country and year."""
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    return (
        steps(series)
        .groupBy(COUNTRY, year("obs_date").alias("year"))
        .agg(
            count("*").alias("place_days"),
            percentile_approx("new_count", quantiles, PERCENTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .selectExpr(
            "* EXCEPT (estimates)",
            *(
                f"estimates[{i}] AS p{percentile}_count"
                for i, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def estimate_affected_places(series: DataFrame) -> DataFrame:
    """Estimate the number of distinct places with a positive increment by month, year and overall.

    Daily rows are aggregated once into monthly HyperLogLog sketches, which longer periods merge.
    """
    monthly_sketches = (
        steps(series.withColumn("place", place_hash()))
        .filter("new_count > 0")
        .groupBy(*year_and_month("obs_date"))
        .agg(
            count("*").alias("days"),
            hll_sketch_agg("place", HLL_REGISTER_BITS).alias("seen"),
        )
    )
    return (
        monthly_sketches.rollup("year", "month")
        .agg(
            period_grain().alias("grain"),
            F.sum("days").alias("positive_days"),
            hll_sketch_estimate(hll_union_agg("seen")).alias("affected_places"),
        )
        .select("grain", "year", "month", "positive_days", "affected_places")
    )
