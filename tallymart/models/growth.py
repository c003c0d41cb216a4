"""Monthly exponential growth rates of cumulative totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tallymart.functions.dates import year_and_month
from tallymart.functions.names import PLACE_COLUMNS
from tallymart.functions.statistics import safe_divide

# Slopes below this magnitude are floating-point noise and are treated as zero.
FLAT_SLOPE = 1e-9


def fit_monthly_growth_rates(blocks: DataFrame, min_days: int = 7) -> DataFrame:
    """Fit a log-linear regression of positive totals on day for each monthly block.

    A month must have at least ``min_days`` positive totals, with the last greater than the first.
    Each block already contains a full month for one place, so the regression adds no shuffle.
    """
    rate = when(F.abs("slope") >= FLAT_SLOPE, col("slope")).otherwise(0.0)
    return (
        blocks.selectExpr("*", "posexplode(totals) AS (day, value)")
        .filter("value > 0")
        .groupBy(*PLACE_COLUMNS, "month_start")
        .agg(
            expr("int(count(*)) AS day_count"),
            expr("max_by(value, day) > min_by(value, day) AS rose"),
            expr("regr_slope(ln(value), day) AS slope"),
        )
        .filter(col("rose") & (col("day_count") >= min_days))
        .select(
            *PLACE_COLUMNS,
            *year_and_month("month_start"),
            "day_count",
            rate.alias("growth_rate")
        )
        .withColumn("doubling_days", safe_divide(expr("ln(2)"), col("growth_rate")))
    )
