"""Curve fitting, forecasting and curve similarity queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymart.functions.names import PLACE_COLUMNS
from tallymart.models.forecast import (
    predict_holdout,
    forecast_exponential_smoothing,
    build_weekly_examples,
)
from tallymart.models.growth import fit_monthly_growth_rates
from tallymart.models.logistic import fit_logistic_waves
from tallymart.models.monotone import fit_monotone_totals
from tallymart.models.neighbours import find_nearest_curves
from tallymart.models.shapes import monthly_curves, cluster_shapes
from tallymart.queries.inputs import (
    PLACE_SQL,
    YEARLY_SQL,
    Source,
    read_totals_for_period,
    read_totals,
)

GROWTH_RATE_FIT_SQL = f"""{YEARLY_SQL},
    slopes AS (
        SELECT {PLACE_SQL}, year, month, count(*)::INT AS day_count,
            regr_slope(ln(value), day(obs_date)) AS slope
        FROM increments
        WHERE value > 0
        GROUP BY ALL
        HAVING day_count >= 7 AND arg_max(value, obs_date) > arg_min(value, obs_date)
    )
    SELECT * EXCLUDE (slope), CASE WHEN abs(slope) < 1e-9 THEN 0 ELSE slope END AS growth_rate,
        CASE WHEN growth_rate > 0 THEN ln(2) / growth_rate END AS doubling_days
    FROM slopes
"""


def growth_rate_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Fit the exponential growth rate and doubling time for each place and month."""
    return fit_monthly_growth_rates(read_totals(spark, source).blocks())


def series_monotone_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Correct decreases in cumulative totals by fitting the closest non-decreasing series."""
    return fit_monotone_totals(read_totals(spark, source).series())


def logistic_wave_fit(
    spark: SparkSession, source: Source, last_day: date = date(2020, 6, 15)
) -> DataFrame:
    """Fit each place's first wave: size, rate and inflection point (days since the first date)."""
    totals = read_totals_for_period(spark, source, date.min, last_day)
    first_day, _ = totals.calendar()
    return fit_logistic_waves(totals.series(), origin=first_day)


def weekly_smoothing_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast the next week by exponential smoothing, tuning the smoothing factor per place."""
    return forecast_exponential_smoothing(read_totals(spark, source).series())


def weekly_deaths_model(
    spark: SparkSession, source: Source, test_from: date = date(2022, 7, 4)
) -> DataFrame:
    """Train one model for all places on weeks before ``test_from`` and predict the holdout."""
    return predict_holdout(
        build_weekly_examples(read_totals(spark, source).series()), test_from
    )


def similar_curve_places(
    spark: SparkSession, source: Source, reach: float = 0.4, min_recall: float = 0.9
) -> DataFrame:
    """Find each place's five approximate nearest neighbours by the shape of its monthly deaths.

    The search radius starts at ``reach`` and grows until recall is at least ``min_recall``.
    """
    return find_nearest_curves(
        _load_curves(spark, source), reach=reach, min_recall=min_recall
    )


def curve_shape_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Group places into six clusters by the timing of their deaths, regardless of magnitude."""
    clustered = cluster_shapes(_load_curves(spark, source))
    return clustered.selectExpr(
        *PLACE_COLUMNS, "count_sum AS death_sum", "cluster_no", "distance"
    )


def _load_curves(spark: SparkSession, source: Source) -> DataFrame:
    totals = read_totals(spark, source)
    return monthly_curves(totals.months(), *totals.calendar())
