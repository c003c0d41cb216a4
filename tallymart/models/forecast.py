"""Weekly count forecasts. Negative weekly sums are data corrections, so they are clipped to 0."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    date_sub,
    expr,
    flatten,
    lag,
    log1p,
    size,
    sort_array,
    transform,
)

from tallymart.functions.names import PLACE_COLUMNS
from tallymart.operators.series import compute_weekly_increments
from tallymart.scratch import materialize

SMOOTHING_WEIGHTS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
HISTORY_WEEKS = 4


def forecast_exponential_smoothing(series: DataFrame, min_weeks: int = 8) -> DataFrame:
    """Forecast next week's count for each place using simple exponential smoothing.

    Grid-searches the smoothing weight ``alpha`` per place, filling missing weeks with 0. Selects
    the alpha with the lowest one-step-ahead squared error, breaking ties by the smallest alpha.
    """
    padded_counts_sql = (
        "concat(array_repeat(0L, skipped_weeks), array(greatest(new_count, 0)))"
    )
    alphas_sql = ", ".join(f"{alpha}D" for alpha in SMOOTHING_WEIGHTS)
    best_fit_sql = f"""array_min(transform(array({alphas_sql}), alpha -> aggregate(
        counts,
        named_struct('squared_error', 0D, 'alpha', alpha, 'level', double(counts[0])),
        (fit, count) -> named_struct(
            'squared_error', fit.squared_error + (count - fit.level) * (count - fit.level),
            'alpha', alpha,
            'level', fit.level + alpha * (count - fit.level)
        )
    )))"""
    return (
        compute_weekly_increments(series)
        .groupBy(*PLACE_COLUMNS)
        .agg(
            expr(
                f"sort_array(collect_list(struct(week_start, {padded_counts_sql} AS counts))) AS weeks"
            )
        )
        .withColumn("counts", flatten("weeks.counts"))
        .filter(size("counts") >= min_weeks)
        .selectExpr(
            *PLACE_COLUMNS,
            "size(counts) AS week_count",
            f"inline(array({best_fit_sql}))",
        )
        .selectExpr(
            *PLACE_COLUMNS, "week_count", "alpha", "squared_error", "level AS forecast"
        )
    )


def build_weekly_examples(series: DataFrame) -> DataFrame:
    """Pair each weekly count with its ``HISTORY_WEEKS`` lagged counts, most recent first.

    Weeks with a gap in that history are dropped.
    """
    week_window = Window.partitionBy(*PLACE_COLUMNS).orderBy("week_start")
    lags = [lag("actual_count", i + 1).over(week_window) for i in range(HISTORY_WEEKS)]
    history_start = lag("week_start", HISTORY_WEEKS).over(week_window)
    return (
        compute_weekly_increments(series)
        .selectExpr(
            *PLACE_COLUMNS, "week_start", "greatest(new_count, 0) AS actual_count"
        )
        .withColumns(
            {
                "history": array(*lags),
                "baseline_count": sum(lags) / HISTORY_WEEKS,
                "unbroken": history_start == date_sub("week_start", 7 * HISTORY_WEEKS),
            }
        )
        .filter("unbroken")
        .drop("unbroken")
    )


def predict_holdout(examples: DataFrame, test_start: date) -> DataFrame:
    """Train one regression on all places' weeks before ``test_start`` and predict the rest.

    Counts are transformed to ``ln(1 + count)`` so places of all sizes can share one model. The
    features include the lagged counts both in time order and sorted by value, which lets the model
    discount a one-week backlog spike. Falls back to the baseline if the training set is empty.
    """
    raw_features = concat(
        "history", F.slice(sort_array("history"), 2, HISTORY_WEEKS - 1)
    )
    features_df = materialize(examples).withColumns(
        {
            "features": array_to_vector(
                transform(raw_features, lambda count: log1p(count))
            ),
            "label": log1p("actual_count"),
        }
    )
    train_df = features_df.filter(col("week_start") < test_start)
    test_df = features_df.filter(col("week_start") >= test_start)
    if train_df.isEmpty():
        predictions_df = test_df.withColumn("prediction", log1p("baseline_count"))
    else:
        # The normal equations need one pass; a small L2 penalty keeps them solvable on little data.
        predictions_df = (
            LinearRegression(solver="normal", regParam=1e-6)
            .fit(train_df)
            .transform(test_df)
        )
    return predictions_df.selectExpr(
        *PLACE_COLUMNS,
        "week_start",
        "actual_count",
        "baseline_count",
        "expm1(least(greatest(prediction, 0), 700)) AS predicted_count",
    )
