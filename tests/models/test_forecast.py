from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallymart.models.forecast import predict_holdout, build_weekly_examples
from tallymart.queries.fits import weekly_deaths_model, weekly_smoothing_forecast
from tallymart.queries.inputs import read_years, build_series
from tests import brute_force
from tests.helpers import rows

WEEK = timedelta(7)
TEST_FROM = date(2022, 7, 4)


def reference_smoothing(counts: list[int], alpha: float) -> tuple[float, float, float]:
    level, squared_error = counts[0], 0
    for count in counts[1:]:
        squared_error += (count - level) ** 2
        level += alpha * (count - level)
    return squared_error, alpha, level


def test_exponential_smoothing_selects_best_alpha_per_place(spark, data_dir):
    expected = {}
    for place, weeks in brute_force.sum_increments_by_period(
        data_dir, brute_force.monday
    ).items():
        num_weeks = (max(weeks) - min(weeks)) // WEEK + 1
        counts = [
            max(weeks[min(weeks) + offset * WEEK], 0) for offset in range(num_weeks)
        ]
        if num_weeks > 7:
            error, alpha, level = min(
                reference_smoothing(counts, tenths / 10) for tenths in range(1, 10)
            )
            expected[place] = pytest.approx((num_weeks, alpha, error, level))
    actual = rows(weekly_smoothing_forecast(spark, data_dir))
    assert {row[:2]: row[2:] for row in actual} == expected


def test_predicts_every_held_out_week_with_full_history(spark, data_dir):
    expected = {}
    for place, weeks in brute_force.sum_increments_by_period(
        data_dir, brute_force.monday
    ).items():
        for week, count in weeks.items():
            history = [week - lag * WEEK for lag in range(1, 5)]
            if week >= TEST_FROM and all(prior_week in weeks for prior_week in history):
                baseline = fmean(max(weeks[prior_week], 0) for prior_week in history)
                expected[*place, week] = (max(count, 0), baseline)
    actual = rows(weekly_deaths_model(spark, data_dir))
    assert {row[:3]: row[3:5] for row in actual} == expected
    assert all(0 <= row[5] < np.inf for row in actual)


def test_model_beats_four_week_moving_average_on_held_out_weeks(spark, sample_dir):
    predictions = rows(weekly_deaths_model(spark, sample_dir))
    actual, baseline, predicted = np.log1p([row[3:] for row in predictions]).T
    assert (
        np.square(predicted - actual).mean()
        <= 0.9 * np.square(baseline - actual).mean()
    )


def test_held_out_labels_do_not_leak_into_training(spark, awkward_dir):
    examples_df = build_weekly_examples(build_series(read_years(spark, awkward_dir)))
    corrupted_label = when(
        col("week_start") < TEST_FROM, col("actual_count")
    ).otherwise(10**6)
    expected, actual = (
        [row[-1] for row in rows(predict_holdout(df, TEST_FROM))]
        for df in (examples_df, examples_df.withColumn("actual_count", corrupted_label))
    )
    assert expected == pytest.approx(actual)


def test_prediction_falls_back_to_baseline_without_training_data(spark, awkward_dir):
    actual = rows(weekly_deaths_model(spark, awkward_dir, test_from=date(2020, 1, 1)))
    assert [row[5] for row in actual] == pytest.approx([row[4] for row in actual])
