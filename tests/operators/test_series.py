"""Example-based tests for metrics derived from per-place time series."""

from datetime import date, timedelta

import pytest

from tallymart.operators import places, quality, series
from tallymart.operators.countries import daily_curves
from tests.helpers import rows, make_series_df

# Covers a gap across the year boundary, a downward revision, and a long gap before recovery.
TOTALS = {
    date(2020, 12, 29): 4,
    date(2020, 12, 30): 6,
    date(2021, 1, 2): 15,
    date(2021, 1, 5): 12,
    date(2021, 1, 20): 15,
}


@pytest.fixture
def north(spark):
    return make_series_df(spark, {"North": TOTALS, "Without totals": {}})


def test_daily_increments_span_gaps_and_keep_negative_values(north):
    daily = rows(
        series.compute_daily_increments(north), "obs_date", "new_count", "days_covered"
    )
    assert [row[1:] for row in daily] == [(4, None), (2, 1), (9, 3), (-3, 3), (3, 15)]


def test_weekly_increments_span_year_boundary(north):
    weeks = rows(
        series.compute_weekly_increments(north),
        "week_start",
        "new_count",
        "skipped_weeks",
    )
    assert weeks == [
        (date(2020, 12, 28), 15, 0),
        (date(2021, 1, 4), -3, 0),
        (date(2021, 1, 18), 3, 1),
    ]


def test_moving_average_skips_missing_days_without_extending_window(north):
    averages = rows(
        series.compute_moving_averages(north), "obs_date", "window_days", "avg_7d"
    )
    assert [row[1:] for row in averages] == [(1, 4), (2, 3), (3, 5), (3, 8 / 3), (1, 3)]


def test_missing_days_are_forward_filled_and_interpolated(north):
    filled_df = series.fill_missing_days(north).filter(
        "obs_date BETWEEN '2020-12-30' AND '2021-01-03'"
    )
    assert [row[3:] for row in rows(filled_df)] == [
        (True, 6, 6),
        (False, 6, 9),
        (False, 6, 12),
        (True, 15, 15),
        (False, 15, 14),
    ]


def test_downward_revision_includes_recovery_date(north):
    assert rows(
        quality.find_downward_revisions(north),
        "obs_date",
        "previous_value",
        "recovered_on",
    ) == [(date(2021, 1, 5), 15, date(2021, 1, 20))]


def test_quality_scores_include_places_without_totals(north):
    scores_df = quality.compute_quality_scores(
        north, date(2020, 12, 29), date(2021, 1, 27)
    )
    assert [row[4:] for row in rows(scores_df)] == [(5, 25, 14, 1, 3), (0, 30, 0, 0, 0)]


def test_dispersion_is_null_for_single_observation(spark):
    series_df = make_series_df(spark, {"North": {date(2021, 1, 1): 7}})
    assert series.compute_increment_statistics(series_df).first()[2:] == (
        1,
        7,
        7,
        7,
        None,
        7,
        7,
    )


def test_spike_requires_min_history_and_must_exceed_both_thresholds(spark):
    def make_totals_with_jump(days: int, jump: int) -> dict[date, int]:
        totals = [2 * (day + 1) for day in range(days)] + [2 * days + jump]
        return {
            date(2021, 1, 1) + timedelta(day): total for day, total in enumerate(totals)
        }

    totals = {
        "spike": make_totals_with_jump(14, 21),
        "low": make_totals_with_jump(14, 20),
        "new": make_totals_with_jump(13, 99),
    }
    spikes_df = quality.detect_spikes(make_series_df(spark, totals))
    assert rows(spikes_df, "province_state", "history_days", "history_median") == [
        ("spike", 14, 2)
    ]


def test_country_totals_forward_fill_non_reporting_places(spark):
    day1, day2, day3 = (date(2021, 1, day) for day in (1, 2, 3))
    series_df = make_series_df(spark, {"North": {day1: 5}, "South": {day1: 1, day3: 4}})
    assert [row[1:] for row in rows(daily_curves(series_df, day3))] == [
        (day1, 6, 6, 2),
        (day2, 6, 0, 0),
        (day3, 9, 3, 1),
    ]


def test_equal_totals_share_a_rank(spark):
    today = date(2021, 1, 1)
    totals = {"a": 10**11, "b": 5, "c": 5, "d": 0}
    series_df = make_series_df(
        spark, {name: {today: total} for name, total in totals.items()}
    )
    ranks = rows(
        places.build_place_snapshots(series_df, today), "province_state", "country_rank"
    )
    assert ranks == [("a", 1), ("b", 2), ("c", 2), ("d", 4)]
