from bisect import bisect_left, bisect_right
from collections import defaultdict

from tallymart.queries.places import approx_affected_places, approx_increment_quantiles
from tests import brute_force
from tests.helpers import rows

RANK_TOLERANCE = 0.002


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for (country, _), daily_increments in brute_force.sum_increments_by_period(
        data_dir
    ).items():
        for day, count in daily_increments.items():
            groups[country, day.year].append(count)
    actual = rows(approx_increment_quantiles(spark, data_dir))
    assert len(actual) == len(groups)
    for country, year, place_days, *estimates in actual:
        counts = sorted(groups[country, year])
        assert place_days == len(counts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in counts
            assert (
                bisect_left(counts, estimate)
                <= (quantile + RANK_TOLERANCE) * place_days
            )
            assert (
                bisect_right(counts, estimate)
                >= (quantile - RANK_TOLERANCE) * place_days
            )


def test_affected_places_are_estimated_within_five_percent(spark, data_dir):
    affected_by_period = defaultdict(list)
    for place, daily_increments in brute_force.sum_increments_by_period(
        data_dir
    ).items():
        for day in +daily_increments:
            affected_by_period["month", day.year, day.month].append(place)
            affected_by_period["year", day.year, None].append(place)
            affected_by_period["all", None, None].append(place)
    actual = {row[:3]: row[3:] for row in rows(approx_affected_places(spark, data_dir))}
    assert actual.keys() == affected_by_period.keys()
    for period, (positive_days, estimate) in actual.items():
        exact_count = len(set(affected_by_period[period]))
        assert positive_days == len(affected_by_period[period])
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)
