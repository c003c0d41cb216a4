"""Test per-series curve fits against their mathematical definitions."""

from collections import defaultdict
from datetime import date, timedelta
from itertools import product
from statistics import fmean

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymart.models.logistic import fit_logistic_waves
from tallymart.models.monotone import fit_isotonic_regression, fit_monotone_totals
from tallymart.queries.fits import logistic_wave_fit, series_monotone_fit
from tests import brute_force
from tests.helpers import physical_plan, rows, make_series_df

ORIGIN = date(2020, 1, 22)


@settings(deadline=None)
@given(st.lists(st.integers(0, 20) | st.just(10**12 - 1), min_size=1, max_size=12))
def test_isotonic_regression_matches_max_min_formula(totals):
    indices = range(len(totals))
    expected = [
        max(
            min(fmean(totals[low : high + 1]) for high in indices[i:])
            for low in indices[: i + 1]
        )
        for i in indices
    ]
    assert fit_isotonic_regression(np.array(totals)).tolist() == pytest.approx(expected)


def test_monotone_fit_minimizes_squared_error_for_every_series(spark, data_dir):
    actual = defaultdict(list)
    for country, province, *record in rows(series_monotone_fit(spark, data_dir)):
        actual[country, province].append(record)
    assert actual.keys() == brute_force.totals(data_dir).keys()
    for place, totals in brute_force.totals(data_dir).items():
        days, values, fitted = zip(*actual[place])
        assert list(zip(days, values)) == list(totals.items())
        # At the optimum, the cumulative residual is non-negative, and 0 wherever the fit increases.
        increments = np.diff(fitted, append=np.inf)
        cum_residual = np.cumsum(np.subtract(values, fitted))
        tolerance = 1e-12 * sum(values)
        assert (increments >= 0).all() and (cum_residual >= -tolerance).all()
        assert (cum_residual[increments > 0] <= tolerance).all()


def logistic_curve(days, size, rate, midpoint):
    return size / (1 + np.exp(np.minimum(-rate * (days - midpoint), 700)))


def test_logistic_fit_recovers_known_parameters(spark):
    totals = {
        ORIGIN + timedelta(day): round(logistic_curve(day, 5e6, 0.13, 71.5))
        for day in range(120)
    }
    fit = fit_logistic_waves(make_series_df(spark, {"North": totals}), ORIGIN).first()
    assert (fit.wave_size, fit.wave_rate, fit.midpoint_day) == pytest.approx(
        (5e6, 0.13, 71.5)
    )


def test_logistic_fit_is_not_improved_by_grid_search_or_perturbation(spark, data_dir):
    waves = {
        place: {
            (day - ORIGIN).days: n
            for day, n in totals.items()
            if day <= date(2020, 6, 15)
        }
        for place, totals in brute_force.totals(data_dir).items()
    }
    waves = {
        place: w for place, w in waves.items() if len(w) >= 30 and max(w.values()) >= 20
    }
    actual = {row[:2]: row[2:] for row in rows(logistic_wave_fit(spark, data_dir))}
    assert actual.keys() == waves.keys()
    for place, (day_count, max_total, *fit_params, error) in actual.items():
        days, totals = np.array(list(waves[place].items())).T
        grid_params = product([max_total], (0.02, 0.05, 0.1, 0.2), range(0, 151, 10))
        perturbed_params = np.array(fit_params) * (
            1 + np.vstack([np.eye(3), -np.eye(3)]) / 100
        )
        fit_sse, min_grid_sse, min_perturbed_sse = (
            min(
                np.square(totals - logistic_curve(days, *params)).sum()
                for params in candidates
            )
            for candidates in ([fit_params], grid_params, perturbed_params)
        )
        assert (day_count, max_total) == (len(totals), totals.max())
        assert min(fit_params[:2]) > 0
        assert error == pytest.approx(fit_sse)
        assert (
            fit_sse <= min_grid_sse * (1 + 1e-9) and min_perturbed_sse >= 0.99 * fit_sse
        )


def test_monotone_fit_does_not_use_arrow_udf(spark):
    totals = {
        ORIGIN + timedelta(day): total
        for day, total in enumerate([1, 5, 2, 10**12 - 1])
    }
    fitted_df = fit_monotone_totals(
        make_series_df(spark, {"North": totals, "South": {}})
    )
    assert "ArrowEvalPython" not in physical_plan(fitted_df)
    assert rows(fitted_df, "fitted_value") == [(1,), (3.5,), (3.5,), (10**12 - 1,)]
