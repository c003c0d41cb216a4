"""Least-squares logistic curves, ``size / (1 + exp(-rate * (day - midpoint)))``, for each place.

Each place is one row, so fitting needs no shuffle. Fits are vectorized across each Arrow batch:
the arrays below have one row per place and one column per day.
"""

from datetime import date
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, expr, pandas_udf

from tallymart.functions.names import PLACE_COLUMNS
from tallymart.models import pickle_module_by_value

pickle_module_by_value(__name__)

FIT_COLUMNS = ("wave_size", "wave_rate", "midpoint_day", "squared_error")

INITIAL_RATES = (0.02, 0.05, 0.1, 0.2)
INITIAL_MIDPOINT_STEP = 10

MAX_STEPS = 200
MAX_PERTURBATIONS = 5000
PERTURBATION_FACTORS = (0.5, 0.99, 1.01, 2.0)

# Prevents exp() overflow and underflow, which also keeps sizes and rates positive.
MAX_EXPONENT = 200


def fit_logistic_waves(
    series: DataFrame, origin: date, min_days: int = 30, min_total: int = 20
) -> DataFrame:
    """Fit a logistic curve to each series of at least ``min_days`` totals reaching ``min_total``.

    Day numbers, including ``midpoint_day``, are relative to ``origin``.
    """

    @pandas_udf(", ".join(f"{name} double" for name in FIT_COLUMNS))
    def fit(days: pd.Series, totals: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            fit_curves(_pad_arrays(days), _pad_arrays(totals)), columns=FIT_COLUMNS
        )

    day_numbers = expr(f"transform(days, day -> datediff(day, DATE'{origin}'))")
    return (
        series.withColumns(
            {"day_count": F.size("totals"), "max_total": array_max("totals")}
        )
        .where((col("day_count") >= min_days) & (col("max_total") >= max(min_total, 1)))
        .withColumn("fit", fit(day_numbers, "totals"))
        .select(*PLACE_COLUMNS, "day_count", "max_total", "fit.*")
    )


def _pad_arrays(arrays: pd.Series) -> np.ndarray:
    lengths = arrays.map(len).to_numpy()
    matrix = np.full((len(arrays), lengths.max()), np.nan)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = np.concatenate(
        arrays.tolist()
    )
    return matrix


def fit_curves(days: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the fitted size, rate, midpoint and squared error for each NaN-padded input row."""
    state = _CurveFitState(days, totals)
    state.start_from_grid()
    state.descend()
    state.nudge()
    return np.column_stack([state.curves, state.errors])


class _CurveFitState:
    """The best curve parameters so far for each place. Only updates that reduce error are kept."""

    def __init__(self, days: np.ndarray, totals: np.ndarray) -> None:
        self.observed = ~np.isnan(totals)
        self.days = np.nan_to_num(days)
        self.totals = np.nan_to_num(totals)
        self.all_rows = np.arange(len(totals))
        self.curves = np.ones((len(totals), 3))
        self.errors = np.full(len(totals), np.inf)

    def start_from_grid(self) -> None:
        """Run a coarse grid search over rates and midpoints, up to one step past the last day."""
        sizes = self.totals.max(axis=1)
        max_midpoints = self.days.max(axis=1) + INITIAL_MIDPOINT_STEP
        midpoints = range(0, int(max_midpoints.max()) + 1, INITIAL_MIDPOINT_STEP)
        for rate, midpoint in product(INITIAL_RATES, midpoints):
            self._offer(
                self.all_rows,
                np.column_stack(np.broadcast_arrays(sizes, rate, midpoint)),
            )

    def descend(self) -> None:
        """Run Levenberg-Marquardt on log size, log rate and midpoint until the error plateaus."""
        rows = self.all_rows
        damping = np.full(len(self.all_rows), 1e-2)
        for _ in range(MAX_STEPS):
            prev_errors = self.errors[rows]
            improved = self._offer(rows, self._stepped(rows, damping))
            damping = np.where(improved, np.maximum(damping / 5, 1e-10), damping * 5)
            active = np.where(
                improved, self.errors[rows] < prev_errors * (1 - 1e-9), damping < 1e8
            )
            rows, damping = rows[active], damping[active]
            if not len(rows):
                return

    def nudge(self) -> None:
        """Refine by coordinate search, scaling one parameter at a time while the error improves.

        This handles flat or step-shaped series, which have no finite optimum.
        """
        rows = self.all_rows
        for _ in range(MAX_PERTURBATIONS):
            prev_errors = self.errors[rows]
            for param_index, factor in product(range(3), PERTURBATION_FACTORS):
                params = self.curves[rows]
                params[:, param_index] *= factor
                self._offer(rows, params)
            rows = rows[self.errors[rows] < prev_errors * 0.999]
            if not len(rows):
                return

    def _offer(self, rows: np.ndarray, params: np.ndarray) -> np.ndarray:
        fitted = params[:, :1] * self._rise(rows, params)
        errors = np.square(self.totals[rows] - fitted).sum(axis=1)
        improved = errors < self.errors[rows]
        self.curves[rows[improved]], self.errors[rows[improved]] = (
            params[improved],
            errors[improved],
        )
        return improved

    def _rise(self, rows: np.ndarray, params: np.ndarray) -> np.ndarray:
        exponent = -params[:, 1:2] * (self.days[rows] - params[:, 2:])
        return self.observed[rows] / (
            1 + np.exp(exponent.clip(-MAX_EXPONENT, MAX_EXPONENT))
        )

    def _stepped(self, rows: np.ndarray, damping: np.ndarray) -> np.ndarray:
        params = self.curves[rows]
        size, rate, midpoint = np.hsplit(params, 3)
        sigmoid = self._rise(rows, params)
        fitted = size * sigmoid
        slope = fitted * (1 - sigmoid) * rate
        jacobian = np.stack(
            [fitted, slope * (self.days[rows] - midpoint), -slope], axis=1
        )
        normal_matrix = jacobian @ jacobian.transpose(0, 2, 1)
        normal_matrix += np.eye(3) * (damping[:, None, None] * normal_matrix + 1e-30)
        step = np.linalg.solve(
            normal_matrix, jacobian @ (self.totals[rows] - fitted)[:, :, None]
        )[:, :, 0]
        log_params = (np.log(params[:, :2]) + step[:, :2]).clip(
            -MAX_EXPONENT / 4, MAX_EXPONENT / 4
        )
        return np.column_stack([np.exp(log_params), midpoint + step[:, 2:]])
