"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

A single score, the dot product of the features and shared weights, is compared with ordered
thresholds: ``P(grade > k) = sigmoid(score - thresholds[k])``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np

from tallymart.llm.descent import minimize_adam

MIN_THRESHOLD_GAP = 0.01

# Most weights stay at 0, so gradient steps use an active set of features. All features are checked
# every STEPS_PER_SET steps, when the set may double, or grow by MIN_GROWTH if that is more.
STEPS_PER_SET = 25
MIN_GROWTH = 1000


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in COO format: the row, column and value of each non-zero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``A @ weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Return the transposed matrix-vector product ``A.T @ weights``."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade > k)`` for each score and ``k``. Each row sums to the expected grade."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_ordinal(
    features: SparseMatrix | Sequence[SparseMatrix],
    grades: np.ndarray,
    penalty: float,
    steps: int = 400,
    scales: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds to zero-based grades by penalised maximum likelihood.

    Weights are non-negative, with an elastic net penalty of ``penalty * (w + w**2 / 2)``. The L1
    term keeps uninformative features at 0; the L2 term spreads weight across correlated features.
    Each weight is penalised in units of its entry in ``scales``. A sequence of feature matrices is
    treated as their sum.
    """
    blocks = [features] if isinstance(features, SparseMatrix) else features
    n_features, n_thresholds = blocks[0].shape[1], max(1, grades.max(initial=0))
    scales, step_counter = np.broadcast_to(scales, n_features), count()
    active = np.empty(0, np.int64)
    active_matrix = _select_columns(blocks, active)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        nonlocal active, active_matrix
        scores = active_matrix.times(params[active] * scales[active])
        cutpoints = np.concatenate(
            [[-np.inf], np.cumsum(params[n_features:]), [np.inf]]
        )
        lower, upper = cutpoints[grades], cutpoints[grades + 1]
        gap_term = 1 / np.expm1(upper - lower)
        grad_lower = _sigmoid(lower - scores) + gap_term
        grad_upper = -_sigmoid(scores - upper) - gap_term
        grad_cutpoints = np.bincount(grades, grad_lower, len(cutpoints))
        grad_cutpoints += np.bincount(grades + 1, grad_upper, len(cutpoints))
        grad_scores = -grad_lower - grad_upper
        if next(step_counter) % STEPS_PER_SET == 0:
            full_grad = (
                scales * sum(block.transposed_times(grad_scores) for block in blocks)
                + penalty
            )
            nonzero = np.flatnonzero(params[:n_features])
            candidates = np.flatnonzero((full_grad < 0) & (params[:n_features] == 0))
            candidates = candidates[
                np.argsort((full_grad * scales)[candidates], kind="stable")
            ]
            active = np.union1d(nonzero, candidates[: max(MIN_GROWTH, len(nonzero))])
            active_matrix = _select_columns(blocks, active)
        grad_weights = np.zeros(n_features)
        grad_weights[active] = scales[active] * active_matrix.transposed_times(
            grad_scores
        )
        grad_weights[active] += penalty * (1 + params[active])
        return np.concatenate([grad_weights, np.cumsum(grad_cutpoints[-2:0:-1])[::-1]])

    # Thresholds are parameterised as the first threshold followed by successive gaps.
    initial_params = np.concatenate([np.zeros(n_features), np.ones(n_thresholds)])
    lower_bounds = np.concatenate(
        [np.zeros(n_features), [-np.inf], np.full(n_thresholds - 1, MIN_THRESHOLD_GAP)]
    )
    fitted = minimize_adam(compute_gradient, initial_params, steps, 0.3, lower_bounds)
    return fitted[:n_features] * scales, np.cumsum(fitted[n_features:])


def _select_columns(
    blocks: Sequence[SparseMatrix], columns: np.ndarray
) -> SparseMatrix:
    column_map = np.full(blocks[0].shape[1], -1)
    column_map[columns] = np.arange(len(columns))
    column_mask, triplets = column_map >= 0, []
    for block in blocks:
        indices = np.flatnonzero(column_mask.take(block.columns))
        triplets.append(
            (
                block.rows[indices],
                column_map[block.columns[indices]],
                block.values[indices],
            )
        )
    return SparseMatrix(
        *map(np.concatenate, zip(*triplets)), (blocks[0].shape[0], len(columns))
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
