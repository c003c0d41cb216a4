"""Vectorized quantiles of beta distributions.

The log-odds of a beta variable have a smooth, unimodal density with exponential tails, regardless
of skew. It is integrated numerically on a grid that is fine near the mode and coarser in the tails.
"""

import numpy as np

GRID_STEPS = 500

# Grid extent on each side of the mode, in standard deviations plus tail decay lengths.
DEVIATIONS, TAIL_LENGTHS = 6, 15

# Keeps the grid finite for degenerate distributions with all their mass at 0 or 1.
MIN_PARAMETER = 1e-9

# Number of distributions per block, which keeps each grid at about 1 MB.
BLOCK_ROWS = 250


def beta_quantiles(a: np.ndarray, b: np.ndarray, probability: float) -> np.ndarray:
    """Return the quantile at ``probability`` for each ``Beta(a, b)``, accurate to within 0.001."""
    params = np.stack([a, b], axis=1).clip(MIN_PARAMETER)
    unique_params, inverse_indices = np.unique(params, axis=0, return_inverse=True)
    blocks = np.array_split(unique_params, len(unique_params) // BLOCK_ROWS + 1)
    quantiles = [
        _compute_block_quantiles(block[:, :1], block[:, 1:], probability)
        for block in blocks
    ]
    return np.concatenate(quantiles)[inverse_indices]


def _compute_block_quantiles(
    a: np.ndarray, b: np.ndarray, probability: float
) -> np.ndarray:
    edges = _log_odds_grid(a, b)
    widths = np.diff(edges)
    midpoints = edges[:, 1:] - widths / 2
    log_density = a * midpoints - (a + b) * np.logaddexp(0, midpoints)
    masses = np.exp(log_density - log_density.max(axis=1, keepdims=True)) * widths
    excess_mass = np.cumsum(masses, axis=1) - probability * masses.sum(
        axis=1, keepdims=True
    )
    bin_idx = np.arange(len(a)), np.argmax(excess_mass >= 0, axis=1)
    log_odds = (
        edges[:, 1:][bin_idx] - widths[bin_idx] * excess_mass[bin_idx] / masses[bin_idx]
    )
    return np.exp(-np.logaddexp(0, -log_odds))


def _log_odds_grid(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    stddev = np.sqrt(1 / a + 1 / b)
    scale = np.minimum(stddev, 1)
    left_extent, right_extent = (
        np.arcsinh((DEVIATIONS * stddev + TAIL_LENGTHS / slope) / scale)
        for slope in (a, b)
    )
    uniform_grid = (left_extent + right_extent) * np.linspace(
        0, 1, GRID_STEPS + 1
    ) - left_extent
    return np.log(a / b) + scale * np.sinh(uniform_grid)
