"""A linear-chain conditional random field (Lafferty et al., 2001) over batches of sequences.

Each token is represented by a type ID, and each type has a set of features. A label's score depends
on the features of the tokens at :data:`WINDOW_OFFSETS` and on the previous label.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tallymart.llm.descent import minimize_adam
from tallymart.llm.words import lengths_to_offsets

WINDOW_OFFSETS = (-2, -1, 0, 1, 2)

# The only feature of the padding positions before and after a sequence.
PADDING_FEATURE = "beyond"


class SequenceBatch:
    """Token sequences packed in time-major order, so each step is vectorized across the batch.

    Sequence ``i`` spans tokens ``offsets[i]:offsets[i + 1]``, and ``features[type_ids[j]]`` are the
    features of token ``j``. ``order`` lists the token indices by time step, and within each step by
    descending sequence length.
    """

    def __init__(
        self,
        offsets: np.ndarray,
        type_ids: np.ndarray,
        features: Sequence[Sequence[str]],
    ):
        lengths = np.diff(offsets)
        token_indices = np.arange(len(type_ids))
        positions = token_indices - np.repeat(offsets[:-1], lengths)
        remaining = np.repeat(offsets[1:], lengths) - token_indices - 1
        length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
        starts = lengths_to_offsets(np.bincount(positions))
        self.order = np.empty(len(type_ids), np.int64)
        self.order[starts[positions] + np.repeat(length_rank, lengths)] = token_indices
        self.steps = [
            slice(*bounds) for bounds in zip(starts.tolist(), starts[1:].tolist())
        ]
        self.features = [*features, [PADDING_FEATURE]]
        self.windows = []
        for shift in WINDOW_OFFSETS:
            in_bounds = (positions >= -shift) & (remaining >= shift)
            self.windows.append(
                np.where(in_bounds, np.roll(type_ids, -shift), len(features))[
                    self.order
                ]
            )

    def links(self) -> Iterator[tuple[slice, slice]]:
        """Yield aligned (previous, current) token slices for each time step after the first."""
        for prev_step, step in zip(self.steps, self.steps[1:]):
            yield slice(prev_step.start, prev_step.start + step.stop - step.start), step


@dataclass(frozen=True)
class Crf:
    """A fitted CRF with ``weights[window, feature, label]`` and ``transitions[from, to]``."""

    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, batch: SequenceBatch) -> np.ndarray:
        """Return the emission score of each label for each token, in ``batch.order``."""
        return _compute_emission_scores(
            batch, _build_feature_incidence(batch, self.features), self.weights
        )

    def decode(self, batch: SequenceBatch) -> np.ndarray:
        """Return each token's label on the highest-scoring path, using Viterbi decoding."""
        path_scores = self.scores(batch).T.copy()
        transitions = self.transitions[:, :, None]
        step_pairs = list(batch.links())
        for prev_step, step in step_pairs:
            path_scores[:, step] += (path_scores[:, None, prev_step] + transitions).max(
                axis=0
            )
        for prev_step, step in reversed(step_pairs):
            path_scores[:, prev_step] += self.transitions[
                :, path_scores[:, step].argmax(axis=0)
            ]
        labels = np.empty(len(batch.order), np.int64)
        labels[batch.order] = path_scores.argmax(axis=0)
        return labels


def fit_crf(
    batch: SequenceBatch,
    labels: np.ndarray,
    label_count: int,
    l2_penalty: float = 0.1,
    steps: int = 120,
) -> Crf:
    """Fit a CRF by maximizing log-likelihood minus ``l2_penalty / 2`` times the squared L2 norm."""
    names = sorted({name for type_features in batch.features for name in type_features})
    features = {name: index for index, name in enumerate(names)}
    incidence = _build_feature_incidence(batch, features)
    one_hot = np.eye(label_count)[labels[batch.order]]
    observed_counts = sum(
        one_hot[prev_step].T @ one_hot[step] for prev_step, step in batch.links()
    )

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            params[label_count:].reshape(len(WINDOW_OFFSETS), -1, label_count),
            params[:label_count],
        )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights, transitions = unpack_params(params)
        marginals, expected_counts = compute_marginals(
            batch, _compute_emission_scores(batch, incidence, weights), transitions
        )
        errors = (marginals - one_hot).T.copy()
        by_type = (
            _sum_by_group(errors, window, len(batch.features))
            for window in batch.windows
        )
        by_feature = (
            _sum_by_group(grad[:, incidence[0]], incidence[1], len(names)).T
            for grad in by_type
        )
        return (
            np.concatenate([expected_counts - observed_counts, *by_feature])
            + l2_penalty * params
        )

    initial_params = np.zeros(
        (label_count + len(WINDOW_OFFSETS) * len(names), label_count)
    )
    return Crf(
        features,
        *unpack_params(
            minimize_adam(compute_gradient, initial_params, steps, 0.3).astype(
                np.float32
            )
        )
    )


def compute_marginals(
    batch: SequenceBatch, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-token label marginals and expected transition counts, using forward-backward."""
    exp_emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = _normalize_rows(exp_emissions)
    backward = np.ones_like(exp_emissions)
    expected_counts = np.zeros_like(exp_transitions)
    step_pairs = list(batch.links())
    for prev_step, step in step_pairs:
        forward[step] = _normalize_rows(
            forward[prev_step] @ exp_transitions * exp_emissions[step]
        )
    for prev_step, step in reversed(step_pairs):
        message = exp_emissions[step] * backward[step]
        message /= (forward[prev_step] @ exp_transitions * message).sum(
            axis=1, keepdims=True
        )
        backward[prev_step] = message @ exp_transitions.T
        expected_counts += forward[prev_step].T @ message * exp_transitions
    return forward * backward, expected_counts


def _build_feature_incidence(
    batch: SequenceBatch, features: dict[str, int]
) -> np.ndarray:
    """Return a 2 x N array of (type ID, feature index) pairs, skipping unknown features."""
    pairs = [
        (type_id, features[name])
        for type_id, names in enumerate(batch.features)
        for name in names
        if name in features
    ]
    return np.array(pairs, np.int64).reshape(-1, 2).T


def _compute_emission_scores(
    batch: SequenceBatch, incidence: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    scores = np.zeros((len(batch.order), weights.shape[2]), weights.dtype)
    for window, window_weights in zip(batch.windows, weights):
        by_type = _sum_by_group(
            window_weights[incidence[1]].T, incidence[0], len(batch.features)
        )
        scores += np.ascontiguousarray(by_type.T, weights.dtype).take(window, axis=0)
    return scores


def _sum_by_group(
    rows: np.ndarray, group_ids: np.ndarray, group_count: int
) -> np.ndarray:
    return np.array([np.bincount(group_ids, row, group_count) for row in rows])


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
