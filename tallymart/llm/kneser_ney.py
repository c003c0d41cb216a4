"""Interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998) over arrays of counts.

An n-gram is stored as its context words, most recent first, followed by the predicted word. N-grams
of any order with the same context therefore share a prefix and can be smoothed independently of
the rest.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

MAX_ORDER = 4

# Token ID used both as start-of-text padding and as the predicted end-of-text marker.
BOUNDARY_ID = 0

# Discounts for counts of 0, 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)


@dataclass(frozen=True)
class Ngrams:
    """Distinct n-grams in ascending order, with their ``counts``.

    ``words`` is the vocabulary of sorted 64-bit keys. N-gram ``i`` is ``words[ids[:, i]]``.
    """

    words: np.ndarray
    ids: np.ndarray
    counts: np.ndarray

    def ids_among(self, vocab: np.ndarray) -> np.ndarray:
        """Remap ``ids`` to indices in ``vocab``. Out-of-vocabulary words map to ``len(vocab)``."""
        return find_key_indices(vocab, self.words).astype(np.int32).take(self.ids)

    def trimmed(self) -> "Ngrams":
        """Return the same n-grams with unused words removed from the vocabulary."""
        used = np.zeros(len(self.words), bool)
        used[self.ids] = True
        used = np.flatnonzero(used)
        new_ids = np.empty(len(self.words), np.int32)
        new_ids[used] = np.arange(len(used))
        return Ngrams(self.words[used], new_ids.take(self.ids), self.counts)


def ngram_ids(tokens: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram predicting each token of each text, including its end-of-text marker."""
    targets = np.insert(tokens.astype(np.int32), offsets[1:], BOUNDARY_ID)
    starts = offsets + np.arange(len(offsets))
    positions = np.arange(len(targets)) - np.repeat(starts[:-1], np.diff(starts))
    history = (
        np.where(positions >= lag, np.roll(targets, lag), BOUNDARY_ID)
        for lag in range(1, order)
    )
    return np.stack([*history, targets])


def aggregate_ngrams(
    vocab: np.ndarray, ids: np.ndarray, counts: np.ndarray | None = None
) -> tuple[Ngrams, np.ndarray]:
    """Sum ``counts`` (default 1) per distinct n-gram. Return the table and the sort indices."""
    sort_keys = ids[0].astype(np.int64)
    for next_ids in ids[1:]:
        if (int(sort_keys.max(initial=0)) + 1) * len(vocab) >= 1 << 63:
            sort_keys = np.unique(sort_keys, return_inverse=True)[1]
        sort_keys = sort_keys * len(vocab) + next_ids
    sort_indices = np.argsort(sort_keys)
    starts = np.flatnonzero(_run_start_mask(sort_keys[sort_indices]))
    counts = (
        np.ones(len(sort_keys), np.int64) if counts is None else counts[sort_indices]
    )
    distinct = ids.take(sort_indices[starts], axis=1)
    return Ngrams(vocab, distinct, np.add.reduceat(counts, starts)), sort_indices


def merge_ngram_tables(tables: Sequence[Ngrams]) -> Ngrams:
    """Merge n-gram tables of the same order, summing their counts."""
    vocab = _merge_vocabularies(tables)
    ids = np.concatenate([table.ids_among(vocab) for table in tables], axis=1)
    return aggregate_ngrams(
        vocab, ids, np.concatenate([table.counts for table in tables])
    )[0]


def iter_count_tables(table: Ngrams) -> Iterator[Ngrams]:
    """Yield ``table``, then each lower-order table down to bigrams.

    Lower orders use continuation counts: the number of distinct words seen before each n-gram.
    """
    yield table
    while len(table.ids) > 2:
        table = aggregate_ngrams(table.words, np.delete(table.ids, -2, axis=0))[0]
        yield table


def counts_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return the number of n-grams with a count of 1, 2, 3, 4 and 5+."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:]


def estimate_discounts(count_freqs: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from :func:`counts_of_counts`."""
    count_freqs = count_freqs[:4]
    if count_freqs.all():
        counts = np.arange(1, 4)
        discounts = (
            counts
            - (counts + 1)
            * count_freqs[0]
            / (count_freqs[0] + 2 * count_freqs[1])
            * count_freqs[1:]
            / count_freqs[:-1]
        )
        if (discounts > 0).all():
            return np.append(0.0, discounts)
    return np.array(FALLBACK_DISCOUNTS)


def unigram_probabilities(
    counts: np.ndarray, count_freqs: np.ndarray, total: int, vocab_size: int
) -> np.ndarray:
    """Return unigram probabilities for ``counts``, interpolated with the uniform distribution.

    ``total`` is the sum of counts over all ``vocab_size`` tokens in the model, and ``count_freqs``
    is their :func:`counts_of_counts`.
    """
    if not total:
        return np.full(len(counts), 1 / vocab_size)
    discounts = estimate_discounts(count_freqs)
    total_discount = discounts[[1, 2, 3, 3, 3]] @ count_freqs
    return (
        counts - discounts[np.minimum(counts, 3)] + total_discount / vocab_size
    ) / total


class SmoothedNgrams:
    """Discounted probabilities and backoff weights for all n-grams in a subset of contexts.

    ``tables`` and ``discounts`` have one entry per order, starting at bigrams. The discounts are
    estimated over the whole model, not just these counts.
    """

    def __init__(self, tables: Sequence[Ngrams], discounts: np.ndarray):
        self.words = _merge_vocabularies(tables)
        self.orders = []
        for table, order_discounts in zip(tables, discounts):
            *history, oldest_word, word = table.ids_among(self.words)
            context = np.zeros(len(word), np.int64)
            for prev_word, (context_keys, *_) in zip(history, self.orders):
                context = find_key_indices(
                    context_keys, self._extended(context, prev_word)
                )
            context = self._extended(context, oldest_word)
            is_run_start = _run_start_mask(context)
            context_keys = context[is_run_start]
            context = np.cumsum(is_run_start) - 1
            ngram_discounts = order_discounts[np.minimum(table.counts, 3)]
            totals = np.bincount(context, table.counts)
            discounted_probs = np.append(
                (table.counts - ngram_discounts) / totals[context], 0.0
            )
            backoff_weights = np.append(
                np.bincount(context, ngram_discounts) / totals, 1.0
            )
            self.orders.append(
                (
                    context_keys,
                    backoff_weights,
                    self._extended(context, word),
                    discounted_probs,
                )
            )

    def lifts(self, queries: Ngrams, unigram_probs: np.ndarray) -> np.ndarray:
        """Return the lift ``P(word | context) / P(word)`` for each n-gram in ``queries``.

        ``unigram_probs`` holds ``P(word)`` for ``queries.words``. It only affects words that the
        tables predict; for all others it cancels out.
        """
        *history, word = queries.ids_among(self.words)
        word_probs = unigram_probs[queries.ids[-1]]
        context = np.zeros(len(word), np.int64)
        lifts = np.ones(len(word))
        for prev_word, (
            context_keys,
            backoff_weights,
            ngram_keys,
            discounted_probs,
        ) in zip(history, self.orders):
            context = find_key_indices(context_keys, self._extended(context, prev_word))
            indices = find_key_indices(ngram_keys, self._extended(context, word))
            lifts = (
                discounted_probs[indices] / word_probs
                + backoff_weights[context] * lifts
            )
        return lifts

    def _extended(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        return context * (len(self.words) + 1) + word


def find_key_indices(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the sorted ``keys``, or ``len(keys)`` if it is missing."""
    if not len(keys):
        return np.zeros(len(queries), np.int64)
    indices = np.searchsorted(keys, queries)
    return np.where(keys.take(indices, mode="clip") == queries, indices, len(keys))


def _merge_vocabularies(tables: Sequence[Ngrams]) -> np.ndarray:
    words = np.sort(
        np.concatenate([np.empty(0, np.uint64), *(table.words for table in tables)])
    )
    return words[_run_start_mask(words)]


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
