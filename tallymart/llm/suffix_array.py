"""Word-level suffix arrays and repeat detection for batches of texts."""

import numpy as np

from tallymart.llm.words import WordBatch


def build_suffix_array(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) lengths of adjacent suffixes.

    The last token must be unique. Suffixes are sorted by prefix doubling, with each pass sorting
    only those that are still tied. The ranks from each pass are then used to compute the LCP
    lengths, one bit per pass.
    """
    num_tokens = len(tokens)
    suffix_array = np.argsort(tokens)
    keys = tokens[suffix_array]
    tied = np.arange(num_tokens)
    rank = np.empty(num_tokens, np.int32)
    rank_levels = []
    while len(tied):
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffix_array[tied]] = np.maximum.accumulate(
            np.where(is_boundary[:-1], tied, 0)
        )
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        suffixes = suffix_array[tied]
        keys = (
            rank[suffixes].astype(np.int64) * num_tokens
            + rank[suffixes + (1 << len(rank_levels))]
        )
        sort_order = np.argsort(keys)
        suffix_array[tied], keys = suffixes[sort_order], keys[sort_order]
        rank_levels.append(rank.copy())
    return suffix_array, _common_prefix_lengths(
        suffix_array[:-1], suffix_array[1:], rank_levels
    )


def _common_prefix_lengths(
    left: np.ndarray, right: np.ndarray, rank_levels: list[np.ndarray]
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes starting at ``left`` and ``right``.

    ``rank_levels[k]`` is equal at two positions if and only if the ``2**k`` tokens starting at
    those positions are equal.
    """
    lcp = np.zeros(len(left), np.int64)
    pairs = np.arange(len(left))
    for level, rank in enumerate(rank_levels):
        pairs = pairs[rank[left[pairs]] == rank[right[pairs]]]
        lcp[pairs] = 1 << level
    for level in reversed(range(len(rank_levels))):
        pairs = np.flatnonzero(lcp > 1 << level)
        rank, matched_len = rank_levels[level], lcp[pairs]
        lcp[
            pairs[rank[left[pairs] + matched_len] == rank[right[pairs] + matched_len]]
        ] += (1 << level)
    return lcp


def find_maximal_repeats(
    words: WordBatch, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return batch-level start and end word offsets of sequences repeated within the same text.

    Occurrences may overlap. Only repeats of at least ``min_words`` words that are not contained in
    a longer repeat are returned. Both starts and ends are in ascending order.
    """
    # Give each text its own token ID range and sentinel so common prefixes never cross texts.
    stride = len(words.vocabulary) + 1
    text_indices = np.arange(len(words.counts))
    tokens = np.insert(
        words.owners * stride + words.ids + 1, words.bounds[1:], text_indices * stride
    )
    suffix_array, lcp = build_suffix_array(tokens)

    # The longest repeat starting at a suffix is the larger of its LCPs with the adjacent suffixes.
    repeat_lengths = np.empty(len(tokens), np.int64)
    repeat_lengths[suffix_array] = np.maximum(np.append(lcp, 0), np.append(0, lcp))
    repeat_lengths = np.delete(repeat_lengths, words.bounds[1:] + text_indices)
    starts = np.flatnonzero(
        (repeat_lengths >= min_words) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    return starts, starts + repeat_lengths[starts]


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text. Starts and ends must be sorted."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return (
        starts[is_boundary[:-1]],
        ends[is_boundary[1:]],
        text_indices[is_boundary[:-1]],
    )
