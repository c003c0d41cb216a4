"""Word shingling and MinHash signatures for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallymart.llm.words import (
    to_list_array,
    lengths_to_offsets,
    split_words,
    to_struct_array,
)

# Bytes stored per MinHash value. Different minima collide with probability 1/65,536.
MINHASH_VALUE_BYTES = 2

# An odd number with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles.

    ASCII letters are lowercased. A text with fewer than ``shingle_size`` words produces a single
    shingle of all its words, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocab_hashes = map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist())
    hashes = np.fromiter(vocab_hashes, np.uint64, len(words.vocabulary))[words.ids]
    padded = np.insert(hashes, np.repeat(words.bounds[1:], shingle_size - 1), 0)
    window_count = len(padded) - shingle_size + 1
    shingles = np.zeros(max(window_count, 0), np.uint64)
    for offset in range(shingle_size):
        shingles += padded[offset : offset + window_count]
        shingles *= HASH_MULTIPLIER
        shingles ^= shingles >> 32
    starts = words.bounds[:-1] + (shingle_size - 1) * np.arange(len(texts))
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    return [
        _unique_values(shingles[start : start + count])
        for start, count in zip(starts, counts)
    ]


def shingle_lists(texts: pa.Array, shingle_size: int) -> pa.Array:
    """Return :func:`shingle_sets` as Arrow lists of signed 64-bit integers."""
    sets = shingle_sets(texts, shingle_size)
    return to_list_array(
        lengths_to_offsets([len(shingles) for shingles in sets]),
        np.concatenate(sets).view(np.int64),
    )


class MinHasher:
    """MinHash using ``hash_count`` seeded functions of the universal multiply-add-shift family."""

    def __init__(self, hash_count: int, seed: int):
        coefficients = np.random.default_rng(seed).integers(
            1 << 64, size=(2, hash_count), dtype=np.uint64
        )
        self.factors, self.terms = coefficients

    def signatures(self, sets: list[np.ndarray]) -> list[bytes | None]:
        """Return each set's signature (the low bytes of each minimum hash), or None if empty."""
        sizes = np.array([len(shingles) for shingles in sets])
        keys = np.concatenate(sets) >> 32
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        hashed = np.empty_like(keys)
        minima = np.empty((len(self.factors), len(starts)), np.uint64)
        for factor, term, min_hashes in zip(self.factors, self.terms, minima):
            np.multiply(keys, factor, out=hashed)
            hashed += term
            np.minimum.reduceat(hashed, starts, out=min_hashes)
        nonempty_signatures = iter((minima.T >> 32).astype(f"<u{MINHASH_VALUE_BYTES}"))
        return [next(nonempty_signatures).tobytes() if size else None for size in sizes]

    def sketches(self, texts: pa.Array, shingle_size: int) -> pa.Array:
        """Return the size, 128-bit fingerprint and signature of each text's shingle set."""
        sets = shingle_sets(texts, shingle_size)
        return to_struct_array(
            n_shingles=pa.array(map(len, sets), pa.int64()),
            fingerprint=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            signature=pa.array(self.signatures(sets), pa.binary()),
        )


def _unique_values(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return values[is_run_start]
