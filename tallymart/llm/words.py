"""Word splitting with Spark regex patterns and vectorized helpers for Arrow text batches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Lookup table of the byte values that can be part of a word.
WORD_BYTE_MASK = np.array(
    [byte != 0x20 and not 0x09 <= byte <= 0x0D for byte in range(256)]
)

# Keep slices small: their intermediate arrays use tens of times as much memory as the text.
SLICE_BYTES = 1 << 20

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with the empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str = "text") -> Column:
    """Count the words in a text, returning 0 for null."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating null as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from data and offsets; the inverse of :func:`to_utf8_buffers`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_batch_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, up to ``max_bytes`` per slice. A larger text gets its own."""
    _, offsets = to_utf8_buffers(texts)
    start = 0
    while start < len(texts):
        stop_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = max(stop_within_limit, start + 1)
        yield slice(start, stop)
        start = stop


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` to slices of whole texts in an Arrow UDF. It must return one value per text.

    Nulls are passed as empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                func(texts[batch_slice]) for batch_slice in iter_batch_slices(texts)
            )
            # Workers are reused across tasks and would otherwise retain their peak memory.
            pa.default_memory_pool().release_unused()

    # Mark as nondeterministic so the optimizer does not duplicate the call in downstream filters.
    batch_udf = arrow_udf(apply, return_type).asNondeterministic()
    return batch_udf(make_valid_utf8(text_or_empty(text)))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batches sent to Python workers to a few slices each.

    The executor and its Python worker each hold a full batch off-heap, up to 64 MB by default.
    """
    previous_limit = spark.conf.get(ARROW_BATCH_BYTES_KEY)
    spark.conf.set(ARROW_BATCH_BYTES_KEY, 4 * SLICE_BYTES)
    try:
        yield
    finally:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, previous_limit)


@dataclass(frozen=True)
class WordBatch:
    """The dictionary-encoded words of a batch of texts, in order.

    Text ``i`` contains the words ``bounds[i]:bounds[i + 1]``. Word ``j`` is ``vocabulary[ids[j]]``
    and starts at byte offset ``starts[j]`` in the batch.
    """

    bounds: np.ndarray
    starts: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def split_words(texts: pa.Array, byte_mask: np.ndarray = WORD_BYTE_MASK) -> WordBatch:
    """Split texts into words, defined as maximal runs of the bytes selected by ``byte_mask``."""
    data, offsets = to_utf8_buffers(texts)
    is_word_byte = byte_mask.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    encoded = from_utf8_buffers(
        data[is_word_byte], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    bounds = np.searchsorted(starts, offsets)
    return WordBatch(bounds, starts, encoded.indices.to_numpy(), encoded.dictionary)


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
