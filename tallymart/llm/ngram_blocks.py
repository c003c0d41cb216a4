"""Encode a corpus's n-grams for shuffling, as one block per text slice and shard partition.

One row per n-gram would repeat the keys of all its words. A sorted, compressed block stores each
word key only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from tallymart.llm.kneser_ney import BOUNDARY_ID, Ngrams, ngram_ids, aggregate_ngrams
from tallymart.llm.words import (
    iter_batch_slices,
    split_words,
    text_or_empty,
    to_utf8_buffers,
)

# Character categories. All other bytes, such as those of accented letters, form one more category.
CHARACTER_KINDS = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".?!",
    b",;:'\"()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
KIND_FLAGS = np.array(
    [
        1 << [*(byte in kind for kind in CHARACTER_KINDS), True].index(True)
        for byte in range(256)
    ],
    np.uint8,
)

# Number of reserved tokens: the boundary, plus a word class per combination of categories.
FIRST_WORD = BOUNDARY_ID + (2 << len(CHARACTER_KINDS))

# A word's 64-bit key is its class followed by this many bits of its hash.
HASH_BITS = 63 - len(CHARACTER_KINDS)

BLOCK_TEXT_BYTES = 4 << 20

TABLE_COLUMNS = "words binary, ids array<binary>, counts binary"


@dataclass(frozen=True)
class ShardLayout:
    """Partitioning scheme for n-grams of ``order``; ``parts`` holds each shard's partition count.

    The shard key is the word before the predicted word. The partition key is the word before that,
    or the predicted word for bigrams.
    """

    order: int
    parts: tuple[int, ...]

    def shards_of(self, word_keys: np.ndarray) -> np.ndarray:
        """Return the shard for each word key."""
        return (word_keys % len(self.parts)).astype(np.int32)

    def by_part(
        self, texts: pa.Array, shards: slice
    ) -> Iterator[tuple[int, int, Ngrams, np.ndarray]]:
        """Yield (shard, part, n-grams, text index per occurrence) for partitions of ``shards``."""
        tokenized = split_words(texts)
        keys = np.append(hash_words(tokenized.vocabulary), np.uint64(BOUNDARY_ID))
        word_keys, token_ids = np.unique(keys, return_inverse=True)
        ids = ngram_ids(
            token_ids.astype(np.int32).take(tokenized.ids), tokenized.bounds, self.order
        )
        doc_indices = np.repeat(np.arange(len(texts)), tokenized.counts + 1)
        word_shards = self.shards_of(word_keys)
        shard_mask = np.zeros(len(self.parts), bool)
        shard_mask[shards] = True
        selected = np.flatnonzero(shard_mask.take(word_shards).take(ids[0]))
        for shard, in_shard in groups(word_shards[ids[0, selected]]):
            in_shard = selected[in_shard]
            for part, in_part in groups(
                word_keys[ids[1, in_shard]] % self.parts[shard]
            ):
                ngram_indices = in_shard[in_part]
                table, sort_order = aggregate_ngrams(
                    word_keys, ids.take(ngram_indices, axis=1)
                )
                yield shard, part, table, doc_indices[ngram_indices[sort_order]]


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word to a key. Keys need no vocabulary and never collide with the boundary key."""
    data, offsets = to_utf8_buffers(words)
    classes = np.bitwise_or.reduceat(KIND_FLAGS[data], offsets[:-1]).astype(np.uint64)
    hashes = map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False))
    return (
        classes << HASH_BITS
        | np.fromiter(hashes, np.uint64, len(words)) >> 64 - HASH_BITS
    )


def word_classes(keys: np.ndarray) -> np.ndarray:
    """Extract the word class from each word key."""
    return (keys >> HASH_BITS).astype(np.int64)


def groups(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct label and its indices, both ascending. Labels must be non-negative."""
    labels = labels.astype(np.min_scalar_type(labels.max(initial=0)))
    sort_order = np.argsort(labels, kind="stable")
    for indices in np.split(
        sort_order, np.flatnonzero(np.diff(labels[sort_order])) + 1
    ):
        if len(indices):
            yield int(labels[indices[0]]), indices


def build_ngram_blocks(
    docs: DataFrame, layout: ShardLayout, shards: slice = slice(None)
) -> DataFrame:
    """Build the blocks for ``shards`` from rows of ``document`` (a non-null integer) and ``text``.

    Each block has a ``shard``, a ``part``, an ``ngrams`` count, the :func:`serialize_table` columns
    and two :func:`compress_int64` arrays: ``documents``, and ``owners``, which holds an index into
    ``documents`` for each n-gram occurrence.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], BLOCK_TEXT_BYTES):
                doc_ids = batch["document"][row_slice].to_numpy()
                parts = layout.by_part(batch["text"][row_slice], shards)
                if blocks := [_block(doc_ids, *part) for part in parts]:
                    yield pa.RecordBatch.from_pylist(blocks)
            pa.default_memory_pool().release_unused()

    return docs.select(
        "document", make_valid_utf8(text_or_empty()).alias("text")
    ).mapInArrow(
        build_blocks,
        f"shard long, part long, ngrams long, {TABLE_COLUMNS}, documents binary, owners binary",
    )


def compress_int64(values: np.ndarray) -> bytes:
    """Byte-shuffle and zstd-compress 64-bit integers, using the narrowest width that fits them."""
    values = values.astype("<u8")
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=width * len(values))
    chunks = [bytes([width])]
    for plane in values.view(np.uint8).reshape(-1, 8).T[:width].copy():
        chunks += stream.compress(plane), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*chunks, stream.flush()])


def unpacked(data: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decompress an array written by :func:`compress_int64`."""
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for position, plane in enumerate(planes):
        values[:, position] = plane
    return values.view("<u8").ravel().astype(dtype)


def serialize_table(table: Ngrams) -> dict:
    """Serialize to ``TABLE_COLUMNS``, dropping unused words and delta-encoding sorted arrays."""
    table = table.trimmed()
    word_keys, ids = table.words, table.ids
    ids[:2] = np.diff(ids[:2], prepend=np.int32(0)) % len(word_keys)
    return {
        "words": compress_int64(np.diff(word_keys, prepend=np.uint64(0))),
        "ids": [compress_int64(word_ids) for word_ids in ids],
        "counts": compress_int64(table.counts),
    }


def deserialize_table(row: dict) -> Ngrams:
    """Rebuild an n-gram table from a row written by :func:`serialize_table`."""
    word_keys = np.cumsum(unpacked(row["words"], np.uint64))
    delta_decoded = (
        np.cumsum(unpacked(deltas)) % len(word_keys) for deltas in row["ids"][:2]
    )
    ids = np.stack([*delta_decoded, *map(unpacked, row["ids"][2:])], dtype=np.int32)
    return Ngrams(word_keys, ids, unpacked(row["counts"]))


def _block(
    doc_ids: np.ndarray, shard: int, part: int, table: Ngrams, doc_indices: np.ndarray
) -> dict:
    has_ngrams = np.bincount(doc_indices, minlength=len(doc_ids)) > 0
    return {
        "shard": shard,
        "part": part,
        "ngrams": len(doc_indices),
        **serialize_table(table),
        "documents": compress_int64(doc_ids[has_ngrams]),
        "owners": compress_int64((np.cumsum(has_ngrams) - 1)[doc_indices]),
    }
