"""Balanced sharding that minimizes the maximum shard size without splitting groups of rows.

Groups are sorted by hash, and each shard is a contiguous range of them. Binary search finds the
smallest capacity at which a greedy pass fits all groups into the shards. The groups stay in a
table: the search uses per-block totals and loads only blocks that contain a candidate boundary.
"""

from collections.abc import Sequence
from math import isqrt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    octet_length,
    shiftright,
    when,
    xxhash64,
)

from tallymart.llm.frames import unwrap_rows, wrap_rows
from tallymart.llm.words import lengths_to_offsets, text_or_empty
from tallymart.operators.relational import with_preceding_weight
from tallymart.scratch import materialize, temporary_folder


def stored_size(text: Column | str = "text") -> Column:
    """Return a text's size in a shard: its UTF-8 byte length plus one separator byte."""
    return octet_length(text_or_empty(text)).cast("long") + 1


def assign_shards(
    rows: DataFrame,
    shards: int = 16,
    size: Column | None = None,
    group: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``shard`` (zero-based) and ``slot`` (contiguous from 0 per shard, randomized).

    By default, rows are sized by :func:`stored_size` and grouped by text, treating null as empty.
    A group larger than every other shard gets its own shard, and the rest are still balanced.
    Shards are empty only if there are fewer groups than shards.

    Every row gets a unique slot, including duplicates and rows with a null ``doc_id``. Null or
    negative sizes count as 0. Other columns are preserved unless they share a name with an output
    column. ``rows`` is counted and then scanned three times.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    keyed_rows = wrap_rows(
        rows,
        size=greatest(stored_size() if size is None else size.cast("long"), lit(0)),
        key=xxhash64(lit(seed), text_or_empty() if group is None else group),
        draw=xxhash64(lit(seed), "doc_id"),
    )
    # At this block count, the block totals use about as much memory as one loaded block per shard.
    block = _leading_bits(col("key"), isqrt(rows.count() * shards))
    with temporary_folder(rows.sparkSession) as scratch_dir:
        groups = (
            keyed_rows.groupBy("key")
            .agg(F.sum("size").alias("size"))
            .withColumn("block", block)
        )
        prefix_sums = GroupPrefixSums(materialize(groups.sort("key"), scratch_dir))
        boundaries = find_greedy_boundaries(
            prefix_sums, find_min_capacity(prefix_sums, shards), shards
        )
        boundary_keys = [
            prefix_sums.key(rank) for rank in boundaries if rank < prefix_sums.count
        ]
    sharded_rows = keyed_rows.withColumn(
        "shard", _search_sorted_keys(col("key"), boundary_keys)
    )
    bucket = _leading_bits(col("draw"), isqrt(prefix_sums.count // shards))
    ranked_rows = with_preceding_weight(
        sharded_rows, "shard", bucket, ["draw", "key"], lit(1)
    )
    return unwrap_rows(
        ranked_rows.withColumnRenamed("weight_ahead", "slot"), "size", "shard", "slot"
    )


def write_shards(
    docs: DataFrame, output_dir: str, shards: int = 16, seed: int = 0
) -> None:
    """Write documents as Parquet, partitioned by ``shard``, to the new directory ``output_dir``.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    assign_shards(docs, shards, seed=seed).sort("shard", "slot").write.parquet(
        output_dir, partitionBy="shard"
    )


class GroupPrefixSums:
    """Prefix sums over a table of groups (``block``, ``key``, ``size``), ordered by key.

    A block is a key range. If the table is sorted, reading one block skips most other data pages.
    """

    def __init__(self, groups: DataFrame):
        self._groups = groups
        block_stats = groups.groupBy("block").agg(
            count("*"), F.sum("size"), F.max("size")
        )
        columns = (
            column.to_numpy()
            for column in block_stats.toArrow().sort_by("block").columns
        )
        self._blocks, counts, sizes, max_sizes = columns
        self._ranks = lengths_to_offsets(counts)
        self._totals = lengths_to_offsets(sizes)
        self._loaded: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.count, self.size = int(self._ranks[-1]), int(self._totals[-1])
        self.largest = int(max_sizes.max(initial=0))

    def total(self, rank: int) -> int:
        """Return the total size of the first ``rank`` groups."""
        block = _find_range_index(self._ranks, rank)
        if rank == self._ranks[block]:
            return int(self._totals[block])
        return int(self._block(block)[1][rank - self._ranks[block]])

    def key(self, rank: int) -> int:
        """Return the key of the group at the zero-based position ``rank``."""
        block = _find_range_index(self._ranks, rank)
        return int(self._block(block)[0][rank - self._ranks[block]])

    def reach(self, limit: int, prefetch_limits: Sequence[int] = ()) -> int:
        """Return the number of leading groups whose total size fits within ``limit``.

        On a cache miss, the blocks needed for ``prefetch_limits`` are loaded as well.
        """
        if limit >= self.size:
            return self.count
        block = _find_range_index(self._totals, limit)
        if block not in self._loaded:
            self._load(
                {
                    block,
                    *(
                        _find_range_index(self._totals, offset)
                        for offset in prefetch_limits
                        if offset < self.size
                    ),
                }
            )
        return int(self._ranks[block]) + _find_range_index(self._block(block)[1], limit)

    def _block(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        if block not in self._loaded:
            self._load({block})
        return self._loaded[block]

    def _load(self, blocks: set[int]) -> None:
        missing = sorted(blocks - self._loaded.keys())
        block_groups = self._groups.filter(
            col("block").isin(self._blocks[missing].tolist())
        )
        table = block_groups.select("key", "size").toArrow().sort_by("key")
        keys, sizes = (column.to_numpy() for column in table.columns)
        offsets = lengths_to_offsets(np.diff(self._ranks)[missing])
        for block, start, stop in zip(missing, offsets, offsets[1:]):
            totals = self._totals[block] + lengths_to_offsets(sizes[start:stop])
            self._loaded[block] = keys[start:stop], totals


def find_greedy_boundaries(
    prefix_sums: GroupPrefixSums, capacity: int, shards: int
) -> list[int]:
    """Fill shards greedily and return the cumulative number of groups assigned after each.

    While groups remain, a shard takes at least one, even if it exceeds ``capacity``, and reserves
    one for each remaining shard where possible.
    """
    boundaries, num_assigned = [], 0
    for remaining_shards in reversed(range(shards)):
        limit = prefix_sums.total(num_assigned) + capacity
        max_boundary = prefix_sums.reach(
            limit, range(limit, limit + remaining_shards * capacity + 1, capacity)
        )
        num_assigned = min(
            prefix_sums.count,
            max(
                num_assigned + 1,
                min(max_boundary, prefix_sums.count - remaining_shards),
            ),
        )
        boundaries.append(num_assigned)
    return boundaries


def find_min_capacity(prefix_sums: GroupPrefixSums, shards: int) -> int:
    """Return the smallest capacity at which :func:`find_greedy_boundaries` assigns every group."""
    avg_shard_size = -(-prefix_sums.size // shards)
    low = max(1, avg_shard_size if prefix_sums.largest <= avg_shard_size else 0)
    high = avg_shard_size + prefix_sums.largest
    while low < high:
        mid = (low + high) // 2
        if find_greedy_boundaries(prefix_sums, mid, shards)[-1] == prefix_sums.count:
            high = mid
        else:
            low = mid + 1
    return low


def _find_range_index(starts: np.ndarray, value: int) -> int:
    return int(np.searchsorted(starts, value, "right")) - 1


def _leading_bits(key: Column, min_buckets: int) -> Column:
    """Bucket 64-bit keys into at least ``min_buckets`` equal-width ranges, preserving order."""
    return shiftright(key, 64 - max(1, min_buckets.bit_length()))


def _search_sorted_keys(
    key: Column, sorted_keys: Sequence[int], offset: int = 0
) -> Column:
    """Build a binary search expression that counts the ``sorted_keys`` that are at most ``key``."""
    if not sorted_keys:
        return lit(offset)
    mid = len(sorted_keys) // 2
    left = _search_sorted_keys(key, sorted_keys[:mid], offset)
    right = _search_sorted_keys(key, sorted_keys[mid + 1 :], offset + mid + 1)
    return when(key < sorted_keys[mid], left).otherwise(right)
