"""Pack document pieces into training sequences using best-fit decreasing bin packing.

Each partition is packed independently, and nearly full bins are final. The remaining bins are
merged in a tree reduction, where each node packs its children's underfull bins as items.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from tallymart.llm.frames import unwrap_rows, wrap_rows
from tallymart.llm.tokens import tokenize_documents
from tallymart.llm.words import small_batches
from tallymart.operators.relational import union_all
from tallymart.scratch import materialize

PLACEMENT_SCHEMA = (
    "item long, length long, sequence_id long, offset long, node long, final boolean"
)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Run :func:`~tallymart.llm.tokens.tokenize_documents`, then :func:`pack_pieces`."""
    with small_batches(docs.sparkSession):
        return pack_pieces(
            tokenize_documents(docs, tokenizer_path, capacity, end_id), capacity
        )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    nearly_full: float = 0.99,
    pieces_per_task: int = 50_000,
    fan_in: int = 16,
) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` within that sequence.

    A sequence holds at most ``capacity`` tokens, laid out contiguously from offset 0. Each task
    handles at most roughly ``pieces_per_task`` pieces: a node passes its emptiest underfull bins to
    its parent, up to its share of that limit, and emits the rest as sequences unchanged.

    Every row is placed exactly once, including duplicates. A null length counts as 0; a negative
    length or one above ``capacity`` raises ``ValueError``. Equal lengths are placed in row order.
    Other columns are preserved, except any with the same name as an output column.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    length = zeroifnull("length").cast("long")
    items = materialize(
        wrap_rows(pieces, length=length, item=monotonically_increasing_id())
    )
    n_pieces, n_invalid = items.agg(
        count("*"), count_if(~items.length.between(0, capacity))
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have a length outside 0 to {capacity}")

    n_nodes = max(1, -(-n_pieces // pieces_per_task))
    underfull = items.select(
        "item",
        "length",
        col("item").alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
        pmod(xxhash64("item"), lit(n_nodes)).alias("node"),
    )
    final_placements = []
    while True:
        max_open_pieces = pieces_per_task // fan_in if n_nodes > 1 else 0
        packer = _make_node_packer(capacity, nearly_full * capacity, max_open_pieces)
        placements = materialize(
            underfull.groupBy("node").applyInPandas(packer, PLACEMENT_SCHEMA)
        )
        final_placements.append(
            placements.where("final").select("item", "sequence_id", "offset")
        )
        if n_nodes == 1:
            return unwrap_rows(
                items.join(union_all(final_placements), "item"), "sequence_id", "offset"
            )
        underfull = placements.where("NOT final").withColumn(
            "node", expr(f"node DIV {fan_in}")
        )
        n_nodes = -(-n_nodes // fan_in)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_documents` output to one row per sequence, with ids and offsets."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            ids.alias("ids"),
        )
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, largest first, to the fullest bin that can hold it.

    Return each item's bin, identified by the index of the bin's first item, and its offset in it.
    """
    bins, offsets = np.empty((2, len(sizes)), np.int64)
    free_sizes: list[int] = []
    bins_by_free_size = defaultdict(list)
    sort_order = np.argsort(-sizes, kind="stable")
    for item, size in zip(sort_order.tolist(), sizes[sort_order].tolist()):
        index = bisect_left(free_sizes, size)
        if index == len(free_sizes):
            bin_id, free_size = item, capacity
        else:
            free_size = free_sizes[index]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[index]
        bins[item], offsets[item] = bin_id, capacity - free_size
        if not bins_by_free_size[free_size - size]:
            insort(free_sizes, free_size - size)
        bins_by_free_size[free_size - size].append(bin_id)
    return bins, offsets


def _make_node_packer(
    capacity: int, fill_threshold: float, max_open_pieces: int
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Return a function that merges a node's bins, leaving at most ``max_open_pieces`` open."""

    def pack_node(pieces: pd.DataFrame) -> pd.DataFrame:
        sequence_ids, old_bin = np.unique(pieces["sequence_id"], return_inverse=True)
        sizes = np.bincount(old_bin, pieces["length"]).astype(np.int64)
        target_bins, bin_offsets = best_fit_decreasing(sizes, capacity)
        new_bin = target_bins[old_bin]
        fill_levels = np.bincount(new_bin, pieces["length"])
        piece_counts = np.bincount(new_bin)
        fill_order = np.argsort(fill_levels, kind="stable")
        is_final = fill_levels >= fill_threshold
        is_final[fill_order[np.cumsum(piece_counts[fill_order]) > max_open_pieces]] = (
            True
        )
        return pieces.assign(
            sequence_id=sequence_ids[new_bin],
            offset=pieces["offset"] + bin_offsets[old_bin],
            final=is_final[new_bin],
        )

    return pack_node
