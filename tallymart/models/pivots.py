"""A two-level pivot index that partitions curves into cells by cosine similarity.

Each curve is assigned to the region of its nearest top-level pivot, then to the cell of the nearest
pivot in that region. Only top-level pivots are broadcast. Cell pivots stay in a DataFrame and are
cogrouped with their region's curves in a shuffle, so the number of cells can scale with the data.

Pivots are sampled from the curves, so dense areas get more regions and more cells.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    count,
    explode,
    expr,
    lit,
    pandas_udf,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallymart.functions.names import PLACE_COLUMNS, place_hash
from tallymart.models import pickle_module_by_value
from tallymart.scratch import materialize
from tallymart.sources.tables import create_local_df

pickle_module_by_value(__name__)

# Minimum average cell size. Smaller cells would only split neighbours across boundaries.
MIN_CELL_SIZE = 48

# Target number of curves per salt bucket (lane). Salting spreads a large region across tasks.
CURVES_PER_LANE = 250_000

# The number of similarities that a task computes at a time.
BLOCK_SIZE = 2**17

# Maximum query rows per call, since each query can produce output rows for many cells.
VISITORS_PER_CALL = 1000


@dataclass(frozen=True)
class PivotIndex:
    """Top-level pivots (``top``), cell ``pivots`` and salt bucket counts per region (``lanes``).

    The number of regions is about the number of cells per region: a few thousand for tens of
    billions of curves.
    """

    top: Broadcast
    pivots: DataFrame
    lanes: DataFrame

    def locate(self, points: DataFrame) -> DataFrame:
        """Assign each place to a ``cell`` based on its ``shape``."""
        return self.within(points, lit(-1.0))

    def within(self, points: DataFrame, radius: Column) -> DataFrame:
        """Return a row for each place's own ``cell`` and each cell with a boundary within ``radius``."""
        top_pivots, columns = self.top, points.columns

        @pandas_udf("array<int>")
        def find_regions(shapes: pd.Series, radii: pd.Series) -> pd.Series:
            return pd.Series(
                list(
                    _find_nearby_pivots(
                        l2_normalize_rows(shapes), top_pivots.value, radii.to_numpy()
                    )
                )
            )

        def find_cells(
            queries: pd.DataFrame, pivots: pd.DataFrame
        ) -> Iterator[pd.DataFrame]:
            vectors = l2_normalize_rows(queries["shape"]), l2_normalize_rows(
                pivots["shape"]
            )
            pivot_indices = list(
                _find_nearby_pivots(*vectors, queries.radius.to_numpy())
            )
            probes = queries[columns].take(
                np.repeat(range(len(pivot_indices)), list(map(len, pivot_indices)))
            )
            yield probes.assign(
                cell=pivots.cell.to_numpy()[np.concatenate(pivot_indices)]
            )

        queries = (
            points.withColumn("radius", radius)
            .withColumn("region", explode(find_regions("shape", "radius")))
            .join(broadcast(self.lanes), "region")
            .withColumn("lane", pmod(place_hash(seed=1), "lanes"))
        )
        salted_pivots = self.pivots.join(broadcast(self.lanes), "region")
        salted_pivots = salted_pivots.withColumn(
            "lane", expr("explode(sequence(0, lanes - 1))")
        )
        schema = StructType([*points.schema, self.pivots.schema["cell"]])
        return apply_cogrouped_batches(
            queries, salted_pivots, ["region", "lane"], find_cells, schema
        )


def build_pivot_index(points: DataFrame, cell_size: int) -> PivotIndex:
    """Build an index on ``shape`` whose cells average at most about ``cell_size`` places.

    Smaller inputs of n places get about sqrt(n) cells. Pivots are sampled by hash.
    """
    spark = points.sparkSession
    num_points = max(points.count(), 1)
    num_cells = math.ceil(
        num_points / max(min(math.sqrt(num_points), cell_size), MIN_CELL_SIZE)
    )
    top_pivots = [
        row.shape
        for row in points.orderBy(place_hash(seed=3)).take(math.isqrt(num_cells))
    ]
    top_pivots = (
        np.unique(l2_normalize_rows(top_pivots), axis=0)
        if top_pivots
        else np.empty((0, 0))
    )
    broadcast_pivots = spark.sparkContext.broadcast(top_pivots)

    @pandas_udf("int")
    def assign_region(shapes: pd.Series) -> pd.Series:
        blocks = iter_similarity_blocks(
            l2_normalize_rows(shapes), broadcast_pivots.value
        )
        return pd.Series(np.concatenate([block.argmax(axis=1) for _, block in blocks]))

    # Use each top-level pivot as a cell pivot too, so every region has at least one cell.
    top_pivots_df = create_local_df(
        spark, enumerate(top_pivots.tolist()), "region int, shape array<double>"
    )
    sampled = points.where(
        place_hash() / 2.0**64 + 0.5 < (num_cells - len(top_pivots)) / num_points
    )
    sampled = materialize(
        top_pivots_df.union(sampled.select(assign_region("shape"), "shape"))
    )
    num_buckets = ceil(count("*") * (num_points / num_cells / CURVES_PER_LANE)).alias(
        "lanes"
    )
    pivots = sampled.distinct().withColumn("cell", xxhash64("region", "shape"))
    return PivotIndex(
        broadcast_pivots, pivots, sampled.groupBy("region").agg(num_buckets)
    )


def apply_cogrouped_batches(
    queries: DataFrame,
    candidates: DataFrame,
    keys: list[str],
    func: Callable[[pd.DataFrame, pd.DataFrame], Iterator[pd.DataFrame]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each batch of queries and all candidates with the same ``keys``.

    Candidates sort first in each group and are buffered, so any number of queries can be streamed.
    """

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key, candidate_buffer = None, []
        for batch in batches:
            for key, rows in batch.groupby(keys, sort=False):
                if key != current_key:
                    current_key, candidate_buffer = key, []
                if not rows.visiting.all():
                    candidate_buffer.append(rows[~rows.visiting])
                if rows.visiting.any():
                    query_rows = rows[rows.visiting]
                    candidate_buffer = [pd.concat(candidate_buffer)]
                    for start in range(0, len(query_rows), VISITORS_PER_CALL):
                        query_batch = query_rows.iloc[start : start + VISITORS_PER_CALL]
                        yield from func(query_batch, candidate_buffer[0])

    combined = candidates.withColumn("visiting", lit(False)).unionByName(
        queries.withColumn("visiting", lit(True)), allowMissingColumns=True
    )
    # Fill nulls because pandas casts 64-bit integer columns with nulls to float, losing precision.
    return (
        combined.fillna(0)
        .repartition(*keys)
        .sortWithinPartitions(*keys, "visiting", "cell", *PLACE_COLUMNS)
        .mapInPandas(process_partition, schema)
    )


def l2_normalize_rows(shapes: Iterable) -> np.ndarray:
    """Stack the curves into a matrix and scale each row to unit length."""
    vectors = np.stack(list(shapes))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def iter_similarity_blocks(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row slices of ``left`` with their cosine similarities to all rows of ``right``."""
    rows_per_block = max(1, BLOCK_SIZE // len(right))
    for start in range(0, len(left), rows_per_block):
        rows = slice(start, start + rows_per_block)
        yield rows, left[rows] @ right.T


def _find_nearby_pivots(
    vectors: np.ndarray, pivots: np.ndarray, radii: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the pivot indices to probe for each vector.

    These are the nearest pivot and any pivot whose boundary with it is within the vector's radius.
    """
    for rows, block in iter_similarity_blocks(vectors, pivots):
        nearest = block.argmax(axis=1)
        pivot_distances = np.sqrt((2 - 2 * pivots[nearest] @ pivots.T).clip(1e-12))
        is_nearby = (
            block.max(axis=1, keepdims=True) - block
        ) / pivot_distances <= radii[rows, None]
        is_nearby[np.arange(len(nearest)), nearest] = True
        yield from map(np.flatnonzero, is_nearby)
