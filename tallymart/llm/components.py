"""Connected components using the alternating large-star/small-star algorithm.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Adjacency lists are
never collected. Each node's minimum neighbour is aggregated, materialized and joined back, so that
adaptive query execution (AQE) can split skewed join partitions caused by high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    least,
)

from tallymart.scratch import materialize


def connected_components(
    pairs_df: DataFrame, scratch_dir: str | None = None
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component`` (minimum reachable node).

    Each component's minimum node is omitted. Edges are undirected and may contain duplicates.
    Self-loops and edges with a null endpoint are ignored. Each step is materialized in
    ``scratch_dir``.
    """
    src, dst = (col(name) for name in pairs_df.columns)
    ordered_cols = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    edges_df = materialize(
        pairs_df.filter(src != dst).select(*ordered_cols), scratch_dir
    )
    while True:
        stats_df = materialize(_compute_neighbour_stats(edges_df), scratch_dir)
        if stats_df.filter("smaller > 1 OR larger > 0").isEmpty():
            return edges_df.select(
                col("high").alias("node"), col("low").alias("component")
            )
        edges_df = materialize(_large_star(edges_df, stats_df), scratch_dir)
        edges_df = materialize(_small_star(edges_df, scratch_dir), scratch_dir)


def _compute_neighbour_stats(edges_df: DataFrame) -> DataFrame:
    """Return each node's minimum neighbour and its counts of smaller and larger neighbours.

    Nodes with no smaller neighbour are excluded.
    """
    endpoints_df = edges_df.select(
        expr("stack(2, high, low, low, NULL) AS (node, below)")
    )
    stats_df = endpoints_df.groupBy("node").agg(
        F.min("below").alias("least"),
        count("below").alias("smaller"),
        count_if(isnull("below")).alias("larger"),
    )
    return stats_df.filter("smaller > 0")


def _large_star(edges_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = edges_df.join(
        stats_df.select(col("node").alias("low"), "least"), "low", "left"
    )
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges_df: DataFrame, scratch_dir: str | None) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_df = materialize(
        edges_df.groupBy("high").agg(F.min("low").alias("least")), scratch_dir
    )
    new_high = expr("if(low = least, high, low)").alias("high")
    return (
        edges_df.join(min_df, "high")
        .select(new_high, col("least").alias("low"))
        .distinct()
    )
