"""Approximate nearest-neighbour search over place curves by cosine similarity.

Curves are partitioned into cells around pivots. Each place first searches its own cell, which gives
an upper bound on the distance to its k-th nearest neighbour. It then probes every cell whose
boundary is close enough to contain a better match, with no limit on the number of cells.

Oversized cells, such as when many places share one curve, are hash-partitioned into shards; a task
never holds more than one shard.

Recall is estimated against an exact search for a sample of places. The search is repeated with a
larger radius until it meets the recall target.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    sqrt,
    stddev_pop,
    when,
)

from tallymart.functions.names import COUNTRY, PLACE_COLUMNS, PROVINCE, place_hash
from tallymart.models import pickle_module_by_value
from tallymart.models.pivots import (
    PivotIndex,
    build_pivot_index,
    apply_cogrouped_batches,
    iter_similarity_blocks,
    l2_normalize_rows,
)
from tallymart.operators.relational import lookup_join, null_safe_join
from tallymart.scratch import materialize

pickle_module_by_value(__name__)

# Floating-point tolerance for comparing similarities.
TOLERANCE = 1e-9

# Number of places sampled for the exact search, and the number of standard errors by which their
# recall must exceed the target.
RECALL_SAMPLE_SIZE = 1000
RECALL_MARGIN = 3

PLACE_SCHEMA = f"{COUNTRY} string, {PROVINCE} string"
MATCH_COLUMNS = ("match_country", "match_province")


def find_nearest_curves(
    curves: DataFrame,
    k: int = 5,
    reach: float = 0.4,
    shard_size: int = 8192,
    min_recall: float = 0.9,
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each place in ``curves`` by ``shape`` similarity.

    A cell is probed if its boundary is within ``reach`` times the distance to the k-th neighbour in
    the place's own shard. A reach of 1 makes the search exact. A smaller value is increased until
    the estimated lower bound on recall meets ``min_recall``. Reported similarities are always exact.
    """
    points = materialize(curves.select(*PLACE_COLUMNS, "shape"))
    index = build_pivot_index(points, shard_size // 2)
    assigned = materialize(index.locate(points))
    num_shards = ceil(count("*") / shard_size).alias("shards")
    shard_counts = materialize(assigned.groupBy("cell").agg(num_shards))
    members = materialize(
        _search_local_shards(
            lookup_join(assigned, shard_counts, ["cell"], PLACE_COLUMNS), k
        )
    )
    exact_thresholds = materialize(_sample_exact_thresholds(points, k))
    while True:
        matches = materialize(
            _find_top_matches(
                _plan_shard_probes(members, index, shard_counts, reach), members, k
            )
        )
        if (
            reach >= 1
            or _estimate_recall_lower_bound(matches, exact_thresholds) >= min_recall
        ):
            return matches
        reach = min(1.0, 1.25 * reach + 0.1)


def _sample_exact_thresholds(points: DataFrame, k: int) -> DataFrame:
    """Compute the exact k-th neighbour similarity (``bar``) for a sample of places."""
    sample = points.orderBy(place_hash(seed=2)).take(RECALL_SAMPLE_SIZE)
    place_keys = np.array([row[: len(PLACE_COLUMNS)] for row in sample], object)
    vectors = l2_normalize_rows(row.shape for row in sample) if sample else None

    def find_partition_top_k(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Keep k + 1 scores because every place is its own best match.
        top_scores = np.full((len(place_keys), k + 1), -np.inf)
        for batch in batches:
            for _, block in iter_similarity_blocks(
                l2_normalize_rows(batch["shape"]), vectors
            ):
                top_scores = np.partition(np.hstack([top_scores, block.T]), -k - 1)[
                    :, -k - 1 :
                ]
        places = pd.DataFrame(
            place_keys.reshape(-1, len(PLACE_COLUMNS)).repeat(k + 1, 0),
            columns=PLACE_COLUMNS,
        )
        yield places.assign(bar=top_scores.ravel())

    rank_window = Window.partitionBy(*PLACE_COLUMNS).orderBy(desc("bar"))
    candidates = points.mapInPandas(find_partition_top_k, f"{PLACE_SCHEMA}, bar double")
    ranked = candidates.withColumn("place", row_number().over(rank_window))
    return ranked.where(col("place") == k + 1).drop("place")


def _estimate_recall_lower_bound(
    matches: DataFrame, exact_thresholds: DataFrame
) -> float:
    """Return the mean recall of the sampled places minus ``RECALL_MARGIN`` standard errors."""
    is_true_match = (col("similarity") >= col("bar") - TOLERANCE).cast("int")
    sample_matches = null_safe_join(matches, broadcast(exact_thresholds), PLACE_COLUMNS)
    recalls = sample_matches.groupBy(*PLACE_COLUMNS).agg(
        avg(is_true_match).alias("share")
    )
    std_error = stddev_pop("share") / sqrt(count("*"))
    return recalls.agg(
        coalesce(avg("share") - RECALL_MARGIN * std_error, lit(1.0))
    ).first()[0]


def _search_local_shards(assigned: DataFrame, k: int) -> DataFrame:
    """Add each place's ``shard`` and its k-th neighbour similarity in that shard (``threshold``)."""

    def add_threshold(shard: pd.DataFrame) -> pd.DataFrame:
        vectors = l2_normalize_rows(shard["shape"])
        threshold = np.full(len(shard), -np.inf)
        if len(shard) > k:
            for rows, block in iter_similarity_blocks(vectors, vectors):
                threshold[rows] = np.partition(block, -k - 1, axis=1)[:, -k - 1]
        return shard.assign(threshold=threshold)

    members = assigned.withColumn("shard", pmod(place_hash(seed=1), "shards")).drop(
        "shards"
    )
    schema = f"{PLACE_SCHEMA}, shape array<double>, cell bigint, shard bigint, threshold double"
    return members.groupBy("cell", "shard").applyInPandas(add_threshold, schema)


def _plan_shard_probes(
    members: DataFrame, index: PivotIndex, shard_counts: DataFrame, reach: float
) -> DataFrame:
    """Return one row per place and shard to probe.

    A place whose local matches are all perfect probes only its own shard.
    """
    threshold = col("threshold")
    has_perfect_matches = threshold >= 1 - TOLERANCE
    radius = when(threshold < -1, np.inf).otherwise(reach * sqrt(2 - 2 * threshold))
    local_probes = members.where(~has_perfect_matches).drop("shard")
    nearby_probes = index.within(
        local_probes.withColumnRenamed("cell", "home"), radius
    ).where("cell != home")
    probes = lookup_join(
        local_probes.unionByName(nearby_probes.drop("home")),
        shard_counts,
        ["cell"],
        PLACE_COLUMNS,
    )
    probes = probes.withColumn("shard", expr("explode(sequence(0, shards - 1))")).drop(
        "shards"
    )
    return probes.unionByName(members.where(has_perfect_matches))


def _find_top_matches(probes: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Return each place's top ``k`` matches across its probed shards, excluding itself."""

    def search_shard(
        queries: pd.DataFrame, shard: pd.DataFrame
    ) -> Iterator[pd.DataFrame]:
        return _find_top_members(queries, shard, k + 1)

    schema = f"{PLACE_SCHEMA}, match_country string, match_province string, similarity double"
    rank_window = Window.partitionBy(*PLACE_COLUMNS).orderBy(
        desc("similarity"), *MATCH_COLUMNS
    )
    return (
        apply_cogrouped_batches(
            probes, members, ["cell", "shard"], search_shard, schema
        )
        .where(f"NOT (match_country <=> {COUNTRY} AND match_province <=> {PROVINCE})")
        .select(
            *PLACE_COLUMNS,
            row_number().over(rank_window).alias("match_no"),
            *MATCH_COLUMNS,
            "similarity",
        )
        .where(col("match_no") <= k)
    )


def _find_top_members(
    queries: pd.DataFrame, members: pd.DataFrame, k: int
) -> Iterator[pd.DataFrame]:
    k = min(k, len(members))
    query_keys = queries[list(PLACE_COLUMNS)].to_numpy()
    member_keys = members[list(PLACE_COLUMNS)].to_numpy()
    blocks = iter_similarity_blocks(
        l2_normalize_rows(queries["shape"]), l2_normalize_rows(members["shape"])
    )
    for rows, block in blocks:
        top_indices = np.argpartition(block, -k, axis=1)[:, -k:]
        similarity = np.take_along_axis(block, top_indices, axis=1).clip(max=1)
        meets_threshold = (
            similarity >= queries.threshold.to_numpy()[rows, None] - TOLERANCE
        )
        pairs = np.hstack(
            [
                query_keys[rows][meets_threshold.nonzero()[0]],
                member_keys[top_indices[meets_threshold]],
            ]
        )
        yield pd.DataFrame(pairs, columns=[*PLACE_COLUMNS, *MATCH_COLUMNS]).assign(
            similarity=similarity[meets_threshold]
        )
