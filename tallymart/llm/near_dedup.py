"""Near-duplicate detection using MinHash LSH, verified by exact Jaccard similarity of shingles.

1. Documents with identical shingle sets collapse into one node, so duplicates add no further work.
2. Nodes whose signatures match in a band share an LSH bucket.
3. Each member of a bucket is compared with the bucket's most central member: first by signature,
   then by full shingle set. This is linear in the bucket size.
4. A bucket is resolved once all its members are connected. Members of unresolved buckets go through
   an exact search for cross-component edges, so no bucket is capped or expanded into all pairs.

Both sides of every join on a potentially skewed key are materialized, which lets adaptive query
execution split the skewed partitions.
"""

from dataclasses import dataclass
from math import floor, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    first,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from tallymart.llm.components import connected_components
from tallymart.llm.frames import split_by_bloom_filter, unwrap_rows, wrap_rows
from tallymart.llm.minhash import MINHASH_VALUE_BYTES, MinHasher, shingle_lists
from tallymart.llm.prefix_filter import (
    meets_jaccard_threshold,
    find_cross_group_candidates,
)
from tallymart.llm.words import map_text_batches, small_batches
from tallymart.scratch import materialize, temporary_folder


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters.

    Two texts match if the Jaccard similarity of their ``words``-word shingles is at least
    ``percent``. With the defaults, banding misses a pair at exactly 80 percent with probability
    3e-6, and a pair at 85 percent with probability 7e-9. The signature prefilter accepts estimates
    up to ``tolerance`` standard deviations below the threshold.
    """

    words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 5
    tolerance: float = 5.5
    seed: int = 0

    def __post_init__(self):
        if min(self.words, self.bands, self.rows) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "words, bands and rows must be positive, and percent 1 to 100"
            )

    @property
    def hashes(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.rows

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching MinHash values for a pair to be compared exactly."""
        threshold = self.percent / 100
        return floor(
            self.hashes * threshold
            - self.tolerance * sqrt(self.hashes * threshold * (1 - threshold))
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    ``component_id`` is the smallest id in the document's connected component. Exactly one row per
    component is kept, the one with that id. Null, empty or blank texts have no shingles and match
    nothing. Rows with the same id and text count as one document, and at most one of them is kept.
    Null ids sort last. Other columns are ignored, and empty input produces empty output.
    """
    return _compute_dedup_decisions(docs, config).select(
        "identity.doc_id",
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_groups`, with all columns unchanged."""
    duplicates = _compute_dedup_decisions(docs, config).filter("NOT kept")
    candidate_docs, unaffected_docs = split_by_bloom_filter(
        docs, duplicates.select("identity.doc_id")
    )
    keys_to_drop = duplicates.filter("identity != keeper").select("identity")
    distinct_docs = wrap_rows(candidate_docs, identity=_document_key()).dropDuplicates(
        ["identity"]
    )
    return unaffected_docs.union(
        unwrap_rows(distinct_docs.join(keys_to_drop, "identity", "anti"))
    )


def _document_key() -> Column:
    """Build a composite key that distinguishes documents even with duplicate or null ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _compute_dedup_decisions(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    with temporary_folder(docs.sparkSession) as temp_dir, small_batches(
        docs.sparkSession
    ):
        sketches = materialize(_compute_sketches(docs, config), temp_dir)
        fingerprint_groups = sketches.groupBy("fingerprint").agg(
            F.min("rank").alias("first"),
            count("*").alias("copies"),
            first("signature").alias("signature"),
        )
        nodes = materialize(
            fingerprint_groups.withColumn("node", col("first.number")), temp_dir
        )
        components = _find_components(docs, nodes, config, temp_dir)
        representatives = materialize(
            _select_representatives(nodes, components, temp_dir), temp_dir
        )
        best_rank = coalesce("best", "rank")
        return materialize(
            sketches.join(representatives, "fingerprint", "left").select(
                "rank.identity",
                "n_shingles",
                best_rank["identity"].alias("keeper"),
                (best_rank["number"] == col("rank.number")).alias("kept"),
            )
        )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's MinHash sketch and ``rank``. The lowest rank in a component is kept."""
    hasher = MinHasher(config.hashes, config.seed)
    sketch = map_text_batches(
        lambda texts: hasher.sketches(texts, config.words),
        "n_shingles long, fingerprint binary, signature binary",
    )
    row_id = monotonically_increasing_id().alias("number")
    fallback_fingerprint = col("identity").cast("string").cast("binary")
    fingerprint = when(col("sketch.n_shingles") > 0, col("sketch.fingerprint"))
    return docs.select(
        _document_key().alias("identity"), sketch.alias("sketch")
    ).select(
        struct(isnull("identity.doc_id").alias("no_id"), "identity", row_id).alias(
            "rank"
        ),
        fingerprint.otherwise(fallback_fingerprint).alias("fingerprint"),
        "sketch.n_shingles",
        "sketch.signature",
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig, temp_dir: str
) -> DataFrame:
    members = materialize(_find_bucket_members(nodes, config, temp_dir), temp_dir)
    features = materialize(
        _compute_candidate_features(docs, nodes, members, config), temp_dir
    )
    centres = (
        members.join(features.select("node", "centrality"), "node")
        .groupBy("bucket")
        .agg(max_by("node", struct("centrality", "node")).alias("other"))
    )
    candidate_pairs = members.join(materialize(centres, temp_dir), "bucket").filter(
        "node != other"
    )
    edges = _verify_candidate_pairs(
        candidate_pairs.select("node", "other").distinct(), features, config
    )
    components = connected_components(edges, temp_dir)

    unresolved = materialize(
        _find_unresolved_members(members, components, temp_dir), temp_dir
    )
    shingle_sets = unresolved.join(features, "node").select(
        "node", col("component").alias("group"), col("shingles").alias("elements")
    )
    extra_edges = _verify_candidate_pairs(
        find_cross_group_candidates(shingle_sets, config.percent, temp_dir),
        features,
        config,
    )
    return connected_components(components.union(extra_edges), temp_dir)


def _find_bucket_members(
    nodes: DataFrame, config: SimilarityConfig, temp_dir: str
) -> DataFrame:
    """Return ``bucket``, ``node`` and the ``members`` count for buckets with multiple nodes."""
    band_bytes = config.rows * MINHASH_VALUE_BYTES
    band_hashes = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(config.bands)
    ]
    nodes_with_signature = nodes.filter("signature IS NOT NULL")
    members = nodes_with_signature.select(
        "node", explode(array(*band_hashes)).alias("bucket")
    )
    shared_buckets = (
        members.groupBy("bucket").agg(count("*").alias("members")).filter("members > 1")
    )
    return members.join(materialize(shared_buckets, temp_dir), "bucket")


def _compute_candidate_features(
    docs: DataFrame, nodes: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``signature``, all ``shingles`` and ``centrality`` for nodes that share a bucket.

    Among many variants of a text, the one closest to their common content falls into the most large
    buckets. It is the most likely to match all of them, and is the centre of most of their buckets.
    """
    centralities = members.groupBy("node").agg(
        F.sum(col("members") - 1).alias("centrality")
    )
    candidate_nodes = nodes.select("node", "first.identity", "signature").join(
        centralities, "node"
    )
    candidate_docs, _ = split_by_bloom_filter(
        docs, candidate_nodes.select("identity.doc_id")
    )
    texts = candidate_docs.select(
        _document_key().alias("identity"), "text"
    ).dropDuplicates(["identity"])
    shingles = map_text_batches(
        lambda batch: shingle_lists(batch, config.words), "array<long>"
    )
    return texts.join(candidate_nodes, "identity").select(
        "node", "centrality", "signature", shingles.alias("shingles")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, features: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the pairs that pass the signature prefilter and then the exact Jaccard check."""

    def join_pair_feature(df: DataFrame, column: str) -> DataFrame:
        lookup = features.select("node", column)
        return df.join(lookup.toDF("node", "ours"), "node").join(
            lookup.toDF("other", "theirs"), "other"
        )

    def hashes_match(pos: Column) -> Column:
        return substring("ours", pos, MINHASH_VALUE_BYTES) == substring(
            "theirs", pos, MINHASH_VALUE_BYTES
        )

    positions = sequence(
        lit(1), lit(config.hashes * MINHASH_VALUE_BYTES), lit(MINHASH_VALUE_BYTES)
    )
    n_matches = size(F.filter(positions, hashes_match))
    prefiltered = join_pair_feature(pairs, "signature").filter(
        n_matches >= config.least_agreement
    )
    set_columns = array_intersect("ours", "theirs"), "ours", "theirs"
    is_similar = meets_jaccard_threshold(
        *(size(column).cast("long") for column in set_columns), config.percent
    )
    edges = join_pair_feature(prefiltered.select("node", "other"), "shingles").filter(
        is_similar
    )
    return edges.select("node", "other")


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, temp_dir: str
) -> DataFrame:
    """Return ``node`` and ``component`` for members of buckets that may have undetected edges."""
    labelled = materialize(
        _with_component_ids(members.filter("members > 2"), components), temp_dir
    )
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg((F.min("component") != F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    unresolved = labelled.join(materialize(mixed_buckets, temp_dir), "bucket", "semi")
    return unresolved.select("node", "component").distinct()


def _with_component_ids(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _select_representatives(
    nodes: DataFrame, components: DataFrame, temp_dir: str
) -> DataFrame:
    """Map each ``fingerprint`` to its component's ``best`` rank, omitting single-row components."""
    labelled = materialize(
        _with_component_ids(nodes.drop("signature"), components), temp_dir
    )
    component_stats = labelled.groupBy("component").agg(
        F.min("first").alias("best"), F.sum("copies").alias("rows")
    )
    duplicate_components = materialize(component_stats.filter("rows > 1"), temp_dir)
    return labelled.join(duplicate_components, "component").select(
        "fingerprint", "best"
    )
