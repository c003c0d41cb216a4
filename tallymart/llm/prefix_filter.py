"""Prefix filtering for set similarity joins, with no false negatives and no all-pairs comparison.

When elements are sorted by ascending frequency, two sufficiently similar sets must share an element
in their prefixes (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
Boilerplate shared by many documents sorts last, so it generates no candidate pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    posexplode,
    sort_array,
    struct,
)

from tallymart.scratch import materialize


def meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, threshold_pct: int
) -> Column:
    """Check that the intersection size ``overlap`` is at least ``threshold_pct``% of the union."""
    return (100 + threshold_pct) * overlap >= threshold_pct * (size + other_size)


def find_cross_group_candidates(
    sets: DataFrame, threshold_pct: int, scratch_dir: str | None = None
) -> DataFrame:
    """Return distinct candidate pairs (``node``, ``other``) of sets in different groups.

    The result includes every such pair that meets the Jaccard threshold. ``sets`` has one row per
    ``node``, with its ``group`` and its distinct ``elements``. Each set is joined first to the
    groups that index one of its elements and only then to their members, which avoids generating
    pairs within a large group.
    """
    probes = materialize(
        _extract_prefixes(sets, threshold_pct, scratch_dir), scratch_dir
    )
    size, max_overlap = col("size"), col("rest")
    prefix_index = probes.filter(
        meets_jaccard_threshold(max_overlap, size, size, threshold_pct)
    ).toDF("element", "other", "other_group", "other_size", "other_rest")
    group_bounds = prefix_index.groupBy("element", "other_group").agg(
        F.min("other_size").alias("other_size"), F.max("other_rest").alias("other_rest")
    )
    is_candidate = (col("other_size") <= size) & meets_jaccard_threshold(
        least(max_overlap, "other_rest"), size, col("other_size"), threshold_pct
    )
    return (
        probes.join(materialize(group_bounds, scratch_dir), "element")
        .filter(is_candidate & (col("group") != col("other_group")))
        .drop("other_size", "other_rest")
        .join(prefix_index, ["element", "other_group"])
        .filter(is_candidate)
        .select(
            least("node", "other").alias("node"),
            greatest("node", "other").alias("other"),
        )
        .distinct()
    )


def _extract_prefixes(
    sets: DataFrame, threshold_pct: int, scratch_dir: str | None
) -> DataFrame:
    """Return each set's prefix elements, with the maximum overlap (``rest``) from each onward."""
    size = F.size("elements").cast("long").alias("size")
    set_elements = sets.select(
        "node", "group", size, explode("elements").alias("element")
    )
    cross_group_elements = (
        set_elements.groupBy("element")
        .agg(
            count("*").alias("sets"),
            (F.min("group") != F.max("group")).alias("crosses"),
        )
        .filter("crosses")
        .select("element", "sets")
    )
    elements_by_frequency = sort_array(collect_list(struct("sets", "element")))[
        "element"
    ]
    return (
        set_elements.join(materialize(cross_group_elements, scratch_dir), "element")
        .groupBy("node", "group", "size")
        .agg(elements_by_frequency.alias("elements"), count("*").alias("shared"))
        .filter(100 * col("shared") >= threshold_pct * col("size"))
        .select(
            "node",
            "group",
            "size",
            "shared",
            posexplode("elements").alias("at", "element"),
        )
        .select(
            "element",
            "node",
            "group",
            "size",
            (col("shared") - col("at")).alias("rest"),
        )
        .filter(100 * col("rest") >= threshold_pct * col("size"))
    )
