"""Vectorize monthly curves and cluster places by how their counts are distributed over time."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    lit,
    sqrt,
    struct,
    when,
    zip_with,
)

from tallymart.functions.names import PLACE_COLUMNS
from tallymart.scratch import materialize
from tallymart.session import map_concurrently


def monthly_curves(
    place_mart: DataFrame, start_date: date, end_date: date, min_sum: int = 50
) -> DataFrame:
    """Build each place's ``shape`` vector, holding each month's share of its ``count_sum``.

    Negative and missing months count as 0. Places below ``min_sum`` are dropped as too noisy.
    """
    start_month, end_month = (
        day.year * 12 + day.month for day in (start_date, end_date)
    )
    shape_expr = f"transform(sequence({start_month}, {end_month}), month -> zeroifnull(counts[month]) / count_sum)"
    return (
        place_mart.filter("new_count > 0")
        .groupBy(*PLACE_COLUMNS)
        .agg(
            F.sum("new_count").alias("count_sum"),
            expr(
                "map_from_entries(collect_list((year * 12 + month, new_count))) AS counts"
            ),
        )
        .filter(col("count_sum") >= min_sum)
        .selectExpr(*PLACE_COLUMNS, "count_sum", f"{shape_expr} AS shape")
    )


def cluster_shapes(
    curves: DataFrame, num_clusters: int = 6, num_runs: int = 3
) -> DataFrame:
    """Cluster :func:`monthly_curves` with k-means, adding ``cluster_no`` and centroid ``distance``.

    A single run can waste clusters on outliers, so the lowest-cost model of ``num_runs`` is used.
    No cluster is left empty if there are at least ``num_clusters`` distinct shapes.
    """
    points = materialize(curves).withColumn("features", array_to_vector("shape"))
    if points.isEmpty():
        return points.selectExpr(*curves.columns, "0 AS cluster_no", "0D AS distance")

    def fit(seed: int) -> KMeansModel:
        k_means = KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=1e-3, predictionCol="cluster_no"
        )
        return k_means.fit(points)

    models = map_concurrently(curves.sparkSession, fit, range(num_runs))
    assigned = min(models, key=lambda model: model.summary.trainingCost).transform(
        points
    )
    centroids = _cluster_means(assigned)
    # k-means can leave a cluster empty, for example when most places share a single shape.
    for empty_cluster in sorted(set(range(num_clusters)) - set(centroids)):
        outlier = _find_farthest_shape(assigned, centroids)
        if outlier is None:
            break
        new_cluster_no = when(
            col("shape") == _array_literal(outlier), empty_cluster
        ).otherwise(col("cluster_no"))
        assigned = assigned.withColumn("cluster_no", new_cluster_no)
        centroids = _cluster_means(assigned)
    return assigned.select(
        *curves.columns,
        "cluster_no",
        _distance_to_centroid(centroids).alias("distance"),
    )


def _cluster_means(assigned: DataFrame) -> dict[int, list[float]]:
    centroids = assigned.groupBy("cluster_no").agg(Summarizer.mean(col("features")))
    return {
        cluster_no: centroid.toArray().tolist()
        for cluster_no, centroid in centroids.collect()
    }


def _find_farthest_shape(
    assigned: DataFrame, centroids: dict[int, list[float]]
) -> list[float] | None:
    """Return the shape farthest from its centroid among clusters with multiple distinct shapes."""
    return (
        assigned.groupBy("cluster_no")
        .agg(
            F.max(struct(_distance_to_centroid(centroids), "shape")).alias("farthest"),
            (F.min("shape") < F.max("shape")).alias("mixed"),
        )
        .filter("mixed")
        .selectExpr("max(farthest).shape")
        .first()[0]
    )


def _distance_to_centroid(centroids: dict[int, list[float]]) -> Column:
    cases = (
        when(col("cluster_no") == cluster_no, _array_literal(centroid))
        for cluster_no, centroid in centroids.items()
    )
    squared_diffs = zip_with(
        "shape", coalesce(*cases), lambda x, mean: (x - mean) * (x - mean)
    )
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _array_literal(values: list[float]) -> Column:
    return expr(f"array({', '.join(f'{value!r}D' for value in values)})")
