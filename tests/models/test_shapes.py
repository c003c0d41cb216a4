"""Test nearest neighbours, clustering and correlations against brute-force pairwise comparison."""

import tracemalloc
from collections import defaultdict

import numpy as np
import pytest

from tallymart.models import pivots
from tallymart.models.correlation import correlation_matrix
from tallymart.models.neighbours import find_nearest_curves
from tallymart.models.shapes import cluster_shapes
from tallymart.operators.countries import country_weeks
from tallymart.queries.countries import COUNTRY_CURVE_CORRELATION_SQL
from tallymart.queries.fits import curve_shape_clusters, similar_curve_places
from tallymart.queries.inputs import read_years, build_series
from tests import brute_force
from tests.comparing import assert_matches_sql
from tests.helpers import rows, setting


def reference_monthly_curves(data_dir: str) -> dict[tuple, np.ndarray]:
    sums = brute_force.sum_increments_by_period(
        data_dir, lambda day: day.replace(day=1)
    )
    months = sorted(set().union(*sums.values()))
    curves = {
        place: np.array([sums[place][month] for month in months]).clip(0)
        for place in sums
    }
    return {place: curve for place, curve in curves.items() if curve.sum() >= 50}


def make_curves(spark, shapes) -> tuple:
    curves = {("Ardel", f"{i:04}"): np.array(shape) for i, shape in enumerate(shapes)}
    records = [(*place, shape.tolist()) for place, shape in curves.items()]
    schema = "country_region string, province_state string, shape array<double>"
    return curves, spark.createDataFrame(records, schema)


def validate_and_compute_recall(curves: dict[tuple, np.ndarray], result_df) -> float:
    """Validate the result's structure and return its recall against exact nearest neighbours."""
    index_by_place = {place: i for i, place in enumerate(curves)}
    unit_vectors = np.array(
        [curve / np.linalg.norm(curve) for curve in curves.values()]
    )
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -np.inf)
    k = min(5, len(curves) - 1)
    matches = defaultdict(list)
    for row in rows(result_df):
        matches[index_by_place[row[:2]]].append(
            (row[2], index_by_place[row[3:5]], row[5])
        )
    assert len(matches) == len(curves)
    hits = []
    for place_index, neighbours in matches.items():
        ranks, neighbour_indices, similarities = map(list, zip(*neighbours))
        assert ranks == list(range(1, k + 1)) and len(set(neighbour_indices)) == k
        assert similarities == sorted(similarities, reverse=True)
        assert similarities == pytest.approx(cosines[place_index, neighbour_indices])
        hits += list(np.array(similarities) >= np.sort(cosines[place_index])[-k] - 1e-6)
    return np.mean(hits)


def test_nearest_neighbour_search_has_high_recall_at_5(spark, data_dir):
    assert (
        validate_and_compute_recall(
            reference_monthly_curves(data_dir), similar_curve_places(spark, data_dir)
        )
        >= 0.95
    )


def test_full_search_is_exact_with_many_duplicate_curves(spark):
    shapes = np.random.default_rng(0).random((400, 6)).tolist() + [[1.0] * 6] * 200
    curves, df = make_curves(spark, shapes)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "50"):
        assert (
            validate_and_compute_recall(
                curves, find_nearest_curves(df, reach=1, shard_size=32)
            )
            == 1
        )


def test_search_radius_expands_when_recall_is_too_low(spark):
    curves, df = make_curves(spark, np.random.default_rng(0).random((600, 20)))
    assert (
        validate_and_compute_recall(
            curves, find_nearest_curves(df, reach=0, min_recall=0)
        )
        < 0.8
    )
    assert validate_and_compute_recall(curves, find_nearest_curves(df, reach=0)) >= 0.9


def test_index_cells_scale_with_data_and_only_top_pivots_are_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(pivots, "CURVES_PER_LANE", 100)
    curves, df = make_curves(spark, np.random.default_rng(1).random((4800, 4)))
    index = pivots.build_pivot_index(df, cell_size=48)
    regions, cell_ids, shapes = zip(*rows(index.pivots, "region", "cell", "shape"))
    assert len(index.top.value) == 10 and 70 < len(cell_ids) < 130
    assert max(rows(index.lanes, "lanes")) > (1,)

    vectors = pivots.l2_normalize_rows(curves.values())
    in_region = (vectors @ index.top.value.T).argmax(axis=1)[:, None] == np.array(
        regions
    )
    nearest = np.where(
        in_region, vectors @ pivots.l2_normalize_rows(shapes).T, -1
    ).argmax(axis=1)
    assignments = rows(index.locate(df), "province_state", "cell")
    assert [cell for _, cell in assignments] == [cell_ids[pivot] for pivot in nearest]


def test_returns_all_other_places_when_fewer_than_k(spark):
    curves, df = make_curves(spark, [[1.0, 0.0], [0.0, 1.0], [1.0, 1.0], [1.0, 2.0]])
    assert validate_and_compute_recall(curves, find_nearest_curves(df)) == 1


def test_empty_input_returns_no_rows(spark):
    _, df = make_curves(spark, [])
    assert rows(find_nearest_curves(df)) == rows(cluster_shapes(df)) == []


def test_clusters_are_compact_and_places_are_assigned_to_nearest_centroid(
    spark, data_dir
):
    curves = reference_monthly_curves(data_dir)
    actual = rows(curve_shape_clusters(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        place: c.sum() for place, c in curves.items()
    }
    shapes = np.array([curves[row[:2]] / row[2] for row in actual])
    labels = np.array([row[3] for row in actual])
    assert set(labels) == set(range(6))
    centroids = np.array([shapes[labels == label].mean(axis=0) for label in range(6)])
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(shapes)), labels]
    assert [row[4] for row in actual] == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95
    assert (
        np.square(assigned_distances).sum()
        <= 0.8 * np.square(shapes - shapes.mean(axis=0)).sum()
    )


def test_no_cluster_is_empty_when_most_shapes_are_identical(spark):
    rare_shapes = [[0.5 + step / 1e4, 0.5 - step / 1e4] for step in (1, 2, 3, 4, 4000)]
    _, df = make_curves(spark, [[0.5, 0.5]] * 500 + rare_shapes)
    assert {row[3] for row in rows(cluster_shapes(df))} == set(range(6))


def test_correlation_matrix_is_independent_of_tile_size(spark, awkward_dir):
    weekly_df = country_weeks(build_series(read_years(spark, awkward_dir)))
    matrix_df = correlation_matrix(weekly_df, band_size=3)
    assert_matches_sql(matrix_df, awkward_dir, COUNTRY_CURVE_CORRELATION_SQL)


def test_pivot_search_has_bounded_peak_memory_with_many_pivots():
    curves = pivots.l2_normalize_rows(np.random.default_rng(0).random((10_000, 39)))
    radii = np.full(len(curves), -1.0)
    tracemalloc.start()
    try:
        nearest_pivots = [
            int(candidates[0])
            for candidates in pivots._find_nearby_pivots(curves, curves[:500], radii)
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert nearest_pivots == (curves @ curves[:500].T).argmax(axis=1).tolist()
    assert peak_bytes < 16 << 20
