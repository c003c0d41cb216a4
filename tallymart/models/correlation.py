"""Pairwise correlation of weekly counts between countries."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallymart.functions.names import COUNTRY
from tallymart.models import pickle_module_by_value
from tallymart.scratch import materialize

pickle_module_by_value(__name__)

MATRIX_SCHEMA = "country_a string, country_b string, week_count int, correlation double"


def correlation_matrix(
    weekly_df: DataFrame, min_weeks: int = 26, band_size: int = 64
) -> DataFrame:
    """Compute the Pearson correlation of each pair of non-null countries over their shared weeks.

    The result has one row per pair, and no larger intermediate is built: places are aggregated by
    country first, and there is no self-join on week. Countries are hashed into bands of about
    ``band_size``, and each task computes the matrix tile for one pair of bands.
    """
    curves = materialize(
        weekly_df.where(col(COUNTRY).isNotNull())
        .groupBy(col(COUNTRY).alias("country"))
        .agg(
            expr(
                "collect_list(struct(unix_date(week_start) AS week, new_count)) AS curve"
            )
        )
        .selectExpr("country", "curve.week AS weeks", "curve.new_count AS counts")
    )
    num_bands = max(1, math.ceil(curves.count() / band_size))
    tiles = (
        curves.withColumn("band", expr(f"pmod(hash(country), {num_bands})"))
        .withColumn("other", expr(f"explode(sequence(0, {num_bands - 1}))"))
        .selectExpr("*", "least(band, other) AS low", "greatest(band, other) AS high")
    )
    return (
        tiles.groupBy("low", "high")
        .applyInPandas(_correlate_tile, MATRIX_SCHEMA)
        .where(col("week_count") >= min_weeks)
    )


def _correlate_tile(curves: pd.DataFrame) -> pd.DataFrame:
    curves = curves.sort_values("country")
    all_weeks = np.unique(np.concatenate(curves.weeks.tolist()))
    counts = np.full((len(curves), len(all_weeks)), np.nan)
    for row, (weeks, values) in enumerate(zip(curves.weeks, curves.counts)):
        counts[row, np.searchsorted(all_weeks, weeks)] = values

    in_tile = curves.other.to_numpy()[:, None] == curves.band.to_numpy()
    rows_a, rows_b = np.nonzero(np.triu(in_tile, 1))
    overlap_mask = ~np.isnan(counts[rows_a] + counts[rows_b])
    a = _center_rows(counts[rows_a], overlap_mask)
    b = _center_rows(counts[rows_b], overlap_mask)
    denom = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    countries = curves.country.to_numpy()
    return pd.DataFrame(
        {
            "country_a": countries[rows_a],
            "country_b": countries[rows_b],
            "week_count": overlap_mask.sum(axis=1),
            "correlation": (
                (a * b).sum(axis=1) / np.where(denom > 0, denom, np.nan)
            ).clip(-1, 1),
        }
    )


def _center_rows(counts: np.ndarray, overlap_mask: np.ndarray) -> np.ndarray:
    """Subtract each row's mean over its overlapping weeks. Constant rows become exactly 0."""
    row_min = counts.min(axis=1, where=overlap_mask, initial=np.inf, keepdims=True)
    shifted = np.where(overlap_mask, counts - row_min, 0)
    mean = shifted.sum(axis=1, keepdims=True) / overlap_mask.sum(
        axis=1, keepdims=True
    ).clip(1)
    return (shifted - mean) * overlap_mask
