"""Reconcile source cell counts across the raw, stage and mart layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, size

from tallymart.errors import VerificationError
from tallymart.functions.cells import is_filled
from tallymart.operators.marts import build_place_mart
from tallymart.operators.relational import union_all
from tallymart.operators.reshape import build_partitioned_blocks
from tallymart.plans.layout import Measure
from tallymart.plans.marts import with_bounded_tasks, read_staged_month_ends
from tallymart.plans.yearly import Progress, read_raw
from tallymart.scratch import materialize
from tallymart.sources.warehouse import Snapshot
from tallymart.sources.yearly import WideTable

# Invariants that must hold for every year. Each one compares metrics from different layers.
RECONCILIATION_CHECKS = (
    "filled_cells - count_cells = rejected_cells",
    "raw_totals = stage_totals",
    "stage_count = mart_count",
)


def reconcile_layers(snapshot: Snapshot, measure: Measure) -> DataFrame:
    """Return cell counts by outcome for each loaded year; raise if the layers do not reconcile.

    Each cell is blank, rejected, loaded as a total in the stage table, or surplus: a duplicate
    count for a place and day that another row of the same place also provides.
    """
    years = sorted(Progress.read(snapshot, measure).runs)
    if not years:
        raise LookupError(
            f"No year of {measure.name} has been loaded into {snapshot.root}"
        )
    raw_tables = [read_raw(snapshot, measure, year) for year in years]
    keys = list(raw_tables[0].keys)
    file_rows = snapshot.read(measure.stage).filter("NOT merge_action <=> 'inserted'")
    metric_dfs = [
        *map(_raw_size_metrics, raw_tables),
        *map(_raw_content_metrics, raw_tables),
        snapshot.read(measure.rejected_cells).selectExpr(
            "source_year", "1 AS rejected_cells"
        ),
        file_rows.filter("value IS NOT NULL").selectExpr(
            "source_year", "1 AS stage_totals"
        ),
        _stage_counts(snapshot, measure, keys),
        snapshot.read(measure.monthly).selectExpr(
            "year AS source_year", "new_count AS mart_count"
        ),
    ]
    metrics = materialize(
        _sum_by_year(metric_dfs).filter(col("source_year").isin(years))
    )

    if mismatches := metrics.filter(
        f"NOT ({' AND '.join(RECONCILIATION_CHECKS)})"
    ).collect():
        raise VerificationError(
            f"The layers of {measure.name} do not add up: {mismatches}"
        )
    return metrics.selectExpr(
        "source_year",
        "raw_rows",
        "raw_cells",
        "raw_cells - filled_cells AS blank_cells",
        "rejected_cells",
        "stage_totals",
        "count_cells - stage_totals AS surplus_cells",
        "mart_count",
    )


def _raw_size_metrics(table: WideTable) -> DataFrame:
    return table.frame.selectExpr(
        "source_year", "1 AS raw_rows", f"{len(table.days)} AS raw_cells"
    )


def _raw_content_metrics(table: WideTable) -> DataFrame:
    blocks = build_partitioned_blocks(
        table,
        filled_cells=size(F.filter("cells", is_filled)),
        count_cells=size(array_compact("counts")),
    )
    return blocks.selectExpr(
        "year(month_start) AS source_year",
        "filled_cells",
        "count_cells",
        "size(array_compact(totals)) AS raw_totals",
    )


def _stage_counts(
    snapshot: Snapshot, measure: Measure, keys: Sequence[str]
) -> DataFrame:
    """Compute yearly counts from the stage table, in a separate job to preserve its task count."""
    month_ends = read_staged_month_ends(with_bounded_tasks(snapshot, measure), measure)
    place_mart = build_place_mart(month_ends, keys, measure.restart_yearly)
    counts = place_mart.selectExpr("year AS source_year", "new_count AS stage_count")
    return materialize(_sum_by_year([counts]))


def _sum_by_year(metric_dfs: Sequence[DataFrame]) -> DataFrame:
    """Union ``metric_dfs``, group by ``source_year`` and sum every other column."""
    rows = union_all(metric_dfs, fill_missing=True)
    metrics = [name for name in rows.columns if name != "source_year"]
    return (
        rows.groupBy("source_year")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .fillna(0)
    )
