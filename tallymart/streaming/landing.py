"""Streaming ingestion of files from a landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallymart.operators.landing import LandingFormat
from tallymart.plans.landing import merge_files
from tallymart.plans.layout import Measure
from tallymart.plans.marts import refresh_stale_marts
from tallymart.sources.landing import assign_line_numbers
from tallymart.sources.warehouse import Load, Warehouse
from tallymart.streaming.runner import start_loads


def start_landing_merge(
    lines: DataFrame,
    warehouse: Warehouse,
    measure: Measure,
    landing_format: LandingFormat = LandingFormat(),
    every: str | None = None,
    update_marts: bool = False,
) -> StreamingQuery:
    """Merge incoming files into the stage table, parsing each with its own header.

    ``lines`` must be a stream that never splits a file across micro-batches: either the output of
    :func:`tallymart.sources.landing.stream_text`, or lines that already have a ``line_no``. With
    ``update_marts``, each batch rebuilds the marts from the earliest affected month.
    """

    def process_batch(load: Load, batch_df: DataFrame, batch_id: int) -> None:
        if "line_no" not in batch_df.columns:
            batch_df = assign_line_numbers(batch_df, load.scratch)
        merge_files(load, measure, batch_df, landing_format, batch_id)
        if update_marts:
            refresh_stale_marts(load, measure)

    return start_loads(
        lines, warehouse, f"{measure.name}_landing", process_batch, every
    )
