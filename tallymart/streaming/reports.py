"""Streaming queries over the daily reports.

Corrections can arrive years late, so these queries use no watermark and never drop late data. The
three queries write to different tables and can run concurrently on one warehouse.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymart.functions.names import with_clean_place
from tallymart.operators.reports import current_reports
from tallymart.plans.layout import Measure
from tallymart.plans.reports import (
    Follower,
    count_intake,
    extend_runs,
    merge_reports,
    dispatch_reports_once,
    refresh_board,
)
from tallymart.sources.tables import REPORT_SCHEMA
from tallymart.sources.warehouse import Load, Warehouse
from tallymart.streaming.runner import start_loads


def stream_reports(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read the Parquet report files under ``folder`` as a stream."""
    reader = spark.readStream.schema(REPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder, recursiveFileLookup=True)


def start_report_merge(
    reports: DataFrame,
    warehouse: Warehouse,
    measure: Measure,
    followers: Sequence[Follower] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Merge reports into ``measure.reports`` and run ``followers`` to update downstream tables.

    The reports table is partitioned by day and holds only reported totals, so each batch rewrites
    little data. Typical followers are ``refresh_marts``, ``refresh_alerts`` and
    ``override_with_reports``; the last rewrites whole months of the stage table and is best used
    with infrequent batches.
    """

    def process_batch(load: Load, batch_df: DataFrame, _: int) -> None:
        merge_reports(load, measure, batch_df, followers)

    return start_loads(reports, warehouse, measure.reports.name, process_batch, every)


def start_intake_monitor(
    reports: DataFrame,
    warehouse: Warehouse,
    measure: Measure,
    followers: Sequence[Follower] = (count_intake, extend_runs),
    every: str | None = None,
) -> StreamingQuery:
    """Update ``measure.intake`` and ``measure.reporting_runs``, counting each message once."""

    def process_batch(load: Load, batch_df: DataFrame, _: int) -> None:
        dispatch_reports_once(load, measure, batch_df, followers)

    return start_loads(
        reports, warehouse, measure.seen_reports.name, process_batch, every
    )


def start_country_board(
    reports: DataFrame, warehouse: Warehouse, measure: Measure, every: str | None = None
) -> StreamingQuery:
    """Update ``measure.board`` from the report stream.

    The state store holds one report per place, and each batch emits only the places in its input.
    """

    def process_batch(load: Load, updates_df: DataFrame, _: int) -> None:
        refresh_board(load, measure, updates_df)

    current_df = current_reports(with_clean_place(reports), measure.name)
    return start_loads(
        current_df, warehouse, measure.board.name, process_batch, every, "update"
    )
