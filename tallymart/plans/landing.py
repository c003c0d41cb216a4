"""Ingest landing files with inconsistent headers, overlapping dates and malformed records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, year

from tallymart.functions.dates import month_key
from tallymart.functions.names import PLACE_COLUMNS
from tallymart.operators import landing
from tallymart.operators.landing import (
    HEADER_LINE,
    LINE_REJECTION_REASONS,
    LandingFormat,
)
from tallymart.operators.relational import split_by_keys
from tallymart.operators.reshape import (
    explode_blocks,
    long_rows_to_blocks,
    merge_blocks,
)
from tallymart.plans.layout import Measure
from tallymart.plans.marts import refresh_stale_marts, mark_marts_stale
from tallymart.plans.stage import (
    FILE_VALUE_SQL,
    as_stage_rows,
    group_months_by_year,
    reapply_reports,
    require_keys,
)
from tallymart.plans.yearly import Progress
from tallymart.session import map_concurrently, run_concurrently
from tallymart.sources.tables import ensure_min_parallelism
from tallymart.sources.warehouse import (
    Load,
    Snapshot,
    Table,
    Warehouse,
    partition_values,
)

# Batch number for a full load of the folder. Streaming batch numbers start at 0.
FULL_LOAD_BATCH_NO = -1


def load_landing(
    warehouse: Warehouse,
    measure: Measure,
    lines: DataFrame,
    form: LandingFormat = LandingFormat(),
) -> None:
    """Rebuild a measure's quarantine, stage table and marts from all lines of a landing folder."""
    quarantine_tables = (
        measure.refused_files,
        measure.rejected_lines,
        measure.rejected_fields,
    )
    with warehouse.load() as load:
        for table in (measure.stage, *quarantine_tables):
            load.drop(table)
        merge_files(load, measure, lines, form)
        reported_months = {day // 100 for day in load.partitions(measure.reports)}
        reapply_reports(
            load, measure, reported_months - set(load.partitions(measure.stage))
        )
        mark_marts_stale(load, measure, [0])
        refresh_stale_marts(load, measure)


def merge_files(
    load: Load,
    measure: Measure,
    lines: DataFrame,
    form: LandingFormat,
    batch_no: int = FULL_LOAD_BATCH_NO,
) -> None:
    """Merge complete files into the monthly stage partitions for which they have totals.

    Duplicates for a place and day resolve to the maximum total. Rejected records are quarantined
    under ``batch_no``, replacing any earlier quarantine records for the same files.
    """
    require_keys(load, measure)
    if Progress.read(load, measure).runs:
        raise ValueError(
            f"{measure.stage} holds yearly files; give the folder its own measure"
        )
    files = load.materialize(landing.validate_files(lines, form))
    layouts, validated_lines = run_concurrently(
        load.spark,
        lambda: load.materialize(landing.build_header_layouts(files, form)),
        lambda: landing.validate_lines(ensure_min_parallelism(lines), files, form),
    )
    parsed = load.materialize(landing.parse_lines(validated_lines, layouts))
    bad_cells = landing.extract_rejected_cells(parsed)
    months, *_ = run_concurrently(
        load.spark,
        lambda: _merge_blocks(load, measure, landing.build_landing_blocks(parsed)),
        lambda: _replace_rows_for_files(
            load, measure.rejected_fields, bad_cells, files, batch_no
        ),
        lambda: _quarantine(load, measure, parsed, files, batch_no),
    )
    reapply_reports(load, measure, months)
    mark_marts_stale(load, measure, months)


def _merge_blocks(load: Load, measure: Measure, blocks: DataFrame) -> list[int]:
    """Merge ``blocks`` into the stage table by year, copying rows of unmatched places unchanged."""
    if not load.has(measure.stage):
        load.replace(measure.stage, _blocks_to_stage_rows(blocks))
        return load.partitions(measure.stage)

    non_empty = blocks.filter("array_max(totals) IS NOT NULL")
    blocks_by_year = load.materialize(
        non_empty.withColumn("year", year("month_start")), "year"
    )

    def merge_months(months: list[int]) -> None:
        incoming = blocks_by_year.filter(col("year") == months[0] // 100).drop("year")
        matched, unmatched = split_by_keys(
            load.read(measure.stage, months), incoming, PLACE_COLUMNS
        )
        existing = long_rows_to_blocks(
            matched.withColumn("value", expr(FILE_VALUE_SQL))
        )
        rows = unmatched.unionByName(
            _blocks_to_stage_rows(merge_blocks(existing, incoming))
        )
        load.replace_partitions(measure.stage, rows, months)

    months = partition_values(
        blocks_by_year.withColumn("month", month_key("month_start")), "month"
    )
    map_concurrently(load.spark, merge_months, group_months_by_year(months))
    return months


def _blocks_to_stage_rows(blocks: DataFrame) -> DataFrame:
    return as_stage_rows(explode_blocks(blocks).filter("value IS NOT NULL"))


def validate_landing(
    warehouse: Warehouse,
    measure: Measure,
    lines: DataFrame,
    form: LandingFormat = LandingFormat(),
) -> None:
    """Validate files without loading them, and quarantine rejected files and malformed lines."""
    with warehouse.load() as load:
        files = load.materialize(landing.validate_files(lines, form))
        _quarantine(
            load,
            measure,
            landing.validate_lines(lines, files, form),
            files,
            FULL_LOAD_BATCH_NO,
        )


def _quarantine(
    load: Load, measure: Measure, lines: DataFrame, files: DataFrame, batch_no: int
) -> None:
    rejected_files = files.filter("reason IS NOT NULL").drop("header_id")
    _replace_rows_for_files(
        load, measure.refused_files, rejected_files, files, batch_no
    )
    _replace_rows_for_files(
        load, measure.rejected_lines, landing.rejected_lines(lines), files, batch_no
    )


def _replace_rows_for_files(
    load: Load, table: Table, rows: DataFrame, files: DataFrame, batch_no: int
) -> None:
    """Replace all of the table's existing records for ``files`` with ``rows``."""
    batch_column = {"batch_no": lit(batch_no)}
    delete_keys = files.select("file_path").withColumns(batch_column)
    if load.has(table):
        existing, _ = split_by_keys(load.read(table), files, ["file_path"])
        delete_keys = delete_keys.union(
            existing.select(*delete_keys.columns).distinct()
        )
    load.replace_rows(table, delete_keys, ["file_path"], rows.withColumns(batch_column))


def get_landing_rejections(snapshot: Snapshot, measure: Measure) -> DataFrame:
    """Return one quarantine row per rejected file and per malformed line of the other files."""
    columns = ("file_path", "line_no", "reason", "field_count")
    header_line = lit(HEADER_LINE).cast("bigint")
    files = snapshot.read(measure.refused_files).withColumn("line_no", header_line)
    lines = snapshot.read(measure.rejected_lines).filter(
        col("reason").isin(*LINE_REJECTION_REASONS)
    )
    return files.select(*columns).unionByName(lines.select(*columns))
