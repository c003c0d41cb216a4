"""Read and write the stage table."""

from collections.abc import Collection, Iterable
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when, year

from tallymart.errors import LayoutError
from tallymart.functions.dates import month_key, month_keys_for_year
from tallymart.functions.names import PLACE_COLUMNS
from tallymart.operators.relational import split_by_bloom_filter, split_by_keys
from tallymart.operators.reshape import long_rows, rejected_cells
from tallymart.plans.layout import Measure
from tallymart.session import run_concurrently
from tallymart.sources.delimited import RAGGED_LINE
from tallymart.sources.warehouse import Load, Snapshot, partition_values
from tallymart.sources.yearly import WideTable

STAGE_COLUMNS = (
    "obs_date",
    "value",
    "merge_action",
    "filed_value",
    "source_year",
    "obs_month",
)
STAGE_KEY = (*PLACE_COLUMNS, "obs_date")

# A stage row's original total from the source files, even if a report has since overridden it.
FILE_VALUE_SQL = "IF(merge_action IS NULL, value, filed_value)"


def stage_keys(stage_df: DataFrame) -> list[str]:
    """Return the place key columns, i.e. the non-date columns of the source files."""
    return [name for name in stage_df.columns if name not in STAGE_COLUMNS]


def require_keys(
    snapshot: Snapshot, measure: Measure, keys: Collection[str] = PLACE_COLUMNS
) -> None:
    """Raise ``LayoutError`` if the stage table's place key columns differ from ``keys``."""
    if snapshot.has(measure.stage):
        stored_keys = stage_keys(snapshot.read(measure.stage, []))
        if set(stored_keys) != set(keys):
            raise LayoutError(
                f"{measure.stage} has keys {stored_keys}, not {list(keys)}"
            )


def read_pending_reports(
    snapshot: Snapshot, measure: Measure, consumer: str
) -> DataFrame:
    """Return the reports that have taken effect since ``consumer`` last ran."""
    reports = snapshot.read(
        measure.reports, get_pending_days(snapshot, measure, consumer)
    )
    return reports.filter(
        col("load_no") > _last_consumed_load_no(snapshot, measure, consumer)
    )


def get_pending_days(snapshot: Snapshot, measure: Measure, consumer: str) -> list[int]:
    """Return the days that may have rows for :func:`read_pending_reports`, using only metadata."""
    last_consumed = _last_consumed_load_no(snapshot, measure, consumer)
    last_load_by_day = (
        snapshot.notes[str(measure.reports)] if snapshot.has(measure.reports) else {}
    )
    return [
        int(day) for day, load_no in last_load_by_day.items() if load_no > last_consumed
    ]


def _last_consumed_load_no(snapshot: Snapshot, measure: Measure, consumer: str) -> int:
    return snapshot.notes.get(f"{measure.reports}/{consumer}", {}).get("load_no", 0)


def read_current_totals(snapshot: Snapshot, measure: Measure) -> DataFrame:
    """Read the stage table, merging in streamed reports that are not yet written to it."""
    stage_df = snapshot.read(measure.stage).drop("merge_action", "filed_value")
    if not get_pending_days(snapshot, measure, override_with_reports.__name__):
        return stage_df
    pending = read_pending_reports(snapshot, measure, override_with_reports.__name__)
    _, unmatched = split_by_keys(stage_df, pending, STAGE_KEY)
    return unmatched.unionByName(as_stage_rows(pending).select(*stage_df.columns))


def as_stage_rows(totals: DataFrame) -> DataFrame:
    """Convert long-format rows to the stage schema, with the merge columns set to null."""
    return totals.withColumns(
        {
            "merge_action": lit(None).cast("string"),
            "filed_value": lit(None).cast("bigint"),
            "source_year": year("obs_date"),
            "obs_month": month_key("obs_date"),
        }
    )


def group_months_by_year(months: Iterable[int]) -> list[list[int]]:
    """Group month keys into one sorted list per year."""
    return [
        list(group) for _, group in groupby(sorted(months), lambda month: month // 100)
    ]


def stage_year(load: Load, measure: Measure, table: WideTable) -> None:
    """Overwrite one year of the stage table with a yearly file, then reapply stored reports."""
    require_keys(load, measure, table.keys)
    months = month_keys_for_year(table.year)
    load.replace_partitions(measure.stage, as_stage_rows(long_rows(table)), months)
    reapply_reports(load, measure, months)


def reapply_reports(load: Load, measure: Measure, months: Collection[int]) -> None:
    """Reapply any stored reports to ``months`` after they have been reloaded from files."""
    if load.has(measure.reports):
        days = [day for day in load.partitions(measure.reports) if day // 100 in months]
        override_with_reports(load, measure, load.read(measure.reports, days))


def quarantine_year(load: Load, measure: Measure, table: WideTable) -> None:
    """Overwrite one year's rejected cells and ragged lines with those from a yearly file."""
    rejects = rejected_cells(table).withColumn("source_year", lit(table.year))
    load.replace_partitions(measure.rejected_cells, rejects, [table.year])
    lines = table.with_origin()
    has_ragged_column = RAGGED_LINE in table.lines.columns
    if has_ragged_column or load.has(measure.ragged_lines):
        line_text = col(RAGGED_LINE) if has_ragged_column else lit(None).cast("string")
        ragged = lines.select(
            "source_file", line_text.alias("line_text"), "source_year"
        ).dropna()
        load.replace_partitions(measure.ragged_lines, ragged, [table.year])


def override_with_reports(load: Load, measure: Measure, standing: DataFrame) -> None:
    """Upsert the latest reports (``standing``) by place and day, even if they lower a total.

    The source file total is preserved in ``filed_value``. ``merge_action`` is 'inserted' if there
    is no file total, 'updated' if the report differs from it, and 'kept' otherwise. Only month
    partitions with reports are rewritten, and each year is merged separately. Rows that the Bloom
    filter rules out are copied without a shuffle, however many corrections their months receive.
    Reports for months not yet in the stage table are also inserted without a shuffle.
    """
    incoming = as_stage_rows(standing.select(*STAGE_KEY, "value"))

    def get_reports_for_months(months: list[int]) -> DataFrame:
        return standing.filter(expr("obs_day DIV 100").isin(months))

    def merge_months(months: list[int]) -> None:
        reports = get_reports_for_months(months).selectExpr(
            *STAGE_KEY, "value AS reported"
        )
        candidates, unmatched = split_by_bloom_filter(
            load.read(measure.stage, months), reports, STAGE_KEY
        )
        merged = _resolve_report_overrides(
            candidates.unionByName(reports, allowMissingColumns=True)
        )
        load.replace_partitions(measure.stage, unmatched.unionByName(merged), months)

    def insert_months(months: list[int]) -> None:
        rows = as_stage_rows(get_reports_for_months(months).select(*STAGE_KEY, "value"))
        inserted = rows.withColumn("merge_action", lit("inserted"))
        columns = load.read(measure.stage, []).columns
        load.replace_partitions(measure.stage, inserted.select(*columns), months)

    load.create_if_missing(measure.stage, like=incoming)
    report_months = set(
        partition_values(standing.selectExpr("obs_day DIV 100 AS month"), "month")
    )
    stage_months = set(load.partitions(measure.stage))
    run_concurrently(
        load.spark,
        *(
            partial(merge_months, months)
            for months in group_months_by_year(report_months & stage_months)
        ),
        *(
            partial(insert_months, months)
            for months in group_months_by_year(report_months - stage_months)
        ),
    )


def _resolve_report_overrides(df: DataFrame) -> DataFrame:
    """Merge stage rows and reports by key, preferring the report. Unmatched rows are unchanged."""
    merge_action_sql = (
        "IF(filed IS NULL, 'inserted', IF(filed = value, 'kept', 'updated'))"
    )
    # Each key has at most one stage row and one report, so map-side aggregation would not help.
    totals = (
        df.repartition(*PLACE_COLUMNS)
        .groupBy(*STAGE_KEY)
        .agg(
            expr("coalesce(max(reported), max(value)) AS value"),
            expr(f"max({FILE_VALUE_SQL}) AS filed"),
            expr("bool_or(reported IS NOT NULL OR merge_action IS NOT NULL) AS met"),
        )
    )
    merge_columns = {
        "merge_action": when(col("met"), expr(merge_action_sql)),
        "filed_value": when(col("met"), col("filed")),
    }
    return as_stage_rows(totals).withColumns(merge_columns).drop("filed", "met")
