"""Merge daily reports and their corrections into the warehouse.

Every step is idempotent and produces the same tables regardless of how the reports are ordered or
batched. The steps are shared by the batch and streaming jobs.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, collect_set, desc, explode, expr, lit, pmod

from tallymart.functions.dates import day_key, month_key, date_to_month_key
from tallymart.functions.names import COUNTRY, PLACE_COLUMNS, with_clean_place
from tallymart.operators import reports as operators
from tallymart.operators.relational import (
    lookup_join,
    prefilter_if_broadcastable,
    null_safe_join,
    split_by_keys,
)
from tallymart.plans.layout import Measure
from tallymart.plans.marts import refresh_marts
from tallymart.plans.stage import (
    STAGE_KEY,
    override_with_reports,
    require_keys,
    read_pending_reports,
)
from tallymart.session import map_concurrently, run_concurrently
from tallymart.sources.warehouse import Load, partition_sizes, partition_values

# A downstream consumer that updates one table with the rows from a batch of reports.
type Follower = Callable[[Load, Measure, DataFrame], None]

# Number of buckets used to hash-partition the current reports by country.
COUNTRY_BUCKETS = 16


def merge_reports(
    load: Load,
    measure: Measure,
    reports: DataFrame,
    followers: Sequence[Follower] = (override_with_reports, refresh_marts),
) -> None:
    """Upsert the effective report for each place and day, and quarantine invalid reports.

    Each consumer in ``followers`` then receives the reports that became effective since its last
    run, so one that missed some batches catches up. Consumers never receive a duplicate of a
    stored report or a report issued before the stored one.
    """
    require_keys(load, measure)

    def apply_valid_reports() -> None:
        _upsert_current_reports(load, measure, reports)
        map_concurrently(load.spark, partial(_catch_up, load, measure), followers)

    run_concurrently(
        load.spark, apply_valid_reports, lambda: _quarantine(load, measure, reports)
    )


def _upsert_current_reports(load: Load, measure: Measure, reports: DataFrame) -> None:
    """Upsert the valid reports and record the last load that wrote each day partition."""
    table, load_no = measure.reports, load.number + 1
    totals = (
        with_clean_place(operators.usable(reports, measure.name))
        .select(*STAGE_KEY, *operators.PRECEDENCE, col(measure.name).alias("value"))
        .withColumns({"load_no": lit(load_no), "obs_day": day_key("obs_date")})
    )
    # Break ties between duplicate reports by keeping the one from the earliest load.
    order_by = [*map(desc, (*operators.PRECEDENCE, "value")), asc("load_no")]
    load_no_by_day = {
        str(day): load_no for day in load.upsert(table, totals, STAGE_KEY, order_by)
    }
    load.notes[str(table)] = load.notes.get(str(table), {}) | load_no_by_day


def _catch_up(load: Load, measure: Measure, follow: Follower) -> None:
    follow(load, measure, read_pending_reports(load, measure, follow.__name__))
    latest_load_no = max(load.notes[str(measure.reports)].values(), default=0)
    load.notes[f"{measure.reports}/{follow.__name__}"] = {"load_no": latest_load_no}


def _quarantine(load: Load, measure: Measure, reports: DataFrame) -> None:
    columns = {
        "reason": operators.defect(measure.name),
        "report_month": month_key("reported_at"),
    }
    rejected = reports.withColumns(columns).filter("reason IS NOT NULL")
    load.merge(
        measure.rejected_reports, rejected, lambda df: df.distinct(), ["report_id"]
    )


def refresh_alerts(load: Load, measure: Measure, standing: DataFrame) -> None:
    """Insert, update and delete the alerts affected by the effective reports in ``standing``.

    Each place's array of reported days gives the previous and next report of a changed day,
    regardless of the gap. Only the reports for those days are read, and only months in which a
    re-evaluated day has or had an alert are rewritten. The days to re-evaluate stay in one array
    per place, and only alert rows are checked against it.
    """
    table = measure.alerts
    month_column = {"obs_month": month_key("obs_date")}
    days_to_check = load.materialize(
        operators.days_to_judge(_update_report_calendars(load, measure, standing))
    )
    lookup_keys = days_to_check.select(
        *PLACE_COLUMNS, explode("compared").alias("obs_date")
    )
    day_counts = partition_sizes(
        lookup_keys.withColumn("obs_day", day_key("obs_date")), "obs_day"
    )
    reports = prefilter_if_broadcastable(
        load.read(measure.reports, day_counts),
        lookup_keys,
        STAGE_KEY,
        day_counts.total(),
    )
    new_alerts = operators.revision_alerts(reports).withColumns(month_column)
    load.create_if_missing(table, like=new_alerts)
    existing = load.read(table, {day // 100 for day in day_counts}).withColumn(
        "stands", lit(False)
    )
    alerts = new_alerts.withColumn("stands", lit(True)).unionByName(existing)
    alerts = null_safe_join(
        alerts, days_to_check.drop("compared").hint("merge"), PLACE_COLUMNS
    )
    affected = load.materialize(
        alerts.filter("array_contains(due, obs_date)").drop("due")
    )
    load.replace_rows(
        table, affected, STAGE_KEY, affected.filter("stands").drop("stands")
    )


def _update_report_calendars(
    load: Load, measure: Measure, standing: DataFrame
) -> DataFrame:
    """Add the ``changed`` days to each place's reported ``days`` and return the updated rows."""
    table = measure.reported_days
    changed = standing.groupBy(*PLACE_COLUMNS).agg(
        collect_set("obs_date").alias("changed")
    )
    changed = load.materialize(changed)
    existing = (
        load.read(table)
        if load.has(table)
        else changed.toDF(*PLACE_COLUMNS, "days").filter("false")
    )
    matched, unmatched = split_by_keys(existing, changed, PLACE_COLUMNS)
    days = expr("sort_array(array_union(changed, coalesce(days, array())))")
    calendars = null_safe_join(changed, matched, PLACE_COLUMNS, "left").withColumn(
        "days", days
    )
    load.replace(table, unmatched.unionByName(calendars.drop("changed")))
    return calendars


def refresh_board(load: Load, measure: Measure, changed_reports: DataFrame) -> None:
    """Upsert ``changed_reports`` into the current reports and re-aggregate their countries."""
    table = measure.current_reports
    bucket = pmod(F.hash(COUNTRY), lit(COUNTRY_BUCKETS))
    updates = load.materialize(changed_reports.withColumn(table.partition_by, bucket))
    buckets = load.replace_rows(table, updates, PLACE_COLUMNS, updates)
    board = operators.country_board(load.read(table, buckets), measure.name)
    if load.has(measure.board):
        board = board.unionByName(
            load.read(measure.board).filter(~bucket.isin(buckets))
        )
    load.replace(measure.board, board)


def count_intake(load: Load, measure: Measure, unseen: DataFrame) -> None:
    """Add ``unseen`` messages to the counts by country and issue date."""
    month_column = {"report_month": month_key("report_day")}
    load.merge(
        measure.intake,
        load.materialize(
            operators.intake_counts(unseen, measure.name).withColumns(month_column)
        ),
        lambda counts: operators.combined_intake(counts).withColumns(month_column),
        [COUNTRY, "report_day"],
    )


def extend_runs(load: Load, measure: Measure, unseen: DataFrame) -> None:
    """Create, extend or merge each place's reporting runs from ``unseen`` messages.

    Only existing runs close enough in time to the messages are merged again, and only months in
    which one of these runs previously ended or now ends are rewritten.
    """
    table = measure.reporting_runs
    month_column = {"end_month": month_key("run_end")}
    runs = load.materialize(operators.daily_runs(unseen).withColumns(month_column))
    if load.has(table) and not runs.isEmpty():
        merge_bounds = load.materialize(operators.run_reach(runs))
        first_month = date_to_month_key(merge_bounds.agg(F.min("earliest")).first()[0])
        recent = load.read(
            table, [end for end in load.partitions(table) if end >= first_month]
        )
        candidates = lookup_join(
            recent, merge_bounds, PLACE_COLUMNS, spread_by=["run_start"]
        )
        candidates = candidates.filter("run_end >= earliest AND run_start <= latest")
        runs = runs.unionByName(candidates.select(*runs.columns))
    merged_runs = operators.joined_runs(runs).withColumns(month_column)
    load.replace_rows(table, runs, [*PLACE_COLUMNS, "run_start"], merged_runs)


def dispatch_reports_once(
    load: Load,
    measure: Measure,
    reports: DataFrame,
    followers: Sequence[Follower] = (count_intake, extend_runs),
) -> None:
    """Deduplicate messages across batches and deliver each to ``followers`` exactly once.

    No watermark can bound how late a duplicate arrives, so the IDs are kept in a table rather than
    in streaming state. Duplicates share an issue time, so only the batch's issue dates are scanned.
    """
    table = measure.seen_reports
    messages = with_clean_place(reports).withColumn("issue_day", day_key("reported_at"))
    days = partition_values(messages, "issue_day")
    ids = messages.select("report_id", "issue_day")
    seen_ids = load.read(table, days) if load.has(table) else ids.filter("false")
    duplicate_ids, _ = split_by_keys(seen_ids, ids, ["report_id"])
    unseen = load.materialize(
        messages.dropDuplicates(["report_id"]).join(
            duplicate_ids, "report_id", "left_anti"
        )
    )
    new_ids = unseen.select(*ids.columns)
    run_concurrently(
        load.spark,
        partial(load.replace_rows, table, new_ids, ["report_id"], new_ids),
        *(partial(follow, load, measure, unseen) for follow in followers),
    )
