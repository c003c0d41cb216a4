"""Keep the place, country and monthly marts in sync with the stage layer.

Changing a total also changes the count of the place's next month with a total, which may be years
later. Totals are carried forward from the stored place mart, so earlier stage partitions are never
rescanned.
"""

from collections.abc import Collection
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, max_by, struct, trunc

from tallymart.errors import LayoutError
from tallymart.functions.dates import month_key
from tallymart.functions.names import PLACE_COLUMNS, find_country_key
from tallymart.operators.marts import aggregate_monthly_counts, build_place_mart
from tallymart.operators.relational import fits_broadcast, split_by_join
from tallymart.operators.reshape import long_rows_to_month_ends
from tallymart.plans.layout import Measure
from tallymart.plans.stage import (
    override_with_reports,
    stage_keys,
    get_pending_days,
    read_pending_reports,
)
from tallymart.session import session_with_tasks
from tallymart.sources.warehouse import Load, Snapshot, partition_values

PLACE_MART_KEY = (*PLACE_COLUMNS, "year", "month")

# Approximate maximum number of stage rows per task when computing month ends.
STAGE_ROWS_PER_TASK = 15_000_000

# Approximate maximum number of place mart rows per task when finding totals to carry forward.
CARRIED_ROWS_PER_TASK = 500_000


def with_bounded_tasks(
    snapshot: Snapshot, measure: Measure, first_month: int = 0
) -> Snapshot:
    """Return ``snapshot`` with enough parallelism to compute counts from ``first_month`` onward.

    The computation reads the stage rows for these months and the place mart for all earlier ones.
    By default Spark uses a fixed number of tasks sized by compressed bytes, so each task would
    group and sort more month ends as the number of places grows.
    """
    row_count = (
        snapshot.read(measure.stage).filter(col("obs_month") >= first_month).count()
    )
    min_tasks = row_count / STAGE_ROWS_PER_TASK
    if prior_months := _months_before(snapshot, measure, first_month):
        min_tasks += (
            snapshot.read(measure.by_place, prior_months).count()
            / CARRIED_ROWS_PER_TASK
        )
    cores = snapshot.spark.sparkContext.defaultParallelism
    num_tasks = cores * ceil(min_tasks / cores)
    if num_tasks <= cores:
        return snapshot
    return snapshot.in_session(session_with_tasks(snapshot.spark, num_tasks))


def _months_before(snapshot: Snapshot, measure: Measure, first_month: int) -> list[int]:
    return [
        month for month in snapshot.partitions(measure.by_place) if month < first_month
    ]


def read_staged_month_ends(
    snapshot: Snapshot, measure: Measure, first_month: int = 0
) -> DataFrame:
    """Return staged month ends from ``first_month`` onward, with pending reports applied."""
    stage = snapshot.read(measure.stage).filter(col("obs_month") >= first_month)
    month_ends = long_rows_to_month_ends(stage, stage_keys(stage))
    if not get_pending_days(snapshot, measure, override_with_reports.__name__):
        return month_ends
    reports = read_pending_reports(snapshot, measure, override_with_reports.__name__)
    return _apply_report_overrides(
        month_ends,
        long_rows_to_month_ends(reports.filter(f"obs_day >= {first_month * 100}")),
    )


def marts_due_from(snapshot: Snapshot, measure: Measure) -> int | None:
    """Return the earliest month changed by a file load since the marts were last built, if any."""
    return snapshot.notes.get(str(measure.stage), {}).get("marts_due_from")


def mark_marts_stale(load: Load, measure: Measure, months: Collection[int]) -> None:
    """Mark the marts as stale from the earliest of ``months`` onward."""
    stale_months = {*months, marts_due_from(load, measure)} - {None}
    load.notes[str(measure.stage)] = {"marts_due_from": min(stale_months, default=None)}


def read_month_ends_before(
    snapshot: Snapshot, measure: Measure, month: int
) -> DataFrame:
    """Return the current month ends before ``month``.

    Reads the place mart, falling back to the stage layer if it is missing or stale for that range.
    """
    stale_from = marts_due_from(snapshot, measure)
    if (
        not snapshot.has(measure.by_place)
        or stale_from is not None
        and stale_from < month
    ):
        return read_staged_month_ends(snapshot, measure).filter(
            month_key("level_date") < month
        )
    place_mart = snapshot.read(measure.by_place).filter(col("obs_month") < month)
    month_ends = place_mart.drop("year", "month", "new_count", "obs_month")
    if not get_pending_days(snapshot, measure, refresh_marts.__name__):
        return month_ends
    reports = read_pending_reports(snapshot, measure, refresh_marts.__name__)
    return _apply_report_overrides(
        month_ends, long_rows_to_month_ends(reports.filter(f"obs_day < {month * 100}"))
    )


def rebuild_marts(
    load: Load, measure: Measure, first_month: int = 0, run_no: int | None = None
) -> None:
    """Rebuild the marts from the stage layer, for ``first_month`` and all later months."""
    keys = stage_keys(load.read(measure.stage, []))
    if not load.has(measure.by_place):
        first_month = 0
    snapshot = with_bounded_tasks(load, measure, first_month)
    month_ends = read_staged_month_ends(snapshot, measure, first_month)
    if prior_months := _months_before(load, measure, first_month):
        _require_same_restart_mode(load, measure)
        prior_by_place = snapshot.read(measure.by_place, prior_months).groupBy(*keys)
        last_total = max_by("level_end", "level_date").alias("level_end")
        month_ends = month_ends.unionByName(
            prior_by_place.agg(F.max("level_date").alias("level_date"), last_total)
        )
    place_mart = build_place_mart(month_ends, keys, measure.restart_yearly)
    write_marts(load, measure, place_mart, first_month, run_no)


def refresh_stale_marts(
    load: Load, measure: Measure, run_no: int | None = None
) -> None:
    """Rebuild the marts from the first stale month onward. No-op if no month is stale."""
    if (stale_from := marts_due_from(load, measure)) is not None:
        rebuild_marts(load, measure, stale_from, run_no)
        load.notes[str(measure.stage)] = {"marts_due_from": None}


def refresh_marts(load: Load, measure: Measure, standing: DataFrame) -> None:
    """Apply the effective reports in ``standing`` to the marts, recomputing only affected places.

    Changed rows are written to ``measure.changes``, and only their month partitions are rewritten.
    If there are too many places to broadcast, all places are recomputed in one shuffle with no join.
    """
    _require_same_restart_mode(load, measure)
    existing = load.read(measure.by_place)
    if set(keys := existing.columns[: existing.columns.index("year")]) != set(
        PLACE_COLUMNS
    ):
        raise LayoutError(
            f"{measure.by_place} has keys {keys}, not {list(PLACE_COLUMNS)}"
        )
    overrides = load.materialize(long_rows_to_month_ends(standing))
    places = overrides.select(*PLACE_COLUMNS)
    can_broadcast = fits_broadcast(places)
    to_recompute = (
        split_by_join(existing, broadcast(places))[0] if can_broadcast else existing
    )
    before = to_recompute.select(
        *PLACE_COLUMNS,
        "level_date",
        "level_end",
        struct("level_date", "level_end", "new_count").alias("old"),
    )
    after = (
        build_place_mart(
            _apply_report_overrides(before, overrides, "old"),
            PLACE_COLUMNS,
            measure.restart_yearly,
        )
        .withColumn(
            "changed", expr("NOT old <=> struct(level_date, level_end, new_count)")
        )
        .withColumn("obs_month", month_key("level_date"))
        .select(*existing.columns, col("old.new_count").alias("old_count"), "changed")
    )
    if not can_broadcast:
        after = load.materialize(after)
    load.replace(measure.changes, after.filter("changed").drop("changed"))
    changed = load.read(measure.changes).drop("old_count")
    if changed.isEmpty():
        return
    if can_broadcast:
        months = load.replace_rows(measure.by_place, changed, PLACE_MART_KEY, changed)
    else:
        months = partition_values(changed, "obs_month")
        rows = after.filter(col("obs_month").isin(months)).select(*existing.columns)
        load.replace_partitions(measure.by_place, rows, months)
    _write_aggregate_marts(load, measure, months)


def _require_same_restart_mode(load: Load, measure: Measure) -> None:
    """Raise unless the place mart exists and was built with the same ``restart_yearly`` setting."""
    if not load.has(measure.by_place):
        raise LookupError(
            f"{measure.by_place} must be loaded before it can be refreshed"
        )
    stored_mode = load.notes[str(measure.by_place)]["restart_yearly"]
    if stored_mode != measure.restart_yearly:
        raise ValueError(
            f"The marts of {measure.name} were built with restart_yearly={stored_mode}"
        )


def _apply_report_overrides(
    month_ends: DataFrame, overrides: DataFrame, *extra_columns: str
) -> DataFrame:
    """Keep the latest total per place and month, preferring the report when the dates tie."""
    rows = month_ends.withColumn("reported", lit(False)).unionByName(
        overrides.withColumn("reported", lit(True)), allowMissingColumns=True
    )
    latest = F.max(struct("level_date", "reported", "level_end")).alias("latest")
    return (
        # The downstream window over each place's months reuses this partitioning.
        rows.repartition(*PLACE_COLUMNS)
        .groupBy(*PLACE_COLUMNS, trunc("level_date", "month"))
        .agg(latest, *(F.max(name).alias(name) for name in extra_columns))
        .select(*PLACE_COLUMNS, "latest.level_date", "latest.level_end", *extra_columns)
    )


def write_marts(
    load: Load,
    measure: Measure,
    place_mart: DataFrame,
    first_month: int = 0,
    run_no: int | None = None,
) -> None:
    """Overwrite the place mart from ``first_month`` onward and update the aggregate marts."""
    rows = place_mart.withColumn("obs_month", month_key("level_date"))
    replaced = [
        month for month in load.partitions(measure.by_place) if month >= first_month
    ]
    load.replace_from(measure.by_place, rows, first_month)
    written = [
        month for month in load.partitions(measure.by_place) if month >= first_month
    ]
    load.notes[str(measure.by_place)] = {"restart_yearly": measure.restart_yearly}
    _write_aggregate_marts(load, measure, {*replaced, *written}, run_no)


def _write_aggregate_marts(
    load: Load, measure: Measure, months: Collection[int], run_no: int | None = None
) -> None:
    """Aggregate ``months`` of the place mart by country, then roll up all countries by month."""
    place_mart = load.read(measure.by_place, months)
    years = {month // 100 for month in months}
    country_counts = aggregate_monthly_counts(
        place_mart, find_country_key(place_mart.columns)
    )
    rows = country_counts.withColumn("run_no", lit(run_no).cast("int"))
    if load.has(measure.by_country):
        is_other_month = ~expr("year * 100 + month").isin(list(months))
        rows = rows.unionByName(
            load.read(measure.by_country, years).filter(is_other_month)
        )
    load.replace_partitions(measure.by_country, rows, years)
    load.replace(
        measure.monthly, aggregate_monthly_counts(load.read(measure.by_country))
    )
