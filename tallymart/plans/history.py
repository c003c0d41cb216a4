"""Maintain the SCD Type 2 history of each place's daily total."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from tallymart.functions.dates import month_key
from tallymart.functions.names import with_clean_place
from tallymart.operators.relational import fits_broadcast, split_by_join
from tallymart.operators.reports import PRECEDENCE, usable, versions
from tallymart.plans.layout import Measure
from tallymart.plans.stage import STAGE_KEY
from tallymart.sources.warehouse import Load


def record_history(load: Load, measure: Measure, reports: DataFrame) -> None:
    """Merge a batch of reports into ``measure.history``. Idempotent and order-independent.

    A report that repeats the previous total creates no version, but may do so once an earlier
    report arrives late. The deduplicated valid reports are therefore kept in
    ``measure.report_log``, and versions are recomputed from it for only the places and days in the
    batch. If there are too many keys to broadcast, the affected months are recomputed in full,
    which takes fewer shuffles than filtering by key.
    """
    month_column = {"obs_month": month_key("obs_date")}
    valid_reports = with_clean_place(usable(reports, measure.name))
    incoming = valid_reports.select(
        *STAGE_KEY, *PRECEDENCE, col(measure.name).alias("value")
    )
    incoming = incoming.withColumns(month_column)
    log, history = measure.report_log, measure.history
    months = load.upsert(
        log, incoming, [*STAGE_KEY, "reported_at"], [desc("report_id")]
    )
    log_df = load.read(log, months)
    batch_keys = incoming.select(*STAGE_KEY)
    if load.has(history) and fits_broadcast(batch_keys):
        log_df, _ = split_by_join(log_df, broadcast(batch_keys))
        load.replace_rows(
            history, incoming, STAGE_KEY, versions(log_df).withColumns(month_column)
        )
    else:
        load.replace_partitions(
            history, versions(log_df).withColumns(month_column), months
        )
