"""Tests for report streams. Each delivery starts a new query that resumes from the checkpoint."""

from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tallymart.plans.layout import DEATHS
from tallymart.plans.reports import refresh_alerts
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.reports import (
    start_country_board,
    start_intake_monitor,
    start_report_merge,
    stream_reports,
)
from tests.helpers import make_reports_df, rows


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    input_dir = str(tmp_path / "inbox")

    def write_and_process(start_query, *reports):
        make_reports_df(spark, reports).write.parquet(input_dir, mode="append")
        start_query(
            stream_reports(spark, input_dir), warehouse, DEATHS
        ).awaitTermination()

    return write_and_process


def test_out_of_order_report_does_not_overwrite_newer_report(deliver, warehouse):
    deliver(start_report_merge, (1, None, "2023-03-01", 5, "2023-03-04"))
    deliver(start_report_merge, (2, None, "2023-03-01", 9, "2023-03-02"))
    deliver(start_report_merge, (3, None, "2023-03-01", None, "2023-03-09"))
    assert rows(warehouse.read(DEATHS.reports), "report_id", "value") == [(1, 5)]
    assert rows(warehouse.read(DEATHS.rejected_reports), "report_id", "reason") == [
        (3, "no_count")
    ]


def test_alerts_are_created_updated_and_cleared(deliver, warehouse):
    def get_alerts_after_merge(*reports):
        deliver(partial(start_report_merge, followers=[refresh_alerts]), *reports)
        return rows(warehouse.read(DEATHS.alerts), "report_id", "previous_value")

    first_report = (1, None, "2023-01-05", 9, "2023-03-02")
    lower_report = (2, None, "2023-03-05", 7, "2023-03-06")
    assert get_alerts_after_merge(first_report, lower_report) == [(2, 9)]
    assert get_alerts_after_merge((3, "Elsewhere", "2023-03-05", 1, "2023-03-06")) == [
        (2, 9)
    ]
    assert get_alerts_after_merge(
        (4, None, "2023-03-03", 8, "2023-03-07"), lower_report
    ) == [(2, 8), (4, 9)]
    assert get_alerts_after_merge((5, None, "2023-03-05", 8, "2023-03-08")) == [(4, 9)]
    assert get_alerts_after_merge((6, None, "2023-01-05", 8, "2023-03-09")) == []


def test_country_board_uses_latest_date_per_location(deliver, warehouse):
    deliver(
        start_country_board,
        (1, "North", "2023-03-02", 9, "2023-03-03"),
        (2, "South", "2023-03-01", 5, "2023-03-02"),
    )
    deliver(
        start_country_board,
        (3, "North", "2023-03-01", 99, "2023-03-09"),
        (4, "South", "2023-03-04", 4, "2023-03-05"),
    )
    board_df = warehouse.read(DEATHS.board)
    assert rows(board_df) == [("Ardel", 2, 13, date(2023, 3, 2), date(2023, 3, 4))]


def test_late_report_merges_sessions_and_duplicates_are_dropped(deliver, warehouse):
    first_report = (1, None, None, 1, "2023-03-28")
    last_report = (2, None, "2023-03-28", 1, "2023-04-03")
    deliver(start_intake_monitor, first_report, last_report)
    assert rows(warehouse.read(DEATHS.reporting_runs), "report_count") == [(1,), (1,)]
    deliver(
        start_intake_monitor,
        (3, None, "2023-04-01", 1, "2023-03-31"),
        first_report,
        first_report,
    )
    assert rows(warehouse.read(DEATHS.reporting_runs)) == [
        ("Ardel", None, datetime(2023, 3, 28), datetime(2023, 4, 3), 3, 202304)
    ]
    assert rows(warehouse.read(DEATHS.intake).drop("country_region")) == [
        (date(2023, 3, 28), 1, 1, 0, None, 202303),
        (date(2023, 3, 31), 1, 0, 0, -1, 202303),
        (date(2023, 4, 3), 1, 0, 1, 6, 202304),
    ]


@pytest.mark.parametrize("committed", [False, True])
def test_processes_exactly_once_despite_crash_before_or_after_commit(
    deliver, warehouse, committed
):
    class CrashingWarehouse(Warehouse):
        def commit(self, load):
            if committed:
                super().commit(load)
            raise InterruptedError

    def start_crashing_query(reports_df, _, measure):
        return start_intake_monitor(
            reports_df, CrashingWarehouse(warehouse.spark, warehouse.root), measure
        )

    with pytest.raises(StreamingQueryException):
        deliver(start_crashing_query, (1, None, "2023-03-01", 1, "2023-03-02"))
    deliver(start_intake_monitor, (2, None, "2023-03-01", 1, "2023-03-02"))
    assert rows(warehouse.read(DEATHS.intake), "report_count") == [(2,)]
    assert rows(warehouse.read(DEATHS.reporting_runs), "report_count") == [(2,)]


def test_query_stays_active_with_processing_time_trigger(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    reports_df = stream_reports(spark, str(input_dir))
    query = start_report_merge(reports_df, warehouse, DEATHS, every="1 second")
    try:
        for report_id in (1, 2):
            report = (report_id, None, "2023-03-01", report_id, "2023-03-02")
            make_reports_df(spark, [report]).write.parquet(
                f"{input_dir}/delivery_{report_id}"
            )
            query.processAllAvailable()
            assert rows(warehouse.read(DEATHS.reports), "value") == [(report_id,)]
        assert query.isActive
    finally:
        query.stop()
