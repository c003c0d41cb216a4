from datetime import date

from tallymart.plans.audit import reconcile_layers
from tallymart.plans.layout import DEATHS
from tallymart.plans.reports import merge_reports, dispatch_reports_once, refresh_alerts
from tests.helpers import make_reports_df, get_changed_partitions, rows

REPORTS = [
    (1, "North", "2020-12-31", 9, "2023-03-02"),
    (2, "North", "2020-12-31", 99, "2023-03-01"),
    (3, "North", "2022-01-01", 31, "2023-03-01"),
    (4, " South ", "2021-06-01", 3, "2023-03-01"),
    (5, None, "2023-03-01", 8, "2023-03-02"),
    (6, "", "2023-03-01", 4, "2023-03-02"),
    (7, "North", None, 1, "2023-03-02"),
    (8, "North", "2023-03-01", -1, "2023-03-02"),
]


def merge(warehouse, reports, **options):
    with warehouse.load() as load:
        merge_reports(
            load, DEATHS, make_reports_df(warehouse.spark, reports), **options
        )


def read_table_rows(warehouse):
    tables = (DEATHS.stage, DEATHS.rejected_reports, DEATHS.by_place, DEATHS.monthly)
    return [rows(warehouse.read(table)) for table in tables]


def test_batch_rewrites_only_affected_partitions(spark, warehouse):
    def apply_batch(*reports):
        with warehouse.load() as load:
            merge_reports(
                load, DEATHS, make_reports_df(spark, reports), [refresh_alerts]
            )
            dispatch_reports_once(load, DEATHS, make_reports_df(spark, reports))
        return warehouse.snapshot()

    days = [f"2023-0{month}-1{day}" for month in (1, 2, 3) for day in (0, 1)]
    before = apply_batch(
        *(
            (report_id, "North", day, 50 - report_id, day)
            for report_id, day in enumerate(days)
        )
    )
    after = apply_batch((9, "North", "2023-03-11", 60, "2023-03-12"))
    expected = {
        DEATHS.reports: [20230311],
        DEATHS.seen_reports: [20230312],
        DEATHS.alerts: [202303],
        DEATHS.intake: [202303],
        DEATHS.reporting_runs: [202303],
    }
    assert {
        table: get_changed_partitions(before, after, table) for table in expected
    } == expected
    assert rows(after.read(DEATHS.alerts), "report_id") == [(1,), (2,), (3,), (4,)]
    assert rows(after.read(DEATHS.reporting_runs), "report_count") == [(2,), (2,), (3,)]
