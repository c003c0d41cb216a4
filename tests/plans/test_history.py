from datetime import datetime

from tallymart.plans.history import record_history
from tallymart.plans.layout import DEATHS
from tests.helpers import make_reports_df, rows


def test_late_arriving_report_is_inserted_in_version_order(spark, warehouse):
    def get_versions_after_load(*reports):
        batch = [
            (n, None, "2023-03-01", total, f"2023-03-0{day}")
            for n, total, day in reports
        ]
        with warehouse.load() as load:
            record_history(load, DEATHS, make_reports_df(spark, batch))
        return rows(
            warehouse.read(DEATHS.history), "version_no", "report_id", "valid_to"
        )

    assert get_versions_after_load((1, 5, 2), (2, 5, 6), (3, -1, 7)) == [(1, 1, None)]
    split_versions = [
        (1, 1, datetime(2023, 3, 4)),
        (2, 4, datetime(2023, 3, 6)),
        (3, 2, None),
    ]
    assert get_versions_after_load((4, 8, 4)) == split_versions
    assert get_versions_after_load((4, 8, 4), (1, 5, 2)) == split_versions
    assert get_versions_after_load((5, 5, 4)) == [(1, 1, None)]


def test_large_batch_is_recorded_without_sort_merge_join(
    spark, warehouse, no_broadcast, written_plans
):
    for reports in (
        [(1, None, 5, 2), (2, None, 5, 6), (3, "North", 1, 2)],
        [(4, None, 8, 4)] * 2,
    ):
        batch = [
            (n, place, "2023-03-01", total, f"2023-03-0{day}")
            for n, place, total, day in reports
        ]
        with warehouse.load() as load:
            record_history(load, DEATHS, make_reports_df(spark, batch))
    plans = written_plans[DEATHS.history] + written_plans[DEATHS.report_log]
    assert not any("SortMergeJoin" in plan for plan in plans)
    history_df = warehouse.read(DEATHS.history)
    assert rows(history_df, "report_id", "version_no") == [
        (1, 1),
        (2, 3),
        (3, 1),
        (4, 2),
    ]
