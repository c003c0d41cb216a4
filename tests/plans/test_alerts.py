from tallymart.plans.layout import DEATHS
from tallymart.plans.reports import refresh_alerts
from tests.helpers import get_changed_partitions, rows
from tests.plans.test_reports import merge


def get_alerts_after_load(warehouse, *reports):
    batch = [
        (n, place, f"2023-{day}", total, f"2023-06-{n:02}")
        for n, place, day, total in reports
    ]
    merge(warehouse, batch, followers=[refresh_alerts])
    return rows(warehouse.read(DEATHS.alerts), "report_id", "previous_value")


def test_partition_with_unchanged_alerts_is_not_rewritten(warehouse):
    assert get_alerts_after_load(
        warehouse, (1, None, "03-01", 9), (2, None, "03-02", 5)
    ) == [(2, 9)]
    before = warehouse.snapshot()
    assert get_alerts_after_load(warehouse, (3, None, "03-03", 6)) == [(2, 9)]
    assert get_changed_partitions(before, warehouse.snapshot(), DEATHS.alerts) == []


def test_days_scanned_for_another_place_do_not_trigger_alerts(warehouse, no_broadcast):
    north = [
        (1, "N", "01-01", 9),
        (2, "N", "02-01", 2),
        (3, "N", "03-01", 4),
        (4, "N", "04-01", 5),
    ]
    other = [(5, None, "01-01", 8), (6, None, "03-01", 3)]
    assert get_alerts_after_load(warehouse, *north, *other) == [(2, 9), (6, 8)]
    assert get_alerts_after_load(
        warehouse, (7, None, "01-01", 1), (8, "N", "05-01", 0)
    ) == [(2, 9), (8, 5)]
