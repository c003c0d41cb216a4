from tallymart.plans import audit
from tests.helpers import rows
from tests.operators.test_dealt_blocks import (
    BLOCKS_PER_TASK,
    patch_task_size_limits,
    task_sizes,
    make_two_month_table,
)


def test_raw_cells_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    patch_task_size_limits(monkeypatch)
    metrics_df = audit._raw_content_metrics(
        make_two_month_table(spark, 2000, place="string(id DIV 2)")
    )
    assert max(task_sizes(metrics_df)) < 1.5 * BLOCKS_PER_TASK
    totals_df = metrics_df.groupBy("source_year").sum(
        "filled_cells", "count_cells", "raw_totals"
    )
    assert rows(totals_df) == [(2020, 4000, 4000, 2000)]
