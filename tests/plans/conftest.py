"""Shared fixtures for warehouse load tests, including three small yearly input files."""

import pytest
from tallymart.sources.warehouse import Load
from tests.helpers import physical_plan, setting, make_yearly_folder

# The 2021 file has no row for South and lists its key columns in reverse order.
FILES = {
    2020: """
        Country/Region;Province/State;11/30/20;12/30/20;12/31/20
        Ardel;North;5;8;10
        Ardel;South;1;2;n/a
    """,
    2021: """
        Province/State;Country/Region;1/1/21;12/31/21
        North;Ardel;11;30
        North;Ardel;12;
    """,
    2022: """
        Country/Region;Province/State;1/1/22
        Ardel;North;31
        Ardel;South;7
    """,
}


@pytest.fixture
def folder(spark, tmp_path):
    return make_yearly_folder(spark, tmp_path / "files", FILES)


@pytest.fixture
def monthly():
    """Return the expected monthly mart rows for ``FILES``."""
    return [(2020, 11, 6), (2020, 12, 6), (2021, 1, 2), (2021, 12, 18), (2022, 1, 6)]


@pytest.fixture
def no_broadcast(spark):
    """Lower the broadcast threshold so small inputs use the large-batch code path."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "10b"):
        yield


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plans of subsequent partition overwrites, keyed by table."""
    plans = {}
    original_replace = Load.replace_partitions

    def replace_partitions_spy(load, table, df, values):
        plans.setdefault(table, []).append(physical_plan(df))
        original_replace(load, table, df, values)

    monkeypatch.setattr(Load, "replace_partitions", replace_partitions_spy)
    return plans
