"""Check each built-in query against its reference SQL, where one is defined."""

import inspect

import pytest

from tallymart.queries import QUERIES
from tests.comparing import assert_matches_sql
from tests.helpers import physical_plan, setting

SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

# These queries use a different execution path when their data is too large to broadcast.
BROADCAST_QUERIES = (
    "deaths_per_100k",
    "landing_folder_etl",
    "landing_validation",
    "latest_snapshot",
    "mart_incremental_refresh",
    "place_spelling_variants",
    "repeated_place_rows",
    "stage_upsert_reports",
)

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    plan = physical_plan(result_df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert_matches_sql(result_df, data_dir, SQL_BY_QUERY[name])


@pytest.mark.parametrize("name", BROADCAST_QUERIES)
def test_query_matches_reference_sql_with_broadcast_disabled(spark, awkward_dir, name):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir), awkward_dir, SQL_BY_QUERY[name]
        )
