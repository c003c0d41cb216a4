from datetime import date

import pytest

from tallymart.operators import marts
from tests.helpers import rows

MONTH_ENDS_SCHEMA = (
    "country_region string, province_state string, level_date date, level_end bigint"
)
MONTH_ENDS = [
    ("O'Ardel", None, date(2020, 11, 30), 10),
    ("O'Ardel", None, date(2020, 12, 20), 8),
    ("O'Ardel", None, date(2021, 12, 31), 20),
    ("O'Ardel", None, date(2022, 11, 30), 25),
]


@pytest.fixture
def ends(spark):
    return spark.createDataFrame(MONTH_ENDS, MONTH_ENDS_SCHEMA)


@pytest.mark.parametrize(
    ("restart", "counts"), [(False, [10, -2, 12, 5]), (True, [10, -2, 20, 25])]
)
def test_cumulative_totals_carry_over_or_reset_yearly(ends, restart, counts):
    mart_df = marts.build_place_mart(ends, restart_yearly=restart)
    assert [count for _, count in rows(mart_df, "level_date", "new_count")] == counts


def test_year_over_year_compares_only_consecutive_years(ends):
    yoy_df = marts.compare_year_over_year(marts.build_place_mart(ends)).filter(
        "year > 2020"
    )
    actual = rows(yoy_df, "year", "previous_count", "change_count", "change_ratio")
    assert actual == [(2021, -2, 14, None), (2022, None, None, None)]


def test_rollup_returns_grand_total_for_empty_input(ends):
    empty_df = marts.aggregate_monthly_counts(
        marts.build_place_mart(ends.filter("level_end < 0"))
    )
    assert rows(marts.rollup_by_period(empty_df)) == [("all", None, None, 0)]


@pytest.mark.parametrize(
    ("country", "months"), [("O'Ardel", 2), ("x' OR '1'='1", 0), ("{x}", 0)]
)
def test_country_parameter_is_safe_from_sql_injection(ends, country, months):
    assert (
        marts.select_country_year(marts.build_place_mart(ends), country, 2020).count()
        == months
    )
