"""Check the scans and shuffles in physical plans, since they determine how queries scale."""

import re
from datetime import date

import pytest

from tallymart.operators.deliveries import count_rows_per_place
from tallymart.queries import fits, landing, marts, places, quality
from tallymart.queries.inputs import read_years
from tests.helpers import physical_plan, rows, setting


def get_scanned_columns(spark, df) -> set[str]:
    with setting(spark, "spark.sql.maxMetadataStringLength", "100000"):
        schemas = re.findall(r"ReadSchema: struct<(.*)>", physical_plan(df))
    return {
        field.split(":")[0]
        for schema in schemas
        for field in schema.split(",")
        if field
    }


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (fits.growth_rate_fit, 1),
        (places.daily_increment, 2),
        (places.moving_average, 2),
        (places.outbreak_waves, 2),
        (places.series_stats, 2),
        (quality.backlog_spikes, 2),
        (marts.year_over_year, 2),
        (marts.mart_monthly, 3),
    ],
)
def test_rows_stay_partitioned_by_place(spark, awkward_dir, query, shuffles):
    plan = physical_plan(query(spark, awkward_dir))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert "Exchange SinglePartition" not in plan


@pytest.mark.parametrize("query", [marts.mart_monthly, places.daily_increment])
def test_duplicates_are_partially_aggregated_before_first_shuffle(
    spark, awkward_dir, query
):
    pre_shuffle_plan = physical_plan(query(spark, awkward_dir)).rpartition("Exchange")[
        2
    ]
    assert "partial_max" in pre_shuffle_plan


def test_ranking_applies_partial_group_limit_before_shuffle(spark, awkward_dir):
    plan = physical_plan(marts.top_places(spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_select_series_filters_at_scan_and_prunes_later_columns(spark, awkward_dir):
    selected_df = places.select_series(spark, awkward_dir, last_day=date(2021, 1, 5))
    columns = get_scanned_columns(spark, selected_df)
    assert "date_1_5_21" in columns
    assert not {"date_1_6_21", "date_1_1_22"} & columns
    assert re.search(r"Filter .*Tarvonesk.*\n.*FileScan", physical_plan(selected_df))


def test_preview_scans_only_selected_columns(spark, awkward_dir):
    assert (
        len(
            get_scanned_columns(spark, quality.sorted_first_columns(spark, awkward_dir))
        )
        == 10
    )


def test_listing_places_scans_only_key_columns(spark, awkward_dir):
    counts_df = count_rows_per_place(read_years(spark, awkward_dir))
    assert get_scanned_columns(spark, counts_df) == {"country_region", "province_state"}


def test_header_filter_is_pushed_down_to_scan(spark, awkward_dir):
    assert "EqualTo(line_no,1)" in physical_plan(
        landing.landing_header_columns(spark, awkward_dir)
    )


def test_multi_stage_ranking_matches_default_ranking(spark, awkward_dir):
    expected = rows(marts.top_places(spark, awkward_dir, 3))
    with setting(spark, "spark.sql.optimizer.windowGroupLimitThreshold", "2"):
        assert rows(marts.top_places(spark, awkward_dir, 3)) == expected
