from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymart.functions.cells import cell_count
from tallymart.functions.dates import TABLE_HEADER_FORMAT
from tallymart.functions.names import PLACE_COLUMNS, with_clean_place
from tallymart.operators.relational import union_all
from tallymart.operators.reshape import (
    long_rows_to_month_ends,
    long_rows,
    extract_month_ends,
    rejected_cells,
    pivot_to_wide,
)
from tallymart.sources.yearly import YearlyFolder
from tests.helpers import physical_plan, rows, make_yearly_folder

CSV_TEXT = """
    Country;1/30/20;1/31/20;2/2/20
    Ardel;1;5;
     Ardel;3;4;n/a
    Brisk;9;-1;8
"""


def test_long_rows_matches_builtin_unpivot(spark, awkward_dir):
    table = YearlyFolder(spark, awkward_dir).read(2022)
    cells_df = with_clean_place(table.frame).unpivot(
        list(PLACE_COLUMNS), None, "header", "cell"
    )
    expected = cells_df.groupBy(
        *PLACE_COLUMNS, TABLE_HEADER_FORMAT.to_date(col("header"))
    )
    assert rows(long_rows(table)) == rows(expected.agg(F.max(cell_count(col("cell")))))


def test_month_ends_match_between_wide_and_long_formats(spark, awkward_dir):
    tables = YearlyFolder(spark, awkward_dir).read_all()
    assert rows(extract_month_ends(tables)) == rows(
        long_rows_to_month_ends(union_all(map(long_rows, tables)))
    )


def test_month_end_is_last_day_with_valid_count(spark, tmp_path):
    tables = make_yearly_folder(spark, tmp_path, {2020: CSV_TEXT}).read_all()
    assert rows(extract_month_ends(tables, ["country"])) == [
        ("Ardel", date(2020, 1, 31), 5),
        ("Brisk", date(2020, 1, 30), 9),
        ("Brisk", date(2020, 2, 2), 8),
    ]


def test_invalid_cells_are_rejected_with_source_metadata(spark, tmp_path):
    assert rows(
        rejected_cells(make_yearly_folder(spark, tmp_path, {2020: CSV_TEXT}).read(2020))
    ) == [
        ("raw_2020.csv", "Ardel", "2/2/20", "n/a", "not_a_count"),
        ("raw_2020.csv", "Brisk", "1/31/20", "-1", "negative"),
    ]


def test_pivot_to_wide_creates_column_for_every_day(spark, tmp_path):
    long_df = long_rows(
        make_yearly_folder(spark, tmp_path, {2020: CSV_TEXT}).read(2020)
    )
    wide_df = pivot_to_wide(long_df, date(2020, 1, 30), date(2020, 2, 2), ["country"])
    assert wide_df.columns == ["country", "1/30/20", "1/31/20", "2/1/20", "2/2/20"]
    assert rows(wide_df) == [("Ardel", 3, 5, None, None), ("Brisk", 9, None, None, 8)]


def test_rejected_cells_prefilters_months_before_exploding(spark, tmp_path):
    # The invalid cells are synthetic test data.
    csv_text = f"Country;1/30/20;1/31/20;2/2/20\nArdel;1;{'9' * 13};3\nBrisk; 4 ;;5 6\n"
    rejected_df = rejected_cells(
        make_yearly_folder(spark, tmp_path, {2020: csv_text}).read(2020)
    )
    assert rows(rejected_df, "header", "reason") == [
        ("1/31/20", "too_long"),
        ("2/2/20", "not_a_count"),
    ]
    assert (
        "RLIKE(concat_ws"
        in physical_plan(rejected_df).partition("Generate posexplode")[2]
    )
