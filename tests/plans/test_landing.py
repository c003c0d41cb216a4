from itertools import cycle

import pandas as pd
import pytest

from tallymart.operators.landing import (
    LandingFormat,
    build_header_layouts,
    validate_files,
    validate_lines,
    parse_lines,
)
from tallymart.plans.landing import get_landing_rejections, load_landing, merge_files
from tallymart.plans.layout import CASES, DEATHS
from tallymart.plans.reports import merge_reports
from tallymart.queries.landing import LANDING_FOLDER_ETL_SQL, LANDING_VALIDATION_SQL
from tallymart.scratch import materialize
from tallymart.sources.landing import read_lines
from tests.comparing import assert_matches_sql
from tests.helpers import physical_plan, make_reports_df, rows, write_text

LANDING_FORMAT = LandingFormat("|", country_header="Land", province_header="Kreis")

# The malformed lines and files are synthetic test data.
LANDING_FILES = {
    "a/2020.csv": 'Land|Kreis|12/30/20|12/31/20\n"A|B"||5|8\nshort|line\n',
    "b/2021.csv": 'Kreis|Note|Land|12/31/20|1/1/21|1/2/21\n|9|"A|B"|9|2|n/a\n',
    "b/commas.csv": "Land,Kreis,1/1/21\nC,,100\n",
}


def test_rejected_input_is_quarantined_with_raw_text(spark, warehouse, tmp_path):
    for name, text in LANDING_FILES.items():
        write_text(tmp_path / "landing" / name, text)
    for _ in range(2):
        load_landing(
            warehouse,
            CASES,
            read_lines(spark, str(tmp_path / "landing")),
            LANDING_FORMAT,
        )
    assert rows(warehouse.read(CASES.monthly)) == [(2020, 12, 9), (2021, 1, 2)]
    assert rows(get_landing_rejections(warehouse.snapshot(), CASES)) == [
        ("a/2020.csv", 3, "too_few_fields", 2),
        ("b/commas.csv", 1, "wrong_separator", 1),
    ]
    rejected_lines = rows(warehouse.read(CASES.rejected_lines), "line_text")
    assert rejected_lines == [("C,,100",), ("Land,Kreis,1/1/21",), ("short|line",)]
    assert rows(warehouse.read(CASES.rejected_fields).drop("batch_no")) == [
        ("b/2021.csv", 2, "A|B", None, "1/2/21", "n/a", "not_a_count")
    ]


def test_mart_is_empty_when_all_files_are_rejected(spark, warehouse, tmp_path):
    write_text(tmp_path / "landing" / "commas.csv", LANDING_FILES["b/commas.csv"])
    load_landing(
        warehouse, CASES, read_lines(spark, str(tmp_path / "landing")), LANDING_FORMAT
    )
    assert rows(warehouse.read(CASES.monthly)) == []


def test_load_from_files_matches_sql_on_lines_table(
    spark, warehouse, sample_dir, tmp_path
):
    lines_pdf = pd.read_parquet(f"{sample_dir}/landing_lines.parquet").sort_values(
        "line_no"
    )
    for line_end, (name, lines) in zip(
        cycle(["\n", "\r\n"]), lines_pdf.groupby("file_path").line_text
    ):
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(lines + line_end).encode())
    load_landing(warehouse, CASES, read_lines(spark, str(tmp_path / "landing")))
    assert_matches_sql(
        warehouse.read(CASES.monthly), sample_dir, LANDING_FOLDER_ETL_SQL
    )
    rejections_df = get_landing_rejections(warehouse.snapshot(), CASES)
    assert_matches_sql(rejections_df, sample_dir, LANDING_VALIDATION_SQL)


def test_redelivered_file_is_quarantined_once(spark, warehouse, tmp_path):
    def read_quarantine_rows() -> list:
        tables = (CASES.refused_files, CASES.rejected_lines, CASES.rejected_fields)
        return [rows(warehouse.read(table).drop("batch_no")) for table in tables]

    for name, text in LANDING_FILES.items():
        write_text(tmp_path / "landing" / name, text)
    lines_df = read_lines(spark, str(tmp_path / "landing"))
    load_landing(warehouse, CASES, lines_df, LANDING_FORMAT)
    before = read_quarantine_rows()
    with warehouse.load() as load:
        merge_files(
            load,
            CASES,
            lines_df.where("file_path LIKE 'b/%'"),
            LANDING_FORMAT,
            batch_no=0,
        )
    assert read_quarantine_rows() == before


def test_parsing_files_with_shared_headers_splits_once_without_shuffle(spark):
    date_headers = "|".join(
        f"{month}/{day}/21" for month in range(1, 13) for day in range(1, 29)
    )
    lines_df = spark.range(10_000).selectExpr(
        "concat('office_', id DIV 2, '/raw_2021.csv') AS file_path",
        "id % 2 + 1 AS line_no",
        f"IF(id % 2 = 0, concat('Land|Kreis|{date_headers}|', id % 3), repeat('1|', 338)) AS line_text",
    )
    files_df = materialize(validate_files(lines_df, LANDING_FORMAT))
    layouts_df = materialize(build_header_layouts(files_df, LANDING_FORMAT))
    parsed_df = parse_lines(
        validate_lines(lines_df, files_df, LANDING_FORMAT), layouts_df
    )
    assert layouts_df.count() == 3
    assert "Exchange hashpartitioning" not in physical_plan(parsed_df)
    assert physical_plan(parsed_df).count("split(") == 1
    assert parsed_df.where("reason IS NULL").count() == 10_000


def test_full_load_preserves_reports_for_months_without_files(
    spark, warehouse, tmp_path
):
    write_text(tmp_path / "landing" / "2020.csv", LANDING_FILES["a/2020.csv"])
    lines_df = read_lines(spark, str(tmp_path / "landing"))
    load_landing(warehouse, DEATHS, lines_df, LANDING_FORMAT)
    with warehouse.load() as load:
        merge_reports(
            load,
            DEATHS,
            make_reports_df(spark, [(1, None, "2023-03-01", 4, "2023-03-02")]),
        )
    load_landing(warehouse, DEATHS, lines_df, LANDING_FORMAT)
    assert rows(warehouse.read(DEATHS.monthly)) == [(2020, 12, 8), (2023, 3, 4)]
