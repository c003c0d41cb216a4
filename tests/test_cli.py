"""End-to-end tests that run every job through the CLI using the shared SparkSession."""

import shlex

import pytest
from pyspark.sql import SparkSession

from tallymart.cli import main
from tallymart.plans.layout import DEATHS
from tests.helpers import make_reports_df, rows, write_text

YEARLY_FILE = """
    Country/Region;Province/State;1/29/20;2/29/20
    Ardel;North;10;15
    Ardel;South;9;n/a
"""


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a helper that runs a CLI command, asserts its exit code and returns its output."""
    monkeypatch.setattr(SparkSession, "stop", lambda self: None)

    def run_command(command: str, exit_code: int = 0) -> str:
        actual_exit_code = main(shlex.split(command))
        captured = capsys.readouterr()
        assert actual_exit_code == exit_code, captured.err
        return captured.out + captured.err

    return run_command


@pytest.fixture
def files(tmp_path):
    write_text(tmp_path / "files" / "raw_2020.csv", YEARLY_FILE)
    return tmp_path / "files"


@pytest.fixture
def layers(warehouse, catalog):
    return f"--warehouse {warehouse.root} --schema-prefix {catalog.prefix}"


@pytest.fixture
def monthly(spark, catalog):
    return lambda: rows(spark.table(catalog.name("mart", "deaths_monthly")))


def test_describe_file_and_list_files(run, files):
    output = run(f"describe-file --input {files}/raw_2020.csv --separator ';'")
    assert "2 rows, 4 columns" in output
    assert "1/29/20: integer" in output and "2/29/20: string" in output
    options = "--separator ';' --columns 3 --sort-by 1/29/20 --limit 1"
    limited_output = run(f"describe-file --input {files}/raw_2020.csv {options}")
    assert (
        "South" in limited_output
        and "North" not in limited_output
        and "n/a" not in limited_output
    )
    assert "raw_2020.csv" in run(f"list-files --input {files}")


def test_failed_job_prints_error_and_exits_with_code_1(run, files, layers, database):
    wrong_separator_command = (
        f"load --input {files} {layers} --measure deaths --separator ,"
    )
    assert "Check the separator" in run(wrong_separator_command, exit_code=1)
    assert "describe-file failed" in run(
        f"describe-file --input {files}/absent.csv", exit_code=1
    )
    missing_table_command = f"describe-table --jdbc-url '{database.url}' --table absent"
    assert "describe-table failed" in run(missing_table_command, exit_code=1)


def test_load_merge_corrections_export_and_publish(
    spark, run, files, layers, monthly, database, tmp_path
):
    deaths_args = f"{layers} --measure deaths"
    assert "Loaded years: [2020]" in run(
        f"load --input {files} {deaths_args} --year 2020"
    )
    assert "Loaded years: []" in run(
        f"load --input {files} {deaths_args} --only-missing"
    )
    assert monthly() == [(2020, 1, 19), (2020, 2, 5)]

    for report_id, command in enumerate(["merge-reports", "stream-reports"], start=1):
        report = (report_id, "South", "2020-02-29", 9 + report_id, "2023-03-01")
        make_reports_df(spark, [report]).write.parquet(f"{tmp_path}/{command}")
        run(f"{command} --input {tmp_path}/{command} {deaths_args}")
        assert monthly() == [(2020, 1, 19), (2020, 2, 5 + report_id)]

    assert "rejected_cells" in run(f"reconcile {deaths_args}")
    assert "deaths_board" in run(f"catalog tables --schema mart {layers}")
    assert "/mart/deaths_monthly/" in run(f"unused-paths {layers}")
    assert "Exported years: [2020]" in run(
        f"export {deaths_args} --output {tmp_path}/export"
    )
    run(
        f"query mart_monthly --input {tmp_path}/export --output {tmp_path}/exported_mart"
    )
    assert rows(spark.read.parquet(f"{tmp_path}/exported_mart")) == monthly()
    run(f"publish-mart {deaths_args} --jdbc-url '{database.url}'")
    assert rows(database.read("mart.deaths_monthly")) == monthly()


def test_batch_and_streaming_loads_from_landing_directory(run, files, layers, monthly):
    run(f"load-landing --input {files} {layers} --measure deaths")
    assert monthly() == [(2020, 1, 19), (2020, 2, 5)]
    write_text(
        files / "late.csv", "Country/Region;Province/State;3/1/20\nArdel;North;16\n"
    )
    run(f"stream-landing --input {files} {layers} --measure deaths")
    assert monthly() == [(2020, 1, 19), (2020, 2, 5), (2020, 3, 1)]


def test_database_jobs(run, files, layers, database, tmp_path, monkeypatch):
    # The password and user record are dummy test data.
    monkeypatch.setenv("LOADER_PASSWORD", "swordfish")
    header = "id,first_name,last_name,age,created_date"
    users_path = write_text(tmp_path / "users.csv", f"{header}\n7,Ada,,,\n")
    jdbc_args = f"--jdbc-url '{database.url}' --user app --password-env LOADER_PASSWORD"
    assert "stage_totals" in run(
        f"load-database --input {files} --measure deaths {jdbc_args}"
    )
    run(f"load-users --input {users_path} {jdbc_args}")
    run(f"load-users --input {users_path} {jdbc_args} --append")
    assert "2 rows, 5 columns" in run(f"describe-table --table raw.users {jdbc_args}")
    assert "created_date" in run(
        f"catalog columns --schema raw --table users {jdbc_args}"
    )
    assert "raw_users: 2" in run(
        f"extract --table raw.users --split-by id {jdbc_args} {layers}"
    )


def test_query_result_is_printed_or_written_to_parquet(spark, run, files, tmp_path):
    assert "place_rank" in run(f"query top_places --input {files}")
    run(f"query mart_monthly --input {files} --output {tmp_path}/result")
    assert rows(spark.read.parquet(f"{tmp_path}/result")) == [
        (2020, 1, 19),
        (2020, 2, 5),
    ]


def test_query_accepts_parameters(run, files):
    date_range_args = "--param first_day=2020-02-01 --param last_day=2020-12-31"
    output = run(
        f"query select_series --input {files} --param country=Ardel {date_range_args}"
    )
    assert "2020-02-29" in output and "2020-01-29" not in output
    country_args = "--param countries=Ardel --param countries=Brisk"
    assert "|19" in run(
        f"query parameterized_select --input {files} {country_args} --param year=2020"
    )
    assert "takes ['places']" in run(
        f"query top_places --input {files} --param k=3", exit_code=1
    )


def test_reload_year_accepts_any_file_name(run, files, layers, monthly):
    run(f"load --input {files} {layers} --measure deaths")
    corrected_path = write_text(
        files / "corrected.csv", YEARLY_FILE.replace("n/a", "11")
    )
    run(f"reload-year --input {corrected_path} --year 2020 {layers} --measure deaths")
    assert monthly() == [(2020, 1, 19), (2020, 2, 7)]
    assert "mart.deaths_snapshot" in run(f"dashboard {layers} --measure deaths")


def test_long_catalog_listing_is_not_truncated(spark, run, catalog, tmp_path):
    catalog.create_schemas(["raw"], str(tmp_path))
    columns_ddl = ", ".join(f"c{i} INT" for i in range(1500))
    spark.sql(f"CREATE TABLE {catalog.name('raw', 'wide')} ({columns_ddl})")
    command = (
        f"catalog columns --schema raw --table wide --schema-prefix {catalog.prefix}"
    )
    assert run(command).count("|wide") == 1500
    run(f"{command} --output {tmp_path}/listing")
    assert spark.read.parquet(f"{tmp_path}/listing").count() == 1500


def test_analytics_jobs_read_loaded_warehouse(
    spark, run, files, layers, warehouse, awkward_dir, tmp_path
):
    deaths_args = f"{layers} --measure deaths"
    warehouse_args = f"--warehouse {warehouse.root}"
    run(f"load --input {files} {deaths_args}")
    correction_df = make_reports_df(
        spark, [(1, "North", "2020-02-29", 777, "2023-03-01")]
    )
    correction_df.write.parquet(f"{tmp_path}/reports")
    for command in ("merge-reports", "record-history"):
        run(f"{command} --input {tmp_path}/reports {deaths_args}")
    assert rows(warehouse.read(DEATHS.history), "value", "valid_to") == [(777, None)]
    filter_args = "--param country=Ardel --param first_day=2020-02-01"
    assert "|767" in run(f"query select_series {warehouse_args} {filter_args}")
    assert "|767" in run(
        f"analyse {deaths_args} --first-day 2020-02-01 --last-day 2020-02-29"
    )
    assert "needs --input" in run(f"query region_rollup {warehouse_args}", exit_code=1)
    lookup_args = (
        f"--{name} {awkward_dir}/{name}.parquet"
        for name in ("countries", "populations")
    )
    run(f"publish-star {deaths_args} {' '.join(lookup_args)}")
    assert rows(warehouse.read(DEATHS.facts), "new_count") == [(9,), (10,), (767,)]


def test_malformed_csv_is_described_and_loaded(run, layers, tmp_path):
    path = write_text(tmp_path / "untidy" / "a.csv", "x,y,,\n1,2\n")
    assert "1 rows, 4 columns" in run(f"describe-file --input {path}")
    assert "column_4" in run(
        f"load-untidy --input {tmp_path}/untidy --name notes {layers}"
    )
