"""Subcommand handlers. Each handler's docstring is used at runtime as its CLI help text."""

import inspect
import os
import posixpath
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymart.cli.parameters import parse_query_parameters
from tallymart.files import qualify_path
from tallymart.operators.landing import LandingFormat
from tallymart.plans import (
    audit,
    database,
    describe,
    history,
    landing,
    reports,
    star,
    yearly,
)
from tallymart.plans.analysis import analyse_period
from tallymart.plans.dashboard import build_dashboard
from tallymart.plans.export import export_wide_files
from tallymart.plans.layout import Measure
from tallymart.plans.marts import refresh_marts
from tallymart.plans.stage import read_current_totals, override_with_reports
from tallymart.plans.totals import WarehouseTotals
from tallymart.plans.untidy import UntidyFiles
from tallymart.queries import QUERIES
from tallymart.sources import catalog as catalogs
from tallymart.sources import landing as landing_folder
from tallymart.sources.database import Database, RangePartitioning
from tallymart.sources.delimited import CsvFormat, read_csv
from tallymart.sources.tables import REPORT_SCHEMA, USER_SCHEMA
from tallymart.sources.warehouse import Warehouse
from tallymart.sources.yearly import YearlyFolder
from tallymart.streaming import reports as report_streams
from tallymart.streaming.landing import start_landing_merge

REPORT_CONSUMERS = {
    "stage": override_with_reports,
    "marts": refresh_marts,
    "alerts": reports.refresh_alerts,
}

# Exceeds Spark's display limit, so listings and summaries are printed in full.
ALL_ROWS = 2**31 - 1


def load(spark: SparkSession, args: Namespace) -> None:
    """Load yearly wide files into the raw, stage and mart layers, replacing those years."""
    folder = _build_yearly_folder(spark, args)
    warehouse = _build_warehouse(spark, args)
    if args.only_missing:
        years = yearly.load_missing_years(
            warehouse, _build_measure(args), folder, args.year
        )
    else:
        years = args.year or folder.years
        yearly.load_years(warehouse, _build_measure(args), folder.read_all(years))
    print(f"Loaded years: {years}")
    _show(warehouse.read(_build_measure(args).monthly).orderBy("year", "month"))


def reload_year(spark: SparkSession, args: Namespace) -> None:
    """Replace one year by a corrected file of any name, and rebuild the marts from that year on."""
    input_dir, file_name = posixpath.split(qualify_path(spark, args.input))
    folder = YearlyFolder(spark, input_dir, _build_csv_format(args), args.date_format)
    warehouse = _build_warehouse(spark, args)
    measure = _build_measure(args)
    yearly.load_years(warehouse, measure, [folder.read_file(file_name, args.year)])
    _show(warehouse.read(measure.monthly).orderBy("year", "month"))


def load_landing(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the stage table and marts from a folder of files with differing headers."""
    warehouse = _build_warehouse(spark, args)
    measure = _build_measure(args)
    plan = landing.validate_landing if args.check_only else landing.load_landing
    plan(
        warehouse,
        measure,
        landing_folder.read_lines(spark, args.input),
        _build_landing_format(args),
    )
    _show(
        landing.get_landing_rejections(warehouse.snapshot(), measure)
        .groupBy("reason")
        .count()
    )


def load_untidy(spark: SparkSession, args: Namespace) -> None:
    """Take a folder of delimited files of any shape into the raw layer, and account for them."""
    warehouse = _build_warehouse(spark, args)
    files = UntidyFiles(args.name)
    files.load(warehouse, landing_folder.read_lines(spark, args.input), args.separator)
    _write_or_show(files.accounts(warehouse.snapshot()), args.output, args.limit)


def merge_reports(spark: SparkSession, args: Namespace) -> None:
    """Merge Parquet files of daily reports and corrections into the stage table and marts."""
    warehouse = _build_warehouse(spark, args)
    measure = _build_measure(args)
    with warehouse.load() as txn:
        reports.merge_reports(
            txn, measure, spark.read.schema(REPORT_SCHEMA).parquet(args.input)
        )
    print(f"Changed rows of the place mart: {warehouse.read(measure.changes).count()}")


def record_history(spark: SparkSession, args: Namespace) -> None:
    """Add Parquet files of daily reports to the history of all versions of each total."""
    batch_df = spark.read.schema(REPORT_SCHEMA).parquet(args.input)
    with _build_warehouse(spark, args).load() as txn:
        history.record_history(txn, _build_measure(args), batch_df)


def stream_landing(spark: SparkSession, args: Namespace) -> None:
    """Merge the files that are new in a landing folder into the stage table and marts."""
    text_stream = landing_folder.stream_text(spark, args.input, args.files_per_batch)
    merge_args = (
        _build_warehouse(spark, args),
        _build_measure(args),
        _build_landing_format(args),
    )
    _await_all(
        [start_landing_merge(text_stream, *merge_args, args.every, update_marts=True)]
    )


def stream_reports(spark: SparkSession, args: Namespace) -> None:
    """Apply the daily reports that are new in a folder, and monitor their intake."""
    reports_df = report_streams.stream_reports(spark, args.input, args.files_per_batch)
    stream_args = (reports_df, _build_warehouse(spark, args), _build_measure(args))
    consumers = [REPORT_CONSUMERS[name] for name in args.update]
    _await_all(
        [
            report_streams.start_report_merge(
                *stream_args, consumers, every=args.every
            ),
            report_streams.start_intake_monitor(*stream_args, every=args.every),
            report_streams.start_country_board(*stream_args, every=args.every),
        ]
    )


def analyse(spark: SparkSession, args: Namespace) -> None:
    """Give each place's last total, new count and median for a period, from the loaded layers."""
    query_args = args.first_day, args.last_day, args.country, _build_measure(args)
    _write_or_show(
        analyse_period(spark, args.warehouse, *query_args), args.output, args.limit
    )


def publish_star(spark: SparkSession, args: Namespace) -> None:
    """Bring the daily fact table and the place dimension up to date with the loaded layers."""
    lookup_dfs = map(spark.read.parquet, (args.countries, args.populations))
    star.publish_star(_build_warehouse(spark, args), _build_measure(args), *lookup_dfs)


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write rankings, curves, statistics and quality scores of the loaded layers to the mart."""
    tables = build_dashboard(_build_warehouse(spark, args), _build_measure(args))
    print(f"Written: {', '.join(map(str, tables))}")


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Account for every loaded cell, and fail if the layers do not add up."""
    audit_df = audit.reconcile_layers(
        _build_warehouse(spark, args).snapshot(), _build_measure(args)
    )
    _show(audit_df.orderBy("source_year"))


def unused_paths(spark: SparkSession, args: Namespace) -> None:
    """Print the warehouse's folders and commit records that no table needs any more."""
    for path in _build_warehouse(spark, args).unused_paths():
        print(path)


def export(spark: SparkSession, args: Namespace) -> None:
    """Write the current totals, streamed corrections included, as yearly wide files."""
    totals_df = read_current_totals(
        _build_warehouse(spark, args).snapshot(), _build_measure(args)
    )
    print(
        f"Exported years: {export_wide_files(totals_df, args.output, CsvFormat(args.separator))}"
    )


def load_database(spark: SparkSession, args: Namespace) -> None:
    """Load yearly wide files into raw, stage and mart schemas of a relational database."""
    target_db = _build_database(spark, args)
    measure = _build_measure(args)
    database.load_years_to_database(
        target_db, measure, _build_yearly_folder(spark, args).read_all()
    )
    _show(
        database.monthly_with_stage_totals(target_db, measure).orderBy("year", "month")
    )


def publish_mart(spark: SparkSession, args: Namespace) -> None:
    """Copy the warehouse's monthly mart to a database, all or nothing."""
    monthly_df = _build_warehouse(spark, args).read(_build_measure(args).monthly)
    database.publish_monthly(
        _build_database(spark, args), _build_measure(args), monthly_df
    )


def load_users(spark: SparkSession, args: Namespace) -> None:
    """Merge a CSV file of users into a database table by id."""
    users_df = read_csv(spark, args.input, _build_csv_format(args), USER_SCHEMA)
    plan = database.append_users if args.append else database.upsert_users
    plan(_build_database(spark, args), users_df, args.table)


def extract(spark: SparkSession, args: Namespace) -> None:
    """Copy a database table into the raw layer over several connections."""
    partitioning = (
        RangePartitioning(args.split_by, args.lower, args.upper)
        if args.split_by
        else None
    )
    warehouse = _build_warehouse(spark, args)
    table = database.extract_table(
        _build_database(spark, args), args.table, warehouse, partitioning
    )
    print(f"Rows in {table}: {warehouse.read(table).count()}")


def list_files(spark: SparkSession, args: Namespace) -> None:
    """Print the files under a folder, newest first."""
    files_df = landing_folder.list_files(spark, args.input)
    _show(files_df.orderBy(files_df.arrived_at.desc(), "file_path"), args.limit)


def describe_file(spark: SparkSession, args: Namespace) -> None:
    """Print a delimited file's row count, inferred schema and first rows."""
    describe.describe_file(
        spark,
        args.input,
        _build_csv_format(args),
        args.limit,
        args.columns,
        args.sort_by,
    )


def describe_table(spark: SparkSession, args: Namespace) -> None:
    """Print a database table's row count, column count, schema and first rows."""
    describe.describe_table(_build_database(spark, args), args.table, args.limit)


def catalog(spark: SparkSession, args: Namespace) -> None:
    """List databases, schemas, tables or columns: of a database if one is given, else of Spark."""
    if args.jdbc_url:
        source = catalogs.DatabaseCatalog(_build_database(spark, args))
    else:
        source = catalogs.SparkCatalog(spark, args.schema_prefix)
        if args.warehouse:
            _build_warehouse(spark, args).register_tables()
    match args.listing:
        case "databases":
            listing_df = catalogs.list_databases(spark, source, args.sizes)
        case "schemas":
            listing_df = catalogs.list_schemas(spark, source)
        case "tables":
            listing_df = catalogs.list_tables(
                spark, source, [args.schema] if args.schema else None
            )
        case "columns" if args.schema and args.table:
            listing_df = catalogs.list_columns(spark, source, args.schema, [args.table])
        case _:
            raise ValueError("Listing columns needs --schema and --table")
    _write_or_show(listing_df, args.output)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a data folder, or on the loaded layers."""
    query_fn, source = QUERIES[args.name], args.input
    if args.warehouse:
        if "source" not in inspect.signature(query_fn).parameters:
            raise ValueError(f"{args.name} reads more than totals, so it needs --input")
        source = WarehouseTotals(
            Warehouse(spark, args.warehouse).snapshot(), _build_measure(args)
        )
    result_df = query_fn(spark, source, **parse_query_parameters(query_fn, args.param))
    _write_or_show(result_df, args.output, args.limit)


def _write_or_show(
    df: DataFrame, output_dir: str | None, limit: int = ALL_ROWS
) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        _show(df, limit)


def _show(df: DataFrame, limit: int = ALL_ROWS) -> None:
    df.show(limit, truncate=False)


def _await_all(streams: Sequence[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate. If one fails, stop the rest and re-raise."""
    try:
        while not all([stream.awaitTermination(timeout=1) for stream in streams]):
            pass
    finally:
        for stream in streams:
            stream.stop()


def _build_measure(args: Namespace) -> Measure:
    return Measure(args.measure, args.restart_yearly)


def _build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(
        spark, args.warehouse, catalogs.SparkCatalog(spark, args.schema_prefix)
    )


def _build_csv_format(args: Namespace) -> CsvFormat:
    return CsvFormat(args.separator, args.multi_line)


def _build_yearly_folder(spark: SparkSession, args: Namespace) -> YearlyFolder:
    return YearlyFolder(spark, args.input, _build_csv_format(args), args.date_format)


def _build_landing_format(args: Namespace) -> LandingFormat:
    headers = (args.country_header, args.province_header)
    return LandingFormat(args.separator, *headers, args.date_format)


def _build_database(spark: SparkSession, args: Namespace) -> Database:
    properties = dict(args.jdbc_option)
    if args.user:
        properties["user"] = args.user
    if args.password_env:
        properties["password"] = os.environ[args.password_env]
    return Database(spark, args.jdbc_url, properties, args.connections)
