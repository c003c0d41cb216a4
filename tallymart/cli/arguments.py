"""The arguments of every subcommand."""

from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable
from datetime import date

from tallymart.cli import commands
from tallymart.functions.dates import FILE_HEADER_FORMAT, DateFormat
from tallymart.operators.landing import LandingFormat
from tallymart.plans.database import USERS
from tallymart.plans.describe import PREVIEW_ROWS
from tallymart.queries import QUERIES
from tallymart.sources.database import Database


def build_parser() -> ArgumentParser:
    """The parser. The parsed arguments' ``run`` is the function that does the job."""
    parser = ArgumentParser(
        "tallymart", description="Layered loads of running totals on Spark."
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )

    def add(run: Callable, *groups: Callable[[ArgumentParser], None]) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = subcommands.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for add_group in groups:
            add_group(command)
        _add_key_value_argument(command, "--conf", "a Spark setting")
        return command

    load = add(commands.load, _input, _yearly_files, _warehouse, _measure)
    load.add_argument(
        "--year", type=int, action="append", help="load only this year; repeatable"
    )
    load.add_argument(
        "--only-missing",
        action="store_true",
        help="skip committed years and commit year by year: to add a year or resume a stopped load",
    )

    reload_year = add(commands.reload_year, _input, _yearly_files, _warehouse, _measure)
    reload_year.add_argument(
        "--year", type=int, required=True, help="the year that the file holds"
    )

    load_landing = add(
        commands.load_landing, _input, _warehouse, _measure, _landing_files
    )
    load_landing.add_argument(
        "--check-only", action="store_true", help="write only the quarantine"
    )

    load_untidy = add(commands.load_untidy, _input, _warehouse, _limit, _output)
    load_untidy.add_argument(
        "--name", required=True, help="what the tables' names begin with"
    )
    load_untidy.add_argument("--separator", default=",", help="default: %(default)s")

    add(commands.merge_reports, _input, _warehouse, _measure)
    add(commands.record_history, _input, _warehouse, _measure)
    add(commands.stream_landing, _input, _warehouse, _measure, _landing_files, _stream)

    stream_reports = add(commands.stream_reports, _input, _warehouse, _measure, _stream)
    stream_reports.add_argument(
        "--update",
        nargs="*",
        choices=commands.REPORT_CONSUMERS,
        default=["marts", "alerts"],
        help="what each batch updates besides the reports, the board and the intake monitor",
    )

    analyse = add(commands.analyse, _warehouse, _measure, _limit, _output)
    analyse.add_argument("--first-day", type=date.fromisoformat, required=True)
    analyse.add_argument("--last-day", type=date.fromisoformat, required=True)
    analyse.add_argument("--country", help="only the places of this country")

    star = add(commands.publish_star, _warehouse, _measure)
    star.add_argument(
        "--countries", required=True, help="Parquet table of world regions"
    )
    star.add_argument(
        "--populations", required=True, help="Parquet table of populations"
    )

    add(commands.dashboard, _warehouse, _measure)
    add(commands.reconcile, _warehouse, _measure)
    add(commands.unused_paths, _warehouse)

    export = add(commands.export, _warehouse, _measure)
    export.add_argument("--output", required=True, help="folder for the yearly files")
    export.add_argument("--separator", default=";")

    add(commands.load_database, _input, _yearly_files, _connection, _measure)
    add(commands.publish_mart, _warehouse, _connection, _measure)

    load_users = add(commands.load_users, _input, _csv, _connection)
    load_users.add_argument("--table", default=USERS)
    load_users.add_argument(
        "--append", action="store_true", help="add all rows; do not merge"
    )

    extract = add(commands.extract, _connection, _table, _warehouse)
    extract.add_argument(
        "--split-by", help="numeric or date column whose ranges are read at once"
    )
    extract.add_argument("--lower", help="where most values of that column begin")
    extract.add_argument("--upper", help="where most values of that column end")

    add(commands.list_files, _input, _limit)
    add(commands.describe_table, _connection, _table, _limit)

    describe_file = add(commands.describe_file, _input, _csv, _limit)
    describe_file.add_argument(
        "--columns", type=int, help="print only the first so many columns"
    )
    describe_file.add_argument(
        "--sort-by", help="print the rows lowest in this one of them"
    )

    catalog = add(commands.catalog)
    catalog.add_argument(
        "listing", choices=["databases", "schemas", "tables", "columns"]
    )
    catalog.add_argument(
        "--schema", help="the schema whose tables or columns are listed"
    )
    catalog.add_argument("--table", help="the table whose columns are listed")
    catalog.add_argument(
        "--sizes", action="store_true", help="count the current database's rows"
    )
    _output(catalog)
    _connection(catalog, required=False)
    _warehouse(catalog, required=False)

    query = add(commands.query, _limit, _output)
    source = query.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help="the data folder to read")
    source.add_argument(
        "--warehouse", help="read the totals from these loaded layers instead"
    )
    _measure(query, default="deaths")
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of %(choices)s"
    )
    _add_key_value_argument(
        query, "--param", "a parameter of the query; repeat a name to give a list"
    )
    return parser


def _input(command: ArgumentParser) -> None:
    command.add_argument("--input", required=True, help="the file or folder to read")


def _output(command: ArgumentParser) -> None:
    command.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )


def _limit(command: ArgumentParser) -> None:
    command.add_argument(
        "--limit", type=int, default=PREVIEW_ROWS, help="rows to print"
    )


def _table(command: ArgumentParser) -> None:
    command.add_argument("--table", required=True, help="table or schema.table")


def _csv(command: ArgumentParser, separator: str = ",") -> None:
    command.add_argument("--separator", default=separator, help="default: %(default)s")
    command.add_argument(
        "--multi-line", action="store_true", help="quoted fields hold line breaks"
    )


def _add_date_format_argument(command: ArgumentParser) -> None:
    explained = f"how headers write dates; default: {FILE_HEADER_FORMAT.pattern}"
    command.add_argument(
        "--date-format", type=DateFormat, default=FILE_HEADER_FORMAT, help=explained
    )


def _yearly_files(command: ArgumentParser) -> None:
    _csv(command, separator=";")
    _add_date_format_argument(command)


def _landing_files(command: ArgumentParser) -> None:
    command.add_argument("--separator", default=LandingFormat.separator)
    command.add_argument("--country-header", default=LandingFormat.country_header)
    command.add_argument("--province-header", default=LandingFormat.province_header)
    _add_date_format_argument(command)


def _measure(command: ArgumentParser, default: str | None = None) -> None:
    explained = "what is counted, such as deaths"
    command.add_argument(
        "--measure", required=not default, default=default, help=explained
    )
    command.add_argument(
        "--restart-yearly",
        action="store_true",
        help="totals count from 1 January of each year",
    )


def _warehouse(command: ArgumentParser, required: bool = True) -> None:
    command.add_argument(
        "--warehouse", required=required, help="folder of the three layers"
    )
    command.add_argument(
        "--schema-prefix", default="", help="prefix of their catalog schemas"
    )


def _connection(command: ArgumentParser, required: bool = True) -> None:
    command.add_argument("--jdbc-url", required=required)
    command.add_argument("--user")
    command.add_argument(
        "--password-env", help="environment variable that holds the password"
    )
    command.add_argument("--connections", type=int, default=Database.connections)
    _add_key_value_argument(command, "--jdbc-option", "another JDBC option")


def _stream(command: ArgumentParser) -> None:
    command.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    command.add_argument("--files-per-batch", type=int)


def _add_key_value_argument(command: ArgumentParser, flag: str, meaning: str) -> None:
    command.add_argument(
        flag,
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=meaning,
    )


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value
