"""Queries that run a load plan in a scratch warehouse and return its output."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymart.functions.names import PLACE_COLUMNS
from tallymart.operators.deliveries import rows_as_text
from tallymart.operators.relational import union_all
from tallymart.plans.analysis import analyse_period
from tallymart.plans.audit import reconcile_layers
from tallymart.plans.export import export_wide_files
from tallymart.plans.layout import DEATHS, Measure
from tallymart.plans.marts import refresh_marts, write_marts
from tallymart.plans.reports import merge_reports
from tallymart.plans.stage import override_with_reports, quarantine_year, stage_year
from tallymart.plans.star import summarize_places, publish_star
from tallymart.plans.yearly import load_missing_years, load_years
from tallymart.queries.inputs import (
    CLEAN_PLACE_SQL,
    MERGED_SQL,
    PLACE_SQL,
    REJECTION_SQL,
    YEARLY_SQL,
    increments_sql,
    merged_sql,
    build_monthly_counts,
    read_redelivery,
    read_years,
    same_place_sql,
    yearly_sql,
)
from tallymart.queries.marts import MART_MONTHLY_SQL, SUM_BY_MONTH_SQL
from tallymart.scratch import create_scratch_folder
from tallymart.session import map_concurrently
from tallymart.sources.delimited import CsvFormat
from tallymart.sources.tables import read_table
from tallymart.sources.warehouse import Load, Warehouse
from tallymart.sources.yearly import WideTable, YearlyFolder

STAGE_LAYER_BUILD_SQL = f"{YEARLY_SQL} SELECT * FROM stage"


def stage_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stage table by unpivoting every year's date columns into typed rows."""
    warehouse = _build_warehouse(stage_year, spark, read_years(spark, data_dir))
    return warehouse.read(DEATHS.stage).drop("merge_action", "filed_value", "obs_month")


STAGE_REJECTED_CELLS_SQL = f"""{YEARLY_SQL}
    SELECT source_file, {PLACE_SQL}, header, raw_value, {REJECTION_SQL} AS reason
    FROM cells
    WHERE NOT blank AND number IS NULL
"""


def stage_rejected_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine non-blank cells with invalid counts and return them with rejection reasons."""
    warehouse = _build_warehouse(quarantine_year, spark, read_years(spark, data_dir))
    return warehouse.read(DEATHS.rejected_cells).drop("source_year")


LAYER_RECONCILIATION_SQL = f"""{YEARLY_SQL},
    delivered AS (
        SELECT source_year, count(*) // count(DISTINCT obs_date) AS raw_rows, count(*) AS raw_cells,
            count(*) FILTER (blank) AS blank_cells,
            count(*) FILTER (NOT blank AND number IS NULL) AS rejected_cells,
            count(number) AS count_cells
        FROM cells
        GROUP BY source_year
    ),
    staged AS (
        SELECT year AS source_year, count(*) AS total_count, sum(new_count) AS new_count
        FROM increments
        GROUP BY ALL
    )
    SELECT delivered.* EXCLUDE (count_cells), coalesce(total_count, 0) AS stage_totals,
        count_cells - stage_totals AS surplus_cells, coalesce(new_count, 0)::BIGINT AS mart_count
    FROM delivered LEFT JOIN staged USING (source_year)
"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all layers and reconcile them against the raw cell counts for each year."""
    warehouse = Warehouse.scratch(spark)
    load_years(warehouse, DEATHS, read_years(spark, data_dir))
    return reconcile_layers(warehouse.snapshot(), DEATHS)


CORRECTED_YEARS_SQL = yearly_sql(["raw_2020", "resent_2021", "raw_2022", "raw_2023"])
CORRECTED_MONTHLY_SQL = f"{CORRECTED_YEARS_SQL} {SUM_BY_MONTH_SQL}"

YEAR_RELOAD_SQL = f"""
    SELECT year, month, loaded.new_count AS count_before, corrected.new_count AS count_after
    FROM ({MART_MONTHLY_SQL}) loaded
    FULL JOIN ({CORRECTED_MONTHLY_SQL}) corrected USING (year, month)
"""


def year_reload(spark: SparkSession, data_dir: str, year: int = 2021) -> DataFrame:
    """Compare the monthly mart before and after reloading a year from its corrected file."""
    warehouse = Warehouse.scratch(spark)
    load_years(warehouse, DEATHS, read_years(spark, data_dir))
    before_df = warehouse.read(DEATHS.monthly).withColumnRenamed(
        "new_count", "count_before"
    )
    load_years(warehouse, DEATHS, [read_redelivery(spark, data_dir, year)])
    after_df = warehouse.read(DEATHS.monthly).withColumnRenamed(
        "new_count", "count_after"
    )
    return before_df.join(after_df, ["year", "month"], "full")


NEW_YEAR_APPEND_SQL = f"""{YEARLY_SQL}
    SELECT country_region, year, month, sum(new_count)::BIGINT AS new_count,
        CASE WHEN year = 2023 THEN 2 ELSE 1 END AS run_no
    FROM increments
    GROUP BY country_region, year, month
"""


def new_year_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier years, append the latest in a second run, and return the country mart."""
    warehouse = Warehouse.scratch(spark)
    folder = YearlyFolder(spark, data_dir)
    load_years(warehouse, DEATHS, folder.read_all(folder.years[:-1]))
    load_missing_years(warehouse, DEATHS, folder)
    return warehouse.read(DEATHS.by_country)


STAGE_UPSERT_REPORTS_SQL = f"""{MERGED_SQL}
    SELECT {PLACE_SQL}, obs_date, value,
        CASE WHEN old_value IS NULL THEN 'inserted' WHEN old_value != value THEN 'updated'
            ELSE 'kept' END AS merge_action
    FROM merged
"""


def stage_upsert_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily reports into the stage table and return each total with its merge action."""
    warehouse = _build_warehouse(stage_year, spark, read_years(spark, data_dir))
    reports_df = read_table(spark, data_dir, "daily_reports")
    with warehouse.load() as load:
        merge_reports(load, DEATHS, reports_df, followers=[override_with_reports])
    totals_df = warehouse.read(DEATHS.stage).filter("value IS NOT NULL")
    return totals_df.drop("filed_value", "source_year", "obs_month").fillna(
        {"merge_action": "kept"}
    )


MART_INCREMENTAL_REFRESH_SQL = f"""{MERGED_SQL}
    SELECT {PLACE_SQL}, year, month,
        sum(before)::BIGINT AS old_count, sum(after)::BIGINT AS new_count
    FROM (
        SELECT {PLACE_SQL}, year, month, new_count AS before, NULL AS after FROM increments
        UNION ALL
        SELECT {PLACE_SQL}, year, month, NULL, new_count FROM ({increments_sql("merged")})
    )
    GROUP BY ALL
    HAVING old_count IS DISTINCT FROM new_count
"""


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return place mart counts added or changed by daily reports, including subsequent months."""
    warehouse = Warehouse.scratch(spark)
    tables = read_years(spark, data_dir)
    with warehouse.load() as load:
        write_marts(load, DEATHS, build_monthly_counts(tables))
    reports_df = read_table(spark, data_dir, "daily_reports")
    with warehouse.load() as load:
        merge_reports(load, DEATHS, reports_df, followers=[refresh_marts])
    changes_df = warehouse.read(DEATHS.changes).filter("NOT old_count <=> new_count")
    return changes_df.select(*PLACE_COLUMNS, "year", "month", "old_count", "new_count")


STAGE_TO_WIDE_EXPORT_SQL = f"""{YEARLY_SQL},
    calendar AS (
        SELECT source_year, {PLACE_SQL},
            unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
        FROM stage
        GROUP BY source_year, {PLACE_SQL}
    ),
    days AS (
        SELECT source_year, {PLACE_SQL}, obs_date, max(value) AS value
        FROM (FROM calendar UNION ALL BY NAME FROM stage)
        GROUP BY ALL
    )
    SELECT source_year, {PLACE_SQL}, count(*)::INT AS date_columns,
        string_agg(coalesce(value::VARCHAR, ''), ';' ORDER BY obs_date) AS cells
    FROM days
    GROUP BY ALL
    HAVING count(value) > 0
"""


def stage_to_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stage table as wide yearly files and read each row back as text."""
    tables = read_years(spark, data_dir)
    stage_df = _build_warehouse(stage_year, spark, tables).read(DEATHS.stage)
    folder = YearlyFolder(
        spark, create_scratch_folder(spark), CsvFormat(";", multi_line=True)
    )
    exported_years = export_wide_files(stage_df, folder.path, folder.csv_format)
    # The export is empty only if the source tables have no rows, so they can be used instead.
    wide_tables = folder.read_all(exported_years) if exported_years else tables
    return union_all(rows_as_text(table, ";") for table in wide_tables).drop(
        "source_file"
    )


# (first day, last day, country): a year boundary for one country, and a spring for all countries.
SELECTIONS = (
    (date(2021, 12, 1), date(2022, 1, 31), "Tarvonesk"),
    (date(2023, 3, 1), date(2023, 6, 30), None),
)

WAREHOUSE_PERIOD_ANALYSIS_SQL = f"""{merged_sql(CORRECTED_YEARS_SQL)}
    SELECT
        CASE
            WHEN obs_date BETWEEN '2021-12-01' AND '2022-01-31' AND country_region = 'Tarvonesk'
                THEN 1
            WHEN obs_date BETWEEN '2023-03-01' AND '2023-06-30' THEN 2
        END AS selection_no,
        {PLACE_SQL}, count(*)::INT AS day_count, arg_max(value, obs_date) AS last_total,
        sum(new_count)::BIGINT AS new_count, quantile_cont(new_count, 0.5) AS median_count
    FROM ({increments_sql("merged")})
    WHERE selection_no IS NOT NULL
    GROUP BY ALL
"""


def warehouse_period_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize two periods from the warehouse after reloading 2021 and merging all reports."""
    warehouse = Warehouse.scratch(spark)
    load_years(warehouse, DEATHS, read_years(spark, data_dir))
    load_years(warehouse, DEATHS, [read_redelivery(spark, data_dir, 2021)])
    with warehouse.load() as load:
        merge_reports(load, DEATHS, read_table(spark, data_dir, "daily_reports"))
    period_dfs = (
        analyse_period(spark, warehouse.root, *selection) for selection in SELECTIONS
    )
    return _union_with_index("selection_no", period_dfs)


def _star_run_sql(run_no: int, last_year: int) -> str:
    return f"""
    SELECT {run_no} AS run_no, {PLACE_SQL}, count(*) AS fact_rows,
        sum(new_count)::BIGINT AS new_count
    FROM increments
    WHERE year <= {last_year}
    GROUP BY ALL
    """


# The result of ``dashboard_star_schema`` without its surrogate keys, which SQL cannot reproduce.
STAR_PLACES_SQL = f"""{YEARLY_SQL},
    runs AS ({_star_run_sql(1, 2021)} UNION ALL {_star_run_sql(2, 2023)}),
    people AS (
        SELECT {CLEAN_PLACE_SQL}, max(population) AS population
        FROM populations WHERE population > 0 GROUP BY ALL
    )
    SELECT run_no, runs.country_region, runs.province_state, world_region, population, fact_rows,
        new_count
    FROM runs
    LEFT JOIN countries USING (country_region)
    LEFT JOIN people ON {same_place_sql("runs", "people")}
"""


def dashboard_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize star schema facts by place after loading the first two years, then the rest."""
    warehouse = Warehouse.scratch(spark)
    folder = YearlyFolder(spark, data_dir)
    lookup_dfs = [
        read_table(spark, data_dir, name) for name in ("countries", "populations")
    ]
    summary_dfs = []
    for years in filter(None, (folder.years[:2], folder.years[2:])):
        load_years(warehouse, DEATHS, folder.read_all(years))
        publish_star(warehouse, DEATHS, *lookup_dfs)
        summary_dfs.append(summarize_places(warehouse.snapshot(), DEATHS))
    return _union_with_index("run_no", summary_dfs)


def _union_with_index(name: str, dfs: Iterable[DataFrame]) -> DataFrame:
    indexed_dfs = enumerate(dfs, start=1)
    return union_all(
        df.select(lit(index).alias(name), "*") for index, df in indexed_dfs
    )


def _build_warehouse(
    step: Callable[[Load, Measure, WideTable], None],
    spark: SparkSession,
    tables: Sequence[WideTable],
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    with warehouse.load() as load:
        map_concurrently(spark, partial(step, load, DEATHS), tables)
    return warehouse
