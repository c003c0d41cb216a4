"""Mart queries that aggregate deaths by month and year."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymart.functions.dates import month_key
from tallymart.functions.names import COUNTRY
from tallymart.operators import marts
from tallymart.operators.quality import (
    compute_clamped_monthly_counts,
    compute_prorated_monthly_counts,
)
from tallymart.operators.relational import union_all
from tallymart.plans.layout import DEATHS
from tallymart.queries.inputs import (
    CLEAN_PLACE_SQL,
    PLACE_SQL,
    YEARLY_SQL,
    YEARS,
    Source,
    increments_sql,
    build_monthly_counts,
    read_years,
    same_place_sql,
    read_totals_for_period,
    read_totals,
)
from tallymart.scratch import materialize
from tallymart.sources.tables import read_table
from tallymart.sources.warehouse import Warehouse
from tallymart.sources.yearly import require_place_keys

SUM_BY_MONTH_SQL = """
    SELECT year, month, sum(new_count)::BIGINT AS new_count FROM increments GROUP BY ALL
"""
MART_MONTHLY_SQL = f"{YEARLY_SQL} {SUM_BY_MONTH_SQL}"


def mart_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate new deaths by year and month without writing any warehouse layer."""
    return marts.aggregate_monthly_counts(read_totals(spark, source).months())


MART_BY_PLACE_SQL = f"""{YEARLY_SQL}
    SELECT {PLACE_SQL}, year, month, max(obs_date) AS level_date,
        arg_max(value, obs_date) AS level_end, sum(new_count)::BIGINT AS new_count
    FROM increments
    GROUP BY ALL
"""


def mart_by_place(spark: SparkSession, source: Source) -> DataFrame:
    """Write the mart of month-end totals and new deaths by place and month, and read it back."""
    warehouse = Warehouse.scratch(spark)
    monthly_df = read_totals(spark, source).keyed_months()
    with warehouse.load() as load:
        load.replace(
            DEATHS.by_place, monthly_df.withColumn("obs_month", month_key("level_date"))
        )
    return warehouse.read(DEATHS.by_place).drop("obs_month")


MART_ROLLUP_SQL = f"""{YEARLY_SQL}
    SELECT
        CASE grouping(year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS grain,
        year, month, coalesce(sum(new_count), 0)::BIGINT AS new_count
    FROM increments
    GROUP BY ROLLUP (year, month)
"""


def mart_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up new deaths by month, with yearly subtotals and a grand total."""
    return marts.rollup_by_period(mart_monthly(spark, source))


MART_CLAMPED_SQL = f"""{YEARLY_SQL}
    SELECT year, month,
        sum(greatest(new_count, 0))::BIGINT AS clamped_count,
        sum(least(new_count, 0))::BIGINT AS revised_count,
        sum(new_count)::BIGINT AS new_count,
        count(DISTINCT [{PLACE_SQL}]) FILTER (new_count < 0) AS revised_places
    FROM increments
    GROUP BY ALL
"""


def mart_clamped(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly deaths with negative increments clamped to zero, and the excess over net."""
    return compute_clamped_monthly_counts(read_totals(spark, source).series())


MART_PRORATED_SQL = f"""{YEARLY_SQL},
    days AS (
        SELECT obs_date, new_count, coalesce(obs_date - previous_date, 1) AS covered,
            unnest(range(coalesce(obs_date - previous_date, 1)))::INT AS back
        FROM increments
    )
    SELECT year(obs_date - back)::INT AS year, month(obs_date - back)::INT AS month,
        coalesce(sum(new_count) FILTER (back = 0), 0)::BIGINT AS new_count,
        fsum(new_count / covered) AS prorated_count
    FROM days
    GROUP BY ALL
"""


def mart_prorated(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly deaths as reported and with each increment prorated over any preceding gap."""
    return compute_prorated_monthly_counts(read_totals(spark, source).series())


MART_MERGED_SPELLINGS_SQL = f"""{YEARLY_SQL},
    folded AS (
        SELECT regexp_replace(lower(country_region), ' +', ' ', 'g') AS country_region,
            regexp_replace(lower(province_state), ' +', ' ', 'g') AS province_state,
            obs_date, max(value) AS value
        FROM totals
        GROUP BY ALL
    )
    SELECT year, month, delivered.new_count, sum(merged.new_count)::BIGINT AS merged_count
    FROM ({SUM_BY_MONTH_SQL}) delivered JOIN ({increments_sql("folded")}) merged USING (year, month)
    GROUP BY ALL
"""


def mart_merged_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Compare monthly deaths before and after merging each place's spelling variants.

    A new spelling starts a new series, whose first total double-counts all earlier deaths.
    """
    monthly_df = materialize(read_totals(spark, source).months())
    source_df = marts.aggregate_monthly_counts(monthly_df)
    merged_df = marts.aggregate_monthly_counts(
        marts.build_place_mart(marts.merge_spelling_variants(monthly_df))
    )
    return source_df.join(
        merged_df.withColumnRenamed("new_count", "merged_count"), ["year", "month"]
    )


TOP_PLACES_SQL = f"""
    SELECT year, month,
        row_number() OVER (
            PARTITION BY year, month
            ORDER BY new_count DESC, country_region NULLS FIRST, province_state NULLS FIRST
        )::INT AS place_rank,
        {PLACE_SQL}, new_count
    FROM ({MART_BY_PLACE_SQL})
    QUALIFY place_rank <= 10
"""


def top_places(spark: SparkSession, source: Source, places: int = 10) -> DataFrame:
    """Return the places with the most new deaths in each month."""
    return marts.top_places_by_month(read_totals(spark, source).months(), places)


YEAR_OVER_YEAR_SQL = f"""
    WITH months AS ({MART_BY_PLACE_SQL})
    SELECT m.country_region, m.province_state, m.year, m.month, m.new_count,
        p.new_count AS previous_count,
        m.new_count - p.new_count AS change_count,
        CASE WHEN p.new_count > 0 THEN change_count / p.new_count END AS change_ratio
    FROM months m
    LEFT JOIN months p ON {same_place_sql("m", "p")} AND p.year = m.year - 1 AND p.month = m.month
"""


def year_over_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each place's monthly deaths with the same month of the previous year."""
    return marts.compare_year_over_year(read_totals(spark, source).months())


MONTH_BY_YEAR_MATRIX_SQL = f"""{YEARLY_SQL}
    SELECT country_region, month,
        {", ".join(f"(sum(new_count) FILTER (year = {y}))::BIGINT AS count_{y}" for y in YEARS)},
        sum(new_count)::BIGINT AS count_all
    FROM increments
    GROUP BY ALL
"""


def month_by_year_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot deaths to one row per country and month, with one column per year."""
    totals = read_totals(spark, source)
    return marts.pivot_by_year(totals.months(), totals.years())


REGION_ROLLUP_SQL = f"""{YEARLY_SQL},
    placed AS (
        SELECT year, coalesce(world_region, 'unknown') AS world_region, {PLACE_SQL},
            sum(new_count) AS new_count
        FROM increments LEFT JOIN countries USING (country_region)
        GROUP BY ALL
    )
    SELECT year,
        CASE grouping(world_region, country_region)
            WHEN 0 THEN 'country' WHEN 1 THEN 'region' ELSE 'world'
        END AS grain,
        world_region, country_region, count(*) AS places, sum(new_count)::BIGINT AS new_count
    FROM placed
    GROUP BY year, ROLLUP (world_region, country_region)
"""


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly deaths at world, region and country level for drill-down."""
    countries_df = read_table(spark, data_dir, "countries")
    return marts.rollup_by_region(read_totals(spark, data_dir).months(), countries_df)


DEATHS_PER_100K_SQL = f"""{YEARLY_SQL},
    years AS (
        SELECT {PLACE_SQL}, year, sum(new_count)::BIGINT AS new_count FROM increments GROUP BY ALL
    ),
    people AS (
        SELECT {CLEAN_PLACE_SQL}, max(population) AS population
        FROM populations WHERE population > 0 GROUP BY ALL
    )
    SELECT years.*, population, 1e5 * new_count / population AS place_rate,
        1e5 * sum(new_count) FILTER (population > 0) OVER country
            / sum(population) OVER country AS country_rate
    FROM years LEFT JOIN people ON {same_place_sql("years", "people")}
    WINDOW country AS (PARTITION BY years.country_region, year)
"""


def deaths_per_100k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly deaths per 100,000 population for each place and its country."""
    populations_df = read_table(spark, data_dir, "populations")
    monthly_df = build_monthly_counts(require_place_keys(read_years(spark, data_dir)))
    return marts.compute_population_rates(monthly_df, populations_df)


# The last value tests SQL injection: it matches every row if interpolated, and none if bound.
SELECTED_COUNTRIES = ("Sel d'Orvane", "Tarvonesk", "x' OR '1'='1")

PARAMETERIZED_SELECT_SQL = f"""{YEARLY_SQL}
    SELECT country_region, year, month, sum(new_count)::BIGINT AS new_count
    FROM increments
    WHERE year = 2022 AND country_region IN ('Sel d''Orvane', 'Tarvonesk', 'x'' OR ''1''=''1')
    GROUP BY ALL
"""


def parameterized_select(
    spark: SparkSession,
    source: Source,
    countries: Sequence[str] = SELECTED_COUNTRIES,
    year: int = 2022,
) -> DataFrame:
    """Select monthly deaths for the given countries and year using a parameterized query."""
    totals = read_totals_for_period(spark, source, date(year, 1, 1), date(year, 12, 31))
    filtered_df = totals.months().filter(col(COUNTRY).isin(list(countries)))
    mart_df = materialize(marts.aggregate_monthly_counts(filtered_df, COUNTRY))
    return union_all(
        marts.select_country_year(mart_df, country, year) for country in countries
    )
