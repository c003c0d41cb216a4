"""Monthly new counts and the marts derived from them.

A month's increments sum to its last total minus the last total before that month, so these marts
need only one total per place and month and never read daily rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    desc,
    expr,
    grouping_id,
    lag,
    lit,
    pmod,
    row_number,
    struct,
    trunc,
    when,
)

from tallymart.functions.dates import year_and_month
from tallymart.functions.names import (
    COUNTRY,
    PLACE_COLUMNS,
    PROVINCE,
    normalize_name,
    place_hash,
    with_clean_place,
)
from tallymart.functions.statistics import safe_divide
from tallymart.operators.relational import lookup_join, null_safe_join
from tallymart.scratch import materialize

RATE_BASE = 100_000.0
UNKNOWN_REGION = "unknown"

GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
RANKING_SALT_BUCKETS = 256


def build_place_mart(
    month_ends: DataFrame,
    keys: Sequence[str] = PLACE_COLUMNS,
    restart_yearly: bool = False,
) -> DataFrame:
    """Build the place mart by adding ``year``, ``month`` and ``new_count`` to month-end totals.

    A place's first total counts entirely as new, as does each year's first with ``restart_yearly``.
    Negative counts are kept so that a place's counts sum to its last total.
    """
    non_key_columns = [name for name in month_ends.columns if name not in keys]
    place_window = Window.partitionBy(
        *keys, *(["year"] if restart_yearly else [])
    ).orderBy("level_date")
    return month_ends.select(
        *keys, *year_and_month("level_date"), *non_key_columns
    ).withColumn(
        "new_count", col("level_end") - lag("level_end", 1, 0).over(place_window)
    )


def aggregate_monthly_counts(mart: DataFrame, *group_columns: str) -> DataFrame:
    """Sum a finer-grained mart by ``group_columns``, year and month."""
    return mart.groupBy(*group_columns, "year", "month").agg(
        F.sum("new_count").alias("new_count")
    )


def aggregate_by_key_prefixes(place_mart: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the place mart by month and each prefix of ``keys``; ``key_depth`` is the prefix length."""
    grouping_sets = [
        ["year", "month", *keys[:depth]] for depth in range(1, len(keys) + 1)
    ]
    aggregated = place_mart.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        (len(keys) - bit_count(grouping_id())).alias("key_depth"),
        count("*").alias("places"),
        F.sum("new_count").alias("new_count"),
    )
    return aggregated.select("key_depth", *keys, "year", "month", "places", "new_count")


def aggregate_by_place_year(place_mart: DataFrame) -> DataFrame:
    """Sum the place mart by place and year."""
    return place_mart.groupBy(*PLACE_COLUMNS, "year").agg(
        F.sum("new_count").alias("new_count")
    )


def period_grain() -> Column:
    """Return the grain of a ``rollup("year", "month")`` row: 'month', 'year' or 'all'."""
    return expr(
        "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END"
    )


def rollup_by_period(monthly_counts: DataFrame) -> DataFrame:
    """Return monthly counts with yearly subtotals and a grand total (0 for empty input)."""
    periods = monthly_counts.rollup("year", "month").agg(
        period_grain().alias("grain"), F.sum("new_count").alias("new_count")
    )
    zero_total = monthly_counts.sparkSession.sql(
        "SELECT 'all' AS grain, 0L AS new_count"
    )
    return (
        periods.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("grain", "year", "month")
        .agg(F.sum("new_count").alias("new_count"))
    )


def top_places_by_month(place_mart: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` places by count, breaking ties by name with nulls first.

    Spark pushes a ``row_number`` limit below the shuffle, so each task sends only its top rows.
    It skips this above the window group limit threshold, so rows are then pre-ranked in salt buckets.
    """
    rank_window = Window.partitionBy("year", "month").orderBy(
        desc("new_count"), *PLACE_COLUMNS
    )
    if top_n > int(place_mart.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        salted_window = rank_window.partitionBy(
            "year", "month", pmod(place_hash(), lit(RANKING_SALT_BUCKETS))
        )
        place_mart = place_mart.withColumn(
            "qualified", row_number().over(salted_window) <= top_n
        )
        place_mart = place_mart.filter("qualified")
    return place_mart.select(
        "year",
        "month",
        row_number().over(rank_window).alias("place_rank"),
        *PLACE_COLUMNS,
        "new_count",
    ).filter(col("place_rank") <= top_n)


def compare_year_over_year(place_mart: DataFrame) -> DataFrame:
    """Compare each place's monthly count with the same month of the previous year."""
    prior_year_window = (
        Window.partitionBy(*PLACE_COLUMNS, "month").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        place_mart.select(*PLACE_COLUMNS, "year", "month", "new_count")
        .withColumn("previous_count", F.max("new_count").over(prior_year_window))
        .withColumn("change_count", col("new_count") - col("previous_count"))
        .withColumn(
            "change_ratio", safe_divide(col("change_count"), col("previous_count"))
        )
    )


def pivot_by_year(monthly_counts: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return one row per country and month number, with a column per year and an overall total."""
    year_columns = [
        F.sum(when(col("year") == year, col("new_count"))).alias(f"count_{year}")
        for year in years
    ]
    return monthly_counts.groupBy(COUNTRY, "month").agg(
        *year_columns, F.sum("new_count").alias("count_all")
    )


def rollup_by_region(place_mart: DataFrame, countries: DataFrame) -> DataFrame:
    """Roll up yearly counts to the country, world region and global levels.

    Regions are joined after aggregation, when each country has only one row per year.
    """
    country_years = (
        aggregate_by_place_year(place_mart)
        .groupBy(COUNTRY, "year")
        .agg(count("*").alias("places"), F.sum("new_count").alias("new_count"))
        .join(countries, COUNTRY, "left")
        .fillna({"world_region": UNKNOWN_REGION})
    )
    group_columns = ["year", "world_region", COUNTRY]
    grain_expr = (
        "CASE grouping_id() WHEN 0 THEN 'country' WHEN 1 THEN 'region' ELSE 'world' END"
    )
    return (
        country_years.groupingSets(
            [group_columns, group_columns[:2], group_columns[:1]], *group_columns
        )
        .agg(
            expr(grain_expr).alias("grain"),
            F.sum("places").alias("places"),
            F.sum("new_count").alias("new_count"),
        )
        .select("year", "grain", "world_region", COUNTRY, "places", "new_count")
    )


def get_max_populations(populations: DataFrame) -> DataFrame:
    """Return the largest positive ``population`` estimate for each place."""
    estimates = with_clean_place(populations.filter("population > 0"))
    return estimates.groupBy(*PLACE_COLUMNS).agg(
        F.max("population").alias("population")
    )


def compute_population_rates(
    place_mart: DataFrame, populations: DataFrame
) -> DataFrame:
    """Compute yearly counts per 100,000 inhabitants for each place and its country.

    A place's population is its largest positive estimate. Places without one have a null rate and
    are excluded from the country rate.
    """
    estimates = get_max_populations(populations)
    place_years = materialize(
        null_safe_join(
            aggregate_by_place_year(place_mart), estimates, PLACE_COLUMNS, "left"
        )
    )
    country_rate = (
        RATE_BASE * F.sum("new_count") / F.sum(col("population").cast("double"))
    )
    country_rates = (
        place_years.filter("population IS NOT NULL")
        .groupBy(COUNTRY, "year")
        .agg(country_rate.alias("country_rate"))
    )
    place_rates = place_years.withColumn(
        "place_rate", RATE_BASE * col("new_count") / col("population")
    )
    return lookup_join(
        place_rates, country_rates, [COUNTRY, "year"], spread_by=[PROVINCE], how="left"
    )


def merge_spelling_variants(month_ends: DataFrame) -> DataFrame:
    """Merge places differing only in case or internal spaces, keeping each month's latest total."""
    normalized_keys = [normalize_name(key).alias(key) for key in PLACE_COLUMNS]
    latest = F.max(struct("level_date", "level_end")).alias("latest")
    merged = month_ends.groupBy(trunc("level_date", "month"), *normalized_keys).agg(
        latest
    )
    return merged.select(*PLACE_COLUMNS, "latest.*")


def compute_monthly_fatality(case_mart: DataFrame, death_mart: DataFrame) -> DataFrame:
    """Compute each country's monthly ratio of new deaths to new cases from the two place marts.

    Only places with both measures in a month are included, so both sums cover the same places.
    """
    keys = (*PLACE_COLUMNS, "year", "month")
    cases = case_mart.select(*keys, col("new_count").alias("cases"))
    deaths = death_mart.select(*keys, col("new_count").alias("deaths"))
    return (
        cases.unionByName(deaths, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.max("cases").alias("cases"), F.max("deaths").alias("deaths"))
        .dropna(subset=["cases", "deaths"])
        .groupBy(COUNTRY, "year", "month")
        .agg(
            count("*").alias("places"),
            F.sum("cases").alias("new_cases"),
            F.sum("deaths").alias("new_deaths"),
        )
        .withColumn("fatality_ratio", safe_divide(col("new_deaths"), col("new_cases")))
    )


COUNTRY_YEAR_SQL = """
    SELECT country_region, year, month, new_count
    FROM {country_months}
    WHERE country_region = :country AND year = :year
"""


def select_country_year(
    country_months: DataFrame, country: str, year: int
) -> DataFrame:
    """Return monthly counts for one country and year. Bound parameters prevent SQL injection."""
    return country_months.sparkSession.sql(
        COUNTRY_YEAR_SQL,
        {"country": country, "year": year},
        country_months=country_months,
    )
