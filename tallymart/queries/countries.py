"""Country-level time series queries."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.models.correlation import correlation_matrix
from tallymart.operators import countries
from tallymart.queries.inputs import YEARLY_SQL, Source, read_totals

COUNTRY_DAILY_CURVE_SQL = f"""{YEARLY_SQL},
    calendar AS (
        SELECT country_region, unnest(
            generate_series(min(obs_date), (SELECT max(obs_date) FROM stage), INTERVAL 1 DAY)
        )::DATE AS obs_date
        FROM totals
        GROUP BY country_region
    ),
    days AS (
        SELECT country_region, obs_date, coalesce(sum(new_count), 0)::BIGINT AS new_count,
            count(value) AS reporting_places
        FROM (FROM calendar UNION ALL BY NAME FROM increments)
        GROUP BY ALL
    )
    SELECT country_region, obs_date,
        (sum(new_count) OVER so_far)::BIGINT AS total_count, new_count, reporting_places
    FROM days
    WINDOW so_far AS (PARTITION BY country_region ORDER BY obs_date)
"""


def country_daily_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily total and new deaths per country, forward-filling missing place totals."""
    totals = read_totals(spark, source)
    _, last_day = totals.calendar()
    return countries.daily_curves(totals.series(), last_day)


COUNTRY_WEEKS_SQL = f"""{YEARLY_SQL},
    weeks AS (
        SELECT country_region, week_start, sum(new_count)::BIGINT AS new_count
        FROM increments
        GROUP BY ALL
    )
"""

COUNTRY_WEEKLY_GROWTH_SQL = f"""{COUNTRY_WEEKS_SQL},
    world AS (SELECT week_start, sum(new_count) AS world_count FROM weeks GROUP BY ALL)
    SELECT w.*,
        CASE WHEN p.new_count > 0 THEN w.new_count / p.new_count END AS growth_factor,
        CASE WHEN world_count > 0 THEN w.new_count / world_count END AS world_share
    FROM weeks w
    JOIN world USING (week_start)
    LEFT JOIN weeks p ON p.country_region IS NOT DISTINCT FROM w.country_region
        AND p.week_start = w.week_start - 7
"""


def country_weekly_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return each country's weekly deaths, week-over-week growth and share of the global total."""
    return countries.weekly_growth(
        countries.country_weeks(read_totals(spark, source).series())
    )


COUNTRY_CURVE_CORRELATION_SQL = f"""{COUNTRY_WEEKS_SQL}
    SELECT a.country_region AS country_a, b.country_region AS country_b,
        count(*)::INT AS week_count,
        CASE WHEN min(a.new_count) < max(a.new_count) AND min(b.new_count) < max(b.new_count)
            THEN corr(a.new_count, b.new_count) END AS correlation
    FROM weeks a JOIN weeks b ON a.week_start = b.week_start AND a.country_region < b.country_region
    GROUP BY country_a, country_b
    HAVING week_count >= 26
"""


def country_curve_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Return the correlation matrix of weekly deaths between countries."""
    return correlation_matrix(
        countries.country_weeks(read_totals(spark, source).series())
    )


WEEKDAY_PROFILE_SQL = f"""{YEARLY_SQL},
    weekdays AS (
        SELECT country_region, isodow(obs_date)::INT AS weekday_no, count(*) AS place_days,
            count(*) FILTER (new_count = 0) AS zero_days, sum(new_count)::BIGINT AS new_count
        FROM increments
        WHERE obs_date - previous_date = 1
        GROUP BY ALL
    )
    SELECT *, new_count / nullif(greatest(sum(new_count) OVER country, 0), 0) AS weekday_share
    FROM weekdays
    WINDOW country AS (PARTITION BY country_region)
"""


def weekday_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distribution of each country's reported deaths by day of the week."""
    return countries.weekday_shares(read_totals(spark, source).series())
