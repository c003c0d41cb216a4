"""Data quality checks and profiling queries for the source data."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators import deliveries, quality
from tallymart.operators.profile import preview
from tallymart.queries.inputs import (
    CLEAN_PLACE_SQL,
    COUNT_SQL,
    PLACE_SQL,
    YEAR_TABLES,
    YEARLY_SQL,
    Source,
    read_redelivery,
    read_years,
    same_place_sql,
    read_totals,
    yearly_sql,
)
from tallymart.sources.tables import read_table
from tallymart.sources.yearly import YearlyFolder, require_place_keys

SERIES_QUALITY_SQL = f"""{YEARLY_SQL},
    listed AS (SELECT DISTINCT {PLACE_SQL} FROM stage)
    SELECT listed.*, min(obs_date) AS first_date, max(obs_date) AS last_date,
        count(value)::INT AS observed_days,
        ((SELECT max(obs_date) - min(obs_date) + 1 FROM stage) - count(value))::INT AS missing_days,
        coalesce(max(obs_date - previous_date - 1), 0)::INT AS longest_gap,
        (count(*) FILTER (new_count < 0))::INT AS fall_days,
        coalesce(sum(-new_count) FILTER (new_count < 0), 0)::BIGINT AS fall_sum
    FROM listed LEFT JOIN increments ON {same_place_sql("listed", "increments")}
    GROUP BY listed.country_region, listed.province_state
"""


def series_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each place's missing days, longest gap and downward revisions."""
    totals = read_totals(spark, source)
    return quality.compute_quality_scores(totals.series(), *totals.calendar())


SERIES_GAPS_SQL = f"""{YEARLY_SQL}
    SELECT {PLACE_SQL}, previous_date + 1 AS gap_start, obs_date - 1 AS gap_end,
        (gap_end - gap_start + 1)::INT AS gap_days,
        previous_value AS value_before, value AS value_after
    FROM increments
    WHERE previous_date < obs_date - 1
"""


def series_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find the missing date ranges within each place's series."""
    return quality.find_gaps(read_totals(spark, source).series())


DOWNWARD_REVISIONS_SQL = f"""{YEARLY_SQL}
    SELECT fall.country_region, fall.province_state, fall.obs_date, fall.value,
        previous_date, previous_value, min(later.obs_date) AS recovered_on
    FROM increments fall
    LEFT JOIN totals later ON {same_place_sql("fall", "later")}
        AND later.obs_date > fall.obs_date AND later.value >= previous_value
    WHERE new_count < 0
    GROUP BY ALL
"""


def downward_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Find each decrease in a running total and the date it recovers to its previous value."""
    return quality.find_downward_revisions(read_totals(spark, source).series())


BACKLOG_SPIKES_SQL = f"""{YEARLY_SQL}
    SELECT {PLACE_SQL}, obs_date, new_count,
        (count(*) OVER history)::INT AS history_days,
        quantile_cont(new_count, 0.5) OVER history AS history_median
    FROM increments
    WINDOW history AS (
        PARTITION BY {PLACE_SQL} ORDER BY obs_date
        RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
    QUALIFY history_days >= 14 AND new_count > 10 AND new_count > 10 * history_median
"""


def backlog_spikes(spark: SparkSession, source: Source) -> DataFrame:
    """Detect daily new deaths far above a place's trailing median, a sign of backlogs or typos."""
    return quality.detect_spikes(read_totals(spark, source).series())


YEAR_BOUNDARY_CHECK_SQL = f"""{YEARLY_SQL},
    sides AS (
        SELECT {PLACE_SQL}, year, NULL AS closing, arg_min(value, obs_date) AS opening
        FROM increments GROUP BY {PLACE_SQL}, year
        UNION ALL
        SELECT {PLACE_SQL}, year + 1, arg_max(value, obs_date), NULL
        FROM increments GROUP BY {PLACE_SQL}, year
    )
    SELECT {PLACE_SQL}, year, max(closing) AS closing_value, max(opening) AS opening_value,
        CASE
            WHEN closing_value IS NULL THEN 'appeared'
            WHEN opening_value IS NULL THEN 'vanished'
            WHEN opening_value >= closing_value THEN 'carried'
            WHEN 2 * opening_value < closing_value THEN 'restarted'
            ELSE 'revised'
        END AS boundary_kind
    FROM sides
    WHERE year BETWEEN 2021 AND 2023
    GROUP BY {PLACE_SQL}, year
"""


def year_boundary_check(spark: SparkSession, source: Source) -> DataFrame:
    """Classify the continuity of each place's running total at every year boundary."""
    totals = read_totals(spark, source)
    return quality.classify_year_boundaries(totals.blocks(), totals.years()[1:])


DATE_COLUMN_PROFILE_SQL = f"""{YEARLY_SQL}
    SELECT obs_date, header, count(*) FILTER (blank) AS blank_cells,
        count(*) FILTER (NOT blank AND number IS NULL) AS rejected_cells,
        count(number) AS valid_cells, count(DISTINCT number) AS distinct_values,
        min(number) AS min_value, max(number) AS max_value
    FROM cells
    GROUP BY ALL
"""


def date_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile blanks, invalid cells, distinct values and range for each source date column."""
    return deliveries.profile_date_columns(read_years(spark, data_dir))


REPEATED_PLACE_ROWS_SQL = f"""{YEARLY_SQL},
    days AS (
        SELECT source_year, {PLACE_SQL}, obs_date, count(*) AS row_count,
            coalesce(max(number) - min(number), 0) AS spread
        FROM cells
        GROUP BY ALL
    )
    SELECT source_year, {PLACE_SQL}, row_count,
        (count(*) FILTER (spread > 0))::INT AS conflict_days,
        min(obs_date) FILTER (spread > 0) AS first_conflict, max(spread) AS max_spread
    FROM days
    WHERE row_count > 1
    GROUP BY ALL
"""


def repeated_place_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places listed more than once in a yearly file, and how far their rows disagree."""
    return deliveries.find_duplicate_places(
        require_place_keys(read_years(spark, data_dir))
    )


PLACE_SPELLING_VARIANTS_SQL = f"""
    WITH listed AS (
        {" UNION ALL ".join(f"SELECT DISTINCT {CLEAN_PLACE_SQL} FROM {t}" for t in YEAR_TABLES)}
    ),
    places AS (SELECT {PLACE_SQL}, count(*)::INT AS table_count FROM listed GROUP BY ALL)
    SELECT *, (count(*) OVER variants)::INT AS variant_count,
        first_value(country_region) OVER variants AS main_country,
        first_value(province_state) OVER variants AS main_province
    FROM places
    WINDOW variants AS (
        PARTITION BY regexp_replace(lower(country_region), ' +', ' ', 'g'),
            regexp_replace(lower(province_state), ' +', ' ', 'g')
        ORDER BY table_count DESC, {PLACE_SQL}
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
    QUALIFY variant_count > 1
"""


def place_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a place's series and map each to its canonical name."""
    return deliveries.find_spelling_variants(
        require_place_keys(read_years(spark, data_dir))
    )


REDELIVERY_DIFF_SQL = f"""{yearly_sql(["raw_2021", "resent_2021"])}
    SELECT {PLACE_SQL}, obs_date,
        max(number) FILTER (source_file = 'raw_2021.csv') AS old_value,
        max(number) FILTER (source_file = 'resent_2021.csv') AS new_value,
        CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind
    FROM cells
    GROUP BY {PLACE_SQL}, obs_date
    HAVING old_value IS DISTINCT FROM new_value
"""


def redelivery_diff(spark: SparkSession, data_dir: str, year: int = 2021) -> DataFrame:
    """Return the totals that a year's corrected file would add, remove or change."""
    original_table = YearlyFolder(spark, data_dir).read(year)
    return deliveries.diff_totals(
        original_table, read_redelivery(spark, data_dir, year)
    )


OPENING_DAYS_SQL = ", ".join(
    f"{COUNT_SQL.replace('raw_value', f'date_1_{21 + day}_20')} AS day_{day}"
    for day in range(1, 9)
)

SORTED_FIRST_COLUMNS_SQL = f"""
    SELECT row_number() OVER (
            ORDER BY day_8 NULLS FIRST, country_region NULLS FIRST, province_state NULLS FIRST,
                {", ".join(f"day_{day} NULLS FIRST" for day in range(1, 8))}
        )::INT AS row_no,
        *, count(*) OVER () AS row_count
    FROM (
        SELECT nullif(country_region, '') AS country_region,
            nullif(province_state, '') AS province_state, {OPENING_DAYS_SQL}
        FROM raw_2020
    )
    QUALIFY row_no <= 20
"""


def sorted_first_columns(
    spark: SparkSession, data_dir: str, columns: int = 10, limit: int = 20
) -> DataFrame:
    """Preview the earliest yearly file's first columns, sorted ascending by the last of them."""
    folder = YearlyFolder(spark, data_dir)
    table = folder.read(folder.years[0])
    return deliveries.preview_lowest_rows(table, columns - len(table.keys), limit)


def table_preview(
    spark: SparkSession, data_dir: str, table: str = "raw_users", limit: int = 10
) -> DataFrame:
    """Return up to ``limit`` rows of a table with all columns, in no guaranteed order."""
    return preview(read_table(spark, data_dir, table), limit)
