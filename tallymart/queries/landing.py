"""Queries on the case files in the landing folder, provided as the ``landing_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators import landing
from tallymart.operators.marts import compute_monthly_fatality, build_place_mart
from tallymart.operators.reshape import blocks_to_month_ends
from tallymart.operators.series import (
    accumulate_across_years,
    compute_daily_increments,
    build_place_series,
)
from tallymart.plans.landing import (
    get_landing_rejections,
    load_landing,
    validate_landing,
)
from tallymart.plans.layout import CASES
from tallymart.plans.untidy import UntidyFiles
from tallymart.queries.inputs import (
    CLEAN_PLACE_SQL,
    COUNT_SQL,
    PLACE_SQL,
    REJECTION_SQL,
    increments_sql,
    build_monthly_counts,
    read_years,
    same_place_sql,
)
from tallymart.queries.marts import MART_BY_PLACE_SQL, SUM_BY_MONTH_SQL
from tallymart.scratch import materialize
from tallymart.sources.tables import read_table
from tallymart.sources.warehouse import Warehouse
from tallymart.sources.yearly import require_place_keys

FORMAT = landing.LandingFormat()

# CTEs for each line's ``fields``, each file's validation result (``verdicts``) and the ``totals``.
# Lines are split on every separator; fragments that follow an odd number of quotes are rejoined.
LANDED_SQL = f"""
    WITH pieces AS (
        SELECT file_path, line_no, unnest(parts) AS piece, generate_subscripts(parts, 1) AS piece_no
        FROM (
            SELECT *, string_split(
                CASE WHEN line_no = 1 AND line_text[1] = chr(65279) THEN line_text[2:]
                    ELSE line_text END, ';'
            ) AS parts
            FROM landing_lines
        )
    ),
    marked AS (
        SELECT *, coalesce(sum(len(piece) - len(replace(piece, '"', ''))) OVER (
            PARTITION BY file_path, line_no ORDER BY piece_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0) % 2 = 0 AS opens_field
        FROM pieces
    ),
    joined AS (
        SELECT file_path, line_no, ordinal, string_agg(piece, ';' ORDER BY piece_no) AS field
        FROM (
            SELECT *, (sum(opens_field::INT) OVER line)::INT AS ordinal
            FROM marked
            WINDOW line AS (PARTITION BY file_path, line_no ORDER BY piece_no)
        )
        GROUP BY ALL
    ),
    fields AS (
        SELECT file_path, line_no, ordinal,
            CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END AS text,
            max(ordinal) OVER (PARTITION BY file_path, line_no) AS field_count
        FROM joined
    ),
    headers AS (
        SELECT file_path, ordinal, text AS column_name,
            CASE WHEN regexp_full_match(text, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}')
                THEN try_strptime(text[:-3] || '20' || text[-2:], '%m/%d/%Y')::DATE END AS obs_date
        FROM fields
        WHERE line_no = 1
    ),
    verdicts AS (
        SELECT file_path, count(ordinal)::INT AS field_count,
            CASE
                WHEN count(ordinal) = 0 THEN 'no_header'
                WHEN count(ordinal) = 1 THEN 'wrong_separator'
                WHEN NOT bool_or(column_name = 'Country/Region') THEN 'missing_key'
                WHEN NOT bool_or(column_name = 'Province/State') THEN 'missing_key'
                WHEN count(obs_date) = 0 THEN 'no_date'
                WHEN count(DISTINCT column_name) < count(ordinal) THEN 'repeated_name'
            END AS reason
        FROM (SELECT DISTINCT file_path FROM landing_lines) LEFT JOIN headers USING (file_path)
        GROUP BY file_path
    ),
    accepted AS (
        SELECT file_path, line_no, column_name, obs_date, text AS raw_value,
            max(text) FILTER (column_name = 'Country/Region') OVER line AS country_region,
            max(text) FILTER (column_name = 'Province/State') OVER line AS province_state
        FROM fields
        JOIN verdicts USING (file_path, field_count)
        JOIN headers USING (file_path, ordinal)
        WHERE reason IS NULL AND line_no != 1
        WINDOW line AS (PARTITION BY file_path, line_no)
    ),
    cells AS (
        SELECT file_path, line_no, {CLEAN_PLACE_SQL}, column_name AS header, raw_value, obs_date,
            {COUNT_SQL} AS number
        FROM accepted
        WHERE obs_date IS NOT NULL
    ),
    totals AS (
        SELECT {PLACE_SQL}, obs_date, max(number) AS value
        FROM cells
        WHERE number IS NOT NULL
        GROUP BY ALL
    )
"""

LANDING_FILE_MANIFEST_SQL = r"""
    SELECT file_path, string_split(file_path, '/')[-1] AS file_name,
        CASE WHEN regexp_full_match(file_name, 'raw_[0-9]{4}\.csv') THEN file_name[5:8]::INT END
            AS source_year,
        sum(strlen(line_text) + 1)::BIGINT AS size_bytes,
        count(*) FILTER (line_no != 1) AS data_rows, max(arrived_at) AS arrived_at
    FROM landing_lines
    GROUP BY file_path
"""


def landing_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landing file with its year, size, data row count and arrival time."""
    return landing.build_file_manifest(read_table(spark, data_dir, "landing_lines"))


LANDING_HEADER_COLUMNS_SQL = f"""{LANDED_SQL}
    SELECT file_path, ordinal, column_name,
        CASE WHEN obs_date IS NULL THEN 'key' ELSE 'date' END AS column_role, obs_date
    FROM headers
"""


def landing_header_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landing file's schema, classifying header fields as dates or keys."""
    headers = landing.parse_headers(
        read_table(spark, data_dir, "landing_lines"), FORMAT
    )
    return landing.explode_header_columns(headers, FORMAT)


LANDING_VALIDATION_SQL = f"""{LANDED_SQL}
    SELECT file_path, 1::BIGINT AS line_no, reason, field_count
    FROM verdicts
    WHERE reason IS NOT NULL
    UNION ALL
    SELECT file_path, line_no,
        CASE WHEN f.field_count < v.field_count THEN 'too_few_fields' ELSE 'too_many_fields' END,
        f.field_count
    FROM fields f JOIN verdicts v USING (file_path)
    WHERE reason IS NULL AND ordinal = 1 AND f.field_count != v.field_count
"""


def landing_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid files and lines, and return them with their rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    validate_landing(warehouse, CASES, read_table(spark, data_dir, "landing_lines"))
    return get_landing_rejections(warehouse.snapshot(), CASES)


LANDED_INCREMENTS_SQL = f"""{LANDED_SQL},
    increments AS ({increments_sql("totals", series=f"{PLACE_SQL}, year(obs_date)")})
"""

LANDING_FOLDER_ETL_SQL = f"{LANDED_INCREMENTS_SQL} {SUM_BY_MONTH_SQL}"


def landing_folder_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing folder, whose totals reset every year, into the monthly cases mart."""
    warehouse = Warehouse.scratch(spark)
    load_landing(warehouse, CASES, read_table(spark, data_dir, "landing_lines"))
    return warehouse.read(CASES.monthly)


LANDING_REJECTED_CELLS_SQL = f"""{LANDED_SQL}
    SELECT file_path, line_no, {PLACE_SQL}, header, raw_value, {REJECTION_SQL} AS reason
    FROM cells
    WHERE number IS NULL AND trim(raw_value, ' ') != ''
"""


def landing_rejected_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cells with invalid counts, with their file, line and header, to report upstream."""
    return landing.extract_rejected_cells(_read_parsed_lines(spark, data_dir))


DAILY_NEW_CASES_SQL = f"""{LANDED_INCREMENTS_SQL}
    SELECT {PLACE_SQL}, obs_date, (sum(new_count) OVER history)::BIGINT AS value, new_count,
        (obs_date - lag(obs_date) OVER history)::INT AS days_covered
    FROM increments
    WINDOW history AS (PARTITION BY {PLACE_SQL} ORDER BY obs_date)
"""


def daily_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's daily new cases and all-time (not year-to-date) cumulative cases."""
    ytd_totals = build_place_series(
        landing.build_landing_blocks(_read_parsed_lines(spark, data_dir))
    )
    return compute_daily_increments(accumulate_across_years(ytd_totals))


MONTHLY_CASE_FATALITY_SQL = f"""{LANDED_INCREMENTS_SQL},
    cases AS (
        SELECT {PLACE_SQL}, year, month, sum(new_count) AS new_count FROM increments GROUP BY ALL
    )
    SELECT c.country_region, c.year, c.month, count(*) AS places,
        sum(c.new_count)::BIGINT AS new_cases, sum(d.new_count)::BIGINT AS new_deaths,
        CASE WHEN new_cases > 0 THEN new_deaths / new_cases END AS fatality_ratio
    FROM cases c JOIN ({MART_BY_PLACE_SQL}) d
        ON {same_place_sql("c", "d")} AND c.year = d.year AND c.month = d.month
    GROUP BY c.country_region, c.year, c.month
"""


def monthly_case_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's monthly ratio of deaths (yearly files) to cases (landing files)."""
    month_ends = blocks_to_month_ends(
        landing.build_landing_blocks(_read_parsed_lines(spark, data_dir))
    )
    cases = build_place_mart(month_ends, restart_yearly=CASES.restart_yearly)
    return compute_monthly_fatality(
        cases, build_monthly_counts(require_place_keys(read_years(spark, data_dir)))
    )


UNTIDY_CSV_LOAD_SQL = f"""{LANDED_SQL},
    data AS (
        SELECT file_path, ordinal, field_count, text AS raw_value
        FROM fields JOIN landing_lines USING (file_path, line_no)
        WHERE line_no != 1 AND line_text != ''
    ),
    sizes AS (
        SELECT file_path, count(*) AS row_count,
            count(*) FILTER (data.field_count != verdicts.field_count) AS ragged_rows
        FROM data JOIN verdicts USING (file_path)
        WHERE ordinal = 1
        GROUP BY ALL
    ),
    contents AS (
        SELECT file_path, ordinal, count(*) FILTER (raw_value != '') AS filled_count,
            max({COUNT_SQL}) AS max_value
        FROM data
        GROUP BY ALL
    ),
    named AS (
        SELECT file_path, ordinal, text AS header_text,
            text != '' AND count(*) OVER (PARTITION BY file_path, lower(text)) = 1 AS usable,
            max(len(regexp_extract(text, '(_+)[0-9]+$', 1))) OVER (PARTITION BY file_path) AS gap
        FROM fields
        WHERE line_no = 1
    )
    SELECT file_path, ordinal, header_text,
        CASE WHEN usable THEN header_text
            ELSE coalesce(nullif(header_text, ''), 'column') || repeat('_', gap + 1) || ordinal
        END AS column_name,
        coalesce(row_count, 0) AS row_count, coalesce(ragged_rows, 0) AS ragged_rows,
        coalesce(filled_count, 0) AS filled_count, max_value
    FROM named LEFT JOIN sizes USING (file_path) LEFT JOIN contents USING (file_path, ordinal)
"""


def untidy_csv_load(
    spark: SparkSession, data_dir: str, separator: str = ";"
) -> DataFrame:
    """Load all landing files, including malformed ones, and return per-column statistics."""
    warehouse = Warehouse.scratch(spark)
    files = UntidyFiles("landed")
    files.load(warehouse, read_table(spark, data_dir, "landing_lines"), separator)
    return files.accounts(warehouse.snapshot())


def _read_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "landing_lines")
    files = materialize(landing.validate_files(lines, FORMAT))
    layouts = materialize(landing.build_header_layouts(files, FORMAT))
    return landing.parse_lines(landing.validate_lines(lines, files, FORMAT), layouts)
