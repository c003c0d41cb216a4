"""Parse a landing folder in which each file may have a different header.

The input is *lines*: ``file_path``, ``line_no`` (1-based) and ``line_text``. Headers are treated as
data and joined to the lines, so the query plan is independent of the number of files and a large
file is parsed in parallel. Files with the same header share one layout.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    expr,
    flatten,
    get,
    inline_outer,
    isnotnull,
    isnull,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_replace,
    row_number,
    size,
    struct,
    substring_index,
    transform,
    trunc,
    when,
    xxhash64,
    zeroifnull,
)

from tallymart.functions.cells import cell_count, is_rejected, rejection_reason
from tallymart.functions.dates import FILE_HEADER_FORMAT, DateFormat
from tallymart.functions.fields import split_fields
from tallymart.functions.names import COUNTRY, PLACE_COLUMNS, PROVINCE, clean_name
from tallymart.operators.relational import lookup_join
from tallymart.operators.reshape import DAYS_IN_BLOCK, build_month_blocks
from tallymart.sources.delimited import BYTE_ORDER_MARK

HEADER_LINE = 1
LINE_REJECTION_REASONS = ("too_few_fields", "too_many_fields")


@dataclass(frozen=True)
class LandingFormat:
    """Expected format of landing files. Any other columns are ignored."""

    separator: str = ";"
    country_header: str = "Country/Region"
    province_header: str = "Province/State"
    dates: DateFormat = FILE_HEADER_FORMAT


def build_file_manifest(lines: DataFrame) -> DataFrame:
    """Return each file's year (from its name), size, data row count and arrival time."""
    file_name = substring_index("file_path", "/", -1)
    year = regexp_extract(file_name, r"\Araw_([0-9]{4})\.csv\z", 1)
    return lines.groupBy("file_path").agg(
        file_name.alias("file_name"),
        year.try_cast("int").alias("source_year"),
        F.sum(octet_length("line_text") + 1).alias("size_bytes"),
        count_if(col("line_no") != HEADER_LINE).alias("data_rows"),
        F.max("arrived_at").alias("arrived_at"),
    )


def parse_headers(lines: DataFrame, file_format: LandingFormat) -> DataFrame:
    """Split each file's first line, if present, into an array of column ``names``."""
    return (
        lines.filter(col("line_no") == HEADER_LINE)
        .withColumn("header", regexp_replace("line_text", rf"\A{BYTE_ORDER_MARK}", ""))
        .select(
            "file_path", split_fields("header", file_format.separator).alias("names")
        )
    )


def explode_header_columns(
    headers: DataFrame, file_format: LandingFormat, key: str = "file_path"
) -> DataFrame:
    """Return one row per header field with its position, name and role (date or key)."""
    return (
        headers.select(key, posexplode("names").alias("position", "column_name"))
        .withColumn("obs_date", file_format.dates.to_date(col("column_name")))
        .selectExpr(
            key,
            "position + 1 AS ordinal",
            "column_name",
            "IF(obs_date IS NULL, 'key', 'date') AS column_role",
            "obs_date",
        )
    )


def validate_files(lines: DataFrame, file_format: LandingFormat) -> DataFrame:
    """Return each file with its header ``names`` and a rejection ``reason`` (null if valid).

    Identical headers share a ``header_id``. The functions below take the result as ``files`` and
    read it repeatedly, so materialize it first.
    """
    names = col("names")
    has_keys = array_contains(names, file_format.country_header) & array_contains(
        names, file_format.province_header
    )
    reason = (
        when(names.isNull(), "no_header")
        .when(size(names) == 1, "wrong_separator")
        .when(~has_keys, "missing_key")
        .when(
            ~exists(names, lambda name: file_format.dates.to_date(name).isNotNull()),
            "no_date",
        )
        .when(size(array_distinct(names)) < size(names), "repeated_name")
    )
    return (
        lines.select("file_path")
        .distinct()
        .join(parse_headers(lines, file_format), "file_path", "left")
        .withColumns({"field_count": zeroifnull(array_size(names)), "reason": reason})
        .withColumn("header_id", xxhash64(names))
    )


def validate_lines(
    lines: DataFrame, files: DataFrame, file_format: LandingFormat
) -> DataFrame:
    """Split each line into ``fields`` and add a rejection ``reason`` (null if valid).

    A line is rejected if its file was rejected or its field count differs from the header's.
    """
    file_status = files.selectExpr(
        "file_path", "header_id", "field_count AS expected", "reason"
    )
    too_few, too_many = LINE_REJECTION_REASONS
    field_count = size("fields")
    expected = col("expected")
    line_reason = when(field_count < expected, too_few).when(
        field_count > expected, too_many
    )
    return (
        lookup_join(lines, file_status, ["file_path"], spread_by=["line_no"])
        # explode(array(...)) stops Spark from re-evaluating the split wherever the fields are used.
        .withColumn(
            "fields", explode(array(split_fields("line_text", file_format.separator)))
        ).withColumns(
            {"field_count": field_count, "reason": coalesce("reason", line_reason)}
        )
    )


def parse_lines(validated_lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse :func:`validate_lines` output so that downstream steps need not split lines again.

    Rejected lines keep their ``line_text``. Valid data lines have the place columns, the counts
    grouped into ``months``, and any invalid date-column values in ``bad_cells``.
    """
    is_valid_data = isnull("reason") & (col("line_no") != HEADER_LINE)

    def get_cell(position: Column) -> Column:
        return get("fields", position)

    def parse_month(month: Column) -> Column:
        counts = transform(
            month["positions"], lambda position: cell_count(get_cell(position))
        )
        return struct(month["month_start"].alias("month_start"), counts.alias("counts"))

    def build_cell_struct(position: Column) -> Column:
        return struct(
            get("names", position).alias("header"),
            get_cell(position).alias("raw_value"),
        )

    rejected_positions = F.filter(
        flatten("months.positions"), lambda position: is_rejected(get_cell(position))
    )
    return lookup_join(
        validated_lines, layouts, ["header_id"], ["file_path", "line_no"], "left"
    ).select(
        "file_path",
        "line_no",
        "reason",
        "field_count",
        when(isnotnull("reason"), col("line_text")).alias("line_text"),
        *(
            clean_name(get_cell(col(f"{key}_position"))).alias(key)
            for key in PLACE_COLUMNS
        ),
        when(is_valid_data, transform("months", parse_month)).alias("months"),
        when(is_valid_data, transform(rejected_positions, build_cell_struct)).alias(
            "bad_cells"
        ),
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected rows of validated or parsed ``lines``, with their raw text."""
    rejected = lines.filter("reason IS NOT NULL")
    return rejected.select("file_path", "line_no", "reason", "field_count", "line_text")


def build_header_layouts(files: DataFrame, file_format: LandingFormat) -> DataFrame:
    """Map each valid header to the positions of its place columns and, in ``months``, its dates.

    Positions are 0-based. If a header has the same date in two formats, such as 1/2/21 and 01/02/21,
    its month appears in ``months`` twice, as if the second column came from another line.
    """
    valid_headers = files.filter("reason IS NULL").select("header_id", "names")
    valid_headers = valid_headers.dropDuplicates(["header_id"])
    occurrence_no = row_number().over(
        Window.partitionBy("header_id", "obs_date").orderBy("ordinal")
    )
    positions_expr = f"transform(sequence(1, {DAYS_IN_BLOCK}), day -> position_of[day])"
    month_layouts = (
        explode_header_columns(valid_headers, file_format, "header_id")
        .filter("obs_date IS NOT NULL")
        .withColumn("spelling", occurrence_no)
        .groupBy(
            "header_id", trunc("obs_date", "month").alias("month_start"), "spelling"
        )
        .agg(
            expr(
                "map_from_entries(collect_list((day(obs_date), ordinal - 1))) AS position_of"
            )
        )
        .groupBy("header_id")
        .agg(
            expr(
                f"collect_list(struct(month_start, {positions_expr} AS positions)) AS months"
            )
        )
    )
    return valid_headers.join(month_layouts, "header_id").select(
        "header_id",
        "names",
        _header_index(file_format.country_header).alias(f"{COUNTRY}_position"),
        _header_index(file_format.province_header).alias(f"{PROVINCE}_position"),
        "months",
    )


def _header_index(header: str) -> Column:
    return (array_position("names", header) - 1).cast("int")


def build_landing_blocks(parsed_lines: DataFrame) -> DataFrame:
    """Convert :func:`parse_lines` output to month blocks, the format used for yearly tables."""
    return build_month_blocks(
        parsed_lines.select(*PLACE_COLUMNS, inline_outer("months")).dropna(
            subset="counts"
        )
    )


def extract_rejected_cells(parsed_lines: DataFrame) -> DataFrame:
    """Return date-column cells from :func:`parse_lines` that are neither valid counts nor blank."""
    return (
        parsed_lines.select(
            "file_path", "line_no", *PLACE_COLUMNS, inline_outer("bad_cells")
        )
        .dropna(subset="raw_value")
        .withColumn("reason", rejection_reason(col("raw_value")))
    )
