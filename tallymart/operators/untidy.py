"""Parse delimited files that may have blank or duplicate headers and ragged rows.

The input is a *lines* DataFrame, as in :mod:`tallymart.operators.landing`. Any file with at least
one line is accepted, and the query plan does not grow with the number of files.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    repeat,
    when,
)

from tallymart.functions.cells import cell_count
from tallymart.functions.fields import split_fields
from tallymart.operators.landing import HEADER_LINE, LandingFormat, parse_headers
from tallymart.operators.relational import lookup_join


def parse_header_columns(lines: DataFrame, separator: str) -> DataFrame:
    """Return the ``ordinal``, ``header_text`` and a unique ``column_name`` for each header field.

    Empty or duplicate (case-insensitive) headers are suffixed with their ordinal. To avoid name
    collisions, the suffix has more underscores than any numeric suffix in the file's headers.
    """
    fields = parse_headers(lines, LandingFormat(separator)).select(
        "file_path", posexplode("names").alias("position", "header_text")
    )
    header = col("header_text")
    ordinal = col("position") + 1
    occurrences = count("*").over(Window.partitionBy("file_path", lower(header)))
    underscore_count = length(regexp_extract(header, r"(_+)[0-9]+\z", 1))
    padding = repeat(
        lit("_"), F.max(underscore_count).over(Window.partitionBy("file_path")) + 1
    )
    suffixed_name = concat(
        when(header == "", "column").otherwise(header), padding, ordinal
    )
    name = when((header != "") & (occurrences == 1), header).otherwise(suffixed_name)
    return fields.select(
        "file_path", ordinal.alias("ordinal"), header, name.alias("column_name")
    )


def normalize_ragged_rows(
    lines: DataFrame, columns: DataFrame, separator: str
) -> DataFrame:
    """Split each non-empty data line into exactly as many ``fields`` as its file has columns.

    Short rows are padded with empty strings and long rows are truncated. In both cases the
    original line is preserved in ``ragged_line``.
    """
    column_counts = columns.groupBy("file_path").agg(F.max("ordinal").alias("width"))
    data_lines = lines.filter(
        (col("line_no") != HEADER_LINE) & (col("line_text") != "")
    )
    return (
        lookup_join(data_lines, column_counts, ["file_path"], spread_by=["line_no"])
        .withColumn("found", split_fields("line_text", separator))
        .selectExpr(
            "file_path",
            "line_no",
            "concat(slice(found, 1, width), array_repeat('', width - size(found))) AS fields",
            "IF(size(found) = width, NULL, line_text) AS ragged_line",
        )
    )


def compute_column_stats(columns: DataFrame, rows: DataFrame) -> DataFrame:
    """Compute each column's non-empty count and maximum, and its file's row and ragged counts."""
    file_stats = rows.groupBy("file_path").agg(
        count("*").alias("row_count"), count("ragged_line").alias("ragged_rows")
    )
    field_stats = (
        rows.select("file_path", posexplode("fields").alias("position", "field"))
        .groupBy("file_path", (col("position") + 1).alias("ordinal"))
        .agg(
            count_if(col("field") != "").alias("filled_count"),
            F.max(cell_count(col("field"))).alias("max_value"),
        )
    )
    with_file_stats = columns.join(file_stats, "file_path", "left")
    column_stats = with_file_stats.join(field_stats, ["file_path", "ordinal"], "left")
    return column_stats.fillna(0, ["row_count", "ragged_rows", "filled_count"])
