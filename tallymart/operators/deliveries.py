"""Data quality checks on raw yearly deliveries, run before loading."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    count,
    date_add,
    date_format,
    expr,
    isnull,
    lit,
    nullif,
    posexplode,
    struct,
    when,
    year,
    zeroifnull,
)

from tallymart.functions.cells import cell_count, is_rejected
from tallymart.functions.dates import FILE_HEADER_FORMAT
from tallymart.functions.names import (
    COUNTRY,
    PLACE_COLUMNS,
    PROVINCE,
    normalize_name,
    quoted,
    with_clean_place,
)
from tallymart.operators.profile import sorted_preview
from tallymart.operators.relational import lookup_join, union_all
from tallymart.operators.reshape import (
    build_month_blocks,
    unpivot_month_cells,
    parse_month_counts,
    align_blocks,
    unpivot_cells,
)
from tallymart.scratch import materialize
from tallymart.sources.tables import create_local_df
from tallymart.sources.yearly import WideTable, shared_keys


def diff_totals(old: WideTable, new: WideTable) -> DataFrame:
    """Return the totals added, removed or changed between two deliveries.

    Month blocks are compared first, and only those that differ are exploded into daily rows.
    """
    keys = shared_keys([old, new])
    blocks_by_version = {
        "old_value": build_month_blocks(parse_month_counts([old]), keys),
        "new_value": build_month_blocks(parse_month_counts([new]), keys),
    }
    change_kind = when(isnull("old_value"), "added").when(
        isnull("new_value"), "removed"
    )
    return (
        align_blocks(blocks_by_version, keys)
        .filter("old_value != new_value")
        .select(
            *keys,
            "month_start",
            posexplode(arrays_zip(*blocks_by_version)).alias("day", "pair"),
        )
        .select(*keys, date_add("month_start", "day").alias("obs_date"), "pair.*")
        .filter("NOT old_value <=> new_value")
        .withColumn("change_kind", change_kind.otherwise("changed"))
    )


def profile_date_columns(tables: Sequence[WideTable]) -> DataFrame:
    """Count the blank, rejected and valid cells in each date column and report its value range."""
    # Placeholder rows ensure that the columns of an empty delivery are still reported.
    placeholders = create_local_df(
        tables[0].frame.sparkSession,
        [(day, False, 0) for table in tables for day in table.days],
        "obs_date date, rejected boolean, cells bigint",
    )
    frequencies = (
        unpivot_cells(tables)
        .withColumn("number", cell_count(col("raw_value")))
        .withColumn("rejected", isnull("number") & is_rejected(col("raw_value")))
        .groupBy("obs_date", "number", "rejected")
        .agg(count("*").alias("cells"))
    )
    return (
        frequencies.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("obs_date")
        .agg(
            date_format("obs_date", FILE_HEADER_FORMAT.pattern).alias("header"),
            expr("sum(IF(number IS NULL AND NOT rejected, cells, 0)) AS blank_cells"),
            expr("sum(IF(rejected, cells, 0)) AS rejected_cells"),
            expr("sum(IF(number IS NOT NULL, cells, 0)) AS valid_cells"),
            count("number").alias("distinct_values"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )


def count_rows_per_place(tables: Sequence[WideTable]) -> DataFrame:
    """Return the ``row_count`` per delivery and place, reading only the key columns."""
    key_rows = union_all(
        table.frame.selectExpr(f"{table.year} AS source_year", *table.key_columns())
        for table in tables
    )
    grouped = with_clean_place(key_rows).groupBy("source_year", *PLACE_COLUMNS)
    return grouped.agg(count("*").alias("row_count"))


def find_duplicate_places(tables: Sequence[WideTable]) -> DataFrame:
    """Find places with multiple rows in one delivery and summarize their conflicting values.

    Duplicates are detected from the key columns alone; cells of other places are never parsed.
    """
    keys = ("source_year", *PLACE_COLUMNS)
    duplicates = materialize(count_rows_per_place(tables).filter("row_count > 1"))
    month_cells = unpivot_month_cells(tables).withColumn(
        "source_year", year("month_start")
    )
    return (
        lookup_join(month_cells, duplicates, keys, spread_by=["month_start", "cells"])
        .select(
            *keys, "row_count", "month_start", posexplode("cells").alias("day", "cell")
        )
        .withColumn("number", cell_count(col("cell")))
        .groupBy(*keys, "row_count", date_add("month_start", "day").alias("obs_date"))
        .agg(zeroifnull(F.max("number") - F.min("number")).alias("spread"))
        .groupBy(*keys, "row_count")
        .agg(
            expr("int(count_if(spread > 0)) AS conflict_days"),
            expr("min(obs_date) FILTER (WHERE spread > 0) AS first_conflict"),
            F.max("spread").alias("max_spread"),
        )
    )


def find_spelling_variants(tables: Sequence[WideTable]) -> DataFrame:
    """Map place names that differ only in case or internal spaces to a canonical spelling.

    The canonical spelling is the one used by the most deliveries; ties go to the first in sort order.
    """
    normalized_keys = {
        "folded_country": normalize_name(COUNTRY),
        "folded_province": normalize_name(PROVINCE),
    }
    table_count = count("*").cast("int").alias("table_count")
    places = materialize(
        count_rows_per_place(tables)
        .groupBy(*PLACE_COLUMNS)
        .agg(table_count)
        .withColumns(normalized_keys)
    )
    variant_groups = (
        places.groupBy(*normalized_keys)
        .agg(
            count("*").cast("int").alias("variant_count"),
            F.min(struct(-col("table_count"), *PLACE_COLUMNS)).alias("main"),
        )
        .filter("variant_count > 1")
    )
    return lookup_join(
        places, variant_groups, list(normalized_keys), spread_by=PLACE_COLUMNS
    ).selectExpr(
        *PLACE_COLUMNS,
        "table_count",
        "variant_count",
        f"main.{COUNTRY} AS main_country",
        f"main.{PROVINCE} AS main_province",
    )


def preview_lowest_rows(table: WideTable, num_days: int, limit: int) -> DataFrame:
    """Preview a delivery's keys and first ``num_days`` date columns, sorted ascending by the last.

    Keys are shown as delivered; date columns are parsed as counts and named ``day_1`` onward.
    """
    counts = [
        cell_count(col(quoted(header))).alias(f"day_{day_no}")
        for day_no, header in enumerate(list(table.days.values())[:num_days], start=1)
    ]
    preview = table.frame.select(*_raw_key_columns(table), *counts)
    row_count = table.frame.select(count("*")).scalar()
    return sorted_preview(preview, preview.columns[-1], limit).withColumn(
        "row_count", row_count
    )


def rows_as_text(table: WideTable, separator: str) -> DataFrame:
    """Concatenate each row's cells into a delimited string so that all years share one schema."""
    return table.frame.select(
        lit(table.source_file).alias("source_file"),
        lit(table.year).alias("source_year"),
        *_raw_key_columns(table),
        lit(len(table.days)).alias("date_columns"),
        array_join(expr(table.cells()), separator, null_replacement="").alias("cells"),
    )


def _raw_key_columns(table: WideTable) -> list[Column]:
    return [
        nullif(quoted(header), lit("")).alias(name)
        for name, header in table.keys.items()
    ]
