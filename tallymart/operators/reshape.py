"""Reshape data between wide and long formats.

Exploding a wide row into one row per day before a shuffle would repeat the place's names for every
shuffled cell. This module works at the place-month grain instead:

* *month counts*: one row per source row and ``month_start``, with a daily ``counts`` array;
* *month blocks*: one row per place and ``month_start``, with a 31-day ``totals`` array;
* *month ends*: one row per place and month with a total: ``level_date`` and ``level_end``.

Rows for the same place are deduplicated with a regular aggregate (the maximum count per day), so
partial aggregation reduces them before the shuffle, however many duplicates there are.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    date_add,
    date_format,
    expr,
    lit,
    octet_length,
    pmod,
    posexplode,
    spark_partition_id,
    transform,
    trunc,
    xxhash64,
)

from tallymart.functions.cells import (
    COUNT_LIMIT,
    COUNT_PATTERN,
    MAX_DIGITS,
    cell_count,
    parse_cell_counts,
    is_rejected,
    contains_only_digits,
    rejection_reason,
)
from tallymart.functions.dates import FILE_HEADER_FORMAT, DateFormat, date_range
from tallymart.functions.names import PLACE_COLUMNS, clean_name, quoted
from tallymart.operators.relational import union_all
from tallymart.sources.yearly import WideTable

DAYS_IN_BLOCK = 31

# Approximate bounds on month blocks per task. Very small tasks are not worth the startup overhead.
BLOCKS_PER_TASK = 100_000
FEWEST_BLOCKS_PER_TASK = 5_000


def unpivot_month_cells(tables: Iterable[WideTable]) -> DataFrame:
    """Unpivot each wide row into one row per month, with its raw strings in a ``cells`` array.

    The array starts at ``month_start``. Days without a source column are null.
    """
    return _unpivot_months(tables, _whole_month_sql).withColumnRenamed(
        "first_day", "month_start"
    )


def parse_month_counts(tables: Iterable[WideTable]) -> DataFrame:
    """Apply :func:`unpivot_month_cells` and parse the cells into a ``counts`` array."""
    return unpivot_month_cells(tables).withColumn(
        "counts", parse_cell_counts(col("cells"))
    )


def max_counts_by_day() -> Column:
    """Return an aggregate expression for the element-wise maximum of the ``counts`` arrays."""
    daily_max_sql = ", ".join(
        f"max(get(counts, {day}))" for day in range(DAYS_IN_BLOCK)
    )
    return expr(f"array({daily_max_sql})")


def build_month_blocks(
    counts: DataFrame, keys: Sequence[str] = PLACE_COLUMNS
) -> DataFrame:
    """Deduplicate month counts into month blocks, keeping the maximum count per day."""
    return counts.groupBy(*keys, "month_start").agg(max_counts_by_day().alias("totals"))


def build_partitioned_blocks(table: WideTable, **metrics: Column) -> DataFrame:
    """Build month blocks in bounded-size partitions that each span as few months as possible.

    Spark would size the partitions by shuffle bytes, but blocks take several times that in memory.
    Each expression in ``metrics`` is evaluated on the month counts and summed per block.
    """
    keys = list(table.keys)
    months = sorted({day.month for day in table.days})
    row_count = table.lines.count()
    cores = table.lines.sparkSession.sparkContext.defaultParallelism
    max_blocks = max(row_count * len(months), 1)
    num_partitions = min(
        cores * ceil(max_blocks / BLOCKS_PER_TASK / cores),
        ceil(max_blocks / FEWEST_BLOCKS_PER_TASK),
    )
    month_index = array_position(lit(months), F.month("month_start")) - 1

    def deduplicate(counts: DataFrame, *salt: Column) -> DataFrame:
        bucket = month_index * num_partitions + pmod(
            xxhash64(*keys, *salt), lit(num_partitions)
        )
        return (
            counts.withColumn("__task", (bucket / len(months)).cast("int"))
            .repartitionById(num_partitions, "__task")
            .groupBy("__task", *keys, "month_start")
            .agg(
                max_counts_by_day().alias("counts"),
                *(F.sum(name).alias(name) for name in metrics),
            )
            .drop("__task")
        )

    counts = parse_month_counts([table]).withColumns(metrics)
    if row_count > BLOCKS_PER_TASK and _max_rows_per_place(table) > BLOCKS_PER_TASK:
        # A single hot key would overload a task, so pre-aggregate salted by input partition.
        counts = deduplicate(counts, spark_partition_id())
    return deduplicate(counts).withColumnRenamed("counts", "totals")


def _max_rows_per_place(table: WideTable) -> int:
    by_place = table.frame.groupBy(
        *(clean_name(quoted(header)) for header in table.keys.values())
    )
    return by_place.agg(count("*").alias("__rows")).agg(F.max("__rows")).first()[0] or 0


def extract_month_ends(
    tables: Iterable[WideTable], keys: Sequence[str] = PLACE_COLUMNS
) -> DataFrame:
    """Extract month ends from wide tables, parsing only a month's last cell if it is a valid count.

    Day and count are packed into one integer, so a single ``max`` finds the latest day across a
    place's rows and the maximum count for that day.
    """
    return (
        _unpivot_months(tables, _last_day_or_whole_month_sql)
        .selectExpr("*", "posexplode_outer(cells) AS (__day, __cell)")
        .withColumn("__date", date_add("first_day", "__day"))
        .withColumn("__count", cell_count(col("__cell")))
        .groupBy(*keys, trunc("__date", "month").alias("month_start"))
        .agg(expr(f"max(day(__date) * {COUNT_LIMIT} + __count) AS __packed"))
        .filter("__packed IS NOT NULL")
        .selectExpr(
            *map(quoted, keys),
            f"month_start + int(__packed DIV {COUNT_LIMIT} - 1) AS level_date",
            f"__packed % {COUNT_LIMIT} AS level_end",
        )
    )


def _unpivot_months(
    tables: Iterable[WideTable], build_month_sql: Callable[[Mapping[date, str]], str]
) -> DataFrame:
    """Unpivot wide rows by month; ``build_month_sql`` selects each ``first_day`` and ``cells``."""

    def build_columns(scan: WideTable) -> list[str]:
        return [f"array({', '.join(map(build_month_sql, scan.months()))}) AS __months"]

    return _union_scans(tables, build_columns).selectExpr(
        "* EXCEPT (__months)", "inline_outer(__months)"
    )


def _whole_month_sql(headers: Mapping[date, str]) -> str:
    return _cells_struct_sql(min(headers).replace(day=1), headers)


def _last_day_or_whole_month_sql(headers: Mapping[date, str]) -> str:
    last_day = max(headers)
    is_count_sql = f"{quoted(headers[last_day])} RLIKE r'{COUNT_PATTERN}'"
    return f"IF({is_count_sql}, {_cells_struct_sql(last_day, headers)}, {_whole_month_sql(headers)})"


def _cells_struct_sql(first_day: date, headers: Mapping[date, str]) -> str:
    days = date_range(first_day, max(headers))
    cells_sql = ", ".join(
        quoted(headers[day]) if day in headers else "NULL" for day in days
    )
    return f"struct(DATE'{first_day}' AS first_day, array({cells_sql}) AS cells)"


def _union_scans(
    tables: Iterable[WideTable], columns: Callable[[WideTable], list[str]]
) -> DataFrame:
    """Union all scans of ``tables``, selecting the cleaned keys and the ``columns`` expressions."""
    scans = [scan for table in tables for scan in table.scans()]
    df = union_all(
        scan.frame.selectExpr(*scan.key_columns(), *columns(scan)) for scan in scans
    )
    return df.withColumns({key: clean_name(key) for key in scans[0].keys})


def align_blocks(
    blocks: Mapping[str, DataFrame], keys: Sequence[str] = PLACE_COLUMNS
) -> DataFrame:
    """Align named sets of month blocks by key and month, with one totals column per name.

    The array is empty where a set has no block for the month.
    """
    renamed = [df.withColumnRenamed("totals", name) for name, df in blocks.items()]
    aggregates = [coalesce(F.max(name), array()).alias(name) for name in blocks]
    return (
        union_all(renamed, fill_missing=True)
        .groupBy(*keys, "month_start")
        .agg(*aggregates)
    )


def explode_blocks(blocks: DataFrame, keys: Sequence[str] = PLACE_COLUMNS) -> DataFrame:
    """Explode blocks into one row per place and day, with ``obs_date`` and a nullable ``value``.

    Each partition is sorted by place and date to enable data skipping on the written files.
    Sorting before the explode makes this nearly free.
    """
    month_totals = expr("slice(totals, 1, day(last_day(month_start)))")
    return (
        blocks.sortWithinPartitions(*keys, "month_start")
        .select(*keys, "month_start", posexplode(month_totals).alias("__day", "value"))
        .select(*keys, date_add("month_start", "__day").alias("obs_date"), "value")
    )


def merge_blocks(*blocks: DataFrame) -> DataFrame:
    """Merge sets of month blocks, keeping the maximum total per place and day."""
    return build_month_blocks(union_all(blocks).withColumnRenamed("totals", "counts"))


def long_rows(table: WideTable) -> DataFrame:
    """Unpivot a wide table into one row per place and date column, with null for missing totals."""
    keys = list(table.keys)
    first_day = min(table.days)
    last_day = max(table.days)
    missing_days = [
        day for day in date_range(first_day, last_day) if day not in table.days
    ]
    in_source = col("obs_date").between(first_day, last_day) & ~col("obs_date").isin(
        missing_days
    )
    return explode_blocks(build_partitioned_blocks(table), keys).filter(in_source)


def unpivot_cells(tables: Iterable[WideTable]) -> DataFrame:
    """Return the place, ``obs_date`` and ``raw_value`` of each source cell, keeping duplicates."""

    def build_columns(scan: WideTable) -> list[str]:
        dates_sql = ", ".join(f"DATE'{day}'" for day in scan.days)
        return [f"array({dates_sql}) AS __dates", f"{scan.cells()} AS __cells"]

    return (
        _union_scans(tables, build_columns)
        .selectExpr("*", "posexplode_outer(__cells) AS (__column, raw_value)")
        .selectExpr(
            "* EXCEPT (__dates, __cells, __column)", "__dates[__column] AS obs_date"
        )
    )


def rejected_cells(table: WideTable) -> DataFrame:
    """Return cells that are neither valid counts nor blank, with their source and rejection reason.

    Each month's array is checked first, so only months that may have invalid cells are exploded.
    """
    cell = col("raw_value")
    max_length = array_max(transform("cells", lambda text: octet_length(text)))
    return (
        unpivot_month_cells([table])
        .filter(~contains_only_digits(col("cells")) | (max_length > MAX_DIGITS))
        .selectExpr("*", "posexplode(cells) AS (__day, raw_value)")
        .filter(is_rejected(cell))
        .select(
            lit(table.source_file).alias("source_file"),
            *table.keys,
            date_format(
                date_add("month_start", "__day"), FILE_HEADER_FORMAT.pattern
            ).alias("header"),
            cell,
            rejection_reason(cell).alias("reason"),
        )
    )


def long_rows_to_blocks(
    df: DataFrame, keys: Sequence[str] = PLACE_COLUMNS
) -> DataFrame:
    """Convert long rows, such as the stage table, to month blocks packed before the shuffle."""
    daily_max_sql = ", ".join(
        f"max(value) FILTER (WHERE __day = {day + 1})" for day in range(DAYS_IN_BLOCK)
    )
    return (
        df.withColumn("__day", F.day("obs_date"))
        .groupBy(*keys, trunc("obs_date", "month").alias("month_start"))
        .agg(expr(f"array({daily_max_sql}) AS totals"))
    )


def long_rows_to_month_ends(
    df: DataFrame, keys: Sequence[str] = PLACE_COLUMNS
) -> DataFrame:
    """Extract month ends from long rows that are unique by place and date."""
    return (
        df.filter("value IS NOT NULL")
        .groupBy(*keys, trunc("obs_date", "month").alias("month_start"))
        .agg(
            expr("max(obs_date) AS level_date"),
            expr("max_by(value, obs_date) AS level_end"),
        )
        .drop("month_start")
    )


def blocks_to_month_ends(
    blocks: DataFrame, keys: Sequence[str] = PLACE_COLUMNS
) -> DataFrame:
    """Extract the last non-null total and its date from each month block."""
    last_index_sql = (
        "array_max(transform(totals, (total, day) -> IF(total IS NULL, NULL, day)))"
    )
    return blocks.filter("array_max(totals) IS NOT NULL").selectExpr(
        *map(quoted, keys),
        f"month_start + {last_index_sql} AS level_date",
        f"totals[{last_index_sql}] AS level_end",
    )


def pivot_to_wide(
    df: DataFrame,
    first_day: date,
    last_day: date,
    keys: Sequence[str] = PLACE_COLUMNS,
    header_format: DateFormat = FILE_HEADER_FORMAT,
) -> DataFrame:
    """Pivot long rows to one column per day and one row per place with a total in the range."""
    days = date_range(first_day, last_day)
    totals = df.filter(
        col("value").isNotNull() & col("obs_date").between(first_day, last_day)
    )
    month_columns = [
        expr(
            f"first(totals) FILTER (WHERE month_start = DATE'{month}') AS __{month:%Y%m}"
        )
        for month in sorted({day.replace(day=1) for day in days})
    ]
    day_columns = [
        f"__{day:%Y%m}[{day.day - 1}] AS {quoted(header_format.format(day))}"
        for day in days
    ]
    places = long_rows_to_blocks(totals, keys).groupBy(*keys).agg(*month_columns)
    return places.selectExpr(*map(quoted, keys), *day_columns)
