"""List the raw files in a landing directory or read them as numbered lines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    url_decode,
)

from tallymart.files import get_hadoop_path
from tallymart.scratch import materialize


def list_files(spark: SparkSession, base_dir: str, recursive: bool = True) -> DataFrame:
    """List the files under ``base_dir`` with size and arrival time, without opening them."""
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", recursive)
        .load(base_dir)
    )
    return df.select(
        _relative_path(spark, base_dir).alias("file_path"),
        col("length").alias("size_bytes"),
        _arrival_time().alias("arrived_at"),
    )


def read_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read all files, one row per line: ``file_path``, ``line_no``, ``line_text``, ``arrived_at``."""
    lines_df = spark.read.text(base_dir, recursiveFileLookup=True)
    return assign_line_numbers(_with_file_metadata(lines_df, base_dir))


def stream_text(
    spark: SparkSession, base_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream unnumbered lines from incoming files. Each file is read in a single micro-batch."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_metadata(
        reader.text(base_dir, recursiveFileLookup=True), base_dir
    )


def assign_line_numbers(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Assign per-file line numbers. ``df`` must still be in its original read order.

    Large files are read in multiple splits. Lines are materialized with an ID that records their
    order within the split. Line offsets come from a running total over one row per split, which
    avoids sending a whole file through a single task.
    """
    lines_df = materialize(
        df.withColumn("mark", monotonically_increasing_id()), scratch_dir
    )
    cumulative_window = Window.partitionBy("file_path").orderBy("split_start")
    splits_df = (
        lines_df.groupBy("file_path", "split_start")
        .agg(count("*").alias("lines"), F.max("mark").alias("last_mark"))
        .withColumn("last_line_no", F.sum("lines").over(cumulative_window))
    )
    return lines_df.join(
        materialize(splits_df, scratch_dir), ["file_path", "split_start"]
    ).selectExpr(
        "file_path",
        "last_line_no - (last_mark - mark) AS line_no",
        "line_text",
        "arrived_at",
    )


def _with_file_metadata(df: DataFrame, base_dir: str) -> DataFrame:
    return df.select(
        _relative_path(df.sparkSession, base_dir).alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
        _arrival_time().alias("arrived_at"),
    )


def _relative_path(spark: SparkSession, base_dir: str) -> Column:
    file_system, hadoop_path = get_hadoop_path(spark, base_dir)
    root = file_system.makeQualified(hadoop_path).toUri().getPath().rstrip("/")
    encoded_path = regexp_replace("_metadata.file_path", "^[^:/]+:(//[^/]*)?", "")
    # Escape literal plus signs in the path, which url_decode would convert to spaces.
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return substr(path, lit(len(root) + 2))


def _arrival_time() -> Column:
    return expr(
        "timestampadd(MICROSECOND, unix_micros(_metadata.file_modification_time), "
        "TIMESTAMP_NTZ'1970-01-01')"
    )
