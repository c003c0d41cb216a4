"""Create DataFrames from Parquet files or local rows, and define schemas for the narrow tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tallymart.functions.names import quoted

REPORT_SCHEMA = StructType(
    [
        StructField("report_id", LongType()),
        StructField("country_region", StringType()),
        StructField("province_state", StringType()),
        StructField("obs_date", DateType()),
        StructField("cases", LongType()),
        StructField("deaths", LongType()),
        StructField("reported_at", TimestampNTZType()),
    ]
)

# Raw source schema: created_date is an unparsed string.
USER_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("age", IntegerType()),
        StructField("created_date", StringType()),
    ]
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a column listing, from local rows and an explicit schema.

    Passing rows through Arrow avoids starting a Python worker and gives the optimizer their size.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def ensure_min_parallelism(df: DataFrame, hash_cols: Sequence[str] = ()) -> DataFrame:
    """Rebalance a file scan that has fewer partitions than cores, ahead of expensive work.

    This helps with large row groups and non-splittable files. Other scans are not shuffled.
    Round-robin partitioning first buffers and sorts each input partition. Hash partitioning on
    ``hash_cols`` avoids that sort, so rows stream through regardless of partition size.
    """
    num_partitions = df.select().rdd.getNumPartitions()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if num_partitions >= num_cores:
        return df
    hint_args = (
        [num_cores, *(col(quoted(name)) for name in hash_cols)] if hash_cols else []
    )
    return df.hint("rebalance", *hint_args)
