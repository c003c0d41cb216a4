"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallymart.files import get_hadoop_path

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# A task writes up to this many partitions concurrently, buffering at most one row group for each.
MAX_OPEN_FILES = 64
PARQUET_BUFFER_OPTIONS = {"parquet.block.size": 8 << 20, "parquet.page.size": 128 << 10}

_WRITES_LOCK = threading.Lock()
_running_writes: Counter[SparkSession] = Counter()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-process session may leave it out."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymart-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder in shared storage that is deleted when the application exits."""
    folder = f"{shared_folder(spark)}/tallymart-{uuid.uuid4().hex}"
    file_system, hadoop_path = get_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch folder and delete it on context exit, for use in long-running jobs."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        file_system, hadoop_path = get_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of each query's shuffle files as soon as the query finishes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def write_partitioned(df: DataFrame, path: str, partition_by: str) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_by``, using concurrent file writers.

    By default, a task buffers and sorts all its rows before writing. Here it sorts only the rows
    remaining after it has opened ``MAX_OPEN_FILES`` files, or the session's limit if one is set.
    """
    with _concurrent_file_writers(df.sparkSession):
        df.write.options(**PARQUET_BUFFER_OPTIONS).parquet(
            path, partitionBy=partition_by
        )


@contextmanager
def _concurrent_file_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers unless the session already configures them.

    The setting must not change during a write, so it is reference-counted and unset only when
    the last write finishes.
    """
    with _WRITES_LOCK:
        owns_setting = (
            spark in _running_writes or spark.conf.get(OPEN_FILES_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
            _running_writes[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _WRITES_LOCK:
                _running_writes[spark] -= 1
                if not _running_writes[spark]:
                    del _running_writes[spark]
                    spark.conf.unset(OPEN_FILES_SETTING)


def materialize(
    df: DataFrame, folder: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to scratch Parquet files and read it back, so it is computed only once.

    Unlike caching, this truncates the lineage, survives executor loss and gives the planner
    accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/{uuid.uuid4().hex}"
    if partition_by:
        write_partitioned(df, path, partition_by)
    else:
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
