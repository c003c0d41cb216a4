"""Spark session setup for the CLI and helpers for running Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Applied only if not already set by spark-submit or spark-defaults.conf.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    STATE_STORE_SETTING: ROCKSDB_STATE_STORE,
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session. Master, memory and jars come from ``spark-submit`` or ``settings``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def session_with_tasks(spark: SparkSession, num_tasks: int) -> SparkSession:
    """Create a session with ``spark``'s config and about ``num_tasks`` tasks per scan or shuffle.

    The parallelism of an aggregation with a map-side combine depends only on the session config.
    Changing that config on ``spark`` itself would affect concurrent jobs.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        # Keys without the "spark." prefix are file system and file format options.
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    session.conf.set("spark.sql.files.minPartitionNum", num_tasks)
    session.conf.set("spark.sql.shuffle.partitions", num_tasks)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to improve cluster utilization.

    Results are returned in the order of ``actions``. Failures are raised only after all finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently[A, T](
    spark: SparkSession, action: Callable[[A], T], items: Iterable[A]
) -> list[T]:
    """Apply ``action`` to each item, such as a year or table, using :func:`run_concurrently`."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
