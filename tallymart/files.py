"""Helpers for directory listings and small control files on any Spark-supported file system."""

import uuid

from pyspark.sql import SparkSession


def get_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including its scheme."""
    file_system, hadoop_path = get_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_file_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory`` (non-recursive)."""
    file_system, hadoop_path = get_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"No such folder: {directory}")
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def last_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last file name matching the glob ``pattern``, or None."""
    file_system, hadoop_path = get_hadoop_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    return matches[-1].getPath().getName() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = get_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file_atomically(
    spark: SparkSession, directory: str, name: str, text: str
) -> bool:
    """Atomically create a small file by renaming a temp file. Return False if ``name`` exists."""
    file_system, target_path = get_hadoop_path(spark, f"{directory}/{name}")
    _, temp_path = get_hadoop_path(spark, f"{directory}/draft-{uuid.uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not file_system.exists(target_path) and file_system.rename(
        temp_path, target_path
    ):
        return True
    file_system.delete(temp_path, False)
    return False
