"""Checkpointed corpus pipeline, in which an interrupted run loses only the stage in progress.

Each stage's output is committed to the warehouse as a Parquet table, together with its input
lineage. A stage reruns only when that lineage changes.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from tallymart.llm.queries import read_documents
from tallymart.sources.tables import create_local_df, read_table
from tallymart.sources.warehouse import WHOLE, Table, Warehouse

# A stage name and a transform that takes the session, previous stage's output and data directory.
type Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    warehouse: Warehouse, stages: Sequence[Stage], data_dir: str
) -> DataFrame:
    """Run ``stages`` on the ``documents`` table in ``data_dir`` and return the final output.

    Stages already committed for the same input are skipped. New or modified document files
    invalidate all stages. Stages are identified by name, so rename a stage when its code or
    parameters change to recompute it and all downstream stages.
    """
    spark = warehouse.spark
    docs = read_documents(spark, data_dir)
    lineage = {"files": _files_checksum(read_table(spark, data_dir, "documents"))}
    for name, transform in stages:
        table = get_stage_table(name)
        with warehouse.load() as load:
            if load.notes.get(str(table)) != lineage:
                load.replace(table, transform(spark, docs, data_dir))
                load.notes[str(table)] = lineage
        docs = load.read(table)
        lineage = load.versions(table)
    return docs


def get_stage_table(name: str) -> Table:
    """Return the output table for a stage."""
    return Table("stage", f"corpus_{name}")


def build_stage_report(warehouse: Warehouse, stages: Sequence[Stage]) -> DataFrame:
    """List each completed ``stage`` in order, with its row count (``rows``) and ``folder``."""
    snapshot, report_rows = warehouse.snapshot(), []
    for name, _ in stages:
        if snapshot.has(table := get_stage_table(name)):
            output_dir = f"{snapshot.location(table)}/{snapshot.versions(table)[WHOLE]}"
            report_rows.append((name, snapshot.read(table).count(), output_dir))
    return create_local_df(
        warehouse.spark, report_rows, "stage string, rows long, folder string"
    )


def _files_checksum(source_df: DataFrame) -> int | None:
    """Return a checksum of the source files' metadata without reading document text.

    The checksum changes whenever a non-empty file is added, removed or rewritten.
    """
    metadata_cols = (
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_modification_time",
    )
    file_hashes = source_df.select(xxhash64(*metadata_cols).alias("file")).distinct()
    return file_hashes.agg(bit_xor("file")).first()[0]
