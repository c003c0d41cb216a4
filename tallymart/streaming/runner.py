"""Run a warehouse load for each micro-batch of a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallymart.sources.warehouse import Load, Warehouse


def start_loads(
    stream_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    process_batch: Callable[[Load, DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch(load, batch_df, batch_id)`` per batch and commit its writes atomically.

    The checkpoint is stored in the warehouse under ``checkpoint_name``, so a restarted query
    resumes where it stopped. Spark replays a batch that was committed just before a stop, so
    ``process_batch`` must be idempotent.

    With a trigger interval such as ``every="5 minutes"`` the query keeps running. Without one it
    processes all available data and stops.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.load() as load:
            process_batch(load, batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(load_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{checkpoint_name}")
        .trigger(**trigger)
        .start()
    )
