"""Runner for streaming queries that write micro-batches to the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from placemart.parameters import require_identifier
from placemart.sources.warehouse import Batch, Warehouse


def start_stream(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, Batch], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` for each micro-batch, every ``trigger_interval`` or with ``availableNow`` if unset.

    The checkpoint is stored in the warehouse under ``stream_name``: reuse the name to resume, or change it to start
    over. Spark replays interrupted batches, so ``process_batch`` must either be idempotent or pass the ``Batch``
    to its appends.
    """
    require_identifier(stream_name, "a stream name")
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.path}/_streams/{stream_name}")
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(
                batch_df, Batch(stream_name, batch_id)
            )
        )
        .trigger(**trigger)
        .start()
    )
