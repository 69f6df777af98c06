"""Streaming upserts from raw loads into the marts."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from placemart.parameters import require_positive
from placemart.plans.incremental import BATCHES_PER_COMPACTION, IncrementalMart
from placemart.streaming.runner import start_stream


def start_mart_upserts(
    mart: IncrementalMart,
    raw_df: DataFrame,
    trigger_interval: str | None = None,
    batches_per_rewrite: int = BATCHES_PER_COMPACTION,
) -> StreamingQuery:
    """Upsert each micro-batch of raw rows into the mart.

    The target table is the only state. Conflicts are resolved by extraction time rather than arrival order, so no
    watermark is needed, late data is always accepted, and replaying a batch is idempotent.
    """
    require_positive(batches_per_rewrite=batches_per_rewrite)
    mart.warehouse.create(mart.table)
    return start_stream(
        mart.warehouse,
        mart.table.name,
        raw_df,
        lambda batch_df, _: mart.merge(batch_df, batches_per_rewrite),
        trigger_interval,
    )
