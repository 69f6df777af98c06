"""Exactly-once streaming ingestion of files and bucket objects into the raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    explode,
    greatest,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from placemart.functions.paths import manifest_uri_of, payload_uri_of
from placemart.operators.landing import as_raw_rows
from placemart.operators.manifests import is_manifest, pair_with_payloads, plan_loads
from placemart.operators.relational import get_latest_records, filter_by_keys
from placemart.plans.ingest import (
    SOURCE_SYSTEM,
    append_raw,
    by_kind,
    land_files,
    set_aside_manifests,
)
from placemart.session import run_in_parallel, materialize_as_table
from placemart.sources.warehouse import Batch, Warehouse
from placemart.streaming.runner import start_stream
from placemart.tables import BUCKET_OBJECTS, Table

# Log of every object received by a stream. Object bytes are retained only if a later batch may need them.
ARRIVED_OBJECTS = Table(
    "arrived_objects",
    f"{BUCKET_OBJECTS.schema}, batch string",
    cluster_by=("object_uri",),
)


def land_arriving_files(
    warehouse: Warehouse,
    files_df: DataFrame,
    bucket_uri: str,
    source_system: str = SOURCE_SYSTEM,
    stream_name: str = "land_files",
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Validate, store and load incoming extractor files. Each input source needs its own ``stream_name``."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        landed_df = land_files(warehouse, batch_df, bucket_uri)
        raw_rows = as_raw_rows(
            landed_df, bucket_uri, source_system, current_timestamp()
        )
        append_raw(warehouse, raw_rows, "source_file", batch)

    return start_stream(
        warehouse, stream_name, files_df, process_batch, trigger_interval
    )


def load_arriving_objects(
    warehouse: Warehouse,
    objects_df: DataFrame,
    source_system: str = SOURCE_SYSTEM,
    stream_name: str = "load_objects",
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Load each object once both its payload and its manifest have arrived, regardless of the delay between them.

    A stream-stream join without a watermark would keep every payload in state indefinitely. Instead, unmatched
    objects are written once to a table. Later batches scan only the URIs, and read the bytes only on a match.
    """
    warehouse.create(ARRIVED_OBJECTS)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_label = f"{batch.source}/{batch.number}"
        batch_df = materialize_as_table(
            batch_df.select(*BUCKET_OBJECTS.columns, lit(batch_label).alias("batch"))
        )
        # Exclude the current batch, since an interrupted attempt may already have logged it.
        history_df = warehouse.read(ARRIVED_OBJECTS).filter(col("batch") != batch_label)
        available_df = batch_df.unionByName(
            materialize_as_table(_find_matching_objects(history_df, batch_df))
        )
        affected_uris_df = batch_df.select(
            explode(array("object_uri", manifest_uri_of("object_uri"))).alias(
                "object_uri"
            )
        )
        plans_df = materialize_as_table(
            plan_loads(available_df.join(affected_uris_df, "object_uri", "left_semi"))
        )
        completed_at = greatest("manifest_written_at", "payload_written_at")
        raw_rows = by_kind(
            pair_with_payloads(plans_df, available_df, source_system, completed_at)
        )
        run_in_parallel(
            warehouse.spark,
            lambda: append_raw(warehouse, raw_rows, "manifest_uri", batch),
            lambda: set_aside_manifests(warehouse, plans_df),
            lambda: warehouse.append(
                ARRIVED_OBJECTS, _clear_consumed_payloads(batch_df, plans_df), batch
            ),
        )

    return start_stream(
        warehouse, stream_name, objects_df, process_batch, trigger_interval
    )


def get_unmatched_objects(warehouse: Warehouse) -> DataFrame:
    """Return the URI and upload time of payloads without a manifest and manifests without a payload."""
    objects_df = warehouse.read(ARRIVED_OBJECTS).select("object_uri", "written_at")
    partner_uri = when(is_manifest(), payload_uri_of("object_uri")).otherwise(
        manifest_uri_of("object_uri")
    )
    known_uris_df = objects_df.selectExpr("object_uri AS partner")
    return (
        objects_df.withColumn("partner", partner_uri)
        .join(known_uris_df, "partner", "left_anti")
        .drop("partner")
    )


def _find_matching_objects(history_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Find earlier manifests and payloads that match this batch. A manifest may itself be another's payload."""
    candidate_uris = array(
        manifest_uri_of("object_uri"), when(is_manifest(), payload_uri_of("object_uri"))
    )
    keys_df = (
        batch_df.select(explode(candidate_uris).alias("object_uri"))
        .dropna()
        .join(batch_df, "object_uri", "left_anti")
    )
    batch_labels = [
        label
        for (label,) in filter_by_keys(history_df, keys_df, ["object_uri"])
        .select("batch")
        .distinct()
        .collect()
    ]
    buffered_df = history_df.filter(
        col("batch").isin(batch_labels) & col("object_bytes").isNotNull()
    )
    return get_latest_records(
        filter_by_keys(buffered_df, keys_df, ["object_uri"]),
        ["object_uri"],
        ["written_at"],
    )


def _clear_consumed_payloads(batch_df: DataFrame, plans_df: DataFrame) -> DataFrame:
    consumed_df = plans_df.select(
        payload_uri_of("manifest_uri").alias("object_uri"), lit(True).alias("used")
    )
    retained_bytes = when(is_manifest() | col("used").isNull(), col("object_bytes"))
    return batch_df.join(consumed_df, "object_uri", "left").withColumn(
        "object_bytes", retained_bytes
    )
