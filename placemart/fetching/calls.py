"""Make paid API calls from Spark tasks in batches, with limited concurrency and a fetch log for resuming runs."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from placemart.functions.rules import OK
from placemart.operators.relational import get_latest_records
from placemart.parameters import require_positive
from placemart.plans.ingest import ingest_files
from placemart.session import materialize
from placemart.sources.warehouse import Warehouse
from placemart.tables import Table

STARTED = "started"
LANDED = "landed"
FAILED = "failed"

FETCH_LOG = Table(
    "fetch_log",
    "request_key string, entry_no bigint, status string, snapshot_id string, object_name string, error string",
    cluster_by=("request_key",),
)


@dataclass(frozen=True)
class CallLimits:
    """Maximum number of concurrent calls and approximate number of calls per checkpointed batch."""

    max_parallel: int = 3
    calls_per_wave: int = 10_000

    def __post_init__(self):
        require_positive(
            max_parallel=self.max_parallel, calls_per_wave=self.calls_per_wave
        )


def request_key(*columns: str) -> Column:
    """Build a deterministic idempotency key by hashing the given columns."""
    return sha2(to_json(struct(*columns)), 256)


def with_latest_status(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Join each request to its latest fetch log entry; ``status`` is null if it was never sent."""
    warehouse.create(FETCH_LOG)
    return requests.join(
        get_latest_records(warehouse.read(FETCH_LOG), ["request_key"], ["entry_no"]),
        "request_key",
        "left",
    )


def call_in_batches(
    requests: DataFrame,
    send_request: Callable[[dict[str, Any]], str | None],
    limits: CallLimits,
) -> Iterator[DataFrame]:
    """Send requests in batches, yielding each batch with ``answer``, ``error`` and ``answered_at`` columns.

    Each batch runs as ``max_parallel`` tasks and is checkpointed, so reusing it or later losing an
    executor does not repeat any calls. An exception fails only the request that raised it.
    """

    def process_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        response_fields = [
            ("answer", pa.string()),
            ("error", pa.string()),
            ("answered_at", pa.timestamp("us", "UTC")),
        ]
        for record_batch in record_batches:
            schema = pa.schema([*record_batch.schema, *response_fields])
            for request in record_batch.to_pylist():
                try:
                    outcome = {"answer": send_request(request)}
                except Exception as error:
                    outcome = {"error": f"{type(error).__name__}: {error}"}
                yield pa.RecordBatch.from_pylist(
                    [{**request, **outcome, "answered_at": datetime.now(UTC)}], schema
                )

    pending = materialize(requests.drop("answer", "error", "answered_at"))
    output_schema = StructType(
        [
            *pending.schema,
            *StructType.fromDDL("answer string, error string, answered_at timestamp"),
        ]
    )
    num_batches = math.ceil(pending.count() / limits.calls_per_wave)
    for batch_index in range(num_batches):
        batch = pending.filter(
            pmod(xxhash64("request_key"), lit(num_batches)) == batch_index
        )
        yield materialize(
            batch.repartition(limits.max_parallel, "request_key").mapInArrow(
                process_partition, output_schema
            )
        )


def ingest_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    bucket_uri: str,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Ingest each ``payload`` and replace it with its ``object_name``, or set ``error`` if it was rejected.

    Request columns are passed through ingestion in a struct to avoid joining the outcomes back to the requests.
    """
    passthrough_columns = responses.drop(
        "payload", "answer", "response_json", "object_name"
    ).columns
    files = responses.filter("payload IS NOT NULL").selectExpr(
        "concat(request_key, '.json') AS source_file",
        "source_run_id",
        "dataset_kind",
        "answered_at AS extracted_at",
        "binary(payload) AS file_bytes",
        f"struct({', '.join(f'`{name}`' for name in passthrough_columns)}) AS request",
    )
    ingest_results = ingest_files(
        warehouse, files, bucket_uri, loaded_at, rebuild=False, with_refused=True
    )
    outcomes = ingest_results.select(
        "request.*", when(col("status") == OK, col("object_name")).alias("object_name")
    )
    rejection_error = when(
        col("object_name").isNull(), "the answer was refused at landing"
    )
    without_payload = responses.filter("payload IS NULL").select(*passthrough_columns)
    return outcomes.withColumn("error", coalesce("error", rejection_error)).unionByName(
        without_payload, allowMissingColumns=True
    )


def log_outcomes(warehouse: Warehouse, outcomes: DataFrame, status: Column) -> None:
    """Append one fetch log entry per row."""
    entry_no = lit(warehouse.version(FETCH_LOG).number).cast("bigint")
    warehouse.append(
        FETCH_LOG,
        outcomes.withColumns({"status": status, "entry_no": entry_no}),
        grouped=True,
    )
