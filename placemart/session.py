"""Helpers for Spark session setup, the cluster's shared scratch directory, and running actions concurrently."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Compressed payloads expand 100x or more in memory, so keep splits small enough to sort without spilling.
PAYLOAD_SPLIT_BYTES = 2 * 2**20
# Payloads compress less well in shuffle files than in Parquet.
PAYLOAD_SHUFFLE_BYTES = 8 * PAYLOAD_SPLIT_BYTES
# The default dictionary page overflows after a few hundred payloads, after which duplicates are stored in full.
COMPACT_PARQUET = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(16 * 2**20),
}
# A row group is always read by a single task, regardless of split size.
SPLITTABLE_PARQUET = {**COMPACT_PARQUET, "parquet.block.size": str(PAYLOAD_SPLIT_BYTES)}
# Duplicate payloads barely increase row group size, but each is parsed into its own rows, so cap the row count too.
RAW_PARQUET = {**SPLITTABLE_PARQUET, "parquet.block.row.count.limit": "20000"}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session tuned for these jobs. Results are the same in a default session with any time zone."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A payload can reach a megabyte, which is too large for the default of 4096 rows per batch.
        "spark.sql.parquet.columnarReaderBatchSize": "512",
        "spark.sql.codegen.cache.maxEntries": "1000",
        # Payloads are small on disk but expensive to parse, so favor one task per row group.
        "spark.sql.files.openCostInBytes": "512k",
        # Even a small batch opens one file per table partition, so it benefits from multiple tasks.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # Tables are partitioned by day. Listing a few hundred directories on the driver is faster than a task for each.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    }
    builder = SparkSession.builder.appName("placemart").config(
        map={**defaults, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def payload_splits(
    spark: SparkSession, split_bytes: int = PAYLOAD_SPLIT_BYTES
) -> Iterator[None]:
    """Temporarily limit each scan task to ``split_bytes`` or one row group, and rebalance into smaller partitions."""
    size_settings = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": str(split_bytes // 8),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PAYLOAD_SHUFFLE_BYTES),
    }
    with settings(spark, size_settings):
        yield


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session that names none gets a temporary one, which is removed when the process ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="placemart-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/placemart-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint that survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Materialize ``df`` as Parquet, enabling column and partition pruning and accurate Catalyst size statistics."""
    path = new_scratch_path(df.sparkSession)
    df.write.options(**SPLITTABLE_PARQUET).partitionBy(*partition_cols).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, wait for all of them, and raise the first failure."""
    with_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [pool.submit(with_job_properties(action)) for action in actions]
    return [future.result() for future in futures]
