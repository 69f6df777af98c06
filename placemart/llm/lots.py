"""Intermediate tables consumed partition by partition, so rewriting one never doubles its disk usage."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, shiftright

from placemart.llm.frames import BucketSpec, releasing_shuffles, write_buckets
from placemart.session import get_shared_dir
from placemart.sources.filesystem import StagingFolder

# Maximum number of steps a table can be consumed in. Steps are evenly sized if their count divides this value.
NUM_BLOCK_PARTITIONS = 12
# Values are already packed and never repeat, so skip dictionary encoding and statistics, and compress lightly.
_PLAIN_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.compression.codec.zstd.level": "1",
}


class PartitionedBlockStore:
    """Writes ``dfs`` sequentially to one table, split into ``num_partitions`` by the block ID in column ``key``.

    If ``num_buckets`` is set, each ``use_up`` step can be grouped by ``key`` in that many tasks without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: StagingFolder,
        key: str,
        dfs: Iterable[DataFrame],
        num_partitions: int,
        num_buckets: int | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._name = uuid.uuid4().hex
        self._lots = num_partitions
        self._path = f"{folder.path}/{self._name}"
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        self.buckets = (
            BucketSpec(key, min(num_buckets, max_buckets)) if num_buckets else None
        )
        writers = (self._writer(df, key) for df in dfs)
        if self.buckets:
            self._bucketed = write_buckets(spark, self._path, writers, self.buckets)
        else:
            for writer in writers:
                with releasing_shuffles(spark):
                    writer.parquet(self._path, mode="append")

    def read(
        self, step: int = 0, num_steps: int = 1, by_bucket: bool = False
    ) -> DataFrame:
        """Read the rows for one step, or all rows by default. ``num_steps`` must divide the partition count."""
        df = (
            self._bucketed
            if by_bucket
            else self._spark.read.schema(self._schema).parquet(self._path)
        )
        return df.filter(col("lot") % num_steps == step).drop("lot")

    def use_up(self, num_steps: int) -> Iterator[DataFrame]:
        """Yield one DataFrame per step, deleting its files as soon as the next step is requested."""
        for step in range(num_steps):
            yield self.read(step, num_steps, by_bucket=self.buckets is not None)
            for partition_id in range(step, self._lots, num_steps):
                self._folder.discard(f"{self._name}/lot={partition_id}")

    def _writer(self, df: DataFrame, key: str) -> DataFrameWriter:
        partitioned_df = df.withColumn("lot", _block_partition_id(key) % self._lots)
        self._schema = partitioned_df.schema
        return partitioned_df.write.options(
            **_PLAIN_PARQUET_OPTIONS, compression="zstd"
        ).partitionBy("lot")


@contextmanager
def working_lots(spark: SparkSession) -> Iterator[Callable[..., PartitionedBlockStore]]:
    """Yield a ``PartitionedBlockStore`` factory backed by a dedicated staging folder that is deleted on exit."""
    with closing(StagingFolder(spark, get_shared_dir(spark))) as folder:
        yield partial(PartitionedBlockStore, spark, folder)


def in_step(key: str, step: int, num_steps: int) -> Column:
    """Return a predicate matching the block IDs in ``key`` that ``PartitionedBlockStore`` reads in this step."""
    return _block_partition_id(key) % num_steps == step


def _block_partition_id(key: str) -> Column:
    """Partition block IDs from ``monotonically_increasing_id`` round-robin, starting at a per-task offset."""
    task_id = shiftright(key, 33)
    block_index = col(key) % 2**33
    return ((task_id * 5 + block_index) % NUM_BLOCK_PARTITIONS).cast("int")
