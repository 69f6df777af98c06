"""DataFrame helpers for the corpus operators: memory-bounded batch processing and materialization."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from placemart.llm.arrays import run_start_mask
from placemart.session import settings, get_shared_dir
from placemart.sources.filesystem import Folder

# Target bytes of text per chunk, sized so that the working arrays fit in the CPU cache.
CHUNK_BYTES = 2**19

Store = Callable[..., DataFrame]


class BucketSpec(NamedTuple):
    """Bucketing column and bucket count. A table hash-bucketed by ``key`` can be grouped by it without a shuffle."""

    key: str
    number: int


def sanitize_utf8(name: str = "text") -> Column:
    """Cast a column to an Arrow-compatible string, replacing invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(col(name).cast("string")).alias(name)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices covering about ``chunk_bytes`` of text each. Individual texts are never split."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(lengths) - lengths) // chunk_bytes)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``chunk_bytes`` in the ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch["text"], chunk_bytes)
    )


def with_text_metrics(
    rows: DataFrame,
    compute_metrics: Callable[..., Mapping[str, Any]],
    schema: str,
    text_col: str,
    *inputs: Column,
) -> DataFrame:
    """Add the metric columns defined by ``schema``, replacing existing columns of the same name.

    ``compute_metrics`` receives a chunk of the text column and of each additional input as Arrow arrays, and returns
    one sequence per output column. Only those inputs are serialized to Python, and no shuffle is needed.
    """
    result_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(result_type))

    def measure_batch(*columns: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in iter_chunk_slices(columns[0]):
            metrics = compute_metrics(*(column[row_slice] for column in columns))
            arrays = [
                pa.array(metrics[field.name], field.type) for field in arrow_fields
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=arrow_fields))
        return pa.chunked_array(chunks, pa.struct(arrow_fields)).combine_chunks()

    # Mark the UDF nondeterministic, or Catalyst would inline it into every filter on its result and evaluate it twice.
    metrics_udf = arrow_udf(measure_batch, result_type).asNondeterministic()
    result_col = temp_column_name()
    with_metrics = rows.withColumn(
        result_col, metrics_udf(sanitize_utf8(text_col), *inputs)
    )
    return with_metrics.withColumns(
        {name: col(result_col)[name] for name in result_type.names}
    ).drop(result_col)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def column_ddl(rows: DataFrame, name: str) -> str:
    """Return a column's name and type as a DDL fragment."""
    return rows.select(name).schema.toNullable().toDDL()


def store(rows: DataFrame, buckets: BucketSpec | None = None) -> DataFrame:
    """Materialize ``rows`` as a table in the shared directory, so the result survives executor loss."""
    return _materialize_in(get_shared_dir(rows.sparkSession), rows, buckets)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a ``store``-like function for temporary tables, which are deleted when the context exits."""
    shared_dir = get_shared_dir(spark)
    with Folder(spark, shared_dir).draft_folder() as name:
        yield partial(_materialize_in, f"{shared_dir}/{name}")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each write inside the context completes."""
    with settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        yield


def materialize_at(path: str, rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read them back. Shuffle files are cleaned up immediately."""
    spark = rows.sparkSession
    with releasing_shuffles(spark):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def write_buckets(
    spark: SparkSession,
    path: str,
    writers: Iterable[DataFrameWriter],
    buckets: BucketSpec,
) -> DataFrame:
    """Append each writer's output in turn to a new Parquet directory and read it back as a bucketed table.

    Spark keeps bucketing metadata only in the catalog, so the directory is registered as a table during the write.
    """
    table_name = f"placemart_{uuid.uuid4().hex}"
    # Discover partitions by listing files, so the returned DataFrame does not depend on the catalog entry.
    with settings(spark, {"spark.sql.hive.manageFilesourcePartitions": "false"}):
        try:
            for writer in writers:
                with releasing_shuffles(spark):
                    writer.bucketBy(buckets.number, buckets.key).saveAsTable(
                        table_name, "parquet", "append", path=path
                    )
            return spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _materialize_in(
    folder: str, rows: DataFrame, buckets: BucketSpec | None = None
) -> DataFrame:
    spark = rows.sparkSession
    path = f"{folder}/placemart-{uuid.uuid4().hex}"
    if buckets is None:
        return materialize_at(path, rows)
    # Concurrent writers let a task with a single bucket skip the sort before writing.
    with settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "2"}):
        return write_buckets(
            spark, path, [rows.write.option("compression", "zstd")], buckets
        )
