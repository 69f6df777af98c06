"""Batch and streaming readers for input tables stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from placemart.parameters import require_positive
from placemart.session import new_scratch_path
from placemart.sources.files import ANY_FILE_AGE
from placemart.sources.warehouse import Warehouse
from placemart.tables import Table


def input_path(data_dir: str, table: Table) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(table.schema).parquet(input_path(data_dir, table))


def stream_input(
    spark: SparkSession, data_dir: str, table: Table, split_into: int | None = None
) -> DataFrame:
    """Read a stored table as a stream for backfilling.

    The file source reads whole files from a directory. If the table is a single file or a few very large ones, set
    ``split_into`` to stream a repartitioned copy in that many micro-batches.
    """
    require_positive(split_into=split_into)
    if split_into is None:
        return stream_folder(spark, input_path(data_dir, table), table)
    path = new_scratch_path(spark)
    files_per_batch = spark.sparkContext.defaultParallelism
    read_input(spark, data_dir, table).repartition(
        split_into * files_per_batch
    ).write.parquet(path)
    return stream_folder(spark, path, table, files_per_batch)


def stream_folder(
    spark: SparkSession, path: str, table: Table, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, using the table's declared schema."""
    reader = spark.readStream.schema(table.schema).options(
        maxFilesPerTrigger=files_per_batch, **ANY_FILE_AGE
    )
    return reader.parquet(path)


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str | None = None, *tables: Table
) -> Warehouse:
    """Create a warehouse in the shared scratch directory and attach the given input tables.

    No data is copied: the tables reference the input files, and rows added later are stored separately.
    """
    warehouse = Warehouse(spark, new_scratch_path(spark))
    for table in tables:
        warehouse.attach(table, input_path(data_dir, table))
    return warehouse
