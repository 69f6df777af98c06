"""A database of partitioned, sorted Parquet tables under a single root directory."""

from collections import Counter
from collections.abc import Collection
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from placemart.functions.times import month_start, utc_date
from placemart.operators.relational import get_latest_records, filter_by_keys
from placemart.parameters import require_identifier, require_positive
from placemart.session import COMPACT_PARQUET, RAW_PARQUET
from placemart.sources.catalog import define_view
from placemart.sources.filesystem import Folder
from placemart.sources.versions import Version, VersionedFolder, new_write_name
from placemart.tables import NULL_PARTITION, RAW_TABLES, Partition, Table

FACILITY_SHARDS = 16

Partitions = Collection[str | None]


class Batch(NamedTuple):
    """The idempotency key of a write. Batch numbers increase monotonically within each source."""

    source: str
    number: int = 0


class Warehouse:
    """Reads and writes the tables defined in ``placemart.tables``. All writes are atomic.

    A read-modify-write job passes the version it read as ``base``. If another job has committed in the
    meantime, the write fails with ``FileExistsError`` instead of causing a lost update.

    For a table without a key, set ``grouped`` if each task's rows span only a few table partitions. The rows are
    then written without a shuffle.

    Tables without a natural date column are hash-partitioned by facility into ``facility_shards`` shards.
    The shard count is fixed when the table is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = "reviews",
        facility_shards: int = FACILITY_SHARDS,
    ):
        require_identifier(database, "database")
        require_positive(facility_shards=facility_shards)
        self.spark, self.database = spark, database
        self.path = f"{root.rstrip('/')}/{database}"
        self._facility_shards = facility_shards
        self._homes: dict[str, VersionedFolder] = {}

    def exists(self, table: Table) -> bool:
        """Return whether the table has been created or written to."""
        return self.version(table).number > 0

    def version(self, table: Table) -> Version:
        """Return the table's current version, which lists its data directories."""
        return self._home(table).current()

    def create(self, *tables: Table) -> None:
        """Create each table as an empty table if it does not already exist."""
        for table in tables:
            if not self.exists(table):
                with suppress(FileExistsError):
                    self._publish(table, Version())

    def attach(self, table: Table, path: str) -> None:
        """Register external Parquet data as part of a table. The data is never copied or modified."""
        base = self.version(table)
        uri = Folder(self.spark, path).uri()
        if uri not in base.attached:
            self._publish(table, base, attached=[*base.attached, uri])

    def read(self, table: Table) -> DataFrame:
        """Read the declared columns of the table's current snapshot. Later writes do not affect the result."""
        return self.read_stored(table).selectExpr(*table.columns)

    def read_stored(
        self, table: Table, partitions: Partitions | None = None
    ) -> DataFrame:
        """Read all stored columns, including internal ones, optionally limited to the given partitions."""
        version = self.version(table)
        if version.number == 0:
            raise FileNotFoundError(f"table {table.name} does not exist in {self.path}")
        return self._read(table, version, partitions)

    def read_keys(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return the rows of ``read_stored`` whose key appears in ``keys_df``.

        Data and change files are scanned once, and changes are merged only into the matching rows.
        """
        version = self.version(table)
        df = self._read_files(table, version)
        if not version.changes:
            return filter_by_keys(df, keys_df, table.key)
        base_df = df.selectExpr("*", "false AS deleted", "-1L AS change_no")
        history_df = filter_by_keys(
            base_df.unionByName(self._read_changes(table, version.changes)),
            keys_df,
            table.key,
        )
        # Each key has at most one row per write, so repartition first to skip map-side sorting and deduplication.
        latest_df = get_latest_records(
            history_df.repartition(*table.key), table.key, ["change_no"]
        )
        return latest_df.filter("NOT deleted").selectExpr(*table.stored_fields)

    def read_grouped(self, table: Table) -> DataFrame:
        """Like ``read_stored``, but each task spans few table partitions. Only ungrouped data is shuffled."""
        version = self.version(table)
        partition_col = table.partition.column
        if version.changes or not version.folders:
            return self.read_stored(table).hint("rebalance", partition_col)
        managed_df = self._read_files(table, Version(folders=version.folders))
        return managed_df.unionByName(
            self._read_files(table, Version(attached=version.attached)).hint(
                "rebalance", partition_col
            )
        )

    def add_to_catalog(self, *tables: Table) -> None:
        """Register the tables in the Spark catalog as ``database.name``, creating any that do not exist.

        They are visible to all sessions that share the catalog, and every later write, from any job, refreshes them.
        """
        for table in tables:
            self._publish(table, self.version(table), in_catalog=True)

    def register_views(self, *tables: Table) -> None:
        """Register each table's current snapshot as a temporary view with the table's name."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        batch: Batch | None = None,
        base: Version | None = None,
        grouped: bool = False,
    ) -> None:
        """Overwrite the table with ``rows``, unless ``batch`` is already committed."""
        base = base or self.version(table)
        if not _is_batch_committed(base, batch):
            self._publish(
                table,
                base,
                batch,
                folders=self._write(table, rows, base, grouped),
                changes=[],
                attached=[],
            )

    def clear(self, table: Table, base: Version | None = None) -> None:
        """Truncate the table by committing an empty version."""
        self._publish(
            table, base or self.version(table), folders=[], changes=[], attached=[]
        )

    def append(
        self,
        table: Table,
        rows: DataFrame,
        batch: Batch | None = None,
        grouped: bool = False,
    ) -> None:
        """Append ``rows`` to the table, creating it if needed, unless ``batch`` is already committed.

        Concurrent appends are safe: on a conflict, the commit is retried against the latest version.
        """
        base = self.version(table)
        if _is_batch_committed(base, batch):
            return
        new_folders = self._write(table, rows, base, grouped)
        while not _is_batch_committed(base, batch):
            with suppress(FileExistsError):
                self._publish(table, base, batch, folders=base.folders + new_folders)
                return
            base = self.version(table)

    def replace_partitions(
        self, table: Table, rows: DataFrame, partitions: Partitions
    ) -> None:
        """Atomically drop the given partitions and add ``rows``."""
        base = self.version(table)
        if base.changes:
            raise ValueError(
                f"the changes to {table.name} must be folded in before partitions are replaced"
            )
        self._rewrite(table, rows, partitions, base)

    def change(self, table: Table, rows: DataFrame, base: Version) -> None:
        """Upsert ``rows`` by key, or delete the key where ``deleted`` is true. Keys must be unique within ``rows``.

        Only ``rows`` are written. They are merged on read until ``fold_changes`` compacts them into the data files.
        """
        write_name = new_write_name(base)
        stored_df = self.with_partition(table, rows).selectExpr(
            *table.stored_fields, "deleted"
        )
        changes_df = stored_df.withColumn("change_no", lit(base.number).cast("bigint"))
        changes_df.hint("rebalance").write.parquet(
            f"{self._home(table).path}/{write_name}"
        )
        new_folders = (
            [] if self._read_changes(table, [write_name]).isEmpty() else [write_name]
        )
        self._publish(table, base, changes=base.changes + new_folders)

    def fold_changes(self, table: Table) -> None:
        """Compact pending changes by rewriting the old and new partitions of changed keys, avoiding merge-on-read."""
        base = self.version(table)
        if base.changes:
            changes_df = self._read_changes(table, base.changes).selectExpr(
                *table.stored_fields
            )
            superseded_df = filter_by_keys(
                self._read_files(table, base), changes_df, table.key
            )
            affected_partitions = self.partitions_of(
                table, superseded_df.unionByName(changes_df)
            )
            self._rewrite(
                table,
                self._read(table, base, affected_partitions),
                affected_partitions,
                base,
            )

    def partitions_of(self, table: Table, rows: DataFrame) -> set[str | None]:
        """Collect the distinct partition values of ``rows``: at most one per calendar day or shard."""
        partitions_df = (
            self.with_partition(table, rows)
            .select(col(table.partition.column).cast("string"))
            .distinct()
        )
        return {value for (value,) in partitions_df.collect()}

    def with_partition(self, table: Table, rows: DataFrame) -> DataFrame:
        """Derive the table's partition column and add it to ``rows`` if it is missing."""
        if table.partition is None or table.partition.column in rows.columns:
            return rows
        expr_builders = {
            Partition.FACILITY_SHARD: lambda: pmod(
                F.hash("facility_id"), lit(self._shards(table))
            ),
            Partition.EXTRACTED_DATE: lambda: utc_date("extracted_at"),
            Partition.EXTRACTED_MONTH: lambda: month_start(utc_date("extracted_at")),
        }
        return rows.withColumn(table.partition.column, expr_builders[table.partition]())

    def repack(self, table: Table) -> None:
        """Rewrite the table to compact the small files left by repeated appends. Its rows are unchanged."""
        base = self.version(table)
        self.replace(table, self.read_stored(table), base=base)

    def gather(self, table: Table, max_folders: int) -> None:
        """Compact partitions with more than ``max_folders`` directories. The commit is skipped on a write conflict."""
        base = self.version(table)
        folder_counts = Counter(map(_parse_partition_value, base.folders))
        folders_to_compact = {
            folder
            for folder in base.folders
            if folder_counts[_parse_partition_value(folder)] > max_folders
        }
        if folders_to_compact:
            unchanged_folders = [
                folder for folder in base.folders if folder not in folders_to_compact
            ]
            compacted_folders = self._write(
                table,
                self._read_files(table, Version(folders=sorted(folders_to_compact))),
                base,
            )
            with suppress(FileExistsError):
                self._publish(
                    table, base, folders=unchanged_folders + compacted_folders
                )

    def byte_size(self, table: Table) -> int:
        """Return the total size in bytes of the table's current files."""
        version = self.version(table)
        paths = [
            f"{self._home(table).path}/{folder}"
            for folder in version.folders + version.changes
        ]
        return sum(
            Folder(self.spark, path).byte_size() for path in paths + version.attached
        )

    def unused_folders(self, table: Table) -> list[str]:
        """List directories from old versions and failed writes. A retention job may delete them while no writer is active."""
        table_dir = self._home(table)
        version = self.version(table)
        current_folders = {*version.folders, *version.changes}
        folders = (
            folder
            for name in table_dir.writes()
            for folder in self._folders_of(table, name) or [name]
        )
        return [
            f"{table_dir.path}/{folder}"
            for folder in folders
            if folder not in current_folders
        ]

    def _home(self, table: Table) -> VersionedFolder:
        if table.name not in self._homes:
            self._homes[table.name] = VersionedFolder(
                self.spark, f"{self.path}/{table.name}"
            )
        return self._homes[table.name]

    def _shards(self, table: Table) -> int:
        return self.version(table).shards or self._facility_shards

    def _read(
        self, table: Table, version: Version, partitions: Partitions | None
    ) -> DataFrame:
        df = self._read_files(table, version, partitions)
        if not version.changes:
            return df
        changes_df = self._read_changes(table, version.changes)
        latest_df = get_latest_records(changes_df, table.key, ["change_no"]).filter(
            "NOT deleted"
        )
        if partitions is not None:
            latest_df = latest_df.filter(partition_filter(table, partitions))
        unchanged_df = df.join(changes_df, list(table.key), "left_anti")
        return unchanged_df.selectExpr(*table.stored_fields).union(
            latest_df.selectExpr(*table.stored_fields)
        )

    def _read_files(
        self, table: Table, version: Version, partitions: Partitions | None = None
    ) -> DataFrame:
        table_dir = self._home(table)
        folders = [
            folder
            for folder in version.folders
            if partitions is None or _parse_partition_value(folder) in partitions
        ]
        if folders:
            reader = self.spark.read.schema(_stored_schema(table)).option(
                "basePath", table_dir.path
            )
            df = reader.parquet(
                *(f"{table_dir.path}/{folder}" for folder in folders)
            ).selectExpr(*table.stored_fields)
        else:
            df = create_empty_df(self.spark, table)
        for path in version.attached:
            attached_df = self.with_partition(
                table, self.spark.read.schema(table.schema).parquet(path)
            )
            if partitions is not None:
                attached_df = attached_df.filter(partition_filter(table, partitions))
            df = df.unionByName(attached_df, allowMissingColumns=True)
        return df

    def _read_changes(self, table: Table, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{_stored_schema(table)}, deleted boolean, change_no bigint"
        )
        return reader.parquet(
            *(f"{self._home(table).path}/{folder}" for folder in folders)
        )

    def _rewrite(
        self, table: Table, rows: DataFrame, partitions: Partitions, base: Version
    ) -> None:
        if base.attached:
            raise ValueError(
                f"{table.name} has attached data, which can only be replaced as a whole"
            )
        unchanged_folders = [
            folder
            for folder in base.folders
            if _parse_partition_value(folder) not in partitions
        ]
        self._publish(
            table,
            base,
            folders=unchanged_folders + self._write(table, rows, base),
            changes=[],
        )

    def _publish(
        self, table: Table, base: Version, batch: Batch | None = None, **changes
    ) -> None:
        if batch:
            changes["last_batches"] = {**base.last_batches, batch.source: batch.number}
        table_dir = self._home(table)
        table_dir.publish(
            base,
            schema=" ".join(table.schema.split()),
            shards=self._shards(table),
            **changes,
        )
        if (current_version := table_dir.current()).in_catalog:
            define_view(self.spark, self.database, self.path, table, current_version)

    def _write(
        self, table: Table, rows: DataFrame, base: Version, grouped: bool = False
    ) -> list[str]:
        """Write sorted, evenly sized files and return their directories.

        Keyed tables are range-partitioned so that a lookup opens one file per partition. Range partitioning needs a
        sampling pass, which would reparse every payload of a log table, so log tables are only rebalanced.
        """
        partition_cols = [table.partition.column] if table.partition else []
        write_name = new_write_name(base)
        stored_df = self.with_partition(table, rows).selectExpr(*table.stored_fields)
        if table.key:
            stored_df = stored_df.repartitionByRange(*partition_cols, *table.cluster_by)
        elif not grouped:
            stored_df = stored_df.hint("rebalance", *partition_cols)
        sorted_df = stored_df.sortWithinPartitions(*partition_cols, *table.cluster_by)
        options = RAW_PARQUET if table in RAW_TABLES.values() else COMPACT_PARQUET
        sorted_df.write.options(**options).partitionBy(*partition_cols).parquet(
            f"{self._home(table).path}/{write_name}"
        )
        return self._folders_of(table, write_name)

    def _folders_of(self, table: Table, write_name: str) -> list[str]:
        if table.partition is None:
            return [write_name]
        names = Folder(self.spark, f"{self._home(table).path}/{write_name}").names()
        return [
            f"{write_name}/{name}"
            for name in names
            if name.startswith(f"{table.partition.column}=")
        ]


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create an empty DataFrame with the table's stored schema, using a plan that Catalyst optimizes away."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in table.stored_fields.items()
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def partition_filter(table: Table, partitions: Partitions) -> Column:
    """Build a partition pruning predicate that matches only the given partitions."""
    in_list = (
        ", ".join(f"'{value or NULL_PARTITION}'" for value in partitions) or "NULL"
    )
    return expr(
        f"coalesce(CAST({table.partition.column} AS string), '{NULL_PARTITION}') IN ({in_list})"
    )


def _stored_schema(table: Table) -> str:
    return ", ".join(map(" ".join, table.stored_fields.items()))


def _parse_partition_value(folder: str) -> str | None:
    value = folder.rpartition("=")[2]
    return None if value == NULL_PARTITION else value


def _is_batch_committed(version: Version, batch: Batch | None) -> bool:
    return (
        batch is not None and version.last_batches.get(batch.source, -1) >= batch.number
    )
