"""Register warehouse tables in the Spark catalog, for sessions and dashboards that do not use this library.

Each table is exposed as a permanent view in plain SQL over its current directories. Replacing a view is atomic, so
readers see the table either before or after a write, just as they do when reading from the warehouse directly.
"""

from collections import defaultdict

from pyspark.sql import SparkSession

from placemart.sources.filesystem import Folder
from placemart.sources.versions import Version
from placemart.tables import NULL_PARTITION, Table


def define_view(
    spark: SparkSession,
    database: str,
    database_path: str,
    table: Table,
    version: Version,
) -> None:
    """Create or replace the view ``database.table`` over the declared columns of ``version``."""
    location = Folder(spark, database_path).uri()
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_sql_literal(location)}"
    )
    view_query = _build_view_query(table, f"{location}/{table.name}", version)
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{table.name}` AS {view_query}")


def _build_view_query(table: Table, table_path: str, version: Version) -> str:
    column_types = {name: table.stored_fields[name] for name in table.columns}
    select_list = ", ".join(
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in column_types.items()
    )
    null_cols = ", ".join(f"NULL AS {name}" for name in column_types)
    sources = [
        *map(_parquet_relation, version.attached),
        *_current_partition_queries(table, table_path, version),
    ]
    base_query = " UNION ALL ".join(
        f"SELECT {select_list} FROM {source}"
        for source in sources or [f"(SELECT {null_cols}) WHERE false"]
    )
    if not version.changes:
        return base_query
    key_cols = ", ".join(table.key)
    changes_query = " UNION ALL ".join(
        f"SELECT * FROM {_parquet_relation(f'{table_path}/{change_dir}')}"
        for change_dir in version.changes
    )
    return f"""
        WITH changes AS ({changes_query})
        SELECT {select_list} FROM ({base_query}) LEFT ANTI JOIN changes USING ({key_cols})
        UNION ALL
        SELECT {select_list}
        FROM (SELECT *, row_number() OVER (PARTITION BY {key_cols} ORDER BY change_no DESC) AS age FROM changes)
        WHERE age = 1 AND NOT deleted"""


def _current_partition_queries(
    table: Table, table_path: str, version: Version
) -> list[str]:
    """Return a SQL source for each write directory, excluding partitions overwritten by later writes."""
    if table.partition is None:
        return [
            _parquet_relation(f"{table_path}/{write_dir}")
            for write_dir in version.folders
        ]
    partitions_by_write = defaultdict(list)
    for partition_dir in version.folders:
        partitions_by_write[partition_dir.partition("/")[0]].append(
            _sql_literal(partition_dir.rpartition("=")[2])
        )
    partition_expr = (
        f"coalesce(CAST({table.partition.column} AS string), '{NULL_PARTITION}')"
    )
    return [
        f"{_parquet_relation(f'{table_path}/{write_dir}')} WHERE {partition_expr} IN ({', '.join(values)})"
        for write_dir, values in partitions_by_write.items()
    ]


def _parquet_relation(path: str) -> str:
    return f"parquet.`{path.replace('`', '``')}`"


def _sql_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
