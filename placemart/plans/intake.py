"""Prepare paid runs by writing the validation report and each run's request items."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from placemart.operators.request_items import check_runs
from placemart.session import run_in_parallel, materialize
from placemart.sources.outputs import write_json


def validate_runs(runs: DataFrame, files: DataFrame, report_path: str) -> DataFrame:
    """Write and return the run validation report. Invalid runs are reported without raising an exception."""
    report = materialize(check_runs(runs, files))
    write_json(report, report_path)
    return report


def write_items(items: DataFrame, position_column: str, output_dir: str) -> DataFrame:
    """Write ``items.json`` and ``item_counts.json`` under ``output_dir``, and return the items.

    Items are globally sorted by ``run_id`` and ``position_column``, which keeps each run's items contiguous
    and in source file order without creating a file per run. Null fields are omitted.
    """
    items = materialize(items)
    item_counts = items.groupBy("run_id").agg(count("*").alias("item_count"))
    run_in_parallel(
        items.sparkSession,
        lambda: write_json(
            items.orderBy("run_id", position_column), f"{output_dir}/items.json"
        ),
        lambda: write_json(item_counts, f"{output_dir}/item_counts.json"),
    )
    return items
