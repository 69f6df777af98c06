"""Raw layer maintenance: compaction, quarantine of unparseable payloads, and daily sketches."""

import dataclasses

from pyspark.sql import DataFrame

from placemart.operators import coverage, monitoring, sketches
from placemart.operators.relational import union_all
from placemart.session import run_in_parallel, materialize
from placemart.sources.warehouse import Warehouse
from placemart.tables import DROPPED_ELEMENTS, RAW_TABLES, UNPARSED_PAYLOADS, Table


def compact_raw(warehouse: Warehouse, table: Table) -> DataFrame:
    """Rewrite a raw table to remove duplicates caused by replays and retries. The marts are unaffected.

    Returns one row per retained load, with the number of original loads it represents.
    """
    dedup_columns_ddl = (
        "text_sha256 string, load_count bigint, first_loaded_at timestamp"
    )
    compacted_table = dataclasses.replace(
        table, bookkeeping=f"{table.bookkeeping}, {dedup_columns_ddl}"
    )
    base_version = warehouse.version(table)
    warehouse.replace(
        compacted_table,
        monitoring.deduplicate_loads(warehouse.read_stored(table)),
        base=base_version,
    )
    deduplicated_loads = warehouse.read_stored(compacted_table)
    return deduplicated_loads.select(
        *monitoring.LOAD_KEYS, "load_count", "first_loaded_at", "loaded_at"
    )


def audit_payload_coverage(warehouse: Warehouse) -> DataFrame:
    """Quarantine the payloads and elements dropped by staging, with reasons, and return daily counts of all outcomes."""
    traces = (
        coverage.trace_payloads(warehouse.read(table), kind)
        for kind, table in RAW_TABLES.items()
    )
    trace = materialize(union_all(traces))
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.replace(
            UNPARSED_PAYLOADS, coverage.get_unparsed_payloads(trace)
        ),
        lambda: warehouse.replace(
            DROPPED_ELEMENTS, coverage.get_dropped_elements(trace)
        ),
    )
    return coverage.compute_daily_coverage(trace)


def update_daily_sketches(warehouse: Warehouse, staged_reviews: DataFrame) -> DataFrame:
    """Upsert the sketches for the dates in ``staged_reviews``, and estimate distinct counts from all stored sketches.

    Pass all rows for a date in one call. A daily job only needs to read one day of staged data and the small sketch table.
    """
    table = sketches.DAILY_SKETCHES
    warehouse.create(table)
    new_sketches = materialize(sketches.build_daily_sketches(staged_reviews))
    base_version = warehouse.version(table)
    unchanged_sketches = warehouse.read(table).join(
        new_sketches, "extracted_date", "left_anti"
    )
    warehouse.replace(
        table, new_sketches.unionByName(unchanged_sketches), base=base_version
    )
    return sketches.estimate_distinct_counts(warehouse.read(table))
