"""Compute exact corpus-wide totals of several counts per key and return them to every sender of that key.

Exactly one sender per key is also flagged as first, so that downstream aggregations can count the key only once.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from placemart.llm.arrays import (
    SHARD_COUNTS_SCHEMA,
    RaggedArray,
    partition_counts_by_shard,
    argsort_with_run_starts,
    merge_counts,
    narrowed,
    pack_small_ints,
    assign_run_ids,
    unpack_counts,
    unpack_small_ints,
)
from placemart.llm.routing import ShuffleHop, ShuffleWave

_TOTALS_SCHEMA = "sender bigint, shard bigint, totals binary"


def build_count_requests(
    sender: int, hop: ShuffleHop, sorted_hashes: np.ndarray, *counts: np.ndarray
) -> pa.RecordBatch:
    """Build ``SHARD_COUNTS_SCHEMA`` rows. Shards cover hash ranges, so responses align with the sender's keys."""
    return partition_counts_by_shard(
        sender, sorted_hashes >> (64 - hop.bits), sorted_hashes, *counts
    )


def exchange(
    parts: DataFrame,
    hops: Sequence[ShuffleHop],
    merge: Callable,
    respond: Callable,
    schema: str,
) -> DataFrame:
    """Return one response per request in ``parts``. Intermediate hops merge and forward each sender group's requests.

    ``merge`` combines a group's packed counts into one table. ``respond`` takes a shard's requests and the next hop's
    responses (None at the last hop), and returns ``schema`` rows with each request's ``sender`` and ``shard``.
    """
    hop, *next_hops = hops
    if not next_hops:
        return parts.groupBy("shard").applyInArrow(
            lambda shard: respond(shard, None), schema
        )

    def forward_requests(group: pa.Table) -> pa.Table:
        return pa.table(
            build_count_requests(
                group["team"][0].as_py(), next_hops[0], *merge(group["counts"])
            )
        )

    sender_groups = hop.by_team(parts)
    responses = exchange(
        sender_groups.applyInArrow(forward_requests, SHARD_COUNTS_SCHEMA),
        next_hops,
        merge,
        respond,
        schema,
    )
    responses = responses.withColumn(
        "coarse", shiftright("shard", next_hops[0].bits - hop.bits)
    ).groupBy("coarse", "sender")
    return sender_groups.cogroup(responses).applyInArrow(
        lambda group, results: respond(group, results), schema
    )


def aggregate_counts(parts: DataFrame, hops: Sequence[ShuffleHop]) -> DataFrame:
    """Return one row per request in ``parts``, with its keys' counts summed across all requests."""
    return exchange(parts, hops, merge_counts, _build_responses, _TOTALS_SCHEMA)


def aggregate_counts_in_waves(
    parts: Callable[[ShuffleWave], DataFrame],
    hops: Sequence[ShuffleHop],
    num_waves: int,
) -> Iterator[DataFrame]:
    """Yield aggregated counts for one wave of shards at a time.

    Materialising a wave releases its shuffle files. Requests are built lazily, so they are never all on disk at once.
    """
    return (
        aggregate_counts(parts(ShuffleWave(hops[0], i, num_waves)), hops)
        for i in range(num_waves)
    )


def unpack_responses(responses: pa.Table) -> list[np.ndarray]:
    """Unpack one sender's responses into arrays in key order: the first-sender flags, then the totals of each count."""
    columns = zip(
        *(
            unpack_small_ints(packed.as_py())
            for packed in responses.sort_by("shard")["totals"]
        ),
        strict=True
    )
    return [np.concatenate(column) for column in columns]


def _build_responses(parts: pa.Table, told: pa.Table | None) -> pa.Table:
    """Build one response per request. Each key's lowest sender ID is flagged as first, so retries are deterministic."""
    parts = parts.sort_by("sender")
    keys, *counts = zip(
        *(unpack_counts(packed.as_py(), narrow=True) for packed in parts["counts"]),
        strict=True
    )
    keys = RaggedArray.of_sizes(
        np.concatenate(keys), [len(request_keys) for request_keys in keys]
    )
    order, is_first = argsort_with_run_starts(keys.values)
    columns = (
        _sum_entry_counts(order, is_first, map(np.concatenate, counts))
        if told is None
        else _propagate_totals(order, is_first, told)
    )
    columns[0][order.compress(~is_first)] = 0
    totals = [
        pack_small_ints(*(column[span] for column in columns))
        for span in map(keys.span, range(len(parts)))
    ]
    return pa.table(
        {"sender": parts["sender"], "shard": parts["shard"], "totals": totals}
    )


def _sum_entry_counts(
    order: np.ndarray, is_first: np.ndarray, counts: Iterable[np.ndarray]
) -> list[np.ndarray]:
    """Return a flag column of ones, followed by each entry's per-key totals. Keys that occur once skip aggregation."""
    columns = [np.ones(len(order), np.uint8)]
    is_duplicate = ~(is_first & np.roll(is_first, -1))
    indices = order.compress(is_duplicate)
    is_first = is_first.compress(is_duplicate)
    run_ids = np.cumsum(is_first) - 1
    run_ends = np.flatnonzero(np.roll(is_first, -1))
    for column in counts:
        sums = narrowed(
            np.diff(
                np.cumsum(column.take(indices), dtype=np.int64).take(run_ends),
                prepend=0,
            )
        )
        columns.append(column.astype(np.result_type(column, sums)))
        columns[-1][indices] = sums.take(run_ids)
    return columns


def _propagate_totals(
    order: np.ndarray, is_first: np.ndarray, told: pa.Table
) -> list[np.ndarray]:
    """Map the next hop's per-key responses in ``told`` back to the original entries."""
    run_ids = assign_run_ids(order, is_first)
    return [column.take(run_ids) for column in unpack_responses(told)]
