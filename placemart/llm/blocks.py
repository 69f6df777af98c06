"""Compute exact corpus-wide n-gram counts and join them back to the texts that contain those n-grams.

One row per n-gram would shuffle ten times the corpus size, and the full count table does not fit on an executor. Texts
are therefore stored as blocks of word IDs. Each block sends its distinct n-grams, sorted and packed, to the shards that
own their hashes. Each shard sums the counts it receives and responds with only the totals, in request order.
N-grams are pre-aggregated within each block, so frequent words, repeated passages and duplicate texts cause no skew.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, monotonically_increasing_id, shiftright

from placemart.llm.arrays import (
    SHARD_COUNTS_SCHEMA,
    RaggedArray,
    partition_counts_by_shard,
    merge_counts,
    pack_columns,
    run_start_mask,
    unpack_columns,
    unpack_counts,
)
from placemart.llm.frames import Store, column_ddl, iter_chunks, sanitize_utf8
from placemart.llm.routing import ShuffleHop, plan_hops
from placemart.llm.words import split_words
from placemart.operators.relational import union_all

# A block is flushed once its combined word and text count reaches this threshold.
BLOCK_TOKENS = 1_400_000
# Key width in bits. The spare bit lets callers carry a flag through a sort.
KEY_BITS = 63

_RESPONSE_SCHEMA = (
    "sender bigint, shard bigint, totals binary, types bigint, occurrences bigint"
)


class Block(NamedTuple):
    """A batch of lowercased, whitespace-tokenized texts, with a struct identifying each text's row."""

    rows: pa.StructArray
    words: RaggedArray


# Returns a block's distinct keys in ascending order and their counts within that block.
Counter = Callable[[Block], tuple[np.ndarray, np.ndarray]]


class CountedCorpus:
    """The ``text`` column of ``docs_df`` stored in blocks, with corpus-wide totals for each of the ``counters``."""

    def __init__(
        self, docs_df: DataFrame, row: Column, counters: Sequence[Counter], store: Store
    ):
        texts_df = docs_df.select(row.alias("row"), sanitize_utf8())
        self._row_type = column_ddl(texts_df, "row")
        rows_ddl = column_ddl(texts_df.select(array("row").alias("rows")), "rows")
        schema = f"{rows_ddl}, tokens bigint, vocabulary binary, numbers binary, sizes binary"
        blocks_df = texts_df.mapInArrow(
            partial(_split_into_blocks, BLOCK_TOKENS), schema
        )
        self._blocks = store(
            blocks_df.withColumn("block", monotonically_increasing_id())
        )

        hops = plan_hops(
            docs_df.sparkSession, self._blocks.agg(F.sum("tokens")).first()[0] or 0
        )
        # Run the counters sequentially so that only one counter's requests are on disk at a time.
        request_dfs = (
            self._blocks.mapInArrow(
                partial(_emit_count_requests, counter, hops[0]), SHARD_COUNTS_SCHEMA
            )
            for counter in counters
        )
        self._answers = [
            store(_answers(request_df, hops)) for request_df in request_dfs
        ]

    def size_of(self, counter: int) -> tuple[int, int]:
        """Return the number of keys with a positive total and the sum of all totals for the given counter index."""
        sums = self._answers[counter].agg(F.sum("types"), F.sum("occurrences")).first()
        return sums[0] or 0, sums[1] or 0

    def measure(
        self, func: Callable[[Block, list[np.ndarray]], dict], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block, returning one row per text with its ``row`` and the columns in ``schema``.

        ``func`` receives a block and, for each counter, the corpus-wide totals of the block's keys in key order.
        """
        counter_indices = range(len(self._answers))

        def measure_block(serialized: pa.Table, responses: pa.Table) -> pa.Table:
            block = deserialize_block(serialized, 0)
            totals = [
                _totals(responses.filter(pc.field("counter") == counter))
                for counter in counter_indices
            ]
            return pa.table({"row": block.rows, **func(block, totals)})

        responses_df = union_all(
            self._answers[counter].withColumn("counter", lit(counter))
            for counter in counter_indices
        )
        cogrouped = self._blocks.groupBy("block").cogroup(
            responses_df.groupBy("sender")
        )
        return cogrouped.applyInArrow(measure_block, f"{self._row_type}, {schema}")


def _split_into_blocks(
    block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts, token_count = [], 0
    for chunk in iter_chunks(batches):
        parts.append(
            Block(pa.concat_arrays([chunk["row"]]), split_words(chunk["text"]))
        )
        token_count += len(chunk) + len(parts[-1].words.values)
        if token_count >= block_tokens:
            yield serialize_block(parts, token_count)
            parts, token_count = [], 0
    if parts:
        yield serialize_block(parts, token_count)


def serialize_block(parts: list[Block], tokens: int) -> pa.RecordBatch:
    """Serialize ``parts`` as one row. Word IDs follow descending frequency, so most are small and compress well."""
    rows = pa.concat_arrays([part.rows for part in parts])
    words = RaggedArray.concatenate([part.words for part in parts])
    word_ids, vocabulary = pd.factorize(words.values, size_hint=len(words.values) // 4)
    frequency_order = np.argsort(-np.bincount(word_ids), kind="stable")
    return pa.record_batch(
        {
            "rows": pa.ListArray.from_arrays([0, len(rows)], rows),
            "tokens": [tokens],
            "vocabulary": [pack_columns(vocabulary[frequency_order])],
            "numbers": [pack_columns(np.argsort(frequency_order)[word_ids])],
            "sizes": [pack_columns(words.sizes)],
        }
    )


def deserialize_block(serialized: pa.Table | pa.RecordBatch, index: int) -> Block:
    """Reconstruct a block from a row produced by ``serialize_block``."""
    vocabulary, word_ids, sizes = (
        unpack_columns(serialized[name][index].as_py())[0]
        for name in ("vocabulary", "numbers", "sizes")
    )
    return Block(
        serialized["rows"][index].values,
        RaggedArray.of_sizes(vocabulary[word_ids.view(np.int64)], sizes),
    )


def _emit_count_requests(
    counter: Counter, hop: ShuffleHop, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, block_id in enumerate(batch["block"].to_pylist()):
            yield _build_shard_requests(
                block_id, hop, *counter(deserialize_block(batch, index))
            )


def _build_shard_requests(
    sender: int, hop: ShuffleHop, keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Range-partition the keys across shards so that the responses align with the sender's sorted keys."""
    return partition_counts_by_shard(
        sender, keys >> (KEY_BITS - hop.bits), keys, counts
    )


def _answers(requests: DataFrame, hops: Sequence[ShuffleHop]) -> DataFrame:
    """Resolve count requests. The last hop computes totals; earlier hops merge and forward each group's requests."""
    hop, *remaining_hops = hops
    if not remaining_hops:
        return requests.groupBy("shard").applyInArrow(
            lambda shard: _aggregate_requests(shard, None), _RESPONSE_SCHEMA
        )

    def forward_requests(group: pa.Table) -> pa.Table:
        return pa.table(
            _build_shard_requests(
                group["team"][0].as_py(),
                remaining_hops[0],
                *merge_counts(group["counts"]),
            )
        )

    grouped_requests = hop.by_team(requests)
    responses = _answers(
        grouped_requests.applyInArrow(forward_requests, SHARD_COUNTS_SCHEMA),
        remaining_hops,
    )
    responses = responses.withColumn(
        "coarse", shiftright("shard", remaining_hops[0].bits - hop.bits)
    ).groupBy("coarse", "sender")
    return grouped_requests.cogroup(responses).applyInArrow(
        _aggregate_requests, _RESPONSE_SCHEMA
    )


def _aggregate_requests(requests: pa.Table, told: pa.Table | None) -> pa.Table:
    """Return the totals for each request, using the next hop's responses (``told``) if provided.

    Only the first response carries the number of distinct keys with a nonzero total, so each key is counted once.
    """
    keys, counts = zip(
        *(unpack_counts(part.as_py()) for part in requests["counts"]), strict=True
    )
    keys = RaggedArray.of_sizes(np.concatenate(keys), [len(part) for part in keys])
    counts = np.concatenate(counts).view(np.int64)
    order = np.argsort(keys.values, kind="stable")
    is_run_start = run_start_mask(keys.values[order])
    sums = (
        np.add.reduceat(counts[order], np.flatnonzero(is_run_start))
        if told is None
        else _totals(told)
    )
    distinct_count = (
        np.count_nonzero(sums) if told is None else pc.sum(told["types"]).as_py()
    )
    totals = np.empty_like(counts)
    totals[order] = sums[np.cumsum(is_run_start) - 1]
    return pa.table(
        {
            "sender": requests["sender"],
            "shard": requests["shard"],
            "totals": [
                pack_columns(totals[keys.span(index)]) for index in range(len(requests))
            ],
            "types": [distinct_count, *[0] * (len(requests) - 1)],
            "occurrences": keys.sums(counts),
        }
    )


def _totals(responses: pa.Table) -> np.ndarray:
    parts = [
        unpack_columns(part.as_py())[0] for part in responses.sort_by("shard")["totals"]
    ]
    return np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)
