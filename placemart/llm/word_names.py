"""Assign a compact ID and a primary language to each word that occurs more than once in a language's training texts.

Word blocks send their per-language counts to shards partitioned by word hash, as they do with n-grams. A single
occurrence is not enough to determine a word's language, so such words get neither an ID nor a language.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from placemart.llm.arrays import (
    SHARD_COUNTS_SCHEMA,
    RaggedArray,
    distinct_hashes,
    argsort_hashes,
    pack_columns,
    run_start_mask,
    unpack_columns,
    unpack_counts,
)
from placemart.llm.routing import ShuffleHop, ShuffleWave
from placemart.llm.tallies import exchange, build_count_requests

# ID 0 means unassigned; the other IDs below this one are reserved for the caller.
FIRST_WORD_ID = 2
_WORD_IDS_SCHEMA = "sender bigint, shard bigint, names binary, languages binary"


def assign_word_ids(
    blocks: DataFrame, hops: Sequence[ShuffleHop], num_waves: int
) -> Iterator[DataFrame]:
    """Yield each block's word IDs and primary languages, keyed by ``sender``, as one DataFrame per wave of shards."""
    for wave_index in range(num_waves):
        requests = blocks.mapInArrow(
            partial(_count_words, ShuffleWave(hops[0], wave_index, num_waves)),
            SHARD_COUNTS_SCHEMA,
        )
        yield exchange(
            requests,
            hops,
            _merge_word_counts,
            partial(_build_word_id_responses, hops[-1]),
            _WORD_IDS_SCHEMA,
        )


def decode_word_ids(responses: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a sender's word IDs and primary languages as unsigned arrays in hash order. Both are 0 if unassigned."""
    word_ids = [np.zeros(0, np.uint64)]
    primary_languages = [np.zeros(0, np.uint64)]
    for response in responses.sort_by("shard").to_pylist():
        shard_word_ids, language_indices = unpack_columns(response["names"])
        word_ids.append(shard_word_ids)
        primary_languages.append(
            unpack_columns(response["languages"])[0].take(
                language_indices.view(np.int64)
            )
        )
    return np.concatenate(word_ids), np.concatenate(primary_languages)


def load_indexed_words(
    blocks: pa.Table | pa.RecordBatch, index: int
) -> tuple[np.ndarray, RaggedArray]:
    """Return a block's vocabulary hashes and its texts as indices into that vocabulary."""
    vocabulary, word_indices, sizes = (
        unpack_columns(blocks[name][index].as_py())[0]
        for name in ("vocabulary", "numbers", "sizes")
    )
    return vocabulary, RaggedArray.of_sizes(word_indices.view(np.int64), sizes)


def _count_words(
    wave: ShuffleWave, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each block's word counts per language. Words absent from its training texts get one entry with count 0."""
    for batch in batches:
        for index, block_id in enumerate(batch["block"].to_pylist()):
            rows, (vocabulary, words) = batch["rows"][index].values, load_indexed_words(
                batch, index
            )
            languages, is_training = (
                rows.field(name).to_numpy(zero_copy_only=False)
                for name in ("language", "learned")
            )
            wave_word_indices = wave.places(vocabulary)
            entries = []
            is_unseen = np.ones(len(wave_word_indices), bool)
            for language in np.unique(languages[is_training]):
                text_indices = np.flatnonzero(is_training & (languages == language))
                occurrences = np.concatenate(
                    [words.values[span] for span in map(words.span, text_indices)]
                )
                counts = np.bincount(occurrences, minlength=len(vocabulary)).take(
                    wave_word_indices
                )
                seen_indices = np.flatnonzero(counts)
                entries.append(
                    np.broadcast_arrays(
                        wave_word_indices[seen_indices], language, counts[seen_indices]
                    )
                )
                is_unseen[seen_indices] = False
            entries = np.hstack(
                [*entries, np.broadcast_arrays(wave_word_indices[is_unseen], 0, 0)]
            )
            word_indices, word_languages, counts = entries.take(
                argsort_hashes(vocabulary.take(entries[0])), axis=1
            )
            yield build_count_requests(
                block_id,
                wave.hop,
                vocabulary.take(word_indices),
                word_languages.view(np.uint64),
                counts,
            )


def _open(
    parts: Iterable[pa.BinaryScalar],
) -> tuple[np.ndarray, RaggedArray, pd.DataFrame]:
    """Return sorted distinct word hashes, each part's indices into them, and total ``n`` by ``place`` and ``language``."""
    hashes, languages, counts = zip(
        *(unpack_counts(part.as_py()) for part in parts), strict=True
    )
    vocabulary, word_indices = distinct_hashes(np.concatenate(hashes))
    languages, counts = (
        np.concatenate(column).view(np.int64) for column in (languages, counts)
    )
    entries = pd.DataFrame(
        {"place": word_indices, "language": languages, "n": counts}, copy=False
    )
    totals = entries.groupby(["place", "language"], as_index=False).sum()
    return (
        vocabulary,
        RaggedArray.of_sizes(word_indices, [len(part) for part in hashes]),
        totals,
    )


def _merge_word_counts(parts: Iterable[pa.BinaryScalar]) -> list[np.ndarray]:
    vocabulary, _, totals = _open(parts)
    return [
        vocabulary[totals["place"]],
        totals["language"].to_numpy().view(np.uint64),
        totals["n"].to_numpy(),
    ]


def _build_word_id_responses(
    last: ShuffleHop, parts: pa.Table, told: pa.Table | None
) -> pa.Table:
    """Build a response with the word IDs and primary languages that each sender requested.

    IDs are interleaved across shards to keep them dense. Ties for primary language go to the largest language key.
    """
    vocabulary, requested_words, totals = _open(parts["counts"])
    if told is None:
        top_counts = (
            totals[totals["n"] > 1]
            .sort_values(["place", "n", "language"])
            .drop_duplicates("place", keep="last")
        )
        word_ids, primary_languages = np.zeros((2, len(vocabulary)), np.uint64)
        word_ids[top_counts["place"]] = (
            (np.arange(len(top_counts)) << last.bits)
            + parts["shard"][0].as_py()
            + FIRST_WORD_ID
        )
        primary_languages[top_counts["place"]] = (
            top_counts["language"].to_numpy().view(np.uint64)
        )
    else:
        word_ids, primary_languages = decode_word_ids(told)
    packed = {"names": [], "languages": []}
    for span in map(requested_words.span, range(len(parts))):
        word_indices = requested_words.values[span].compress(
            run_start_mask(requested_words.values[span])
        )
        language_indices, language_keys = pd.factorize(
            primary_languages.take(word_indices), size_hint=16
        )
        packed["names"].append(
            pack_columns(word_ids.take(word_indices), language_indices)
        )
        packed["languages"].append(pack_columns(language_keys))
    return pa.table({"sender": parts["sender"], "shard": parts["shard"], **packed})
