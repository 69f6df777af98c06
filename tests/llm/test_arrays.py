"""Tests for the NumPy array utilities against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from placemart.llm.arrays import (
    RaggedArray,
    partition_counts_by_shard,
    argsort_hashes,
    pack_columns,
    pack_small_ints,
    unpack_columns,
    unpack_counts,
    unpack_small_ints,
)
from placemart.llm.frames import iter_chunk_slices
from placemart.llm.routing import (
    FAN_OUT_BITS,
    SHARD_ENTRIES,
    ShuffleHop,
    ShuffleWave,
    plan_hops,
)
from placemart.llm.text_statistics import text_statistics
from placemart.llm.words import NOT_ALPHANUMERIC, ngrams, sorted_sets, split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    tokenize_alphanumeric,
    ascii_lower,
    make_ngrams,
    tokenize_whitespace,
)

PARTS = [
    "a",
    "A",
    "é",
    "É",
    "\0",
    "abcdefgh",
    "abcdefghi",
    " ",
    "\n",
    "\t",
    "\x1f",
    "\u00a0",
    "#",
    "|",
    "1",
    "😀",
    "a b " * 5,
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(PARTS), max_size=30).map("".join),
    min_size=1,
    max_size=6,
)
no_deadline = settings(deadline=None)


def lists(ragged: RaggedArray) -> list[list[int]]:
    return [
        ragged.values[ragged.span(index)].tolist() for index in range(len(ragged.sizes))
    ]


def assert_one_to_one(hashed: RaggedArray, expected: list[list]) -> None:
    assert hashed.sizes.tolist() == [len(items) for items in expected]
    pairs = set(
        zip(
            hashed.values.tolist(),
            (item for items in expected for item in items),
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len({value for value, _ in pairs})
        == len({item for _, item in pairs})
    )


def reference_statistics(text: str | None) -> list[int]:
    words = tokenize_whitespace(text)
    lines = [line for line in (text or "").split("\n") if tokenize_whitespace(line)]
    starts_by_ngram = {}
    for start, ngram in enumerate(make_ngrams(words, 8)):
        starts_by_ngram.setdefault(ngram, []).append(start)
    repeated_positions = {
        start + offset
        for starts in starts_by_ngram.values()
        if len(starts) > 1
        for start in starts
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


@no_deadline
@given(TEXTS)
def test_words_map_one_to_one_to_hashes(texts):
    column = pa.array(texts, pa.string())
    assert_one_to_one(
        split_words(column, lower_case=False),
        [tokenize_whitespace(text) for text in texts],
    )
    assert_one_to_one(
        split_words(column), [tokenize_whitespace(ascii_lower(text)) for text in texts]
    )
    assert_one_to_one(
        split_words(column, NOT_ALPHANUMERIC),
        [tokenize_alphanumeric(text) for text in texts],
    )


def test_long_word_hashes_depend_on_all_bytes_and_chunk_order():
    texts = [
        *EDGE_CASE_TEXTS,
        "aaaaaaaabbbbbbbbcccccccc aaaaaaaaccccccccbbbbbbbb bbbbbbbbaaaaaaaacccccccc",
    ]
    assert_one_to_one(
        split_words(pa.array(texts), lower_case=False),
        [tokenize_whitespace(text) for text in texts],
    )


@no_deadline
@given(TEXTS, st.integers(1, 6), st.booleans())
def test_ngrams_do_not_cross_document_boundaries(texts, width, keep_short_texts):
    tokenized_texts = [tokenize_whitespace(ascii_lower(text)) for text in texts]
    expected = [
        make_ngrams(words, width) or [tuple(words)] * (keep_short_texts and bool(words))
        for words in tokenized_texts
    ]
    hashed = ngrams(split_words(pa.array(texts, pa.string())), width, keep_short_texts)
    assert_one_to_one(hashed, expected)
    assert lists(sorted_sets(hashed)) == [
        sorted(set(doc_hashes)) for doc_hashes in lists(hashed)
    ]


@no_deadline
@given(TEXTS | st.just(EDGE_CASE_TEXTS))
def test_text_statistics_match_reference(texts):
    column = pa.array(texts, pa.string())
    stats = text_statistics(column, split_words(column, lower_case=False))
    assert np.column_stack(list(stats.values())).tolist() == [
        reference_statistics(text) for text in texts
    ]


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 2**64 - 1), st.integers(0, 300))))
def test_pack_columns_round_trip(rows):
    columns = np.array(rows, np.uint64).reshape(-1, 2).T
    assert np.array_equal(unpack_columns(pack_columns(*columns)), columns)


@no_deadline
@given(st.dictionaries(st.integers(0, 2**64 - 1), st.integers(0, 2**40)))
def test_partitioning_by_shard_preserves_counts(counts):
    keys, values = np.array(sorted(counts.items()), np.uint64).reshape(-1, 2).T
    received = {}
    for partition in partition_counts_by_shard(7, keys % 3, keys, values).to_pylist():
        shard_keys, shard_values = unpack_counts(partition["counts"])
        assert partition["sender"] == 7 and (shard_keys % 3 == partition["shard"]).all()
        received |= zip(shard_keys.tolist(), shard_values.tolist(), strict=True)
    assert received == counts


def test_every_hop_has_bounded_group_size_and_fan_out(spark):
    for num_entries in (0, 10**6, 10**9, 10**12, 10**14):
        hops = plan_hops(spark, num_entries)
        assert hops[-1].teams == 1 and all(
            num_entries / 2**hop.bits / hop.teams <= SHARD_ENTRIES for hop in hops
        )
        assert all(
            0 < step <= FAN_OUT_BITS
            for step in np.diff([0, *(hop.bits for hop in hops)])
        )
    assert len(hops) == 3


def test_shuffle_waves_partition_hashes_and_decrease_in_size():
    hashes = np.array([*range(0, 2**64, 2**54), 2**64 - 1], np.uint64)
    for bits in (1, 2, 7):
        waves = [
            ShuffleWave(ShuffleHop(bits, 1), wave_index, 4).places(hashes)
            for wave_index in range(4)
        ]
        assert sorted(np.concatenate(waves)) == [*range(len(hashes))]
    assert len(waves[0]) > len(waves[1]) > len(waves[2]) > len(waves[3]) > 0


def test_chunk_slices_cover_all_texts_without_splitting_them():
    texts = pa.array(["a" * 30, None, "b" * 3, "c" * 3, "", "d" * 9, "e"])
    assert [
        texts[chunk_slice].to_pylist() for chunk_slice in iter_chunk_slices(texts, 10)
    ] == [
        ["a" * 30],
        [None, "bbb", "ccc", "", "d" * 9],
        ["e"],
    ]
    assert not list(iter_chunk_slices(texts[:0]))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 3) | st.integers(0, 2**63 - 1), min_size=6, max_size=6)
    ),
    st.integers(1, 6),
)
def test_pack_small_ints_round_trip(rows, num_columns):
    columns = np.array(rows, np.int64).reshape(-1, 6).T[:num_columns]
    assert [
        column.tolist() for column in unpack_small_ints(pack_small_ints(*columns))
    ] == columns.tolist()


@settings(deadline=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_argsort_hashes_is_stable_and_respects_low_bits(hashes):
    assert argsort_hashes(np.array(hashes, np.uint64)).tolist() == sorted(
        range(len(hashes)), key=hashes.__getitem__
    )
