"""Tests for lossless sequence packing and best-fit placement of synthetic segments."""

import random
import sys
from collections import defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from placemart.llm import packing, tokenization
from placemart.llm.packing import (
    BestFitPacker,
    PackingConfig,
    DocumentSegment,
    assemble_sequences,
    pack_documents,
)
from placemart.llm.tokenization import ID_BYTES, Encoder, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)

END_ID, PAD_ID = 2, 7
TEXT_FRAGMENTS = [
    *" \t\n\v\f\r\x1c\x85\xa0\N{COMBINING ACUTE ACCENT}'sΣİÉßµª.,!1",
    "<|endoftext|>",
    "word",
    "Word",
]


def make_pieces(lengths: list[int]) -> list[DocumentSegment]:
    return [
        DocumentSegment(doc_id, length, 0, memoryview(bytes(length * ID_BYTES)))
        for doc_id, length in enumerate(lengths)
    ]


def get_piece_lengths(windows) -> list[list[int]]:
    return [[piece.length for piece in window] for window in windows]


def as_list(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizers(request):
    path = tokenizer_file(request.param)
    return Encoder(path, END_ID), Tokenizer.from_file(str(path))


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizers, texts):
    encoder, tokenizer = tokenizers
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID]
        for text in texts
    ]
    with mock.patch.object(tokenization, "_REMEMBERED_WORDS", 1000):
        assert list(map(as_list, encoder.encode(pa.array(texts)))) == expected


def test_packer_uses_best_fit_and_evicts_fullest_window_first():
    packer = BestFitPacker(PackingConfig(length=10, open_windows=2, max_padding=10))
    assert get_piece_lengths(packer.place(make_pieces([5, 7, 2, 6, 4]))) == [
        [7, 2],
        [6, 4],
    ]
    assert get_piece_lengths(packer.leftovers()) == [[5]]


def test_window_exceeding_max_padding_is_filled_before_eviction():
    packer = BestFitPacker(PackingConfig(length=10, open_windows=1, max_padding=1))
    assert get_piece_lengths(packer.place(make_pieces([9, 6, 7, 21]))) == [
        [9],
        [6, 4],
        [10],
        [10],
    ]
    assert get_piece_lengths(packer.leftovers()) == [[3, 1]]


@settings(deadline=None)
@given(st.lists(st.integers(1, 70)), st.integers(1, 5), st.integers(0, 32))
def test_open_windows_are_bounded_and_only_last_window_may_exceed_max_padding(
    lengths, open_windows, max_padding
):
    packer, windows = BestFitPacker(PackingConfig(32, open_windows, max_padding)), []
    for piece in make_pieces(lengths):
        windows += packer.place([piece])
        assert len(packer.leftovers()) <= open_windows
    window_sizes = [
        sum(piece_lengths)
        for piece_lengths in get_piece_lengths([*windows, *packer.drain()])
    ]
    assert sum(window_sizes) == sum(lengths) and all(
        0 < size <= 32 for size in window_sizes
    )
    assert all(size >= 32 - max_padding for size in window_sizes[:-1])


def test_record_batch_conversion_does_not_leak_token_buffers():
    ids = bytes(40)
    initial_refcount = sys.getrefcount(ids)
    packing._to_record_batch(
        [[DocumentSegment(1, 10, 0, memoryview(ids))]],
        iter([0]),
        pa.schema({"ids": pa.binary()}),
    )
    assert sys.getrefcount(ids) == initial_refcount


def test_documents_round_trip_through_packed_sequences(spark):
    path = tokenizer_file("word_bpe_49k.json")
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, rng.randint(1, 150)) for seed in range(200)),
        generate_text(0, 20_000),
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, [*enumerate(texts), (None, "no id")], partitions=16)
    )
    pieces = pack_documents(
        docs,
        Encoder(path, END_ID),
        PackingConfig(length=256, open_windows=2, max_padding=4),
    ).cache()
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces, PAD_ID, 256).collect()
    }

    restored_ids = defaultdict(list)
    positions_by_sequence = defaultdict(list)
    for piece in pieces.orderBy("start").collect():
        assert piece.start == len(restored_ids[piece.doc_id, piece.doc_tokens])
        ids = as_list(sequences[piece.sequence_id].ids)[
            piece.offset : piece.offset + piece.length
        ]
        restored_ids[piece.doc_id, piece.doc_tokens] += ids
        positions_by_sequence[piece.sequence_id] += range(
            piece.offset, piece.offset + piece.length
        )
    tokenizer = Tokenizer.from_file(str(path))
    expected = {
        doc_id: [*tokenizer.encode(text or "").ids, END_ID]
        for doc_id, text in [*enumerate(texts), (None, "no id")]
    }
    assert restored_ids == {(doc_id, len(ids)): ids for doc_id, ids in expected.items()}
    for sequence_id, row in sequences.items():
        assert sorted(positions_by_sequence[sequence_id]) == list(range(row.n_tokens))
        assert as_list(row.ids)[row.n_tokens :] == [PAD_ID] * (256 - row.n_tokens) * (
            row.n_tokens.bit_count() > 1
        )
    assert sum(row.n_tokens < 252 for row in sequences.values()) <= 2


def test_keeps_duplicate_rows_and_skips_padding_for_power_of_two_length(spark):
    pieces = pack_documents(
        create_documents_df(spark, [(1, "a")] * 2),
        Encoder(tokenizer_file("word_bpe_49k.json"), END_ID),
    )
    (sequence,) = assemble_sequences(pieces, PAD_ID).collect()
    assert (sequence.offsets, as_list(sequence.ids)[1::2]) == ([0, 2], [END_ID, END_ID])
