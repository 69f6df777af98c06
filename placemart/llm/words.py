"""Vectorised 64-bit hashing of the words and n-grams in a batch of texts.

Two distinct words or n-grams collide with a probability of about 1 in 10^19, which downstream operators tolerate.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from placemart.llm.arrays import RaggedArray, mix64, run_start_mask

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode each text as UTF-8, treating nulls as empty strings."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower_case: bool = True
) -> RaggedArray:
    """Split each text on the ASCII ``separators`` and return its word hashes. Null texts have no words.

    ``lower_case`` applies to ASCII letters only.
    """
    encoded_texts = encode_utf8(texts)
    joined = b" ".join([b"", *encoded_texts, b" " * 8]).translate(
        _build_translation_table(separators, lower_case)
    )
    in_word = np.frombuffer(joined, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded_texts)])
    return RaggedArray(
        _hash_spans(joined, starts, ends - starts), np.searchsorted(starts, text_starts)
    )


def iter_ngram_hashes(tokens: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes starting at each position, for n from 1 to ``order``. Callers handle text boundaries."""
    hashes = tokens
    yield hashes
    for offset in range(1, order):
        hashes = mix64(hashes)
        hashes[: max(len(tokens) - offset, 0)] += tokens[offset:]
        yield hashes


def ngrams(words: RaggedArray, width: int, short_as_one: bool = False) -> RaggedArray:
    """Return the hash of every n-gram of ``width`` words in each text, in order.

    Shorter texts produce no n-grams, or a single n-gram of all their words if ``short_as_one`` is set.
    """
    sizes = words.sizes
    full_text_hashes = np.zeros(len(sizes), np.uint64)
    for length, hashes in enumerate(iter_ngram_hashes(words.values, width), 1):
        full_text_hashes[sizes == length] = hashes[words.starts[sizes == length]]
    is_short = (sizes > 0) & (sizes < width) & short_as_one
    positions = RaggedArray.ranges(
        words.starts, np.maximum(sizes - width + 1, is_short)
    )
    ngram_hashes = hashes[positions.values]
    ngram_hashes[positions.starts[is_short]] = full_text_hashes[is_short]
    return RaggedArray(ngram_hashes, positions.offsets)


def sorted_sets(lists: RaggedArray) -> RaggedArray:
    """Return the distinct values of each list in ascending order."""
    values = lists.values.copy()
    for index in np.flatnonzero(lists.sizes > 1):
        values[lists.span(index)].sort()
    is_first_occurrence = run_start_mask(values)
    is_first_occurrence[lists.starts[lists.sizes > 0]] = True
    return RaggedArray(values, lists.offsets).only(is_first_occurrence)


@cache
def _build_translation_table(separators: bytes, lower_case: bool) -> bytes:
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans in eight-byte chunks. ``data`` must have eight bytes of padding after the last span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(
        (uint64_view[starts] & _BYTE_MASKS.take(lengths, mode="clip"))
        ^ (lengths.view(np.uint64) * _GOLDEN_RATIO)
    )
    long_spans = np.flatnonzero(lengths > 8)
    chunk_indices = RaggedArray.ranges(
        np.ones_like(long_spans), (lengths[long_spans] - 1) // 8
    )
    span_indices = chunk_indices.spread(long_spans)
    byte_offsets = chunk_indices.values * 8
    chunks = uint64_view[starts[span_indices] + byte_offsets] & _BYTE_MASKS.take(
        lengths[span_indices] - byte_offsets, mode="clip"
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(chunks ^ mix64(byte_offsets.view(np.uint64))), chunk_indices.starts
    )
    return hashes
