"""Count-based statistics that distinguish prose from lists, markup and repetitive text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placemart.llm.arrays import RaggedArray, find_sorted_indices, mix64, run_start_mask
from placemart.llm.words import WHITE_SPACE, encode_utf8

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
STATISTICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def text_statistics(texts: pa.Array, words: RaggedArray) -> dict:
    """Compute the ``STATISTICS_SCHEMA`` columns from texts and their words. All are 0 for null or empty text.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words covered by a ``REPEAT_WINDOW``-word window that occurs more than once in the text.
    """
    encoded_texts = encode_utf8(texts)
    return {
        "n_words": words.sizes,
        "word_chars": pc.utf8_length(texts).fill_null(0).to_numpy()
        - _count_bytes(encoded_texts, WHITE_SPACE),
        "n_symbols": _count_bytes(encoded_texts, SYMBOLS.encode()),
        "n_dup_lines": [_count_duplicate_lines(text) for text in encoded_texts],
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_bytes(texts: list[bytes], target_bytes: bytes) -> np.ndarray:
    return np.array(
        [len(text) - len(text.translate(None, target_bytes)) for text in texts]
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    """Count the words covered by repeated windows in each text.

    Word hashes are salted per text, so a window never matches one from another text or one spanning a text boundary.
    """
    window_hashes = words.values + words.spread(
        mix64(np.arange(len(words.sizes), dtype=np.uint64))
    )
    width = 1
    while step := min(width, REPEAT_WINDOW - width):
        window_hashes = mix64(window_hashes[:-step]) + window_hashes[step:]
        width = width + step
    sorted_hashes = np.sort(window_hashes)
    duplicate_hashes = sorted_hashes[~run_start_mask(sorted_hashes)]
    prefilter = np.zeros(2**16, bool)
    prefilter[duplicate_hashes.astype(np.uint16)] = True
    starts = np.flatnonzero(prefilter.take(window_hashes.astype(np.uint16)))
    starts = starts[find_sorted_indices(duplicate_hashes, window_hashes[starts]) >= 0]
    repeats = RaggedArray(starts, np.searchsorted(starts, words.offsets))
    return repeats.sums(
        np.minimum(np.diff(repeats.values, prepend=-REPEAT_WINDOW), REPEAT_WINDOW)
    )
