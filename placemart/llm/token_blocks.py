"""Compact token blocks for language models, with boundary padding and a language tag on each token.

Vocabulary hashes take up half of a word block. To save space, words that repeat in the corpus are stored as compact
word IDs, and only the remaining words keep their hashes.
"""

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from placemart.llm.arrays import (
    RaggedArray,
    argsort_hashes,
    mix64,
    narrowed,
    pack_columns,
    unpack_columns,
)
from placemart.llm.quotations import assign_word_languages
from placemart.llm.word_names import FIRST_WORD_ID, load_indexed_words, decode_word_ids

# Word ID of the token used for start padding and as the end-of-text marker.
_BOUNDARY_TOKEN = FIRST_WORD_ID - 1
# Word hashes are already well mixed, so a polynomial hash with an odd base is enough to distinguish n-grams.
_RADIX = 0x94D049BB133111EB
_TOKENS_SCHEMA = "languages binary, vocabulary binary, numbers binary, sizes binary"


class Vocabulary:
    """A block's ``vocabulary``, with one hash per (word, language) pair, loaded without decoding the texts."""

    def __init__(self, blocks: pa.Table | pa.RecordBatch, index: int):
        (self.language_keys,) = unpack_columns(blocks["languages"][index].as_py())
        deltas, languages = unpack_columns(blocks["vocabulary"][index].as_py())
        self.vocabulary_languages = languages.view(np.int64)
        self.vocabulary = mix64(
            mix64(np.cumsum(deltas))
            ^ self.language_keys.take(self.vocabulary_languages)
        )


class TokenBlock(Vocabulary):
    """A block's boundary-padded texts, followed by copies of those with quotations, tagged with the quoted languages.

    ``numbers`` holds each token's index into ``vocabulary``.
    """

    def __init__(self, blocks: pa.Table | pa.RecordBatch, index: int, order: int):
        super().__init__(blocks, index)
        self.rows = blocks["rows"][index].values
        self._order = order
        self.numbers = unpack_columns(blocks["numbers"][index].as_py())[0].view(
            np.int64
        )
        sizes, has_quotation = unpack_columns(blocks["sizes"][index].as_py())
        self.quoting = has_quotation.astype(bool)
        self._texts = np.append(np.arange(len(sizes)), np.flatnonzero(has_quotation))
        self.sizes = sizes.view(np.int64)[self._texts]
        self._padded = RaggedArray.of_sizes(self.numbers, self.sizes + order)

    @cached_property
    def languages(self) -> np.ndarray:
        """The index of each token's language in ``language_keys``."""
        return narrowed(self.vocabulary_languages).take(self.numbers)

    @cached_property
    def predicted(self) -> np.ndarray:
        """A mask of all tokens except start padding."""
        mask = np.ones(len(self.numbers), bool)
        mask[self._padded.starts[:, None] + np.arange(self._order - 1)] = False
        return mask

    def counted(self) -> np.ndarray:
        """Return a mask of the tokens that end an n-gram counted in training."""
        return self._taught() & self._padded.spread(
            np.arange(len(self._texts)) < len(self.rows)
        )

    def learned(self) -> np.ndarray:
        """Return the ``counted`` mask, extended to the same n-grams in the copied texts.

        N-grams that overlap a quotation are excluded because they differ from the ones that were counted.
        """
        mask = self._taught()
        in_text_language = self.languages == self._padded.spread(
            self.languages[self._padded.starts]
        )
        for lag in range(self._order):
            mask &= np.roll(in_text_language, lag)
        return mask

    def ngrams(self, length: int) -> np.ndarray:
        """Return the hash of the ``length`` tokens ending at each position."""
        hashes = word_hashes = self.vocabulary.take(self.numbers)
        for _ in range(length - 1):
            prev_hashes = hashes
            hashes = np.empty_like(word_hashes)
            np.multiply(prev_hashes[-1:], _RADIX, out=hashes[:1])
            np.multiply(prev_hashes[:-1], _RADIX, out=hashes[1:])
            hashes += word_hashes
        return hashes

    def _taught(self) -> np.ndarray:
        is_training = self.rows.field("learned").to_numpy(zero_copy_only=False)[
            self._texts
        ] & (self.sizes > 0)
        return self.predicted & self._padded.spread(is_training)


def to_token_blocks(blocks: DataFrame, word_ids: DataFrame, order: int) -> DataFrame:
    """Convert word blocks to rows readable by ``TokenBlock``, using their ``word_ids`` from ``assign_word_ids``."""
    cogrouped = blocks.groupBy("block").cogroup(word_ids.groupBy("sender"))
    schema = StructType(
        [*blocks.select("block", "rows").schema, *StructType.fromDDL(_TOKENS_SCHEMA)]
    )
    return cogrouped.applyInArrow(
        lambda block, responses: _to_token_block(order, block, responses), schema
    )


def _to_token_block(order: int, block: pa.Table, responses: pa.Table) -> pa.Table:
    (word_keys, words), (word_ids, primary_language_keys) = load_indexed_words(
        block, 0
    ), decode_word_ids(responses)
    text_language_keys = (
        block["rows"][0].values.field("language").to_numpy().view(np.uint64)
    )
    has_id = word_ids > 0
    languages, language_keys = pd.factorize(
        np.append(text_language_keys, primary_language_keys[has_id]),
        sort=True,
        size_hint=16,
    )
    languages = languages.astype(np.min_scalar_type(-len(language_keys)))
    vocab_indices = argsort_hashes(word_keys)[has_id]
    primary_languages = np.full(len(word_keys), -1, languages.dtype)
    word_keys[vocab_indices], primary_languages[vocab_indices], languages = (
        word_ids[has_id],
        languages[len(text_language_keys) :],
        languages[: len(text_language_keys)],
    )
    word_languages = assign_word_languages(primary_languages, words, languages)
    has_quotation = words.sums(word_languages != words.spread(languages)) > 0

    text_indices = np.append(np.arange(len(languages)), np.flatnonzero(has_quotation))
    copy_mask = words.spread(has_quotation)
    sizes = words.sizes[text_indices]
    padded_languages = RaggedArray.of_sizes(
        np.repeat(languages[text_indices], sizes + order), sizes + order
    )
    word_positions = RaggedArray.ranges(
        padded_languages.starts + order - 1, sizes
    ).values
    token_ids = np.full(len(padded_languages.values), len(word_keys))
    padded_languages.values[word_positions[len(word_languages) :]] = word_languages[
        copy_mask
    ]
    token_ids[word_positions] = np.append(words.values, words.values[copy_mask])
    packed = _pack_tokens(
        np.append(word_keys, np.uint64(_BOUNDARY_TOKEN)),
        token_ids,
        language_keys,
        padded_languages.values,
    )
    return pa.table(
        {
            "block": block["block"],
            "rows": block["rows"],
            **packed,
            "sizes": [pack_columns(words.sizes, has_quotation)],
        }
    )


def _pack_tokens(
    word_keys: np.ndarray,
    token_ids: np.ndarray,
    language_keys: np.ndarray,
    languages: np.ndarray,
) -> dict:
    """Pack tokens, giving frequent words small token IDs and sorting each frequency bucket for delta encoding."""
    token_ids, pairs = pd.factorize(
        languages.astype(np.int64) * len(word_keys) + token_ids,
        size_hint=len(word_keys),
    )
    languages, vocab_indices = np.divmod(pairs, len(word_keys))
    (languages, used_languages), word_keys = pd.factorize(
        languages, size_hint=len(language_keys)
    ), word_keys.take(vocab_indices)
    key_order = np.argsort(word_keys)
    frequency_buckets = -np.frexp(np.bincount(token_ids))[1].astype(np.int8)
    sort_order = key_order[
        np.lexsort((narrowed(languages)[key_order], frequency_buckets[key_order]))
    ]
    id_mapping = np.empty_like(sort_order)
    id_mapping[sort_order] = np.arange(len(sort_order))
    return {
        "languages": [pack_columns(language_keys[used_languages])],
        "vocabulary": [
            pack_columns(
                np.diff(word_keys[sort_order], prepend=np.uint64(0)),
                languages[sort_order],
            )
        ],
        "numbers": [pack_columns(narrowed(id_mapping).take(token_ids))],
    }
