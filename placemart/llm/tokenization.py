"""Encode texts as token IDs, packed as little-endian unsigned 32-bit integers."""

import os
import re
import struct
from collections.abc import Callable
from functools import cached_property, partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4

# Limits on entry count and word length keep each worker's token cache to about 60 MB.
_REMEMBERED_WORDS = 340_000
_MAX_CACHED_WORD_LENGTH = 32
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_TRAILING_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = re.compile(f"[{_LETTERS}]+")
_PROBE_TEXT = " ".join(
    [
        "One  text,\twith\n\nit's 12 3\vkinds\fof\r\nspace... . \N{COMBINING ACUTE ACCENT}x",
        *(
            f"{letter} {letter}a{letter}{mark}"
            for letter in _LETTERS
            for mark in _TRAILING_PUNCTUATION
        ),
    ]
)


def tokenizer_file(name: str) -> Path:
    """Return the path of a tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts with a ``tokenizers`` file and appends ``end_id`` to each. Executors need no access to the file.

    If a tokenizer splits on whitespace and discards it, a word's IDs do not depend on context, and encoding word by
    word is several times faster. A probe text checks for this; other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, path: str | Path, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end = _pack_ids([end_id])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token IDs of each text, treating nulls as empty strings."""
        return [ids + self._end for ids in self._ids_of(texts.fill_null(""))]

    @cached_property
    def _ids_of(self) -> Callable[[pa.Array], list[bytes]]:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        probe = pa.array(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        encode_by_word = _WordTokenCache(tokenizer).of_texts
        encode_whole = partial(_encode_whole_texts, tokenizer)
        return (
            encode_by_word
            if encode_by_word(probe) == encode_whole(probe)
            else encode_whole
        )

    def __getstate__(self) -> dict:
        return {"_definition": self._definition, "_end": self._end}


class _WordTokenCache(dict):
    """A bounded cache of packed token IDs, keyed by word.

    Normalisation and pre-tokenization dominate tokenizer run time. For words of Latin-1 letters, those steps reduce to
    a per-character mapping, so such words go through a translation table and then directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spelling = {
            ord(letter): _normalize_letter(tokenizer, letter) for letter in _LETTERS
        }

    def of_texts(self, texts: pa.Array) -> list[bytes]:
        """Encode a batch, looking up only distinct words in Python and splitting trailing punctuation off plain words."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        stems = pc.ascii_rtrim(words.dictionary, _TRAILING_PUNCTUATION)
        stems = pc.if_else(
            pc.equal(pc.utf8_ltrim(stems, _LETTERS), ""), stems, words.dictionary
        )
        punctuation = pc.if_else(
            pc.equal(stems, words.dictionary),
            "",
            pc.utf8_ltrim(words.dictionary, _LETTERS),
        )
        ids = pc.binary_join_element_wise(
            self._of_words(stems), self._of_words(punctuation), b""
        ).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _of_words(self, words: pa.Array) -> pa.Array:
        return pa.array(
            list(map(self.__getitem__, words.to_numpy(zero_copy_only=False))),
            pa.binary(),
        )

    def __missing__(self, word: str) -> bytes:
        if _PLAIN_WORD.fullmatch(word):
            ids = _pack_ids(
                [
                    token.id
                    for token in self._model.tokenize(word.translate(self._spelling))
                ]
            )
        else:
            ids = _pack_ids(self._tokenizer.encode(word, add_special_tokens=False).ids)
        if len(self) >= _REMEMBERED_WORDS:
            # Evict the newest half, since frequent words tend to be cached first.
            for _ in range(_REMEMBERED_WORDS // 2):
                self.popitem()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


def _normalize_letter(tokenizer: Tokenizer, letter: str) -> str:
    normalized = (
        tokenizer.normalizer.normalize_str(letter) if tokenizer.normalizer else letter
    )
    pieces = (
        tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        if tokenizer.pre_tokenizer
        else [(normalized, None)]
    )
    return "".join(piece for piece, _ in pieces)


def _encode_whole_texts(tokenizer: Tokenizer, texts: pa.Array) -> list[bytes]:
    return [
        _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts.to_pylist()
    ]


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
