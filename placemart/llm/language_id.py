"""Compression-based language identification: a text compresses best against sample text in the same language.

Each language has a zstandard raw-content dictionary. The entire text is compressed in short chunks. In a single long
frame, back-references into the text itself would soon outweigh dictionary matches and margins would shrink with length.
"""

import string
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from placemart.llm.arrays import RaggedArray
from placemart.llm.frames import iter_chunks, sanitize_utf8, with_text_metrics
from placemart.llm.words import encode_utf8
from placemart.parameters import require_positive

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_PASSAGE_BYTES = 512
_PIECE_BYTES = 2048
_COMPRESSION_LEVEL = 5
# zstandard leaves very short inputs uncompressed unless the savings are large. This padding forces compression.
_TAIL_PADDING = bytes(64)
_LANGUAGE_NEUTRAL_BYTES = (string.punctuation + string.digits).replace("'", "").encode()


def fit_dictionaries(
    docs: DataFrame, dictionary_bytes: int = 2**17
) -> dict[str, bytes]:
    """Build a dictionary for each ``lang`` by sampling at most ``dictionary_bytes`` from the ``text`` of its rows.

    Each passage is hashed into one of a fixed number of slots, and each slot keeps the passage with the lowest hash, so
    the sample is independent of row order and duplicate texts. Rows with a null ``lang`` or no text are ignored.
    Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages, which bounds the data collected and broadcast.
    """
    slots = dictionary_bytes // _PASSAGE_BYTES
    require_positive(passages_per_dictionary=slots)
    labelled_df = docs.select(col("lang").cast("string"), sanitize_utf8()).dropna()
    candidates_df = labelled_df.mapInArrow(
        partial(_sample_passages, slots),
        "lang string, slot bigint, lot bigint, passage binary",
    )
    sampled_df = candidates_df.groupBy("lang", "slot").agg(
        F.min(struct("lot", "passage")).alias("winner")
    )
    samples = (
        sampled_df.groupBy("lang")
        .agg(sort_array(collect_list("winner"))["passage"])
        .take(MAX_LANGUAGES + 1)
    )
    if len(samples) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    return {lang: b"".join(passages) for lang, passages in sorted(samples)}


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add ``lang_pred``, ``lang_margin`` and ``lang_rejected``, based only on each row's ``text``.

    The margin, from 0 to 1, is the fraction of bytes the best language saves over the second best, or over an empty
    dictionary if there is only one language. A text below ``min_margin`` is rejected but still gets its best language;
    ties are broken alphabetically. Texts that are null or contain no letters are labelled ``und`` with margin 0 and
    rejected, as are all texts if there are no dictionaries. Existing columns with the same names are replaced.
    """
    compressors = docs.sparkSession.sparkContext.broadcast(
        _CompressorCache(dictionaries)
    )
    schema = "lang_pred string, lang_margin double, lang_rejected boolean"
    return with_text_metrics(
        docs, partial(_classify, compressors, min_margin), schema, "text"
    )


class _CompressorCache:
    """Per-language compressors. Only the raw dictionaries are broadcast; each worker compiles them on first use."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self.languages = sorted(dictionaries)
        self._contents = [dictionaries[language] for language in self.languages] + [
            b""
        ] * (2 - len(dictionaries))
        self._digested = []

    def sizes(self, texts: pa.Array) -> np.ndarray:
        """Return the compressed size of each text (column) with each dictionary (row). There are at least two rows."""
        self._digested = self._digested or [
            _build_compressor(content) for content in self._contents
        ]
        chunked_texts = [
            _split_into_chunks(text, _PIECE_BYTES) for text in _normalize_texts(texts)
        ]
        chunks = RaggedArray.of_sizes(
            [chunk + _TAIL_PADDING for text in chunked_texts for chunk in text],
            [len(text) for text in chunked_texts],
        )
        compressed = (
            map(compressor.compress, chunks.values) for compressor in self._digested
        )
        return np.array(
            [
                chunks.sums(np.fromiter(map(len, frames), np.int64))
                for frames in compressed
            ]
        )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with minimal frame headers, so that header overhead does not dilute a short text's margin."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_PIECE_BYTES,
        dict_size=2**17,
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Normalize away case, digits and punctuation, which say little about the language but can dominate matches."""
    return [
        text.translate(None, _LANGUAGE_NEUTRAL_BYTES)
        for text in encode_utf8(pc.utf8_lower(texts))
    ]


def _split_into_chunks(text: bytes, size: int) -> list[bytes]:
    return [text[start : start + size] for start in range(0, len(text), size)]


def _sample_passages(
    slots: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the passage with the lowest hash for each language and slot in this partition."""
    samples = {}
    for chunk in iter_chunks(batches):
        for language, text in zip(
            chunk["lang"].to_pylist(), _normalize_texts(chunk["text"]), strict=True
        ):
            for passage in _split_into_chunks(text, _PASSAGE_BYTES):
                rank, slot = divmod(xxhash.xxh3_64_intdigest(passage) >> 1, slots)
                current = samples.get((language, slot))
                if current is None or rank < current["lot"]:
                    samples[language, slot] = {
                        "lang": language,
                        "slot": slot,
                        "lot": rank,
                        "passage": passage,
                    }
    if samples:
        yield pa.RecordBatch.from_pylist(list(samples.values()))


def _classify(compressors: Broadcast, min_margin: float, texts: pa.Array) -> dict:
    languages = compressors.value.languages
    sizes = compressors.value.sizes(texts)
    best, second_best = np.sort(sizes, axis=0)[:2]
    has_letter = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    is_classifiable = has_letter & bool(languages)
    margins = np.where(is_classifiable, 1 - best / np.maximum(second_best, 1), 0.0)
    return {
        "lang_pred": np.array([*languages, UNDETERMINED], object)[
            np.where(is_classifiable, sizes.argmin(axis=0), -1)
        ],
        "lang_margin": margins,
        "lang_rejected": ~is_classifiable | (margins < min_margin),
    }
