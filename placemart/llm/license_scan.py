"""Detect licence notices: MinHash LSH over sliding windows retrieves candidate templates, containment verifies them.

A template matches when a span of text 1.5 times its length contains at least ``min_containment`` of its shingles.
Templates are grouped by length, and each group's windows overlap so that every such span fits entirely in one window.
This gives a lower bound on the Jaccard similarity between that window and the template. Each group uses enough bands
to keep the false negative probability at that bound within ``miss_chance``.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from placemart.llm.arrays import RaggedArray, find_sorted_indices, mix64
from placemart.llm.frames import with_text_metrics
from placemart.llm.license_templates import COMMON_NOTICES, Template
from placemart.llm.shares import parse_exact_fraction
from placemart.llm.words import NOT_ALPHANUMERIC, ngrams, split_words

# Size limit for the broadcast index. Template lists that exceed it are rejected.
MAX_INDEX_BYTES = 2**28

_PREFILTER_SLOTS = 2**20
_NOTICES_SCHEMA = "notices array<struct<license: string, terms: string, containment: double, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class ScanSettings:
    """Match criteria and LSH recall settings."""

    shingle_words: int = 3
    min_containment: float = 0.8
    rows_per_band: int = 2
    miss_chance: float = 1e-6

    def bands_for(self, jaccard: float) -> int:
        """Return the fewest bands that keep the false negative rate within ``miss_chance`` at this similarity."""
        return math.ceil(
            math.log(self.miss_chance) / math.log1p(-(jaccard**self.rows_per_band))
        )


class _Pattern(NamedTuple):
    """A template's sorted distinct ``shingles``. To match, ``needed`` of them must start within ``stretch`` words."""

    template: Template
    shingles: np.ndarray
    needed: int
    stretch: int


class _Match(NamedTuple):
    containment: float
    shared: int
    start: int
    end: int
    template: Template


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = COMMON_NOTICES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Add a ``notices`` column with the licence notices in each row's ``text``, in text order. Requires no shuffle.

    Each notice has a ``license``, that licence's ``terms``, a ``containment`` score, and zero-based ``start`` and
    ``end`` word offsets (end exclusive). Words are split on non-alphanumeric ASCII characters and matched
    case-insensitively. Overlapping matches are resolved by highest containment, then most shared shingles, then
    earliest start, then name. Null and empty texts have no notices, and duplicate rows get identical results. An
    existing ``notices`` column is replaced.
    """
    index = docs.sparkSession.sparkContext.broadcast(LicenseIndex(templates, settings))
    return with_text_metrics(docs, partial(_scan, index), _NOTICES_SCHEMA, "text")


class LicenseIndex:
    """An LSH index of templates, grouped by similar length with separate bands for each group."""

    def __init__(self, templates: Sequence[Template], settings: ScanSettings):
        self._width = settings.shingle_words
        shingles = self._shingles(
            pa.array([template.text for template in templates], pa.string())
        )
        by_stride = defaultdict(list)
        threshold = parse_exact_fraction("min_containment", settings.min_containment)
        for i, template in enumerate(templates):
            template_shingles = shingles.values[shingles.span(i)]
            if not len(template_shingles):
                raise ValueError(
                    f"a template needs {self._width} words or more, got {template.text!r}"
                )
            distinct = np.unique(template_shingles)
            max_span = len(template_shingles) * 3 // 2
            pattern = _Pattern(
                template, distinct, math.ceil(threshold * len(distinct)), max_span
            )
            by_stride[1 << (max_span - 1).bit_length()].append(pattern)
        self._groups = [
            _BandedGroup(patterns, stride, settings)
            for stride, patterns in by_stride.items()
        ]
        if (
            shingles.values.nbytes * 2 + sum(group.band_bytes for group in self._groups)
            > MAX_INDEX_BYTES
        ):
            raise ValueError(
                "the templates are too many for one index; scan for them in parts"
            )
        self._sieve = np.zeros(_PREFILTER_SLOTS, bool)
        self._sieve[shingles.values % _PREFILTER_SLOTS] = True

    def notices(self, texts: pa.Array) -> list[list[dict]]:
        """Return the licence notices found in each text."""
        shingles = self._shingles(texts)
        candidates = np.flatnonzero(
            self._sieve[shingles.values.view(np.int64) & (_PREFILTER_SLOTS - 1)]
        )
        matches = defaultdict(set)
        for group in self._groups:
            for text_index, start in group.windows(shingles, candidates):
                text_shingles = shingles.values[shingles.span(text_index)]
                for pattern in group.retrieve(
                    text_shingles[start : start + 2 * group.stride]
                ):
                    matches[text_index].update(
                        self._verify(
                            pattern, text_shingles, start, start + group.stride
                        )
                    )
        return [
            _remove_overlaps(matches[i]) if i in matches else []
            for i in range(len(texts))
        ]

    def _shingles(self, texts: pa.Array) -> RaggedArray:
        return ngrams(split_words(texts, NOT_ALPHANUMERIC), self._width)

    def _verify(
        self, pattern: _Pattern, shingles: np.ndarray, first: int, stop: int
    ) -> Iterator[_Match]:
        """Yield the matching spans that start with a template shingle at a position in ``[first, stop)``."""
        shingle_ids = find_sorted_indices(
            pattern.shingles, shingles[first : stop + pattern.stretch]
        ).tolist()
        hits = [
            (pos, shingle_id)
            for pos, shingle_id in enumerate(shingle_ids, first)
            if shingle_id >= 0
        ]
        for i, (start, _) in enumerate(hits):
            if start >= stop or len(hits) - i < pattern.needed:
                break
            first_seen = {
                shingle_id: pos
                for pos, shingle_id in reversed(hits[i:])
                if pos < start + pattern.stretch
            }
            if len(first_seen) >= pattern.needed:
                end = max(first_seen.values()) + self._width
                yield _Match(
                    len(first_seen) / len(pattern.shingles),
                    len(first_seen),
                    start,
                    end,
                    pattern.template,
                )


class _BandedGroup:
    """LSH bands for templates whose match span is at most ``stride``. Windows are two strides long and slide by one."""

    def __init__(self, patterns: list[_Pattern], stride: int, settings: ScanSettings):
        self.stride, self._patterns = stride, patterns
        min_jaccard = min(
            p.needed / (2 * stride + len(p.shingles) - p.needed) for p in patterns
        )
        seeds = mix64(
            np.arange(
                1,
                settings.rows_per_band * settings.bands_for(min_jaccard) + 1,
                dtype=np.uint64,
            )
        )
        self._seeds = seeds.reshape(settings.rows_per_band, -1)
        keys = np.concatenate(
            [self._band_keys(pattern.shingles) for pattern in patterns]
        )
        order = np.argsort(keys)
        self._keys, self._owners = keys[order], order // self._seeds.shape[1]
        self._vocabulary = np.unique(
            np.concatenate([pattern.shingles for pattern in patterns])
        )
        self._fewest = min(pattern.needed for pattern in patterns)
        self.band_bytes = self._keys.nbytes + self._owners.nbytes

    def windows(
        self, shingles: RaggedArray, candidates: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the text index and start offset of each window with enough template shingles to possibly match."""
        hit_indices = candidates[
            find_sorted_indices(self._vocabulary, shingles.values[candidates]) >= 0
        ]
        positions = hit_indices - shingles.starts[shingles.owners(hit_indices)]
        stride_starts = hit_indices - positions % self.stride
        starts, hit_counts = np.unique(
            np.append(
                stride_starts, stride_starts[positions >= self.stride] - self.stride
            ),
            return_counts=True,
        )
        starts = starts[hit_counts >= self._fewest]
        text_indices = shingles.owners(starts)
        return zip(
            text_indices.tolist(),
            (starts - shingles.starts[text_indices]).tolist(),
            strict=True,
        )

    def retrieve(self, window: np.ndarray) -> list[_Pattern]:
        """Return the candidate patterns that share at least one band key with the window."""
        keys = np.sort(self._band_keys(window))
        starts, stops = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        pattern_indices = self._owners[
            RaggedArray.ranges(starts, stops - starts).values
        ]
        return [self._patterns[i] for i in set(pattern_indices.tolist())]

    def _band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Compute one key per band. Each band uses its own hash functions, so keys do not collide across bands."""
        return sum(
            mix64(mix64(shingles[:, None] ^ seeds).min(axis=0)) for seeds in self._seeds
        )


def _remove_overlaps(matches: set[_Match]) -> list[dict]:
    notices, covered_positions = [], set()
    for match in sorted(
        matches, key=lambda m: (-m.containment, -m.shared, m.start, m.template)
    ):
        if covered_positions.isdisjoint(range(match.start, match.end)):
            covered_positions.update(range(match.start, match.end))
            match_fields = {
                "containment": match.containment,
                "start": match.start,
                "end": match.end,
            }
            notices.append(
                {
                    "license": match.template.license,
                    "terms": match.template.terms,
                    **match_fields,
                }
            )
    return sorted(notices, key=lambda notice: notice["start"])


def _scan(index: Broadcast, texts: pa.Array) -> dict:
    return {"notices": index.value.notices(texts)}
