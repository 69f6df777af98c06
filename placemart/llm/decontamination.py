"""Detect benchmark contamination in a corpus using a prefix-filtered set join.

Each window of a benchmark item is a set of shingles, sorted by ascending corpus frequency. A passage that contains
``k`` of the window's ``n`` shingles must contain one of the first ``n - k + 1``, so only that prefix is joined with
the corpus. Exact matching needs just the rarest shingle. The shingle's offsets in the window and in the document
identify a single candidate passage to verify. Documents are never shuffled and the benchmark is never broadcast:
tasks receive a bounded-size Bloom filter, and the join discards its false positives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_set,
    explode,
    expr,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
)

from placemart.llm.arrays import RaggedArray
from placemart.llm.bloom import BloomFilter
from placemart.llm.frames import column_ddl, iter_chunks, store, sanitize_utf8
from placemart.llm.shares import parse_exact_fraction
from placemart.llm.words import NOT_ALPHANUMERIC, ngrams, split_words
from placemart.operators.relational import skew_safe_join
from placemart.parameters import require_positive


@dataclass(frozen=True)
class ContaminationRule:
    """Window sizes and thresholds for contamination detection.

    A window is ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter. It matches
    where at least ``min_containment`` of its shingles appear in a document at the same relative offsets; 1 requires an
    exact match. A document is contaminated if matches cover at least ``min_hit_share`` of its words, and at least one.
    """

    window_words: int = 13
    shingle_words: int = 3
    min_containment: float = 1.0
    min_hit_share: float = 0.05

    def __post_init__(self):
        require_positive(
            window_words=self.window_words, shingle_words=self.shingle_words
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Check each document's ``text`` for overlap with the ``text`` of the benchmark items.

    Text is split on non-alphanumeric ASCII characters, and only A-Z is lowercased. Returns one row per input row: its
    ``keys``, ``n_words``, ``n_hit``, ``contaminated``, the sorted ``item_ids`` as strings, and the matched ``spans``
    as zero-based word positions with an exclusive ``end``.

    Null or empty documents and items have no words and never match. Duplicate rows get identical results. ``item_ids``
    is deduplicated; an item with a null ``item_id`` counts toward matches but is not listed. Other columns are ignored.
    """
    min_hit_share = parse_exact_fraction("min_hit_share", rule.min_hit_share)
    row_key = struct(struct(*keys).alias("keys"), xxhash64("text").alias("content"))
    texts = docs.select(row_key.alias("row"), sanitize_utf8())
    items = benchmark.select(col("item_id").cast("string"), sanitize_utf8())
    windows = items.mapInArrow(
        partial(_split_into_windows, rule),
        "item_id string, words array<bigint>, shingles array<bigint>",
    )
    windows = store(windows.withColumn("window", xxhash64("words")))
    widths = [
        width
        for width, in windows.selectExpr("size(words) - size(shingles) + 1")
        .distinct()
        .collect()
    ]

    prefixes = store(
        _select_prefix_shingles(
            windows.drop("item_id").dropDuplicates(["window"]), texts, widths, rule
        )
    )
    schema = f"{column_ddl(texts, 'row')}, n_words bigint, shingle bigint, position bigint, nearby array<bigint>"
    emit_probes = partial(
        _emit_probes, BloomFilter.shared(prefixes.select("shingle")), widths, rule
    )
    scanned = store(texts.mapInArrow(emit_probes, schema))
    hits = store(
        _aggregate_hits(
            _find_occurrences(scanned.filter("shingle IS NOT NULL"), prefixes, rule)
        )
    )

    matched_items = skew_safe_join(
        hits.selectExpr("row", "explode(windows) AS window"),
        windows.select("window", "item_id"),
        ["window"],
    )
    doc_hits = hits.join(
        matched_items.groupBy("row").agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        ),
        "row",
    )
    return skew_safe_join(
        scanned.filter("shingle IS NULL").select("row", "n_words"), doc_hits, ["row"]
    ).selectExpr(
        "row.keys.*",
        "n_words",
        "coalesce(n_hit, 0L) AS n_hit",
        f"coalesce(n_hit * {min_hit_share.denominator} >= n_words * {min_hit_share.numerator}, false) AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(spans, array()) AS spans",
    )


def _select_prefix_shingles(
    windows: DataFrame, texts: DataFrame, widths: list[int], rule: ContaminationRule
) -> DataFrame:
    """Select each window's prefix shingles with their ``offset``. Any match must contain at least one of them."""
    bloom_filter = BloomFilter.shared(windows.select(explode("shingles")))
    counts = texts.select("text").mapInArrow(
        partial(_count_shingles, bloom_filter, widths), "shingle bigint, n bigint"
    )
    frequencies = counts.groupBy("shingle").agg(F.sum("n").alias("frequency"))
    threshold = parse_exact_fraction("min_containment", rule.min_containment)
    max_mismatches = f"size(shingles) * {threshold.denominator - threshold.numerator}L DIV {threshold.denominator} AS spare"
    shingles = windows.selectExpr(
        "window", "words", max_mismatches, "posexplode(shingles) AS (offset, shingle)"
    )
    frequency_rank = row_number().over(
        Window.partitionBy("window").orderBy(
            asc_nulls_first("frequency"), "shingle", "offset"
        )
    )
    ranked = skew_safe_join(shingles, frequencies, ["shingle"]).withColumn(
        "rarity", frequency_rank
    )
    return ranked.filter("rarity <= spare + 1 AND frequency > 0").drop(
        "rarity", "frequency"
    )


def _find_occurrences(
    probes: DataFrame, prefixes: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the verified window matches, each with its ``start`` position in the document."""
    aligned = probes.join(prefixes, "shingle").withColumns(
        {
            "start": expr("position - offset"),
            "width": least(size("words"), lit(rule.shingle_words)),
        }
    )
    in_bounds = aligned.filter("start >= 0 AND start + size(words) <= n_words")
    left_context_size = f"least(position, if(width = {rule.shingle_words}, {_context_radius(rule, rule.shingle_words)}, 0))"
    is_mismatch = f"slice(nearby, int({left_context_size}) - offset + i, width) != slice(words, i, width)"
    mismatch_count = (
        f"size(filter(sequence(1, size(words) - width + 1), i -> {is_mismatch}))"
    )
    return in_bounds.filter(f"if(start >= 0, {mismatch_count} <= spare, false)")


def _aggregate_hits(occurrences: DataFrame) -> DataFrame:
    """Aggregate matched windows and covered word positions per document. Both are bounded by document length."""
    covered = "array_sort(array_distinct(flatten(collect_set(sequence(start, start + size(words) - 1)))))"
    hits = occurrences.groupBy("row").agg(
        collect_set("window").alias("windows"), expr(covered).alias("hit")
    )
    span_starts = "filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1)"
    span_ends = "filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1)"
    spans = f"zip_with({span_starts}, {span_ends}, (first, last) -> struct(first AS start, last + 1 AS end)) AS spans"
    return hits.selectExpr("row", "windows", "bigint(size(hit)) AS n_hit", spans)


def _context_radius(rule: ContaminationRule, width: int) -> int:
    """Return how many words a window can extend on either side of a shingle.

    A shingle shorter than ``shingle_words`` is an entire window, so it needs no context.
    """
    return max(rule.window_words - width, 0) if width == rule.shingle_words else 0


def _split_into_windows(
    rule: ContaminationRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = split_words(chunk["text"], NOT_ALPHANUMERIC)
        starts = RaggedArray.ranges(
            words.starts,
            np.maximum(words.sizes - rule.window_words + 1, words.sizes > 0),
        )
        word_indices = RaggedArray.ranges(
            starts.values, starts.spread(np.minimum(words.sizes, rule.window_words))
        )
        windows = RaggedArray(words.values[word_indices.values], word_indices.offsets)
        yield pa.record_batch(
            {
                "item_id": chunk["item_id"].take(starts.spread(np.arange(len(chunk)))),
                "words": windows.to_arrow(),
                "shingles": ngrams(
                    windows, rule.shingle_words, short_as_one=True
                ).to_arrow(),
            }
        )


def _count_shingles(
    wanted: Broadcast, widths: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        candidates = [np.zeros(0, np.uint64)]
        for chunk in iter_chunks([batch]):
            words = split_words(chunk["text"], NOT_ALPHANUMERIC)
            for width in widths:
                shingles = ngrams(words, width).values
                candidates.append(shingles[wanted.value.places_in(shingles)])
        shingles, counts = np.unique(
            np.concatenate(candidates).view(np.int64), return_counts=True
        )
        yield pa.record_batch({"shingle": shingles, "n": counts})


def _emit_probes(
    wanted: Broadcast,
    widths: list[int],
    rule: ContaminationRule,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one null-shingle row per document, plus one row per Bloom filter hit with its context in ``nearby``."""
    for chunk in iter_chunks(batches):
        words = split_words(chunk["text"], NOT_ALPHANUMERIC)
        doc_columns = {"row": chunk["row"], "n_words": pa.array(words.sizes)}
        null_ints = pa.nulls(len(chunk), pa.int64())
        null_lists = pa.nulls(len(chunk), pa.list_(pa.int64()))
        yield pa.record_batch(
            {
                **doc_columns,
                "shingle": null_ints,
                "position": null_ints,
                "nearby": null_lists,
            }
        )
        for width in widths:
            shingles = ngrams(words, width)
            hit_indices = wanted.value.places_in(shingles.values)
            doc_indices = shingles.owners(hit_indices)
            positions = hit_indices - shingles.starts[doc_indices]
            starts = np.maximum(positions - _context_radius(rule, width), 0)
            ends = np.minimum(
                positions + width + _context_radius(rule, width),
                words.sizes[doc_indices],
            )
            context_indices = RaggedArray.ranges(
                words.starts[doc_indices] + starts, ends - starts
            )
            yield pa.record_batch(
                {
                    **{
                        name: column.take(doc_indices)
                        for name, column in doc_columns.items()
                    },
                    "shingle": shingles.values[hit_indices].view(np.int64),
                    "position": positions,
                    "nearby": RaggedArray(
                        words.values[context_indices.values], context_indices.offsets
                    ).to_arrow(),
                }
            )
