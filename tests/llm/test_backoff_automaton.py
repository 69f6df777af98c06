"""Tests for backoff automaton scores against a recursive reference implementation of the smoothing formula."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from placemart.llm import blocks, routing
from placemart.llm.backoff_automaton import Smoothing, score_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    apply_random_edits,
    generate_text,
    tokenize_whitespace,
    with_clashing_columns,
)

END = None
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 150) for seed in range(30)),
    apply_random_edits(generate_text(1, 150), 5, 0),
    generate_text(99, 5000),
]
ROWS = [*enumerate(TEXTS), (13, TEXTS[13]), (None, "a text without an id")]


class ReferenceModel:
    def __init__(self, texts: list[str | None], smoothing: Smoothing):
        self.smoothing = smoothing
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.ngrams(text)
            for start in range(len(ngram))
        )
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.tokens = sum(self.counts[word,] for word in self.words)

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = [END, *tokenize_whitespace(ascii_lower(text)), END]
        return [
            tuple(tokens[max(end - self.smoothing.order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                self.tokens + 0.5 * (len(self.words) + 1)
            )
        context_count = self.counts[ngram[:-1]]
        backoff_prob = self.probability(ngram[1:])
        estimated_successors = (
            self.smoothing.heaps_factor * context_count**self.smoothing.heaps_exponent
        )
        return (
            (self.counts[ngram] + estimated_successors * backoff_prob)
            / (context_count + estimated_successors)
            if context_count
            else backoff_prob
        )

    def report(self, text: str | None) -> list[float]:
        ngrams = self.ngrams(text)
        in_vocab_count = sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams)
        unigram_score = sum(
            math.log10(self.probability(ngram[-1:])) for ngram in ngrams
        )
        return [
            len(ngrams),
            in_vocab_count,
            self.tokens,
            unigram_score,
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        ]


@pytest.mark.parametrize(("order", "fan_out_bits"), [(1, 1), (2, 2), (3, 9), (4, 9)])
def test_scores_match_reference_regardless_of_block_partitioning(
    spark, monkeypatch, order, fan_out_bits
):
    monkeypatch.setattr(routing, "SHARD_ENTRIES", 1500)
    monkeypatch.setattr(routing, "FAN_OUT_BITS", fan_out_bits)
    monkeypatch.setattr(blocks, "BLOCK_TOKENS", 500)
    docs = with_clashing_columns(create_documents_df(spark, ROWS, partitions=order + 1))
    scored = score_texts(
        docs, col("doc_id") % 4 != 0, smoothing=Smoothing(order)
    ).collect()
    model = ReferenceModel(
        [text for doc_id, text in ROWS if doc_id and doc_id % 4], Smoothing(order)
    )
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    for row in scored:
        assert list(row[1:]) == pytest.approx(
            model.report(dict(ROWS)[row.doc_id]), rel=1e-9
        )


def test_reference_probabilities_sum_to_one_for_any_context():
    model = ReferenceModel(TEXTS[-10:], Smoothing())
    for context in [
        (),
        (END,),
        ("bran",),
        ("bran", "dor"),
        (END, "bran"),
        ("unseen", "bran"),
    ]:
        assert sum(
            model.probability((*context, word)) for word in [*model.words, "unseen"]
        ) == pytest.approx(1)


def test_word_order_affects_ngram_score_but_not_unigram_score(spark):
    text = generate_text(5, 200)
    docs = create_documents_df(
        spark, [(0, text), (1, text), (2, " ".join(reversed(text.split())))]
    )
    _, original_row, reversed_row = (
        score_texts(docs, col("doc_id") == 0).orderBy("doc_id").collect()
    )
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert original_row.score > original_row.base_score > reversed_row.score


def test_empty_texts_without_training_rows_score_zero(spark):
    scored = score_texts(create_documents_df(spark, [(1, None), (2, "")]), lit(False))
    assert sorted(map(tuple, scored.collect())) == [
        (1, 1, 0, 0, 0.0, 0.0),
        (2, 1, 0, 0, 0.0, 0.0),
    ]
