"""Tests for the quality classifier on held-out rows."""

import random

import numpy as np
import pytest

from placemart.llm import quality_classifier
from placemart.llm.quality_classifier import (
    TrainingConfig,
    fit_classifier,
    score_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    table,
    with_clashing_columns,
)

SMALL_TRAINING_CONFIG = TrainingConfig(features=2**14)


def make_example_text(seed: int) -> str:
    """Generate a positive (odd seed) or negative (even seed) example. The classes differ only in bigram word order."""
    rng = random.Random(seed)
    words = generate_text(seed, 40).split()
    bigrams = ["well made", "clear view"] if seed % 2 else ["made well", "view clear"]
    return " ".join(
        f"{word} {rng.choice(bigrams)}" if position % 4 == 0 else word
        for position, word in enumerate(words)
    )


def labels(spark, rows):
    return table(spark, rows, "doc_id bigint, label bigint")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        *((doc_id, make_example_text(doc_id)) for doc_id in range(500)),
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (None, make_example_text(1)),
    ]
    return with_clashing_columns(
        create_documents_df(
            spark, [*rows, rows[0], (2001, make_example_text(1) * 2000)]
        )
    )


def test_learns_bigrams_across_shards_and_scores_all_rows(spark, monkeypatch, docs):
    monkeypatch.setattr(quality_classifier, "_SHARD_EXAMPLES", 100)
    label_rows = [
        *((doc_id, doc_id % 2) for doc_id in range(400)),
        (0, 0),
        (1000, 0),
        (None, 1),
        (5, None),
        (6, 7),
        (9999, 1),
    ]
    scored = score_quality(
        docs, fit_classifier(docs, labels(spark, label_rows), SMALL_TRAINING_CONFIG)
    ).collect()
    scores = {row.doc_id: row.quality_score for row in scored}
    assert len(scored) == docs.count() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert sum((scores[doc_id] > 0.5) == doc_id % 2 for doc_id in range(400, 500)) >= 98
    assert (
        scores[1000] == scores[1001]
        and scores[None] == scores[1]
        and scores[2001] > 0.5
    )


def test_training_respects_max_examples_and_ignores_row_order(spark, docs):
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(400)]
    config = TrainingConfig(max_examples=1, features=2**14, epochs=1)
    model = fit_classifier(docs, labels(spark, label_rows), config)
    assert (
        0 < np.count_nonzero(model.weights) <= 2 * len(make_example_text(0).split()) + 2
    )
    assert np.array_equal(
        fit_classifier(
            docs.repartition(5), labels(spark, label_rows[::-1]), config
        ).weights,
        model.weights,
    )


def test_all_scores_are_one_half_without_labels(spark, docs):
    model = fit_classifier(docs, labels(spark, []), SMALL_TRAINING_CONFIG)
    assert score_quality(docs, model).select("quality_score").distinct().collect() == [
        (0.5,)
    ]
