"""Logistic regression on hashed word n-grams, trained with follow-the-regularised-leader.

The updates are FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013). In each epoch,
every shard trains from the same initial state, and Spark averages the state deltas (McDonald, Hall and Mann,
"Distributed Training Strategies for the Structured Perceptron", 2010). The model has a fixed size.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from placemart.llm.arrays import RaggedArray, mix64, run_start_mask
from placemart.llm.frames import (
    Store,
    iter_chunks,
    sanitize_utf8,
    with_text_metrics,
    working_tables,
)
from placemart.llm.words import ngrams, split_words
from placemart.parameters import require_positive

_SHARD_EXAMPLES = 2048
# Indices reserved for unhashed features: the bias, consecutive repeated words, and log-scale text length buckets.
_BIAS = 0
_STUTTER = 1
_FIRST_LENGTH = 2
_FIRST_HASHED = 64
# Feature value split across a text's n-grams of each order. The bias has value 1, so words outweigh the prior.
_TEXT_VALUE = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Up to ``max_examples`` rows are sampled by hash; ``alpha`` to ``l2`` configure FTRL."""

    max_examples: int = 32_768
    features: int = 2**20
    max_ngram: int = 2
    epochs: int = 3
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 1e-4
    l2: float = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """A trained logistic regression model with one weight per feature."""

    weights: np.ndarray
    max_ngram: int


def fit_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a classifier to predict ``labels.label`` (0 or 1) from ``docs.text``, joining on ``doc_id``.

    Other label values, null IDs and unmatched labels are ignored. Rows are deduplicated, and a document with both
    labels yields two examples. With no examples, all weights are 0. The model does not depend on row order.
    """
    require_positive(
        max_examples=config.max_examples,
        hashed_features=config.features - _FIRST_HASHED,
    )
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").selectExpr(
        "doc_id", "int(label) AS label"
    )
    hashed_df = valid_labels.distinct().withColumn("lot", xxhash64("doc_id", "label"))
    # Hashes are uniform, so the smallest fall in a narrow range. Prefilter to it to reduce the data sent to the sort.
    candidates = hashed_df.filter(
        col("lot") / 2.0**64 + 0.5
        <= (2 * config.max_examples + 100) / max(hashed_df.count(), 1)
    )
    sampled_labels = broadcast(candidates.orderBy("lot").limit(config.max_examples))
    labelled_df = docs.select("doc_id", sanitize_utf8()).join(sampled_labels, "doc_id")
    state = np.zeros((2, config.features))
    with working_tables(docs.sparkSession) as materialize:
        examples = materialize(
            labelled_df.selectExpr(
                "xxhash64(lot, text) AS lot", "label", "text"
            ).distinct()
        )
        num_shards = max(1, math.ceil(examples.count() / _SHARD_EXAMPLES))
        for epoch in range(config.epochs):
            shuffled_df = examples.withColumn("lot", xxhash64("lot", lit(epoch)))
            state += _mean_state_delta(
                shuffled_df, num_shards, state, config, materialize
            )
    return QualityModel(_ftrl_weights(*state, config), config.max_ngram)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score``, the probability of label 1 given only the row's ``text``. Requires no shuffle.

    Null text is treated as empty and scored on the bias and length features. Duplicate rows get identical scores. An
    existing ``quality_score`` column is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_metrics(
        docs, partial(_score, broadcast_model), "quality_score double", "text"
    )


def _extract_features(
    texts: pa.Array, features: int, max_ngram: int
) -> list[tuple[RaggedArray, np.ndarray]]:
    """Return sparse feature groups, each a pair of per-text feature indices and one shared value per text.

    N-gram counts are normalised by text length, so long and short texts with similar content score alike.
    """
    words = split_words(texts, lower_case=False)
    ones = np.ones(len(texts), np.int64)
    scales = _TEXT_VALUE / np.maximum(words.sizes, 1)
    is_repeat = ~run_start_mask(words.values)
    is_repeat[words.starts[words.sizes > 0]] = False
    groups = [
        (RaggedArray.of_sizes(_BIAS * ones, ones), ones),
        (RaggedArray.of_sizes(_STUTTER * ones, ones), words.sums(is_repeat) * scales),
        (
            RaggedArray.of_sizes(
                _FIRST_LENGTH + np.frexp(words.sizes)[1].astype(np.int64), ones
            ),
            ones,
        ),
    ]
    for ngram_size in range(1, max_ngram + 1):
        hashes = ngrams(words, ngram_size)
        indices = (mix64(hashes.values) % (features - _FIRST_HASHED)).view(
            np.int64
        ) + _FIRST_HASHED
        groups.append((RaggedArray(indices, hashes.offsets), scales))
    return groups


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _ftrl_weights(z: np.ndarray, n: np.ndarray, config: TrainingConfig) -> np.ndarray:
    """Compute the weights that minimise the regularised cumulative loss."""
    thresholded_z = np.sign(z) * np.maximum(np.abs(z) - config.l1, 0)
    return -thresholded_z / ((config.beta + np.sqrt(n)) / config.alpha + config.l2)


def _mean_state_delta(
    examples: DataFrame,
    shards: int,
    state: np.ndarray,
    config: TrainingConfig,
    store: Store,
) -> np.ndarray:
    """Run one epoch and return the change in the FTRL accumulators ``z`` and ``n``, averaged across shards."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)
    by_shard = examples.withColumn("shard", pmod("lot", shards)).groupBy("shard")
    schema = "feature bigint, z double, n double"
    shard_deltas = by_shard.applyInArrow(
        lambda shard: _train_shard(shard, broadcast_state.value, config), schema
    )
    totals = store(
        shard_deltas.groupBy("feature").agg(
            F.sum("z").alias("z"), F.sum("n").alias("n")
        )
    ).toArrow()
    broadcast_state.destroy()
    delta = np.zeros_like(state)
    delta[:, totals["feature"].to_numpy()] = (
        totals["z"].to_numpy(),
        totals["n"].to_numpy(),
    )
    return delta / shards


def _train_shard(
    examples: pa.Table, start: np.ndarray, config: TrainingConfig
) -> pa.Table:
    """Apply per-example FTRL updates to a copy of the ``start`` state and return the nonzero deltas."""
    z, n = state = start.copy()
    for chunk in iter_chunks(examples.sort_by("lot").to_batches()):
        groups = _extract_features(chunk["text"], config.features, config.max_ngram)
        for row, label in enumerate(chunk["label"].to_pylist()):
            row_features = [indices.values[indices.span(row)] for indices, _ in groups]
            active, inverse = np.unique(
                np.concatenate(row_features), return_inverse=True
            )
            x = np.bincount(
                inverse,
                np.repeat(
                    [values[row] for _, values in groups], [*map(len, row_features)]
                ),
            )
            prev_n = n[active]
            weights = _ftrl_weights(z[active], prev_n, config)
            gradient = (_sigmoid(weights @ x) - label) * x
            n[active] = prev_n + gradient**2
            z[active] += (
                gradient
                - (np.sqrt(n[active]) - np.sqrt(prev_n)) / config.alpha * weights
            )
    state -= start
    changed = np.flatnonzero(state.any(axis=0))
    return pa.table({"feature": changed, "z": z[changed], "n": n[changed]})


def _score(model: Broadcast, texts: pa.Array) -> dict:
    weights = model.value.weights
    groups = _extract_features(texts, len(weights), model.value.max_ngram)
    return {
        "quality_score": _sigmoid(
            sum(
                indices.sums(weights[indices.values]) * values
                for indices, values in groups
            )
        )
    }
