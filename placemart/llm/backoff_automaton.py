"""Compute each text's log-probability under an n-gram model of the corpus, represented as a weighted automaton.

Each history seen in training is a state and each n-gram is an arc. A failure arc backs off from a history to the
history one word shorter (Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing Statistical Language
Models", 2003). The model is not pruned, so it grows with the corpus and is stored only as sharded counts. Each block
of texts builds the part of the automaton reachable from its words and traverses it in one left-to-right pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, struct

from placemart.llm.arrays import RaggedArray, run_start_mask
from placemart.llm.blocks import KEY_BITS, Block, CountedCorpus
from placemart.llm.frames import store, working_tables
from placemart.llm.words import iter_ngram_hashes
from placemart.parameters import require_positive

# End-of-text token, which also serves as the initial history of the next text.
_END_TOKEN = np.uint64(0xA0761D6478BD642F)
_ROOT_STATE = 0
# Number of tokens processed by each lane of a vectorized traversal.
_LANE = 256


@dataclass(frozen=True)
class Smoothing:
    """``P(w | h) = (c(h w) + T(h) P(w | shorter h)) / (c(h) + T(h))``, down to unigrams smoothed by ``pseudo_count``.

    This is Witten-Bell interpolation, with the number of distinct words following a history estimated by Heaps' law:
    ``T(h) = heaps_factor * c(h) ** heaps_exponent``. It requires only counts, which can be summed across the cluster.
    All out-of-vocabulary words share one additional vocabulary entry.
    """

    order: int = 3
    pseudo_count: float = 0.5
    heaps_factor: float = 10.0
    heaps_exponent: float = 0.7


class Automaton(NamedTuple):
    """Automaton with log10 weights and arcs indexed by ``source * labels + label``. The root has an arc per label."""

    labels: int
    arcs: pd.Index
    arc_targets: np.ndarray
    arc_weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    def step(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Advance each state in place, following failure arcs until an arc matches its label. Return the weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self.arcs.get_indexer(
                states[pending] * self.labels + labels[pending]
            )
            matched = pending[arcs >= 0]
            matched_arcs = arcs[arcs >= 0]
            pending = pending[arcs < 0]
            weights[matched] += self.arc_weights[matched_arcs]
            states[matched] = self.arc_targets[matched_arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return weights

    def traverse(self, labels: np.ndarray, history_length: int) -> np.ndarray:
        """Return the weight of each label in a sequence, given states that depend on at most ``history_length`` labels.

        The sequence is split into lanes that advance in lockstep. Each lane first consumes the preceding
        ``history_length`` labels, so it starts in the same state that a sequential traversal would reach.
        """
        starts = np.arange(0, len(labels), _LANE)
        states = np.full(len(starts), _ROOT_STATE)
        weights = [
            self.step(states, labels.take(starts + offset, mode="clip"))
            for offset in range(-history_length, _LANE)
        ]
        return np.column_stack(weights[history_length:]).ravel()[: len(labels)]


def score_texts(
    docs_df: DataFrame,
    is_training: Column,
    keys: Sequence[str] = ("doc_id",),
    smoothing: Smoothing = Smoothing(),
) -> DataFrame:
    """Train on the rows where ``is_training`` is true and score the ``text`` of all rows.

    Text is split on ASCII whitespace, A to Z are lowercased, and one end token is appended. Returns one row per
    input row with its ``keys``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and the log10
    probabilities ``base_score`` (unigrams only) and ``score``.

    Null or empty text yields only the end token. Duplicate rows are counted and returned once per occurrence. With no
    training rows, every token is out of vocabulary and scores are 0. Other columns are ignored.
    """
    require_positive(order=smoothing.order)
    row = struct(
        struct(*keys).alias("keys"), coalesce(is_training, lit(False)).alias("training")
    )
    schema = "n_tokens bigint, n_known bigint, base_score double, score double"
    with working_tables(docs_df.sparkSession) as materialize:
        counters = [
            partial(_count_ngrams, length) for length in range(1, smoothing.order + 1)
        ]
        corpus = CountedCorpus(docs_df, row, counters, materialize)
        vocabulary_size, token_count = corpus.size_of(0)
        unigram_mass = token_count + smoothing.pseudo_count * (vocabulary_size + 1)
        scored_df = store(
            corpus.measure(partial(_score_block, smoothing, unigram_mass), schema)
        )
    train_tokens = lit(token_count).cast("bigint").alias("train_tokens")
    return scored_df.select(
        "row.keys.*", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def _add_end_tokens(block: Block) -> RaggedArray:
    return RaggedArray.of_sizes(
        np.insert(block.words.values, block.words.offsets[1:], _END_TOKEN),
        block.words.sizes + 1,
    )


def _ngram_keys(tokens: RaggedArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the end position and key of each n-gram. An n-gram may start at the end token preceding its text."""
    skipped = max(length - 2, 0)
    ends = RaggedArray.ranges(
        tokens.starts + skipped, np.maximum(tokens.sizes - skipped, 0)
    ).values
    *_, hashes = iter_ngram_hashes(np.insert(tokens.values, 0, _END_TOKEN), length)
    return ends, hashes[ends + 2 - length] >> (64 - KEY_BITS)


def _count_ngrams(length: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return all distinct n-gram keys in the block and their counts in its training texts."""
    tokens = _add_end_tokens(block)
    is_training = tokens.spread(
        block.rows.field("training").to_numpy(zero_copy_only=False)
    )
    ends, keys = _ngram_keys(tokens, length)
    flagged_keys = np.sort(keys << 1 | is_training[ends])
    starts = np.flatnonzero(run_start_mask(flagged_keys >> 1))
    return flagged_keys[starts] >> 1, np.add.reduceat(flagged_keys & 1, starts)


def _assign_ngram_ids(tokens: RaggedArray, length: int) -> np.ndarray:
    """Return the ID (rank among the block's keys) of the n-gram ending at each position, or -1 if there is none."""
    ends, keys = _ngram_keys(tokens, length)
    ngram_ids = np.full(len(tokens.values), -1, np.int32)
    ngram_ids[ends] = np.unique(keys, return_inverse=True)[1]
    return ngram_ids


def _score_block(
    smoothing: Smoothing, unigram_mass: float, block: Block, counts: list[np.ndarray]
) -> dict:
    tokens = _add_end_tokens(block)
    ngram_ids = [
        _assign_ngram_ids(tokens, length) for length in range(1, smoothing.order + 1)
    ]
    labels = ngram_ids[0]
    unigram_probs = (counts[0] + smoothing.pseudo_count) / unigram_mass
    automaton = _build_automaton(ngram_ids, counts, unigram_probs, smoothing)
    # The block's last token is an end token. Prepend it to put the automaton in the start-of-text state.
    weights = automaton.traverse(np.insert(labels, 0, labels[-1]), smoothing.order - 1)[
        1:
    ]
    return {
        "n_tokens": tokens.sizes,
        "n_known": tokens.sums((counts[0] > 0)[labels]),
        "base_score": tokens.sums(np.log10(unigram_probs)[labels]),
        "score": tokens.sums(weights),
    }


def _build_automaton(
    ngram_ids: list[np.ndarray],
    counts: list[np.ndarray],
    unigram_probs: np.ndarray,
    smoothing: Smoothing,
) -> Automaton:
    """Build the automaton from ``ngram_ids[k]``, the IDs of (k + 1)-grams by end position, and their ``counts[k]``.

    Each n-gram below the highest order maps to the state ``state_offsets[k]`` plus its ID.
    """
    labels = ngram_ids[0]
    max_level = smoothing.order - 1
    state_offsets = np.cumsum([1, *map(len, counts[:max_level])])
    start_state = state_offsets[0] + labels[-1]
    word_ids = np.arange(len(unigram_probs))
    arcs = [word_ids]
    arc_weights = [np.log10(unigram_probs)]
    arc_targets = [
        np.where(
            (counts[0] > 0) & (max_level > 0), state_offsets[0] + word_ids, _ROOT_STATE
        ).astype(np.int32)
    ]
    failure_targets = [np.full(1 + len(word_ids), _ROOT_STATE, np.int32)]
    failure_weights = [np.zeros(1)]
    probs = unigram_probs
    for level in range(1, max_level + 1):
        continuation_counts = (
            smoothing.heaps_factor
            * np.maximum(counts[level - 1], 1) ** smoothing.heaps_exponent
        )
        denominators = counts[level - 1] + continuation_counts
        failure_weights.append(np.log10(continuation_counts / denominators))

        positions = _representative_positions(ngram_ids[level])
        histories = ngram_ids[level - 1][positions - 1]
        suffixes = ngram_ids[level - 1][positions]
        last_labels = labels[positions]
        probs = (
            counts[level] + continuation_counts[histories] * probs[suffixes]
        ) / denominators[histories]
        suffix_states = (state_offsets[level - 1] + suffixes).astype(np.int32)
        if level < max_level:
            failure_targets.append(suffix_states)

        seen = np.flatnonzero(counts[level])
        targets = (
            state_offsets[level] + seen if level < max_level else suffix_states[seen]
        )
        arcs.append(
            (state_offsets[level - 1] + histories[seen]) * len(word_ids)
            + last_labels[seen]
        )
        arc_targets.append(
            np.where(last_labels[seen] == labels[-1], start_state, targets).astype(
                np.int32
            )
        )
        arc_weights.append(np.log10(probs[seen]))
    tables = map(
        np.concatenate, (arc_targets, arc_weights, failure_targets, failure_weights)
    )
    return Automaton(len(word_ids), pd.Index(np.concatenate(arcs)), *tables)


def _representative_positions(ngram_ids: np.ndarray) -> np.ndarray:
    """Return one position for each n-gram ID. Positions with ID -1 write to an extra final slot, which is dropped."""
    positions = np.empty(ngram_ids.max() + 2, np.int32)
    positions[ngram_ids] = np.arange(len(ngram_ids))
    return positions[:-1]
