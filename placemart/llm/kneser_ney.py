"""An unpruned, interpolated, modified Kneser-Ney model per language, stored in sharded sorted hash arrays.

Estimates follow Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998). Word and
n-gram counts are exact and discounts are estimated per language, so the language models are independent of each other.
No single machine holds the whole model: from the highest order down, blocks of texts send their n-gram counts to shards
for aggregation and receive the totals for only those n-grams. For a large corpus, n-grams are shuffled in waves and
totals are joined to a few blocks at a time, which keeps disk usage close to one copy of the blocks and totals. Blocks
are bucketed, so the join shuffles only the totals and never the texts.

The model overfits its training texts, including low-quality ones. Training tokens are therefore scored leave-one-out:
the occurrence being scored is subtracted from the counts, while the discounts stay the same.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import gcd
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, xxhash64
from pyspark.sql.types import ArrayType, StructField, StructType

from placemart.llm.arrays import (
    SHARD_COUNTS_SCHEMA,
    RaggedArray,
    distinct_hashes,
    argsort_with_run_starts,
    mix64,
    narrowed,
    pack_small_ints,
    assign_run_ids,
    run_start_mask,
    unpack_columns,
    unpack_small_ints,
)
from placemart.llm.blocks import Block, serialize_block
from placemart.llm.frames import Store, iter_chunks, sanitize_utf8
from placemart.llm.lots import (
    NUM_BLOCK_PARTITIONS,
    PartitionedBlockStore,
    in_step,
    working_lots,
)
from placemart.llm.routing import ShuffleHop, ShuffleWave, plan_hops, plan_waves
from placemart.llm.tallies import (
    unpack_responses,
    build_count_requests,
    aggregate_counts,
    aggregate_counts_in_waves,
)
from placemart.llm.token_blocks import TokenBlock, Vocabulary, to_token_blocks
from placemart.llm.word_names import assign_word_ids
from placemart.llm.words import split_words
from placemart.operators.relational import union_all
from placemart.parameters import require_positive
from placemart.session import settings

# A block is flushed once it reaches this many tokens (one per word plus one per text).
BLOCK_TOKENS = 800_000
# Distinguishes a language's counts-of-counts key from the key of the language itself.
_SPECTRUM_SALT = 2
# Discounts for counts of 0, 1, 2 and 3+, used when a language's data is too small or too regular to estimate them.
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
# Shuffle steps for smaller data: blocks without totals, or vocabularies alone. Must divide ``NUM_BLOCK_PARTITIONS``.
_FEW_STEPS = 3
# Maximum tokens read by a task that only emits counts. The limit is high because there is little work per token.
_SCAN_TOKENS = 32 * BLOCK_TOKENS
# Target mean bucket size. Each task processes one bucket of a step's blocks, so this is kept small to allow for skew.
_BUCKET_TOKENS = 3 * BLOCK_TOKENS
# Tokens scored per chunk, sized so that the arrays fit in the CPU cache.
_CHUNK_TOKENS = 2**14
# Packed rows are large, unique and spread over many small files. Starting a task costs far more than opening a file.
_PACKED_ROWS_CONF = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "24m",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_WORDS_SCHEMA = (
    "tokens bigint, vocabulary binary, numbers binary, sizes binary, words bigint"
)
_VOCABULARY_COLUMNS = ("block", "languages", "vocabulary")
# A block's contribution to the counts of the next lower order.
_PARTIAL_COUNT_COLUMNS = ("spoken_for", "spectra")


class Predictions(NamedTuple):
    """Log10 probabilities of each word and end-of-text token in a batch of texts. NaN if the language has no model.

    ``alone`` holds the unigram probabilities. ``quoted`` rescores the texts selected by the ``quoting`` mask, with each
    passage scored in its own language.
    """

    in_context: RaggedArray
    alone: RaggedArray
    quoted: RaggedArray
    quoting: np.ndarray


class KneserNeyCorpus:
    """Rows of ``text``, ``language`` (see ``language_key``) and ``learned``, with a model fit on the ``learned`` rows.

    Words are split on ASCII whitespace and are case-sensitive. Null and empty texts contribute nothing; duplicate rows
    are counted each time. ``describe`` is called with the texts and their words during tokenization and returns extra
    columns, whose schema is given by ``described``.
    """

    def __init__(
        self,
        texts: DataFrame,
        store: Store,
        order: int = 3,
        describe: Callable[[pa.Array, RaggedArray], dict] | None = None,
        described: str | None = None,
    ):
        require_positive(order=order)
        texts = texts.withColumns(
            {"text": sanitize_utf8(), "learned": col("learned").eqNullSafe(True)}
        )
        extra_fields = StructType.fromDDL(described) if describe else []
        self._order = order
        self._fields = [*texts.drop("text").schema.toNullable(), *extra_fields]
        schema = StructType(
            [
                StructField("rows", ArrayType(StructType(self._fields))),
                *StructType.fromDDL(_WORDS_SCHEMA),
            ]
        )
        blocks_df = texts.mapInArrow(
            partial(_split_into_blocks, BLOCK_TOKENS, describe), schema
        )
        spark, self._store = texts.sparkSession, store
        # The token count is not known yet, so use the shuffle partition count as the initial number of buckets.
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        with working_lots(spark) as write_partitioned:
            blocks = write_partitioned(
                "block",
                [blocks_df.withColumn("block", monotonically_increasing_id())],
                NUM_BLOCK_PARTITIONS,
                num_buckets,
            )
            with settings(spark, _PACKED_ROWS_CONF):
                self._learn(blocks, write_partitioned)

    def measure(
        self, function: Callable[[Predictions], dict], schema: str
    ) -> DataFrame:
        """Return each row without ``text``, plus the ``schema`` columns ``function`` computes from its predictions."""
        output_schema = StructType([*self._fields, *StructType.fromDDL(schema)])
        blocks = [df.drop(*_PARTIAL_COUNT_COLUMNS) for df in self._blocks]
        with settings(self._totals.sparkSession, _PACKED_ROWS_CONF):
            return self._in_steps(
                blocks,
                self._totals,
                partial(_score_block, self._order, function),
                output_schema,
            )

    def perplexities(self) -> DataFrame:
        """Return each text's perplexity, unigram perplexity, and the lower of its plain and quote-aware perplexity."""
        return self.measure(
            _perplexities,
            "perplexity double, unigram_perplexity double, quoting_perplexity double",
        )

    def _learn(
        self,
        blocks: PartitionedBlockStore,
        write_partitioned: Callable[..., PartitionedBlockStore],
    ) -> None:
        order = self._order
        store = self._store
        blocks_df = blocks.read()
        spark = blocks_df.sparkSession
        sizes = blocks_df.agg(F.sum("tokens"), F.sum("words")).first()
        num_tokens, num_vocab_entries = (size or 0 for size in sizes)
        hops = plan_hops(spark, num_tokens)
        num_waves = plan_waves(num_tokens)
        num_cores = spark.sparkContext.defaultParallelism
        self._scans = num_cores * (num_tokens // (num_cores * _SCAN_TOKENS) + 1)
        max_steps, coarse_steps = (
            (NUM_BLOCK_PARTITIONS, _FEW_STEPS) if num_waves > 1 else (1, 1)
        )
        # A block has far fewer distinct words than n-grams, so words need fewer shards, waves and partitions.
        word_hops = plan_hops(spark, num_vocab_entries)
        num_word_waves, num_partitions = -(-num_waves // 2), max_steps // gcd(
            max_steps, 2
        )
        word_ids = write_partitioned(
            "sender",
            assign_word_ids(blocks_df.coalesce(self._scans), word_hops, num_word_waves),
            num_partitions,
        )
        partitions = (
            to_token_blocks(*pair, order)
            for pair in zip(
                blocks.use_up(num_partitions),
                word_ids.use_up(num_partitions),
                strict=True,
            )
        )
        for length in range(order, 1, -1):
            # Blocks are smaller before any totals are attached, which leaves room for larger partitions and waves.
            num_partitions = coarse_steps if length == order else max_steps
            blocks = write_partitioned(
                "block",
                partitions,
                num_partitions,
                max(num_cores, num_tokens // (num_partitions * _BUCKET_TOKENS) + 1),
            )
            totals = write_partitioned(
                "sender",
                self._tally(
                    blocks.read(), length, hops, min(num_waves, num_partitions)
                ),
                num_partitions,
            )
            partitions = _with_totals(blocks, totals, num_partitions, order, length)
        self._blocks = [store(df, blocks.buckets) for df in partitions]

        word_totals = union_all(
            map(
                store,
                self._tally(union_all(self._blocks), 1, word_hops, num_word_waves),
            )
        )
        vocabularies = [
            union_all(self._blocks[step::coarse_steps]).select(*_VOCABULARY_COLUMNS)
            for step in range(coarse_steps)
        ]
        # Bucketing is not preserved across a union, so these few columns are shuffled.
        vocabularies = [df.coalesce(self._scans) for df in vocabularies]
        partial_counts = self._in_steps(
            vocabularies,
            word_totals,
            partial(_count_languages, ShuffleWave(word_hops[0])),
            SHARD_COUNTS_SCHEMA,
        )
        language_totals = store(aggregate_counts(partial_counts, word_hops))
        self._totals = word_totals.withColumn("length", lit(1)).union(
            language_totals.withColumn("length", lit(0))
        )

    def _tally(
        self, blocks: DataFrame, length: int, hops: list[ShuffleHop], num_waves: int
    ) -> Iterator[DataFrame]:
        projected_df = (
            blocks.select(*_VOCABULARY_COLUMNS, *_PARTIAL_COUNT_COLUMNS)
            if length == 1 < self._order
            else _drop_totals(blocks)
        )

        def count_wave(wave: ShuffleWave) -> DataFrame:
            return projected_df.coalesce(self._scans).mapInArrow(
                partial(_emit_ngram_counts, self._order, length, wave),
                SHARD_COUNTS_SCHEMA,
            )

        return aggregate_counts_in_waves(count_wave, hops, num_waves)

    def _in_steps(
        self,
        blocks: list[DataFrame],
        totals: DataFrame,
        function: Callable,
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup blocks with totals in steps, storing each result to free its shuffle files before the next step."""
        results = [
            _cogroup_with_totals(
                df,
                totals.filter(in_step("sender", step, len(blocks))).coalesce(
                    self._scans
                ),
                function,
                schema,
            )
            for step, df in enumerate(blocks)
        ]
        return union_all(map(self._store, results)) if len(results) > 1 else results[0]


def language_key() -> Column:
    """Hash ``lang`` into the model's language key. Null is treated as a separate language."""
    return xxhash64(col("lang").cast("string"))


class _NgramLevel(NamedTuple):
    """A block's n-grams of one order, with the index of the n-gram ending at each token and of each token's history.

    Each n-gram is sent with five counts: its ``adjusted`` count, the number of followers with an adjusted count of 1, 2
    and 3+, and the sum of the followers' counts in excess of 3. Each row of ``followers`` holds those three numbers and
    the sum of all follower counts. Each language also has a frequency spectrum (counts-of-counts) key, whose last four
    counts are the number of n-grams of the next higher order with adjusted counts 1 to 4. These determine the
    language's row of ``discounts``.
    """

    ngrams: np.ndarray
    histories: np.ndarray
    adjusted: np.ndarray
    followers: np.ndarray
    discounts: np.ndarray


def _build_ngram_level(
    tokens: TokenBlock, length: int, totals: list[np.ndarray]
) -> _NgramLevel:
    hashes, hash_indices = _ngram_hashes(tokens, length)
    ngrams, spectra = np.split(
        assign_run_ids(*_key_runs(tokens, hashes)), [len(hashes)]
    )
    spectra = np.column_stack([column[spectra] for column in totals[1:]]).astype(
        np.int64
    )
    if hash_indices is not None:
        ngrams, totals = hash_indices, [column.take(ngrams) for column in totals]
    adjusted, n1, n2, n3_plus, excess = totals
    followers = np.column_stack([n1, n2, n3_plus, n1 + 2 * n2 + 3 * n3_plus + excess])
    histories = np.roll(ngrams, 1) if length else ngrams
    return _NgramLevel(
        ngrams,
        histories,
        adjusted,
        followers,
        np.array([*map(_estimate_discounts, spectra)]),
    )


def _ngram_hashes(
    tokens: TokenBlock, length: int
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the hash of the n-gram ending at each token.

    Lengths 0 and 1 have low cardinality and are dictionary-encoded as distinct hashes plus an index per token. The
    zero-length n-gram is the language, which serves as the history of its unigrams.
    """
    if length > 1:
        return tokens.ngrams(length), None
    return (
        (tokens.vocabulary, tokens.numbers)
        if length
        else (mix64(tokens.language_keys), tokens.languages)
    )


def _key_runs(vocab: Vocabulary, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``argsort_with_run_starts`` to a block's keys of one order: ``hashes`` followed by the spectrum keys."""
    return argsort_with_run_starts(np.append(hashes, _spectrum_keys(vocab)))


def _spectrum_keys(vocab: Vocabulary) -> np.ndarray:
    return mix64(vocab.language_keys ^ _SPECTRUM_SALT)


def _split_into_blocks(
    size: int, describe: Callable | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts, num_tokens = [], 0
    for chunk in iter_chunks(batches):
        words = split_words(chunk["text"], lower_case=False)
        columns = {name: chunk[name] for name in chunk.schema.names if name != "text"}
        rows = pa.record_batch(
            columns | (describe(chunk["text"], words) if describe else {})
        )
        parts.append(Block(pa.concat_arrays([rows.to_struct_array()]), words))
        num_tokens += len(chunk) + len(words.values)
        if num_tokens >= size:
            yield _serialize_with_vocabulary_size(parts, num_tokens)
            parts, num_tokens = [], 0
    if parts:
        yield _serialize_with_vocabulary_size(parts, num_tokens)


def _serialize_with_vocabulary_size(
    parts: list[Block], num_tokens: int
) -> pa.RecordBatch:
    block = serialize_block(parts, num_tokens)
    return block.append_column(
        "words", pa.array([len(unpack_columns(block["vocabulary"][0].as_py())[0])])
    )


def _with_totals(
    blocks: PartitionedBlockStore,
    totals: PartitionedBlockStore,
    num_steps: int,
    order: int,
    length: int,
) -> Iterator[DataFrame]:
    """Consume both stores and yield the blocks joined with their totals for n-grams of the given length."""
    extra_fields = StructType.fromDDL(
        f"totals_{length} binary, spoken_for binary, spectra binary"
    )
    for blocks_df, totals_df in zip(
        blocks.use_up(num_steps), totals.use_up(num_steps), strict=True
    ):
        projected_df = blocks_df.drop(*_PARTIAL_COUNT_COLUMNS)
        yield _cogroup_with_totals(
            projected_df,
            totals_df,
            partial(_attach_totals, order, length),
            StructType([*projected_df.schema, *extra_fields]),
        )


def _drop_totals(blocks: DataFrame) -> DataFrame:
    return blocks.drop(*(name for name in blocks.columns if name.startswith("totals_")))


def _cogroup_with_totals(
    blocks: DataFrame, totals: DataFrame, function: Callable, schema: StructType | str
) -> DataFrame:
    cogrouped = blocks.groupBy("block").cogroup(totals.groupBy("sender"))
    return cogrouped.applyInArrow(
        lambda stored, answers: function(stored, answers), schema
    )


def _attach_totals(
    order: int, length: int, stored: pa.Table, answers: pa.Table
) -> pa.Table:
    """Append a block's n-gram totals and its partial counts for the next lower order.

    Bigram contributions to the word counts are pre-aggregated here, so counting words does not require the texts.
    Highest-order n-grams rarely repeat within a block, so their totals are stored per token to avoid a sort in scoring.
    """
    tokens, (is_first, *totals) = TokenBlock(stored, 0, order), unpack_responses(
        answers
    )
    runs = _key_runs(tokens, tokens.ngrams(length))
    num_tokens = len(tokens.numbers)
    deduped_counts = _deduplicate_counts(*runs, is_first * totals[0])[:num_tokens]
    partial_counts = [deduped_counts]
    if length == order:
        totals = [narrowed(totals[0]).take(assign_run_ids(*runs)[:num_tokens])]
    if length == 2:
        partial_counts = _lower_order_counts(
            tokens.numbers,
            len(tokens.vocabulary),
            deduped_counts,
            np.roll(deduped_counts, -1),
        )
    spectra = _counts_of_counts(tokens, tokens.languages, deduped_counts)
    for name, columns in {
        f"totals_{length}": totals,
        "spoken_for": partial_counts,
        "spectra": spectra,
    }.items():
        stored = stored.append_column(name, pa.array([pack_small_ints(*columns)]))
    return stored


def _deduplicate_counts(
    order: np.ndarray, is_run_start: np.ndarray, adjusted: np.ndarray
) -> np.ndarray:
    """Assign each key's count to the first hash in its run, and 0 to the duplicates."""
    adjusted = narrowed(adjusted)
    deduped_counts = np.zeros(len(order), adjusted.dtype)
    deduped_counts[order.compress(is_run_start)] = adjusted
    return deduped_counts


def _lower_order_counts(
    key_indices: np.ndarray,
    size: int,
    ending_counts: np.ndarray,
    follower_counts: np.ndarray,
) -> np.ndarray:
    """Compute the five counts of ``size`` keys from the longer n-grams ending in or following those at ``key_indices``.

    Each n-gram counts once as a continuation of its suffix and once as a follower of its history, in the first block
    that reported it.
    """
    counts = np.bincount(
        np.minimum(follower_counts, 3).astype(np.int64) * size + key_indices,
        minlength=5 * size,
    ).reshape(5, size)
    counts[0] = np.bincount(key_indices.compress(ending_counts > 0), minlength=size)
    frequent = np.flatnonzero(follower_counts > 3)
    np.add.at(
        counts[4], key_indices[frequent], follower_counts[frequent].astype(np.int64) - 3
    )
    return counts


def _counts_of_counts(
    vocab: Vocabulary, languages: np.ndarray, deduped_counts: np.ndarray
) -> np.ndarray:
    """Count the n-grams in each language that have an adjusted count of 1, 2, 3 and 4."""
    num_languages = len(vocab.language_keys)
    counts = np.minimum(deduped_counts, 5).astype(np.int64)
    return np.bincount(
        counts * num_languages + languages, minlength=6 * num_languages
    ).reshape(6, num_languages)[1:5]


def _emit_ngram_counts(
    order: int, length: int, wave: ShuffleWave, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, block_id in enumerate(batch["block"].to_pylist()):
            if length == order:
                yield build_count_requests(
                    block_id,
                    wave.hop,
                    *_count_highest_order(TokenBlock(batch, index, order), order, wave),
                )
                continue
            partial_counts, spectra = (
                unpack_small_ints(batch[name][index].as_py())
                for name in _PARTIAL_COUNT_COLUMNS
            )
            if length > 1:
                counts = _count_lower_order(
                    TokenBlock(batch, index, order),
                    length,
                    wave,
                    partial_counts[0],
                    np.array(spectra),
                )
            else:
                vocab = Vocabulary(batch, index)
                counts = _count_preaggregated(
                    vocab,
                    vocab.vocabulary,
                    wave,
                    np.array(partial_counts),
                    np.array(spectra),
                )
            yield build_count_requests(block_id, wave.hop, *counts)


def _count_languages(
    wave: ShuffleWave, stored: pa.Table, answers: pa.Table
) -> pa.Table:
    vocab, (is_first, adjusted, *_) = Vocabulary(stored, 0), unpack_responses(answers)
    languages = vocab.vocabulary_languages
    deduped_counts = _deduplicate_counts(
        *_key_runs(vocab, vocab.vocabulary), is_first * adjusted
    )[: len(languages)]
    partial_counts = _lower_order_counts(
        languages, len(vocab.language_keys), deduped_counts, deduped_counts
    )
    counts = _count_preaggregated(
        vocab,
        mix64(vocab.language_keys),
        wave,
        partial_counts,
        _counts_of_counts(vocab, languages, deduped_counts),
    )
    return pa.table(build_count_requests(stored["block"][0].as_py(), wave.hop, *counts))


def _count_highest_order(
    tokens: TokenBlock, order: int, wave: ShuffleWave
) -> list[np.ndarray]:
    hashes = tokens.ngrams(order)
    spectrum_keys = _spectrum_keys(tokens)
    positions = wave.places(hashes)
    keys, key_indices = distinct_hashes(
        np.append(hashes.take(positions), spectrum_keys[wave.places(spectrum_keys)])
    )
    return [
        keys,
        np.bincount(
            key_indices[: len(positions)].compress(tokens.counted().take(positions)),
            minlength=len(keys),
        ),
    ]


def _count_lower_order(
    tokens: TokenBlock,
    length: int,
    wave: ShuffleWave,
    deduped_counts: np.ndarray,
    spectra: np.ndarray,
) -> list:
    hashes = tokens.ngrams(length)
    spectrum_keys = _spectrum_keys(tokens)
    positions = wave.places(hashes)
    languages = wave.places(spectrum_keys)
    keys, key_indices = distinct_hashes(
        np.append(hashes.take(positions), spectrum_keys[languages])
    )
    ending_counts = deduped_counts.take(positions)
    follower_counts = deduped_counts.take(positions + 1, mode="wrap")
    counts = _lower_order_counts(
        key_indices[: len(positions)], len(keys), ending_counts, follower_counts
    )
    counts[1:, key_indices[len(positions) :]] = spectra[:, languages]
    return [keys, *counts]


def _count_preaggregated(
    vocab: Vocabulary,
    hashes: np.ndarray,
    wave: ShuffleWave,
    partial_counts: np.ndarray,
    spectra: np.ndarray,
) -> list:
    """Return the keys and counts of words or languages whose five ``partial_counts`` are pre-aggregated per block."""
    hashes, partial_counts = np.append(hashes, _spectrum_keys(vocab)), np.hstack(
        [partial_counts, np.insert(spectra, 0, 0, axis=0)]
    )
    positions = wave.places(hashes)
    keys, key_indices = distinct_hashes(hashes.take(positions))
    return [
        keys,
        *(
            np.bincount(key_indices, column.take(positions), len(keys)).astype(np.int64)
            for column in partial_counts
        ),
    ]


def _score_block(
    order: int,
    function: Callable[[Predictions], dict],
    stored: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    def get_totals(length: int) -> list[np.ndarray]:
        if length > 1:
            return unpack_small_ints(stored[f"totals_{length}"][0].as_py())
        return unpack_responses(answers.filter(pc.equal(answers["length"], length)))[1:]

    rows = stored["rows"][0].values
    tokens = TokenBlock(stored, 0, order)
    context_log_probs, unigram_log_probs = _log_probabilities(tokens, order, get_totals)
    plain_sizes, quoted_sizes = np.split(tokens.sizes + 1, [len(rows)])
    predictions = Predictions(
        RaggedArray.of_sizes(context_log_probs[: plain_sizes.sum()], plain_sizes),
        RaggedArray.of_sizes(unigram_log_probs[: plain_sizes.sum()], plain_sizes),
        RaggedArray.of_sizes(context_log_probs[plain_sizes.sum() :], quoted_sizes),
        tokens.quoting,
    )
    return pa.table(
        {field.name: rows.field(field.name) for field in rows.type}
        | function(predictions)
    )


def _log_probabilities(
    tokens: TokenBlock, order: int, get_totals: Callable[[int], list]
) -> list[np.ndarray]:
    """Return the in-context and unigram log10 probabilities of all predicted tokens."""
    (adjusted,) = get_totals(order)
    if order == 1:
        adjusted = adjusted.take(
            assign_run_ids(*_key_runs(tokens, tokens.vocabulary))
        ).take(tokens.numbers)
    levels = [
        _build_ngram_level(tokens, length, get_totals(length))
        for length in reversed(range(order))
    ]
    is_training = tokens.learned()
    log_probs = []
    for start in range(0, len(adjusted), _CHUNK_TOKENS):
        span = slice(start, start + _CHUNK_TOKENS)
        probs = _probabilities(
            levels, span, tokens.languages[span], adjusted[span], is_training[span]
        )
        log_probs.append(
            [np.log10(column.compress(tokens.predicted[span])) for column in probs]
        )
    return [np.concatenate(column) for column in zip(*log_probs, strict=True)]


def _probabilities(
    levels: list[_NgramLevel],
    span: slice,
    languages: np.ndarray,
    adjusted: np.ndarray,
    left_out: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the in-context and unigram probabilities of each token in a span.

    Leaving out an occurrence decrements its suffix's count only if it was the n-gram's only occurrence. Unigrams back
    off to a uniform distribution over the language's vocabulary plus one entry for out-of-vocabulary words.
    """
    context_prob, weight = 0.0, 1.0
    for level in levels:
        followers = np.ascontiguousarray(
            level.followers.take(level.histories[span], axis=0).T, float
        )
        discounted_prob, backoff = _interpolation_terms(
            level.discounts, languages, adjusted, left_out, followers
        )
        context_prob = context_prob + weight * discounted_prob
        weight = weight * backoff
        left_out = left_out & (adjusted == 1)
        adjusted = level.adjusted.take(level.ngrams[span])
    uniform_prob = np.where(adjusted > 0, 1 / (adjusted - left_out + 1), np.nan)
    return (
        context_prob + weight * uniform_prob,
        discounted_prob + backoff * uniform_prob,
    )


def _interpolation_terms(
    discounts: np.ndarray,
    languages: np.ndarray,
    adjusted: np.ndarray,
    left_out: np.ndarray,
    followers: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's discounted probability given its history, and the history's backoff weight."""
    run_starts = np.flatnonzero(run_start_mask(languages))
    run_languages = languages[run_starts].astype(np.int64)
    run_lengths = np.diff(run_starts, append=len(languages))
    row_offsets = np.repeat(run_languages * discounts.shape[1], run_lengths)
    remaining = adjusted - left_out
    total = followers[3] - left_out
    discount = discounts.take(np.minimum(remaining, 3) + row_offsets)
    backoff_mass = discount - discounts.take(np.minimum(adjusted, 3) + row_offsets)
    for count, num_ngrams in enumerate(followers[:3], 1):
        backoff_mass += (
            np.repeat(discounts[run_languages, count], run_lengths) * num_ngrams
        )
    unseen = np.flatnonzero(total == 0)
    backoff_mass[unseen] = total[unseen] = 1
    return (remaining - discount) / total, backoff_mass / total


def _estimate_discounts(ngrams: np.ndarray) -> np.ndarray:
    """Estimate the discounts for adjusted counts of 0, 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if ngrams.all():
        counts = np.arange(1, 4)
        estimates = (
            counts
            - (counts + 1)
            * ngrams[0]
            / (ngrams[0] + 2 * ngrams[1])
            * ngrams[1:]
            / ngrams[:-1]
        )
        if (estimates > 0).all():
            return np.array([0.0, *estimates])
    return np.array(_FALLBACK_DISCOUNTS)


def _perplexities(predictions: Predictions) -> dict:
    context_ppl, unigram_ppl, quoted_ppl = (
        10 ** (-log_probs.sums(log_probs.values) / log_probs.sizes)
        for log_probs in predictions[:3]
    )
    min_ppl = context_ppl.copy()
    min_ppl[predictions.quoting] = np.fmin(context_ppl[predictions.quoting], quoted_ppl)
    metrics = {
        "perplexity": context_ppl,
        "unigram_perplexity": unigram_ppl,
        "quoting_perplexity": min_ppl,
    }
    return {
        name: pa.array(values, mask=np.isnan(values))
        for name, values in metrics.items()
    }
