"""Quality rules: reject texts that are short, repetitive, or perplexity outliers for their language."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    log10,
    median,
    octet_length,
    regexp_replace,
    struct,
    when,
)

from placemart.llm.frames import store, working_tables
from placemart.llm.kneser_ney import KneserNeyCorpus, language_key
from placemart.llm.text_statistics import STATISTICS_SCHEMA, SYMBOLS, text_statistics
from placemart.operators.relational import skew_safe_join


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Per-language perplexity bounds are ``median / lower_factor`` and ``median * upper_factor``.

    Unlike percentile cutoffs, these bounds reject nothing from a clean corpus and are not widened by low-quality text.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    lower_factor: float = 10.0
    upper_factor: float = 5.0


def is_prose(max_symbol_ratio: float = 0.02) -> Column:
    """Return a predicate matching ``text`` with few enough symbols and exclamation marks to use as training data."""
    symbols = regexp_replace("text", f"[^{SYMBOLS}!]+", "")
    return octet_length(symbols) <= max_symbol_ratio * octet_length("text")


def evaluate_quality(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    rules: QualityRules = QualityRules(),
    train_filter: Column | None = None,
) -> DataFrame:
    """Evaluate ``text`` with a per-``lang`` model trained on rows matching ``train_filter`` (default: all prose).

    Returns one row per input row: its ``keys``, the ``text_statistics`` counts, ``base_failed`` (too few words or too
    many repeated), ``kept``, any rejection ``reason``, the ``perplexity`` and its language's bounds. Medians are
    computed over all texts that pass the base rules. Heavy duplication lowers any text's perplexity, and deduplication
    should keep one copy, so a text is rejected for low perplexity only if its unigram perplexity is also below the
    unigram median by the same factor. A good text may quote other languages, so the upper bound applies to
    ``quoting_perplexity``, which scores each quoted passage in its own language and never exceeds ``perplexity``.

    Languages with no training rows fall back to a model and bounds pooled across all languages, which requires a
    second pass over ``docs``. If no language has training rows, the pooled model is trained on every text.

    Null or empty text has no words and is rejected. A null ``lang`` is treated as a separate language. Duplicate rows
    get identical results, and the bounds are inclusive. Other columns are ignored.
    """
    train_filter = (is_prose() if train_filter is None else train_filter).alias(
        "learned"
    )
    texts = docs.select(
        struct(*keys).alias("keys"),
        "text",
        language_key().alias("language"),
        train_filter,
    )
    too_short = col("n_words") < rules.min_words
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    scored_df = _score_by_language_or_pool(texts, too_short | repetitive, rules)
    reason = (
        when(too_short, "too_short")
        .when(repetitive, "repetitive")
        .when(expr("quoting_perplexity > upper_band"), "high_perplexity")
        .when(
            expr("perplexity < lower_band AND unigram_perplexity < lower_unigram_band"),
            "low_perplexity",
        )
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    result_cols = ["base_failed", reason.isNull().alias("kept"), reason.alias("reason")]
    return scored_df.select(
        "keys.*",
        *count_cols,
        *result_cols,
        "perplexity",
        "quoting_perplexity",
        "lower_band",
        "upper_band",
    )


def _median(perplexity_col: str) -> Column:
    """Compute the median on a rounded log scale, so it needs only a few hundred histogram bins at any row count."""
    return F.pow(10, median(F.round(log10(perplexity_col), 2)))


def _score_by_language_or_pool(
    texts: DataFrame, base_failed: Column, rules: QualityRules
) -> DataFrame:
    texts = texts.withColumn("own_language", col("language"))
    metrics_df = _compute_quality_metrics(texts, base_failed)
    scored_df = metrics_df.filter("perplexity IS NOT NULL")
    unscored_df = metrics_df.filter("perplexity IS NULL")
    if unscored_df.isEmpty():
        return _with_perplexity_bounds(metrics_df, rules)
    pooled_df = texts.withColumns(
        {
            "language": lit(0).cast("bigint"),
            "learned": col("learned") | scored_df.isEmpty(),
        }
    )
    fallback_df = _with_perplexity_bounds(
        _compute_quality_metrics(pooled_df, base_failed), rules
    )
    fallback_df = skew_safe_join(
        fallback_df,
        unscored_df.select("own_language").distinct(),
        ["own_language"],
        "left_semi",
    )
    return _with_perplexity_bounds(scored_df, rules).unionByName(fallback_df)


def _compute_quality_metrics(texts: DataFrame, base_failed: Column) -> DataFrame:
    with working_tables(texts.sparkSession) as materialize:
        corpus = KneserNeyCorpus(
            texts, materialize, describe=text_statistics, described=STATISTICS_SCHEMA
        )
        return store(corpus.perplexities()).withColumn("base_failed", base_failed)


def _with_perplexity_bounds(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    bounds_df = (
        metrics_df.filter("NOT base_failed")
        .groupBy("language")
        .agg(
            (_median("perplexity") / rules.lower_factor).alias("lower_band"),
            (_median("perplexity") * rules.upper_factor).alias("upper_band"),
            (_median("unigram_perplexity") / rules.lower_factor).alias(
                "lower_unigram_band"
            ),
        )
    )
    return skew_safe_join(metrics_df, bounds_df, ["language"])
