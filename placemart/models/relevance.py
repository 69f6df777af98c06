"""Learn a relevance model so that reviews can be ranked without a paid search."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    floor,
    length,
    lit,
    log1p,
    octet_length,
)

from placemart.models.features import TEST, TRAIN, Predictions, assign_train_test_split
from placemart.operators.marts import STARS
from placemart.operators.relational import skew_safe_join, with_running_total
from placemart.session import materialize

SNAPSHOT_KEYS = ["facility_id", "rank_source", "extracted_at"]
RIDGE_PENALTY = 1e-3

_BUCKETS_PER_SCORE_UNIT = 4096


def score_relevance(ranks: DataFrame) -> Predictions:
    """Compute a ``score`` for each ranked review from its text length and rating; higher means more relevant.

    A ridge regression, fitted in one pass, predicts a review's normalized rank within its snapshot.
    The train/test split is by facility, and the report is ``compute_pairwise_accuracy`` on the test set.
    """
    featurized = ranks.withColumns(
        {"split": assign_train_test_split("facility_id"), "signals": _build_features()}
    )
    columns = [
        "facility_id",
        "review_id",
        "rank_source",
        "extracted_at",
        "rank_position",
        "split",
    ]
    examples = materialize(featurized.select(*columns, "signals")).withColumn(
        "features", array_to_vector("signals")
    )
    training = _with_depth(examples.filter(col("split") == TRAIN))
    labelled = materialize(
        training.selectExpr("features", "1 - rank_position / (depth + 1) AS label")
    )
    if labelled.agg(F.max("label") > F.min("label")).first()[0]:
        model = LinearRegression(
            solver="normal", regParam=RIDGE_PENALTY, predictionCol="score"
        ).fit(labelled)
        scored = model.transform(examples)
    else:
        scored = examples.withColumn("score", lit(0.5))
    predictions = scored.select(*columns, "score")
    return Predictions(
        predictions, compute_pairwise_accuracy(predictions.filter(col("split") == TEST))
    )


def compute_pairwise_accuracy(scored: DataFrame) -> DataFrame:
    """Compute the fraction of differently ranked pairs within a snapshot that the scores order correctly.

    Tied scores get half credit. Pairs are counted without a self-join: any two positions have exactly one
    most significant differing bit, so for each bit, rows sharing all higher bits split into an upper and a
    lower half. A running total ordered by score then counts the lower-half rows that each upper row outscores.
    """
    block_keys = [*SNAPSHOT_KEYS, "bit", "higher_bits"]
    bits = _with_depth(scored).withColumn(
        "bit", expr("explode(sequence(0, length(bin(depth)) - 1))")
    )
    counts = (
        bits.withColumn("higher_bits", expr("shiftright(rank_position, bit + 1)"))
        .groupBy(*block_keys, "score")
        .agg(
            expr("count_if(getbit(rank_position, bit) = 0) AS upper"),
            expr("count_if(getbit(rank_position, bit) = 1) AS lower"),
        )
    )
    score_bucket = floor(col("score") * _BUCKETS_PER_SCORE_UNIT)
    running_totals = with_running_total(
        counts, "lower_so_far", col("lower"), block_keys, "score", score_bucket
    )
    block_totals = running_totals.groupBy(*block_keys).agg(
        expr("sum(upper) * sum(lower) AS pairs"),
        expr("sum(upper * (lower_so_far - lower / 2)) AS earned"),
    )
    return block_totals.selectExpr(
        "coalesce(sum(pairs), 0) AS test_pairs",
        "try_divide(sum(earned), sum(pairs)) AS agreement",
    )


def _with_depth(ranks: DataFrame) -> DataFrame:
    """Add ``depth``, the maximum rank position in the row's snapshot."""
    return skew_safe_join(
        ranks,
        ranks.groupBy(*SNAPSHOT_KEYS).agg(F.max("rank_position").alias("depth")),
        SNAPSHOT_KEYS,
    )


def _build_features() -> Column:
    log_length = log1p(coalesce(length("review_text"), lit(0)))
    log_byte_length = log1p(coalesce(octet_length("review_text"), lit(0)))
    flags = [log_length == 0, *(col("rating").eqNullSafe(rating) for rating in STARS)]
    return array(
        log_length,
        log_length * log_length,
        log_byte_length,
        *(flag.cast("double") for flag in flags)
    )
