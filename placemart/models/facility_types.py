"""Predict a facility's type from its name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    when,
)

from placemart.functions.text import has_content
from placemart.models.features import (
    TEST,
    TRAIN,
    Predictions,
    assign_train_test_split,
    terms,
)
from placemart.operators.relational import skew_safe_join
from placemart.session import materialize

# Pseudo-count of negative examples added to each term, so rare terms carry little weight.
VOTE_SMOOTHING = 3
# A vote's weight is the term's confidence raised to this power, so one strong predictor outweighs many weak ones.
VOTE_WEIGHT_EXPONENT = 4


def predict_types(facilities: DataFrame) -> Predictions:
    """Predict facility types by weighted vote, where each name term votes for its most frequent training label.

    The model is a table with one row per term, so neither terms nor types need to fit on one machine. Names
    with no known terms fall back to the majority class, which is also the baseline in the evaluation report.
    """
    split = when(
        has_content("facility_type"), assign_train_test_split("facility_name")
    ).otherwise("untyped")
    tokenized = facilities.filter(has_content("facility_name")).withColumns(
        {"split": split, "terms": array_distinct(terms("facility_name"))}
    )
    examples = materialize(
        tokenized.select("facility_id", "facility_type", "split", "terms")
    )
    training = examples.filter(col("split") == TRAIN)
    majority_class = (
        training.groupBy("facility_type")
        .count()
        .orderBy(desc("count"), "facility_type")
        .first()
    )
    baseline = lit(majority_class and majority_class.facility_type).cast("string")

    facility_terms = examples.select("facility_id", explode("terms").alias("term"))
    votes = skew_safe_join(
        facility_terms, _compute_term_votes(training), ["term"], "inner"
    )
    vote_totals = votes.groupBy("facility_id", "vote").agg(
        F.sum("weight").alias("weight")
    )
    top_votes = vote_totals.groupBy("facility_id").agg(
        expr("min(struct(-weight, vote)).vote AS vote")
    )
    predictions = materialize(
        examples.join(top_votes, "facility_id", "left").select(
            "facility_id",
            "facility_type",
            "split",
            coalesce("vote", baseline).alias("predicted_type"),
        )
    )
    report = predictions.filter(col("split") == TEST).agg(
        count("*").alias("test_rows"),
        avg((col("facility_type") == col("predicted_type")).cast("int")).alias(
            "model_accuracy"
        ),
        avg((col("facility_type") == baseline).cast("int")).alias("baseline_accuracy"),
    )
    return Predictions(predictions, report)


def _compute_term_votes(training: DataFrame) -> DataFrame:
    """Compute each term's ``vote`` and ``weight``. Weights are integers, so their sum is order-independent."""
    counts = (
        training.select("facility_type", explode("terms").alias("term"))
        .groupBy("term", "facility_type")
        .count()
    )
    confidence = F.max("count") / (F.sum("count") + VOTE_SMOOTHING)
    return counts.groupBy("term").agg(
        expr("min(struct(-count, facility_type)).facility_type AS vote"),
        ceil(F.pow(confidence, VOTE_WEIGHT_EXPONENT) * 1e9).alias("weight"),
    )
