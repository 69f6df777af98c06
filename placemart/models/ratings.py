"""Predict star ratings from review text to impute ratings that could not be parsed."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from placemart.functions.text import has_content
from placemart.models.features import (
    TEST,
    TRAIN,
    Predictions,
    assign_train_test_split,
    terms,
)
from placemart.operators.marts import star_rating
from placemart.session import materialize

NEUTRAL_RATING = 3.0
NUM_HASH_FEATURES = 2**16


def predict_ratings(reviews: DataFrame) -> Predictions:
    """Predict the expected rating of each review that has text, using naive Bayes on hashed terms.

    Training is a single aggregation, and the model size does not grow with the data. The report compares the
    mean absolute error on the test set with a baseline that always predicts the mean training rating.
    """
    split = when(star_rating().isNull(), "unrated").otherwise(
        assign_train_test_split("review_id")
    )
    examples = reviews.filter(has_content("review_text")).select(
        "facility_id",
        "review_id",
        "rating",
        split.alias("split"),
        terms("review_text").alias("terms"),
    )
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    examples = materialize(hashing_tf.transform(examples).drop("terms"))
    training = examples.filter(col("split") == TRAIN)
    rating_counts = dict(training.groupBy("rating").count().collect())

    if rating_counts:
        baseline = sum(rating * count for rating, count in rating_counts.items()) / sum(
            rating_counts.values()
        )
        # Each partition emits a full set of term counts, so cap the partition count at the number of cores.
        num_cores = reviews.sparkSession.sparkContext.defaultParallelism
        model = NaiveBayes(labelCol="rating").fit(training.coalesce(num_cores))
        scored = model.transform(examples).withColumn(
            "chances", vector_to_array("probability")
        )
        expected_rating = sum(
            col("chances")[index] * rating
            for index, rating in enumerate(sorted(rating_counts))
        )
        with_prediction = scored.withColumn(
            "predicted_rating", F.round(expected_rating, 6)
        )
    else:
        baseline = NEUTRAL_RATING
        with_prediction = examples.withColumn("predicted_rating", lit(NEUTRAL_RATING))

    predictions = with_prediction.select(
        "facility_id", "review_id", "rating", "split", "predicted_rating"
    )
    report = predictions.filter(col("split") == TEST).agg(
        F.count("*").alias("test_rows"),
        avg(F.abs(col("predicted_rating") - col("rating"))).alias("model_error"),
        avg(F.abs(baseline - col("rating"))).alias("baseline_error"),
    )
    return Predictions(predictions, report)
