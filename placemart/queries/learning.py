"""Models trained on the marts. Those with a holdout set write a JSON evaluation report and log its path."""

import logging

from pyspark.sql import DataFrame, SparkSession

from placemart.models.author_bias import compute_adjusted_ratings
from placemart.models.facility_types import predict_types
from placemart.models.features import Predictions
from placemart.models.ratings import predict_ratings
from placemart.models.relevance import score_relevance
from placemart.models.segments import cluster_by_rating_distribution
from placemart.models.topics import extract_review_topics
from placemart.queries import views
from placemart.session import new_scratch_path
from placemart.sources.outputs import write_json

log = logging.getLogger(__name__)


def author_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's rating adjusted for author bias, estimated from the authors' ratings elsewhere."""
    return compute_adjusted_ratings(views.load_ranks(spark, data_dir))


def predict_missing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating from the text of every review, including those whose rating could not be parsed."""
    return _log_report_and_get_rows(predict_ratings(views.reviews(spark, data_dir)))


def predict_facility_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a type from the name of every facility, including those with a missing type."""
    return _log_report_and_get_rows(predict_types(views.facilities(spark, data_dir)))


def learn_relevance_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a relevance score for every ranked review without sending a search request."""
    return _log_report_and_get_rows(score_relevance(views.load_ranks(spark, data_dir)))


def segment_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster facilities with enough ratings into five segments by rating distribution."""
    return cluster_by_rating_distribution(views.reviews(spark, data_dir, ["rating"]))


def discover_review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract review topics per facility type, with the frequency of positive and negative mentions."""
    return extract_review_topics(
        views.reviews(spark, data_dir), views.facilities(spark, data_dir)
    )


def _log_report_and_get_rows(predictions: Predictions) -> DataFrame:
    report_path = write_json(
        predictions.report, new_scratch_path(predictions.rows.sparkSession)
    )
    log.info("test report written to %s", report_path)
    return predictions.rows
