"""Reports on ratings and rankings, and their history."""

from pyspark.sql import DataFrame, SparkSession

from placemart.functions.text import first_non_whitespace
from placemart.operators import history, marts, reports
from placemart.queries import defaults, views
from placemart.session import materialize

_DATED_RATING = ("rating", "review_date")


def facility_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per facility with its review count, star ratings and date range."""
    # Review texts are only counted, so keep one non-whitespace character of each to reduce sort and shuffle size.
    observations = views.review_sightings(spark, data_dir).withColumn(
        "review_text", first_non_whitespace("review_text")
    )
    reviews = marts.fact_reviews(observations, (*_DATED_RATING, "review_text"))
    return reports.build_scorecards(reviews, views.facilities(spark, data_dir))


def rating_rollup_by_type_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review volume and rating by facility type and month, with subtotals."""
    return reports.build_rating_rollup(
        views.reviews(spark, data_dir, _DATED_RATING), views.facilities(spark, data_dir)
    )


def top_facilities_by_type(
    spark: SparkSession, data_dir: str, places: int = 10, min_ratings: int = 5
) -> DataFrame:
    """Return the top-rated facilities of each type."""
    ratings = views.reviews(spark, data_dir, ["rating"])
    return reports.get_top_facilities_by_type(
        ratings, views.facilities(spark, data_dir), places, min_ratings
    )


def facility_rolling_rating(
    spark: SparkSession, data_dir: str, window_days: int = 30
) -> DataFrame:
    """Compare each facility's rolling and cumulative ratings for every day on which it was reviewed."""
    return reports.compute_rolling_ratings(
        views.reviews(spark, data_dir, _DATED_RATING), window_days
    )


def relevance_rank_summary(
    spark: SparkSession, data_dir: str, rank_limit: int = defaults.RANK_LIMIT
) -> DataFrame:
    """Compare each facility's top-ranked reviews with all its reviews, and count stale ranks."""
    ratings = materialize(
        views.reviews(spark, data_dir, ["rating"]).select(
            "facility_id", "review_id", "rating"
        )
    )
    return reports.summarize_ranks(
        views.load_ranks(spark, data_dir, rank_limit), ratings
    )


def facility_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, location and type changes that the dimension overwrites, as SCD Type 2 validity periods."""
    return history.build_facility_history(views.facility_sightings(spark, data_dir))


def review_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rating or text change between two fetches of a review."""
    return history.detect_review_edits(views.review_sightings(spark, data_dir))


def relevance_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track reviews entering, leaving and moving within a facility's ranking between consecutive fetches."""
    return history.compute_rank_changes(views.rank_sightings(spark, data_dir))
