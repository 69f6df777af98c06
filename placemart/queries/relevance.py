"""Select search targets and join recent reviews to their search ranks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from placemart.operators.marts import RECENCY_ORDER, get_latest_observations
from placemart.operators.targets import filter_recent_reviews, select_search_targets
from placemart.parameters import require_positive
from placemart.plans.relevance import run_relevance, write_targets
from placemart.queries import defaults, views
from placemart.session import materialize, new_scratch_path
from placemart.sources.inputs import create_scratch_warehouse
from placemart.tables import FACT_REVIEWS, RAW_TABLES


def build_serp_targets(
    spark: SparkSession,
    data_dir: str,
    as_of: date = defaults.AS_OF,
    days_back: int = defaults.DAYS_BACK,
    row_limit: int | None = None,
) -> DataFrame:
    """Write and return the recently reviewed facilities that have a URL, numbered by priority."""
    require_positive(days_back=days_back, row_limit=row_limit)
    required_cols = (*FACT_REVIEWS.key, *RECENCY_ORDER, "review_date", "review_url")
    observations = materialize(
        views.review_sightings(spark, data_dir).select(*required_cols)
    )
    reviews = get_latest_observations(
        observations.drop("review_url"), FACT_REVIEWS.key, RECENCY_ORDER
    )
    recent_reviews = filter_recent_reviews(reviews, as_of, days_back)
    targets = select_search_targets(
        recent_reviews, views.facilities(spark, data_dir), observations, row_limit
    )
    return write_targets(targets, new_scratch_path(spark), row_limit).targets


def build_serp_targets_limited(
    spark: SparkSession, data_dir: str, row_limit: int = defaults.TARGET_LIMIT
) -> DataFrame:
    """Write and return only the top ``row_limit`` targets, to stay within a budget of paid requests."""
    return build_serp_targets(spark, data_dir, row_limit=row_limit)


def recent_reviews_with_relevance(
    spark: SparkSession,
    data_dir: str,
    as_of: date = defaults.AS_OF,
    days_back: int = defaults.DAYS_BACK,
    rank_limit: int = defaults.RANK_LIMIT,
) -> DataFrame:
    """Run the relevance pipeline, including exports, and return the targets' recent reviews with their best rank."""
    warehouse = create_scratch_warehouse(spark, data_dir, *RAW_TABLES.values())
    return run_relevance(
        warehouse, new_scratch_path(spark), as_of, days_back, rank_limit
    ).reviews
