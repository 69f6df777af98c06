"""Entity resolution for facilities and reviews that appear under multiple ids."""

from pyspark.sql import DataFrame, SparkSession

from placemart.operators import identity
from placemart.queries import views
from placemart.sources.inputs import read_input
from placemart.tables import RAW_FACILITIES


def resolve_facility_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each facility id or URL to a canonical id, following links transitively."""
    return identity.resolve_facility_ids(read_input(spark, data_dir, RAW_FACILITIES))


def unify_reviews_across_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the review fact using canonical facility ids, so a review fetched under two aliases counts once."""
    return identity.deduplicate_reviews_across_aliases(
        views.reviews(spark, data_dir), resolve_facility_identities(spark, data_dir)
    )


def same_review_under_many_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate reviews in the fact table, each with the id to keep."""
    return identity.find_duplicate_reviews(views.reviews(spark, data_dir))
