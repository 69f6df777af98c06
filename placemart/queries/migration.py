"""Reconcile the legacy system's output with the marts."""

from pyspark.sql import DataFrame, SparkSession

from placemart.operators import audit, matching, sketches
from placemart.plans.gates import KeyAuditSpec, audit_rows
from placemart.queries import views
from placemart.session import new_scratch_path
from placemart.sources.inputs import read_input
from placemart.tables import (
    DIM_FACILITIES,
    FACT_REVIEWS,
    LEGACY_FACILITIES,
    LEGACY_REVIEWS,
)


def audit_reviews_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row report of review ids found only in the legacy data or only in the review fact."""
    return _audit_reviews(spark, data_dir, ["review_id"])


def audit_reviews_by_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row report reconciling legacy reviews with the review fact on review id and facility id."""
    return _audit_reviews(spark, data_dir, ["review_id", "facility_id"])


def audit_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row report reconciling legacy facility ids with the facility dimension."""
    legacy_df = read_input(spark, data_dir, LEGACY_FACILITIES)
    spec = KeyAuditSpec(DIM_FACILITIES.name, ["facility_id"])
    return audit_rows(
        legacy_df, views.facilities(spark, data_dir), spec, new_scratch_path(spark)
    )


def list_missing_review_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the review keys present on only one side, so they can be repaired."""
    key_cols = FACT_REVIEWS.key
    reviews = views.reviews(spark, data_dir, only=())
    key_counts = audit.count_rows_per_key(
        read_input(spark, data_dir, LEGACY_REVIEWS), reviews, key_cols, key_cols
    )
    return audit.find_unmatched_keys(key_counts, key_cols)


def explain_missing_review_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each legacy review key is missing from the fact table, and suggest its likely match."""
    return audit.suggest_key_repairs(
        read_input(spark, data_dir, LEGACY_REVIEWS),
        views.review_sightings(spark, data_dir),
    )


def audit_review_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews in each legacy file whose rating, date or text differs from the fact table."""
    return audit.count_value_mismatches(
        read_input(spark, data_dir, LEGACY_REVIEWS), views.reviews(spark, data_dir)
    )


def approx_audit_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap between legacy and current review keys, as a cheap check before the exact audit."""
    return sketches.estimate_key_overlap(
        read_input(spark, data_dir, LEGACY_REVIEWS),
        views.review_sightings(spark, data_dir),
    )


def match_legacy_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match legacy facilities with unknown ids to the facility dimension by name and address."""
    return matching.match_facilities(
        read_input(spark, data_dir, LEGACY_FACILITIES),
        views.facilities(spark, data_dir),
    )


def _audit_reviews(spark: SparkSession, data_dir: str, keys: list[str]) -> DataFrame:
    legacy_df = read_input(spark, data_dir, LEGACY_REVIEWS)
    spec = KeyAuditSpec(FACT_REVIEWS.name, keys)
    return audit_rows(
        legacy_df,
        views.reviews(spark, data_dir, only=()),
        spec,
        new_scratch_path(spark),
    )
