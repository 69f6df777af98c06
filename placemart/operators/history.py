"""Reconstruct the change history that the marts overwrite for facilities, reviews and rankings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, sha2, struct, unhex

from placemart.operators.marts import RECENCY_ORDER
from placemart.operators.relational import (
    get_latest_records,
    skew_safe_join,
    time_bucket,
    with_lag_and_lead,
    with_running_total,
)
from placemart.session import materialize

TRACKED_ATTRIBUTES = ("facility_type", "facility_name", "address")


def build_facility_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each facility's type, name and address. ``valid_to`` is exclusive."""
    keys = ["facility_id"]
    timeline = _build_timeline(
        observations.withColumn("attributes", struct(*TRACKED_ATTRIBUTES)),
        keys,
        ["attributes"],
    )
    flagged = timeline.selectExpr(
        *keys,
        "extracted_at",
        "next.extracted_at AS next_at",
        "if(attributes IS DISTINCT FROM previous.attributes, attributes, NULL) AS change",
    )
    change_flag = col("change").isNotNull().cast("bigint")
    versioned = with_running_total(
        flagged,
        "version_no",
        change_flag,
        keys,
        "extracted_at",
        time_bucket("extracted_at"),
    )
    versions = versioned.groupBy(*keys, "version_no").agg(
        F.max("change").alias("attributes"),
        F.min("extracted_at").alias("valid_from"),
        max_by("next_at", "extracted_at").alias("valid_to"),
        count("*").alias("sighting_count"),
    )
    return versions.select(
        *keys, "version_no", "attributes.*", "valid_from", "valid_to", "sighting_count"
    )


def detect_review_edits(observations: DataFrame) -> DataFrame:
    """Return one row per fetch in which a review's rating or text changed. Text is shuffled as a SHA-256 digest."""
    keys = ["facility_id", "review_id"]
    hashed = observations.withColumn("digest", unhex(sha2("review_text", 256)))
    transitions = _build_timeline(hashed, keys, ["rating", "digest"]).selectExpr(
        *keys,
        "extracted_at",
        "previous.extracted_at AS previous_extracted_at",
        "previous.rating AS old_rating",
        "rating AS new_rating",
        "digest IS DISTINCT FROM previous.digest AS text_changed",
    )
    return transitions.filter(
        "previous_extracted_at IS NOT NULL AND (text_changed OR old_rating IS DISTINCT FROM new_rating)"
    )


def compute_rank_changes(observations: DataFrame) -> DataFrame:
    """Compute rank movement between consecutive snapshots of a ranking for every review in either snapshot."""
    ranking_keys = ["facility_id", "rank_source"]
    snapshot_keys = [*ranking_keys, "extracted_at"]
    positions = materialize(
        observations.groupBy(*snapshot_keys, "review_id").agg(
            F.min("rank_position").alias("position")
        )
    )
    snapshots = with_lag_and_lead(
        positions.select(*snapshot_keys).distinct(), ranking_keys, "extracted_at"
    )
    # Emit each position twice: as new_position relative to the previous snapshot and as old_position for the next.
    stacked = skew_safe_join(positions, snapshots, snapshot_keys, "inner").selectExpr(
        *ranking_keys,
        "review_id",
        """stack(2,
            previous.extracted_at, extracted_at, NULL, position,
            extracted_at, next.extracted_at, position, NULL
        ) AS (previous_extracted_at, extracted_at, old_position, new_position)""",
    )
    transitions = (
        stacked.dropna(subset=["previous_extracted_at", "extracted_at"])
        .groupBy(*snapshot_keys, "review_id", "previous_extracted_at")
        .agg(
            F.min("old_position").alias("old_position"),
            F.min("new_position").alias("new_position"),
        )
    )
    return transitions.selectExpr(
        "*",
        """CASE WHEN old_position IS NULL THEN 'entered' WHEN new_position IS NULL THEN 'left'
            WHEN new_position < old_position THEN 'up' WHEN new_position > old_position THEN 'down'
            ELSE 'same' END AS movement""",
    )


def _build_timeline(
    observations: DataFrame, keys: list[str], value_cols: list[str]
) -> DataFrame:
    """Deduplicate to the latest record per key and fetch time, then add the previous and next records' values."""
    time_col, *tiebreakers = RECENCY_ORDER
    latest = get_latest_records(
        observations.select(*keys, *RECENCY_ORDER, *value_cols),
        [*keys, time_col],
        tiebreakers,
    )
    return with_lag_and_lead(latest.drop(*tiebreakers), keys, time_col, value_cols)
