"""Select target facilities for paid ranking searches, and join the resulting ranks to their reviews."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count, desc, lit, struct, when

from placemart.functions.text import empty_to_null
from placemart.functions.times import utc_date
from placemart.operators.marts import RECENCY_ORDER
from placemart.operators.relational import (
    get_latest_records,
    skew_safe_join,
    with_global_index,
)
from placemart.parameters import require_positive


def filter_recent_reviews(reviews: DataFrame, as_of: date, days_back: int) -> DataFrame:
    """Keep reviews written at most ``days_back`` days before ``as_of``. Undated reviews use their extraction date."""
    require_positive(days_back=days_back)
    cutoff = lit(as_of - timedelta(days=days_back))
    review_date = col("review_date")
    # Use explicit predicates instead of coalesce to allow partition pruning on the fact table.
    return reviews.filter(
        (review_date >= cutoff)
        | (review_date.isNull() & (utc_date("extracted_at") >= cutoff))
    )


def select_search_targets(
    recent_reviews: DataFrame,
    facilities: DataFrame,
    staged_reviews: DataFrame,
    row_limit: int | None = None,
) -> DataFrame:
    """Rank the facilities in ``recent_reviews`` that have a URL by latest fetch time, then review count, both descending.

    The URL comes from the facility dimension, falling back to the latest staged review with a URL, then to
    the facility ID if it is itself a URL.
    """
    require_positive(row_limit=row_limit)
    activity = recent_reviews.groupBy("facility_id").agg(
        F.max("extracted_at").alias("fetched_at"), count("*").alias("reviews")
    )
    review_urls = staged_reviews.filter("review_url IS NOT NULL").select(
        "facility_id", "review_url", *RECENCY_ORDER
    )
    url_from_id = when(col("facility_id").startswith("http"), col("facility_id"))
    candidates = (
        activity.join(
            facilities.select("facility_id", "google_map_url"), "facility_id", "left"
        )
        .join(
            get_latest_records(review_urls, ["facility_id"], RECENCY_ORDER),
            "facility_id",
            "left",
        )
        .withColumn(
            "url", coalesce(empty_to_null("google_map_url"), "review_url", url_from_id)
        )
        .filter("url IS NOT NULL")
        .select("facility_id", "url", "fetched_at", "reviews")
    )
    priority = [desc("fetched_at"), desc("reviews"), asc("facility_id")]
    targets = with_global_index(candidates, "index", priority).select(
        "index", "facility_id", "url"
    )
    return targets if row_limit is None else targets.filter(col("index") <= row_limit)


def enrich_reviews_with_relevance(
    recent_reviews: DataFrame,
    targets: DataFrame,
    facilities: DataFrame,
    ranks: DataFrame,
) -> DataFrame:
    """Return the target facilities' recent reviews, each with its best rank across all search results, if any."""
    join_keys = ["facility_id", "review_id"]
    best_rank = F.min(
        struct("rank_position", "rank_source", col("extracted_at").alias("ranked_at"))
    )
    ranked_reviews = recent_reviews.join(
        ranks.groupBy(*join_keys).agg(best_rank.alias("best")), join_keys, "left"
    )
    targets_with_names = targets.join(
        facilities.select("facility_id", "facility_name"), "facility_id", "left"
    )
    return skew_safe_join(
        ranked_reviews, targets_with_names, ["facility_id"], "inner"
    ).selectExpr(
        *join_keys,
        "index AS target_index",
        "facility_name",
        "rating",
        "review_date",
        "best.*"
    )
