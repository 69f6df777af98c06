"""Reports over the star schema.

Reviews are aggregated per facility before joining to the dimension, so a facility with many reviews
does not skew the join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lit,
    max_by,
    row_number,
    try_divide,
    unix_date,
)

from placemart.functions.rules import nested_literal
from placemart.functions.text import empty_to_null, has_content
from placemart.functions.times import month_label, utc_date
from placemart.operators.marts import STARS, star_counts, star_rating
from placemart.operators.relational import skew_safe_join
from placemart.parameters import require_positive

LOW_RATINGS = (1, 2)


def build_scorecards(reviews: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return one row per facility in either table, with its review volume, ratings and review date range."""
    review_stats = reviews.groupBy("facility_id").agg(
        count("*").alias("review_count"),
        star_counts().alias("star_counts"),
        avg(star_rating()).alias("avg_rating"),
        count_if(has_content("review_text")).alias("text_count"),
        F.min("review_date").alias("first_review_date"),
        F.max("review_date").alias("last_review_date"),
    )
    scorecards = facilities.select(
        "facility_id", "facility_name", "facility_type"
    ).join(review_stats, "facility_id", "full")
    zero_counts = nested_literal([0] * len(STARS), "array<bigint>")
    filled = scorecards.withColumn("star_counts", coalesce("star_counts", zero_counts))
    return filled.fillna(0, ["review_count", "text_count"])


def build_rating_rollup(reviews: DataFrame, facilities: DataFrame) -> DataFrame:
    """Aggregate review volume and ratings by facility type and month, with subtotals for each and a grand total."""
    month = month_label(coalesce("review_date", utc_date("extracted_at")))
    monthly = reviews.groupBy("facility_id", month.alias("review_month")).agg(
        count("*").alias("reviews"),
        count(star_rating()).alias("rated"),
        F.sum(star_rating()).alias("stars"),
        count_if(col("rating").isin(*LOW_RATINGS)).alias("low"),
    )
    enriched = with_facility_type(monthly, facilities)
    grain = nested_literal(["type_month", "type", "month", "total"])[grouping_id()]
    aggregated = enriched.cube("facility_type", "review_month").agg(
        grain.alias("grain"),
        F.sum("reviews").alias("review_count"),
        count_distinct("facility_id").alias("facility_count"),
        F.sum("rated").alias("rated_count"),
        try_divide(F.sum("stars"), F.sum("rated")).alias("avg_rating"),
        try_divide(F.sum("low"), F.sum("rated")).alias("low_share"),
    )
    return aggregated.fillna("all", ["facility_type", "review_month"]).selectExpr(
        "grain", "* EXCEPT (grain)"
    )


def with_facility_type(rows: DataFrame, facilities: DataFrame) -> DataFrame:
    """Add ``facility_type`` from the dimension, defaulting to ``unknown`` if missing or empty."""
    joined = skew_safe_join(
        rows, facilities.select("facility_id", "facility_type"), ["facility_id"]
    )
    return joined.withColumn(
        "facility_type", coalesce(empty_to_null("facility_type"), lit("unknown"))
    )


def get_top_facilities_by_type(
    reviews: DataFrame, facilities: DataFrame, top_n: int, min_ratings: int
) -> DataFrame:
    """Return the ``top_n`` highest-rated facilities per type, among those with at least ``min_ratings`` ratings.

    Spark limits each task's rows to ``top_n`` per type before the window shuffle.
    """
    require_positive(places=top_n, min_ratings=min_ratings)
    ratings = reviews.groupBy("facility_id").agg(
        count(star_rating()).alias("rated_count"),
        avg(star_rating()).alias("avg_rating"),
    )
    facilities_with_type = facilities.filter("facility_type != ''")
    candidates = facilities_with_type.join(
        ratings.filter(col("rated_count") >= min_ratings), "facility_id"
    )
    rank_window = Window.partitionBy("facility_type").orderBy(
        desc("avg_rating"), desc("rated_count"), "facility_id"
    )
    top_facilities = candidates.withColumn(
        "type_rank", row_number().over(rank_window)
    ).filter(col("type_rank") <= top_n)
    return top_facilities.selectExpr(
        "facility_type",
        "bigint(type_rank) AS type_rank",
        "facility_id",
        "facility_name",
        "rated_count",
        "avg_rating",
    )


def compute_rolling_ratings(reviews: DataFrame, window_days: int) -> DataFrame:
    """Compute rolling (last ``window_days`` days) and cumulative average ratings per facility and review date.

    The windows run over daily aggregates, so each facility has at most one row per calendar day.
    """
    require_positive(window_days=window_days)
    rated = reviews.filter(col("review_date").isNotNull() & star_rating().isNotNull())
    daily = rated.groupBy("facility_id", "review_date").agg(
        count("*").alias("day_count"), F.sum("rating").alias("stars")
    )
    date_window = Window.partitionBy("facility_id").orderBy(unix_date("review_date"))
    metrics = {}
    for prefix, frame_start in (
        ("window", 1 - window_days),
        ("running", Window.unboundedPreceding),
    ):
        frame = date_window.rangeBetween(frame_start, Window.currentRow)
        metrics[f"{prefix}_count"] = F.sum("day_count").over(frame)
        metrics[f"{prefix}_avg"] = (
            F.sum("stars").over(frame) / metrics[f"{prefix}_count"]
        )
    return daily.withColumns(metrics).drop("stars")


def summarize_ranks(ranks: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare ranked reviews with all reviews and count stale ranks, per facility and rank source.

    ``reviews`` is read twice, so pass a stored or materialized table.
    """
    review_keys = ["facility_id", "review_id"]
    group_keys = ["facility_id", "rank_source"]
    joined = ranks.join(
        reviews.select(*review_keys, lit(True).alias("in_fact")), review_keys, "left"
    )
    per_fetch = joined.groupBy(*group_keys, "extracted_at").agg(
        count("*").alias("ranked"),
        count("in_fact").alias("matched"),
        count(star_rating()).alias("rated"),
        F.sum(star_rating()).alias("stars"),
    )
    summaries = per_fetch.groupBy(*group_keys).agg(
        F.sum("ranked").alias("ranked_count"),
        F.max("extracted_at").alias("latest_extracted_at"),
        (F.sum("ranked") - max_by("ranked", "extracted_at")).alias("stale_count"),
        F.sum("matched").alias("matched_count"),
        try_divide(F.sum("stars"), F.sum("rated")).alias("ranked_avg_rating"),
    )
    overall_ratings = reviews.groupBy("facility_id").agg(
        avg(star_rating()).alias("overall_avg_rating")
    )
    return summaries.join(overall_ratings, "facility_id", "left")
