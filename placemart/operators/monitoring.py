"""Feed monitoring: duplicate and corrupt loads, fetch yield, schema drift and orphan ids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    from_json,
    lit,
    lower,
    map_entries,
    sha2,
    struct,
)

from placemart.functions.json_text import json_type, tag_strings
from placemart.functions.text import BYTE_ORDER_MARK, empty_to_null, strip_bom
from placemart.functions.times import month_start, utc_date
from placemart.operators.marts import RECENCY_ORDER
from placemart.operators.relational import get_latest_records, skew_safe_join
from placemart.session import materialize

LOAD_KEYS = (
    "source_run_id",
    "raw_object_uri",
    "dataset_kind",
    "extracted_at",
    "text_sha256",
)


def deduplicate_loads(raw: DataFrame) -> DataFrame:
    """Return the latest load of each object and payload, with its ``load_count`` and ``first_loaded_at``.

    Keeping the latest load leaves every mart unchanged. The payload hash is recomputed because the
    stored checksum comes from a manifest and may be empty or incorrect.
    """
    text_hash = coalesce(sha2(strip_bom(col("raw_payload")), 256), lit(""))
    hashed = raw.withColumn("text_sha256", text_hash)
    return get_latest_records(
        hashed,
        LOAD_KEYS,
        ["loaded_at"],
        load_count=count("*"),
        first_loaded_at=F.min("loaded_at"),
    )


def find_checksum_mismatches(loads: DataFrame) -> DataFrame:
    """Find objects in each ``raw_table`` with at least one load that fails checksum validation.

    Loading strips any byte order mark (BOM) covered by the checksum, so the payload may match with or without one.
    An object needs a replay unless another of its loads passes validation.
    """
    payload = strip_bom(coalesce("raw_payload", lit("")))
    expected_hash = lower(empty_to_null("payload_sha256"))
    checksum_matches = (expected_hash == sha2(payload, 256)) | (
        expected_hash == sha2(concat(lit(BYTE_ORDER_MARK), payload), 256)
    )
    by_object = loads.withColumn("intact", checksum_matches).groupBy(
        "raw_table", "raw_object_uri"
    )
    load_counts = by_object.agg(
        expr("count(*) AS load_count"),
        expr("count_if(NOT intact) AS damaged_count"),
        expr("count_if(intact) = 0 AS needs_replay"),
    )
    return load_counts.filter("damaged_count > 0")


def compute_fetch_yield(observations: DataFrame) -> DataFrame:
    """Count billable review fetches and newly discovered reviews per facility and month.

    A review counts once per extraction timestamp, which excludes replays and duplicate loads as they incur no cost.
    """
    review_keys = ["facility_id", "review_id"]
    period_keys = ["facility_id", "extracted_month"]
    fetches = observations.withColumn(
        "extracted_month", month_start(utc_date("extracted_at"))
    )
    monthly = fetches.groupBy(*review_keys, "extracted_month").agg(
        count_distinct("extracted_at").alias("fetches")
    )
    is_new = col("extracted_month") == F.min("extracted_month").over(
        Window.partitionBy(*review_keys)
    )
    fetched_count = F.sum("fetches")
    new_count = count_if("is_new")
    by_period = monthly.withColumn("is_new", is_new).groupBy(*period_keys)
    return by_period.agg(
        fetched_count.alias("fetched_count"),
        new_count.alias("new_count"),
        (new_count / fetched_count).alias("new_share"),
    )


def summarize_run_contributions(raw: DataFrame, observations: DataFrame) -> DataFrame:
    """Summarize each extract run's loads, newly discovered reviews and records retained in the fact table."""
    review_keys = ["facility_id", "review_id"]
    per_run = materialize(
        observations.groupBy(*review_keys, "source_run_id").agg(
            count("*").alias("rows"),
            F.min("extracted_at").alias("seen_at"),
            F.max(struct(*RECENCY_ORDER)).alias("best"),
        )
    )
    per_review = per_run.groupBy(*review_keys).agg(
        F.min("seen_at").alias("first_seen_at"),
        F.max("best")["source_run_id"].alias("winning_run"),
    )
    count_exprs = {
        "staged_rows": "sum(rows)",
        "review_count": "count(*)",
        "discovered_count": "count_if(seen_at = first_seen_at)",
        "winning_count": "count_if(source_run_id = winning_run)",
    }
    joined = skew_safe_join(per_run, per_review, review_keys, "inner")
    review_stats = joined.groupBy("source_run_id").agg(
        *(expr(f"{expression} AS {name}") for name, expression in count_exprs.items())
    )
    load_stats = raw.groupBy("source_run_id").agg(
        count("*").alias("raw_rows"),
        count_distinct("raw_object_uri").alias("object_count"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return load_stats.join(review_stats, "source_run_id", "left").fillna(
        0, list(count_exprs)
    )


def profile_schema_drift(objects: DataFrame) -> DataFrame:
    """Count occurrences of each top-level field by JSON type, dataset kind and month."""
    group_keys = ["dataset_kind", "extracted_month"]
    fields = map_entries(
        from_json(tag_strings(col("object_json")), "map<string, string>")
    )
    # Append one null entry per object so the same pass also computes the monthly object count.
    entries = objects.withColumn(
        "extracted_month", month_start(utc_date("extracted_at"))
    ).select(
        *group_keys, "extracted_at", explode(array_append(fields, None)).alias("member")
    )
    field_name = col("member.key").alias("member_name")
    field_type = json_type(col("member.value")).alias("json_type")
    counts = materialize(
        entries.groupBy(*group_keys, field_name, field_type).agg(
            count("*").alias("object_count"),
            F.min("extracted_at").alias("first_seen_at"),
            F.max("extracted_at").alias("last_seen_at"),
        )
    )
    totals = counts.filter("member_name IS NULL").selectExpr(
        *group_keys, "object_count AS all_objects"
    )
    return skew_safe_join(
        counts.filter("member_name IS NOT NULL"), totals, group_keys
    ).selectExpr(
        *group_keys,
        "member_name",
        "json_type",
        "object_count",
        "object_count / all_objects AS share",
        "first_seen_at",
        "last_seen_at",
    )


def find_orphan_ids(
    reviews: DataFrame, ranks: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Find facility ids in the fact tables that are missing from the dimension, suggesting a match by FID or URL."""
    references = reviews.selectExpr(
        "facility_id", "extracted_at", "true AS is_review"
    ).unionByName(ranks.selectExpr("facility_id", "extracted_at", "false AS is_review"))
    referenced_ids = references.groupBy("facility_id").agg(
        expr("count_if(is_review) AS review_count"),
        expr("count_if(NOT is_review) AS rank_count"),
        F.max("extracted_at").alias("last_extracted_at"),
    )
    aliases = facilities.selectExpr(
        "facility_id AS owner",
        "explode(array(facility_id, fid, google_map_url)) AS name",
    )
    known_ids = aliases.groupBy(col("name").alias("facility_id")).agg(
        expr("bool_or(owner = name) AS in_dimension"),
        F.min("owner").alias("suggested_facility_id"),
    )
    return (
        referenced_ids.join(known_ids, "facility_id", "left")
        .filter("in_dimension IS NOT TRUE")
        .drop("in_dimension")
    )
