"""Entity resolution for facilities and reviews that appear under multiple ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    explode_outer,
    sha2,
    struct,
    unhex,
)

from placemart.functions.json_text import first_non_empty
from placemart.functions.text import has_content, normalize_whitespace
from placemart.operators.components import connected_components
from placemart.operators.marts import RECENCY_ORDER
from placemart.operators.payloads import extract_payload_objects
from placemart.operators.relational import get_latest_records, skew_safe_join
from placemart.operators.staging import (
    FACILITY_ATTRIBUTES,
    FACILITY_IDS,
    with_json_fields,
)
from placemart.session import materialize, materialize_as_table
from placemart.tables import FACILITIES, FACT_REVIEWS

ALIAS_FIELDS = (*FACILITY_IDS, *FACILITY_ATTRIBUTES["google_map_url"])

_CONTENT_HASH = r"\A[0-9a-f]{64}\z"


def resolve_facility_ids(raw: DataFrame) -> DataFrame:
    """Map each raw facility id and URL to a canonical id, the smallest alias in its connected component."""
    objects = with_json_fields(
        extract_payload_objects(raw, FACILITIES), {"alias": ALIAS_FIELDS}
    )
    aliases = array(*(first_non_empty(name) for name in ALIAS_FIELDS))
    # Linking each alias to the record's smallest alias yields the same components as linking every pair.
    alias_groups = objects.select(
        array_min(aliases).alias("parent"), aliases.alias("aliases")
    )
    edges = materialize_as_table(
        alias_groups.select(explode_outer("aliases").alias("node"), "parent")
        .dropna()
        .distinct()
    )
    roots = connected_components(edges.filter("node != parent"))
    all_aliases = edges.select("node").distinct().join(roots, "node", "left")
    resolved = materialize(
        all_aliases.selectExpr(
            "node AS alias_id", "coalesce(root, node) AS canonical_id"
        )
    )
    group_sizes = resolved.groupBy("canonical_id").agg(count("*").alias("group_size"))
    return skew_safe_join(resolved, group_sizes, ["canonical_id"])


def deduplicate_reviews_across_aliases(
    reviews: DataFrame, id_mapping: DataFrame
) -> DataFrame:
    """Deduplicate the review fact by canonical facility id and review id, keeping the latest record.

    ``reviews`` must include its metadata columns, which determine the latest record across aliases.
    """
    canonical_ids = id_mapping.selectExpr("alias_id AS facility_id", "canonical_id")
    resolved = skew_safe_join(reviews, canonical_ids, ["facility_id"])
    keyed = resolved.withColumn("canonical_id", coalesce("canonical_id", "facility_id"))
    latest = get_latest_records(
        keyed, ["canonical_id", "review_id"], RECENCY_ORDER, alias_count=count("*")
    )
    return latest.select("canonical_id", *FACT_REVIEWS.columns, "alias_count")


def find_duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Find reviews with the same facility, date, rating and normalized text, and choose an id to keep per group.

    A review fetched without an id is assigned a content hash, so source ids take precedence over hashes.
    """
    dedup_keys = ["facility_id", "review_date", "rating", "words"]
    comparable = reviews.filter(
        col("review_date").isNotNull() & has_content("review_text")
    )
    hashed = comparable.withColumn(
        "words", unhex(sha2(normalize_whitespace("review_text"), 256))
    )
    candidates = materialize(hashed.select(*dedup_keys, "review_id"))
    preferred_id = F.min(struct(col("review_id").rlike(_CONTENT_HASH), "review_id"))[
        "review_id"
    ]
    groups = candidates.groupBy(*dedup_keys).agg(
        preferred_id.alias("keep_review_id"), count("*").alias("group_size")
    )
    return skew_safe_join(
        candidates, groups.filter("group_size > 1"), dedup_keys, "inner"
    ).selectExpr(
        "facility_id",
        "review_id",
        "keep_review_id",
        "group_size",
        "review_id != keep_review_id AS is_duplicate",
    )
