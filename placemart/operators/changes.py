"""Detect per-key changes to a mart after a merge or replay. Rows are compared as structs for null-safe equality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from placemart.operators.marts import fact_reviews
from placemart.operators.relational import skew_safe_join
from placemart.session import materialize
from placemart.tables import FACT_REVIEWS, Table


def classify_merge_actions(
    before: DataFrame, after: DataFrame, table: Table
) -> DataFrame:
    """Label each row with an ``action``: inserted, updated, kept or deleted. Deleted rows retain their old values."""
    joined = _pack_as_struct(before, table, "old").join(
        _pack_as_struct(after, table, "new"), list(table.key), "full"
    )
    return joined.withColumn("row", coalesce("new", "old")).selectExpr(
        "row.*",
        """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
            WHEN old = new THEN 'kept' ELSE 'updated' END AS action""",
    )


def classify_replay_effects(
    reviews: DataFrame, observations: DataFrame, replayed: DataFrame
) -> DataFrame:
    """Label each review with an ``effect``: new, changed, reloaded (only ``loaded_at`` differs) or same.

    ``reviews`` must be built from ``observations``, which include the ``replayed`` rows. The pre-replay
    record is recomputed only for keys affected by the replay.
    """
    keys = list(FACT_REVIEWS.key)
    columns = FACT_REVIEWS.all_columns
    replayed = materialize(replayed.select(*columns))
    affected_keys = replayed.select(*keys, lit(True).alias("touched")).distinct()
    pre_replay = skew_safe_join(
        observations.select(*columns), affected_keys, keys, "left_semi"
    ).exceptAll(replayed)
    before = affected_keys.join(
        _pack_as_struct(fact_reviews(pre_replay), FACT_REVIEWS, "old"), keys, "left"
    )
    old, new = col("old"), col("new")
    effect = (
        when(col("touched").isNull() | (old == new), "same")
        .when(old.isNull(), "new")
        .when(old.dropFields("loaded_at") == new.dropFields("loaded_at"), "reloaded")
        .otherwise("changed")
    )
    return (
        _pack_as_struct(reviews, FACT_REVIEWS, "new")
        .join(before, keys, "left")
        .select("new.*", effect.alias("effect"))
    )


def _pack_as_struct(df: DataFrame, table: Table, name: str) -> DataFrame:
    return df.select(*table.key, struct(*table.columns).alias(name))


def summarize_facility_changes(
    previous_facilities: DataFrame,
    previous_reviews: DataFrame,
    facilities: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Summarize changes since the previous marts for each facility in the dimension or the review fact table."""
    content = "struct(rating, sha2(review_text, 256), review_date)"
    previous = previous_reviews.selectExpr(
        "facility_id", "review_id", f"{content} AS earlier"
    )
    current = reviews.selectExpr("facility_id", "review_id", f"{content} AS now")
    count_exprs = {
        "review_count": "count(*)",
        "new_review_count": "count_if(earlier IS NULL)",
        "changed_review_count": "count_if(earlier != now)",
    }
    by_facility = current.join(previous, ["facility_id", "review_id"], "left").groupBy(
        "facility_id"
    )
    counts = by_facility.agg(
        *(F.expr(expr).alias(name) for name, expr in count_exprs.items())
    )
    joined = facilities.join(
        previous_facilities.selectExpr("facility_id", "true AS known"),
        "facility_id",
        "left",
    )
    attributes = joined.selectExpr(
        "facility_id",
        "facility_name",
        "address",
        "first_seen_at",
        "updated_at",
        "known IS NULL AS new_facility",
    )
    return attributes.join(counts, "facility_id", "full").fillna(
        {"new_facility": False, **dict.fromkeys(count_exprs, 0)}
    )
