"""Reconcile the legacy system's CSV output with the marts to verify that the migration lost no data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sha2,
    struct,
    to_json,
    translate,
    unhex,
)

from placemart.functions.json_text import normalize_escapes
from placemart.functions.text import empty_to_null, normalize_whitespace, strip
from placemart.functions.times import parse_date
from placemart.operators.relational import skew_safe_join
from placemart.session import materialize

_LEGACY_RATING = r"\A(\d{1,9})(?:\.0)?\z"


def count_rows_per_key(
    legacy: DataFrame,
    mart: DataFrame,
    legacy_keys: Sequence[str],
    mart_keys: Sequence[str],
) -> DataFrame:
    """Count ``legacy_rows`` and ``mart_rows`` per key, with keys cast to string under the mart's column names.

    Key columns are matched by position using null-safe equality. A single aggregation over the union replaces
    two distincts and two anti-joins, and duplicate keys are partially aggregated before the shuffle.
    """

    def select_keys(df: DataFrame, keys: Sequence[str], is_legacy: bool) -> DataFrame:
        key_cols = (
            col(source).cast("string").alias(target)
            for source, target in zip(keys, mart_keys, strict=True)
        )
        return df.select(*key_cols, lit(is_legacy).alias("is_legacy"))

    combined = select_keys(legacy, legacy_keys, True).unionByName(
        select_keys(mart, mart_keys, False)
    )
    return combined.groupBy(*mart_keys).agg(
        count_if("is_legacy").alias("legacy_rows"),
        count_if(~col("is_legacy")).alias("mart_rows"),
    )


def build_key_report(
    counts: DataFrame, keys: Sequence[str], sample_limit: int
) -> DataFrame:
    """Summarize ``count_rows_per_key`` output in one row, with the first missing keys of each side in sort order."""
    key_counts = materialize(counts).select(
        _serialize_key(keys).alias("key"), "legacy_rows", "mart_rows"
    )

    def sample_missing_keys(side: str) -> Column:
        sample = (
            key_counts.filter(f"{side}_rows = 0").orderBy("key").limit(sample_limit)
        )
        # Wrap the key in a struct because collect_list drops nulls.
        return (
            sample.selectExpr("sort_array(collect_list(struct(key))).key")
            .scalar()
            .alias(f"missing_in_{side}_sample")
        )

    totals = key_counts.selectExpr(
        "coalesce(sum(legacy_rows), 0) AS legacy_row_count",
        "coalesce(sum(mart_rows), 0) AS mart_row_count",
        "count(key) FILTER (WHERE legacy_rows > 0) AS legacy_distinct_key_count",
        "count(key) FILTER (WHERE mart_rows > 0) AS mart_distinct_key_count",
        "count_if(mart_rows = 0) AS missing_in_mart_count",
        "count_if(legacy_rows = 0) AS missing_in_legacy_count",
    )
    has_diff = expr("missing_in_mart_count + missing_in_legacy_count > 0 AS has_diff")
    return totals.select(
        "*", sample_missing_keys("mart"), sample_missing_keys("legacy"), has_diff
    )


def find_unmatched_keys(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys from ``count_rows_per_key`` that are missing on either side and need repair."""
    return counts.filter("legacy_rows = 0 OR mart_rows = 0").selectExpr(
        *keys,
        "if(mart_rows = 0, 'mart', 'legacy') AS missing_in",
        "legacy_rows + mart_rows AS row_count",
    )


def suggest_key_repairs(legacy: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return legacy review keys missing from the fact table, with a likely ``cause`` and the matching key if unique.

    ``respelled``: both ids match after normalizing padding, case and leading zeros. ``other_facility``: only the
    review id matches. ``ambiguous``: multiple keys match. ``no_review_id`` and ``absent``: no key matches.
    """
    keys = ["facility_id", "review_id"]
    norm_ids = {
        "loose_facility": _normalize_id("facility_id"),
        "loose_review": _normalize_id("review_id"),
    }
    counts = materialize(
        count_rows_per_key(legacy, reviews, keys, keys).withColumns(norm_ids)
    )
    candidates = counts.filter("mart_rows > 0 AND loose_review IS NOT NULL")
    matches = struct(count("*").alias("count"), F.min(struct(*keys)).alias("key"))
    by_both = skew_safe_join(
        counts.filter("mart_rows = 0"),
        candidates.groupBy(*norm_ids).agg(matches.alias("by_both")),
        list(norm_ids),
    )
    by_either = skew_safe_join(
        by_both,
        candidates.groupBy("loose_review").agg(matches.alias("by_review")),
        ["loose_review"],
    )
    return by_either.withColumn("fit", coalesce("by_both", "by_review")).selectExpr(
        *keys,
        "legacy_rows",
        """CASE WHEN loose_review IS NULL THEN 'no_review_id' WHEN fit IS NULL THEN 'absent'
            WHEN fit.count > 1 THEN 'ambiguous' WHEN by_both IS NULL THEN 'other_facility'
            ELSE 'respelled' END AS cause""",
        *(
            f"if(fit.count = 1, fit.key.{name}, NULL) AS suggested_{name}"
            for name in keys
        ),
    )


def count_value_mismatches(legacy: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count the rows that match a review, and their rating, date and text mismatches, per legacy file.

    Legacy formatting differences (``4.0``, ``2026/3/4``, whitespace) are ignored. Review text is
    hashed with SHA-256 before the shuffle.
    """
    keys = ["facility_id", "review_id"]
    digest = unhex(sha2(normalize_whitespace(coalesce("review_text", lit(""))), 256))

    def pack_values(rating: Column, review_date: Column) -> Column:
        return struct(
            rating.alias("rating"), review_date.alias("date"), digest.alias("text")
        )

    old = pack_values(
        regexp_extract("rating", _LEGACY_RATING, 1).try_cast("bigint"),
        parse_date(translate("review_date", "/", "-")),
    )
    new = pack_values(col("rating"), col("review_date"))
    joined = skew_safe_join(
        legacy.select("csv_path", *keys, old.alias("old")),
        reviews.select(*keys, new.alias("new")),
        keys,
    )
    return joined.groupBy("csv_path").agg(
        count("*").alias("legacy_rows"),
        count("new").alias("matched_rows"),
        *(
            expr(
                f"count_if(new IS NOT NULL AND old.{name} IS DISTINCT FROM new.{name}) AS {name}_diffs"
            )
            for name in ("rating", "date", "text")
        ),
        expr("count_if(old = new) AS equal_rows"),
    )


def _normalize_id(column: str) -> Column:
    """Normalize an id's padding, case and leading zeros, which spreadsheets may alter. Blank ids become null."""
    return empty_to_null(regexp_replace(lower(strip(column)), r"\A0+(\d)", "$1"))


def _serialize_key(keys: Sequence[str]) -> Column:
    """Return a single key column unchanged, or serialize a composite key as a compact JSON object."""
    if len(keys) == 1:
        return col(keys[0])
    return normalize_escapes(to_json(struct(*keys), {"ignoreNullFields": "false"}))
