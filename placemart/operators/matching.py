"""Fuzzy matching of legacy facilities to the dimension by name and address.

One of the two fields must match exactly, so it forms the blocking key together with the length of the
other field. A chain business can still put thousands of addresses in one block. Such large blocks are
split by deletion variants: two strings are within k edits only if deleting up to k characters from each
can make them equal. This avoids all-pairs comparison in large blocks without losing any candidates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    levenshtein,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    struct,
    transform,
    translate,
    xxhash64,
)

from placemart.functions.text import SPACE
from placemart.operators.relational import skew_safe_join
from placemart.session import materialize

MAX_EDITS = 2
LARGE_BLOCK_THRESHOLD = 64

_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F)))
_NORMALIZED_COLUMNS = ["folded_name", "folded_address"]
_MATCH_COLUMNS = ["equal_field", "equal_text", "near_text"]


def match_facilities(
    legacy: DataFrame, facilities: DataFrame, crowded_block: int = LARGE_BLOCK_THRESHOLD
) -> DataFrame:
    """Return legacy rows whose id is not in the dimension, with the closest match, if any, and its ``edit_count``."""
    reference = materialize(
        _with_normalized_columns(facilities).select("facility_id", *_NORMALIZED_COLUMNS)
    )
    unmatched = _with_normalized_columns(
        skew_safe_join(
            legacy, reference.select("facility_id"), ["facility_id"], "left_anti"
        )
    )
    entries = _with_row_id(
        _explode_match_fields(reference)
        .groupBy(*_MATCH_COLUMNS)
        .agg(F.min("facility_id").alias("matched_facility_id")),
        "entry",
    )
    probes = _with_row_id(
        _explode_match_fields(unmatched.select(*_NORMALIZED_COLUMNS).distinct()),
        "probe",
    )

    pairs = generate_candidate_pairs(probes, entries, crowded_block).join(
        probes, "probe"
    )
    candidates = skew_safe_join(
        pairs,
        entries.withColumnRenamed("near_text", "known_text"),
        ["entry", *_MATCH_COLUMNS[:2]],
        "inner",
    )
    scored = candidates.withColumn(
        "edit_count", levenshtein("near_text", "known_text", MAX_EDITS).cast("bigint")
    )
    best_match = F.min(struct("edit_count", "matched_facility_id")).alias("nearest")
    matches = (
        scored.filter("edit_count >= 0").groupBy(*_NORMALIZED_COLUMNS).agg(best_match)
    )
    return skew_safe_join(unmatched, matches, _NORMALIZED_COLUMNS).select(
        "facility_id",
        "facility_name",
        "address",
        "nearest.matched_facility_id",
        "nearest.edit_count",
    )


def generate_candidate_pairs(
    probes: DataFrame, entries: DataFrame, crowded_block: int
) -> DataFrame:
    """Return distinct (``probe``, ``entry``) pairs that may be within ``MAX_EDITS``, joining only ids and hashes."""
    length = F.length("near_text")
    entry_blocks = entries.withColumn("block", _blocking_key(length))
    large_blocks = materialize(
        entry_blocks.groupBy("block").count().filter(col("count") > crowded_block)
    )
    probe_blocks = probes.withColumn(
        "block",
        explode(
            transform(sequence(length - MAX_EDITS, length + MAX_EDITS), _blocking_key)
        ),
    )
    small_block_entries = entry_blocks.select("block", "entry").join(
        large_blocks, "block", "left_anti"
    )
    block_pairs = (
        probe_blocks.select("block", "probe")
        .join(small_block_entries, "block")
        .drop("block")
    )

    large_block_probes = (
        probe_blocks.join(large_blocks, "block", "left_semi").drop("block").distinct()
    )
    entry_variants = _hash_deletion_variants(
        entry_blocks.join(large_blocks, "block", "left_semi"), "entry"
    )
    variant_pairs = skew_safe_join(
        _hash_deletion_variants(large_block_probes, "probe"),
        entry_variants,
        ["variant"],
        "inner",
    ).drop("variant")
    return block_pairs.unionByName(variant_pairs.distinct())


def _with_row_id(rows: DataFrame, id_col: str) -> DataFrame:
    return materialize(rows.withColumn(id_col, monotonically_increasing_id()))


def _blocking_key(length: Column) -> Column:
    return xxhash64("equal_field", "equal_text", length)


def _with_normalized_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            "folded_name": _normalize_text("facility_name"),
            "folded_address": _normalize_text("address"),
        }
    )


def _normalize_text(text_col: str) -> Column:
    """Remove whitespace, convert full-width characters to ASCII and lowercase the result."""
    return lower(translate(regexp_replace(text_col, SPACE, ""), _FULL_WIDTH, _ASCII))


def _explode_match_fields(rows: DataFrame) -> DataFrame:
    """Emit two rows per record that has both a name and an address, using each as the exact-match field."""
    return rows.filter("folded_name != '' AND folded_address != ''").selectExpr(
        "*",
        """stack(2, 'name', folded_name, folded_address, 'address', folded_address, folded_name)
            AS (equal_field, equal_text, near_text)""",
    )


def _hash_deletion_variants(rows: DataFrame, id_col: str) -> DataFrame:
    """Pair each row id with the hash of each of its distinct deletion variants."""
    variants = rows.select(
        id_col,
        _blocking_key(lit(0)).alias("seed"),
        col("near_text").alias("variant"),
        lit(1).alias("cut"),
    )
    for _ in range(MAX_EDITS):
        # Delete from left to right so each set of positions is generated once. Deleting past the end is a no-op.
        deletions = variants.withColumn(
            "cut", expr("explode(sequence(cut, length(variant) + 1))")
        )
        variants = deletions.withColumn(
            "variant", expr("overlay(variant PLACING '' FROM cut FOR 1)")
        )
    return variants.select(
        id_col, xxhash64("seed", "variant").alias("variant")
    ).distinct()
