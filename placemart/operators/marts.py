"""Build the star schema tables, with one row per review, per facility and per ranked review.

Each deduplication uses a total ordering and retains the ordering columns. Its output can therefore
be deduplicated again with new observations, giving the same rows as a full rebuild regardless of
how the input was batched, ordered or duplicated. Merges and streaming jobs rely on this.

Catalyst cannot prune columns inside the aggregated struct. Callers that need only a few columns can
list them in ``only`` to avoid sorting and shuffling the text columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, lower, unhex, when

from placemart.operators.relational import get_latest_records
from placemart.operators.staging import parse_facilities, parse_ranks, parse_reviews
from placemart.parameters import require_positive
from placemart.tables import DIM_FACILITIES, FACT_RANKS, FACT_REVIEWS, Table

# Deduplication keeps the observation that sorts last by these columns.
RECENCY_ORDER = (
    "extracted_at",
    "loaded_at",
    "source_run_id",
    "raw_object_uri",
    "element_no",
    "content_hash",
)
_RANK_RECENCY_ORDER = (
    "extracted_at",
    "loaded_at",
    "prominence",
    "source_run_id",
    "raw_object_uri",
    "content_hash",
)

STARS = range(1, 6)


def get_latest_observations(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Apply ``get_latest_records``, shuffling ``content_hash`` as binary, which sorts like hex at half the size."""
    latest = get_latest_records(
        rows.withColumn("content_hash", unhex("content_hash")),
        keys,
        order,
        **aggregates
    )
    return latest.withColumn("content_hash", lower(F.hex("content_hash")))


def fact_reviews(
    sightings: DataFrame, only: Sequence[str] | None = None, also: Sequence[str] = ()
) -> DataFrame:
    """Return the most recently fetched record per review. Columns in ``also`` are retained and break ties."""
    return get_latest_observations(
        sightings.selectExpr(*_get_required_columns(FACT_REVIEWS, only), *also),
        FACT_REVIEWS.key,
        RECENCY_ORDER,
    )


def dim_facilities(versions: DataFrame) -> DataFrame:
    """Return one row per facility with its latest attributes, first-seen time and last load time."""
    return get_latest_observations(
        versions.selectExpr(*DIM_FACILITIES.all_columns),
        DIM_FACILITIES.key,
        RECENCY_ORDER,
        first_seen_at=F.min("first_seen_at"),
        updated_at=F.max("updated_at"),
    )


def fact_ranks(sightings: DataFrame, only: Sequence[str] | None = None) -> DataFrame:
    """Return the latest known rank of each review per rank source.

    A review missing from a newer response keeps its old rank, so positions may repeat within a facility.
    A review listed twice in one response gets the better position.
    """
    ranks = sightings.selectExpr(
        *_get_required_columns(FACT_RANKS, only), "-rank_position AS prominence"
    )
    return get_latest_observations(ranks, FACT_RANKS.key, _RANK_RECENCY_ORDER).drop(
        "prominence"
    )


def reviews_from_raw(raw: DataFrame) -> DataFrame:
    """Build the review fact table from raw rows."""
    return fact_reviews(parse_reviews(raw))


def facilities_from_raw(raw: DataFrame) -> DataFrame:
    """Build the facility dimension from raw rows, treating each observation as a version of a dimension row."""
    observations = parse_facilities(raw)
    return dim_facilities(
        observations.selectExpr(
            "*", "extracted_at AS first_seen_at", "loaded_at AS updated_at"
        )
    )


def ranks_from_raw(raw: DataFrame) -> DataFrame:
    """Build the rank fact table from raw rows, without a rank limit."""
    return fact_ranks(parse_ranks(raw))


def within_rank_limit(rank_limit: int | None) -> Column:
    """Check whether a rank is within the limit. Apply after deduplication so superseded ranks do not reappear."""
    require_positive(rank_limit=rank_limit)
    return lit(True) if rank_limit is None else col("rank_position") <= rank_limit


def star_rating() -> Column:
    """Return ``rating`` if it is between 1 and 5, otherwise null. Some feeds send 0 or a percentage."""
    return when(col("rating").between(STARS[0], STARS[-1]), col("rating"))


def star_counts() -> Column:
    """Aggregate rows into an array of counts for each star rating from 1 to 5."""
    return array(*(count_if(col("rating") == stars) for stars in STARS))


def _get_required_columns(table: Table, only: Sequence[str] | None) -> list[str]:
    dedup_columns = {*table.key, *RECENCY_ORDER, "rank_position"}
    return [
        name
        for name in table.all_columns
        if only is None or name in only or name in dedup_columns
    ]
