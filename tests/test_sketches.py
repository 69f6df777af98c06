"""Test that estimates stay within their error bounds, including on inputs far beyond sketch capacity."""

import math
from collections import Counter

import pytest

from placemart.operators import sketches
from placemart.plans.upkeep import update_daily_sketches
from placemart.queries import migration, monitoring
from tests.brute_force.marts import parse_reviews
from tests.support import collect_dicts


def near(true_value):
    return pytest.approx(true_value, rel=0.05, abs=2)


def get_review_keys(rows):
    return {(row["facility_id"], row["review_id"]) for row in rows}


@pytest.fixture(scope="module")
def sightings(medium):
    return list(parse_reviews(medium["raw_reviews"]))


@pytest.fixture(scope="module")
def many(spark):
    """Return 300,000 distinct reviews over two days. The top three facilities have a third, 0.5% and 0.39% of them."""
    return spark.range(300_000).selectExpr(
        "id",
        """CASE WHEN id < 100000 THEN 'third' WHEN id < 101500 THEN 'hot' WHEN id < 102670 THEN 'warm'
            ELSE string(id) END AS facility_id""",
        "string(id) AS review_id",
        "timestamp_seconds(id % 2 * 86400) AS extracted_at",
    )


def test_distinct_counts_per_period(spark, medium, sightings):
    rows_by_period = {}
    for grain, pattern in (("day", "%Y-%m-%d"), ("month", "%Y-%m"), ("total", "all")):
        for row in sightings:
            rows_by_period.setdefault(
                (grain, row["extracted_at"].strftime(pattern)), []
            ).append(row)
    actual = {
        (grain, period): counts
        for grain, period, *counts in monitoring.approx_distinct_reviews(
            spark, medium.path
        ).collect()
    }
    assert actual == {
        period: [
            len(rows),
            near(len(get_review_keys(rows))),
            near(len({row["facility_id"] for row in rows})),
        ]
        for period, rows in rows_by_period.items()
    }


def test_daily_sketch_updates_are_incremental_and_idempotent(warehouse, many):
    for day_filter in ("id % 2 = 0", "id % 2 = 1", "id % 2 = 1"):
        estimates_df = update_daily_sketches(warehouse, many.filter(day_filter))
    assert estimates_df.filter("grain = 'total'").first()[2:] == (
        300_000,
        near(300_000),
        near(197_333),
    )


def test_key_overlap_on_sample_data(spark, medium, sightings):
    valid_rows = [
        row
        for row in medium["legacy_reviews"]
        if None not in (row["facility_id"], row["review_id"])
    ]
    legacy_keys = get_review_keys(valid_rows)
    mart_keys = get_review_keys(sightings)
    cardinalities = map(
        len, (legacy_keys, mart_keys, legacy_keys | mart_keys, legacy_keys & mart_keys)
    )
    expected = (
        *map(near, cardinalities),
        len(medium["legacy_reviews"]) - len(valid_rows),
    )
    assert tuple(migration.approx_audit_overlap(spark, medium.path).first()) == expected


def test_key_overlap_beyond_sketch_capacity(many):
    actual = sketches.estimate_key_overlap(
        many.filter("id < 200000"), many.filter("id >= 50000")
    ).first()
    assert tuple(actual) == (
        near(200_000),
        near(250_000),
        near(300_000),
        near(150_000),
        0,
    )


def test_lag_percentiles_are_observed_values_within_rank_error(spark, medium):
    actual = collect_dicts(monitoring.approx_load_lag_percentiles(spark, medium.path))
    assert len({row["raw_table"] for row in actual}) == 3
    for row in actual:
        loads = [
            load
            for load in medium[row["raw_table"]]
            if load["extracted_at"].date().replace(day=1) == row["extracted_month"]
        ]
        lags = sorted(
            (load["loaded_at"] - load["extracted_at"]) // load["loaded_at"].resolution
            for load in loads
        )
        assert (row["load_count"], row["max_lag"]) == (len(lags), lags[-1])
        for percentile in (50, 95, 99):
            min_rank = math.floor((percentile - 0.5) / 100 * len(lags))
            max_rank = math.ceil((percentile + 0.5) / 100 * len(lags))
            assert row[f"p{percentile}_lag"] in lags[max(min_rank - 1, 0) : max_rank]


def test_lag_percentiles_beyond_sketch_capacity(many):
    loads_df = many.repartition(16).selectExpr(
        "*",
        "'t' AS raw_table",
        "timestampadd(MICROSECOND, id, extracted_at) AS loaded_at",
    )
    actual = (
        sketches.estimate_load_lag_percentiles(loads_df)
        .select("p50_lag", "p95_lag", "p99_lag")
        .first()
    )
    assert tuple(actual) == pytest.approx((150_000, 285_000, 297_000), abs=1500)


def test_hot_facilities_on_sample_data(spark, medium, sightings):
    counts = Counter(row["facility_id"] for row in sightings)
    total = len(sightings)
    actual = {
        facility_id: (estimate, total_rows)
        for facility_id, estimate, total_rows in monitoring.approx_hot_facilities(
            spark, medium.path
        ).collect()
    }
    assert {
        facility_id for facility_id in counts if counts[facility_id] >= total * 0.005
    } <= actual.keys()
    assert actual == {
        facility_id: (pytest.approx(counts[facility_id], abs=total / 1000), total)
        for facility_id in actual
        if counts[facility_id] >= total * 0.004
    }


def test_hot_facilities_beyond_sketch_capacity(many):
    actual = {
        row.facility_id: row.count_estimate
        for row in sketches.find_hot_facilities(many.repartition(8), 0.005).collect()
    }
    assert actual == {
        "third": pytest.approx(100_000, abs=300),
        "hot": pytest.approx(1500, abs=300),
    }
