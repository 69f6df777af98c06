"""Test edge cases of the report and history operators on small hand-written datasets."""

from datetime import date

from placemart.operators import audit, history, identity, monitoring, reports
from placemart.operators.payloads import extract_payload_objects
from placemart.operators.staging import parse_facilities, parse_ranks, parse_reviews
from placemart.tables import DIM_FACILITIES, FACT_RANKS, FACT_REVIEWS, LEGACY_REVIEWS
from tests.odd_rows import WIDE_SPACE
from tests.support import (
    day,
    create_df,
    make_ranking_row,
    create_raw_df,
    make_raw_row,
    collect_sorted_tuples,
)

APRIL = date(2026, 4, 1)


def reviews(spark, *rows):
    """Create a reviews DataFrame from (review ID, facility ID, rating, text, date) tuples."""
    return create_df(spark, FACT_REVIEWS.schema, [(*row, day(0)) for row in rows])


def test_scorecards_cover_both_tables_and_ignore_ratings_out_of_range(spark):
    reviews_df = reviews(
        spark,
        ("a", "f", 80, WIDE_SPACE, None),
        ("b", "f", 2, "x", APRIL),
        ("c", "f", None, None, None),
    )
    assert collect_sorted_tuples(
        reports.build_scorecards(
            reviews_df,
            create_df(spark, DIM_FACILITIES.schema, [("quiet", "inn", "Inn")]),
        )
    ) == [
        ("f", None, None, 3, [0, 1, 0, 0, 0], 2.0, 1, APRIL, APRIL),
        ("quiet", "Inn", "inn", 0, [0, 0, 0, 0, 0], None, 0, None, None),
    ]


def test_rollup_distinguishes_type_named_all_from_subtotal(spark):
    reviews_df = reviews(
        spark, ("a", "f", 1, None, None), ("b", "absent", 0, None, APRIL)
    )
    rollup_df = reports.build_rating_rollup(
        reviews_df, create_df(spark, DIM_FACILITIES.schema, [("f", "all")])
    )
    assert collect_sorted_tuples(
        rollup_df, "grain", "facility_type", "review_month", "review_count", "low_share"
    ) == [
        ("month", "all", "2026-04", 2, 1.0),
        ("total", "all", "all", 2, 1.0),
        ("type", "all", "all", 1, 1.0),
        ("type", "unknown", "all", 1, None),
        ("type_month", "all", "2026-04", 1, 1.0),
        ("type_month", "unknown", "2026-04", 1, None),
    ]


def test_rolling_window_uses_calendar_days(spark):
    dated_ratings = [(1, APRIL), (3, date(2026, 4, 30)), (5, date(2026, 5, 1))]
    rolling_df = reports.compute_rolling_ratings(
        reviews(
            spark,
            *(
                (str(stars), "f", stars, None, review_date)
                for stars, review_date in dated_ratings
            ),
        ),
        30,
    )
    assert collect_sorted_tuples(
        rolling_df, "running_count", "window_avg", "running_avg"
    ) == [(1, 1, 1), (2, 2, 2), (3, 4, 3)]


def test_facility_history_tracks_changes_reverted_within_minutes(spark):
    names = [None, None, "", "", "", None, "A"]
    raw_rows = [
        make_raw_row([{"fid": "f", "name": name}], "facilities", n / 400)
        for n, name in enumerate(names)
    ]
    versions_df = history.build_facility_history(
        parse_facilities(create_raw_df(spark, raw_rows * 2))
    )
    assert collect_sorted_tuples(
        versions_df,
        "version_no",
        "facility_name",
        "valid_from",
        "valid_to",
        "sighting_count",
    ) == [
        (1, None, day(0), day(2 / 400), 2),
        (2, "", day(2 / 400), day(5 / 400), 3),
        (3, None, day(5 / 400), day(6 / 400), 1),
        (4, "A", day(6 / 400), None, 1),
    ]


def test_review_edits_distinguish_null_from_empty_text(spark):
    fetches = [(None, None), (None, None), (None, ""), (4, ""), (4, "")]
    raw_rows = [
        make_raw_row(
            [{"id": "r", "fid": "f", "rating": stars, "text": text}], fetched=n
        )
        for n, (stars, text) in enumerate(fetches)
    ]
    edits_df = history.detect_review_edits(
        parse_reviews(create_raw_df(spark, raw_rows))
    )
    assert collect_sorted_tuples(edits_df) == [
        ("f", "r", day(2), day(1), None, None, True),
        ("f", "r", day(3), day(2), None, 4, False),
    ]


def test_rank_changes_skip_empty_responses_and_use_best_position(spark):
    raw_df = create_raw_df(
        spark,
        [
            make_ranking_row("abcd", 1),
            make_ranking_row("", 2),
            make_ranking_row("acbea", 3),
        ],
    )
    rank_changes_df = history.compute_rank_changes(parse_ranks(raw_df))
    assert dict(collect_sorted_tuples(rank_changes_df, "review_id", "movement")) == {
        "a": "same",
        "b": "down",
        "c": "up",
        "d": "left",
        "e": "entered",
    }


def test_deduplication_prefers_source_id_over_content_hash(spark):
    reviews_df = reviews(
        spark,
        ("0" * 64, "f", None, f" so{WIDE_SPACE}\ngood", APRIL),
        ("z", "f", None, "so good", APRIL),
        ("other case", "f", None, "So good", APRIL),
        *((review_id, "f", None, " ", APRIL) for review_id in ("blank", "blank too")),
    )
    assert collect_sorted_tuples(identity.find_duplicate_reviews(reviews_df)) == [
        ("f", "0" * 64, "z", 2, True),
        ("f", "z", "z", 2, False),
    ]


def test_value_mismatches_ignore_legacy_formatting_but_count_null_vs_value(spark):
    reviews_df = reviews(
        spark, ("a", "f", 4, "so good", APRIL), ("b", "f", None, None, None)
    )
    rows = [
        ("a", "f", "4.0", " so  good", "2026/4/1"),
        ("b", "f", "4.5", "", "soon"),
        ("a", "f", " 4", None, "2026/2/30"),
        (None,) * 5,
    ]
    legacy_df = create_df(
        spark, LEGACY_REVIEWS.schema, [(*row, "old.csv") for row in rows]
    )
    assert collect_sorted_tuples(
        audit.count_value_mismatches(legacy_df, reviews_df)
    ) == [("old.csv", 4, 3, 1, 1, 1, 2)]


def test_schema_drift_uses_source_json_types_and_counts_empty_objects(spark):
    payload = [{"~é": "4"}, {"~é": "{x}"}, {"~é": 4.5, "": None}, {}]
    drift_df = monitoring.profile_schema_drift(
        extract_payload_objects(
            create_raw_df(spark, [make_raw_row(payload)]), "reviews"
        )
    )
    assert collect_sorted_tuples(drift_df, "member_name", "json_type", "share") == [
        ("", "null", 0.25),
        ("~é", "number", 0.25),
        ("~é", "string", 0.5),
    ]


def test_orphan_id_gets_at_most_one_suggested_match(spark):
    reviews_df = reviews(
        spark,
        *(("r", facility, None, None, None) for facility in ("a", "http://u", "lost")),
    )
    facility_rows = [
        {"facility_id": "b", "fid": "http://u"},
        {"facility_id": "a", "google_map_url": "http://u"},
    ]
    orphans_df = monitoring.find_orphan_ids(
        reviews_df,
        create_df(spark, FACT_RANKS.schema, []),
        create_df(spark, DIM_FACILITIES.schema, facility_rows),
    )
    assert collect_sorted_tuples(orphans_df) == [
        ("http://u", 1, 0, day(0), "a"),
        ("lost", 1, 0, day(0), None),
    ]
