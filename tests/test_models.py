"""Test held-out model accuracy, behaviour on insufficient data, and author effects against a dense solver."""

import itertools
import random
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from placemart.models.author_bias import compute_adjusted_ratings
from placemart.models.facility_types import predict_types
from placemart.models.features import assign_train_test_split, terms
from placemart.models.ratings import predict_ratings
from placemart.models.relevance import compute_pairwise_accuracy, score_relevance
from placemart.models.segments import cluster_by_rating_distribution
from placemart.models.topics import extract_review_topics
from placemart.queries import learning, views
from placemart.session import materialize
from placemart.tables import DIM_FACILITIES, FACT_RANKS, FACT_REVIEWS
from tests.brute_force import marts
from tests.brute_force.values import group_rows
from tests.support import (
    assert_same_rows,
    day,
    create_df,
    collect_dicts,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def reviews(spark, medium):
    return materialize(views.reviews(spark, medium.path))


def corrupt_test_split(df, split_key, column, value):
    return df.withColumn(
        column,
        when(assign_train_test_split(split_key) == "test", value).otherwise(
            col(column)
        ),
    )


def collect_train_test_rows(df):
    rows = collect_dicts(df)
    return (
        [row for row in rows if row["split"] == split] for split in ("train", "test")
    )


def collect_topics(spark, reviews):
    reviews_df = create_df(
        spark,
        FACT_REVIEWS.schema,
        [(str(i), "f", *review) for i, review in enumerate(reviews)],
    )
    return {
        row["topic"]: row
        for row in collect_dicts(
            extract_review_topics(
                reviews_df, create_df(spark, DIM_FACILITIES.schema, [("f", "inn")])
            )
        )
    }


def test_terms_tokenizes_mixed_scripts(spark):
    actual = spark.range(1).select(terms(lit("Café 2, 眼科医 湯!"))).first()[0]
    assert actual == ["café", "2", "眼科", "科医", "湯"]


def test_predicted_ratings_beat_mean_baseline_without_label_leakage(
    spark, medium, reviews
):
    predictions = predict_ratings(reviews)
    report = predictions.report.first()
    train, test = collect_train_test_rows(
        learning.predict_missing_ratings(spark, medium.path)
    )
    y_true, y_pred = np.array(
        [(row["rating"], row["predicted_rating"]) for row in test]
    ).T
    assert (
        np.abs(y_true - y_pred).mean()
        <= 0.85 * np.abs(y_true - np.mean([row["rating"] for row in train])).mean()
    )
    assert (
        report.test_rows >= 300 and report.model_error <= 0.85 * report.baseline_error
    )
    assert predictions.rows.filter(
        "(predicted_rating BETWEEN 1 AND 5) IS NOT TRUE"
    ).isEmpty()
    corrupted_result = predict_ratings(
        corrupt_test_split(reviews, "review_id", "rating", 1)
    )
    assert_same_rows(
        corrupted_result.rows.drop("rating", "split"),
        predictions.rows.drop("rating", "split"),
    )


@pytest.mark.parametrize(("rating", "expected"), [(80, 3.0), (5, 5.0)])
def test_ratings_with_one_or_no_training_row(spark, rating, expected):
    reviews_df = create_df(
        spark,
        FACT_REVIEWS.schema,
        [("a", "f", rating, "fine"), ("b", "f", None, "?!"), ("c", "f", 1, " ")],
    )
    assert collect_sorted_tuples(
        predict_ratings(reviews_df).rows, "review_id", "predicted_rating"
    ) == [("a", expected), ("b", expected)]


def test_predicted_types_beat_majority_baseline_without_label_leakage(spark, medium):
    facilities_df = materialize(views.facilities(spark, medium.path))
    predictions = predict_types(facilities_df)
    report = predictions.report.first()
    assert (
        report.test_rows >= 30
        and report.model_accuracy >= report.baseline_accuracy + 0.25
    )
    train, test = collect_train_test_rows(
        learning.predict_facility_types(spark, medium.path)
    )
    majority_type = statistics.mode(row["facility_type"] for row in train)
    assert (
        np.mean(
            [
                (row["predicted_type"] == row["facility_type"])
                - (majority_type == row["facility_type"])
                for row in test
            ]
        )
        >= 0.25
    )
    corrupted_result = predict_types(
        corrupt_test_split(facilities_df, "facility_name", "facility_type", "zoo")
    )
    assert_same_rows(
        *(
            result.rows.select("facility_id", "predicted_type")
            for result in (corrupted_result, predictions)
        )
    )


def test_relevance_scores_rank_held_out_pairs_without_label_leakage(spark, medium):
    ranks_df = materialize(views.load_ranks(spark, medium.path))
    predictions = score_relevance(ranks_df)
    report = predictions.report.first()
    assert report.test_pairs >= 500 and report.agreement >= 0.6
    _, test = collect_train_test_rows(
        learning.learn_relevance_order(spark, medium.path)
    )
    rankings = group_rows(test, "facility_id rank_source extracted_at").values()
    pairs = [
        pair
        for rows in rankings
        for pair in itertools.permutations(rows, 2)
        if pair[0]["rank_position"] < pair[1]["rank_position"]
    ]
    assert (
        np.mean(
            [
                (np.sign(higher["score"] - lower["score"]) + 1) / 2
                for higher, lower in pairs
            ]
        )
        >= 0.6
    )
    corrupted_result = score_relevance(
        corrupt_test_split(ranks_df, "facility_id", "rank_position", 1)
    )
    assert_same_rows(
        corrupted_result.rows.drop("rank_position"),
        predictions.rows.drop("rank_position"),
    )


def test_pairwise_accuracy_matches_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (
            rng.choice("ffg"),
            "list",
            day(0),
            rng.randint(1, 40),
            rng.randint(-3, 9) / 7000,
        )
        for _ in range(150)
    ]
    pairs = [
        (higher, lower)
        for higher, lower in itertools.permutations(rows, 2)
        if higher[0] == lower[0] and higher[3] < lower[3]
    ]
    concordance_sum = sum(
        (higher[4] > lower[4]) + (higher[4] == lower[4]) / 2 for higher, lower in pairs
    )
    schema = "facility_id string, rank_source string, extracted_at timestamp, rank_position bigint, score double"
    assert tuple(compute_pairwise_accuracy(create_df(spark, schema, rows)).first()) == (
        len(pairs),
        pytest.approx(concordance_sum / len(pairs)),
    )


def test_segments_are_compact_and_ordered_by_rating(spark, medium):
    rows = collect_dicts(learning.segment_facilities(spark, medium.path))
    counts = np.array([row["star_counts"] for row in rows])
    labels = np.array([row["segment"] for row in rows])
    distributions = counts / counts.sum(axis=1, keepdims=True)
    assert set(labels) == set(range(5)) and counts.sum(axis=1).min() >= 5
    centroids = np.array(
        [distributions[labels == label].mean(axis=0) for label in range(5)]
    )
    distances = ((distributions[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.9
    assert ((distributions - centroids[labels]) ** 2).sum() <= 0.55 * (
        (distributions - distributions.mean(axis=0)) ** 2
    ).sum()
    assert (np.diff(centroids @ np.arange(1, 6)) > 0).all()


@pytest.mark.parametrize(
    ("stars", "expected"), [((4,), [0]), ((4, 4), [0, 0]), ((5, 1, 5, 3), [2, 0, 2, 1])]
)
def test_clustering_with_fewer_distributions_than_clusters(spark, stars, expected):
    rows = [
        (str(n), f"f{facility}", rating)
        for facility, rating in enumerate(stars)
        for n in range(5 + facility)
    ]
    actual = collect_sorted_tuples(
        cluster_by_rating_distribution(create_df(spark, FACT_REVIEWS.schema, rows)),
        "facility_id",
        "segment",
    )
    assert [segment for _, segment in actual] == expected


@pytest.mark.parametrize("positions", [(1,), (1, 2), (1, 2, 3, 3)])
def test_relevance_scores_are_finite_for_identical_features(spark, positions):
    rows = [
        {"facility_id": "a", "review_id": str(n), "rank_position": position}
        for n, position in enumerate(positions)
    ]
    scored = collect_sorted_tuples(
        score_relevance(create_df(spark, FACT_RANKS.schema, rows)).rows,
        "split",
        "score",
    )
    assert (
        len(set(scored)) == 1 and scored[0][0] == "train" and np.isfinite(scored[0][1])
    )


def test_adjusted_ratings_match_dense_least_squares_solution(spark):
    rng = random.Random(4)
    ratings = [
        (max(rng.randint(-9, 19), 0), max(rng.randint(-20, 59), 0), rng.randint(1, 5))
        for _ in range(400)
    ]
    invalid_rows = [
        {"facility_id": "0", "author_name": name, "rating": stars}
        for name, stars in (("", 1), (None, 1), ("1", 80))
    ]
    rows = [
        {"facility_id": str(facility), "author_name": str(author), "rating": stars}
        for facility, author, stars in ratings
    ]

    pairs = sorted({rating[:2] for rating in ratings})
    observed = np.array(
        [
            np.mean([rating[2] for rating in ratings if rating[:2] == pair])
            for pair in pairs
        ]
    )
    design = np.array(
        [np.eye(80)[facility] + np.eye(80)[20 + author] for facility, author in pairs]
    )
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(80), design.T @ (observed - observed.mean())
    )

    actual = dict(
        collect_sorted_tuples(
            compute_adjusted_ratings(
                create_df(spark, FACT_RANKS.schema, rows + invalid_rows)
            ),
            "facility_id",
            "adjusted_rating",
        )
    )
    assert actual == pytest.approx(
        {str(facility): observed.mean() + effects[facility] for facility, _ in pairs},
        abs=1e-6,
    )


def test_extracts_synthetic_topics_in_both_languages(spark):
    rng = random.Random(6)
    positive_templates = ("The {} was superb.", "{}は大満足でした。")
    negative_templates = ("I found the {} dreadful.", "{}は残念でした。")
    neutral_topics = [("price", "料金"), ("staff", "スタッフ"), ("view", "景色")]
    waiting = ("waiting time", "待ち時間")
    parking = ("parking", "駐車場")
    expected_topics = {
        ("clinic", 1): waiting,
        ("clinic", 5): parking,
        ("inn", 1): parking,
        ("inn", 5): waiting,
    }
    rows = []
    for i in range(800):
        (facility_type, stars), language = rng.choice(list(expected_topics)), i % 2
        subjects = (expected_topics[facility_type, stars], rng.choice(neutral_topics))
        text = " ".join(
            (positive_templates if stars == 5 else negative_templates)[language].format(
                subject[language]
            )
            for subject in subjects
        )
        rows.append((str(i), facility_type, stars, text))
    facilities_df = create_df(
        spark, DIM_FACILITIES.schema, [("clinic", "clinic"), ("inn", "inn")]
    )
    topics = collect_dicts(
        extract_review_topics(
            create_df(spark, FACT_REVIEWS.schema, rows), facilities_df
        )
    )
    strong_sentiment_topics = {
        (row["facility_type"], row["topic"], row["net_sentiment"])
        for row in topics
        if abs(row["net_sentiment"]) > 0.9
    }
    assert strong_sentiment_topics == {
        (facility_type, topic, (stars - 3) / 2)
        for (facility_type, stars), names in expected_topics.items()
        for topic in names
    }
    assert {row["usual_complaint"] for row in topics} == {"dreadful", "残念", None}


def test_plain_rating_counts_each_author_once_per_facility(spark, dirty):
    rated_rows = [
        row
        for row in marts.build_ranks(dirty["raw_serp_responses"])
        if row["author_name"] and row["rating"] in range(1, 6)
    ]
    expected = []
    for (facility,), rows in group_rows(rated_rows, "facility_id").items():
        author_means = [
            np.mean([row["rating"] for row in author_rows])
            for author_rows in group_rows(rows, "author_name").values()
        ]
        expected.append(
            {
                "facility_id": facility,
                "author_count": len(author_means),
                "plain_rating": float(np.mean(author_means)),
            }
        )
    assert_same_rows(
        learning.author_adjusted_ratings(spark, dirty.path).drop("adjusted_rating"),
        expected,
    )


def test_handles_negation_kana_opinions_and_single_character_topics(spark):
    praise = ["The room was good.", "湯はとてもすばらしいです。", "味が良かったです。"]
    complaints = ["The room was bad.", "湯がひどい。", "味はひどかったです。"]
    negated = [
        "The parking was not good.",
        "The lift wasn't very good.",
        "眺めはすばらしくない。",
        "朝食は良くなかった。",
    ]
    training_reviews = [
        *((5, text) for text in praise),
        *((1, text) for text in complaints),
    ]
    topics = collect_topics(
        spark,
        training_reviews * 60
        + [*((1, text) for text in negated), (5, "The soup was not bad.")] * 10,
    )
    expected = dict.fromkeys(["room", "湯", "味"], (60, 60)) | dict.fromkeys(
        ["parking", "lift", "眺め", "朝食"], (0, 10)
    )
    counts = {
        name: (row["praise_count"], row["complaint_count"])
        for name, row in topics.items()
    }
    assert counts == expected | {"soup": (10, 0)}
    assert [topics[name]["usual_complaint"] for name in ("parking", "味")] == [
        "not good",
        "ひどい",
    ]


def test_opinion_and_topic_vocabularies_are_not_truncated(spark):
    stems = [
        "".join(letters) for letters in itertools.product("bcdfghjklmnpq", repeat=3)
    ]
    subjects = [f"{stem}ness" for stem in stems[:30]]
    opinions = [(1 + 4 * (i % 2), f"{stem}ful") for i, stem in enumerate(stems)]
    topics = collect_topics(
        spark,
        [
            (stars, f"{subject} {word}")
            for stars, word in opinions
            for subject in subjects
        ],
    )
    assert {
        name: row["mention_count"] for name, row in topics.items()
    } == dict.fromkeys(subjects, 2197)


def test_sample_review_topics_cover_both_languages_and_polarities(spark, medium):
    rows = collect_dicts(learning.discover_review_topics(spark, medium.path))
    assert {(row["topic"].isascii(), row["net_sentiment"] > 0) for row in rows} == set(
        itertools.product([True, False], repeat=2)
    )
    assert all(
        row["praise_count"] - row["complaint_count"]
        == round(row["net_sentiment"] * row["mention_count"])
        for row in rows
    )
