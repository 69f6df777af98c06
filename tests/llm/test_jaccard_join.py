"""Tests for the prefix-filtered Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from placemart.llm import jaccard_join
from placemart.llm.jaccard_join import MAX_MATCHES, JaccardJoin, choose_required_matches
from placemart.session import run_in_parallel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    to_multiset,
    create_documents_df,
    apply_random_edits,
    generate_text,
    make_ngrams,
    tokenize_whitespace,
    with_clashing_columns,
)


def generate_adversarial_texts() -> list[str | None]:
    """Generate near-threshold clusters, a long overlap chain, texts sharing a passage, and low-vocabulary texts."""
    rng = random.Random(7)
    chain_words = generate_text(50, 500).split()
    shared_passage = generate_text(51, 60)
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:6],
        *(
            apply_random_edits(generate_text(1, 120), rng.randint(0, 5), seed)
            for seed in range(120)
        ),
        *(
            apply_random_edits(generate_text(size, size), rng.randint(0, 3), seed)
            for size in (6, 12, 30, 70, 200)
            for seed in range(12)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)),
        *(
            f"{shared_passage} {generate_text(100 + suffix_length, suffix_length)}"
            for suffix_length in range(25)
        ),
        *(" ".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(80)),
        *(" ".join(f"tie{i}" for i in range(size)) for size in (20, 23)),
        *(" ".join(f"knot{i}" for i in range(size)) for size in (20, 24)),
        *(
            apply_random_edits(generate_text(60, 30_000), num_edits, 1)
            for num_edits in (0, 300)
        ),
    ]


def shingle_set(text: str | None, width: int) -> frozenset:
    words = tokenize_whitespace(ascii_lower(text))
    return frozenset(make_ngrams(words, min(width, len(words))) if words else ())


@pytest.mark.parametrize(
    ("width", "threshold"), [(4, "0.85"), (5, "0.8"), (2, "0.5"), (3, "1")]
)
def test_pairs_and_components_match_brute_force(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(jaccard_join, "SLICE_POSTINGS", 16)
    texts = generate_adversarial_texts()
    random.Random(width).shuffle(texts)
    shingle_sets = [shingle_set(text, width) for text in texts]
    edges, roots, degrees = {}, list(range(len(texts))), Counter()
    for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and overlap >= Fraction(threshold) * (
            len(a) + len(b) - overlap
        ):
            edges[frozenset([a, b])] = overlap / (len(a) + len(b) - overlap)
            degrees.update([left_id, right_id])
            min_root, max_root = sorted([roots[left_id], roots[right_id]])
            roots = [min_root if root == max_root else root for root in roots]

    join = JaccardJoin(
        with_clashing_columns(create_documents_df(spark, enumerate(texts))),
        width=width,
        threshold=float(threshold),
    )
    getters = join.members, join.pairs, join.link_counts, join.components
    members, pairs, link_counts, components = run_in_parallel(
        spark, *(lambda getter=getter: getter().collect() for getter in getters)
    )
    assert sorted((row.doc_id, row.n_links) for row in link_counts) == [
        (doc_id, degrees[doc_id]) for doc_id in range(len(texts))
    ]
    assert sorted(
        (row.doc_id, row.n_shingles, row.first.doc_id) for row in components
    ) == [
        (doc_id, len(shingles), root)
        for doc_id, (shingles, root) in enumerate(zip(shingle_sets, roots, strict=True))
    ]
    shingles_by_class = {row.class_id: shingle_sets[row.doc_id] for row in members}
    assert all(
        shingles_by_class[row.class_id] == shingle_sets[row.doc_id] for row in members
    )
    actual = [
        (frozenset([shingles_by_class[left_id], shingles_by_class[right_id]]), jaccard)
        for left_id, right_id, jaccard in pairs
    ]
    assert to_multiset(actual) == to_multiset(
        edge for edge in edges.items() if len(edge[0]) == 2
    )


def test_handles_duplicate_and_null_ids(spark):
    a = generate_text(1, 50)
    b = generate_text(2, 50)
    c = generate_text(3, 50)
    rows = [
        (5, a),
        (5, a),
        (None, a),
        (5, b),
        (3, b),
        (None, c),
        (8, None),
        (8, None),
        (9, ""),
    ]
    components = (
        JaccardJoin(create_documents_df(spark, rows))
        .components()
        .select("doc_id", "first.doc_id")
    )
    expected = [
        (5, 5),
        (5, 5),
        (None, 5),
        (5, 3),
        (3, 3),
        (None, None),
        (8, 8),
        (8, 8),
        (9, 9),
    ]
    assert to_multiset(components.collect()) == to_multiset(expected)


def test_large_near_duplicate_cluster_needs_few_verifications_per_document(
    spark, monkeypatch
):
    verification_counts = []
    original_store = jaccard_join.store

    def counting_store(df):
        stored_df = original_store(df)
        if stored_df.columns == ["node", "parent"]:
            verification_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(jaccard_join, "store", counting_store)
    rows = [
        (seed, f"{apply_random_edits(generate_text(1, 300), 1, seed)} own{seed}")
        for seed in range(1500)
    ]
    assert JaccardJoin(create_documents_df(spark, rows)).components().select(
        "first.doc_id"
    ).distinct().collect() == [(0,)]
    assert len(rows) - 1 <= max(verification_counts) <= 4 * len(rows)


def test_prefix_extension_stops_at_high_frequency_shingles():
    assert choose_required_matches(np.full(200, 3), basic_prefix=41) == MAX_MATCHES
    assert (
        choose_required_matches(np.array([3] * 43 + [10_000] * 157), basic_prefix=41)
        == 3
    )
    assert (
        choose_required_matches(np.array([3] * 41 + [10_000] * 159), basic_prefix=41)
        == 1
    )
    assert choose_required_matches(np.array([2]), basic_prefix=1) == 1
