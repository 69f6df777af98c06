"""Test connected components and fuzzy matching on hard inputs: long chains, high-degree nodes and skewed blocks."""

import random

import pytest

from placemart.operators.components import connected_components
from placemart.operators.matching import match_facilities
from tests.brute_force.identity import (
    find_connected_components,
    match_legacy_facilities,
)
from tests.support import assert_same_rows, create_df, collect_sorted_tuples


def test_connected_components_of_shuffled_chain_star_and_random_graph(spark):
    rng = random.Random(3)
    chain = rng.sample([f"chain{n}" for n in range(150)], 150)
    pairs = [*zip(chain, chain[1:]), *(("😀 hub", f"ｚ spoke{n}") for n in range(40))]
    pairs += [
        (f"node{rng.randrange(90)}", f"node{rng.randrange(90)}") for _ in range(50)
    ]
    edges = {(max(pair), min(pair)) for pair in pairs if pair[0] != pair[1]}
    actual_df = connected_components(
        create_df(spark, "node string, parent string", edges)
    )
    expected = {
        (node, min(component))
        for node, component in find_connected_components(edges).items()
    }
    assert collect_sorted_tuples(actual_df) == sorted(expected, key=repr)


@pytest.mark.parametrize("crowded_block", [0, 10, 10_000])
def test_matching_equals_brute_force_for_any_block_size_threshold(spark, crowded_block):
    rng = random.Random(5)

    def make_facility(facility_id):
        random_text = "".join(rng.choices("ab1-町😀", k=rng.randint(0, 8)))
        fields = (
            ("Chain Store", random_text)
            if rng.random() < 0.7
            else (random_text, "Mall")
        )
        return dict(
            zip(("facility_id", "facility_name", "address"), (facility_id, *fields))
        )

    known = [make_facility(f"f{n}") for n in range(200)]
    legacy = [make_facility(None if n % 2 else f"f{n + 180}") for n in range(200)]
    schema = "facility_id string, facility_name string, address string"
    expected = list(match_legacy_facilities(legacy, known))
    assert {row["edit_count"] for row in expected} == {0, 1, 2, None}
    assert_same_rows(
        match_facilities(
            create_df(spark, schema, legacy),
            create_df(spark, schema, known),
            crowded_block,
        ),
        expected,
    )
