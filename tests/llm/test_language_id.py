"""Tests for language identification on held-out texts."""

import pytest

from placemart.llm import language_id
from placemart.llm.language_id import fit_dictionaries, identify_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)

TRAINING = [
    (seed, generate_text(seed, 200, lang), lang)
    for seed, lang in enumerate(["north", "south"] * 20)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    invalid_rows = [
        (90, None, "north"),
        (91, "", "empty"),
        (92, generate_text(92, 100), None),
    ]
    return fit_dictionaries(
        with_clashing_columns(create_documents_df(spark, TRAINING + invalid_rows)),
        2**14,
    )


def predict_languages(spark, texts, dictionaries) -> list[tuple]:
    docs = with_clashing_columns(
        create_documents_df(
            spark, [(doc_id, text, "wrong") for doc_id, text in enumerate(texts)]
        )
    )
    result = identify_languages(docs, dictionaries)
    assert result.columns == [*docs.columns, "lang_rejected"]
    return [
        (row.lang_pred, row.lang_margin, row.lang_rejected)
        for row in sorted(result.collect())
    ]


def test_dictionaries_are_bounded_and_ignore_row_order_and_duplicates(
    spark, dictionaries
):
    assert list(dictionaries) == ["north", "south"]
    assert all(2**13 < len(content) <= 2**14 for content in dictionaries.values())
    assert (
        fit_dictionaries(
            create_documents_df(spark, [*TRAINING[::-1], *[TRAINING[0]] * 50], 5), 2**14
        )
        == dictionaries
    )


def test_classifies_unseen_texts_regardless_of_length_and_case(spark, dictionaries):
    cases = [
        (lang, generate_text(size, size, lang))
        for lang in dictionaries
        for size in (45, 300, 50_000)
    ]
    cases += [
        ("north", "strandholm fjelvik"),
        ("south", generate_text(500, 60, "south").upper().replace(" ", "!! ")),
    ]
    results = predict_languages(spark, [text for _, text in cases], dictionaries)
    assert [(lang, rejected) for lang, _, rejected in results] == [
        (lang, False) for lang, _ in cases
    ]


def test_scores_full_text_and_rejects_evenly_mixed_or_unknown_languages(
    spark, dictionaries
):
    north = generate_text(100, 3000)
    south = generate_text(101, 3000, "south")
    mostly_south, mixed, unknown = predict_languages(
        spark,
        [north[:5000] + south, f"{north} {south}", "日本語の文章です"],
        dictionaries,
    )
    assert (mostly_south[0], mostly_south[2], mixed[2], unknown[2]) == (
        "south",
        False,
        True,
        True,
    )


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    for text, (lang, margin, rejected) in zip(
        EDGE_CASE_TEXTS,
        predict_languages(spark, EDGE_CASE_TEXTS, dictionaries),
        strict=True,
    ):
        if any(character.isalpha() for character in text or ""):
            assert lang in dictionaries and 0 <= margin <= 1
        else:
            assert (lang, margin, rejected) == ("und", 0, True)


def test_handles_ties_single_dictionary_and_no_dictionaries(spark, dictionaries):
    texts = [generate_text(100, 80)]
    north_dictionary = dictionaries["north"]
    assert predict_languages(
        spark, texts, {"b": north_dictionary, "a": north_dictionary}
    ) == [("a", 0, True)]
    assert predict_languages(spark, texts, {"north": north_dictionary})[0][::2] == (
        "north",
        False,
    )
    assert predict_languages(spark, texts, {"tiny": b"a"})[0][0] == "tiny"
    assert predict_languages(spark, texts, {}) == [("und", 0, True)]


def test_fit_raises_on_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        fit_dictionaries(create_documents_df(spark, TRAINING))
