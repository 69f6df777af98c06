"""Tests for the banded LSH license search against a brute-force containment scan."""

import math
import random

import pyarrow as pa
import pytest

from placemart.llm import license_scan
from placemart.llm.license_scan import LicenseIndex, ScanSettings, scan_licenses
from placemart.llm.license_templates import COMMON_NOTICES, Template
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    tokenize_alphanumeric,
    create_documents_df,
    apply_random_edits,
    generate_text,
    make_ngrams,
    with_clashing_columns,
)


def best_containment(text: str, template: Template) -> float | None:
    template_shingles = make_ngrams(tokenize_alphanumeric(template.text), 3)
    text_shingles = make_ngrams(tokenize_alphanumeric(text), 3)
    template_set = set(template_shingles)
    window_size = len(template_shingles) * 3 // 2
    starts = [
        start for start, shingle in enumerate(text_shingles) if shingle in template_set
    ]
    max_overlap = max(
        (
            len(template_set.intersection(text_shingles[start : start + window_size]))
            for start in starts
        ),
        default=0,
    )
    return (
        max_overlap / len(template_set)
        if 5 * max_overlap >= 4 * len(template_set)
        else None
    )


@pytest.fixture(scope="module")
def index():
    return LicenseIndex(COMMON_NOTICES, ScanSettings())


def test_each_notice_matches_once_with_correct_span_regardless_of_window_boundaries(
    index,
):
    rng = random.Random(0)
    cases = [
        (template, rng.randrange(140)) for template in COMMON_NOTICES for _ in range(3)
    ]
    texts = [
        f"{generate_text(1, offset)}\n{template.text.upper()} {generate_text(2, offset % 3 * 40)}"
        for template, offset in cases
    ]
    for (template, offset), notices in zip(
        cases, index.notices(pa.array(texts)), strict=True
    ):
        expected_match = {
            "containment": 1,
            "start": offset,
            "end": offset + len(tokenize_alphanumeric(template.text)),
        }
        assert notices == [
            {"license": template.license, "terms": template.terms, **expected_match}
        ]


def test_lsh_matches_exact_containment_on_edited_notices(index):
    texts = [
        f"{generate_text(seed, seed * 7)} {apply_random_edits(template.text, 1 + seed % 3, seed)} {generate_text(seed, 90)}"
        for template in COMMON_NOTICES[:12]
        for seed in range(15)
    ]
    expected = [
        max(
            filter(None, (best_containment(text, t) for t in COMMON_NOTICES)),
            default=None,
        )
        for text in texts
    ]
    actual = [
        max((notice["containment"] for notice in notices), default=None)
        for notices in index.notices(pa.array(texts))
    ]
    assert actual == expected
    assert (
        None in expected
        and sum(0.8 <= (containment or 0) < 1 for containment in expected) > 20
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("// SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0"]),
        (
            "Licensed under the GNU Lesser General Public License, version 2.1.",
            ["LGPL-2.1"],
        ),
        (
            "Text is available under the Creative Commons Attribution-ShareAlike 3.0 License",
            ["CC-BY-SA-3.0"],
        ),
        (
            "licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 2.5 License",
            ["CC-BY-NC-ND-2.5"],
        ),
        (
            '<a rel="license" href="https://creativecommons.org/licenses/by-nc/3.0/">',
            ["CC-BY-NC-3.0"],
        ),
        (
            "The MIT library is available under the terms of a driving license, version 3",
            [],
        ),
    ],
)
def test_identifies_spdx_tags_urls_and_older_license_versions(index, text, expected):
    assert [
        notice["license"] for notice in index.notices(pa.array([text]))[0]
    ] == expected


def test_band_count_is_minimal_for_target_false_negative_rate():
    settings = ScanSettings()
    for jaccard in (0.1, 0.2, 0.5):
        band_miss_prob = 1 - jaccard**settings.rows_per_band
        num_bands = settings.bands_for(jaccard)
        assert (
            math.pow(band_miss_prob, num_bands)
            <= settings.miss_chance
            < math.pow(band_miss_prob, num_bands - 1)
        )


def test_handles_edge_cases_long_texts_and_duplicate_rows(spark):
    long_text = f"All rights reserved. {generate_text(1, 100_000)} Released under the MIT License."
    docs = with_clashing_columns(
        create_documents_df(
            spark, [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
        )
    )
    actual = [
        (row.doc_id, [notice.license for notice in row.notices])
        for row in scan_licenses(docs).collect()
    ]
    assert len(actual) == len(EDGE_CASE_TEXTS) + 2
    assert [row for row in actual if row[1]] == [
        (None, ["All-Rights-Reserved", "MIT"])
    ] * 2


def test_raises_on_short_template_or_oversized_index(monkeypatch):
    with pytest.raises(ValueError, match="3 words"):
        LicenseIndex([Template("MIT", "permissive", "MIT License")], ScanSettings())
    monkeypatch.setattr(license_scan, "MAX_INDEX_BYTES", 1000)
    with pytest.raises(ValueError, match="too many"):
        LicenseIndex(COMMON_NOTICES, ScanSettings())
