"""Tests for the registered corpus queries on sample and empty tables."""

import html
import re
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from statistics import mean

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from placemart.llm import queries
from placemart.llm.sql import statement
from placemart.llm.tokenization import tokenizer_file
from tests.llm.support import ascii_lower, to_multiset, make_ngrams, tokenize_whitespace

TABLES = ("documents", "pages", "benchmark", "labels")
QUERIES = [
    queries.near_duplicate_components,
    queries.perplexity_quality,
    queries.benchmark_contamination,
    queries.compression_language,
    queries.url_verdicts,
    queries.packed_pieces,
    queries.language_model_scores,
    queries.page_texts,
    queries.license_notices,
    queries.classifier_quality,
]


def run_all(spark, data_dir) -> dict:
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                QUERIES,
                pool.map(lambda query: query(spark, str(data_dir)).collect(), QUERIES),
                strict=True,
            )
        )


def assign_fold(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % 5


@pytest.fixture(scope="module")
def given(data_root):
    """Load the rows of each input table, keyed by the table's first column."""
    tables = {
        name: pq.read_table(data_root / "sf0.01" / f"{name}.parquet") for name in TABLES
    }
    return {
        name: {row[table.column_names[0]]: row for row in table.to_pylist()}
        for name, table in tables.items()
    }


@pytest.fixture(scope="module")
def returned(spark, data_root):
    return run_all(spark, data_root / "sf0.01")


def test_empty_tables_return_empty_results(spark, data_root, tmp_path):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(data_root / "sf0.001" / f"{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert not any(run_all(spark, tmp_path).values())


def test_contamination_matches_reference_sql(returned, data_root):
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{data_root / 'sf0.01' / name}.parquet'"
        )
    rows = returned[queries.benchmark_contamination]
    assert to_multiset(rows) == to_multiset(
        connection.sql(statement("benchmark_contamination")).fetchall()
    )
    assert any(row.contaminated for row in rows)


def test_perplexity_bands_agree_with_quality_labels(returned, given):
    labels = given["labels"]
    rows = returned[queries.perplexity_quality]
    kept_flags_by_label = defaultdict(list)
    for row in rows:
        if row.doc_id in labels and not row.base_failed:
            kept_flags_by_label[labels[row.doc_id]["quality"]].append(row.kept)
    assert (
        len(rows) == len(given["documents"])
        and mean(kept_flags_by_label[1]) > 0.98
        and mean(kept_flags_by_label[0]) < 0.2
    )


def test_language_id_accuracy_on_held_out_documents(returned, given):
    rows = returned[queries.compression_language]
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: assign_fold(doc_id) == 0 for doc_id in given["documents"]
    }
    assert (
        mean(
            row.lang_pred == given["documents"][row.doc_id]["lang"]
            for row in rows
            if row.held_out
        )
        > 0.97
    )


def test_quality_classifier_accuracy_on_held_out_documents(returned, given):
    labels = given["labels"]
    rows = returned[queries.classifier_quality]
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: assign_fold(doc_id) == 0 for doc_id in given["documents"]
    }
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    assert (
        mean(
            row.predicted == labels[row.doc_id]["quality"]
            for row in rows
            if row.held_out and row.doc_id in labels
        )
        > 0.95
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    returned, given
):
    rows = returned[queries.language_model_scores]
    expected_train_tokens = sum(
        len(tokenize_whitespace(doc["text"])) + 1
        for doc_id, doc in given["documents"].items()
        if assign_fold(doc_id) != 1
    )
    assert {row.train_tokens for row in rows} == {expected_train_tokens}
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_near_duplicate_components_match_brute_force(returned, given):
    shingle_sets, roots = {}, {}
    for doc_id, doc in sorted(given["documents"].items()):
        words = tokenize_whitespace(ascii_lower(doc["text"]))
        shingles = set(map(hash, make_ngrams(words, min(4, len(words)))))
        candidates = (
            other_id
            for other_id in shingle_sets
            if 0.8 < len(shingles) / len(shingle_sets[other_id]) < 1.25
            and not shingles.isdisjoint(shingle_sets[other_id])
        )
        matched_roots = {
            roots[other_id]
            for other_id in candidates
            if 100 * len(shingles & shingle_sets[other_id])
            >= 85 * len(shingles | shingle_sets[other_id])
        }
        shingle_sets[doc_id], min_root = shingles, min(matched_roots, default=doc_id)
        roots = {
            other_id: min_root if root in matched_roots else root
            for other_id, root in roots.items()
        } | {doc_id: min_root}
    assert to_multiset(returned[queries.near_duplicate_components]) == to_multiset(
        (n, len(shingle_sets[n]), roots[n]) for n in shingle_sets
    )


def test_pieces_have_correct_token_checksums_and_fill_sequences(returned, given):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(queries.TOKENIZER)))
    docs = given["documents"]
    encodings = tokenizer.encode_batch(
        [doc["text"] for doc in docs.values()], add_special_tokens=False
    )
    token_ids = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(docs, encodings, strict=True)
    }
    sequence_lengths = Counter()
    for piece in returned[queries.packed_pieces]:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sequence_lengths.total()
        == sum(map(len, token_ids.values()))
        > 0.99 * 4096 * len(sequence_lengths)
        and max(sequence_lengths.values()) == 4096
    )


def test_page_texts_extracts_article_blocks(returned, given):
    for row in returned[queries.page_texts]:
        article = re.search(
            "(?s)<article>(.*)</article>", given["pages"][row.page_id]["html"]
        )[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        assert (row.text, row.n_chars) == (
            "\n".join(filter(None, blocks)),
            len(row.text),
        )


def test_url_verdicts_use_longest_matching_rule(returned, given):
    for row in returned[queries.url_verdicts]:
        host, path = re.search(
            "://([^/?#]*)([^?#]*)", given["pages"][row.page_id]["url"]
        ).groups()
        matching_rules = [
            (len(rule), rule, verdict)
            for verdict, rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.partition('/')[0]}")
            and path.startswith(rule[rule.index("/") :])
        ]
        assert row[1:5] == (
            host,
            path,
            *max(matching_rules, default=(0, None, "allow"))[1:],
        )


def test_detects_license_notices_without_false_positives(returned, given):
    license_markers = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache",
        "CC-BY-NC-4.0": "BY-NC",
        "GPL-3.0": "GNU",
        "MIT": "MIT License",
    }
    rows = returned[queries.license_notices]
    for row in rows:
        text = given["documents"][row.doc_id]["text"]
        assert row.licenses == ",".join(
            name for name, marker in license_markers.items() if marker in text
        )
    assert any(row.restricted for row in rows)
