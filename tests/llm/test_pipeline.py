"""Tests for the pipeline stages on a corpus seeded with documents that each filter should drop."""

import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from placemart.llm.queries import DOCUMENT_COLUMNS
from placemart.session import run_in_parallel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_documents_df,
    apply_random_edits,
    generate_text,
    table,
    with_clashing_columns,
)

QUESTION = generate_text(9000, 40)
CLEAN = [
    (seed, generate_text(seed, 150, lang), lang)
    for seed, lang in enumerate(["north", "south"] * 30)
]
CLEAN += [
    (60, generate_text(60, 30_000), "north"),
    (None, generate_text(61, 150), "north"),
    (62, generate_text(62, 150), None),
]
NO_LANGUAGE = [
    (100, None),
    (101, ""),
    (102, "12 34 56 " * 30),
    (103, "日本語の文章です " * 30, None),
]
LOW_QUALITY = [
    (200, generate_text(200, 10)),
    (201, f"{generate_text(201, 30)} " * 5),
    (5, generate_text(202, 100).replace(" ", "$$$ ")),
]
DUPLICATES = [
    CLEAN[0],
    (300, CLEAN[2][1]),
    (301, apply_random_edits(CLEAN[4][1], 2, 1)),
    (None, CLEAN[6][1]),
]
CONTAMINATED = [(400, f"{generate_text(400, 100)} {QUESTION}")]
ROWS = [*CLEAN, *NO_LANGUAGE, *LOW_QUALITY, *DUPLICATES, *CONTAMINATED]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    create_documents_df(spark, ROWS).write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, [(1, QUESTION)], "item_id bigint, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def run_each_stage(spark, docs, data_dir) -> dict:
    tasks = (
        lambda stage=stage: stage(spark, docs, data_dir).collect()
        for _, stage in corpus_pipeline.STAGES
    )
    return dict(
        zip(dict(corpus_pipeline.STAGES), run_in_parallel(spark, *tasks), strict=True)
    )


def test_each_filter_drops_targeted_rows_and_leaves_others_unchanged(spark, data_dir):
    bad_rows_by_stage = [NO_LANGUAGE, LOW_QUALITY, DUPLICATES, CONTAMINATED]
    corpora = [
        create_documents_df(
            spark,
            [
                *CLEAN,
                *(
                    row
                    for bad_rows in bad_rows_by_stage[stage_index:]
                    for row in bad_rows
                ),
            ],
        )
        for stage_index in range(5)
    ]
    stage_inputs = zip(
        corpus_pipeline.STAGES[:4], map(with_clashing_columns, corpora), strict=False
    )
    results = run_in_parallel(
        spark,
        *(
            lambda stage=stage, docs=docs: stage(spark, docs, data_dir)
            for (_, stage), docs in stage_inputs
        ),
    )
    for actual_df, expected_df in zip(results, corpora[1:], strict=True):
        assert tuple(actual_df.columns) == DOCUMENT_COLUMNS
        assert to_multiset(actual_df.collect()) == to_multiset(expected_df.collect())


def test_full_pipeline_packs_exactly_the_clean_documents(spark, data_dir):
    pieces = corpus_pipeline.run(spark, data_dir)
    assert to_multiset(
        pieces.filter("start = 0").select("doc_id").collect()
    ) == to_multiset(row[:1] for row in CLEAN)


def test_each_stage_handles_edge_case_rows_in_isolation(spark, data_dir):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None, None), (None, None, None)]
    # Deliberately corrupt one text with an invalid UTF-8 byte.
    corrupted_text = expr("if(text = 'two words', text || string(X'FF'), text)")
    outputs = run_each_stage(
        spark,
        create_documents_df(spark, rows).withColumn("text", corrupted_text),
        data_dir,
    )
    assert (
        all(row.text for row in outputs["language_id"]) and not outputs["quality_rules"]
    )
    assert to_multiset(row[:1] for row in outputs["near_duplicates"]) == to_multiset(
        row[:1] for row in rows[:-1] if row[1] != "ONE"
    )
    assert (
        len(outputs["decontamination"])
        == sum(piece.start == 0 for piece in outputs["packing"])
        == len(rows)
    )


def test_each_stage_handles_empty_input(spark, data_dir):
    assert not any(
        run_each_stage(spark, create_documents_df(spark, []), data_dir).values()
    )
