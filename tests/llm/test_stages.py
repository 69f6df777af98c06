"""Tests for resuming a multi-stage job from checkpoints."""

import pytest

from placemart.llm.stages import run_stages


def even(spark, docs, data_dir):
    return docs.filter("id % 2 = 0")


def small(spark, docs, data_dir):
    return docs.filter("id < 5")


def failing(spark, docs, data_dir):
    return docs.filter("id < 8 OR boolean(raise_error('stopped halfway'))")


@pytest.fixture
def source(spark, tmp_path):
    spark.range(10).write.parquet(f"{tmp_path}/the source")
    return f"{tmp_path}/the source"


def test_resumed_job_reruns_only_incomplete_stages(spark, source, tmp_path):
    work_dir = f"{tmp_path}/the work"
    with pytest.raises(Exception, match="stopped halfway"):
        run_stages(spark, [("even", even), ("small", failing)], source, "", work_dir)
    first, second = run_stages(
        spark, [("even", failing), ("small", small)], source, "", work_dir
    )
    assert (first.rows, second.rows, second.source) == (5, 3, first.result)
    assert sorted(spark.read.parquet(second.result).collect()) == [(0,), (2,), (4,)]


def test_rejects_checkpoint_from_different_source(spark, source, tmp_path):
    (checkpoint,) = run_stages(spark, [("even", even)], source, "", f"{tmp_path}/work")
    with pytest.raises(ValueError, match="was made from"):
        run_stages(spark, [("even", even)], checkpoint.result, "", f"{tmp_path}/work")
