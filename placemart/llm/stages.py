"""Run the stages of a corpus job sequentially, checkpointing each so that an interrupted job can resume."""

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from placemart.llm.frames import materialize_at
from placemart.sources.filesystem import Folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageResult(NamedTuple):
    """Metadata for a completed stage: its input and output Parquet paths and its output row count."""

    stage: str
    source: str
    result: str
    rows: int


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    source: str,
    data_dir: str,
    work_dir: str,
) -> list[StageResult]:
    """Run the first stage on the Parquet table at ``source``, and each later stage on the previous stage's output.

    Each attempt writes to a new directory in ``work_dir`` and creates a completion marker only after the write
    succeeds. Stages with a marker are skipped, so use a new ``work_dir`` if tables or stages change. Reusing a
    ``work_dir`` with a different source raises ``ValueError``.
    """
    work_folder = Folder(spark, work_dir)
    source = Folder(spark, source).uri()
    stage_results = []
    work_folder.create()
    for stage_number, (name, stage) in enumerate(stages, 1):
        marker_name = f"{stage_number}-{name}.json"
        if not work_folder.has(marker_name):
            output_path = (
                f"{work_folder.uri()}/{stage_number}-{name}-{uuid.uuid4().hex}"
            )
            df = materialize_at(
                output_path, stage(spark, spark.read.parquet(source), data_dir)
            )
            work_folder.create_text(
                marker_name,
                json.dumps(
                    StageResult(name, source, output_path, df.count())._asdict()
                ),
            )
        stage_result = StageResult(**json.loads(work_folder.read_text(marker_name)))
        if stage_result.source != source:
            raise ValueError(
                f"stage {name} in {work_dir} was made from {stage_result.source}, not from {source}"
            )
        stage_results.append(stage_result)
        source = stage_result.result
    return stage_results
