"""Build training sequences from raw documents: language ID, quality filtering, deduplication, decontamination, packing.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and fits any models it
needs on its input documents. Filter stages return the retained rows unchanged, projected to the ``documents``
columns. Each row is evaluated on its own text, even when ids are null or duplicated, and empty input produces
empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from placemart.llm.decontamination import find_contamination
from placemart.llm.frames import store
from placemart.llm.jaccard_join import JaccardJoin
from placemart.llm.language_id import fit_dictionaries, identify_languages
from placemart.llm.packing import assemble_sequences, pack_documents
from placemart.llm.perplexity_filter import evaluate_quality
from placemart.llm.queries import (
    DOCUMENT_COLUMNS,
    END_ID,
    production_encoder,
    read_table,
    table_path,
)
from placemart.llm.stages import StageResult, run_stages
from placemart.operators.relational import skew_safe_join
from placemart.session import build_session, new_scratch_path

# Composite row key, shared only by exact duplicates.
_ROW_KEYS = ("doc_id", "fingerprint")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or whose compression-based language match is ambiguous.

    Documents with a null ``lang`` are excluded from fitting but can still pass the filter.
    """
    return (
        identify_languages(docs, fit_dictionaries(docs))
        .filter("NOT lang_rejected")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive, or outside the perplexity range for their language."""
    keyed_docs = _add_fingerprint(docs)
    return _exclude_rejected(
        keyed_docs, evaluate_quality(keyed_docs, _ROW_KEYS).filter("NOT kept")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates and keep the document with the lowest id in each near-duplicate cluster.

    Documents with no words never match as near duplicates, so all distinct ones are retained.
    """
    keyed_docs = _add_fingerprint(docs)
    components = JaccardJoin(keyed_docs, _ROW_KEYS).components()
    canonical_keys = components.filter(col("first") == struct(*_ROW_KEYS)).select(
        col("first").alias("key")
    )
    distinct_docs = keyed_docs.withColumn("key", struct(*_ROW_KEYS)).dropDuplicates(
        ["key"]
    )
    return distinct_docs.join(store(canonical_keys), "key", "left_semi").select(
        *DOCUMENT_COLUMNS
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are retained."""
    keyed_docs = _add_fingerprint(docs)
    contamination = find_contamination(
        keyed_docs, read_table(spark, sf_dir, "benchmark"), _ROW_KEYS
    )
    return _exclude_rejected(keyed_docs, contamination.filter("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into training sequence segments. Null or empty text yields only the end token."""
    return pack_documents(docs, production_encoder())


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    return spark.read.parquet(run_in(spark, sf_dir, new_scratch_path(spark))[-1].result)


def run_in(spark: SparkSession, sf_dir: str, work_dir: str) -> list[StageResult]:
    """Run the stages not yet completed in ``work_dir`` and return the output metadata for every stage."""
    return run_stages(spark, STAGES, table_path(sf_dir, "documents"), sf_dir, work_dir)


def main() -> None:
    """Run the pipeline and write one row per padded training sequence."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--work",
        help="a shared folder for the result of each stage; name it again to resume",
    )
    options = parser.parse_args()
    spark = build_session()
    stage_results = run_in(
        spark, options.tables, options.work or new_scratch_path(spark)
    )
    assemble_sequences(
        spark.read.parquet(stage_results[-1].result), pad_id=END_ID
    ).write.parquet(options.output)
    for stage_result in stage_results:
        print(f"{stage_result.stage}: {stage_result.rows} rows")


def _add_fingerprint(docs: DataFrame) -> DataFrame:
    null_flags = (col(name).isNull() for name in DOCUMENT_COLUMNS)
    return docs.select(
        *DOCUMENT_COLUMNS, xxhash64(*DOCUMENT_COLUMNS, *null_flags).alias("fingerprint")
    )


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join against the rejected keys, materialized first so Spark can pick a join strategy from their size."""
    return skew_safe_join(
        docs, store(rejected.select(*_ROW_KEYS).distinct()), _ROW_KEYS, "left_anti"
    ).select(*DOCUMENT_COLUMNS)


if __name__ == "__main__":
    main()
