"""Queries that run each corpus operator with its production parameters on a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from placemart.llm.backoff_automaton import score_texts
from placemart.llm.decontamination import find_contamination
from placemart.llm.jaccard_join import JaccardJoin
from placemart.llm.language_id import fit_dictionaries, identify_languages
from placemart.llm.license_scan import scan_licenses
from placemart.llm.license_templates import RESTRICTED
from placemart.llm.packing import pack_documents
from placemart.llm.perplexity_filter import evaluate_quality
from placemart.llm.quality_classifier import fit_classifier, score_quality
from placemart.llm.tokenization import Encoder, tokenizer_file
from placemart.llm.url_filter import (
    ALLOW,
    BLOCK,
    extract_url_aliases,
    filter_urls,
    build_rule_table,
)
from placemart.llm.wrapper_induction import extract_main_text, induce_wrappers

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
URL_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)
TOKENIZER, END_ID = "word_bpe_49k.json", 2
NUM_FOLDS = 5


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table: ``documents``, ``pages``, ``benchmark`` or ``labels``."""
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(fold: int) -> Column:
    """Return a predicate matching rows whose ``doc_id`` hashes to ``fold``. Null IDs match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS).eqNullSafe(
        fold
    )


def production_encoder() -> Encoder:
    """Return the tokenizer used for sequence packing."""
    return Encoder(tokenizer_file(TOKENIZER), END_ID)


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and perplexity, and whether it passes the quality rules."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def compression_language(
    spark: SparkSession, data_dir: str, held_out_fold: int = 0
) -> DataFrame:
    """Predict each document's language using compression dictionaries trained without the held-out fold."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(held_out_fold)
    )
    predictions = identify_languages(
        docs, fit_dictionaries(docs.filter("NOT held_out"))
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "lang_pred",
        "lang_margin AS score",
        "lang_rejected AS rejected",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked based on the rules matching its URL or its aliases."""
    pages = read_table(spark, data_dir, "pages")
    verdicts = filter_urls(
        pages, build_rule_table(spark, URL_RULES), extract_url_aliases(pages)
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "inherited_rule"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark, plus a count and checksum of the matched items."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_exprs = (
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
    )
    return contamination_df.selectExpr(
        "doc_id", "n_words", "n_hit", *item_exprs, "contaminated"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in the training sequences, with a checksum of its token IDs."""
    segments = pack_documents(
        read_table(spark, data_dir, "documents"), production_encoder()
    )
    return segments.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, held_out_fold: int = 1
) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained without the held-out fold."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(held_out_fold)
    )
    return score_texts(docs, ~col("held_out"), keys=("doc_id", "held_out"))


def near_duplicate_components(
    spark: SparkSession, data_dir: str, width: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Label each document with the smallest ID in its connected component of near-duplicates."""
    components = JaccardJoin(
        read_table(spark, data_dir, "documents"), width=width, threshold=threshold
    ).components()
    return components.selectExpr("doc_id", "n_shingles", "first.doc_id AS component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using wrappers induced from all pages."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages, induce_wrappers(pages))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_template_blocks"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, and whether any of them restricts its use."""
    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(size(notices)) AS n_notices",
        "array_join(array_sort(array_distinct(notices.license)), ',') AS licenses",
        f"array_contains(notices.terms, '{RESTRICTED}') AS restricted",
        "notices",
    )


def classifier_quality(
    spark: SparkSession, data_dir: str, held_out_fold: int = 0, cutoff: float = 0.3
) -> DataFrame:
    """Predict each document's probability of being high quality, training without the held-out fold's labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(held_out_fold))
    scored_df = score_quality(
        docs, fit_classifier(docs, labels.selectExpr("doc_id", "quality AS label"))
    )
    score = col("quality_score")
    prediction_cols = score.alias("score"), (score >= cutoff).cast("int").alias(
        "predicted"
    )
    return scored_df.select(
        "doc_id", in_fold(held_out_fold).alias("held_out"), *prediction_cols
    )
