"""Helpers for building small, fully synthetic test corpora."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "north": "bran dor fjel gard holm kvist mark nord skog strand tor vik".split(),
    "south": "ama belo cia dulce ero fiume luna mare olé piña sol vía".split(),
}
# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = """
    row keys block shard tokens node root size first key language word n perplexity kept lang_pred lang_margin score
    shingle window words n_words start length offset ids merge notices quality_score label lot fingerprint training
    host path rule verdict target tag best pattern pages constants blocks packed_key
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "ONE",
    "two words",
    "12 34 ... 56",
    "nul\0inside and nul\0 and nul",
    "no\u00a0break\u2003space\u0085here ÉCOLE école İstanbul ß 😀😀 日本語",
    "x" * 100_001,
    "x" * 100_000 + "y",
    "same line\nsame line\n\n\nsame line \nsame line\r\n \n ",
    "echo " * 500,
]


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    """Generate random words of one to three syllables, sampling syllables from a Zipf distribution."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    weights = [1 / rank for rank in range(1, len(syllables) + 1)]
    return " ".join(
        "".join(rng.choices(syllables, weights, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, deletions or insertions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"edit{rng.randrange(3)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with the ``documents`` table schema from ``(doc_id, text[, lang])`` tuples."""
    records = [
        (row[0], row[1], row[2] if len(row) > 2 else "north", "test", len(row[1] or ""))
        for row in rows
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return table(spark, records, schema).repartition(partitions)


def table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame of string and bigint columns via Arrow, so scanning it needs no Python worker."""
    arrow_types = {"bigint": pa.int64(), "string": pa.string()}
    fields = pa.schema(
        [
            (name, arrow_types[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(fields.names, row)) for row in rows], fields),
        schema,
    )


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add columns whose names collide with those used by the operators, plus one with a dot in its name."""
    return rows.withColumns(
        {name: lit("extra") for name in [*CLASHING_NAMES, "odd.name"]}
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def tokenize_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def make_ngrams(tokens: Sequence, n: int) -> list[tuple]:
    return [tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]


def to_multiset(rows: Iterable) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows))
