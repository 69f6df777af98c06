"""Shared model utilities: tokenization of mixed English and Japanese text, and a deterministic train/test split."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, lower, regexp_extract_all, sha2, when

TRAIN, TEST = "train", "test"

JAPANESE = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}ー]"
SPACED_LETTER = rf"[\p{{L}}\p{{N}}&&[^{JAPANESE}]]"


@dataclass(frozen=True)
class Predictions:
    """A model's per-row predictions and a single-row report of test set metrics."""

    rows: DataFrame
    report: DataFrame


def terms(text: Column | str) -> Column:
    """Tokenize into lowercase words. Japanese has no spaces, so it yields character bigrams (unigrams if isolated)."""
    words = regexp_extract_all(lower(text), lit(f"{SPACED_LETTER}+"), 0)
    bigrams = regexp_extract_all(
        text, lit(f"(?=({JAPANESE}(?:{JAPANESE}|(?<!{JAPANESE}.))))"), 1
    )
    return concat(words, bigrams)


def assign_train_test_split(key: Column | str) -> Column:
    """Deterministically assign about 25% of keys to ``test`` and the rest to ``train`` by hashing the key."""
    return when(sha2(key, 256) < "4", TEST).otherwise(TRAIN)
