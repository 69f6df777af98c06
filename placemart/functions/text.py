"""Unicode-aware text cleaning."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    is_valid_utf8,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rlike,
    substr,
    trim,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

SPACE = r"\p{IsWhite_Space}"
NOT_SPACE = r"\P{IsWhite_Space}"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` only removes ASCII spaces."""
    return regexp_extract(text, f"(?s){NOT_SPACE}(?:.*{NOT_SPACE})?", 0)


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return trim(regexp_replace(text, f"{SPACE}+", " "))


def has_content(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character. Returns false for null."""
    return rlike(text, lit(NOT_SPACE)).eqNullSafe(True)


def first_non_whitespace(text: Column | str) -> Column:
    """Return the first non-whitespace character, or an empty string if there is none."""
    return regexp_extract(text, NOT_SPACE, 0)


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces as a 64-bit integer, or return null."""
    return when(text.rlike(r"\A *[+-]?\d+ *\z"), text.try_cast("bigint"))


def strip_bom(text: Column) -> Column:
    """Remove one leading byte order mark."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8 and strip a leading byte order mark. Returns null for invalid UTF-8."""
    text = content.cast("string")
    return when(is_valid_utf8(text), strip_bom(text))
