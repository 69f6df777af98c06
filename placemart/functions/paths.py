"""File paths, object URIs and URL encoding."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_remove,
    btrim,
    concat,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    url_decode,
    url_encode,
    when,
)

STORE_SCHEME = "gs://"
MANIFEST_SUFFIX = ".manifest.json"

_OBJECT_URI = rf"(?s)\A({STORE_SCHEME}[^/]+/)(.+)\z"
_MAX_SEGMENT_LENGTH = 120


def file_extension(path: Column | str) -> Column:
    """Return the lowercase extension with its dot, or an empty string for names such as ``notes`` or ``.csv``."""
    return lower(regexp_extract(path, r"[^/](\.[^./]*+)\z", 1))


def sanitize_path_segment(text: Column | str) -> Column:
    """Convert free text to a path segment of letters, numbers and ``-_.``, trimming punctuation before truncating."""
    sanitized = regexp_replace(text, r"[^\p{L}\p{N}_.-]", "-")
    return substring(btrim(sanitized, lit("-_.")), 1, _MAX_SEGMENT_LENGTH)


def normalize_relative_path(path: Column) -> Column:
    """Normalize a user-supplied path to ``/`` separators and remove empty and ``.`` segments.

    Returns null if the path is absolute, contains a ``..`` segment or has no segments.
    """
    segments = array_remove(array_remove(split(path, r"[/\\]"), ""), ".")
    is_unsafe = path.rlike(r"\A[/\\]") | array_contains(segments, "..")
    return when(~is_unsafe & (size(segments) > 0), array_join(segments, "/"))


def percent_decode(text: Column | str) -> Column:
    """Decode ``%XX`` escapes once, leaving ``+`` and malformed escapes unchanged."""
    escaped = regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25")
    return url_decode(regexp_replace(escaped, r"\+", "%2B"))


def form_encode(text: Column) -> Column:
    """URL-encode text, replacing spaces with ``+`` and leaving only RFC 3986 unreserved characters unescaped."""
    return replace(
        replace(url_encode(text), lit("*"), lit("%2A")), lit("%7E"), lit("~")
    )


def normalize_object_uri(uri: Column) -> Column:
    """Return the URI as it appears in object store listings, or null if the bucket or object name is missing."""
    bucket, name = (regexp_extract(uri, _OBJECT_URI, group) for group in (1, 2))
    return when(uri.rlike(_OBJECT_URI), concat(bucket, percent_decode(name)))


def manifest_uri_of(payload_uri: Column | str) -> Column:
    """Return the URI of a payload's sidecar manifest."""
    return concat(payload_uri, lit(MANIFEST_SUFFIX))


def payload_uri_of(manifest_uri: Column | str) -> Column:
    """Return the URI of the payload that a sidecar manifest describes."""
    return left(manifest_uri, length(manifest_uri) - len(MANIFEST_SUFFIX))
