"""Column expressions for parsing URLs. They never raise on malformed input."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    translate,
    when,
)

# Capture groups: host, path and query.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?<![^&])(?:utm_\w+|gclid|fbclid)=[^&]*"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Return the lowercased host, between the first ``://`` and the next ``/``, ``?`` or ``#``. Empty if absent."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column | str) -> Column:
    """Return the path, between the host and the next ``?`` or ``#``. Empty if absent."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column | str) -> Column:
    """Return a common key for URL variants that usually redirect to each other, or null if there is no host.

    Strips the scheme, ``www.``, a default port, a trailing slash, tracking parameters and the fragment.
    """
    host = regexp_replace(url_host(url), r"^www\.|:(80|443)\z", "")
    query = array_join(
        array_remove(
            split(
                regexp_replace(_extract_url_part(url, 3), _TRACKING_PARAM_PATTERN, ""),
                "&",
            ),
            "",
        ),
        "&",
    )
    return when(
        host != "",
        concat(host, regexp_replace(url_path(url), r"/\z", ""), lit("?"), query),
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve a possibly relative ``reference`` against the ``base`` URL."""
    scheme = concat(substring_index(base, "://", 1), lit(":"))
    reference_path, query_and_fragment = (
        regexp_extract(reference, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    path = (
        when(reference_path == "", url_path(base))
        .when(reference_path.startswith("/"), reference_path)
        .otherwise(
            concat(
                regexp_replace(url_path(base), r"/[^/]*+\z", ""),
                lit("/"),
                reference_path,
            )
        )
    )
    return (
        when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), concat(scheme, reference))
        .when(reference.startswith("#"), base)
        .otherwise(
            concat(
                scheme,
                lit("//"),
                _extract_url_part(base, 1),
                _remove_dot_segments(path),
                query_and_fragment,
            )
        )
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group), lit(""))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"/[^/]*+\z", "")
        return (
            when(segment == "/..", parent)
            .when(segment == "/.", acc)
            .otherwise(concat(acc, segment))
        )

    segments = regexp_extract_all(
        regexp_replace(path, r"(/\.\.?)\z", "$1/"), lit("/[^/]*"), 0
    )
    return aggregate(segments, lit(""), apply_segment)
