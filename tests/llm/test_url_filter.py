"""Tests for URL filter rules, aliases and their precedence on synthetic sites."""

from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col

from placemart.llm.url_filter import extract_url_aliases, filter_urls, build_rule_table
from placemart.llm.urls import resolve_url
from tests.llm.support import to_multiset, table, with_clashing_columns

RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "Bad.Test/"),
    ("block", "tie.example/a"),
    ("allow", "tie.example/a"),
    ("maybe", "net/"),
]


def make_canonical_link_html(target: str) -> str:
    return f'<html><head><link rel="canonical" href="{target}"></head></html>'


# Each case is a page's URL and HTML, followed by the expected host, path, rule, verdict and inherited rule.
CASES = [
    (
        "https://WWW.Example.ORG/es/A?q=/#x",
        None,
        "www.example.org",
        "/es/A",
        "example.org/es/",
        "block",
        None,
    ),
    ("https://example.org/ES/", "", "example.org", "/ES/", "org/", "allow", None),
    ("https://myexample.org/es/", "", "myexample.org", "/es/", "org/", "allow", None),
    ("https://example.org?/es/", "", "example.org", "", None, "allow", None),
    (
        "https://example.org:8080/es/",
        "",
        "example.org:8080",
        "/es/",
        None,
        "allow",
        None,
    ),
    ("x://É.org/a\nb://c", "", "É.org", "/a\nb://c", "org/", "allow", None),
    (
        "https://tie.example/abc",
        "",
        "tie.example",
        "/abc",
        "tie.example/a",
        "allow",
        None,
    ),
    (None, make_canonical_link_html("https://bad.test/1"), "", "", None, "allow", None),
    ("bad.test/1", "", "", "", None, "allow", None),
    (
        "https://a.net/1",
        make_canonical_link_html("http://www.b.net/1/?utm_source=x#top"),
        "a.net",
        "/1",
        None,
        "block",
        "bad.test/",
    ),
    (
        "https://b.net/1",
        "<META HTTP-EQUIV=Refresh CONTENT='0; URL=../2'>",
        "b.net",
        "/1",
        None,
        "block",
        "bad.test/",
    ),
    (
        "https://b.net/2",
        "<link href=//bad.test/1 rel=canonical>",
        "b.net",
        "/2",
        None,
        "block",
        "bad.test/",
    ),
    ("https://b.net/2?page=2", "", "b.net", "/2", None, "allow", None),
    (
        "https://c.net/1",
        f"<!-- {make_canonical_link_html('https://bad.test/1')} -->",
        "c.net",
        "/1",
        None,
        "allow",
        None,
    ),
    (
        "https://c.net/2",
        '<link rel="stylesheet" href="https://bad.test/1">',
        "c.net",
        "/2",
        None,
        "allow",
        None,
    ),
    (
        "https://c.net/3",
        "x" * 2_000_000 + make_canonical_link_html("https://a.net/1"),
        "c.net",
        "/3",
        None,
        "block",
        "bad.test/",
    ),
    (
        "https://good.org/",
        make_canonical_link_html("https://bad.test/2"),
        "good.org",
        "/",
        "org/",
        "allow",
        None,
    ),
    (
        "https://bad.test/2",
        make_canonical_link_html("https://d.net/"),
        "bad.test",
        "/2",
        "bad.test/",
        "block",
        None,
    ),
    (
        "https://d.net/",
        make_canonical_link_html("https://good.org/"),
        "d.net",
        "/",
        None,
        "allow",
        "org/",
    ),
    ("https://hop.net/0", "", "hop.net", "/0", None, "block", "example.org/es/"),
]


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(page_id, url, html) for page_id, (url, html, *_) in enumerate(CASES)]
    pages = with_clashing_columns(
        table(spark, [*rows, rows[9]], "page_id bigint, url string, html string")
    )
    redirects = [(f"https://hop.net/{hop}", f"/{hop + 1}") for hop in range(30)]
    redirects += [
        ("https://hop.net/30", "https://example.org/es/9"),
        (None, "https://c.net/1"),
        ("https://c.net/1", None),
    ]
    aliases = extract_url_aliases(pages).union(
        table(spark, redirects, "url string, target string")
    )
    return filter_urls(pages, build_rule_table(spark, RULES), aliases)


def test_assigns_expected_verdict_to_each_page(judged):
    expected = [(page_id, *case[2:]) for page_id, case in enumerate(CASES)]
    actual = judged.select(
        "page_id", "host", "path", "rule", "verdict", "inherited_rule"
    ).collect()
    assert to_multiset(actual) == to_multiset([*expected, expected[9]])


def test_preserves_extra_columns_and_avoids_python_udfs_and_cross_joins(judged):
    assert judged.select(
        "node", "root", "target", "`odd.name`"
    ).distinct().collect() == [("extra",) * 4]
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def test_resolve_url_matches_urljoin_without_fragment(spark):
    references = "g ./g g/ /g //g ?y g?y #s . ./ .. ../g ../.. ../../../g g/../h http://other/x".split()
    pairs = [
        (base, reference)
        for base in ("http://a/b/c/d?q", "https://a")
        for reference in references
    ]
    resolved = table(spark, pairs, "base string, reference string").select(
        resolve_url(col("base"), col("reference"))
    )
    assert [url for url, in resolved.collect()] == [
        urljoin(*pair).partition("#")[0] for pair in pairs
    ]
