"""Apply allow and block rules to URLs and propagate blocks to their aliases, using only built-in Spark functions.

A blocked page is often reachable through URLs that no rule matches. Redirects and canonical links connect those URLs,
through chains and cycles of any length, and each connected component is treated as one resource.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    trim,
    when,
)

from placemart.functions.rules import nested_literal
from placemart.llm.frames import store, temp_column_name
from placemart.llm.urls import (
    normalize_url,
    ascii_lower,
    resolve_url,
    url_host,
    url_path,
)
from placemart.operators.components import connected_components
from placemart.operators.relational import skew_safe_join, with_column_evaluated_once

ALLOW, BLOCK = "allow", "block"

# Match comments and scripts only to skip the tags inside them.
_LINK_OR_META = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_REFRESH_TARGET_PATTERN = r"""(?is)^[\d.\s]*+[;,]\s*+(?:url\s*+=\s*+)?['"]?([^'"]*)"""


def build_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build a DataFrame of ``verdict``, ``host`` and ``path`` from rules like ``("block", "example.org/ads/")``."""
    rows = []
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        rows.append({"verdict": verdict, "host": host, "path": slash + path})
    return spark.range(1).select(
        inline(
            nested_literal(
                rows, "array<struct<verdict: string, host: string, path: string>>"
            )
        )
    )


def extract_url_aliases(pages: DataFrame) -> DataFrame:
    """Return a (``url``, ``target``) row for every canonical link and meta refresh in each page's ``html``."""
    tags = pages.select(
        "url", explode(regexp_extract_all("html", lit(_LINK_OR_META))).alias("tag")
    )
    tag = col("tag")
    is_canonical = tag.ilike("link%") & _extract_attribute("rel").rlike(
        r"(?i)(^|\s)canonical(\s|$)"
    )
    is_refresh = tag.ilike("meta%") & _extract_attribute("http-equiv").ilike("refresh")
    target = when(is_canonical, _extract_attribute("href")).otherwise(
        regexp_extract(_extract_attribute("content"), _REFRESH_TARGET_PATTERN, 1)
    )
    return tags.filter(is_canonical | is_refresh).select(
        "url", replace(target, lit("&amp;"), lit("&")).alias("target")
    )


def filter_urls(pages: DataFrame, rules: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``inherited_rule`` to each row, based on its ``url``.

    A rule matches its ``host`` and all subdomains if its ``path`` is a prefix of the URL's path. The longest matching
    rule sets the verdict, and allow rules win ties. ``aliases`` maps each ``url`` to a possibly relative ``target``,
    and can come from ``extract_url_aliases``, crawler redirects, or both. A URL with no matching rule is blocked if one
    of its aliases is blocked and none is explicitly allowed; ``inherited_rule`` records the deciding rule. An alias
    need not appear in ``pages``, and URLs that are equal after ``normalize_url`` are always aliases.

    A URL that is null or has no ``://`` has an empty host and path, no aliases, and is allowed. Rules and aliases
    containing nulls, and rules with an unknown verdict, are ignored. Duplicate rows get the same verdict. Existing
    columns with the output names are overwritten.
    """
    valid_aliases = aliases.select("url", trim("target").alias("target")).filter(
        "target != ''"
    )
    edges = with_column_evaluated_once(
        valid_aliases, "resolved", resolve_url(col("url"), col("target"))
    )
    edges = store(edges.select("url", col("resolved").alias("target")).distinct())
    urls = (
        pages.select(col("url").cast("string"))
        .union(edges.select(explode(array("url", "target"))))
        .distinct()
    )
    url_columns = {
        "host": url_host("url"),
        "path": url_path("url"),
        "node": normalize_url("url"),
    }
    urls_with_rule = store(
        _with_best_matching_rule(urls.withColumns(url_columns), rules)
    )

    normalized_edges = edges.select(
        normalize_url("url").alias("one"), normalize_url("target").alias("other")
    ).filter("one != other")
    distinct_edges = store(
        normalized_edges.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS parent"
        ).distinct()
    )
    urls_with_root = skew_safe_join(
        urls_with_rule, connected_components(distinct_edges), ["node"]
    ).withColumn("root", coalesce("root", "node"))
    urls_with_root = store(urls_with_root.drop("node"))
    inherited_rule = expr(
        "max(struct(best.allows, best.length, best.rule)) AS inherited"
    )
    component_rules = (
        urls_with_root.filter("best IS NOT NULL AND root IS NOT NULL")
        .groupBy("root")
        .agg(inherited_rule)
    )
    output_exprs = {
        "host": "host",
        "path": "path",
        "rule": "best.rule",
        "verdict": f"if(coalesce(best.allows, inherited.allows, true), '{ALLOW}', '{BLOCK}')",
        "inherited_rule": "if(best IS NULL, inherited.rule, NULL)",
    }
    join_key = temp_column_name()
    result_col = temp_column_name()
    result_struct = struct(
        *(expr(expression).alias(name) for name, expression in output_exprs.items())
    )
    url_verdicts = skew_safe_join(urls_with_root, component_rules, ["root"]).select(
        col("url").alias(join_key), result_struct.alias(result_col)
    )
    joined = pages.join(url_verdicts, col("url").eqNullSafe(col(join_key)), "left")
    return joined.withColumns(
        {name: col(result_col)[name] for name in output_exprs}
    ).drop(join_key, result_col)


def _with_best_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the highest-priority matching rule as ``best``. Joining on host suffixes scales to any number of rules."""
    valid_rules = rules.filter(
        col("verdict").isin(ALLOW, BLOCK)
        & (col("host") != "")
        & col("path").isNotNull()
    )
    valid_rules = valid_rules.select(
        ascii_lower(col("host")).alias("domain"), col("path").alias("start"), "verdict"
    )
    max_labels = valid_rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    host_suffixes = expr(
        f"array_distinct(transform(sequence(1, {max_labels}), labels -> substring_index(host, '.', -labels)))"
    )
    join_condition = (col("ending") == col("domain")) & col("path").startswith(
        col("start")
    )
    rule_expr = f"struct(length(domain || start) AS length, verdict = '{ALLOW}' AS allows, domain || start AS rule)"
    candidates = urls.withColumn("ending", explode(host_suffixes)).join(
        valid_rules, join_condition, "left"
    )
    return candidates.groupBy(*urls.columns).agg(
        expr(f"max({rule_expr}) FILTER (WHERE domain IS NOT NULL) AS best")
    )


def _extract_attribute(name: str) -> Column:
    """Extract a double-quoted, single-quoted or unquoted attribute value from ``tag``, or an empty string if absent."""
    raw_value = regexp_extract(
        "tag", rf"""(?i)\s{name}\s*+=\s*+("[^"]*"|'[^']*'|\S+)""", 1
    )
    return btrim(raw_value, lit("\"'"))
