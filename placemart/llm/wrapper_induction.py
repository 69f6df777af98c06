"""Extract the main text of web pages by learning each site's template from its own pages.

Every page is aligned with one pattern page of its host, which assigns each text block a slot. Spark counts the distinct
pages that have the same text in a slot. These constant blocks form the host's wrapper, and the varying slots are
content. Adverts and comments also vary, and a host may have only one page, so elements that the markup identifies as
boilerplate are removed as well.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    explode,
    expr,
    inline,
    struct,
    xxhash64,
)

from placemart.llm.dom import TreeAligner, Element, Page, TextBlock, parse_page
from placemart.llm.frames import store, temp_column_name, with_text_metrics
from placemart.llm.furniture import is_comment_section, is_boilerplate
from placemart.llm.urls import url_host
from placemart.operators.relational import skew_safe_join


@dataclass(frozen=True)
class InductionConfig:
    """Thresholds for classifying text blocks as template.

    A block is constant if its text fills its slot on at least two, and at least ``min_share``, of the distinct pages
    with that slot. One slot may hold a different menu for each section or language, so if a slot's texts average at
    least ``1 / min_share`` pages each, all of its repeated texts are constant. Articles quote each other, so a block
    inside an article must appear on ``article_share`` of the pages with that article's slot to count as template.
    """

    min_share: float = 0.05
    article_share: float = 0.8


class Wrappers(NamedTuple):
    """Learned site templates. ``patterns`` holds the markup of the ``pattern`` page for each ``host``.

    ``counts`` holds the number of ``pages`` for each constant block and repeated slot, by ``host`` and ``key``.
    """

    patterns: DataFrame
    counts: DataFrame


def induce_wrappers(
    pages: DataFrame, induction: InductionConfig = InductionConfig()
) -> Wrappers:
    """Learn each host's wrapper from the ``url`` and ``html`` of all its pages, counting duplicate pages once."""
    pattern_pages = (
        _select_pages_with_host(pages)
        .groupBy("host")
        .agg(F.min(struct(xxhash64("html"), "html"))["html"].alias("html"))
    )
    patterns = store(
        with_text_metrics(
            pattern_pages, _extract_skeletons, "pattern string", "html"
        ).drop("html")
    )
    distinct_pages = store(
        _with_slot_features(pages, patterns)
        .select("host", "blocks", "slots")
        .distinct()
    )

    grouped_by_slot = distinct_pages.select(
        "host", explode("slots").alias("slot")
    ).groupBy("host", "slot")
    slot_counts = grouped_by_slot.agg(count("*").alias("pages")).filter("pages > 1")
    block_counts = (
        distinct_pages.select("host", inline("blocks"))
        .groupBy("host", "slot", "block")
        .count()
    )
    slot_means = block_counts.groupBy("host", "slot").agg(avg("count").alias("mean"))
    repeated_blocks = skew_safe_join(
        block_counts.filter("count > 1"),
        slot_counts.join(slot_means, ["host", "slot"]),
        ["host", "slot"],
        "inner",
    )
    is_frequent = col("count") >= induction.min_share * col("pages")
    constant_blocks = repeated_blocks.filter(
        is_frequent | (col("mean") * induction.min_share >= 1)
    ).select("host", "block", "count")
    return Wrappers(
        patterns, store(constant_blocks.union(slot_counts).toDF("host", "key", "pages"))
    )


def extract_main_text(
    pages: DataFrame, wrappers: Wrappers, induction: InductionConfig = InductionConfig()
) -> DataFrame:
    """Add each page's article ``text`` and ``n_template_blocks``, the number of blocks removed by its wrapper.

    Blocks are in page order, one per line, with character references decoded and whitespace collapsed; ``<br>`` starts
    a block. Null or empty ``html`` gives empty text. A page with no host, or whose host has no wrapper, is processed
    from its markup alone. Duplicate rows get the same text. Existing columns with the output names are overwritten.
    """
    counts_col = temp_column_name()
    pattern_col = temp_column_name()
    host = url_host("url")
    # Use a shuffle hash join: sorting would spill the HTML, and the counts compress so well that Spark would
    # underestimate their size and broadcast them.
    counts = (
        store(_get_template_counts_per_page(pages, wrappers))
        .select(struct("*").alias(counts_col))
        .hint("shuffle_hash")
    )
    joined = pages.join(
        counts, xxhash64(host, "html") == col(counts_col)["page"], "left"
    )
    patterns = wrappers.patterns.select(struct("*").alias(pattern_col))
    joined = joined.join(patterns, host == col(pattern_col)["host"], "left")
    inputs = col(pattern_col)["pattern"], col(counts_col)["counts"]
    schema = "text string, n_template_blocks bigint"
    return with_text_metrics(
        joined, partial(_extract_text_batch, induction), schema, "html", *inputs
    ).drop(counts_col, pattern_col)


def _select_pages_with_host(pages: DataFrame) -> DataFrame:
    return pages.select(url_host("url").alias("host"), "html").filter(
        "host != '' AND html != ''"
    )


def _with_slot_features(pages: DataFrame, patterns: DataFrame) -> DataFrame:
    schema = "blocks array<struct<slot: bigint, block: bigint>>, slots array<bigint>"
    return with_text_metrics(
        _select_pages_with_host(pages).join(patterns, "host"),
        _extract_slot_features,
        schema,
        "html",
        col("pattern"),
    )


def _get_template_counts_per_page(pages: DataFrame, wrappers: Wrappers) -> DataFrame:
    """Return the slot and constant-block ``counts`` for each ``page``, which is a hash of its host and HTML."""
    page_features = _with_slot_features(pages, wrappers.patterns).withColumn(
        "page", xxhash64("host", "html")
    )
    page_keys = page_features.select(
        "host", "page", explode(concat("blocks.block", "slots")).alias("key")
    )
    matched_counts = skew_safe_join(
        page_keys, wrappers.counts, ["host", "key"], "inner"
    )
    return matched_counts.groupBy("page").agg(
        expr("map_from_entries(collect_set(struct(key, pages))) AS counts")
    )


def _extract_skeletons(htmls: pa.Array) -> dict:
    return {
        "pattern": [
            parse_page(html).elements[0].skeleton() for html in htmls.to_pylist()
        ]
    }


def _align_pages(htmls: pa.Array, patterns: pa.Array) -> Iterator[Page]:
    aligners = {}
    for html, pattern in zip(htmls.to_pylist(), patterns.to_pylist(), strict=True):
        if pattern not in aligners:
            aligners[pattern] = TreeAligner(parse_page(pattern))
        page = parse_page(html)
        aligners[pattern].align(page)
        yield page


def _hash_block(block: TextBlock) -> int:
    """Hash a block's text, seeded with its slot."""
    return xxhash.xxh3_64_intdigest(block.text.encode(), seed=block.element.slot) >> 1


def _slot_key(element: Element) -> int:
    return element.slot % 2**63


def _get_non_empty_slots(page: Page) -> list[int]:
    """Return the slots of elements that contain text, directly or in a descendant."""
    non_empty_elements = {block.element for block in page.blocks}
    for element in reversed(page.elements[1:]):
        if element in non_empty_elements:
            non_empty_elements.add(element.parent)
    return sorted(set(map(_slot_key, non_empty_elements)))


def _extract_slot_features(htmls: pa.Array, patterns: pa.Array) -> dict:
    blocks, slots = [], []
    for page in _align_pages(htmls, patterns):
        blocks.append(
            sorted(
                {
                    (_slot_key(block.element), _hash_block(block))
                    for block in page.blocks
                }
            )
        )
        slots.append(_get_non_empty_slots(page))
    return {"blocks": blocks, "slots": slots}


def _extract_text_batch(
    induction: InductionConfig, htmls: pa.Array, patterns: pa.Array, counts: pa.Array
) -> dict:
    texts, removed_counts = [], []
    for page, page_counts in zip(
        _align_pages(htmls, patterns), counts.to_pylist(), strict=True
    ):
        main_blocks, num_template_blocks = _select_main_blocks(
            page, dict(page_counts or ()), induction
        )
        texts.append("\n".join(block.text for block in main_blocks))
        removed_counts.append(num_template_blocks)
    return {"text": texts, "n_template_blocks": removed_counts}


def _select_main_blocks(
    page: Page, counts: Mapping[int, int], induction: InductionConfig
) -> tuple[list[TextBlock], int]:
    """Return the article's text blocks and the number of template blocks on the page."""
    boilerplate = _furniture(page)
    candidate_blocks = [
        block for block in page.blocks if block.element not in boilerplate
    ]
    article = _find_article_element(page, candidate_blocks, counts)
    article_subtree = {article}
    for element in page.elements:
        if element.parent in article_subtree:
            article_subtree.add(element)

    template_blocks = {
        block
        for block in page.blocks
        if _hash_block(block) in counts and block.element not in article_subtree
    }
    body_blocks = [
        block for block in candidate_blocks if block.element in article_subtree
    ]
    constant_blocks = [
        block
        for block in body_blocks
        if _smoothed_block_frequency(block, article, counts) >= induction.article_share
    ]
    # A mostly constant article is republished content, so its blocks are not treated as template.
    if 2 * sum(len(block.text) for block in constant_blocks) < sum(
        len(block.text) for block in body_blocks
    ):
        template_blocks.update(constant_blocks)
    if not _is_article_element(article):
        body_blocks = [
            block
            for block in candidate_blocks
            if not block.mostly_links
            or article in (block.element, block.element.parent)
        ]
    return [block for block in body_blocks if block not in template_blocks], sum(
        block in template_blocks for block in page.blocks
    )


def _smoothed_block_frequency(
    block: TextBlock, container: Element, counts: Mapping[int, int]
) -> float:
    """Return the block's frequency among pages that have the slot of ``container``.

    The denominator is smoothed by two pages, so that small samples count as weak evidence.
    """
    return counts.get(_hash_block(block), 0) / (counts.get(_slot_key(container), 0) + 2)


def _find_article_element(
    page: Page, blocks: list[TextBlock], counts: Mapping[int, int]
) -> Element:
    """Return the element whose children hold the most non-template text, or the article element enclosing that text."""
    weights = Counter({page.elements[0]: 0.0})
    enclosing_articles = defaultdict(lambda: None)
    for element in page.elements:
        is_nested = (
            element.tag == "article"
            and enclosing_articles[element.parent]
            and enclosing_articles[element.parent].tag == "article"
        )
        enclosing_articles[element] = (
            element
            if _is_article_element(element) and not is_nested
            else enclosing_articles[element.parent]
        )
    for block in blocks:
        if not block.mostly_links:
            container = (
                enclosing_articles[block.element]
                or block.element.parent
                or block.element
            )
            weights[container] += len(block.text) * (
                1 - _smoothed_block_frequency(block, container, counts)
            )
    return weights.most_common(1)[0][0]


def _is_article_element(element: Element) -> bool:
    return element.tag in ("article", "main") or element.attributes.get("role") in (
        "article",
        "main",
    )


def _furniture(page: Page) -> set[Element]:
    """Return the elements marked up as boilerplate and their descendants, excluding ``<main>``."""
    boilerplate = set()
    in_article = set()
    content_containers = _find_content_containers(page)
    comments = _find_comment_elements(page)
    for element in page.elements:
        if _is_article_element(element) or element.parent in in_article:
            in_article.add(element)
        is_flagged = element in comments or is_boilerplate(
            element.tag, element.attributes, element in in_article
        )
        if element.tag != "main" and (
            (is_flagged and element not in content_containers)
            or element.parent in boilerplate
        ):
            boilerplate.add(element)
    return boilerplate


def _find_comment_elements(page: Page) -> set[Element]:
    """Return nested articles that follow a paragraph of their enclosing article, the HTML convention for comments."""
    enclosing_articles = {None: None}
    articles_with_paragraph = set()
    comments = set()
    for element in page.elements:
        parent_article = enclosing_articles[element.parent]
        enclosing_articles[element] = (
            element if element.tag == "article" else parent_article
        )
        if element.tag == "p" and parent_article and element.parent.tag != "header":
            articles_with_paragraph.add(parent_article)
        elif element.tag == "article" and parent_article in articles_with_paragraph:
            comments.add(element)
    return comments


def _find_content_containers(page: Page) -> set[Element]:
    """Return elements containing a headline and most of the text. Some sites use a form or "sidebar-layout" for this.

    A comment section can be longer than its article and have its own headline, so it only qualifies if it contains
    every headline.
    """
    char_counts = Counter()
    headline_counts = Counter()
    root = page.elements[0]
    for block in page.blocks:
        char_counts[block.element] += len(block.text)
    for element in reversed(page.elements[1:]):
        char_counts[element.parent] += char_counts[element]
        if element.tag == "h1" or element in headline_counts:
            headline_counts[element.parent] += headline_counts[element] or 1
    candidates = (
        element
        for element in headline_counts
        if 2 * char_counts[element] > char_counts[root] and element.tag != "header"
    )
    return {
        candidate
        for candidate in candidates
        if headline_counts[candidate] == headline_counts[root]
        or not is_comment_section(candidate.tag, candidate.attributes)
    }
