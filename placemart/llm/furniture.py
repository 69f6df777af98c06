"""Detect boilerplate, comment sections and hidden elements from an HTML element's tag and attributes."""

import re
from collections.abc import Mapping

# Tags, ARIA roles, and keywords in tag names, ids and classes that commonly mark content outside the main article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_COMMENT_WORDS = frozenset(
    "comment commentlist comments disqus replies reply respond".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie cookies "
    "footer masthead menu nav navbar navigation newsletter notice pagination popup promo related share sidebar sponsor "
    "sponsored subscribe".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Modifier classes such as "has-sidebar" or "comments-open" describe an element's state rather than its role.
_MODIFIER_CLASS = re.compile(
    r"\b(?:category|has|no|tag|with)-\S*|(?<!\S)\S*-(?:closed|disabled|enabled|free|open)(?!\S)"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(
    r"(?<![\w-])(?:display\s*+:\s*+none|visibility\s*+:\s*+hidden)", re.IGNORECASE
)


def is_hidden(attributes: Mapping[str, str]) -> bool:
    """Return whether the element is hidden by its ``hidden`` attribute or inline style."""
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def is_comment_section(tag: str, attributes: Mapping[str, str]) -> bool:
    """Return whether the element's tag, id or classes mark it as a comment section."""
    return not _extract_name_words(tag, attributes).isdisjoint(_COMMENT_WORDS)


def is_boilerplate(tag: str, attributes: Mapping[str, str], in_article: bool) -> bool:
    """Return whether the element is boilerplate. A header inside the article is its headline and counts as content."""
    words = _extract_name_words(tag, attributes)
    return (
        tag in _BOILERPLATE_TAGS
        or not words.isdisjoint(_BOILERPLATE_WORDS)
        or ("header" in words and not in_article)
        or attributes.get("role", "").lower() in _BOILERPLATE_ROLES
        or is_hidden(attributes)
    )


def _extract_name_words(tag: str, attributes: Mapping[str, str]) -> set[str]:
    """Tokenize the element's tag, id and classes.

    Heading ids such as "related-work" are skipped because they are generated from the heading text.
    """
    words = set(tag.split("-"))
    if attributes:
        names = f"{'' if tag in _HEADINGS else attributes.get('id', '')} {attributes.get('class', '')}"
        words.update(
            word.lower() for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names))
        )
    return words
