"""Parse HTML into a tree of block elements with their text, and align the trees of two pages."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import escape, unescape
from itertools import takewhile
from typing import NamedTuple

import xxhash

from placemart.llm.furniture import is_boilerplate, is_hidden

# Elements that start a new text block. All others are treated as inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr ul".split()
)
# Elements whose content is not rendered as page text.
_IGNORED_TAGS = frozenset(
    "audio button iframe noscript object select svg template video".split()
)
# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Document-level elements, whose attributes do not describe any specific part of the page.
_DOCUMENT_TAGS = frozenset("body head html".split())
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Limit nesting depth, as browsers do. Deeper elements become siblings, so no text is lost.
_MAX_DEPTH = 200
_DIGITS = re.compile(r"\d+")
# Unterminated markup matches to the end of the input, so malformed HTML cannot cause repeated rescans.
_MARKUP = re.compile(
    r"""<(?: !(?=--).*?(?:--!?>|\Z)
           | (script|style|textarea|title(?!\s*+/>))(?![^\s/>]).*?(?:</\1[^>]*+>?|\Z)
           | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"\b(?:class|hidden|id|role|style)\b", re.IGNORECASE)
# Truncates numeric character references: eight digits already exceed any code point, and int() raises on thousands.
_LONG_REFERENCE = re.compile(r"&#0*(\d{8})\d*")


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``shape`` is a structural hash of its label and its children's distinct shapes."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    children: list["Element"] = field(default_factory=list)
    label: str = ""
    shape: int = 0
    slot: int = 0

    def names(self) -> str:
        """Return the element's id and classes as a space-separated string."""
        return f"{self.attributes.get('id', '')} {self.attributes.get('class', '')}"

    def patterns(self) -> list["Element"]:
        """Return the children deduplicated by shape, so repeated list items collapse into one pattern."""
        return list({child.shape: child for child in self.children}.values())

    def skeleton(self) -> str:
        """Serialize the children to text-free HTML that parses back to the same shapes."""
        parts = []
        for child in self.patterns():
            attribute_names = [
                name for name in ("id", "class") if child.attributes.get(name)
            ]
            attribute_html = "".join(
                f' {name}="{escape(child.attributes[name])}"'
                for name in attribute_names
            )
            parts.append(
                f"<{child.tag}{attribute_html}>{child.skeleton()}</{child.tag}>"
            )
        return "".join(parts)


class TextBlock(NamedTuple):
    """A block of whitespace-normalized text, with a flag for whether it is mostly link text."""

    element: Element
    text: str
    mostly_links: bool


class Page(NamedTuple):
    """A parsed page. ``elements`` are in document order, starting with the root."""

    elements: list[Element]
    blocks: list[TextBlock]


def parse_page(html: str | None) -> Page:
    """Parse any string as HTML. Unclosed tags end with their parent, and unmatched end tags are ignored.

    Inline elements are not added to the tree. Hidden inline text is dropped, as is any block consisting entirely of
    inline boilerplate, such as ``<span class="ad">``. Boilerplate markers within a sentence or in preformatted text
    are ignored.
    """
    parser, position = _PageParser(), 0
    html = _LONG_REFERENCE.sub(r"&#\1", html or "").removeprefix(
        "\N{ZERO WIDTH NO-BREAK SPACE}"
    )
    for markup in _MARKUP.finditer(html):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["closing"]:
            parser.close_tag(markup["tag"].lower())
        elif markup["tag"]:
            parser.open_tag(markup["tag"].lower(), markup["attributes"])
    parser.add_text(html[position:])
    parser.end_block()
    for element in reversed(parser.page.elements):
        element.label = f"{element.tag} {_DIGITS.sub('', element.names())}"
        element.shape = _hash(
            element.label, *dict.fromkeys(child.shape for child in element.children)
        )
    return parser.page


class TreeAligner:
    """Aligns pages with a reference page using simple tree matching.

    Finds the maximum matching of same-label nodes that preserves ancestry and sibling order (Yang, "Identifying
    Syntactic Differences Between Two Programs", 1991). Matchings are memoized by shape, so aligning pages from the
    same site mostly hits the cache.
    """

    def __init__(self, pattern: Page):
        self._root = pattern.elements[0]
        self._matchings: dict[tuple[int, int], tuple[int, dict[int, int]]] = {}
        for slot, element in enumerate(pattern.elements):
            element.slot = slot

    def align(self, page: Page) -> None:
        """Assign each element the ``slot`` of its matching reference element.

        An unmatched element gets a hash of its parent's slot and its own label.
        """
        stack = [(page.elements[0], self._root)]
        while stack:
            element, reference = stack.pop()
            element.slot = (
                reference.slot
                if reference
                else _hash(element.parent.slot, element.label)
            )
            if element.children:
                matched, patterns = (
                    (self._match(element, reference)[1], reference.patterns())
                    if reference
                    else ({}, [])
                )
                for child in element.children:
                    stack.append(
                        (
                            child,
                            (
                                patterns[matched[child.shape]]
                                if child.shape in matched
                                else None
                            ),
                        )
                    )

    def _match(
        self, element: Element, reference: Element
    ) -> tuple[int, dict[int, int]]:
        """Return the maximum matching's size and a map from matched child shape to reference pattern index."""
        if element.label != reference.label:
            return 0, {}
        cache_key = element.shape, reference.shape
        if cache_key not in self._matchings:
            self._matchings[cache_key] = self._match_children(
                element.patterns(), reference.patterns()
            )
        return self._matchings[cache_key]

    def _match_children(
        self, left: list[Element], right: list[Element]
    ) -> tuple[int, dict[int, int]]:
        """Find the maximum order-preserving matching between two lists of children.

        Pairing the common prefix and suffix by shape is always optimal. In between, only children with the same label
        are compared.
        """
        head = _common_shape_prefix_length(left, right)
        tail = _common_shape_prefix_length(left[head:][::-1], right[head:][::-1])
        boundary_pairs = [
            *zip(left, range(head)),
            *zip(left[len(left) - tail :], range(len(right) - tail, len(right))),
        ]
        indices_by_label = defaultdict(list)
        for index in reversed(range(head, len(right) - tail)):
            indices_by_label[right[index].label].append(index)
        candidates = (
            (child, index, self._match(child, right[index])[0])
            for child in left[head : len(left) - tail]
            for index in indices_by_label[child.label]
        )
        pairs = [*boundary_pairs, *_max_weight_chain(candidates, len(right))]
        size = sum(self._match(child, right[index])[0] for child, index in pairs)
        return size + 1, {child.shape: index for child, index in pairs}


class _Chain(NamedTuple):
    weight: int = 0
    last: tuple[Element, int] | None = None
    before: "_Chain | None" = None


def _common_shape_prefix_length(left: list[Element], right: list[Element]) -> int:
    """Count the leading elements that have the same shape in both lists."""
    return sum(takewhile(bool, (a.shape == b.shape for a, b in zip(left, right))))


def _max_weight_chain(
    candidates: Iterable[tuple[Element, int, int]], n_references: int
) -> Iterator[tuple[Element, int]]:
    """Yield the (child, reference index) pairs of the maximum-weight matching that preserves order on both sides.

    ``candidates`` must be ordered by child, then by descending index. A Fenwick tree tracks the best chain ending below
    each index, which avoids a full dynamic programming table of children by references.
    """
    tree = [_Chain()] * (n_references + 1)

    def query_prefix_max(index: int) -> _Chain:
        best = tree[0]
        while index:
            best = tree[index] if tree[index].weight >= best.weight else best
            index &= index - 1
        return best

    for child, index, weight in candidates:
        previous = query_prefix_max(index)
        chain = _Chain(previous.weight + weight, (child, index), previous)
        node = index + 1
        while node <= n_references and chain.weight > tree[node].weight:
            tree[node] = chain
            node += node & -node
    chain = query_prefix_max(n_references)
    while chain.last:
        yield chain.last
        chain = chain.before


def _hash(*parts: object) -> int:
    return xxhash.xxh3_64_intdigest(repr(parts).encode())


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): unescape(value.strip("\"'"))
        for name, value in _ATTRIBUTE.findall(raw_attributes)
    }


class _OpenTagStack:
    """A stack of open tags that rejects unmatched end tags in constant time."""

    def __init__(self):
        self.tags: list[str] = []
        self._counts = Counter()

    def open(self, tag: str) -> None:
        self.tags.append(tag)
        self._counts[tag] += 1

    def close(self, tag: str) -> bool:
        """Pop the innermost ``tag`` and everything nested in it. Return whether the tag was open."""
        open_count = self._counts[tag]
        while open_count and self._counts[tag] == open_count:
            self._counts[self.tags.pop()] -= 1
        return open_count > 0

    def clear(self) -> None:
        self.tags.clear()
        self._counts.clear()


class _PageParser:
    def __init__(self):
        self.page = Page([Element("", {}, None)], [])
        self._open = self.page.elements[:1]
        self._unseen = _OpenTagStack()
        self._furniture = _OpenTagStack()
        self._texts: list[str] = []
        self._in_link = False
        self._link_chars = 0
        self._has_content = False

    def open_tag(self, tag: str, attributes: str) -> None:
        self_closing = tag in _VOID_TAGS or attributes.endswith("/")
        if (
            self._unseen.tags
            and self._unseen.tags[0] not in _IGNORED_TAGS
            and tag in _BLOCK_TAGS
            and self._is_ended_by(tag)
        ):
            self._unseen.clear()
        if self._unseen.tags or tag in _IGNORED_TAGS:
            if not self_closing:
                self._unseen.open(tag)
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag in _BLOCK_TAGS or (_is_custom_boilerplate(tag) and not self_closing):
            self._open_block(tag, attributes)
        else:
            self._in_link |= tag == "a"
            if not self_closing and tag not in _DOCUMENT_TAGS:
                self._open_inline(tag, attributes)

    def close_tag(self, tag: str) -> None:
        if self._unseen.tags and self._unseen.close(tag):
            return
        if tag in _BLOCK_TAGS or _is_custom_boilerplate(tag):
            self._close_block(tag)
        elif not self._unseen.tags:
            self._in_link &= tag != "a"
            self._furniture.close(tag)

    def add_text(self, text: str) -> None:
        if text and not self._unseen.tags:
            self._texts.append(unescape(text))
            self._link_chars += len(self._texts[-1].strip()) if self._in_link else 0
            self._has_content |= (
                not self._furniture.tags and not self._texts[-1].isspace()
            )

    def end_block(self) -> None:
        if self._has_content and (text := " ".join("".join(self._texts).split())):
            self.page.blocks.append(
                TextBlock(self._open[-1], text, 2 * self._link_chars > len(text))
            )
        self._texts, self._link_chars, self._has_content = [], 0, False

    def _is_ended_by(self, block_tag: str) -> bool:
        return self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            block_tag, ()
        )

    def _open_block(self, tag: str, attributes: str) -> None:
        self.end_block()
        self._furniture.clear()
        while self._is_ended_by(tag) or len(self._open) > _MAX_DEPTH:
            self._open.pop()
        element = Element(tag, _parse_attributes(attributes), self._open[-1])
        element.parent.children.append(element)
        self.page.elements.append(element)
        self._open.append(element)

    def _close_block(self, tag: str) -> None:
        self.end_block()
        self._furniture.clear()
        self._in_link = False
        if any(element.tag == tag for element in reversed(self._open)):
            self._unseen.clear()
            while self._open.pop().tag != tag:
                pass

    def _open_inline(self, tag: str, attributes: str) -> None:
        parsed = (
            _parse_attributes(attributes)
            if _RELEVANT_ATTRIBUTE.search(attributes)
            else {}
        )
        if parsed and is_hidden(parsed):
            self._unseen.open(tag)
        elif self._furniture.tags or (
            parsed and self._open[-1].tag != "pre" and is_boilerplate(tag, parsed, True)
        ):
            self._furniture.open(tag)


def _is_custom_boilerplate(tag: str) -> bool:
    """Return whether ``tag`` is a custom boilerplate element such as ``cookie-banner``. These are parsed as blocks."""
    return "-" in tag and is_boilerplate(tag, {}, False)
