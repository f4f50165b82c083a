"""Parse an HTML page into a tree of hashed elements and their text blocks."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tag categories: void elements, inline elements, and elements not rendered as page text.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE = frozenset(
    """a abbr acronym audio b bdi bdo big button canvas cite code data del dfn em font i iframe img
    input ins kbd label link mark math meta nobr noscript object picture q rp rt ruby s samp script
    select small source span strike strong style sub sup svg template textarea time tt u var video
    wbr""".split()
)
_NON_TEXT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)

# Start tag -> (open tags it implicitly closes, tags that limit the scope of that closing).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "a": (("a",), ()),
    "body": (("head",), ()),
}

# Boilerplate is detected by tag, by ARIA role, or by a keyword in the class or id.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies share sidebar social sponsor sponsored subscribe widget""".split()
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``digest`` hashes the tags and text of its subtree, ignoring attributes.

    ``is_furniture`` flags boilerplate by tag, role or visibility. ``looks_like_furniture`` is only
    a heuristic, such as a class name match, and may also be set on a wrapper of the whole page.
    """

    tag: str
    parent: "Element | None"
    is_article: bool = False
    is_main: bool = False
    is_furniture: bool = False
    looks_like_furniture: bool = False
    has_headline: bool = False
    has_content_mark: bool = False
    n_chars: int = 0
    digest: int = 0
    parts: list[str] = field(default_factory=list)

    @property
    def is_block(self) -> bool:
        return self.tag not in _INLINE


class Block(NamedTuple):
    """Text between block boundaries, stored as fragments with their containing elements."""

    pieces: list[tuple[Element, str]]
    link_chars: int


class Page(NamedTuple):
    """A parsed page, with elements in pre-order and text blocks in document order."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str | None) -> Page:
    """Parse any text as HTML, closing unclosed elements and ignoring unmatched end tags."""
    builder = _TreeBuilder()
    # Treat marked sections as comments, as browsers do. HTMLParser may reject unknown ones.
    builder.feed((html or "").replace("<![", "<!-["))
    builder.close()
    return builder.finish()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self._page = Page([], [])
        self._stack: list[Element] = []
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[tuple[Element, str]] = []
        self._link_chars = self._n_unshown = 0
        self._open(Element("", None))

    def finish(self) -> Page:
        self._close_from(0)
        return self._page

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE and not self._n_unshown:
            self._end_block()
            self._close_open(("p",), ())
        if tag in _IMPLIED_END_TAGS:
            self._close_open(*_IMPLIED_END_TAGS[tag])
        if tag not in _VOID:
            self._open(
                self._describe(tag, {name: value or "" for name, value in attrs})
            )

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE and not self._n_unshown:
            self._end_block()
        if depths := self._depths[tag]:
            if (
                tag in _INLINE
                and tag not in _NON_TEXT_TAGS
                and self._stack[-1].is_block
            ):
                # For misnested tags like <b><p>a</b>b, end the formatting but keep the block open.
                depths.pop()
            else:
                self._close_from(depths[-1])

    def handle_data(self, data: str) -> None:
        if not self._n_unshown:
            element, text = self._stack[-1], data.strip()
            self._pieces.append((element, data))
            if text:
                element.parts.append(text)
                element.n_chars += len(text)
                self._link_chars += len(text) if self._depths["a"] else 0

    def _describe(self, tag: str, attributes: dict[str, str]) -> Element:
        in_content = bool(self._depths["article"] or self._depths["main"])
        element = Element(tag, self._stack[-1], tag == "article", tag == "main")
        element.has_headline = tag == "h1"
        element.is_furniture = tag in _BOILERPLATE_TAGS or (
            tag == "header" and not in_content
        )
        element.looks_like_furniture = tag == "form"
        if attributes and tag not in ("html", "body", "main"):
            role = attributes.get("role", "").lower()
            class_and_id = f"{attributes.get('class', '')} {attributes.get('id', '')}"
            words = set(map(str.lower, _NAME_WORD.findall(class_and_id)))
            element.is_main = role == "main"
            element.is_furniture |= (
                role in _BOILERPLATE_ROLES
                or "hidden" in attributes
                or attributes.get("aria-hidden") == "true"
                or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
            )
            element.looks_like_furniture |= bool(words & _BOILERPLATE_WORDS) or (
                "header" in words and not in_content
            )
        element.has_content_mark = element.is_article or element.is_main
        return element

    def _open(self, element: Element) -> None:
        self._depths[element.tag].append(len(self._stack))
        self._stack.append(element)
        self._page.elements.append(element)
        self._n_unshown += element.tag in _NON_TEXT_TAGS

    def _close_open(self, tags: tuple[str, ...], scope_tags: tuple[str, ...]) -> None:
        for tag in tags:
            if depths := self._depths[tag]:
                if all(
                    self._depths[scope_tag][-1:] < depths[-1:]
                    for scope_tag in scope_tags
                ):
                    self._close_from(depths[-1])

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            element = self._stack.pop()
            if self._depths[element.tag][-1:] == [len(self._stack)]:
                self._depths[element.tag].pop()
            if element.is_block and not self._n_unshown:
                self._end_block()
            self._n_unshown -= element.tag in _NON_TEXT_TAGS
            content = "\0".join([element.tag, *element.parts])
            element.digest = xxh3_64_intdigest(content.encode()) >> 1
            if (parent := element.parent) and element.n_chars:
                parent.parts.append(hex(element.digest))
                parent.n_chars += element.n_chars
                parent.has_headline |= element.has_headline
                parent.has_content_mark |= element.has_content_mark

    def _end_block(self) -> None:
        if self._pieces:
            self._page.blocks.append(Block(self._pieces, self._link_chars))
            self._pieces, self._link_chars = [], 0
