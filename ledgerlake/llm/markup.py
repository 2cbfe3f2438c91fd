"""Lenient, single-pass, non-recursive parser for the block structure of an HTML page."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import Enum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

# Layout elements. Siblings with the same signature get distinct paths in a site's template.
_CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div dl fieldset figure footer form header hgroup main menu nav "
    "ol section table tbody td tfoot th thead tr ul".split()
)
# Paragraph-level elements. Siblings with the same signature share one path.
_PARAGRAPH_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary".split()
)
# Elements whose contents are excluded from the page text. An unclosed raw text element runs to the end of input.
_RAW_TEXT_TAGS = ("script", "style", "textarea")
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template title video".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
# Class name prefixes that describe an element's context or topic, as in "has-sidebar" and "tag-social".
_QUALIFIERS = frozenset("category has no tag with".split())

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z)) | <[!?][^>]*>?
    | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Numbers this long are not valid code points, and Python raises an error when parsing thousands of digits.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{64,};?")


class Role(Enum):
    """An element's semantic role. A form counts as boilerplate (``FURNITURE``) unless it contains an article."""

    PLAIN, MAIN, ARTICLE, FORM, FURNITURE = range(5)


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``place`` is a hash of its path from the root, stable across pages that share a template."""

    tag: str
    place: int
    role: Role
    parent: Element | None = None
    style: list[str] = field(default_factory=list)
    kinds: dict[str, int] = field(default_factory=dict)

    @property
    def container(self) -> Element:
        """The nearest layout container, which may be this element itself."""
        element = self
        while element.tag in _PARAGRAPH_TAGS:
            element = element.parent
        return element


class TextBlock(NamedTuple):
    """The decoded text between two block boundaries, with its link density."""

    element: Element
    text: str
    link_share: float


class Page:
    """A parsed page with its ``elements`` (parents first) and non-empty text ``blocks`` in document order."""

    def __init__(self, html: str) -> None:
        self.elements = [Element("", 0, Role.PLAIN)]
        self.blocks: list[TextBlock] = []
        self._current = self.elements[0]
        self._open = Counter()
        self._parts: list[str] = []
        self._linked, self._in_link = 0, False
        self._never_closed: set[tuple[str, bool]] = set()
        position = 0
        while match := _MARKUP.search(html, position):
            self._add_text(html[position : match.start()])
            position = match.end()
            closing, tag, attributes = match.groups()
            if closing:
                self._end(tag.lower())
            elif tag and not self._start(tag.lower(), attributes):
                position = self._skip(html, position, tag.lower())
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, raw: str) -> None:
        if raw:
            text = (
                unescape(
                    _OVERSIZED_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", raw)
                )
                if "&" in raw
                else raw
            )
            self._parts.append(text)
            self._linked += len(text.strip()) if self._in_link else 0

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    TextBlock(self._current, text, min(1.0, self._linked / len(text)))
                )
            self._parts, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> bool:
        """Handle a start tag. Return False if the element's contents should be skipped."""
        if tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS:
            self._end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self._close()
            parent = self._current
            signature, role = _classify_element(tag, attributes, parent.role)
            parent.style.append(signature)
            sibling_index = parent.kinds[signature] = parent.kinds.get(signature, 0) + (
                tag in _CONTAINER_TAGS
            )
            self._current = Element(
                tag,
                hash_to_long(f"{parent.place}/{signature}/{sibling_index}"),
                role,
                parent,
            )
            self.elements.append(self._current)
            self._open[tag] += 1
        elif tag in ("br", "hr"):
            self._end_block()
        elif (
            tag in _RAW_TEXT_TAGS
            or tag in _NON_TEXT_TAGS
            or (tag not in _VOID_TAGS and tag != "body" and _is_hidden(attributes))
        ):
            return attributes.endswith("/")
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        return True

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open[tag]:
            self._end_block()
            while self._close() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def _close(self) -> str:
        closed, self._current, self._in_link = (
            self._current,
            self._current.parent,
            False,
        )
        self._open[closed.tag] -= 1
        return closed.tag

    def _skip(self, html: str, position: int, tag: str) -> int:
        """Return the position after the matching end tag, or after the next end tag for ``tag`` if unbalanced."""
        for allow_nesting in (False,) if tag in _RAW_TEXT_TAGS else (True, False):
            if (tag, allow_nesting) not in self._never_closed:
                if end := _find_element_end(html, position, tag, allow_nesting):
                    return end
                self._never_closed.add((tag, allow_nesting))
        return len(html) if tag in _RAW_TEXT_TAGS else position


def _find_element_end(
    html: str, position: int, tag: str, allow_nesting: bool
) -> int | None:
    depth = 1
    for match in re.compile(
        rf"<(/?){re.escape(tag)}(?=[\s/>])[^<>]*>?", re.IGNORECASE
    ).finditer(html, position):
        if match[1]:
            depth -= 1
        elif allow_nesting and not match[0].endswith("/>"):
            depth += 1
        if not depth:
            return match.end()
    return None


def hash_to_long(text: str) -> int:
    """Return a non-negative hash of ``text`` that fits Spark's long type."""
    return xxh64_intdigest(text.encode()) >> 1


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }


def _is_hidden(attributes: str) -> bool:
    if "hidden" not in attributes and "none" not in attributes:
        return False
    values = _parse_attributes(attributes)
    return "hidden" in values or bool(_INVISIBLE_STYLE.search(values.get("style", "")))


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str, parent_role: Role) -> tuple[str, Role]:
    """Return an element's signature and role.

    The signature is the tag plus its id, class and role names, with numbers such as post ids removed.
    """
    values = _parse_attributes(attributes)
    raw_names = " ".join(
        values.get(attribute, "") for attribute in ("id", "class", "role")
    ).split()
    names = [
        parts
        for name in raw_names
        if (parts := [part.lower() for part in _NAME_PART.findall(name)])
    ]
    signature = " ".join([tag, *("-".join(parts) for parts in names)])
    keywords = {
        word
        for parts in names
        if _QUALIFIERS.isdisjoint(parts[:-1])
        for word in (parts[0], parts[-1])
    }
    if _is_hidden(attributes):
        return signature, Role.FURNITURE
    if tag == "main" or values.get("role") == "main":
        return signature, Role.ARTICLE if parent_role is Role.ARTICLE else Role.MAIN
    is_page_header = (tag == "header" or "header" in keywords) and parent_role not in (
        Role.MAIN,
        Role.ARTICLE,
    )
    if (
        parent_role is Role.FURNITURE
        or tag in _BOILERPLATE_TAGS
        or keywords & _BOILERPLATE_KEYWORDS
        or is_page_header
    ):
        return signature, Role.FURNITURE
    if tag == "article" or values.get("itemprop") == "articleBody":
        return signature, Role.ARTICLE
    return signature, Role.FORM if tag == "form" else parent_role
