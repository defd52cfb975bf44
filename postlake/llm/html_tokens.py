"""Tokenize an HTML page into start and end tokens for block elements, and text tokens for the content between them.

Each token is a hash that includes its role (the path of ancestor elements), so the same tag or phrase yields
different tokens in different parts of a page. Malformed markup is auto-closed as in a browser and never raises.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

# Token types, encoded as token % 4.
START, END, TEXT = range(3)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS | {"p", "blockquote", "pre"}
CONTAINERS = frozenset("article center div form main section table tbody td tr".split())

# Tags, ARIA roles and class name fragments that indicate boilerplate rather than content.
_BOILERPLATE_TAGS = frozenset(
    "aside dialog footer form header menu nav template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_ADVERT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising promo sponsor sponsored".split()
)
_BOILERPLATE_NAMES = _ADVERT_NAMES | frozenset(
    "banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup related replies share sidebar social subscribe widget".split()
)
_CONTROLS = frozenset("audio button canvas object select svg video".split())

_BLOCKS = (
    PROSE
    | CONTAINERS
    | _BOILERPLATE_TAGS
    | frozenset(
        "address caption dd details dl dt fieldset figcaption figure hgroup legend li ol summary tfoot th thead ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(HEADINGS, HEADINGS),
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    **dict.fromkeys(["tbody", "tfoot"], {"td", "th", "tr", "thead", "tbody"}),
    "tr": {"td", "th", "tr"},
    "li": {"li"},
}
# Maximum number of distinct roles for sibling containers with the same tag and name.
_NUMBERED_SIBLINGS = 8

# Matches a comment, declaration or tag. For tags, captures the closing slash, name and attributes.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Truncates numeric character references: Python rejects very long integers, and none is a valid code point.
_LONG_NUMBER = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False)
class Element:
    """A block-level element. ``role`` also serves as its start token."""

    tag: str
    role: int
    parent: Element | None = None
    is_furniture: bool = False
    children: list[Element] = field(default_factory=list)


@dataclass
class Block:
    """The text between two block boundaries or line breaks."""

    token: int
    element: Element
    text: str
    # Number of characters outside links.
    weight: int


class Page:
    """A parsed page with ``tokens``, ``elements`` and text ``blocks`` in document order. ``elements[0]`` is the root."""

    def __init__(self, markup: str):
        self.elements = [Element("body", _hash_token("body", 0, START))]
        self.tokens = [self.elements[0].role]
        self.blocks: list[Block] = []
        self._open = self.elements.copy()
        self._open_tags: Counter[str] = Counter()
        self._siblings: Counter[int] = Counter()
        self._parts: list[str] = []
        self._weight = 0
        self._in_link = False
        # Stack of open inline tags whose text is suppressed, and the block depth at which suppression began.
        self._muted: list[str] = []
        self._muted_depth = 0
        self._read(markup)
        self._settle_furniture()

    def _read(self, markup: str) -> None:
        pos = 0
        while match := _MARKUP.search(markup, pos):
            self._text(markup[pos : match.start()])
            pos, (closing_slash, tag, attributes) = match.end(), match.groups("")
            tag = tag.lower()
            if tag in ("br", "hr"):
                self._end_block()
            elif closing_slash:
                self._end_tag(tag)
            elif tag in _NON_TEXT_TAGS and not attributes.endswith("/"):
                end_match = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(markup, pos)
                pos = end_match.end() if end_match else len(markup)
            elif tag in _BLOCKS:
                self._start_element(tag, _parse_attributes(attributes))
            elif tag and tag not in _VOID_TAGS:
                self._start_inline(tag, attributes)
        self._text(markup[pos:])
        while self._open:
            self._end_element()

    def _text(self, raw: str) -> None:
        if raw and not self._muted:
            text = html.unescape(_LONG_NUMBER.sub(r"&#\1", raw)) if "&" in raw else raw
            self._parts.append(text)
            self._weight += 0 if self._in_link else len(text.strip(" \t\r\n|·•/>»-"))

    def _start_inline(self, tag: str, attributes: str) -> None:
        self._in_link |= tag == "a"
        if self._muted:
            self._muted += [tag] * (tag == self._muted[0])
        elif tag not in ("html", "body") and not attributes.endswith("/"):
            if tag in _CONTROLS or _is_boilerplate(
                _parse_attributes(attributes), _ADVERT_NAMES
            ):
                self._muted, self._muted_depth = [tag], len(self._open)

    def _start_element(self, tag: str, attributes: dict[str, str]) -> None:
        self._end_block()
        while self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._end_element()
        parent = self._open[-1]
        name = (attributes.get("class", "").split() or [attributes.get("id", "")])[0]
        role = _hash_token(
            " ".join([tag, *_NAME_PART.findall(name)]), parent.role, START
        )
        if tag in CONTAINERS:
            self._siblings[role] += 1
            role = _hash_token(
                str(min(self._siblings[role], _NUMBERED_SIBLINGS)), role, START
            )
        if self._open_tags["article"] or self._open_tags["main"]:
            # Inside <article> or <main>, a header holds the headline and counts as content.
            is_boilerplate = tag in _BOILERPLATE_TAGS - {"header"} or _is_boilerplate(
                attributes, _BOILERPLATE_NAMES, "header"
            )
        else:
            is_boilerplate = tag in _BOILERPLATE_TAGS or _is_boilerplate(
                attributes, _BOILERPLATE_NAMES
            )
        element = Element(tag, role, parent, is_boilerplate)
        for element_list in (parent.children, self.elements, self._open):
            element_list.append(element)
        self._open_tags[tag] += 1
        self.tokens.append(role)

    def _end_tag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._muted[-1:] == [tag]:
            self._muted.pop()
        elif self._open_tags[tag] > 0:
            while self._end_element() != tag:
                pass
        elif tag in HEADINGS and self._open[-1].tag in HEADINGS:
            self._end_element()
        elif tag == "p":
            self._end_block()

    def _end_element(self) -> str:
        self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        self.tokens.append(element.role + END)
        self._in_link = False
        if len(self._open) < self._muted_depth:
            self._muted = []
        return element.tag

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(
                Block(
                    _hash_token(text, self._open[-1].role, TEXT),
                    self._open[-1],
                    text,
                    self._weight,
                )
            )
            self.tokens.append(self.blocks[-1].token)
        self._parts, self._weight = [], 0

    def _settle_furniture(self) -> None:
        """Finalize the boilerplate flags.

        Clear the flag on ``main``, articles with a headline and their ancestors, then propagate the remaining
        flags to descendants.
        """
        headline_ancestors = set()
        content_ancestors = set()
        for element in reversed(self.elements):
            if element.tag == "h1" or element in headline_ancestors:
                headline_ancestors.add(element.parent)
            if (
                element.tag == "main"
                or element in content_ancestors
                or element.tag == "article"
                and element in headline_ancestors
            ):
                element.is_furniture = False
                content_ancestors.add(element.parent)
        for element in self.elements[1:]:
            element.is_furniture |= element.parent.is_furniture


def _hash_token(text: str, role: int, token_type: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), role) >> 3 << 2 | token_type


def _parse_attributes(text: str) -> dict[str, str]:
    return (
        {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(text)}
        if text
        else {}
    )


def _is_boilerplate(
    attributes: dict[str, str], blocked_names: frozenset[str], *allowed_names: str
) -> bool:
    """Return whether an element is hidden, has a boilerplate ARIA role, or has a blocked name in its class or id."""
    if not attributes:
        return False
    name_parts = _NAME_PART.findall(
        f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    return (
        "hidden" in attributes
        or attributes.get("role") in _BOILERPLATE_ROLES
        or bool(_INVISIBLE.search(attributes.get("style", "")))
        or any(
            name in blocked_names and name not in allowed_names
            for name in map(str.lower, name_parts)
        )
    )
