"""Parse HTML into block elements and text, with browser-like tolerance for malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# HTML tags grouped by their effect on text extraction. All other tags are treated as inline markup and stripped.
TEXT_BLOCK_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup pre blockquote ul ol li dl dt dd figure figcaption address caption summary".split()
)
_CONTAINER_TAGS = frozenset(
    "main article section div center header footer nav aside menu dialog details form fieldset "
    "table thead tbody tfoot tr td th".split()
)
_IGNORED_TAGS_PATTERN = (
    "script|style|title|template|noscript|textarea|select|button|iframe|svg"
)

# Maps a start tag to the open elements it implicitly closes. Any block element also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# If left unclosed, comments, ignored elements and tags match to the end of the page, which keeps matching linear.
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
          |({_IGNORED_TAGS_PATTERN})(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))
          |(/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
          |[!?][^>]*>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_NAMING_ATTRIBUTE = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(slots=True, eq=False)
class Element:
    """A block element. ``names`` holds the lowercase alphabetic tokens of its class, id and role attributes."""

    tag: str
    names: tuple[str, ...]
    parent: Element | None
    children: list[Element] = field(default_factory=list)


@dataclass(slots=True)
class Block:
    """Non-empty text between two block boundaries, with HTML entities decoded and whitespace collapsed."""

    element: Element
    text: str
    link_chars: int


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return flat lists of the page's elements (body first) and text blocks at any depth, in document order."""
    elements = [Element("body", (), None)]
    blocks = []
    open_counts = Counter()
    stack = elements[:]
    text_buffer = []
    link_chars = 0
    in_link = False
    parts = [*_MARKUP.split(html), None, "hr", ""]
    for text, tag, attributes in zip(parts[::4], parts[2::4], parts[3::4], strict=True):
        if text:
            text_buffer.append(unescape(text))
            link_chars += len(text.strip()) if in_link else 0
        tag = (tag or "").lower()
        name = tag.removeprefix("/")
        if name == "a":
            in_link = tag == name
        elif name == "br":
            text_buffer.append(" ")
        elif name in TEXT_BLOCK_TAGS or name in _CONTAINER_TAGS or name == "hr":
            if content := " ".join("".join(text_buffer).split()):
                blocks.append(Block(stack[-1], content, min(link_chars, len(content))))
            text_buffer, link_chars = [], 0
            if tag != name:
                in_link = False
                _close_element(stack, open_counts, name)
            elif name != "hr":
                _open(stack, open_counts, elements, name, attributes)
    return elements, blocks


def _open(
    stack: list[Element],
    open_counts: Counter[str],
    elements: list[Element],
    tag: str,
    attributes: str,
) -> None:
    while stack[-1].tag == "p" or stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
        open_counts[stack.pop().tag] -= 1
    names = (
        _NAME_PART.findall(" ".join(_NAMING_ATTRIBUTE.findall(attributes)))
        if attributes
        else ()
    )
    element = Element(tag, tuple(map(str.lower, names)), stack[-1])
    stack[-1].children.append(element)
    stack.append(element)
    open_counts[tag] += 1
    elements.append(element)


def _close_element(stack: list[Element], open_counts: Counter[str], tag: str) -> None:
    """Close the innermost open ``tag``. ``open_counts`` avoids scanning the stack for an unmatched end tag."""
    while open_counts[tag]:
        closed_tag = stack.pop().tag
        open_counts[closed_tag] -= 1
        if closed_tag == tag:
            return
