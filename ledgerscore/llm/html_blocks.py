"""Parse an HTML page into visible text blocks and their containing elements. Tolerates malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# HTML tags grouped by layout behavior.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dt figcaption li p pre summary".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    """address article aside center details dialog div dl fieldset figure footer form header hgroup hr legend main
    menu nav ol section table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist noscript object select svg template video".split()
)

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Every alternative can terminate at the end of input, so unclosed markup is never scanned twice.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>iframe|script|style|textarea|title)(?=[\s/>])(?:[^<>]*/>|.*?(?:</(?P=raw)\s*>|\Z))
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element. ``names`` holds its class, id, role and itemprop; ``path`` identifies its tag path from the root."""

    tag: str
    names: str
    parent: Element | None
    path: int
    in_link: bool = False
    unseen: bool = False


@dataclass
class Block:
    """The text between two block-level tags, with the number of its characters that are inside links."""

    element: Element
    text: str
    link_chars: int


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return the block elements (root first, parents before children) and the text blocks in document order."""
    parser, position = _BlockParser(), 0
    for markup in _MARKUP.finditer(html):
        parser.text(html[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag in ("", "html", "head", "body"):
            continue
        if markup["end"]:
            parser.close(tag)
        else:
            parser.open(tag, markup["attributes"])
    parser.text(html[position:])
    parser.flush()
    return parser.elements, parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        root = Element("body", "", None, 0)
        self.elements, self.blocks = [root], []
        self._stack = [root]
        self._open = Counter()
        self._block = root
        self._paths: dict[tuple[int, str, str], int] = {}
        self._pieces, self._link_chars = [], 0

    def text(self, raw_text: str) -> None:
        if raw_text and not self._stack[-1].unseen:
            text = (
                unescape(_OVERLONG_CHAR_REFERENCE.sub("�", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._pieces.append(text)
            self._link_chars += len(text) * self._stack[-1].in_link

    def flush(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(self._block, text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.flush()
            while self._block.tag == "p" or self._block.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.close(self._block.tag)
        if (
            tag in VOID_TAGS
            or tag not in BLOCK_TAGS
            and tag != "a"
            and raw_attributes.endswith("/")
        ):
            self.text(" " if tag == "br" else "")
            return
        attributes = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes.lower())
        }
        names = " ".join(
            attributes[name]
            for name in ("class", "id", "role", "itemprop")
            if name in attributes
        )
        is_hidden = (
            "hidden" in attributes
            or "style" in attributes
            and bool(_HIDDEN_STYLE.search(attributes["style"]))
        )
        enclosing = self._stack[-1]
        element = Element(
            tag,
            names,
            self._block,
            self._paths.setdefault(
                (self._block.path, tag, attributes.get("class", "")),
                len(self._paths) + 1,
            ),
            enclosing.in_link or tag == "a" and "href" in attributes,
            enclosing.unseen or is_hidden or tag in NON_CONTENT_TAGS,
        )
        self._stack.append(element)
        self._open[tag] += 1
        if tag in BLOCK_TAGS:
            self.elements.append(element)
            self._block = element

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.flush()
        while self._open[tag]:
            element = self._stack.pop()
            self._open[element.tag] -= 1
            if element is self._block:
                self.flush()
                self._block = element.parent
            if element.tag == tag:
                break
