"""HTML pages as sequences of text blocks, each with the elements around it."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

#: Elements that do not interrupt a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
#: Elements whose content is never shown as text.
HIDDEN = frozenset("script style template noscript title".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when the next one of their kind starts.
SIBLINGS = {tag: group for group in (("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",), ("p",)) for tag in group}

_UNFINISHED = re.compile(r"<(?:!--(?:(?!-->).)*|[A-Za-z/!?][^<>]*)\Z", re.DOTALL)
_NAMES = re.compile(r"[a-z]+|[A-Z][a-z]*")


class Block(NamedTuple):
    """Text without line breaks, the names along its path, and how many of its characters are links."""

    path: tuple[str, ...]
    text: str
    linked: int


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, str]] = []  # element, and its name with those of its class and id
        self.held: list[str] = []
        self.linked = self.hidden = 0

    def finish_block(self) -> None:
        text = " ".join("".join(self.held).split())
        if text:
            path = tuple(name for tag, name in self.open if tag not in INLINE)
            self.blocks.append(Block(path, text, self.linked))
        self.held, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.finish_block()
            self.close_sibling(tag)
        elif tag == "br":
            self.held.append(" ")
        if tag in VOID:
            return
        self.hidden += tag in HIDDEN
        names = [] if tag in ("html", "body") else [v for k, v in attrs if k in ("class", "id", "role") and v]
        self.open.append((tag, " ".join([tag, *_NAMES.findall(" ".join(names))]).lower()))

    def close_sibling(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            other = self.open[at][0]
            if other in SIBLINGS.get(tag, ()):
                self.close_from(at)
            if other not in INLINE:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.finish_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.close_from(at)
                return
            if tag in INLINE and self.open[at][0] not in INLINE:
                return

    def close_from(self, at: int) -> None:
        self.hidden -= sum(tag in HIDDEN for tag, _ in self.open[at:])
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.held.append(data)
            if any(tag == "a" for tag, _ in self.open[-3:]):
                self.linked += len(data)


def read_blocks(html: str) -> list[Block]:
    """The blocks of text in page order, character references decoded and white space made single.

    Broken markup is read as far as it goes: missing end tags are added where the next element needs
    them, and a tag or comment that the page's end cuts off is left out.
    """
    reader = _Reader()
    reader.feed(_UNFINISHED.sub("", html))
    reader.close()
    reader.finish_block()
    return reader.blocks
