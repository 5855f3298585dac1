"""Block structure of web pages: a small, forgiving HTML reader.

Pages are reduced to a tree of block elements. Inline elements belong to the
block they stand in, and what a reader never sees (scripts, styles, the head,
markup comments) is left out.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

_TAG = re.compile(
    r"""<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*?)(?:>|$)""", re.S
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")

INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark picture q s samp small source span "
    "strike strong sub sup time tt u var wbr".split()
)
RAW = frozenset("script style textarea title".split())
UNSEEN = frozenset("head noscript template svg iframe object select button canvas audio video".split())
# All that can stand in a head; anything else ends one that is open, as </head> may be left out.
HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element of the first kind ends when one of the second begins inside it.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
_ENDS_P = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol "
    "p pre section table ul".split()
)


@dataclass
class Block:
    """A block element. ``chars`` and ``link_chars`` count the text that stands directly in it."""

    tag: str
    names: list[str]
    parent: int
    chars: int = 0
    link_chars: int = 0


@dataclass
class Page:
    """Blocks in page order, parents before children, and pieces of text with the block each stands in."""

    blocks: list[Block] = field(default_factory=lambda: [Block("page", [], -1)])
    pieces: list[tuple[int, str]] = field(default_factory=list)


def read_page(source: str | None) -> Page:
    """The block tree of a page; NULL and empty pages have one empty block."""
    page = Page()
    source = source or ""
    stack = [0]
    unseen: list[str] = []  # open elements from the outermost unseen one on
    links = at = 0

    def write(text: str) -> None:
        if unseen and set(unseen) == {"head"} and text.strip():
            unseen.clear()
        if text and not unseen:
            block = page.blocks[stack[-1]]
            text = html.unescape(text) if "&" in text else text
            size = len(text.strip())
            block.chars += size
            block.link_chars += size if links else 0
            page.pieces.append((stack[-1], text))

    while m := _TAG.search(source, at):
        write(source[at : m.start()])
        at = m.end()
        if m[2] is None:
            continue
        closing, tag = m[1], m[2].lower()
        if unseen and not closing and tag not in HEAD and set(unseen) == {"head"}:
            unseen.clear()
        if not closing and tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif unseen:
            if closing and tag in unseen:
                while unseen.pop() != tag:
                    pass
            elif not closing and tag not in VOID and (tag in UNSEEN or tag in unseen):
                unseen.append(tag)
            elif not closing and tag == "body":  # something in the head was never closed
                unseen.clear()
                stack.append(len(page.blocks))
                page.blocks.append(Block(tag, _names(m[3]), stack[-2]))
        elif tag in INLINE:
            if tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                write(" ")
        elif closing:
            links = 0
            for depth in range(len(stack) - 1, 0, -1):
                if page.blocks[stack[depth]].tag == tag:
                    del stack[depth:]
                    break
        elif tag in UNSEEN:
            unseen.append(tag)
        elif tag not in VOID:
            links = 0
            top = page.blocks[stack[-1]].tag
            if top == "p" and tag in _ENDS_P or tag in _ENDS.get(top, ()):
                stack.pop()
            stack.append(len(page.blocks))
            page.blocks.append(Block(tag, _names(m[3]), stack[-2]))
    write(source[at:])
    return page


def _names(attributes: str) -> list[str]:
    """Words of an element's class, id and role."""
    if "=" not in attributes:
        return []
    return [w for m in _NAMES.finditer(attributes) for w in _WORDS.findall((m[1] or m[2] or m[3] or "").lower())]
