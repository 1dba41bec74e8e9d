"""HTML pages as sequences of text blocks with their tag paths."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

#: Elements that end the block before them and after them.
BLOCK_TAGS = frozenset("""address article aside blockquote body button caption center dd details dialog dir div dl dt
fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html iframe legend li main menu nav ol optgroup
option p pre search section select summary table tbody td tfoot th thead title tr ul""".split())
#: Elements without content.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
HIDDEN_TAGS = frozenset("script style template noscript title textarea svg math object iframe canvas".split())
#: Elements that a slash at the end of their tag closes; in all others it means nothing if an end tag follows.
FOREIGN_TAGS = frozenset(["svg", "math"])
#: Elements that end an open paragraph or item of the same kind.
CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

#: Quotes hold a value together only right after its equals sign.
VALUE = r"""=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)?"""
TAG = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|{VALUE})*+)>|<[!?/][^>]*>?", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
PART = re.compile(r"[a-z]+")


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    links: int


def _label(tag: str, attributes: str) -> str:
    """The tag with the words of its class, id and role."""
    if not attributes:
        return tag
    return " ".join([tag, *(w for name in NAMES.findall(attributes) for w in PART.findall(name.lower()))])


def text_blocks(page: str) -> list[Block]:
    """Blocks of visible text in page order; tags may be left open or closed out of order.

    Character references are decoded and each run of white space becomes one
    space. ``links`` counts the characters inside links.
    """
    blocks: list[Block] = []
    names: list[str] = []
    labels: list[str] = []
    parts: list[str] = []
    linked, at = 0, 0

    def end() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(tuple(labels), text, linked))
        parts.clear()
        linked = 0

    while True:
        found = TAG.search(page, at)
        text = page[at:found.start() if found else len(page)]
        if text:
            parts.append(text)
            if "a" in names:
                linked += len(text)
        if not found:
            end()
            return blocks
        at = found.end()
        closing, tag, attributes = found[1], found[2], found[3]
        if not tag:
            continue
        tag = tag.lower()
        if tag in BLOCK_TAGS:
            end()
        elif tag == "br":
            parts.append(" ")
        if closing:
            if tag in names:
                keep = len(names) - 1 - names[::-1].index(tag)
                del names[keep:], labels[keep:]
        elif tag in HIDDEN_TAGS:
            close = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(page, at)
            if not attributes.endswith("/") or (close and tag not in FOREIGN_TAGS):
                at = close.end() if close else len(page)
        elif tag not in VOID_TAGS:
            if tag in CLOSED_BY_NEXT and tag in names:
                last = len(names) - 1 - names[::-1].index(tag)
                if not any(n in ("ul", "ol", "table", "dl", "div") for n in names[last:]):
                    del names[last:], labels[last:]
            names.append(tag)
            labels.append(_label(tag, attributes))
