"""Cuts a web page into text blocks, each with the elements around it."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

#: Elements that begin and end a block of text.
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split())
#: Elements that hold no text of the article, with all that is in them. All that may stand in a head is among
#: these or empty, so it doesn't matter where a head ends.
SKIPPED_ELEMENTS = frozenset("noscript template form button select svg math object video audio canvas".split())
#: The same, but what looks like tags in them is code or plain text.
CODE_ELEMENTS, TEXT_ELEMENTS = "script|style", "title|textarea|iframe"
#: A new one of these ends an open one of the same kind.
SELF_ENDING = frozenset("p li dt dd tr td th".split())

ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*"""
PART = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({CODE_ELEMENTS})(?=[\s/>]){ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|<({CODE_ELEMENTS}|{TEXT_ELEMENTS})(?=[\s/>]){ATTRIBUTES}>(?>.*?(?=</?\2[\s/>]))</\2[^>]*>"
    rf"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>{ATTRIBUTES})>|<[!?/][^>]*>", re.IGNORECASE | re.DOTALL)
#: An unquoted value at the end of a tag; a slash there belongs to it.
UNQUOTED = re.compile(r"""=\s*[^\s"']+\Z""")
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME = re.compile(r"[a-z]+")


class Block(NamedTuple):
    """Clean text, the names of the elements around it, and how many of its characters are links."""

    text: str
    path: tuple[str, ...]
    link_chars: int


def _names(tag: str, attributes: str) -> tuple[str, ...]:
    """The tag, then the words of the element's class, id and role."""
    if "=" not in attributes:
        return (f"<{tag}>",)
    values = " ".join(value for found in NAMES.findall(attributes) for value in found)
    return (f"<{tag}>", *NAME.findall(re.sub(r"([a-z])([A-Z])", r"\1 \2", values).lower()))


def _skipped(parts: list[re.Match[str]]) -> dict[int, int]:
    """The places in ``parts`` where skipped elements start, each with the place of its end tag.

    An element that ends without its own end tag is left out.
    """
    out: dict[int, int] = {}
    opened: list[tuple[str, int]] = []
    count: Counter[str] = Counter()
    for at, part in enumerate(parts):
        tag = (part["tag"] or "").lower()
        if tag not in SKIPPED_ELEMENTS and (tag not in BLOCK_ELEMENTS or tag in ("p", "hr")):
            continue
        if not part["end"]:
            if tag in BLOCK_ELEMENTS or not part["attributes"].endswith("/") or UNQUOTED.search(part["attributes"]):
                opened.append((tag, at))
                count[tag] += 1
        elif count[tag]:
            name = ""
            while name != tag:
                name, start = opened.pop()
                count[name] -= 1
            if tag in SKIPPED_ELEMENTS:
                out[start] = at
    return out


def blocks(html: str | None) -> list[Block]:
    """The non-empty text blocks of a page in order; none for a null page.

    Character references are decoded and white space becomes single spaces. Markup that is cut off
    or wrongly nested is read as far as it goes: an end tag closes the nearest open element of its
    name, and is ignored if there is none. A skipped element without an end tag of its own hides nothing,
    as what follows it may be the article.
    """
    html = html or ""
    out: list[Block] = []
    around: list[tuple[str, tuple[str, ...]]] = []
    texts: list[str] = []
    links, in_link, last, skipped_to = 0, False, 0, -1

    def end_block() -> None:
        nonlocal links
        text = " ".join(unescape("".join(texts)).split())
        if text:
            out.append(Block(text, tuple(name for _, names in around for name in names), links))
        texts.clear()
        links = 0

    parts = list(PART.finditer(html))
    skipped = _skipped(parts)
    for at, part in enumerate(parts):
        if at <= skipped_to:
            last = part.end()
            continue
        skipped_to = skipped.get(at, -1)
        if part.start() > last:
            texts.append(html[last:part.start()])
            links += in_link * (part.start() - last)
        last = part.end()
        tag = (part["tag"] or "").lower()
        if tag == "a":
            in_link = not part["end"]
        elif tag == "br":
            texts.append(" ")
        elif tag in BLOCK_ELEMENTS:
            end_block()
            opened = [name for name, _ in around]
            if tag in opened and (part["end"] or (tag in SELF_ENDING and opened[-1] == tag)):
                del around[len(opened) - 1 - opened[::-1].index(tag):]
            if not part["end"] and tag != "hr":
                around.append((tag, _names(tag, part["attributes"])))
    texts.append(html[last:])
    end_block()
    return out
