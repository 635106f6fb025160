"""Splitting a raw HTML page into its text blocks, each with the path of tags around it."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache, reduce
from html import unescape
from operator import or_
from typing import NamedTuple
from zlib import crc32

# Quotes hold a value together only after an equals sign; anywhere else they are plain characters.
_REST = r"(?:[^>=]|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<svg(?=[\s/>]){_REST}(?<=/)>"
    rf"|<(?P<raw>script|style|template|noscript|iframe|svg)(?=[\s/>]){_REST}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>{_REST})>"
    r"|<[!?/][^>]*>", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)

#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html label legend li main menu nav ol option p pre search section "
    "select summary table tbody td textarea tfoot th thead title tr ul".split())
#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next of the group starts.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}}
#: A new sibling doesn't end anything outside these.
SCOPES = frozenset("table ul ol dl select article section div body nav aside footer header main form td th".split())


#: Names in tags, classes and ids that mark page furniture, and those that mark the article.
FURNITURE = frozenset(
    "nav menu header footer aside sidebar form button label select option textarea ad ads advert advertisement sponsored promo banner "
    "cookie cookies notice alert consent comment comments reply replies discussion share social related recommended newsletter subscribe "
    "breadcrumb breadcrumbs pagination popup modal widget copyright toolbar login search head title".split())
ARTICLE = frozenset("article main content post entry story".split())
_SPLIT = re.compile(r"[^a-z0-9]+")
#: Names are hashed to so many places.
PLACES = 256


@lru_cache(maxsize=20_000)
def names_in(part: str) -> tuple[int, bool, bool]:
    """Of the names in a tag and its classes: their hashed places as bits, and whether they mark furniture or an article."""
    names = {n for n in _SPLIT.split(part) if n}
    return reduce(or_, (1 << crc32(n.encode()) % PLACES for n in names), 0), bool(names & FURNITURE), bool(names & ARTICLE)


class Element:
    """An open element, which knows what the tags around it say without a copy of their path."""
    __slots__ = ("around", "part", "tag", "depth", "places", "furniture", "article")

    def __init__(self, around: Element | None, part: str):
        self.around, self.part, self.tag = around, part, part.split(" ", 1)[0]
        self.places, self.furniture, self.article = names_in(part)
        self.depth = 1
        if around:
            self.depth += around.depth
            self.places |= around.places
            self.furniture |= around.furniture
            self.article |= around.article


def element(path: Iterable[str]) -> Element | None:
    """The innermost element of a path from the outside in."""
    return reduce(Element, path, None)


class Block(NamedTuple):
    inside: Element | None
    text: str

    @property
    def path(self) -> tuple[str, ...]:
        parts, at = [], self.inside
        while at:
            parts.append(at.part)
            at = at.around
        return tuple(reversed(parts))

    @property
    def marked(self) -> bool | None:
        """Whether names around the block place it in the article; None if they say nothing."""
        if self.inside is None:
            return None
        return False if self.inside.furniture else True if self.inside.article else None


def text_blocks(html: str | None) -> list[Block]:
    """Blocks in page order.  Character references are decoded, white space is one space, blocks without text are left out,
    and comments, scripts and styles have none.  Missing end tags are made up for as browsers do in the common cases."""
    blocks, stack, parts, at = [], [], [], 0
    open_: Counter[str] = Counter()

    def flush() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append(Block(stack[-1] if stack else None, text))

    def close(depth: int) -> None:
        open_.subtract(e.tag for e in stack[depth:])
        del stack[depth:]

    html = html or ""
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            parts.append(html[at:token.start()])
        at = token.end()
        tag = token["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in BLOCKS:
            flush()
        elif tag == "br":
            parts.append(" ")
        if token["end"]:
            if open_[tag] > 0:
                close(next(i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag))
            continue
        closes = SIBLINGS.get(tag) or ({"p"} if tag in BLOCKS else None)
        if closes and any(open_[name] > 0 for name in closes):
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth].tag in closes:
                    close(depth)
                    break
                if stack[depth].tag in SCOPES:
                    break
        if tag not in EMPTY:
            rest = token["rest"]
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(rest)) if "=" in rest else ""
            stack.append(Element(stack[-1] if stack else None, f"{tag} {names.lower()}" if names else tag))
            open_[tag] += 1
    parts.append(html[at:])
    flush()
    return blocks
