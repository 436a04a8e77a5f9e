"""Main text of web pages by two passes of block rules.

A page is cut into blocks at its block-level tags.  The first pass decides the
clear blocks: by the part of the page that they stand in, where its markup says
so, and elsewhere by stop-word density, length and link density.  The second
pass lets the short, ambiguous blocks take the label of the nearest decided
neighbours.

Names can mislead: where no article is marked, an element that holds most of the
page's text isn't left out for its name, and the two passes judge what is in it.
"""

from __future__ import annotations

import html
import re
import sys
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Comments, elements whose content isn't text to read, tags, declarations.
MARKUP = re.compile(
    r"<!--.*?(?:--!?>|\Z)"
    r"|<(script|style|noscript|template|textarea|select|button|svg|iframe|object|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""(class|id|role|hidden|style|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp small span strike strong sub sup time tt u var wbr img".split())
SPACES = {"br", "img", "wbr", "hr", "input", "source", "meta", "link", "col", "area", "base", "embed", "param", "track"}  # never closed
ASIDE_TAGS = {"nav", "footer", "aside", "menu", "head", "dialog"}
CONTENT_TAGS = {"article", "main"}
#: Words in class, id and role that name parts around the main text.
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs "
    "footer masthead sidebar aside widget widgets related recommended share sharing social cookie cookies consent gdpr notice alert popup modal "
    "overlay newsletter subscribe subscription signup login search pagination pager toolbar contentinfo complementary".split()
)
#: Words that may stand beside those in such a name; any other word, as in "widget-theory", makes it a name of something else.
NEUTRAL_WORDS = set(
    "area bar block bottom box button buttons container content desktop div form group header icons inner item items left link links list main "
    "mobile outer panel post posts row section site slot small text top title right unit wrap wrapper".split()
)
COMMENT_WORDS = {"comment", "comments", "commentlist", "disqus", "replies", "reply", "respond", "discussion"}
#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = set(
    "a an and are as at be but by for from has have he her his i in is it its not of on or she that the their they this to was we were will with you "
    "aber als am auch auf aus bei das dem den der des die ein eine einer es für hat ich im ist mit nicht sich sie sind und von war wie wird zu zum "
    "au aux avec ce dans de des du elle en est et il la le les leur mais ne ou par pas pour que qui sa se son sur un une "
    "al como con del el está la las lo los más no o para pero por su sus y".split()
)

SHORT = 60  # characters; a shorter block is ambiguous
LONG = 200  # characters; a longer block with few links is text even with few stop words
MANY_LINKS = 0.35  # share of a block's characters inside links
STOP_DENSITY = 0.15


@dataclass
class Block:
    """Text between two block-level tags; ``part`` is True in the main text, False beside it, None if unknown."""

    part: bool | None
    pieces: list[str] = field(default_factory=list)
    linked: int = 0

    def label(self, text: str) -> bool | None:
        """First pass: True for main text, False for the rest, None if it takes neighbours to tell."""
        if self.part is not None:
            return self.part
        if self.linked > MANY_LINKS * len(text):
            return False
        if len(text) < SHORT:
            return None
        words = [w.strip(".,;:!?\"'()").lower() for w in text.split()]
        return len(text) >= LONG or sum(w in STOP_WORDS for w in words) >= STOP_DENSITY * len(words)


def _names_only(names: list[list[str]], words: set[str]) -> bool:
    """True if one of the names speaks of ``words`` and of nothing else."""
    return any(words.intersection(name) and all(w in words or w in NEUTRAL_WORDS or w.isdigit() for w in name) for name in names)


def _part(tag: str, attributes: str, outer: tuple[bool | None, bool], by_name: bool = True) -> tuple[bool | None, bool]:
    """(part, among comments) inside an element, given those around it; ``by_name`` lets its names and purpose rule it out.

    Nothing inside an element that was ruled out is main text, not even an article.
    """
    part, comments = outer
    names, hidden = [], False
    for name, *values in ATTRIBUTE.findall(attributes) if attributes else ():
        value = "".join(values).lower()
        if name.lower() in ("class", "id", "role"):
            names += [[w for w in re.split(r"[^a-z0-9]+", one) if w] for one in value.split()]
        hidden |= name.lower() == "hidden" or name.lower() == "aria-hidden" and value == "true" or "display:none" in value.replace(" ", "")
    if comments or tag not in ("html", "body") and by_name and _names_only(names, COMMENT_WORDS):
        return False, True
    if part is False or hidden or tag in ASIDE_TAGS:
        return False, False
    if by_name and tag not in ("html", "body") and _names_only(names, ASIDE_WORDS):
        return False, False
    if tag in CONTENT_TAGS:
        return True, False
    if by_name and (tag == "form" or tag == "header" and part is not True):
        return False, False
    return part, False


def _blocks(page: str, misnamed: frozenset[int] = frozenset()) -> tuple[list[Block], list[list[int]]]:
    """The page's blocks, and ``[place, first block, end]`` of every element ruled out by name, save those at ``misnamed``."""
    open_tags: list[tuple[str, tuple[bool | None, bool], list[int]]] = [("", (None, False), [])]
    named: list[list[int]] = []
    blocks, links, at = [Block(None)], 0, 0

    def read(text: str) -> None:
        if text:
            blocks[-1].pieces.append(html.unescape(text) if "&" in text else text)
            blocks[-1].linked += len(text.strip()) * bool(links)

    def close() -> str:
        tag, _, element = open_tags.pop()
        if element:
            element[2] = len(blocks)
        return tag

    for found in MARKUP.finditer(page):
        read(page[at : found.start()])
        at = found.end()
        closing, tag, attributes = found[2], (found[3] or "").lower(), found[4]
        if not tag:
            continue
        if tag == "a":
            links = 0 if closing else 1
        if tag in INLINE or tag in SPACES:
            if tag in ("br", "hr"):
                blocks[-1].pieces.append(" ")
            continue
        if not closing:
            if tag == "p" and open_tags[-1][0] == "p":
                close()  # a paragraph ends where the next one begins
            inside, element = _part(tag, attributes, open_tags[-1][1], found.start() not in misnamed), []
            if inside[0] is False and _part(tag, attributes, (None, False), False)[0] is None and _part(tag, attributes, (None, False))[0] is False:
                element = [found.start(), len(blocks), sys.maxsize]
                named.append(element)
            open_tags.append((tag, inside, element))
        elif any(tag == t for t, *_ in open_tags):
            while close() != tag:
                pass
        links = 0
        blocks.append(Block(open_tags[-1][1][0]))
    read(page[at:])
    return blocks, named


def _texts(blocks: list[Block]) -> list[tuple[Block, str]]:
    return [(b, " ".join("".join(b.pieces).split())) for b in blocks]


def main_text(page: str | None) -> str:
    """The page's main text, a line per block, white space within a block made one space; empty if there is none."""
    blocks, named = _blocks(page or "")
    texts = _texts(blocks)
    if named and not any(b.part and text for b, text in texts):
        before = [0, *accumulate(len(text) for _, text in texts)]
        held = {place: before[min(end, len(texts))] - before[first] for place, first, end in named}
        if misnamed := frozenset(place for place, size in held.items() if 2 * size > before[-1]):
            texts = _texts(_blocks(page, misnamed)[0])
    found = [(b, text) for b, text in texts if text]
    labels = [b.label(text) for b, text in found]
    decided = [i for i, label in enumerate(labels) if label is not None]
    before, at = None, 0
    kept = []
    for i, (_, text) in enumerate(found):
        if labels[i] is not None:
            before, at = i, at + 1
            keep = labels[i]
        else:
            near = [j for j in (before, decided[at] if at < len(decided) else None) if j is not None]
            keep = bool(near) and labels[min(near, key=lambda j: (abs(j - i), not labels[j]))]
        if keep:
            kept.append(text)
    return "\n".join(kept)


def extract_text(pages: DataFrame, html_column: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of every page in the column ``name``; a null page gives an empty text."""

    @F.arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in batch], pa.string())

    return pages.withColumn(name, extract(F.col(html_column)))
