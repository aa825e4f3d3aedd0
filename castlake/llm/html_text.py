"""Main text of web pages by text-to-tag-path ratios."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())
NEVER_TEXT = frozenset(
    "head script style noscript template svg math iframe object canvas nav footer aside button select textarea dialog "
    "menu title".split()
)
MAIN = frozenset(("article", "main"))
SECTIONS = MAIN | frozenset(("body", "div", "section", "td"))
SIDE_NAMES = re.compile(
    r"^(ads?|adverts?|advertisements?|adsense|sponsor(ed|s)?|promo(tion)?s?|banners?|cookies?|consent|gdpr|notices?|alerts?|"
    r"comments?|replies|respond|disqus|sidebars?|menus?|nav(bar|igation)?|breadcrumbs?|footers?|masthead|share|sharing|"
    r"social|related|recommended|newsletter|subscribe|signup|popups?|modals?|overlay|pagination|pager|widgets?)$"
)
REPLIES = frozenset("comment comments comment-body replies reply respond disqus".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SENTENCE = re.compile(r"[.!?…。！？]")
RIGHTS = re.compile(r"©|\(c\)|copyright|rights reserved", re.IGNORECASE)
SIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar form".split())


#: A tag that a truncated page breaks off in.
_CUT_TAG = re.compile(r"<[/!a-zA-Z][^<>]*$")


class _Blocks(HTMLParser):
    """Collects the text of each block with its tag path; leaves out elements that never hold main text.

    Each piece of text comes with the numbers of the side elements around it, from
    the outermost on: forms and elements whose class, id or role mostly, but not
    always, stands for something beside the main text.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, tuple[int, ...]]] = []  # tag, hidden, number of the element, side elements
        self.count = 0
        self.replies: set[int] = set()
        self.blocks: list[tuple[tuple[str, ...], tuple[int, ...], list[tuple[str, tuple[int, ...]]]]] = []
        self.text: list[tuple[str, tuple[int, ...]]] = []

    def flush(self) -> None:
        pieces, self.text = self.text, []
        if any(text.strip() for text, _ in pieces):
            inner = [x for x in self.open if x[0] not in INLINE]
            self.blocks.append((tuple(x[0] for x in inner), tuple(x[2] for x in inner), pieces))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE and tag != "br":
            self.flush()
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        if tag in CLOSES_ITSELF:
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    break
                if self.open[i][0] not in INLINE and self.open[i][0] not in CLOSES_ITSELF:
                    break
        names = {k: v or "" for k, v in attrs}
        classes = f"{names.get('class', '')} {names.get('id', '')}".lower().split()
        role = names.get("role", "").lower()
        inside_main = any(x[0] in MAIN for x in self.open)
        hidden = (
            bool(self.open and self.open[-1][1])
            or tag in NEVER_TEXT
            or (tag == "header" and not inside_main)
            or "hidden" in names
        )
        self.count += 1
        around = self.open[-1][3] if self.open else ()
        reply = not REPLIES.isdisjoint(classes)
        named = reply if tag in MAIN else any(all(map(SIDE_NAMES.match, re.split("[_-]+", c))) for c in classes)
        if tag in ("html", "body"):
            hidden, around = False, ()
        elif tag == "form" or named or role in SIDE_ROLES:
            around = (*around, self.count)
            if reply:
                self.replies.add(self.count)
        self.open.append((tag, hidden, self.count, around))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if tag in INLINE and self.open[i][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.text.append((data, self.open[-1][3] if self.open else ()))


def _is_content(path: tuple[str, ...], text: str) -> bool:
    """Whether text looks like part of a story: no heading or copyright line, and a paragraph, a sentence or inside an article."""
    if not text.strip() or HEADINGS.intersection(path) or RIGHTS.search(text):
        return False
    return "p" in path or bool(MAIN.intersection(path)) or bool(SENTENCE.search(text))


def wrappers(blocks: list[tuple[tuple[str, ...], tuple[int, ...], list[tuple[str, tuple[int, ...]]]]], replies: set[int]) -> set[int]:
    """The side elements that enclose the main text, and so hide nothing.

    There are none when some content stands outside all side elements, however
    long these are. Otherwise one of the outermost is opened, and what it holds
    is judged in the same way: rather one with a main heading than without, then
    the longest, and replies last. Where a page has article or main elements
    that are no replies, only their text counts.
    """
    pieces = [(path, text, side) for path, _, part in blocks for text, side in part if text.strip()]
    main = [x for x in pieces if MAIN.intersection(x[0]) and replies.isdisjoint(x[2])]
    pieces, opened = main or pieces, set()
    while pieces and not any(not side and _is_content(path, text) for path, text, side in pieces):
        held: dict[int, list[int]] = defaultdict(lambda: [0, 0])
        for path, text, side in pieces:
            if side:
                held[side[0]][0] |= "h1" in path
                held[side[0]][1] += len(text.strip())
        if not held:
            break
        outermost = max(held, key=lambda e: (e not in replies, *held[e]))
        opened.add(outermost)
        pieces = [(path, text, side[1:]) for path, text, side in pieces if side[:1] == (outermost,)]
    return opened


def without_sides(
    blocks: list[tuple[tuple[str, ...], tuple[int, ...], list[tuple[str, tuple[int, ...]]]]], replies: set[int]
) -> list[tuple[tuple[str, ...], tuple[int, ...], str]]:
    """The blocks with their text, less what stands in side elements other than wrappers of the main text."""
    opened, out = wrappers(blocks, replies), []
    for path, elements, part in blocks:
        text = " ".join("".join(text for text, side in part if opened.issuperset(side)).split())
        if text:
            out.append((path, elements, text))
    return out


def content_blocks(blocks: list[tuple[tuple[str, ...], tuple[int, ...], str]]) -> np.ndarray:
    """Whether each block belongs to the main text.

    Text length and punctuation are averaged over the blocks of each tag path,
    smoothed along the page, fused into one ratio and compared with the spread
    of the ratios. Paths through an article or main element count tenfold. All
    blocks chosen so belong to the main text. So do others, such as short
    headings, in the element that holds most of the chosen text or directly
    beside a chosen block.
    """
    length, marks, n = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, _, text in blocks:
        length[path] += len(text)
        marks[path] += sum(text.count(c) for c in ".,;:!?。，、！？")
        n[path] += 1
    by_length = np.array([length[p] / n[p] for p, _, _ in blocks])
    by_marks = np.array([marks[p] / n[p] for p, _, _ in blocks])
    window = np.array([1.0, 2.0, 1.0]) / 4
    by_length, by_marks = (np.convolve(np.pad(x, 1, mode="edge"), window, "valid") for x in (by_length, by_marks))
    marked = np.array([10.0 if MAIN & set(path) else 1.0 for path, _, _ in blocks])
    ratio = np.sqrt(by_length * (1 + by_marks)) * marked
    chosen = ratio >= min(ratio.std(), ratio.max())
    weight: dict[int, int] = defaultdict(int)
    for keep, (_, elements, text) in zip(chosen, blocks):
        if keep:
            for e in elements:
                weight[e] += len(text)
    most = sum(len(b[2]) for b, keep in zip(blocks, chosen) if keep)
    held = {e for e, w in weight.items() if w >= 0.8 * most}
    content = 0  # elements are numbered in page order, so inner ones have the larger numbers
    for path, elements, _ in blocks:
        for tag, element in zip(path, elements):
            if element in held and tag in SECTIONS:
                content = max(content, element)
                if tag in MAIN:
                    break
    homes = [max((e for tag, e in zip(path, elements) if tag in SECTIONS), default=0) for path, elements, _ in blocks]
    beside = {home for keep, home in zip(chosen, homes) if keep}
    return np.array(
        [keep or not content or content in elements or home in beside for keep, home, (_, elements, _) in zip(chosen, homes, blocks)]
    )


def main_text(html: str | None) -> str:
    """The article of one page; blocks are joined by a space. Pages without text give an empty string."""
    parser = _Blocks()
    parser.feed(_CUT_TAG.sub("", html or ""))
    parser.close()
    parser.flush()
    blocks = without_sides(parser.blocks, parser.replies)
    return " ".join(b[2] for b, keep in zip(blocks, content_blocks(blocks)) if keep) if blocks else ""


def extract_text(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """Add the main text of each page; every row and column is kept, and a column named like the new one is replaced."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(h) for h in batch], dtype=object)

    return pages.withColumn(out_col, extract(F.col(html_col)))
