"""Main text of web pages from the standard parser's events and text-to-tag ratios.

The parser cuts a page into blocks, each with its text, the number of tags in it and the
containers it lies in. Articles have long runs of text with few tags, menus and link lists
the opposite: the blocks' ratios are smoothed along the page with a Gaussian kernel, and
those above a threshold form the content clusters. All of them are kept, with the short
blocks beside them and those in the smallest container that holds nearly all clustered text.
Comments, adverts and notices can be as long as an article: elements that a class, id or role
names so are left out before any ratio is taken.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinledger.llm.columns import text_or_empty

#: Elements whose text is never part of an article.
DROPPED = frozenset(
    "head script style noscript template svg math canvas iframe object nav footer aside button select textarea dialog menu".split()
)
#: Elements that hold other blocks.
CONTAINERS = frozenset("html body main article section div header form ul ol li dl table figure details".split()) | DROPPED
#: Elements that begin and end a block of text.
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 dt dd tr caption figcaption blockquote pre hr address summary".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
#: Words in a class, id or role that hint at something beside the article.
ASIDE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement sponsor sponsored promo banner cookie cookies consent gdpr notice popup modal newsletter "
    "subscribe sidebar menu nav navbar navigation breadcrumb breadcrumbs footer comment comments disqus related share social login "
    "search replies".split()
)
#: Words that tell nothing about what an element holds. A name of these and aside words alone settles that its element is no part of the article.
NEUTRAL_WORDS = frozenset(
    "area article articles bar block blog body bottom box buttons center class container content entry form group inner item items "
    "js left link links list main message outer overlay page panel post posts reader right section side site slot stories text thread "
    "top unit user widget wrap wrapper".split()
)


def names_an_aside(names: str) -> tuple[bool, bool]:
    """Whether a class, id or role hints at something beside the article, and whether it settles that."""
    hinted = settled = False
    for name in re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower().split():
        words = {word for word in re.split(r"[^a-z]+", name) if word}
        if words & ASIDE_WORDS:
            hinted = True
            settled = settled or words <= ASIDE_WORDS | NEUTRAL_WORDS
    return hinted, settled


@dataclass(frozen=True)
class Block:
    text: str
    tags: int
    linked: int  # characters inside links
    links: int
    prose: bool  # a paragraph, quotation or heading
    containers: tuple[int, ...]

    def is_menu(self) -> bool:
        """Whether it is all links. A paragraph may be one link, but not a row of them."""
        return self.linked >= 0.9 * len(self.text) and not (self.prose and self.links == 1)


class PageBlocks(HTMLParser):
    """Collects the blocks of text outside dropped elements, and which containers matter."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.articles: set[int] = set()
        self.forms: set[int] = set()
        self.hinted: set[int] = set()
        self.asides: set[int] = set()
        self._open: list[tuple[str, int, bool]] = []
        self._dropped = 0
        self._count = 0
        self._begin()

    def _begin(self) -> None:
        self._text: list[str] = []
        self._tags = 1
        self._linked = self._links = 0
        self._in_link = False
        self._prose = False
        self._own: tuple[int, ...] = ()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            # A list item counts as a place of its own only if its name says what it is.
            path = [number for tag, number, _ in self._open if tag != "li" or number in self.hinted]
            self.blocks.append(Block(text, self._tags, self._linked, self._links, self._prose, (*path, *self._own)))
        self._begin()

    def _close_from(self, at: int) -> None:
        self._dropped -= sum(dropped for _, _, dropped in self._open[at:])
        del self._open[at:]

    def _is_dropped(self, tag: str) -> bool:
        return tag in DROPPED or (tag == "header" and all(number not in self.articles for _, number, _ in self._open))

    def _note_names(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body", "main"):
            return
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        hinted, settled = names_an_aside(names) if names else (False, False)
        if hinted:
            self.hinted.add(self._count)
        if settled:
            self.asides.add(self._count)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag == "a":
            self._in_link = True
            self._links += 1
        elif tag in ("br", "td", "th"):
            self._text.append(" ")
        if tag not in BLOCKS:
            return
        self._end_block()
        self._prose = tag in PROSE
        if tag in ("article", "main", "body"):
            # These never lie inside a menu or header, so one that is still open was left unclosed.
            first = next((i for i, entry in enumerate(self._open) if entry[2]), len(self._open))
            if tag != "article" or all(name not in ("aside", "div", "section") for name, _, _ in self._open[first:]):
                self._close_from(first)
        if tag == "li":
            near = next((i for i in range(len(self._open) - 1, -1, -1) if self._open[i][0] in ("li", "ul", "ol", "menu")), None)
            if near is not None and self._open[near][0] == "li":
                self._close_from(near)
        self._count += 1
        self._note_names(tag, attrs)
        if tag in CONTAINERS:
            dropped = self._is_dropped(tag)
            if tag == "form":
                self.forms.add(self._count)
            if tag in ("article", "main") and self._count not in self.asides:  # a reader's comment can be an article element too
                self.articles.add(self._count)
                # What holds an article is no menu or form, whatever it is called.
                around = [number for _, number, _ in self._open]
                for marked in (self.hinted, self.asides, self.forms):
                    marked.difference_update(around)
            self._open.append((tag, self._count, dropped))
            self._dropped += dropped
        elif self._count in self.asides:
            self._own = (self._count,)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag == "a":
            self._in_link = False
        if tag in BLOCKS:
            self._end_block()
        if tag in CONTAINERS:
            at = next((i for i in range(len(self._open) - 1, -1, -1) if self._open[i][0] == tag), None)
            if at is not None:
                self._close_from(at)

    def handle_data(self, data: str) -> None:
        if not self._dropped:
            self._text.append(data)
            if self._in_link:
                self._linked += len(data)

    def close(self) -> None:
        super().close()
        self._end_block()


def smoothed(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """The blocks' ratios after a Gaussian kernel has run along the page."""
    reach = np.arange(-int(3 * sigma) - 1, int(3 * sigma) + 2)
    kernel = np.exp(-(reach**2) / (2 * sigma**2))
    padded = np.pad(ratios, len(reach) // 2, mode="edge")
    return np.convolve(padded, kernel / kernel.sum(), mode="valid")


def _size(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _outside(blocks: list[Block], containers: set[int]) -> list[Block]:
    return [block for block in blocks if containers.isdisjoint(block.containers)]


def _without_asides(parser: PageBlocks, share: float, strength: float) -> list[Block]:
    """The blocks that no name, form or low ratio sets apart from the article.

    A form that holds ``share`` of the text is a page built as a form. A container whose name
    is only a hint goes if its smoothed ratio is below ``strength`` times that of the page's
    average character.
    """
    blocks = _outside(parser.blocks, parser.asides)
    forms = {form for form in parser.forms if _size(blocks) - _size(_outside(blocks, {form})) < share * _size(blocks)}
    blocks = _outside(blocks, forms)
    if not blocks or not parser.hinted:
        return blocks
    sizes = np.array([len(block.text) for block in blocks], float)
    smooth = smoothed(sizes / np.array([block.tags for block in blocks]))
    inside: dict[int, list[int]] = {}
    for at, block in enumerate(blocks):
        for container in parser.hinted.intersection(block.containers):
            inside.setdefault(container, []).append(at)
    least = strength * np.average(smooth, weights=sizes)
    return _outside(blocks, {c for c, places in inside.items() if np.average(smooth[places], weights=sizes[places]) < least})


def main_text(html: str, share: float = 0.8, strength: float = 0.5) -> str:
    """The article's blocks in page order, joined by an empty line; empty if the page has none.

    White space inside a block becomes one space. Blocks whose own and smoothed ratios reach
    ``strength`` times the page's mean are content. They all stay, and so do other blocks of
    the containers they stand in and of the innermost one with ``share`` of their text. If
    ``article`` or ``main`` elements have text, only those count, and each innermost one
    stays whole; on other pages rows of links before and behind the content are left out.
    """
    parser = PageBlocks()
    parser.feed(html)
    parser.close()
    blocks = _without_asides(parser, share, strength)
    if not blocks:
        return ""
    ratios = np.array([len(block.text) / block.tags for block in blocks])
    smooth = smoothed(ratios)
    is_content = np.minimum(smooth, ratios) >= strength * smooth.mean()
    is_content[ratios.argmax()] = True
    chosen = np.flatnonzero(is_content)
    content = [blocks[at] for at in chosen]
    in_articles = [block for block in blocks if not parser.articles.isdisjoint(block.containers)]
    if in_articles:
        blocks = in_articles
        content = [block for block in content if not parser.articles.isdisjoint(block.containers)] or in_articles
    else:
        blocks = [block for at, block in enumerate(blocks) if chosen[0] <= at <= chosen[-1] or not block.is_menu()]
    held: Counter[int] = Counter()
    for block in content:
        for container in block.containers:
            held[container] += len(block.text)
    total = _size(content)
    inner = max((c for c in held if held[c] >= share * total and (not in_articles or c in parser.articles)), default=None)
    homes = {block.containers[-1:] for block in content}
    whole = {inner}
    if in_articles:
        nested = [sorted(parser.articles.intersection(block.containers)) for block in content]
        whole |= {articles[-1] for articles in nested} - {outer for articles in nested for outer in articles[:-1]}
    return "\n\n".join(b.text for b in blocks if not whole.isdisjoint(b.containers) or b.containers[-1:] in homes)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the page's main text. NULL counts as an empty page; repeated rows are extracted alike."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return pages.withColumn("text", extract(text_or_empty(F.col(html_col))))


def page_texts(pages: DataFrame) -> DataFrame:
    """Each page's address, main text and its length in characters."""
    return extract_text(pages.select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )
