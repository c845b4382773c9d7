"""The main text of web pages, by the distribution of text over lines.

Markup is stripped so that every block element makes a line. Text lengths are
summed over sliding windows of lines: they surge where a region of text begins
and dive where it ends. The largest region is the article, with all regions in
the same parent element. Links and page furniture (menus, footers, adverts,
forms, comments), known by their tags and names, count as lines without text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_LINES = 3
MIN_REGION = 0.2
"""Regions in other parents than the largest one's are left out if they have less of its text."""
ARTICLE_WEIGHT = 2
"""How much more the text in an article element counts."""

HIDDEN_TAGS = frozenset("""head title script style noscript template iframe object svg canvas nav footer aside
    button select option textarea menu dialog""".split())
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK_TAGS = frozenset("""address article aside blockquote body br caption center dd details div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol option p pre section summary
    table tbody td tfoot th thead title tr ul""".split())
ARTICLE_TAGS = frozenset(("article", "main"))
PARENT_TAGS = frozenset("article blockquote center details div fieldset form main section table td".split())
"""Elements that hold several blocks of a text; a region belongs to the innermost that has all its lines."""
_ENDS_P = frozenset("""address article aside blockquote center details div dl fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul""".split())
_ROWS, _CELLS, _TERMS = frozenset(("tr", "td", "th")), frozenset(("td", "th")), frozenset(("dt", "dd"))
IMPLIED_ENDS = {tag: (frozenset(("p",)), frozenset(("table", "td", "th", "button"))) for tag in _ENDS_P} | {
    "li": (frozenset(("li",)), frozenset(("ul", "ol", "menu"))), "dt": (_TERMS, frozenset(("dl",))),
    "dd": (_TERMS, frozenset(("dl",))), "tr": (_ROWS, frozenset(("table",))), "td": (_CELLS, frozenset(("table", "tr"))),
    "th": (_CELLS, frozenset(("table", "tr"))), "option": (frozenset(("option",)), frozenset(("select",)))}
"""Open elements that a start tag ends, and those beyond which it ends nothing."""
FURNITURE = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice overlay pagination
    popup promo promoted promotion related respond share sharing sidebar signup skip social sponsor sponsored
    subscribe toolbar widget""".split())
NEUTRAL = frozenset("""area bar block bottom box container content global inner item left link links list main outer page
    post posts primary right secondary section site top wrap wrapper""".split())
"""Parts that a name of furniture may have besides; ``has-sidebar`` names something else."""
WRAPPERS = frozenset("menu modal nav navbar navigation notice overlay sidebar toolbar widget".split())
"""Furniture whose names wrappers of whole pages have too. Other furniture is never the article, however long."""
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _furniture(names: str) -> frozenset[str]:
    """The parts of those names that name page furniture as a whole."""
    found: frozenset[str] = frozenset()
    for name in names.split():
        parts = frozenset(part.lower() for part in _NAME_PARTS.findall(name))
        if parts & FURNITURE and parts <= FURNITURE | NEUTRAL:
            found |= parts & FURNITURE
    return found


class _PageLines(HTMLParser):
    """Collects lines as pieces of text, each with the furniture it is in, and the parent elements of each line."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.pieces: list[tuple[str, bool, tuple[int, ...]]] = []
        self.rows: list[tuple[list, tuple[int, ...], int]] = []
        self.open: list[tuple[str, bool, tuple[int, ...], tuple[int, ...], int]] = []
        self.hidden = self.links = self.count = self.article = 0
        self.furniture: tuple[int, ...] = ()
        self.parents: tuple[int, ...] = ()
        self.apart: set[int] = set()
        self.sizes: dict[int, int] = {}
        self.total = 0

    def end_line(self) -> None:
        if self.pieces:
            self.rows.append((self.pieces, self.parents, self.article))
            self.pieces = []

    def _close(self, at: int) -> None:
        """End the open element at this place, with all inside it."""
        self.end_line()
        while len(self.open) > at:
            tag, hides, self.furniture, self.parents, self.article = self.open.pop()
            self.hidden -= hides
            self.links -= tag == "a"

    def _imply_ends(self, tag: str) -> None:
        if self.open and self.open[-1][0] == "head" and tag not in HEAD_TAGS:
            self._close(len(self.open) - 1)
        ends, within = IMPLIED_ENDS.get(tag, ((), ()))
        last = None
        for at in range(len(self.open) - 1, -1, -1) if ends else ():
            if self.open[at][0] in within:
                break
            if self.open[at][0] in ends:
                last = at
                if tag != "tr":
                    break
        if last is not None:
            self._close(last)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._imply_ends(tag)
        if tag in BLOCK_TAGS:
            self.end_line()
        if tag in VOID_TAGS:
            return
        hides = tag in HIDDEN_TAGS
        self.open.append((tag, hides, self.furniture, self.parents, self.article))
        self.hidden += hides
        self.links += tag == "a"
        self.count += 1
        if tag in PARENT_TAGS:
            self.parents += (self.count,)
        if tag in ("html", "body", "main"):
            names = frozenset()
        else:
            names = _furniture(" ".join(value or "" for name, value in attrs if name in ("class", "id", "role")))
        if names or tag == "form" or tag == "header" and not self.article:
            self.furniture += (self.count,)
            if names - WRAPPERS:
                self.apart.add(self.count)
        if tag in ARTICLE_TAGS:
            self.article = self.count

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash at the end closes nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                if tag in BLOCK_TAGS or any(name in BLOCK_TAGS for name, *_ in self.open[at:]):
                    self._close(at)
                else:
                    pieces, self.pieces = self.pieces, []
                    self._close(at)
                    self.pieces = pieces
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._imply_ends("")
        if self.hidden:
            data = " "
        elif not self.links:
            size = len(data.strip())
            self.total += size
            for element in self.furniture:
                self.sizes[element] = self.sizes.get(element, 0) + size
        self.pieces.append((data, self.links > 0, self.furniture))

    def lines(self) -> list[tuple[str, int, tuple[int, ...], int]]:
        """Each line's text, weight, parents and article; furniture with most of the page's text is none."""
        shown = {element for element, size in self.sizes.items() if 2 * size > self.total} - self.apart
        found = []
        for pieces, parents, article in self.rows:
            seen = [(data, linked) if shown.issuperset(inside) else (" ", True) for data, linked, inside in pieces]
            text = " ".join("".join(data for data, _ in seen).split())
            if text:
                plain = sum(len(data.strip()) for data, linked in seen if not linked)
                found.append((text, ARTICLE_WEIGHT * len(text) if article else plain, parents, article))
        return found


def main_text(html: str | None) -> str:
    """The article's text: its blocks in page order, joined by one space; empty if there is none."""
    page = _PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    lines = page.lines()
    regions: list[list[tuple[str, int, tuple[int, ...], int]]] = []
    inside, last = False, 0
    for at, line in enumerate(lines):
        _, size, _, article = line
        window = sum(size for _, size, *_ in lines[at:at + WINDOW_LINES])
        if size and (not inside or article != last):  # the surge: text after windows without any, or in another article
            regions.append([])
            last = article
        inside = window > 0 and (inside or size > 0)  # the dive: a whole window without text
        if inside and article == last:
            regions[-1].append(line)
    if not regions:
        return ""
    sizes = [sum(size for _, size, *_ in region) for region in regions]
    parents = [_common([line[2] for line in region]) for region in regions]
    largest = sizes.index(max(sizes))
    parent = parents[largest]
    return " ".join(text for region, size, own in zip(regions, sizes, parents)
                    if size >= MIN_REGION * sizes[largest] or (own[:len(parent)] == parent if parent else not own)
                    for text, *_ in region)


def _common(paths: list[tuple[int, ...]]) -> tuple[int, ...]:
    """What all paths begin with."""
    low, high = min(paths), max(paths)
    same = 0
    while same < min(len(low), len(high)) and low[same] == high[same]:
        same += 1
    return low[:same]


def extract_main_text(html: str = "html") -> Column:
    """The main text of whole pages, never null; a null page is empty."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(F.coalesce(F.col(html), F.lit("")))
