"""Main text of web pages by line-block distribution.

Markup is stripped so that every block element leaves one line; what surely is no article (scripts,
menus, forms, adverts, comments) is left out. Each line weighs as much as it has text outside links.
Weights are summed over sliding windows of lines: text surges where a sum reaches a threshold and dives
where it falls back. Stretches between surge and dive are the article, but for those that are small
beside the largest. A line in an element that the page itself marks as its article weighs a full window.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdepth.llm.common import read

WINDOW = 3
SURGE = 80  # characters in a window
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
# These stand inside a line of text without ending it.
PHRASING = INLINE | set("script style noscript template button select textarea iframe svg".split())
# An element is closed by the next of its kind, unless it lies outside the innermost of these.
ITEMS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"}}
CELLS = {"table", "td", "th"}

# Elements, roles and class or id words of what surrounds an article.
BOILERPLATE = set("script style noscript template head title nav footer aside form button select textarea iframe "
                  "svg menu dialog".split())
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu"}
SURROUNDINGS = re.compile(r"ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|comments?|disqus|replies|sidebar|menu|nav|navbar|"
                          r"navigation|breadcrumbs?|footer|masthead|sharing|social|subscribe|newsletter|signup|login|popup|modal")
# These words also name parts of an article, such as its header, so they count only outside it.
AMBIGUOUS = re.compile(r"header|banner|notice|alert|side|related|share|widget")
ARTICLE_PARTS = {"article", "post", "entry", "story", "content"}
STATES = {"has", "with", "without", "no", "not", "is", "layout"}  # a wrapper that has a sidebar is none
RIGHTS = re.compile(r"©|\(c\) ?\d|copyright\b|all rights reserved", re.I)


@lru_cache(maxsize=10_000)
def named_surroundings(names: str, in_article: bool) -> bool:
    """Whether a class or id says that the element is no part of the article's text."""
    for name in names.split():
        parts = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower().replace("_", "-").split("-")
        if STATES.isdisjoint(parts):
            if any(SURROUNDINGS.fullmatch(p) for p in parts):
                return True
            alone = len(parts) == 1 or not in_article and ARTICLE_PARTS.isdisjoint(parts)
            if alone and any(AMBIGUOUS.fullmatch(p) for p in parts) and not (in_article and parts == ["header"]):
                return True
    return False


class Line(NamedTuple):
    text: str
    weight: int  # characters outside links
    marked: str  # "article", "main" or ""
    inside: tuple[int, ...]  # numbers of the surroundings that the line lies in


class Element(NamedTuple):
    tag: str
    marked: str
    inside: tuple[int, ...]
    link: bool
    hidden: bool  # surroundings inside a line


class _Lines(HTMLParser):
    """Collects one line per block, following elements that are left open as browsers do."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.linked = self.surroundings = 0
        self.open = [Element("", "", (), False, False)]
        self.wrappers: set[int] = set()  # surroundings that turned out to hold the main element

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            top = self.open[-1]
            self.lines.append(Line(text, max(0, len(text) - self.linked), top.marked, top.inside))
        self.parts, self.linked = [], 0

    def close_back_to(self, tag: str, limits: set[str]) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                return
            if self.open[k].tag in limits:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in PHRASING and not self.open[-1].hidden:
            self.end_line()
            while self.open[-1].tag in INLINE and self.open[-1].tag != "a":
                self.open.pop()
            if self.open[-1].tag == "p":
                self.open.pop()
            if tag in ITEMS:
                self.close_back_to(tag, ITEMS[tag])
        if tag in VOID:
            return
        top = self.open[-1]
        marked, inside, hidden = top.marked, top.inside, top.hidden
        found = dict(attrs) if attrs else {}
        role = (found.get("role") or "").lower()
        if tag in ("article", "main") or role == "main":
            marked = "article" if "article" in (tag, marked) else "main"
            if tag != "article":
                self.wrappers.update(inside)
        if tag not in ("html", "body", "main") and (
                tag in BOILERPLATE or tag == "header" and not marked or role in ROLES
                or found and named_surroundings(f"{found.get('class') or ''} {found.get('id') or ''}", bool(marked))):
            if tag in PHRASING:
                hidden = True
            else:
                self.surroundings += 1
                inside += (self.surroundings,)
        self.open.append(Element(tag, marked, inside, top.link or tag == "a", hidden))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.parts.append(" ")
        elif tag not in PHRASING and not self.open[-1].hidden:
            self.end_line()

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k].tag == tag:
                    del self.open[k:]
                    return
                if self.open[k].tag not in INLINE and tag != "a":
                    return
        else:
            if tag not in PHRASING and not self.open[-1].hidden:
                self.end_line()
            self.close_back_to(tag, ITEMS.get(tag, set() if tag in CELLS else CELLS))

    def handle_data(self, data: str) -> None:
        if not self.open[-1].hidden:
            self.parts.append(data)
            if self.open[-1].link:
                self.linked += len(data)


def article_lines(lines: list[Line]) -> list[Line]:
    """The lines between surge and dive."""
    total = sum(line.weight for line in lines)
    for marks in ({"article"}, {"article", "main"}):
        marked = [line for line in lines if line.marked in marks]
        if marked and 2 * sum(line.weight for line in marked) >= total:
            lines = [line._replace(weight=SURGE + line.weight) for line in marked]
            break
    weights = [0 if RIGHTS.search(line.text) and line.weight < SURGE else line.weight for line in lines]
    sums = [sum(weights[i:i + WINDOW]) for i in range(len(weights))]
    surge = max(1, min(SURGE, max(sums, default=0)))
    stretches, end = [], 0  # of lines in windows that reach the threshold
    for i in (i for i, size in enumerate(sums) if size >= surge):
        if not stretches or i > end:
            stretches.append([i, i])
        end = stretches[-1][1] = min(i + WINDOW, len(lines))
    sizes = [sum(weights[a:b]) for a, b in stretches]
    kept = []
    for (a, b), size in zip(stretches, sizes):
        while a < b and not weights[a]:
            a += 1
        while a < b and not weights[b - 1]:
            b -= 1
        if 4 * size >= max(sizes):
            kept += lines[a:b]
    return kept


def main_text(html: str | None) -> str:
    """The article's text, one line per block."""
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    return "\n".join(line.text for line in article_lines([line for line in parser.lines if parser.wrappers.issuperset(line.inside)]))


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of ``pages``.

    Null, empty or textless html gives an empty text. Very long pages are read whole, in time that grows
    with their length. Repeated rows are kept, other columns dropped.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            text = [main_text(html) for html in frame.html]
            yield pd.DataFrame({"page_id": frame.page_id, "url": frame.url, "text": text, "n_chars": [len(t) for t in text]})

    return pages.select("page_id", "url", F.col("html")).mapInPandas(run, "page_id long, url string, text string, n_chars long")


def html_extraction(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    return extract(read(spark, root, "pages"))
