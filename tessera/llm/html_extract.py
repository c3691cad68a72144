"""The main text of web pages, found by how much text their lines have for each tag."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Elements that begin and end a line.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
figure footer form frameset h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table tbody
tfoot thead tr ul""".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are no part of an article.
ASIDE = frozenset("""aside audio button canvas datalist dialog footer form head iframe map menu nav noframes noscript object
script search select style svg template textarea video""".split())
# Words in class names, ids and roles of such elements.
ASIDE_WORDS = frozenset("""ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices
popup promo promoted promotion related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar""".split())
DENIED = ("no", "has", "with", "without")
ARTICLES = ("article", "main")
SMOOTHING = 1.0


class Element(NamedTuple):
    tag: str
    aside: bool
    article: int


class Line(NamedTuple):
    text: str
    tags: int
    article: int


class PageLines(HTMLParser):
    """Collects the lines of a page while its markup is read; what stands beside an article is left out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open = [Element("", False, 0)]
        self.counts: Counter[str] = Counter()  # of open elements by tag
        self.text: list[str] = []
        self.tags = self.articles = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append(Line(text, self.tags, self.open[-1].article))
            self.tags = 0
        self.text.clear()

    def close_elements(self, start: int) -> None:
        self.counts.subtract(element.tag for element in self.open[start:])
        del self.open[start:]

    def is_aside(self, tag: str, attrs: list[tuple[str, str | None]], article: int) -> bool:
        if tag in ASIDE or (tag == "header" and not article):
            return True
        if tag in ("html", "body", "main") or (tag == "article" and not article):
            return False
        names = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value).lower().split()
        words = [re.split("[^a-z0-9]+", name) for name in names]
        return any(not ASIDE_WORDS.isdisjoint(w) or (w[-1] == "header" and not article) for w in words if w[0] not in DENIED)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        block = tag in BLOCKS
        if block:
            self.end_line()
            while self.open[-1].tag == "p" or self.open[-1].tag == tag == "li":  # their end tags are often missing
                self.close_elements(-1)
        parent = self.open[-1]
        aside = parent.aside or self.is_aside(tag, attrs, parent.article)
        self.tags += not aside
        if tag in ("br", "td", "th") and not aside:
            self.text.append(" ")
        if tag not in VOID and (block or aside):
            article = parent.article
            if tag in ARTICLES and not aside and (tag == "article" or not article):
                self.articles += 1
                article = self.articles
            self.open.append(Element(tag, aside, article))
            self.counts[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash ends no element in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += not self.open[-1].aside
        if self.counts[tag]:
            self.close_elements(next(i for i in range(-1, -len(self.open), -1) if self.open[i].tag == tag))

    def handle_data(self, data: str) -> None:
        if not self.open[-1].aside:
            self.text.append(data)


def content_lines(lines: list[Line]) -> np.ndarray:
    """Which lines are main text.

    Their characters for each tag are smoothed over the neighbours; lines at or
    above one standard deviation form regions.  If an article element holds most
    of these, all of it is taken; otherwise the regions are, with the lines between
    two of them that are shorter than both.
    """
    sizes = np.array([len(line.text) for line in lines])
    ratios = sizes / np.maximum([line.tags for line in lines], 1)
    weights = np.exp(-0.5 * (np.arange(-3, 4) / SMOOTHING) ** 2)
    smooth = np.convolve(ratios, weights)[3:-3] / np.convolve(np.ones(len(lines)), weights)[3:-3]
    least = smooth.std()
    chosen = (smooth >= least) & (ratios >= least / 10)  # a menu beside a long text is no part of it

    articles = np.array([line.article for line in lines])
    held = np.bincount(articles, weights=sizes * chosen)
    largest = held[1:].argmax() + 1 if len(held) > 1 else 0
    if largest and held[largest] >= held[0]:
        return articles == largest
    edges = np.flatnonzero(np.diff(np.concatenate(([False], chosen, [False]))))
    regions = list(zip(edges[::2], edges[1::2]))
    for (a, b), (c, d) in zip(regions, regions[1:]):
        if sizes[b:c].sum() < min(sizes[a:b].sum(), sizes[c:d].sum()):
            chosen[b:c] = True
    return chosen


def main_text(html: str | None) -> str:
    page = PageLines()
    page.feed((html or "").replace("<![", "<!"))  # CDATA sections are comments in HTML
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    return "\n".join(line.text for line, chosen in zip(page.lines, content_lines(page.lines)) if chosen)


@pandas_udf(StringType())
def main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add the main text of each page: the article without menus, headers, footers, sidebars, adverts, forms and comments.

    ``text`` has a line for each block of the page that is part of the article,
    with character references decoded and white space made single spaces, and
    ``n_chars`` its length.  It is empty for NULL, empty and textless pages.  Rows
    are handled one by one: repeated ones give the same text, and no rows give no
    rows.  Input columns named ``text`` and ``n_chars`` are replaced.
    """
    return pages.withColumn("text", main_texts(html_col)).withColumn("n_chars", F.length("text").cast("long"))
