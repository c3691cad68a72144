"""Texts and attribute values of page elements, chosen by tag, class and id."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

# Elements without content, which have no end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


@dataclass(frozen=True)
class Step:
    """What an element must be; parts left out don't matter."""

    tag: str | None = None
    css_class: str | None = None
    id: str | None = None

    def fits(self, tag: str, attrs: dict[str, str | None]) -> bool:
        return (self.tag in (None, tag) and self.id in (None, attrs.get("id"))
                and (self.css_class is None or self.css_class in (attrs.get("class") or "").split()))


@dataclass(frozen=True)
class Selector:
    """Elements that fit the last step, inside ones that fit the others in turn.

    Gives their text, or the value of ``attribute``.
    """

    name: str
    steps: tuple[Step, ...]
    attribute: str | None = None


@dataclass
class Elements(HTMLParser):
    """Collects what the selectors give on one page, in page order."""

    selectors: list[Selector]
    found: list[tuple[str, list[str | None]]] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, list[int], list[list[str]]]] = []  # tag, steps passed, texts to add to

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        values: dict[str, str | None] = {}
        for name, value in attrs:
            values.setdefault(name, value or "")  # the first of equal names counts
        passed = self.open[-1][1] if self.open else [0] * len(self.selectors)
        reached, texts = list(passed), []
        for i, selector in enumerate(self.selectors):
            last = len(selector.steps) - 1
            if passed[i] == last and selector.steps[last].fits(tag, values):
                value = [] if selector.attribute is None else [values.get(selector.attribute)]
                self.found.append((selector.name, value))
                if selector.attribute is None:
                    texts.append(value)
            elif passed[i] < last and selector.steps[passed[i]].fits(tag, values):
                reached[i] += 1
        if tag not in VOID:
            self.open.append((tag, reached, texts))

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] not in ("script", "style"):
            for _, _, texts in self.open:
                for text in texts:
                    text.append(data)


def select_elements(pages: DataFrame, selectors: list[Selector], page: str = "page_id", html: str = "html") -> DataFrame:
    """``(page, selector, position, value)`` for every element that a selector gives.

    ``position`` counts a selector's elements on a page from 1.  Each page is
    parsed on its own; a NULL page gives no row.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for number, text in zip(frame[page], frame[html]):
                parser = Elements(selectors)
                parser.feed(text)
                parser.close()
                seen: dict[str, int] = {}
                for name, value in parser.found:
                    seen[name] = seen.get(name, 0) + 1
                    missing = value == [None]
                    rows.append((number, name, seen[name], None if missing else "".join(value)))
            yield pd.DataFrame(rows, columns=[page, "selector", "position", "value"])

    rows = pages.select(page, html).dropna(subset=[html])
    return rows.mapInPandas(run, f"{page} bigint, selector string, position int, value string")
