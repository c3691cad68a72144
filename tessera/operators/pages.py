"""Stored web pages: table-row extraction, score pages grouped under their
headers, outgoing links and crawl scopes."""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROW_SCHEMA = ("page_id long, pos int, kind string, tournament string, time string, "
              "state string, team_1_name string, team_1_score string, team_2_name string, "
              "team_2_score string")


class _RowCollector(HTMLParser):
    """Collects, per ``<tr>``, its classes and for every text run and start tag
    the classes and tag names of its ancestors inside the row."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows, self.stack, self.row = [], [], None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        classes = set((a.get("class") or "").split())
        if tag == "tr":
            self.row = {"classes": classes, "texts": [], "tags": []}
            self.stack = []
            self.rows.append(self.row)
        elif self.row is not None:
            self.stack.append((tag, classes))
            self.row["tags"].append((self._context(), tag, classes, a))

    def handle_endtag(self, tag):
        if tag == "tr":
            self.row, self.stack = None, []
        elif self.row is not None:
            for i in range(len(self.stack) - 1, -1, -1):
                if self.stack[i][0] == tag:
                    del self.stack[i:]
                    break

    def handle_data(self, data):
        if self.row is not None and data.strip():
            self.row["texts"].append((self._context(), {t for t, _ in self.stack}, data.strip()))

    def _context(self):
        out = set()
        for _, classes in self.stack:
            out |= classes
        return out


def _first_text(row, cls, tag, row_cls=None):
    for classes, tags, text in row["texts"]:
        if cls in classes | (row["classes"] if row_cls else set()) and tag in tags:
            return text
    return None


def _first_attr(row, cls, tag, attr):
    for classes, t, _, attrs in row["tags"]:
        if t == tag and cls in classes and attr in attrs:
            return attrs[attr]
    return None


def _score_rows(batches):
    for pdf in batches:
        out = []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            parser = _RowCollector()
            parser.feed(html or "")
            parser.close()
            for pos, row in enumerate(parser.rows):
                if "tournament" in row["classes"]:
                    out.append((page_id, pos, "header", _first_text(row, "nation", "a"),
                                None, None, None, None, None, None))
                elif "match" in row["classes"]:
                    score = _first_text(row, "col-score", "strong")
                    parts = score.split(":") if score is not None else []
                    s1 = parts[0] if len(parts) > 0 else None
                    s2 = parts[1] if len(parts) > 1 else None
                    out.append((page_id, pos, "match", None,
                                _first_attr(row, "col-time", "time", "datetime"),
                                _first_text(row, "col-state", "span"),
                                _first_text(row, "col-home", "a"), s1,
                                _first_text(row, "col-guest", "a"), s2))
        yield pd.DataFrame(out, columns=[c.split()[0] for c in ROW_SCHEMA.split(", ")])


def score_rows(pages: DataFrame) -> DataFrame:
    """Header (``tournament``) and ``match`` table rows of each page, numbered in
    page order; a page is parsed inside one task by the standard HTML parser."""
    return pages.select("page_id", "html").mapInPandas(_score_rows, ROW_SCHEMA)


def group_under_headers(rows: DataFrame, page: str = "page_id", pos: str = "pos") -> DataFrame:
    """Give every match row the closest header above it on its page (NULL
    before the first header); the window runs over one page's rows."""
    w = Window.partitionBy(page).orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    header = F.when(F.col("kind") == "header", F.struct(F.col(pos).alias("hp"),
                                                        F.col("tournament").alias("name")))
    tagged = rows.withColumn("_h", F.last(header, ignorenulls=True).over(w))
    return (tagged.where(F.col("kind") == "match")
            .withColumn("tournament", F.col("_h.name"))
            .withColumn("header_pos", F.col("_h.hp")).drop("_h", "kind"))


def extract_matches(pages: DataFrame) -> DataFrame:
    """Match rows of score pages under their tournament headers; a score
    ``a:b`` is split, a missing score gives two NULLs."""
    return group_under_headers(score_rows(pages)).select(
        "page_id", "pos", "tournament", "time", "state", "team_1_name", "team_1_score",
        "team_2_name", "team_2_score")


def nest_matches(pages: DataFrame) -> DataFrame:
    """One row per (page, tournament header) with its matches in page order;
    headers without matches keep an empty list."""
    rows = score_rows(pages)
    matches = group_under_headers(rows)
    headers = rows.where(F.col("kind") == "header").select(
        "page_id", F.col("pos").alias("header_pos"), F.col("tournament"))
    nested = matches.groupBy("page_id", "header_pos").agg(F.sort_array(F.collect_list(F.struct(
        "pos", "time", "state", "team_1_name", "team_1_score", "team_2_name",
        "team_2_score"))).alias("matches"))
    return (headers.join(nested, ["page_id", "header_pos"], "left")
            .withColumn("matches", F.coalesce(F.col("matches"),
                                              F.array().cast(nested.schema["matches"].dataType))))


HREF = r"""(?i)<a\s[^>]*?href\s*=\s*["']([^"'#]+)"""
ORIGIN = r"^([a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]+)"


def extract_links(pages: DataFrame) -> DataFrame:
    """``(src_url, dst_url)`` for every anchor, resolved against the page:
    absolute URLs as they are, ``/path`` against the page origin, other
    relative paths against the page's folder."""
    hrefs = pages.select(F.col("url").alias("src_url"),
                         F.explode(F.regexp_extract_all("html", F.lit(HREF), 1)).alias("href"))
    origin = F.regexp_extract("src_url", ORIGIN, 1)
    folder = F.regexp_replace(F.regexp_replace("src_url", r"[?#].*$", ""), r"/[^/]*$", "/")
    dst = (F.when(F.col("href").rlike(r"^[a-zA-Z][a-zA-Z0-9+.-]*://"), F.col("href"))
           .when(F.col("href").startswith("/"), F.concat(origin, F.col("href")))
           .otherwise(F.concat(folder, F.col("href"))))
    return hrefs.select("src_url", dst.alias("dst_url")).distinct()


def crawl_scope(pages: DataFrame, links: DataFrame, seeds: DataFrame, depth: int = 2,
                max_pages: int = 20) -> DataFrame:
    """Stored pages under each seed's URL prefix and within ``depth`` links of
    the seed, at most ``max_pages`` per seed by (depth, url).

    Each hop is one join of the frontier with the link table; only URLs under
    the seed prefix stay in the frontier, and the smallest depth per URL wins.
    """
    reach = seeds.select("seed_id", F.col("seed_url").alias("url"), F.lit(0).alias("depth"))
    frontier = reach
    for d in range(1, depth + 1):
        step = (frontier.join(links.withColumnRenamed("src_url", "url"), "url")
                .select("seed_id", F.col("dst_url").alias("url"))
                .join(seeds, "seed_id")
                .where(F.col("url").startswith(F.col("seed_url")))
                .select("seed_id", "url", F.lit(d).alias("depth")).distinct())
        reach = reach.unionByName(step)
        frontier = step
    best = reach.groupBy("seed_id", "url").agg(F.min("depth").alias("depth"))
    stored = best.join(pages.select("page_id", "url"), "url")
    w = Window.partitionBy("seed_id").orderBy("depth", "url")
    return (stored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= max_pages)
            .select("seed_id", "rank", "depth", "url", "page_id"))
