"""Stored web-page jobs: page titles and one Markdown digest per site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.html import element_text, visible_text
from tessera.operators.elements import Selector, Step, select_elements
from tessera.operators.importance import node_scores
from tessera.operators.pages import crawl_scope, extract_matches
from tessera.sources.tables import read_table

DEFAULT_TITLE = "Untitled page"
SITE = r"^([a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]+)"
ELEMENTS = [
    Selector("nav_href", (Step("nav"), Step("a")), "href"),
    Selector("ad", (Step(css_class="ad"),)),
    Selector("heading", (Step("h1"),)),
    Selector("tournament", (Step(id="soccer_livescore"), Step(css_class="nation"), Step("a"))),
]


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pages")


def page_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded, space-normalised text of each page's first title element."""
    return pages(spark, tables_dir).select("page_id", element_text(F.col("html")).alias("title"))


def site_digest(spark: SparkSession, tables_dir: str,
                default_title: str = DEFAULT_TITLE) -> DataFrame:
    """One Markdown text per site (scheme and host): a ``## title`` section with
    the page URL and text for every non-blank page, in URL order."""
    df = pages(spark, tables_dir).select(
        F.regexp_extract("url", SITE, 1).alias("site"), "url",
        F.coalesce(F.nullif(element_text(F.col("html")), F.lit("")), F.lit(default_title))
        .alias("title"),
        visible_text(F.col("html")).alias("text"))
    sections = (df.where(F.length("text") > 0)
                .select("site", "url", F.format_string("## %s\n\n%s\n\n%s\n", "title", "url", "text")
                        .alias("section")))
    return (sections.groupBy("site")
            .agg(F.count(F.lit(1)).alias("pages"),
                 F.sort_array(F.collect_list(F.struct("url", "section"))).alias("_s"))
            .select("site", "pages",
                    F.array_join(F.transform("_s", lambda x: x["section"]), "\n").alias("digest")))


def page_elements(spark: SparkSession, tables_dir: str, selectors: list[Selector] = ELEMENTS) -> DataFrame:
    """Texts and attribute values that named selectors give on all stored pages."""
    found = [select_elements(read_table(spark, tables_dir, table), selectors).withColumn("source_table", F.lit(table))
             for table in ("pages", "score_pages")]
    return found[0].unionByName(found[1]).select("source_table", "page_id", "selector", "position", "value")


def score_page_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches of all score pages under their tournaments."""
    return extract_matches(read_table(spark, tables_dir, "score_pages"))


def linked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pages under each crawl's seed and at most two links away from it."""
    table = read_table(spark, tables_dir, "page_links")
    links = table.select(F.col("url").alias("src_url"), F.explode("links").alias("dst_url")).distinct()
    seeds = table.where("is_seed").select(F.col("page_id").alias("seed_id"), F.col("url").alias("seed_url"))
    return crawl_scope(table, links, seeds)


def page_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of each crawled page by the pages that link to it; the scores add up to 1."""
    table = read_table(spark, tables_dir, "page_links")
    links = table.select(F.col("url").alias("src"), F.explode("links").alias("dst"))
    return node_scores(table.select(F.col("url").alias("node")), links).withColumnRenamed("node", "url")
