"""URL filter: listed rules first, then the purity of path templates learned for each host."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.scratch import Scratch

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEVELS_IN_PLAN = 8
RESULTS = ("host", "path", "rule", "template", "purity", "verdict")


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host with all its subdomains, for paths that begin like this one."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the path, A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Text between the host and ``?``, ``#`` or the end; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def first_match(rules: list[Rule], value: str, host: Column, path: Column) -> Column:
    """``value`` of the longest rule that fits, NULL if none does."""
    ordered = sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    texts = [r.verdict if value == "verdict" else r.host + r.path for r in ordered]
    return F.coalesce(*[F.when(r.fits(host, path), F.lit(t)) for r, t in zip(ordered, texts)],
                      F.lit(None).cast("string"))


def filter_urls(pages: DataFrame, rules: list[Rule], url_col: str = "url", share: float = 0.01, least: int = 5,
                smoothing: float = 5.0, apart: float = 1.96, purity: float = 0.5) -> DataFrame:
    """Allow or block every URL, by the longest rule that fits or else by its path template.

    Each host has a tree of templates.  A segment of a path keeps its text if at
    least ``least`` pages and a ``share`` of those at its place in the tree have
    it, and is a wildcard otherwise; what lies deeper than any host has ``least``
    pages is one wildcard.  Pages that a rule decides are the labelled examples.  Branches
    of one node whose allowed shares don't differ significantly (``apart``
    standard errors) are pooled, and a template is blocked if less than
    ``purity`` of its labelled pages are allowed.  That share is smoothed with
    those of ever wider groups, so a template without labels goes by the closest
    group that has some: templates of any host with the same text, those of its
    host that are alike in form, its host, all that are alike in form, all pages.
    The form of a template is the shape that most of its paths have, each run of
    letters or digits taken as one sign.

    Adds ``host``, ``path``, ``rule`` (NULL if none fits), ``template``,
    ``purity`` and ``verdict``; input columns of these names are replaced.  A NULL
    URL or one without ``://`` has an empty host and path.  Without any labelled
    page everything else is allowed.
    """
    tables = Scratch(pages.sparkSession, "url_filter")
    url, key = F.col(url_col), ["host", "template"]
    rows = (pages.drop(*RESULTS).withColumn("host", host_of(url)).withColumn("path", path_of(url))
            .withColumn("rule", first_match(rules, "name", F.col("host"), F.col("path")))
            .withColumn("verdict", first_match(rules, "verdict", F.col("host"), F.col("path")))
            .withColumn("_parts", F.split(F.substring("path", 2, 2**31 - 1), "/")).withColumn("template", F.lit("")))
    lengths = rows.groupBy("host", F.size("_parts").alias("length")).count()
    reached = F.sum("count").over(Window.partitionBy("host").orderBy(F.desc("length")))
    depth = lengths.withColumn("reached", reached).where(F.col("reached") >= least).agg(F.max("length")).first()[0] or 0
    for level in range(depth):
        rows = rows.withColumn("_part", F.get("_parts", F.lit(level)))
        counts = rows.where("_part IS NOT NULL").groupBy(*key, "_part").count()
        totals = counts.groupBy(*key).agg(F.sum("count").alias("total"))
        fixed = tables.table(
            counts.where(F.col("count") >= least).join(totals, key).where(F.col("count") >= share * F.col("total"))
            .select(*key, "_part", F.col("_part").alias("_fixed")), f"level_{level}")
        step = F.concat(F.lit("/"), F.coalesce("_fixed", F.lit("*")))
        rows = (rows.join(fixed, [*key, "_part"], "left")
                .withColumn("template", F.concat("template", F.when(F.col("_part").isNull(), "").otherwise(step)))
                .drop("_part", "_fixed"))
        if level % LEVELS_IN_PLAN == LEVELS_IN_PLAN - 1:
            rows = tables.table(rows, f"rows_{level}")
    deeper = F.when(F.size("_parts") > depth, "/**").otherwise("")
    rows = rows.withColumn("template", F.concat("template", deeper)).drop("_parts")

    shape = F.xxhash64(F.regexp_replace(F.regexp_replace("path", r"\p{L}+", "a"), r"\p{N}+", "9"))
    shapes = rows.groupBy(*key, shape.alias("form")).agg(
        F.count("*").alias("pages"), F.count("verdict").alias("n"), F.count_if(F.col("verdict") == "allow").alias("good"))
    # A template of wildcards alone says no more than its form, so its text joins it to no other host.
    words = F.when(F.col("template").rlike("/[^/*]"), F.col("template")).otherwise(F.concat("host", "template"))
    found = tables.table(shapes.groupBy(*key).agg(
        F.max(F.struct("pages", "form"))["form"].alias("form"), F.sum("n").alias("n"), F.sum("good").alias("good"))
        .withColumn("words", words), "templates")
    n, good, rate = F.col("n"), F.col("good"), F.col("good") / F.col("n")
    all_n, all_good = found.agg(F.sum("n"), F.sum("good")).first()
    overall = all_good / all_n if all_n else 1.0
    usual = found.select(*key, "form", "words", F.lit(float(overall)).alias("usual"))
    for alike in (["form"], ["host"], ["host", "form"], ["words"], ["words", "form"]):
        group = found.groupBy(*alike).agg(F.sum("n").alias("_n"), F.sum("good").alias("_good"))
        usual = (usual.join(group, alike)
                 .withColumn("usual", (F.col("_good") + smoothing * F.col("usual")) / (F.col("_n") + smoothing))
                 .drop("_n", "_good"))

    branches = Window.partitionBy("host", "parent").orderBy("rate", "template")
    before_n, before = F.lag("n").over(branches), F.lag("rate").over(branches)
    pooled = (F.lag("good").over(branches) + good + 1) / (before_n + n + 2)
    differs = F.col("rate") - before > apart * F.sqrt(pooled * (1 - pooled) * (1 / before_n + 1 / n))
    group = ["host", "parent", "branch"]
    labelled = (found.where(n > 0).withColumn("parent", F.regexp_replace("template", "/[^/]*$", "")).withColumn("rate", rate)
                .withColumn("_differs", F.coalesce(differs, F.lit(False)).cast("int"))
                .withColumn("branch", F.sum("_differs").over(branches)))
    merged = labelled.groupBy(*group).agg(F.sum("n").alias("branch_n"), F.sum("good").alias("branch_good"))
    merged = labelled.join(merged, group).select(*key, "branch_n", "branch_good")
    smooth = ((F.coalesce("branch_good", F.lit(0)) + smoothing * F.col("usual"))
              / (F.coalesce("branch_n", F.lit(0)) + smoothing))
    judged = tables.table(usual.join(merged, key, "left")
                          .select(*key, smooth.alias("purity")), "judged")
    learned = F.when(F.col("purity") < purity, "block").otherwise("allow")
    return rows.join(judged, key, "left").withColumn("verdict", F.coalesce("verdict", learned))
