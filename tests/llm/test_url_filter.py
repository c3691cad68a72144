from urllib.parse import urlsplit

from tessera.llm import jobs
from tessera.llm.url_filter import Rule, filter_urls


def test_rules_and_parts_of_urls(spark, sf001):
    for r in jobs.judge_urls(spark, sf001).join(
            spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url"), "page_id").collect():
        parts = urlsplit(r.url)
        assert (r.host, r.path) == (parts.netloc.lower(), parts.path)
        fits = [(len(x.host + x.path), x) for x in jobs.URL_RULES
                if ("." + r.host).endswith("." + x.host) and r.path.startswith(x.path)]
        rule = max(fits, key=lambda f: f[0])[1] if fits else None
        assert r.rule == (rule and rule.host + rule.path) and r.verdict in ("allow", "block")
        assert rule is None or r.verdict == rule.verdict


def test_templates_learn_from_pages_with_rules(spark):
    rules = [Rule("block", "b.org", "/ads/x"), Rule("allow", "b.org", "/news/x")]
    urls = [f"http://{host}.b.org/{part}/{kind}{i}" for host in "ac" for part in ("ads", "news") for kind in "xy" for i in range(40)]
    urls += ["HTTP://A.B.ORG/ads/Y?q=/news", "no url", "", None, None, "ftp://b.org", "x://é.b.org/ads/" + "d/" * 50_000]
    rows = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    got = {r.page_id: r for r in filter_urls(rows, rules).collect()}
    assert len(got) == len(urls)
    for i, u in enumerate(urls[:320]):
        assert got[i].verdict == ("block" if "/ads/" in u else "allow"), u
        assert got[i].template == ("/ads/*" if "/ads/" in u else "/news/*")
    a = got[320]
    assert (a.host, a.path, a.rule, a.template, a.verdict) == ("a.b.org", "/ads/Y", None, "/ads/*", "block")
    assert all((got[i].host, got[i].path, got[i].rule) == ("", "", None) for i in range(321, 325))
    assert (got[325].host, got[325].path, got[326].host) == ("b.org", "", "é.b.org")
    assert filter_urls(rows.limit(0), rules).count() == 0
    assert {r.verdict for r in filter_urls(rows, []).collect()} == {"allow"}


def test_templates_without_labels_go_by_those_alike(spark):
    rules = [Rule("block", "a.org", "/de/"), Rule("allow", "a.org", "/fr/"), Rule("allow", "b.org", "/en/"),
             Rule("block", "b.org", "/es/"), Rule("block", "d.org", "/x/"), Rule("allow", "d.org", "/y/")]
    expected = {"a.org/en/{}": "allow", "a.org/es/{}": "block", "c.org/k/item-{}.html": "block", "c.org/m/{}/": "allow"}
    labelled = {"a.org/de/{}": 40, "a.org/fr/{}": 10, "b.org/en/{}": 20, "b.org/es/{}": 20, "d.org/x/item-{}.html": 20, "d.org/y/{}/": 20}
    urls = [(form, f"http://{form.format(i)}") for form, n in (labelled | dict.fromkeys(expected, 20)).items() for i in range(n)]
    got = filter_urls(spark.createDataFrame(urls, "form string, url string"), rules).where("rule IS NULL")
    assert {(r.form, r.verdict) for r in got.collect()} == set(expected.items())


def test_branches_differ_at_any_depth(spark):
    rules = [Rule("block", "a.org", "/s" * 10 + "/ads/x"), Rule("allow", "a.org", "/s" * 10 + "/news/x")]
    urls = [(part, f"http://a.org{'/s' * 10}/{part}/{kind}{i}") for part in ("ads", "news") for kind in "xy" for i in range(20)]
    got = filter_urls(spark.createDataFrame(urls, "part string, url string"), rules).collect()
    assert {(r.part, r.verdict, r.template) for r in got} == {("ads", "block", "/s" * 10 + "/ads/*"), ("news", "allow", "/s" * 10 + "/news/*")}
