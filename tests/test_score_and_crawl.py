from tessera.operators import pages as P

# Made-up score page for the test.
SCORE_PAGE = """<table>
<tr class="match"><td class="col-time"><time datetime="09:00">9</time></td>
  <td class="col-home"><a>Early</a></td><td class="col-score"><strong>1:0</strong></td>
  <td class="col-guest"><a>Bird</a></td></tr>
<tr class="tournament"><td class="nation"><a>Cup &amp; Co</a></td></tr>
<tr class="match"><td class="col-time"><time datetime="2026-03-01T18:00">18</time></td>
  <td class="col-state"><span>FT</span></td><td class="col-home"><a>Reds</a></td>
  <td class="col-score"><strong>2:3</strong></td><td class="col-guest"><a>Blues</a></td></tr>
<tr class="match"><td class="col-home"><a>Greens</a></td><td class="col-guest"><a>Golds</a></td></tr>
<tr class="tournament"><td class="nation"><a>League</a></td></tr>
</table>"""


def test_matches_under_headers(spark):
    df = spark.createDataFrame([(1, SCORE_PAGE)], "page_id long, html string")
    got = [tuple(r)[2:] for r in P.extract_matches(df).orderBy("pos").collect()]
    assert got == [(None, "09:00", None, "Early", "1", "Bird", "0"),
                   ("Cup & Co", "2026-03-01T18:00", "FT", "Reds", "2", "Blues", "3"),
                   ("Cup & Co", None, None, "Greens", None, "Golds", None)]
    nested = {r["tournament"]: len(r["matches"]) for r in P.nest_matches(df).collect()}
    assert nested == {"Cup & Co": 2, "League": 0}


def test_crawl_scope(spark):
    pages = spark.createDataFrame(
        [(1, "http://s.test/a/"), (2, "http://s.test/a/x"), (3, "http://s.test/a/y"),
         (4, "http://s.test/b/z"), (5, "http://s.test/a/deep")], "page_id long, url string")
    html = spark.createDataFrame(
        [("http://s.test/a/", '<a href="x">x</a><a href="/b/z">z</a>'),
         ("http://s.test/a/x", '<a class=k href="http://s.test/a/y">y</a>'),
         ("http://s.test/a/y", '<a href="deep">d</a>')], "url string, html string")
    links = P.extract_links(html)
    assert {tuple(r) for r in links.collect()} == {
        ("http://s.test/a/", "http://s.test/a/x"), ("http://s.test/a/", "http://s.test/b/z"),
        ("http://s.test/a/x", "http://s.test/a/y"), ("http://s.test/a/y", "http://s.test/a/deep")}
    seeds = spark.createDataFrame([(9, "http://s.test/a/")], "seed_id long, seed_url string")
    got = [tuple(r) for r in P.crawl_scope(pages, links, seeds).orderBy("rank").collect()]
    assert got == [(9, 1, 0, "http://s.test/a/", 1), (9, 2, 1, "http://s.test/a/x", 2),
                   (9, 3, 2, "http://s.test/a/y", 3)]
    capped = P.crawl_scope(pages, links, seeds, max_pages=2).count()
    assert capped == 2
