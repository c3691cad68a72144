import html
import re

import pyarrow.parquet as pq

from tessera.plans import pages as P

TITLE = re.compile(r"<title(?:\s[^>]*)?>(.*?)</title\s*>", re.I | re.S)


def expected_title(doc):
    if doc is None:
        return None
    m = TITLE.search(doc)
    if not m:
        return None
    return " ".join(html.unescape(m.group(1)).split()) if m.group(1).strip() else ""


def test_titles_match_brute_force(spark, sf001):
    got = {r["page_id"]: r["title"] for r in P.page_titles(spark, sf001).collect()}
    table = pq.read_table(f"{sf001}/pages.parquet").to_pydict()
    want = {i: expected_title(h) for i, h in zip(table["page_id"], table["html"])}
    assert got == want


def test_title_odd_rows(spark, tmp_path):
    rows = [(1, "<html><TITLE lang='x'>  A &amp; B&#233;\n\t C </TITLE></html>"),
            (2, "<html><title>never closed"),
            (3, "<html><body>no title</body></html>"),
            (4, "<title></title>"),
            (5, None),
            (6, "<titles>x</titles><title>real</title >")]
    df = spark.createDataFrame([(i, f"http://s.test/{i}", h) for i, h in rows],
                               "page_id long, url string, html string")
    df.write.parquet(str(tmp_path / "pages.parquet"))
    got = {r["page_id"]: r["title"] for r in P.page_titles(spark, str(tmp_path)).collect()}
    assert got == {1: "A & Bé C", 2: None, 3: None, 4: "", 5: None, 6: "real"}


def test_site_digest_is_made_of_all_pages(spark, tmp_path):
    rows = [("http://b.test/2", "<title>Two</title><p>x &amp;  y</p><script>no</script>"), ("http://b.test/1", "<p>one</p>"),
            ("https://b.test/3", "<title> </title><!-- no --><b>t</b>hree"), ("http://b.test/4", "<style>p{}</style> "),
            ("http://b.test/5", None)]
    spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(rows)], "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet"))
    got = {r.site: (r.pages, r.digest) for r in P.site_digest(spark, str(tmp_path)).collect()}
    assert got == {
        "http://b.test": (2, "## Untitled page\n\nhttp://b.test/1\n\none\n\n## Two\n\nhttp://b.test/2\n\nTwo x & y\n"),
        "https://b.test": (1, "## Untitled page\n\nhttps://b.test/3\n\nt hree\n")}
