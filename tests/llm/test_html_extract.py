import re
from html import unescape

from tessera.llm import jobs
from tessera.llm.html_extract import extract_text, main_text

LONG = "Some words of the story that go on for a while, as stories do, and then end."


def test_article_without_its_surroundings():
    # Made-up page for the test.
    page = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t = "<p>No</p>";</script></head>
        <body class="has-sidebar"><header><h1>No site</h1></header><nav><ul><li><a href=/>No<li><a href=/x>No</a></ul></nav>
        <div class="cookie-notice">No. {LONG}</div><div id=left_ads>No {LONG}</div><!-- No <p>No</p> --><![CDATA[ No ]]>
        <article class="post"><header><h1>Fish &amp; chips</h1></header><p>{LONG}<br>Caf&eacute;&nbsp;&#8364;5 &lt;b&gt; <p>A<b>B</b>
        C<script>No()</script>D<form><label>No</label><input value=No></form><ul><li>one<li>two</ul><aside>No</aside>
        <table><tr><td>x<td>y</table><pre>  a\n\n b</pre>{LONG}<div class="share">No</div><footer>No</footer></article>
        <section id="comments"><article><p>No. {LONG}</article></section><footer>&copy; No {LONG}</footer>"""
    assert main_text(page).split("\n") == ["Fish & chips", f"{LONG} Café €5 <b>", "AB CD", "one", "two", "x y", "a b", LONG]


def test_text_to_tag_ratio_finds_the_text_without_any_named_elements():
    # Made-up page for the test.
    menu = "".join(f"<div><span><a href=/{i}><i>Link {i}</i></a></span></div>" for i in range(12))
    text = f"<div>Title of it</div><div>{LONG * 3}</div><div>Short.</div><div>{LONG * 3}</div>"
    assert main_text(menu + text + menu).split("\n")[-3:] == [LONG * 3, "Short.", LONG * 3]
    assert "Link 3" not in main_text(menu + text + menu)


def test_odd_pages(spark):
    pages = [None, "", "plain", "<p>", "</div></p>x<", "<article><p>a</article><article><p>bc</article>", "<" * 50_000, "<b>" * 50_000 + "y",
             "<div>" * 20_000 + "</section>" * 20_000 + "z", "<p>" + LONG * 50_000, "<![x[ y ]]>w", "&#0;&bogus;&#xD800;"]
    table = spark.createDataFrame([(i, p, "t", 0) for i, p in enumerate(pages)], "page_id long, html string, text string, n_chars int")
    got = [(r.text, r.n_chars) for r in extract_text(table).orderBy("page_id").collect()]
    assert [t for t, _ in got[:6]] == ["", "", "plain", "", "x<", "bc"] and [t for t, _ in got[7:11]] == ["y", "z", LONG * 50_000, "w"]
    assert all(n == len(t) for t, n in got)
    assert extract_text(table.limit(0)).count() == 0


def test_stored_pages(spark, sf001):
    html = {r.page_id: r.html or "" for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    for r in jobs.extract_pages(spark, sf001).collect():
        article = re.search("(?s)<article>(.*)</article>", html[r.page_id])
        blocks = re.split("</?(?:p|h1)>", article[1]) if article else []
        texts = [" ".join(unescape(re.sub("<[^>]*>", " ", b)).split()) for b in blocks]
        assert r.text.split("\n") == [t for t in texts if t]
