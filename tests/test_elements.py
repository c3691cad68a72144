from tessera.functions.html import element_text
from tessera.operators.elements import Selector, Step, select_elements
from tessera.plans import pages

PAGE = """<!-- <h1>no</h1> --><NAV><ul><A HREF='/a>b?x=1&amp;y'>one</a><a>two</a></ul></nav><a href="/out">three</a>
<script>var t = "<h1>no</h1>";</script><div class="x ad">Big <b>s&eacute;l</b><br>l <i class="ad">in</i></div><div class="Ad">no</div>
<div id="soccer_livescore"><td class=nation><a>Cup</a></td><a>no</a></div><td class="nation"><a>no</a></td><h1></h1>"""


def test_selectors_on_one_page(spark):
    rows = spark.createDataFrame([(1, PAGE), (2, None), (3, "")], "page_id long, html string")
    got = sorted(tuple(r)[1:] for r in select_elements(rows, pages.ELEMENTS).collect())
    assert got == [("ad", 1, "Big séll in"), ("ad", 2, "in"), ("heading", 1, ""), ("nav_href", 1, "/a>b?x=1&y"),
                   ("nav_href", 2, None), ("tournament", 1, "Cup")]


def test_stored_pages(spark, sf001):
    got = pages.page_elements(spark, sf001)
    assert {(r.source_table, r.selector) for r in got.select("source_table", "selector").distinct().collect()} >= {
        ("pages", "nav_href"), ("pages", "ad"), ("pages", "heading"), ("score_pages", "tournament")}
    assert got.count() == got.select("source_table", "page_id", "selector", "position").distinct().count()
    matches = pages.score_page_matches(spark, sf001)
    named = {r.value.strip() for r in got.where("selector = 'tournament'").collect()}
    assert matches.count() and {r.tournament for r in matches.collect()} <= named | {None}
    near = pages.linked_pages(spark, sf001).collect()
    assert near and max(r.depth for r in near) == 2 and max(r["rank"] for r in near) <= 20


def test_title_with_a_bracket_in_an_attribute(spark):
    rows = spark.createDataFrame([("<title data-x='a>b' y=\"c>d\">T</title>",), ("<titles>x</titles><title>U</title>",)], "html string")
    assert [r[0] for r in rows.select(element_text(rows.html)).collect()] == ["T", "U"]


def test_one_selector_inside_itself(spark):
    rows = spark.createDataFrame([(1, "<p>a<p>b</p></p>")], "page_id long, html string")
    found = select_elements(rows, [Selector("p", (Step("p"),))]).collect()
    assert [r.value for r in found] == ["ab", "b"]
