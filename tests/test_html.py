import html
import random
from html.entities import html5

from pyspark.sql import functions as F

from tessera.functions.html import unescape, visible_text


def test_references_are_decoded_as_in_python(spark):
    rng = random.Random(5)
    names = [n.rstrip(";") for n in html5]
    numbers = [0, 9, 13, 31, 128, 129, 159, 160, 233, 0xD800, 0xFDD0, 0xFFFF, 0x1F600, 0x10FFFF, 0x110000, 10**12]
    parts = [f"&{n};" for n in html5 if n.endswith(";")] + [f"&{rng.choice(names)}{rng.choice(['', ';', 'x', ' ', '&'])}" for _ in range(600)]
    parts += [f"&#{x}{end}" for n in numbers for x in (n, f"00{n}", f"x{n:x}", f"X0{n:X}") for end in (";", "", "z")]
    parts += ["&", "&;", "&#;", "&#x;", "&&amp;", "&amp;lt;", "é&notit;", "&unknown;", "\U0001f600&gt", ""]
    rng.shuffle(parts)
    texts = [None, "", "plain", *parts, *("-".join(parts[i:i + 9]) for i in range(0, len(parts), 9))]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", unescape(F.col("text")).alias("text")).collect()
    assert {r.id: r.text for r in rows} == {i: t and html.unescape(t) for i, t in enumerate(texts)}


def test_pages_are_not_sent_to_python(spark):
    page = spark.range(1).select(visible_text(F.lit("<p>a &amp; b</p>").substr(F.lit(1), F.col("id").cast("int") + 99)).alias("text"))
    assert page.first().text == "a & b"
    assert "Python" not in page._jdf.queryExecution().executedPlan().toString()
