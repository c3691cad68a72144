import random

from pyspark.sql import functions as F

import corpus_pipeline
from tessera.sources.tables import read_table


def stages(spark, folder):
    docs, out = read_table(spark, folder, "documents"), []
    for name, stage in corpus_pipeline.STAGES:
        docs = spark.createDataFrame(stage(spark, docs, folder).toArrow())
        out.append((name, docs))
    return out


def test_stages_keep_the_columns_and_clean_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    before, found = {r.doc_id for r in docs.collect()}, dict(stages(spark, sf001))
    for name in list(found)[:-1]:
        assert found[name].columns == docs.columns
        ids = [r.doc_id for r in found[name].select("doc_id").collect()]
        assert len(ids) == len(set(ids)) and set(ids) <= before
        before = set(ids)
    assert found["language_id"].count() == docs.count()
    packed = {r.doc_id for r in found["packing"].collect()}
    assert packed == before and 0.5 * docs.count() < len(packed) < docs.count()


def test_run_and_odd_rows(spark, odd):
    packed = corpus_pipeline.run(spark, odd)
    assert packed.count() and packed.columns[0] == "doc_id"


def test_rows_count_by_themselves_whatever_their_ids(spark):
    # Made-up documents for the test: repeated rows, missing ids and ids that several texts share.
    rng = random.Random(5)
    a, b, c, d, e, f, g, h, i, j, k = (" ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(40)) for _ in range(11))
    rows = [(1, a), (1, a), (None, b), (None, b), (2, c), (3, c), (3, d), (None, e), (None, e.title()), (4, f), (4, f.title()),
            (5, g + " 5 " + h), (5, g + " 6 " + i), (None, j + " 7 " + k), (None, j + " 8 " + k[::-1])]
    docs = spark.createDataFrame([(n, t, "en", "x", len(t)) for n, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    found = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = spark.createDataFrame(stage(spark, docs, "").toArrow())
        found[name] = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(found["exact_dedup"], key=str) == sorted(set(rows) - {(3, c)}, key=str)
    near = [(n, t.lower()) for n, t in found["near_dedup"]]
    assert sorted(near, key=str) == sorted({(n, t.lower()) for n, t in rows} - {(3, c)}, key=str)
    texts = [t for _, t in found["repeated_passages"]]
    assert len(texts) == len(near) and all(sum(part in t for t in texts) == 1 for part in (a, b, c, d, g, h[1:], i[1:], j))


def test_texts_stay_without_any_known_language(spark):
    rows = [(1, "some words"), (2, "12 34"), (3, None), (4, "\u00e9"), (5, "")]
    docs = spark.createDataFrame([(*r, None) for r in rows], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 4}


def test_cuts_take_whole_characters_and_no_others(spark):
    # Made-up texts for the test; the passage ends within the last character, whose first byte both texts share.
    passage = "".join(random.Random(9).choices("abcdefghijklmnop", k=60))
    rows = [(1, f"\ufffd one {passage}\u00e9"), (2, f"\ufffd two\n{passage}\u00e8 \ufffd"), (3, "clean \ufffd")]
    docs = spark.createDataFrame([(n, t, len(t)) for n, t in rows], "doc_id long, text string, n_chars long")
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert got == {1: rows[0][1], 2: "\ufffd two\n \ufffd", 3: rows[2][1]}


def test_other_columns_stay_as_they_are(spark, sf001):
    own = {"score": "7", "lang_pred": "mine", "kept": "yes", "n_removed": "3", "ids": "4", "place": "5"}
    docs = read_table(spark, sf001, "documents").limit(60).withColumns({c: F.lit(v) for c, v in own.items()})
    for name, stage in corpus_pipeline.STAGES[:4]:
        found = spark.createDataFrame(stage(spark, docs, sf001).toArrow())
        assert found.columns == docs.columns and found.count() > 20, name
        assert found.select(*own).distinct().collect() == [tuple(own.values())], name


def test_languages_are_filled_in_and_can_be_dropped(spark, sf001):
    docs = read_table(spark, sf001, "documents").select("doc_id", "text", "lang").where("length(text) > 300")
    some = docs.where("doc_id % 7 = 0")
    hidden = docs.withColumn("lang", F.when(F.col("doc_id") % 7 != 0, F.col("lang")))
    got = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, hidden, "").collect()}
    want = {r.doc_id: r.lang for r in some.collect()}
    assert sum(got[i] == lang for i, lang in want.items()) > 0.9 * len(want)
    left = corpus_pipeline.keep_known_languages(spark, docs, "", unwanted=("de", "fr"))
    assert {r.lang for r in left.groupBy("lang").count().where("count > 10").collect()} == {"en", "es"}


def test_no_rows_and_a_very_long_text(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    long = " ".join("".join(random.Random(i).choices("abcdefgh", k=7)) for i in range(200_000))
    for rows, left in (([], 0), ([(1, long, "en", "x", len(long)), (2, None, None, None, None)], 1)):
        docs = spark.createDataFrame(rows, schema)
        for _, stage in corpus_pipeline.STAGES[:4]:
            docs = spark.createDataFrame(stage(spark, docs, "").toArrow(), schema)
        assert docs.count() == left
        packed = corpus_pipeline.plan_sequences(spark, docs, "")
        assert (packed.agg(F.sum("length")).first()[0] or 0) >= 200_000 * left
