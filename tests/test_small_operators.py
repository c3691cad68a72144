"""Direct checks of small operators against hand-built rows."""

from pyspark.sql import functions as F

from tessera.operators import aggregates, extract, joins, load, messages
from tessera.sources.items import parquet_to_items, read_items, rows_to_items, write_items


def test_delete_cascade_removes_dependents(spark):
    parent = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id long, name string")
    child = spark.createDataFrame([(10, 1), (11, 2), (12, 2), (13, 9)], "cid long, pid long")
    grand = spark.createDataFrame([(100, 10), (101, 11)], "gid long, cid long")
    kept_p, kept_c = load.delete_cascade(parent, [(child, ["pid"])], F.col("name") == "b", ["id"])
    assert sorted(r["id"] for r in kept_p.collect()) == [1, 3]
    assert sorted(r["cid"] for r in kept_c.collect()) == [10, 13]
    doomed = child.join(kept_c, "cid", "left_anti")
    left = grand.join(doomed.select("cid"), "cid", "left_anti")
    assert [r["gid"] for r in left.collect()] == [100]


def test_last_write_wins_and_one_per_group(spark):
    log = spark.createDataFrame([("k", 1, "a"), ("k", 3, "c"), ("k", 2, "b"), ("j", 1, None)],
                                "key string, ts long, value string")
    got = {r["key"]: r["value"] for r in load.last_write_wins(log, ["key"], ["ts"]).collect()}
    assert got == {"k": "c", "j": None}
    first = {r["key"]: r["value"] for r in aggregates.one_per_group(log, ["key"], ["ts"]).collect()}
    assert first == {"k": "a", "j": None}


def test_group_count_having(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    got = {r["k"]: r["rows"] for r in aggregates.group_count_having(df, ["k"], 2).collect()}
    assert got == {"a": 2, None: 2}


def test_parquet_to_items_keeps_nulls(spark, tmp_path):
    df = spark.createDataFrame([(1, None, 2.5), (2, "x", None)], "id long, s string, d double")
    path = str(tmp_path / "t.parquet")
    df.write.parquet(path)
    items = {r["id"]: r["item"] for r in parquet_to_items(spark, [path], "id").collect()}
    assert items == {1: {"s": None, "d": "2.5"}, 2: {"s": "x", "d": None}}


def test_index_delete_records_and_lookups(spark):
    df = spark.createDataFrame([("r1", "t"), ("r2", "u")], "ref string, title string")
    dels = [tuple(r) for r in extract.index_actions(df, "delete", "ref", {"title": "title"})
            .orderBy("id").collect()]
    assert dels == [("delete", "r1"), ("delete", "r2")]
    other = spark.createDataFrame([("r2",)], "ref string")
    flags = {r["ref"]: r["known"] for r in joins.flag_existing(df, other, ["ref"], "known").collect()}
    assert flags == {"r1": False, "r2": True}
    one = spark.createDataFrame([(7,)], "n long")
    assert joins.decorate_rows(df, one).where(F.col("n") == 7).count() == 2


def test_topic_routing_runs_on_a_stream(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    rows = [(1, "kern.critical"), (2, "app.db.debug"), (3, "user.info")]
    spark.createDataFrame(rows, "msg_id long, routing_key string").write.parquet(str(src / "a"))
    stream = spark.readStream.schema("msg_id long, routing_key string").parquet(str(src / "a"))
    routed = messages.route_by_topic(stream, {"kernel": ["kern.*", "*.critical"],
                                              "app_debug": ["app.#.debug"]})
    q = (routed.writeStream.format("memory").queryName("routed_test")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted(tuple(r) for r in spark.sql("SELECT queue, msg_id FROM routed_test").collect())
    assert got == [("app_debug", 2), ("kernel", 1)]


def test_find_documents_typed_selector(spark):
    # Made-up documents for the test, one deliberately truncated.
    docs = [(1, '{"type": "vocabulary", "uuid": "u1", "n": 3}'), (2, '{"type": "vocabulary"'),
            (3, '{"type": ["vocabulary"], "uuid": "u3"}'), (4, '{"type": "vocabulary", "n": "3"}'),
            (5, '{"type": "vocabulary", "n": 3.0, "uuid": 5}')]
    df = spark.createDataFrame(docs, "id long, body string")
    got = sorted(tuple(r) for r in extract.find_documents(
        df, "body", {"type": "vocabulary", "n": 3}, ["uuid"], key="id").collect())
    assert got == [(1, "u1"), (5, "5")]


def test_upsert_actions(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, "b", "y2")],
                                   "id long, k string, v string")
    incoming = spark.createDataFrame([("b", 2, "new"), ("b", 1, "old"), ("c", 5, "c1"),
                                      ("d", 4, None)], "k string, seq long, v string")
    got = sorted(tuple(r) for r in load.upsert(target, incoming, ["k"], ["seq"]).collect())
    assert got == [(1, "a", "x", "unchanged"), (2, "b", "new", "update"),
                   (3, "b", "new", "update"), (4, "d", None, "insert"), (5, "c", "c1", "insert")]


def test_items_are_written_in_requests_of_25(spark):
    from tessera.session import new_run_dir
    rows = spark.range(0, 120, 1, 2).selectExpr("id", "if(id % 3 = 0, null, id * 2) AS twice")
    items, path = rows_to_items(rows, "id"), new_run_dir(spark, "test_items")
    write_items(items, path)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert sorted(line.count('"id"') for line in lines) == [10, 10, 25, 25, 25, 25]
    got = {r.id: r.item for r in read_items(spark, path, items.schema).collect()}
    assert got == {i: {"twice": None if i % 3 == 0 else str(2 * i)} for i in range(120)}
