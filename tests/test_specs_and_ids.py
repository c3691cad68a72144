import json

from pyspark.sql import functions as F

from tessera.operators import extract, quality, specs


def test_invalid_ids_and_first_rows(spark):
    # Made-up id lines for the test, some deliberately malformed.
    good = "123e4567-e89b-12d3-a456-426614174000"
    rows = [("a.csv", 1, good), ("a.csv", 2, good.upper()), ("a.csv", 3, good + "\n"),
            ("a.csv", 4, None), ("b.csv", 1, f"{good},x"), ("c.csv", 2, "nope"),
            ("c.csv", 5, good)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    bad = sorted((r[0], r[1]) for r in quality.find_invalid_ids(df).collect())
    assert bad == [("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("b.csv", 1), ("c.csv", 2)]
    first = {r["file_name"]: r["result"] for r in quality.check_id_files(df).collect()}
    assert first == {"a.csv": "match", "b.csv": "multiple columns", "c.csv": "no match"}


def test_normalize_source_uris(spark):
    rows = [("https://docs.google.com/document/d/AbC_1-x/edit",),
            ("https://drive.google.com/open?id=XYZ",),
            ("https://drive.google.com/file/d/XYZ/view",),
            ("gs://bucket/a.pdf",), ("ftp://x",), (None,)]
    df = spark.createDataFrame(rows, "uri string")
    got = [tuple(r) for r in extract.normalize_source_uris(df, "uri")
           .select("uri", "normalized", "status").collect()]
    assert got == [
        (rows[0][0], "https://drive.google.com/file/d/AbC_1-x/view", "converted"),
        (rows[1][0], "https://drive.google.com/file/d/XYZ/view", "converted"),
        (rows[2][0], "https://drive.google.com/file/d/XYZ/view", "valid"),
        ("gs://bucket/a.pdf", "gs://bucket/a.pdf", "valid"),
        ("ftp://x", None, "invalid"), (None, None, "invalid")]


def test_api_specs(spark):
    # Made-up API specification for the test.
    doc = {"paths": {"/b": {"get": {"tags": ["users", "admin"]}, "post": {},
                            "parameters": []},
                     "/a": {"delete": {"tags": []}, "put": {"tags": ["users"]}, "head": {}}}}
    df = spark.createDataFrame([(1, json.dumps(doc))], "spec_id int, document string")
    eps = specs.flatten_api_specs(df, "spec_id", "document")
    got = sorted(tuple(r) for r in eps.collect())
    assert got == [(1, "/a", "PUT", "users"), (1, "/b", "GET", "admin"), (1, "/b", "GET", "users"),
                   (1, "/b", "POST", "Uncategorized")]
    numbered = {(r["tag"], r["method"], r["path"]): r["number"]
                for r in specs.number_endpoints(eps, "spec_id").collect()}
    assert numbered[("users", "GET", "/b")] == 1 and numbered[("users", "PUT", "/a")] == 2
    summary = {r["method"]: r["endpoints"] for r in specs.endpoint_summary(eps, "spec_id").collect()}
    assert summary == {"GET": 1, "POST": 1, "PUT": 1, None: 3}


def test_yaml_specs(spark):
    text = "paths:\n  /x:\n    get: {}\n    delete: {}\n"
    df = spark.createDataFrame([(1, text)], "spec_id int, document string")
    df = df.withColumn("document", specs.yaml_to_json(F.col("document")))
    got = sorted((r["path"], r["method"]) for r in
                 specs.flatten_api_specs(df, "spec_id", "document", use_tags=False).collect())
    assert got == [("/x", "DELETE"), ("/x", "GET")]


def test_request_collections(spark):
    # Made-up request collection for the test.
    coll = {"item": [
        {"name": "Users", "item": [
            {"name": "list", "request": {"method": "GET", "url": {
                "raw": "{{url}}/users?page=1", "query": [{"key": "page", "value": "1"},
                                                        {"key": "x"}]}}},
            {"name": "Admin", "item": [
                {"name": "add", "request": {"method": "POST", "url": {"raw": "localhost:8083/admin"},
                                            "body": {"mode": "raw", "raw": "{\"a\": 1}"}}}]}]},
        {"name": "ping", "request": {"url": {"raw": "/ping"}, "body": {"mode": "raw", "raw": "null"}}}]}
    df = spark.createDataFrame([(7, json.dumps(coll))], "coll_id int, document string")
    rows = sorted((tuple(r) for r in specs.flatten_request_collections(
        df, "coll_id", "document", base_urls=["localhost:8083"])
        .select("folder", "depth", "method", "endpoint", "body").collect()),
        key=lambda r: r[1])
    assert rows == [(None, 0, "N/A", "ping", None), ("Users", 1, "GET", "users?page=1", None),
                    ("Users/Admin", 2, "POST", "admin", "{\"a\": 1}")]


def test_requests_in_folders_nested_hundreds_deep(spark):
    item = {"request": {"method": "GET", "url": {"raw": "{{url}}/deep"}}}
    for i in range(300):
        item = {"name": f"f{i}", "item": [item]}
    rows = [(1, json.dumps({"item": [item]})), (2, "{"), (3, None), (4, "[]")]
    got = specs.flatten_request_collections(spark.createDataFrame(rows, "id int, doc string"), "id", "doc").collect()
    assert [(r.id, r.depth, r.endpoint) for r in got] == [(1, 300, "deep")] and got[0].folder.endswith("/f1/f0")


def test_links_with_parameters_padding_and_other_hosts(spark):
    links = {" https://drive.google.com/open?authuser=0&id=XY_z-1 ": "XY_z-1",
             "https://docs.google.com/spreadsheets/d/S1/edit#gid=0": "S1",
             "https://drive.google.com/file/d/F1/view?usp=sharing": "F1", "https://drive.google.com/drive/folders/Q": None,
             "https://example.org/file/d/F1/view": None, "": None, "not a link": None}
    got = extract.normalize_source_uris(spark.createDataFrame([(u,) for u in links], "uri string"), "uri").collect()
    assert {r.uri: r.file_id for r in got} == links
