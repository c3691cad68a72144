"""API specification and request-collection documents flattened to rows."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# HTTP methods listed per path; other keys of a path item are ignored.
HTTP_METHODS = ["get", "post", "put", "delete"]
UNTAGGED = "Uncategorized"


def flatten_api_specs(specs: DataFrame, spec_id: str, document: str,
                      use_tags: bool = True) -> DataFrame:
    """One row per (spec, path, method, tag) of OpenAPI JSON documents.

    An operation without ``tags`` is tagged ``Uncategorized``; an empty tag
    list gives no row.  With ``use_tags=False`` (the YAML reading) every
    operation gives one row with a NULL tag.
    """
    paths = F.from_json(F.get_json_object(F.col(document), "$.paths"),
                        "map<string, map<string, string>>")
    per_path = specs.select(F.col(spec_id), F.explode(paths).alias("path", "ops"))
    per_op = (per_path.select(spec_id, "path", F.explode("ops").alias("method", "op"))
              .where(F.col("method").isin(HTTP_METHODS)))
    if not use_tags:
        return per_op.select(spec_id, "path", F.upper("method").alias("method"),
                             F.lit(None).cast("string").alias("tag"))
    tags = F.from_json(F.get_json_object(F.col("op"), "$.tags"), "array<string>")
    tags = F.coalesce(tags, F.array(F.lit(UNTAGGED)))
    return per_op.select(spec_id, "path", F.upper("method").alias("method"),
                         F.explode(tags).alias("tag"))


def yaml_to_json(column):
    """YAML text to JSON text in a pandas UDF (the JVM has no YAML reader)."""
    import yaml

    @pandas_udf("string")
    def convert(texts: pd.Series) -> pd.Series:
        def one(t):
            if t is None:
                return None
            try:
                return json.dumps(yaml.safe_load(t), default=str)
            except yaml.YAMLError:
                return None
        return texts.map(one)
    return convert(column)


def number_endpoints(endpoints: DataFrame, spec_id: str) -> DataFrame:
    """Running number per (spec, controller tag): methods alphabetically, then path."""
    w = Window.partitionBy(spec_id, "tag").orderBy("method", "path")
    return endpoints.withColumn("number", F.row_number().over(w))


def endpoint_summary(endpoints: DataFrame, spec_id: str) -> DataFrame:
    """Endpoints per method and in total (method NULL) for each spec."""
    counted = endpoints.select(spec_id, "path", "method").distinct()
    return (counted.rollup(spec_id, "method").agg(F.count(F.lit(1)).alias("endpoints"))
            .where(F.col(spec_id).isNotNull()))


REQUESTS = ("array<struct<folder:string,depth:int,method:string,endpoint:string,"
            "query_params:map<string,string>,body:string>>")


def requests_of(document: str | None, base_urls: list[str]) -> list[dict]:
    """Requests of one collection in the order of its folders, however deep they nest."""
    try:
        collection = json.loads(document or "")
    except (ValueError, RecursionError):
        return []

    def at(value, *keys):
        for key in keys:
            value = value.get(key) if isinstance(value, dict) else None
        return value

    def text(value) -> str | None:
        return value if value is None or isinstance(value, str) else json.dumps(value)

    found, todo = [], [(None, 0, at(collection, "item"))]
    while todo:
        folder, depth, items = todo.pop()
        for item in items if isinstance(items, list) else []:
            request = at(item, "request")
            if request is None:
                if isinstance(at(item, "item"), list):
                    name = text(at(item, "name"))
                    name = "Unnamed Folder" if name is None else name
                    todo.append((f"{folder}/{name}" if folder else name, depth + 1, item["item"]))
                continue
            endpoint = text(at(request, "url", "raw"))
            endpoint = "N/A" if endpoint is None else endpoint
            for base in ["{{url}}", *base_urls]:
                endpoint = endpoint.replace(base, "").lstrip("/")
            query = at(request, "url", "query")
            query = {text(at(q, "key")): text(at(q, "value")) for q in (query if isinstance(query, list) else [])
                     if at(q, "key") is not None and at(q, "value") is not None}
            body = text(at(request, "body", "raw")) if at(request, "body", "mode") == "raw" else None
            method = text(at(request, "method"))
            found.append({"folder": folder, "depth": depth, "method": "N/A" if method is None else method,
                          "endpoint": endpoint, "query_params": query, "body": None if body in ("", "null") else body})
    return found


def flatten_request_collections(collections: DataFrame, coll_id: str, document: str,
                                base_urls: list[str] | None = None) -> DataFrame:
    """Request rows of nested request collections: folder path, depth, method,
    endpoint without base URL, query parameters as a map, and raw body.

    Folders nest without a bound, which a plan with one step per level can't
    express, so each document is walked by a small function.  A document that
    isn't JSON or has no items gives no row; absent methods and endpoints read
    ``N/A``, and an absent, empty or ``null`` body is NULL.
    """
    urls = base_urls or []

    @pandas_udf(REQUESTS)
    def walk(documents: pd.Series) -> pd.Series:
        return documents.map(lambda d: requests_of(d, urls))

    return collections.select(F.col(coll_id), F.explode(walk(F.col(document))).alias("r")).select(coll_id, "r.*")
