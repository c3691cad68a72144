"""Comparison helpers: Spark results against DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted(((k, norm(x)) for k, x in zip(v.__fields__, v)), key=repr))
    if isinstance(v, dict):
        return tuple(sorted(((norm(k), norm(x)) for k, x in v.items()), key=repr))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(x) for x in r) for r in cur.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same(df, sql: str, tables_dir: str, check_columns: bool = True):
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(sql, tables_dir)
    if check_columns:
        assert scols == dcols, (scols, dcols)
    cs, cd = Counter(srows), Counter(drows)
    if cs != cd:
        extra = list((cs - cd).elements())[:5]
        missing = list((cd - cs).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {len(srows)} duckdb {len(drows)}; "
            f"only in spark {extra}; only in duckdb {missing}")
