"""Order-insensitive comparison of a Spark result with DuckDB reference SQL
over the same stored tables."""

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["repos", "repos_legacy", "search_pages", "eco_attempts", "crawl_windows", "drain_log"]


def duck(root):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    return v


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(root, sql):
    con = duck(root)
    return sorted((tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()), key=repr)


def assert_same(df, root, sql):
    actual = rows_of(df)
    expected = duck_rows(root, sql)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert a == e, (a, e)
