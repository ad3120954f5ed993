"""Shared test helpers: run reference SQL on DuckDB and compare with a Spark result."""

from __future__ import annotations

import math
import os

import duckdb

# Made-up key secret of the test data.
SECRET = "local-test-secret"
TABLES = [
    "place_docs",
    "dir_listings",
    "result_pages",
    "search_hits",
    "api_requests",
    "erase_requests",
    "tombstones",
    "crawl_scope",
]


def duck(sql: str, root: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df, columns=None):
    columns = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=repr)


def assert_same(df, sql, root, columns=None):
    cols, expected = duck(sql, root)
    columns = columns or cols
    idx = [cols.index(c) for c in columns]
    exp = sorted((tuple(_norm(r[i]) for i in idx) for r in expected), key=repr)
    got = rows_of(df, columns)
    assert len(got) == len(exp), (len(got), len(exp))
    mismatch = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not mismatch, mismatch[:5]
