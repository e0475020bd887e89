"""Comparison helpers: a Spark result against DuckDB over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["fixtures", "match_lineups", "match_actions", "shot_events", "landing_responses", "landed_files"]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, 9)
        return 0.0 if r == 0 else r
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df, cols):
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def rows_of_duck(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    out = []
    for r in rel.fetchall():
        out.append(tuple(_norm(r[i]) for i in idx))
    return out


def assert_same_bag(df, con, sql, cols=None, show=5):
    cols = cols or df.columns
    a = Counter(rows_of_spark(df, cols))
    b = Counter(rows_of_duck(con, sql, cols))
    only_a = a - b
    only_b = b - a
    assert not only_a and not only_b, (
        f"spark-only {sum(only_a.values())}: {list(only_a)[:show]}\n"
        f"duck-only {sum(only_b.values())}: {list(only_b)[:show]}"
    )
