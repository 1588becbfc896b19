"""Comparison helpers: run expected-result SQL in DuckDB over the same Parquet tables
and compare its rows with a Spark result as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("tune_events", "programs", "event_documents", "viewership_warehouse")


def duckdb_rows(folder: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    names = [c.lower() for c in rel.columns]
    rows = rel.fetchall()
    idx = [names.index(c.lower()) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 9)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, expected_rows, limit: int = 5) -> str:
    a, b = normalized(spark_rows), normalized(expected_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark={sum(a.values())} expected={sum(b.values())} only_spark={only_a} only_expected={only_b}"


def same_rows(spark_rows, expected_rows) -> bool:
    return normalized(spark_rows) == normalized(expected_rows)
