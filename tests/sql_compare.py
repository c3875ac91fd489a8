"""Compare a Spark query with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "topic_records", "landed_views", "gold_category_counts", "gold_minute_counts",
    "served_category_metrics", "served_minute_counts", "category_weights", "schema_versions",
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, tuple):
        return tuple(_norm(x) for x in v)
    return v


def rows(records) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in records)


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def same(df, con, sql: str) -> tuple[bool, str]:
    got = rows(df.collect())
    want = rows(con.execute(sql).fetchall())
    if got == want:
        return True, ""
    return False, f"spark-only {list((got - want).items())[:3]} duck-only {list((want - got).items())[:3]}"
