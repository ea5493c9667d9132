"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple((k, norm(x, places)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x, places)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(norm(x) for x in r) for r in cur.fetchall()]


def diff(df, con, sql: str) -> str | None:
    """None when the Spark result equals the SQL result as a multiset of rows (columns by name)."""
    names, expected = duck_rows(con, sql)
    cols = [c for c in names if c in df.columns]
    if len(cols) != len(names):
        return f"columns differ: spark {df.columns} sql {names}"
    got = spark_rows(df.select(*cols))
    a, b = Counter(map(repr, got)), Counter(map(repr, expected))
    if a == b:
        return None
    extra = list((a - b).elements())[:3]
    missing = list((b - a).elements())[:3]
    return f"{len(got)} vs {len(expected)} rows; spark-only {extra}; sql-only {missing}"
