"""Compare a Spark result with an independent DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
from collections import Counter
import math
import os

import duckdb

TABLES = ("manifests", "feed_fetches", "posts", "dictionary_lines", "entity_labels", "documents")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(data_dir: str, sql: str) -> list[tuple]:
    con = duck(data_dir)
    try:
        return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)
    finally:
        con.close()


def assert_matches_sql(df, data_dir: str, sql: str) -> int:
    got = rows_of_spark(df)
    want = rows_of_sql(data_dir, sql)
    if got != want:
        g, w = Counter(got), Counter(want)
        extra = list((g - w).elements())[:5]
        missing = list((w - g).elements())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                             f"unexpected {extra}; missing {missing}")
    return len(got)
