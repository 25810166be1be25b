"""Row-set comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["listing_ads", "search_snapshots", "page_captures", "contact_log", "report_jobs",
          "count_jobs", "detail_tasks", "goods_jobs"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.10g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql: str, cols: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in cols if c not in names]
    assert not missing, f"reference lacks columns {missing}"
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(df, con, sql: str, limit: int = 5) -> int:
    cols, got = rows_of_spark(df)
    want = rows_of_duck(con, sql, cols)
    g, w = Counter(got), Counter(want)
    extra, missing = g - w, w - g
    if extra or missing:
        msg = [f"{len(got)} rows from Spark, {len(want)} from the reference; columns {cols}"]
        msg += [f"only Spark: {r}" for r in list(extra)[:limit]]
        msg += [f"only reference: {r}" for r in list(missing)[:limit]]
        raise AssertionError("\n".join(msg))
    return len(got)
