"""Compare a Spark result with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("title_seed", "listing_pages", "api_responses", "landed_docs", "title_descriptions",
          "title_statistics", "episodes", "title_characters", "title_vectors")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return ts.tz_convert("UTC").isoformat()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return int(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of_spark(df, digits=9) -> Counter:
    cols = df.columns
    return Counter(tuple(_norm(r[c], digits) for c in cols) for r in df.collect())


def rows_of_duck(con, sql, columns, digits=9) -> Counter:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    out = Counter()
    for r in rel.fetchall():
        rec = dict(zip(names, r))
        out[tuple(_norm(rec[c], digits) for c in columns)] += 1
    return out


def assert_same(df, con, sql, digits=9):
    got = rows_of_spark(df, digits)
    want = rows_of_duck(con, sql, df.columns, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
