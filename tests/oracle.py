"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from tests.conftest import SHOP_TABLES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SHOP_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, folder: str, sql: str, places: int = 6, ordered: bool = False):
    con = duck(folder)
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = [tuple(r) for r in res.fetchall()]
    assert list(df.columns) == want_cols, f"columns {df.columns} != {want_cols}"
    got = rows_of_spark(df)
    got_n = [tuple(_norm(v, places) for v in r) for r in got]
    want_n = [tuple(_norm(v, places) for v in r) for r in want]
    if not ordered:
        got_n.sort(key=_key)
        want_n.sort(key=_key)
    assert len(got_n) == len(want_n), f"{len(got_n)} rows != {len(want_n)} rows"
    for g, w in zip(got_n, want_n):
        assert g == w, f"row {g} != {w}"
