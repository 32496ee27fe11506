"""Helpers to compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from podium.tables import GAMES_TABLES


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per season table, named after it."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in GAMES_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False):
    got = spark_rows(spark_df)
    want = con.execute(sql).fetchall()
    if ordered:
        assert [tuple(_norm(x) for x in r) for r in got] == [tuple(_norm(x) for x in r) for r in want]
        return
    g, w = normalized(got), normalized(want)
    if g != w:
        missing = list((w - g).items())[:5]
        extra = list((g - w).items())[:5]
        raise AssertionError(
            f"rows differ: spark={sum(g.values())} duckdb={sum(w.values())}\n"
            f"missing from spark: {missing}\nextra in spark: {extra}"
        )
