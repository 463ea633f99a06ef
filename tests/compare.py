"""Order-blind comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["ticks", "backup_ticks", "ohlc_bars", "bar_revisions", "indicator_store", "instruments",
          "series_catalog", "indicator_settings"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.9e}" if isinstance(v, float) else str(v))
                 for v in row)


def _close(a, b, rel, absol):
    if a is None or b is None:
        return a is None and b is None
    if a == "NaN" or b == "NaN":
        return a == b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=absol)
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same(spark_df, con, sql: str, key: list[str] | None = None, rel: float = 1e-9,
                absol: float = 1e-9) -> int:
    """Assert the Spark DataFrame and the SQL return the same rows; returns the row count."""
    names, exp = duck_rows(con, sql)
    assert list(spark_df.columns) == names, (list(spark_df.columns), names)
    got = spark_rows(spark_df)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if key:
        idx = [names.index(k) for k in key]
        ks = lambda r: tuple(str(r[i]) for i in idx)
    else:
        ks = _sort_key
    got.sort(key=ks)
    exp.sort(key=ks)
    for g, e in zip(got, exp):
        assert all(_close(a, b, rel, absol) for a, b in zip(g, e)), f"\n got {g}\n exp {e}"
    return len(got)
