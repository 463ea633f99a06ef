"""Trailing row windows per series.

Frames count rows of a series, not time, so a missing bucket is skipped.
A windowed value is NULL unless all ``n`` inputs of its frame are present:
Spark aggregates partial frames by default, hence the explicit count guard.
All windows here share one partitioning (the series keys) and one ordering,
so any number of them plan as a single exchange and a single sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from oscilla import SERIES_KEYS

# Above this window length the mean deviation folds a collected array
# instead of expanding one lag column per row of the frame.
LAG_EXPANSION_LIMIT = 64


def series_window(keys: Sequence[str] = SERIES_KEYS, order: str = "date_time") -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def trailing(n: int, keys: Sequence[str] = SERIES_KEYS, order: str = "date_time") -> WindowSpec:
    """The row and the ``n - 1`` rows before it in its series."""
    if n < 1:
        raise ValueError("window length must be at least 1")
    return series_window(keys, order).rowsBetween(-(n - 1), 0)


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def full(x: Column | str, n: int, keys: Sequence[str] = SERIES_KEYS, order: str = "date_time") -> Column:
    """True when all ``n`` inputs of the trailing frame are present."""
    return F.count(_c(x)).over(trailing(n, keys, order)) == F.lit(n)


def rolling_max(x: Column | str, n: int, keys: Sequence[str] = SERIES_KEYS,
                order: str = "date_time") -> Column:
    """Highest value of the last ``n`` rows; NULL unless all are present."""
    return F.when(full(x, n, keys, order), F.max(_c(x)).over(trailing(n, keys, order)))


def rolling_min(x: Column | str, n: int, keys: Sequence[str] = SERIES_KEYS,
                order: str = "date_time") -> Column:
    """Lowest value of the last ``n`` rows; NULL unless all are present."""
    return F.when(full(x, n, keys, order), F.min(_c(x)).over(trailing(n, keys, order)))


def rolling_mean(x: Column | str, n: int, keys: Sequence[str] = SERIES_KEYS,
                 order: str = "date_time") -> Column:
    """Mean of the last ``n`` rows; NULL unless all are present."""
    return F.when(full(x, n, keys, order), F.avg(_c(x)).over(trailing(n, keys, order)))


def with_window_stats(df: DataFrame, x: str, n: int, mean_out: str | None = None,
                      dev_out: str | None = None, flat_out: str | None = None,
                      keys: Sequence[str] = SERIES_KEYS, order: str = "date_time") -> DataFrame:
    """Add the window mean, the mean absolute deviation from that same mean,
    and a flag for a constant window, over the last ``n`` rows of ``x``.

    The deviation of a full window t1..tn with mean m is
    ``(|t1 - m| + ... + |tn - m|) / n``. For short windows the frame is spelled
    out as lag columns, which keeps the arithmetic in generated code; longer
    windows collect the frame into an array and fold it.
    """
    w = series_window(keys, order)
    tmp = f"__{x}_{n}"
    if n <= LAG_EXPANSION_LIMIT:
        names = [f"{tmp}_lag{j}" for j in range(n)]
        out = df
        for j, name in enumerate(names):
            out = out.withColumn(name, F.col(x) if j == 0 else F.lag(x, j).over(w))
        vals = [F.col(c) for c in reversed(names)]  # oldest first
        present = None
        for v in vals:
            present = v.isNotNull() if present is None else (present & v.isNotNull())
        total = vals[0]
        for v in vals[1:]:
            total = total + v
        mean = total / F.lit(float(n))
        out = out.withColumn(f"{tmp}_mean", F.when(present, mean))
        m = F.col(f"{tmp}_mean")
        dev = None
        for v in vals:
            term = F.abs(v - m)
            dev = term if dev is None else dev + term
        dev = dev / F.lit(float(n))
        flat = (F.greatest(*vals) == F.least(*vals)) if n > 1 else F.lit(True)
        adds = {}
        if mean_out:
            adds[mean_out] = m
        if dev_out:
            adds[dev_out] = F.when(m.isNotNull(), dev)
        if flat_out:
            adds[flat_out] = F.when(m.isNotNull(), flat)
        out = out.withColumns(adds) if adds else out
        return out.drop(*names, f"{tmp}_mean")
    arr = f"{tmp}_arr"
    out = df.withColumn(arr, F.collect_list(F.col(x)).over(trailing(n, keys, order)))
    a = F.col(arr)
    ok = (F.size(a) == F.lit(n)) & F.col(x).isNotNull()
    mean = F.aggregate(a, F.lit(0.0), lambda s, v: s + v) / F.lit(float(n))
    out = out.withColumn(f"{tmp}_mean", F.when(ok, mean))
    m = F.col(f"{tmp}_mean")
    dev = F.aggregate(a, F.lit(0.0), lambda s, v: s + F.abs(v - m)) / F.lit(float(n))
    adds = {}
    if mean_out:
        adds[mean_out] = m
    if dev_out:
        adds[dev_out] = F.when(m.isNotNull(), dev)
    if flat_out:
        adds[flat_out] = F.when(m.isNotNull(), F.array_max(a) == F.array_min(a))
    out = out.withColumns(adds) if adds else out
    return out.drop(arr, f"{tmp}_mean")


def stats_from_lags(vals: list[Column], n: int) -> tuple[Column, Column, Column]:
    """Mean, mean absolute deviation and constant-window flag of a full frame.

    ``vals`` are the frame's values oldest first (lag columns); each result is
    NULL unless all of them are present.
    """
    present = None
    for v in vals:
        present = v.isNotNull() if present is None else (present & v.isNotNull())
    total = vals[0]
    for v in vals[1:]:
        total = total + v
    mean = F.when(present, total / F.lit(float(n)))
    dev = None
    for v in vals:
        term = F.abs(v - mean)
        dev = term if dev is None else dev + term
    flat = (F.greatest(*vals) == F.least(*vals)) if n > 1 else F.lit(True)
    return mean, F.when(present, dev / F.lit(float(n))), F.when(present, flat)


def row_position(keys: Sequence[str] = SERIES_KEYS, order: str = "date_time") -> Column:
    """1 for the earliest row of a series, counting up by one per row."""
    return F.row_number().over(series_window(keys, order)).cast("long")


def position_from_end(keys: Sequence[str] = SERIES_KEYS, order: str = "date_time") -> Column:
    """1 for the newest row of a series, 2 for the one before, and so on."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(order).desc()))


def series_tail(df: DataFrame, n: int, keys: Sequence[str] = SERIES_KEYS,
                order: str = "date_time", pos_col: str = "pos_from_end") -> DataFrame:
    """The last ``n`` rows of every series (all of them if it is shorter).

    The rank filter sits right above the window, so Spark plans it as a
    group limit (``WindowGroupLimit``) that stops each series after ``n`` rows.
    """
    return df.withColumn(pos_col, position_from_end(keys, order)).where(F.col(pos_col) <= n)


def series_head(df: DataFrame, n: int, keys: Sequence[str] = SERIES_KEYS,
                order: str = "date_time", pos_col: str = "pos_from_start") -> DataFrame:
    """The first ``n`` rows of every series (all of them if it is shorter)."""
    return (df.withColumn(pos_col, F.row_number().over(series_window(keys, order)))
            .where(F.col(pos_col) <= n))
