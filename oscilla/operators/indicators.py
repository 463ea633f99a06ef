"""Slow stochastic and Commodity Channel Index.

``fastk = (close - LL) / (HH - LL) * 100`` with HH and LL the highest high
and lowest low of the last ``k`` rows, not clamped; ``fastd`` is a copy of
it, and ``slowd`` is its EMA of span ``d`` (one smoothing, by an EMA).
``cci_n = (tp - m) / (0.015 * dev)`` with ``tp`` the typical price and
``m``, ``dev`` the mean and mean absolute deviation of the last ``n``
typical prices. Undefined results (short or incomplete windows, a flat
range, a constant window) are NULL, never NaN or infinite.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oscilla import SERIES_KEYS
from oscilla.functions.prices import typical_price
from oscilla.operators.ema import with_ema, with_emas
from oscilla.operators.rolling import LAG_EXPANSION_LIMIT, rolling_max, rolling_min, with_window_stats

CCI_CONSTANT = 0.015


def with_fast_k(df: DataFrame, k: int = 9, keys: Sequence[str] = SERIES_KEYS,
                order: str = "date_time", keep_range: bool = False) -> DataFrame:
    """Add ``fastk`` and its copy ``fastd`` (and the range when ``keep_range``)."""
    out = df.withColumns({
        "highest_high": rolling_max("high", k, keys, order),
        "lowest_low": rolling_min("low", k, keys, order),
    })
    fk = F.try_divide(F.col("close") - F.col("lowest_low"),
                      F.col("highest_high") - F.col("lowest_low")) * F.lit(100.0)
    out = out.withColumn("fastk", fk).withColumn("fastd", F.col("fastk"))
    return out if keep_range else out.drop("highest_high", "lowest_low")


def with_slow_stochastic(df: DataFrame, k: int = 9, d: int = 3, keys: Sequence[str] = SERIES_KEYS,
                         order: str = "date_time") -> DataFrame:
    """Add ``fastk``, ``fastd`` and ``slowd = EMA(fastd, d)``."""
    return with_ema(with_fast_k(df, k, keys, order), "fastd", d, "slowd", keys, order)


def with_typical_price(df: DataFrame) -> DataFrame:
    return df.withColumn("typical_price", typical_price())


def with_cci(df: DataFrame, periods: Sequence[int] = (3, 9), keys: Sequence[str] = SERIES_KEYS,
             order: str = "date_time", names: Sequence[str] | None = None) -> DataFrame:
    """Add ``typical_price`` and one CCI column per period (``cci{n}`` by default)."""
    names = list(names) if names is not None else [f"cci{n}" for n in periods]
    out = df if "typical_price" in df.columns else with_typical_price(df)
    for n, name in zip(periods, names):
        m, dev, flat = f"__m{n}", f"__dev{n}", f"__flat{n}"
        out = with_window_stats(out, "typical_price", n, m, dev, flat, keys, order)
        value = F.when(~F.col(flat), F.try_divide(F.col("typical_price") - F.col(m),
                                                  F.lit(CCI_CONSTANT) * F.col(dev)))
        out = out.withColumn(name, value).drop(m, dev, flat)
    return out


def with_indicators(df: DataFrame, k: int = 9, d: int = 3, cci_periods: Sequence[int] = (3, 9),
                    keys: Sequence[str] = SERIES_KEYS, order: str = "date_time",
                    cci_names: Sequence[str] | None = None) -> DataFrame:
    """Add ``fastk``, ``fastd``, ``slowd``, ``typical_price`` and the CCI columns to bars.

    One window pass computes the %K range, the row position and the lagged
    typical prices shared by every CCI period; the CCIs are then plain
    projections, and the EMA adds its own passes over the same partitioning
    and ordering. Nothing is shuffled beyond the series partitioning.
    """
    from oscilla.operators.rolling import series_window, stats_from_lags
    names = list(cci_names) if cci_names is not None else [f"cci{n}" for n in cci_periods]
    depth = max(cci_periods) if cci_periods else 0
    if depth > LAG_EXPANSION_LIMIT:
        out = with_slow_stochastic(df, k, d, keys, order)
        return with_cci(out, cci_periods, keys, order, names)
    w = series_window(keys, order)
    tp = typical_price()
    lags = {f"__tp{j}": tp if j == 0 else F.lag(tp, j).over(w) for j in range(depth)}
    out = df.withColumns({
        "highest_high": rolling_max("high", k, keys, order),
        "lowest_low": rolling_min("low", k, keys, order),
        "__pos": F.row_number().over(w),
        "typical_price": tp,
        **lags,
    })
    fk = F.try_divide(F.col("close") - F.col("lowest_low"),
                      F.col("highest_high") - F.col("lowest_low")) * F.lit(100.0)
    ccis = {}
    for n, name in zip(cci_periods, names):
        mean, dev, flat = stats_from_lags([F.col(f"__tp{j}") for j in reversed(range(n))], n)
        ccis[name] = F.when(~flat, F.try_divide(F.col("typical_price") - mean, F.lit(CCI_CONSTANT) * dev))
    out = out.withColumns({"fastk": fk, **ccis}).withColumn("fastd", F.col("fastk"))
    out = out.drop("highest_high", "lowest_low", *lags)
    out = with_ema(out, "fastd", d, "slowd", keys, order, row_number_col="__pos")
    return out.drop("__pos")


def project_indicators(df: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                       cci_sources: Sequence[str] = ("cci3", "cci9"),
                       extra: Sequence[str] = ()) -> DataFrame:
    """Keys, ``date_time``, ``slowd`` and the stored CCI names ``cci3``, ``cci9``.

    ``cci_sources`` names the computed columns that are stored as ``cci3``
    and ``cci9`` whatever their periods; column names resolve case-blind.
    """
    short, long_ = cci_sources
    return df.select(*keys, "date_time", *extra, F.col("slowd"),
                     F.col(short).alias("cci3"), F.col(long_).alias("cci9"))


def indicator_rows(bars: DataFrame, k: int = 9, d: int = 3, cci_short: int = 3, cci_long: int = 9,
                   keys: Sequence[str] = SERIES_KEYS, extra: Sequence[str] = ()) -> DataFrame:
    """``(keys, date_time, extra, slowd, cci3, cci9)`` for every bar of every series."""
    computed = with_indicators(bars, k, d, (cci_short, cci_long), keys,
                               cci_names=("__cci_short", "__cci_long"))
    return project_indicators(computed, keys, ("__cci_short", "__cci_long"), extra)


def align_indicators(bars: DataFrame, stored: DataFrame,
                     keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Every bar with the stored indicator values of its key (NULL where none)."""
    right = stored.select(*keys, "date_time", "slowd", "cci3", "cci9", "updated_at")
    return bars.join(right, [*keys, "date_time"], "left")


def with_indicators_of_settings(df: DataFrame, settings: Sequence[tuple[int, int, int, int]], keys: Sequence[str] = SERIES_KEYS,
                                order: str = "date_time") -> DataFrame:
    """Add ``slowd_<k>_<d>`` and ``cci_<n>`` for every length that ``settings`` (k, d and two CCI periods each) name.

    Each distinct length is computed once, over one partitioning and ordering, so settings that share lengths share the
    work and a long window costs only itself.
    """
    # Written as SQL text: a column takes one call to the JVM, however many terms it has.
    series = f"PARTITION BY {', '.join(keys)} ORDER BY {order}"
    periods, ks = sorted({n for s in settings for n in s[2:]}), sorted({s[0] for s in settings})
    spelled = [n for n in periods if n <= LAG_EXPANSION_LIMIT]
    first = {"__pos": f"row_number() OVER ({series})"}
    for k in ks:
        frame = f"OVER ({series} ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW)"
        first[f"__high{k}"] = f"if(count(high) {frame} = {k}, max(high) {frame}, NULL)"
        first[f"__low{k}"] = f"if(count(low) {frame} = {k}, min(low) {frame}, NULL)"
    first |= {f"__tp{j}": f"lag(typical_price, {j}) OVER ({series})" for j in range(max(spelled, default=0))}
    second = {f"__fast{k}": f"try_divide(close - __low{k}, __high{k} - __low{k}) * 100D" for k in ks}
    ccis = {}
    for n in spelled:  # a sum over a frame is NULL if any of its values is, so it needs no check of its own
        tps = [f"__tp{j}" for j in reversed(range(n))]
        second[f"__mean{n}"] = f"({' + '.join(tps)}) / {n}D"
        dev = " + ".join(f"abs({t} - __mean{n})" for t in tps)
        varies = f"greatest({', '.join(tps)}) != least({', '.join(tps)})" if n > 1 else "false"
        ccis[f"cci_{n}"] = f"if({varies}, try_divide(typical_price - __mean{n}, {CCI_CONSTANT}D * (({dev}) / {n}D)), NULL)"
    out = with_typical_price(df)
    for columns in (first, second, ccis):
        out = out.withColumns({name: F.expr(sql) for name, sql in columns.items()})
    out = out.drop(*(c for c in [*first, *second] if c != "__pos" and not c.startswith("__fast")))
    out = with_cci(out, [n for n in periods if n > LAG_EXPANSION_LIMIT], keys, order, [f"cci_{n}" for n in periods if n > LAG_EXPANSION_LIMIT])
    averages = [(f"__fast{k}", d, f"slowd_{k}_{d}") for k, d in sorted({s[:2] for s in settings})]
    out = with_emas(out, averages, keys, order, row_number_col="__pos")
    return out.drop("__pos", "typical_price", *(f"__fast{k}" for k in ks))
