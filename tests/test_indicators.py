"""Indicator operators on hand-made series with known values."""

import math
import random
from datetime import timedelta

from pyspark.sql import functions as F

from oscilla.operators.ema import ema_horizon, with_ema
from oscilla.operators.indicators import indicator_rows, with_cci, with_fast_k, with_indicators
from oscilla.operators.rolling import rolling_max, rolling_min, series_tail, with_window_stats
from tests.helpers import (
    CCI3, CCI9, FASTK, SLOWD, START, approx, bars_df, twelve_rows,
)


def _ordered(df, *cols):
    return [tuple(r) for r in df.orderBy("symbol", "timeframe", "date_time").select(*cols).collect()]


def test_twelve_bars_match_hand_values(spark):
    out = _ordered(with_indicators(bars_df(spark, twelve_rows())), "fastk", "slowd", "cci3", "cci9")
    for i, (fk, sd, c3, c9) in enumerate(out):
        assert approx(fk, FASTK[i]) and approx(sd, SLOWD[i]), i
        assert approx(c3, CCI3[i]) and approx(c9, CCI9[i]), i


def test_calendar_gap_does_not_change_values(spark):
    gapped = _ordered(with_indicators(bars_df(spark, twelve_rows(gap_after=6))), "slowd", "cci3", "cci9")
    plain = _ordered(with_indicators(bars_df(spark, twelve_rows())), "slowd", "cci3", "cci9")
    assert all(all(approx(a, b) for a, b in zip(x, y)) for x, y in zip(gapped, plain))


def test_series_never_mix_and_file_order_does_not_matter(spark):
    rows = twelve_rows("A") + twelve_rows("B", timeframe="1d", step=timedelta(days=1))
    random.Random(3).shuffle(rows)
    out = with_indicators(bars_df(spark, rows).repartition(5))
    for sym in ("A", "B"):
        got = [r.slowd for r in out.where(F.col("symbol") == sym).orderBy("date_time").collect()]
        assert all(approx(a, b) for a, b in zip(got, SLOWD))


def test_flat_window_gives_null_not_nan(spark):
    rows = [("F", "6h", START + timedelta(hours=6 * i), 0.1, 0.1, 0.1, 0.1) for i in range(12)]
    out = with_indicators(bars_df(spark, rows)).select("fastk", "slowd", "cci3", "cci9").collect()
    assert all(v is None for r in out for v in r)


def test_short_and_empty_series(spark):
    short = with_indicators(bars_df(spark, twelve_rows()[:2])).collect()
    assert len(short) == 2 and all(r.slowd is None and r.cci3 is None for r in short)
    empty = indicator_rows(bars_df(spark, []))
    assert empty.count() == 0
    assert empty.columns == ["symbol", "timeframe", "date_time", "slowd", "cci3", "cci9"]


def test_ema_gap_rule(spark):
    xs = [None, 10.0, 20.0, None, 40.0, 50.0]
    df = spark.createDataFrame([("X", "6h", START + timedelta(hours=i), x) for i, x in enumerate(xs)],
                               "symbol string, timeframe string, date_time timestamp_ntz, x double")
    got = [r.y for r in with_ema(df, "x", 3, "y").orderBy("date_time").collect()]
    want = [None, 10.0, 15.0, 15.0, 31.666666667, 40.833333333]
    assert all(approx(a, b) for a, b in zip(got, want))


def _python_ema(xs, span):
    alpha, y, since = 2.0 / (span + 1.0), None, 0
    out = []
    for x in xs:
        if x is None or (isinstance(x, float) and (math.isnan(x) or math.isinf(x))):
            since += 1
        elif y is None:
            y, since = x, 0
        else:
            w = (1 - alpha) ** (since + 1)
            y, since = (w * y + alpha * x) / (w + alpha), 0
        out.append(y)
    return out


def test_bounded_ema_equals_recurrence_with_long_gaps(spark):
    rng = random.Random(11)
    xs = [None if rng.random() < 0.3 else rng.uniform(-50, 150) for _ in range(400)]
    xs[100:240] = [None] * 140  # a long run of missing inputs
    xs[5] = float("nan")
    xs[6] = float("inf")
    df = spark.createDataFrame([("X", "1d", START + timedelta(days=i), x) for i, x in enumerate(xs)],
                               "symbol string, timeframe string, date_time timestamp_ntz, x double")
    for span in (3, 10):
        got = [r.y for r in with_ema(df, "x", span, "y").orderBy("date_time").collect()]
        want = _python_ema(xs, span)
        assert all(approx(a, b, 1e-12) for a, b in zip(got, want)), span


def test_ema_horizon_reaches_double_precision():
    assert ema_horizon(3) == 55
    assert (1 - 2 / 11) ** (ema_horizon(10) - 1) < 1e-16


def test_rolling_windows_match_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for i in range(60):
        h = rng.choice([None, rng.uniform(10, 20)]) if i % 13 == 0 else rng.uniform(10, 20)
        rows.append(("R", "6h", START + timedelta(hours=6 * i), 1.0, h, rng.uniform(5, 10), rng.uniform(5, 20)))
    df = bars_df(spark, rows)
    out = df.select("date_time", "high", rolling_max("high", 5).alias("hh"),
                    rolling_min("low", 5).alias("ll")).orderBy("date_time").collect()
    highs = [r[4] for r in rows]
    lows = [r[5] for r in rows]
    for i, r in enumerate(out):
        win = highs[i - 4:i + 1] if i >= 4 else None
        want = max(win) if win and all(v is not None for v in win) else None
        assert r.hh == want
        assert r.ll == (min(lows[i - 4:i + 1]) if i >= 4 else None)


def test_mean_deviation_matches_definition_for_short_and_long_windows(spark):
    rng = random.Random(8)
    vals = [rng.uniform(0, 10) for _ in range(120)]
    df = spark.createDataFrame([("M", "6h", START + timedelta(hours=6 * i), v) for i, v in enumerate(vals)],
                               "symbol string, timeframe string, date_time timestamp_ntz, t double")
    for n in (3, 70):
        got = [r.d for r in with_window_stats(df, "t", n, dev_out="d").orderBy("date_time").collect()]
        for i, g in enumerate(got):
            if i < n - 1:
                assert g is None
            else:
                w = vals[i - n + 1:i + 1]
                m = sum(w) / n
                assert approx(g, sum(abs(v - m) for v in w) / n, 1e-12)


def test_series_tail_keeps_last_rows(spark):
    df = bars_df(spark, twelve_rows("A") + twelve_rows("B")[:2])
    got = series_tail(df, 3).groupBy("symbol").agg(F.count("*").alias("n"), F.max("pos_from_end").alias("m"))
    assert {r.symbol: (r.n, r.m) for r in got.collect()} == {"A": (3, 3), "B": (2, 2)}


def test_fastd_is_a_copy_of_fastk(spark):
    out = with_fast_k(bars_df(spark, twelve_rows())).collect()
    assert all(r.fastk == r.fastd for r in out)


def test_cci_names_follow_periods(spark):
    out = with_cci(bars_df(spark, twelve_rows()), (4, 6))
    assert {"cci4", "cci6", "typical_price"} <= set(out.columns)
