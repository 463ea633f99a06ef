"""Builders for small hand-made inputs."""

from __future__ import annotations

from datetime import datetime, timedelta

BAR_DDL = ("symbol string, timeframe string, date_time timestamp_ntz, open double, high double, "
           "low double, close double")
RAW_BAR_DDL = ("symbol string, timeframe string, bucket_start timestamp_ntz, open decimal(18,5), "
               "high decimal(18,5), low decimal(18,5), close decimal(18,5)")

# The twelve-bar series with hand-checked indicator values.
OPENS = [10, 11, 12, 13, 10, 9, 12, 14, 15, 13, 11, 12]
HIGHS = [12, 13, 14, 13, 11, 12, 15, 16, 16, 14, 13, 18]
LOWS = [9, 10, 11, 10, 8, 9, 11, 13, 12, 10, 10, 12]
CLOSES = [11, 12, 13, 10, 9, 12, 14, 15, 13, 11, 12, 17]
FASTK = [None] * 8 + [62.5, 37.5, 50.0, 90.0]
SLOWD = [None] * 8 + [62.5, 50.0, 50.0, 70.0]
CCI3 = [None, None, 100.0, -87.5, -100.0, 50.0, 100.0, 83.333333333, -28.571428571, -100.0, -50.0, 100.0]
CCI9 = [None] * 8 + [78.947368421, -22.641509434, -22.641509434, 127.941176471]

START = datetime(2025, 1, 6)


def twelve_rows(symbol="X", timeframe="6h", start=START, step=timedelta(hours=6), gap_after=None):
    rows, t = [], start
    for i in range(12):
        rows.append((symbol, timeframe, t, float(OPENS[i]), float(HIGHS[i]), float(LOWS[i]), float(CLOSES[i])))
        t = t + step
        if gap_after is not None and i + 1 == gap_after:
            t = t + timedelta(days=2)
    return rows


def bars_df(spark, rows):
    return spark.createDataFrame(rows, BAR_DDL)


def approx(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(b))
