"""Open/high/low/close bars from ticks, and coarser bars from finer ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oscilla.functions.time import TIMEFRAME_WIDTHS, time_bucket

BAR_OUTPUT = ["symbol", "timeframe", "date_time", "open", "high", "low", "close", "n_ticks"]


def with_buckets(ticks: DataFrame, timeframes: Sequence[str] = ("6h", "1d"),
                 time_col: str = "ts") -> DataFrame:
    """One row per tick and timeframe, with the bucket start as ``date_time``."""
    tagged = F.array(*[F.struct(F.lit(tf).alias("timeframe"),
                                time_bucket(time_col, TIMEFRAME_WIDTHS[tf]).alias("date_time"))
                       for tf in timeframes])
    return ticks.withColumn("__b", F.explode(tagged)).select("*", "__b.*").drop("__b")


def ohlc_from_ticks(ticks: DataFrame, timeframes: Sequence[str] = ("6h", "1d"),
                    price: str = "bid", time_col: str = "ts", seq: str = "tick_id", within: Sequence[str] = ()) -> DataFrame:
    """Aggregate clean ticks into bars per symbol, timeframe and bucket.

    open is the price of the earliest tick (ties by lowest ``seq``), close of
    the latest (ties by highest ``seq``); empty buckets give no row. The
    aggregation combines partially on the map side, so a heavily quoted
    instrument is reduced to one row per bucket and task before the shuffle.
    Ticks already dealt out by symbol and the columns ``within``, which no
    bucket crosses, are not shuffled again.
    """
    order_key = F.struct(F.col(time_col), F.col(seq))
    return (with_buckets(ticks, timeframes, time_col)
            .groupBy("symbol", "timeframe", "date_time", *within)
            .agg(F.min_by(price, order_key).alias("open"),
                 F.max(price).alias("high"),
                 F.min(price).alias("low"),
                 F.max_by(price, order_key).alias("close"),
                 F.count(F.lit(1)).alias("n_ticks"))
            .select(*BAR_OUTPUT))


#: What a bar keeps beside its prices so that later ticks, of any time, can be merged into it.
EDGES = ["open_ts", "open_id", "close_ts", "close_id"]


def mergeable_bars(ticks: DataFrame, timeframes: Sequence[str] = ("6h", "1d")) -> DataFrame:
    """Bars of distinct ticks that also name the ticks which gave their open and close."""
    tick = F.struct("ts", "tick_id", "bid")
    bars = with_buckets(ticks, timeframes).groupBy(*BAR_OUTPUT[:3]).agg(
        F.min(tick).alias("first"), F.max(tick).alias("last"), F.max("bid").alias("high"), F.min("bid").alias("low"), F.count("bid").alias("n_ticks"))
    return _spread(bars)


def _spread(bars: DataFrame) -> DataFrame:
    return bars.select(*BAR_OUTPUT[:3], F.col("first.bid").alias("open"), "high", "low", F.col("last.bid").alias("close"), "n_ticks",
                       F.col("first.ts").alias("open_ts"), F.col("first.tick_id").alias("open_id"),
                       F.col("last.ts").alias("close_ts"), F.col("last.tick_id").alias("close_id"))


def merge_bars(bars: DataFrame) -> DataFrame:
    """One bar for each key from mergeable bars of different ticks."""
    def tick(edge: str) -> Column:
        return F.struct(F.col(f"{edge}_ts").alias("ts"), F.col(f"{edge}_id").alias("tick_id"), F.col(edge).alias("bid"))

    return _spread(bars.groupBy(*BAR_OUTPUT[:3]).agg(
        F.min(tick("open")).alias("first"), F.max(tick("close")).alias("last"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.sum("n_ticks").alias("n_ticks")))


def resample_bars(bars: DataFrame, width_us: int, keys: Sequence[str] = ("symbol",),
                  count_col: str = "n_bars") -> DataFrame:
    """Roll bars up into coarser buckets of ``width_us`` microseconds."""
    return (bars.withColumn("__bucket", time_bucket("date_time", width_us))
            .groupBy(*keys, "__bucket")
            .agg(F.min_by("open", "date_time").alias("open"),
                 F.max("high").alias("high"),
                 F.min("low").alias("low"),
                 F.max_by("close", "date_time").alias("close"),
                 F.count(F.lit(1)).cast("int").alias(count_col))
            .withColumnRenamed("__bucket", "date_time")
            .select(*keys, "date_time", "open", "high", "low", "close", count_col))
