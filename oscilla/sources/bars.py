"""Bar scans: the shared bar preamble, lookback scans and catalog scans.

Raw bars carry decimal prices and may repeat a row. Every indicator job
first reduces them to *distinct bars*: one row per (symbol, timeframe,
bucket_start), renamed to ``date_time``, prices as double with NaN and
infinities read as NULL.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oscilla.functions.lookback import cutoff_buckets
from oscilla.functions.prices import PRICE_COLUMNS, finite_or_null
from oscilla.functions.time import (
    TIMEFRAME_WIDTHS, from_epoch_micros, ntz_lit, timeframe_width, utc_micros,
)

RAW_BAR_KEYS = ["symbol", "timeframe", "bucket_start"]
BAR_COLUMNS = ["symbol", "timeframe", "date_time", *PRICE_COLUMNS]


def normalize_columns(frame: DataFrame, bucket_column: str = "bucket_start") -> DataFrame:
    """Lower-case column names and make the bucket column the time key ``date_time``."""
    lowered = frame.toDF(*[c.lower() for c in frame.columns])
    return lowered.withColumnRenamed(bucket_column.lower(), "date_time")


def cast_bars(frame: DataFrame) -> DataFrame:
    """Prices to double and the time key to ``timestamp_ntz``; other columns kept."""
    out = frame.withColumn("date_time", F.col("date_time").cast("timestamp_ntz"))
    for c in PRICE_COLUMNS:
        out = out.withColumn(c, F.col(c).cast("double"))
    return out


def scan_bars(raw: DataFrame) -> DataFrame:
    """Every raw bar row with normalised names and types; nothing filtered."""
    return cast_bars(normalize_columns(raw)).select(*BAR_COLUMNS)


def distinct_bars(raw: DataFrame, cluster_by_series: bool | tuple[str, ...] = False) -> DataFrame:
    """One row per bar key, prices as double, NaN and infinities as NULL.

    Rows equal in key are copies, so any copy may be kept. With
    ``cluster_by_series`` the rows are hash-partitioned by series first: the
    deduplication then runs without a shuffle of its own and series windows
    downstream reuse the same partitioning, so the whole job shuffles once.
    A tuple of columns clusters by those instead (``("symbol",)`` lets the
    6h and 1d series of an instrument meet in one task).
    """
    if isinstance(cluster_by_series, tuple):
        src = raw.repartition(*cluster_by_series)
    else:
        src = raw.repartition("symbol", "timeframe") if cluster_by_series else raw
    deduped = src.dropDuplicates(RAW_BAR_KEYS)
    return deduped.select(
        "symbol", "timeframe", F.col("bucket_start").alias("date_time"),
        *[finite_or_null(c).alias(c) for c in PRICE_COLUMNS])


def cutoff_column(as_of: datetime | str, timeframe: str = "timeframe", buckets: int | None = None):
    """Earliest bar time a refresh at ``as_of`` reads for each row's timeframe.

    ``as_of`` floored to the timeframe's width since 1970-01-01, minus
    ``buckets`` widths (31 with the service defaults).
    """
    n = cutoff_buckets() if buckets is None else buckets
    now = utc_micros(as_of)
    w = timeframe_width(timeframe)
    return from_epoch_micros(F.lit(now) - F.pmod(F.lit(now), w) - F.lit(n) * w)


def scan_lookback(bars: DataFrame, as_of: datetime | str, buckets: int | None = None,
                  timeframes: tuple[str, ...] = ("6h", "1d")) -> DataFrame:
    """Bars at or after the lookback cutoff of their timeframe; no upper bound.

    The cutoff is a literal per timeframe, so the predicate reaches the
    Parquet scan as a pushed filter on the bucket column.
    """
    n = cutoff_buckets() if buckets is None else buckets
    now = utc_micros(as_of)
    cond = None
    earliest = None
    for tf in timeframes:
        w = TIMEFRAME_WIDTHS[tf]
        cut = datetime(1970, 1, 1) + timedelta(microseconds=now - (now % w) - n * w)
        earliest = cut if earliest is None else min(earliest, cut)
        c = (F.col("timeframe") == tf) & (F.col("date_time") >= ntz_lit(cut))
        cond = c if cond is None else (cond | c)
    # The plain bound on the earliest cutoff lets row groups be skipped by their statistics.
    return bars.where((F.col("date_time") >= ntz_lit(earliest)) & cond)


def scan_lookback_raw(raw: DataFrame, as_of: datetime | str, buckets: int | None = None,
                      cluster_by_series: bool = False) -> DataFrame:
    """Distinct bars of a raw bar table restricted to the lookback before deduplication."""
    n = cutoff_buckets() if buckets is None else buckets
    filtered = scan_lookback(raw.withColumnRenamed("bucket_start", "date_time"), as_of, n)
    return distinct_bars(filtered.withColumnRenamed("date_time", "bucket_start"), cluster_by_series)


def enabled_series(catalog: DataFrame) -> DataFrame:
    """(symbol, timeframe) and storage names of enabled catalog series, one row each."""
    return (catalog.where(F.col("enabled"))
            .select("symbol", "timeframe", "bar_table", "indicator_table", "bucket_width")
            .dropDuplicates(["symbol", "timeframe"]))


def scan_series_catalog(catalog: DataFrame, bars: DataFrame) -> DataFrame:
    """Distinct bars of every enabled catalog series, tagged with its storage names.

    The catalog holds one row per maintained series, so it is tiny next to
    the bars; the join is left to the optimizer, which broadcasts it only
    when its measured size is under the broadcast threshold.
    """
    series = enabled_series(catalog).select("symbol", "timeframe", "bar_table", "indicator_table")
    return (bars.join(series, ["symbol", "timeframe"], "inner")
            .select("symbol", "timeframe", "bar_table", "indicator_table", "date_time",
                    *PRICE_COLUMNS))



def read_series_tables(spark, catalog: DataFrame, location: str, fmt: str = "parquet",
                       enabled_only: bool = True) -> DataFrame:
    """Bars stored as one table per series, as the catalog names them, in one long frame.

    Each catalog row names ``<location>/<schema_name>/<bar_table>`` and its
    bucket column; every table is read with its names lower-cased, the bucket
    column renamed to ``date_time``, prices cast to double, tagged with the
    series keys, and the tables are unioned. The catalog is read to the
    driver because it determines which tables the plan scans.
    """
    rows = catalog.where(F.col("enabled")) if enabled_only else catalog
    entries = rows.dropDuplicates(["symbol", "timeframe"]).collect()
    out = None
    for e in entries:
        raw = spark.read.format(fmt).load(f"{location.rstrip('/')}/{e['schema_name']}/{e['bar_table']}")
        part = (cast_bars(normalize_columns(raw, e["bucket_column"]))
                .select(F.lit(e["symbol"]).alias("symbol"), F.lit(e["timeframe"]).alias("timeframe"),
                        "date_time", *PRICE_COLUMNS))
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], "symbol string, timeframe string, date_time timestamp_ntz, "
                                         "open double, high double, low double, close double")
    return out
