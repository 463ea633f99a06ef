"""Jobs over the raw tick feed: hygiene, quality reports, sketches, bar
building (full, incremental and forming) and ticks-to-indicators."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oscilla.functions.prices import is_finite
from oscilla.functions.time import (
    MICROS_PER_DAY, MICROS_PER_SECOND, TIMEFRAME_WIDTHS, epoch_micros, instant_lit, instant_micros,
    ntz_lit, time_bucket, utc_micros,
)
from oscilla.operators.indicators import indicator_rows
from oscilla.operators.ohlc import BAR_OUTPUT, ohlc_from_ticks, with_buckets
from oscilla.operators.slices import in_slices
from oscilla.plans import defaults as P
from oscilla.plans.sqlparts import CLEAN_TICKS_CTE, indicator_ctes
from oscilla.session import run_dir
from oscilla.sinks.versioned import upsert_version, write_version
from oscilla.sources.tables import TICKS_SCHEMA, read_named
from oscilla.sources.ticks import clean_ticks, dedup_ticks, normalize_symbol, valid_bid

BAR_KEY = ["symbol", "timeframe", "date_time"]


def raw_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "ticks")


def day_of(ts: str = "ts"):
    return time_bucket(ts, MICROS_PER_DAY)


# --- hygiene -----------------------------------------------------------------

def time_bucket_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct tick with its 6-hour and daily bucket start (UTC wall clock)."""
    t = dedup_ticks(raw_ticks(spark, folder), ["tick_id", "ts"])
    return t.select("tick_id", "ts", time_bucket("ts", TIMEFRAME_WIDTHS["6h"]).alias("bucket_6h"),
                    time_bucket("ts", TIMEFRAME_WIDTHS["1d"]).alias("bucket_1d"))


TIME_BUCKET_TICKS_SQL = """
SELECT DISTINCT tick_id, ts, make_timestamp(epoch_us(ts) - epoch_us(ts) % 21600000000) AS bucket_6h,
       make_timestamp(epoch_us(ts) - epoch_us(ts) % 86400000000) AS bucket_1d FROM ticks"""


def tick_dedup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the deduplicated tick table (one row per tick_id, values as stored) and read it back."""
    root = out or run_dir(spark, "tick_dedup")
    path = write_version(dedup_ticks(raw_ticks(spark, folder)), root)
    return spark.read.schema(TICKS_SCHEMA).parquet(path)


TICK_DEDUP_SQL = "SELECT DISTINCT * FROM ticks"


def normalize_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw symbol spelling, its normalised instrument and whether it is known."""
    t = dedup_ticks(raw_ticks(spark, folder), ["tick_id", "symbol"])
    known = read_named(spark, folder, "instruments").select(F.col("symbol").alias("__known")).distinct()
    spellings = (t.groupBy(F.col("symbol").alias("raw_symbol")).agg(F.count(F.lit(1)).alias("n_ticks"))
                 .withColumn("symbol", normalize_symbol("raw_symbol")))
    return (spellings.join(known, spellings["symbol"] == known["__known"], "left")
            .select("raw_symbol", "symbol", F.col("__known").isNotNull().alias("known"), "n_ticks"))


NORMALIZE_SYMBOLS_SQL = """
WITH d AS (SELECT DISTINCT tick_id, symbol FROM ticks),
s AS (SELECT symbol AS raw_symbol, upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol, count(*) AS n_ticks
      FROM d GROUP BY symbol)
SELECT raw_symbol, s.symbol, s.symbol IN (SELECT symbol FROM instruments) AS known, n_ticks FROM s"""


def validate_ticks(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Split distinct ticks into valid ticks and a quarantine with the first failing reason.

    Both tables are written; the quarantine is returned, read back.
    """
    root = out or run_dir(spark, "validate_ticks")
    t = dedup_ticks(raw_ticks(spark, folder)).withColumn("symbol", normalize_symbol("symbol"))
    known = read_named(spark, folder, "instruments").select(F.col("symbol").alias("__known")).distinct()
    tagged = t.join(known, t["symbol"] == known["__known"], "left")
    reason = (F.when(F.col("__known").isNull(), F.lit("unknown_symbol"))
              .when(~is_finite("bid"), F.lit("no_price"))
              .when(F.col("bid") <= 0, F.lit("non_positive")))
    tagged = tagged.withColumn("reason", reason).drop("__known")
    write_version(tagged.where(F.col("reason").isNull()).drop("reason"), f"{root}/valid")
    path = write_version(tagged.where(F.col("reason").isNotNull()).select("tick_id", "symbol", "ts", "bid", "reason"),
                         f"{root}/quarantine")
    return spark.read.schema("tick_id bigint, symbol string, ts timestamp_ntz, bid double, reason string").parquet(path)


VALIDATE_TICKS_SQL = """
WITH d AS (SELECT DISTINCT tick_id, upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol, ts, bid FROM ticks),
r AS (SELECT *, CASE WHEN symbol NOT IN (SELECT symbol FROM instruments) THEN 'unknown_symbol'
                     WHEN bid IS NULL OR NOT isfinite(bid) THEN 'no_price'
                     WHEN bid <= 0 THEN 'non_positive' END AS reason FROM d)
SELECT * FROM r WHERE reason IS NOT NULL"""


# --- quality reports -----------------------------------------------------------

def tick_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per instrument and UTC day: raw rows, distinct ticks and unusable-quote counts.

    Copies are collapsed first (counting them) and the counts rolled up per
    instrument and day, so the raw rows shuffle once.
    """
    cols = ["tick_id", "symbol", "ts", "bid", "ask", "feed"]
    per_tick = raw_ticks(spark, folder).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    b, a = F.col("bid"), F.col("ask")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return (per_tick.groupBy(normalize_symbol("symbol").alias("symbol"), day_of("ts").alias("day"))
            .agg(F.sum("copies").cast("long").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_ticks"),
                 n(~is_finite(b)).alias("n_no_bid"),
                 n(is_finite(b) & (b <= 0)).alias("n_non_positive"),
                 n(~is_finite(a)).alias("n_no_ask"),
                 n(is_finite(b) & is_finite(a) & (a < b)).alias("n_crossed"),
                 n(F.col("feed") == "backup").alias("n_backup")))


TICK_QUALITY_SUMMARY_SQL = """
WITH n AS (SELECT *, upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS nsym, date_trunc('day', ts) AS day FROM ticks),
raw AS (SELECT nsym, day, count(*) AS n_rows FROM n GROUP BY nsym, day),
d AS (SELECT DISTINCT tick_id, nsym, day, bid, ask, feed FROM n)
SELECT d.nsym AS symbol, d.day, max(raw.n_rows) AS n_rows, count(*) AS n_ticks,
  count(*) FILTER (WHERE bid IS NULL OR NOT isfinite(bid)) AS n_no_bid,
  count(*) FILTER (WHERE isfinite(bid) AND bid <= 0) AS n_non_positive,
  count(*) FILTER (WHERE ask IS NULL OR NOT isfinite(ask)) AS n_no_ask,
  count(*) FILTER (WHERE isfinite(bid) AND isfinite(ask) AND ask < bid) AS n_crossed,
  count(*) FILTER (WHERE feed = 'backup') AS n_backup
FROM d JOIN raw ON raw.nsym = d.nsym AND raw.day = d.day GROUP BY d.nsym, d.day"""


def late_tick_report(spark: SparkSession, folder: str, lateness_s: float = 300.0) -> DataFrame:
    """Per instrument and UTC day: ticks, ticks later than ``lateness_s`` and the worst delay."""
    t = dedup_ticks(raw_ticks(spark, folder), ["tick_id", "symbol", "ts", "received_at"])
    delay_us = instant_micros("received_at") - epoch_micros("ts")
    return (t.withColumn("__delay", delay_us)
            .groupBy(normalize_symbol("symbol").alias("symbol"), day_of("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_ticks"),
                 F.sum(F.when(F.col("__delay") > F.lit(int(lateness_s * MICROS_PER_SECOND)), 1).otherwise(0))
                 .cast("long").alias("n_late"),
                 (F.max("__delay") / F.lit(float(MICROS_PER_SECOND))).alias("max_delay_s")))


LATE_TICK_REPORT_SQL = """
WITH d AS (SELECT DISTINCT tick_id, upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol, ts,
                  epoch_us(received_at) - epoch_us(ts) AS delay FROM ticks)
SELECT symbol, date_trunc('day', ts) AS day, count(*) AS n_ticks,
       count(*) FILTER (WHERE delay > 300000000) AS n_late, max(delay) / 1000000.0 AS max_delay_s
FROM d GROUP BY symbol, date_trunc('day', ts)"""


# --- sketches ------------------------------------------------------------------

def approx_price_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per instrument and UTC day: exact tick count and approximate 5/50/95th bid percentiles.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    sketches across tasks, so a heavily quoted day never gathers its ticks
    in one place; each answer is a bid of the group within rank error
    ``n / accuracy``.
    """
    t = clean_ticks(raw_ticks(spark, folder))
    q = F.percentile_approx("bid", [0.05, 0.5, 0.95], accuracy)
    return (t.groupBy("symbol", day_of("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_ticks"), q.alias("__q"))
            .select("symbol", "day", "n_ticks", F.col("__q")[0].alias("p05"), F.col("__q")[1].alias("p50"),
                    F.col("__q")[2].alias("p95")))


def approx_distinct_symbols_per_day(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct instruments with a valid tick, per UTC day (HyperLogLog)."""
    t = clean_ticks(raw_ticks(spark, folder))
    return (t.groupBy(day_of("ts").alias("day"))
            .agg(F.approx_count_distinct("symbol", rsd).cast("long").alias("n_symbols")))


def heavy_quoting_symbols(spark: SparkSession, folder: str, min_share: float = 0.05) -> DataFrame:
    """Instruments carrying at least ``min_share`` of all valid ticks, with their tick counts.

    Counts per instrument combine on the map side, so only one row per
    instrument and task reaches the shuffle. The total is one number from a
    global aggregate over those counts; the threshold is then a literal
    filter, so nothing is gathered into a single task.
    """
    t = clean_ticks(raw_ticks(spark, folder))
    counts = t.groupBy("symbol").agg(F.count(F.lit(1)).alias("est_ticks"))
    total = counts.agg(F.sum("est_ticks")).first()[0] or 0
    return counts.where(F.col("est_ticks") >= F.lit(min_share * total)).select("symbol", "est_ticks")


# --- bars from ticks -----------------------------------------------------------

def bars_from_ticks(ticks: DataFrame) -> DataFrame:
    """6-hour and daily bid bars of distinct valid ticks, which are shuffled once, by symbol and day."""
    valid = ticks.where(valid_bid("bid")).select("tick_id", normalize_symbol("symbol").alias("symbol"), "ts", "bid")
    return ohlc_from_ticks(in_slices(valid), within=["slice"])


BARS_FROM_TICKS_CTE = CLEAN_TICKS_CTE + """,
tb AS (
  SELECT symbol, '6h' AS timeframe, make_timestamp(epoch_us(ts) - epoch_us(ts) % 21600000000) AS date_time, ts, tick_id, bid, received_at FROM cticks
  UNION ALL
  SELECT symbol, '1d', make_timestamp(epoch_us(ts) - epoch_us(ts) % 86400000000), ts, tick_id, bid, received_at FROM cticks
),
tbars AS (
  SELECT symbol, timeframe, date_time, arg_min(bid, (ts, tick_id)) AS open, max(bid) AS high, min(bid) AS low,
         arg_max(bid, (ts, tick_id)) AS close, count(*) AS n_ticks,
         max(received_at) AS last_received, min(received_at) AS first_received
  FROM tb GROUP BY symbol, timeframe, date_time
)"""


def build_bars_from_ticks(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build the bar table from ticks, write it partitioned by timeframe, and read it back.

    Each run publishes a new version of the table, so a rerun gives the same
    table and readers never see a half-written one.
    """
    root = out or run_dir(spark, "build_bars_from_ticks")
    bars = bars_from_ticks(raw_ticks(spark, folder))
    path = write_version(bars, root, partition_by=("timeframe",))
    back = spark.read.schema("symbol string, date_time timestamp_ntz, open double, high double, low double, "
                             "close double, n_ticks bigint, timeframe string").parquet(path)
    return back.select(*BAR_OUTPUT)


BUILD_BARS_FROM_TICKS_SQL = f"""WITH {BARS_FROM_TICKS_CTE}
SELECT symbol, timeframe, date_time, open, high, low, close, n_ticks FROM tbars"""


def incremental_bars(ticks: DataFrame, since: datetime | str) -> DataFrame:
    """Bars touched by valid ticks received after ``since``, rebuilt from all their ticks.

    The days touched are found from the late ticks alone; a semi-join by
    symbol and day then restricts the full tick set to them. Deduplication
    and aggregation share the shuffle of that join.
    ``is_new`` marks bars that had no valid tick by ``since``.
    """
    t0 = instant_lit(since)
    valid = ticks.where(valid_bid("bid")).select("tick_id", normalize_symbol("symbol").alias("symbol"), day_of("ts").alias("day"), "ts", "bid",
                                                 "received_at")
    touched = valid.where(F.col("received_at") > t0).select("symbol", "day").distinct()
    scoped = with_buckets(valid.join(touched, ["symbol", "day"], "left_semi").distinct())
    order_key = F.struct(F.col("ts"), F.col("tick_id"))
    return (scoped.groupBy(*BAR_KEY, "day")
            .agg(F.min_by("bid", order_key).alias("open"), F.max("bid").alias("high"),
                 F.min("bid").alias("low"), F.max_by("bid", order_key).alias("close"),
                 F.count(F.lit(1)).alias("n_ticks"),
                 (F.min("received_at") > t0).alias("is_new"), F.max("received_at").alias("last_received"))
            .where(F.col("last_received") > t0)
            .select(*BAR_OUTPUT, "is_new"))


def incremental_bars_from_late_ticks(spark: SparkSession, folder: str, since: datetime | str = P.PREVIOUS_RUN,
                                     out: str | None = None) -> DataFrame:
    """Rebuild the bars touched by ticks that arrived after the previous run and upsert them.

    The bar table as of the previous run is seeded from the ticks received
    by then; the rebuilt bars are upserted into it by key in one versioned
    write. The rebuilt rows are written first, so that they are computed once, and returned.
    """
    root = out or run_dir(spark, "incremental_bars_from_late_ticks")
    ticks = raw_ticks(spark, folder)
    rebuilt = incremental_bars(ticks, since)
    changed = spark.read.schema(rebuilt.schema).parquet(write_version(rebuilt, f"{root}/rebuilt"))
    seed = bars_from_ticks(ticks.where(F.col("received_at") <= instant_lit(since)))
    schema = seed.schema
    upsert_version(spark, root, changed.drop("is_new"), BAR_KEY, schema, seed=seed)
    return changed


INCREMENTAL_BARS_FROM_LATE_TICKS_SQL = f"""WITH {BARS_FROM_TICKS_CTE}
SELECT symbol, timeframe, date_time, open, high, low, close, n_ticks,
       first_received > TIMESTAMPTZ '{P.PREVIOUS_RUN.isoformat(sep=" ")}+00' AS is_new
FROM tbars WHERE last_received > TIMESTAMPTZ '{P.PREVIOUS_RUN.isoformat(sep=" ")}+00'"""


def forming_bar_snapshot(spark: SparkSession, folder: str, as_of: datetime | str = P.AS_OF) -> DataFrame:
    """The still-forming 6h and daily bar of each instrument as known at ``as_of``.

    Only ticks inside the forming buckets and known by ``as_of`` count; the
    bucket bounds are literals, so they reach the scan.
    """
    now = utc_micros(as_of)
    ticks = raw_ticks(spark, folder).where(
        (F.col("received_at") <= instant_lit(as_of)) & (F.col("ts") <= ntz_lit(as_of)))
    parts = []
    for tf, w in TIMEFRAME_WIDTHS.items():
        start = datetime(1970, 1, 1) + timedelta(microseconds=now - now % w)
        scoped = ticks.where(F.col("ts") >= ntz_lit(start))
        parts.append(ohlc_from_ticks(clean_ticks(scoped), timeframes=(tf,)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FORMING_BAR_SNAPSHOT_SQL = f"""WITH {BARS_FROM_TICKS_CTE.replace(
    'WHERE bid IS NOT NULL', "WHERE received_at <= TIMESTAMPTZ '" + P.AS_OF.isoformat(sep=' ') + "+00' AND ts <= TIMESTAMP '"
    + P.AS_OF.isoformat(sep=' ') + "' AND bid IS NOT NULL")}
SELECT symbol, timeframe, date_time, open, high, low, close, n_ticks FROM tbars
WHERE date_time = make_timestamp(epoch_us(TIMESTAMP '{P.AS_OF.isoformat(sep=" ")}') - epoch_us(TIMESTAMP '{P.AS_OF.isoformat(sep=" ")}') %
      CASE timeframe WHEN '6h' THEN 21600000000 ELSE 86400000000 END)"""


def ticks_to_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks to 6h and daily bars to slowd, cci3 and cci9 for every bar of every series.

    One shuffle of the ticks (deduplication, hashed on their content), the
    per-bucket partial aggregates by bar key, then the bars by series for all
    windows.
    """
    bars = bars_from_ticks(raw_ticks(spark, folder))
    return indicator_rows(bars, P.K_LEN, P.D_LEN, P.CCI_SHORT, P.CCI_LONG)


TICKS_TO_INDICATORS_SQL = f"""WITH RECURSIVE {BARS_FROM_TICKS_CTE},
{indicator_ctes('tbars', P.K_LEN, P.D_LEN, (3, 9))}
SELECT symbol, timeframe, date_time, slowd, cci3, cci9 FROM ind"""
