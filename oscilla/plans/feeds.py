"""Jobs on two tick feeds for the same instruments: comparison, failover and outages; and price spikes within a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oscilla.functions.time import MICROS_PER_HOUR, MICROS_PER_SECOND, epoch_micros, time_bucket
from oscilla.operators.indicators import indicator_rows
from oscilla.operators.neighbours import with_nearest
from oscilla.operators.ohlc import with_buckets
from oscilla.operators.slices import in_slices
from oscilla.plans import defaults as P
from oscilla.plans.sqlparts import CLEAN_TICKS_CTE, indicator_ctes
from oscilla.session import run_dir
from oscilla.sinks.versioned import write_version
from oscilla.sources.tables import TICKS_SCHEMA, read_named
from oscilla.sources.ticks import normalize_symbol, valid_bid

KEY = ["symbol", "timeframe", "date_time"]


def both_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Valid quotes of the main and the backup feed (``feed``), copies included: ``symbol``, ``ts``, ``id``, ``bid``."""
    feeds = [read_named(spark, folder, table).where(valid_bid("bid")).select(
        F.lit(feed).alias("feed"), normalize_symbol("symbol").alias("symbol"), "ts", F.col(own_id).alias("id"), "bid")
        for feed, table, own_id in (("main", "ticks", "tick_id"), ("backup", "backup_ticks", "quote_id"))]
    return feeds[0].unionByName(feeds[1])


def reconcile_tick_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Per instrument and day, how far main quotes stray from the backup quote in force at their time.

    The backup quote in force is the latest at or before the tick, however old. No task holds more than
    one instrument's day; the last backup quote of each day is carried over to later days.
    """
    backup = F.col("feed") == "backup"
    # "backup" sorts before "main", so a backup quote of the same moment is in force.
    quotes = with_nearest(both_feeds(spark, folder), F.when(backup, F.struct("ts", "bid")), ["ts", "feed", "id"], before="quote", own=True)
    quote = F.when(~backup, F.col("quote"))
    deviation = F.abs(F.col("bid") - quote["bid"]) / quote["bid"]
    age = (epoch_micros("ts") - epoch_micros(quote["ts"])) / F.lit(float(MICROS_PER_SECOND))
    return quotes.groupBy("symbol", "slice").agg(
        F.count(F.when(~backup, 1)).alias("n_main"), F.count(F.when(backup, 1)).alias("n_backup"), F.count(quote).alias("n_compared"),
        F.avg(deviation).alias("mean_deviation"), F.max(deviation).alias("max_deviation"), F.max(age).alias("max_age_seconds"),
    ).withColumn("slice", F.to_date("slice")).withColumnRenamed("slice", "day")


BOTH_FEEDS_CTE = CLEAN_TICKS_CTE + """,
feeds AS (
  SELECT 'main' AS feed, symbol, ts, tick_id AS id, bid FROM cticks
  UNION ALL
  SELECT DISTINCT 'backup', upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')), ts, quote_id, bid FROM backup_ticks
  WHERE bid IS NOT NULL AND isfinite(bid) AND bid > 0
)"""

RECONCILE_TICK_FEEDS_SQL = f"""WITH {BOTH_FEEDS_CTE},
latest AS (SELECT symbol, ts, arg_max(bid, id) AS bid FROM feeds WHERE feed = 'backup' GROUP BY symbol, ts),
compared AS (
  SELECT m.symbol, m.ts, abs(m.bid - b.bid) / b.bid AS deviation, (epoch_us(m.ts) - epoch_us(b.ts)) / 1e6 AS age
  FROM (SELECT * FROM feeds WHERE feed = 'main') m ASOF LEFT JOIN latest b ON m.symbol = b.symbol AND m.ts >= b.ts
),
days AS (SELECT symbol, CAST(ts AS DATE) AS day, count(*) FILTER (WHERE feed = 'main') AS n_main,
                count(*) FILTER (WHERE feed = 'backup') AS n_backup FROM feeds GROUP BY ALL)
SELECT d.symbol, d.day, n_main, n_backup, count(deviation) AS n_compared, avg(deviation) AS mean_deviation,
       max(deviation) AS max_deviation, max(age) AS max_age_seconds
FROM days d LEFT JOIN compared c ON c.symbol = d.symbol AND CAST(c.ts AS DATE) = d.day GROUP BY d.symbol, d.day, n_main, n_backup"""


def mark_spikes(ticks: DataFrame, factor: float = 5.0) -> DataFrame:
    """Distinct ticks with ``previous_bid``, ``next_bid`` and ``spike``: the bid is ``factor`` times off both neighbours, to the same side."""
    near = with_nearest(ticks, F.col("bid"), ["ts", "tick_id"], before="previous_bid", after="next_bid")
    bid, previous, following = F.col("bid"), F.col("previous_bid"), F.col("next_bid")
    above = (bid >= factor * previous) & (bid >= factor * following)
    below = (previous >= factor * bid) & (following >= factor * bid)
    return near.drop("slice").withColumn("spike", F.coalesce(above | below, F.lit(False)))


def quarantine_price_spikes(spark: SparkSession, folder: str, factor: float = 5.0, out: str | None = None) -> DataFrame:
    """Split valid ticks into single quotes far off the market and the rest; returns the former.

    Both are written in one go, as the partitions ``spike=true`` and ``spike=false`` of one table version.
    """
    root = out or run_dir(spark, "quarantine_price_spikes")
    valid = read_named(spark, folder, "ticks").where(valid_bid("bid")).withColumn("symbol", normalize_symbol("symbol"))
    path = write_version(mark_spikes(valid, factor), root, partition_by=("spike",))
    ticks = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TICKS_SCHEMA)
    back = spark.read.schema(f"{ticks}, previous_bid double, next_bid double, spike boolean").parquet(path)
    return back.where("spike").select("tick_id", "symbol", "ts", "bid", "previous_bid", "next_bid")


QUARANTINE_PRICE_SPIKES_SQL = f"""WITH {CLEAN_TICKS_CTE},
near AS (SELECT tick_id, symbol, ts, bid, lag(bid) OVER w AS previous_bid, lead(bid) OVER w AS next_bid
         FROM cticks WINDOW w AS (PARTITION BY symbol ORDER BY ts, tick_id))
SELECT * FROM near WHERE bid >= 5 * greatest(previous_bid, next_bid) AND previous_bid IS NOT NULL AND next_bid IS NOT NULL
   OR 5 * bid <= least(previous_bid, next_bid) AND previous_bid IS NOT NULL AND next_bid IS NOT NULL"""


def bars_with_failover(quotes: DataFrame) -> DataFrame:
    """Bars of distinct quotes of both feeds, dealt out by symbol and day (``slice``), each from the main feed if that has a quote in its bucket, else from the backup.

    One aggregation serves both feeds: main quotes come first and last in the order that gives open and close.
    """
    main = F.col("feed") == "main"
    first, last = F.struct(~main, "ts", "id"), F.struct(main, "ts", "id")
    n_main = F.count(F.when(main, 1))
    return with_buckets(quotes).groupBy(*KEY, "slice").agg(
        F.when(n_main > 0, "main").otherwise("backup").alias("source"), F.min_by("bid", first).alias("open"),
        F.coalesce(F.max(F.when(main, F.col("bid"))), F.max("bid")).alias("high"),
        F.coalesce(F.min(F.when(main, F.col("bid"))), F.min("bid")).alias("low"), F.max_by("bid", last).alias("close"),
        F.when(n_main > 0, n_main).otherwise(F.count("bid")).alias("n_ticks")).drop("slice")


def failover_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Bars and indicators that stay complete when the main feed falls silent, with the feed each bar comes from."""
    bars = bars_with_failover(in_slices(both_feeds(spark, folder)))
    prices = ["source", "open", "high", "low", "close", "n_ticks"]
    found = indicator_rows(bars.withColumn("__bar", F.struct(*prices)), P.K_LEN, P.D_LEN, P.CCI_SHORT, P.CCI_LONG, extra=["__bar"])
    return found.select(*KEY, "__bar.*", "slowd", "cci3", "cci9")


FAILOVER_INDICATORS_SQL = f"""WITH RECURSIVE {BOTH_FEEDS_CTE},
fb AS (
  SELECT *, '6h' AS timeframe, make_timestamp(epoch_us(ts) - epoch_us(ts) % 21600000000) AS date_time FROM feeds
  UNION ALL
  SELECT *, '1d', make_timestamp(epoch_us(ts) - epoch_us(ts) % 86400000000) FROM feeds
),
per_feed AS (
  SELECT symbol, timeframe, date_time, feed AS source, arg_min(bid, (ts, id)) AS open, max(bid) AS high, min(bid) AS low,
         arg_max(bid, (ts, id)) AS close, count(*) AS n_ticks FROM fb GROUP BY ALL
),
chosen AS (SELECT * FROM per_feed QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, date_time ORDER BY source DESC) = 1),
{indicator_ctes('chosen')}
SELECT symbol, timeframe, date_time, source, open, high, low, close, n_ticks, slowd, cci3, cci9 FROM ind"""


def feed_outages(spark: SparkSession, folder: str, min_silence_hours: float = 3.0) -> DataFrame:
    """Periods in which a whole feed gave no valid quote, and what the other feed quoted meanwhile.

    Two times that far apart never share a bucket of that width, so the first and last time of each bucket
    tell every silence; their number is bounded by the calendar, not by the quotes.
    """
    width = round(min_silence_hours * MICROS_PER_HOUR)
    quotes = both_feeds(spark, folder).withColumn("bucket", time_bucket("ts", width))
    edges = quotes.groupBy("feed", "bucket").agg(F.min("ts").alias("first"), F.max("ts").alias("silent_from"))
    silences = edges.withColumn("silent_until", F.lead("first").over(Window.partitionBy("feed").orderBy("bucket"))).where(
        epoch_micros("silent_until") - epoch_micros("silent_from") >= width).select("feed", "silent_from", "silent_until")
    step = F.make_dt_interval(secs=F.lit(width / MICROS_PER_SECOND))
    covered = silences.withColumn("bucket", F.explode(F.sequence(time_bucket("silent_from", width), time_bucket("silent_until", width), step)))
    other = quotes.select("bucket", F.when(F.col("feed") == "main", "backup").otherwise("main").alias("feed"), "symbol", "ts", "id")
    during = other.join(covered, ["feed", "bucket"]).where("ts > silent_from AND ts < silent_until").select(
        "feed", "silent_from", "symbol", "id").distinct()
    per_symbol = during.groupBy("feed", "silent_from", "symbol").agg(F.count("id").alias("n"))
    counts = per_symbol.groupBy("feed", "silent_from").agg(F.sum("n").alias("n_other"), F.count("symbol").alias("n_other_symbols"))
    return silences.join(counts, ["feed", "silent_from"], "left").select(
        "feed", "silent_from", "silent_until", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_other", "n_other_symbols")))


FEED_OUTAGES_SQL = f"""WITH {BOTH_FEEDS_CTE},
times AS (SELECT DISTINCT feed, ts AS silent_from FROM feeds),
silences AS (SELECT *, lead(silent_from) OVER (PARTITION BY feed ORDER BY silent_from) AS silent_until FROM times
             QUALIFY silent_until - silent_from >= INTERVAL 3 HOUR)
SELECT s.feed, silent_from, silent_until, count(o.id) AS n_other, count(DISTINCT o.symbol) AS n_other_symbols
FROM silences s LEFT JOIN feeds o ON o.feed <> s.feed AND o.ts > silent_from AND o.ts < silent_until GROUP BY ALL"""
