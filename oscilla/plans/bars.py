"""Jobs over the stored bar table: scans, cleaning, per-bar indicators and
data-quality reports. Indicator jobs compute every series in one plan that
shuffles the bars once, by series."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oscilla import SERIES_KEYS
from oscilla.functions.lookback import cutoff_buckets
from oscilla.functions.prices import PRICE_COLUMNS, typical_price, zero_to_null
from oscilla.functions.time import MICROS_PER_DAY, timeframe_width, from_epoch_micros, epoch_micros
from oscilla.operators.ema import with_ema
from oscilla.operators.indicators import (
    with_cci, with_fast_k, with_slow_stochastic, with_typical_price,
)
from oscilla.operators.ohlc import resample_bars
from oscilla.operators.rolling import (
    rolling_max, rolling_mean, rolling_min, row_position, series_tail, with_window_stats,
)
from oscilla.plans import defaults as P
from oscilla.plans.sqlparts import DISTINCT_BARS_CTE, ema_ctes, indicator_ctes, trailing_stats_sql
from oscilla.sources.bars import (
    BAR_COLUMNS, distinct_bars, scan_bars as scan_bar_rows, scan_lookback_raw,
    scan_series_catalog as tag_catalog_series,
)
from oscilla.sources.tables import read_named

KEY = ["symbol", "timeframe", "date_time"]


def raw_bars(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "ohlc_bars")


def series_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct bars clustered by series, ready for series windows."""
    return distinct_bars(raw_bars(spark, folder), cluster_by_series=True)


# --- scans -----------------------------------------------------------------

def scan_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored bar row, names lower-cased, bucket as date_time, prices as double."""
    return scan_bar_rows(raw_bars(spark, folder))


SCAN_BARS_SQL = """
SELECT symbol, timeframe, bucket_start AS date_time, CAST(open AS DOUBLE) AS open,
       CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low, CAST(close AS DOUBLE) AS close
FROM ohlc_bars"""


def scan_lookback(spark: SparkSession, folder: str, as_of: datetime | str = P.AS_OF,
                  buckets: int | None = None) -> DataFrame:
    """Distinct bars at or after the refresh cutoff of their timeframe."""
    return scan_lookback_raw(raw_bars(spark, folder), as_of, buckets).select(*BAR_COLUMNS)


def lookback_cutoff_sql(as_of: str, buckets: int, src: str = "bars") -> str:
    return f"""
SELECT * FROM {src}
WHERE date_time >= make_timestamp(epoch_us(TIMESTAMP '{as_of}') - (epoch_us(TIMESTAMP '{as_of}') %
        CASE timeframe WHEN '6h' THEN 21600000000 ELSE 86400000000 END)
      - {buckets} * CASE timeframe WHEN '6h' THEN 21600000000 ELSE 86400000000 END)"""


SCAN_LOOKBACK_SQL = f"WITH {DISTINCT_BARS_CTE}\n" + lookback_cutoff_sql(
    P.AS_OF.isoformat(sep=" "), cutoff_buckets(P.K_LEN, P.D_LEN, P.CCI_LONG, P.TOL))


def scan_series_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct bars of every enabled catalog series, tagged with its storage names."""
    return tag_catalog_series(read_named(spark, folder, "series_catalog"),
                              distinct_bars(raw_bars(spark, folder)))


SCAN_SERIES_CATALOG_SQL = f"""
WITH {DISTINCT_BARS_CTE},
cat AS (SELECT DISTINCT symbol, timeframe, bar_table, indicator_table FROM series_catalog WHERE enabled)
SELECT b.symbol, b.timeframe, c.bar_table, c.indicator_table, b.date_time, b.open, b.high, b.low, b.close
FROM bars b JOIN cat c USING (symbol, timeframe)"""


def clean(bars: DataFrame) -> DataFrame:
    """Backfill cleaning: exact zero prices count as missing; drop bars missing any price."""
    zeroed = bars.select(*[c for c in bars.columns if c not in PRICE_COLUMNS],
                         *[zero_to_null(c).alias(c) for c in PRICE_COLUMNS])
    return zeroed.na.drop("any", subset=list(PRICE_COLUMNS)).select(*bars.columns)


def clean_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct bars with all four prices present and non-zero; values unchanged."""
    return clean(distinct_bars(raw_bars(spark, folder))).select(*BAR_COLUMNS)


CLEAN_BARS_CTE = DISTINCT_BARS_CTE + """,
clean AS (
  SELECT * FROM bars
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND open <> 0 AND high <> 0 AND low <> 0 AND close <> 0
)"""

CLEAN_BARS_SQL = f"WITH {CLEAN_BARS_CTE}\nSELECT * FROM clean"


# --- per-bar windows ---------------------------------------------------------

def typical_price_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typical price (high + low + close) / 3 of every distinct bar."""
    return distinct_bars(raw_bars(spark, folder)).select(*KEY, typical_price().alias("typical_price"))


TYPICAL_PRICE_SQL = f"""WITH {DISTINCT_BARS_CTE}
SELECT symbol, timeframe, date_time, (high + low + close) / 3 AS typical_price FROM bars"""


def rolling_high(spark: SparkSession, folder: str, k: int = P.K_LEN) -> DataFrame:
    """Highest high of the last k bars of each series."""
    return series_bars(spark, folder).select(*KEY, rolling_max("high", k).alias("highest_high"))


def _rolling_sql(agg: str, col: str, out: str, k: int) -> str:
    frame = f"(PARTITION BY symbol, timeframe ORDER BY date_time ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW)"
    return f"""WITH {DISTINCT_BARS_CTE}
SELECT symbol, timeframe, date_time,
       CASE WHEN count({col}) OVER {frame} = {k} THEN {agg}({col}) OVER {frame} END AS {out}
FROM bars"""


ROLLING_HIGH_SQL = _rolling_sql("max", "high", "highest_high", P.K_LEN)


def rolling_low(spark: SparkSession, folder: str, k: int = P.K_LEN) -> DataFrame:
    """Lowest low of the last k bars of each series."""
    return series_bars(spark, folder).select(*KEY, rolling_min("low", k).alias("lowest_low"))


ROLLING_LOW_SQL = _rolling_sql("min", "low", "lowest_low", P.K_LEN)


def fast_k(spark: SparkSession, folder: str, k: int = P.K_LEN) -> DataFrame:
    """Raw stochastic %K (and its copy %D) of every bar."""
    return with_fast_k(series_bars(spark, folder), k).select(*KEY, "fastk", "fastd")


FAST_K_SQL = f"""WITH RECURSIVE {DISTINCT_BARS_CTE}, {indicator_ctes('bars', P.K_LEN, P.D_LEN, ())}
SELECT symbol, timeframe, date_time, fastk, fastk AS fastd FROM ind"""


def ema_close(spark: SparkSession, folder: str, span: int = 3) -> DataFrame:
    """EMA of each series' close with the given span, carried across missing closes."""
    return with_ema(series_bars(spark, folder), "close", span, "ema3").select(*KEY, "ema3")


EMA_CLOSE_SQL = f"""WITH RECURSIVE {DISTINCT_BARS_CTE},
{ema_ctes('bars', 'close', 3, 'ema3', 'e')}
SELECT symbol, timeframe, date_time, ema3 FROM e"""


def slow_stochastic(spark: SparkSession, folder: str, k: int = P.K_LEN, d: int = P.D_LEN) -> DataFrame:
    """fastk, fastd and slowd = EMA(fastd, d) of every bar."""
    return with_slow_stochastic(series_bars(spark, folder), k, d).select(*KEY, "fastk", "fastd", "slowd")


SLOW_STOCHASTIC_SQL = f"""WITH RECURSIVE {DISTINCT_BARS_CTE}, {indicator_ctes('bars', P.K_LEN, P.D_LEN, ())}
SELECT symbol, timeframe, date_time, fastk, fastk AS fastd, slowd FROM ind"""


def sma_typical_price(spark: SparkSession, folder: str, periods: tuple[int, int] = (P.CCI_SHORT, P.CCI_LONG)) -> DataFrame:
    """Simple moving average of the typical price for both CCI periods."""
    bars = with_typical_price(series_bars(spark, folder))
    a, b = periods
    return bars.select(*KEY, rolling_mean("typical_price", a).alias(f"sma{a}"),
                       rolling_mean("typical_price", b).alias(f"sma{b}"))


SMA_TYPICAL_PRICE_SQL = f"""WITH {DISTINCT_BARS_CTE},
t AS (SELECT *, (high + low + close) / 3 AS tp FROM bars)
SELECT symbol, timeframe, date_time,
  CASE WHEN count(tp) OVER w3 = 3 THEN avg(tp) OVER w3 END AS sma3,
  CASE WHEN count(tp) OVER w9 = 9 THEN avg(tp) OVER w9 END AS sma9
FROM t
WINDOW w3 AS (PARTITION BY symbol, timeframe ORDER BY date_time ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
       w9 AS (PARTITION BY symbol, timeframe ORDER BY date_time ROWS BETWEEN 8 PRECEDING AND CURRENT ROW)"""


def rolling_mean_deviation(spark: SparkSession, folder: str,
                           periods: tuple[int, int] = (P.CCI_SHORT, P.CCI_LONG)) -> DataFrame:
    """Mean absolute deviation of the typical price from its own window mean."""
    out = with_typical_price(series_bars(spark, folder))
    for n in periods:
        out = with_window_stats(out, "typical_price", n, dev_out=f"meandev{n}")
    return out.select(*KEY, *[f"meandev{n}" for n in periods])


ROLLING_MEAN_DEVIATION_SQL = f"""WITH {DISTINCT_BARS_CTE},
t AS (SELECT *, (high + low + close) / 3 AS tp FROM bars),
a AS ({trailing_stats_sql('t', 'tp', 3, 's3')}),
b AS ({trailing_stats_sql('a', 'tp', 9, 's9')})
SELECT symbol, timeframe, date_time, s3_dev AS meandev3, s9_dev AS meandev9 FROM b"""


def cci(spark: SparkSession, folder: str, periods: tuple[int, int] = (P.CCI_SHORT, P.CCI_LONG)) -> DataFrame:
    """Typical price and the CCI for both periods of every bar."""
    out = with_cci(series_bars(spark, folder), periods)
    return out.select(*KEY, "typical_price", *[f"cci{n}" for n in periods])


CCI_SQL = f"""WITH RECURSIVE {DISTINCT_BARS_CTE}, {indicator_ctes('bars', P.K_LEN, P.D_LEN, (3, 9))}
SELECT symbol, timeframe, date_time, typical_price, cci3, cci9 FROM ind"""


def order_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Position of every bar within its series in ascending time."""
    return series_bars(spark, folder).select(*KEY, row_position().alias("row_number"))


ORDER_BARS_SQL = f"""WITH {DISTINCT_BARS_CTE}
SELECT symbol, timeframe, date_time,
       CAST(row_number() OVER (PARTITION BY symbol, timeframe ORDER BY date_time) AS BIGINT) AS row_number
FROM bars"""


def series_head_tail(spark: SparkSession, folder: str, heal: int = P.HEAL_BUCKETS) -> DataFrame:
    """The newest heal + 1 bars of each series with their position from the end."""
    return series_tail(series_bars(spark, folder), heal + 1).select(*BAR_COLUMNS, "pos_from_end")


SERIES_HEAD_TAIL_SQL = f"""WITH {DISTINCT_BARS_CTE}
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol, timeframe ORDER BY date_time DESC) AS INTEGER) AS pos_from_end
  FROM bars) WHERE pos_from_end <= 3"""


# --- reports -----------------------------------------------------------------

def series_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per series: bar count, first and last bar, price range and last close."""
    bars = distinct_bars(raw_bars(spark, folder))
    return (bars.groupBy(*SERIES_KEYS)
            .agg(F.count(F.lit(1)).alias("n_bars"),
                 F.min("date_time").alias("first_bar"),
                 F.max("date_time").alias("last_bar"),
                 F.min("low").alias("min_low"),
                 F.max("high").alias("max_high"),
                 F.max_by("close", "date_time").alias("last_close")))


SERIES_PROFILE_SQL = f"""WITH {DISTINCT_BARS_CTE}
SELECT symbol, timeframe, count(*) AS n_bars, min(date_time) AS first_bar, max(date_time) AS last_bar,
       min(low) AS min_low, max(high) AS max_high, arg_max_null(close, date_time) AS last_close
FROM bars GROUP BY symbol, timeframe"""


def bar_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Buckets missing inside each series, between its first and last bar.

    The grid starts at a series' first bar. Each bar looks back at the previous one, and only the
    grid points between the two are generated, so the work grows with the bars and the gaps. A bar
    off the grid fills no slot.
    """
    bars = series_bars(spark, folder).select(*KEY)
    w = Window.partitionBy(*SERIES_KEYS).orderBy("date_time")
    us, width = epoch_micros("date_time"), timeframe_width("timeframe")
    first = F.first(us).over(w.rowsBetween(Window.unboundedPreceding, 0))
    placed = bars.select(*SERIES_KEYS, width.alias("__w"), first.alias("__first"), (us - first).alias("__at"), (F.lag(us).over(w) - first).alias("__prev"))
    slot = F.floor(F.col("__prev") / F.col("__w")) + 1  # the first grid point after the previous bar
    end = F.ceil(F.col("__at") / F.col("__w")) - 1      # the last one before this bar
    missing = placed.where(slot <= end).select(*SERIES_KEYS, "__first", "__w", F.explode(F.sequence(slot, end)).alias("__slot"))
    return missing.select(*SERIES_KEYS, from_epoch_micros(F.col("__first") + F.col("__slot") * F.col("__w")).alias("missing_start"))


BAR_GAP_REPORT_SQL = f"""WITH {DISTINCT_BARS_CTE},
s AS (SELECT symbol, timeframe, min(date_time) AS f, max(date_time) AS l,
             CASE WHEN timeframe = '6h' THEN INTERVAL 6 HOUR ELSE INTERVAL 1 DAY END AS w
      FROM bars GROUP BY symbol, timeframe),
g AS (SELECT symbol, timeframe, unnest(generate_series(f, l, w)) AS missing_start FROM s)
SELECT g.symbol, g.timeframe, g.missing_start FROM g
WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.symbol = g.symbol AND b.timeframe = g.timeframe
                  AND b.date_time = g.missing_start)"""


def duplicate_bar_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Bar keys stored more than once and whether the copies agree (NULLs equal)."""
    raw = raw_bars(spark, folder)
    return (raw.groupBy("symbol", "timeframe", "bucket_start")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(F.struct(*PRICE_COLUMNS)).alias("__variants"))
            .where(F.col("n_rows") > 1)
            .select("symbol", "timeframe", F.col("bucket_start").alias("date_time"), "n_rows",
                    (F.col("__variants") == 1).alias("all_identical")))


DUPLICATE_BAR_KEYS_SQL = """
SELECT symbol, timeframe, bucket_start AS date_time, count(*) AS n_rows,
       count(DISTINCT (open, high, low, close)) = 1 AS all_identical
FROM ohlc_bars GROUP BY symbol, timeframe, bucket_start HAVING count(*) > 1"""


def bar_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per series counts of raw rows, distinct bars and bars with dirty prices.

    Two aggregation levels: by bar key (collapsing copies, counting them),
    then by series; no join between raw and distinct rows.
    """
    raw = raw_bars(spark, folder)
    per_bar = (raw.groupBy("symbol", "timeframe", "bucket_start")
               .agg(F.count(F.lit(1)).alias("copies"),
                    *[F.first(c).alias(c) for c in PRICE_COLUMNS]))
    p = [F.col(c) for c in PRICE_COLUMNS]

    def any_of(cond):
        e = None
        for c in p:
            e = cond(c) if e is None else (e | cond(c))
        return F.coalesce(e, F.lit(False))

    def n(flag):
        return F.sum(F.when(flag, 1).otherwise(0)).cast("long")

    return (per_bar.groupBy(*SERIES_KEYS)
            .agg(F.sum("copies").cast("long").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_bars"),
                 n(any_of(lambda c: c.isNull())).alias("n_missing"),
                 n(any_of(lambda c: F.coalesce(c == 0, F.lit(False)))).alias("n_zero"),
                 n(any_of(lambda c: F.coalesce(c < 0, F.lit(False)))).alias("n_negative"),
                 n(F.coalesce(F.col("high") < F.col("low"), F.lit(False))).alias("n_inverted")))


BAR_QUALITY_SUMMARY_SQL = f"""WITH {DISTINCT_BARS_CTE},
raw AS (SELECT symbol, timeframe, count(*) AS n_rows FROM ohlc_bars GROUP BY symbol, timeframe)
SELECT r.symbol, r.timeframe, r.n_rows, count(*) AS n_bars,
  count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL) AS n_missing,
  count(*) FILTER (WHERE open = 0 OR high = 0 OR low = 0 OR close = 0) AS n_zero,
  count(*) FILTER (WHERE open < 0 OR high < 0 OR low < 0 OR close < 0) AS n_negative,
  count(*) FILTER (WHERE high < low) AS n_inverted
FROM bars b JOIN raw r USING (symbol, timeframe)
GROUP BY r.symbol, r.timeframe, r.n_rows"""


def resample_6h_to_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bars rolled up from cleaned 6-hour bars."""
    six = clean(distinct_bars(raw_bars(spark, folder))).where(F.col("timeframe") == "6h")
    return resample_bars(six, MICROS_PER_DAY, keys=("symbol",))


RESAMPLE_6H_TO_DAILY_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT symbol, date_trunc('day', date_time) AS date_time, arg_min_null(open, date_time) AS open,
       max(high) AS high, min(low) AS low, arg_max_null(close, date_time) AS close,
       CAST(count(*) AS INTEGER) AS n_bars
FROM clean WHERE timeframe = '6h' GROUP BY symbol, date_trunc('day', date_time)"""


def validate_bars(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Split distinct bars into clean bars and a quarantine with the reason.

    'missing' when any price is NULL, else 'zero' when any is exactly 0.
    Both tables are written; the quarantine is returned, read back.
    """
    from oscilla.session import run_dir
    from oscilla.sinks.versioned import write_version
    root = out or run_dir(spark, "validate_bars")
    bars = distinct_bars(raw_bars(spark, folder))
    p = [F.col(c) for c in PRICE_COLUMNS]
    any_null = p[0].isNull() | p[1].isNull() | p[2].isNull() | p[3].isNull()
    any_zero = (p[0] == 0) | (p[1] == 0) | (p[2] == 0) | (p[3] == 0)
    tagged = bars.withColumn("reason", F.when(any_null, F.lit("missing")).when(any_zero, F.lit("zero")))
    write_version(tagged.where(F.col("reason").isNull()).drop("reason"), f"{root}/clean")
    path = write_version(tagged.where(F.col("reason").isNotNull()), f"{root}/quarantine")
    return spark.read.schema(
        "symbol string, timeframe string, date_time timestamp_ntz, open double, high double, low double, "
        "close double, reason string").parquet(path)


VALIDATE_BARS_SQL = f"""WITH {DISTINCT_BARS_CTE},
r AS (SELECT *, CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'missing'
                     WHEN open = 0 OR high = 0 OR low = 0 OR close = 0 THEN 'zero' END AS reason FROM bars)
SELECT * FROM r WHERE reason IS NOT NULL"""
