"""Jobs that read or maintain the indicator store: backfill and export,
bounded refresh, healing after corrections, catch-up after outages,
publication, and store audits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oscilla import SERIES_KEYS
from oscilla.functions.lookback import cutoff_buckets
from oscilla.functions.prices import nan_to_null
from oscilla.functions.time import instant_lit
from oscilla.operators.indicators import align_indicators as attach_stored, indicator_rows
from oscilla.operators.rolling import position_from_end, series_tail
from oscilla.plans import defaults as P
from oscilla.plans.bars import CLEAN_BARS_CTE, clean, raw_bars
from oscilla.plans.revisions import MERGED_COLUMNS, current_bars, merged_sql_cte
from oscilla.plans.sqlparts import DISTINCT_BARS_CTE, indicator_ctes
from oscilla.session import run_dir
from oscilla.sinks.csv_export import export_series_csv, read_series_csv
from oscilla.sinks.history import current_table, log_changes
from oscilla.sinks.versioned import write_version
from oscilla.sources.bars import distinct_bars, enabled_series, scan_lookback
from oscilla.sources.tables import INDICATOR_STORE_SCHEMA, read_named

KEY = ["symbol", "timeframe", "date_time"]
STORE_COLUMNS = ["symbol", "timeframe", "date_time", "updated_at", "slowd", "cci3", "cci9"]


def stored(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "indicator_store")


def _stamp(rows: DataFrame, when: datetime | str) -> DataFrame:
    return rows.withColumn("updated_at", instant_lit(when)).select(*STORE_COLUMNS)


def upsert_store(spark: SparkSession, root: str, updates: DataFrame, seed: DataFrame) -> DataFrame:
    """One atomic upsert of ``updates`` into the store at ``root`` (``seed`` and a log of changes); only changed rows are written."""
    log_changes(updates.select(*seed.columns), root, seed, KEY)
    return current_table(spark, root, seed, KEY).select(*STORE_COLUMNS)


# --- computations shared by the store jobs -------------------------------------------

def refresh_rows(bars_raw: DataFrame, as_of: datetime | str, k: int = P.K_LEN, d: int = P.D_LEN,
                 cci_short: int = P.CCI_SHORT, cci_long: int = P.CCI_LONG, heal: int = P.HEAL_BUCKETS,
                 tol: float = P.TOL, series: DataFrame | None = None, time_col: str = "bucket_start") -> DataFrame:
    """The rows a refresh at ``as_of`` writes: the last ``heal + 1`` bars of each series,
    with indicators computed from the bounded lookback alone.

    The cutoff filter is applied before deduplication and before any window,
    so it reaches the scan and the average restarts at the first bar read.
    """
    if heal + 1 > cutoff_buckets(k, d, cci_long, tol):
        raise ValueError("heal window does not fit in the lookback")
    bars = bars_raw.withColumnRenamed(time_col, "date_time") if time_col != "date_time" else bars_raw
    if series is not None:
        bars = bars.join(series.select(*SERIES_KEYS), list(SERIES_KEYS), "left_semi")
    look = scan_lookback(bars, as_of, cutoff_buckets(k, d, cci_long, tol))
    look = distinct_bars(look.withColumnRenamed("date_time", "bucket_start"), cluster_by_series=True)
    ind = indicator_rows(look, k, d, cci_short, cci_long)
    tail = series_tail(ind, heal + 1).drop("pos_from_end")
    return _stamp(tail, as_of)


def backfill_rows(raw: DataFrame, run_time: datetime | str) -> DataFrame:
    """Cleaned bars of every series with slowd, cci3, cci9 over full history, stamped."""
    return _stamp(full_history_rows(clean(distinct_bars(raw, cluster_by_series=True))), run_time)


def full_history_rows(bars: DataFrame, k: int = P.K_LEN, d: int = P.D_LEN, cci_short: int = P.CCI_SHORT,
                      cci_long: int = P.CCI_LONG) -> DataFrame:
    """slowd, cci3, cci9 of every bar over full history."""
    return indicator_rows(bars, k, d, cci_short, cci_long)


# --- backfill, refresh and repair --------------------------------------------

def backfill_indicators(spark: SparkSession, folder: str, run_time: datetime | str = P.RUN_TIME,
                        out: str | None = None) -> DataFrame:
    """Full-history backfill of every series, exported as one CSV per series.

    Returns the export read back. A series whose bars are all dropped by the
    cleaning gets a header-only file.
    """
    path = out or run_dir(spark, "backfill_indicators")
    raw = raw_bars(spark, folder)
    rows = backfill_rows(raw, run_time)
    export_series_csv(rows, path, series=raw.select(*SERIES_KEYS).distinct())
    return read_series_csv(spark, path).select(*STORE_COLUMNS)


def _store_sql(updates: str) -> str:
    return f"""
upd AS ({updates}),
store AS (
  SELECT symbol, timeframe, date_time, updated_at, slowd, cci3, cci9 FROM indicator_store s
  WHERE NOT EXISTS (SELECT 1 FROM upd u WHERE u.symbol = s.symbol AND u.timeframe = s.timeframe AND u.date_time = s.date_time)
  UNION ALL SELECT * FROM upd
)
SELECT * FROM store"""


BACKFILL_INDICATORS_SQL = f"""WITH RECURSIVE {CLEAN_BARS_CTE},
{indicator_ctes('clean', P.K_LEN, P.D_LEN, (3, 9))}
SELECT symbol, timeframe, date_time, TIMESTAMPTZ '{P.RUN_TIME.isoformat(sep=" ")}+00' AS updated_at, slowd, cci3, cci9 FROM ind"""


def refresh_indicators(spark: SparkSession, folder: str, as_of: datetime | str = P.AS_OF,
                       out: str | None = None, **settings: float) -> DataFrame:
    """Scheduled refresh of every enabled series, upserted into the store in one write.

    ``settings`` are those of ``refresh_rows``: ``k``, ``d``, ``cci_short``, ``cci_long``, ``heal``, ``tol``.
    """
    root = out or run_dir(spark, "refresh_indicators")
    series = enabled_series(read_named(spark, folder, "series_catalog"))
    updates = refresh_rows(raw_bars(spark, folder), as_of, series=series, **settings)
    return upsert_store(spark, root, updates, stored(spark, folder))


def refresh_sql_updates(src: str, as_of: str, enabled_only: bool = True) -> str:
    """Reference CTEs for the rows a refresh writes, from bars in CTE ``src``."""
    filt = ("WHERE EXISTS (SELECT 1 FROM series_catalog c WHERE c.enabled AND c.symbol = l.symbol "
            "AND c.timeframe = l.timeframe)") if enabled_only else ""
    return f"""
look AS (
  SELECT * FROM {src} l {filt} {'AND' if filt else 'WHERE'} date_time >= make_timestamp(epoch_us(TIMESTAMP '{as_of}') - epoch_us(TIMESTAMP '{as_of}') %
      CASE timeframe WHEN '6h' THEN 21600000000 ELSE 86400000000 END
      - 31 * CASE timeframe WHEN '6h' THEN 21600000000 ELSE 86400000000 END)
),
{indicator_ctes('look', P.K_LEN, P.D_LEN, (3, 9), name='rind')},
rtail AS (
  SELECT symbol, timeframe, date_time, TIMESTAMPTZ '{as_of}+00' AS updated_at, slowd, cci3, cci9 FROM rind
  QUALIFY row_number() OVER (PARTITION BY symbol, timeframe ORDER BY date_time DESC) <= 3
)"""


_AS_OF_TXT = P.AS_OF.isoformat(sep=" ")
REFRESH_INDICATORS_SQL = (f"WITH RECURSIVE {DISTINCT_BARS_CTE}, {refresh_sql_updates('bars', _AS_OF_TXT)},"
                          + _store_sql("SELECT * FROM rtail"))


def refresh_vs_backfill_diff(spark: SparkSession, folder: str, as_of: datetime | str = P.AS_OF) -> DataFrame:
    """How far bounded-lookback refresh values stray from full-history values on the rows written."""
    raw = raw_bars(spark, folder)
    refresh = refresh_rows(raw, as_of)
    n_cut = cutoff_buckets(P.K_LEN, P.D_LEN, P.CCI_LONG, P.TOL)
    look = scan_lookback(raw.withColumnRenamed("bucket_start", "date_time"), as_of, n_cut)
    counts = (look.select(*KEY).distinct().groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("n_lookback")))
    full = full_history_rows(distinct_bars(raw, cluster_by_series=True)).select(
        *KEY, F.col("slowd").alias("slowd_full"), F.col("cci3").alias("cci3_full"), F.col("cci9").alias("cci9_full"))
    joined = refresh.join(full, KEY, "left").join(counts, list(SERIES_KEYS), "left")
    return joined.select(
        *KEY, "n_lookback", F.col("slowd").alias("slowd_refresh"), "slowd_full",
        F.abs(F.col("slowd") - F.col("slowd_full")).alias("slowd_diff"),
        F.abs(F.col("cci3") - F.col("cci3_full")).alias("cci3_diff"),
        F.abs(F.col("cci9") - F.col("cci9_full")).alias("cci9_diff"))


REFRESH_VS_BACKFILL_DIFF_SQL = f"""WITH RECURSIVE {DISTINCT_BARS_CTE}, {refresh_sql_updates('bars', _AS_OF_TXT, False)},
{indicator_ctes('bars', P.K_LEN, P.D_LEN, (3, 9), name='find')},
cnt AS (SELECT symbol, timeframe, count(*) AS n_lookback FROM look GROUP BY symbol, timeframe)
SELECT r.symbol, r.timeframe, r.date_time, c.n_lookback, r.slowd AS slowd_refresh, f.slowd AS slowd_full,
       abs(r.slowd - f.slowd) AS slowd_diff, abs(r.cci3 - f.cci3) AS cci3_diff, abs(r.cci9 - f.cci9) AS cci9_diff
FROM rtail r JOIN find f USING (symbol, timeframe, date_time) JOIN cnt c USING (symbol, timeframe)"""


def upsert_backfill_into_store(spark: SparkSession, folder: str, run_time: datetime | str = P.RUN_TIME,
                               out: str | None = None) -> DataFrame:
    """Replace stored rows with a full-history recomputation; keep rows it does not produce."""
    root = out or run_dir(spark, "upsert_backfill_into_store")
    return upsert_store(spark, root, backfill_rows(raw_bars(spark, folder), run_time), stored(spark, folder))


UPSERT_BACKFILL_INTO_STORE_SQL = (
    f"WITH RECURSIVE {CLEAN_BARS_CTE}, {indicator_ctes('clean', P.K_LEN, P.D_LEN, (3, 9))},"
    + _store_sql(f"SELECT symbol, timeframe, date_time, TIMESTAMPTZ '{P.RUN_TIME.isoformat(sep=' ')}+00' AS updated_at, "
                 "slowd, cci3, cci9 FROM ind"))


def catchup_after_outage(spark: SparkSession, folder: str, as_of: datetime | str = P.AS_OF,
                         heal: int = P.HEAL_BUCKETS, out: str | None = None, **settings: int) -> DataFrame:
    """Write every bar not yet stored plus the newest heal + 1 of each series, in one upsert.

    ``settings`` are those of ``full_history_rows``: ``k``, ``d``, ``cci_short``, ``cci_long``.
    """
    root = out or run_dir(spark, "catchup_after_outage")
    store = stored(spark, folder)
    ind = full_history_rows(distinct_bars(raw_bars(spark, folder), cluster_by_series=True), **settings)
    ranked = ind.withColumn("__pos", position_from_end())
    have = store.select(*KEY).withColumn("__stored", F.lit(True))
    todo = (ranked.join(have, KEY, "left")
            .where((F.col("__pos") <= heal + 1) | F.col("__stored").isNull()))
    return upsert_store(spark, root, _stamp(todo, as_of), store)


CATCHUP_AFTER_OUTAGE_SQL = (
    f"WITH RECURSIVE {DISTINCT_BARS_CTE}, {indicator_ctes('bars', P.K_LEN, P.D_LEN, (3, 9))},"
    + _store_sql(f"""SELECT symbol, timeframe, date_time, TIMESTAMPTZ '{_AS_OF_TXT}+00' AS updated_at, slowd, cci3, cci9
      FROM ind i
      WHERE NOT EXISTS (SELECT 1 FROM indicator_store s WHERE s.symbol = i.symbol AND s.timeframe = i.timeframe AND s.date_time = i.date_time)
         OR i.date_time IN (SELECT date_time FROM ind j WHERE j.symbol = i.symbol AND j.timeframe = i.timeframe
                            ORDER BY date_time DESC LIMIT 3)"""))


def heal_late_bars(spark: SparkSession, folder: str, as_of: datetime | str = P.AS_OF,
                   out: str | None = None, **settings: float) -> DataFrame:
    """Apply corrections published by ``as_of``, write the merged bars, then refresh on them (``settings`` as in ``refresh_indicators``).

    The merged bar table and the store are separate versioned tables; the
    store sees one write for all series.
    """
    root = out or run_dir(spark, "heal_late_bars")
    merged = current_bars(spark, folder, as_of).select(*MERGED_COLUMNS)
    bars_path = write_version(merged, f"{root}/bars")
    bars = spark.read.parquet(bars_path).drop("revision_id")
    series = enabled_series(read_named(spark, folder, "series_catalog"))
    updates = refresh_rows(bars, as_of, series=series, time_col="date_time", **settings)
    return upsert_store(spark, f"{root}/store", updates, stored(spark, folder))


HEAL_LATE_BARS_SQL = (f"WITH RECURSIVE {merged_sql_cte(_AS_OF_TXT)}, {refresh_sql_updates('merged', _AS_OF_TXT)},"
                      + _store_sql("SELECT * FROM rtail"))


def publish_indicator_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the store as Parquet partitioned by timeframe and month, as one new version."""
    root = out or run_dir(spark, "publish_indicator_table")
    table = stored(spark, folder).withColumn("month", F.date_format("date_time", "yyyy-MM"))
    path = write_version(table, root, partition_by=("timeframe", "month"))
    back = spark.read.schema("symbol string, date_time timestamp_ntz, slowd double, cci3 double, cci9 double, "
                             "updated_at timestamp, timeframe string, month string").parquet(path)
    return back.select("symbol", "timeframe", "date_time", "slowd", "cci3", "cci9", "updated_at", "month")


PUBLISH_INDICATOR_TABLE_SQL = """
SELECT symbol, timeframe, date_time, slowd, cci3, cci9, updated_at, strftime(date_time, '%Y-%m') AS month
FROM indicator_store"""


def export_indicator_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the store as one CSV per series and read the files back."""
    path = out or run_dir(spark, "export_indicator_csv")
    export_series_csv(stored(spark, folder).select(*STORE_COLUMNS), path)
    return read_series_csv(spark, path).select(*STORE_COLUMNS)


EXPORT_INDICATOR_CSV_SQL = """
SELECT symbol, timeframe, date_time, updated_at,
  CASE WHEN NOT isnan(slowd) THEN slowd END AS slowd, CASE WHEN NOT isnan(cci3) THEN cci3 END AS cci3,
  CASE WHEN NOT isnan(cci9) THEN cci9 END AS cci9
FROM indicator_store"""


# --- audits --------------------------------------------------------------------

def align_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct bar with its stored indicator values (NULL where none is stored)."""
    bars = distinct_bars(raw_bars(spark, folder)).select(*KEY, "close")
    return attach_stored(bars, stored(spark, folder)).select(
        *KEY, "close", "slowd", "cci3", "cci9", "updated_at")


ALIGN_INDICATORS_SQL = f"""WITH {DISTINCT_BARS_CTE}
SELECT b.symbol, b.timeframe, b.date_time, b.close, s.slowd, s.cci3, s.cci9, s.updated_at
FROM bars b LEFT JOIN indicator_store s USING (symbol, timeframe, date_time)"""


def missing_indicator_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct bars without a stored indicator row."""
    bars = distinct_bars(raw_bars(spark, folder)).select(*KEY)
    return bars.join(stored(spark, folder).select(*KEY), KEY, "left_anti")


MISSING_INDICATOR_ROWS_SQL = f"""WITH {DISTINCT_BARS_CTE}
SELECT symbol, timeframe, date_time FROM bars b
WHERE NOT EXISTS (SELECT 1 FROM indicator_store s WHERE s.symbol = b.symbol AND s.timeframe = b.timeframe AND s.date_time = b.date_time)"""


def stale_indicator_rows(spark: SparkSession, folder: str, rel_tol: float = 1e-6) -> DataFrame:
    """Stored rows that disagree with a full-history recomputation from the current bars."""
    new = full_history_rows(distinct_bars(raw_bars(spark, folder), cluster_by_series=True))
    old = stored(spark, folder).select(*KEY, *[nan_to_null(c).alias(f"{c}_stored") for c in ("slowd", "cci3", "cci9")])
    j = old.join(new.select(*KEY, *[F.col(c).alias(f"{c}_new") for c in ("slowd", "cci3", "cci9")]), KEY, "inner")

    def differs(c):
        s, n = F.col(f"{c}_stored"), F.col(f"{c}_new")
        one_null = s.isNull() != n.isNull()
        far = F.abs(s - n) > F.lit(rel_tol) * F.greatest(F.lit(1.0), F.abs(n))
        return one_null | F.coalesce(far, F.lit(False))

    return (j.where(differs("slowd") | differs("cci3") | differs("cci9"))
            .select(*KEY, "slowd_stored", "slowd_new", "cci3_stored", "cci3_new", "cci9_stored", "cci9_new"))


STALE_INDICATOR_ROWS_SQL = f"""WITH RECURSIVE {DISTINCT_BARS_CTE}, {indicator_ctes('bars', P.K_LEN, P.D_LEN, (3, 9))},
j AS (
  SELECT s.symbol, s.timeframe, s.date_time,
    CASE WHEN NOT isnan(s.slowd) THEN s.slowd END AS slowd_stored, i.slowd AS slowd_new,
    CASE WHEN NOT isnan(s.cci3) THEN s.cci3 END AS cci3_stored, i.cci3 AS cci3_new,
    CASE WHEN NOT isnan(s.cci9) THEN s.cci9 END AS cci9_stored, i.cci9 AS cci9_new
  FROM indicator_store s JOIN ind i USING (symbol, timeframe, date_time)
)
SELECT * FROM j WHERE
  ((slowd_stored IS NULL) <> (slowd_new IS NULL)) OR coalesce(abs(slowd_stored - slowd_new) > 1e-6 * greatest(1, abs(slowd_new)), false)
  OR ((cci3_stored IS NULL) <> (cci3_new IS NULL)) OR coalesce(abs(cci3_stored - cci3_new) > 1e-6 * greatest(1, abs(cci3_new)), false)
  OR ((cci9_stored IS NULL) <> (cci9_new IS NULL)) OR coalesce(abs(cci9_stored - cci9_new) > 1e-6 * greatest(1, abs(cci9_new)), false)"""


def indicator_coverage_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per series: bars, stored rows, bars without row, rows without bar, empty slowd, latest times.

    Bar keys and stored keys are unioned and rolled up twice (per key, then
    per series), which needs no join between the two tables.
    """
    bars = distinct_bars(raw_bars(spark, folder)).select(
        *KEY, F.lit(1).alias("b"), F.lit(0).alias("s"), F.lit(0).alias("e"))
    store = stored(spark, folder).select(
        *KEY, F.lit(0).alias("b"), F.lit(1).alias("s"),
        F.when(F.col("slowd").isNull() | F.isnan("slowd"), 1).otherwise(0).alias("e"))
    per_key = bars.unionByName(store).groupBy(*KEY).agg(
        F.max("b").alias("b"), F.max("s").alias("s"), F.max("e").alias("e"))

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    b, s = F.col("b") == 1, F.col("s") == 1
    return per_key.groupBy(*SERIES_KEYS).agg(
        n(b).alias("n_bars"), n(s).alias("n_stored"), n(b & ~s).alias("n_missing"),
        n(s & ~b).alias("n_orphan"), n(F.col("e") == 1).alias("n_empty_slowd"),
        F.max(F.when(b, F.col("date_time"))).alias("last_bar"),
        F.max(F.when(s, F.col("date_time"))).alias("last_stored"))


INDICATOR_COVERAGE_BY_SERIES_SQL = f"""WITH {DISTINCT_BARS_CTE},
k AS (
  SELECT symbol, timeframe, date_time, 1 AS b, 0 AS s, 0 AS e FROM bars
  UNION ALL
  SELECT symbol, timeframe, date_time, 0, 1, CASE WHEN slowd IS NULL OR isnan(slowd) THEN 1 ELSE 0 END FROM indicator_store
),
pk AS (SELECT symbol, timeframe, date_time, max(b) AS b, max(s) AS s, max(e) AS e FROM k GROUP BY ALL)
SELECT symbol, timeframe, count(*) FILTER (WHERE b = 1) AS n_bars, count(*) FILTER (WHERE s = 1) AS n_stored,
  count(*) FILTER (WHERE b = 1 AND s = 0) AS n_missing, count(*) FILTER (WHERE s = 1 AND b = 0) AS n_orphan,
  count(*) FILTER (WHERE e = 1) AS n_empty_slowd,
  max(date_time) FILTER (WHERE b = 1) AS last_bar, max(date_time) FILTER (WHERE s = 1) AS last_stored
FROM pk GROUP BY symbol, timeframe"""


def invalid_stored_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows whose values no valid bars can produce: out-of-range slowd or CCI, or NaN."""
    s = stored(spark, folder)

    def ok(c):
        return F.col(c).isNotNull() & ~F.isnan(c)

    flags = s.select(
        *KEY,
        (ok("slowd") & ((F.col("slowd") < 0) | (F.col("slowd") > 100))).alias("slowd_bad"),
        (ok("cci3") & (F.abs("cci3") > 100)).alias("cci3_bad"),
        (ok("cci9") & (F.abs("cci9") > 300)).alias("cci9_bad"),
        F.coalesce(F.isnan("slowd") | F.isnan("cci3") | F.isnan("cci9"), F.lit(False)).alias("has_nan"))
    flags = flags.select(*KEY, *[F.coalesce(F.col(c), F.lit(False)).alias(c)
                                 for c in ("slowd_bad", "cci3_bad", "cci9_bad", "has_nan")])
    return flags.where(F.col("slowd_bad") | F.col("cci3_bad") | F.col("cci9_bad") | F.col("has_nan"))


INVALID_STORED_INDICATORS_SQL = """
WITH f AS (
  SELECT symbol, timeframe, date_time,
    coalesce(NOT isnan(slowd) AND (slowd < 0 OR slowd > 100), false) AS slowd_bad,
    coalesce(NOT isnan(cci3) AND abs(cci3) > 100, false) AS cci3_bad,
    coalesce(NOT isnan(cci9) AND abs(cci9) > 300, false) AS cci9_bad,
    coalesce(isnan(slowd), false) OR coalesce(isnan(cci3), false) OR coalesce(isnan(cci9), false) AS has_nan
  FROM indicator_store)
SELECT * FROM f WHERE slowd_bad OR cci3_bad OR cci9_bad OR has_nan"""
