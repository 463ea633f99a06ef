"""Streaming bar maintenance: bars from the tick stream, and bar corrections
from the revision stream."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oscilla.functions.prices import PRICE_COLUMNS
from oscilla.operators.ohlc import BAR_OUTPUT, merge_bars, mergeable_bars
from oscilla.plans.revisions import MERGED_COLUMNS, MERGED_SCHEMA, current_revisions, merged_sql_cte
from oscilla.plans.ticks import BUILD_BARS_FROM_TICKS_SQL
from oscilla.session import run_dir
from oscilla.sinks.history import current_rows, current_table, day_number
from oscilla.sinks.versioned import read_before, read_latest, write_version
from oscilla.sources.bars import distinct_bars
from oscilla.sources.tables import BAR_REVISIONS_SCHEMA, read_named, table_path
from oscilla.sources.ticks import normalize_symbol, valid_bid
from oscilla.streaming.ledger import accept, with_day
from oscilla.streaming.ticks import read_tick_stream, run_to_end, tick_source_glob

BAR_KEY = ["symbol", "timeframe", "date_time"]
LEDGER_DDL = "tick_id bigint, symbol string, ts timestamp_ntz, bid double, day string, batch bigint"
BAR_DDL = ("symbol string, timeframe string, date_time timestamp_ntz, open double, high double, low double, "
           "close double, n_ticks bigint")


def apply_tick_batch(batch: DataFrame, batch_id: int, root: str) -> DataFrame:
    """Fold one micro-batch of raw ticks into the bar table at ``root/bars``; returns the bars it changed.

    First-seen valid ticks enter the ledger, so copies never count twice. Their bars are merged with the stored
    bars of the same keys, which know the time and id of their open and close: a tick of any lateness lands in its bar,
    and earlier prices are not read again. Only changed bars are written, as log entry ``batch_id + 1``.
    """
    spark = batch.sparkSession
    valid = (batch.where(valid_bid("bid"))
             .select("tick_id", normalize_symbol("symbol").alias("symbol"), "ts", "bid"))
    fresh = accept(with_day(valid), batch_id, f"{root}/ledger", LEDGER_DDL)
    bars = mergeable_bars(fresh).persist()
    earliest = bars.agg(F.min("date_time").cast("date")).first()[0]
    before = current_rows(spark, f"{root}/bars", bars, bars.columns, BAR_KEY, batch_id + 1, earliest)
    merged = bars if before is None else merge_bars(bars.unionByName(before))
    path = write_version(merged.withColumns({"version": F.lit(batch_id + 1), "day": day_number("date_time")}), f"{root}/bars", batch_id + 1)
    bars.unpersist()
    fresh.unpersist()
    return spark.read.parquet(path)


def ohlc_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                available_now: bool = True):
    """Keep 6h and daily bars current from a tick stream (bar table at ``root/bars``)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_tick_batch(batch, batch_id, root)

    return run_to_end(read_tick_stream(spark, source, max_files_per_trigger), handle, f"{root}/checkpoint",
                      available_now)


def read_bar_table(spark: SparkSession, root: str, since: date | None = None) -> DataFrame:
    """The bars of a tick stream as of its last batch, or those from the day ``since`` on."""
    return current_table(spark, f"{root}/bars", spark.createDataFrame([], BAR_DDL), BAR_KEY, since).select(*BAR_OUTPUT)


def stream_ohlc_bars(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Streamed bar building over the whole tick feed; returns the final bar table."""
    root = out or run_dir(spark, "stream_ohlc_bars")
    ohlc_stream(spark, tick_source_glob(folder), root)
    return read_bar_table(spark, root)


# --- corrections -----------------------------------------------------------------

def revision_source_glob(folder: str) -> str:
    p = table_path(folder, "bar_revisions")
    return p[:-1] + f"[{p[-1]}]"


def apply_revision_batch(revisions: DataFrame, batch_id: int, root: str, seed: DataFrame) -> None:
    """Merge one micro-batch of bar revisions into the bar table at ``root/bars``.

    A revision replaces the stored bar only when its id is higher than the
    one the bar already carries, so arrival order and repeats never matter.
    """
    spark = revisions.sparkSession
    schema = T.StructType.fromDDL(MERGED_SCHEMA)
    prev = read_before(spark, f"{root}/bars", batch_id + 1, schema, seed)
    incoming = current_revisions(revisions).select(
        *BAR_KEY, *PRICE_COLUMNS, F.col("revision_id").alias("__rid"))
    joined = prev.join(incoming, BAR_KEY, "full_outer")
    take_new = F.col("__rid").isNotNull() & (F.col("revision_id").isNull() | (F.col("__rid") > F.col("revision_id")))
    merged = joined.select(
        *BAR_KEY,
        *[F.when(take_new, incoming[c]).otherwise(prev[c]).alias(c) for c in PRICE_COLUMNS],
        F.when(take_new, F.col("__rid")).otherwise(F.col("revision_id")).alias("revision_id"))
    write_version(merged, f"{root}/bars", batch_id + 1)


def revisions_stream(spark: SparkSession, source: str, root: str, seed: DataFrame,
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    """Apply a stream of bar revisions to the bar table, starting from ``seed``."""
    reader = spark.readStream.schema(BAR_REVISIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_revision_batch(batch, batch_id, root, seed)

    return run_to_end(stream, handle, f"{root}/checkpoint", available_now)


def stream_bar_revisions_merge(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Streamed application of every published correction to the stored bars."""
    root = out or run_dir(spark, "stream_bar_revisions_merge")
    seed = distinct_bars(read_named(spark, folder, "ohlc_bars")).withColumn(
        "revision_id", F.lit(None).cast("long")).select(*MERGED_COLUMNS)
    revisions_stream(spark, revision_source_glob(folder), root, seed)
    return read_latest(spark, f"{root}/bars", T.StructType.fromDDL(MERGED_SCHEMA), seed).select(*MERGED_COLUMNS)


def _all_revisions_merged_sql() -> str:
    return f"WITH {merged_sql_cte('9999-12-31 00:00:00')}\nSELECT * FROM merged"


# Reference results of the streams once all input has been read.
STREAM_OHLC_BARS_SQL = BUILD_BARS_FROM_TICKS_SQL
STREAM_BAR_REVISIONS_MERGE_SQL = _all_revisions_merged_sql()
