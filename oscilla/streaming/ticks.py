"""Streaming jobs on the tick feed: deduplication, late-tick quarantine and
the latest quote per instrument."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oscilla.functions.time import MICROS_PER_SECOND, epoch_micros, instant_micros
from oscilla.session import run_dir
from pyspark.sql import types as T

from oscilla.sinks.batchlog import append_batch, read_batches
from oscilla.sinks.versioned import read_before, read_latest, upsert, write_version
from oscilla.sources.tables import TICKS_SCHEMA, table_path
from oscilla.sources.ticks import normalize_symbol, valid_bid
from oscilla.streaming.ledger import accept, read_ledger, with_day

TICK_COLUMNS = [f.name for f in TICKS_SCHEMA.fields]
TICK_DDL = ("tick_id bigint, symbol string, ts timestamp_ntz, bid double, ask double, received_at timestamp, "
             "feed string, conditions string")


def tick_source_glob(folder: str) -> str:
    """A stream source path matching only the ticks table file of a folder of tables."""
    p = table_path(folder, "ticks")
    return p[:-1] + f"[{p[-1]}]"


def read_tick_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ticks as a stream, in file order, with the declared tick schema."""
    reader = spark.readStream.schema(TICKS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_to_end(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
               processing_time: str = "5 seconds"):
    """Start ``stream`` through ``handler`` (a foreachBatch function).

    With ``available_now`` the query drains what is there and stops (tests,
    catch-up runs); otherwise it runs on a processing-time trigger and the
    started query is returned.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.trigger(processingTime=processing_time).start()


# --- deduplication -----------------------------------------------------------------

def dedup_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                 available_now: bool = True):
    """Deliver every distinct tick once into the append-only table ``root/ticks``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        accept(with_day(batch.select(*TICK_COLUMNS)), batch_id, f"{root}/ticks",
               TICK_DDL + ", day string, batch bigint").unpersist()

    return run_to_end(read_tick_stream(spark, source, max_files_per_trigger), handle, f"{root}/checkpoint",
                      available_now)


def stream_tick_dedup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Streamed deduplication of the feed; returns the delivered ticks."""
    root = out or run_dir(spark, "stream_tick_dedup")
    dedup_stream(spark, tick_source_glob(folder), root)
    return read_ledger(spark, f"{root}/ticks", schema=TICK_DDL + ", day string, batch bigint").select(*TICK_COLUMNS)


# --- late-tick quarantine ------------------------------------------------------------

QUARANTINE_DDL = ("tick_id bigint, symbol string, ts timestamp_ntz, received_at timestamp, delay_s double, "
                  "day string, batch bigint")


def quarantine_stream(spark: SparkSession, source: str, root: str, allowed_delay_s: float = 3600.0,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Route each distinct tick to ``root/main`` or, when later than allowed, ``root/quarantine``."""
    limit_us = int(allowed_delay_s * MICROS_PER_SECOND)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = accept(with_day(batch.select(*TICK_COLUMNS)), batch_id, f"{root}/ledger",
                       TICK_DDL + ", day string, batch bigint")
        delay = instant_micros("received_at") - epoch_micros("ts")
        tagged = fresh.withColumn("__delay", delay)
        late = tagged.where(F.col("__delay") > F.lit(limit_us))
        append_batch(late.select("tick_id", "symbol", "ts", "received_at",
                                 (F.col("__delay") / F.lit(float(MICROS_PER_SECOND))).alias("delay_s"), "day",
                                 "batch"),
                     f"{root}/quarantine", batch_id, partition_by=("day",))
        append_batch(tagged.where(F.col("__delay") <= F.lit(limit_us)).drop("__delay"),
                     f"{root}/main", batch_id, partition_by=("day",))
        fresh.unpersist()

    return run_to_end(read_tick_stream(spark, source, max_files_per_trigger), handle, f"{root}/checkpoint",
                      available_now)


def stream_late_tick_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Streamed quarantine of ticks received more than an hour after their time; returns it."""
    root = out or run_dir(spark, "stream_late_tick_quarantine")
    quarantine_stream(spark, tick_source_glob(folder), root)
    q = read_batches(spark, f"{root}/quarantine", QUARANTINE_DDL)
    if q is None:
        return spark.createDataFrame([], QUARANTINE_DDL).drop("day", "batch")
    return q.drop("day", "batch")


# --- latest quote --------------------------------------------------------------------

QUOTE_DDL = "symbol string, ts timestamp_ntz, bid double, ask double, tick_id bigint"


def latest_quote_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Keep the newest valid quote per instrument in the versioned table ``root/quotes``.

    The per-symbol state is Spark's streaming aggregation state (one row per
    instrument, checkpointed); a late tick only wins if it is newer. Each
    micro-batch upserts the changed symbols as version ``batch_id + 1``.
    """
    ticks = read_tick_stream(spark, source, max_files_per_trigger)
    valid = ticks.where(valid_bid("bid")).withColumn("symbol", normalize_symbol("symbol"))
    newest = (valid.groupBy("symbol")
              .agg(F.max_by(F.struct("ts", "bid", "ask", "tick_id"), F.struct("ts", "tick_id")).alias("q"))
              .select("symbol", "q.ts", "q.bid", "q.ask", "q.tick_id"))
    schema = T.StructType.fromDDL(QUOTE_DDL)

    def handle(changed: DataFrame, batch_id: int) -> None:
        target = f"{root}/quotes"
        prev = read_before(spark, target, batch_id + 1, schema)
        merged = upsert(prev, changed.select(*schema.fieldNames()), ["symbol"])
        write_version(merged, target, batch_id + 1)

    writer = (newest.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", f"{root}/checkpoint"))
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.trigger(processingTime="5 seconds").start()


def stream_latest_quote(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Streamed latest valid quote of every instrument; returns the final quote table."""
    root = out or run_dir(spark, "stream_latest_quote")
    latest_quote_stream(spark, tick_source_glob(folder), root)
    return read_latest(spark, f"{root}/quotes", T.StructType.fromDDL(QUOTE_DDL))


# Reference results of the streams once the whole feed has been read.
STREAM_TICK_DEDUP_SQL = "SELECT DISTINCT * FROM ticks"

STREAM_LATE_TICK_QUARANTINE_SQL = """
SELECT DISTINCT tick_id, symbol, ts, received_at, (epoch_us(received_at) - epoch_us(ts)) / 1000000.0 AS delay_s
FROM ticks WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000"""

STREAM_LATEST_QUOTE_SQL = """
WITH v AS (SELECT DISTINCT tick_id, upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol, ts, bid, ask
           FROM ticks WHERE bid IS NOT NULL AND isfinite(bid) AND bid > 0)
SELECT symbol, ts, bid, ask, tick_id FROM v
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, tick_id DESC) = 1"""
