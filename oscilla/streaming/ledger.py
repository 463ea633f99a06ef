"""The tick ledger: every distinct tick a stream has accepted, by day and batch.

Micro-batch ``b`` appends the ticks whose ``tick_id`` no earlier batch
accepted, partitioned by day (see :mod:`oscilla.sinks.batchlog`). Copies of
a tick share its ``ts``, so only the day partitions the batch touches are
read for that check. A replayed batch that already committed writes nothing,
so the ledger never holds a tick twice, and nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oscilla.sinks.batchlog import append_batch, read_batches


def with_day(df: DataFrame, ts: str = "ts") -> DataFrame:
    return df.withColumn("day", F.date_format(F.col(ts), "yyyy-MM-dd"))


def batch_days(df: DataFrame) -> list[str]:
    """Distinct days of a micro-batch; bounded by the calendar, used for partition pruning."""
    return df.agg(F.collect_set("day")).first()[0]


def read_ledger(spark: SparkSession, root: str, days: list[str] | None = None,
                max_batch: int | None = None, schema: str | None = None) -> DataFrame | None:
    """Ledger rows, optionally only of ``days`` and of batches up to ``max_batch``."""
    df = read_batches(spark, root, schema, max_batch=max_batch)
    if df is not None and days is not None:
        df = df.where(F.col("day").isin(days))
    return df


def accept(batch: DataFrame, batch_id: int, root: str, schema: str) -> DataFrame:
    """Record the batch's first-seen ticks in the ledger and return them.

    ``batch`` must have ``tick_id`` and ``day`` columns; ``schema`` is the
    DDL of the ledger columns (including ``day`` and ``batch``). Rows are
    gathered by day before the write, and a day with many ticks is split over several tasks.
    The returned rows are persisted for the rest of the micro-batch (the
    caller releases them with ``unpersist()``); a replayed batch that had
    already committed gets its committed rows back instead.
    """
    spark = batch.sparkSession
    fresh = batch.distinct().persist()
    days = batch_days(fresh)
    earlier = read_ledger(spark, root, days, batch_id - 1, schema)
    kept = fresh if earlier is None else fresh.join(
        earlier.select("tick_id", "day"), ["tick_id", "day"], "left_anti")
    out = kept.withColumn("batch", F.lit(batch_id).cast("long")).hint("rebalance", "day").persist()
    attempt = append_batch(out, root, batch_id, partition_by=("day",))
    fresh.unpersist()
    if attempt is None:
        return out
    out.unpersist()
    return read_batches(spark, root, schema, batches=[batch_id]).where(F.col("day").isin(days))
