"""Many refreshes in one plan: what each run would have written, given the bars known at its time.

A bar's states carry the time from which and until which they were the current one. Every state meets the runs that
read it (a refresh looks back a fixed number of buckets, so they are few), and the indicators of all runs are
computed side by side, each run of a series being a window partition of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oscilla import BAR_KEYS, SERIES_KEYS
from oscilla.functions.lookback import cutoff_buckets
from oscilla.functions.prices import PRICE_COLUMNS, finite_or_null
from oscilla.functions.time import epoch_micros, instant_micros, timeframe_width
from oscilla.operators.indicators import indicator_rows
from oscilla.operators.rolling import series_window
from oscilla.operators.slices import ROWS_PER_TASK


def bar_states(bars: DataFrame, revisions: DataFrame) -> DataFrame:
    """Every state of every bar: its prices, and ``known_from`` and ``known_until`` in microseconds (NULL: no bound).

    A revision is current from its publication until one with a higher id is published.
    """
    revised = revisions.select(*SERIES_KEYS, F.col("bucket_start").alias("date_time"), *(finite_or_null(c).alias(c) for c in PRICE_COLUMNS),
                               "revision_id", instant_micros("revised_at").alias("known_from")).distinct()
    states = revised.unionByName(bars.select(*BAR_KEYS, *PRICE_COLUMNS).withColumn("revision_id", F.lit(None).cast("long")), allowMissingColumns=True)
    newer = Window.partitionBy(*BAR_KEYS).orderBy(F.desc_nulls_last("revision_id")).rowsBetween(Window.unboundedPreceding, -1)
    return states.withColumn("known_until", F.min("known_from").over(newer)).drop("revision_id")


def runs_of_grid(last_run: Column, buckets: int) -> Column:
    """Of the runs at every multiple of a bar's width up to ``last_run`` (microseconds), those that read the bar once it has ended."""
    width = timeframe_width("timeframe")
    first = F.ceil(epoch_micros("date_time") / width + 1).cast("long") * width
    last = F.least(last_run, first + buckets * width)
    return F.when(first <= last, F.sequence(first, last, width))


def by_series(states: DataFrame, n_bars: int, buckets: int) -> DataFrame:
    """``states`` dealt out by series, so that a replay of all runs that read them (up to ``buckets`` for each of ``n_bars`` bars) shuffles nothing more."""
    tasks = max(states.sparkSession.sparkContext.defaultParallelism, n_bars * buckets // ROWS_PER_TASK + 1)
    return states.repartition(tasks, *SERIES_KEYS)


def replay_refreshes(states: DataFrame, runs: Column, k: int = 9, d: int = 3, cci_short: int = 3, cci_long: int = 9,
                     heal: int = 2, tol: float = 1e-3) -> DataFrame:
    """The rows that each run writes: ``run`` (microseconds), series, ``date_time``, ``slowd``, ``cci3``, ``cci9``.

    ``runs`` is an array of run times for each bar; runs that can't see the bar or don't read it are left out. A run sees
    the bars that have ended by its time, in their state at that time.
    """
    seen = states.withColumn("run", F.explode(runs)).withColumn("__w", timeframe_width("timeframe")).withColumn("__at", epoch_micros("date_time"))
    floor = F.col("run") - F.pmod("run", "__w")
    seen = seen.where((F.col("__at") + F.col("__w") <= F.col("run")) & (F.col("__at") >= floor - cutoff_buckets(k, d, cci_long, tol) * F.col("__w"))
                      & F.coalesce(F.col("known_from") <= F.col("run"), F.lit(True)) & F.coalesce(F.col("run") < F.col("known_until"), F.lit(True)))
    keys: Sequence[str] = (*SERIES_KEYS, "run")
    # A row is among the last if none follows at that distance; a rank from the end would sort all rows a second time.
    rows = indicator_rows(seen, k, d, cci_short, cci_long, keys).withColumn("__later", F.lead("date_time", heal + 1).over(series_window(keys)))
    return rows.where("__later IS NULL").drop("__later")
