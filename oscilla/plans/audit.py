"""Jobs that replay refreshes or rewrite history: what each run wrote, and rows that corrections left stale."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oscilla import SERIES_KEYS
from oscilla.functions.lookback import cutoff_buckets
from oscilla.functions.time import epoch_micros, instant_lit, timeframe_width, utc_micros
from oscilla.operators.replay import bar_states, by_series, replay_refreshes, runs_of_grid
from oscilla.plans.bars import raw_bars
from oscilla.plans.revisions import current_bars
from oscilla.plans.store import KEY, full_history_rows, stored
from oscilla.session import run_dir
from oscilla.sinks.history import log_changes, read_history
from oscilla.sources.bars import distinct_bars, enabled_series
from oscilla.sources.tables import read_named

#: Run times of a replayed week (UTC).
RUN_TIMES = tuple(datetime(2025, 6, 30) + timedelta(days=i) for i in range(8))
INDICATORS = ["slowd", "cci3", "cci9"]


def _states(spark: SparkSession, folder: str) -> DataFrame:
    """All states of the bars of enabled series."""
    states = bar_states(distinct_bars(raw_bars(spark, folder)), read_named(spark, folder, "bar_revisions"))
    return states.join(enabled_series(read_named(spark, folder, "series_catalog")).select(*SERIES_KEYS), [*SERIES_KEYS], "left_semi")


def indicator_store_history(spark: SparkSession, folder: str, run_times: Sequence[datetime | str] = RUN_TIMES,
                            out: str | None = None) -> DataFrame:
    """Refresh the store at each of ``run_times``, healing late bars, and return every row written with the one it replaced.

    All runs are computed in one plan and appended to the store's log in one write. Runs that are not later than the
    last one in the log at ``out`` are not repeated.
    """
    root = out or run_dir(spark, "indicator_store_history")
    logged = read_history(spark, root)
    done, last = logged.agg(F.max("version"), F.max(F.unix_micros("updated_at"))).first() if logged is not None else (None, None)
    runs = sorted({utc_micros(t) for t in run_times if last is None or utc_micros(t) > last})
    if runs:
        times = F.array(*(F.lit(t) for t in runs))
        ended, width = epoch_micros("date_time") + timeframe_width("timeframe"), timeframe_width("timeframe")
        rows = replay_refreshes(_states(spark, folder), F.filter(times, lambda t: (t >= ended) & (t <= ended + (cutoff_buckets() + 1) * width)))
        version = F.array_position(times, F.col("run")).cast("int") + (done or 0)
        updates = rows.select(version.alias("version"), *KEY, *INDICATORS, F.timestamp_micros("run").alias("updated_at"))
        log_changes(updates, root, stored(spark, folder), KEY, commit=(done or 0) + 1)
    return read_history(spark, root).select("version", *KEY, "updated_at", *INDICATORS, "is_new", *(f"old_{c}" for c in [*INDICATORS, "updated_at"]))


def refresh_at_each_bar_close(spark: SparkSession, folder: str) -> DataFrame:
    """For every bar, how its indicators changed between the first and last refresh that wrote it, with a run at each bar close."""
    newest = raw_bars(spark, folder).groupBy("timeframe").agg(F.max("bucket_start").alias("t"), F.count("*").alias("n")).where("t IS NOT NULL").collect()
    last_run = F.lit(None).cast("long")
    for row in newest:
        last_run = F.when(F.col("timeframe") == row["timeframe"], F.lit(utc_micros(row["t"])) + timeframe_width("timeframe")).otherwise(last_run)
    states = by_series(_states(spark, folder), sum(row["n"] for row in newest), cutoff_buckets())
    written = replay_refreshes(states, runs_of_grid(last_run, cutoff_buckets()))
    values = F.struct(*INDICATORS)
    per_bar = written.groupBy(*KEY).agg(F.count("run").alias("n_runs"), F.min("run").alias("first"), F.max("run").alias("last"),
                                        F.min_by(values, "run").alias("f"), F.max_by(values, "run").alias("l"))
    return per_bar.select(*KEY, "n_runs", F.timestamp_micros("first").alias("first_run"), F.timestamp_micros("last").alias("last_run"),
                          *(F.col(s)[c].alias(f"{name}_{c}") for c in INDICATORS for s, name in (("f", "first"), ("l", "last"))))


def rewrite_corrected_history(spark: SparkSession, folder: str, since: datetime | str = datetime(2025, 6, 1),
                              as_of: datetime | str = datetime(2025, 7, 1), rel_tol: float = 1e-6, out: str | None = None) -> DataFrame:
    """Rewrite every stored indicator row, however old, that corrections published after ``since`` and by ``as_of`` change.

    Only series with a correction in that time are computed again. Returns the changed rows with their values before and after.
    """
    root = out or run_dir(spark, "rewrite_corrected_history")
    revisions = read_named(spark, folder, "bar_revisions")
    revised = revisions.where((F.col("revised_at") > instant_lit(since)) & (F.col("revised_at") <= instant_lit(as_of))).select(*SERIES_KEYS).distinct()

    def values(at: datetime | str) -> DataFrame:
        return full_history_rows(current_bars(spark, folder, at).join(revised, [*SERIES_KEYS], "left_semi").repartition(*SERIES_KEYS))

    old = values(since).select(*KEY, *(F.col(c).alias(f"before_{c}") for c in INDICATORS), F.lit(True).alias("__had"))
    changed = F.col("__had").isNull()
    for c in INDICATORS:
        new, before = F.col(c), F.col(f"before_{c}")
        far = F.abs(new - before) > rel_tol * F.greatest(F.lit(1.0), F.abs(new))
        changed |= (new.isNull() != before.isNull()) | F.coalesce(far, F.lit(False))
    rows = values(as_of).join(old, KEY, "left").where(changed)
    seed = stored(spark, folder)
    befores = [f"before_{c}" for c in INDICATORS]
    updates = rows.select(F.lit(1).alias("version"), *KEY, *INDICATORS, instant_lit(as_of).alias("updated_at"), *befores)
    log_changes(updates, root, seed, KEY, commit=1, carried=befores)
    return read_history(spark, root).select(*KEY, "is_new", *(F.col(c).alias(a) for i in INDICATORS for c, a in ((f"before_{i}", f"old_{i}"), (i, i))))
