"""The streaming indicator service: ticks in, bars and indicator rows kept
current, including after late ticks; and healing from a correction stream."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oscilla import SERIES_KEYS
from oscilla.operators.continuation import STATE_COLUMNS, continued_indicators
from oscilla.plans import defaults as P
from oscilla.plans.revisions import MERGED_COLUMNS, MERGED_SCHEMA
from oscilla.plans.store import STORE_COLUMNS, refresh_rows
from oscilla.session import run_dir
from oscilla.sinks.history import current_table, day_number, log_changes, read_history
from oscilla.sinks.versioned import committed_path, read_latest, upsert, write_version
from oscilla.sources.bars import distinct_bars, enabled_series
from oscilla.sources.tables import INDICATOR_STORE_SCHEMA, read_named
from oscilla.streaming.bars import apply_revision_batch, apply_tick_batch, read_bar_table, revision_source_glob
from oscilla.streaming.ticks import read_tick_stream, run_to_end, tick_source_glob

KEY = ["symbol", "timeframe", "date_time"]
#: How far before a change the state of its series is looked for first.
NEAR = timedelta(days=10)


def _last_before(history: DataFrame, first: DataFrame) -> DataFrame:
    """The state of each series in ``first`` after its newest bar before ``__from``."""
    state = F.max_by(F.struct("slowd", *STATE_COLUMNS), F.struct("date_time", "version")).alias("s")
    rows = history.join(first, [*SERIES_KEYS]).where(F.col("date_time") < F.col("__from"))
    return rows.groupBy(*SERIES_KEYS).agg(state).select(*SERIES_KEYS, "s.*")


def states_before(spark: SparkSession, root: str, first: DataFrame, earliest: date, commit: int) -> DataFrame | None:
    """States from which the series in ``first`` go on, as logged before ``commit``; None when nothing is logged.

    They are looked for in the ``NEAR`` before ``earliest``. Only series that were silent for all that time, or are new, are
    looked up in the whole log.
    """
    near = read_history(spark, root, commit, earliest - NEAR)
    if near is None:
        return None
    states = _last_before(near, first)
    silent = first.join(states, [*SERIES_KEYS], "left_anti")
    return states if silent.isEmpty() else states.unionByName(_last_before(read_history(spark, root, commit), silent))


def indicator_updates(spark: SparkSession, root: str, changed: DataFrame, earliest: date, commit: int) -> DataFrame:
    """Indicator rows to rewrite after ``changed`` bars, each with the state after it: every row of a touched
    series from its earliest changed bar on.

    Indicators at a bar depend only on earlier bars, so rows before the earliest change stay valid, and so do their states;
    new bars are always among the rewritten rows. Older bars are not read.
    """
    first = changed.groupBy(*SERIES_KEYS).agg(F.min("date_time").alias("__from"))
    bars = read_bar_table(spark, root, earliest).join(first, [*SERIES_KEYS]).where(F.col("date_time") >= F.col("__from"))
    states = states_before(spark, f"{root}/store", first, earliest, commit)
    return continued_indicators(bars, states, P.K_LEN, P.D_LEN, P.CCI_SHORT, P.CCI_LONG)


def indicator_stream(spark: SparkSession, source: str, root: str, seed_store: DataFrame,
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    """Ticks -> bars (``root/bars``) -> indicator store (``root/store``), per micro-batch.

    Each batch stamps its rows with its own processing time and logs the bars and indicator rows it changed, with what they
    replaced, as entry ``batch_id + 1``. A replayed batch finds its entry committed and writes nothing. Each logged row keeps the
    state after its bar, from which later batches go on.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        stamp = datetime.now(timezone.utc)
        changed = apply_tick_batch(batch, batch_id, root)
        earliest = changed.agg(F.min("date_time").cast("date")).first()[0]
        if earliest is None:
            return
        updates = indicator_updates(spark, root, changed, earliest, batch_id + 1)
        updates = updates.withColumns({"updated_at": F.lit(stamp), "day": day_number("date_time")})
        log_changes(updates, f"{root}/store", seed_store, KEY, batch_id + 1, ["day", *STATE_COLUMNS], earliest)

    return run_to_end(read_tick_stream(spark, source, max_files_per_trigger), handle, f"{root}/checkpoint",
                      available_now)


def stream_indicators(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The streaming service over the whole tick feed; returns the final indicator store."""
    root = out or run_dir(spark, "stream_indicators")
    seed = read_named(spark, folder, "indicator_store")
    indicator_stream(spark, tick_source_glob(folder), root, seed)
    return current_table(spark, f"{root}/store", seed, KEY).select(*STORE_COLUMNS)


def heal_stream(spark: SparkSession, source: str, root: str, bars_seed: DataFrame, store_seed: DataFrame,
                series: DataFrame, as_of: datetime | str = P.AS_OF, max_files_per_trigger: int | None = None,
                available_now: bool = True):
    """Apply corrections published by ``as_of`` as they stream in, and keep the
    refresh at ``as_of`` of the corrected bars upserted over ``store_seed``.

    Each batch merges its revisions into ``root/bars`` and rewrites
    ``root/store`` as the seed store plus the refresh of the current bars,
    so the final store equals the batch heal job for the same ``as_of``.
    """
    from oscilla.functions.time import instant_lit
    from oscilla.sources.tables import BAR_REVISIONS_SCHEMA
    reader = spark.readStream.schema(BAR_REVISIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source).where(F.col("revised_at") <= instant_lit(as_of))
    merged_schema = T.StructType.fromDDL(MERGED_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_revision_batch(batch, batch_id, root, bars_seed)
        bars = spark.read.schema(merged_schema).parquet(
            committed_path(spark, f"{root}/bars", batch_id + 1)).drop("revision_id")
        updates = refresh_rows(bars, as_of, series=series, time_col="date_time")
        merged = upsert(store_seed.select(*INDICATOR_STORE_SCHEMA.fieldNames()),
                        updates.select(*INDICATOR_STORE_SCHEMA.fieldNames()), KEY)
        write_version(merged, f"{root}/store", batch_id + 1)

    return run_to_end(stream, handle, f"{root}/checkpoint", available_now)


def stream_heal_late_bars(spark: SparkSession, folder: str, as_of: datetime | str = P.AS_OF,
                          out: str | None = None) -> DataFrame:
    """Healing driven by the correction stream; returns the final indicator store."""
    root = out or run_dir(spark, "stream_heal_late_bars")
    bars_seed = distinct_bars(read_named(spark, folder, "ohlc_bars")).withColumn(
        "revision_id", F.lit(None).cast("long")).select(*MERGED_COLUMNS)
    store_seed = read_named(spark, folder, "indicator_store")
    series = enabled_series(read_named(spark, folder, "series_catalog"))
    heal_stream(spark, revision_source_glob(folder), root, bars_seed, store_seed, series, as_of)
    return read_latest(spark, f"{root}/store", INDICATOR_STORE_SCHEMA, store_seed).select(*STORE_COLUMNS)
