"""Streams replayed from several files, restarted, and compared with batch jobs."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from oscilla.plans.ticks import bars_from_ticks
from oscilla.operators.indicators import indicator_rows
from oscilla.sources.tables import INDICATOR_STORE_SCHEMA, read_named
from oscilla.streaming.bars import ohlc_stream, read_bar_table
from oscilla.streaming.indicators import indicator_stream
from oscilla.streaming.ticks import (
    QUARANTINE_DDL, TICK_DDL, dedup_stream, latest_quote_stream, quarantine_stream,
)
from oscilla.sinks.history import current_table, read_history
from oscilla.sinks.versioned import read_latest
from oscilla.streaming.ledger import read_ledger


def _split_feed(spark, folder, out, parts=4):
    """Write the tick feed as ``parts`` files in arrival order, each file repeating some
    ticks of the previous one (re-sent copies across files and batches)."""
    ticks = read_named(spark, folder, "ticks")
    ranked = ticks.withColumn("__part", F.ntile(parts).over(Window.orderBy("received_at", "tick_id")))
    paths = []
    for p in range(1, parts + 1):
        chunk = ranked.where((F.col("__part") == p) | ((F.col("__part") == p - 1) & (F.col("tick_id") % 7 == 0)))
        path = os.path.join(out, f"part{p}")
        chunk.drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed_dir(spark, folder, tmp_path, parts=4):
    src = str(tmp_path / "src")
    paths = _split_feed(spark, folder, str(tmp_path / "staged"), parts)
    os.makedirs(src)
    files = []
    for i, p in enumerate(paths):
        f = [x for x in os.listdir(p) if x.endswith(".parquet")][0]
        files.append((os.path.join(p, f), os.path.join(src, f"ticks-{i:03d}.parquet")))
    return src, files


def _link_newest_first(files):
    """Deliver the newest file first: every later file is late relative to what was seen.

    A stream reads files by the time they were last changed, so that is set here, too.
    """
    for i, ((a, _), (_, b)) in enumerate(zip(reversed(files), files)):
        os.link(a, b)
        os.utime(b, (1_700_000_000 + 60 * i,) * 2)


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_bars_stream_with_restart_equals_batch(spark, sf0001, tmp_path):
    src, files = _feed_dir(spark, sf0001, tmp_path)
    root = str(tmp_path / "out")
    for a, b in files[:2]:
        os.link(a, b)
    ohlc_stream(spark, src, root, max_files_per_trigger=1)
    for a, b in files[2:]:
        os.link(a, b)
    ohlc_stream(spark, src, root, max_files_per_trigger=1)   # restart from the checkpoint
    ohlc_stream(spark, src, root, max_files_per_trigger=1)   # nothing new: nothing changes
    cols = ["symbol", "timeframe", "date_time", "open", "high", "low", "close", "n_ticks"]
    want = _rows(bars_from_ticks(read_named(spark, sf0001, "ticks")), cols)
    assert _rows(read_bar_table(spark, root), cols) == want


def test_dedup_stream_emits_each_tick_once(spark, sf0001, tmp_path):
    src, files = _feed_dir(spark, sf0001, tmp_path, parts=3)
    root = str(tmp_path / "out")
    for a, b in files:
        os.link(a, b)
    dedup_stream(spark, src, root, max_files_per_trigger=1)
    dedup_stream(spark, src, root, max_files_per_trigger=1)
    out = read_ledger(spark, f"{root}/ticks", schema=TICK_DDL + ", day string, batch bigint")
    n = read_named(spark, sf0001, "ticks").select("tick_id").distinct().count()
    assert out.count() == n and out.select("tick_id").distinct().count() == n


def _check_indicators(spark, folder, got):
    """``got`` holds the indicators of all bars of the feed, computed over whole series."""
    bars = bars_from_ticks(read_named(spark, folder, "ticks"))
    want = indicator_rows(bars.repartition("symbol", "timeframe"))
    cols = ["symbol", "timeframe", "date_time"]
    g = {tuple(r[:3]): r for r in got.select(*cols, "slowd", "cci3", "cci9").collect()}
    w = {tuple(r[:3]): r for r in want.collect()}
    assert set(g) == set(w)
    for k, r in w.items():
        for c in ("slowd", "cci3", "cci9"):
            a, b = g[k][c], r[c]
            assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1, abs(b)), (k, c)


def test_indicator_stream_equals_batch_recomputation(spark, sf0001, tmp_path):
    src, files = _feed_dir(spark, sf0001, tmp_path, parts=3)
    for a, b in files:
        os.link(a, b)
    root = str(tmp_path / "out")
    seed = spark.createDataFrame([], INDICATOR_STORE_SCHEMA)
    indicator_stream(spark, src, root, seed, max_files_per_trigger=1)
    indicator_stream(spark, src, root, seed, max_files_per_trigger=1)  # a restart without new files changes nothing
    history = read_history(spark, f"{root}/store")
    assert {r[0] for r in history.select("version").distinct().collect()} == {1, 2, 3}
    replaced = history.where("NOT is_new").select("symbol", "timeframe", "date_time", "version", "old_updated_at")
    written = history.select("symbol", "timeframe", "date_time", F.col("version").alias("earlier"), "updated_at")
    found = replaced.join(written, ["symbol", "timeframe", "date_time"]).where("earlier < version AND updated_at = old_updated_at")
    assert replaced.count() == found.count() > 0
    got = current_table(spark, f"{root}/store", seed, ["symbol", "timeframe", "date_time"])
    _check_indicators(spark, sf0001, got)


def test_indicator_stream_with_files_in_reverse_order(spark, sf0001, tmp_path):
    src, files = _feed_dir(spark, sf0001, tmp_path, parts=3)
    _link_newest_first(files)
    root = str(tmp_path / "out")
    seed = spark.createDataFrame([], INDICATOR_STORE_SCHEMA)
    indicator_stream(spark, src, root, seed, max_files_per_trigger=1)
    _check_indicators(spark, sf0001, current_table(spark, f"{root}/store", seed, ["symbol", "timeframe", "date_time"]))


def test_quarantine_and_quote_streams(spark, sf0001, tmp_path):
    src, files = _feed_dir(spark, sf0001, tmp_path, parts=2)
    for a, b in files:
        os.link(a, b)
    root = str(tmp_path / "q")
    quarantine_stream(spark, src, root, max_files_per_trigger=1)
    main = read_ledger(spark, f"{root}/main", schema=TICK_DDL + ", day string, batch bigint")
    late = read_ledger(spark, f"{root}/quarantine", schema=QUARANTINE_DDL)
    total = read_named(spark, sf0001, "ticks").select("tick_id").distinct().count()
    assert main.count() + late.count() == total
    assert late.where(F.col("delay_s") <= 3600).count() == 0
    qroot = str(tmp_path / "quotes")
    latest_quote_stream(spark, src, qroot, max_files_per_trigger=1)
    from pyspark.sql import types as T
    quotes = read_latest(spark, f"{qroot}/quotes", T.StructType.fromDDL(
        "symbol string, ts timestamp_ntz, bid double, ask double, tick_id bigint"))
    assert quotes.count() == quotes.select("symbol").distinct().count() > 0


def test_bars_stream_with_files_in_reverse_order(spark, sf0001, tmp_path):
    src, files = _feed_dir(spark, sf0001, tmp_path, parts=4)
    _link_newest_first(files)
    root = str(tmp_path / "out")
    ohlc_stream(spark, src, root, max_files_per_trigger=1)
    cols = ["symbol", "timeframe", "date_time", "open", "high", "low", "close", "n_ticks"]
    want = _rows(bars_from_ticks(read_named(spark, sf0001, "ticks")), cols)
    assert _rows(read_bar_table(spark, root), cols) == want
