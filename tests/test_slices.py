"""How often ticks are shuffled, and how many of them a task holds."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from oscilla.functions.time import utc_micros
from oscilla.operators import slices
from oscilla.operators.neighbours import with_nearest
from oscilla.operators.replay import by_series, replay_refreshes, runs_of_grid
from oscilla.plans.feeds import bars_with_failover, mark_spikes
from oscilla.plans.ticks import bars_from_ticks, incremental_bars
from tests.helpers import START

TICK_DDL = "tick_id long, symbol string, ts timestamp_ntz, bid double, received_at timestamp"


def _ticks(spark, n=400):
    """Made-up ticks, three hours apart."""
    rows = [(i, "ab"[i % 2], START + timedelta(hours=3 * i), 1.0 + i % 7, START + timedelta(hours=3 * i)) for i in range(n)]
    return spark.createDataFrame(rows, TICK_DDL)


def _shuffles(frame, capsys):
    capsys.readouterr()
    frame.explain()
    return capsys.readouterr().out.count("Exchange hashpartitioning")


@pytest.fixture
def large_tables(spark):
    """Joins as for tables too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_bars_need_one_shuffle_of_the_ticks(spark, capsys, large_tables):
    assert _shuffles(bars_from_ticks(_ticks(spark)), capsys) == 1
    # The other one is of the days that late ticks touch.
    assert _shuffles(incremental_bars(_ticks(spark), START + timedelta(days=45)), capsys) == 2


def test_replayed_runs_are_not_shuffled(spark, capsys, large_tables):
    rows = [("A", "6h", START + timedelta(hours=6 * i), 2.0, 3.0, 1.0, 2.0, None, None) for i in range(40)]
    states = spark.createDataFrame(rows, "symbol string, timeframe string, date_time timestamp_ntz, open double, high double, low double, "
                                         "close double, known_from long, known_until long")
    last = F.lit(utc_micros(START + timedelta(days=10)))
    written = replay_refreshes(by_series(states, 40, 31), runs_of_grid(last, 31)).groupBy("symbol", "timeframe", "date_time").count()
    assert _shuffles(written, capsys) == 1
    assert sorted(r["count"] for r in written.collect()) == [1, 2, *[3] * 38]


def _largest_share(frame):
    return max(r["count"] for r in frame.groupBy(F.spark_partition_id()).count().collect())


def test_tasks_stay_small_however_many_rows_there_are(spark, monkeypatch, large_tables):
    monkeypatch.setattr(slices, "ROWS_PER_TASK", 20)
    rows = [("A", START + timedelta(hours=3 * i), i, 1.0 * i) for i in range(800)]
    table = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, id long, value double")
    found = with_nearest(table, F.col("value"), ["ts", "id"], before="b")
    assert found.count() == 800 and _largest_share(found.where("b IS NOT NULL")) <= 100


def test_spikes_are_sought_in_small_tasks(spark, monkeypatch, large_tables):
    monkeypatch.setattr(slices, "ROWS_PER_TASK", 20)
    rows = [(i, "A", START + timedelta(hours=3 * i), 50.0 if i % 100 == 7 else 2.0) for i in range(800)]  # made-up spikes
    marked = mark_spikes(spark.createDataFrame(rows, "tick_id long, symbol string, ts timestamp_ntz, bid double"))
    assert sorted(r["tick_id"] for r in marked.where("spike").collect()) == list(range(7, 800, 100))
    assert _largest_share(marked.where("bid > 0")) <= 100


def test_failover_bars_need_one_shuffle_of_the_quotes(spark, capsys):
    rows = [("main", "A", START, 1, 5.0), ("backup", "A", START, 2, 9.0), ("backup", "A", START + timedelta(hours=7), 3, 7.0)]
    quotes = spark.createDataFrame([*rows, *rows], "feed string, symbol string, ts timestamp_ntz, id long, bid double")
    bars = bars_with_failover(slices.in_slices(quotes))
    assert _shuffles(bars, capsys) == 1
    assert sorted((r["timeframe"], r["source"], r["open"], r["high"], r["n_ticks"]) for r in bars.collect()) == [
        ("1d", "main", 5.0, 5.0, 1), ("6h", "backup", 7.0, 7.0, 1), ("6h", "main", 5.0, 5.0, 1)]
