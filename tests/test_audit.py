"""Replayed refreshes, store history and corrected history against plain loops."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from oscilla.plans import audit
from oscilla.plans.store import KEY, stored
from oscilla.sinks.history import current_table, log_changes, read_history
from oscilla.sources.tables import INDICATOR_STORE_SCHEMA
from tests.compare import spark_rows
from tests.helpers import START
from tests.plain import refreshed


def _same(a, b) -> bool:
    return (a is None) == (b is None) and (a is None or abs(a - b) <= 1e-9 * max(1, abs(b)))


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    """A made-up series of each timeframe with an outage, corrections out of order and a late bar; and a disabled one."""
    folder = str(tmp_path_factory.mktemp("market"))
    bars, revisions = [], []
    for symbol, timeframe, hours in (("A", "6h", 6), ("A", "1d", 24), ("OFF", "6h", 6)):
        for i in range(70):
            if i not in (20, 33) and not 40 <= i < 45:
                low = 10 + (i * 7) % 5
                bars.append((symbol, timeframe, START + timedelta(hours=hours * i), 12., low + 3. + i % 3, float(low), low + (i * 5) % 3 + .5))
    at = START + timedelta(hours=6 * 20)
    revisions = [(1, "A", "6h", START + timedelta(hours=30), 12., 19., 9., 11., START + timedelta(hours=50)),
                 (2, "A", "6h", START + timedelta(hours=30), 12., 17., 8., 12., START + timedelta(hours=44)),
                 (3, "A", "6h", at, 12., 15., 9., 10., at + timedelta(hours=40)), (4, "A", "1d", START, 12., 22., 9., None, START + timedelta(days=9))]
    prices = ", ".join(f"{c} double" for c in ("open", "high", "low", "close"))

    def save(name, rows, ddl):
        frame = spark.createDataFrame(rows, ddl)
        frame = frame.select(*(F.col(c).cast("decimal(18,5)").alias(c) if c in ("open", "high", "low", "close") else c for c in frame.columns))
        frame.coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    save("ohlc_bars", [*bars, bars[5]], f"symbol string, timeframe string, bucket_start timestamp_ntz, {prices}")
    stamped = [(*r[:8], r[8].replace(tzinfo=timezone.utc)) for r in revisions]
    save("bar_revisions", [*stamped, stamped[0]], f"revision_id long, symbol string, timeframe string, bucket_start timestamp_ntz, {prices}, revised_at timestamp")
    catalog = [(s, t, "", "", f"{s}_{t}_bars", f"{s}_{t}", "", s != "OFF") for s, t in (("A", "6h"), ("A", "1d"), ("OFF", "6h"))]
    save("series_catalog", catalog,
         "symbol string, timeframe string, bucket_width string, schema_name string, bar_table string, indicator_table string, bucket_column string, enabled boolean")
    save("indicator_store", [("A", "6h", START + timedelta(hours=6 * i), float("nan"), None, 1., datetime(2025, 1, 1, tzinfo=timezone.utc)) for i in range(12)],
         INDICATOR_STORE_SCHEMA)
    states = [(s, t, b, h, lo, c, None, None) for s, t, b, _, h, lo, c in bars if s == "A"]
    return folder, states + [(s, t, b, h, lo, c, i, p) for i, s, t, b, _, h, lo, c, p in revisions]


def test_replay_equals_a_loop_over_all_runs(spark, market):
    folder, states = market
    expected: dict = {}
    for timeframe, width in (("6h", timedelta(hours=6)), ("1d", timedelta(days=1))):
        own = [s for s in states if s[1] == timeframe]
        for i in range(1, 71):
            for key, values in refreshed(own, START + i * width).items():
                expected.setdefault(key, []).append((START + i * width, values))
    found = {tuple(r[:3]): r for r in spark_rows(audit.refresh_at_each_bar_close(spark, folder))}
    assert found.keys() == expected.keys()
    for key, runs in expected.items():
        row = found[key]
        assert row[3:6] == (len(runs), runs[0][0], runs[-1][0]), key
        assert all(_same(row[6 + 2 * i + j], runs[-j][1][i]) for i in range(3) for j in (0, 1)), key


def test_history_tells_what_each_run_replaced(spark, market, tmp_path):
    folder, states = market
    runs, root = [START + timedelta(days=d, hours=5) for d in (2, 3, 5, 9, 17)], str(tmp_path / "store")
    table = {tuple(r[:3]): r[3:] for r in spark_rows(stored(spark, folder))}
    first, expected = dict(table), {}
    for version, run in enumerate(runs, 1):
        for key, values in refreshed(states, run).items():
            expected[(version, *key)] = (*values, run), table.get(key)
            table[key] = (*values, run)
    audit.indicator_store_history(spark, folder, runs[:3], out=root)
    for _ in range(2):  # a repeated run adds nothing
        history = audit.indicator_store_history(spark, folder, runs, out=root)
    rows = {tuple(r[:4]): r for r in spark_rows(history)}
    assert rows.keys() == expected.keys() and history.count() == len(rows)
    for key, (new, old) in expected.items():
        row = rows[key]
        assert row[4] == new[3] and all(_same(a, b) for a, b in zip(row[5:8], new)) and row[8] == (old is None), key
        assert all(a == b if isinstance(b, (str, datetime)) else _same(a, b) for a, b in zip(row[9:], old or [None] * 4)), key
    final = {tuple(r[:3]): r[3:] for r in spark_rows(current_table(spark, root, stored(spark, folder), KEY))}
    assert final.keys() == table.keys() and all(final[k][3] == table[k][3] for k in table)
    undone = dict(final)
    for key in sorted(rows, reverse=True):
        undone[key[1:]] = rows[key][9:]
        if rows[key][8]:
            del undone[key[1:]]
    assert undone == first


def test_equal_rows_are_not_logged_again(spark, tmp_path):
    root, day = str(tmp_path / "log"), datetime(2025, 1, 1, tzinfo=timezone.utc)
    seed = spark.createDataFrame([("S", "6h", START, float("nan"), None, 1., day)], INDICATOR_STORE_SCHEMA)
    both = spark.createDataFrame([("S", "6h", START + timedelta(days=i), float("nan"), None, 1., day) for i in range(2)], INDICATOR_STORE_SCHEMA)
    for version in (1, 2):
        log_changes(both.withColumn("version", F.lit(version)), root, seed, KEY)
    assert [(r["version"], r["is_new"]) for r in read_history(spark, root).collect()] == [(1, True)]
    assert current_table(spark, root, seed, KEY).count() == 2


def test_corrected_history_is_rewritten_once(spark, sf0001, tmp_path):
    root, seed = str(tmp_path / "store"), stored(spark, sf0001)
    rows = audit.rewrite_corrected_history(spark, sf0001, out=root).collect()
    table = {tuple(r[:3]): r for r in spark_rows(current_table(spark, root, seed, KEY))}
    audit.rewrite_corrected_history(spark, sf0001, out=root)
    assert table == {tuple(r[:3]): r for r in spark_rows(current_table(spark, root, seed, KEY))}
    before = {tuple(r[:3]): r for r in spark_rows(seed)}
    assert rows and all((tuple(r[:3]) in before) != r["is_new"] for r in rows)
    changed = {tuple(r[:3]): (r["slowd"], r["cci3"], r["cci9"]) for r in rows}
    assert {k: v[3:6] for k, v in table.items() if k in changed} == changed
    assert {k: v for k, v in table.items() if k not in changed} == {k: v for k, v in before.items() if k not in changed}
