"""Upserts, refresh, healing and catch-up on small stores."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from oscilla.plans.store import refresh_rows
from oscilla.sinks.versioned import committed_versions, read_latest, upsert, upsert_version, write_version
from oscilla.sources.tables import INDICATOR_STORE_SCHEMA
from tests.helpers import START, twelve_rows


def _store(spark, pairs):
    t = datetime(2025, 1, 1, tzinfo=timezone.utc)
    return spark.createDataFrame([("S", "6h", START + timedelta(hours=k), v, v, v, t) for k, v in pairs],
                                 INDICATOR_STORE_SCHEMA)


def test_upsert_replaces_whole_rows_and_keeps_the_rest(spark):
    target = _store(spark, [(1, 1.0), (2, 2.0), (3, 3.0)])
    updates = _store(spark, [(2, None), (3, 30.0), (4, 40.0)])
    got = {r.date_time.hour: r.slowd for r in upsert(target, updates, ["symbol", "timeframe", "date_time"]).collect()}
    assert got == {1: 1.0, 2: None, 3: 30.0, 4: 40.0}


def test_versioned_upsert_is_repeatable(spark, tmp_path):
    root = str(tmp_path / "store")
    seed = _store(spark, [(1, 1.0)])
    upd = _store(spark, [(1, 5.0), (2, 6.0)])
    keys = ["symbol", "timeframe", "date_time"]
    a = upsert_version(spark, root, upd, keys, INDICATOR_STORE_SCHEMA, seed=seed)
    b = upsert_version(spark, root, upd, keys, INDICATOR_STORE_SCHEMA, seed=seed)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert committed_versions(spark, root) == [1, 2]


def test_explicit_version_is_written_once(spark, tmp_path):
    root = str(tmp_path / "t")
    write_version(_store(spark, [(1, 1.0)]), root, 7)
    write_version(_store(spark, [(1, 99.0)]), root, 7)
    assert read_latest(spark, root, INDICATOR_STORE_SCHEMA).collect()[0].slowd == 1.0


def _raw(spark, rows):
    from pyspark.sql import functions as F
    df = spark.createDataFrame(rows, "symbol string, timeframe string, bucket_start timestamp_ntz, open double, "
                                     "high double, low double, close double")
    return df.select("symbol", "timeframe", "bucket_start",
                     *[F.col(c).cast("decimal(18,5)").alias(c) for c in ("open", "high", "low", "close")])


def _as_of(rows):
    return rows[-1][2] + timedelta(hours=1)


def test_refresh_writes_last_three_rows(spark):
    rows = twelve_rows()
    got = refresh_rows(_raw(spark, rows), _as_of(rows)).orderBy("date_time").collect()
    assert [r.date_time for r in got] == [r[2] for r in rows[-3:]]
    assert abs(got[-1].slowd - 70.0) < 1e-9 and got[-1].updated_at is not None


def test_heal_inside_and_outside_the_window(spark):
    rows = twelve_rows()
    base = {r.date_time: r for r in refresh_rows(_raw(spark, rows), _as_of(rows)).collect()}
    inside = list(rows)
    inside[10] = inside[10][:6] + (13.0,)
    healed = {r.date_time: r for r in refresh_rows(_raw(spark, inside), _as_of(rows)).collect()}
    assert healed[rows[9][2]].slowd == base[rows[9][2]].slowd
    assert healed[rows[10][2]].slowd != base[rows[10][2]].slowd
    outside = list(rows)
    outside[8] = outside[8][:6] + (15.0,)
    healed = {r.date_time: r for r in refresh_rows(_raw(spark, outside), _as_of(rows)).collect()}
    assert set(healed) == set(base) and rows[8][2] not in healed
    assert healed[rows[11][2]].slowd != base[rows[11][2]].slowd


def test_refresh_without_recent_bars_writes_nothing(spark):
    rows = twelve_rows()
    assert refresh_rows(_raw(spark, rows), _as_of(rows) + timedelta(days=60)).count() == 0


def test_refresh_rejects_heal_longer_than_lookback(spark):
    import pytest
    with pytest.raises(ValueError):
        refresh_rows(_raw(spark, twelve_rows()), datetime(2025, 2, 1), heal=40)
