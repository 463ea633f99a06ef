"""Outage: seven bars stored, five more arrive together; refresh heals the newest
three, catch-up writes every bar without a row."""

from datetime import timedelta, timezone

from pyspark.sql import functions as F

from oscilla.plans.store import catchup_after_outage, refresh_indicators
from oscilla.sources.tables import INDICATOR_STORE_SCHEMA, SERIES_CATALOG_SCHEMA
from tests.helpers import START, twelve_rows


def _folder(spark, tmp_path):
    folder = str(tmp_path / "tables")
    rows = twelve_rows("SYN_USD")  # made-up instrument for the test
    bars = spark.createDataFrame(rows, "symbol string, timeframe string, bucket_start timestamp_ntz, open double, "
                                       "high double, low double, close double")
    bars.select("symbol", "timeframe", "bucket_start",
                *[F.col(c).cast("decimal(18,5)").alias(c) for c in ("open", "high", "low", "close")]) \
        .write.parquet(f"{folder}/ohlc_bars.parquet")
    stamp = START.replace(tzinfo=timezone.utc)
    stored = [("SYN_USD", "6h", r[2], None, None, None, stamp) for r in rows[:7]]
    spark.createDataFrame(stored, INDICATOR_STORE_SCHEMA).write.parquet(f"{folder}/indicator_store.parquet")
    spark.createDataFrame([("SYN_USD", "6h", "6 hours", "s", "b", "i", "bucket_6h", True)],
                          SERIES_CATALOG_SCHEMA).write.parquet(f"{folder}/series_catalog.parquet")
    return folder, rows


def test_refresh_heals_only_the_newest_three(spark, tmp_path):
    folder, rows = _folder(spark, tmp_path)
    as_of = rows[-1][2] + timedelta(hours=1)
    out = refresh_indicators(spark, folder, as_of=as_of, out=str(tmp_path / "store"))
    written = {r.date_time for r in out.where(F.col("updated_at") > START.replace(tzinfo=timezone.utc)).collect()}
    assert written == {r[2] for r in rows[9:]}
    assert out.count() == 10  # bars 8 and 9 stay without a row


def test_catchup_writes_every_missing_bar(spark, tmp_path):
    folder, rows = _folder(spark, tmp_path)
    as_of = rows[-1][2] + timedelta(hours=1)
    out = catchup_after_outage(spark, folder, as_of=as_of, out=str(tmp_path / "store"))
    written = {r.date_time for r in out.where(F.col("updated_at") > START.replace(tzinfo=timezone.utc)).collect()}
    assert written == {r[2] for r in rows[7:]}
    assert out.count() == 12
    last = out.orderBy(F.col("date_time").desc()).first()
    assert abs(last.slowd - 70.0) < 1e-9
