"""Bar preparation, bucketing and tick hygiene on small hand-made inputs."""

from datetime import datetime, timedelta
from decimal import Decimal


from oscilla.functions.lookback import cutoff_buckets, ema_warmup, lookback_buckets
from oscilla.functions.time import time_bucket
from oscilla.operators.ohlc import ohlc_from_ticks, resample_bars
from oscilla.plans.bars import clean
from oscilla.sources.bars import cast_bars, distinct_bars, normalize_columns, scan_lookback
from oscilla.sources.ticks import clean_ticks, normalize_symbol
from tests.helpers import RAW_BAR_DDL, bars_df, twelve_rows
from oscilla.operators.indicators import with_indicators

TICK_DDL = ("tick_id bigint, symbol string, ts timestamp_ntz, bid double, ask double, received_at timestamp, "
            "feed string, conditions string")


def test_lookback_sizes():
    assert ema_warmup(3) == 10 and ema_warmup(10) == 35 and ema_warmup(1) == 0
    assert lookback_buckets() == 26 and cutoff_buckets() == 31


def test_bucket_edges_are_epoch_aligned(spark):
    df = spark.createDataFrame([(datetime(2025, 1, 6, 5, 59, 59, 999999),), (datetime(2025, 1, 6, 6, 0),)],
                               "ts timestamp_ntz")
    got = [r[0] for r in df.select(time_bucket("ts", "6 hours")).collect()]
    assert got == [datetime(2025, 1, 6, 0, 0), datetime(2025, 1, 6, 6, 0)]


def test_bucket_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.createDataFrame([(datetime(2025, 1, 6, 23, 30),)], "ts timestamp_ntz")
        assert df.select(time_bucket("ts", "1 day")).collect()[0][0] == datetime(2025, 1, 6)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_ohlc_ties_break_by_sequence_number(spark):
    t = datetime(2025, 1, 6, 1)
    # Made-up ticks for the test: a lower-case spelling, equal timestamps, a re-sent copy, bad bids.
    rows = [(5, "abc ", t, 2.0, None, None, "primary", None),
            (3, "ABC", t, 1.0, None, None, "primary", None),
            (9, "ABC", t + timedelta(hours=1), 7.0, None, None, "primary", None),
            (8, "ABC", t + timedelta(hours=1), 6.0, None, None, "primary", None),
            (8, "ABC", t + timedelta(hours=1), 6.0, None, None, "primary", None),  # made-up re-sent copy
            (10, "ABC", t, float("nan"), None, None, "backup", None),
            (11, "ABC", t, -1.0, None, None, "backup", None)]
    df = spark.createDataFrame(rows, TICK_DDL)
    bars = {r.timeframe: r for r in ohlc_from_ticks(clean_ticks(df)).collect()}
    six = bars["6h"]
    assert (six.open, six.close, six.high, six.low, six.n_ticks) == (1.0, 7.0, 7.0, 1.0, 4)
    assert six.symbol == "ABC" and bars["1d"].date_time == datetime(2025, 1, 6)


def test_symbol_normalisation():
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    got = spark.createDataFrame([(" aurm_usd\t",)], "s string").select(normalize_symbol("s")).collect()[0][0]
    assert got == "AURM_USD"


def test_mixed_types_are_normalised(spark):
    df = spark.createDataFrame([("2025-01-06 06:00:00", Decimal("1.5"), Decimal("2"), Decimal("1"), Decimal("1.75"))],
                               "Bucket_6H string, Open decimal(18,5), High decimal(18,5), Low decimal(18,5), "
                               "Close decimal(18,5)")
    out = cast_bars(normalize_columns(df, "bucket_6h"))
    assert dict(out.dtypes) == {"date_time": "timestamp_ntz", "open": "double", "high": "double",
                                "low": "double", "close": "double"}
    assert out.collect()[0].date_time == datetime(2025, 1, 6, 6)


def test_dirty_bars_are_cleaned_before_windows(spark):
    rows = twelve_rows()
    rows[3] = rows[3][:3] + (0.0,) + rows[3][4:]          # open = 0
    rows[5] = rows[5][:6] + (None,)                        # close missing
    rows[6] = rows[6][:5] + (-1.0,) + rows[6][6:]          # negative low stays
    kept = clean(bars_df(spark, rows))
    assert kept.count() == 10
    out = with_indicators(kept).orderBy("date_time").collect()
    first = next(i for i, r in enumerate(out) if r.slowd is not None)
    assert first == 8  # the 9th kept bar, i.e. original row 11


def test_repeated_raw_bars_count_once(spark):
    t = datetime(2025, 1, 6)
    raw = spark.createDataFrame([("S", "6h", t, Decimal(1), Decimal(2), Decimal(1), Decimal(2))] * 3, RAW_BAR_DDL)
    assert distinct_bars(raw).count() == 1
    assert distinct_bars(raw, cluster_by_series=True).count() == 1


def test_cutoff_edge(spark):
    as_of = datetime(2025, 2, 1, 13, 0)
    cut = datetime(2025, 2, 1, 12, 0) - timedelta(hours=6 * 31)
    rows = [("S", "6h", cut, 1.0, 1.0, 1.0, 1.0), ("S", "6h", cut - timedelta(hours=6), 1.0, 1.0, 1.0, 1.0),
            ("S", "6h", as_of + timedelta(days=3), 1.0, 1.0, 1.0, 1.0)]
    got = sorted(r.date_time for r in scan_lookback(bars_df(spark, rows), as_of).collect())
    assert got == [cut, as_of + timedelta(days=3)]


def test_cutoff_reaches_the_scan(spark, tmp_path):
    from oscilla.sources.bars import scan_lookback_raw
    path = str(tmp_path / "bars")
    spark.createDataFrame([("S", "6h", datetime(2025, 1, 6), Decimal(1), Decimal(1), Decimal(1), Decimal(1))],
                          RAW_BAR_DDL).write.parquet(path)
    plan = scan_lookback_raw(spark.read.parquet(path), datetime(2025, 2, 1))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(bucket_start), GreaterThanOrEqual(bucket_start" in plan


def test_resample_rolls_up_by_day(spark):
    rows = [("S", "6h", datetime(2025, 1, 6, h), float(h + 1), float(h + 5), float(h), float(h + 2)) for h in (0, 6, 12)]
    out = resample_bars(bars_df(spark, rows), 86_400_000_000).collect()[0]
    assert (out.open, out.high, out.low, out.close, out.n_bars) == (1.0, 17.0, 0.0, 14.0, 3)


def test_per_series_tables_are_read_through_the_catalog(spark, tmp_path):
    from oscilla.sources.bars import read_series_tables
    from oscilla.sources.tables import SERIES_CATALOG_SCHEMA
    loc = str(tmp_path / "db")
    # Made-up per-series tables in the original layout: upper-case names, own bucket column.
    six = spark.createDataFrame([("2025-01-06 06:00:00", Decimal("2.5"), Decimal("3"), Decimal("2"), Decimal("2.75"))],
                                "Bucket_6H string, Open decimal(18,5), High decimal(18,5), Low decimal(18,5), "
                                "Close decimal(18,5)")
    six.write.parquet(f"{loc}/metals/ohlc_6h_syn")
    day = spark.createDataFrame([(datetime(2025, 1, 6), 1.0, 2.0, 0.5, 1.5)],
                                "bucket_daily timestamp_ntz, open double, high double, low double, close double")
    day.write.parquet(f"{loc}/metals/ohlc_1d_syn")
    catalog = spark.createDataFrame([
        ("SYN", "6h", "6 hours", "metals", "ohlc_6h_syn", "ind_6h", "bucket_6h", True),
        ("SYN", "1d", "1 day", "metals", "ohlc_1d_syn", "ind_1d", "bucket_daily", True),
        ("SYN", "1w", "7 days", "metals", "missing", "ind_1w", "bucket_w", False)], SERIES_CATALOG_SCHEMA)
    got = sorted(tuple(r) for r in read_series_tables(spark, catalog, loc).collect())
    assert got == [("SYN", "1d", datetime(2025, 1, 6), 1.0, 2.0, 0.5, 1.5),
                   ("SYN", "6h", datetime(2025, 1, 6, 6), 2.5, 3.0, 2.0, 2.75)]
