"""Nearest values across slices of time, against a plain loop; and missing buckets of a series that is off the clock."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from oscilla.operators.neighbours import with_nearest
from oscilla.plans.bars import bar_gap_report
from tests.helpers import START


def test_neighbours_may_lie_weeks_away(spark):
    rng, rows, at = random.Random(2), [], START
    for i in range(300):
        at += timedelta(seconds=rng.choice([0, 0, 1, 3600, 86400, 20 * 86400]))
        rows.append((rng.choice("AAB"), at, i, rng.random() if rng.random() < .6 else None))
    table = spark.createDataFrame([*rows, *rows[:40]], "symbol string, ts timestamp_ntz, id long, value double")
    for own in (False, True):
        found = with_nearest(table, F.col("value"), ["ts", "id"], before="b", after="a", own=own).collect()
        assert len(found) == len(rows)
        for r in found:
            same = [v for s, _, i, v in rows if s == r["symbol"] and v is not None and (i < r["id"] or own and i == r["id"])]
            later = [v for s, _, i, v in rows if s == r["symbol"] and v is not None and i > r["id"]]
            assert (r["b"], r["a"]) == (same[-1] if same else None, later[0] if later else None)


def test_gaps_lie_on_the_grid_of_the_first_bar(spark, tmp_path):
    hours = [0, 7, 18, 36]  # the bar at 07:00 fills no slot
    rows = [("S", "6h", datetime(2025, 1, 6) + timedelta(hours=h)) for h in hours]
    bars = spark.createDataFrame(rows, "symbol string, timeframe string, bucket_start timestamp_ntz")
    bars.withColumns({c: F.lit(1).cast("decimal(18,5)") for c in ("open", "high", "low", "close")}).write.parquet(str(tmp_path / "ohlc_bars.parquet"))
    missing = sorted(r["missing_start"] for r in bar_gap_report(spark, str(tmp_path)).collect())
    assert missing == [datetime(2025, 1, 6) + timedelta(hours=h) for h in (6, 12, 24, 30)]
