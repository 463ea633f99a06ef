"""Indicators that go on from a saved state, compared with plain loops over the whole series."""

import random
from datetime import timedelta

from pyspark.sql import functions as F

from oscilla.operators.continuation import continued_indicators
from oscilla.sinks.history import day_number
from oscilla.sinks.versioned import write_version
from oscilla.streaming.indicators import states_before
from tests.helpers import START, approx, bars_df
from tests.plain import indicators


def _prices(n=40):
    """Made-up bars with long flat stretches, in which there is no %K, and some missing prices."""
    rng, out = random.Random(3), []
    for i in range(n):
        low = 5.0 if 12 <= i < 26 else float(rng.randint(3, 30))
        high = low if 12 <= i < 26 else low + rng.randint(0, 6)
        out.append((None if i == 32 else high, low, (high + low) / 2))
    return out


def test_every_cut_of_a_series_gives_the_values_of_the_whole(spark):
    prices = _prices()
    want = indicators(prices)
    bars, cuts = [], range(0, len(prices))
    for cut in cuts:  # one series for each place at which it can be cut
        for i, (high, low, close) in enumerate(prices):
            bars.append((f"s{cut}", "6h", START + timedelta(hours=6 * i), 0.0, high, low, close, i < cut, i == cut - 1))
    rows = spark.createDataFrame(bars, "symbol string, timeframe string, date_time timestamp_ntz, open double, high double, low double, "
                                       "close double, early boolean, last boolean").cache()
    last = rows.where("last").select("symbol", "timeframe", "date_time")
    states = continued_indicators(rows.where("early")).join(last, ["symbol", "timeframe", "date_time"])
    got = continued_indicators(rows.where("NOT early"), states).collect()
    assert len(got) == sum(len(prices) - cut for cut in cuts)
    for r in got:
        i = (r["date_time"] - START) // timedelta(hours=6)
        assert all(approx(a, b, 1e-9) for a, b in zip((r["slowd"], r["cci3"], r["cci9"]), want[i])), (r, want[i])


def test_states_of_silent_series_are_found_in_the_whole_log(spark, tmp_path):
    rows = [(name, "6h", START + timedelta(days=day), 1.0, 2.0, 1.0, float(day % 3)) for name, days in
            (("quiet", (0, 1)), ("busy", (0, 98, 99, 100))) for day in days]
    log = continued_indicators(bars_df(spark, rows)).withColumns({"version": F.lit(1), "day": day_number("date_time")})
    write_version(log, str(tmp_path), 1)
    start = START + timedelta(days=100)
    first = spark.createDataFrame([(n, "6h", start) for n in ("quiet", "busy", "new")], "symbol string, timeframe string, __from timestamp_ntz")
    found = {r["symbol"]: r["frame"][-1]["date_time"] for r in states_before(spark, str(tmp_path), first, start.date(), 2).collect()}
    assert found == {"quiet": START + timedelta(days=1), "busy": START + timedelta(days=99)}
