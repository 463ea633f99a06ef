"""Properties of the indicators on random valid bars."""

from datetime import timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oscilla.operators.indicators import indicator_rows
from tests.helpers import START, approx, bars_df

bar = st.tuples(st.floats(1, 1000), st.floats(0, 1), st.floats(0, 1), st.floats(0, 1))


def _rows(raw, symbol="P", scale=1.0, shift=0.0):
    rows = []
    for i, (base, a, b, c) in enumerate(raw):
        low = base
        high = base * (1 + a)
        close = low + (high - low) * b
        rows.append((symbol, "6h", START + timedelta(hours=6 * i), (low + (high - low) * c) * scale + shift,
                     high * scale + shift, low * scale + shift, close * scale + shift))
    return rows


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bar, min_size=1, max_size=40))
def test_bounds_on_valid_bars(spark, raw):
    out = indicator_rows(bars_df(spark, _rows(raw))).collect()
    for r in out:
        assert r.slowd is None or -1e-9 <= r.slowd <= 100 + 1e-9
        assert r.cci3 is None or abs(r.cci3) <= 3 / 0.03 + 1e-6
        assert r.cci9 is None or abs(r.cci9) <= 9 / 0.03 + 1e-6


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bar, min_size=10, max_size=30), st.floats(0.5, 50), st.floats(-5, 5))
def test_positive_scaling_and_shifting_change_nothing(spark, raw, scale, shift):
    base = indicator_rows(bars_df(spark, _rows(raw, "A"))).orderBy("date_time").collect()
    moved = indicator_rows(bars_df(spark, _rows(raw, "A", scale, shift + 2000))).orderBy("date_time").collect()
    for x, y in zip(base, moved):
        for c in ("slowd", "cci3", "cci9"):
            assert approx(x[c], y[c], 1e-5) or (x[c] is not None and y[c] is not None and abs(x[c] - y[c]) < 1e-4), c


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bar, min_size=12, max_size=30))
def test_later_bars_never_change_earlier_rows(spark, raw):
    full = indicator_rows(bars_df(spark, _rows(raw))).orderBy("date_time").collect()
    cut = indicator_rows(bars_df(spark, _rows(raw)[:-3])).orderBy("date_time").collect()
    for x, y in zip(cut, full):
        for c in ("slowd", "cci3", "cci9"):
            assert approx(x[c], y[c], 1e-12)


def test_partitioning_does_not_change_values(spark):
    import random
    rng = random.Random(2)
    raw = [(rng.uniform(1, 100), rng.random(), rng.random(), rng.random()) for _ in range(80)]
    rows = _rows(raw, "A") + _rows(raw, "B")
    a = indicator_rows(bars_df(spark, rows).repartition(1)).orderBy("symbol", "date_time").collect()
    b = indicator_rows(bars_df(spark, rows).repartition(7, F.rand(1))).orderBy("symbol", "date_time").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
