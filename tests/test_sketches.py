"""Approximate jobs checked against exact answers within their stated error."""


import duckdb
import pytest

from oscilla.plans.ticks import (
    approx_distinct_symbols_per_day, approx_price_quantiles, heavy_quoting_symbols,
)
from oscilla.sources.tables import table_path

VALID = """
WITH d AS (SELECT DISTINCT tick_id, upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol, ts, bid
           FROM read_parquet('{p}') WHERE bid IS NOT NULL AND isfinite(bid) AND bid > 0)"""


@pytest.fixture(scope="module")
def valid(sf001):
    con = duckdb.connect()
    con.execute(f"CREATE TABLE v AS {VALID.format(p=table_path(sf001, 'ticks'))} SELECT * FROM d")
    return con


def test_quantiles_are_group_values_within_rank_error(spark, sf001, valid):
    got = approx_price_quantiles(spark, sf001).collect()
    groups = {}
    for sym, day, bid in valid.execute("SELECT symbol, date_trunc('day', ts), bid FROM v").fetchall():
        groups.setdefault((sym, day), []).append(bid)
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r.symbol, r.day)])
        n = len(vals)
        assert r.n_ticks == n
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_distinct_symbols_within_five_percent(spark, sf001, valid):
    exact = dict(valid.execute("SELECT date_trunc('day', ts), count(DISTINCT symbol) FROM v GROUP BY 1").fetchall())
    got = {r.day: r.n_symbols for r in approx_distinct_symbols_per_day(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_heavy_hitters_respect_share_bounds(spark, sf001, valid):
    exact = dict(valid.execute("SELECT symbol, count(*) FROM v GROUP BY 1").fetchall())
    total = sum(exact.values())
    got = {r.symbol: r.est_ticks for r in heavy_quoting_symbols(spark, sf001).collect()}
    for s, c in exact.items():
        if c / total >= 0.055:
            assert s in got
        if c / total < 0.045:
            assert s not in got
    assert all(abs(got[s] - exact[s]) <= 0.005 * total for s in got)
