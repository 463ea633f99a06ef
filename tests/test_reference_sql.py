"""Each job against its reference SQL, run by DuckDB over the same tables at sf0.01."""

import pytest
from oscilla.plans import store as ST
from oscilla.plans import ticks as TK
from oscilla.streaming import indicators as SI
from oscilla.plans.sqlparts import indicator_ctes
from tests.compare import assert_same, duck, spark_rows


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_rerunning_refresh_changes_nothing(spark, sf001, tmp_path):
    root = str(tmp_path / "store")
    first = sorted(spark_rows(ST.refresh_indicators(spark, sf001, out=root)), key=str)
    second = sorted(spark_rows(ST.refresh_indicators(spark, sf001, out=root)), key=str)
    assert first == second


def test_stream_indicators_final_store(spark, sf001, con):
    got = SI.stream_indicators(spark, sf001)
    sql = f"""WITH RECURSIVE {TK.BARS_FROM_TICKS_CTE}, {indicator_ctes('tbars')},
    upd AS (SELECT symbol, timeframe, date_time, slowd, cci3, cci9 FROM ind)
    SELECT symbol, timeframe, date_time, slowd, cci3, cci9 FROM indicator_store s
    WHERE NOT EXISTS (SELECT 1 FROM upd u WHERE u.symbol = s.symbol AND u.timeframe = s.timeframe AND u.date_time = s.date_time)
    UNION ALL SELECT * FROM upd"""
    assert_same(got.select("symbol", "timeframe", "date_time", "slowd", "cci3", "cci9"), con, sql)
