"""Physical plans: one shuffle of the bars for all windows, no single-partition window."""
from oscilla.plans.bars import series_bars
from oscilla.operators.indicators import indicator_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicator_windows_share_one_exchange(spark, sf001):
    plan = _plan(indicator_rows(series_bars(spark, sf001)))
    assert plan.count("Exchange hashpartitioning(symbol") == 1
    assert "SinglePartition" not in plan
