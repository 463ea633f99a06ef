"""Indicators of the newest bars of a series, computed from a saved state instead of its history.

The state after a bar is all that later bars depend on: ``slowd``, the number of bars since the last
present %K (``gap``), and the last few bars (``frame``), as many as the longest window looks back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oscilla import SERIES_KEYS
from oscilla.functions.prices import is_finite
from oscilla.operators.ema import with_ema
from oscilla.operators.indicators import project_indicators, with_cci, with_fast_k
from oscilla.operators.rolling import series_window, trailing

STATE_COLUMNS = ("gap", "frame")
_BAR = ("date_time", "high", "low", "close")


def continued_indicators(bars: DataFrame, states: DataFrame | None = None, k: int = 9, d: int = 3, cci_short: int = 3,
                         cci_long: int = 9) -> DataFrame:
    """``(symbol, timeframe, date_time, slowd, cci3, cci9, gap, frame)`` of every bar in ``bars``.

    ``states`` has the row that this function returned for the bar just before the first one of each series here.
    A series without such a row starts anew. Values equal those over the whole history.
    """
    rows = bars.select(*SERIES_KEYS, *_BAR, F.lit(True).alias("__new"), F.lit(None).cast("double").alias("__slowd"), F.lit(0).alias("__gap"))
    if states is not None:
        past = states.select(*SERIES_KEYS, "slowd", "gap", F.size("frame").alias("__n"), F.posexplode("frame").alias("__i", "__bar"))
        last = F.col("__i") == F.col("__n") - 1
        rows = past.select(*SERIES_KEYS, *(F.col("__bar")[c].alias(c) for c in _BAR), F.lit(False).alias("__new"),
                           F.when(last, F.col("slowd")).alias("__slowd"), F.when(last, F.col("gap")).otherwise(0).alias("__gap")).unionByName(rows)
    out = with_cci(with_fast_k(rows.repartition(*SERIES_KEYS), k), (cci_short, cci_long), names=("__short", "__long"))
    # The saved average enters as the input of the state's bar, moved back to where its last %K was.
    out = out.withColumns({"__x": F.when(F.col("__new"), F.col("fastd")).otherwise(F.col("__slowd")),
                           "__at": F.row_number().over(series_window()) - F.coalesce("__gap", F.lit(0))})
    out = with_ema(out, "__x", d, "slowd", row_number_col="__at")
    seen = series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = trailing(max(k, cci_short, cci_long, 2) - 1)
    out = out.withColumns({"gap": F.col("__at") - F.last(F.when(is_finite("__x"), F.col("__at")), True).over(seen),
                           "frame": F.collect_list(F.struct(*_BAR)).over(kept)}).where("__new")
    return project_indicators(out, cci_sources=("__short", "__long"), extra=STATE_COLUMNS)
