"""Recursive exponential moving average, computed by composing affine maps.

Definition, with ``alpha = 2 / (span + 1)`` and ``g`` the number of rows
since the previous present input::

    before the first present x   y = NULL
    at the first present x       y = x
    x missing                    y = y_prev
    x present                    w = (1 - alpha) ** g
                                 y = (w * y_prev + alpha * x) / (w + alpha)

Each present row applies the affine map ``y -> a * y + b`` with
``a = w / (w + alpha)`` and ``b = alpha * x / (w + alpha)`` (the first
present row has ``a = 0, b = x``). Since ``a <= 1 - alpha``, the maps of the
last ``N`` present rows fix the value to double precision. Composing a row's
map with the one ``2 ** (l - 1)`` present rows back (a lag that ignores
missing rows) doubles the span covered per pass, so ``ceil(log2 N)`` window
passes of plain arithmetic cover ``N`` present inputs; missing rows then
carry the last value forward. No arrays, no state, no Python, and every pass
shares the series partitioning and ordering, so nothing is re-shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oscilla import SERIES_KEYS
from oscilla.functions.prices import is_finite

# Relative weight below which older inputs no longer move a double.
DOUBLE_RESOLUTION = 1e-16


def ema_horizon(span: float, resolution: float = DOUBLE_RESOLUTION) -> int:
    """Present inputs that determine an EMA of ``span`` to ``resolution``."""
    alpha = 2.0 / (span + 1.0)
    if alpha >= 1.0:
        return 1
    return int(math.ceil(math.log(resolution) / math.log(1.0 - alpha))) + 1


def with_emas(df: DataFrame, averages: Sequence[tuple[str, int, str]], keys: Sequence[str] = SERIES_KEYS,
              order: str = "date_time", row_number_col: str | None = None) -> DataFrame:
    """Add several averages, each given as (input column, span, output column), in the passes of the longest.

    ``row_number_col`` names an existing 1-based position column of the series, saving a window pass. Infinite and NaN
    inputs count as missing.
    """
    if any(span < 1 for _, span, _ in averages):
        raise ValueError("EMA span must be at least 1")
    # Written as SQL text: a column takes one call to the JVM, however many terms it has.
    w = f"(PARTITION BY {', '.join(keys)} ORDER BY {order})"
    rows = f"(PARTITION BY {', '.join(keys)} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    rn = row_number_col or "__ema_rn"
    out = df if row_number_col else df.withColumn(rn, F.expr(f"row_number() OVER {w}"))
    inputs, maps = {}, {}
    for i, (x, span, _) in enumerate(averages):
        alpha = 2.0 / (span + 1.0)
        inputs[f"__ema_x{i}"] = F.when(is_finite(x), F.col(x).cast("double"))
        decay = f"pow({1.0 - alpha!r}D, {rn} - __ema_prev{i})"
        maps[f"__ema_{i}"] = F.expr(f"""CASE WHEN __ema_x{i} IS NULL THEN NULL
            WHEN __ema_prev{i} IS NULL THEN struct(0D AS a, __ema_x{i} AS b)
            ELSE struct({decay} / ({decay} + {alpha!r}D) AS a, {alpha!r}D * __ema_x{i} / ({decay} + {alpha!r}D) AS b) END""")
    prev = {f"__ema_prev{i}": F.expr(f"last(if(__ema_x{i} IS NULL, NULL, {rn}), true) OVER {rows} 1 PRECEDING)") for i in range(len(averages))}
    out = out.withColumns(inputs).withColumns(prev).withColumns(maps).drop(*inputs, *prev)
    levels = [math.ceil(math.log2(ema_horizon(span))) for _, span, _ in averages]
    for level in range(max(levels, default=0)):
        open_ = [i for i, n in enumerate(levels) if level < n]
        out = out.withColumns({f"__ema_old{i}": F.expr(f"lag(__ema_{i}, {2 ** level}) IGNORE NULLS OVER {w}") for i in open_})
        out = out.withColumns({f"__ema_{i}": F.expr(f"""CASE WHEN __ema_{i} IS NULL OR __ema_old{i} IS NULL THEN __ema_{i}
            ELSE struct(__ema_{i}.a * __ema_old{i}.a AS a, __ema_{i}.a * __ema_old{i}.b + __ema_{i}.b AS b) END""") for i in open_})
        out = out.drop(*(f"__ema_old{i}" for i in open_))
    out = out.withColumns({name: F.expr(f"last(__ema_{i}.b, true) OVER {rows} CURRENT ROW)") for i, (*_, name) in enumerate(averages)})
    return out.drop("__ema_rn", *maps)


def with_ema(df: DataFrame, x: str, span: int, out: str, keys: Sequence[str] = SERIES_KEYS,
             order: str = "date_time", row_number_col: str | None = None) -> DataFrame:
    """Add ``out`` = EMA of column ``x`` over each series' history."""
    return with_emas(df, [(x, span, out)], keys, order, row_number_col)
