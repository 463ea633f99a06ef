"""Sizing of the bounded lookback a refresh reads.

A refresh recomputes indicators from recent bars only. The exponential
average restarts at the first bar read, so enough bars must precede the rows
written for the seed's weight ``(1 - alpha) ** m`` to fall below ``tol``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Buckets added on top of the computed lookback, once when sizing it and once
# more when turning it into a cutoff time.
LOOKBACK_CUSHION = 5
CUTOFF_CUSHION = 5


def ema_alpha(span: int) -> float:
    return 2.0 / (span + 1.0)


def ema_warmup(span: int, tol: float = 1e-3) -> int:
    """Bars after which the seed of an EMA of ``span`` weighs at most ``tol``."""
    alpha = ema_alpha(span)
    if alpha >= 1.0:
        return 0
    return max(0, math.ceil(math.log(tol) / math.log(1.0 - alpha)))


def lookback_buckets(k: int = 9, d: int = 3, cci_long: int = 9, tol: float = 1e-3) -> int:
    """Buckets a refresh sizes its read on: ``max(k + d - 1 + warmup, cci_long) + 5``."""
    return max(k + (d - 1) + ema_warmup(d, tol), cci_long) + LOOKBACK_CUSHION


def cutoff_buckets(k: int = 9, d: int = 3, cci_long: int = 9, tol: float = 1e-3) -> int:
    """Whole buckets between the floored run time and the earliest bar read."""
    return lookback_buckets(k, d, cci_long, tol) + CUTOFF_CUSHION


def ema_warmup_col(d_len: Column | str, tol: Column | str) -> Column:
    """Column form of :func:`ema_warmup`; 0 for span 1."""
    d = (F.col(d_len) if isinstance(d_len, str) else d_len).cast("double")
    t = (F.col(tol) if isinstance(tol, str) else tol).cast("double")
    alpha = F.lit(2.0) / (d + F.lit(1.0))
    m = F.ceil(F.log(t) / F.log(F.lit(1.0) - alpha))
    return F.when(alpha >= 1.0, F.lit(0)).otherwise(F.greatest(F.lit(0), m.cast("int"))).cast("int")


def lookback_col(k_len: Column | str, d_len: Column | str, cci_long: Column | str,
                 tol: Column | str) -> Column:
    """Column form of :func:`lookback_buckets`."""
    k = F.col(k_len) if isinstance(k_len, str) else k_len
    d = F.col(d_len) if isinstance(d_len, str) else d_len
    c = F.col(cci_long) if isinstance(cci_long, str) else cci_long
    return (F.greatest(k + d - F.lit(1) + ema_warmup_col(d_len, tol), c) + F.lit(LOOKBACK_CUSHION)).cast("int")
