"""Price hygiene and per-bar price expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_COLUMNS = ("open", "high", "low", "close")


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def finite_or_null(x: Column | str) -> Column:
    """The value as double, with NaN and +/-Infinity turned into NULL."""
    v = _c(x).cast("double")
    return F.when(F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(v)


def is_finite(x: Column | str) -> Column:
    """True when the value is present and neither NaN nor infinite."""
    v = _c(x).cast("double")
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def zero_to_null(x: Column | str) -> Column:
    """NULL where the value is exactly 0, the value otherwise (negatives stay)."""
    return F.nullif(_c(x), F.lit(0.0))


def typical_price(high: Column | str = "high", low: Column | str = "low",
                  close: Column | str = "close") -> Column:
    """``(high + low + close) / 3``, added in that order; NULL if any is NULL."""
    return (_c(high) + _c(low) + _c(close)) / F.lit(3.0)


def nan_to_null(x: Column | str) -> Column:
    """Stored NaN read as NULL; other values unchanged."""
    v = _c(x)
    return F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v)
