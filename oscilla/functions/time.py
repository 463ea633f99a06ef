"""Time arithmetic on UTC wall-clock timestamps.

Event times are ``timestamp_ntz`` values that hold UTC wall-clock time, so
every expression here works on raw microseconds since 1970-01-01 and never
depends on the session time zone.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Bar widths of the timeframes the service maintains.
TIMEFRAME_WIDTHS = {"6h": 6 * MICROS_PER_HOUR, "1d": MICROS_PER_DAY}

_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1000,
    "second": MICROS_PER_SECOND,
    "minute": 60 * MICROS_PER_SECOND,
    "hour": MICROS_PER_HOUR,
    "day": MICROS_PER_DAY,
    "week": 7 * MICROS_PER_DAY,
}


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def width_micros(width: str) -> int:
    """Length of a bucket width such as ``'6 hours'``, ``'1 day'`` or ``'6h'``."""
    text = width.strip().lower()
    if text in TIMEFRAME_WIDTHS:
        return TIMEFRAME_WIDTHS[text]
    m = re.fullmatch(r"(\d+)\s*([a-z]+?)s?", text)
    if not m or m.group(2) not in _UNIT_MICROS:
        raise ValueError(f"unsupported bucket width: {width!r}")
    return int(m.group(1)) * _UNIT_MICROS[m.group(2)]


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), F.col(ts) if isinstance(ts, str) else ts)


def from_epoch_micros(us: Column) -> Column:
    """The ``timestamp_ntz`` that lies ``us`` microseconds after 1970-01-01."""
    return F.timestamp_add("MICROSECOND", us, _epoch_ntz())


def instant_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a zoned ``timestamp`` (an instant)."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def time_bucket(ts: Column | str, width: str | int | Column) -> Column:
    """Floor a UTC wall-clock timestamp to a multiple of ``width`` since 1970-01-01.

    ``width`` is a text width (``'6 hours'``), a number of microseconds, or a
    column of microseconds when the width varies per row.
    """
    w = F.lit(width_micros(width)) if isinstance(width, str) else (
        F.lit(width) if isinstance(width, int) else width)
    us = epoch_micros(ts)
    return from_epoch_micros(us - F.pmod(us, w))


def timeframe_width(timeframe: Column | str) -> Column:
    """Bucket width in microseconds for a timeframe label column (``'6h'``, ``'1d'``)."""
    tf = F.col(timeframe) if isinstance(timeframe, str) else timeframe
    expr = None
    for label, us in TIMEFRAME_WIDTHS.items():
        expr = (F.when(tf == label, F.lit(us)) if expr is None else expr.when(tf == label, F.lit(us)))
    return expr


def bucket_width_micros(bucket_width: Column | str) -> Column:
    """Width in microseconds of a catalog ``bucket_width`` text column."""
    bw = F.lower(F.trim(F.col(bucket_width) if isinstance(bucket_width, str) else bucket_width))
    n = F.regexp_extract(bw, r"^(\d+)", 1).cast("long")
    unit = F.regexp_replace(F.regexp_extract(bw, r"([a-z]+)$", 1), "s$", "")
    per = None
    for name, us in _UNIT_MICROS.items():
        per = F.when(unit == name, F.lit(us)) if per is None else per.when(unit == name, F.lit(us))
    return n * per


def to_utc(dt: datetime | str) -> datetime:
    """Normalise a run time to a naive datetime holding UTC wall-clock time.

    Naive values are taken to be UTC already; aware values are converted.
    """
    if isinstance(dt, str):
        dt = datetime.fromisoformat(dt.replace("Z", "+00:00"))
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return dt


def ntz_lit(dt: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal for a UTC wall-clock time."""
    return F.lit(to_utc(dt).isoformat(sep=" ")).cast("timestamp_ntz")


def instant_lit(dt: datetime | str) -> Column:
    """A zoned ``timestamp`` literal for the instant at UTC wall-clock ``dt``."""
    return F.timestamp_micros(F.lit(utc_micros(dt)))


def utc_micros(dt: datetime | str) -> int:
    """Microseconds since the epoch of a UTC wall-clock time, computed in Python."""
    d = to_utc(dt).replace(tzinfo=timezone.utc)
    delta = d - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def floor_micros(us: int, width: int) -> int:
    """Python twin of :func:`time_bucket` on microseconds."""
    return us - (us % width)


def ntz_to_instant(ts: Column | str) -> Column:
    """Read a UTC wall-clock ``timestamp_ntz`` as the zoned instant it denotes."""
    return F.timestamp_micros(epoch_micros(ts))


def instant_to_ntz(ts: Column | str) -> Column:
    """UTC wall-clock ``timestamp_ntz`` of a zoned instant."""
    return from_epoch_micros(instant_micros(ts))
