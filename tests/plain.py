"""The indicators and the refresh as plain loops over lists, to check the Spark jobs against."""

from __future__ import annotations

from datetime import datetime, timedelta

WIDTH = {"6h": timedelta(hours=6), "1d": timedelta(days=1)}
EPOCH = datetime(1970, 1, 1)


def indicators(bars: list[tuple], k: int = 9, d: int = 3, periods: tuple[int, int] = (3, 9)) -> list[tuple]:
    """``(slowd, cci_short, cci_long)`` of each bar, given as ``(high, low, close)`` in time order."""
    out, slowd, gap, alpha = [], None, 0, 2 / (d + 1)
    typical = [None if None in b else sum(b) / 3 for b in bars]
    for i, (_, _, close) in enumerate(bars):
        frame = bars[max(0, i - k + 1):i + 1]
        highs, lows = [b[0] for b in frame], [b[1] for b in frame]
        fast, gap = None, gap + 1
        if len(frame) == k and None not in highs + lows + [close] and max(highs) != min(lows):
            fast = (close - min(lows)) / (max(highs) - min(lows)) * 100
        if fast is not None:
            weight = (1 - alpha)**gap
            slowd, gap = fast if slowd is None else (weight * slowd + alpha * fast) / (weight + alpha), 0
        ccis = []
        for n in periods:
            last = typical[max(0, i - n + 1):i + 1]
            value = None
            if len(last) == n and None not in last and max(last) != min(last):
                mean = sum(last) / n
                value = (last[-1] - mean) / (0.015 * sum(abs(t - mean) for t in last) / n)
            ccis.append(value)
        out.append((slowd, *ccis))
    return out


def refreshed(states: list[tuple], run: datetime, heal: int = 2, buckets: int = 31) -> dict[tuple, tuple]:
    """What a refresh at ``run`` writes, by ``(symbol, timeframe, bar)``, from bars that have ended.

    ``states`` are ``(symbol, timeframe, bar, high, low, close, revision, published)``, the last two None for stored bars.
    """
    now: dict[tuple, tuple] = {}
    for state in sorted((s for s in states if s[7] is None or s[7] <= run), key=lambda s: s[6] or 0):
        width = WIDTH[state[1]]
        if state[2] + width <= run and state[2] >= run - (run - EPOCH) % width - buckets * width:
            now[state[:3]] = state[3:6]
    written = {}
    for series in {key[:2] for key in now}:
        keys = sorted(key for key in now if key[:2] == series)
        written |= dict([*zip(keys, indicators([now[key] for key in keys]))][-heal - 1:])
    return written
