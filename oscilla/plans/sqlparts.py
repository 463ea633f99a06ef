"""Reference SQL fragments (DuckDB dialect) shared by the jobs' reference queries.

They restate what the jobs compute in plain SQL over views named after the
tables, so tests can run the same question through an independent engine.
The exponential average is a recursive CTE, independent of the Spark fold.
"""

from __future__ import annotations

DISTINCT_BARS_CTE = """
bars AS (
  SELECT DISTINCT symbol, timeframe, bucket_start AS date_time,
         CASE WHEN isfinite(CAST(open AS DOUBLE)) THEN CAST(open AS DOUBLE) END AS open,
         CASE WHEN isfinite(CAST(high AS DOUBLE)) THEN CAST(high AS DOUBLE) END AS high,
         CASE WHEN isfinite(CAST(low AS DOUBLE)) THEN CAST(low AS DOUBLE) END AS low,
         CASE WHEN isfinite(CAST(close AS DOUBLE)) THEN CAST(close AS DOUBLE) END AS close
  FROM ohlc_bars
)"""

CLEAN_TICKS_CTE = """
dticks AS (SELECT DISTINCT * FROM ticks),
cticks AS (
  SELECT tick_id, upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol, ts, bid, ask, received_at
  FROM dticks
  WHERE bid IS NOT NULL AND isfinite(bid) AND bid > 0
)"""


def trailing_stats_sql(src: str, x: str, n: int, prefix: str) -> str:
    """Columns ``{prefix}_mean``, ``{prefix}_dev`` and ``{prefix}_flat`` of the last n rows of x."""
    frame = f"(PARTITION BY symbol, timeframe ORDER BY date_time ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"""
  SELECT *,
    CASE WHEN {prefix}_cnt = {n} THEN {prefix}_sum / {n} END AS {prefix}_mean,
    CASE WHEN {prefix}_cnt = {n} THEN
      list_sum(list_transform({prefix}_list, lambda v: abs(v - {prefix}_sum / {n}))) / {n} END AS {prefix}_dev,
    CASE WHEN {prefix}_cnt = {n} THEN {prefix}_max = {prefix}_min END AS {prefix}_flat
  FROM (
    SELECT *, count({x}) OVER {frame} AS {prefix}_cnt,
           list({x}) OVER {frame} AS {prefix}_list,
           sum({x}) OVER {frame} AS {prefix}_sum,
           max({x}) OVER {frame} AS {prefix}_max,
           min({x}) OVER {frame} AS {prefix}_min
    FROM {src}
  )"""


def ema_ctes(src: str, x: str, span: int, out: str, name: str) -> str:
    """CTEs ``{name}_num``, ``{name}_rec`` and ``{name}`` adding ``out`` = EMA(x, span) to src."""
    a = 2.0 / (span + 1.0)
    return f"""
{name}_num AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, timeframe ORDER BY date_time) AS {name}_rn FROM {src}
),
{name}_rec AS (
  SELECT symbol, timeframe, {name}_rn AS rn,
         CAST({x} AS DOUBLE) AS y, 0 AS since
  FROM {name}_num WHERE {name}_rn = 1
  UNION ALL
  SELECT f.symbol, f.timeframe, f.{name}_rn,
    CASE WHEN f.{x} IS NULL THEN r.y
         WHEN r.y IS NULL THEN f.{x}
         ELSE (pow({1.0 - a!r}, r.since + 1) * r.y + {a!r} * f.{x}) / (pow({1.0 - a!r}, r.since + 1) + {a!r}) END,
    CASE WHEN f.{x} IS NULL THEN r.since + 1 ELSE 0 END
  FROM {name}_rec r JOIN {name}_num f
    ON f.symbol = r.symbol AND f.timeframe = r.timeframe AND f.{name}_rn = r.rn + 1
),
{name} AS (
  SELECT n.*, r.y AS {out}
  FROM {name}_num n JOIN {name}_rec r
    ON n.symbol = r.symbol AND n.timeframe = r.timeframe AND n.{name}_rn = r.rn
)"""


def indicator_ctes(src: str = "bars", k: int = 9, d: int = 3, periods: tuple[int, ...] = (3, 9),
                   name: str = "ind") -> str:
    """CTEs ending in ``{name}`` with fastk, slowd, typical_price and cci{n} for each period."""
    frame = f"(PARTITION BY symbol, timeframe ORDER BY date_time ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW)"
    parts = [f"""
{name}_k AS (
  SELECT *, CASE WHEN hh - ll <> 0 THEN (close - ll) / (hh - ll) * 100 END AS fastk,
         (high + low + close) / 3 AS typical_price
  FROM (
    SELECT *,
      CASE WHEN count(high) OVER {frame} = {k} THEN max(high) OVER {frame} END AS hh,
      CASE WHEN count(low) OVER {frame} = {k} THEN min(low) OVER {frame} END AS ll
    FROM {src}
  )
),""", ema_ctes(f"{name}_k", "fastk", d, "slowd", f"{name}_e") + ","]
    prev = f"{name}_e"
    for n in periods:
        parts.append(f"\n{name}_c{n} AS ({trailing_stats_sql(prev, 'typical_price', n, f's{n}')}),")
        prev = f"{name}_c{n}"
    ccis = ", ".join(
        f"CASE WHEN NOT s{n}_flat AND s{n}_dev <> 0 THEN (typical_price - s{n}_mean) / (0.015 * s{n}_dev) END AS cci{n}"
        for n in periods)
    parts.append(f"\n{name} AS (SELECT *, {ccis} FROM {prev})")
    return "".join(parts)
