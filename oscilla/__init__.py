"""Technical indicators on market time series, built on Spark DataFrames.

The package turns bid ticks into open/high/low/close bars, cleans them, and
computes the slow stochastic oscillator and the Commodity Channel Index for
any number of instruments and timeframes in one plan. The same operators run
full-history backfills, bounded-lookback refreshes with keyed upserts, and
Structured Streaming jobs.

Layout:
    functions  column expressions (time buckets, price hygiene, lookback sizing)
    sources    table readers with declared schemas and the shared bar preamble
    operators  DataFrame -> DataFrame building blocks (bars, windows, EMA, ...)
    sinks      versioned table writes and per-series CSV export
    plans      complete jobs over a folder of tables
    streaming  Structured Streaming jobs
"""

SERIES_KEYS = ("symbol", "timeframe")
BAR_KEYS = ("symbol", "timeframe", "date_time")
