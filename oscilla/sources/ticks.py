"""Tick hygiene: re-sent rows, symbol spellings and usable bids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oscilla.functions.prices import is_finite


def normalize_symbol(symbol: Column | str = "symbol") -> Column:
    """Symbol with surrounding white space removed and upper-cased."""
    s = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.upper(F.regexp_replace(s, r"^\s+|\s+$", ""))


def valid_bid(bid: Column | str = "bid") -> Column:
    """A bid the bars use: present, finite and strictly positive."""
    b = F.col(bid) if isinstance(bid, str) else bid
    return is_finite(b) & (b > F.lit(0.0))


def dedup_ticks(ticks: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``tick_id``, keeping ``columns`` (all by default).

    Rows that share a ``tick_id`` are identical copies, so a distinct over
    the kept columns (which include ``tick_id``) is one row per id. Unlike a
    keyed ``dropDuplicates`` it needs no ``first()`` buffers and runs as a
    hash aggregate; its shuffle hashes every kept column, which spreads
    evenly even when one instrument carries a large share of the feed.
    """
    cols = columns or ticks.columns
    if "tick_id" not in cols:
        cols = ["tick_id", *cols]
    return ticks.select(*cols).distinct()


def clean_ticks(ticks: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct ticks with a usable bid and a normalised symbol.

    The validity filter runs before the deduplication so that unusable rows
    never reach the shuffle.
    """
    cols = columns or ["tick_id", "symbol", "ts", "bid"]
    return (dedup_ticks(ticks.where(valid_bid("bid")), cols)
            .withColumn("symbol", normalize_symbol("symbol")))
