"""Declared schemas of the stored tables and readers that never infer them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_D = T.DecimalType(18, 5)

TICKS_SCHEMA = T.StructType([
    T.StructField("tick_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("feed", T.StringType()),
    T.StructField("conditions", T.StringType()),
])

BACKUP_TICKS_SCHEMA = T.StructType([
    T.StructField("quote_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

OHLC_BARS_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("timeframe", T.StringType()),
    T.StructField("bucket_start", T.TimestampNTZType()),
    T.StructField("open", _D),
    T.StructField("high", _D),
    T.StructField("low", _D),
    T.StructField("close", _D),
])

BAR_REVISIONS_SCHEMA = T.StructType([
    T.StructField("revision_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("timeframe", T.StringType()),
    T.StructField("bucket_start", T.TimestampNTZType()),
    T.StructField("open", _D),
    T.StructField("high", _D),
    T.StructField("low", _D),
    T.StructField("close", _D),
    T.StructField("revised_at", T.TimestampType()),
])

INDICATOR_STORE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("timeframe", T.StringType()),
    T.StructField("date_time", T.TimestampNTZType()),
    T.StructField("slowd", T.DoubleType()),
    T.StructField("cci3", T.DoubleType()),
    T.StructField("cci9", T.DoubleType()),
    T.StructField("updated_at", T.TimestampType()),
])

INSTRUMENTS_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("asset_class", T.StringType()),
    T.StructField("base_ccy", T.StringType()),
    T.StructField("quote_ccy", T.StringType()),
    T.StructField("price_decimals", T.IntegerType()),
    T.StructField("tick_size", T.DoubleType()),
    T.StructField("timeframes", T.ArrayType(T.StringType())),
    T.StructField("active", T.BooleanType()),
    T.StructField("listed_at", T.TimestampType()),
    T.StructField("description", T.StringType()),
])

SERIES_CATALOG_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("timeframe", T.StringType()),
    T.StructField("bucket_width", T.StringType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("bar_table", T.StringType()),
    T.StructField("indicator_table", T.StringType()),
    T.StructField("bucket_column", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
])

INDICATOR_SETTINGS_SCHEMA = T.StructType([
    T.StructField("setting_name", T.StringType()),
    T.StructField("k_len", T.IntegerType()),
    T.StructField("d_len", T.IntegerType()),
    T.StructField("cci_short", T.IntegerType()),
    T.StructField("cci_long", T.IntegerType()),
    T.StructField("heal_buckets", T.IntegerType()),
    T.StructField("tol", T.DoubleType()),
])

SCHEMAS = {
    "ticks": TICKS_SCHEMA,
    "backup_ticks": BACKUP_TICKS_SCHEMA,
    "ohlc_bars": OHLC_BARS_SCHEMA,
    "bar_revisions": BAR_REVISIONS_SCHEMA,
    "indicator_store": INDICATOR_STORE_SCHEMA,
    "instruments": INSTRUMENTS_SCHEMA,
    "series_catalog": SERIES_CATALOG_SCHEMA,
    "indicator_settings": INDICATOR_SETTINGS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a stored table at ``path`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of tables."""
    return read_table(spark, table_path(folder, name), name)
