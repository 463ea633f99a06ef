"""The indicator store as one table per series, for readers that expect the service's own tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oscilla import SERIES_KEYS
from oscilla.plans import defaults as P
from oscilla.plans.bars import raw_bars
from oscilla.plans.store import refresh_rows, stored
from oscilla.session import run_dir
from oscilla.sinks.versioned import latest_path, partition_folder, upsert, write_version
from oscilla.sources.tables import read_named

TABLE = ["schema_name", "indicator_table"]
ROW = ["date_time", "slowd", "cci3", "cci9", "updated_at"]
TABLES_DDL = "date_time timestamp_ntz, slowd double, cci3 double, cci9 double, updated_at timestamp, schema_name string, indicator_table string"


def read_series_table(spark: SparkSession, root: str, schema_name: str, indicator_table: str) -> DataFrame:
    """One series' table in its newest version; a table that doesn't exist is an error."""
    folder = partition_folder({"schema_name": schema_name, "indicator_table": indicator_table})
    return spark.read.schema(TABLES_DDL.partition(", schema_name")[0]).parquet(f"{latest_path(spark, root)}/{folder}")


def read_series_tables(spark: SparkSession, root: str) -> DataFrame:
    """All tables in their newest version."""
    return spark.read.schema(TABLES_DDL).parquet(latest_path(spark, root)).select(*TABLE, *ROW)


def refresh_series_tables(spark: SparkSession, folder: str, as_of: datetime | str = P.AS_OF, out: str | None = None) -> DataFrame:
    """Scheduled refresh into one table for each enabled series; returns all tables, read back.

    The tables are folders of one version, so readers see all of them refreshed or none. A table starts with its series'
    rows of the indicator store and exists even without rows. Names that differ only in case would be the same
    table: the job fails before it writes anything.
    """
    root = out or run_dir(spark, "refresh_series_tables")
    series = read_named(spark, folder, "series_catalog").where("enabled").select(*SERIES_KEYS, *TABLE)
    clashes = series.groupBy(*(F.lower(c).alias(c) for c in TABLE)).count().where("count > 1").select(*TABLE).take(5)
    if clashes:
        raise ValueError("several series share a table: " + ", ".join(".".join(r) for r in clashes))
    tables = stored(spark, folder).join(series, [*SERIES_KEYS]).select(*TABLE, *ROW)
    if latest_path(spark, root):
        now = read_series_tables(spark, root).join(series.select(*TABLE), TABLE, "left_semi")
        tables = now.unionByName(tables.join(now.select(*TABLE).distinct(), TABLE, "left_anti"))
    rows = refresh_rows(raw_bars(spark, folder), as_of, series=series).join(series, [*SERIES_KEYS]).select(*TABLE, *ROW)
    merged = upsert(tables, rows, [*TABLE, "date_time"]).repartition(*TABLE)
    folders = (partition_folder(r.asDict()) for r in series.select(*TABLE).toLocalIterator())
    write_version(merged, root, partition_by=TABLE, empty=folders)
    return read_series_tables(spark, root)
