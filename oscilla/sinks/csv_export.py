"""One CSV file per series, with a header, for downstream tools.

Each export is a new version folder of the export root (see
:mod:`oscilla.sinks.versioned`): a second export replaces the first for
every reader, atomically, and no earlier file is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oscilla import SERIES_KEYS
from oscilla.sinks.versioned import attempts, committed_path, latest_path, partition_folder

CSV_COLUMNS = ["date_time", "updated_at", "slowd", "cci3", "cci9"]
NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
ZONED_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"

CSV_SCHEMA = T.StructType([
    T.StructField("date_time", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("slowd", T.DoubleType()),
    T.StructField("cci3", T.DoubleType()),
    T.StructField("cci9", T.DoubleType()),
])


def _options(writer_or_reader):
    return (writer_or_reader.option("header", True)
            .option("timeZone", "UTC")
            .option("timestampNTZFormat", NTZ_FORMAT)
            .option("timestampFormat", ZONED_FORMAT)
            .option("nullValue", ""))


def export_series_csv(rows: DataFrame, root: str, keys: Sequence[str] = SERIES_KEYS,
                      series: DataFrame | None = None) -> str:
    """Publish one CSV per series under ``key=value`` folders as a new export version.

    Rows are clustered so each series lands in exactly one task and file,
    sorted by time; NaN is written as an empty field like NULL, doubles in
    full precision, ``updated_at`` in UTC with an explicit offset. Series
    listed in ``series`` that have no rows get a header-only file. Returns
    the committed folder of this export.
    """
    spark = rows.sparkSession
    tries = attempts(spark, root)
    version = (max(tries) + 1) if tries else 1
    path = f"{root.rstrip('/')}/v{version:08d}_{uuid.uuid4().hex[:12]}"
    out = rows.select(*keys, *[F.when(~F.isnan(c), F.col(c)).alias(c) if c in ("slowd", "cci3", "cci9")
                               else F.col(c) for c in CSV_COLUMNS])
    if series is not None:
        empty = series.select(*keys).distinct().join(out.select(*keys).distinct(), list(keys), "left_anti")
        _write_header_only(spark, path, keys, empty)
    # The folder is new (a fresh attempt name); append only adds this export's files and its marker.
    (_options(out.repartition(*keys).sortWithinPartitions(*keys, "date_time").write.mode("append")
              .partitionBy(*keys))
     .csv(path))
    return committed_path(spark, root, version)


def _write_header_only(spark: SparkSession, path: str, keys: Sequence[str], empty: DataFrame) -> None:
    """Header-only CSVs for series without rows.

    Their number is bounded by the series list, so the folder names are
    brought to the driver and each file is one short write through the
    cluster's file system.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    header = ",".join(CSV_COLUMNS) + "\n"
    jvm = spark.sparkContext._jvm
    for row in empty.select(*keys).toLocalIterator():
        p = jvm.org.apache.hadoop.fs.Path(f"{path}/{partition_folder(row.asDict())}/part-00000-header-only.csv")
        stream = p.getFileSystem(conf).create(p, False)
        stream.write(bytearray(header, "utf-8"))
        stream.close()


def read_series_csv(spark: SparkSession, root: str, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Read the newest export back: series keys from the folder names, five columns parsed."""
    path = latest_path(spark, root)
    schema = T.StructType([*CSV_SCHEMA.fields, *[T.StructField(k, T.StringType()) for k in keys]])
    if path is None:
        return spark.createDataFrame([], schema).select(*keys, *CSV_COLUMNS)
    df = _options(spark.read.schema(schema)).option("basePath", path).csv(path)
    return df.select(*keys, *CSV_COLUMNS)
