"""Keyed tables that keep their history: a version holds only the rows it wrote, with what they replaced.

A table is a seed (any DataFrame) and a log. Each commit appends the rows of one or more versions in a single
atomic write, so a version and its history are the same files: both are there or neither. The current table is the seed with the
newest logged row of each key; applying versions forwards or undoing them backwards moves between any two states. A write
costs what changed, not what is stored. When a log has grown long, its current table can seed a new one.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oscilla.sinks.versioned import committed, write_version

_EPOCH = date(1970, 1, 1).toordinal()


def read_history(spark: SparkSession, root: str, before: int | None = None, since: date | None = None) -> DataFrame | None:
    """All logged rows, or those of commits numbered below ``before``; None when there are none.

    ``since`` leaves out rows of earlier days, for logs that have a column ``day`` (see ``day_number``). Parquet keeps the range of
    numbers, but not of times without a zone, for each row group, so files without such rows are skipped.
    """
    paths = [path for number, path in committed(spark, root).items() if before is None or number < before]
    if not paths:
        return None
    rows = spark.read.parquet(*paths)
    return rows if since is None else rows.where(F.col("day") >= since.toordinal() - _EPOCH)


def day_number(time: Column | str) -> Column:
    """Days from 1970-01-01 to ``time``."""
    return F.unix_date((F.col(time) if isinstance(time, str) else time).cast("date"))


def _newest(history: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    row = F.max_by(F.struct(*columns), "version").alias("r")
    return history.groupBy(*keys).agg(row).select(*keys, *(F.col("r")[c].alias(c) for c in columns if c not in keys))


def current_rows(spark: SparkSession, root: str, wanted: DataFrame, columns: Sequence[str], keys: Sequence[str], before: int | None = None,
                 since: date | None = None) -> DataFrame | None:
    """The newest logged row of each key in ``wanted``, from commits numbered below ``before``; None when nothing is logged.

    ``since`` is a day before which no key in ``wanted`` lies.
    """
    history = read_history(spark, root, before, since)
    return None if history is None else _newest(history.join(wanted.select(*keys), [*keys], "left_semi"), columns, keys)


def current_table(spark: SparkSession, root: str, seed: DataFrame, keys: Sequence[str], since: date | None = None) -> DataFrame:
    """The seed with every logged change applied, or only with those of rows from the day ``since`` on."""
    history = read_history(spark, root, since=since)
    if history is None:
        return seed
    newest = _newest(history, seed.columns, keys)
    return seed.join(newest.select(*keys), [*keys], "left_anti").unionByName(newest)


def _same(columns: Sequence[str]) -> Column:
    same = F.lit(True)
    for c in columns:
        same &= F.col(c).eqNullSafe(F.col(f"old_{c}"))
    return same


def log_changes(updates: DataFrame, root: str, seed: DataFrame, keys: Sequence[str], commit: int | None = None,
                carried: Sequence[str] = (), since: date | None = None) -> str:
    """Append ``updates`` (the columns of ``seed``, and ``version`` if they are of several) to the log in one atomic write; returns its path.

    Each row also gets ``is_new`` and the replaced row's values as ``old_*``: those of the version before it in ``updates``, of the
    log, or of the seed. A run that can be repeated passes its number as ``commit``, as a stream does with its batches: one that
    has committed before writes nothing. Without a number, rows equal to those they would replace are not written. Columns of ``updates``
    named in ``carried`` are logged with the change but are no part of the table. ``since`` is a day before which no update lies.
    """
    values = [c for c in seed.columns if c not in keys]
    spark = updates.sparkSession
    history = read_history(spark, root, commit, since)
    if "version" not in updates.columns:
        updates = updates.withColumn("version", F.lit(commit or max(committed(spark, root), default=0) + 1))
    updates = updates.persist()  # read three times: for its keys, for the rows they replace, and to be written
    touched = updates.select(*keys).distinct()
    before = seed.join(touched, [*keys], "left_semi").withColumn("version", F.lit(0))
    if history is not None:
        logged = history.join(touched, [*keys], "left_semi")
        before = before.unionByName(logged.select(before.columns))
        before = before.groupBy(*keys).agg(F.max_by(F.struct(*values), "version").alias("__stored"))
    else:
        before = before.select(*keys, F.struct(*values).alias("__stored"))
    order = Window.partitionBy(*keys).orderBy("version")
    old = F.coalesce(F.lag(F.struct(*values)).over(order), F.col("__stored"))
    changes = updates.join(before, [*keys], "left").withColumn("__old", old).select(
        "version", *keys, *values, *carried, F.col("__old").isNull().alias("is_new"), *(F.col("__old")[c].alias(f"old_{c}") for c in values))
    if commit is None:
        changes = changes.where(F.col("is_new") | ~_same(values))
    path = write_version(changes, root, commit)
    updates.unpersist()
    return path
