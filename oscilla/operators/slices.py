"""Rows dealt out by key and slice of time, so that everything done within a slice shares one shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from oscilla.functions.time import MICROS_PER_DAY, time_bucket

#: Rows that a task holds on average. The number of tasks grows with the input, the memory of each doesn't.
ROWS_PER_TASK = 250_000


def in_slices(rows: DataFrame, time_col: str = "ts", keys: Sequence[str] = ("symbol",), width: int = MICROS_PER_DAY) -> DataFrame:
    """Distinct ``rows`` with the bucket of ``width`` microseconds they lie in as ``slice``.

    All rows of a key and slice lie in one partition. Aggregations and windows by these columns and others need no further shuffle.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // ROWS_PER_TASK + 1)
    return rows.withColumn("slice", time_bucket(time_col, width)).repartition(tasks, *keys, "slice").distinct()
