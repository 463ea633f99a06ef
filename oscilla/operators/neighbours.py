"""The nearest present value before and after each row, without a whole key in one task.

A busy instrument's rows are split into slices of time. Rows look for neighbours inside their slice;
the first and last value of every slice, a small table, supply the rows at its edges, however many
empty slices lie between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oscilla.functions.time import MICROS_PER_DAY, time_bucket
from oscilla.operators.slices import in_slices


def with_nearest(rows: DataFrame, value: Column, order: Sequence[str], before: str | None = None, after: str | None = None,
                 own: bool = False, keys: Sequence[str] = ("symbol",), width: int = MICROS_PER_DAY) -> DataFrame:
    """Distinct ``rows`` with the nearest ``value`` that is not NULL before and after each of them.

    ``order`` sorts the rows of a key and starts with the time column, whose buckets of ``width`` microseconds are the
    slices; the slice is returned as ``slice``. With ``own``, a row's own value counts as the one before it. Rows are
    shuffled once, by key and slice; deduplication and windows share that shuffle.
    """
    place = [*keys, "slice"]
    valued = rows.withColumn("__value", value)
    sliced = valued.withColumn("slice", time_bucket(order[0], width))
    at = F.when(F.col("__value").isNotNull(), F.struct(*order))
    edges = sliced.groupBy(*place).agg(F.min_by("__value", at).alias("__first"), F.max_by("__value", at).alias("__last"))
    slices, rank = Window.partitionBy(*keys).orderBy("slice"), Window.partitionBy(*place).orderBy(*order)
    out, found = in_slices(valued, order[0], keys, width), {}
    for name, edge, look in ((before, "__last", "lag"), (after, "__first", "lead")):
        if name:
            nearest = F.expr(f"{look}(__value) IGNORE NULLS").over(rank)
            edges = edges.withColumn(f"__{look}", F.expr(f"{look}({edge}) IGNORE NULLS").over(slices))
            found[name] = F.coalesce(*([F.col("__value")] if own and look == "lag" else []), F.col(f"__in_{look}"), F.col(f"__{look}"))
            out = out.withColumn(f"__in_{look}", nearest)
    out = out.join(edges.drop("__first", "__last"), place).withColumns(found)
    return out.select(*rows.columns, "slice", *found)
