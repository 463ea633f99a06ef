"""Append-only tables written one micro-batch at a time.

Rows of batch ``b`` land in partition ``attempt=<b>_<id>`` (below any data
partitions such as ``day``) with ``mode("append")``, and a commit record
``_commits/<b>_<id>`` is written once Spark's write has returned. Readers
keep, for each batch, its first committed attempt, selected by partition
pruning, so a batch that died before committing is never read and a
replayed batch that already committed writes nothing. Nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMITS = "_commits"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_attempts(spark: SparkSession, root: str) -> dict[int, str]:
    """Batch id -> its first committed attempt name."""
    fs, p = _fs(spark, f"{root.rstrip('/')}/{_COMMITS}")
    out: dict[int, str] = {}
    if not fs.exists(p):
        return out
    for name in sorted(st.getPath().getName() for st in fs.listStatus(p)):
        b, _, rest = name.partition("_")
        if b.isdigit() and rest:
            out.setdefault(int(b), name)
    return out


def append_batch(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()) -> str | None:
    """Append the rows of micro-batch ``batch_id`` unless that batch already committed.

    Returns None when this call wrote the rows, or the name of the attempt
    that had committed them before.
    """
    spark = df.sparkSession
    done = committed_attempts(spark, root)
    if batch_id in done:
        return done[batch_id]
    attempt = f"{batch_id:012d}_{uuid.uuid4().hex[:12]}"
    (df.withColumn("attempt", F.lit(attempt)).write.mode("append")
     .partitionBy(*partition_by, "attempt").parquet(root))
    fs, p = _fs(spark, f"{root.rstrip('/')}/{_COMMITS}/{attempt}")
    fs.create(p, False).close()
    return None


def read_batches(spark: SparkSession, root: str, schema: str, batches: Sequence[int] | None = None,
                 max_batch: int | None = None) -> DataFrame | None:
    """Committed rows of the chosen batches (all, or up to ``max_batch``), without the attempt column.

    ``schema`` is the DDL of the stored columns including the data
    partitions; the attempt partition is added here.
    """
    done = committed_attempts(spark, root)
    chosen = [a for b, a in done.items()
              if (batches is None or b in batches) and (max_batch is None or b <= max_batch)]
    if not chosen:
        return None
    df = spark.read.schema(f"{schema}, attempt string").parquet(root)
    return df.where(F.col("attempt").isin(chosen)).drop("attempt")
