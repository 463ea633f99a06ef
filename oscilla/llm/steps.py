"""Results that a job keeps between its steps, and joins that leave texts where they are."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oscilla.session import run_dir

#: Rows of a few numbers each that may be sent to every executor; at most some tens of megabytes.
FEW_ROWS = 1_000_000

#: Bytes of rows that reach a Python task at a time. Texts vary in length, so a number of rows would not bound memory.
BATCH_BYTES = "4m"


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """While open, the session's ``key`` is ``value``."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def small_batches(spark: SparkSession):
    """While open, jobs hand rows to Python tasks in batches of about ``BATCH_BYTES``."""
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def brief_shuffles(spark: SparkSession):
    """While open, shuffle files are removed when the query that wrote them ends, not when their plan is forgotten."""
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


class Steps:
    """A fresh shared folder for one run of a job. What is saved there survives a lost executor."""

    def __init__(self, spark: SparkSession, job: str, work_dir: str | None = None):
        self.spark, self.folder, self.saved = spark, run_dir(spark, job, work_dir), set()

    def save(self, rows: DataFrame, name: str) -> DataFrame:
        """Write ``rows`` and read them back."""
        with small_batches(self.spark), brief_shuffles(self.spark):
            rows.write.parquet(f"{self.folder}/{name}")
        self.saved.add(name)
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables saved here that no later step reads."""
        context = self.spark.sparkContext
        for name in self.saved.intersection(names):
            path = context._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
            self.saved.remove(name)


def if_few(saved: DataFrame, limit: int = FEW_ROWS) -> DataFrame:
    """``saved`` marked for broadcasting if it has at most ``limit`` rows; otherwise both sides are shuffled."""
    return F.broadcast(saved) if saved.count() <= limit else saved


def match_ids(docs: DataFrame, saved: DataFrame, how: str, id_col: str = "doc_id") -> DataFrame:
    """``docs`` joined by ``how`` (left_semi or left_anti) with saved ids in a column ``doc_id``."""
    own = "_" + max((c.lower() for c in docs.columns), key=len)  # longer than any name in docs
    return docs.join(if_few(saved.select(F.col("doc_id").alias(own))), F.col(id_col) == F.col(own), how)


def without(docs: DataFrame, ids: DataFrame, steps: Steps, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose id is in ``ids`` (one column ``doc_id``); rows without an id stay."""
    return match_ids(docs, steps.save(ids.select("doc_id").where("doc_id IS NOT NULL").distinct(), "dropped"), "left_anti", id_col)
