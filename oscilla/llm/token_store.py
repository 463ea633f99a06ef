"""Token ids of a corpus as Parquet files that can be read selectively.

A store holds one row per document in ascending id order: ``ids`` (a list column, dictionary
encoded: a vocabulary is small next to a corpus) beside the metadata columns ``doc_id``,
``n_tokens``, ``part`` and ``part_start`` (delta encoded). Row groups are small enough to be
read one at a time, and Parquet's page indexes let a reader of a range of documents fetch only
the pages that hold them. Reading the metadata touches no ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oscilla.llm.tokens import encode_column, ids_crc32, tokenizer_file

STORE = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"


def write_token_store(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2, id_col: str = "doc_id",
                      text_col: str = "text", row_group_bytes: int = 32 << 20, page_bytes: int = 256 << 10) -> None:
    """Encode every whole text and write the store to the new folder ``path``.

    A null text counts as empty and still gets its ``end_id``. Rows that repeat an id lie next to
    each other, ordered by text.
    """
    file = tokenizer_file(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, ids, bounds in encode_column(batch.column(1), file, end_id):
                n = len(bounds) - 1
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, n), pa.array(np.full(n, part, np.int32)), pa.array(start + bounds[:-1]),
                    pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.view(np.int32)))],
                    ["doc_id", "part", "part_start", "n_tokens", "ids"])
                start += int(bounds[-1])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    (texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(encode, STORE)
     .write.option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes)
     .option("parquet.writer.version", "v2").option("parquet.enable.dictionary", "false")
     .option("parquet.enable.dictionary#ids.list.element", "true").option("compression", "zstd").parquet(path))


def document_starts(spark: SparkSession, path: str) -> DataFrame:
    """Ids stored before each part of a store: one row for each part, from metadata columns alone."""
    parts = spark.read.parquet(path).groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read a store back: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document.

    An empty store gives no rows.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            bounds, ids = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False).view(np.uint32)
            crc = [ids_crc32(ids[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(3)), pa.array(np.diff(bounds).astype(np.int64)),
                                              pa.array(crc, pa.int64())], ["doc_id", "part", "part_start", "n_tokens", "ids_crc32"])

    rows = spark.read.parquet(path).select("doc_id", "part", "part_start", "ids").mapInArrow(
        digest, "doc_id long, part int, part_start long, n_tokens long, ids_crc32 long")
    return rows.join(document_starts(spark, path), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")
