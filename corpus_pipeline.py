"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``, works on all the documents that the stage before it
kept, and returns a DataFrame. ``folder`` holds the labels and the benchmark. All stages but the
last return the columns of ``docs``; the last returns one row for each packed piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oscilla.llm.decontamination import drop_contaminated
from oscilla.llm.exact_dedup import drop_exact_copies
from oscilla.llm.ngram_join import drop_near_copies
from oscilla.llm.packing import pack_documents
from oscilla.llm.quality import drop_poor
from oscilla.session import run_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return drop_poor(docs, labels.select("doc_id", F.col("quality").alias("label")))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that benchmark items contaminate."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 1,024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_text),
    ("exact_copies", drop_copies),
    ("near_copies", drop_similar),
    ("benchmark_text", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read again by the next stage."""
    work = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
