"""The operators applied to a folder of tables.

Every job takes ``(spark, folder)``; the folder holds ``documents``, ``pages``, ``benchmark`` and
``labels`` as Parquet. Jobs read whole tables and return one row per document, page or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oscilla.llm import bpe, decontamination, exact_dedup, hard_negatives, html_text, lexical_search, ngram_join, packing, quality, repeated_spans, token_store, toxicity, warc
from oscilla.session import run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int):
    """Which fold a document is in, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels; 1 from 0.3 on."""
    labels = _table(spark, folder, "labels").where(_fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    scores = quality.score_quality(_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labels; 1 from 0.7 on."""
    labels = _table(spark, folder, "labels").where(_fold(3) != 1).select("doc_id", F.col("toxic").alias("label"))
    scores = toxicity.score_toxicity(_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that occur in the benchmark, in windows of 13 words."""
    return decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to a store, then read every document back from it."""
    path = f"{run_dir(spark, 'token_store')}/ids"
    token_store.write_token_store(_table(spark, folder, "documents"), path)
    return token_store.token_digests(spark, path)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that every document belongs to, and the document that stays."""
    return exact_dedup.exact_groups(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, then read every record back."""
    return warc.archive_round_trip(_table(spark, folder, "pages"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.main_text(_table(spark, folder, "pages"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of similar texts that every document belongs to."""
    return ngram_join.similar_groups(_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once repeated strings of 200 bytes are removed."""
    return repeated_spans.without_repeats(_table(spark, folder, "documents")).drop("kept")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a byte-pair vocabulary and decode its ids again; digests of both."""
    texts = bpe.decode_ids(bpe.encode_texts(_table(spark, folder, "documents")))
    return texts.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def hard_negative_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector. A seventh of the labels is wrong on purpose, as in noisy data."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_negatives(_table(spark, folder, "embeddings").withColumn("label", label), F.col("vec_id") % 100 == 0)
