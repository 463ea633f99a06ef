"""Exact deduplication with an extendible-hash index kept in shared files.

Every text is reduced to one index entry: the 64-bit hash that places it (``slot``), the
SHA-256 of its normalised bytes and what ranks it within its group. Grouping the entries by slot
and digest finds the copies; texts whose slots collide are told apart by their digest bytes. A
directory then lays the groups out in buckets, each a range of slots: it starts as one bucket and
doubles, splitting only the buckets that hold more than ``capacity`` distinct texts.

Copies are collapsed before the first shuffle, so a text repeated in a third of all rows
costs its bucket one entry for each task that read it. Nothing here leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oscilla.llm.steps import Steps, match_ids, without

BLANKS = " \t\n\x0b\x0c\r"


def _entries(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    normal = F.translate(text, BLANKS, "")
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.length(text).alias("points"), normal.alias("normal"))
            .select("doc_id", "points", F.xxhash64("normal").alias("slot"), F.unhex(F.sha2("normal", 256)).alias("digest")))


def directory(chains: DataFrame, capacity: int, bits: int) -> DataFrame:
    """Bucket of every cell of slots (``2**bits`` cells of equal width).

    A bucket is ``(depth, prefix)``: all slots that start with the same ``depth`` bits. Each cell
    takes the smallest depth at which its bucket holds at most ``capacity`` entries, which is
    where splitting overfull buckets again and again would stop.
    """
    cells = chains.groupBy(F.shiftrightunsigned("slot", 64 - bits).alias("cell")).agg(F.count("*").alias("entries"))
    levels = cells.select("cell", "entries", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    levels = levels.withColumn("prefix", F.expr(f"shiftright(cell, {bits} - depth)"))
    fits = levels.groupBy("depth", "prefix").agg(F.sum("entries").alias("held")).where(
        (F.col("held") <= capacity) | (F.col("depth") == bits))
    return (levels.join(fits, ["depth", "prefix"]).groupBy("cell")
            .agg(F.min(F.struct("depth", "prefix")).alias("bucket")))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1_000_000,
                 bits: int = 12, work_dir: str | None = None) -> DataFrame:
    """Group rows whose texts are equal once the six ASCII blanks are deleted.

    One row for each input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    The longest original text (in code points) stays, then the smallest id. A null text counts as
    empty; all empty texts are one group. A repeated row is counted each time and gets the same
    answer each time. A null id ranks last and keeps its group only if no other id is there.
    An empty table gives no rows.
    """
    steps = Steps(docs.sparkSession, "exact_dedup", work_dir)
    entries = steps.save(_entries(docs, id_col, text_col), "entries")
    chains = entries.groupBy("slot", "digest").agg(
        F.max(F.struct("points", F.negative("doc_id").alias("rank"))).alias("best"), F.count("*").alias("group_size"))
    chains = steps.save(chains.select("slot", "digest", F.negative("best.rank").alias("keep_id"), "group_size"), "chains")
    buckets = directory(chains, capacity, bits)
    cell = F.shiftrightunsigned("slot", 64 - bits)
    index = steps.save(chains.join(F.broadcast(buckets), cell == buckets["cell"]).drop("cell")
                       .repartition("bucket").sortWithinPartitions("slot"), "index").select("slot", "digest", "keep_id", "group_size")
    return entries.join(index, ["slot", "digest"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", work_dir: str | None = None, **options) -> DataFrame:
    """``docs`` with one row left of each group of equal texts; columns unchanged.

    Rows without an id stay. Rows that share an id are told apart by their texts; of those that share both, as repeated rows do,
    the one with the longest original text stays.
    """
    steps = Steps(docs.sparkSession, "exact_dedup", work_dir)
    groups = steps.save(exact_groups(docs, id_col, text_col, work_dir=work_dir, **options)
                        .where("doc_id IS NOT NULL").select("doc_id", "kept", "text_sha256"), "groups")
    shared = steps.save(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), "shared")
    copies = groups.where("NOT kept").select("doc_id")
    if shared.isEmpty():
        return without(docs, copies, steps, id_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = match_ids(docs, shared, "left_semi", id_col).select(
        F.col(id_col).cast("long").alias("doc_id"), F.sha2(F.translate(text, BLANKS, ""), 256).alias("text_sha256"),
        F.length(text).alias("points"), F.struct("*").alias("row"))
    single = rows.groupBy("doc_id", "text_sha256").agg(F.max_by("row", "points").alias("row")).join(
        groups.where("kept"), ["doc_id", "text_sha256"], "left_semi")
    return without(docs, copies.union(shared), steps, id_col).unionByName(single.select("row.*"))
