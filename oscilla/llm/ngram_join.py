"""Similarity join on word n-grams with prefix, length, positional and suffix filters.

Texts are sets of hashed word n-grams. All n-grams are ordered from rare to frequent, and two
sets can only reach the similarity if they share an n-gram among their rarest few: the prefix.
Sets that share one are candidates, and each candidate pair is verified once, on whole texts.

* Rare first: frequencies are counted over the whole corpus into a sketch of fixed size, which
  is what the tasks need to agree on one order. Any order gives the same result.
* Equal sets are joined as one class, so exact copies make no pairs.
* Large groups of near copies are linked through hubs first: of the sets that share a prefix n-gram,
  the one with the most common n-grams is the least edited, and the others are verified against it.
  Only pairs that these links leave in different components are still looked for, so a group of n
  copies costs about n pairs, not n * n.
* Suffix filter: the parity of a set's n-grams in 1,024 cells. Every cell that differs is an
  n-gram that only one of two sets has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oscilla.llm.bytehash import BLANK, LOWER, mix, run_hash, text_chunks, word_ranges
from oscilla.llm.components import connected_components
from oscilla.llm.steps import Steps, if_few, small_batches, without

SKETCH_BITS = 22
BLOCK_BITS = 16
PARITY_WORDS = 16
_FACTORS = np.random.default_rng(5).integers(1, 1 << 62, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-grams of every text, end to end, and where each text's begin (one more than texts).

    Words are runs of non-blank bytes, A-Z lower-cased. A text of fewer than ``size`` words is one n-gram.
    """
    data = LOWER[data]
    start, end, text = word_ranges(data, offsets, ~BLANK)
    texts = len(offsets) - 1
    if not len(start):
        return np.zeros(0, np.uint64), np.zeros(texts + 1, np.int64)
    word = run_hash(data, start, end)
    count = np.bincount(text, minlength=texts)
    first = np.cumsum(count) - count
    total = np.zeros(max(0, len(word) - size + 1), np.uint64)
    for i in range(size):
        total += word[i:len(total) + i] * _FACTORS[i]
    full = np.flatnonzero(text[:len(total)] == text[size - 1:]) if len(total) else np.zeros(0, np.int64)
    short = np.flatnonzero((count > 0) & (count < size))
    whole = np.array([np.sum(np.append(word[first[t]:first[t] + count[t]] * _FACTORS[:count[t]], _FACTORS[size + count[t]])) for t in short], np.uint64)
    grams, owner = mix(np.concatenate((total[full], whole))), np.concatenate((text[full], short))
    order = np.lexsort((grams, owner)) if len(short) else None
    if order is None:
        bounds = np.searchsorted(owner, np.arange(texts + 1))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            grams[a:b].sort()
    else:
        grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(texts + 1))


def frequency_ranks(texts: DataFrame, size: int) -> np.ndarray:
    """A rank from 0 (rare) to 255 for each cell of a sketch that counts all n-grams of ``texts``."""
    cells, block = 1 << SKETCH_BITS, 1 << BLOCK_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, waiting, held = np.zeros(cells, np.uint8), [], 0

        def add() -> None:
            if waiting:
                cell, n = np.unique(np.concatenate(waiting), return_counts=True)
                seen[cell] = np.minimum(255, seen[cell].astype(np.int64) + n)

        for batch in batches:
            for _, offsets, data in text_chunks(batch.column(0)):
                grams, _ = shingle_sets(data, offsets, size)
                waiting.append((grams & np.uint64(cells - 1)).astype(np.int32))
                held += len(grams)
                if held > 500_000:
                    add()
                    waiting, held = [], 0
        add()
        if seen.any():
            part = pa.array([TaskContext.get().partitionId() % 64], pa.int32())
            for i in range(0, cells, block):
                yield pa.RecordBatch.from_arrays([pa.array([i // block], pa.int32()), part, pa.array([seen[i:i + block].tobytes()])], ["block", "part", "counts"])

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        # A task's own counts take one byte each, sums take four.
        total = sum(np.frombuffer(c, np.uint8 if len(c) == block else "<u4").astype(np.int64) for c in rows["counts"])
        return pd.DataFrame({"block": rows["block"][:1], "part": 0, "counts": [np.minimum(total, 0xFFFFFFFF).astype("<u4").tobytes()]})

    kind = "block int, part int, counts binary"
    parts = texts.select("text").mapInArrow(count, kind).groupBy("block", "part").applyInPandas(add_up, kind)
    total = np.zeros(cells, np.int64)
    with small_batches(texts.sparkSession):
        counted = parts.groupBy("block").applyInPandas(add_up, kind).collect()
    for row in counted:
        total[row["block"] * block:(row["block"] + 1) * block] = np.frombuffer(row["counts"], "<u4")
    return np.minimum(255, 8 * np.log2(total + 1)).astype(np.uint8)


def signatures(texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """Set size, identity, prefix (rarest first) and cell parities of every row of ``texts`` (``doc_id``, ``text``)."""
    ranks = texts.sparkSession.sparkContext.broadcast(frequency_ranks(texts, size))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_chunks(batch.column(1)):
                grams, bounds = shingle_sets(data, offsets, size)
                rank = ranks.value[grams & np.uint64((1 << SKETCH_BITS) - 1)].astype(np.uint64)
                n = np.diff(bounds)
                prefixes, common, identity, parity = [], np.zeros(len(n), np.int64), np.zeros((len(n), 2), np.uint64), np.zeros((len(n), PARITY_WORDS * 64), np.uint8)
                for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    own = grams[a:b]
                    identity[i] = own.sum(dtype=np.uint64), mix(own).sum(dtype=np.uint64)
                    common[i] = 1000 * rank[a:b].mean() if b > a else 0
                    keep = len(own) - int(np.ceil(similarity * len(own) - 1e-9)) + 1 if len(own) else 0
                    key = rank[a:b] << np.uint64(56) | own >> np.uint64(8)
                    if keep < len(own):
                        key = np.partition(key, keep)[:keep]
                    prefixes.append(np.sort(key).view(np.int64))
                    parity[i] = np.bincount((own >> np.uint64(54)).astype(np.int64), minlength=parity.shape[1]) & 1
                cells = np.packbits(parity, axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(n)), pa.array(n), *(pa.array(np.ascontiguousarray(c).view(np.int64)) for c in identity.T), pa.array(prefixes, pa.list_(pa.int64())),
                    pa.array(list(cells), pa.list_(pa.int64())), pa.array(common)], ["doc_id", "n", "set_a", "set_b", "prefix", "parity", "common"])

    return texts.mapInArrow(sign, "doc_id long, n long, set_a long, set_b long, prefix array<long>, parity array<long>, common long")


def _within_reach(similarity: float, small: Column, large: Column, shared: Column) -> Column:
    """Whether sets of these sizes that can share at most ``shared`` n-grams may reach the similarity."""
    return shared * (1 + similarity) >= (small + large) * similarity - 1e-6


def _may_match(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Candidate ``pairs`` (``a``, ``b``) that pass the length and suffix filters."""
    side = lambda c: sets.select(F.col("doc_id").alias(c), F.col("n").alias(f"n_{c}"), F.col("parity").alias(f"parity_{c}"))
    differ = F.aggregate(F.zip_with("parity_a", "parity_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    total = F.col("n_a") + F.col("n_b")
    return pairs.join(side("a"), "a").join(side("b"), "b").where(
        (F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * similarity - 1e-6) & _within_reach(similarity, F.col("n_a"), F.col("n_b"), (total - differ) / 2)).select("a", "b")


def verified(pairs: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose whole texts have a Jaccard similarity of ``similarity`` or more."""
    percent = round(similarity * 100)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 256) for b in batches for i in range(0, len(b), 256)):
            left = [(g, b) for _, o, d in text_chunks(batch.column(2)) for g, b in [shingle_sets(d, o, size)]]
            right = [(g, b) for _, o, d in text_chunks(batch.column(3)) for g, b in [shingle_sets(d, o, size)]]
            sets = [[g[x:y] for g, b in side for x, y in zip(b[:-1].tolist(), b[1:].tolist())] for side in (left, right)]
            ok = []
            for x, y in zip(*sets):
                both = len(x) + len(y) - len(np.union1d(x, y))
                ok.append(100 * both >= percent * (len(x) + len(y) - both))
            keep = pa.array(ok, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep)], ["a", "b"])

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    needed = texts.join(if_few(ids), "doc_id", "left_semi")
    side = lambda c: needed.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def _early(similarity: float) -> Column:
    """Whether a set can share its n-gram ``at`` as the first one with a set of its own size or larger."""
    return _within_reach(similarity, F.col("n"), F.col("n"), F.col("n") - F.col("at"))


def apart(entries: DataFrame, similarity: float) -> DataFrame:
    """Prefix entries (``doc_id``, ``n``, ``at``, ``gram``, ``part``) of n-grams at which sets of different parts may still match.

    Texts that share a template have its n-grams behind their own, rarer ones. Where they are too far behind in all of them,
    the n-gram pairs nothing, however many texts have it.
    """
    open_ = entries.groupBy("gram").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.max(_early(similarity)).alias("early"))
    return entries.join(open_.where("low < high AND early").select("gram"), "gram", "left_semi")


def candidates(entries: DataFrame, similarity: float) -> DataFrame:
    """Pairs of sets of different parts that pass the length and positional filters at a shared n-gram.

    The smaller set of a pair takes part with the start of its prefix only, the larger one with all of it.
    """
    most = entries.groupBy("gram", "part").count().groupBy("gram").agg(F.max_by("part", F.struct("count", "part")).alias("main"))
    others = entries.join(most, "gram").where("part != main").drop("main")
    # A pair passes at the first n-gram it shares, behind which both sets must hold all the others.
    left = F.least(F.col("n_x") - F.col("at_x"), F.col("n") - F.col("at"))
    fits = (F.col("part_x") != F.col("part")) & (F.col("n_x") <= F.col("n")) & (F.col("n_x") >= F.col("n") * similarity - 1e-6) & _within_reach(
        similarity, F.col("n_x"), F.col("n"), left)
    smaller = lambda rows: rows.where(_early(similarity)).select("gram", *(F.col(c).alias(f"{c}_x") for c in ("doc_id", "n", "part", "at")))
    return smaller(others).join(entries, "gram").where(fits).select("doc_id_x", "doc_id").union(
        smaller(entries).join(others, "gram").where(fits).select("doc_id_x", "doc_id"))


def similar_groups(docs: DataFrame, size: int = 5, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
                   work_dir: str | None = None) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Two texts link when the Jaccard similarity of their n-gram sets is ``similarity`` or more, and a
    component is what links connect; its id is its smallest ``doc_id``. Texts without words, null or
    empty, have no n-grams and link with nothing. ``doc_id`` must be unique where it is not null; a row
    without an id stays alone with a null component.
    """
    steps = Steps(docs.sparkSession, "ngram_join", work_dir)
    saved, folder = steps.save, steps.folder
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sets = saved(signatures(texts, size, similarity), "sets")
    classes = saved(sets.where("n > 0 AND doc_id IS NOT NULL").groupBy("set_a", "set_b", "n").agg(F.min("doc_id").alias("class")), "classes")
    unique = saved(sets.join(if_few(classes.select("class")),
                             F.col("doc_id") == F.col("class"), "left_semi").select("doc_id", "n", "prefix", "parity", "common"), "unique")

    # Prefix n-grams that several sets share, and the hub of each.
    entries = unique.select("doc_id", "n", "common", F.posexplode("prefix").alias("at", "gram"))
    hubs = saved(entries.groupBy("gram").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.max("common").alias("common")).where("low < high")
                 .select("gram", F.col("common").alias("most")), "shared")
    entries = saved(entries.join(hubs, "gram"), "entries")
    hubs = entries.where("common = most").groupBy("gram").agg(F.min("doc_id").alias("hub"))
    spokes = entries.join(hubs, "gram").where("doc_id != hub").select(F.greatest("doc_id", "hub").alias("a"), F.least("doc_id", "hub").alias("b")).distinct()
    spokes = saved(verified(saved(_may_match(spokes, unique, similarity), "spoke_pairs"), texts, size, similarity), "spokes")
    grouped = saved(connected_components(spokes, f"{folder}/hubs"), "grouped")

    # Pairs that the hubs have left apart.
    entries = entries.select("doc_id", "n", "at", "gram").join(if_few(grouped), F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n", "at", "gram", F.coalesce("component", "doc_id").alias("part"))
    near = candidates(saved(apart(entries, similarity), "mixed"), similarity)
    pairs = near.select(F.greatest("doc_id_x", "doc_id").alias("a"), F.least("doc_id_x", "doc_id").alias("b")).distinct()
    crossed = saved(verified(saved(_may_match(pairs, unique, similarity), "cross_pairs"), texts, size, similarity), "crossed")
    linked = connected_components(grouped.select(F.col("node").alias("a"), F.col("component").alias("b")).union(crossed), f"{folder}/links")

    of_class = classes.join(linked, F.col("class") == F.col("node"), "left").select(
        "set_a", "set_b", F.col("n").alias("size"), F.coalesce("component", "class").alias("component_id"))
    rows = sets.select("doc_id", "n", "set_a", "set_b")
    return rows.join(of_class, (rows.set_a == of_class.set_a) & (rows.set_b == of_class.set_b) & (rows.n == F.col("size")) & rows.doc_id.isNotNull(), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with the smallest id left of each component; columns and all other rows unchanged."""
    copies = similar_groups(docs, id_col=id_col, **options).where("doc_id != component_id")
    return without(docs, copies, Steps(docs.sparkSession, "ngram_join"), id_col)
