"""Hard negatives: for an anchor and a vector of its label, the vectors of other labels that score nearly as high.

Vectors are indexed by an inverted multi-index. Each half of the space has its own codebook, and the
two nearest codewords of a vector name its cell. An anchor's inner product with a vector of a cell is at most the sum of
two half-scores: anchor half times codeword, plus the anchor half's length times the codeword's radius. A heap over the
two sorted lists of half-scores visits cells from the highest sum down, and stops as soon as no cell left can change the answer.

The index lies in blocks of bounded size. Anchors travel to all blocks in bounded packs, each block answers for
itself, and Spark keeps the best of all answers. Inner products are exact: components are whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oscilla.llm.steps import Steps

#: Components of all vectors in one block of the index, anchors sent together, and vectors scored between two looks at the heap.
BLOCK_COMPONENTS, PACK_ANCHORS, SCORED_TOGETHER = 1 << 21, 1024, 4096


def whole_numbers(vectors: pa.ListArray, scale: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """``floor(scale * x)`` of every component, and which rows have one length and only finite components."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    values = vectors.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy()
    usual = np.bincount(lengths[lengths > 0]).argmax() if lengths.any() else 0
    broken = np.concatenate(([0], np.cumsum(~np.isfinite(values))))
    ends = np.cumsum(lengths)
    good = (lengths == usual) & (lengths > 0) & (broken[ends] == broken[ends - lengths])
    return np.floor(scale * values[np.repeat(good, lengths)]).astype("<i8").reshape(-1, max(usual, 1)), good


def codebook(sample: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """Codewords by k-means, started from evenly spaced rows of the sample."""
    words = sample[np.linspace(0, len(sample) - 1, min(size, len(sample))).astype(int)].astype(float)
    for _ in range(rounds):
        near = nearest(sample, words)
        for i in np.unique(near):
            words[i] = sample[near == i].mean(axis=0)
    return words


def nearest(vectors: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.argmin((words**2).sum(axis=1) - 2 * vectors @ words.T, axis=1)


class Block:
    """One block of the index: vectors ordered by cell, with the radius of every codeword."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, cell_ends: np.ndarray, radii: np.ndarray,
                 books: tuple[np.ndarray, np.ndarray]):
        self.ids, self.labels, self.vectors, self.books = ids, labels, vectors, books
        self.starts, self.radii = np.concatenate(([0], cell_ends)), np.split(radii, [len(books[0])])
        self.longest = np.sqrt((vectors.astype(float)**2).sum(axis=1).max())
        self.numbers = {}

    def _as_exact(self, anchor: np.ndarray) -> np.ndarray:
        """The vectors in the fastest type that holds every partial sum of an inner product exactly."""
        most = self.longest * np.sqrt((anchor.astype(float)**2).sum())
        kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
        if kind not in self.numbers:
            self.numbers[kind] = self.vectors.astype(kind)
        return self.numbers[kind]

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """Rows and their scores by falling bound of their cells, each with the bound of all that is left."""
        exact = self._as_exact(anchor)
        query, half = anchor.astype(exact.dtype), self.books[0].shape[1]
        lists = []
        for part, book, radius in zip((anchor[:half], anchor[half:]), self.books, self.radii):
            upper = book @ part + np.sqrt((part.astype(float)**2).sum()) * radius
            order = np.argsort(-upper)
            order = order[radius[order] >= 0]  # codewords without vectors have no radius
            lists.append((upper[order].tolist(), order.tolist()))
        (first, codes), (second, others) = lists
        heap, cells, waiting = [(-first[0] - second[0], 0, 0)], [], 0
        while heap:
            _, i, j = heappop(heap)
            if j + 1 < len(second):
                heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if not j and i + 1 < len(first):
                heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
            cell = codes[i] * len(self.books[1]) + others[j]
            a, b = self.starts[cell], self.starts[cell + 1]
            if b > a:
                cells.append((a, b))
                waiting += b - a
            if cells and (waiting >= SCORED_TOGETHER or not heap):
                rows = np.concatenate([np.arange(a, b) for a, b in cells])
                scores = np.concatenate([exact[a:b] @ query for a, b in cells]).astype(np.int64)
                # Bounds are rounded, scores are whole: half a unit more keeps every bound a bound.
                yield (0.5 - heap[0][0] if heap else -np.inf), rows, scores
                cells, waiting = [], 0

    def positives(self, own: int, label: int, anchor: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``count`` best other vectors of the anchor's label."""
        ids, best = np.zeros((2, 0), np.int64)
        for bound, rows, scores in self.visit(anchor):
            fit = (self.labels[rows] == label) & (self.ids[rows] != own)
            ids, best = np.append(ids, self.ids[rows[fit]]), np.append(best, scores[fit])
            order = np.lexsort((ids, -best))[:count]
            ids, best = ids[order], best[order]
            if len(best) == count and bound < best[-1]:
                break
        return ids, best

    def negatives(self, label: int, anchor: np.ndarray, wanted: list[int], count: int, least: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each score in ``wanted``, ids and scores of the ``count`` best vectors of other labels from ``least`` % of it up to it."""
        found = [np.zeros((2, 0), np.int64) for _ in wanted]
        for bound, rows, scores in self.visit(anchor):
            other = (self.labels[rows] != label) & (scores <= max(wanted)) & (100 * scores >= least * min(wanted))
            ids, scores, done = self.ids[rows[other]], scores[other], True
            for i, top in enumerate(wanted):
                fit = (least * top <= 100 * scores) & (scores <= top)
                near = np.concatenate((found[i], (ids[fit], scores[fit])), axis=1)
                found[i] = near[:, np.lexsort((near[0], -near[1]))[:count]]
                done &= top < 0 or bound < (found[i][1, -1] if found[i].shape[1] == count else least * top / 100)
            if done:
                break
        return found


def _index(rows: DataFrame, blocks: int, books: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Rows (``id``, ``label``, ``vector``) in about ``blocks`` blocks, each ordered by cell."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = books[0].shape[1]
        for batch in batches:
            for block, own in zip(batch.column(0), batch.column(1)):
                ids, labels, vectors = _members(own.values)
                codes, radii = [], []
                for part, book in zip((vectors[:, :half], vectors[:, half:]), books):
                    code = nearest(part, book)
                    radius = np.full(len(book), -1.0)
                    np.maximum.at(radius, code, np.sqrt(((part - book[code])**2).sum(axis=1)))
                    codes.append(code)
                    radii.append(radius)
                cell = codes[0] * len(books[1]) + codes[1]
                order = np.argsort(cell, kind="stable")
                ends = np.cumsum(np.bincount(cell, minlength=len(books[0]) * len(books[1])))
                columns = (ids[order], labels[order], ends.astype(np.int32), np.concatenate(radii))
                yield pa.RecordBatch.from_arrays([pa.array([block.as_py()]), *(pa.ListArray.from_arrays([0, len(c)], pa.array(c)) for c in columns),
                                                  pa.array([vectors[order].tobytes()], pa.binary())], ["block", "id", "label", "cell_ends", "radii", "vectors"])

    return _packs(rows, blocks, "id", "label", "vector").mapInArrow(
        build, "block long, id array<long>, label array<long>, cell_ends array<int>, radii array<double>, vectors binary")


def _packs(rows: DataFrame, packs: int, *columns: str) -> DataFrame:
    """Rows with distinct ids in packs of about equal size."""
    return rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(packs)).alias("block")).agg(F.collect_list(F.struct(*columns)).alias("members"))


def _members(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a pack."""
    raw = b"".join(rows.field(2).to_pylist())
    return rows.field(0).to_numpy(), rows.field(1).to_numpy(), np.frombuffer(raw, "<i8").reshape(len(rows), -1)


def _ask(index: DataFrame, anchors: DataFrame, blocks: int, books: tuple[np.ndarray, np.ndarray],
         answer: Callable[[Block, pa.StructArray], Iterator[tuple]], schema: str) -> DataFrame:
    """What every block of the index answers to every pack of anchors; one block is in memory at a time."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = own = None
        kind = pa.schema([(c.split()[0], pa.int64()) for c in schema.split(", ")])
        for batch in batches:
            for row in batch.to_struct_array():
                if row["members"].is_valid:
                    if row["block"].as_py() == number:  # otherwise the block is empty
                        rows = [*answer(own, row["members"].values)]
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * len(kind), schema=kind)
                    continue
                number = row["block"].as_py()
                ids, labels, ends, radii = (row[c].values.to_numpy() for c in ("id", "label", "cell_ends", "radii"))
                own = Block(ids, labels, np.frombuffer(row["vectors"].as_buffer(), "<i8").reshape(len(ids), -1), ends, radii, books)

    packs = _packs(anchors, ceil(anchors.count() / PACK_ANCHORS) or 1, *anchors.columns)
    everywhere = packs.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    return index.unionByName(everywhere, allowMissingColumns=True).repartition("block").sortWithinPartitions(
        "block", F.col("members").isNotNull()).mapInArrow(search, schema)


def _best(rows: DataFrame, count: int, rank: str, *keys: str) -> DataFrame:
    """The ``count`` highest scores of each key, ties by smaller id, ranked from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return rows.withColumn(rank, F.row_number().over(order)).where(F.col(rank) <= count)


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   codewords: int = 8, sample: int = 20_000, work_dir: str | None = None) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Components count as ``floor(256 * x)``; scores are inner products of these and must fit in 64 bits. An anchor's positives
    are its ``positives`` best-scoring other rows of the same label, and for each of them the ``negatives`` best rows of
    other labels are returned that score no more than it and at least ``least`` % of it. Equal scores rank by smaller id.

    Rows without an id or a label, with a null or empty vector, or with a component that is null or not finite take
    no part, nor do vectors of another length than most of their batch. Of rows that share an id, the one with the
    smallest label, then vector, counts. An empty table gives no rows. Codebooks are fitted on at most ``sample`` rows; all are indexed.
    """
    steps = Steps(vectors.sparkSession, "hard_negatives", work_dir)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, good = whole_numbers(batch.column(3))
            kept = batch.filter(pa.array(good))
            size = 8 * numbers.shape[1]
            raw = pa.FixedSizeBinaryArray.from_buffers(pa.binary(size), len(numbers), [None, pa.py_buffer(numbers.tobytes())])
            yield pa.RecordBatch.from_arrays([*kept.columns[:3], raw.cast(pa.binary())], ["id", "label", "anchor", "vector"])

    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                           F.coalesce(is_anchor, F.lit(False)).alias("anchor"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = given.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").mapInArrow(
        convert, "id long, label long, anchor boolean, vector binary")
    rows = steps.save(rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r"), F.max("anchor").alias("anchor")).select(
        "id", "r.*", "anchor"), "rows")
    fitted = np.array([np.frombuffer(r.vector, "<i8") for r in rows.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").collect()])
    if not len(fitted):
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    half = fitted.shape[1] // 2
    books = codebook(fitted[:, :half], codewords), codebook(fitted[:, half:], codewords)
    blocks = ceil(rows.count() * fitted.shape[1] / BLOCK_COMPONENTS)
    index = steps.save(_index(rows, blocks, books), "index")
    anchors = rows.where("anchor").select("id", "label", "vector")

    def near(block: Block, asked: pa.StructArray) -> Iterator[tuple]:
        for own, label, anchor in zip(*_members(asked)):
            for i, score in zip(*block.positives(own, label, anchor, positives)):
                yield own, i, score

    found = _ask(index, anchors, blocks, books, near, "anchor_id long, id long, score long")
    found = steps.save(_best(found, positives, "place", "anchor_id"), "positives")

    def hard(block: Block, asked: pa.StructArray) -> Iterator[tuple]:
        for own, label, anchor, wanted in zip(*_members(asked), asked.field(3).to_pylist()):
            for place, (ids, scores) in enumerate(block.negatives(label, anchor, wanted, negatives, least), 1):
                for i, score in zip(ids, scores):
                    yield own, place, i, score

    wanted = found.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list("score"), asc=False).alias("wanted"))
    near_misses = _ask(index, anchors.join(wanted, "id"), blocks, books, hard, "anchor_id long, place long, id long, score long")
    near_misses = _best(near_misses, negatives, "rank", "anchor_id", "place")
    pairs = found.select("anchor_id", F.col("place").cast("long").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return near_misses.join(pairs, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
