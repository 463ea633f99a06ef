"""Pack documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are first cut into full windows. What is left of each
document is placed by best-fit decreasing: longest first, each into the open window that it
fills most tightly. The open windows lie in a segment tree over their remaining capacity.

Packing works on lengths alone. Pieces are dealt at random into groups of about
``group_pieces``, each packed by one task, so the padding is the same for any corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oscilla.llm.steps import Steps
from oscilla.llm.tokens import encode_column, ids_crc32, tokenizer_file

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class OpenWindows:
    """Open windows in a segment tree indexed by remaining capacity."""

    def __init__(self, size: int):
        self.half = 1 << size.bit_length()
        self.count = [0] * (2 * self.half)
        self.at = [[] for _ in range(size + 1)]

    def _add(self, capacity: int, n: int) -> None:
        node = self.half + capacity
        while node:
            self.count[node] += n
            node >>= 1

    def put(self, window: int, capacity: int) -> None:
        if capacity:
            self.at[capacity].append(window)
            self._add(capacity, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the window, and its capacity, with the least capacity of ``need`` or more."""
        node = self.half + need
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.half:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        capacity = node - self.half
        self._add(capacity, -1)
        return self.at[capacity].pop(), capacity


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset within it for every piece; no length is above ``size``."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, used = OpenWindows(size), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        found = tree.take(n)
        if found is None:
            found, used = (used, size), used + 1
        window[i], offset[i] = found[0], size - found[1]
        tree.put(found[0], found[1] - n)
    return window, offset


def document_pieces(docs: DataFrame, size: int, end_id: int, tokenizer: str | None, id_col: str, text_col: str) -> DataFrame:
    """Every document's tokens cut into full windows and one remainder."""
    file = tokenizer_file(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column(0)
            for row, ids, bounds in encode_column(batch.column(1), file, end_id):
                tokens = np.diff(bounds)
                pieces = -(-tokens // size)
                doc = np.repeat(np.arange(len(tokens)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
                length = np.minimum(size, tokens[doc] - start)
                at = bounds[doc] + start
                crc = [ids_crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + length).tolist())]
                yield pa.RecordBatch.from_arrays([doc_ids.take(pa.array(row + doc)), pa.array(start), pa.array(length),
                                                  pa.array(crc, pa.int64()), pa.array(tokens[doc])],
                                                 ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInArrow(cut, PIECE)


def pack_documents(docs: DataFrame, size: int = 1024, end_id: int = 0, tokenizer: str | None = None, group_pieces: int = 20_000,
                   id_col: str = "doc_id", text_col: str = "text", work_dir: str | None = None) -> DataFrame:
    """One row for each piece: where it comes from, its ids' checksum, and its place in a sequence.

    Columns: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``.
    A null or empty text is one piece that holds only ``end_id``. Repeated rows are packed each time.
    """
    pieces = Steps(docs.sparkSession, "packing", work_dir).save(document_pieces(docs, size, end_id, tokenizer, id_col, text_col), "pieces")
    groups = max(1, round(pieces.count() / group_pieces))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        window, offset = best_fit_decreasing(rows["length"].to_numpy(), size)
        return rows.drop(columns="pack").assign(sequence_id=window * groups + key[0], offset=offset)

    dealt = pieces.withColumn("pack", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    return dealt.groupBy("pack").applyInPandas(pack, f"{PIECE}, sequence_id long, offset long")
