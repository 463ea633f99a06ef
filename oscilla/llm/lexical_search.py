"""Ranked lexical search: the documents that say most about each item, without an index of the documents.

The terms of all items go into one Aho-Corasick automaton, each between two blanks, so that only
whole terms match. One scan over the texts counts how many documents hold each term; a second one counts every
document's terms again, turns them into scores of the items that have them, and keeps each item's best
documents per task. Only those few rows are shuffled.

Items are handled in blocks of at most ``block_chars`` letters (or one longer item), which bounds what
the driver holds, what is sent to the tasks, and what one document can match.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oscilla.llm.bytehash import byte_flags, text_chunks, word_ranges
from oscilla.llm.steps import Steps

#: ASCII digits and letters and every byte of a non-ASCII character.
TERM_BYTES = byte_flags((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: A-Z to a-z, other bytes of terms to themselves, the rest to blanks.
_PLAIN = bytes(b + 32 * (0x41 <= b <= 0x5A) if TERM_BYTES[b] else 0x20 for b in range(256))
_RESULT = "item_id long, doc_id long, score long"
#: Sums of term scores that a task computes at a time.
_SUMS = 1 << 22
_NO_ID = np.iinfo(np.int64).max


def terms_of(text: str) -> list[str]:
    """All terms of a text, A-Z lower-cased, repeats included."""
    return text.encode().translate(_PLAIN).decode().split(" ")


class TermScanner:
    """Counts a fixed list of terms in texts."""

    def __init__(self, terms: list[str]):
        self.terms = len(terms)
        self.automaton = ahocorasick.Automaton()
        for i, term in enumerate(terms):
            self.automaton.add_word(f" {term} ", i)
        self.automaton.make_automaton()

    def count(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For runs of texts: first row, terms of each text; then text, term and count of every match, ordered by text."""
        for row, offsets, data in text_chunks(column):
            _, _, text = word_ranges(data, offsets, TERM_BYTES)
            sizes = np.bincount(text, minlength=len(offsets) - 1)
            plain = data.tobytes().translate(_PLAIN)
            found, each = [], []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                before = len(found)
                found += [term for _, term in self.automaton.iter(f" {plain[a:b].decode()} ")]
                each.append(len(found) - before)
            key = np.repeat(np.arange(len(each)), each) * self.terms + np.array(found, np.int64)
            key, tf = np.unique(key, return_counts=True)
            yield row, sizes, *np.divmod(key, self.terms), tf


class BestDocuments:
    """The ``top`` highest-scoring documents of each item, of all that were offered."""

    def __init__(self, items: int, top: int):
        self.top, self.least = top, np.ones(items, np.int64)
        self.item = self.doc = self.score = np.zeros(0, np.int64)

    def offer(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row for each document and a column for each item."""
        doc, item = np.nonzero(scores >= self.least)
        item, doc, score = (np.concatenate(pair) for pair in (
            (self.item, item), (self.doc, docs[doc]), (self.score, scores[doc, item])))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        kept, last = place < self.top, place == self.top - 1
        self.item, self.doc, self.score = item[kept], doc[kept], score[kept]
        self.least[item[last]] = score[last]


def _blocks(items: DataFrame, id_col: str, text_col: str, block_chars: int) -> Iterator[list[tuple[int | None, set[str]]]]:
    """Items with their terms, in lists of at most about ``block_chars`` letters; rows that share an id are one item."""
    texts = items.where(F.col(text_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("item_id")).agg(
        F.concat_ws(" ", F.collect_set(text_col)).alias("text"))
    block, size = [], 0
    for item, text in texts.toLocalIterator():
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((item, {t for t in terms_of(text) if t}))
        size += len(text)
    if block:
        yield block


def _term_counts(docs: DataFrame, terms: list[str]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and for each of ``terms`` the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, holding, sums = TermScanner(terms), np.zeros(len(terms), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            for _, sizes, _, term, _ in scanner.count(batch.column(0)):
                holding += np.bincount(term, minlength=len(terms))
                sums += np.count_nonzero(sizes), sizes.sum()
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, (-1, -2))), pa.array(np.append(holding[seen], sums))], ["term", "n"])

    counts = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    holding = {term: n for term, n in counts}
    return holding.get(-1, 0), holding.get(-2, 0), np.array([holding.get(i, 0) for i in range(len(terms))], np.int64)


def _best_documents(docs: DataFrame, block: list[tuple[int | None, set[str]]], top: int) -> DataFrame:
    """The best documents of every item of a block, found by each task for itself."""
    terms = sorted(set().union(*(t for _, t in block)))
    n_docs, n_terms, holding = _term_counts(docs, terms)
    weight = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    number = {term: i for i, term in enumerate(terms)}
    pairs = np.array(sorted((number[t], i) for i, (_, own) in enumerate(block) for t in own), np.int64).reshape(-1, 2)
    first = np.searchsorted(pairs[:, 0], np.arange(len(terms) + 1))
    ids = [item for item, _ in block]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, best = TermScanner(terms), BestDocuments(len(ids), top)
        together = max(1, _SUMS // len(pairs))
        for batch in batches:
            doc_ids = batch.column(0).fill_null(_NO_ID).to_numpy()
            for row, sizes, text, term, tf in scanner.count(batch.column(1)):
                length = 10 + 90 * sizes * n_docs // n_terms
                gain = weight[term] * (10**9 * tf // (1000 * tf + 8 * length[text]))
                for a in range(0, len(sizes), together):
                    z = min(a + together, len(sizes))
                    own = slice(*np.searchsorted(text, (a, z)))
                    start, count = first[term[own]], first[term[own] + 1] - first[term[own]]
                    ends = np.cumsum(count)
                    item = pairs[np.repeat(start - (ends - count), count) + np.arange(count.sum()), 1]
                    scores = np.zeros((z - a) * len(ids), np.int64)
                    np.add.at(scores, np.repeat(text[own] - a, count) * len(ids) + item, np.repeat(gain[own], count))
                    best.offer(doc_ids[row + a:row + z], scores.reshape(z - a, len(ids)))
        yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i in best.item.tolist()], pa.int64()), pa.array(best.doc), pa.array(best.score)],
                                         ["item_id", "doc_id", "score"])

    return docs.mapInArrow(search, _RESULT)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", block_chars: int = 1 << 18,
                   work_dir: str | None = None) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id``, ``score``: the ``top`` documents with the highest score above 0 for each item.

    Scores are BM25 with k1 = 0.8 and b = 0.9 in whole numbers, so that they don't depend on the order of
    additions. Equal scores rank by ascending id; documents without an id come last. Null and empty texts have
    no terms; an item without terms, or an empty table on either side, gives no rows. A document that is
    stored twice is ranked twice; item rows that share an id are one item with the terms of all.
    """
    steps = Steps(docs.sparkSession, "lexical_search", work_dir)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = docs.sparkSession.createDataFrame([], _RESULT)
    for i, block in enumerate(_blocks(items, item_col, item_text_col, block_chars)):
        if any(terms for _, terms in block):
            found = found.union(steps.save(_best_documents(texts, block, top), str(i)))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")
