"""Find benchmark text in a corpus with a suffix automaton over the benchmark's words.

All items go into one generalised suffix automaton. A document's words run through it while it
tracks the longest match that ends at each word; wherever that length reaches ``window`` words,
the last ``window`` words occur in an item. Shorter items count when they occur whole.

Most words of most documents are in no item, so only runs of known words are walked; finding
those runs is vectorised. Benchmarks are small, but nothing relies on it: items are handled in
blocks of at most ``block_words`` words, which bounds what is sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oscilla.llm.bytehash import LOWER, byte_flags, run_hash, text_chunks, word_ranges
from oscilla.llm.steps import Steps, without

#: ASCII digits and letters and every byte of a non-ASCII character.
WORD_BYTES = byte_flags((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
_FILTER_BITS = 20


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of every word, A-Z lower-cased."""
    data = LOWER[data]
    start, end, text = word_ranges(data, offsets, WORD_BYTES)
    return run_hash(data, start, end), text


class ItemAutomaton:
    """Generalised suffix automaton of items, each a list of word ids."""

    def __init__(self, items: list[tuple[int | None, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[set] = [set()]
        self.whole: list[list[tuple[int, int | None]]] = [[]]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        for item, words in items:
            state = 0
            for word in words:
                state = up = self.next[state][word]
                while up > 0 and item not in self.items[up]:
                    self.items[up].add(item)
                    up = self.link[up]
            if 0 < len(words) < window:
                self.whole[state].append((len(words), item))
        self.shortest = min([window, *(len(w) for _, w in items if w)])

    def _state(self, length: int, copy: int | None = None) -> int:
        self.next.append(dict(self.next[copy]) if copy is not None else {})
        self.link.append(self.link[copy] if copy is not None else 0)
        self.length.append(length)
        self.items.append(set())
        self.whole.append([])
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state of exactly ``length[state] + 1`` words that ``word`` leads to; cloned off if need be."""
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, copy=target)
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new, state = self._state(self.length[last] + 1), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        self.link[new] = 0 if state < 0 else self._split(state, word, self.next[state][word])
        return new

    def match(self, words: list[int]) -> tuple[np.ndarray, set]:
        """Flags of the words that lie in a matched window, and the items that hold one."""
        hit, found = np.zeros(len(words), bool), set()
        state = length = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            up = state
            while up > 0 and self.length[up] >= self.shortest:
                below = self.length[self.link[up]]
                if below < self.window <= min(length, self.length[up]):
                    hit[i + 1 - self.window:i + 1] = True
                    found |= self.items[up]
                for n, item in self.whole[up]:
                    if n <= length:
                        hit[i + 1 - n:i + 1] = True
                        found.add(item)
                up = self.link[up]
        return hit, found


class Screen:
    """One block of items, ready to be matched against runs of texts."""

    def __init__(self, items: list[tuple[int | None, str]], window: int):
        texts = pa.array([t for _, t in items], pa.string())
        words: list[list[int]] = [[] for _ in items]
        for row, offsets, data in text_chunks(texts):
            hashes, text = hashed_words(data, offsets)
            for h, t in zip(hashes.tolist(), text.tolist()):
                words[row + t].append(h)
        self.automaton = ItemAutomaton([(i, w) for (i, _), w in zip(items, words)], window)
        known = np.array(sorted({h for w in words for h in w}), np.uint64)
        self.known = np.append(known, np.uint64(0xFFFFFFFFFFFFFFFF))
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[known & np.uint64(len(self.filter) - 1)] = True

    def hits(self, hashes: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, np.ndarray, set]]:
        """``(first word, flags, items)`` for every run of known words with a match."""
        known = np.flatnonzero(self.filter[hashes & np.uint64(len(self.filter) - 1)])
        known = known[self.known[np.searchsorted(self.known, hashes[known])] == hashes[known]]
        if not len(known):
            return
        breaks = np.flatnonzero((np.diff(known) != 1) | (np.diff(text[known]) != 0)) + 1
        first, last = np.concatenate(([0], breaks)), np.concatenate((breaks, [len(known)]))
        long = last - first >= self.automaton.shortest
        for a, b in zip(first[long].tolist(), last[long].tolist()):
            flags, items = self.automaton.match(hashes[known[a:b]].tolist())
            if items:
                yield int(known[a]), flags, items


@lru_cache(maxsize=2)
def _screen(key: int, block: Broadcast, window: int) -> Screen:
    return Screen(block.value, window)


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, block_words: int) -> Iterator[list]:
    """Items in lists of at most about ``block_words`` words."""
    block, words = [], 0
    for item, text in benchmark.select(F.col(item_col).cast("long"), text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        if block and words + len(text) // 2 > block_words:
            yield block
            block, words = [], 0
        block.append((item, text))
        words += len(text) // 2 + 1
    if block:
        yield block


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", block_words: int = 2_000_000) -> DataFrame:
    """Words of every document that lie in text shared with the benchmark.

    One row for each input row: ``doc_id``, ``n_words``, ``hit_words`` (positions), ``item_ids`` (sorted as
    strings). A window is ``window`` consecutive words of an item, or a whole shorter item. Null and
    empty texts, and items without words, have no words and match nothing. An item without an id
    marks words but is not listed.
    """
    spark = docs.sparkSession
    found = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hit_words"),
                        F.array().cast("array<long>").alias("item_ids"))
    for block in [*_blocks(benchmark, item_col, item_text_col, block_words)] or [[]]:
        sent = spark.sparkContext.broadcast(block)

        def screen(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = _screen(id(sent), sent, window)
                count = np.zeros(len(batch), np.int64)
                hits, items = batch.column(3).to_pylist(), batch.column(4).to_pylist()
                for row, offsets, data in text_chunks(batch.column(1)):
                    hashes, text = hashed_words(data, offsets)
                    per_text = np.bincount(text, minlength=len(offsets) - 1)
                    count[row:row + len(per_text)] = per_text
                    before = np.cumsum(per_text) - per_text
                    for word, flags, matched in own.hits(hashes, text):
                        t = int(text[word])
                        hits[row + t] = [*hits[row + t], *(np.flatnonzero(flags) + word - before[t]).tolist()]
                        items[row + t] = [*items[row + t], *matched]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(count), pa.array(hits, pa.list_(pa.int32())),
                                                  pa.array(items, pa.list_(pa.int64()))], ["doc_id", "text", "n_words", "hit_words", "item_ids"])

        found = found.mapInArrow(screen, "doc_id long, text string, n_words long, hit_words array<int>, item_ids array<long>")
    listed = F.array_distinct(F.filter("item_ids", lambda i: i.isNotNull()))
    return found.select("doc_id", "n_words", F.array_sort(F.array_distinct("hit_words")).alias("hit_words"),
                        F.array_sort(F.transform(listed, lambda i: i.cast("string"))).alias("item_ids"))


def contamination(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.05, **options) -> DataFrame:
    """``benchmark_hits`` summed up, with ``contaminated`` where hit words reach ``least_share`` of all words."""
    hits = benchmark_hits(docs, benchmark, **options)
    n_hit = F.size("hit_words").cast("long")
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                       F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                       ((n_hit > 0) & (n_hit * round(1 / least_share) >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without contaminated documents; columns and all other rows unchanged."""
    bad = contamination(docs, benchmark, id_col=id_col, **options).where("contaminated")
    return without(docs, bad, Steps(docs.sparkSession, "decontamination"), id_col)
