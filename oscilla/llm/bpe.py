"""Byte-pair encoding and decoding with numpy, from the vocabulary file of a byte-level tokenizer.

A text is split into words by the pattern that such vocabularies are made for. Words that a Python
worker has not met lie end to end in one array of symbols, one for each byte at first. A round
finds the rank of every changed pair by binary search over the sorted pair keys, then merges each word's
lowest-ranked pair wherever it stands; words without a ranked pair leave the array. Ids of known words
are looked up, so that rounds are spent on distinct words only.

A word is cut beforehand between bytes that stand side by side in no token, because no merge
crosses such a cut. That keeps rounds few even for a word of a million letters.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oscilla.llm.bytehash import text_chunks
from oscilla.llm.tokens import SPELLING, tokenizer_file

#: How byte-level vocabularies split a text into words.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Words handled at a time, and the letters of known words that a worker remembers before it starts anew.
BLOCK_WORDS, KNOWN_LETTERS = 1 << 17, 1 << 23
_NO_RANK = np.iinfo(np.int64).max


@cache
def _unsettled() -> np.ndarray:
    """Flags by code point: letters or digits in some versions of Unicode only, and what no version has yet."""
    flags = np.ones(sys.maxunicode + 1, bool)
    for code in range(0x40000):
        now, before = unicodedata.category(chr(code)), unicodedata.ucd_3_2_0.category(chr(code))
        flags[code] = now == "Cn" or now[0] != before[0] and (now[0] in "LNZ" or before[0] in "LNZ")
    return flags


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The indexes of all ranges that begin at ``start`` and have ``count`` entries, end to end."""
    ends = np.cumsum(count)
    return np.repeat(start - (ends - count), count) + np.arange(ends[-1] if len(ends) else 0)


class BytePairs:
    """One vocabulary. ``encode`` gives the ids that the ``tokenizers`` library gives, ``decode`` its text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary, merges = stored["model"]["vocab"], stored["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        added = stored["added_tokens"]
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("added tokens that depend on what surrounds them are not supported")
        self.split_by_library = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str

        self.made = np.array([vocabulary[a + b] for a, b in merges], np.int64)  # by rank
        if len(np.unique(self.made)) < len(self.made):
            raise ValueError("two merges make the same token, so their order is not that of their ranks")
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64)
        self.rank = np.argsort(keys)
        self.keys = np.append(keys[self.rank], _NO_RANK)
        self.byte_ids = np.array([vocabulary[chr(SPELLING[b])] for b in range(256)], np.int64)

        spelt = {chr(c): b for b, c in SPELLING.items()}
        tokens = {i: bytes(map(spelt.__getitem__, t)) for t, i in vocabulary.items()}
        tokens |= {t["id"]: t["content"].encode() for t in added}
        lengths = np.zeros(max(tokens) + 1, np.int64)
        lengths[list(tokens)] = [*map(len, tokens.values())]
        self.token_ends = np.cumsum(lengths)
        self.token_starts = self.token_ends - lengths
        self.token_bytes = np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), np.uint8)
        within = np.ones(len(self.token_bytes), bool)
        within[self.token_ends[lengths > 0] - 1] = False
        first = np.flatnonzero(within)
        self.side_by_side = np.zeros((256, 256), bool)
        self.side_by_side[self.token_bytes[first], self.token_bytes[first + 1]] = True

        self.added = {t["content"]: t["id"] for t in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if added else None
        self._forget()

    def _forget(self) -> None:
        """Know nothing but the mark that ends a text (no ids) and the added tokens."""
        ids = [*self.added.values()]
        self.known: dict[str | int | None, int] = {None: 0} | {i: n for n, i in enumerate(ids, 1)}
        self.starts = np.array([0, *range(len(ids))], np.int64)
        self.counts = np.array([0, *[1] * len(ids)], np.int64)
        self.ids = np.array(ids, np.uint32)
        self.letters = 0

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.rank[np.minimum(at, len(self.rank) - 1)], _NO_RANK)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of non-empty words end to end, and how many each has."""
        data = np.frombuffer(b"".join(words), np.uint8)
        word_ends = np.cumsum([*map(len, words)])
        cut = np.append(~self.side_by_side[data[:-1], data[1:]], True)
        cut[word_ends - 1] = True
        out = np.full(len(data), -1, np.int64)
        place, symbol, part = np.arange(len(data)), self.byte_ids[data], np.cumsum(cut) - cut
        rank = np.append(self._pair_ranks(symbol[:-1], symbol[1:]), _NO_RANK)
        rank[cut] = _NO_RANK
        while len(symbol):
            first = np.flatnonzero(np.diff(part, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(part)))
            busy = lowest != _NO_RANK
            out[place[~busy]] = symbol[~busy]
            place, symbol, part, rank, lowest = place[busy], symbol[busy], part[busy], rank[busy], lowest[busy]
            # Where a pair overlaps itself, as in "aaa", every second one from the left is merged.
            at = np.flatnonzero(rank == lowest)
            lead = np.diff(at, prepend=-2) != 1
            order = np.arange(len(at))
            at = at[(order - np.maximum.accumulate(np.where(lead, order, 0))) % 2 == 0]
            symbol[at] = self.made[rank[at]]
            stays = np.ones(len(symbol), bool)
            stays[at + 1] = False
            place, symbol, part, rank = place[stays], symbol[stays], part[stays], rank[stays]
            at -= np.arange(len(at))
            for left in (at[at > 0] - 1, at):
                inner = left[left + 1 < len(part)]
                rank[left] = _NO_RANK
                inner = inner[part[inner] == part[inner + 1]]
                rank[inner] = self._pair_ranks(symbol[inner], symbol[inner + 1])
        kept = out >= 0
        return out[kept], np.diff(np.cumsum(kept)[word_ends - 1], prepend=0)

    def _learn(self, words: list[str]) -> None:
        ids, counts = self.merge([w.encode() for w in words])
        self.known.update(zip(words, range(len(self.counts), len(self.counts) + len(words))))
        self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(counts) - counts))
        self.counts = np.concatenate((self.counts, counts))
        self.ids = np.concatenate((self.ids, ids.astype(np.uint32)))
        self.letters += sum(map(len, words))

    def _plain_words(self, text: str) -> Iterable[str]:
        if text.isascii() or not _unsettled()[np.frombuffer(text.encode("utf-32-le"), np.uint32)].any():
            return (m.group() for m in WORDS.finditer(text)) if len(text) > BLOCK_WORDS else WORDS.findall(text)
        return (text[a:b] for _, (a, b) in self.split_by_library(text))

    def _words(self, text: str) -> Iterable[str | int]:
        """Words, and the ids of added tokens that the text spells out."""
        if not self.added_pattern or not self.added_pattern.search(text):
            return self._plain_words(text)
        return chain.from_iterable([self.added[p]] if i % 2 else self._plain_words(p)
                                   for i, p in enumerate(self.added_pattern.split(text)))

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids start (one more than texts)."""
        stream = chain.from_iterable(chain(self._words(t), (None,)) for t in texts)
        parts, bounds, total = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)], 0
        while block := list(islice(stream, BLOCK_WORDS)):
            if self.letters > KNOWN_LETTERS:
                self._forget()
            new = set(block).difference(self.known)
            if new:
                self._learn([*new])
            at = np.fromiter(map(self.known.__getitem__, block), np.int64, len(block))
            counts = self.counts[at]
            bounds.append(total + np.cumsum(counts)[at == 0])
            parts.append(self.ids[_ranges(self.starts[at], counts)])
            total += len(parts[-1])
        return np.concatenate(parts), np.concatenate(bounds)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for. Ids outside the vocabulary are skipped; broken characters become U+FFFD."""
        ids = ids[ids < len(self.token_ends)]
        start = self.token_starts[ids]
        return self.token_bytes[_ranges(start, self.token_ends[ids] - start)].tobytes().decode("utf-8", "replace")


@cache
def byte_pairs(path: str) -> BytePairs:
    """This worker's vocabulary for a tokenizer file."""
    return BytePairs(path)


def encode_texts(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` of every row: its whole text's ids as little-endian unsigned 32-bit integers.

    A null text counts as empty and has no ids. Repeated rows and rows without an id are encoded like
    others; other columns are not read; an empty table gives no rows. ``numpy.frombuffer(ids, "<u4")`` reads the bytes.
    """
    file = tokenizer_file(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(file)
        for batch in batches:
            for row, offsets, _ in text_chunks(batch.column(1)):
                n = len(offsets) - 1
                ids, bounds = pairs.encode(t.as_py() for t in batch.column(1).slice(row, n))
                raw = ids.astype("<u4").tobytes()
                packed = [raw[4 * a:4 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, n), pa.array(packed, pa.binary())], ["doc_id", "ids"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids`` as ``encode_texts`` returns them) with ``text``, the decoded ids; null ids give an empty text."""
    file = tokenizer_file(tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(file)
        for batch in batches:
            texts = [pairs.decode(np.frombuffer(i.as_py() or b"", "<u4")) for i in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")
