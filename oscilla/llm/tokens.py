"""Token ids of whole texts, through the public ``tokenizers`` library.

Byte-level BPE never merges across the pieces its split pattern makes, and a piece always
starts at a lone blank between two visible characters, and at an ASCII punctuation mark that
follows an ASCII letter. Texts are cut there, the library encodes each distinct cut once per
Python worker, and the ids are put together again. The result equals encoding the whole text.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa

from oscilla.llm.bytehash import run_hash, text_chunks

#: Slots of a worker's table of pieces. It starts anew when half full, which bounds its memory;
#: only a text that has more pieces by itself gets a larger table.
SLOTS = 1 << 21

#: One bit for each kind of byte that decides where a text can be cut.
_BLANK, _VISIBLE, _LEAD, _TAIL, _LETTER, _PUNCTUATION = (1 << i for i in range(6))
_KINDS = bytes(
    _BLANK * (b in b" \t\n\x0b\x0c\r") | _VISIBLE * (0x21 <= b <= 0x7E)
    | _LEAD * (0xC3 <= b <= 0xDF)  # two-byte characters that are no blanks
    | _TAIL * (0x80 <= b <= 0xBF) | _LETTER * (chr(b).isalpha() and b < 0x80)
    | _PUNCTUATION * (0x21 <= b <= 0x7E and not chr(b).isalnum()) for b in range(256))

#: Pieces that are one word of Latin letters go to the BPE model directly.
_WORD = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
#: Byte-level BPE spells printable bytes as themselves and the others as the characters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
SPELLING = {b: b for b in _PRINTABLE} | {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*_PRINTABLE}))}


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the general byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their ids, each text's own start included."""
    cut = np.zeros(len(data) + 1, bool)
    kind = np.frombuffer(data.tobytes().translate(_KINDS), np.uint8)
    if len(data) > 2:
        before = (kind[:-2] & _VISIBLE) != 0
        before[1:] |= ((kind[:-3] & _LEAD) != 0) & ((kind[1:-2] & _TAIL) != 0)
        cut[1:-2] = ((kind[1:-1] & _BLANK) != 0) & before & ((kind[2:] & (_VISIBLE | _LEAD)) != 0)
    cut[1:-1] |= ((kind[1:] & _PUNCTUATION) != 0) & ((kind[:-1] & _LETTER) != 0)
    # A blank that ends a text has no visible neighbour behind it.
    last = offsets[1:][offsets[1:] > 0] - 1
    cut[last] &= (kind[last] & _BLANK) == 0
    cut[offsets] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes runs of texts; remembers the ids of every piece it has met.

    The memory is an open-addressing hash table in numpy arrays, so that one lookup handles
    all pieces of a run of texts.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # the names of special tokens are ordinary text
        self.secret = int.from_bytes(os.urandom(8), "little")  # nobody can write pieces that collide
        self._forget()

    def _forget(self, pieces: int = 0) -> None:
        self.slots = max(SLOTS, 1 << (2 * pieces).bit_length())
        self.keys = np.zeros(self.slots, np.uint64)
        self.at = np.zeros(self.slots, np.int32)
        self.count = np.zeros(self.slots, np.int32)
        self.flat = np.zeros(1 << 20, np.uint32)
        self.used = self.known = 0

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each key, and the indexes of the keys that have none yet."""
        slot = (keys & np.uint64(self.slots - 1)).astype(np.int64)
        held = self.keys[slot]
        open_ = np.flatnonzero(held != keys)
        missing = [open_[held[open_] == 0]]
        open_ = open_[held[open_] != 0]
        while len(open_):
            slot[open_] = (slot[open_] + 1) & (self.slots - 1)
            held = self.keys[slot[open_]]
            missing.append(open_[held == 0])
            open_ = open_[(held != keys[open_]) & (held != 0)]
        return slot, np.concatenate(missing)

    def _ids(self, pieces: list[bytes]) -> list[list[int]]:
        model = self.tokenizer.model
        ids = [[t.id for t in model.tokenize(p.decode("latin-1").translate(SPELLING))] if _WORD.fullmatch(p) else None
               for p in pieces]
        rest = [i for i, x in enumerate(ids) if x is None]
        for i, e in zip(rest, self.tokenizer.encode_batch_fast([pieces[i].decode() for i in rest], add_special_tokens=False)):
            ids[i] = e.ids
        return ids

    def _learn(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        """Add distinct new keys with the ids of their pieces."""
        ids = self._ids(pieces)
        count = np.fromiter(map(len, ids), np.int32, len(ids))
        total = int(count.sum())
        while self.used + total > len(self.flat):
            self.flat = np.concatenate((self.flat, np.zeros_like(self.flat)))
        self.flat[self.used:self.used + total] = np.fromiter(chain.from_iterable(ids), np.uint32, total)
        at = self.used + np.cumsum(count) - count
        self.used += total
        self.known += len(keys)
        slot, left = (keys & np.uint64(self.slots - 1)).astype(np.int64), np.arange(len(keys))
        while len(left):
            free = left[self.keys[slot[left]] == 0]
            self.keys[slot[free]] = keys[free]  # of several that want one slot, one gets it
            won = self.keys[slot[left]] == keys[left]
            self.at[slot[left[won]]] = at[left[won]]
            self.count[slot[left[won]]] = count[left[won]]
            left = left[~won]
            slot[left] = (slot[left] + 1) & (self.slots - 1)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids start (one more than texts)."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        cuts = piece_starts(data, offsets)
        start, end = cuts[:-1], cuts[1:]
        key = run_hash(data, start, end, self.secret) | np.uint64(1 << 63)  # never 0, which marks a free slot
        if self.known + len(key) > self.slots // 2:
            self._forget(len(key))
        slot, missing = self._find(key)
        if len(missing):
            new, first = np.unique(key[missing], return_index=True)
            first, raw = missing[first], data.tobytes()
            self._learn(new, [raw[a:b] for a, b in zip(start[first].tolist(), end[first].tolist())])
            slot[missing], _ = self._find(key[missing])
        count = self.count[slot]
        ends = np.cumsum(count)
        take = np.repeat(self.at[slot] - (ends - count).astype(np.int32), count)
        take += np.arange(len(take), dtype=np.int32)
        bounds = np.concatenate(([0], ends))[np.searchsorted(cuts, offsets)]
        return self.flat[take], bounds


@cache
def encoder(path: str) -> PieceEncoder:
    """This worker's encoder for a tokenizer file."""
    return PieceEncoder(path)


def encode_column(column: pa.Array, path: str, end_id: int):
    """Encode a column of non-null texts, ``end_id`` appended to each.

    Yields ``(row, ids, bounds)`` for runs of texts: text ``row + i`` has ``ids[bounds[i]:bounds[i + 1]]``.
    """
    own = encoder(path)
    for row, offsets, data in text_chunks(column):
        ids, bounds = own.encode(data, offsets)
        yield row, np.insert(ids, bounds[1:], np.uint32(end_id)), bounds + np.arange(len(bounds))


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of the ids written as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
