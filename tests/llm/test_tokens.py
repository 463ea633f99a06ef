"""Token ids, the token store and packing against the tokenizer itself."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from oscilla.llm import bpe, tokens
from oscilla.llm.bpe import BytePairs, decode_ids, encode_texts
from oscilla.llm.bytehash import run_hash
from oscilla.llm.packing import best_fit_decreasing, pack_documents
from oscilla.llm.token_store import token_digests, write_token_store
from oscilla.llm.tokens import encode_column, tokenizer_file
from oscilla.session import run_dir
from tests.llm.texts import DOCS, documents, words


def _encode(text: str, end: int) -> list[int]:
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text, add_special_tokens=False).ids, end]


def _crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_pieces_encode_like_whole_texts():
    rng = random.Random(3)
    parts = ["a", "B", "é", "ß", "日", "　", " ", " ", "\n", "\t", ".", "'", "s", "'s", "1", " ", "-", "_", "\u0085"]
    texts = ["", " ", *("".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(500))]
    found = {row + i: ids[a:b].tolist() for row, ids, bounds in encode_column(pa.array(texts), tokenizer_file(), 2)
             for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))}
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert [found[i] for i in range(len(texts))] == [[*tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in texts]


def test_texts_that_collide_under_polynomial_hashes_keep_their_own_ids():
    text = "a"
    for _ in range(10):
        text += text.translate({97: 98, 98: 97})
    twins = [text, text.translate({97: 98, 98: 97})]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    found = [ids[a:b].tolist() for _, ids, bounds in encode_column(pa.array(twins), tokenizer_file(), 2) for a, b in zip(bounds[:-1], bounds[1:])]
    assert found == [[*tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in twins] and found[0] != found[1]
    data = np.frombuffer("".join(twins).encode(), np.uint8)
    assert len({*run_hash(data, np.array([0, 1024]), np.array([1024, 2048])).tolist()}) == 2


def test_run_hashes_are_equal_only_for_equal_runs():
    rng = random.Random(5)
    runs = ["".join(rng.choices("ab", k=n)) for n in range(1, 80) for _ in range(40)] * 2
    ends = np.cumsum([len(r) for r in runs])
    found = run_hash(np.frombuffer("".join(runs).encode(), np.uint8), ends - [len(r) for r in runs], ends).tolist()
    assert len({*zip(runs, found)}) == len({*runs}) == len({*found})


def test_a_text_with_more_pieces_than_the_table_is_encoded_whole(monkeypatch):
    monkeypatch.setattr(tokens, "SLOTS", 64)
    own, tokenizer = tokens.PieceEncoder(tokenizer_file()), Tokenizer.from_file(tokenizer_file())
    for text in (" ".join(words(7, 500)), "a few more", " ".join(words(8, 90))):
        data = np.frombuffer(text.encode(), np.uint8)
        assert own.encode(data, np.array([0, len(data)]))[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_store_round_trip(spark):
    path = f"{run_dir(spark, 'test')}/ids"
    rows = documents()
    write_token_store(spark.createDataFrame(rows, DOCS), path)
    start, expected = 0, []
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = _encode(text or "", 2)
        expected.append((doc_id, start, len(ids), _crc(ids)))
        start += len(ids)
    assert sorted(map(tuple, token_digests(spark, path).collect())) == expected


def test_packing_places_every_id_once(spark):
    rows = list({r[0]: r for r in documents()}.values())
    pieces = pack_documents(spark.createDataFrame(rows, DOCS), size=256).collect()
    for doc_id, text, *_ in rows:
        ids, own = _encode(text or "", 0), sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
        assert [p["start"] for p in own] == np.cumsum([0, *(p["length"] for p in own)])[:-1].tolist()
        assert sum(p["length"] for p in own) == len(ids) == own[0]["doc_tokens"]
        assert all(p["ids_crc32"] == _crc(ids[p["start"]:p["start"] + p["length"]]) for p in own)
    sequences = {}
    for p in sorted(pieces, key=lambda p: p["offset"]):
        assert p["offset"] == sequences.get(p["sequence_id"], 0)
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(sequences.values()) <= 256


def test_best_fit_takes_the_tightest_window():
    window, offset = best_fit_decreasing(np.array([6, 7, 3, 4, 10]), 10)
    assert window.tolist() == [2, 1, 1, 2, 0] and offset.tolist() == [0, 0, 7, 6, 0]


def test_merge_rounds_give_the_ids_of_the_library():
    rng = random.Random(4)
    odd = ["a", "aa", "b", " ", "\n", "\x1c", "\x85", "　", "'s", "'", "!", "1", "²", "é", "😀", "ՠ", "\U000107a5", "<|endoftext|>", "\x00"]
    texts = ["", "a" * 4097, "acgt" * 999, "".join(words(5, 3000)), *("".join(rng.choices(odd, k=rng.randint(0, 40))) for _ in range(1500))]
    pairs, tokenizer = BytePairs(tokenizer_file()), Tokenizer.from_file(tokenizer_file())
    ids, bounds = pairs.encode(texts)
    for text, a, b in zip(texts, bounds[:-1], bounds[1:]):
        assert ids[a:b].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    for _ in range(50):  # ids in any order, unknown ones too, make broken characters
        some = np.array(rng.choices(range(len(pairs.token_ends) + 40), k=30))
        assert pairs.decode(some) == tokenizer.decode(some.tolist(), skip_special_tokens=False)


def test_known_words_may_be_forgotten(monkeypatch):
    monkeypatch.setattr(bpe, "KNOWN_LETTERS", 50)
    monkeypatch.setattr(bpe, "BLOCK_WORDS", 10)
    pairs, text = BytePairs(tokenizer_file()), " ".join(words(6, 200))
    assert pairs.encode([text, "", text])[0].tolist() == 2 * _encode(text, 0)[:-1]


def test_encoded_documents_decode_to_themselves(spark):
    rows = documents()
    found = decode_ids(encode_texts(spark.createDataFrame(rows, DOCS))).collect()
    assert sorted((r["doc_id"], r["text"]) for r in found) == sorted((r[0], r[1] or "") for r in rows)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    texts = {r[0]: r[1] or "" for r in rows}
    for r in found:
        ids = np.array(tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids, "<u4")
        assert hashlib.sha256(r["ids"]).digest() == hashlib.sha256(ids.tobytes()).digest()
    assert not encode_texts(spark.createDataFrame([], DOCS)).count()
