"""Lexical search and hard negatives against plain loops, over small tables with odd rows."""

import random
import re
from collections import Counter
from math import floor, inf, log, nan

import numpy as np
from pyspark.sql import functions as F

from oscilla.llm import hard_negatives
from oscilla.llm.hard_negatives import mine_negatives
from oscilla.llm.lexical_search import rank_documents
from tests.llm.texts import DOCS, documents, words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _terms(text: str | None) -> Counter:
    return Counter(TERM.findall((text or "").translate(LOWER)))


def _ranked(docs: list[tuple], items: dict[int, str], top: int) -> list[tuple]:
    counted = [(i, c, sum(c.values())) for i, c in ((r[0], _terms(r[1])) for r in docs) if c]
    n_docs, n_terms = len(counted), sum(n for *_, n in counted)
    holding = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in items.items():
        scores = []
        for doc, own, n in counted:
            m = 10 + 90 * n * n_docs // n_terms
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m))
                        for t in _terms(text) if t in own)
            scores += [(-score, inf if doc is None else doc)] * (score > 0)
        out += [(item, rank, None if doc == inf else doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def test_ranks_equal_a_plain_loop(spark):
    docs = [*documents(), (None, " ".join(words(1, 9)), "s", 1, 0)]
    items = {1: " ".join(words(1, 40)), 2: "ONE two. x!", 3: "", 4: "日本語,x,x", 5: " ".join(words(12, 30)), 6: "nowhere"}
    rows = [*items.items(), (1, items[1]), (7, None)]
    table = spark.createDataFrame(rows, "item_id long, text string").withColumn("doc_id", F.lit("clash"))
    for block_chars in (1, 1 << 18):
        found = rank_documents(spark.createDataFrame(docs, DOCS), table, top=4, block_chars=block_chars)
        assert sorted(map(tuple, found.collect())) == _ranked(docs, items, 4)


def test_search_without_documents_or_items(spark):
    docs, items = spark.createDataFrame(documents(), DOCS), spark.createDataFrame([(1, "x")], "item_id long, text string")
    assert not rank_documents(docs.limit(0), items).count()
    assert not rank_documents(docs, items.limit(0)).count()


VECTORS = "vec_id long, embedding array<float>, label int, id string, score int"


def _vectors(n: int) -> list[tuple]:
    """Made-up vectors around a few centres, so that some cells are never visited, with ties."""
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    return [(i, [c + rng.gauss(0, .2) if i % 9 else float(round(c)) for c in centres[i % 5]], rng.randrange(3), "", 0) for i in range(n)]


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", 900)
    monkeypatch.setattr(hard_negatives, "PACK_ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "SCORED_TOGETHER", 20)
    good = _vectors(600)
    odd = [(None, good[0][1], 1, "", 0), (900, None, 1, "", 0), (910, good[0][1], None, "", 0), (920, [nan, *good[0][1][1:]], 1, "", 0),
           (930, [inf, *good[0][1][1:]], 1, "", 0), (940, [None, *good[0][1][1:]], 1, "", 0), (950, [], 1, "", 0)]
    table = spark.createDataFrame([*good, *odd, *good[:50]], VECTORS)
    found = mine_negatives(table, F.col("vec_id") % 10 == 0, positives=3, negatives=2)
    ids, labels = np.array([r[0] for r in good]), np.array([r[2] for r in good])
    numbers = np.floor(256 * np.array([r[1] for r in good], np.float32).astype(float)).astype(np.int64)
    expected = []
    for a in range(0, 600, 10):
        scores = numbers @ numbers[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:3]:
            fit = [n for n in order if labels[n] != labels[a] and 80 * scores[p] <= 100 * scores[n] <= 100 * scores[p]]
            expected += [(a, p, rank, n, scores[p], scores[n]) for rank, n in enumerate(fit[:2], 1)]
    columns = "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    assert sorted(tuple(r[c] for c in columns) for r in found.collect()) == sorted(expected)


def test_cells_that_cannot_matter_are_not_visited(monkeypatch):
    monkeypatch.setattr(hard_negatives, "SCORED_TOGETHER", 100)
    rng = np.random.default_rng(1)
    centres = 1000 * np.repeat([[1, 0, 1, 0], [-1, 0, -1, 0], [0, 1, 0, 1]], 500, axis=0)
    vectors = centres + rng.integers(-9, 9, (1500, 4))  # ordered by cell already
    books = tuple(np.array([[1000., 0], [-1000, 0], [0, 1000]]) for _ in range(2))
    ends = np.array([500, 500, 500, 500, 1000, 1000, 1000, 1000, 1500])
    block = hard_negatives.Block(np.arange(1500), np.zeros(1500, int), vectors, ends, np.full(6, 13.), books)
    bound, rows, scores = next(block.visit(vectors[0]))
    assert rows.tolist() == [*range(500)]
    assert (vectors[500:] @ vectors[0]).max() <= bound < np.sort(scores)[-5]


def test_no_vectors_give_no_rows(spark):
    table = spark.createDataFrame([(1, None, 1, "", 0)], VECTORS)
    assert not mine_negatives(table, F.lit(True)).count()
    assert not mine_negatives(table.limit(0), F.lit(True)).count()
