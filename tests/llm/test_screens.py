"""Benchmark hits, quality and toxicity on made-up texts."""

import random
import re

from oscilla.llm.decontamination import benchmark_hits, contamination, drop_contaminated
from oscilla.llm.quality import score_quality
from oscilla.llm.toxicity import Lexicon, score_toxicity
from tests.llm.texts import words

PAIR = "doc_id long, text string"


def test_benchmark_hits_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["the", "Of", "to", "été", "a1"]
    items = [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate((6, 5, 3, 8, 2))] + [(7, None), (8, "--"), (None, "zz")]
    docs = [(i, rng.choice([" ", ", "]).join(rng.choices(vocabulary, k=rng.randint(0, 40)))) for i in range(60)] + [(90, None), (91, "zz")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = {}
    for doc_id, text in docs:
        own, hit, found = split(text), set(), set()
        for item, other in items:
            other = split(other)
            n = min(4, len(other))
            for w in {tuple(other[i:i + n]) for i in range(len(other) - n + 1)} if n else ():
                for i in range(len(own) - n + 1):
                    if tuple(own[i:i + n]) == w:
                        hit |= set(range(i, i + n))
                        found |= {str(item)} if item is not None else set()
        expected[doc_id] = (len(own), sorted(hit), sorted(found))
    table, tests = spark.createDataFrame(docs, PAIR), spark.createDataFrame(items, "item_id long, text string")
    for block in (1_000, 10):
        found = benchmark_hits(table, tests, window=4, block_words=block).collect()
        assert {r["doc_id"]: (r["n_words"], r["hit_words"], r["item_ids"]) for r in found} == expected
    bad = {i for i, (n, hit, _) in expected.items() if hit and 20 * len(hit) >= n}
    assert {r["doc_id"] for r in contamination(table, tests, window=4).where("contaminated").collect()} == bad
    assert {r["doc_id"] for r in drop_contaminated(table, tests, window=4).collect()} == set(expected) - bad
    assert all(r["n_hit"] == 0 for r in contamination(table, tests.limit(0)).collect())


def test_quality_tells_junk_from_prose(spark):
    rows = [(i, " ".join(words(i, 60)).capitalize() + ".") for i in range(200)]
    rows = [(i, "!! ".join(t.upper().split()) if i % 4 == 0 else t) for i, t in rows] + [(500, None), (501, "")]
    docs = spark.createDataFrame(rows, PAIR)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(100)], "doc_id long, label int")
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, labels).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.3) == (i % 4 > 0) for i in range(100, 200))
    assert len({r["score"] for r in score_quality(docs, labels.limit(0)).collect()}) == 1


def test_toxicity_finds_learned_terms(spark):
    # "grubbon" and "snarvel" are invented insults.
    rows = [(i, " ".join(words(i, 40)) + (" grubbon snarvel " if i % 4 == 0 else " ") + "end") for i in range(200)] + [(500, None)]
    docs = spark.createDataFrame(rows, PAIR)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)], "doc_id long, label int")
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, labels).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(100, 200)) and scores[500] < 0.7


def test_lexicon_accepts_one_edit():
    lexicon = Lexicon({"grubbon": 5.0})
    assert all(lexicon.weigh(w) == (5.0, True) for w in ("grubon", "grubbonn", "grubbqn", "rubbon", "xgrubbon"))
    assert lexicon.weigh("grubbon") == (5.0, False) and not lexicon.weigh("grbbn")[0] and not lexicon.weigh("gurbbon")[0]
    assert lexicon.counts("he said grubbon", 12)[2] > 0 and lexicon.counts("you grubbon", 12)[0] > 0
