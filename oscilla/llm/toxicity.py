"""Toxicity scores from a learned lexicon, misspellings included, and the context of each hit.

Labelled documents give the lexicon: words that occur in far more toxic than clean documents.
It is kept as a trie, and a Levenshtein automaton of distance one is intersected with it to
find the terms that a misspelled word may stand for. A hit inside quotation marks, or after a
word that reports speech, is counted apart from a hit that speaks for itself, and a logistic
regression weighs both kinds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oscilla.llm.steps import Steps

#: Counts of one document: plain and misspelled hits, each direct or quoted, and hits per hundred words.
COUNTS = ["direct", "direct_near", "quoted", "quoted_near", "density"]
#: Words that report what somebody else said.
REPORTING = {"said", "says", "say", "called", "quote", "quoted", "wrote", "term", "word", "slur", "insult", "alleged", "accused",
             "sagte", "nannte", "wort", "dit", "mot", "appelé", "dijo", "palabra", "llamó"}
OPENING, CLOSING = "\"“„«‘‹", "\"”“»’›"
_WORD = re.compile(r"[^\W\d_]+")
#: Terms shorter than this match only as they are written.
SHORTEST_FUZZY = 5
#: Word beginnings of these lengths are learned as stems, written with a final "*", for inflected forms.
STEMS = (4, 5, 6)
MEMORY = 400_000


class Lexicon:
    """Terms in a trie, searched with a Levenshtein automaton of distance one."""

    def __init__(self, terms: dict[str, float]):
        self.terms = terms
        self.trie: dict = {}
        self.halves: set[tuple[int, str]] = set()
        for term in terms:
            if len(term) >= SHORTEST_FUZZY and term[-1] != "*":
                node = self.trie
                for c in term:
                    node = node.setdefault(c, {})
                node[""] = term
                # One edit leaves either the first or the second half of a term untouched.
                half, n = len(term) // 2, len(term)
                self.halves |= {(n, term[:half]), (-n, term[half:])}
        self.seen: dict[str, tuple[float, bool]] = {}

    def near(self, word: str) -> float:
        """Largest weight of a term at distance one from ``word``, or 0."""
        size = len(word)
        if not any((n, word[:n // 2]) in self.halves or (-n, word[n // 2 - n:]) in self.halves for n in (size - 1, size, size + 1) if n > 1):
            return 0.0
        best = 0.0
        # A state of the automaton: the position reached in the word and the edits left.
        open_ = [(self.trie, 0, 1)]
        while open_:
            node, at, left = open_.pop()
            if "" in node and len(word) - at <= left:
                best = max(best, self.terms[node[""]])
            if at < len(word) and word[at] in node:
                open_.append((node[word[at]], at + 1, left))
            if left:
                if at < len(word):
                    open_.append((node, at + 1, 0))
                for c, child in node.items():
                    if c:
                        open_.append((child, at, 0))
                        if at < len(word) and c != word[at]:
                            open_.append((child, at + 1, 0))
        return best

    def weigh(self, word: str) -> tuple[float, bool]:
        """Weight of a word, 0 if it is harmless, and whether it is misspelled."""
        known = self.seen.get(word)
        if known is None:
            if len(self.seen) >= MEMORY:
                self.seen.clear()
            exact = max(self.terms.get(word, 0.0), *(self.terms.get(word[:n] + "*", 0.0) for n in STEMS if len(word) > n), 0.0)
            known = self.seen[word] = (exact, False) if exact else (self.near(word), True)
        return known

    def counts(self, text: str, window: int) -> list[float]:
        """``COUNTS`` of one text."""
        text = text.lower()
        words = _WORD.findall(text)
        bad = {w for w in set(words) if self.weigh(w)[0]}
        out = [0.0] * 5
        if not bad:
            return out
        spans = [(m.start(), m.end()) for m in _WORD.finditer(text)]
        for i, word in enumerate(words):
            if word in bad:
                weight, near = self.weigh(word)
                first, last = spans[max(0, i - window)][0], spans[min(len(words) - 1, i + window)][1]
                before, after = text[first:spans[i][0]], text[spans[i][1]:last]
                opened = max(before.rfind(c) for c in OPENING)
                quoted = opened >= 0 and any(c in after for c in CLOSING) or not REPORTING.isdisjoint(words[max(0, i - 3):i])
                out[2 * quoted + near] += weight
                out[4] += 1
        return [*np.log1p(out[:4]).tolist(), 100 * out[4] / len(words)]


def _stems(words: Column, n: int) -> Column:
    """The distinct first ``n`` letters of the words that are longer."""
    return F.array_distinct(F.transform(F.filter(words, lambda w: F.length(w) > n), lambda w: F.concat(F.left(w, F.lit(n)), F.lit("*"))))


def learn_lexicon(texts: DataFrame, steps: Steps, least_weight: float = 4.0, max_terms: int = 50_000) -> dict[str, float]:
    """Words and stems of labelled texts (``doc_id``, ``text``, ``label``) that mark the label 1.

    A word's evidence is its log-likelihood ratio over documents; its weight is the logarithm of how
    much more frequent it is in label 1. Among many words some look telling by chance, so the evidence
    asked for grows with the number of words. At most ``max_terms`` words of most evidence are kept.
    """
    totals = {r["label"]: r["n"] for r in texts.groupBy("label").agg(F.count("*").alias("n")).collect()}
    bad, good = totals.get(1.0, 0), totals.get(0.0, 0)
    if not bad or not good:
        return {}
    words = texts.select("label", F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1)).alias("words"))
    words = words.select("label", F.explode(F.concat("words", *(_stems(F.col("words"), n) for n in STEMS))).alias("word"))
    seen = steps.save(words.groupBy("word").agg(F.sum("label").alias("b"), F.count("*").alias("n")).where(F.col("b") > 1), "words")
    least_evidence = 2 * float(np.log(seen.count() + 1))
    share = bad / (bad + good)
    b, g = F.col("b"), F.col("n") - F.col("b")
    part = lambda k, expected: F.when(k > 0, k * F.log(k / expected)).otherwise(0.0)
    evidence = 2 * (part(b, F.col("n") * share) + part(g, F.col("n") * (1 - share)))
    weight = F.log((b + 0.5) / bad) - F.log((g + 0.5) / good)
    terms = seen.select("word", evidence.alias("evidence"), weight.alias("weight")).where((F.col("evidence") >= least_evidence) & (F.col("weight") > least_weight))
    return {r["word"]: r["weight"] for r in terms.orderBy(F.desc("evidence"), "word").limit(max_terms).collect()}


@lru_cache(maxsize=2)
def _lexicon(key: int, sent: Broadcast) -> Lexicon:
    return Lexicon(sent.value)


def with_counts(texts: DataFrame, terms: Broadcast, window: int) -> DataFrame:
    """``doc_id`` and ``COUNTS`` of every row of ``texts`` (``doc_id``, ``text``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lexicon = _lexicon(id(terms), terms)
            rows = [lexicon.counts(t.as_py(), window) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.float64()) for c in np.array(rows).reshape(-1, 5).T)],
                                             ["doc_id", *COUNTS])

    return texts.select("doc_id", "text").mapInArrow(count, ", ".join(["doc_id long", *(f"{c} double" for c in COUNTS)]))


def _fit(rows: DataFrame) -> Column:
    labels = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    bad, good = labels.get(1.0, 0), labels.get(0.0, 0)
    if not bad or not good:
        return F.lit((bad + 0.5) / (bad + good + 1.0))
    model = LogisticRegression(regParam=0.001, maxIter=100).fit(rows.select("label", array_to_vector(F.array(*COUNTS)).alias("features")))
    total = F.lit(float(model.intercept))
    for name, weight in zip(COUNTS, model.coefficients.toArray().tolist()):
        total += F.col(name) * weight
    return 1 / (1 + F.exp(-total))


def score_toxicity(docs: DataFrame, labelled: DataFrame, max_labelled: int = 20_000, window: int = 12, id_col: str = "doc_id",
                   text_col: str = "text", work_dir: str | None = None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for toxic text) of every row of ``docs``.

    ``labelled`` has ``doc_id`` and a 0/1 ``label``; at most ``max_labelled`` of them are learned from,
    chosen by hash. With one label only, all texts get one score. Null and empty texts have no hits.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    known = labelled.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)).groupBy("doc_id").agg(F.max("label").cast("double").alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    taught = texts.join(F.broadcast(sample), "doc_id")
    terms = docs.sparkSession.sparkContext.broadcast(learn_lexicon(taught, Steps(docs.sparkSession, "toxicity", work_dir)))
    score = _fit(with_counts(taught, terms, window).join(sample, "doc_id").repartition(4).cache())
    return with_counts(texts, terms, window).select("doc_id", score.alias("score"))
