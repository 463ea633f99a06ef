"""Quality scores from a sparse ensemble of rules over text statistics.

Every text is summed up by a few statistics. Small trees are grown on a labelled sample; each
path from a root is a rule, a conjunction of thresholds. A lasso logistic regression weighs the
rules and sets most weights to zero. What is left is compiled into one Spark column expression,
so scoring a corpus is arithmetic inside the JVM, and the model can be read as a list of rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oscilla.llm.bytehash import BLANK, byte_flags, mix, range_hash, running_hash, text_chunks, word_ranges
from oscilla.llm.steps import Steps, without

STATISTICS = ["log_words", "word_length", "upper_share", "digit_share", "mark_share", "stop_share", "marked_words", "upper_words",
              "single_mark_words", "distinct_words", "repeated_words", "distinct_pairs", "line_words", "long_words"]
_UPPER, _LOWER, _DIGIT = byte_flags((65, 90)), byte_flags((97, 122), (0x80, 0xFF)), byte_flags((48, 57))
_STOP = np.isin(np.arange(256), list(b".,;:?'\"()-"))
_MARK = byte_flags((0x21, 0x7E)) & ~_UPPER & ~_LOWER & ~_DIGIT & ~_STOP


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def text_statistics(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; all zero for a text without words."""
    n = len(offsets) - 1
    start, end, text = word_ranges(data, offsets, ~BLANK)
    if not len(start):
        return np.zeros((n, len(STATISTICS)))

    def inside(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags[data], dtype=np.int64)))
        return total[end] - total[start]

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text, values, n)

    def distinct(values: np.ndarray, texts: np.ndarray) -> np.ndarray:
        _, first = np.unique(mix(values + mix(texts.astype(np.uint64))), return_index=True)
        return np.bincount(texts[first], minlength=n)

    words, length = np.bincount(text, minlength=n), end - start
    upper, lower, digit, mark, stop = (inside(f) for f in (_UPPER, _LOWER, _DIGIT, _MARK, _STOP))
    size = per_text(length)
    word = range_hash(running_hash(data), start, end)
    paired = text[1:] == text[:-1]
    lines = np.add.reduceat(np.append(data == 10, False), np.minimum(offsets[:-1], len(data))) * (offsets[1:] > offsets[:-1]) + 1
    pairs = np.bincount(text[1:][paired], minlength=n)
    return np.column_stack([
        np.log1p(words), _share(size, words), _share(per_text(upper), per_text(upper + lower)), _share(per_text(digit), size),
        _share(per_text(mark), size), _share(per_text(stop), size), _share(per_text((mark > 0) & (length > mark)), words),
        _share(per_text((upper > 1) & (lower == 0)), words), _share(per_text(mark == length), words), _share(distinct(word, text), words),
        _share(np.bincount(text[1:][paired & (word[1:] == word[:-1])], minlength=n), pairs),
        _share(distinct((word[:-1] * np.uint64(3) + word[1:])[paired], text[1:][paired]), pairs), np.log1p(_share(words, lines)),
        _share(per_text(length > 30), words)])


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the statistics of every row of ``docs``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_chunks(batch.column(1)):
                values = text_statistics(offsets, data)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(values)), *(pa.array(c) for c in values.T)],
                                                 ["doc_id", *STATISTICS])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInArrow(
        measure, ", ".join(["doc_id long", *(f"{s} double" for s in STATISTICS)]))


#: Trees are grown in several passes over a bounded sample, so the sample lies in few partitions.
FIT_TASKS = 4


@dataclass(frozen=True)
class Rule:
    """A conjunction of ``(statistic, above, threshold)`` conditions and its weight."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self) -> Column:
        held = F.lit(True)
        for name, above, threshold in self.conditions:
            held &= F.col(name) > threshold if above else F.col(name) <= threshold
        return held.cast("double")


def tree_rules(description: str) -> list[Rule]:
    """Every distinct path below a root in Spark's description of a tree ensemble."""
    path: list[tuple[str, bool, float]] = []
    found = {}
    for line in description.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", line):
            path = path[:len(m[1]) - 4] + [(  # roots are indented by four, each level by one more
                STATISTICS[int(m[2])], m[3] == ">", float(m[4]))]
            found[tuple(sorted(path))] = None
    return [Rule(conditions) for conditions in found]


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules and an intercept; ``score`` is a column over the statistics."""

    intercept: float
    rules: tuple[Rule, ...]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule in self.rules:
            total += rule.column() * rule.weight
        return 1 / (1 + F.exp(-total))


def lasso_weights(held: np.ndarray, label: np.ndarray, penalty: float, passes: int = 3000) -> np.ndarray:
    """The intercept and one weight a column of ``held`` that minimise the logistic loss plus ``penalty`` times the absolute weights.

    Accelerated proximal gradient steps: each moves down the loss, then pulls the weights towards zero.
    """
    x = np.column_stack((np.ones(len(held)), held))
    pace = 4 * len(x) / np.linalg.eigvalsh(x.T @ x)[-1]
    weights = ahead = np.zeros(x.shape[1])
    for i in range(passes):
        error = 1 / (1 + np.exp(-(x @ ahead))) - label
        moved = ahead - pace * (error @ x) / len(x)
        moved[1:] = np.sign(moved[1:]) * np.maximum(np.abs(moved[1:]) - pace * penalty, 0)
        ahead, last = moved + i / (i + 3) * (moved - weights), weights
        weights = moved
        if np.abs(weights - last).max() < 1e-6:
            break
    return weights


def fit_rules(labelled: DataFrame, trees: int = 12, depth: int = 3, lasso: float = 0.002, seed: int = 7) -> RuleModel:
    """Fit a model to rows with the statistics and a 0/1 ``label``.

    The rows are a bounded sample: trees are grown by Spark, and which rules hold for which row is small
    enough to weigh the rules in one place. With one label only, or no rows, every text gets that label's score, or 0.5.
    """
    rows = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(labelled).select("label", "features", *STATISTICS)
    rows = rows.repartition(FIT_TASKS).cache()
    counts = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    good, bad = counts.get(1.0, 0), counts.get(0.0, 0)
    if not good or not bad:
        return RuleModel(float(np.log((good + 0.5) / (bad + 0.5))), ())
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=seed, minInstancesPerNode=3).fit(rows)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return RuleModel(float(np.log(good / bad)), ())
    held = rows.select("label", *(r.column().cast("tinyint").alias(f"rule_{i}") for i, r in enumerate(rules))).toPandas().to_numpy(float)
    rows.unpersist()
    intercept, *weights = lasso_weights(held[:, 1:], held[:, 0], lasso).tolist()
    return RuleModel(intercept, tuple(Rule(r.conditions, w) for r, w in zip(rules, weights) if w))


def score_quality(docs: DataFrame, labelled: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for better text) of every row of ``docs``.

    ``labelled`` has ``doc_id`` and a 0/1 ``label`` of documents to learn from; at most
    ``max_labelled`` of them are used, chosen by hash. Rows without a label are ignored. Null and
    empty texts are scored by their statistics, which are all zero.
    """
    known = labelled.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)).groupBy("doc_id").agg(F.max("label").cast("double").alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    model = fit_rules(with_statistics(docs.join(F.broadcast(sample.select("doc_id")), "doc_id", "left_semi")).join(sample, "doc_id"))
    return with_statistics(docs).select("doc_id", model.score().alias("score"))


def drop_poor(docs: DataFrame, labelled: DataFrame, least: float = 0.3, **options) -> DataFrame:
    """``docs`` without documents that score below ``least``; columns and all other rows unchanged."""
    poor = score_quality(docs, labelled, **options).where(F.col("score") < least)
    return without(docs, poor, Steps(docs.sparkSession, "quality"))
