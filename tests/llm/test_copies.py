"""Exact copies, near copies and repeated strings against brute force."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from oscilla.llm import repeated_spans
from oscilla.llm.exact_dedup import drop_exact_copies, exact_groups
from oscilla.llm.ngram_join import apart, candidates, drop_near_copies, signatures, similar_groups
from oscilla.llm.repeated_spans import without_repeats
from tests.llm.texts import DOCS, documents, words


def test_exact_groups_match_brute_force(spark):
    rows = documents()
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    expected = []
    for doc_id, text, *_ in rows:
        normal = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        keep = min(groups[normal])[1]
        expected.append((doc_id, keep, len(groups[normal]), keep == doc_id, hashlib.sha256(normal.encode()).hexdigest()))
    docs = spark.createDataFrame(rows, DOCS)
    assert sorted(map(tuple, exact_groups(docs, capacity=3).collect())) == sorted(expected)
    assert sorted(r["doc_id"] for r in drop_exact_copies(docs).collect()) == sorted({e[0] for e in expected if e[3]})
    assert drop_exact_copies(docs).columns == docs.columns


def test_rows_that_share_an_id_are_told_apart_by_text(spark):
    rows = [(1, "a b"), (1, "a  b"), (2, "ab"), (2, "other"), (2, "other"), (3, "alone"), (None, "x"), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(str, map(tuple, drop_exact_copies(docs).collect()))) == sorted(
        map(str, [(1, "a  b"), (2, "other"), (3, "alone"), (None, "x"), (None, "x")]))


def _grams(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + 5]) for i in range(max(len(found) - 4, 1))} if found else set()


def test_similar_groups_match_brute_force(spark):
    rows = list({r[0]: r for r in documents()}.values())
    sets, group = {r[0]: _grams(r[1]) for r in rows}, {r[0]: r[0] for r in rows}
    for _ in rows:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    docs = spark.createDataFrame(rows, DOCS)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert {r["doc_id"] for r in drop_near_copies(docs).collect()} == set(group.values())


def test_a_shared_template_pairs_nothing(spark):
    template = " ".join(words(5, 160))
    texts = spark.createDataFrame([(i, f"{' '.join(words(1000 + i, 28))} {template}") for i in range(50)], "doc_id long, text string")
    entries = signatures(texts, 5, 0.8).select("doc_id", "n", F.posexplode("prefix").alias("at", "gram"), F.col("doc_id").alias("part"))
    assert entries.select("gram").distinct().count() < entries.count()  # prefixes reach into the template
    assert apart(entries, 0.8).count() == 0


def test_candidates_hold_every_similar_pair(spark):
    rng, base = random.Random(4), words(6, 80)
    rows = []
    for i in range(40):  # cut and edited by different amounts, so that sizes differ and similarities lie around the limit
        own = base[:rng.randint(60, 80)]
        own[rng.randrange(60)] = f"edit{i}"
        rows.append((i, " ".join(own)))
    entries = signatures(spark.createDataFrame(rows, "doc_id long, text string"), 5, 0.8).select(
        "doc_id", "n", F.posexplode("prefix").alias("at", "gram"), F.col("doc_id").alias("part"))
    found = {frozenset(r) for r in candidates(apart(entries, 0.8), 0.8).collect()}
    sets = {i: _grams(text) for i, text in rows}
    similar = {frozenset((a, b)) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert similar and similar <= found


def _slices() -> list[tuple]:
    """Documents around slices of one passage, so that most strings are shared with some documents only."""
    rng, passage = random.Random(8), " ".join(words(70, 90))
    rows = []
    for i in range(150):
        a = rng.randrange(len(passage) - 150)
        rows.append((i, " ".join(words(100 + i, i % 9)) + passage[a:a + rng.randrange(150, 400)] + " ".join(words(300 + i, i % 7)), "s", 1, 0))
    return rows


@pytest.mark.parametrize("rows", [documents(), _slices()], ids=["documents", "slices"])
def test_repeated_strings_match_brute_force(spark, rows):
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    count = {}
    for _, text in texts:
        for i in range(len(text) - 199):
            count[text[i:i + 200]] = count.get(text[i:i + 200], 0) + 1
    expected = []
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if count[text[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected.append((doc_id, len(text), sum(gone), len(re.findall(b"\1+", gone)), kept))
    found = without_repeats(spark.createDataFrame(rows, DOCS)).drop("kept_sha256").collect()
    assert sorted((*r[:4], bytes(r["kept"])) for r in found) == sorted(expected)


def test_text_without_an_id_counts_as_elsewhere(spark):
    passage, ends = " ".join(words(2, 60)), [" ".join(words(i, 30)) for i in range(4)]
    rows = [(None, f"{ends[0]} {passage} {ends[1]}"), (7, f"{ends[2]} {passage} {ends[3]}")]
    found = {r["doc_id"]: bytes(r["kept"]).decode() for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[None] == rows[0][1] and passage not in found[7] and len(found[7]) <= len(ends[2] + ends[3]) + 2


def test_tables_that_are_used_up_leave_the_disk(spark, tmp_path):
    found = without_repeats(spark.createDataFrame(_slices(), DOCS), work_dir=str(tmp_path))
    left = {p.name for p in tmp_path.glob("oscilla/repeated_spans/*/*")}
    assert found.count() == 150 and "spans" in left
    assert not {n for n in left if n.startswith(("anchors", "members", "ranges"))}


def test_only_ids_of_texts_are_sent_to_every_executor(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(repeated_spans, "if_few", lambda rows: sent.append(rows.columns) or rows)
    assert without_repeats(spark.createDataFrame(_slices(), DOCS)).count() == 150
    assert sent and all(columns in (["key", "named"], ["doc_id"]) for columns in sent)


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], DOCS)
    for job in (exact_groups, similar_groups, without_repeats, drop_exact_copies, drop_near_copies):
        assert job(none).collect() == []


def test_dropped_rows_leave_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, "ab", "y"), (3, None, "z")], "doc_id long, text string, _dropped string")
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns and sorted(r["_dropped"] for r in kept.collect()) == ["x", "z"]
