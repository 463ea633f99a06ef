"""Remove long byte strings that occur more than once, by bucket-pointer refinement.

A suffix array would sort every position of the corpus. Only equality over ``length`` bytes
matters here, and a string of that length always holds an anchor: the ``gram``-byte substring
with the smallest hash. So the sort is confined to anchors, about one position in fifty:

1. Anchors are the initial buckets, keyed by their own bytes. An anchor that is alone in its
   bucket cannot lie in a repeated string and is settled.
2. A bucket is refined by the identifiers of the text before and after each anchor. Where both
   agree, everything around the anchor is repeated, and the copies go on as one member.
3. Members that differ are refined by ranges. A repeated string starts 0 to 100 bytes ahead of its anchor. For a range
   of starts, what all its strings have in common is one bucket identifier, what they cover together is another. A member that
   shares the first with no other has nothing repeated in the range; members that share the second have all of it repeated, and
   one of them stays to be compared. All who are left split the range in four and go on.

Spark counts identifiers; no task ever holds the members of a bucket together, however many there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oscilla.llm.bytehash import mix, range_hash, running_hash, text_chunks
from oscilla.llm.steps import Steps, if_few

LENGTH, GRAM = 200, 100
SIDE = LENGTH - GRAM
WIDTH = GRAM + 2 * SIDE

#: Starts in a range, from pass to pass.
RANGES = (26, 7, 2, 1)

#: Members that a Python task works on at a time; their hashes take some 30 times the space of their text.
MEMBERS_AT_ONCE = 1_000


def _least_of(values: np.ndarray, n: int) -> np.ndarray:
    """Smallest of every ``n`` neighbouring values."""
    span = 1
    while 2 * span <= n:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[:len(values) - (n - span)], values[n - span:]) if span < n else values


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, position in the text, own identifier and identifier of the surroundings of every anchor."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none
    h = running_hash(data)
    start = np.arange(len(data) - GRAM + 1)
    gram = range_hash(h, start, start + GRAM)
    least = _least_of(gram, SIDE + 1)
    edge = np.full(SIDE, 0xFFFFFFFFFFFFFFFF, np.uint64)
    at = np.flatnonzero(~_least_of(np.concatenate((edge, ~least, edge)), SIDE + 1) == gram)
    text = np.searchsorted(offsets, at, "right") - 1
    first, last = offsets[text], offsets[text + 1]
    ok = (at + GRAM <= last) & (last - first >= LENGTH)
    at, text, first, last = at[ok], text[ok], first[ok], last[ok]
    low, high = np.maximum(at - SIDE, first), np.minimum(at + LENGTH, last)
    around = mix(range_hash(h, low, at) + (at - low).astype(np.uint64)) + range_hash(h, at + GRAM, high) * np.uint64(3) + (high - at).astype(np.uint64)
    return text, at - first, gram[at].view(np.int64), mix(around).view(np.int64)


def _identifiers(around: list[bytes], before: np.ndarray, member: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For ranges of starts (``first`` to ``last`` bytes ahead of the anchor of ``member``): which hold a string that is text, the
    identifier of what all their strings have in common, and that of all they cover (0 where the text ends before)."""
    size = np.fromiter(map(len, around), np.int64, len(around))
    ends = np.cumsum(size)
    h, anchor = running_hash(np.frombuffer(b"".join(around), np.uint8)), (ends - size + before)[member]
    low, high = (ends - size)[member], ends[member]
    some = (anchor - first >= low) & (anchor - last + LENGTH <= high)
    whole = (anchor - last >= low) & (anchor - first + LENGTH <= high)
    place = mix((first * WIDTH + last).astype(np.uint64))
    common = range_hash(h, np.where(some, anchor - first, 0), np.where(some, anchor - last + LENGTH, 0)) ^ place
    cover = range_hash(h, np.where(whole, anchor - last, 0), np.where(whole, anchor - first + LENGTH, 0)) ^ mix(place)
    return some, common, np.where(whole, cover, np.uint64(0))


def _members(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Text around each wanted anchor (``key``, ``named``, ``at``, ``anchor``, ``around``)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = ((text, p.as_py()) for text, places in zip(batch.column(0).cast(pa.binary()), batch.column(1)) for text in (text.as_py(),) for p in places)
            while some := list(islice(found, MEMBERS_AT_ONCE)):
                rows = [(p["anchor"], p["around"], text[max(0, p["at"] - SIDE):p["at"] + LENGTH], min(p["at"], SIDE)) for text, p in some]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.int32()))],
                                                 ["anchor", "around", "bytes", "before"])

    row = ["key", "named"]
    places = wanted.groupBy(row).agg(F.collect_list(F.struct("at", "anchor", "around")).alias("places"))
    return texts.join(if_few(wanted.select(row).distinct()), row, "left_semi").dropDuplicates(row).join(places, row).select(
        "text", "places").mapInArrow(cut, "anchor long, around long, bytes binary, before int")


def _refined(members: DataFrame, steps: Steps) -> DataFrame:
    """``low`` and ``high`` of the repeated text around each member, from its anchor on."""
    ranges, found = members.withColumn("starts", F.array(F.struct(F.lit(0).alias("first"), F.lit(SIDE).alias("last")))), None
    for turn, size in enumerate(RANGES):

        def split(batches: Iterator[pa.RecordBatch], size: int = size) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(0, len(batch), MEMBERS_AT_ONCE):
                    rows = batch.slice(i, MEMBERS_AT_ONCE)
                    starts = rows.column(4)
                    held = np.repeat(np.arange(len(rows)), starts.value_lengths().to_numpy())
                    low, high = (c.to_numpy().astype(np.int64) for c in starts.flatten().flatten())
                    parts = -(-(high - low + 1) // size)
                    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                    member, first = np.repeat(held, parts), np.repeat(low, parts) + nth * size
                    last = np.minimum(first + size - 1, np.repeat(high, parts))
                    some, common, cover = _identifiers(rows.column(2).to_pylist(), rows.column(3).to_numpy().astype(np.int64), member, first, last)
                    of, columns = pa.array(member[some]), (first.astype(np.int16), last.astype(np.int16), common.view(np.int64), cover.view(np.int64))
                    yield pa.RecordBatch.from_arrays([rows.column(0).take(of), rows.column(1).take(of), *(pa.array(c[some]) for c in columns)],
                                                     ["anchor", "around", "first", "last", "common", "cover"])

        parts = steps.save(ranges.select("anchor", "around", "bytes", "before", "starts").mapInArrow(
            split, "anchor long, around long, first short, last short, common long, cover long"), f"ranges{turn}")
        # What strings have in common includes their anchor, so it needs no second key. Texts that collide here are told apart by what they cover.
        common = parts.groupBy("common").agg(F.count("*").alias("n")).where("n > 1").drop("n")
        parts = steps.save(parts.join(steps.save(common, f"common{turn}"), "common", "left_semi").drop("common"), f"alike{turn}")
        cover = parts.where("cover != 0").groupBy("anchor", "cover").agg(F.count("*").alias("n"), F.min("around").alias("one")).where("n > 1").drop("n")
        parts = steps.save(parts.join(steps.save(cover, f"cover{turn}"), ["anchor", "cover"], "left").drop("cover"), f"parts{turn}")
        steps.drop(f"ranges{turn}", f"common{turn}", f"alike{turn}", f"cover{turn}")
        whole = parts.where("one IS NOT NULL").select("anchor", "around", F.negative("last").alias("low"), (LENGTH - F.col("first")).alias("high"))
        found = whole if found is None else found.union(whole)
        if size == 1:
            break
        left = parts.where("first < last AND (one IS NULL OR one = around)").groupBy("anchor", "around").agg(
            F.collect_list(F.struct(F.col("first").cast("int").alias("first"), F.col("last").cast("int").alias("last"))).alias("starts"))
        ranges = members.join(steps.save(left, f"left{turn}"), ["anchor", "around"])
    steps.drop("members")
    return found.groupBy("anchor", "around").agg(F.min("low").cast("long").alias("low"), F.max("high").cast("long").alias("high"))


def repeated_spans(texts: DataFrame, steps: Steps) -> DataFrame:
    """``doc_id`` and ``spans`` (start and end bytes, overlapping ones included) of repeated text."""
    # A text without an id is found again by its hash.
    texts = texts.select(F.coalesce("doc_id", F.xxhash64("text")).alias("key"), F.col("doc_id").isNotNull().alias("named"), "text")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_chunks(batch.column(2), 1 << 18):
                text, at, anchor, around = anchors(data, offsets)
                size = np.diff(offsets)[text]
                of = pa.array(row + text)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(of), batch.column(1).take(of), pa.array(at.astype(np.int32)), pa.array(anchor), pa.array(around),
                                                  pa.array(np.minimum(at, SIDE).astype(np.int32)), pa.array(np.minimum(size - at, LENGTH).astype(np.int32))],
                                                 ["key", "named", "at", "anchor", "around", "before", "after"])

    places = steps.save(texts.mapInArrow(find, "key long, named boolean, at int, anchor long, around long, before int, after int"), "anchors")
    shared = steps.save(places.groupBy("anchor").agg(F.count("*").alias("held")).where("held > 1").select("anchor"), "shared")
    places = steps.save(places.join(shared, "anchor", "left_semi"), "open")
    steps.drop("anchors", "shared")
    kinds = steps.save(places.groupBy("anchor", "around").agg(F.count("*").alias("copies"), F.min(F.struct("key", "named", "at")).alias("one"),
                                                         F.min("before").alias("before"), F.min("after").alias("after")), "kinds")
    split = steps.save(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"), "split")
    wanted = steps.save(kinds.join(split.select("anchor"), "anchor", "left_semi").select("one.key", "one.named", "one.at", "anchor", "around"), "wanted")
    refined = _refined(steps.save(_members(texts, wanted), "members"), steps)
    whole = kinds.where("copies > 1 AND before + after >= %d" % LENGTH).select(
        "anchor", "around", F.negative("before").cast("long").alias("low"), F.col("after").cast("long").alias("high"))
    reach = steps.save(whole.union(refined.join(whole, ["anchor", "around"], "left_anti")), "reach")
    return places.where("named").join(reach, ["anchor", "around"]).groupBy(F.col("key").alias("doc_id")).agg(
        F.collect_set(F.struct((F.col("at") + F.col("low")).alias("start"), (F.col("at") + F.col("high")).alias("end"))).alias("spans"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", work_dir: str | None = None) -> DataFrame:
    """Remove every byte that a 200-byte string covers which also starts anywhere else in ``docs``.

    One row for each input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept`` (the remaining bytes) and ``kept_sha256``. Strings never cross documents; overlapping
    occurrences count. A null text is empty. Ids must be unique, or repeated with the same text; the text
    of a row without an id counts as elsewhere but is itself left whole.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    steps = Steps(docs.sparkSession, "repeated_spans", work_dir)
    spans = steps.save(repeated_spans(texts, steps), "spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1).cast(pa.binary()), batch.column(2).to_pylist()):
                text = text.as_py()
                kept, end, runs = [], -1, 0
                for s in sorted((f["start"], f["end"]) for f in found):
                    if s[0] > end:
                        kept.append(text[max(end, 0):s[0]])
                        runs += 1
                    end = max(end, s[1])
                rest = b"".join(kept) + text[end:]
                rows.append((len(text), len(text) - len(rest), runs, rest, hashlib.sha256(rest).hexdigest()))
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    ids = spans.select("doc_id")
    cut = texts.join(if_few(ids), "doc_id", "left_semi").join(spans, "doc_id").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
    none = F.lit(0).cast("long")
    whole = texts.join(if_few(ids), "doc_id", "left_anti").select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), none.alias("n_removed"),
                                                    none.alias("n_spans"), F.col("text").cast("binary").alias("kept"), F.sha2("text", 256).alias("kept_sha256"))
    return cut.union(whole)
