"""Write web pages to WARC archives and read chosen records back through an index.

Each task writes archives of its own: gzip members, one for each record, so a record can be
read alone. The index comes first: one row for each record with its archive, offset, length,
URL and payload digest, written as Parquet. Only files that the index names count, so what a
lost or repeated task leaves behind is never read. Reading selects index rows, sorts them by
place, joins neighbouring byte ranges and fetches each joined range at once.

Pages with equal payloads are stored once, as a response; the others are revisit records that
refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oscilla.llm.steps import Steps, if_few

INDEX = "page_id long, url string, payload_digest string, record_type string, archive string, offset long, length long"
PAYLOAD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Upper half of the record ids; the lower half is the page id.
_ID_SPACE = uuid.UUID("6f736369-6c6c-4a77-8000-000000000000").int >> 64 << 64


def archive_folder(steps: Steps) -> str:
    """URI of the archives of one run."""
    return f"{steps.folder}/archives" if re.match(r"\w+:/", steps.folder) else f"file://{steps.folder}/archives"


def record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.UUID(int=0 if page_id is None else _ID_SPACE | page_id & (1 << 64) - 1)}>"


def page_of(record: str) -> int | None:
    number = uuid.UUID(record[10:-1]).int
    low = number & (1 << 64) - 1
    return None if not number else low - (1 << 64) * (low >> 63)


def build_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member. A revisit has the HTTP header of its page and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_id(page_id)}",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if refers_to is not None:
        head += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: {record_id(refers_to)}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _headers(raw: bytes) -> dict[str, str]:
    return {k.lower(): v for k, _, v in (x.partition(": ") for x in raw.decode().split("\r\n")[1:])}


def parse_record(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one gzip member."""
    raw = zlib.decompress(member, 31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, _headers(http), payload


def revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """``page_id`` and ``refers_to`` of every page that repeats the payload of a page with a larger id."""
    html = F.coalesce("html", F.lit(""))
    payloads = pages.select("page_id", F.octet_length(html).alias("n"), F.unhex(F.sha1(html.cast("binary"))).alias("digest")).where(
        (F.col("n") >= least_bytes) & F.col("page_id").isNotNull())
    first = payloads.groupBy("digest", "n").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where(
        "least < refers_to").drop("least")
    return payloads.join(first, ["digest", "n"]).where("page_id < refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, steps: Steps, least_bytes: int = 1000, archive_bytes: int = 1 << 30) -> DataFrame:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) as a record in the folder of ``steps``; return the index.

    A null ``html`` is an empty payload. Payloads below ``least_bytes`` are always responses.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    folder = archive_folder(steps)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, at = None, "", 0
        try:
            for batch in batches:
                rows = []
                for page in batch.to_pylist():
                    if out is None or at >= archive_bytes:
                        if out is not None:
                            out.close()
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    payload = page["html"].encode()
                    digest = hashlib.sha1(payload).hexdigest()
                    record = build_record(page["page_id"], page["url"], payload, digest, page["refers_to"], date)
                    out.write(record)
                    rows.append((page["page_id"], page["url"], digest, "response" if page["refers_to"] is None else "revisit", name, at, len(record)))
                    at += len(record)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()))],
                        [c.split()[0] for c in INDEX.split(", ")])
        finally:
            if out is not None:
                out.close()

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    again = steps.save(revisits(rows, least_bytes), "revisits")
    return steps.save(rows.join(if_few(again), "page_id", "left").mapInArrow(write, INDEX), "index")


def read_payloads(index: DataFrame, steps: Steps, gap_bytes: int = 64 << 10, range_bytes: int = 8 << 20) -> DataFrame:
    """Read the records that ``index`` selects: size, digest, type and reference of every payload.

    For a revisit, size and digest are those of the page's full payload, as its record states them.
    """

    folder = archive_folder(steps)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            places = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
            rows, i = [], 0
            while i < len(places):
                name, start, n = places[i]
                end, j = start + n, i + 1
                while j < len(places) and places[j][0] == name and places[j][1] - end <= gap_bytes and places[j][1] - start < range_bytes:
                    end, j = max(end, places[j][1] + places[j][2]), j + 1
                with store.open_input_file(f"{root}/{name}") as file:
                    data = file.read_at(end - start, start)
                for _, at, n in places[i:j]:
                    warc, http, payload = parse_record(data[at - start:at - start + n])
                    new = warc["warc-type"] == "response"
                    rows.append((page_of(warc["warc-record-id"]), len(payload) if new else int(http["content-length"]),
                                 hashlib.sha1(payload).hexdigest() if new else base64.b32decode(warc["warc-payload-digest"][5:]).hex(),
                                 warc["warc-type"], None if new else page_of(warc["warc-refers-to"])))
                i = j
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))], [c.split()[0] for c in PAYLOAD.split(", ")])

    block = F.floor(F.col("offset") / range_bytes)
    return (index.select("archive", "offset", "length").repartition("archive", block).sortWithinPartitions("archive", "offset")
            .mapInArrow(read, PAYLOAD))


def archive_round_trip(pages: DataFrame, work_dir: str | None = None, **options) -> DataFrame:
    """Archive all ``pages`` in a fresh shared folder and read every record back. No pages give no rows."""
    steps = Steps(pages.sparkSession, "warc", work_dir)
    return read_payloads(write_archives(pages, steps, **options), steps)
