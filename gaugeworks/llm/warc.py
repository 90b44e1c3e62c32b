"""Write web pages to WARC archives and read archives in parallel.

An archive is a row of gzip members, one per record, and has no index.  The
reader still splits it: each task takes a byte range, looks for gzip's magic
number, and takes a candidate for a record only if it decodes to a WARC header.
A task owns the records that start inside its range and reads the last of them
past the range's end, so each record is read exactly once.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.storage import stored
from gaugeworks.session import fresh_dir, ship_package

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 32 << 20
READ_BYTES = 1 << 18
MOST_TASKS = 100_000  # beyond, a task reads several ranges
BATCH_BYTES = 8 << 20


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    head = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name(page_id), "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url) if url else None, "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": name(refers_to) if revisit else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
                   least_bytes: int = 0, date: datetime | None = None) -> DataFrame:
    """Write one record per row to archives in the shared folder; return their ``path`` and ``bytes``.

    Of rows with equal payloads of at least ``least_bytes``, the one with the
    smallest id is a response and the others revisit it; all else are responses.
    A NULL payload is empty.  Each try of a task writes a file of its own, and
    only the files of tasks that ended well are listed.
    """
    ship_package(pages.sparkSession)
    folder = fresh_dir(pages.sparkSession, "warc")
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(pages[page_id].cast("long").alias("id"), pages[url].cast("string").alias("url"),
                        F.coalesce(pages[html], F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.when(F.octet_length("payload") >= least_bytes, F.sha1("payload")))
    firsts = rows.where("digest is not null").groupBy(F.col("digest").alias("same")).agg(
        F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    known = rows.join(firsts, rows.digest == firsts.same, "left").select(
        "id", "url", "payload", F.when(~F.col("first").eqNullSafe(F.col("id")), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open(folder)
        store.create_dir(base, recursive=True)
        name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            for b in batches:
                ids, urls, _, refers = (c.to_pylist() for c in b.columns)
                for i, u, p, r in zip(ids, urls, b.column(2), refers):
                    size += out.write(_record(i, u, p.as_py(), r, stamp))
        yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "bytes": size}] if size else [], pa.schema([("path", pa.string()), ("bytes", pa.int64())]))

    return stored(known.mapInArrow(write, "path string, bytes long"), "warc-files")


def records_in_range(file, start: int, end: int) -> Iterator[bytes]:
    """The records of an open archive whose gzip members start in [start, end)."""
    file.seek(start)
    data, at = b"", start  # what is read and not yet used, and its place in the file
    while True:
        found = data.find(MAGIC)
        if found < 0:
            at, data = at + max(0, len(data) - 2), data[-2:]
            more = file.read(READ_BYTES) if at < end else b""
            if not more:
                return
            data += more
            continue
        at, data = at + found, data[found:]
        if at >= end:
            return
        if len(data) < READ_BYTES // 4:
            data += file.read(READ_BYTES)
        try:
            valid = zlib.decompressobj(31).decompress(data, 7) == b"WARC/1."
        except zlib.error:
            valid = False
        if not valid:
            at, data = at + 1, data[1:]
            continue
        member, pieces = zlib.decompressobj(31), []
        used = 0
        while True:
            pieces.append(member.decompress(data))
            used += len(data)
            if member.eof:
                break
            data = file.read(READ_BYTES)
            if not data:
                raise EOFError(f"the archive ends within the record at byte {at}")
        data = member.unused_data
        at += used - len(data)
        yield b"".join(pieces)


def parse_record(record: bytes) -> dict | None:
    """A response or revisit as a row; None for other records."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    kind = fields.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    number = lambda k: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(k, ""))) else None
    row = {"page_id": number("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": kind, "refers_to": number("warc-refers-to")}
    if kind == "response":
        return row | {"payload": payload, "payload_bytes": len(payload), "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode()}
    length = re.search(rb"(?im)^content-length: *(\d+)", http)
    return row | {"payload": None, "payload_bytes": int(length[1]) if length else None, "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:")}


_PAGE = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                   ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the responses and revisits of archives, given as ``path`` and ``bytes``.

    A revisit has no payload; its size and digest are those of the page it
    repeats.  Other record types are skipped.  An archive that breaks off within
    a record fails the job.
    """
    ship_package(files.sparkSession)
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long")))
    ranges = files.where("bytes > 0").select("path", starts.alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for b in batches:
            for path, start in zip(*(c.to_pylist() for c in b.columns)):
                store, name = _open(path)
                with store.open_input_file(name) as file:
                    for record in records_in_range(file, start, start + split_bytes):
                        if row := parse_record(record):
                            rows.append(row)
                            held += len(record)
                            if held >= BATCH_BYTES:
                                yield pa.RecordBatch.from_pylist(rows, _PAGE)
                                rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, _PAGE)

    # A set number of partitions, as Spark would otherwise merge these short rows into few tasks.
    tasks = max(1, min(ranges.count(), MOST_TASKS))
    return ranges.repartition(tasks).mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string")
