"""Web archives (WARC 1.1): written in parallel with repeated payloads stored once, and read by byte range."""

from __future__ import annotations

import base64
import hashlib
import time
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.llm.storage import Workspace
from statframe.sources.tables import read_table

ARCHIVE_BYTES = 1 << 30
"""A task starts another archive file beyond this size."""
RANGE_BYTES = 8 << 20
"""Bytes of an archive that are read at once."""
MOST_TASKS = 20_000
"""Tasks that share the ranges of large archives."""
BATCH_BYTES = 8 << 20
SPREAD = 16
"""Parts into which the pages of one payload are dealt when they look up the first of them."""

_MAGIC = b"\x1f\x8b\x08"
_PAGE = "urn:page:"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page: str | None, url: str | None, payload: bytes, first: str | None, date: str) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP headers and leaves the payload out."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = ["WARC/1.1", f"WARC-Type: {'revisit' if first else 'response'}", f"WARC-Record-ID: <{_PAGE + quote(page) if page is not None else uuid.uuid4().urn}>", f"WARC-Date: {date}",
              f"WARC-Payload-Digest: sha1:{_digest(payload)}", "Content-Type: application/http;msgtype=response"]
    if url:
        fields.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if first:
        fields += [f"WARC-Refers-To: <{_PAGE}{quote(first)}>", f"WARC-Profile: {_SAME_PAYLOAD}"]
    else:
        block += payload
    fields.append(f"Content-Length: {len(block)}")
    packer = zlib.compressobj(wbits=31)
    return packer.compress("\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _parse(record: bytes, where: str) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(line[15:]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != length or _digest(payload) != digest):
        raise ValueError(f"damaged payload in {where}")
    name = lambda field: unquote(fields[field][1 + len(_PAGE) : -1]) if fields.get(field, "")[1:].startswith(_PAGE) else None
    return {"page": name("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": kind, "refers_to": name("WARC-Refers-To"),
            "payload_digest": digest, "payload_bytes": length, "payload": payload if kind == "response" else None}


def repeated_payloads(pages: DataFrame, work: Workspace) -> DataFrame:
    """Pages (``id``, ``digest``) whose payload another page with a smaller id has too, with that page as ``first``."""
    known = work.keep(pages.select("id", F.unhex(F.sha1("payload")).alias("digest")).distinct())
    groups = (known.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("pages")).where("pages > 1")
              .select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")))
    part = F.pmod(F.xxhash64("id"), F.lit(SPREAD)).cast("int")
    return known.withColumn("part", part).join(groups, ["digest", "part"]).where("id != first").drop("part")


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write one record per page to gzipped WARC files in ``folder``; returns their ``path`` and ``bytes``.

    Of the pages with equal payloads, the one with the smallest key is written
    as a response and the others as revisits of it. A null page has an empty
    payload. Pages with a null key are all responses, and their records name no page. ``folder`` is any location that Arrow's file systems reach from
    the executors. Each attempt of a task writes files of its own names, and
    only those of finished tasks are returned. An empty table writes nothing.
    """
    work = Workspace(pages.sparkSession, "warc")
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
    rows = pages.select(F.col(key).alias("id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(html).cast("string"), F.lit("")).cast("binary").alias("payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        file, path, size, done = None, "", 0, []
        for batch in batches:
            for row in batch.to_pylist():
                if file is None:
                    store.create_dir(root, recursive=True)
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    file, path, size = store.open_output_stream(f"{root}/{name}", compression=None), f"{folder}/{name}", 0
                size += file.write(_record(row["page"], row["url"], row["payload"], row["first"], date))
                if size > ARCHIVE_BYTES:
                    file.close()
                    done.append((path, size))
                    file = None
        if file is not None:
            file.close()
            done.append((path, size))
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], names=["path", "bytes"])

    repeats = repeated_payloads(rows, work)
    marked = (rows.withColumn("digest", F.unhex(F.sha1("payload"))).join(repeats, ["id", "digest"], "left")
              .select(F.col("id").cast("string").alias("page"), "url", "payload", F.col("first").cast("string").alias("first")))
    return work.keep(marked.mapInArrow(write, "path string, bytes long"))


def _inflate(file, data: bytes, at: int, start: int, where: str) -> tuple[bytes, int] | None:
    """The gzip member at ``data[at:]`` and its length, read on past the data if need be; None if no record starts there."""
    view, unzip, parts, used, sure = memoryview(data), zlib.decompressobj(wbits=31), [], 0, False
    while not unzip.eof:
        chunk = view[at + used : at + used + 65536] or file.read_at(65536, start + at + used)
        if not len(chunk):
            raise ValueError(f"{where} ends within a record")
        try:
            parts.append(unzip.decompress(chunk))
        except zlib.error:
            if sure:
                raise
            return None
        used += len(chunk)
        head = b"" if sure else b"".join(parts)[:5]
        if not sure and (unzip.eof or len(head) == 5):
            if head != b"WARC/":
                return None
            sure = True
    return b"".join(parts), used - len(unzip.unused_data)


def read_range(path: str, start: int, end: int) -> Iterator[dict]:
    """Records whose first byte lies in [start, end) of an archive.

    The range may begin anywhere: each gzip magic number is a candidate, and
    counts if a WARC header unpacks from it.
    """
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as file:
        data = file.read_at(end - start + len(_MAGIC) - 1, start)
        at = data.find(_MAGIC)
        while 0 <= at < end - start:
            member = _inflate(file, data, at, start, path)
            if member:
                yield _parse(member[0], f"{path} at {start + at}")
            at = data.find(_MAGIC, at + (member[1] if member else 1))


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives (``path``, ``bytes``), read in ranges of ``RANGE_BYTES``.

    Returns ``page``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest``, ``payload_bytes`` and ``payload`` (null for revisits).
    A payload that does not match its digest stops the job.
    """
    ranges = archives.where("bytes > 0").select("path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(RANGE_BYTES).cast("long"))).alias("start"))
    schema = pa.schema([(c, pa.string()) for c in ("page", "url", "record_type", "refers_to", "payload_digest")]
                       + [("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                held, size = [], 0
                for record in read_range(row["path"], row["start"], min(row["bytes"], row["start"] + RANGE_BYTES)):
                    held.append(record)
                    size += len(record["payload"] or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return ranges.repartition(min(MOST_TASKS, ranges.count()) or 1).mapInArrow(
        read, "page string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the whole pages table and list what the archives hold."""
    pages = read_table(spark, folder, "pages", ["page_id", "url", "html"])
    records = read_archives(write_archives(pages, Workspace(spark, "archives").folder))
    return records.select(F.col("page").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast("long").alias("refers_to"))
