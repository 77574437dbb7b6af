"""Web pages as WARC archives, read back as a table of payload chunks.

Writing gives gzip-compressed WARC 1.1 files, one member per record.  A page
whose payload another page already stores becomes a revisit record.  Payloads
are digested and compressed piece by piece from the memory of their row, without
another copy.  Reading streams each file and cuts payloads into rows of a record
id and chunk number with a digest over everything so far, so no reading task ever
holds a whole payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.joins import bounded_broadcast

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 256 << 20
CRAWL_DATE = "2024-12-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_CHARS = "!#$%&'()*+,/:;=?@[]~"
_CHUNKS = (
    "record_id string, record_type string, refers_to string, chunk long, data binary, "
    "bytes_so_far long, digest_so_far string, last boolean"
)


def base32_digest(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def record(page_id, url: str | None, payload: memoryview, refers_to, is_revisit: bool) -> Iterator[bytes | memoryview]:
    """The pieces of one WARC record of an HTTP response; a revisit keeps the HTTP headers only."""
    pieces = [payload[at : at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES)]
    digest = hashlib.sha1()
    for piece in pieces:
        digest.update(piece)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = lambda key: "<urn:page:>" if key is None else f"<urn:page:{key}>"
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": CRAWL_DATE,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URL_CHARS),
        "WARC-Payload-Digest": "sha1:" + base32_digest(digest.digest()),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + (0 if is_revisit else len(payload)),
    }
    if is_revisit:
        headers |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    yield head.encode() + http
    if not is_revisit:
        yield from pieces
    yield b"\r\n\r\n"


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write the rows of a task as archives and name the complete ones.

    Each attempt has files of its own, so a repeated task harms nothing.
    """
    system, base = FileSystem.from_uri(folder)
    system.create_dir(base, recursive=True)
    sink, name, records = None, "", 0

    def close() -> pa.RecordBatch:
        size = sink.tell()
        sink.close()
        return pa.record_batch({"archive": [name], "records": [records], "bytes": [size]})

    for batch in batches:
        for i in range(batch.num_rows):
            if sink is None:
                name, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                sink = system.open_output_stream(f"{base}/{name}", compression=None)
            page_id, url, first, is_revisit = (batch.column(k)[i].as_py() for k in (0, 1, 3, 4))
            html = batch.column(2)[i].as_buffer()
            member = zlib.compressobj(3, zlib.DEFLATED, 31)
            for piece in record(page_id, url, memoryview(html or b""), first, is_revisit):
                sink.write(member.compress(piece))
            sink.write(member.flush())
            records += 1
            if sink.tell() >= ARCHIVE_BYTES:
                yield close()
                sink = None
    if sink is not None:
        yield close()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) below ``folder``; returns the list of archives.

    Of pages with equal payloads the smallest ``page_id`` (nulls last, then the
    first row) keeps the payload and the others refer to it.  Null ``html`` is an
    empty payload.  The list is a table in ``folder`` that names only files of
    finished tasks.
    """
    pages = pages.select("page_id", "url", "html", F.monotonically_increasing_id().alias("row"))
    digest = F.sha2(F.coalesce("html", F.lit("")), 256)
    place = F.struct(F.col("page_id").isNull().alias("last"), "page_id", "row")
    copies = pages.groupBy(digest.alias("digest")).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    copies = bounded_broadcast(copies.where("n > 1").select("digest", "first"))
    joined = pages.withColumn("digest", digest).join(copies, "digest", "left")
    rows = joined.select("page_id", "url", "html", "first.page_id", F.coalesce(F.col("first.row") != F.col("row"), F.lit(False)))
    rows = rows.toDF("page_id", "url", "html", "refers_to", "is_revisit")
    written = rows.mapInArrow(partial(_write, folder=f"{folder}/warc"), "archive string, records long, bytes long")
    written.write.parquet(f"{folder}/list")
    return pages.sparkSession.read.parquet(f"{folder}/list")


def _headers(stream: BinaryIO) -> dict[str, str]:
    out = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        out[name.lower()] = value.strip()
    return out


def read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    """Chunk rows of an uncompressed WARC stream, in file order."""
    while stream.readline():
        head = _headers(stream)
        stream.readline()
        http = _headers(stream)
        ids = [head.get(k, "").removeprefix("<urn:page:").removesuffix(">") or None for k in ("warc-record-id", "warc-refers-to")]
        kind = head["warc-type"]
        if kind == "revisit":
            yield ids[0], kind, ids[1], 0, b"", int(http["content-length"]), head["warc-payload-digest"].removeprefix("sha1:"), True
        else:
            left, done, number, digest = int(http["content-length"]), 0, 0, hashlib.sha1()
            while True:
                data = stream.read(min(chunk_bytes, left - done))
                if not data and done < left:
                    raise EOFError(f"record {ids[0]} ends after {done} of {left} bytes")
                digest.update(data)
                done += len(data)
                yield ids[0], kind, None, number, data, done, base32_digest(digest.digest()), done == left
                number += 1
                if done == left:
                    break
        stream.readline()
        stream.readline()


def _read(batches: Iterator[pa.RecordBatch], folder: str, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    system, base = FileSystem.from_uri(folder)
    names = [x.split()[0] for x in _CHUNKS.split(", ")]
    kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
    schema = pa.schema(list(zip(names, kinds, strict=True)))
    for batch in batches:
        for name in batch.column("archive").to_pylist():
            with system.open_input_stream(f"{base}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                rows, held = [], 0
                for row in read_records(stream, chunk_bytes):
                    rows.append(row)
                    held += len(row[4])
                    if held >= 4 * chunk_bytes or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema)


def read_chunks(archives: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Every payload of the listed archives as rows of at most ``chunk_bytes``.

    ``bytes_so_far`` and ``digest_so_far`` (upper-case base32 SHA-1) cover the
    payload up to and with the chunk; the row marked ``last`` has those of the
    full payload.  A revisit is one empty row with the figures of its payload.
    """
    files = archives.select("archive").repartition(max(1, archives.count()))
    return files.mapInArrow(partial(_read, folder=f"{folder}/warc", chunk_bytes=chunk_bytes), _CHUNKS)
