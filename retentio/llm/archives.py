"""Writing web pages to WARC archives and reading archives back, damaged ones included.

Records are written by Spark's text writer with the blank lines that end a WARC
record as its line separator, so archives commit like any other table and go to any
file system that Spark can write.  A payload that occurs several times is stored
once; its other records are revisits that refer to the first.

The reader takes plain archives and archives of gzip members.  Every record has to
pass its checks: a version line, headers, as many bytes as announced, the closing
blank lines and the digest.  Where one fails, the reader looks for the next version
line or gzip member, goes on from there and reports the bytes in between as a gap.

Digests are checked when they are MD5, SHA-1 or a kind of SHA-2, in hex or base32.
That of a record's block covers all of it; that of the payload of an HTTP message
leaves out the message's own headers.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.storage import PAGES, saved
from retentio.operators.joins import join_lookup
from retentio.session import fresh_folder
from retentio.sources.tables import read_table

#: Payloads below this many bytes are always stored.
LEAST_SHARED = 100
#: Bytes of payload in one archive, about; the reader holds one archive at a time.
ARCHIVE_BYTES = 16 << 20
VERSION = b"WARC/1."
GZIP = b"\x1f\x8b\x08"
END = b"\r\n\r\n"
#: Bytes of a gzip member unpacked at a time.
PIECE = 1 << 16
HASHES = ("md5", "sha1", "sha256", "sha384", "sha512")

RECORD = "path string, offset long, length long, kind string, record_id string, refers_to string, uri string, digest string, payload_bytes long, payload binary"


def _record_id(page: Column, digest: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), F.left(digest, F.lit(32)), F.lit(">"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to new archives in ``folder``.

    The payload is the html in UTF-8, nothing for a null one.  Of the records that
    share a payload of at least 100 bytes, that with the least ``page_id`` holds it
    and the others revisit it; rows that repeat this id hold it again.  Pages
    without an id revisit one with an id, if there is any.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace("url", r"[\x00-\x1F]+", " ").alias("url"), html.alias("html"), F.octet_length(html).alias("size"), F.sha2(html.cast("binary"), 256).alias("digest"))
    digests = saved(rows.select("page_id", "size", "digest"), "digests")
    count, total = digests.agg(F.count("*"), F.sum("size")).first()
    shared = digests.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(F.count("*").alias("copies"), F.min("page_id").alias("first")).where("copies > 1").select("digest", "first")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    rows = join_lookup(rows, shared, "digest", "left")
    headers = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"), F.col("digest"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.concat(F.lit("WARC-Payload-Length: "), F.col("size").cast("string")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("first"), F.col("digest")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, "0").otherwise(F.col("size").cast("string"))),
    ]
    record = F.concat(F.concat_ws("\r\n", *headers), F.lit("\r\n\r\n"), F.when(revisit, "").otherwise(F.col("html")))
    each = max(1, int(count * ARCHIVE_BYTES / max(1, total or 0)))
    rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", each).text(folder)


def _agrees(digest: str, *contents: memoryview) -> bool | None:
    """Whether a digest such as ``sha1:...`` is that of one of ``contents``; ``None`` if it can't be read."""
    kind, _, value = digest.partition(":")
    kind = kind.lower().replace("-", "")
    if kind not in HASHES:
        return None
    size = hashlib.new(kind).digest_size
    try:
        expected = bytes.fromhex(value) if len(value) == 2 * size else base64.b32decode(value.upper() + "=" * (-len(value) % 8))
    except ValueError:
        return None
    return any(hashlib.new(kind, content).digest() == expected for content in contents) if len(expected) == size else None


def _unchunked(body: memoryview) -> bytes:
    """The content of an HTTP body that was sent in chunks, as far as its chunks are whole."""
    parts, at = [], 0
    while size := re.match(rb"([0-9A-Fa-f]{1,8})[^\r\n]{0,200}\r\n", body[at : at + 256]):
        begin = at + size.end()
        at = begin + int(size[1], 16) + 2
        parts.append(body[begin : at - 2])
    return b"".join(parts)


def _intact(headers: dict[str, str], block: memoryview) -> bool:
    """Whether the block of a record agrees with the digests in its headers, as far as these can be read."""
    whole = _agrees(headers.get("warc-block-digest", ""), block)
    if whole is not None:
        return whole
    if headers.get("warc-type") == "revisit" or "warc-truncated" in headers:
        return True  # the digest is that of a payload stored elsewhere, or of one that was longer
    contents = [block]
    if headers.get("content-type", "").lower().startswith("application/http"):
        head = re.search(rb"\r?\n\r?\n", block)
        body = block[head.end() :] if head else block[:0]
        chunked = head and re.search(rb"(?i)\ntransfer-encoding:[^\n]*chunked", block[: head.end()])
        contents = [body, memoryview(_unchunked(body))] if chunked else [body]
    return _agrees(headers.get("warc-payload-digest", ""), *contents) is not False


def _parsed(data: bytes, begin: int) -> tuple[dict[str, str], int, int] | None:
    """Headers, start and end of the payload of the record at ``begin``, if it passes its checks."""
    head = data.find(END, begin) if data.startswith(VERSION, begin) else -1
    if head < 0:
        return None
    lines = data[begin:head].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}
    length = headers.get("content-length", "")
    start = head + len(END)
    if not re.fullmatch("[0-9]{1,18}", length) or data[start + int(length) : start + int(length) + len(END)] != END:
        return None
    end = start + int(length)
    return (headers, start, end) if _intact(headers, memoryview(data)[start:end]) else None


def _plain_records(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    at = gap = 0
    while at < len(data):
        found = _parsed(data, at)
        if found:
            if gap < at:
                yield gap, at - gap, None, b""
            headers, start, end = found
            yield at, end + len(END) - at, headers, data[start:end]
            at = gap = end + len(END)
        else:
            following = data.find(b"\n" + VERSION, at)
            at = following + 1 if following >= 0 else len(data)
    if gap < len(data):
        yield gap, len(data) - gap, None, b""


def _member(data: bytes, begin: int) -> tuple[bytes, int] | None:
    """The content and end of the gzip member at ``begin``, if it is whole."""
    unpack, content, at = zlib.decompressobj(31), [], begin
    try:
        while not unpack.eof and at < len(data):  # in pieces, since the unpacker copies what follows the member
            content.append(unpack.decompress(memoryview(data)[at : at + PIECE]))
            at = min(at + PIECE, len(data))
    except zlib.error:
        return None
    return (b"".join(content), at - len(unpack.unused_data)) if unpack.eof else None


def read_records(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """The records of one archive in order: offset, length, headers and payload; headers are ``None`` for a gap.

    Offsets and lengths count the bytes of the file, which for gzip are those of the
    whole member.
    """
    at = gap = version = member = 0
    while at < len(data):
        records, end = _records_at(data, at)
        if records:
            if gap < at:
                yield gap, at - gap, None, b""
            for headers, payload in records:
                yield at, end - at, headers, payload
            at = gap = end
        else:
            # Damage may hide which kind of archive this is, so either kind of record may follow.
            if version <= at:
                version = data.find(b"\n" + VERSION, at) + 1 or len(data)
            if member <= at:
                member = data.find(GZIP, at + 1)
                member = member if member >= 0 else len(data)
            at = min(version, member)
    if gap < len(data):
        yield gap, len(data) - gap, None, b""


def _records_at(data: bytes, at: int) -> tuple[list[tuple[dict[str, str] | None, bytes]], int]:
    """Headers and payloads of the plain record or gzip member at ``at``, and its end; none if it fails its checks."""
    if data.startswith(GZIP, at):
        member = _member(data, at)
        records = [(headers, payload) for _, _, headers, payload in _plain_records(member[0])] if member else []
        return (records, member[1]) if any(headers for headers, _ in records) else ([], at)
    found = _parsed(data, at)
    return ([(found[0], data[found[1] : found[2]])], found[2] + len(END)) if found else ([], at)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in RECORD.split(", "))])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            rows, held = [], 0
            for offset, length, headers, payload in read_records(content.as_py()):
                h = headers if headers is not None else {"warc-type": "gap"}
                digest = h.get("warc-payload-digest", "").removeprefix("sha256:") or None
                announced = h.get("warc-payload-length", "") if h.get("warc-type") == "revisit" else ""
                size = int(announced) if re.fullmatch("[0-9]{1,18}", announced) else len(payload)
                rows.append((path.as_py(), offset, length, h.get("warc-type"), h.get("warc-record-id"), h.get("warc-refers-to"), h.get("warc-target-uri"), digest, size, payload))
                held += len(payload)
                if held > 4 << 20:
                    yield table(rows)
                    rows, held = [], 0
            if rows:
                yield table(rows)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``, and a row of kind ``gap`` for every run of unreadable bytes.

    An archive is read by one task and must fit in its memory.  The payload of a
    revisit is empty; its digest and size are those of the record it refers to.  The
    payload of an HTTP message is given with the message's headers.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.where("length > 0").select("path", "content").mapInArrow(_read, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ``pages`` table to archives, read them back and list what each record holds."""
    archive = fresh_folder(spark, "llm/archives")
    write_archives(read_table(spark, folder, PAGES), archive)
    page = {c: F.regexp_extract(c, "^<urn:page:(-?[0-9]*):", 1) for c in ("record_id", "refers_to")}
    number = {c: F.when(p != "", p).cast("long") for c, p in page.items()}
    records = read_archives(spark, archive)
    return records.select(number["record_id"].alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), F.col("kind").alias("record_type"), number["refers_to"].alias("refers_to"))
