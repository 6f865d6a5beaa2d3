"""WARC archives: deduplicated writing and a reader that survives damage.

Records are gzip members of their own.  Spark's text writer stores them: each
row is one member, and the separator between rows is an empty gzip member, so a
file is a valid sequence of members and Spark's committer makes each file
appear whole or not at all.

The reader checks every record.  Where a check fails it looks for the next
place at which a valid record starts (a gzip member or a version line), goes on
from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.texts import batch, map_batches, type_of, utf8

GZIP_MAGIC = b"\x1f\x8b\x08"
# Where a record may start: a gzip member or an uncompressed version line.
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:record:"


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(5, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def format_record(
    record_id: object, url: str | None, payload: bytes, digest: str, payload_bytes: int, refers_to: object
) -> bytes:
    """One record: a response with its payload, or a revisit (``refers_to`` set) without."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{ID_PREFIX}{'' if record_id is None else record_id}>"),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", re.sub(r"[\r\n]", " ", url or "")),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields[1:1] = [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<{ID_PREFIX}{refers_to}>")]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class Record(NamedTuple):
    """A record that passed its checks, or a gap (``kind`` is ``gap``) with its reason."""

    kind: str
    offset: int
    length: int
    headers: dict[str, str]
    payload: bytes
    reason: str | None


def parse_record(data: bytes, at: int = 0) -> tuple[Record, int]:
    """The record starting at ``at`` and where it ends; raises ``ValueError`` if damaged."""
    if not re.compile(rb"WARC/1\.[01]\r\n").match(data, at):
        raise ValueError("no version line")
    stop = data.find(b"\r\n\r\n", at)
    if stop < 0:
        raise ValueError("headers do not end")
    headers = {}
    for line in data[at:stop].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            raise ValueError("malformed header")
        headers[name.decode("latin-1").strip().lower()] = value.decode("utf-8", "replace").strip()
    length = headers.get("content-length", "")
    if not re.fullmatch(r"[0-9]{1,18}", length):
        raise ValueError("no content length")
    begin, end = stop + 4, stop + 4 + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("content length does not fit")
    block = data[begin:end]
    stated = headers.get("warc-block-digest", "").partition(":")
    if stated[0] == "sha256" and stated[2] != hashlib.sha256(block).hexdigest():
        raise ValueError("block digest differs")
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        if found := re.search(rb"(?im)^content-length: *([0-9]+)", http):
            headers["payload-length"] = found[1].decode()
    else:
        payload = block
    return Record(headers.get("warc-type", ""), at, end + 4 - at, headers, payload, None), end + 4


def _member(data: bytes, at: int) -> tuple[bytes, int]:
    """Content of the gzip member at ``at`` and where it ends."""
    unpacker, view, pieces = zlib.decompressobj(31), memoryview(data), []
    while not unpacker.eof:
        if at >= len(data):
            raise ValueError("gzip member does not end")
        # In short steps, because the bytes after a member's end are copied.
        pieces.append(unpacker.decompress(view[at : at + 16_384]))
        at = min(at + 16_384, len(data))
    return b"".join(pieces), at - len(unpacker.unused_data)


def _at(data: bytes, at: int) -> tuple[list[Record], int]:
    if data[at : at + 3] != GZIP_MAGIC:
        record, end = parse_record(data, at)
        return [record], end
    try:
        content, end = _member(data, at)
    except zlib.error as error:
        raise ValueError("damaged gzip member") from error
    inner = list(salvage(content)) if content else []
    if inner and all(r.kind == "gap" for r in inner):
        raise ValueError(inner[0].reason)
    return [r._replace(offset=at, length=end - at) for r in inner], end


def salvage(data: bytes) -> Iterator[Record]:
    """Records of an archive in order; damaged stretches come as gaps between them."""
    at, gap, reason = 0, None, None
    while at < len(data):
        try:
            records, end = _at(data, at)
        except ValueError as error:
            if gap is None:
                gap, reason = at, str(error)
            found = START.search(data, at + 1)
            at = found.start() if found else len(data)
            continue
        if gap is not None:
            yield Record("gap", gap, at - gap, {}, b"", reason)
            gap = None
        yield from records
        at = end
    if gap is not None:
        yield Record("gap", gap, len(data) - gap, {}, b"", reason)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches:
        rows = zip(*(column.to_pylist() for column in part.columns), strict=True)
        yield batch([("value", pa.binary())], [gzip_member(format_record(*row)) for row in rows])


def write_archives(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    revisit_bytes: int = 100,
    records_per_file: int = 20_000,
) -> None:
    """Write one record per row into gzip archives below ``path``.

    Of the rows with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the smallest id is stored whole and the others refer to it; shorter
    payloads are always stored.  A null payload is stored as an empty one.  Rows
    that repeat the smallest id are all stored whole, as are equal payloads
    without any id.  ``records_per_file`` bounds the size of an archive.
    """
    rows = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"), utf8(payload_column).alias("payload")
    ).withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload").cast("long")})
    first = (
        rows.where(F.col("size") >= revisit_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    refers = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first"))
    records = rows.join(first, "digest", "left").select(
        "id",
        "url",
        F.when(refers.isNull(), F.col("payload")).otherwise(F.lit(bytearray())).alias("payload"),
        "digest",
        "size",
        refers.alias("refers_to"),
    )
    (
        map_batches(records, _pack, "value binary")
        .select(F.col("value").cast("string"))
        .write.option("encoding", "ISO-8859-1")
        .option("lineSep", gzip_member(b"").decode("latin-1"))
        .option("maxRecordsPerFile", records_per_file)
        .text(path)
    )


OUT = [
    ("path", pa.string()),
    ("kind", pa.string()),
    ("offset", pa.int64()),
    ("length", pa.int64()),
    ("headers", pa.map_(pa.string(), pa.string())),
    ("payload", pa.binary()),
    ("reason", pa.string()),
]


def _read(with_payload: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches:
        for path, data in zip(part.column(0).to_pylist(), part.column(1), strict=True):
            rows, held = [], 0
            for r in salvage(data.as_py()):
                payload = r.payload if with_payload else None
                rows.append((path, r.kind, r.offset, r.length, list(r.headers.items()), payload, r.reason))
                held += len(payload or b"") + 1000
                if held > 16_000_000:
                    yield batch(OUT, *zip(*rows, strict=True))
                    rows, held = [], 0
            if rows:
                yield batch(OUT, *zip(*rows, strict=True))


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Records and gaps of all archives below ``path``, compressed or not.

    ``kind`` is the record's type or ``gap``; ``offset`` and ``length`` say
    where it lies in its file (for a compressed record, its member) and
    ``reason`` why a gap's first record failed.  Headers have lower-case names.
    An archive is read whole by one task, so it must fit in its memory.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
    return map_batches(
        files,
        partial(_read, with_payload),
        "path string, kind string, offset long, length long, headers map<string,string>, payload binary, reason string",
    )


def page_records(pages: DataFrame, path: str, id_column: str = "page_id", **options) -> DataFrame:
    """Write ``pages`` as archives to ``path`` and read back what each record states.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    """
    write_archives(pages, path, id_column=id_column, **options)
    header, kind = F.col("headers"), type_of(pages, id_column)

    def referred(name: str):
        return F.nullif(F.regexp_extract(header[name], f"^<{ID_PREFIX}(.*)>$", 1), F.lit("")).cast(kind)

    return (
        read_archives(pages.sparkSession, path, with_payload=False)
        .where("kind <> 'gap'")
        .select(
            referred("warc-record-id").alias("page_id"),
            header["payload-length"].cast("long").alias("payload_bytes"),
            F.substring_index(header["warc-payload-digest"], ":", -1).alias("payload_digest"),
            F.col("kind").alias("record_type"),
            referred("warc-refers-to").alias("refers_to"),
        )
    )
