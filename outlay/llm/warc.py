"""Web archives (WARC) that are written with few copies and read in spite of damage.

Every record is a gzip member of its own, so damage to one leaves the others
readable.  The reader checks each member and record.  Where a check fails, it looks
for the next valid member or version line, goes on from there, and reports the
bytes in between as a gap.

Pages with equal payloads are stored once: the first is a ``response``, the others
are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.llm.groups import with_group
from outlay.sources import new_run_dir, read_table
from outlay.sources.workspace import written

log = logging.getLogger(__name__)

#: Bytes decompressed at a time, and payload bytes handed on at a time.
STEP, BATCH = 1 << 16, 16 << 20
PAGE_URN = "urn:x-page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP = b"\x1f\x8b\x08"
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
END = b"\r\n\r\n"


def digest(data: bytes | memoryview) -> str:
    """SHA-1 in base 32, as archives state it."""
    return b32encode(sha1(data).digest()).decode()


def member(record: bytes) -> bytes:
    """A gzip member that ends in a zero byte.

    The last byte of a member is the top of its length, which is zero below 16 MB;
    a longer one is followed by an empty member.
    """
    packed = zlib.compress(record, wbits=31)
    return packed if packed[-1] == 0 else packed + zlib.compress(b"", wbits=31)


def record_of(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, date: str) -> bytes:
    """One record: a response, or a revisit of the page ``first_id``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first_id is not None else http + payload
    name = PAGE_URN + ("none" if page_id is None else str(page_id))
    fields = {
        "WARC-Type": "response" if first_id is None else "revisit",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url or name),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
    }
    if first_id is not None:
        fields |= {"WARC-Refers-To": f"<{PAGE_URN}{first_id}>", "WARC-Profile": PROFILE}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + END


def revisits(pages: DataFrame, least: int) -> DataFrame:
    """``page_id``, ``key`` and ``first_id`` of the pages that repeat the payload of a smaller ``page_id``."""
    sums = written(pages.where((F.octet_length("html") >= least) & F.col("page_id").isNotNull()).select("page_id", "key"), "payload-keys")
    groups = sums.groupBy("key").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("size"))
    repeated = written(groups.where("size > 1"), "repeated-payloads")
    found = with_group(sums, repeated, "key", "size").where("page_id > first_id").select("page_id", "key", "first_id").distinct()
    # Stored, so that Spark knows its size: if it is small, the pages need not move to meet it.
    return written(found, "revisits")


def write_archives(pages: DataFrame, path: str, least: int = 0, date: dt.datetime | None = None) -> None:
    """Write ``page_id``, ``url`` and ``html`` as archive files to the new folder ``path``.

    Payloads are the ``html`` in UTF-8; null counts as empty.  Of equal payloads of
    at least ``least`` bytes the one with the smallest ``page_id`` is a response and
    the others revisit it; shorter ones are all responses, and so are rows without
    a ``page_id`` and exact repeats of the first row.  A missing ``url`` is replaced
    by the record's own name.  ``date`` is the time of capture, now by default.
    Other columns are ignored; without rows no record is written.

    The files are ordinary ``.warc.gz`` files, although Spark names them ``.txt``.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed, size = [], 0
            for row in zip(*batch.columns):
                page_id, url, html, first_id = row[0].as_py(), row[1].as_py(), row[2].as_buffer().to_pybytes(), row[3].as_py()
                # The text writer puts the last byte, a zero, after every value.
                packed.append(member(record_of(page_id, url, html, first_id, stamp))[:-1])
                size += len(packed[-1])
                if size > BATCH:
                    yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["record"])
                    packed, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["record"])

    pages = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("html"),
    ).withColumn("key", F.unhex(F.sha2("html", 256)))
    rows = pages.join(revisits(pages, least), ["page_id", "key"], "left")
    records = rows.select("page_id", "url", "html", "first_id").mapInArrow(pack, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", "\0").option("compression", "none").text(path)


class Damaged(Exception):
    """A failed check, and where to go on if that is known."""

    def __init__(self, problem: str, following: int | None = None):
        super().__init__(problem)
        self.following = following


@dataclass
class Found:
    """A record, or a gap if there is a ``problem``; ``start`` and ``end`` count bytes of the file."""

    start: int
    end: int
    problem: str | None = None
    fields: dict[str, str] | None = None
    block: bytes = b""


def plain_record(data: memoryview, start: int) -> Found:
    """The record whose version line is at ``start``."""
    head = re.compile(rb"\r\n\r\n").search(data, start)
    if not head:
        raise Damaged("header is cut off")
    lines = bytes(data[start : head.start()]).decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not fields.get("content-length", "").isdecimal():
        raise Damaged("length is missing")
    stop = head.end() + int(fields["content-length"])
    if data[stop : stop + 4] != END:
        raise Damaged("length is wrong")
    # If another record follows, the length can be relied on even when the content can't.
    following = stop + 4 if stop + 4 == len(data) or START.match(data, stop + 4) else None
    block = bytes(data[head.end() : stop])
    kind, _, stated = fields.get("warc-block-digest", "").partition(":")
    if kind.lower() == "sha1" and stated.upper() != digest(block):
        raise Damaged("digest is wrong", following)
    return Found(start, stop + 4, None, fields, block)


def unpacked(data: memoryview, start: int) -> tuple[bytes, int]:
    """Content and end of the gzip member at ``start``."""
    reader, parts, at = zlib.decompressobj(wbits=31), [], start
    try:
        while not reader.eof and at < len(data):
            parts.append(reader.decompress(data[at : at + STEP]))
            at += STEP
    except zlib.error as error:
        raise Damaged("compressed data is damaged") from error
    if not reader.eof:
        raise Damaged("compressed data is cut off")
    return b"".join(parts), min(at, len(data)) - len(reader.unused_data)


def salvage(data: memoryview) -> Iterator[Found]:
    """All records that pass their checks, and the gaps between them, in order.

    Records of one gzip member share its place in the file.  Zero bytes and line
    ends between records are no gap.
    """
    at, last, gap = 0, 0, None
    while at < len(data):
        if data[at] in b"\0\r\n" and gap is None:
            at += 1
            continue
        try:
            if data[at : at + 3] == GZIP:
                content, end = unpacked(data, at)
                found = [Found(at, end, f.problem, f.fields, f.block) for f in salvage(memoryview(content))]
            elif START.match(data, at):
                found = [plain_record(data, at)]
                end = found[0].end
            else:
                raise Damaged("no record begins here")
        except Damaged as damage:
            gap = gap or Found(last, at, str(damage))
            following = START.search(data, at + 1)
            at = damage.following or (following.start() if following else len(data))
            continue
        if gap:
            yield Found(gap.start, at, gap.problem)
            gap = None
        yield from found
        at = last = end
    if gap:
        yield Found(gap.start, len(data), gap.problem)


FOUND = (
    "file string, start bigint, end bigint, problem string, record_type string, record_id string, url string, "
    "refers_to string, payload_bytes bigint, payload_digest string, payload binary"
)


def described(file: str, found: Found, payloads: bool) -> tuple:
    """The row of FOUND for a record or gap."""
    if found.problem:
        return file, found.start, found.end, found.problem, *[None] * 7
    fields, payload = found.fields, found.block
    size, stated = None, fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(END)
        size = re.search(rb"(?im)^content-length: *(\d+)", http)
    revisit = fields.get("warc-type") == "revisit"
    name = lambda field: fields.get(field, "").strip("<>") or None
    return (
        file, found.start, found.end, None, fields.get("warc-type"), name("warc-record-id"), name("warc-target-uri"),
        name("warc-refers-to"), (int(size[1]) if size else None) if revisit else len(payload),
        stated if revisit else digest(payload), payload if payloads and not revisit else None,
    )


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archive files in ``path``, compressed or not.

    A record has no ``problem``; a row with one is a gap, the bytes from ``start`` to
    ``end`` that no valid record covers.  ``payload_bytes`` and ``payload_digest``
    (SHA-1 in base 32) are computed from a response, and as stated by a revisit,
    whose ``payload`` is null.  Without ``payloads`` that column is null throughout.
    Each file is read by one task, so files should stay below a few hundred MB.
    """
    kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.string(), pa.binary()]
    names = [column.split()[0] for column in FOUND.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, size = [], 0
                for found in salvage(memoryview(content.as_buffer()).cast("B")):
                    rows.append(described(file, found, payloads))
                    size += 200 + len(rows[-1][-1] or b"")
                    if size > BATCH:
                        yield batch_of(rows)
                        rows, size = [], 0
                yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, FOUND)


def archive_pages(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Archive the ``pages`` table in ``path`` (a new shared folder by default) and list its records as read back.

    Gaps are logged; a fresh archive has none.
    """
    path = path or new_run_dir(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    found = written(read_archives(spark, path, payloads=False).drop("payload"), "archive-records")
    for gap in found.where("problem IS NOT NULL").groupBy("problem").agg(F.count(F.lit(1)).alias("n"), F.sum(F.expr("end - start")).alias("bytes")).collect():
        log.warning("%s: %d gaps of %d bytes in all: %s", path, gap["n"], gap["bytes"], gap["problem"])
    page = lambda urn: F.expr(f"try_cast(substr({urn}, {len(PAGE_URN) + 1}) AS bigint)")
    return found.where("problem IS NULL").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
