"""WARC archives of web pages: a writer, and a reader that salvages damaged files.

The writer stores each record as a gzip member of its own. Of pages with equal
content the first is stored in full and the others as revisits that refer to
it. The reader takes gzip members as well as plain records. When a record
fails a check (compression, length, digest) it looks for the next place where
a valid record begins, goes on there, and reports the bytes in between.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.common import load
from linkrank.sources.storage import new_output_dir

GZIP = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Compressed bytes of one archive file, which may exceed this by one record. The reader holds a file in memory.
FILE_BYTES = 16_000_000
# Compressed bytes taken at a time: what lies behind a member is copied, so it must stay short.
READ_BYTES = 16_384


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with `refers_to` a revisit that leaves out the payload."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    revisit = refers_to is not None
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]") or name(page_id)[1:-1],
        "WARC-Payload-Digest": "sha1:" + payload_digest(payload),
        **({"WARC-Refers-To": name(refers_to), "WARC-Profile": PROFILE} if revisit else {}),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def gzip_member(record: bytes) -> bytes:
    """`record` as gzip whose last byte is 0, as it is below 16 MiB; beyond, an empty member follows."""
    def member(raw: bytes) -> bytes:
        packer = zlib.compressobj(1, zlib.DEFLATED, 31)
        return packer.compress(raw) + packer.flush()

    out = member(record)
    return out if out.endswith(b"\0") else out + member(b"")


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, file_bytes: int = FILE_BYTES) -> None:
    """Writes `pages` (page_id, url, html) as WARC files below `path`, which must be new.

    Among equal payloads of at least `min_bytes` bytes the smallest page_id is
    the response and the others revisit it; rows that repeat that page_id are
    responses too. A null html is an empty payload. Pages without an id are
    stored in full.

    Each row given to Spark's text writer is a whole file: members one after
    another. The writer puts a separator after a row. Every gzip member ends in
    a 0 byte, so that byte serves as the separator.
    """
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("payload"), F.sha1(html).alias("digest"))
    originals = (rows.where(F.length("payload") >= min_bytes).groupBy("digest")
                 .agg(F.min("page_id").alias("original"), F.count("*").alias("rows")).where("rows > 1")
                 .select("digest", "original"))
    marked = rows.join(originals, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("page_id") != F.col("original"), F.col("original")).alias("refers_to"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size = [], 0
        file = lambda: pa.RecordBatch.from_arrays([pa.array([b"".join(members)[:-1]], pa.binary())], ["members"])
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                members.append(gzip_member(page_record(*(c.as_py() for c in row), date)))
                size += len(members[-1])
                if size >= file_bytes:
                    yield file()
                    members, size = [], 0
        if members:
            yield file()

    (marked.mapInArrow(encode, "members binary").select(F.col("members").cast("string").alias("value"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path))


class Damaged(Exception):
    """A record that fails a check, or a gzip member that breaks off after the `saved` bytes."""

    def __init__(self, reason: str, saved: bytes = b""):
        super().__init__(reason)
        self.saved = saved


def parse_record(raw: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Fields, block and end of the plain record at `at`; raises Damaged."""
    head_end = raw.find(b"\r\n\r\n", at)
    if not raw.startswith(VERSION, at) or head_end < 0:
        raise Damaged("no record header")
    fields = {}
    for line in raw[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if not colon:
            raise Damaged("malformed header field")
        name = name.strip().lower()
        if name in fields and name != "warc-concurrent-to":
            raise Damaged("repeated header field")  # the header of a cut record runs into the next
        fields[name] = value.strip()
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,15}", length):
        raise Damaged("no content length")
    begin = head_end + 4
    end = begin + int(length)
    if raw[end:end + 4] != b"\r\n\r\n":
        raise Damaged("wrong content length")
    return fields, raw[begin:end], end + 4


def digest_fits(claimed: str, payload: bytes) -> bool:
    """Whether a digest field, in base32 or hex, fits the payload; those of unknown algorithms can't be checked."""
    algorithm, _, value = claimed.rpartition(":")
    name = algorithm.lower().replace("-", "") or "sha1"
    if name not in ("md5", "sha1", "sha256", "sha384", "sha512"):
        return True
    digest = hashlib.new(name, payload).digest()
    return value.lower() == digest.hex() or value.upper().rstrip("=") == base64.b32encode(digest).decode().rstrip("=")


def described(fields: dict[str, str], block: bytes) -> dict:
    """What is reported of a record; raises Damaged if its payload doesn't fit its digest."""
    http, payload = b"", block
    if fields.get("content-type", "").lower().startswith("application/http"):
        head, blank, body = block.partition(b"\r\n\r\n")
        if blank:
            http, payload = head, body
    claimed = fields.get("warc-payload-digest", "")
    size = len(payload)
    if fields.get("warc-type") == "revisit":
        found, length = claimed.removeprefix("sha1:"), re.search(rb"(?i)\r\ncontent-length: *([0-9]+)", http)
        size = int(length[1]) if length else None
    else:
        found = payload_digest(payload)
        if claimed and not digest_fits(claimed, payload):
            raise Damaged("wrong payload digest")

    def page(name: str) -> int | None:
        found = re.fullmatch("<urn:page:(-?[0-9]+)>", fields.get(name, ""))
        return int(found[1]) if found else None

    return {
        "record_type": fields.get("warc-type"), "page_id": page("warc-record-id"),
        "refers_to": page("warc-refers-to"), "target_uri": fields.get("warc-target-uri"),
        "payload_bytes": size, "payload_digest": found, "payload": payload,
    }


def unpacked_member(data: bytes, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at `at`, and where the member ends; raises Damaged."""
    unpacker, parts, end = zlib.decompressobj(31), [], at
    try:
        while not unpacker.eof and end < len(data):
            piece = data[end:end + READ_BYTES]
            parts.append(unpacker.decompress(piece))
            end += len(piece)
    except zlib.error as e:
        raise Damaged("broken compression", b"".join(parts)) from e
    if not unpacker.eof:
        raise Damaged("truncated member", b"".join(parts))
    return b"".join(parts), end - len(unpacker.unused_data)


def rows_at(data: bytes, at: int, packed: bool) -> tuple[list[dict], int]:
    """The records that begin at `at` (a gzip member holds any number), and where they end; raises Damaged."""
    if not (packed and data.startswith(GZIP, at)):
        fields, block, end = parse_record(data, at)
        return [{"offset": at, "length": end - at, **described(fields, block)}], end
    raw, end = unpacked_member(data, at)
    rows = list(salvage(raw, packed=False))
    if rows and all("reason" in r for r in rows):
        raise Damaged(rows[0]["reason"])
    return [{**r, "offset": at, "length": end - at} for r in rows], end


def salvage(data: bytes, packed: bool = True) -> Iterator[dict]:
    """All valid records of an archive in order, and the gaps between them (with a `reason`).

    Records and gaps inside a gzip member carry the place of the member. If a
    member breaks off, the records before the break are given without a length,
    and the member is reported as a gap. Without `packed`, gzip isn't unpacked.
    """
    at, gap, reason = 0, None, None
    while at < len(data):
        try:
            rows, end = rows_at(data, at, packed)
        except Damaged as e:
            # Without its last byte, the record at the break doesn't count as whole.
            for row in salvage(e.saved[:-1], packed=False):
                if "reason" not in row:
                    yield {**row, "offset": at, "length": None}
            if gap is None:
                gap, reason = at, str(e)
            found = START.search(data, at + 1)
            at = found.start() if found else len(data)
            continue
        if gap is not None:
            yield {"offset": gap, "length": at - gap, "reason": reason}
            gap = None
        yield from rows
        at = end
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "reason": reason}


SCHEMA = ("file string, offset bigint, length bigint, reason string, record_type string, page_id bigint, "
          "refers_to bigint, target_uri string, payload_bytes bigint, payload_digest string")


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """One row a record, and one with a `reason` for each range of bytes that held no valid record.

    Payload digests are checked and given for the full payload, also for
    revisits, which carry it in their header. An empty folder gives no rows.
    """
    names = [f.split()[0] for f in SCHEMA.split(", ")] + ["payload"] * with_payload
    types = {"string": pa.string(), "bigint": pa.int64()}
    kinds = [types[f.split()[1]] for f in SCHEMA.split(", ")] + [pa.binary()] * with_payload

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1), strict=True):
                rows = []
                for row in salvage(content.as_py()):
                    if not with_payload:
                        row.pop("payload", None)
                    rows.append({"file": file.as_py(), **row})
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([r.get(n) for r in rows], k) for n, k in zip(names, kinds, strict=True)], names)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, SCHEMA + ", payload binary" * with_payload)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to new archives and lists what the archives hold."""
    path = new_output_dir(spark, "warc")
    write_archives(load(spark, tables_dir, "pages"), path)
    return read_archives(spark, path).where("reason is null").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
