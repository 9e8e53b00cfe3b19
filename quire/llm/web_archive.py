"""WARC archives of web pages: a writer that stores equal payloads once, and a reader that survives damage.

Archives are plain WARC 1.1 files, written by Spark's text writer with the two
closing line ends of a record as line separator, so they can lie in any store
and lost tasks leave no halves behind.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import fresh_location, stored

_END = "\r\n\r\n"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP = b"\x1f\x8b\x08"
_ID = "urn:page:"
#: Compressed bytes that are unpacked at once; at most this much of a damaged member is lost before the damage.
_STEP = 1024

RECORD_SCHEMA = (
    "file string, start long, length long, problem string, record_type string,"
    " headers map<string,string>, http_headers map<string,string>, payload binary"
)


def write_archives(pages: DataFrame, path: str, min_shared: int = 100, written_at: datetime | None = None) -> None:
    """Write one WARC record for every row of `(page_id, url, html)` to a new folder.

    The payload is the html in UTF-8; null counts as empty.  Of the pages with
    equal payloads of at least `min_shared` bytes, the one with the smallest
    `page_id` is stored as a response and the others as revisits of it.  Rows that
    repeat this smallest id with the same payload are stored as responses too.  A
    null url gives an empty target.
    """
    html = F.coalesce("html", F.lit(""))
    digest, size = F.sha2(html, 256), F.octet_length(html)
    shared = (
        pages.where(size >= min_shared)
        .groupBy(F.unhex(digest).alias("_shared"))
        .agg(F.min("page_id").alias("_first"), F.max("page_id").alias("_last"))
        .where(F.col("_first") != F.col("_last"))
        .select("_shared", "_first")
    )
    # Once the list is written, Spark knows its size, and moves no page to join it if it is small enough to send to all tasks.
    shared = stored(shared, fresh_location(pages.sparkSession, "shared-pages"))
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html"), digest.alias("digest"), size.alias("size"))
    rows = rows.join(shared, F.unhex("digest") == F.col("_shared"), "left")
    again = (F.col("size") >= min_shared) & F.coalesce(F.col("page_id") != F.col("_first"), F.lit(False))
    when = (written_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(_END)
    )
    block = F.when(again, http).otherwise(F.concat(http, "html"))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"\r\n{name}: "), value)

    refers = F.concat(
        line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("WARC-Refers-To", F.concat(F.lit(f"<{_ID}"), "_first", F.lit(">"))),
    )
    head = F.concat(
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.concat(F.lit(f"<{_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.lit(when)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(again, refers).otherwise(F.lit("")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block)),
        F.lit(_END),
    )
    rows.select(F.concat(head, block).alias("value")).write.option("lineSep", _END).text(path)


def _fields(block: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in block.decode("utf-8", "replace").split("\r\n") if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def _matches(digest: str, payload: bytes) -> bool:
    """Whether a payload has the digest of a header field, in hex or base 32; unknown kinds count as right."""
    name, _, value = digest.partition(":")
    name = name.lower().replace("-", "")
    if name not in ("md5", "sha1", "sha256", "sha512"):
        return True
    found = hashlib.new(name, payload).digest()
    return value.lower().rstrip("=") in (found.hex(), base64.b32encode(found).decode().lower().rstrip("="))


def _record(data: bytes, at: int) -> tuple[int, dict] | str:
    """The record at a place and where it ends, or what is wrong with it."""
    version = _VERSION.match(data, at)
    if not version:
        return "no version line"
    head_end = data.find(b"\r\n\r\n", version.end() - 2)
    if head_end < 0 or _VERSION.search(data, version.end(), head_end):
        return "headers don't end"
    headers = _fields(data[version.end() : head_end])
    if not headers.get("content-length", "").isdecimal():
        return "no content length"
    start = head_end + 4
    end = start + int(headers["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        return "the block doesn't end where its length says"
    payload, http = data[start:end], {}
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = payload.partition(b"\r\n\r\n")
        http = _fields(http_head)
    kind = headers.get("warc-type")
    if kind != "revisit" and not _matches(headers.get("warc-payload-digest", ""), payload):
        return "the payload doesn't match its digest"
    return end + 4, {"record_type": kind, "headers": headers, "http_headers": http, "payload": payload}


def _plain_records(data: bytes) -> Iterator[dict]:
    at = gap = 0
    problem = None
    while at < len(data):
        found = _record(data, at)
        if isinstance(found, str):
            problem = problem or found
            following = _VERSION.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if problem:
            yield {"start": gap, "length": at - gap, "problem": problem}
            problem = None
        end, record = found
        yield {"start": at, "length": end - at} | record
        at = gap = end
    if problem:
        yield {"start": gap, "length": at - gap, "problem": problem}


def _member(data: bytes, at: int) -> tuple[int, bytes, str | None]:
    """The gzip member at a place: where it ends or its damage begins, what was unpacked, and what is wrong with it."""
    unpack, parts = zlib.decompressobj(wbits=31), []
    while at < len(data):
        step = data[at : at + _STEP]
        try:
            parts.append(unpack.decompress(step))
        except zlib.error as error:
            return at, b"".join(parts), str(error)
        at += len(step) - len(unpack.unused_data)
        if unpack.eof:
            return at, b"".join(parts), None
    return at, b"".join(parts), "the member doesn't end"


def salvage(data: bytes) -> Iterator[dict]:
    """All sound records of one archive file, and the gaps between them.

    After a record that fails a check, the search goes on at the next version
    line, or at the next gzip member in an archive of compressed records.  What
    lies between is one gap: `start` and `length` in the file, and the first
    `problem` found there.  Offsets of records in a member are the member's.  Of a
    damaged member, the records before the damage are kept, and the gap begins
    where unpacking stopped.
    """
    if not data.startswith(_GZIP) and (_VERSION.match(data) or _GZIP not in data):
        yield from _plain_records(data)
        return
    at = gap = 0
    problem = None
    while at < len(data):
        end, content, damage = _member(data, at)
        found = list(_plain_records(content)) if damage is None else [r for r in _plain_records(content) if "problem" not in r]
        if problem and (found or damage is None):
            yield {"start": gap, "length": at - gap, "problem": problem}
            problem = None
        for record in found:
            yield record | {"start": at, "length": end - at}
        if damage is None:
            at = gap = end
            continue
        if found:
            gap = end
        problem = problem or damage
        at = data.find(_GZIP, max(end, at + 1))
        at = len(data) if at < 0 else at
    if problem and at > gap:
        yield {"start": gap, "length": at - gap, "problem": problem}


def compress_records(records: list[bytes]) -> bytes:
    """An archive with each record as a gzip member of its own."""
    return b"".join(gzip.compress(record) for record in records)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record in a folder of WARC files, and a row with a `problem` for each gap that was skipped.

    Reads plain and gzip archives.  Spark hands a file over whole, so files must
    be under 2 GB.  Gaps have no record columns; an empty file has no rows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {
            "file": pa.string(), "start": pa.int64(), "length": pa.int64(), "problem": pa.string(), "record_type": pa.string(),
            "headers": pa.map_(pa.string(), pa.string()), "http_headers": pa.map_(pa.string(), pa.string()), "payload": pa.binary(),
        }
        schema = pa.schema(list(types.items()))

        def rows(found: list[dict]) -> pa.RecordBatch:
            maps = ({k: list(v.items()) if isinstance(v, dict) else v for k, v in row.items()} for row in found)
            return pa.RecordBatch.from_pylist(list(maps), schema)

        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                found = []
                for record in salvage(content.as_py()):
                    found.append({"file": name} | record)
                    if len(found) == 500:
                        yield rows(found)
                        found = []
                yield rows(found)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(read, RECORD_SCHEMA)


def archived_pages(records: DataFrame) -> DataFrame:
    """`(page_id, payload_bytes, payload_digest, record_type, refers_to)` of the records `write_archives` made.

    Size and digest are those of the full payload, for revisits as well.
    """

    def page(name: str) -> Column:
        return F.regexp_extract(F.col("headers")[name], rf"^<{_ID}(-?\d+)>$", 1).try_cast("long")

    whole = F.col("record_type") == "response"
    return records.where(F.col("problem").isNull()).select(
        page("warc-record-id").alias("page_id"),
        F.when(whole, F.octet_length("payload")).otherwise(F.col("http_headers")["content-length"]).cast("long").alias("payload_bytes"),
        F.when(whole, F.sha2("payload", 256))
        .otherwise(F.substring_index(F.col("headers")["warc-payload-digest"], ":", -1))
        .alias("payload_digest"),
        "record_type",
        page("warc-refers-to").alias("refers_to"),
    )
