"""WARC archives: a writer with deduplicated payloads, and a reader that salvages damaged files.

Records are written one gzip member each, by Spark's text writer, so archives go
to any file system that Spark knows and a repeated task leaves no partial file.
An empty gzip member, which readers skip, stands between records.

The reader checks each record: the member's checksum or the closing blank
lines, the stated length, and the payload's digest. After a failure it searches
for the next gzip member or version line that starts a valid record, goes on
from there, and reports the bytes between as a gap. Within a member's content it
searches in the same way, so a bad record doesn't cost its neighbours.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.sizing import broadcast_if_small

START = re.compile(rb"\x1f\x8b\x08|WARC/\d\.\d\r\n")
VERSION = re.compile(rb"WARC/\d\.\d\r\n")
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
READ = "file string, offset long, length long, problem string, headers map<string,string>, block binary"
CHUNK = 1 << 16


def with_originals(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``payload``) with ``digest`` and ``refers_to``.

    Of pages with equal payloads of ``least_bytes`` or more, all but the one
    with the largest id refer to it.
    """
    marked = pages.withColumn("digest", F.sha1("payload"))
    originals = marked.where(F.length("payload") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count(F.lit(1)).alias("pages")).where("pages > 1").select("digest", "original")
    joined = marked.join(broadcast_if_small(originals, 500_000), "digest", "left")
    return joined.select("page_id", "url", "payload", "digest", F.expr("if(page_id < original, original, null)").alias("refers_to"))


def record(date: str) -> Column:
    """A row of ``with_originals`` as a WARC record: a whole response, or a revisit with its HTTP header only."""
    again = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.length("payload").cast("string"), F.lit("\r\n\r\n"))
    body = F.when(again, F.lit(b"")).otherwise(F.col("payload"))
    url = F.regexp_replace("url", r"[\x00-\x20]+", "%20")
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"), F.lit(">")), F.lit("")),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), url), F.lit("")),
        F.coalesce(F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"),
                            F.col("refers_to").cast("string"), F.lit(">")), F.lit("")),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), (F.length(http) + F.length(body)).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(header.cast("binary"), http.cast("binary"), body, F.lit(b"\r\n\r\n"))


def write_archives(pages: DataFrame, folder: str, date: str = "2020-01-01T00:00:00Z", archive_bytes: int = 32 << 20) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to WARC files of about ``archive_bytes`` of payload in ``folder``.

    A null page is an empty payload; a null url or id leaves out its header.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    mean = rows.agg(F.avg(F.length("payload"))).first()[0] or 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([gzip.compress(r, 4, mtime=0) for r in batch.column(0).to_pylist()], pa.binary())], ["value"])

    packed = with_originals(rows).select(record(date).alias("value")).mapInArrow(pack, "value binary")
    packed.select(F.col("value").cast("string")).write.option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1")).option(
        "maxRecordsPerFile", max(1, int(archive_bytes / mean))).text(folder)


def _member(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """The content of the gzip member at ``at`` as far as it can be read, its end, and what is wrong with it."""
    inflate, parts, here = zlib.decompressobj(31), [], at
    while not inflate.eof:
        if here >= len(data):
            return b"".join(parts), len(data), "gzip member is cut off"
        before = inflate.copy()
        try:
            parts.append(inflate.decompress(data[here:here + CHUNK]))
        except zlib.error as e:
            for i in range(here, here + CHUNK):  # what comes before the damage
                try:
                    parts.append(before.decompress(data[i:i + 1]))
                except zlib.error:
                    return b"".join(parts), i, str(e)
        here += CHUNK
    return b"".join(parts), min(here, len(data)) - len(inflate.unused_data), None


def _has_digest(stated: str, content: bytes) -> bool | None:
    """Whether ``content`` has the stated SHA-1 digest (hexadecimal or base 32); null when none is stated."""
    digest = hashlib.sha1(content)
    if re.fullmatch("sha1:[0-9a-fA-F]{40}", stated):
        return digest.hexdigest() == stated[5:].lower()
    return base64.b32encode(digest.digest()).decode() == stated[5:].upper() if re.fullmatch("sha1:[A-Za-z2-7]{32}", stated) else None


def _parse(data: bytes, at: int, proven: bool = False) -> tuple[dict[str, str], bytes, int]:
    """Headers (lower-case names) and block of the plain record at ``at``, and its end; with ``proven``, only if it has a digest that is right."""
    head = data.find(b"\r\n\r\n", at)
    if not data.startswith(b"WARC/", at) or head < 0:
        raise ValueError("no record header")
    lines = data[at:head].decode("utf-8", "replace").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    size = headers.get("content-length", "")
    if not re.fullmatch(r"[0-9]{1,18}", size):
        raise ValueError("no valid length")
    end = head + 4 + int(size)
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("record doesn't end at its stated length")
    block = data[head + 4:end]
    checks = [_has_digest(headers.get("warc-block-digest", ""), block)]
    if headers.get("warc-type") == "response":
        checks.append(_has_digest(headers.get("warc-payload-digest", ""), payload(block)))
    if False in checks:
        raise ValueError("payload doesn't have its digest")
    if proven and True not in checks:
        raise ValueError("record in a damaged member has no digest")
    return headers, block, end + 4


def payload(block: bytes) -> bytes:
    """What follows the HTTP header of a response."""
    return block.partition(b"\r\n\r\n")[2]


def _records_in(content: bytes, proven: bool) -> tuple[list[tuple[dict[str, str], bytes]], list[str]]:
    """The valid records of a member's content, and what is wrong with the parts between."""
    found, problems, here, bad, problem = [], [], 0, None, ""
    while here < len(content):
        try:
            headers, block, end = _parse(content, here, proven)
        except ValueError as e:
            bad, problem = (here, str(e)) if bad is None else (bad, problem)
            following = VERSION.search(content, here + 1)
            here = following.start() if following else len(content)
            continue
        if bad is not None:
            problems.append(f"{problem} (bytes {bad} to {here} of the member's content)")
            bad = None
        found.append((headers, block))
        here = end
    if bad is not None:
        problems.append(f"{problem} (bytes {bad} to {here} of the member's content)")
    return found, problems


def salvage(data: bytes) -> Iterator[tuple[int, int, str | None, dict[str, str] | None, bytes | None]]:
    """(offset, length, None, headers, block) of every valid record, and (offset, length, problem, None, None) of every gap.

    Records of one gzip member, and gaps between them, have the member's place.
    Of a damaged or cut-off member, whose checksum proves nothing, records count
    that have a right digest. The gap after them begins with the member.
    """
    at, gap, problem, saved = 0, None, None, []
    while at < len(data):
        flaw, problems = None, []
        try:
            if data.startswith(b"\x1f\x8b", at):
                content, end, flaw = _member(data, at)
                found, problems = _records_in(content, proven=flaw is not None)
                if problems and not found:
                    raise ValueError(flaw or problems[0])
            else:
                headers, block, end = _parse(data, at)
                found = [(headers, block)]
        except ValueError as e:
            flaw, found = str(e), []
        if not flaw and gap is not None and not found:  # an empty member proves nothing
            at = end
            continue
        found = [r for r in found if r not in saved]  # a damaged member may hold records uncompressed
        if gap is not None and found:
            yield gap, at - gap, problem, None, None
            gap, saved = None, []
        for headers, block in found:
            yield at, end - at, None, headers, block
        if flaw:
            gap, problem = (at, flaw) if gap is None else (gap, problem)
            saved = saved + found
            following = START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        for p in problems:
            yield at, end - at, p, None, None
        at = end
    if gap is not None:
        yield gap, len(data) - gap, problem, None, None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record and every gap of the archives in ``folder``, compressed or not.

    Records have ``headers`` and ``block``; gaps have ``problem``. A file is
    read whole by one task, which holds one archive at a time.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("problem", pa.string()),
                            ("headers", pa.map_(pa.string(), pa.string())), ("block", pa.binary())])
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                rows, held = [], 0
                for offset, length, problem, headers, block in salvage(content.as_py()):
                    rows.append({"file": path.as_py(), "offset": offset, "length": length, "problem": problem,
                                 "headers": None if headers is None else list(headers.items()), "block": block})
                    held += len(block or b"")
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(of_batches, READ)


def gaps(read: DataFrame) -> DataFrame:
    """The quarantine log: ``file``, ``offset``, ``length`` and ``problem`` of the bytes that held no valid record."""
    return read.where("problem is not null").select("file", "offset", "length", "problem")


def page_records(read: DataFrame) -> DataFrame:
    """``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` of archived pages."""
    def number(name: str) -> Column:
        return F.regexp_extract(F.col("headers")[name], r"<urn:page:(-?\d+)>", 1).try_cast("long")

    http = F.substring(F.col("block"), 1, 400).cast("string")
    return read.where("problem is null").select(
        number("warc-record-id").alias("page_id"), F.regexp_extract(http, r"Content-Length: (\d+)", 1).cast("long").alias("payload_bytes"),
        F.substring(F.col("headers")["warc-payload-digest"], 6, 40).alias("payload_digest"), F.col("headers")["warc-type"].alias("record_type"),
        number("warc-refers-to").alias("refers_to"))
