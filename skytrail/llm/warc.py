"""WARC archives: written as one compressed member per record, read back with salvage.

The reader checks every record. Where a check fails it looks for the next place
at which a valid member or version line begins, goes on from there, and reports
the bytes in between as a quarantined gap. Valid records that a damaged member
gives before the damage are kept.
"""

from __future__ import annotations

import zlib
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrail.llm.text import encoded

VERSION = b"WARC/1."
MEMBER = b"\x1f\x8b\x08"
GZIP = 31  # window bits for a gzip header and trailer
EMPTY_MEMBER = b"\x1f\x8b\x08\0\0\0\0\0\0\xff\x03\0\0\0\0\0\0\0\0\0"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:{}>"
READ_BYTES = 65536  # of a member at once

def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as WARC headers have it."""
    return b32encode(sha1(payload).digest()).decode()


def record(page_id: str, url: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit without the payload that ``refers_to`` holds, as a gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": RECORD_ID.format(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": "".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": RECORD_ID.format(refers_to), "WARC-Profile": IDENTICAL}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    packer = zlib.compressobj(6, wbits=GZIP)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


@dataclass
class Found:
    """A record at ``offset``, or a gap where ``problem`` says what was wrong."""

    offset: int
    length: int
    problem: str | None = None
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""


def _plain_record(data: bytes, start: int) -> Found:
    """The record whose version line begins at ``start``; ValueError if a check fails."""
    head = data.find(b"\r\n\r\n", start)
    if not data.startswith(VERSION, start) or head < 0:
        raise ValueError("no record header")
    lines = data[start:head].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        raise ValueError("no content length")
    end = head + 4 + int(length)
    block = data[head + 4 : end]
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("record not ended where its length says")
    kind, _, value = headers.get("warc-block-digest", "").partition(":")
    if kind.lower() == "sha1" and value.upper() != digest(block):
        raise ValueError("block digest differs")
    return Found(start, end + 4 - start, None, headers, block)


class DamagedMember(ValueError):
    """A gzip member that can't be read to its end."""


def _member(data: bytes, start: int) -> tuple[bytes, int]:
    """Content and length of the gzip member at ``start``; DamagedMember if it is damaged."""
    unpacker, view, parts, at = zlib.decompressobj(GZIP), memoryview(data), [], start
    # Piece by piece, as what follows the member's end is copied.
    while at < len(data) and not unpacker.eof:
        try:
            parts.append(unpacker.decompress(view[at : at + READ_BYTES]))
        except zlib.error as e:
            raise DamagedMember(f"damaged member: {e}") from e
        at = min(at + READ_BYTES, len(data))
    if not unpacker.eof:
        raise DamagedMember("member cut short")
    return b"".join(parts), at - start - len(unpacker.unused_data)


def _before_damage(data: bytes, start: int) -> tuple[list[Found], int]:
    """Valid records that a damaged member gives before the error, and where that is.

    If a checksum fails though a lone record looks valid, the damage is in its header.
    """
    unpacker, parts, at, step, failed = zlib.decompressobj(GZIP), [], start, READ_BYTES, False
    while at < len(data):
        earlier = unpacker.copy()
        try:
            parts.append(unpacker.decompress(data[at : at + step]))
        except zlib.error:
            if step == 1:
                failed = True
                break
            # A failed call loses its output: repeat it byte by byte.
            unpacker, step = earlier, 1
            continue
        at += step
    found = list(salvage_plain(b"".join(parts)))
    valid = [f for f in found if f.problem is None]
    return ([] if failed and len(found) == 1 else valid), min(at, len(data))


def salvage(data: bytes) -> Iterator[Found]:
    """Every valid record of an archive, and every gap between them, in order.

    A damaged member's records come before the gap that its rest belongs to, and
    have its offset and the length up to the damage.
    """
    at, gap, problem, read = 0, None, "", 0
    known = {MEMBER: -1, VERSION: -1}

    def following(mark: bytes, after: int) -> int:
        """Where ``mark`` comes next, or the end; a place still ahead is not searched for again."""
        if known[mark] < after:
            place = data.find(mark, after)
            known[mark] = place if place >= 0 else len(data)
        return known[mark]

    while at < len(data):
        try:
            if data.startswith(MEMBER, at):
                content, length = _member(data, at)
                # Inside a member, offsets are those of the member itself.
                found = [Found(at, length, f.problem, f.headers, f.block) for f in salvage_plain(content)]
            else:
                one = _plain_record(data, at)
                found, length = [one], one.length
        except ValueError as e:
            gap, problem = (at, str(e)) if gap is None else (gap, problem)
            if isinstance(e, DamagedMember) and at >= read:
                rescued, end = _before_damage(data, at)
                yield from (Found(at, end - at, None, f.headers, f.block) for f in rescued)
                read = end if rescued else read
            # What was read from a member is not looked for again in its bytes.
            at = min(following(MEMBER, at + 1), following(VERSION, max(at + 1, read)))
            continue
        if gap is not None:
            yield Found(gap, at - gap, problem)
            gap = None
        yield from found
        at += length
    if gap is not None:
        yield Found(gap, len(data) - gap, problem)


def salvage_plain(data: bytes) -> Iterator[Found]:
    """``salvage`` for text that is not compressed, whatever bytes its payloads hold."""
    at, gap, problem = 0, None, ""
    while at < len(data):
        try:
            found = _plain_record(data, at)
        except ValueError as e:
            gap, problem = (at, str(e)) if gap is None else (gap, problem)
            at = data.find(VERSION, at + 1)
            at = at if at >= 0 else len(data)
            continue
        if gap is not None:
            yield Found(gap, at - gap, problem)
            gap = None
        yield found
        at += found.length
    if gap is not None:
        yield Found(gap, len(data) - gap, problem)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    records_per_file: int = 2000,
) -> None:
    """Write a record per page below ``path``, as gzip members that any WARC tool reads.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the smallest key is a response and the others are revisits of it; rows that
    repeat that key are responses too. A NULL payload is empty, a NULL URL left
    blank. Pages with a NULL key revisit, or are responses if no page has a key.
    """
    whole = pages.select(
        F.col(key).cast("long").alias("key"), F.col(url).cast("string").alias("url"), F.col(payload).cast("string").alias("payload")
    )

    def digests(payloads: pa.Array) -> pa.Array:
        return pa.array([sha1(data).digest() for data in encoded(payloads)], pa.binary())

    def records(keys: pa.Array, urls: pa.Array, payloads: pa.Array, firsts: pa.Array) -> pa.Array:
        rows = zip(keys.to_pylist(), urls.to_pylist(), encoded(payloads), firsts.to_pylist())
        return pa.array([record(k, u or "", data, first, date) for k, u, data, first in rows], pa.binary())

    whole = whole.withColumn("digest", F.arrow_udf(digests, "binary")("payload"))
    large = F.coalesce(F.octet_length("payload"), F.lit(0)) >= min_revisit_bytes
    firsts = whole.where(large).groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n"))
    joined = whole.join(firsts.where("n > 1").select("digest", "first"), "digest", "left")
    refers_to = F.when(~F.col("key").eqNullSafe(F.col("first")), F.col("first"))
    members = joined.select(F.arrow_udf(records, "binary")("key", "url", "payload", refers_to).cast("string").alias("value"))
    # The text writer puts a separator after each value: a member without content.
    writer = members.write.option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1"))
    writer.option("maxRecordsPerFile", records_per_file).text(path)


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """Records and gaps of all archives below ``path``, compressed or not.

    Returns ``file``, ``offset``, ``length``, ``problem`` (NULL for a record),
    ``record_id``, ``record_type``, ``refers_to``, ``target_uri``,
    ``payload_bytes`` and ``payload_digest``; with ``with_payload`` also ``payload``.
    Bytes and digest are of the payload as read, or, for a revisit, of the one it
    stands for. An archive is read whole by one task.
    """
    fields = [("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("problem", pa.string())]
    fields += [(name, pa.string()) for name in ("record_id", "record_type", "refers_to", "target_uri")]
    fields += [("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    fields += [("payload", pa.binary())] * with_payload

    def row(file: str, found: Found) -> dict:
        get, kind = found.headers.get, found.headers.get("warc-type")
        out = {"file": file, "offset": found.offset, "length": found.length, "problem": found.problem}
        if found.problem is not None:
            return out
        http, _, payload = found.block.partition(b"\r\n\r\n") if kind in ("response", "revisit") else (b"", b"", found.block)
        n_bytes, name = len(payload), digest(payload)
        if kind == "revisit":
            name = get("warc-payload-digest", "").rpartition(":")[2]
            lengths = [line.split(b":")[1] for line in http.lower().split(b"\r\n") if line.startswith(b"content-length:")]
            n_bytes = int(lengths[0]) if lengths else None
        return out | {
            "record_id": get("warc-record-id"), "record_type": kind, "refers_to": get("warc-refers-to"),
            "target_uri": get("warc-target-uri"), "payload_bytes": n_bytes, "payload_digest": name, "payload": payload,
        }

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                file, rows = batch.column(0)[i].as_py(), []
                for found in salvage(batch.column(1)[i].as_py()):
                    rows.append(row(file, found))
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))

    names = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, ", ".join(f"{name} {names[kind]}" for name, kind in fields))
