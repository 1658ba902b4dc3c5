"""Writes pages as WARC archives and reads archives back.

A payload that several pages share is stored once; the others become revisit
records.  Large records are split into segments.  Reading streams every archive
line by line, so its size does not matter, then brings the segments of a record
together by the identifier of its first one, orders them by segment number,
checks the total length and removes the chunk frames of the HTTP body.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ..plans.common import persist_table
from ..session import ship_self

END = "\r\n"
SEGMENT_BYTES = 32_768
CHUNK_BYTES = 8_192

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_RECORD = ("id string, kind string, uri string, digest string, refers_to string, origin string, segment int, "
           "total bigint, block binary")


def _chunked(payload: bytes, size: int) -> bytes:
    frames = [b"%x\r\n%s\r\n" % (len(part), part) for part in (payload[i:i + size] for i in range(0, len(payload), size))]
    return b"".join(frames) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The body without chunk frames, or None if the framing is broken."""
    parts, at = [], 0
    while True:
        stop = body.find(b"\r\n", at)
        try:
            size = int(body[at:stop].split(b";")[0], 16) if stop >= 0 else -1
        except ValueError:
            return None
        if size < 0:
            return None
        if not size:
            return b"".join(parts)
        part = body[stop + 2:stop + 2 + size]
        if len(part) < size or body[stop + 2 + size:stop + 4 + size] != b"\r\n":
            return None
        parts.append(part)
        at = stop + 4 + size


def record_id(key: str | None, digest: str) -> str:
    """Names a record by its page and payload, so equal rows name equal records."""
    return f"<urn:page:{quote(key, safe='') if key is not None else '-'}:{digest}>"


def page_of(identifier: str | None) -> str | None:
    """The page key inside a record identifier."""
    if not identifier or not identifier.startswith("<urn:page:"):
        return None
    key = identifier[len("<urn:page:"):].rsplit(":", 1)[0]
    return None if key == "-" else unquote(key)


def _records(date: str, segment: int, chunk: int):
    def record(headers: list[tuple[str, str]], block: bytes) -> bytes:
        lines = [("WARC-Date", date), *headers, ("Content-Length", str(len(block)))]
        return b"WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in lines).encode() + b"\r\n" + block

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                key, uri, payload, sha1, first = (column[row].as_py() for column in batch.columns)
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                name = record_id(key, digest)
                about = [("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response")]
                if uri is not None:
                    about.append(("WARC-Target-URI", quote(uri, safe="!#$%&'()*+,/:;=?@[]~")))
                if first is not None:
                    out = [record([("WARC-Type", "revisit"), ("WARC-Record-ID", name), ("WARC-Refers-To", record_id(first, digest)),
                                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), *about], _HTTP + b"\r\n")]
                else:
                    block = _HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + _chunked(payload, chunk)
                    parts = [block[i:i + segment] for i in range(0, len(block), segment)]
                    out = []
                    for number, part in enumerate(parts, 1):
                        place = [("WARC-Segment-Number", str(number))] if len(parts) > 1 else []
                        if number > 1:
                            place.append(("WARC-Segment-Origin-ID", name))
                            if number == len(parts):
                                place.append(("WARC-Segment-Total-Length", str(len(block))))
                            out.append(record([("WARC-Type", "continuation"), ("WARC-Record-ID", f"{name[:-1]}.{number}>"), *place], part))
                        else:
                            out.append(record([("WARC-Type", "response"), ("WARC-Record-ID", name), *about, *place], part))
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])
    return run


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, key: str = "page_id", uri: str = "url", payload: str = "html",
                   date: str = "2026-01-01T00:00:00Z", segment: int = SEGMENT_BYTES, chunk: int = CHUNK_BYTES) -> None:
    """Writes one record per row as gzip-compressed WARC files under ``path``, which must not exist.

    Of rows with equal payloads of at least ``least_bytes``, those with the largest key hold the payload and the
    others refer to it; rows without a key always refer if anything else has their payload.  A null payload is empty.
    """
    spark = pages.sparkSession
    ship_self(spark)
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).alias("key"), F.col(uri).cast("string").alias("uri"), body.alias("payload"), F.sha1(body).alias("sha1"))
    shared = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("sha1")
              .agg(F.max("key").alias("first"), F.count("*").alias("rows")).where("rows > 1 and first is not null").select("sha1", "first"))
    rows = rows.join(shared, "sha1", "left")
    refers = F.when(~F.col("key").eqNullSafe(F.col("first")), F.col("first").cast("string"))
    records = rows.select(F.col("key").cast("string").alias("key"), "uri", "payload", "sha1", refers.alias("first"))
    (records.mapInArrow(_records(date, segment, chunk), "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", END + END).option("compression", "gzip").text(path))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from the lines of whole archives, in order; lines end with CR LF, also inside blocks."""
    headers: dict[str, str] | None = None
    block: list[bytes] | None = None
    size = have = 0
    for batch in batches:
        rows = []
        for cell in batch.column(0):
            line = cell.as_py()
            if headers is None:
                headers = {} if line.startswith(b"WARC/") else None
                continue
            if block is None:
                if line:
                    name, _colon, value = line.decode("utf-8", "replace").partition(":")
                    headers[name.strip().lower()] = value.strip()
                else:  # the block begins with the next line
                    size, have, block = int(headers.get("content-length", 0)), -len(END), []
                continue
            block.append(line)
            have += len(END) + len(line)
            if have >= size:
                digest = headers.get("warc-payload-digest", "")
                number = headers.get("warc-segment-number")
                total = headers.get("warc-segment-total-length")
                rows.append({
                    "id": headers.get("warc-record-id"), "kind": headers.get("warc-type"),
                    "uri": unquote(headers["warc-target-uri"]) if "warc-target-uri" in headers else None,
                    "digest": digest.partition(":")[2] or None, "refers_to": headers.get("warc-refers-to"),
                    "origin": headers.get("warc-segment-origin-id") or headers.get("warc-record-id"),
                    "segment": int(number) if number else None, "total": int(total) if total else None,
                    "block": END.encode().join(block)[:size]})
                headers = block = None
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)


_SCHEMA = pa.schema([("id", pa.string()), ("kind", pa.string()), ("uri", pa.string()), ("digest", pa.string()), ("refers_to", pa.string()),
                     ("origin", pa.string()), ("segment", pa.int32()), ("total", pa.int64()), ("block", pa.binary())])


@F.arrow_udf(BinaryType())
def _payload(blocks: pa.Array, totals: pa.Array) -> pa.Array:
    """HTTP bodies of records given as ordered segments; null if segments are missing or frames are broken."""
    result = []
    for segments, total in zip(blocks, totals, strict=True):
        parts = segments.as_py()
        block = b"".join(part["block"] for part in parts)
        whole = [part["segment"] for part in parts] == list(range(1, len(parts) + 1)) and total.as_py() in (None, len(block))
        head, _gap, body = block.partition(b"\r\n\r\n")
        result.append((unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body) if whole else None)
    return pa.array(result, pa.binary())


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``id``, ``kind``, ``uri``, ``digest``, ``refers_to`` and ``payload`` of every record in gzip-compressed WARC files.

    ``payload`` is null for revisits and for records whose segments are not complete.  A record archived
    twice under one identifier comes back twice.
    """
    ship_self(spark)
    lines = spark.read.option("lineSep", END).text(path).select(F.col("value").cast("binary"))
    records = persist_table(spark, lines.mapInArrow(_parse, _RECORD), "records")
    first = records.where("kind != 'continuation'")
    parts = F.sort_array(F.collect_set(F.struct("segment", "block")))
    joined = records.where("segment is not null").groupBy("origin").agg(parts.alias("blocks"), F.coalesce(F.max("total"), F.lit(-1)).alias("total"))
    split = first.where("segment is not null").drop("total", "segment", "block").join(joined, "origin")
    single = first.where("segment is null").drop("segment").withColumns({
        "blocks": F.array(F.struct(F.lit(1).alias("segment"), F.col("block"))), "total": F.lit(None).cast("bigint")}).drop("block")
    both = single.unionByName(split).withColumn("payload", F.when(F.col("kind") != "revisit", _payload("blocks", "total")))
    return both.select("id", "kind", "uri", "digest", "refers_to", "payload")


def payload_digest(payload: bytes | None) -> str | None:
    """Upper-case base32 of the SHA-1, as archives name payloads."""
    return None if payload is None else base64.b32encode(hashlib.sha1(payload).digest()).decode()
