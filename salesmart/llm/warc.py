"""Write web pages as WARC archives and read archives back, with segmented records put together again.

A record longer than a segment is stored in pieces: the first keeps its type, the
others are continuation records that name the first one's identifier and their
number, and the last one states the total length.  Reading groups the pieces by
that identifier, orders them by number, checks the length and decodes chunked
transfer framing.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import materialize

SEGMENT_BYTES = 64 << 10
CHUNK_BYTES = 16 << 10
#: Bounds the size of a file, which one task reads whole.
RECORDS_PER_FILE = 2_000
_BATCH_BYTES = 8 << 20
_BREAK = b"\r\n\r\n"
_PROFILE = b"http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PARSED = ("record_id string, type string, uri string, refers_to string, digest string, origin string, number int, total long, block binary")
_DECODED = "record_id string, record_type string, uri string, refers_to string, payload_bytes long, payload_digest string, valid boolean, payload binary"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(body: bytes) -> bytes:
    """Frame a body in chunks, as servers send a page of unknown length."""
    parts = [body[k:k + CHUNK_BYTES] for k in range(0, len(body), CHUNK_BYTES)]
    return b"".join([*(b"%x\r\n%b\r\n" % (len(p), p) for p in parts), b"0\r\n\r\n"])


def unchunked(framed: bytes) -> bytes:
    """Body of a chunked message.  Raises ValueError if the framing is broken or incomplete."""
    parts, at = [], 0
    while True:
        end = framed.index(b"\r\n", at)
        size = int(framed[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        parts.append(framed[end + 2:end + 2 + size])
        at = end + 2 + size
        if len(parts[-1]) != size or framed[at:at + 2] != b"\r\n":
            raise ValueError("broken chunk")
        at += 2


def _record(fields: list[tuple[bytes, bytes]], block: bytes) -> bytes:
    head = b"".join(b"%b: %b\r\n" % f for f in [*fields, (b"Content-Length", b"%d" % len(block))])
    return b"WARC/1.1\r\n" + head + b"\r\n" + block


def page_records(name: str, uri: str | None, payload: bytes, refers_to: str | None, segment_bytes: int = SEGMENT_BYTES) -> list[bytes]:
    """Records of one page: a revisit without body if it repeats another page, else a response in as many segments as it needs."""
    own_id = b"<%b>" % name.encode()
    fields = [(b"WARC-Type", b"response" if refers_to is None else b"revisit"), (b"WARC-Record-ID", own_id), (b"WARC-Date", b"1970-01-01T00:00:00Z"),
              # A line break in an address would end the header.
              (b"WARC-Target-URI", re.sub(rb"[\x00-\x20\x7f]", lambda m: b"%%%02X" % m[0][0], (uri or "").encode())),
              (b"WARC-Payload-Digest", b"sha1:" + payload_digest(payload).encode()), (b"Content-Type", b"application/http; msgtype=response")]
    status = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        fields += [(b"WARC-Refers-To", b"<%b>" % refers_to.encode()), (b"WARC-Profile", _PROFILE)]
        return [_record(fields, status + b"Content-Length: %d\r\n\r\n" % len(payload))]
    block = status + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= segment_bytes:
        return [_record(fields, block)]
    pieces = [block[k:k + segment_bytes] for k in range(0, len(block), segment_bytes)]
    records = [_record([*fields, (b"WARC-Segment-Number", b"1")], pieces[0])]
    for number, piece in enumerate(pieces[1:], 2):
        own = [(b"WARC-Type", b"continuation"), (b"WARC-Record-ID", b"<%b:%d>" % (name.encode(), number)), (b"WARC-Date", b"1970-01-01T00:00:00Z"),
               (b"WARC-Segment-Origin-ID", own_id), (b"WARC-Segment-Number", b"%d" % number)]
        if number == len(pieces):
            own.append((b"WARC-Segment-Total-Length", b"%d" % len(block)))
        records.append(_record(own, piece))
    return records


def parse_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (fields with lower-case names, block) of every record of an unpacked archive, one at a time."""
    while line := archive.readline():
        if line.startswith(b"WARC/"):
            fields = {}
            while (line := archive.readline()).strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.strip().lower()] = value.strip()
            yield fields, archive.read(int(fields["content-length"]))


def _unpacked(content: pa.BinaryScalar) -> BinaryIO:
    """The bytes of a plain or gzipped file as a stream."""
    data = pa.BufferReader(content.as_buffer())
    packed = data.read(2) == b"\x1f\x8b"
    data.seek(0)
    return gzip.GzipFile(fileobj=data) if packed else io.BufferedReader(data)


def _write(segment_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for name, uri, html, other in zip(*(batch.column(k) for k in range(4))):
                held += page_records(name.as_py(), uri.as_py(), (html.as_py() or "").encode(), other.as_py(), segment_bytes)
                size += len(held[-1])
                if size > _BATCH_BYTES:
                    yield pa.record_batch([pa.array(held, pa.binary())], names=["record"])
                    held, size = [], 0
            yield pa.record_batch([pa.array(held, pa.binary())], names=["record"])

    return run


def _named(pages: DataFrame) -> DataFrame:
    """Add `name`, which no other row has: the key, followed by a number of the row's own if the key is null or repeated."""
    name = F.concat(F.lit("urn:page:"), F.coalesce(F.col("key").cast("string"), F.lit("")))
    unclear = pages.groupBy("key").agg(F.count(F.lit(1)).alias("times")).filter("times > 1 or key is null").select(F.struct("key").alias("_unclear"))
    if unclear.isEmpty():
        return pages.withColumn("name", name)
    marked = pages.join(unclear, F.col("key").eqNullSafe(F.col("_unclear.key")), "left").withColumn("_row", F.monotonically_increasing_id())
    own = F.when(F.col("_unclear").isNotNull(), F.concat(F.lit("."), F.col("_row").cast("string"))).otherwise("")
    # Stored, so that every reader sees the same numbers.
    return materialize(marked.withColumn("name", F.concat(name, own)).drop("_unclear", "_row"), "named-pages")


def write_pages(pages: DataFrame, path: str, key: str = "page_id", uri: str = "url", html: str = "html", least_revisit_bytes: int = 0,
                segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one record per page to gzipped WARC files in the new folder `path`.

    Of pages with equal payloads of at least `least_revisit_bytes` bytes the one
    with the greatest key is a response and the others revisit it.  Keys are
    integers; rows with a null or repeated key get a record each.  A null page has
    an empty payload.
    """
    own = (_named(pages.select(F.col(key).cast("long").alias("key"), F.col(uri).cast("string").alias("uri"), F.col(html).alias("html")))
           .withColumn("digest", F.sha1(F.coalesce("html", F.lit("")))).withColumn("size", F.coalesce(F.octet_length("html"), F.lit(0))))
    # Stored first, so that Spark knows its size and need not shuffle and sort the pages if few repeat.
    kept = (own.filter(F.col("size") >= least_revisit_bytes).groupBy("digest").agg(F.max(F.struct("key", "name")).alias("first"), F.count(F.lit(1)).alias("times"))
            .filter("times > 1").select("digest", F.col("first.name").alias("first")))
    kept = materialize(kept, "repeated-pages")
    refers_to = F.when((F.col("first") != F.col("name")) & (F.col("size") >= least_revisit_bytes), F.col("first"))
    records = own.join(kept, "digest", "left").select("name", "uri", "html", refers_to.alias("refers_to")).mapInArrow(_write(segment_bytes), "record binary")
    # The text writer stores bytes as they are; its line end closes each record.
    (records.select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to", "warc-payload-digest", "warc-segment-origin-id")
    schema = pa.schema([*((n, pa.string()) for n in ("record_id", "type", "uri", "refers_to", "digest", "origin")), ("number", pa.int32()), ("total", pa.int64()), ("block", pa.binary())])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    for batch in batches:
        for content in batch.column(0):
            held, size = [], 0
            for fields, block in parse_records(_unpacked(content)):
                number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
                held.append((*(fields.get(n) for n in names), number and int(number), total and int(total), block))
                size += len(block)
                if size > _BATCH_BYTES:
                    yield batch_of(held)
                    held, size = [], 0
            if held:
                yield batch_of(held)


def decode_response(kind: str, digest: str | None, block: bytes, whole: bool = True) -> tuple[int, str, bool, bytes]:
    """Length and digest of the full payload, whether the record is sound, and the payload it holds.

    A revisit holds no payload; its length and digest are those that it states.
    """
    head, _, body = block.partition(_BREAK)
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
    stated = (digest or "").removeprefix("sha1:")
    if kind == "revisit":
        return int(fields.get(b"content-length", 0)), stated, whole, b""
    if fields.get(b"transfer-encoding", b"").lower() == b"chunked":
        try:
            body = unchunked(body)
        except ValueError:
            whole = False
    own = payload_digest(body)
    return len(body), own, whole and stated in ("", own), body


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        decoded = [decode_response(k.as_py(), d.as_py(), b.as_py(), w.as_py()) for k, d, b, w in zip(*(batch.column(n) for n in ("type", "digest", "block", "whole")))]
        size, digest, valid, payload = list(zip(*decoded)) or [()] * 4
        yield pa.record_batch([*(batch.column(n) for n in ("record_id", "type", "uri", "refers_to")), pa.array(size, pa.int64()), pa.array(digest, pa.string()),
                               pa.array(valid, pa.bool_()), pa.array(payload, pa.binary())],
                              names=["record_id", "record_type", "uri", "refers_to", "payload_bytes", "payload_digest", "valid", "payload"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read every response and revisit of the WARC files under `path`, plain or gzipped.

    Returns one row per logical record: record_id, record_type, uri, refers_to,
    payload_bytes, payload_digest, valid, payload.  `valid` is false if segments are
    missing, the total length differs, the framing is broken or the digest differs.
    """
    parsed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content").mapInArrow(_parse, _PARSED)
    parsed = parsed.filter(F.col("type").isin("response", "revisit", "continuation"))
    fields = ["record_id", "type", "uri", "refers_to", "digest", "block"]
    single = parsed.filter("number is null").select(*fields, F.lit(True).alias("whole"))
    first = F.col("number") == 1
    pieces = F.sort_array(F.collect_list(F.struct("number", "block")))
    joined = (parsed.filter("number is not null").groupBy(F.coalesce("origin", "record_id").alias("record_id"))
              .agg(*(F.max(F.when(first, F.col(n))).alias(n) for n in ("type", "uri", "refers_to", "digest")), F.max("total").alias("total"),
                   F.max("number").alias("last"), pieces.alias("pieces"))
              # Joined in one go: adding piece by piece would copy a long page once for each of them. Casts keep all bytes.
              .withColumn("block", F.array_join(F.transform("pieces", lambda piece: piece["block"].cast("string")), "").cast("binary"))
              .filter("type is not null")
              .select(*fields, F.coalesce((F.octet_length("block") == F.col("total")) & (F.size("pieces") == F.col("last")), F.lit(False)).alias("whole")))
    return single.unionByName(joined).mapInArrow(_decode, _DECODED)
