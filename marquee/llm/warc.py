"""WARC archives written and read as a table of chunks.

Writing: every row becomes a record in gzip-compressed WARC 1.1 files, one
file per task. Of rows with equal payloads the one with the largest id is
stored as a response; the others become revisit records that refer to it and
carry no payload. A payload longer than a segment is split over continuation
records. Reading: each file streams through one task as rows of record id and
chunk number, carrying the size and SHA-1 digest of the payload up to there.
At no point after the row itself is a whole record put together in memory.

A null payload is an empty one. Rows that repeat id and payload of a response
are responses as well. A null id never is the one referred to unless no row
with that payload has an id.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ID = "<urn:record:{}>"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
BATCH_BYTES = 8 << 20
CHUNK_SCHEMA = (
    "record_id long, record_type string, refers_to long, chunk_no int, data binary, "
    "payload_bytes long, payload_digest string, last boolean"
)


def _record(kind: str, headers: dict[str, object], block: bytes) -> bytes:
    lines = {"WARC-Type": kind, **{k: v for k, v in headers.items() if v is not None}, "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r"  # the writer ends each row with the last line feed


def _records(row: dict, date: str, segment: int) -> Iterator[bytes]:
    """The WARC records of one row: a revisit, or a response with its continuations."""
    name, payload = ID.format(row["id"]), row["payload"]
    about = {
        "WARC-Record-ID": name, "WARC-Date": date, "WARC-Target-URI": row["uri"],
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["sha1"])).decode(),
    }
    if row["keeper"] is not None and row["keeper"] != row["id"]:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record("revisit", about | {"WARC-Refers-To": ID.format(row["keeper"]), "WARC-Profile": profile}, b"")
        return
    about["Content-Type"] = "application/http;msgtype=response"
    if len(payload) <= segment:
        yield _record("response", about, HTTP + payload)
        return
    view, pieces = memoryview(payload), range(0, len(payload), segment)
    yield _record("response", about | {"WARC-Segment-Number": 1}, HTTP + bytes(view[:segment]))
    for number, start in enumerate(pieces[1:], 2):
        total = len(HTTP) + len(payload) if start == pieces[-1] else None
        yield _record("continuation", {
            "WARC-Record-ID": ID.format(f"{row['id']}:{number}"), "WARC-Date": date, "WARC-Segment-Origin-ID": name,
            "WARC-Segment-Number": number, "WARC-Segment-Total-Length": total,
        }, bytes(view[start : start + segment]))


def write_archives(
    pages: DataFrame, path: str, record_id: str = "page_id", uri: str = "url", payload: str = "html",
    segment_bytes: int = 1 << 20, date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write a WARC record for every row of ``pages`` into the new folder ``path``."""
    rows = pages.select(
        F.col(record_id).cast("long").alias("id"), F.regexp_replace(F.col(uri), r"\s", "%20").alias("uri"),
        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("sha1", F.sha1("payload"))
    repeated = rows.groupBy("sha1").agg(F.max("id").alias("keeper"), F.count(F.lit(1)).alias("n")).filter("n > 1")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                for record in _records(batch.slice(i, 1).to_pylist()[0], date, segment_bytes):
                    held.append(record)
                    size += len(record)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["record"])
                        held, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["record"])

    records = rows.join(repeated.drop("n"), "sha1", "left").mapInArrow(write, "record binary")
    records.select(F.col("record").cast("string")).write.text(path, compression="gzip", lineSep="\n")


class _Reader:
    """Takes an archive line by line and yields a chunk row whenever enough payload has come or a record ends."""

    def __init__(self, chunk_bytes: int, with_data: bool) -> None:
        self.chunk_bytes, self.with_data = chunk_bytes, with_data
        self.state, self.headers, self.left = "between", {}, 0

    def _begin(self) -> None:
        """After a record's headers: a continuation goes on with the payload that its origin began."""
        self.left = int(self.headers["content-length"])
        self.segmented = "warc-segment-number" in self.headers
        if self.headers["warc-type"] == "continuation":
            self.state = "payload"
            return
        self.record, self.kind = self.headers["warc-record-id"], self.headers["warc-type"]
        self.refers_to = self.headers.get("warc-refers-to")
        self.digest, self.size, self.number, self.held, self.held_bytes = hashlib.sha1(), 0, 0, [], 0
        self.state = "http" if self.kind == "response" else "payload"

    @staticmethod
    def _id(name: str | None) -> int | None:
        value = name[len("<urn:record:") : -1] if name else "None"
        return None if value == "None" else int(value)

    def _chunk(self, last: bool) -> tuple:
        if self.kind == "revisit":
            digest = self.headers["warc-payload-digest"].removeprefix("sha1:")
        else:
            digest = base64.b32encode(self.digest.digest()).decode()
        data = b"".join(self.held) if self.with_data else None
        row = (self._id(self.record), self.kind, self._id(self.refers_to), self.number, data, self.size, digest, last)
        self.number, self.held, self.held_bytes = self.number + 1, [], 0
        return row

    def feed(self, line: bytes) -> Iterator[tuple]:
        if self.state == "between":
            if line.startswith(b"WARC/"):
                self.state, self.headers = "headers", {}
            return
        if self.state == "headers":
            if line != b"\r\n":
                name, _, value = line.decode().partition(":")
                self.headers[name.lower()] = value.strip()
                return
            self._begin()
            if self.left:
                return
            line = b""
        elif self.state == "http":
            self.left -= len(line)
            if line != b"\r\n":
                return
            self.state, line = "payload", b""
        part = line[: self.left]
        self.left -= len(part)
        self.digest.update(part)
        self.size += len(part)
        self.held_bytes += len(part)
        if self.with_data:
            self.held.append(part)
        if not self.left:
            self.state = "between"
            if not self.segmented or "warc-segment-total-length" in self.headers:
                yield self._chunk(last=True)
                return
        if self.held_bytes >= self.chunk_bytes:
            yield self._chunk(last=False)


def read_chunks(spark: SparkSession, path: str, chunk_bytes: int = 1 << 20, with_data: bool = True) -> DataFrame:
    """The chunk table of the archives in ``path``; a record's last chunk has its full size and digest.

    Gzip files aren't split, so a file's lines come to one task in order. A
    revisit is one chunk without data that repeats the digest it was stored with.
    """
    names = [c.split()[0] for c in CHUNK_SCHEMA.split(", ")]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
    schema = pa.schema(list(zip(names, types, strict=True)))

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], schema=schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, held, size = _Reader(chunk_bytes, with_data), [], 0
        for batch in batches:
            for line in batch.column(0):
                for row in reader.feed(line.as_py() + b"\n"):
                    held.append(row)
                    size += len(row[4] or b"") + 100
                if size > BATCH_BYTES:
                    yield batch_of(held)
                    held, size = [], 0
        yield batch_of(held)

    lines = spark.read.text(path, lineSep="\n").select(F.col("value").cast("binary").alias("line"))
    return lines.mapInArrow(read, CHUNK_SCHEMA)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived record: id, payload size and digest, type, and what a revisit refers to.

    A revisit takes its payload's size from the response it refers to.
    """
    records = read_chunks(spark, path, with_data=False).filter("last").drop("data", "chunk_no", "last")
    sizes = (
        records.filter("record_type = 'response'")
        .groupBy(F.col("record_id").alias("refers_to"), "payload_digest").agg(F.max("payload_bytes").alias("_bytes"))
    )
    found = records.join(sizes, ["refers_to", "payload_digest"], "left")
    return found.select(
        "record_id", F.coalesce("_bytes", "payload_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )
