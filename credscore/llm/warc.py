"""Web pages as WARC archives in seekable Zstandard bundles.

Records are grouped into frames that decompress independently. Each bundle ends with a seek table in a
skippable frame, so that ordinary Zstandard tools read it as one stream, and a reader can jump to
any frame. Writing gives an index from record ids to the bundle, the frame and the offset within it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credscore.llm.storage import arrow_uri, shuffle_partitions

INDEX = "id bigint, bundle string, frame_at bigint, frame_bytes bigint, record_at bigint, record_bytes bigint"
RECORD = "id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
#: Uncompressed bytes of a frame, and compressed bytes of a bundle, at which the next begins.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20

# Magic numbers of the seekable format: a skippable frame, and the end of its seek table.
SKIPPABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit has no payload, but its length and digest."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    block = _HTTP if refers_to is not None else _HTTP + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else None,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Refers-To": None if refers_to is None else name(refers_to),
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of RECORD. The payload of a response is checked against its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda name: int(x) if (x := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    found = {"id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
             "refers_to": page("WARC-Refers-To"), "payload_bytes": int(fields["X-Payload-Length"]),
             "payload_digest": stated, "payload": None}
    if found["record_type"] == "response":
        payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        if digest(payload) != stated:
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged: its payload doesn't have the stated digest")
        found |= {"payload": payload, "payload_bytes": len(payload)}
    return found


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame of a bundle, for the frames' compressed and uncompressed sizes."""
    body = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def read_seek_table(file) -> list[tuple[int, int]]:
    """Offset and compressed size of each frame of an open bundle."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("no seek table at the end of the bundle")
    file.seek(size - 9 - 8 * count)
    sizes = [s for s, _ in struct.iter_unpack("<II", file.read(8 * count))]
    return [(sum_, s) for sum_, s in zip(_running(sizes), sizes)]


def _running(sizes: list[int]) -> Iterator[int]:
    at = 0
    for size in sizes:
        yield at
        at += size


class _Bundle:
    """A bundle being written under a temporary name; it gets its own name when it is whole."""

    def __init__(self, folder: str, name: str) -> None:
        self.store, root = fs.FileSystem.from_uri(folder)
        self.store.create_dir(root, recursive=True)
        self.name, self.path = name, f"{root}/{name}"
        self.partial = f"{root}/_{name}"
        self.file = self.store.open_output_stream(self.partial, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.at, self.buffer, self.records = 0, io.BytesIO(), []

    def add(self, page: int | None, record: bytes) -> Iterator[tuple]:
        self.records.append((page, self.buffer.tell(), len(record)))
        self.buffer.write(record)
        if self.buffer.tell() >= FRAME_BYTES:
            yield from self.end_frame()

    def end_frame(self) -> Iterator[tuple]:
        """Write the frame; gives the index rows of its records."""
        if not self.records:
            return
        data = self.buffer.getvalue()
        frame = zstandard.ZstdCompressor(level=3, write_checksum=True).compress(data)
        self.file.write(frame)
        for page, at, size in self.records:
            yield page, self.name, self.at, len(frame), at, size
        self.frames.append((len(frame), len(data)))
        self.at, self.buffer, self.records = self.at + len(frame), io.BytesIO(), []

    def close(self) -> Iterator[tuple]:
        yield from self.end_frame()
        self.file.write(seek_table(self.frames))
        self.file.close()
        self.store.move(self.partial, self.path)


def _indexed(rows: Iterable[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(c.split() for c in schema.split(", ")))
    kind = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kind[k]) for c, k in zip(columns, kinds)], list(names))


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    least_revisit_bytes: int = 0,
    date: str | None = None,
) -> DataFrame:
    """Write one record per page into bundles below ``folder``; the index of the records.

    Of pages with equal payloads of at least ``least_revisit_bytes``, that with the largest id is
    written in full and the others refer to it. A null payload is empty. Rows without an id are
    written in full, and so is each repeat of the row that the others refer to. The bundles are written when
    the index is; save it before using it twice. Each attempt of a task writes bundles of its own, and the index names
    those of the attempt that Spark kept.
    """
    folder = arrow_uri(pages.sparkSession, folder)
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    text = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"), text.alias("payload"))
    key = F.sha2(F.col("payload").cast("binary"), 256)
    first = rows.groupBy(key.alias("key")).agg(F.max("id").alias("response"), F.count("*").alias("copies")).where("copies > 1")
    revisit = (F.octet_length("payload") >= least_revisit_bytes) & (F.col("id") != F.col("response"))
    marked = rows.withColumn("key", key).join(first, "key", "left").select("id", "url", "payload", F.when(revisit, F.col("response")).alias("refers_to"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, bundle, made = TaskContext.get(), None, 0
        for batch in batches:
            index: list[tuple] = []
            for page, url, payload, refers_to in zip(*(c for c in batch.columns)):
                if bundle is None:
                    bundle, made = _Bundle(folder, f"{task.partitionId():06d}-{task.taskAttemptId()}-{made:04d}.warc.zst"), made + 1
                page = page.as_py()
                index += bundle.add(page, _record(page, url.as_py(), payload.as_py().encode(), refers_to.as_py(), date))
                if bundle.at >= BUNDLE_BYTES:
                    index += bundle.close()
                    bundle = None
            yield _indexed(index, INDEX)
        if bundle is not None:
            yield _indexed(bundle.close(), INDEX)

    return marked.mapInArrow(written, INDEX)


def read_archives(spark: SparkSession, folder: str, index: DataFrame) -> DataFrame:
    """The records of all bundles that ``index`` names, read frame by frame; columns of RECORD."""
    folder = arrow_uri(spark, folder)
    bundles = index.select("bundle").distinct()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_file(f"{root}/{name}") as file:
                    for at, size in read_seek_table(file):
                        file.seek(at)
                        data = zstandard.ZstdDecompressor().decompress(file.read(size))
                        yield _indexed((tuple(parse_record(r).values()) for r in _records(data)), RECORD)

    # Dealt anew, as Spark merges the partitions of distinct names by the size of the names, not of the
    # bundles; and by a hash, as it would leave out a step that deals by the name again.
    return bundles.repartition(shuffle_partitions(spark), F.xxhash64("bundle")).mapInArrow(read, RECORD)


def _records(data: bytes) -> Iterator[bytes]:
    """The records of a decompressed frame, by their stated lengths."""
    at = 0
    while at < len(data):
        head = data.index(b"\r\n\r\n", at) + 4
        length = int(data[at:head].rpartition(b"Content-Length: ")[2])
        yield data[at : head + length + 4]
        at = head + length + 4


def fetch_records(folder: str, index: DataFrame) -> DataFrame:
    """The records of some rows of the index, of which only the frames are read; columns of RECORD."""
    folder = arrow_uri(index.sparkSession, folder)

    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            found = []
            for r in batch.to_pylist():
                with store.open_input_file(f"{root}/{r['bundle']}") as file:
                    file.seek(r["frame_at"])
                    data = zstandard.ZstdDecompressor().decompress(file.read(r["frame_bytes"]))
                found.append(tuple(parse_record(data[r["record_at"] : r["record_at"] + r["record_bytes"]]).values()))
            yield _indexed(found, RECORD)

    return index.mapInArrow(fetched, RECORD)
