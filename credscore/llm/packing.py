"""Packing tokenized documents into training sequences with a bounded number of open windows.

Each partition of documents keeps at most ``open_windows`` unfinished sequences. A document fills
whole sequences while it can; its rest goes to the open window that it fills best. If it fits none
and no more may be opened, the fullest is closed; if more than ``slack`` tokens of it are free, the
document is cut to fill them first. The windows still open at the end of the partitions are
few, and are merged into one row of tokens that is cut into sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from credscore.llm.memory import thrifty
from credscore.llm.storage import saved
from credscore.llm.token_files import crc32_of
from credscore.llm.tokens import encoder

#: (document, ids before the piece, ids of the piece, ids of the document)
Piece = tuple[int, int, np.ndarray, int]
PIECE = "id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
#: Rows given back to Spark at once.
ROWS = 20_000


def packed(docs: Iterator[tuple[int, np.ndarray]], length: int, open_windows: int, slack: int) -> Iterator[tuple[bool, list[Piece]]]:
    """Sequences as lists of pieces, each with whether it is finished; unfinished ones come last."""
    windows: list[tuple[int, list[Piece]]] = []  # free ids, pieces
    for doc, ids in docs:
        at, total = 0, len(ids)
        while total - at >= length:
            yield True, [(doc, at, ids[at : at + length], total)]
            at += length
        while at < total:
            rest = total - at
            best = min((i for i, (free, _) in enumerate(windows) if free >= rest), key=lambda i: windows[i][0], default=None)
            if best is None and len(windows) < open_windows:
                windows.append((length, []))
                best = len(windows) - 1
            if best is None:
                best = min(range(len(windows)), key=lambda i: windows[i][0])
                if windows[best][0] <= slack:
                    yield True, windows.pop(best)[1]
                    continue
            free, pieces = windows[best]
            part = ids[at : at + free]
            pieces.append((doc, at, part, total))
            at += len(part)
            if free == len(part):
                yield True, windows.pop(best)[1]
            else:
                windows[best] = (free - len(part), pieces)
    for _, pieces in windows:
        yield False, pieces


def _rows(sequences: Iterator[tuple[int, int, bool, list[Piece]]]) -> Iterator[pa.RecordBatch]:
    """Rows of PIECE, and the ids of pieces in unfinished sequences. Takes (id, offset, finished, pieces)."""
    columns: list[list] = [[] for _ in range(8)]
    names = [c.split()[0] for c in PIECE.split(", ")] + ["ids"]
    batch = lambda: pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:7]), pa.array(columns[7], pa.binary())], names)
    for number, offset, finished, pieces in sequences:
        for doc, start, ids, total in pieces:
            row = (doc, start, len(ids), crc32_of(ids), total, number, offset, None if finished else ids.astype("<i4").tobytes())
            for column, value in zip(columns, row):
                column.append(value)
            offset += len(ids)
        if len(columns[0]) >= ROWS:
            yield batch()
            columns = [[] for _ in columns]
    yield batch()


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 2048,
    open_windows: int = 32,
    slack: int = 16,
) -> DataFrame:
    """One row per piece of a document: id, start (the document's ids before it), length, ids_crc32,
    doc_tokens, sequence_id and offset (in its sequence).

    Every document is closed by ``end_id``; a null or empty text is that id alone. ``tokenizer`` is a
    tokenizer file that every executor can open. At most ``open_windows`` sequences a partition are
    merged at the end. Repeated documents are packed as often as they occur.
    """

    @thrifty
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], dtype=np.int32)

        def encoded() -> Iterator[tuple[int, np.ndarray]]:
            for batch in batches:
                texts = ((t.as_py() or "") for t in batch.column(1))
                for doc, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer).encode(texts)):
                    yield doc, np.append(ids, end)

        first = TaskContext.get().partitionId() + 1 << 32
        sequences = packed(encoded(), length, open_windows, slack)
        yield from _rows((first + i, 0, done, pieces) for i, (done, pieces) in enumerate(sequences))

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    pieces = saved(texts.mapInArrow(local, PIECE + ", ids binary"), "pieces")
    names = [c.split()[0] for c in PIECE.split(", ")]
    finished = pieces.where("ids is null").select(*names)
    return finished.union(_merged(pieces.where("ids is not null"), length).select(*names))


def _merged(pieces: DataFrame, length: int) -> DataFrame:
    """The pieces of unfinished sequences laid end to end and cut into sequences, numbered from 0."""
    windows = pieces.groupBy("sequence_id").agg(F.sum("length").alias("used"))  # few for each partition
    before = F.sum("used").over(W.orderBy("sequence_id").rowsBetween(W.unboundedPreceding, -1))
    windows = windows.select("sequence_id", F.coalesce(before, F.lit(0)).alias("before"))

    @thrifty
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple[int, int, bool, list[Piece]]]:
            for batch in batches:
                for r in batch.to_pylist():
                    ids, begin, at = np.frombuffer(r["ids"], dtype="<i4"), 0, r["before"] + r["offset"]
                    while begin < len(ids):
                        part = ids[begin : begin + length - at % length]
                        yield at // length, at % length, True, [(r["id"], r["start"] + begin, part, r["doc_tokens"])]
                        begin, at = begin + len(part), at + len(part)

        yield from _rows(parts())

    return pieces.join(windows, "sequence_id").mapInArrow(cut, PIECE + ", ids binary")
