"""Fingerprints under which texts of small edit distance agree in most places.

A random walk reads a text from left to right and writes a longer string: at each step it writes the
character under it and, by a random bit that depends on the step and the character, stays or moves
on. All texts share the random bits, so that after an edit two walks soon meet again: a small edit
distance becomes a small Hamming distance. A text has one walk from its start to its end, so that an edit
disturbs it only once; many texts are walked side by side.

The fingerprint samples ``SLOTS`` steps of the written string. Which steps depends only on the text's
length, and changes little with it. Bands of sampled places propose pairs of texts, which are then
compared over all places.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from credscore.llm.links import components, forest_links
from credscore.llm.storage import saved, shuffle_partitions

SLOTS = 128
#: Steps after which the random bits repeat, a power of two.
CYCLE = 4096
#: Steps that a walk takes for a character on average.
PACE = 2
#: Characters fingerprinted at once.
CHARS = 2_000_000
_SEED = 20


@lru_cache(maxsize=1)
def _randomness() -> tuple[np.ndarray, np.ndarray]:
    """Steps that the walk stays on a character, by its class and the step; sampled steps by length.

    A slot's samples are the records of a random sequence: the sample for a text of n steps is the place
    of the sequence's smallest value so far. It is spread evenly over the n steps, and a longer text
    keeps it with probability n / its steps.
    """
    random = np.random.default_rng(_SEED)
    moves = np.tile(random.random((256, CYCLE)) < 1 / PACE, 2)
    stay = np.ones(moves.shape, dtype=np.int32)
    for j in range(2 * CYCLE - 2, -1, -1):
        stay[:, j] = np.where(moves[:, j], 1, stay[:, j + 1] + 1)
    stay = np.ascontiguousarray(stay[:, :CYCLE])
    records = np.ones((SLOTS, 100))
    for i in range(1, records.shape[1]):
        records[:, i] = np.minimum(np.floor(records[:, i - 1] / (1 - random.random(SLOTS))) + 1, 2.0**60)
    return stay, records.astype(np.int64) - 1


def fingerprints(texts: list[str]) -> np.ndarray:
    """A row of SLOTS bytes for each text; an empty text has zeros."""
    stay, records = _randomness()
    out = np.zeros((len(texts), SLOTS), dtype=np.uint8)
    full = np.array(sorted((i for i, t in enumerate(texts) if t), key=lambda i: -len(texts[i])), dtype=np.int64)
    if not len(full):
        return out
    lengths = np.array([len(texts[i]) for i in full])
    # two characters apart, so that no text sees the next
    codes = np.frombuffer("".join(texts[i] + "\0\0" for i in full).encode("utf-32-le"), dtype="<u4")
    begins = np.cumsum(lengths + 2) - lengths - 2
    # the first characters of all texts, then the second ones, and so on; longer texts come first
    walking = len(full) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
    columns = np.cumsum(walking) - walking
    classes = (codes * np.uint32(2654435761) >> np.uint32(24)).astype(np.uint8)
    turned = np.empty(lengths.sum(), dtype=np.int32)
    for row, (begin, n) in enumerate(zip(begins.tolist(), lengths.tolist())):
        turned[columns[:n] + row] = classes[begin : begin + n]
    turned *= CYCLE
    reached = np.empty_like(turned)  # the step at which a walk comes to each character
    stay, at = stay.ravel(), np.zeros(len(full), dtype=np.int32)
    for begin, n in zip(columns.tolist(), walking.tolist()):
        at = at[:n]
        reached[begin : begin + n] = at
        at = at + stay[turned[begin : begin + n] + (at & CYCLE - 1)]
    step = np.stack([records[np.arange(SLOTS), (records < PACE * n).sum(axis=1) - 1] for n in lengths])
    rows = np.arange(len(full))[:, None]
    low, high = np.zeros_like(step), np.repeat(lengths[:, None], SLOTS, axis=1)
    while (high - low > 1).any():  # the last character that the walk had come to by this step
        middle = low + high >> 1
        come = reached[columns[middle] + rows] <= step
        low, high = np.where(come, middle, low), np.where(come, high, np.maximum(middle, low + 1))
    # what is written is the character with the two after it
    place = begins[:, None] + low
    written = codes[place] * np.uint32(2246822519) ^ codes[place + 1] * np.uint32(3266489917) ^ codes[place + 2] * np.uint32(668265263)
    out[full] = (written ^ written >> np.uint32(15)) * np.uint32(2654435761) >> np.uint32(24)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of places in which fingerprints agree."""
    return (a == b).mean(axis=-1)


ROW = (
    "id bigint, n_chars bigint, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
    "near_edited double, near_next double"
)


def _compared(rows: list[tuple[int, str]], following: list[str]) -> Iterator[tuple]:
    """ROW for texts, edited by putting the next text's beginning in place of their second half."""
    texts = [t for _, t in rows]
    edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, following)]
    # each text is mostly the one that follows the text before it
    shared = texts[1:] == following[:-1]
    # all in one call, as its time depends mostly on the longest text
    found = fingerprints([*edited, *texts, *(following[-1:] if shared else following)])
    new, own, after = found[: len(texts)], found[len(texts) : 2 * len(texts)], found[-len(texts) :]
    for (i, t), e, a, b, near, far in zip(rows, edited, own, new, likeness(own, new).tolist(), likeness(own, after).tolist()):
        yield i, len(t), hashlib.sha256(e.encode()).digest(), a.tobytes(), b.tobytes(), near, far


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary(), "double": pa.float64(), "int": pa.int32(), "boolean": pa.bool_()}
    names, types = zip(*(c.split() for c in schema.split(", ")))
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], list(names))


def with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's fingerprint, and how near it is to an edited text and to the next document.

    The next document is the one before in order of id; after the last comes the first. The edited text has
    the next one's beginning in place of its second half. A null text is empty. Documents without an
    id come last; repeated ones follow each other in the order of their texts.
    """
    ends = ROW + ", part int, first boolean, text string"
    nothing = (None,) * 6

    def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All rows but the last are finished here; the texts at both ends of the partition go along."""
        part, rows, chars, begun = TaskContext.get().partitionId(), [], 0, False
        for batch in batches:
            for i, text in zip(*batch.columns):
                rows.append((i.as_py(), text.as_py()))
                chars += len(rows[-1][1])
                if not begun:
                    yield _batch([(rows[0][0], *nothing, part, True, rows[0][1])], ends)
                    begun = True
                if chars > CHARS and len(rows) > 1:
                    yield _batch([(*r, part, None, None) for r in _compared(rows[:-1], [t for _, t in rows[1:]])], ends)
                    rows, chars = rows[-1:], len(rows[-1][1])
        if len(rows) > 1:
            yield _batch([(*r, part, None, None) for r in _compared(rows[:-1], [t for _, t in rows[1:]])], ends)
        if rows:
            yield _batch([(rows[-1][0], *nothing, part, False, rows[-1][1])], ends)

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    order = [F.desc("id"), F.col("text")]
    dealt = texts.repartitionByRange(shuffle_partitions(docs.sparkSession), F.desc("id")).sortWithinPartitions(*order)
    done = saved(dealt.mapInArrow(streamed, ends), "fingerprints")
    names = [c.split()[0] for c in ROW.split(", ")]

    # two texts for each partition
    firsts = done.where("first").select("part", F.col("text").alias("next_text"))
    numbered = lambda df: df.withColumn("place", F.row_number().over(W.orderBy("part")))
    partitions = F.broadcast(firsts.agg(F.count("*").alias("partitions")))
    lasts = numbered(done.where("not first").select("id", "part", "text")).join(partitions)
    lasts = lasts.withColumn("place", F.col("place") % F.col("partitions") + 1)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text, following in zip(*(c.to_pylist() for c in batch.columns)):
                yield _batch(list(_compared([(i, text)], [following])), ROW)

    closed = lasts.join(numbered(firsts).select("place", "next_text"), "place").select("id", "text", "next_text").mapInArrow(joined, ROW)
    return done.where("first is null").select(*names).union(closed)


def _near_pairs(values: np.ndarray, sizes: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs within a group that agree in at least the given share of places."""
    if not len(values):
        return
    prints = np.frombuffer(b"".join(values), dtype=np.uint8).reshape(len(values), -1)
    left_over = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(values))
    for shift in range(1, int(sizes[0])):
        at = np.flatnonzero(left_over > shift)
        at = at[likeness(prints[at], prints[at + shift]) >= least]
        if len(at):
            yield at, at + shift


def near_classes(prints: DataFrame, least: float = 0.8, value: str = "fingerprint", id_col: str = "id") -> DataFrame:
    """Per distinct fingerprint ``near_class``, the smallest id reachable over pairs that agree in at
    least ``least`` of their places. Pairs are compared where a whole band agrees; there is one band more
    than places in which such a pair may differ, so that none is missed."""
    distinct = saved(prints.groupBy(value).agg(F.min(id_col).alias("node")), "prints")
    count = SLOTS - math.ceil(least * SLOTS) + 1
    edges = [SLOTS * b // count for b in range(count + 1)]
    bands = F.array(*[F.xxhash64(F.lit(b), F.substring(value, a + 1, e - a)) for b, (a, e) in enumerate(zip(edges, edges[1:]))])
    keys = distinct.where("node is not null").select(F.explode(bands).alias("key"), "node")
    shared = keys.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1").select("key")
    rows = keys.join(shared, "key", "left_semi").join(distinct.select("node", F.col(value).alias("value")), "node")
    found = components(forest_links(rows.select("key", "node", "value"), lambda v, s: _near_pairs(v, s, least)))
    return distinct.join(found, "node", "left").select(value, F.coalesce("root", "node").alias("near_class"))
