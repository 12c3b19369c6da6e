"""Near-duplicate documents by SimHash, compared bit-sliced.

A document's fingerprint has 64 bits; a bit is 1 if it is set in over half of the hashes of the
document's shingles. Two fingerprints are linked if few bits differ. To find the links without
comparing all pairs, the bits are cut into ``radius + 2`` blocks: fingerprints within the radius
agree on at least two whole blocks, so each pair of blocks is one grouping key. Within a group the
fingerprints are stored as bit planes (plane b holds bit b of 64 rows in a machine word), the planes
are compared with themselves shifted by 1, 2, 3, ... rows, and carry-save counters add up the
differing bits of 64 pairs at once. Words in which every pair has passed the radius are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credscore.llm.links import components, forest_links
from credscore.llm.memory import thrifty
from credscore.llm.storage import saved

BITS = 64
SEED = 42
#: Bit planes counted between two looks for words to abandon.
PLANES = 8
#: Shingles whose bits are unpacked at once.
HASHES = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text: ASCII letters lower-cased, words split at ASCII white space.

    A text of fewer words than a shingle is one shingle; a null text or one without words has 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), shingles), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), HASHES):
        rows = hashes[i : i + HASHES].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3) -> DataFrame:
    """Per document its id as ``id`` and its fingerprint as a signed ``value``."""

    @thrifty
    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), dtype="<u8", count=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view("<i8"))], ["id", "value"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(computed, "id bigint, value bigint")


def near_pairs(values: np.ndarray, sizes: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within a group that differ in at most ``radius`` bits."""
    n = len(values)
    if not n:
        return
    bits = np.unpackbits(values.astype("<i8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    longest = int(sizes[0])
    words = -(-n // 64)
    planes = np.zeros((BITS, words + longest // 64 + 2), dtype="<u8")
    packed = np.packbits(bits, axis=0, bitorder="little")
    padded = np.zeros((words * 8, BITS), dtype=np.uint8)
    padded[: len(packed)] = packed
    planes[:, :words] = np.ascontiguousarray(padded.T).view("<u8")
    left_over = np.repeat(np.cumsum(sizes), sizes) - np.arange(n)  # rows of the group from here on
    counters = radius.bit_length()
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    start = (1 << counters) - 1 - radius  # so that the counter overflows beyond the radius
    for shift in range(1, longest):
        active = int(sizes[sizes > shift].sum())
        valid = np.packbits(left_over[:active] > shift, bitorder="little")
        valid = np.append(valid, np.zeros(-len(valid) % 8, dtype=np.uint8)).view("<u8")
        at = np.flatnonzero(valid)
        valid = valid[at]
        over = np.zeros(len(at), dtype="<u8")
        count = [np.full(len(at), full if start >> k & 1 else 0, dtype="<u8") for k in range(counters)]
        skip, low = divmod(shift, 64)
        for b in range(BITS):
            if b and b % PLANES == 0:
                alive = (valid & ~over) != 0
                if not alive.all():
                    at, valid, over = at[alive], valid[alive], over[alive]
                    count = [c[alive] for c in count]
                if not len(at):
                    break
            plane = planes[b]
            other = plane[at + skip]
            if low:
                other = (other >> np.uint64(low)) | (plane[at + skip + 1] << np.uint64(64 - low))
            carry = plane[at] ^ other
            for c in count:
                both = c & carry
                c ^= carry
                carry = both
            over |= carry
        if len(at):
            hits = np.unpackbits((valid & ~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            word, bit = np.nonzero(hits)
            rows = at[word] * 64 + bit
            if len(rows):
                yield rows, rows + shift


def _bands(value: Column, radius: int) -> Column:
    """One key for each pair of blocks of the fingerprint: the pair's number hashed with its bits."""
    edges = [BITS * i // (radius + 2) for i in range(radius + 3)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    pairs = [a | b for a, b in combinations(masks, 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in pairs]
    return F.array(*[F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(m).cast("bigint"))) for i, m in enumerate(signed)])


def near_duplicates(prints: DataFrame, radius: int = 3) -> DataFrame:
    """``prints`` (id, value) with ``component``, the smallest id reachable over links.

    Equal fingerprints are compared once, however many documents have them. Rows without an id
    take part only with rows of an equal fingerprint. Repeated rows stay repeated.
    """
    prints = saved(prints, "prints")
    distinct = prints.groupBy("value").agg(F.min("id").alias("node"))
    rows = distinct.where("node is not null").select(F.explode(_bands(F.col("value"), radius)).alias("key"), "node", "value")
    found = components(forest_links(rows, partial(near_pairs, radius=radius)))
    # saved, so that both sides of the last join are dealt anew and Spark can split a fingerprint that many have
    named = saved(distinct.join(found, "node", "left").select("value", F.coalesce("root", "node").alias("component")), "classes")
    return prints.join(named, "value")


def without_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """``docs`` with one row of each component left, that of the smallest id; rows without an id come last.

    Rows are told apart by numbers of their own, so that ids may repeat or be missing.
    """
    number = "row_number"
    while number in map(str.lower, docs.columns):  # Spark doesn't tell names apart by case
        number += "_"
    # saved, so that a row keeps its number
    rows = saved(docs.withColumn(number, F.monotonically_increasing_id()), "numbered")
    found = near_duplicates(fingerprints(rows, number, text_col, shingle_words), radius)
    ids = rows.select(F.col(number).alias("id"), F.col(id_col).alias("doc"))
    first = F.min(F.struct(F.col("doc").isNull(), "doc", "id"))["id"].alias(number)
    kept = found.join(ids, "id").groupBy("component").agg(first).select(number)
    return rows.join(kept, number, "left_semi").drop(number)
