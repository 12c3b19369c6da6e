"""Dealing documents out to shards of near-equal size, with equal texts kept together.

The longest processing time rule: groups, largest first, each go to the shard with the least so far,
which a heap gives. Only few groups need to be placed one by one: those over a small share of all bytes,
of which there can't be many. All others are first gathered by the same rule, in each partition,
into units of near-equal size, and the final heap places those units.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from credscore.llm.storage import saved, shuffle_partitions

#: Units that the final heap places, besides at most as many single groups.
UNITS = 16384


def least_loaded(sizes: Iterable[int], bins: int) -> Iterator[int]:
    """The bin of each size, which come largest first: always the least loaded, then the lowest."""
    heap = [(0, b) for b in range(bins)]
    for size in sizes:
        load, b = heap[0]
        heapq.heapreplace(heap, (load + size, b))
        yield b


def _units(groups: DataFrame, parts: int, bins: int) -> DataFrame:
    """``groups`` (key, bytes) gathered into ``parts * bins`` units by the heap rule."""

    def gathered(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, heap = None, []
        for frame in frames:
            units = []
            for p, size in zip(frame["part"].tolist(), frame["bytes"].tolist()):
                if p != part:
                    part, heap = p, [(0, p * bins + b) for b in range(bins)]
                load, unit = heap[0]
                heapq.heapreplace(heap, (load + size, unit))
                units.append(unit)
            yield frame[["key", "bytes"]].assign(unit=units)

    dealt = groups.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int"))
    dealt = dealt.repartition(parts, "part").sortWithinPartitions("part", F.desc("bytes"), "key")
    return dealt.mapInPandas(gathered, "key string, bytes bigint, unit bigint")


def gapless(rows: DataFrame, group: str, order: str, name: str) -> DataFrame:
    """``rows`` with a column ``name`` numbering each group's rows from 0 without gaps.

    A group is numbered in parts (by a hash of ``order``), so that a large one isn't sorted in one
    task; each part starts where those before it end. ``rows`` is read twice, so save it first.
    """
    parts = shuffle_partitions(rows.sparkSession)
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(order), F.lit(parts)))
    counts = dealt.groupBy(group, "_part").agg(F.count("*").alias("_rows"))
    before = W.partitionBy(group).orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    counts = counts.select(group, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(W.partitionBy(group, "_part").orderBy(order)) - 1
    return dealt.withColumn("_within", within).join(counts, [group, "_part"]).withColumn(
        name, F.col("_before") + F.col("_within")
    ).drop("_part", "_before", "_within")


def text_bytes(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def sharded(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 16) -> DataFrame:
    """Per document: id, size (bytes of the text plus 1), text_crc32, shard and slot.

    slot numbers the documents of a shard from 0. Null and empty texts are one group. If a single group
    exceeds a shard's fair share, its shard is as large as it, and the others stay near equal.
    Repeated documents each get a slot.
    """
    data = text_bytes(F.col(text_col))
    rows = saved(
        docs.select(
            F.col(id_col).alias("id"), (F.length(data) + 1).cast("bigint").alias("size"),
            F.crc32(data).alias("text_crc32"), F.sha2(data, 256).alias("key"),
        ),
        "sizes",
    )
    spark = docs.sparkSession
    groups = saved(rows.groupBy("key").agg(F.sum("size").alias("bytes")), "groups")
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    alone = F.col("bytes") * UNITS > total  # fewer than UNITS groups can be that large
    parts = min(UNITS, shuffle_partitions(spark))
    units = saved(_units(groups.where(~alone), parts, -(-UNITS // parts)), "units")
    unit_sizes = units.groupBy("unit").agg(F.sum("bytes").alias("bytes")).select(F.lit("").alias("key"), "unit", "bytes")
    placed = unit_sizes.union(groups.where(alone).select("key", F.lit(-1).cast("bigint"), "bytes")).collect()
    placed.sort(key=lambda r: (-r.bytes, r.key, r.unit))
    chosen = [(r.key, r.unit, s) for r, s in zip(placed, least_loaded((r.bytes for r in placed), shards))]
    chosen = spark.createDataFrame(chosen, "key string, unit bigint, shard int")
    shard_of = units.join(chosen.where("unit >= 0").select("unit", "shard"), "unit").select("key", "shard")
    shard_of = shard_of.union(chosen.where("unit < 0").select("key", "shard"))
    rows = saved(rows.join(shard_of, "key").select("id", "size", "text_crc32", "shard"), "shards")
    return gapless(rows, "shard", "id", "slot").select("id", "size", "text_crc32", "shard", "slot")
