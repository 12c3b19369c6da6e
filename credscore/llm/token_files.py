"""Token ids as Parquet list columns that can be read selectively.

Documents are written in ascending order of their ids, over files that each hold a range. Token ids are
dictionary-encoded; the ids, positions and lengths beside them are delta-encoded. Small row groups and
pages, with their page indexes, let a reader fetch single documents, or lengths without any tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from credscore.llm.storage import shuffle_partitions
from credscore.llm.tokens import encoder

SCHEMA = "part int, id bigint, before bigint, n_tokens int, tokens array<int>"
#: Options of Spark's Parquet writer. Version 2 delta-encodes integers without a dictionary.
LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": 32 << 20,
    "parquet.page.size": 256 << 10,
    "parquet.page.row.count.limit": 2000,
    "parquet.enable.dictionary": "true",
    **{f"parquet.enable.dictionary#{c}": "false" for c in ("part", "id", "before", "n_tokens")},
}


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write each document's token ids, closed by ``end_id``, to ``path``.

    ``tokenizer`` is a tokenizer file that every executor can open. A null text is empty. Documents
    without an id come first; repeated documents are all written.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype=np.int32)
        for batch in batches:
            texts = ((t.as_py() or "") for t in batch.column(1))
            row, held, size = 0, [], 0

            def rows(to: int) -> pa.RecordBatch:
                nonlocal before
                lengths = np.array([len(h) for h in held], dtype=np.int64)
                ends = np.cumsum(lengths)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(np.concatenate(held)))
                columns = [np.full(len(held), part, np.int32), batch.column(0).slice(to - len(held), len(held)), before + ends - lengths]
                before += int(ends[-1])
                return pa.RecordBatch.from_arrays(
                    [*map(pa.array, columns), pa.array(lengths, pa.int32()), lists], ["part", "id", "before", "n_tokens", "tokens"]
                )

            for ids in encoder(tokenizer).encode(texts):
                held.append(np.append(ids, end))
                row, size = row + 1, size + len(ids) + 1
                if size > 1 << 20:
                    yield rows(row)
                    held, size = [], 0
            if held:
                yield rows(row)

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    ordered = texts.repartitionByRange(shuffle_partitions(docs.sparkSession), "id").sortWithinPartitions("id")
    ordered.mapInArrow(encoded, SCHEMA).write.options(**{k: str(v) for k, v in LAYOUT.items()}).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written documents: id, start (ids of all documents before it), n_tokens and tokens.

    Spark reads only the columns that are used, and with a filter on id only the pages that can hold it.
    """
    files = spark.read.schema(SCHEMA).parquet(path)
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))  # a row for each file
    earlier = F.sum("total").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    totals = totals.select("part", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    return files.join(F.broadcast(totals), "part").select(
        "id", (F.col("earlier") + F.col("before")).alias("start"), F.col("n_tokens").cast("bigint").alias("n_tokens"), "tokens"
    )


def crc32_of(ids: np.ndarray) -> int:
    """The CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, dtype="<i4"))


def with_checksums(rows: DataFrame, tokens: str = "tokens", name: str = "ids_crc32") -> DataFrame:
    """``rows`` with the checksum of each token list in place of the list."""
    kept = [c for c in rows.columns if c != tokens]
    schema = rows.select(*kept).withColumn(name, F.lit(0).cast("bigint")).schema

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(kept))
            values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            sums = [crc32_of(values[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())], [*kept, name])

    return rows.select(*kept, tokens).mapInArrow(summed, schema)
