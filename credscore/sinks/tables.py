"""Publishing tables: whole overwrites, and keyed tables that grow by batches.

A keyed table is a folder of a base and of batches of newer rows, each in a folder of its own. A reader
takes the newest finished base, the finished batches after it, and of every key the newest row. No
folder is replaced by a later batch: a write that stops halfway leaves the table as it was, and writing
the batch again replaces only what that batch had left. ``compact`` gathers everything into a new
base, which counts from the moment it is finished.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BASE = "table_base"
BATCH = "table_batch"


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` as a whole; never appends.

    Tasks write through Spark's commit protocol, so a failed or repeated task leaves no files
    behind; an interrupted run leaves a table that the next run replaces entirely.
    """
    df.write.mode("overwrite").format(fmt).save(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system its scheme names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a finished write left a table at ``path``."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on whatever file system its scheme names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def start_keyed(df: DataFrame, path: str) -> None:
    """Replace whatever is at ``path`` by a keyed table that holds ``df``."""
    df.withColumn(BASE, F.lit(0)).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(BASE).parquet(path)


def add_batch(df: DataFrame, path: str, number: int) -> None:
    """Add ``df`` (one row per key) as batch ``number`` (from 1); its rows take the place of older ones."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={number}")


def _finished(spark: SparkSession, path: str) -> tuple[int | None, list[int]]:
    """The newest finished base, and the finished batches after it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    numbers: dict[str, list[int]] = {BASE: [], BATCH: []}
    for name in names:
        kind, _, number = name.partition("=")
        # the first base is written with the table as a whole, and is finished with it
        if kind in numbers and table_exists(spark, path if name == f"{BASE}=0" else f"{path}/{name}"):
            numbers[kind].append(int(number))
    base = max(numbers[BASE], default=None)
    return base, sorted(n for n in numbers[BATCH] if n > (base or 0))


def read_keyed(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key."""
    base, batches = _finished(spark, path)
    parts = [] if base is None else [spark.read.schema(schema).parquet(f"{path}/{BASE}={base}").withColumn(BATCH, F.lit(base))]
    if batches:
        numbered = T.StructType([*schema.fields, T.StructField(BATCH, T.IntegerType())])
        parts.append(spark.read.schema(numbered).option("basePath", path).parquet(*[f"{path}/{BATCH}={n}" for n in batches]))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    if len(batches) + (base is not None) == 1:
        return rows.select(*schema.fieldNames())
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*schema.fieldNames()), BATCH).alias("newest"))
    return newest.select("newest.*")


def next_batch(spark: SparkSession, path: str) -> int:
    """The number after those of all finished batches."""
    base, batches = _finished(spark, path)
    return max([base or 0, *batches]) + 1


def compact(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> None:
    """Write the newest rows as a new base. Older folders stay until their owner removes them."""
    number = next_batch(spark, path) - 1
    if number:
        read_keyed(spark, path, schema, keys).write.mode("overwrite").parquet(f"{path}/{BASE}={number}")
