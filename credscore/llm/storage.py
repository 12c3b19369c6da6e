"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from credscore.session import shared_path


def new_folder(spark, name: str) -> str:
    """A path of its own below the session's checkpoint folder."""
    return shared_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")


#: Schemes of Hadoop's file systems that Arrow knows by another name.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def arrow_uri(spark, folder: str) -> str:
    """The address under which tasks open ``folder`` with Arrow: the storage that Spark would use for it.

    A folder without a scheme lies on the cluster's default storage, not on each machine's own disk. Storage that Arrow can't
    open is refused at once.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    uri = in_arrow_terms(found)
    try:
        fs.FileSystem.from_uri(uri)
    except (pa.ArrowInvalid, NotImplementedError) as error:
        raise ValueError(f"{found} is on storage that Arrow can't open; name another folder in spark.checkpoint.dir") from error
    return uri


def in_arrow_terms(address: str) -> str:
    """A Hadoop address with the scheme and host by which Arrow knows the same storage."""
    scheme, mark, rest = address.partition("://")
    if not mark:
        return address.replace("file:/", "file:///", 1) if address.startswith("file:/") else address
    if scheme.startswith("wasb"):
        rest = rest.replace(".blob.", ".dfs.", 1)
    return f"{ARROW_SCHEMES.get(scheme, scheme)}://{rest}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the checkpoint folder, and read from there.

    Later steps then share one computation, and a lost executor costs a read, not a recomputation.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark) -> int:
    """The session's number of shuffle partitions, which follows the size of the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
