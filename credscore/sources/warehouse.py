"""Loading the profile by running the configured extraction SQL.

The rating job can take its profile from SQL instead of building it with DataFrame operators:
either a warehouse database runs ``EXTRACTION_SQL`` (or any query the caller configures) and Spark
reads the result over JDBC, with connection details (URL, user, password, driver) from the caller,
or Spark SQL runs the same query over the tables registered in the session.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from credscore.schemas import MICRO_AMOUNTS, OTHER_BALANCES, PROFILE_REGISTER_COLUMNS

# Profile extraction in portable SQL: each distinct register row, its latest micro filing and its
# latest other filing (latest period end, then greatest filing id).
EXTRACTION_SQL = f"""
WITH register AS (
  SELECT DISTINCT {", ".join(PROFILE_REGISTER_COLUMNS)} FROM {{register}}
),
micro AS (
  SELECT * FROM (
    SELECT f.*, ROW_NUMBER() OVER (PARTITION BY registrationnumber
                                   ORDER BY enddate DESC, filing_id DESC) AS pick
    FROM {{micro}} f WHERE registrationnumber IS NOT NULL AND enddate IS NOT NULL) t
  WHERE pick = 1
),
other AS (
  SELECT * FROM (
    SELECT f.*, ROW_NUMBER() OVER (PARTITION BY registrationnumber
                                   ORDER BY enddate DESC, filing_id DESC) AS pick
    FROM {{other}} f WHERE registrationnumber IS NOT NULL AND enddate IS NOT NULL) t
  WHERE pick = 1
)
SELECT {", ".join("c." + c for c in PROFILE_REGISTER_COLUMNS)},
       {", ".join("fm." + c for c in MICRO_AMOUNTS)},
       {", ".join("fo." + c for c in OTHER_BALANCES)}
FROM register c
LEFT JOIN micro fm ON c.companynumber = fm.registrationnumber
LEFT JOIN other fo ON c.companynumber = fo.registrationnumber
"""


def extraction_sql(register: str, micro: str, other: str) -> str:
    """The extraction query over the given warehouse table names."""
    return EXTRACTION_SQL.format(register=register, micro=micro, other=other)


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    options: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Run ``query`` in the database at ``url`` and read its result.

    With ``partition_column`` and bounds, the query is wrapped as a subquery and read by
    ``num_partitions`` parallel range reads instead of one connection.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if partition_column is None:
        return reader.option("query", query).load()
    return (
        reader.option("dbtable", f"({query}) extracted")
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism))
        .load()
    )


def run_extraction(spark: SparkSession, register: DataFrame, micro: DataFrame, other: DataFrame,
                   query: str = EXTRACTION_SQL) -> DataFrame:
    """Run the extraction SQL in Spark SQL over the three tables, registered as session views.

    This is the warehouse path without a separate database: the session catalog holds the tables
    and Spark runs the configured SQL. Its latest-filing picks are ``ROW_NUMBER() = 1`` filters,
    which Spark limits per filer before the shuffle.
    """
    suffix = uuid.uuid4().hex[:12]
    names = {"register": f"register_{suffix}", "micro": f"micro_{suffix}", "other": f"other_{suffix}"}
    register.createOrReplaceTempView(names["register"])
    micro.createOrReplaceTempView(names["micro"])
    other.createOrReplaceTempView(names["other"])
    return spark.sql(query.format(**names))
