"""Values over a key's earlier rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from credscore.operators.running import over_earlier


def test_rows_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(value):
        computed.add(1)
        return value

    rows = spark.range(20).select((F.col("id") % 2).alias("key"), F.timestamp_seconds(F.col("id") * 30_000).alias("at"), counted("id").alias("value"))
    found = over_earlier(rows, "key", "at", {"before": (F.col("value"), "max")}).collect()
    assert {r["value"]: r["before"] for r in found} == {i: i - 2 if i > 1 else None for i in range(20)}
    assert computed.value == 20
