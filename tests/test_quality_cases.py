"""Hand-worked cases of the quality reports, on made-up filings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from credscore.functions.amounts import amount_sql, is_unreadable_amount
from credscore.plans.quality import orphans, stale_filers
from credscore.sources.tables import Inputs


def test_whole_months_since_the_last_accounts(spark):
    ends = {"A": dt.date(2024, 6, 30), "B": dt.date(2024, 5, 31), "C": dt.date(2024, 6, 1), "D": dt.date(2024, 7, 1)}
    filings = spark.createDataFrame([(k, i, d) for i, (k, d) in enumerate(ends.items())], "registrationnumber string, filing_id long, enddate date")
    register = spark.createDataFrame([(k,) for k in ends], "companynumber string")
    got = {r.companynumber: r.months_old for r in stale_filers(Inputs(register, filings, filings.limit(0)), "2026-01-01").collect()}
    assert got == {"B": 19, "C": 19}


def test_long_amounts_count_at_their_value(spark):
    rows = spark.createDataFrame([("12345678901234567890",), ("-1.5",), ("12,345",), ("",), (None,)], "a string")
    got = rows.select(F.expr(amount_sql("a")).cast("string"), is_unreadable_amount("a")).collect()
    assert [tuple(r) for r in got] == [
        ("12345678901234567890.00", False), ("-1.50", False), (None, True), (None, True), (None, False),
    ]


def test_a_hot_filer_is_split_when_orphans_are_sought(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        number = F.when(F.col("id") % 2 == 0, F.lit("HOT")).otherwise(F.col("id").cast("string"))
        filings = spark.range(0, 60000, 1, 8).select(F.col("id").alias("filing_id"), number.alias("registrationnumber"))
        found = orphans(filings, "micro_filings", spark.range(1000).select(F.col("id").cast("string").alias("companynumber")))
        assert len(found.collect()) == 60000 - 500
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
