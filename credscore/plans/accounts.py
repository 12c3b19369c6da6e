"""What companies' filings tell over the years: one series of accounts, years without any, and amounts that look invented."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from credscore.functions.amounts import amount_sql
from credscore.functions.sqltext import quote
from credscore.operators.latest import dated
from credscore.schemas import FILER_KEY, FILING_ID, KEY, MICRO_STEMS, OTHER_BALANCES, PERIOD_END
from credscore.sources.tables import Inputs

#: The last year whose accounts are all due when the register is rated.
LAST_DUE_YEAR = 2024
#: The first digits of at least this many amounts are needed for a test.
LEAST_AMOUNTS = 110
#: Of the chi-square distribution with 8 degrees of freedom, the value that 1% of honest filers pass.
SUSPICIOUS_ABOVE = 20.09
#: Founders choose their share capital, often as 1 or 100.
CHOSEN_FREELY = "calledupsharecapital"


def _amount(column: str) -> Column:
    return F.expr(amount_sql(quote(column)))


def accounts_series(inputs: Inputs) -> DataFrame:
    """(companynumber, month, metric, value, from_next_year): every amount that a registered company filed, once a month.

    A period's own amounts come first, then prior-year amounts of later filings. Filings of a month are reduced to one row
    before the shuffle, so a company with many filings brings few rows.
    """
    month = F.trunc(PERIOD_END, "month")
    metrics = list(dict.fromkeys([*MICRO_STEMS, *OTHER_BALANCES]))

    def rows(filings: DataFrame, amounts: dict[str, str], own: bool, other: bool) -> DataFrame:
        entry = lambda value: F.struct(
            F.lit(own).alias("own"), PERIOD_END, F.lit(other).alias("other"), FILING_ID, value.alias("value")
        )
        kind = f"struct<own:boolean,{PERIOD_END}:date,other:boolean,{FILING_ID}:bigint,value:decimal(38,2)>"
        found = [
            (F.when(_amount(amounts[m]).isNotNull(), entry(_amount(amounts[m]))) if m in amounts else F.lit(None).cast(kind)).alias(m)
            for m in metrics
        ]
        return dated(filings).select(F.col(FILER_KEY).alias(KEY), (month if own else F.add_months(month, -12)).alias("month"), *found)

    stated = (
        rows(inputs.micro, {s: f"current{s}" for s in MICRO_STEMS}, True, False)
        .unionByName(rows(inputs.micro, {s: f"previous{s}" for s in MICRO_STEMS}, False, False))
        .unionByName(rows(inputs.other, {b: b for b in OTHER_BALANCES}, True, True))
    )
    best = stated.groupBy(KEY, "month").agg(*[F.max(m).alias(m) for m in metrics]).join(inputs.register.select(KEY), KEY, "left_semi")
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"{m}.value"), (~F.col(f"{m}.own")).alias("from_next_year")) for m in metrics])
    return best.select(KEY, "month", F.inline(entries)).where("value IS NOT NULL")


def accounts_history(spark: SparkSession, folder: str) -> DataFrame:
    return accounts_series(Inputs.from_folder(spark, folder))


def unfiled_years(inputs: Inputs, last_year: int = LAST_DUE_YEAR) -> DataFrame:
    """(companynumber, first_year, last_year, years, resumed): runs of years without accounts, after a company's first ones."""
    ends = inputs.micro.select(FILER_KEY, PERIOD_END).unionByName(inputs.other.select(FILER_KEY, PERIOD_END))
    years = dated(ends).select(F.col(FILER_KEY).alias(KEY), F.year(PERIOD_END).alias("year")).distinct()
    years = years.join(inputs.register.select(KEY), KEY, "left_semi")
    following = F.lead("year").over(W.partitionBy(KEY).orderBy("year"))  # a company has a row for each year at most
    runs = years.withColumn("next", following).select(
        KEY,
        (F.col("year") + 1).alias("first_year"),
        F.least(F.col("next") - 1, F.lit(last_year)).alias("last_year"),
        F.col("next").isNotNull().alias("resumed"),
    )
    return runs.where("first_year <= last_year").select(
        KEY, "first_year", "last_year", (F.col("last_year") - F.col("first_year") + 1).alias("years"), "resumed"
    )


def missed_filing_years(spark: SparkSession, folder: str) -> DataFrame:
    return unfiled_years(Inputs.from_folder(spark, folder))


def first_digits(filings: DataFrame, columns: list[str]) -> DataFrame:
    """Per filer, how many of its amounts begin with each digit, as ``d1`` to ``d9``.

    A filing is reduced to nine counts before its copies are removed, and a filer's filings are added up before the shuffle."""
    digits = F.array(*[F.when(_amount(c) != 0, F.regexp_extract(c, "[1-9]", 0)) for c in columns])
    count = lambda digit: F.size(F.filter("digits", lambda x: x == digit))
    counts = [count(str(d)).alias(f"d{d}") for d in range(1, 10)]
    filings = filings.where(F.col(FILER_KEY).isNotNull()).select(FILER_KEY, FILING_ID, digits.alias("digits"))
    return filings.select(FILER_KEY, FILING_ID, *counts).distinct().groupBy(FILER_KEY).agg(*[F.sum(f"d{d}").alias(f"d{d}") for d in range(1, 10)])


def digit_test(inputs: Inputs) -> DataFrame:
    """(registrationnumber, amounts, distance, suspicious): how far first digits depart from those of natural amounts.

    Natural amounts begin with d in log10(1 + 1/d) of all cases; invented ones rarely do."""
    micro = first_digits(inputs.micro, [f"current{s}" for s in MICRO_STEMS if s != CHOSEN_FREELY])
    both = micro.unionByName(first_digits(inputs.other, list(OTHER_BALANCES)))
    found = both.groupBy(FILER_KEY).agg(*[F.sum(f"d{d}").alias(f"d{d}") for d in range(1, 10)])
    found = found.withColumn("amounts", F.expr(" + ".join(f"d{d}" for d in range(1, 10)))).where("amounts > 0")
    expected = {d: F.col("amounts") * math.log10(1 + 1 / d) for d in range(1, 10)}
    distance = sum((F.pow(F.col(f"d{d}") - expected[d], 2) / expected[d] for d in range(1, 10)), F.lit(0.0))
    suspicious = F.when(F.col("amounts") >= LEAST_AMOUNTS, F.col("distance") > SUSPICIOUS_ABOVE)
    return found.select(FILER_KEY, "amounts", distance.alias("distance")).withColumn("suspicious", suspicious)


def invented_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return digit_test(Inputs.from_folder(spark, folder))
