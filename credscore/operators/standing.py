"""What a company is rated on, kept beside its rating so that new filings alone can bring it up to date.

A company's standing is one row: the points of its register rows, how many there are, and for each
filing table its latest filing (period end and id) with the points of that table's rules. Later filings
are compared with the filings held there, so no filing is read twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credscore.operators.latest import dated
from credscore.operators.rules import RuleSet
from credscore.operators.scoring import company_points, score_rows
from credscore.schemas import FILER_KEY, FILING_ID, KEY, MICRO_TABLE, OTHER_TABLE, PERIOD_END
from credscore.sources.tables import Inputs

_FILING = T.StructType([
    T.StructField(PERIOD_END, T.DateType()), T.StructField(FILING_ID, T.LongType()), T.StructField("points", T.LongType()),
])
STANDING = T.StructType([
    T.StructField(KEY, T.StringType()), T.StructField("attribute_points", T.LongType()), T.StructField("register_rows", T.LongType()),
    T.StructField(MICRO_TABLE, _FILING), T.StructField(OTHER_TABLE, _FILING), T.StructField("points", T.LongType()),
])


def table_points(rules: RuleSet, table: str) -> Column:
    """The summed points of a filing of ``table``."""
    return sum((F.coalesce(r.expression(), F.lit(r.flat)) for r in rules.financial_from(table)), F.lit(0)).cast("long")


def latest_points(filings: DataFrame, rules: RuleSet, table: str) -> DataFrame:
    """Per filer, its latest filing of ``table`` with the summed points of that table's rules."""
    best = F.max(F.struct(PERIOD_END, FILING_ID, table_points(rules, table).alias("points")))
    return dated(filings).groupBy(F.col(FILER_KEY).alias(KEY)).agg(best.alias(table))


def filing_points(rules: RuleSet, table: str) -> Column:
    """The points that the held filing of ``table`` gives a company, over all of its register rows."""
    flat = sum(r.flat for r in rules.financial_from(table))
    return F.col("register_rows") * F.coalesce(F.col(f"{table}.points"), F.lit(flat).cast("long"))


def _rated(rows: DataFrame, rules: RuleSet) -> DataFrame:
    points = F.col("attribute_points") + filing_points(rules, MICRO_TABLE) + filing_points(rules, OTHER_TABLE)
    return rows.withColumn("points", points).select(*STANDING.fieldNames())


def standing(inputs: Inputs, rules: RuleSet, as_of: str | dt.date | None) -> DataFrame:
    """The standing of every registered company; columns of ``STANDING``."""
    attributes = RuleSet(rules.attributes, ())
    rows = company_points(score_rows(inputs, attributes, as_of), attributes)
    rows = rows.select(KEY, "attribute_points", F.col("profile_rows").alias("register_rows"))
    for table, filings in ((MICRO_TABLE, inputs.micro), (OTHER_TABLE, inputs.other)):
        rows = rows.join(latest_points(filings, rules, table), KEY, "left")
    return _rated(rows, rules)


def changed_standing(held: DataFrame, new: Inputs, rules: RuleSet) -> DataFrame:
    """The new standing of the companies in ``held`` that have a later filing in ``new``.

    A filing for an older period than the one held changes nothing, and neither does a repeated one.
    """
    late = latest_points(new.micro, rules, MICRO_TABLE).join(latest_points(new.other, rules, OTHER_TABLE), KEY, "full")
    late = late.withColumnsRenamed({t: f"new_{t}" for t in (MICRO_TABLE, OTHER_TABLE)})
    is_later = [F.coalesce(F.col(f"new_{t}") > F.col(t), F.col(f"new_{t}").isNotNull()) for t in (MICRO_TABLE, OTHER_TABLE)]
    rows = held.join(late, KEY).where(is_later[0] | is_later[1])
    return _rated(rows.withColumns({t: F.greatest(t, f"new_{t}") for t in (MICRO_TABLE, OTHER_TABLE)}), rules)
