"""Scoring register rows under a rule set, and the per-company roll-ups.

``score_rows`` returns one row per distinct register row with one column per rule. Financial
rules are scored on every filing before the latest filing is picked, so the shuffle carries a few
integers per filer instead of its amount text; the register side is partitioned by company number
once, and every later join and sum reuses that partitioning.

With ``ties=True`` the rows stand for the original job's profile, where a register row is repeated
for every pair of tied latest filings. Instead of emitting those pairs, each row carries its
multiplicity: ``micro_rows`` (distinct tied micro amount texts), ``other_rows`` and their product
``profile_rows``, and the financial columns hold sums over the tied filings of their table. Sums
over the pairs then follow exactly: attributes × profile_rows, micro rules × other_rows and other
rules × micro_rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credscore.functions.dates import as_of_sql
from credscore.functions.sqltext import quote
from credscore.operators.frequency import attach_frequencies
from credscore.operators.latest import latest_per_key
from credscore.operators.profile import distinct_register, keyed, tied_amounts
from credscore.operators.rules import FrequencyRule, RuleSet
from credscore.schemas import AMOUNT_COLUMNS, FILER_KEY, KEY, MICRO_TABLE, OTHER_TABLE, PERIOD_END
from credscore.sources.tables import Inputs

ROW_COUNTS = {MICRO_TABLE: "micro_rows", OTHER_TABLE: "other_rows"}


def filing_side(filings: DataFrame, rules: RuleSet, table: str, ties: bool) -> DataFrame | None:
    """Per filer: the points of each financial rule of ``table`` on its latest filing(s)."""
    financial = rules.financial_from(table)
    if not ties:
        if not financial:
            return None
        return latest_per_key(filings, [r.expression().alias(r.name) for r in financial])
    tied = tied_amounts(filings, AMOUNT_COLUMNS[table])
    return tied.groupBy(FILER_KEY, PERIOD_END).agg(
        F.count(F.lit(1)).alias(ROW_COUNTS[table]),
        *[F.sum(r.expression()).alias(r.name) for r in financial],
    ).drop(PERIOD_END)


def score_rows(
    inputs: Inputs,
    rules: RuleSet,
    as_of: str | dt.date | None = None,
    ties: bool = False,
) -> DataFrame:
    """One row per distinct register row: register columns, ``pct_<rule>`` of frequency rules,
    one points column per rule, row multiplicities and ``row_points`` (NULL counted as 0).

    A rule set without financial rules reads no filings (standard profile rows are register rows).
    """
    rules.validate(inputs.register.schema, inputs.micro.schema, inputs.other.schema)
    as_of_text = as_of_sql(as_of)
    rows = register_rows = distinct_register(inputs.register)
    for table, filings in ((MICRO_TABLE, inputs.micro), (OTHER_TABLE, inputs.other)):
        side = filing_side(filings, rules, table, ties)
        if side is not None:
            rows = rows.join(keyed(side), KEY, "left")
    kind = "BIGINT" if ties else "INT"
    fill = {r.name: f"CAST(coalesce({quote(r.name)}, {int(r.flat)}) AS {kind})" for r in rules.financial}
    for c in ROW_COUNTS.values():
        fill[c] = f"CAST(coalesce({quote(c)}, 1) AS BIGINT)" if ties else "CAST(1 AS BIGINT)"
    rows = rows.withColumns({k: F.expr(v) for k, v in fill.items()})
    rows = rows.withColumn("profile_rows", F.expr("micro_rows * other_rows"))
    if ties:
        rows = rows.checkpoint(eager=True)
        rows = attach_frequencies(rows, rules.frequency_rules, weight=F.col("profile_rows"))
    else:
        rows = attach_frequencies(rows, rules.frequency_rules, source=register_rows)
    rows = rows.withColumns(
        {
            r.name: (r.expression(quote(f"pct_{r.name}")) if isinstance(r, FrequencyRule) else r.expression(as_of_text))
            for r in rules.attributes
        }
    )
    return rows.withColumn("row_points", F.expr(total_sql(rules.names)))


def total_sql(names: list[str]) -> str:
    """SQL summing columns with NULL taken as 0, as a BIGINT."""
    terms = " + ".join(f"coalesce({quote(n)}, 0)" for n in names) or "0"
    return f"CAST({terms} AS BIGINT)"


def _scaled(rules: RuleSet, name: str) -> str:
    """SQL for a rule's points summed over the profile rows a scored row stands for."""
    rule = next(r for r in rules.rules if r.name == name)
    if rule in rules.attributes:
        return f"sum(CAST({quote(name)} AS BIGINT) * profile_rows)"
    other_side = OTHER_TABLE if rule.source == MICRO_TABLE else MICRO_TABLE
    return f"sum(CAST({quote(name)} AS BIGINT) * {ROW_COUNTS[other_side]})"


def company_points(scored: DataFrame, rules: RuleSet, within: Sequence[str] = ()) -> DataFrame:
    """Per company number (and ``within``): profile_rows, each rule's summed points (NULL when all NULL),
    attribute, trend, sign and financial subtotals and the rating ``points``.

    One aggregation on the company number, which the scored rows are already partitioned by.
    """
    sums = scored.groupBy(KEY, *within).agg(
        F.sum("profile_rows").alias("profile_rows"),
        *[F.expr(_scaled(rules, n)).alias(n) for n in rules.names],
    )
    attribute = [r.name for r in rules.attributes]
    financial = [r.name for r in rules.financial]
    totals = {
        "attribute_points": total_sql(attribute),
        "trend_points": total_sql(rules.family("trend")),
        "sign_points": total_sql(rules.family("sign")),
        "financial_points": total_sql(financial),
        "points": total_sql(attribute + financial),
    }
    return sums.withColumns({k: F.expr(v) for k, v in totals.items()})


def breakdown(companies: DataFrame, rules: RuleSet) -> DataFrame:
    """(companynumber, rule, points): one row per company and rule, from ``company_points``."""
    return companies.select(KEY, *[F.col(n).cast("int").alias(n) for n in rules.names]).unpivot(
        KEY, rules.names, "rule", "points"
    )
