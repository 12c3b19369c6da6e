"""Financial rules held as a table: any number of rules scores without becoming columns of the plan.

A rule row has rule_id, family (``trend`` or ``sign``), source_table, value_column, previous_column and the points
for an amount that rose or is positive, is unchanged, zero or unknown, or fell or is negative. Rules that compare the same
columns differ in their points alone. A rating therefore adds up the points of such rules first; a filing then needs
one comparison for each pair of columns in use, however many rules there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credscore.functions.amounts import amount_sql
from credscore.functions.sqltext import quote
from credscore.operators.latest import latest_per_key
from credscore.operators.profile import distinct_register, keyed
from credscore.operators.rules import RuleError
from credscore.schemas import AMOUNT_COLUMNS, FILER_KEY, FILING_ID, KEY, MICRO_TABLE, OTHER_TABLE, PERIOD_END
from credscore.sources.tables import Inputs

#: What a rule compares.
COMPARED = ("family", "value_column", "previous_column")
#: Faulty rules that an error lists.
SHOWN = 10


def check_rules(rules: DataFrame) -> None:
    """Refuse a rule of an unknown family, or one that names an unknown table or column, before any scoring."""
    known = F.lit(False)
    for table, columns in AMOUNT_COLUMNS.items():
        previous = F.col("previous_column").isNull() | F.col("previous_column").isin(*columns)
        known |= (F.col("source_table") == table) & F.col("value_column").isin(*columns) & previous
    valid = known & F.col("family").isin("trend", "sign")
    faulty = rules.where(~F.coalesce(valid, F.lit(False))).limit(SHOWN).collect()
    if faulty:
        raise RuleError("rules without a known family, table or column: " + "; ".join(str(r.asDict()) for r in faulty))


def _amounts(table: str) -> Column:
    """The readable amounts of a filing by the names of their columns."""
    entries = [x for c in AMOUNT_COLUMNS[table] for x in (F.lit(c), F.expr(amount_sql(quote(c))))]
    return F.create_map(*entries)


def _outcome(amounts: Column, rule: Column) -> Column:
    """1 if the amount rose or is positive, -1 if it fell or is negative, else 0."""
    value = F.element_at(amounts, rule["value_column"])
    before = F.when(rule["family"] == "trend", F.element_at(amounts, rule["previous_column"])).otherwise(0)
    return F.when(value > before, 1).when(value < before, -1).otherwise(0).cast("tinyint")


def filing_totals(filings: DataFrame, rules: DataFrame, table: str) -> DataFrame:
    """Per filer, the points of all rules of ``table`` on its latest filing, as ``points``."""
    sums = [F.sum(c).alias(c) for c in ("points_up", "points_flat", "points_down")]
    merged = rules.where(F.col("source_table") == table).groupBy(*COMPARED).agg(*sums)
    weights = merged.agg(F.collect_list(F.struct(*merged.columns))).scalar()  # one row for each pair of columns at most

    def added(total: Column, rule: Column) -> Column:
        outcome = _outcome(F.col("amounts"), rule)
        return total + F.when(outcome > 0, rule["points_up"]).when(outcome < 0, rule["points_down"]).otherwise(rule["points_flat"])

    points = F.aggregate("rules", F.lit(0).cast("bigint"), added).alias("points")
    # the pick sorts filings: it gets their points alone, not all amounts and rules
    scored = filings.withColumns({"amounts": _amounts(table), "rules": weights}).select(FILER_KEY, PERIOD_END, FILING_ID, points)
    return latest_per_key(scored, ["points"])


def unfiled_total(rules: DataFrame, table: str) -> Column:
    """The points of all rules of ``table`` for a company without a filing there."""
    return F.coalesce(rules.where(F.col("source_table") == table).agg(F.sum("points_flat")).scalar(), F.lit(0))


def with_financial_points(companies: DataFrame, inputs: Inputs, rules: DataFrame, rows: str = "profile_rows") -> DataFrame:
    """``companies`` with ``financial_points``: all rules on the latest filings, once for each of the company's ``rows``."""
    total = F.lit(0)
    for table, filings in ((MICRO_TABLE, inputs.micro), (OTHER_TABLE, inputs.other)):
        side = keyed(filing_totals(filings, rules, table)).withColumnRenamed("points", f"{table}_points")
        companies = companies.join(side, KEY, "left")
        total += F.coalesce(f"{table}_points", unfiled_total(rules, table))
    return companies.withColumn("financial_points", F.col(rows) * total).drop(f"{MICRO_TABLE}_points", f"{OTHER_TABLE}_points")


def points_per_rule(inputs: Inputs, rules: DataFrame) -> DataFrame:
    """(companynumber, rule_id, points): every rule over the profile rows of every company.

    A filing carries one small outcome for each pair of columns in use; the rules join these by what they compare.
    """
    companies = distinct_register(inputs.register).groupBy(KEY).agg(F.count("*").alias("rows"))
    outcomes = []
    for table, filings in ((MICRO_TABLE, inputs.micro), (OTHER_TABLE, inputs.other)):
        pairs = rules.where(F.col("source_table") == table).select(*COMPARED).distinct()
        compared = pairs.agg(F.array_sort(F.collect_list(F.struct(*COMPARED)))).scalar()
        found = F.transform("compared", lambda rule: _outcome(F.col("amounts"), rule)).alias("found")
        latest = keyed(latest_per_key(filings.withColumns({"amounts": _amounts(table), "compared": compared}), [found]))
        each = F.arrays_zip(compared.alias("rule"), F.coalesce("found", F.array().cast("array<tinyint>")).alias("outcome"))
        rows = companies.join(latest, KEY, "left").select(KEY, "rows", F.explode(each).alias("e"))
        outcomes.append(rows.select(KEY, "rows", F.lit(table).alias("source_table"), "e.rule.*", "e.outcome"))
    same = [F.col(f"o.{c}").eqNullSafe(F.col(f"r.{c}")) for c in ("source_table", *COMPARED)]
    both = outcomes[0].unionByName(outcomes[1]).alias("o").join(rules.alias("r"), same)
    points = F.when(F.col("outcome") > 0, F.col("points_up")).when(F.col("outcome") < 0, F.col("points_down")).otherwise(F.col("points_flat"))
    return both.select(KEY, "rule_id", (F.col("rows") * points).cast("bigint").alias("points"))
