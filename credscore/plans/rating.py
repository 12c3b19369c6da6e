"""Rating jobs: the scored profile, per-rule outputs, subtotals and the published rating.

Every function here takes a Spark session and the folder holding the input tables
(``company_register``, ``micro_filings``, ``other_filings``, ``metric_rules``) and returns a
DataFrame. The contracted scoring date of these reports is 2026-01-01; ``run_rating`` takes any
date and defaults to the run date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credscore.operators.profile import build_profile, build_profile_parity
from credscore.operators.rule_table import check_rules, points_per_rule, with_financial_points
from credscore.operators.rules import RuleSet
from credscore.operators.scoring import breakdown, company_points, score_rows
from credscore.functions.dates import as_of_sql
from credscore.presets import AGE, PARITY, STANDARD
from credscore.schemas import KEY, MICRO_STEMS, MICRO_TABLE, OTHER_BALANCES, OTHER_TABLE, REGISTER_TABLE
from credscore.session import shared_path
from credscore.sinks.tables import overwrite_table
from credscore.sources.tables import Inputs, checked, read_metric_rules
from credscore.functions.amounts import read_amount

AS_OF = "2026-01-01"


def rating(inputs: Inputs, rules: RuleSet = STANDARD, as_of: str | dt.date | None = None, ties: bool = False) -> DataFrame:
    """(companynumber, points): one row per distinct register number."""
    return company_points(score_rows(inputs, rules, as_of, ties), rules).select(KEY, "points")


def run_rating(
    spark: SparkSession,
    folder: str,
    output: str,
    as_of: str | dt.date | None = None,
    parity: bool = False,
    rules: RuleSet | None = None,
) -> DataFrame:
    """The rating job: read the three tables with declared schemas, check every rule's columns,
    score, and overwrite the rating table at ``output`` as a whole. Returns the published table.

    ``rules`` takes the place of the standard rule set (or of the original job's, with ``parity``)."""
    inputs = Inputs.from_folder(spark, folder)
    rules = rules or (PARITY if parity else STANDARD)
    overwrite_table(rating(inputs, rules, as_of, ties=parity), output)
    return spark.read.parquet(output)


def final_rating(spark: SparkSession, folder: str) -> DataFrame:
    return run_rating(spark, folder, shared_path(spark, "tables", "final_rating"), as_of=AS_OF)


def rate_by_table(inputs: Inputs, rules: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """(companynumber, points) with the financial rules held in ``rules`` in place of the standard ones."""
    check_rules(rules)
    attributes = STANDARD.with_financial(())
    companies = company_points(score_rows(inputs, attributes, as_of), attributes)
    rated = with_financial_points(companies, inputs, rules)
    return rated.select(KEY, (F.col("attribute_points") + F.col("financial_points")).alias("points"))


def rule_set_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the rating with the financial rules of ``metric_rules`` in place of the standard ones."""
    output = shared_path(spark, "tables", "rule_set_rating")
    overwrite_table(rate_by_table(Inputs.from_folder(spark, folder), read_metric_rules(spark, folder), AS_OF), output)
    return spark.read.parquet(output)


def rate_named_tables(
    spark: SparkSession,
    register: str,
    micro: str,
    other: str,
    output: str,
    as_of: str | dt.date | None = None,
    location: str | None = None,
) -> DataFrame:
    """The rating job on tables addressed by name: read the inputs, and replace the table named
    ``output`` as a whole. ``location`` is where a new rating table keeps its files, if not in the warehouse.

    A missing input fails the run before the rating table is touched."""
    names = {REGISTER_TABLE: register, MICRO_TABLE: micro, OTHER_TABLE: other}
    inputs = Inputs(*(checked(spark.table(name), table) for table, name in names.items()))
    writer = rating(inputs, STANDARD, as_of).write.mode("overwrite").format("parquet")
    (writer.option("path", location) if location else writer).saveAsTable(output)
    return spark.table(output)


def final_rating_parity(spark: SparkSession, folder: str) -> DataFrame:
    return run_rating(spark, folder, shared_path(spark, "tables", "final_rating_parity"), as_of=AS_OF, parity=True)


def standard_rows(spark: SparkSession, folder: str) -> DataFrame:
    return score_rows(Inputs.from_folder(spark, folder), STANDARD, AS_OF)


def one_rule_rows(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Standard profile rows scored on one attribute rule; frequencies are counted only for a
    frequency rule."""
    rule = next(r for r in STANDARD.attributes if r.name == name)
    return score_rows(Inputs.from_folder(spark, folder), RuleSet((rule,), ()), AS_OF)


def scored_profile(spark: SparkSession, folder: str) -> DataFrame:
    return standard_rows(spark, folder).select(KEY, *STANDARD.names, "row_points")


def score_country(spark: SparkSession, folder: str) -> DataFrame:
    return one_rule_rows(spark, folder, "country").select(KEY, "countryoforigin", F.col("country").alias("points"))


def score_status(spark: SparkSession, folder: str) -> DataFrame:
    return one_rule_rows(spark, folder, "status").select(KEY, "companystatus", F.col("status").alias("points"))


def score_accounts_category(spark: SparkSession, folder: str) -> DataFrame:
    return one_rule_rows(spark, folder, "accounts_category").select(
        KEY, "accounts_accountcategory", F.col("accounts_category").alias("points")
    )


def score_age(spark: SparkSession, folder: str) -> DataFrame:
    return one_rule_rows(spark, folder, "age").select(
        KEY, "incorporationdate", F.expr(AGE.age_sql(as_of_sql(AS_OF))).alias("age_years"), F.col("age").alias("points")
    )


def score_industry(spark: SparkSession, folder: str) -> DataFrame:
    return one_rule_rows(spark, folder, "industry").select(KEY, "siccode_sictext_1", F.col("industry").alias("points"))


def score_category(spark: SparkSession, folder: str) -> DataFrame:
    return one_rule_rows(spark, folder, "category").select(
        KEY, "companycategory", F.col("pct_category").alias("pct"), F.col("category").alias("points")
    )


def score_town(spark: SparkSession, folder: str) -> DataFrame:
    return one_rule_rows(spark, folder, "town").select(
        KEY, "regaddress_posttown", F.col("pct_town").alias("pct"), F.col("town").alias("points")
    )


def _parity_rows_expanded(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Register rows scored on one parity rule, repeated once per parity profile row they stand for."""
    rule = next(r for r in PARITY.attributes if r.name == name)
    rows = score_rows(Inputs.from_folder(spark, folder), RuleSet((rule,), ()), AS_OF, ties=True)
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("profile_rows"))))


def score_category_parity(spark: SparkSession, folder: str) -> DataFrame:
    return _parity_rows_expanded(spark, folder, "category").select(
        KEY, "companycategory", F.col("pct_category").alias("pct"), F.col("category").alias("points")
    )


def score_town_parity(spark: SparkSession, folder: str) -> DataFrame:
    return _parity_rows_expanded(spark, folder, "town").select(
        KEY, "regaddress_posttown", F.col("pct_town").alias("pct"), F.col("town").alias("points")
    )


def company_profile(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.from_folder(spark, folder)
    return build_profile(i.register, i.micro, i.other)


def company_profile_parity(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.from_folder(spark, folder)
    return build_profile_parity(i.register, i.micro, i.other)


def score_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Nine rows per standard profile row: each micro amount pair and its trend points."""
    entries = F.array(
        *[
            F.struct(
                F.lit(s).alias("metric"),
                read_amount(f"current{s}").alias("current_value"),
                read_amount(f"previous{s}").alias("previous_value"),
            )
            for s in MICRO_STEMS
        ]
    )
    rows = company_profile(spark, folder).select(KEY, F.inline(entries))
    cur, prev = F.col("current_value"), F.col("previous_value")
    points = F.when(cur > prev, 5).when(cur < prev, -5).otherwise(0).cast("int")
    return rows.withColumn("points", points)


def score_sign(spark: SparkSession, folder: str) -> DataFrame:
    """Seven rows per standard profile row: each other balance and its sign points."""
    entries = F.array(*[F.struct(F.lit(c).alias("metric"), read_amount(c).alias("value")) for c in OTHER_BALANCES])
    rows = company_profile(spark, folder).select(KEY, F.inline(entries))
    v = F.col("value")
    return rows.withColumn("points", F.when(v > 0, 5).when(v < 0, -5).otherwise(0).cast("int"))


def _companies(spark: SparkSession, folder: str) -> DataFrame:
    return company_points(standard_rows(spark, folder), STANDARD)


def attribute_subtotal(spark: SparkSession, folder: str) -> DataFrame:
    rules = STANDARD.with_financial(())
    rows = score_rows(Inputs.from_folder(spark, folder), rules, AS_OF)
    return company_points(rows, rules).select(KEY, F.col("attribute_points").alias("points"))


def _financial_only(spark: SparkSession, folder: str, family: str | None) -> DataFrame:
    """Per company, the points of the financial rules of ``family`` (all when None)."""
    financial = [r for r in STANDARD.financial if family is None or r.family == family]
    rules = RuleSet((), tuple(financial))
    rows = score_rows(Inputs.from_folder(spark, folder), rules, AS_OF)
    return company_points(rows, rules).select(KEY, F.col("financial_points").alias("points"))


def trend_subtotal(spark: SparkSession, folder: str) -> DataFrame:
    return _financial_only(spark, folder, "trend")


def sign_subtotal(spark: SparkSession, folder: str) -> DataFrame:
    return _financial_only(spark, folder, "sign")


def financial_subtotal(spark: SparkSession, folder: str) -> DataFrame:
    return _financial_only(spark, folder, None)


def rating_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    return _companies(spark, folder).select(
        KEY, "profile_rows", "attribute_points", "trend_points", "sign_points", "financial_points", "points"
    )


def rating_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return breakdown(_companies(spark, folder), STANDARD)


def custom_rule_set(spark: SparkSession, folder: str) -> DataFrame:
    """(companynumber, rule_id, points) for every rule of ``metric_rules`` over the standard profile."""
    rules = read_metric_rules(spark, folder)
    check_rules(rules)
    return points_per_rule(Inputs.from_folder(spark, folder), rules)
