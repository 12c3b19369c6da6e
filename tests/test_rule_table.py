"""Financial rules held as a table: laws, many rules, and faulty ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from credscore.operators.rule_table import filing_totals, points_per_rule
from credscore.operators.rules import RuleError, SignRule, TrendRule
from credscore.plans.rating import AS_OF, rate_by_table, rating
from credscore.presets import STANDARD
from credscore.schemas import METRIC_RULES_SCHEMA, MICRO_TABLE, OTHER_TABLE
from credscore.sources.tables import Inputs, read_metric_rules

from fixtures import GOLDEN_AS_OF, GOLDEN_STANDARD, as_dict, golden_inputs


def rule_row(number: int, rule: TrendRule | SignRule) -> tuple:
    columns = (rule.current, rule.previous) if isinstance(rule, TrendRule) else (rule.column, None)
    return (number, rule.family, rule.source, *columns, rule.up, rule.flat, rule.down)


@pytest.fixture(scope="module")
def inputs(spark, data_root) -> Inputs:
    return Inputs.from_folder(spark, f"{data_root}/odd")


def test_the_standard_rules_as_rows_give_the_standard_rating(spark, inputs):
    rows = [rule_row(i, r) for i, r in enumerate(STANDARD.financial)]
    held = spark.createDataFrame(rows, METRIC_RULES_SCHEMA)
    assert as_dict(rate_by_table(inputs, held, AS_OF)) == as_dict(rating(inputs, STANDARD, AS_OF))


def test_undated_and_tied_filings_count_as_in_the_standard_rating(spark):
    held = spark.createDataFrame([rule_row(i, r) for i, r in enumerate(STANDARD.financial)], METRIC_RULES_SCHEMA)
    assert as_dict(rate_by_table(golden_inputs(spark), held, GOLDEN_AS_OF)) == GOLDEN_STANDARD


@pytest.mark.parametrize("table", [MICRO_TABLE, OTHER_TABLE])
def test_filings_are_scored_before_they_are_sorted(spark, data_root, inputs, table):
    filings = inputs.micro if table == MICRO_TABLE else inputs.other
    totals = filing_totals(filings, read_metric_rules(spark, f"{data_root}/odd"), table)
    plan = totals._jdf.queryExecution().executedPlan().toString()
    picks = [line for line in plan.splitlines() if "partial_max(struct(" in line]
    assert picks and not any("lambda" in line or "amounts" in line for line in picks), plan


def test_without_rules_only_attributes_count(spark, inputs):
    none = spark.createDataFrame([], METRIC_RULES_SCHEMA)
    assert as_dict(rate_by_table(inputs, none, AS_OF)) == as_dict(rating(inputs, STANDARD.with_financial(()), AS_OF))
    assert points_per_rule(inputs, none).count() == 0


def test_another_rule_adds_its_points_alone(spark, data_root, inputs):
    rules = read_metric_rules(spark, f"{data_root}/odd")
    more = rules.unionByName(spark.createDataFrame([rule_row(9999, SignRule("", "equity", 1, 2, 3))], METRIC_RULES_SCHEMA))
    per_rule = {(r[0], r[1]): r[2] for r in points_per_rule(inputs, more).collect()}
    assert {k: v for k, v in per_rule.items() if k[1] != 9999} == {(r[0], r[1]): r[2] for r in points_per_rule(inputs, rules).collect()}
    before, after = as_dict(rate_by_table(inputs, rules, AS_OF)), as_dict(rate_by_table(inputs, more, AS_OF))
    assert after == {company: points + per_rule[company, 9999] for company, points in before.items()}


def test_ten_thousand_rules(spark, data_root, inputs):
    rules = read_metric_rules(spark, f"{data_root}/odd")
    copies = 10_000 // rules.count()
    many = rules.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).withColumn("rule_id", F.col("rule_id") * 100_000 + F.col("copy"))
    attributes = as_dict(rating(inputs, STANDARD.with_financial(()), AS_OF))
    once, often = as_dict(rate_by_table(inputs, rules, AS_OF)), as_dict(rate_by_table(inputs, many.drop("copy"), AS_OF))
    assert often == {company: attributes[company] + copies * (points - attributes[company]) for company, points in once.items()}


@pytest.mark.parametrize("fault", [{"value_column": "missing"}, {"previous_column": "missing"}, {"source_table": "none"}, {"family": "other"}])
def test_faulty_rules_are_refused(spark, data_root, inputs, fault):
    rules = read_metric_rules(spark, f"{data_root}/odd").limit(1).withColumns({k: F.lit(v) for k, v in fault.items()})
    with pytest.raises(RuleError, match=next(iter(fault.values()))):
        rate_by_table(inputs, rules, AS_OF)
