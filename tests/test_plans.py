"""Plan shape: pushdown, pruning, no Python evaluation, no extra shuffles, fail-fast schemas."""

from __future__ import annotations

import pytest

from credscore.operators.rules import RuleError, RuleSet, SignRule
from credscore.operators.scoring import company_points, score_rows
from credscore.plans.history import POINT_IN_TIME
from credscore.plans.rating import AS_OF, rating
from credscore.presets import STANDARD
from credscore.schemas import MICRO_SCHEMA
from credscore.sources.tables import Inputs, SchemaMismatch, read_declared


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rating_plan_stays_in_the_jvm_and_shuffles_each_input_once(spark, data_root):
    plan = plan_of(rating(Inputs.from_folder(spark, f"{data_root}/sf0.01"), STANDARD, AS_OF))
    assert "PythonEval" not in plan and "ArrowEval" not in plan and "BatchEvalPython" not in plan
    register_shuffles = plan.count("hashpartitioning(companynumber")
    assert register_shuffles == 1, plan


def test_received_cutoff_is_pushed_to_the_scan(spark, data_root):
    inputs = Inputs.from_folder(spark, f"{data_root}/sf0.01").received_before(POINT_IN_TIME)
    plan = plan_of(inputs.micro.select("filing_id"))
    assert "PushedFilters: [IsNotNull(filed_at), LessThan(filed_at" in plan


def test_financial_scoring_reads_only_needed_columns(spark, data_root):
    inputs = Inputs.from_folder(spark, f"{data_root}/sf0.01")
    rules = RuleSet((), (SignRule("sign_equity", "equity", 5, 0, -5),))
    plan = plan_of(company_points(score_rows(inputs, rules, AS_OF), rules))
    other_scan = [line for line in plan.splitlines() if "other_filings" in line][0]
    assert "ReadSchema: struct<filing_id:bigint,registrationnumber:string,enddate:date,equity:string>" in other_scan


def test_missing_declared_column_fails_before_reading(spark, tmp_path):
    path = str(tmp_path / "broken")
    spark.createDataFrame([(1, "X")], "filing_id long, registrationnumber string").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="missing enddate"):
        read_declared(spark, path, MICRO_SCHEMA, "micro_filings")


def test_rule_on_unknown_column_fails_before_scoring(spark, data_root):
    inputs = Inputs.from_folder(spark, f"{data_root}/sf0.001")
    rules = RuleSet((), (SignRule("sign_cash", "cash", 5, 0, -5),))
    with pytest.raises(RuleError, match="other_filings has no cash"):
        score_rows(inputs, rules, AS_OF)


def test_latest_pick_combines_before_its_shuffle(spark, data_root):
    from credscore.plans.filings import latest_micro_filing

    plan = plan_of(latest_micro_filing(spark, f"{data_root}/sf0.01"))
    lines = [line for line in plan.splitlines() if "Exchange hashpartitioning(registrationnumber" in line or "partial_max" in line]
    exchange = next(i for i, line in enumerate(lines) if "Exchange" in line)
    assert any("partial_max" in line for line in lines[exchange + 1:]), plan


def test_tied_filings_are_shuffled_once(spark, data_root):
    from credscore.plans.filings import latest_micro_filing_ties

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of full size
    try:
        plan = plan_of(latest_micro_filing_ties(spark, f"{data_root}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 3, plan  # the filings, and two for the latest period ends
