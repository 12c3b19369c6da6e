"""Seven hand-made companies whose points under both rule sets are worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from credscore.operators.scoring import breakdown, company_points, score_rows
from credscore.plans.rating import rating
from credscore.presets import PARITY, STANDARD

from fixtures import GOLDEN_AS_OF, GOLDEN_PARITY, GOLDEN_STANDARD, as_dict, golden_inputs

EXPECTED_RULES = {
    # R1..R7 for standard, then trend and sign subtotals
    "C1": (10, 10, 10, 10, 10, 10, 10, 45, 35),
    "C2": (7, 7, 10, 5, 5, 5, 7, 10, 0),
    "C3": (2, 7, -100, 1, -5, -10, 7, -45, -35),
    "C4": (-5, -5, -10, -10, -10, -10, -5, 0, 0),
    "C5": (2, 4, -2, -10, None, 5, -5, 0, 0),
    "C6": (10, 10, 10, -5, 2, 10, 4, 0, 35),
    "C7": (7, 10, 10, 5, 0, 5, 10, 0, 0),
}


def test_standard_ratings(spark):
    assert as_dict(rating(golden_inputs(spark), STANDARD, GOLDEN_AS_OF)) == GOLDEN_STANDARD


def test_parity_ratings(spark):
    assert as_dict(rating(golden_inputs(spark), PARITY, GOLDEN_AS_OF, ties=True)) == GOLDEN_PARITY


def test_rule_points_and_subtotals(spark):
    companies = company_points(score_rows(golden_inputs(spark), STANDARD, GOLDEN_AS_OF), STANDARD)
    attrs = ["country", "category", "status", "age", "accounts_category", "industry", "town"]
    got = {
        r["companynumber"]: tuple(r[a] for a in attrs) + (r["trend_points"], r["sign_points"])
        for r in companies.collect()
    }
    assert got == EXPECTED_RULES


def test_breakdown_sums_to_rating(spark):
    inputs = golden_inputs(spark)
    companies = company_points(score_rows(inputs, STANDARD, GOLDEN_AS_OF), STANDARD)
    parts = breakdown(companies, STANDARD)
    assert parts.count() == 7 * 23
    sums = as_dict(parts.groupBy("companynumber").agg(F.sum(F.coalesce("points", F.lit(0))).alias("points")))
    assert sums == GOLDEN_STANDARD


def test_unlisted_accounts_category_has_null_points(spark):
    companies = company_points(score_rows(golden_inputs(spark), STANDARD, GOLDEN_AS_OF), STANDARD)
    c5 = companies.where("companynumber = 'C5'").select("accounts_category").first()
    assert c5[0] is None
