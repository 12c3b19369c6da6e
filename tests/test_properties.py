"""Laws of the rating: order, partitioning and repeats do not matter; older filings change nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from credscore.operators.scoring import breakdown, company_points, score_rows
from credscore.plans.rating import AS_OF, rating
from credscore.presets import PARITY, STANDARD
from credscore.sources.tables import Inputs

from fixtures import GOLDEN_AS_OF, GOLDEN_STANDARD, as_dict, golden_inputs


def test_order_partitioning_and_repeats_do_not_matter(spark, data_root):
    inputs = Inputs.from_folder(spark, f"{data_root}/odd")
    base = as_dict(rating(inputs, STANDARD, AS_OF))
    shuffled = Inputs(
        inputs.register.unionByName(inputs.register).repartition(5).orderBy(F.rand(7)),
        inputs.micro.unionByName(inputs.micro.limit(500)).repartition(3, "filed_at"),
        inputs.other.repartition(11),
    )
    assert as_dict(rating(shuffled, STANDARD, AS_OF)) == base


def test_older_filing_changes_nothing(spark):
    inputs = golden_inputs(spark)
    old = inputs.micro.where("filing_id = 2").withColumn("filing_id", F.lit(99).cast("long")).withColumn(
        "enddate", F.lit(dt.date(2001, 12, 31))
    )
    more = Inputs(inputs.register, inputs.micro.unionByName(old), inputs.other)
    assert as_dict(rating(more, STANDARD, GOLDEN_AS_OF)) == GOLDEN_STANDARD


def test_one_row_per_company_and_breakdown_sums(spark, data_root):
    inputs = Inputs.from_folder(spark, f"{data_root}/odd")
    companies = company_points(score_rows(inputs, STANDARD, AS_OF), STANDARD)
    numbers = inputs.register.select("companynumber").distinct().count()
    assert companies.count() == numbers == companies.select("companynumber").distinct().count()
    parts = breakdown(companies, STANDARD).groupBy("companynumber").agg(
        F.sum(F.coalesce("points", F.lit(0))).alias("points")
    )
    assert as_dict(parts) == as_dict(companies)
    checks = companies.select(
        F.max(F.abs(F.col("points") - F.col("attribute_points") - F.col("financial_points"))),
        F.max(F.abs(F.col("financial_points") - F.col("trend_points") - F.col("sign_points"))),
    ).first()
    assert tuple(checks) == (0, 0)


def test_single_row_companies_stay_in_range(spark, data_root):
    inputs = Inputs.from_folder(spark, f"{data_root}/odd")
    companies = company_points(score_rows(inputs, STANDARD, AS_OF), STANDARD).where("profile_rows = 1")
    low, high = companies.agg(F.min("points"), F.max("points")).first()
    assert -225 <= low <= high <= 150


def test_parity_weights_match_the_expanded_profile(spark, data_root):
    inputs = Inputs.from_folder(spark, f"{data_root}/odd")
    rows = score_rows(inputs, PARITY, AS_OF, ties=True)
    from credscore.operators.profile import build_profile_parity

    expanded = build_profile_parity(inputs.register, inputs.micro, inputs.other).count()
    assert rows.agg(F.sum("profile_rows")).first()[0] == expanded


def test_a_hot_group_of_register_copies_changes_nothing(spark, data_root):
    inputs = Inputs.from_folder(spark, f"{data_root}/odd")
    base = as_dict(rating(inputs, STANDARD, AS_OF))
    one = inputs.register.limit(1)
    copies = inputs.register.count() // 2
    hot = one.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).select(*inputs.register.columns)
    heavy = Inputs(inputs.register.unionByName(hot), inputs.micro, inputs.other)
    assert as_dict(rating(heavy, STANDARD, AS_OF)) == base
