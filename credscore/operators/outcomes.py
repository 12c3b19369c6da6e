"""What became of rated companies: failures by rating, and rule points learned from them.

A case is a company that was active in one register snapshot and is still listed in the next. It fails if it is in liquidation
by then. Its rules are scored as they stood at the earlier snapshot.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from credscore.operators.rules import RuleSet, ValueRule
from credscore.operators.scoring import total_sql
from credscore.operators.snapshots import following_date, rule_points, snapshot_dates
from credscore.schemas import KEY, SNAPSHOT_DATE
from credscore.session import checkpoint_root

#: Points that double the odds of survival.
DOUBLE_ODDS = 20
#: Average cases added to those of each value, so that rare values stay near the average.
PRIOR_CASES = 20
#: Rule whose points follow from the status itself, which is the same in all cases.
STATUS = "status"
#: A company's register rows that aren't active, and those in liquidation, counted as if each were worth a point.
NOT_ACTIVE = ValueRule("rows_not_active", "companystatus", ((("active",), 0),), other=1, missing=1)
IN_LIQUIDATION = ValueRule("rows_in_liquidation", "companystatus", ((("liquidation",), 1),), other=0, missing=0)


def cases(snapshots: DataFrame, micro: DataFrame, other: DataFrame, rules: RuleSet) -> DataFrame:
    """A row for each case: its company, dates, whether it ``failed``, whether it is ``last``, each rule's points and ``points``."""
    counted = RuleSet((*rules.attributes, NOT_ACTIVE, IN_LIQUIDATION), rules.financial)
    rated = rule_points(snapshots, micro, other, counted).where(F.col(KEY).isNotNull()).withColumn("dates", snapshot_dates(snapshots))
    # a company has a row for each snapshot at most
    state = F.struct(F.col(SNAPSHOT_DATE).alias("later"), (F.col(IN_LIQUIDATION.name) > 0).alias("failed"))
    following = F.lead(state).over(W.partitionBy(KEY).orderBy(SNAPSHOT_DATE))
    known = rated.withColumns({"next": following, "due": following_date("dates"), "last_date": F.array_max("dates")})
    known = known.where((F.col(NOT_ACTIVE.name) == 0) & (F.col("next.later") == F.col("due")))
    return known.select(
        KEY, SNAPSHOT_DATE, "next.later", "next.failed", (F.col("due") == F.col("last_date")).alias("last"),
        "profile_rows", *rules.names, F.expr(total_sql(rules.names)).alias("points"),
    )


def failure_by_points(found: DataFrame) -> DataFrame:
    """(points, cases, failures, probability) of ``cases``; the probability never rises with the points.

    It is the monotonic fit with the least squared error, each points value weighing as much as it has cases."""
    checkpoint_root(found.sparkSession)
    counts = found.groupBy("points").agg(F.count("*").alias("cases"), F.sum(F.col("failed").cast("bigint")).alias("failures")).checkpoint()
    if counts.isEmpty():
        return counts.withColumn("probability", F.lit(None).cast("double"))
    rates = counts.select("*", F.col("points").cast("double").alias("x"), (F.col("failures") / F.col("cases")).alias("y"), F.col("cases").cast("double").alias("w"))
    fit = IsotonicRegression(featuresCol="x", labelCol="y", weightCol="w", predictionCol="probability", isotonic=False).fit(rates)
    return fit.transform(rates).select("points", "cases", "failures", "probability")


def learned_points(found: DataFrame, rules: RuleSet) -> DataFrame:
    """(rule, standard_points, cases, failures, points) learned from all ``cases`` but those of the last snapshot.

    For each value of a rule, survivals against failures give log odds. A logistic regression over the rules' log odds then
    tells how much each rule adds to the others; a rule never counts the wrong way round. Values without cases get 0 points.
    """
    checkpoint_root(found.sparkSession)
    names = [n for n in rules.names if n != STATUS]
    found = found.select("last", "failed", *[F.col(n).cast("int").alias(n) for n in names]).checkpoint()
    learning = (~F.col("last")).cast("bigint")
    values = found.unpivot(["last", "failed"], names, "rule", "standard_points").groupBy("rule", "standard_points").agg(
        F.sum(learning).alias("cases"), F.sum(learning * F.col("failed").cast("bigint")).alias("failures")
    ).checkpoint()
    total, failed = found.where("NOT last").agg(F.count("*"), F.sum(F.col("failed").cast("bigint"))).first()
    if not failed or failed == total:  # nothing to tell apart
        return values.withColumn("points", F.lit(0))
    rate = failed / total
    odds = F.log((F.col("cases") - F.col("failures") + PRIOR_CASES * (1 - rate)) / (F.col("failures") + PRIOR_CASES * rate)) - math.log((1 - rate) / rate)
    values = values.withColumn("odds", odds)

    key = lambda rule, points: F.concat_ws(":", rule, F.coalesce(points.cast("string"), F.lit("")))
    table = values.agg(F.map_from_entries(F.collect_list(F.struct(key(F.col("rule"), F.col("standard_points")), "odds")))).scalar()
    rows = found.where("NOT last").withColumn("odds", table)
    features = F.array(*[F.element_at("odds", key(F.lit(n), F.col(n))) for n in names])
    rows = rows.select(array_to_vector(features).alias("features"), (~F.col("failed")).cast("double").alias("label"))
    fit = LogisticRegression(regParam=1e-4, standardization=False, lowerBoundsOnCoefficients=Matrices.dense(1, len(names), [0.0] * len(names))).fit(rows)
    weight = F.create_map(*[F.lit(x) for pair in zip(names, map(float, fit.coefficients)) for x in pair])
    points = F.round(DOUBLE_ODDS / math.log(2) * F.col("odds") * F.element_at(weight, F.col("rule")))
    return values.select("rule", "standard_points", "cases", "failures", points.cast("int").alias("points"))
