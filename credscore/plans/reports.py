"""Reports over the standard rating: distributions, group summaries, ranks and comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from credscore.functions.text import industry_division
from credscore.operators.frequency import relative_frequency
from credscore.operators.profile import distinct_register
from credscore.operators.ranking import shares, top_per_group, top_with_ties
from credscore.operators.rules import FrequencyRule
from credscore.operators.scoring import company_points, score_rows
from credscore.operators.standing import filing_points, standing
from credscore.plans.rating import AS_OF, rating, standard_rows
from credscore.presets import CATEGORY, PARITY, STANDARD, TOWN
from credscore.schemas import FILING_ID, KEY, MICRO_TABLE, OTHER_TABLE, PERIOD_END
from credscore.sources.tables import Inputs

QUANTILES = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)
# percentile_approx accuracy: rank error at most 1/accuracy of the population.
QUANTILE_ACCURACY = 10_000


def standard_rating(spark: SparkSession, folder: str) -> DataFrame:
    return rating(Inputs.from_folder(spark, folder), STANDARD, AS_OF)


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return standard_rating(spark, folder).groupBy("points").agg(F.count(F.lit(1)).alias("companies"))


def summary_by(rows: DataFrame, group: Column, name: str) -> DataFrame:
    """Per group value: distinct companies on rows with it and their ratings' mean and extremes.

    Scored rows and ratings are both partitioned by company number, so the membership join runs
    without a shuffle; the group aggregation combines map-side, so a hot group costs no more.
    """
    ratings = company_points(rows, STANDARD).select(KEY, "points")
    members = rows.select(KEY, group.alias(name)).distinct()
    return (
        members.join(ratings, KEY)
        .groupBy(name)
        .agg(
            F.count(F.lit(1)).alias("companies"),
            F.avg("points").alias("avg_points"),
            F.min("points").alias("min_points"),
            F.max("points").alias("max_points"),
        )
    )


def rating_by_town(spark: SparkSession, folder: str) -> DataFrame:
    return summary_by(standard_rows(spark, folder), F.col("regaddress_posttown"), "regaddress_posttown")


def rating_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return summary_by(standard_rows(spark, folder), F.col("companycategory"), "companycategory")


def rating_by_industry_division(spark: SparkSession, folder: str) -> DataFrame:
    return summary_by(standard_rows(spark, folder), industry_division("siccode_sictext_1"), "division")


def rating_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    return summary_by(standard_rows(spark, folder), F.col("age"), "age_points")


def rule_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many profile rows get each points value from each rule (NULL as a value)."""
    rows = standard_rows(spark, folder).select(*[F.col(n).cast("int").alias(n) for n in STANDARD.names])
    return (
        rows.unpivot([], STANDARD.names, "rule", "points")
        .groupBy("rule", "points")
        .agg(F.count(F.lit(1)).alias("profile_rows"))
    )


def top_rated_companies(spark: SparkSession, folder: str) -> DataFrame:
    return top_with_ties(standard_rating(spark, folder), 100, descending=True).select(KEY, "points", "rating_rank")


def lowest_rated_companies(spark: SparkSession, folder: str) -> DataFrame:
    return top_with_ties(standard_rating(spark, folder), 100, descending=False).select(KEY, "points", "rating_rank")


def top_rated_per_town(spark: SparkSession, folder: str) -> DataFrame:
    rows = standard_rows(spark, folder)
    ratings = company_points(rows, STANDARD).select(KEY, "points")
    town = F.col("regaddress_posttown")
    members = rows.where(town.isNotNull() & (town != "")).select("regaddress_posttown", KEY).distinct()
    return top_per_group(members.join(ratings, KEY), "regaddress_posttown", 3).select(
        "regaddress_posttown", KEY, "points", "rating_rank"
    )


def rating_percentile(spark: SparkSession, folder: str) -> DataFrame:
    return shares(standard_rating(spark, folder)).select(KEY, "points", "share_below", "share_at_or_below")


def parity_vs_standard_diff(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs.from_folder(spark, folder)
    standard = rating(inputs, STANDARD, AS_OF).withColumnRenamed("points", "standard_points")
    parity = rating(inputs, PARITY, AS_OF, ties=True).withColumnRenamed("points", "parity_points")
    return (
        standard.join(parity, KEY)
        .where(F.col("standard_points") != F.col("parity_points"))
        .withColumn("difference", F.col("parity_points") - F.col("standard_points"))
    )


def approx_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    values = standard_rating(spark, folder).agg(
        F.percentile_approx("points", qs, QUANTILE_ACCURACY).alias("values")
    )
    return values.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("points")))).select(
        F.col("q").cast("double").alias("q"), F.col("points").cast("long").alias("points")
    )


def approx_town_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct company numbers per town (HyperLogLog++, about 1% relative error)."""
    register = Inputs.from_folder(spark, folder).register
    return register.groupBy("regaddress_posttown").agg(
        F.approx_count_distinct(KEY, rsd=0.01).cast("long").alias("companies")
    )


def banded_frequency(spark: SparkSession, folder: str, rule: FrequencyRule) -> DataFrame:
    """How common each banded value of ``rule`` is over the standard profile, most common first."""
    rows = distinct_register(Inputs.from_folder(spark, folder).register)
    return relative_frequency(rows, rule.column, rule.is_banded()).orderBy(F.col("n").desc())


def category_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return banded_frequency(spark, folder, CATEGORY)


def town_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return banded_frequency(spark, folder, TOWN)


def rating_card(spark: SparkSession, folder: str) -> DataFrame:
    """One row per company explaining its rating: subtotals and the filings it was rated on."""
    filings = {"micro": MICRO_TABLE, "other": OTHER_TABLE}
    return standing(Inputs.from_folder(spark, folder), STANDARD, AS_OF).select(
        KEY, "points", "attribute_points",
        filing_points(STANDARD, MICRO_TABLE).alias("trend_points"),  # the standard trends are all of micro filings,
        filing_points(STANDARD, OTHER_TABLE).alias("sign_points"),  # and the signs of other ones
        F.col("register_rows").alias("profile_rows"),
        *[F.col(f"{table}.{c}").alias(f"{name}_{c}") for name, table in filings.items() for c in (PERIOD_END, FILING_ID)],
    )


def discrimination(rows: DataFrame, names: list[str], better: Column, worse: Column) -> DataFrame:
    """How well each points column of ``rows`` tells ``better`` rows from ``worse`` ones: the share of
    pairs of one row of each in which the better row has more points, equal points counting half.

    Rows are first counted by points, of which each rule has few, so no pairs are made. NULL points are 0.
    """
    compared = rows.select(better.alias("better"), worse.alias("worse"), *names).where("better or worse")
    points = F.array(*[F.struct(F.lit(n).alias("rule"), F.coalesce(F.col(n), F.lit(0)).cast("long").alias("points")) for n in names])
    counts = (
        compared.select("better", F.inline(points))
        .groupBy("rule", "points")
        .agg(F.count_if("better").alias("b"), F.count_if(~F.col("better")).alias("w"))
    )
    below = F.coalesce(F.sum("w").over(W.partitionBy("rule").orderBy("points").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    won = F.col("b").cast("double") * (F.col("below") + F.col("w") / 2)
    sums = counts.withColumn("below", below).groupBy("rule").agg(F.sum("b").alias("b"), F.sum("w").alias("w"), F.sum(won).alias("won"))
    every = rows.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("rule"))
    return every.join(sums, "rule", "left").select(
        "rule", F.coalesce("b", F.lit(0)).alias("better_rows"), F.coalesce("w", F.lit(0)).alias("worse_rows"),
        F.try_divide(F.col("won"), F.col("b").cast("double") * F.col("w")).alias("auc"),
    )


def rule_discrimination(spark: SparkSession, folder: str) -> DataFrame:
    """How well each rule, and all of them together, tell active companies from those in liquidation.

    The status rule is left out, as it scores what is to be told apart."""
    names = [n for n in STANDARD.names if n != "status"]
    rows = standard_rows(spark, folder).withColumn("all", F.col("row_points") - F.coalesce("status", F.lit(0)))
    status = F.coalesce(F.lower("companystatus"), F.lit(""))
    found = discrimination(rows, [*names, "all"], status == "active", status == "liquidation")
    return found.withColumnsRenamed({"better_rows": "active_rows", "worse_rows": "liquidation_rows"})
