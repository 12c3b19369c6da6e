"""Ranks and shares over a rating population, without a global sort of all companies.

Ranks count companies with strictly better points, so they are computed on the distribution of
points values (one row per value) and joined back, instead of ordering every company in one task.
The ratings are read several times, so each function checkpoints them first: they are computed
once, and a lost executor recomputes nothing upstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credscore.operators.sizing import checked_broadcast
from credscore.session import checkpoint_root


def _order(descending: bool) -> Column:
    return F.col("points").desc() if descending else F.col("points").asc()


def top_with_ties(ratings: DataFrame, k: int, descending: bool = True) -> DataFrame:
    """Companies whose ``rating_rank`` (1 + companies strictly better) is at most ``k``.

    The k-th best value comes from a distributed top-k (``limit`` after ``orderBy``); at most k
    distinct values reach it, so their counts form a table of at most k rows that is broadcast.
    """
    checkpoint_root(ratings.sparkSession)
    ratings = ratings.checkpoint(eager=True)
    ordered = ratings.orderBy(_order(descending)).limit(k)
    cut = (ordered.agg(F.min("points")) if descending else ordered.agg(F.max("points"))).scalar()
    kept = ratings.where(F.col("points") >= cut if descending else F.col("points") <= cut)
    dist = kept.groupBy("points").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy(_order(descending)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = dist.select("points", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1).cast("int").alias("rating_rank"))
    return kept.join(F.broadcast(ranks), "points").where(F.col("rating_rank") <= k)


def top_per_group(members: DataFrame, group: str, k: int) -> DataFrame:
    """(group, company, points, rating_rank) with rank at most ``k`` within each group.

    Counts per (group, points value) combine map-side; the per-group window then runs over
    distinct points values only, cut to the best k by a group limit applied before its shuffle.
    The resulting ranks (at most k per group) are broadcast back when their count allows.
    """
    checkpoint_root(members.sparkSession)
    members = members.checkpoint(eager=True)
    counts = members.groupBy(group, "points").agg(F.count(F.lit(1)).alias("n"))
    by_points = Window.partitionBy(group).orderBy(F.col("points").desc())
    best = counts.withColumn("_dense", F.dense_rank().over(by_points)).where(F.col("_dense") <= k)
    before = by_points.rowsBetween(Window.unboundedPreceding, -1)
    ranks = best.select(
        group, "points", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1).cast("int").alias("rating_rank")
    ).where(F.col("rating_rank") <= k)
    return members.join(checked_broadcast(ranks), [group, "points"])


def shares(ratings: DataFrame) -> DataFrame:
    """Each company's share of companies strictly below and at or below its points."""
    checkpoint_root(ratings.sparkSession)
    ratings = ratings.checkpoint(eager=True)
    dist = ratings.groupBy("points").agg(F.count(F.lit(1)).alias("n"))
    by_points = Window.orderBy("points")
    everything = Window.partitionBy()
    table = dist.select(
        "points",
        F.coalesce(F.sum("n").over(by_points.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("below"),
        F.sum("n").over(by_points.rowsBetween(Window.unboundedPreceding, 0)).alias("at_or_below"),
        F.sum("n").over(everything).alias("total"),
    )
    return ratings.join(table, "points").select(
        *[c for c in ratings.columns],
        (F.col("below") / F.col("total")).alias("share_below"),
        (F.col("at_or_below") / F.col("total")).alias("share_at_or_below"),
    )
