"""How the spread of ratings drifts, from one small stored summary for each month.

A month's summary is a quantile sketch of its ratings with their number. Sketches of months add up to those of years, so
neither a new month nor a year needs old ratings.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Size of a sketch. The rank of a quantile is then off by about 0.2% of all ratings.
SKETCH_SIZE = 2000
QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
SUMMARY = "month string, ratings bigint, sketch binary"


def summaries(periods: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """(month, ratings, sketch) of the ratings in force at 00:00 UTC on each of the ``months``' first days."""
    moments = F.array(*[F.struct(F.lit(f"{m:%Y-%m}").alias("month"), F.lit(f"{m:%Y-%m}-01T00:00:00Z").cast("timestamp").alias("at")) for m in months])
    in_force = lambda m: (m["at"] >= F.col("valid_from")) & (F.col("valid_to").isNull() | (m["at"] < F.col("valid_to")))
    rated = periods.select(F.inline(F.filter(moments, in_force)), "points")
    return rated.groupBy("month").agg(F.count("*").alias("ratings"), F.kll_sketch_agg_bigint("points", SKETCH_SIZE).alias("sketch"))


def add_summaries(periods: DataFrame, months: Sequence[dt.date], output: str) -> None:
    """Store the summaries of ``months`` beside those at ``output``; a month that is there already is replaced."""
    rows = summaries(periods, months).withColumn("of", F.col("month"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("of").parquet(output)


def spread(spark: SparkSession, stored: str) -> DataFrame:
    """(period, q, ratings, points): quantiles of each month and year, from the summaries at ``stored`` alone."""
    months = spark.read.schema(SUMMARY).parquet(stored)
    years = months.groupBy(F.substring("month", 1, 4).alias("period")).agg(
        F.sum("ratings").alias("ratings"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch")
    )
    both = months.select(F.col("month").alias("period"), "ratings", "sketch").unionByName(years)
    each = F.array(*[F.struct(F.lit(q).alias("q"), F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias("points")) for q in QUANTILES])
    return both.select("period", "ratings", F.inline(each)).select("period", "q", "ratings", "points")
