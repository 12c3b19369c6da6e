"""Ratings over time: as filings stood at a past moment, incremental updates, and safe reruns."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credscore.operators.drift import add_summaries, spread
from credscore.operators.outcomes import cases, failure_by_points, learned_points
from credscore.operators.rules import RuleSet
from credscore.operators.snapshots import rating_periods
from credscore.operators.standing import STANDING, changed_standing, standing
from credscore.plans.rating import AS_OF, rating, run_rating
from credscore.presets import STANDARD
from credscore.schemas import KEY, MICRO_TABLE, OTHER_TABLE, SNAPSHOTS_TABLE
from credscore.session import shared_path
from credscore.sinks.tables import add_batch, next_batch, overwrite_table, read_keyed, start_keyed
from credscore.sources.tables import Inputs, read_table

POINT_IN_TIME = "2024-01-01T00:00:00Z"
POINT_IN_TIME_AS_OF = "2024-01-01"
DRIFT_MONTHS = [dt.date(year, month, 1) for year in (2023, 2024, 2025) for month in range(1, 13)]
UPSERT_CUTOFF = "2025-07-01T00:00:00Z"


def rating_at(inputs: Inputs, moment: str, as_of: str | dt.date | None) -> DataFrame:
    """The rating as filings stood at ``moment``: later receipts do not exist, even for old periods."""
    return rating(inputs.received_before(moment), STANDARD, as_of)


def rating_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    return rating_at(Inputs.from_folder(spark, folder), POINT_IN_TIME, POINT_IN_TIME_AS_OF)


def rating_movement(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs.from_folder(spark, folder)
    before = rating_at(inputs, POINT_IN_TIME, POINT_IN_TIME_AS_OF).withColumnRenamed("points", "before_points")
    after = rating(inputs, STANDARD, AS_OF).withColumnRenamed("points", "after_points")
    return (
        before.join(after, KEY)
        .where(F.col("before_points") != F.col("after_points"))
        .withColumn("change", F.col("after_points") - F.col("before_points"))
    )


def update_rating(spark: SparkSession, new: Inputs, table: str, rules: RuleSet = STANDARD) -> None:
    """Bring the standings in ``table`` up to date with the filings in ``new``, which alone are read.

    Companies without a later filing keep their rows; points of register attributes stay as they were."""
    held = read_keyed(spark, table, STANDING, [KEY])
    add_batch(changed_standing(held, new, rules), table, next_batch(spark, table))


def rating_upsert_new_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the rating as of the cutoff, then bring it up to date by merging changed companies."""
    table = shared_path(spark, "tables", "rating_upsert")
    inputs = Inputs.from_folder(spark, folder)
    start_keyed(standing(inputs.received_until(UPSERT_CUTOFF), STANDARD, AS_OF), table)
    update_rating(spark, inputs.received_after(UPSERT_CUTOFF), table)
    return read_keyed(spark, table, STANDING, [KEY]).select(KEY, "points")


def final_rating_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Run the rating job twice over a table an older run left behind; the table ends as one run's output."""
    out = shared_path(spark, "tables", "final_rating_rerun")
    run_rating(spark, folder, out, as_of=POINT_IN_TIME_AS_OF)
    run_rating(spark, folder, out, as_of=AS_OF)
    return run_rating(spark, folder, out, as_of=AS_OF)


def _snapshot_inputs(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [read_table(spark, folder, t) for t in (SNAPSHOTS_TABLE, MICRO_TABLE, OTHER_TABLE)]


def rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every company's rating through time as periods, with register and filings as they stood."""
    output = shared_path(spark, "tables", "rating_history")
    overwrite_table(rating_periods(*_snapshot_inputs(spark, folder), STANDARD), output)
    return spark.read.parquet(output)


def failure_probability(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a company with given points is in liquidation at the next snapshot."""
    return failure_by_points(cases(*_snapshot_inputs(spark, folder), STANDARD))


def learned_rule_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points for every rule's values, learned from which active companies went into liquidation."""
    return learned_points(cases(*_snapshot_inputs(spark, folder), STANDARD), STANDARD)


def rating_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of the ratings of each month and year from 2023 to 2025, from stored monthly summaries."""
    stored = shared_path(spark, "tables", f"rating_summaries-{uuid.uuid4().hex}")
    add_summaries(rating_history(spark, folder), DRIFT_MONTHS, stored)
    return spread(spark, stored)
