"""Ratings through time, from dated snapshots of the register and the receipt times of filings.

A company's rating changes when a snapshot comes into force and when a filing arrives that is later than the one held. Its
financial points depend on the latest filings alone, so each such filing counts as a difference in points. The
rating at any moment is the points of the register rows in force plus, for each of these rows, the sum of all differences so far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from credscore.functions.sqltext import quote
from credscore.operators.frequency import attach_frequencies
from credscore.operators.latest import dated
from credscore.operators.rules import FrequencyRule, RuleSet
from credscore.operators.running import over_earlier
from credscore.operators.scoring import company_points, total_sql
from credscore.operators.standing import table_points
from credscore.schemas import (
    FILER_KEY, FILING_ID, KEY, MICRO_TABLE, OTHER_TABLE, PERIOD_END, RECEIVED_AT, REGISTER_COLUMNS, SNAPSHOT_DATE,
)


def start_of(day: Column) -> Column:
    """00:00 UTC of a date, whatever the session's time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400)


def snapshot_dates(snapshots: DataFrame) -> Column:
    """All snapshot dates in order, as one array; there is one for each publication of the register."""
    return snapshots.agg(F.array_sort(F.collect_set(SNAPSHOT_DATE))).scalar()


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(SNAPSHOT_DATE, *REGISTER_COLUMNS).distinct()


def snapshot_points(snapshots: DataFrame, rules: RuleSet) -> DataFrame:
    """Per company and snapshot: profile_rows and the points of each attribute rule, scored as of the snapshot's date.

    How common a town or legal form is counts within the snapshot."""
    attributes = rules.with_financial(())
    rows = attach_frequencies(distinct_snapshots(snapshots), attributes.frequency_rules, within=[SNAPSHOT_DATE])
    scored = {
        r.name: r.expression(quote(f"pct_{r.name}") if isinstance(r, FrequencyRule) else quote(SNAPSHOT_DATE)) for r in attributes.attributes
    }
    return company_points(rows.withColumns(scored).withColumn("profile_rows", F.lit(1).cast("long")), attributes, [SNAPSHOT_DATE])


def points_changes(filings: DataFrame, rules: RuleSet, table: str) -> DataFrame:
    """(companynumber, at, change): how the points of ``table`` change as filings arrive, for one register row."""
    flat = sum(r.flat for r in rules.financial_from(table))
    filing = F.struct(PERIOD_END, FILING_ID, table_points(rules, table).alias("points"))
    arrived = dated(filings).groupBy(F.col(FILER_KEY).alias(KEY), F.col(RECEIVED_AT).alias("at")).agg(F.max(filing).alias("filing"))
    rows = over_earlier(arrived, KEY, "at", {"held": (F.col("filing"), "max")})
    change = F.greatest("held", "filing")["points"] - F.coalesce("held.points", F.lit(flat))
    return rows.select(KEY, "at", change.alias("change")).where("change <> 0")


def following_date(dates: str) -> Column:
    """The snapshot date after a row's own one, null for the last."""
    return F.get(F.filter(dates, lambda d: d > F.col(SNAPSHOT_DATE)), F.lit(0))


def rule_points(snapshots: DataFrame, micro: DataFrame, other: DataFrame, rules: RuleSet) -> DataFrame:
    """Per company and snapshot, the points of every rule when the snapshot came into force, and their sum ``points``.

    Each filing counts from the first snapshot after its receipt. A company's filings are reduced to one for each
    snapshot and table, and go through the snapshots in order together with its register rows."""
    rows = snapshot_points(snapshots, rules).drop("points", "financial_points", "trend_points", "sign_points", "attribute_points")
    dates = snapshot_dates(snapshots)
    for table, filings in ((MICRO_TABLE, micro), (OTHER_TABLE, other)):
        filing = F.struct(PERIOD_END, FILING_ID, *[r.expression().alias(r.name) for r in rules.financial_from(table)])
        since = F.get(F.filter("dates", lambda d: start_of(d) >= F.col(RECEIVED_AT)), F.lit(0))
        arrived = dated(filings).withColumn("dates", dates).select(F.col(FILER_KEY).alias(KEY), since.alias(SNAPSHOT_DATE), filing.alias("filing"))
        arrived = arrived.where(F.col(SNAPSHOT_DATE).isNotNull()).groupBy(KEY, SNAPSHOT_DATE).agg(F.max("filing").alias(table))
        rows = rows.unionByName(arrived, allowMissingColumns=True)
    so_far = W.partitionBy(KEY).orderBy(SNAPSHOT_DATE).rangeBetween(W.unboundedPreceding, W.currentRow)  # with all rows of the same snapshot
    held = rows.withColumns({t: F.max(t).over(so_far) for t in (MICRO_TABLE, OTHER_TABLE)}).where("profile_rows IS NOT NULL")
    points = {r.name: F.col("profile_rows") * F.coalesce(F.col(r.source)[r.name], F.lit(r.flat)) for r in rules.financial}
    return held.withColumns(points).drop(MICRO_TABLE, OTHER_TABLE).withColumn("points", F.expr(total_sql(rules.names)))


def rating_periods(snapshots: DataFrame, micro: DataFrame, other: DataFrame, rules: RuleSet) -> DataFrame:
    """(companynumber, valid_from, valid_to, points): the longest periods in which a company's rating stays the same.

    ``valid_to`` is null for a period that lasts. A company has no rating while the snapshot in force lacks it."""
    register = F.struct("attribute_points", "profile_rows")
    rows = snapshot_points(snapshots, rules).withColumn("dates", snapshot_dates(snapshots))
    nothing = F.lit(None).cast("struct<attribute_points: bigint, profile_rows: bigint>")
    # a company's register rows count from their snapshot's date, and end with the next snapshot unless that holds it too
    bound = lambda day, held: F.struct(start_of(day).alias("at"), held.alias("register"))
    bounds = F.array(bound(F.col(SNAPSHOT_DATE), register), bound(following_date("dates"), nothing))
    entries = rows.select(KEY, F.inline(bounds)).where("at IS NOT NULL").select(KEY, "at", F.lit(0).alias("change"), F.lit(True).alias("turn"), "register")
    arrivals = points_changes(micro, rules, MICRO_TABLE).unionByName(points_changes(other, rules, OTHER_TABLE))
    arrivals = arrivals.select(KEY, "at", "change", F.lit(False).alias("turn"), nothing.alias("register"))
    events = entries.unionByName(arrivals).groupBy(KEY, "at").agg(
        F.sum("change").alias("change"), F.max("turn").alias("turn"), F.max("register").alias("register")
    )
    turn = F.when(F.col("turn"), F.struct("at", "register"))
    events = over_earlier(events, KEY, "at", {"earlier": (F.col("change"), "sum"), "last": (turn, "max")})

    flat = sum(r.flat for r in rules.financial)
    total = lambda held, changes: held["attribute_points"] + held["profile_rows"] * (changes + flat)
    before = total(F.col("last.register"), F.col("earlier"))
    now = total(F.when(F.col("turn"), F.col("register")).otherwise(F.col("last.register")), F.col("earlier") + F.col("change"))
    changed = events.where(~now.eqNullSafe(before)).select(KEY, "at", now.alias("points"))
    periods = over_earlier(changed, KEY, "at", {"valid_to": (F.col("at"), "min")}, later=True)
    return periods.where("points IS NOT NULL").select(KEY, F.col("at").alias("valid_from"), "valid_to", "points")
