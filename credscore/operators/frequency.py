"""Relative frequency of values, as the banded rules use it.

``pct`` of a value is 100 × its count / the largest count among banded values, rounded half up,
computed in exact integer arithmetic. Counts come from a partial (map-side) aggregation, so a value
held by a third of all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credscore.operators.rules import FrequencyRule
from credscore.operators.sizing import checked_broadcast


def half_up_percent(n: Column, top: Column) -> Column:
    """round(100 × n / top) half up for non-negative integers, exactly."""
    num = n * 200 + top
    den = top * 2
    return ((num - F.pmod(num, den)) / den).cast("int")


def relative_frequency(rows: DataFrame, column: str, banded: Column, weight: Column | None = None) -> DataFrame:
    """One row per banded value of ``column``: its (weighted) count ``n`` and ``pct``.

    The largest count is a scalar subquery, evaluated once and distributed as a value.
    """
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    counts = rows.where(banded).groupBy(F.col(column)).agg(F.sum(w).alias("n"))
    top = counts.agg(F.max("n")).scalar()
    return counts.select(column, "n", half_up_percent(F.col("n"), top).alias("pct"))


def frequency_tables(
    rows: DataFrame, rules: Sequence[FrequencyRule], weight: Column | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """All frequency rules' tables in one pass: (*within, rule, value, n, pct).

    Each row emits one (rule, value) entry per rule where its value is banded; one aggregation
    counts them all, and a per-rule maximum (one row per rule) gives ``pct``. With ``within``, values are
    counted apart for each of its combinations.
    """
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    entries = F.array(
        *[
            F.when(r.is_banded(), F.struct(F.lit(r.name).alias("rule"), F.col(r.column).alias("value")))
            for r in rules
        ]
    )
    counts = (
        rows.select(*within, F.explode(entries).alias("e"), w.alias("w"))
        .where(F.col("e").isNotNull())
        .groupBy(*within, F.col("e.rule").alias("rule"), F.col("e.value").alias("value"))
        .agg(F.sum("w").alias("n"))
    )
    tops = counts.groupBy(*within, "rule").agg(F.max("n").alias("top"))
    return counts.join(F.broadcast(tops), [*within, "rule"]).select(
        *within, "rule", "value", "n", half_up_percent(F.col("n"), F.col("top")).alias("pct")
    )


def attach_frequencies(
    rows: DataFrame,
    rules: Sequence[FrequencyRule],
    source: DataFrame | None = None,
    weight: Column | None = None,
    broadcast_limit: int | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``pct_<rule>`` to ``rows`` for every frequency rule, counting over ``source``.

    The frequency table is checkpointed (it is small and read once per rule); its size then
    decides between a broadcast and a shuffled join.
    """
    if not rules:
        return rows
    table = checked_broadcast(frequency_tables(rows if source is None else source, rules, weight, within), broadcast_limit)
    for r in rules:
        lookup = table.where(F.col("rule") == r.name).select(
            F.col("value").alias(f"_value_{r.name}"), F.col("pct").alias(f"pct_{r.name}"), *[F.col(c).alias(f"_{c}") for c in within]
        )
        same = rows[r.column] == lookup[f"_value_{r.name}"]
        for c in within:
            same &= rows[c] == lookup[f"_{c}"]
        rows = rows.join(lookup, same, "left").drop(f"_value_{r.name}", *[f"_{c}" for c in within])
    return rows
