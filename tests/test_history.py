"""The rating through time against the rating job run at single moments."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from credscore.operators.drift import QUANTILES, add_summaries, spread
from credscore.operators.outcomes import cases
from credscore.plans.history import failure_probability, learned_rule_points, rating_drift, rating_history
from credscore.plans.rating import rating
from credscore.presets import STANDARD
from credscore.schemas import MICRO_SCHEMA, MICRO_TABLE, OTHER_SCHEMA, OTHER_TABLE, REGISTER_COLUMNS, SNAPSHOTS_SCHEMA, SNAPSHOTS_TABLE
from credscore.sources.tables import Inputs, read_table

from fixtures import as_dict

MOMENTS = {  # the moment, and the snapshot then in force
    "2023-01-01T00:00:00Z": "2023-01-01", "2023-12-31T23:59:59Z": "2023-01-01", "2024-07-15T12:00:00Z": "2024-01-01",
    "2025-01-01T00:00:00Z": "2025-01-01", "2026-06-01T00:00:00Z": "2026-01-01",
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_moment_has_its_rating(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    periods = rating_history(spark, folder).cache()
    snapshots, micro, other = (read_table(spark, folder, t) for t in (SNAPSHOTS_TABLE, MICRO_TABLE, OTHER_TABLE))
    for moment, snapshot in MOMENTS.items():
        at = F.lit(moment).cast("timestamp")
        held = periods.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        register = snapshots.where(F.col("snapshot_date") == snapshot).select(*REGISTER_COLUMNS)
        expected = rating(Inputs(register, micro, other).received_until(moment), STANDARD, snapshot)
        assert as_dict(held) == as_dict(expected)
        assert held.count() == expected.count()
    by_company: dict[str, list] = {}
    for r in sorted(periods.collect(), key=lambda r: (r.companynumber, r.valid_from)):
        by_company.setdefault(r.companynumber, []).append(r)
    for rows in by_company.values():
        for one, two in zip(rows, rows[1:]):
            assert one.valid_to <= two.valid_from
            assert one.valid_to < two.valid_from or one.points != two.points
        assert min(r.valid_from for r in rows) >= dt.datetime(2023, 1, 1)


def known_cases(spark, folder: str) -> list[tuple]:
    """(company, snapshot, next snapshot, failed) by going through the snapshots in order."""
    states: dict[str, dict[str, set]] = defaultdict(lambda: defaultdict(set))
    for r in read_table(spark, folder, SNAPSHOTS_TABLE).select("snapshot_date", "companynumber", "companystatus").collect():
        states[str(r.snapshot_date)][r.companynumber].add((r.companystatus or "").lower())
    dates = sorted(states)
    return [
        (company, one, two, "liquidation" in states[two][company])
        for one, two in zip(dates, dates[1:]) for company, held in states[one].items() if held == {"active"} and company in states[two]
    ]


def falling_fit(rates: list[tuple[float, int]]) -> list[float]:
    """Weighted least squares under values that never rise, by pooling neighbours."""
    blocks: list[list[float]] = []  # sum, weight, rows
    for rate, weight in rates:
        blocks.append([rate * weight, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] < blocks[-1][0] / blocks[-1][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return [total / weight for total, weight, rows in blocks for _ in range(int(rows))]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_failure_probability(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    snapshots, micro, other = (read_table(spark, folder, t) for t in (SNAPSHOTS_TABLE, MICRO_TABLE, OTHER_TABLE))
    counts, points = defaultdict(lambda: [0, 0]), {}
    for company, one, _, failed in known_cases(spark, folder):
        if one not in points:
            inputs = Inputs(snapshots.where(F.col("snapshot_date") == one).select(*REGISTER_COLUMNS), micro, other)
            points[one] = as_dict(rating(inputs.received_until(f"{one}T00:00:00Z"), STANDARD, one))
        counts[points[one][company]][0] += 1
        counts[points[one][company]][1] += failed
    ordered = sorted(counts)
    fit = falling_fit([(counts[p][1] / counts[p][0], counts[p][0]) for p in ordered])
    found = sorted(map(tuple, failure_probability(spark, folder).collect()))
    assert [r[:3] for r in found] == [(p, *counts[p]) for p in ordered]
    assert [r[3] for r in found] == pytest.approx(fit)


def made_up_cases(spark):
    """Cases of companies made up for the test."""
    row = lambda number, year, status, name="A": (number, name, "uk", "Partnership", status, "01/01/2000", "FULL", "62012", "LEEDS", dt.date(year, 1, 1))
    register = [
        row("1", 2023, "Active"), row("1", 2023, "Active"), row("1", 2024, "ACTIVE"), row("1", 2025, "Liquidation"),
        row("2", 2023, "Active"), row("2", 2025, "Active"),  # missing from the snapshot between
        row("3", 2023, "Active"), row("3", 2023, None, "B"), row("3", 2024, "Active"), row("3", 2025, "Active"), row("3", 2025, "Liquidation", "B"),
        row("4", 2023, "Active "), row("4", 2024, None), row("4", 2025, "Active"), row(None, 2023, "Active"), row(None, 2024, "Active"),
    ]
    received, late = dt.datetime(2023, 12, 31), dt.datetime(2024, 1, 1, 0, 0, 1)
    micro = [(i, number, end, at, *["2", "1"] * 9) for i, (number, end, at) in enumerate([("1", dt.date(2022, 12, 31), received), ("1", None, received), (None, dt.date(2023, 6, 30), received)])]
    other = [(i, "1", dt.date(2023, 6, 30), at, *[amount] * 7) for i, (at, amount) in enumerate([(received, "-1"), (received, "1"), (late, "-1")])]
    tables = ((register, SNAPSHOTS_SCHEMA), (micro, MICRO_SCHEMA), (other, OTHER_SCHEMA))
    return cases(*[spark.createDataFrame(rows, schema) for rows, schema in tables], STANDARD)


def test_cases_with_gaps_copies_and_missing_values(spark):
    found = {(r.companynumber, r.snapshot_date.year): (r.failed, r.last, r.trend_currentassets, r.sign_equity) for r in made_up_cases(spark).collect()}
    assert found == {("1", 2023): (False, False, 0, 0), ("1", 2024): (True, True, 5, 5), ("3", 2024): (True, True, 0, 0)}


def test_cases_bring_a_company_together_once(spark):
    plan = made_up_cases(spark)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(companynumber#\w+, \d+\)", plan)) == 1, plan


def test_learned_points_tell_failures_apart(spark, data_root):
    folder = f"{data_root}/sf0.1"
    learned = learned_rule_points(spark, folder).collect()
    tables = [read_table(spark, folder, t) for t in (SNAPSHOTS_TABLE, MICRO_TABLE, OTHER_TABLE)]
    found = cases(*tables, STANDARD).collect()
    names = [n for n in STANDARD.names if n != "status"]
    counts = Counter((n, r[n], r.failed) for r in found if not r.last for n in names)
    values = {(n, r[n]) for r in found for n in names}
    assert {(r.rule, r.standard_points): (r.cases, r.failures) for r in learned} == {
        v: (counts[*v, False] + counts[*v, True], counts[*v, True]) for v in values
    }
    plain = {v: math.log((counts[*v, False] + 1) / (counts[*v, True] + 1)) for v in values}
    points = {(r.rule, r.standard_points): r.points for r in learned}
    held_out = [r for r in found if r.last]
    assert sum(r.failed for r in held_out) >= 100

    def told_apart(table: dict) -> float:
        """The share of pairs of a survivor and a failure in which the survivor has more points."""
        totals = Counter((sum(table[n, r[n]] for n in names), r.failed) for r in held_out)
        below, won, alive, dead = 0, 0.0, 0, 0
        for total in sorted({t for t, _ in totals}):
            won += totals[total, False] * (below + totals[total, True] / 2)
            below += totals[total, True]
            alive, dead = alive + totals[total, False], dead + totals[total, True]
        return won / (alive * dead)

    print("held-out pairs told apart", told_apart(points), "by plain odds", told_apart(plain))
    assert told_apart(points) >= told_apart(plain) - 0.02


def test_drift_keeps_its_error_and_adds_months(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    periods = rating_history(spark, folder).collect()
    held: dict[str, list[int]] = defaultdict(list)
    for year in (2023, 2024, 2025):
        for month in range(1, 13):
            at = dt.datetime(year, month, 1)
            rated = [r.points for r in periods if r.valid_from <= at and (r.valid_to is None or at < r.valid_to)]
            held[f"{at:%Y-%m}"] = rated
            held[f"{year}"] += rated
    found = {(r.period, r.q): (r.ratings, r.points) for r in rating_drift(spark, folder).collect()}
    assert set(found) == {(p, q) for p, rated in held.items() if rated for q in QUANTILES}
    for (period, q), (ratings, points) in found.items():
        rated = held[period]
        assert ratings == len(rated)
        first, last = sum(p < points for p in rated), sum(p <= points for p in rated)
        assert last > first
        assert first - 0.01 * ratings <= q * ratings <= last + 0.01 * ratings

    stored, history = str(tmp_path / "summaries"), rating_history(spark, folder)
    add_summaries(history, [dt.date(2023, 1, 1), dt.date(2023, 2, 1)], stored)
    add_summaries(history, [dt.date(2023, 3, 1)], stored)
    assert {(r.period, r.ratings) for r in spread(spark, stored).collect()} == {
        (p, sum(len(held[f"2023-{m:02}"]) for m in months)) for p, months in (("2023", (1, 2, 3)), ("2023-01", (1,)), ("2023-02", (2,)), ("2023-03", (3,)))
    }
