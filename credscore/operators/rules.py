"""Scoring rules as data.

A rule names the column it reads and the points it awards; ``expression`` turns it into a Spark
``Column``, so that any number of rules is scored in one projection inside whole-stage codegen.

Attribute rules read register columns. Financial rules read the amounts of one filing table and
are scored on each filing before the latest filing is picked, so only their small integer points
travel through the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credscore.functions.amounts import amount_sql
from credscore.functions.dates import age_years_sql
from credscore.functions.sqltext import literal_list, points_literal, quote
from credscore.functions.text import lower_in_sql, prefix_sql
from credscore.schemas import MICRO_TABLE, OTHER_TABLE

RUN_DATE = "current_date()"


def _chain(branches: Sequence[tuple[str, int | None]], otherwise: int | None) -> str:
    """First-match conditional as SQL; ``otherwise`` when no branch matches."""
    if not branches:
        return points_literal(otherwise)
    whens = " ".join(f"WHEN {cond} THEN {points_literal(pts)}" for cond, pts in branches)
    return f"CASE {whens} ELSE {points_literal(otherwise)} END"


@dataclass(frozen=True)
class Band:
    """An inclusive range of a number and the points it gives."""

    low: int
    high: int
    points: int | None


@dataclass(frozen=True)
class ValueRule:
    """Points for a text value matched lower-cased (not trimmed) against lists of values.

    ``tiers`` are (values, points) pairs tried in order; ``other`` applies to any other non-NULL
    value and ``missing`` to NULL. Either may be None, which gives NULL points.
    """

    name: str
    column: str
    tiers: tuple[tuple[tuple[str, ...], int | None], ...]
    other: int | None
    missing: int | None

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    def sql(self, as_of: str = RUN_DATE) -> str:
        c = quote(self.column)
        return _chain([(f"{c} IS NULL", self.missing)] + [(lower_in_sql(c, v), p) for v, p in self.tiers], self.other)

    def expression(self, as_of: str = RUN_DATE) -> Column:
        return F.expr(self.sql(as_of))


@dataclass(frozen=True)
class AgeRule:
    """Points for the age in rounded 365-day years since a d/M/yyyy date, by inclusive bands.

    Unreadable, missing or out-of-band ages (such as future dates) give ``missing``. ``as_of`` is
    SQL for the scoring date.
    """

    name: str
    column: str
    bands: tuple[Band, ...]
    missing: int | None

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    def age_sql(self, as_of: str = RUN_DATE) -> str:
        return age_years_sql(quote(self.column), as_of)

    def sql(self, as_of: str = RUN_DATE) -> str:
        years = self.age_sql(as_of)
        return _chain([(f"{years} BETWEEN {b.low} AND {b.high}", b.points) for b in self.bands], self.missing)

    def expression(self, as_of: str = RUN_DATE) -> Column:
        return F.expr(self.sql(as_of))


@dataclass(frozen=True)
class PrefixRule:
    """Points for the two-digit number that starts a code, by lists of inclusive ranges.

    NULL text gives ``missing``; text whose first two characters are not digits, or whose number is
    in no range, gives ``other``.
    """

    name: str
    column: str
    tiers: tuple[tuple[tuple[tuple[int, int], ...], int | None], ...]
    other: int | None
    missing: int | None

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    def sql(self, as_of: str = RUN_DATE) -> str:
        c = quote(self.column)
        prefix = prefix_sql(c)
        branches: list[tuple[str, int | None]] = [(f"{c} IS NULL", self.missing)]
        for ranges, pts in self.tiers:
            cond = " OR ".join(f"{prefix} BETWEEN {low} AND {high}" for low, high in ranges)
            branches.append((f"coalesce({cond}, false)", pts))
        return _chain(branches, self.other)

    def expression(self, as_of: str = RUN_DATE) -> Column:
        return F.expr(self.sql(as_of))


@dataclass(frozen=True)
class FrequencyRule:
    """Fixed points for listed values; every other value banded by how common it is.

    A value is *missing* when NULL or one of ``missing_values`` (exact text); it gets ``missing``
    points and is not counted. Listed values (matched lower-cased, not trimmed) get
    ``listed_points``. The remaining *banded* values are counted per exact text over all scored
    rows; ``pct`` is 100 × count / the largest such count, rounded half up, and the first band
    holding ``pct`` gives the points (NULL when none does).
    """

    name: str
    column: str
    listed: tuple[str, ...]
    listed_points: int | None
    bands: tuple[Band, ...]
    missing: int | None
    missing_values: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    def missing_sql(self) -> str:
        c = quote(self.column)
        if self.missing_values:
            return f"({c} IS NULL OR {c} IN ({literal_list(self.missing_values)}))"
        return f"{c} IS NULL"

    def banded_sql(self) -> str:
        return f"NOT {self.missing_sql()} AND NOT {lower_in_sql(quote(self.column), self.listed)}"

    def is_banded(self) -> Column:
        return F.expr(self.banded_sql())

    def sql(self, pct: str) -> str:
        """Points given SQL for the row's ``pct``."""
        band = _chain([(f"{pct} BETWEEN {b.low} AND {b.high}", b.points) for b in self.bands], None)
        return (
            f"CASE WHEN {self.missing_sql()} THEN {points_literal(self.missing)} "
            f"WHEN {lower_in_sql(quote(self.column), self.listed)} THEN {points_literal(self.listed_points)} "
            f"ELSE {band} END"
        )

    def expression(self, pct: str) -> Column:
        return F.expr(self.sql(pct))


@dataclass(frozen=True)
class TrendRule:
    """Points by whether an amount rose or fell against the prior period, on one filing.

    Both amounts are read as decimals; unreadable or missing amounts give ``flat``, as does a
    company without a filing in ``source``.
    """

    name: str
    current: str
    previous: str
    up: int
    flat: int
    down: int
    source: str = MICRO_TABLE
    family: str = field(default="trend")

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.current, self.previous)

    def sql(self) -> str:
        cur, prev = amount_sql(quote(self.current)), amount_sql(quote(self.previous))
        return _chain([(f"{cur} > {prev}", self.up), (f"{cur} < {prev}", self.down)], self.flat)

    def expression(self) -> Column:
        return F.expr(self.sql())


@dataclass(frozen=True)
class SignRule:
    """Points by the sign of one amount; zero, unreadable or missing give ``flat``."""

    name: str
    column: str
    up: int
    flat: int
    down: int
    source: str = OTHER_TABLE
    family: str = field(default="sign")

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    def sql(self) -> str:
        value = amount_sql(quote(self.column))
        return _chain([(f"{value} > 0", self.up), (f"{value} < 0", self.down)], self.flat)

    def expression(self) -> Column:
        return F.expr(self.sql())


AttributeRule = ValueRule | AgeRule | PrefixRule | FrequencyRule
FinancialRule = TrendRule | SignRule


class RuleError(ValueError):
    """A rule set is inconsistent or names columns its tables do not have."""


@dataclass(frozen=True)
class RuleSet:
    """Attribute rules over register rows and financial rules over filings."""

    attributes: tuple[AttributeRule, ...]
    financial: tuple[FinancialRule, ...]

    def __post_init__(self) -> None:
        names = [r.name for r in self.rules]
        if len(set(names)) != len(names):
            raise RuleError(f"rule names repeat: {sorted(n for n in names if names.count(n) > 1)}")

    @property
    def rules(self) -> tuple[AttributeRule | FinancialRule, ...]:
        return self.attributes + self.financial

    @property
    def names(self) -> list[str]:
        return [r.name for r in self.rules]

    @property
    def frequency_rules(self) -> tuple[FrequencyRule, ...]:
        return tuple(r for r in self.attributes if isinstance(r, FrequencyRule))

    def financial_from(self, source: str) -> tuple[FinancialRule, ...]:
        return tuple(r for r in self.financial if r.source == source)

    def family(self, family: str) -> list[str]:
        return [r.name for r in self.financial if r.family == family]

    def validate(self, register: T.StructType, micro: T.StructType, other: T.StructType) -> None:
        """Fail before any scoring when a rule reads a column its table lacks."""
        tables = {"register": register, MICRO_TABLE: micro, OTHER_TABLE: other}
        problems = []
        for rule in self.attributes:
            problems += [f"{rule.name}: register has no {c}" for c in rule.columns if c not in register.fieldNames()]
        for rule in self.financial:
            if rule.source not in tables:
                problems.append(f"{rule.name}: unknown source table {rule.source}")
                continue
            names = tables[rule.source].fieldNames()
            problems += [f"{rule.name}: {rule.source} has no {c}" for c in rule.columns if c not in names]
        if problems:
            raise RuleError("; ".join(problems))

    def with_financial(self, financial: Iterable[FinancialRule]) -> RuleSet:
        return RuleSet(self.attributes, tuple(financial))
