"""Assembling the company profile: each distinct register row with its latest filings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from credscore.operators.latest import latest_per_key, latest_period_rows
from credscore.schemas import (
    FILER_KEY,
    KEY,
    MICRO_AMOUNTS,
    OTHER_BALANCES,
    PERIOD_END,
    PROFILE_COLUMNS,
    REGISTER_COLUMNS,
)


def distinct_register(register: DataFrame) -> DataFrame:
    """Distinct register rows.

    Copies are removed map-side before the shuffle, which hashes all nine columns, so even a
    group of copies holding a large share of the register spreads out. The joins by company
    number then shuffle the distinct rows once, and the per-company sums reuse that partitioning.
    """
    return register.select(*REGISTER_COLUMNS).distinct()


def keyed(side: DataFrame) -> DataFrame:
    """A per-filer table keyed by ``companynumber`` for joining to register rows."""
    return side.withColumnRenamed(FILER_KEY, KEY)


def build_profile(register: DataFrame, micro: DataFrame, other: DataFrame) -> DataFrame:
    """The standard profile: distinct register rows with the amount text of their latest filings.

    Filings join on the exact number; unregistered numbers drop out, and a company without a
    filing keeps NULL amounts. Each side has at most one row per number, so there is one profile
    row per distinct register row.
    """
    m = keyed(latest_per_key(micro, list(MICRO_AMOUNTS)))
    o = keyed(latest_per_key(other, list(OTHER_BALANCES)))
    return distinct_register(register).join(m, KEY, "left").join(o, KEY, "left").select(*PROFILE_COLUMNS)


def tied_amounts(filings: DataFrame, amounts: tuple[str, ...]) -> DataFrame:
    """Distinct amount texts among each filer's filings on its latest period end."""
    return latest_period_rows(filings.select(FILER_KEY, PERIOD_END, *amounts))


def build_profile_parity(register: DataFrame, micro: DataFrame, other: DataFrame) -> DataFrame:
    """The profile as the original job built it: every tied latest filing counts.

    A register row pairs with every distinct amount text among its tied micro filings and every
    one among its tied other filings, so rows are distinct in all 34 columns by construction.
    """
    m = keyed(tied_amounts(micro, MICRO_AMOUNTS).drop(PERIOD_END))
    o = keyed(tied_amounts(other, OTHER_BALANCES).drop(PERIOD_END))
    return distinct_register(register).join(m, KEY, "left").join(o, KEY, "left").select(*PROFILE_COLUMNS)

