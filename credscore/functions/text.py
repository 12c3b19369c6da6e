"""Text predicates used by the register rules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from credscore.functions.sqltext import literal_list, quote


def lower_in_sql(c: str, values: Iterable[str]) -> str:
    """Case-insensitive membership: the value lower-cased, not trimmed, is one of ``values``."""
    return f"lower({c}) IN ({literal_list(values)})"


def prefix_sql(c: str) -> str:
    """The first two characters as a whole number when both are digits, else NULL."""
    return f"CASE WHEN {c} RLIKE '^[0-9]{{2}}' THEN CAST(substring({c}, 1, 2) AS INT) END"


def lower_in(name: str, values: Iterable[str]) -> Column:
    return F.expr(lower_in_sql(quote(name), values))


def two_digit_prefix(name: str) -> Column:
    return F.expr(prefix_sql(quote(name)))


def industry_division(name: str) -> Column:
    """The two-digit industry division as text when the code starts with two digits, else NULL."""
    c = quote(name)
    return F.expr(f"CASE WHEN {c} RLIKE '^[0-9]{{2}}' THEN substring({c}, 1, 2) END")


def corrected_number(name: str) -> Column:
    """A register number as it is likely meant: without outer spaces, letters upper-cased, and with the
    leading zeros that one to seven digits lack."""
    lower = "abcdefghijklmnopqrstuvwxyz"
    text = F.translate(F.trim(name), lower, lower.upper())
    return F.when(text.rlike("^[0-9]{1,7}\\z"), F.lpad(text, 8, "0")).otherwise(text)
