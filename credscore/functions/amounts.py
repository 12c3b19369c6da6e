"""Reading money amounts that the filing exports store as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from credscore.functions.sqltext import literal, quote

# A readable amount: optional blanks, optional minus, digits, optionally a point and one or two
# digits, optional blanks. Anything else (thousands separators, brackets, words, empty text) is
# unknown.
AMOUNT_PATTERN = r"^\s*(-?[0-9]+(\.[0-9]{1,2})?)\s*$"


def amount_sql(c: str) -> str:
    """SQL for the exact decimal(38,2) value of the amount text ``c`` (an SQL expression), or NULL."""
    p = literal(AMOUNT_PATTERN)
    return f"CASE WHEN {c} RLIKE {p} THEN TRY_CAST(trim(regexp_extract({c}, {p}, 1)) AS DECIMAL(38,2)) END"


def read_amount(name: str) -> Column:
    """The exact decimal(20,2) value of an amount column, or NULL when it does not read as one or
    has more than 18 whole digits."""
    return F.expr(f"TRY_CAST({amount_sql(quote(name))} AS DECIMAL(20,2))")


def is_unreadable_amount(name: str) -> Column:
    """True for amount text that is present but does not read as a number (empty text included)."""
    c = quote(name)
    return F.expr(f"{c} IS NOT NULL AND NOT {c} RLIKE {literal(AMOUNT_PATTERN)}")
