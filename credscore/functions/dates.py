"""Incorporation dates and company age."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from credscore.functions.sqltext import literal, quote

# Day/month/year with a one- or two-digit day and month and a four-digit year, in full.
DMY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def as_of_sql(as_of: str | dt.date | None) -> str:
    """The scoring date as SQL: a fixed date when given, else the run date."""
    if as_of is None:
        return "current_date()"
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    return f"DATE'{day.isoformat()}'"


def as_of_column(as_of: str | dt.date | None) -> Column:
    return F.expr(as_of_sql(as_of))


def dmy_date_sql(c: str) -> str:
    """SQL reading ``c`` as d/M/yyyy, NULL unless the whole text is such a real calendar day."""
    return f"CASE WHEN {c} RLIKE {literal(DMY_PATTERN)} THEN try_to_date({c}, 'd/M/yyyy') END"


def age_years_sql(c: str, as_of: str) -> str:
    """Days from the date to ``as_of`` over 365, rounded to the nearest integer (halves cannot occur)."""
    return f"CAST(round(datediff({as_of}, {dmy_date_sql(c)}) / 365) AS INT)"


def read_dmy_date(name: str) -> Column:
    """A register date written as d/M/yyyy, or NULL when the text is not such a real calendar day."""
    return F.expr(dmy_date_sql(quote(name)))


def age_in_years(name: str, as_of: str | dt.date | None) -> Column:
    return F.expr(age_years_sql(quote(name), as_of_sql(as_of)))
