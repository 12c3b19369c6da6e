"""Building Spark SQL expression text: quoted names and string literals."""

from __future__ import annotations

from collections.abc import Iterable


def quote(name: str) -> str:
    """A column name as a quoted identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """A string literal, with backslashes and quotes escaped."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literal_list(values: Iterable[str]) -> str:
    return ", ".join(literal(v) for v in values)


def points_literal(value: int | None) -> str:
    return "CAST(NULL AS INT)" if value is None else f"CAST({int(value)} AS INT)"
