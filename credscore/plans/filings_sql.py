"""Filing-level outputs as plain SQL (DuckDB dialect), an independent statement of their results."""

from __future__ import annotations

from credscore.plans.rating_sql import amount, latest
from credscore.schemas import MICRO_AMOUNTS, OTHER_BALANCES

_HEADER = "filing_id, registrationnumber, enddate, filed_at"


def _typed(table: str, amounts: tuple[str, ...]) -> str:
    cols = ", ".join(f"{amount(c)} AS {c}" for c in amounts)
    return f"SELECT DISTINCT {_HEADER}, {cols} FROM {table}"


def _latest(table: str, amounts: tuple[str, ...]) -> str:
    return f"SELECT {_HEADER}, {', '.join(amounts)} FROM ({latest(table)})"


def _ties(table: str, amounts: tuple[str, ...]) -> str:
    cols = ", ".join(f"f.{c}" for c in (*_HEADER.split(", "), *amounts))
    return (
        f"SELECT DISTINCT {cols} FROM {table} f JOIN (SELECT registrationnumber, max(enddate) AS last_end "
        f"FROM {table} WHERE registrationnumber IS NOT NULL AND enddate IS NOT NULL GROUP BY registrationnumber) x "
        f"ON f.registrationnumber = x.registrationnumber AND f.enddate = x.last_end"
    )


def _tied_periods(table: str, amounts: tuple[str, ...]) -> str:
    return (
        f"SELECT '{table}' AS source_table, registrationnumber, enddate, CAST(count(DISTINCT filing_id) AS BIGINT) AS filings, "
        f"CAST(count(DISTINCT row({', '.join(amounts)})) AS BIGINT) AS distinct_amounts "
        f"FROM ({_ties(table, amounts)}) GROUP BY registrationnumber, enddate HAVING count(DISTINCT filing_id) >= 2"
    )


TYPED_MICRO_FILINGS_SQL = _typed("micro_filings", MICRO_AMOUNTS)
TYPED_OTHER_FILINGS_SQL = _typed("other_filings", OTHER_BALANCES)
LATEST_MICRO_FILING_SQL = _latest("micro_filings", MICRO_AMOUNTS)
LATEST_OTHER_FILING_SQL = _latest("other_filings", OTHER_BALANCES)
LATEST_MICRO_FILING_TIES_SQL = _ties("micro_filings", MICRO_AMOUNTS)
LATEST_OTHER_FILING_TIES_SQL = _ties("other_filings", OTHER_BALANCES)
TIED_LATEST_FILINGS_SQL = (
    _tied_periods("micro_filings", MICRO_AMOUNTS) + "\nUNION ALL\n" + _tied_periods("other_filings", OTHER_BALANCES)
)

LAST_PERIOD_PER_COMPANY_SQL = """WITH
m AS (SELECT registrationnumber, max(enddate) AS last_end, count(DISTINCT filing_id) AS n
      FROM micro_filings WHERE registrationnumber IS NOT NULL GROUP BY registrationnumber),
o AS (SELECT registrationnumber, max(enddate) AS last_end, count(DISTINCT filing_id) AS n
      FROM other_filings WHERE registrationnumber IS NOT NULL GROUP BY registrationnumber)
SELECT coalesce(m.registrationnumber, o.registrationnumber) AS registrationnumber,
       m.last_end AS last_micro_enddate, o.last_end AS last_other_enddate,
       CAST(coalesce(m.n, 0) AS BIGINT) AS micro_filings, CAST(coalesce(o.n, 0) AS BIGINT) AS other_filings
FROM m FULL OUTER JOIN o ON m.registrationnumber = o.registrationnumber"""
