"""Data-quality reports and the data-driven rule set as plain SQL (DuckDB dialect)."""

from __future__ import annotations

from credscore.plans.rating_sql import ATTRIBUTE_SUBTOTAL_SQL, amount, dmy_date, profile_ctes
from credscore.presets import (
    ACCOUNTS_ABRIDGED,
    ACCOUNTS_EXEMPT,
    ACCOUNTS_FULL,
    ACCOUNTS_MIDDLE,
    ACCOUNTS_NONE,
    ACCOUNTS_WEAK,
)
from credscore.schemas import MICRO_AMOUNTS, MICRO_STEMS, OTHER_BALANCES, REGISTER_COLUMNS

_LISTED_ACCOUNTS = ", ".join(
    f"'{v}'"
    for v in ACCOUNTS_FULL + ACCOUNTS_MIDDLE + ACCOUNTS_EXEMPT + ACCOUNTS_ABRIDGED + ACCOUNTS_WEAK + ACCOUNTS_NONE
)

REGISTER_VALIDATION_SQL = f"""WITH reg AS (SELECT DISTINCT {', '.join(REGISTER_COLUMNS)} FROM company_register)
SELECT DISTINCT * FROM (
  SELECT companynumber, 'duplicate_number' AS problem, companynumber AS value FROM reg
    GROUP BY companynumber HAVING count(*) > 1
  UNION ALL
  SELECT companynumber, 'unreadable_date', incorporationdate FROM reg
    WHERE incorporationdate IS NOT NULL AND {dmy_date('incorporationdate')} IS NULL
  UNION ALL
  SELECT companynumber, 'future_date', incorporationdate FROM reg
    WHERE {dmy_date('incorporationdate')} > DATE '2026-01-01'
  UNION ALL
  SELECT companynumber, 'unlisted_accounts', accounts_accountcategory FROM reg
    WHERE accounts_accountcategory IS NOT NULL AND lower(accounts_accountcategory) NOT IN ({_LISTED_ACCOUNTS}))"""

DUPLICATE_REGISTER_NUMBERS_SQL = f"""WITH
raw AS (SELECT companynumber, count(*) AS raw_rows FROM company_register GROUP BY companynumber),
dist AS (SELECT companynumber, count(*) AS distinct_rows
         FROM (SELECT DISTINCT {', '.join(REGISTER_COLUMNS)} FROM company_register) GROUP BY companynumber)
SELECT companynumber, CAST(distinct_rows AS BIGINT) AS distinct_rows, CAST(raw_rows AS BIGINT) AS raw_rows
FROM dist JOIN raw USING (companynumber) WHERE distinct_rows > 1"""


def _quarantine(table: str, amounts: tuple[str, ...]) -> list[str]:
    return [
        f"SELECT '{table}' AS source_table, filing_id, '{c}' AS amount_column, {c} AS value FROM {table} "
        f"WHERE {c} IS NOT NULL AND {amount(c)} IS NULL"
        for c in amounts
    ]


FILING_AMOUNT_QUARANTINE_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    _quarantine("micro_filings", MICRO_AMOUNTS) + _quarantine("other_filings", OTHER_BALANCES)
) + ")"


def _orphans(table: str) -> str:
    return (
        f"SELECT DISTINCT '{table}' AS source_table, filing_id, registrationnumber, "
        f"CASE WHEN registrationnumber IS NULL THEN 'null_number' ELSE 'not_registered' END AS reason FROM {table} "
        f"WHERE registrationnumber IS NULL OR registrationnumber NOT IN (SELECT companynumber FROM company_register)"
    )


ORPHAN_FILINGS_SQL = _orphans("micro_filings") + "\nUNION ALL\n" + _orphans("other_filings")



def _orphan_matches(table: str) -> str:
    upper = "translate(trim(registrationnumber, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    return f"""SELECT '{table}' AS source_table, m.filing_id, m.registrationnumber, m.companynumber,
  m.enddate IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM (
      SELECT registrationnumber AS number, enddate, filing_id FROM {table}
      UNION ALL SELECT companynumber, enddate, filing_id FROM {table}_matched) o
    WHERE o.number = m.companynumber AND (o.enddate > m.enddate OR (o.enddate = m.enddate AND o.filing_id > m.filing_id))
  ) AS becomes_latest
FROM {table}_matched m""", f"""{table}_matched AS (SELECT * FROM (
  SELECT DISTINCT filing_id, registrationnumber, enddate,
    CASE WHEN regexp_full_match({upper}, '[0-9]{{1,7}}') THEN lpad({upper}, 8, '0') ELSE {upper} END AS companynumber
  FROM {table} WHERE registrationnumber NOT IN (SELECT companynumber FROM company_register))
  WHERE companynumber IN (SELECT companynumber FROM company_register))"""


_MATCHES = [_orphan_matches(t) for t in ("micro_filings", "other_filings")]
ORPHAN_FILING_MATCHES_SQL = "WITH " + ",\n".join(m[1] for m in _MATCHES) + "\n" + "\nUNION ALL\n".join(m[0] for m in _MATCHES)

_RESTATED = "\nUNION ALL\n".join(
    f"""SELECT b.filing_id, '{s}' AS metric, b.registrationnumber, b.enddate, a.filing_id AS earlier_filing_id,
  a.current{s} AS first_value, b.previous{s} AS restated_value,
  CAST(coalesce(sign({amount('b.current' + s)} - {amount('b.previous' + s)}) * 5, 0) AS INTEGER) AS points,
  CAST(coalesce(sign({amount('b.current' + s)} - {amount('a.current' + s)}) * 5, 0) AS INTEGER) AS points_on_first_value
FROM counting a JOIN counting b ON a.registrationnumber = b.registrationnumber
  AND year(b.enddate) = year(a.enddate) + 1 AND month(b.enddate) = month(a.enddate)
WHERE {amount('a.current' + s)} <> {amount('b.previous' + s)}"""
    for s in MICRO_STEMS
)
RESTATED_PRIOR_AMOUNTS_SQL = f"""WITH counting AS (
  SELECT * FROM micro_filings WHERE registrationnumber IS NOT NULL AND enddate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY registrationnumber, year(enddate), month(enddate)
                             ORDER BY enddate DESC, filing_id DESC) = 1)
{_RESTATED}"""

COMPANIES_WITHOUT_FILINGS_SQL = """SELECT DISTINCT companynumber FROM company_register
WHERE companynumber NOT IN (
  SELECT registrationnumber FROM micro_filings WHERE registrationnumber IS NOT NULL AND enddate IS NOT NULL
  UNION SELECT registrationnumber FROM other_filings WHERE registrationnumber IS NOT NULL AND enddate IS NOT NULL)"""

_AMOUNT_COLUMNS = ", ".join(MICRO_AMOUNTS + OTHER_BALANCES)

# Rules are read from the rule table as data: each profile amount is unpivoted to
# (row, column, text) and looked up by the rule's column names.
CUSTOM_RULE_SET_SQL = f"""WITH {profile_ctes()},
numbered AS (SELECT row_number() OVER () AS row_id, * FROM prof),
amounts AS (SELECT row_id, col, {amount('txt')} AS v
            FROM (SELECT row_id, {_AMOUNT_COLUMNS} FROM numbered)
            UNPIVOT INCLUDE NULLS (txt FOR col IN ({_AMOUNT_COLUMNS}))),
scored AS (
  SELECT n.companynumber, r.rule_id,
    CASE WHEN r.family = 'trend' THEN
           CASE WHEN cur.v > prev.v THEN r.points_up WHEN cur.v < prev.v THEN r.points_down ELSE r.points_flat END
         ELSE
           CASE WHEN cur.v > 0 THEN r.points_up WHEN cur.v < 0 THEN r.points_down ELSE r.points_flat END
    END AS points
  FROM numbered n CROSS JOIN metric_rules r
  LEFT JOIN amounts cur ON cur.row_id = n.row_id AND cur.col = r.value_column
  LEFT JOIN amounts prev ON prev.row_id = n.row_id AND prev.col = r.previous_column)
SELECT companynumber, rule_id, CAST(sum(points) AS BIGINT) AS points FROM scored GROUP BY companynumber, rule_id"""

STALE_LATEST_FILINGS_SQL = """WITH last AS (
  SELECT registrationnumber, max(enddate) AS last_enddate FROM (
    SELECT registrationnumber, enddate FROM micro_filings WHERE registrationnumber IS NOT NULL AND enddate IS NOT NULL
    UNION ALL
    SELECT registrationnumber, enddate FROM other_filings WHERE registrationnumber IS NOT NULL AND enddate IS NOT NULL)
  GROUP BY registrationnumber),
numbers AS (SELECT DISTINCT companynumber FROM company_register)
SELECT n.companynumber, l.last_enddate,
  CAST(datesub('month', l.last_enddate, DATE '2026-01-01') AS INTEGER) AS months_old
FROM numbers n JOIN last l ON n.companynumber = l.registrationnumber
WHERE datesub('month', l.last_enddate, DATE '2026-01-01') > 18"""

RULE_SET_RATING_SQL = f"""SELECT a.companynumber, CAST(a.points + coalesce(c.points, 0) AS BIGINT) AS points
FROM ({ATTRIBUTE_SUBTOTAL_SQL}) a
LEFT JOIN (SELECT companynumber, sum(points) AS points FROM ({CUSTOM_RULE_SET_SQL}) GROUP BY companynumber) c
  ON a.companynumber = c.companynumber"""
