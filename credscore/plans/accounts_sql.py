"""The reports on filings over the years as plain SQL (DuckDB dialect)."""

from __future__ import annotations

from credscore.plans.rating_sql import amount
from credscore.schemas import MICRO_STEMS, OTHER_BALANCES


def _stated(table: str, column: str, metric: str, own: bool) -> str:
    month = "date_trunc('month', enddate)" + ("" if own else " - INTERVAL 1 YEAR")
    return (
        f"SELECT registrationnumber AS companynumber, CAST({month} AS DATE) AS month, '{metric}' AS metric, {amount(column)} AS value, "
        f"{not own} AS from_next_year, enddate, {table == 'other_filings'} AS other, filing_id FROM {table}"
    )


ACCOUNTS_HISTORY_SQL = "WITH stated AS (\n" + "\nUNION ALL\n".join(
    [_stated("micro_filings", f"current{s}", s, True) for s in MICRO_STEMS]
    + [_stated("micro_filings", f"previous{s}", s, False) for s in MICRO_STEMS]
    + [_stated("other_filings", b, b, True) for b in OTHER_BALANCES]
) + """)
SELECT companynumber, month, metric, value, from_next_year FROM stated
WHERE value IS NOT NULL AND enddate IS NOT NULL AND companynumber IN (SELECT companynumber FROM company_register)
QUALIFY row_number() OVER (PARTITION BY companynumber, month, metric
                           ORDER BY from_next_year, enddate DESC, other DESC, filing_id DESC) = 1"""

MISSED_FILING_YEARS_SQL = """WITH covered AS (
  SELECT DISTINCT registrationnumber AS companynumber, year(enddate) AS y
  FROM (SELECT registrationnumber, enddate FROM micro_filings UNION ALL SELECT registrationnumber, enddate FROM other_filings)
  WHERE enddate IS NOT NULL AND registrationnumber IN (SELECT companynumber FROM company_register)),
span AS (SELECT companynumber, min(y) AS first_covered, max(y) AS last_covered FROM covered GROUP BY ALL),
missed AS (
  SELECT companynumber, y, last_covered, y - row_number() OVER (PARTITION BY companynumber ORDER BY y) AS run
  FROM (SELECT companynumber, last_covered, unnest(range(first_covered, 2025)) AS y FROM span) ANTI JOIN covered USING (companynumber, y))
SELECT companynumber, CAST(min(y) AS INTEGER) AS first_year, CAST(max(y) AS INTEGER) AS last_year, CAST(count(*) AS INTEGER) AS years,
       max(last_covered) > max(y) AS resumed
FROM missed GROUP BY companynumber, run"""

_AMOUNTS = "\nUNION ALL\n".join(
    [f"SELECT DISTINCT registrationnumber, filing_id, 'm{s}' AS c, current{s} AS t, {amount(f'current{s}')} AS v FROM micro_filings"
     for s in MICRO_STEMS if s != "calledupsharecapital"]
    + [f"SELECT DISTINCT registrationnumber, filing_id, 'o{b}' AS c, {b} AS t, {amount(b)} AS v FROM other_filings" for b in OTHER_BALANCES]
)
INVENTED_AMOUNTS_SQL = f"""WITH digits AS (
  SELECT registrationnumber, CAST(regexp_extract(t, '[1-9]') AS INTEGER) AS d, count(*) AS n
  FROM ({_AMOUNTS}) WHERE v <> 0 AND registrationnumber IS NOT NULL GROUP BY ALL),
totals AS (SELECT registrationnumber, sum(n) AS amounts FROM digits GROUP BY ALL),
compared AS (
  SELECT registrationnumber, amounts, amounts * log10(1 + 1 / d) AS expected, coalesce(n, 0) AS found
  FROM totals CROSS JOIN (SELECT unnest(range(1, 10)) AS d) LEFT JOIN digits USING (registrationnumber, d))
SELECT registrationnumber, CAST(amounts AS BIGINT) AS amounts, sum((found - expected) * (found - expected) / expected) AS distance,
       CASE WHEN amounts >= 110 THEN sum((found - expected) * (found - expected) / expected) > 20.09 END AS suspicious
FROM compared GROUP BY registrationnumber, amounts"""
