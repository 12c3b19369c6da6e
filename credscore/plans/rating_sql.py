"""The rating written as plain SQL (DuckDB dialect), as an independent statement of the results.

The Spark jobs in ``credscore.plans`` never run this SQL; the test suite runs it in DuckDB over
the same parquet tables (registered as views under their table names) and compares the results
with the Spark output. Each constant is one complete query.
"""

from __future__ import annotations

from credscore.schemas import MICRO_AMOUNTS, MICRO_STEMS, OTHER_BALANCES, PROFILE_REGISTER_COLUMNS, REGISTER_COLUMNS

AS_OF = "DATE '2026-01-01'"


def amount(x: str) -> str:
    """SQL reading an amount text as an exact decimal, NULL when it is not a plain number."""
    return rf"TRY_CAST(regexp_extract({x}, '^\s*(-?[0-9]+(\.[0-9]{{1,2}})?)\s*$', 1) AS DECIMAL(20,2))"


def dmy_date(x: str) -> str:
    return rf"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE) END"


def age_years(x: str, as_of: str = AS_OF) -> str:
    return f"CAST(round(date_diff('day', {dmy_date(x)}, {as_of}) / 365) AS INTEGER)"


def prefix2(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, '^[0-9]{{2}}') THEN CAST(substr({x}, 1, 2) AS INTEGER) END"


_REG_COLS = ", ".join(REGISTER_COLUMNS)
_PROFILE_REG = ", ".join(f"r.{c}" for c in PROFILE_REGISTER_COLUMNS)
_MICRO = ", ".join(MICRO_AMOUNTS)
_OTHER = ", ".join(OTHER_BALANCES)


def latest(table: str, cutoff: str | None = None) -> str:
    """Latest filing per number: latest enddate, then greatest filing_id."""
    received = f" AND filed_at < {cutoff}" if cutoff else ""
    return (
        f"SELECT * EXCLUDE (pick) FROM (SELECT *, row_number() OVER (PARTITION BY registrationnumber "
        f"ORDER BY enddate DESC, filing_id DESC) AS pick FROM {table} "
        f"WHERE registrationnumber IS NOT NULL AND enddate IS NOT NULL{received}) WHERE pick = 1"
    )


def tied(table: str, amounts: str) -> str:
    """Distinct amount texts of the filings on each number's latest period end."""
    return (
        f"SELECT DISTINCT f.registrationnumber, {', '.join('f.' + a.strip() for a in amounts.split(','))} "
        f"FROM {table} f JOIN (SELECT registrationnumber, max(enddate) AS last_end FROM {table} "
        f"WHERE registrationnumber IS NOT NULL AND enddate IS NOT NULL GROUP BY registrationnumber) x "
        f"ON f.registrationnumber = x.registrationnumber AND f.enddate = x.last_end"
    )


def profile_ctes(parity: bool = False, cutoff: str | None = None) -> str:
    """CTEs ``reg``, ``lm``, ``lo`` and ``prof`` (the standard or parity profile)."""
    if parity:
        lm, lo = tied("micro_filings", _MICRO), tied("other_filings", _OTHER)
    else:
        lm, lo = latest("micro_filings", cutoff), latest("other_filings", cutoff)
    return (
        f"reg AS (SELECT DISTINCT {_REG_COLS} FROM company_register),\n"
        f"lm AS ({lm}),\nlo AS ({lo}),\n"
        f"prof AS (SELECT DISTINCT {_PROFILE_REG}, {', '.join('lm.' + c for c in MICRO_AMOUNTS)}, "
        f"{', '.join('lo.' + c for c in OTHER_BALANCES)} FROM reg r "
        f"LEFT JOIN lm ON r.companynumber = lm.registrationnumber "
        f"LEFT JOIN lo ON r.companynumber = lo.registrationnumber)"
    )


_CATEGORY_LISTED = (
    "'private limited company', "
    "'pri/ltd by guar/nsc (private, limited by guarantee, no share capital)'"
)


def scored_ctes(parity: bool = False, cutoff: str | None = None, as_of: str = AS_OF) -> str:
    """Profile CTEs plus ``catpct``, ``townpct`` and ``scored`` (23 rule columns and row_points)."""
    if parity:
        category_bands = (
            "WHEN cp.pct BETWEEN 0 AND 3 OR cp.pct BETWEEN 10 AND 38 OR cp.pct = 100 THEN 1 "
            "WHEN cp.pct BETWEEN 5 AND 6 OR cp.pct BETWEEN 40 AND 68 THEN 4"
        )
        category_missing, town_missing = "NULL", "NULL"
    else:
        category_bands = (
            "WHEN cp.pct BETWEEN 70 AND 100 THEN 7 WHEN cp.pct BETWEEN 40 AND 69 THEN 4 "
            "WHEN cp.pct BETWEEN 0 AND 39 THEN 1"
        )
        category_missing, town_missing = "-5", "-5"
    trends = ",\n  ".join(
        f"CASE WHEN {amount('p.current' + s)} > {amount('p.previous' + s)} THEN 5 "
        f"WHEN {amount('p.current' + s)} < {amount('p.previous' + s)} THEN -5 ELSE 0 END AS trend_{s}"
        for s in MICRO_STEMS
    )
    signs = ",\n  ".join(
        f"CASE WHEN {amount('p.' + c)} > 0 THEN 5 WHEN {amount('p.' + c)} < 0 THEN -5 ELSE 0 END AS sign_{c}"
        for c in OTHER_BALANCES
    )
    age = age_years("p.incorporationdate", as_of)
    pre = prefix2("p.siccode_sictext_1")
    rules = (
        "country, category, status, age, accounts_category, industry, town, "
        + ", ".join(f"trend_{s}" for s in MICRO_STEMS)
        + ", "
        + ", ".join(f"sign_{c}" for c in OTHER_BALANCES)
    )
    row_points = " + ".join(f"coalesce({r.strip()}, 0)" for r in rules.split(","))
    return f"""{profile_ctes(parity, cutoff)},
catfreq AS (SELECT companycategory AS v, count(*) AS n FROM prof
  WHERE companycategory IS NOT NULL AND lower(companycategory) NOT IN ({_CATEGORY_LISTED}) GROUP BY 1),
catpct AS (SELECT v, n, CAST((200 * n + (SELECT max(n) FROM catfreq)) // (2 * (SELECT max(n) FROM catfreq)) AS INTEGER) AS pct FROM catfreq),
townfreq AS (SELECT regaddress_posttown AS v, count(*) AS n FROM prof
  WHERE regaddress_posttown IS NOT NULL AND regaddress_posttown <> '' AND lower(regaddress_posttown) <> 'london' GROUP BY 1),
townpct AS (SELECT v, n, CAST((200 * n + (SELECT max(n) FROM townfreq)) // (2 * (SELECT max(n) FROM townfreq)) AS INTEGER) AS pct FROM townfreq),
rule_points AS (SELECT p.*, cp.pct AS category_pct, tp.pct AS town_pct, {age} AS age_years,
  CASE WHEN p.countryoforigin IS NULL THEN -5
       WHEN lower(p.countryoforigin) IN ('england', 'united kingdom', 'uk', 'great britain') THEN 10
       WHEN lower(p.countryoforigin) IN ('scotland', 'wales', 'northern ireland', 'ireland') THEN 7 ELSE 2 END AS country,
  CASE WHEN p.companycategory IS NULL THEN {category_missing}
       WHEN lower(p.companycategory) IN ({_CATEGORY_LISTED}) THEN 10 {category_bands} END AS category,
  CASE WHEN p.companystatus IS NULL THEN -10 WHEN lower(p.companystatus) = 'active' THEN 10
       WHEN lower(p.companystatus) = 'liquidation' THEN -100 ELSE -2 END AS status,
  CASE WHEN {age} BETWEEN 10 AND 9999 THEN 10 WHEN {age} BETWEEN 5 AND 9 THEN 5
       WHEN {age} BETWEEN 2 AND 4 THEN 1 WHEN {age} BETWEEN 0 AND 1 THEN -5 ELSE -10 END AS age,
  CASE WHEN p.accounts_accountcategory IS NULL THEN -10
       WHEN lower(p.accounts_accountcategory) = 'full' THEN 10
       WHEN lower(p.accounts_accountcategory) IN ('group', 'initial', 'medium', 'small') THEN 5
       WHEN lower(p.accounts_accountcategory) IN ('audit exemption subsidiary', 'filing exemption subsidiary',
            'partial exemption', 'total exemption full', 'total exemption small') THEN 2
       WHEN lower(p.accounts_accountcategory) IN ('unaudited abridged', 'audited abridged') THEN 0
       WHEN lower(p.accounts_accountcategory) IN ('accounts type not available', 'dormant') THEN -5
       WHEN lower(p.accounts_accountcategory) = 'no accounts filed' THEN -10 END AS accounts_category,
  CASE WHEN p.siccode_sictext_1 IS NULL THEN -10
       WHEN {pre} = 35 OR {pre} BETWEEN 41 AND 43 OR {pre} BETWEEN 55 AND 63 OR {pre} BETWEEN 64 AND 66 THEN 10
       WHEN {pre} = 99 THEN -10 ELSE 5 END AS industry,
  CASE WHEN p.regaddress_posttown IS NULL OR p.regaddress_posttown = '' THEN {town_missing}
       WHEN lower(p.regaddress_posttown) = 'london' THEN 10
       WHEN tp.pct BETWEEN 70 AND 100 THEN 7 WHEN tp.pct BETWEEN 40 AND 69 THEN 4 WHEN tp.pct BETWEEN 0 AND 39 THEN 1 END AS town,
  {trends},
  {signs}
  FROM prof p LEFT JOIN catpct cp ON p.companycategory = cp.v LEFT JOIN townpct tp ON p.regaddress_posttown = tp.v),
scored AS (SELECT *, CAST({row_points} AS BIGINT) AS row_points FROM rule_points)"""


RULE_NAMES = (
    ["country", "category", "status", "age", "accounts_category", "industry", "town"]
    + [f"trend_{s}" for s in MICRO_STEMS]
    + [f"sign_{c}" for c in OTHER_BALANCES]
)
TREND_NAMES = [f"trend_{s}" for s in MICRO_STEMS]
SIGN_NAMES = [f"sign_{c}" for c in OTHER_BALANCES]
ATTRIBUTE_NAMES = RULE_NAMES[:7]


def _sum_of(names: list[str]) -> str:
    return " + ".join(f"coalesce({n}, 0)" for n in names)


def rating_sql(parity: bool = False, cutoff: str | None = None, as_of: str = AS_OF) -> str:
    return (
        f"WITH {scored_ctes(parity, cutoff, as_of)}\n"
        "SELECT companynumber, CAST(sum(row_points) AS BIGINT) AS points FROM scored GROUP BY companynumber"
    )


FINAL_RATING_SQL = rating_sql()
FINAL_RATING_PARITY_SQL = rating_sql(parity=True)
RATING_POINT_IN_TIME_SQL = rating_sql(cutoff="TIMESTAMPTZ '2024-01-01 00:00:00+00'", as_of="DATE '2024-01-01'")


def _subtotal(names: list[str]) -> str:
    return (
        f"WITH {scored_ctes()}\nSELECT companynumber, CAST(sum({_sum_of(names)}) AS BIGINT) AS points "
        "FROM scored GROUP BY companynumber"
    )


ATTRIBUTE_SUBTOTAL_SQL = _subtotal(ATTRIBUTE_NAMES)
TREND_SUBTOTAL_SQL = _subtotal(TREND_NAMES)
SIGN_SUBTOTAL_SQL = _subtotal(SIGN_NAMES)
FINANCIAL_SUBTOTAL_SQL = _subtotal(TREND_NAMES + SIGN_NAMES)

RATING_SUBTOTALS_SQL = f"""WITH {scored_ctes()}
SELECT companynumber, CAST(count(*) AS BIGINT) AS profile_rows,
  CAST(sum({_sum_of(ATTRIBUTE_NAMES)}) AS BIGINT) AS attribute_points,
  CAST(sum({_sum_of(TREND_NAMES)}) AS BIGINT) AS trend_points,
  CAST(sum({_sum_of(SIGN_NAMES)}) AS BIGINT) AS sign_points,
  CAST(sum({_sum_of(TREND_NAMES + SIGN_NAMES)}) AS BIGINT) AS financial_points,
  CAST(sum(row_points) AS BIGINT) AS points
FROM scored GROUP BY companynumber"""

SCORED_PROFILE_SQL = f"WITH {scored_ctes()}\nSELECT companynumber, {', '.join(RULE_NAMES)}, row_points FROM scored"

RATING_BREAKDOWN_SQL = f"""WITH {scored_ctes()},
sums AS (SELECT companynumber, {', '.join(f'CAST(sum({n}) AS INTEGER) AS {n}' for n in RULE_NAMES)}
  FROM scored GROUP BY companynumber)
SELECT companynumber, rule, points FROM sums UNPIVOT INCLUDE NULLS (points FOR rule IN ({', '.join(RULE_NAMES)}))"""


def _rule_sql(column: str, rule: str, extra: str = "", parity: bool = False) -> str:
    extras = f", {extra}" if extra else ""
    return f"WITH {scored_ctes(parity)}\nSELECT companynumber, {column}{extras}, {rule} AS points FROM scored"


SCORE_COUNTRY_SQL = _rule_sql("countryoforigin", "country")
SCORE_STATUS_SQL = _rule_sql("companystatus", "status")
SCORE_ACCOUNTS_CATEGORY_SQL = _rule_sql("accounts_accountcategory", "accounts_category")
SCORE_AGE_SQL = _rule_sql("incorporationdate", "age", "age_years")
SCORE_INDUSTRY_SQL = _rule_sql("siccode_sictext_1", "industry")
SCORE_CATEGORY_SQL = _rule_sql("companycategory", "category", "category_pct AS pct")
SCORE_TOWN_SQL = _rule_sql("regaddress_posttown", "town", "town_pct AS pct")
SCORE_CATEGORY_PARITY_SQL = _rule_sql("companycategory", "category", "category_pct AS pct", parity=True)
SCORE_TOWN_PARITY_SQL = _rule_sql("regaddress_posttown", "town", "town_pct AS pct", parity=True)

SCORE_TREND_SQL = f"""WITH {profile_ctes()}
SELECT p.companynumber, s.metric, s.current_value, s.previous_value,
  CASE WHEN s.current_value > s.previous_value THEN 5 WHEN s.current_value < s.previous_value THEN -5 ELSE 0 END AS points
FROM prof p, LATERAL (VALUES {', '.join(f"('{s}', {amount('p.current' + s)}, {amount('p.previous' + s)})" for s in MICRO_STEMS)})
  AS s(metric, current_value, previous_value)"""

SCORE_SIGN_SQL = f"""WITH {profile_ctes()}
SELECT p.companynumber, s.metric, s.value,
  CASE WHEN s.value > 0 THEN 5 WHEN s.value < 0 THEN -5 ELSE 0 END AS points
FROM prof p, LATERAL (VALUES {', '.join(f"('{c}', {amount('p.' + c)})" for c in OTHER_BALANCES)}) AS s(metric, value)"""

COMPANY_PROFILE_SQL = f"WITH {profile_ctes()}\nSELECT * FROM prof"
COMPANY_PROFILE_PARITY_SQL = f"WITH {profile_ctes(parity=True)}\nSELECT * FROM prof"

CATEGORY_FREQUENCY_SQL = f"WITH {scored_ctes()}\nSELECT v AS companycategory, CAST(n AS BIGINT) AS n, pct FROM catpct"
TOWN_FREQUENCY_SQL = f"WITH {scored_ctes()}\nSELECT v AS regaddress_posttown, CAST(n AS BIGINT) AS n, pct FROM townpct"
