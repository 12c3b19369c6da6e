"""Reports over the rating as plain SQL (DuckDB dialect), an independent statement of their results."""

from __future__ import annotations

from credscore.plans.rating_sql import RULE_NAMES, rating_sql, scored_ctes

_RATED = f"""WITH {scored_ctes()},
rated AS (SELECT companynumber, CAST(sum(row_points) AS BIGINT) AS points FROM scored GROUP BY companynumber)"""


def _summary(group: str, name: str, where: str = "") -> str:
    return f"""{_RATED},
members AS (SELECT DISTINCT companynumber, {group} AS {name} FROM scored {where})
SELECT {name}, CAST(count(*) AS BIGINT) AS companies, avg(points) AS avg_points,
       min(points) AS min_points, max(points) AS max_points
FROM members JOIN rated USING (companynumber) GROUP BY {name}"""


RATING_DISTRIBUTION_SQL = f"{_RATED}\nSELECT points, CAST(count(*) AS BIGINT) AS companies FROM rated GROUP BY points"
RATING_BY_TOWN_SQL = _summary("regaddress_posttown", "regaddress_posttown")
RATING_BY_CATEGORY_SQL = _summary("companycategory", "companycategory")
RATING_BY_INDUSTRY_DIVISION_SQL = _summary(
    "CASE WHEN regexp_matches(siccode_sictext_1, '^[0-9]{2}') THEN substr(siccode_sictext_1, 1, 2) END", "division"
)
RATING_BY_AGE_BAND_SQL = _summary("age", "age_points")

RULE_HIT_COUNTS_SQL = f"""WITH {scored_ctes()}
SELECT rule, points, CAST(count(*) AS BIGINT) AS profile_rows
FROM (SELECT {', '.join(f'CAST({n} AS INTEGER) AS {n}' for n in RULE_NAMES)} FROM scored)
UNPIVOT INCLUDE NULLS (points FOR rule IN ({', '.join(RULE_NAMES)}))
GROUP BY rule, points"""


def _ranked(direction: str) -> str:
    return f"""{_RATED}
SELECT companynumber, points, rating_rank FROM (
  SELECT companynumber, points, CAST(rank() OVER (ORDER BY points {direction}) AS INTEGER) AS rating_rank FROM rated)
WHERE rating_rank <= 100"""


TOP_RATED_COMPANIES_SQL = _ranked("DESC")
LOWEST_RATED_COMPANIES_SQL = _ranked("ASC")

TOP_RATED_PER_TOWN_SQL = f"""{_RATED},
members AS (SELECT DISTINCT regaddress_posttown, companynumber FROM scored
            WHERE regaddress_posttown IS NOT NULL AND regaddress_posttown <> '')
SELECT regaddress_posttown, companynumber, points, rating_rank FROM (
  SELECT m.regaddress_posttown, m.companynumber, r.points,
         CAST(rank() OVER (PARTITION BY m.regaddress_posttown ORDER BY r.points DESC) AS INTEGER) AS rating_rank
  FROM members m JOIN rated r USING (companynumber))
WHERE rating_rank <= 3"""

RATING_PERCENTILE_SQL = f"""{_RATED}
SELECT companynumber, points,
  (rank() OVER (ORDER BY points) - 1) / CAST(count(*) OVER () AS DOUBLE) AS share_below,
  count(*) OVER (ORDER BY points RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / CAST(count(*) OVER () AS DOUBLE)
    AS share_at_or_below
FROM rated"""

PARITY_VS_STANDARD_DIFF_SQL = f"""SELECT s.companynumber, s.points AS standard_points, p.points AS parity_points,
  p.points - s.points AS difference
FROM ({rating_sql()}) s JOIN ({rating_sql(parity=True)}) p ON s.companynumber = p.companynumber
WHERE s.points <> p.points"""

RATING_MOVEMENT_SQL = f"""SELECT a.companynumber, b.points AS before_points, a.points AS after_points,
  a.points - b.points AS change
FROM ({rating_sql(cutoff="TIMESTAMPTZ '2024-01-01 00:00:00+00'", as_of="DATE '2024-01-01'")}) b
JOIN ({rating_sql()}) a ON a.companynumber = b.companynumber
WHERE a.points <> b.points"""

RATING_CARD_SQL = f"""WITH {scored_ctes()},
rated AS (SELECT companynumber, CAST(sum(row_points) AS BIGINT) AS points,
  CAST(sum({' + '.join(f'coalesce({n}, 0)' for n in RULE_NAMES[:7])}) AS BIGINT) AS attribute_points,
  CAST(sum({' + '.join(f'coalesce({n}, 0)' for n in RULE_NAMES[7:16])}) AS BIGINT) AS trend_points,
  CAST(sum({' + '.join(f'coalesce({n}, 0)' for n in RULE_NAMES[16:])}) AS BIGINT) AS sign_points,
  CAST(count(*) AS BIGINT) AS profile_rows
  FROM scored GROUP BY companynumber)
SELECT r.*, lm.enddate AS micro_enddate, lm.filing_id AS micro_filing_id,
       lo.enddate AS other_enddate, lo.filing_id AS other_filing_id
FROM rated r LEFT JOIN lm ON r.companynumber = lm.registrationnumber
LEFT JOIN lo ON r.companynumber = lo.registrationnumber"""

_COMPARED_RULES = [(r, f"coalesce({r}, 0)") for r in RULE_NAMES if r != "status"] + [("all", "row_points - coalesce(status, 0)")]
RULE_DISCRIMINATION_SQL = f"""WITH {scored_ctes()},
compared AS (SELECT *, lower(companystatus) = 'active' AS active FROM scored WHERE lower(companystatus) IN ('active', 'liquidation')),
given AS ({" UNION ALL ".join(f"SELECT '{r}' AS rule, active, {p} AS points FROM compared" for r, p in _COMPARED_RULES)}),
ranked AS (SELECT rule, active, rank() OVER w + (count(*) OVER (PARTITION BY rule, points) - 1) / 2 AS place
           FROM given WINDOW w AS (PARTITION BY rule ORDER BY points)),
sums AS (SELECT rule, count_if(active) AS a, count_if(NOT active) AS l, sum(place) FILTER (active) AS places FROM ranked GROUP BY rule)
SELECT r.rule, CAST(coalesce(a, 0) AS BIGINT) AS active_rows, CAST(coalesce(l, 0) AS BIGINT) AS liquidation_rows,
  CASE WHEN a > 0 AND l > 0 THEN (places - a * (a + 1) / 2) / (a * l) END AS auc
FROM (VALUES {", ".join(f"('{r}')" for r, _ in _COMPARED_RULES)}) r(rule) LEFT JOIN sums USING (rule)"""
