"""Small hand-made inputs for the rule tests. All companies, numbers and amounts are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from credscore.schemas import MICRO_AMOUNTS, MICRO_SCHEMA, OTHER_BALANCES, OTHER_SCHEMA, REGISTER_SCHEMA
from credscore.sources.tables import Inputs

GOLDEN_AS_OF = "2018-03-01"

# (number, country, category, status, incorporated, accounts, industry, town); made up for the test.
GOLDEN_COMPANIES = [
    ("C1", "United Kingdom", "Private Limited Company", "Active", "01/01/2000", "FULL", "62012 - Software", "LONDON"),
    ("C2", "Scotland", "Partnership", "Active", "01/03/2011", "SMALL", "47110 - Retail", "LEEDS"),
    ("C3", "France", "Partnership", "Liquidation", "01/03/2015", "DORMANT", "99999 - Dormant", "LEEDS"),
    ("C4", None, None, None, None, None, None, None),
    ("C5", "", "Public Company", "In Administration", "unknown", "MICRO ENTITY", "None Supplied", ""),
    ("C6", "uk", "Private Limited Company", "ACTIVE", "01/09/2017", "TOTAL EXEMPTION FULL", "35110 - Power", "YORK"),
    ("C7", "Wales", "Private Limited Company", "Active", "01/03/2013", "AUDITED ABRIDGED", "01110 - Crops", "London"),
]

# (filing_id, number, enddate, current amounts, previous amount); a single value applies to all nine.
GOLDEN_MICRO = [
    (1, "C1", dt.date(2016, 12, 31), "1", "2"),
    (2, "C1", dt.date(2017, 12, 31), "200", "100"),
    (3, "C2", dt.date(2017, 12, 31), ["200", "200", "200", "200", "100", "100", None, "50", "50"], "100"),
    (4, "C3", dt.date(2017, 6, 30), "-50", "100"),
    (5, "C6", None, "200", "100"),
    (6, "C7", dt.date(2017, 12, 31), "200", "100"),
    (7, "C7", dt.date(2017, 12, 31), "100", "100"),
    (8, "C9", dt.date(2017, 12, 31), "200", "100"),
]

# (filing_id, number, enddate, every balance)
GOLDEN_OTHER = [
    (1, "C1", dt.date(2017, 12, 31), "10"),
    (2, "C3", dt.date(2017, 6, 30), "-10"),
    (3, "C5", dt.date(2017, 12, 31), "0"),
    (4, "C6", dt.date(2017, 12, 31), "10"),
    (5, "C6", dt.date(2017, 12, 31), "10"),
]

GOLDEN_STANDARD = {"C1": 150, "C2": 56, "C3": -178, "C4": -55, "C5": -6, "C6": 76, "C7": 47}
GOLDEN_PARITY = {"C1": 150, "C2": 50, "C3": -184, "C4": -45, "C5": -1, "C6": 76, "C7": 139}

RECEIVED = dt.datetime(2018, 1, 15, 12, 0, 0)


def register_rows(rows: list[tuple]) -> list[tuple]:
    """Register tuples in schema order from (number, country, category, status, date, accounts, industry, town)."""
    return [(n, n, country, cat, status, born, acc, sic, town) for n, country, cat, status, born, acc, sic, town in rows]


def micro_rows(rows: list[tuple]) -> list[tuple]:
    out = []
    for fid, number, end, current, previous in rows:
        cur = current if isinstance(current, list) else [current] * 9
        amounts = []
        for c in cur:
            amounts += [c, previous]
        out.append((fid, number, end, RECEIVED, *amounts))
    return out


def other_rows(rows: list[tuple]) -> list[tuple]:
    return [(fid, number, end, RECEIVED, *([value] * len(OTHER_BALANCES))) for fid, number, end, value in rows]


def make_inputs(spark: SparkSession, register: list[tuple], micro: list[tuple], other: list[tuple]) -> Inputs:
    assert len(MICRO_AMOUNTS) == 18
    return Inputs(
        spark.createDataFrame(register_rows(register), REGISTER_SCHEMA),
        spark.createDataFrame(micro_rows(micro), MICRO_SCHEMA),
        spark.createDataFrame(other_rows(other), OTHER_SCHEMA),
    )


def golden_inputs(spark: SparkSession) -> Inputs:
    return make_inputs(spark, GOLDEN_COMPANIES, GOLDEN_MICRO, GOLDEN_OTHER)


def as_dict(df: DataFrame, key: str = "companynumber", value: str = "points") -> dict:
    return {r[key]: r[value] for r in df.collect()}
