"""Band edges, blanks and malformed values for every rule and reader."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from credscore.functions.amounts import read_amount
from credscore.functions.dates import read_dmy_date
from credscore.operators.frequency import half_up_percent
from credscore.presets import (
    ACCOUNTS,
    AGE,
    CATEGORY,
    CATEGORY_PARITY,
    COUNTRY,
    INDUSTRY,
    SIGNS,
    STATUS,
    TOWN,
    TRENDS,
)

AS_OF_DATE = dt.date(2018, 3, 1)


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def points(spark, rule, values):
    df = one_column(spark, values).withColumnRenamed("v", rule.column)
    return [r[0] for r in df.select(rule.expression(f"DATE'{AS_OF_DATE.isoformat()}'")).collect()]


def test_country(spark):
    assert points(spark, COUNTRY, ["ENGLAND", " england", "Ireland", "", None, "United Kingdom "]) == [10, 2, 7, 2, -5, 2]


def test_status(spark):
    assert points(spark, STATUS, ["active", "Active - Proposal to Strike off", "LIQUIDATION", "", None]) == [10, -2, -100, -2, -10]


def test_accounts(spark):
    values = ["FULL", "Small", "Total Exemption Small", "AUDITED ABRIDGED", "dormant", "NO ACCOUNTS FILED", None,
              "MICRO ENTITY", "total  exemption full"]
    assert points(spark, ACCOUNTS, values) == [10, 5, 2, 0, -5, -10, -10, None, None]


def test_industry_prefixes(spark):
    prefixes = [34, 35, 36, 40, 41, 43, 44, 54, 55, 63, 64, 66, 67, 98, 99]
    expected = [5, 10, 5, 5, 10, 10, 5, 5, 10, 10, 10, 10, 5, 5, -10]
    assert points(spark, INDUSTRY, [f"{p}110 - Made up" for p in prefixes]) == expected
    assert points(spark, INDUSTRY, ["None Supplied", "", " 35110", "3", None]) == [5, 5, 5, 5, -10]


def test_age_in_days(spark):
    as_of = dt.date(2018, 3, 1)
    days = [-183, -182, 547, 548, 1642, 1643, 3467, 3468]
    texts = [(as_of - dt.timedelta(days=d)).strftime("%d/%m/%Y") for d in days]
    assert points(spark, AGE, texts) == [-10, -5, -5, 1, 1, 5, 5, 10]


def test_age_text(spark):
    assert points(spark, AGE, ["31/02/2010", "2010-02-01", "1/2/2010", "001/02/2010", " 1/2/2010", "unknown", None]) == [
        -10, -10, 5, -10, -10, -10, -10,
    ]


def test_dates(spark):
    df = one_column(spark, ["29/02/2016", "29/02/2015", "1/13/2010", "12/1/2010", "1/2/10"])
    assert [r[0] for r in df.select(read_dmy_date("v")).collect()] == [
        dt.date(2016, 2, 29), None, None, dt.date(2010, 1, 12), None,
    ]


def test_amounts(spark):
    values = ["0.5", "3000000000", "1,000", "-0.01", " 12 ", "(500)", "n/a", "", "5.", ".5", "+5", "1.234", "-", None]
    expected = [Decimal("0.50"), Decimal("3000000000.00"), None, Decimal("-0.01"), Decimal("12.00"), None, None, None,
                None, None, None, None, None, None]
    got = [r[0] for r in one_column(spark, values).select(read_amount("v")).collect()]
    assert got == expected


def test_trend_and_sign(spark):
    trend = TRENDS[0]
    df = spark.createDataFrame([("-1", "-2"), ("0", "0"), ("5", None), ("1", "2"), ("9999999999.99", "9999999999.98")],
                               f"{trend.current} string, {trend.previous} string")
    assert [r[0] for r in df.select(trend.expression()).collect()] == [5, 0, 0, -5, 5]
    sign = SIGNS[2]
    assert [r[0] for r in one_column(spark, ["0.5", "3000000000", "1,000", "-0.01"]).withColumnRenamed("v", sign.column)
            .select(sign.expression()).collect()] == [5, 5, 0, -5]


@pytest.mark.parametrize(
    "rule,pcts,expected",
    [
        (CATEGORY, [0, 39, 40, 69, 70, 100], [1, 1, 4, 4, 7, 7]),
        (TOWN, [0, 39, 40, 69, 70, 100], [1, 1, 4, 4, 7, 7]),
        (CATEGORY_PARITY, [3, 4, 5, 7, 10, 39, 40, 68, 69, 99, 100], [1, None, 4, None, 1, None, 4, 4, None, None, 1]),
    ],
)
def test_frequency_bands(spark, rule, pcts, expected):
    df = spark.createDataFrame([("Made Up Value", p) for p in pcts], f"{rule.column} string, pct int")
    assert [r[0] for r in df.select(rule.expression("pct")).collect()] == expected


def test_missing_frequency_values(spark):
    df = spark.createDataFrame([(None, None), ("", None), ("london", None), ("LONDON ", 50)], "regaddress_posttown string, pct int")
    assert [r[0] for r in df.select(TOWN.expression("pct")).collect()] == [-5, -5, 10, 4]


def test_half_up_percent(spark):
    # counts against a maximum of 200: 78 -> 39, 79 -> 39.5 -> 40, 138 -> 69, 139 -> 69.5 -> 70
    df = spark.createDataFrame([(78,), (79,), (138,), (139,), (200,), (1,)], "n long")
    got = [r[0] for r in df.select(half_up_percent(F.col("n"), F.lit(200))).collect()]
    assert got == [39, 40, 69, 70, 100, 1]
