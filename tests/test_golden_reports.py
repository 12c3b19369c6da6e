"""Reports on the hand-made companies, with their rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from credscore.operators.ranking import shares, top_per_group, top_with_ties
from credscore.operators.standing import standing
from credscore.plans import filings, quality
from credscore.plans.history import rating_at
from credscore.presets import STANDARD

from fixtures import GOLDEN_AS_OF, GOLDEN_STANDARD, as_dict, golden_inputs
from oracle import rows_of

YEAR_END, JUNE = dt.date(2017, 12, 31), dt.date(2017, 6, 30)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("golden")
    inputs = golden_inputs(spark)
    for name, table in (("company_register", inputs.register), ("micro_filings", inputs.micro), ("other_filings", inputs.other)):
        table.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def ids(df) -> list[int]:
    return sorted(r.filing_id for r in df.collect())


def test_latest_filings(spark, folder):
    assert ids(filings.latest_micro_filing(spark, folder)) == [2, 3, 4, 7, 8]  # of C7's two, the greater id
    assert ids(filings.latest_micro_filing_ties(spark, folder)) == [2, 3, 4, 6, 7, 8]
    assert ids(filings.latest_other_filing(spark, folder)) == [1, 2, 3, 5]
    assert ids(filings.latest_other_filing_ties(spark, folder)) == [1, 2, 3, 4, 5]


def test_periods_of_filers(spark, folder):
    assert sorted(rows_of(filings.last_period_per_company(spark, folder))) == [
        ("C1", YEAR_END, YEAR_END, 2, 1), ("C2", YEAR_END, None, 1, 0), ("C3", JUNE, JUNE, 1, 1), ("C5", None, YEAR_END, 0, 1),
        ("C6", None, YEAR_END, 1, 2), ("C7", YEAR_END, None, 2, 0), ("C9", YEAR_END, None, 1, 0),
    ]
    assert sorted(rows_of(filings.tied_latest_filings(spark, folder))) == [
        ("micro_filings", "C7", YEAR_END, 2, 2), ("other_filings", "C6", YEAR_END, 2, 1),
    ]


def test_filings_and_companies_without_each_other(spark, folder):
    assert [(r.source_table, r.filing_id) for r in quality.orphan_filings(spark, folder).collect()] == [("micro_filings", 8)]
    assert [r.companynumber for r in quality.companies_without_filings(spark, folder).collect()] == ["C4"]
    assert quality.duplicate_register_numbers(spark, folder).count() == 0


def test_ratings_before_and_after_filings_arrived(spark):
    without = {"C1": 70, "C2": 46, "C3": -98, "C4": -55, "C5": -6, "C6": 41, "C7": 47}
    assert as_dict(rating_at(golden_inputs(spark), "2018-01-14T00:00:00Z", GOLDEN_AS_OF)) == without
    assert as_dict(rating_at(golden_inputs(spark), "2018-01-17T00:00:00Z", GOLDEN_AS_OF)) == GOLDEN_STANDARD


def test_standings_name_the_filings_rated_on(spark):
    rows = {r.companynumber: r for r in standing(golden_inputs(spark), STANDARD, GOLDEN_AS_OF).collect()}
    assert {k: r.points for k, r in rows.items()} == GOLDEN_STANDARD
    held = {k: (r.micro_filings and r.micro_filings.filing_id, r.other_filings and r.other_filings.filing_id) for k, r in rows.items()}
    assert held == {"C1": (2, 1), "C2": (3, None), "C3": (4, 2), "C4": (None, None), "C5": (None, 3), "C6": (None, 5), "C7": (7, None)}


def test_ranks_and_shares(spark):
    ratings = spark.createDataFrame([("A", 10), ("B", 10), ("C", 5), ("D", 1)], "companynumber string, points long")
    ranks = lambda df: {r.companynumber: r.rating_rank for r in df.collect()}
    assert ranks(top_with_ties(ratings, 1)) == {"A": 1, "B": 1}
    assert ranks(top_with_ties(ratings, 3)) == {"A": 1, "B": 1, "C": 3}
    assert ranks(top_with_ties(ratings, 2, descending=False)) == {"D": 1, "C": 2}
    towns = ratings.selectExpr("companynumber", "points", "if(points > 1, 'LEEDS', 'YORK') as town")
    assert ranks(top_per_group(towns, "town", 2)) == {"A": 1, "B": 1, "D": 1}
    found = {r.companynumber: (r.share_below, r.share_at_or_below) for r in shares(ratings).collect()}
    assert found == {"A": (0.5, 1.0), "B": (0.5, 1.0), "C": (0.25, 0.5), "D": (0.0, 0.25)}
