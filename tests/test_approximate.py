"""Approximate answers stay within their stated tolerance of the exact ones."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from credscore.plans.reports import QUANTILES, approx_rating_quantiles, approx_town_companies, standard_rating
from credscore.sources.tables import Inputs


def test_quantiles_are_rating_values_near_their_rank(spark, data_root):
    folder = f"{data_root}/sf0.01"
    points = sorted(r["points"] for r in standard_rating(spark, folder).collect())
    n = len(points)
    got = {r["q"]: r["points"] for r in approx_rating_quantiles(spark, folder).collect()}
    assert sorted(got) == sorted(QUANTILES)
    for q, value in got.items():
        first, last = bisect.bisect_left(points, value), bisect.bisect_right(points, value) - 1
        assert first <= last, f"{value} is not a rating value"
        target = q * n
        assert min(abs(p - target) for p in (first, last)) <= 0.01 * n or first <= target <= last


def test_town_counts_within_tolerance(spark, data_root):
    folder = f"{data_root}/odd"
    register = Inputs.from_folder(spark, folder).register
    exact = {
        r[0]: r[1]
        for r in register.groupBy("regaddress_posttown").agg(F.countDistinct("companynumber")).collect()
    }
    got = {r[0]: r[1] for r in approx_town_companies(spark, folder).collect()}
    assert set(got) == set(exact)
    for town, count in exact.items():
        allowed = 2 if count < 40 else 0.05 * count
        assert abs(got[town] - count) <= allowed, town
