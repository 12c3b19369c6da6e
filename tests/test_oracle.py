"""Every query with an SQL statement of its result matches DuckDB on the test tables.

The small scale and the odd copy (NULLs, repeated rows and repeated keys) run every query; the
middle scale runs the rating core.
"""

from __future__ import annotations

import pytest

from credscore import streaming
from credscore.plans import accounts, accounts_sql, export, filings, filings_sql, history, quality, quality_sql, rating, rating_sql, reports
from credscore.plans import reports_sql

from oracle import assert_same_as_sql

CASES = {
    "score_country": (rating.score_country, rating_sql.SCORE_COUNTRY_SQL),
    "score_status": (rating.score_status, rating_sql.SCORE_STATUS_SQL),
    "score_accounts_category": (rating.score_accounts_category, rating_sql.SCORE_ACCOUNTS_CATEGORY_SQL),
    "score_age": (rating.score_age, rating_sql.SCORE_AGE_SQL),
    "score_industry": (rating.score_industry, rating_sql.SCORE_INDUSTRY_SQL),
    "score_category": (rating.score_category, rating_sql.SCORE_CATEGORY_SQL),
    "score_town": (rating.score_town, rating_sql.SCORE_TOWN_SQL),
    "score_category_parity": (rating.score_category_parity, rating_sql.SCORE_CATEGORY_PARITY_SQL),
    "score_town_parity": (rating.score_town_parity, rating_sql.SCORE_TOWN_PARITY_SQL),
    "score_trend": (rating.score_trend, rating_sql.SCORE_TREND_SQL),
    "score_sign": (rating.score_sign, rating_sql.SCORE_SIGN_SQL),
    "scored_profile": (rating.scored_profile, rating_sql.SCORED_PROFILE_SQL),
    "company_profile": (rating.company_profile, rating_sql.COMPANY_PROFILE_SQL),
    "company_profile_parity": (rating.company_profile_parity, rating_sql.COMPANY_PROFILE_PARITY_SQL),
    "attribute_subtotal": (rating.attribute_subtotal, rating_sql.ATTRIBUTE_SUBTOTAL_SQL),
    "trend_subtotal": (rating.trend_subtotal, rating_sql.TREND_SUBTOTAL_SQL),
    "sign_subtotal": (rating.sign_subtotal, rating_sql.SIGN_SUBTOTAL_SQL),
    "financial_subtotal": (rating.financial_subtotal, rating_sql.FINANCIAL_SUBTOTAL_SQL),
    "rating_subtotals": (rating.rating_subtotals, rating_sql.RATING_SUBTOTALS_SQL),
    "rating_breakdown": (rating.rating_breakdown, rating_sql.RATING_BREAKDOWN_SQL),
    "final_rating": (rating.final_rating, rating_sql.FINAL_RATING_SQL),
    "final_rating_parity": (rating.final_rating_parity, rating_sql.FINAL_RATING_PARITY_SQL),
    "rule_set_rating": (rating.rule_set_rating, quality_sql.RULE_SET_RATING_SQL),
    "custom_rule_set": (rating.custom_rule_set, quality_sql.CUSTOM_RULE_SET_SQL),
    "category_frequency": (reports.category_frequency, rating_sql.CATEGORY_FREQUENCY_SQL),
    "town_frequency": (reports.town_frequency, rating_sql.TOWN_FREQUENCY_SQL),
    "typed_micro_filings": (filings.typed_micro_filings, filings_sql.TYPED_MICRO_FILINGS_SQL),
    "typed_other_filings": (filings.typed_other_filings, filings_sql.TYPED_OTHER_FILINGS_SQL),
    "latest_micro_filing": (filings.latest_micro_filing, filings_sql.LATEST_MICRO_FILING_SQL),
    "latest_other_filing": (filings.latest_other_filing, filings_sql.LATEST_OTHER_FILING_SQL),
    "latest_micro_filing_ties": (filings.latest_micro_filing_ties, filings_sql.LATEST_MICRO_FILING_TIES_SQL),
    "latest_other_filing_ties": (filings.latest_other_filing_ties, filings_sql.LATEST_OTHER_FILING_TIES_SQL),
    "last_period_per_company": (filings.last_period_per_company, filings_sql.LAST_PERIOD_PER_COMPANY_SQL),
    "tied_latest_filings": (filings.tied_latest_filings, filings_sql.TIED_LATEST_FILINGS_SQL),
    "rating_distribution": (reports.rating_distribution, reports_sql.RATING_DISTRIBUTION_SQL),
    "rating_by_town": (reports.rating_by_town, reports_sql.RATING_BY_TOWN_SQL),
    "rating_by_category": (reports.rating_by_category, reports_sql.RATING_BY_CATEGORY_SQL),
    "rating_by_industry_division": (reports.rating_by_industry_division, reports_sql.RATING_BY_INDUSTRY_DIVISION_SQL),
    "rating_by_age_band": (reports.rating_by_age_band, reports_sql.RATING_BY_AGE_BAND_SQL),
    "rule_hit_counts": (reports.rule_hit_counts, reports_sql.RULE_HIT_COUNTS_SQL),
    "top_rated_companies": (reports.top_rated_companies, reports_sql.TOP_RATED_COMPANIES_SQL),
    "lowest_rated_companies": (reports.lowest_rated_companies, reports_sql.LOWEST_RATED_COMPANIES_SQL),
    "top_rated_per_town": (reports.top_rated_per_town, reports_sql.TOP_RATED_PER_TOWN_SQL),
    "rating_percentile": (reports.rating_percentile, reports_sql.RATING_PERCENTILE_SQL),
    "parity_vs_standard_diff": (reports.parity_vs_standard_diff, reports_sql.PARITY_VS_STANDARD_DIFF_SQL),
    "rating_movement": (history.rating_movement, reports_sql.RATING_MOVEMENT_SQL),
    "rating_point_in_time": (history.rating_point_in_time, rating_sql.RATING_POINT_IN_TIME_SQL),
    "rating_upsert_new_filings": (history.rating_upsert_new_filings, rating_sql.FINAL_RATING_SQL),
    "final_rating_rerun": (history.final_rating_rerun, rating_sql.FINAL_RATING_SQL),
    "profile_csv_export": (export.profile_csv_export, rating_sql.COMPANY_PROFILE_SQL),
    "warehouse_query_source": (export.warehouse_query_source, rating_sql.COMPANY_PROFILE_SQL),
    "register_validation": (quality.register_validation, quality_sql.REGISTER_VALIDATION_SQL),
    "duplicate_register_numbers": (quality.duplicate_register_numbers, quality_sql.DUPLICATE_REGISTER_NUMBERS_SQL),
    "filing_amount_quarantine": (quality.filing_amount_quarantine, quality_sql.FILING_AMOUNT_QUARANTINE_SQL),
    "orphan_filings": (quality.orphan_filings, quality_sql.ORPHAN_FILINGS_SQL),
    "companies_without_filings": (quality.companies_without_filings, quality_sql.COMPANIES_WITHOUT_FILINGS_SQL),
    "orphan_filing_matches": (quality.orphan_filing_matches, quality_sql.ORPHAN_FILING_MATCHES_SQL),
    "restated_prior_amounts": (quality.restated_prior_amounts, quality_sql.RESTATED_PRIOR_AMOUNTS_SQL),
    "rule_discrimination": (reports.rule_discrimination, reports_sql.RULE_DISCRIMINATION_SQL),
    "rating_card": (reports.rating_card, reports_sql.RATING_CARD_SQL),
    "stale_latest_filings": (quality.stale_latest_filings, quality_sql.STALE_LATEST_FILINGS_SQL),
    "accounts_history": (accounts.accounts_history, accounts_sql.ACCOUNTS_HISTORY_SQL),
    "missed_filing_years": (accounts.missed_filing_years, accounts_sql.MISSED_FILING_YEARS_SQL),
    "invented_amounts": (accounts.invented_amounts, accounts_sql.INVENTED_AMOUNTS_SQL),
    "streaming_latest_filing": (streaming.streaming_latest_filing, filings_sql.LATEST_MICRO_FILING_SQL),
    "streaming_final_rating": (streaming.streaming_final_rating, rating_sql.FINAL_RATING_SQL),
    "streaming_financial_subtotal": (streaming.streaming_financial_subtotal, rating_sql.FINANCIAL_SUBTOTAL_SQL),
    "streaming_amount_quarantine": (streaming.streaming_amount_quarantine, quality_sql.FILING_AMOUNT_QUARANTINE_SQL),
}

CORE = ["final_rating", "final_rating_parity", "rating_breakdown", "scored_profile", "company_profile_parity",
        "custom_rule_set", "latest_micro_filing_ties", "accounts_history", "missed_filing_years", "invented_amounts"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, scale, name):
    query, sql = CASES[name]
    folder = f"{data_root}/{scale}"
    assert_same_as_sql(query(spark, folder), folder, sql)


@pytest.mark.parametrize("name", CORE)
def test_core_matches_sql_at_middle_scale(spark, data_root, name):
    query, sql = CASES[name]
    folder = f"{data_root}/sf0.01"
    assert_same_as_sql(query(spark, folder), folder, sql)
