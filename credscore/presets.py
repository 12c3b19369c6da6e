"""The two built-in rule sets.

``STANDARD`` scores what the rating configuration describes. ``PARITY`` reproduces how the
original rating job behaved, for comparison with ratings it published: its category bands compared
percentages as text, and a missing category or town earned nothing. Both share the other 21 rules.
"""

from __future__ import annotations

from credscore.operators.rules import (
    AgeRule,
    Band,
    FrequencyRule,
    PrefixRule,
    RuleSet,
    SignRule,
    TrendRule,
    ValueRule,
)
from credscore.schemas import MICRO_STEMS, OTHER_BALANCES

# Home-country lists: first list 10 points, second list 7.
HOME_COUNTRIES = ("england", "united kingdom", "uk", "great britain")
NEAR_COUNTRIES = ("scotland", "wales", "northern ireland", "ireland")

# Legal forms with fixed points.
LISTED_CATEGORIES = (
    "private limited company",
    "pri/ltd by guar/nsc (private, limited by guarantee, no share capital)",
)

# Types of the last accounts, from 10 points down to -10.
ACCOUNTS_FULL = ("full",)
ACCOUNTS_MIDDLE = ("group", "initial", "medium", "small")
ACCOUNTS_EXEMPT = (
    "audit exemption subsidiary",
    "filing exemption subsidiary",
    "partial exemption",
    "total exemption full",
    "total exemption small",
)
ACCOUNTS_ABRIDGED = ("unaudited abridged", "audited abridged")
ACCOUNTS_WEAK = ("accounts type not available", "dormant")
ACCOUNTS_NONE = ("no accounts filed",)

# Industry divisions (two-digit prefixes, inclusive ranges) with 10 points, and with -10.
STRONG_DIVISIONS = ((35, 35), (41, 43), (64, 66), (55, 63))
DORMANT_DIVISIONS = ((99, 99),)

LISTED_TOWNS = ("london",)

# Frequency bands over pct: 70-100, 40-69 and 0-39.
FREQUENCY_BANDS = (Band(70, 100, 7), Band(40, 69, 4), Band(0, 39, 1))

# The bands as the original job applied them to legal forms, where pct compared as text.
PARITY_CATEGORY_BANDS = (
    Band(0, 3, 1),
    Band(10, 38, 1),
    Band(100, 100, 1),
    Band(5, 6, 4),
    Band(40, 68, 4),
)

AGE_BANDS = (Band(10, 9999, 10), Band(5, 9, 5), Band(2, 4, 1), Band(0, 1, -5))

COUNTRY = ValueRule("country", "countryoforigin", ((HOME_COUNTRIES, 10), (NEAR_COUNTRIES, 7)), other=2, missing=-5)
STATUS = ValueRule("status", "companystatus", ((("active",), 10), (("liquidation",), -100)), other=-2, missing=-10)
AGE = AgeRule("age", "incorporationdate", AGE_BANDS, missing=-10)
ACCOUNTS = ValueRule(
    "accounts_category",
    "accounts_accountcategory",
    (
        (ACCOUNTS_FULL, 10),
        (ACCOUNTS_MIDDLE, 5),
        (ACCOUNTS_EXEMPT, 2),
        (ACCOUNTS_ABRIDGED, 0),
        (ACCOUNTS_WEAK, -5),
        (ACCOUNTS_NONE, -10),
    ),
    other=None,
    missing=-10,
)
INDUSTRY = PrefixRule(
    "industry", "siccode_sictext_1", ((STRONG_DIVISIONS, 10), (DORMANT_DIVISIONS, -10)), other=5, missing=-10
)
CATEGORY = FrequencyRule("category", "companycategory", LISTED_CATEGORIES, 10, FREQUENCY_BANDS, missing=-5)
TOWN = FrequencyRule(
    "town", "regaddress_posttown", LISTED_TOWNS, 10, FREQUENCY_BANDS, missing=-5, missing_values=("",)
)
CATEGORY_PARITY = FrequencyRule(
    "category", "companycategory", LISTED_CATEGORIES, 10, PARITY_CATEGORY_BANDS, missing=None
)
TOWN_PARITY = FrequencyRule(
    "town", "regaddress_posttown", LISTED_TOWNS, 10, FREQUENCY_BANDS, missing=None, missing_values=("",)
)

TRENDS = tuple(TrendRule(f"trend_{s}", f"current{s}", f"previous{s}", 5, 0, -5) for s in MICRO_STEMS)
SIGNS = tuple(SignRule(f"sign_{c}", c, 5, 0, -5) for c in OTHER_BALANCES)

STANDARD = RuleSet((COUNTRY, CATEGORY, STATUS, AGE, ACCOUNTS, INDUSTRY, TOWN), TRENDS + SIGNS)
PARITY = RuleSet((COUNTRY, CATEGORY_PARITY, STATUS, AGE, ACCOUNTS, INDUSTRY, TOWN_PARITY), TRENDS + SIGNS)
