"""credscore: company credibility ratings from register data and accounts filings, on Spark.

A rating joins each distinct register row to its company's latest filings, awards points under a
rule set (value lists, age and industry bands, relative frequency, financial trend and balance
sign) and sums them per company. Everything runs as DataFrame plans; see ``credscore.plans`` for
the jobs and ``credscore.presets`` for the built-in rule sets.
"""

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
from credscore.operators.scoring import breakdown, company_points, score_rows
from credscore.plans.rating import rating, run_rating
from credscore.presets import PARITY, STANDARD
from credscore.sources.tables import Inputs

__all__ = [
    "PARITY",
    "STANDARD",
    "AgeRule",
    "Band",
    "FrequencyRule",
    "Inputs",
    "PrefixRule",
    "RuleSet",
    "SignRule",
    "TrendRule",
    "ValueRule",
    "breakdown",
    "company_points",
    "rating",
    "run_rating",
    "score_rows",
]
