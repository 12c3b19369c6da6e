"""Column expressions shared by the rules: amounts, dates and text."""

from credscore.functions.amounts import AMOUNT_PATTERN, is_unreadable_amount, read_amount
from credscore.functions.dates import DMY_PATTERN, age_in_years, as_of_column, read_dmy_date
from credscore.functions.text import industry_division, lower_in, two_digit_prefix

__all__ = [
    "AMOUNT_PATTERN",
    "DMY_PATTERN",
    "age_in_years",
    "as_of_column",
    "industry_division",
    "is_unreadable_amount",
    "lower_in",
    "read_amount",
    "read_dmy_date",
    "two_digit_prefix",
]
