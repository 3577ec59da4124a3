"""Column expressions shared by the analyses. Every function takes and returns Columns."""

from spindle.functions.numeric import flag, power_transform, ratio
from spindle.functions.text import (
    collapse_spaces,
    dollars,
    money_amount,
    money_first_dollar,
    number_or_null,
    percent,
    year_from_text,
)

__all__ = [
    "collapse_spaces",
    "dollars",
    "flag",
    "money_amount",
    "money_first_dollar",
    "number_or_null",
    "percent",
    "power_transform",
    "ratio",
    "year_from_text",
]
