"""Column expressions shared by the operators and reports."""

from tallyframe.functions.calendar import (
    month_end,
    month_key,
    parse_day_month_year,
    sunday_week,
    utc_date,
)
from tallyframe.functions.exact import exact_ratio, half_away_quotient
from tallyframe.functions.ledger import (
    is_deposit,
    normalized_type,
    signed_amount,
)

__all__ = [
    "exact_ratio",
    "half_away_quotient",
    "is_deposit",
    "month_end",
    "month_key",
    "normalized_type",
    "parse_day_month_year",
    "signed_amount",
    "sunday_week",
    "utc_date",
]
