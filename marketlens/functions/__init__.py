"""Column expressions shared by the jobs: rounding, safe percentages, calendar arithmetic."""

from marketlens.functions.dates import day_diff, month_start, purchase_date_bounds
from marketlens.functions.numeric import percent, round_half_away, round_half_even

__all__ = [
    "day_diff",
    "month_start",
    "percent",
    "purchase_date_bounds",
    "round_half_away",
    "round_half_even",
]
