"""Rounding and ratio expressions.

Two rounding rules appear in the reports:

* ``round_half_away`` scales by 10^n, rounds half away from zero and scales back.
  It is applied to the binary double, so 1.005 (stored as 1.00499...) gives 1.0.
* ``round_half_even`` does the same with ties to even, as used for the state
  summary's means.

Both stay inside whole-stage codegen (no Python).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column, digits: int) -> Column:
    """Round a double to ``digits`` places, halves away from zero."""
    scale = F.lit(10.0**digits)
    return F.round(c.cast("double") * scale, 0) / scale


def round_half_even(c: Column, digits: int) -> Column:
    """Round a double to ``digits`` places, halves to even."""
    scale = F.lit(10.0**digits)
    return F.rint(c.cast("double") * scale) / scale


def percent(numerator: Column, denominator: Column) -> Column:
    """100 × numerator / denominator as a double; NULL when the denominator is 0 or NULL.

    The product 100 × numerator is formed in the numerator's own type (exact for
    counts and decimal money) before the double division.
    """
    return F.try_divide((numerator * F.lit(100)).cast("double"), denominator.cast("double"))


def fixed_point_units(c: Column, digits: int) -> Column:
    """A value already rounded to ``digits`` places as an exact integer count of 10^-digits units."""
    return F.round(c.cast("double") * F.lit(10.0**digits), 0).cast("long")

