"""The two rounding policies of the reports.

``round_report`` is the policy of the named analyses: the exact value is first
fixed to 8 decimals, then rounded to ``digits`` with halves away from zero, so a
sum taken in any order rounds the same way. ``round_half_even`` is the policy of
the KPI and view frames (banker's rounding of the double).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_report(value: Column, digits: int = 2) -> Column:
    """Fix to 8 decimals, then round half away from zero to ``digits``; DOUBLE."""
    return F.round(value.cast("decimal(38,8)"), digits).cast("double")


def round_half_even(value: Column, digits: int = 2) -> Column:
    """Banker's rounding of a double to ``digits`` decimals."""
    return F.bround(value.cast("double"), digits)
