"""Column-level helpers: parsing of the raw export text, rounding policies and ratios.

Every helper returns a ``Column`` built from Spark's built-in functions, so the
expressions stay inside whole-stage code generation.
"""

from carepulse.functions.parsing import parse_date, parse_flag, parse_number
from carepulse.functions.rounding import round_half_even, round_report
from carepulse.functions.ratios import exact_mean, percent_of, rate_pct, safe_divide

__all__ = [
    "exact_mean",
    "parse_date",
    "parse_flag",
    "parse_number",
    "round_half_even",
    "round_report",
    "percent_of",
    "rate_pct",
    "safe_divide",
]
