"""Typed readings of the text columns of the raw visit export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carepulse import config

# A decimal number with optional sign and blanks around it; no exponent,
# no NaN or Infinity, no units.
_NUMBER_PATTERN = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*$"
_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def parse_number(text: Column) -> Column:
    """Decimal text to double; blanks around it are allowed, anything else is NULL."""
    return F.regexp_extract(text, _NUMBER_PATTERN, 1).try_cast("double")  # '' where nothing matches, so NULL


def parse_flag(text: Column) -> Column:
    """Lower-cased 'true' or '1' is true; every other text, and NULL, is false."""
    return F.coalesce(F.lower(text).isin(*config.TRUE_FLAG_TEXT), F.lit(False))


def parse_date(text: Column) -> Column:
    """Strict ``yyyy-MM-dd`` text to DATE; other shapes and impossible days are NULL.

    The pattern pins the exact shape, so the (code-generated) cast only has to
    reject impossible days such as ``2024-02-30``.
    """
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def _utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_month(ts: Column) -> Column:
    """``yyyy-MM`` of an instant in UTC, whatever the session time zone."""
    return F.date_format(_utc_day(ts), "yyyy-MM")


def utc_month_number(ts: Column) -> Column:
    """Month of an instant in UTC as the number yyyyMM, which takes less time than the text."""
    return F.year(_utc_day(ts)) * 100 + F.month(_utc_day(ts))
