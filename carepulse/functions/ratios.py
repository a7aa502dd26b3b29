"""Ratios that never raise on a zero denominator (ANSI mode stays on)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as DOUBLE, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent_of(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator, NULL on a zero denominator."""
    return F.lit(100.0) * safe_divide(numerator, denominator)


def rate_pct(condition: Column) -> Column:
    """Aggregate: percent of rows where ``condition`` is true (NULL counts as false)."""
    return F.lit(100.0) * F.avg(F.when(condition, F.lit(1.0)).otherwise(F.lit(0.0)))


def exact_mean(value: Column, decimals: int) -> Column:
    """Aggregate: mean of a double that has at most ``decimals`` decimals.

    The sum is exact, so a mean that lies halfway between two rounded values is
    rounded alike in whatever order the rows are added.
    """
    total = F.sum(F.round(value, decimals).cast(f"decimal(18,{decimals})"))
    return F.try_divide(total, F.count(value)).cast("double")
