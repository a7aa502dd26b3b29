"""Visits, people served and median wait of any period, from one small digest per day.

A digest holds a count and two sketches. Sketches of several days merge into
that of the whole period: a person who came on several days counts once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse import config

# 2 ** 12 registers: a relative standard error of 1.6 percent.
PEOPLE_PRECISION = 12
# Waits that each level of the sketch keeps: a rank error well below 1 percent.
WAITS_KEPT = 1000


def daily_digests(cleaned: DataFrame) -> DataFrame:
    """One row per day with visits: their number, a sketch of the people and one of the waits."""
    return cleaned.groupBy("visit_date").agg(
        F.count(F.lit(1)).alias("visits"),
        F.hll_sketch_agg("student_id", PEOPLE_PRECISION).alias("people"),
        F.kll_sketch_agg_bigint(F.col("wait_time_minutes").cast("long"), WAITS_KEPT).alias("waits"),
    )


def _period(kind: str, first: Column, last: Column) -> Column:
    return F.struct(F.lit(kind).alias("period_kind"), first.cast("date").alias("from_date"), last.cast("date").alias("to_date"))


def _calendar_periods() -> list[Column]:
    """The week, month, quarter and year of a day, and the whole reporting range."""
    day = F.col("visit_date")
    week, quarter, year = (F.trunc(day, unit) for unit in ("week", "quarter", "year"))
    return [
        _period("week", week, F.date_add(week, 6)),
        _period("month", F.trunc(day, "month"), F.last_day(day)),
        _period("quarter", quarter, F.date_sub(F.add_months(quarter, 3), 1)),
        _period("year", year, F.date_sub(F.add_months(year, 12), 1)),
        _period("all", F.lit(config.PERIOD_START), F.lit(config.PERIOD_END)),
    ]


def period_figures(digests: DataFrame, from_date: date | None = None, to_date: date | None = None) -> DataFrame:
    """Visits, people (estimated) and median wait of every calendar period, or of one given period.

    Give both dates, which are inclusive, or neither. Periods without visits have no row.
    """
    if (from_date is None) != (to_date is None):
        raise ValueError("give both from_date and to_date, or neither")
    if from_date is None:
        periods = _calendar_periods()
    else:
        digests = digests.where(F.col("visit_date").between(F.lit(from_date), F.lit(to_date)))
        periods = [_period("custom", F.lit(from_date), F.lit(to_date))]
    return (
        digests.select("visits", "people", "waits", F.inline(F.array(*periods)))
        .groupBy("period_kind", "from_date", "to_date")
        .agg(
            F.sum("visits").alias("visits"),
            F.hll_sketch_estimate(F.hll_union_agg("people")).alias("people"),
            F.kll_sketch_get_quantile_bigint(F.kll_merge_agg_bigint("waits", WAITS_KEPT), F.lit(0.5)).cast("int").alias("median_wait"),
        )
    )
