"""Visits that each service can expect in the coming months, against its capacity.

Services share most of their rhythm: a quiet month is quiet for nearly all. The
forecast starts from that shared rhythm and leans towards a service's own
figures of the same month in earlier years as far as these differ from it by
more than chance.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORECAST = "service_category string, year_month string, expected_visits double, low double, high double"
HORIZON = 3
# Change from year to year that is usual, as a share.
USUAL_GROWTH = 0.03
# Irregularity of a month beyond chance, as a share.
IRREGULARITY = 0.02
# Standard deviations to either side that hold 80 percent of a normal distribution.
RANGE_80 = 1.2816


def month_number(year_month: str) -> int:
    year, month = year_month.split("-")
    return int(year) * 12 + int(month) - 1


def demand_forecast(cleaned: DataFrame, services: DataFrame, as_of: str | None = None, horizon: int = HORIZON) -> DataFrame:
    """Expected visits per service of the catalogue and month after ``as_of`` (yyyy-MM, default the latest month).

    ``low`` and ``high`` are meant to hold the actual number four times in five.
    Later visits are not looked at. Without visits and ``as_of`` there are no rows.
    Only counts per service and month reach the driver.
    """
    spark = cleaned.sparkSession
    if as_of:
        cleaned = cleaned.where(F.col("year_month") <= as_of)
    counts = cleaned.groupBy("service_category", "year_month").agg(F.count(F.lit(1)).alias("n")).collect()
    limits = services.groupBy("service_category").agg(F.sum("monthly_capacity").cast("long").alias("monthly_capacity"))
    if not counts and not as_of:
        return spark.createDataFrame([], FORECAST).join(limits, "service_category")
    last = month_number(as_of or max(r.year_month for r in counts))
    first = min((month_number(r.year_month) for r in counts), default=last)
    names = sorted({r.service_category for r in limits.select("service_category").collect()})
    place = {name: i for i, name in enumerate(names)}
    visits = np.zeros((len(names), last - first + 1))
    for r in counts:
        if r.service_category in place:
            visits[place[r.service_category], month_number(r.year_month) - first] = r.n
    rows = []
    for ahead in range(1, horizon + 1):
        expected, spread = _expected(visits, visits.shape[1] - 1 + ahead)
        year, month = divmod(last + ahead, 12)
        for name, n, room in zip(names, expected.tolist(), (RANGE_80 * spread).tolist()):
            rows.append((name, f"{year}-{month + 1:02d}", n, max(0.0, n - room), n + room))
    return spark.createDataFrame(rows, FORECAST).join(limits, "service_category")


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values, kind="stable")
    reached = np.cumsum(weights[order])
    return float(values[order][np.searchsorted(reached, reached[-1] / 2)])


def shared_rhythm(visits: np.ndarray) -> np.ndarray:
    """Visits (services x months) if all services rose and fell together.

    Medians keep one service's own season out of what is shared.
    """
    size = visits.mean(1)
    active = size > 0
    rhythm = np.zeros_like(visits)
    own, level = visits[active], size[active]
    if len(own):
        for _ in range(4):
            months = np.array([_weighted_median(column / level, level) for column in own.T])
            if not months.any():
                months = own.sum(0) / level.sum()
            seen = months > 0
            fitted = np.array([_weighted_median(row[seen] / months[seen], months[seen]) for row in own])
            level = np.where(fitted > 0, fitted, level)
        rhythm[active] = np.outer(level, months)
    return rhythm


def _expected(visits: np.ndarray, target: int) -> tuple[np.ndarray, np.ndarray]:
    """Expected visits of each service in month ``target``, and their standard deviation."""
    months = visits.shape[1]
    rhythm = shared_rhythm(visits)
    growth = 1.0
    if months > 12 and (before := visits[:, : months - 12].sum()) and (now := visits[:, 12:].sum()):
        doubt = 1 / before + 1 / now + 2 * IRREGULARITY**2 / (months - 12)
        growth = (now / before) ** (USUAL_GROWTH**2 / (USUAL_GROWTH**2 + doubt))
    # The same month of earlier years; without a full year, all months there are.
    past = [m for m in range(target - 12, -1, -12) if m < months] or list(range(months))
    lift = growth ** ((target - np.array(past)) / 12)
    own, shared = visits[:, past] @ lift, rhythm[:, past] @ lift
    excess = ((visits - rhythm) ** 2 - rhythm).sum(1) / np.maximum((rhythm**2).sum(1), 1e-9)
    trust = 1 / np.maximum(excess, 1e-5)
    expected = shared / len(past) * (own + trust) / (shared + trust)
    return expected, np.sqrt((expected + (IRREGULARITY * expected) ** 2) * (1 + 1 / len(past)))
