"""What drives waits and demand: effects of several causes told apart from each other."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse import config

FACTORS = ["service_category", "priority", "year_month"]
WAIT_DRIVERS = "factor string, level string, effect_minutes double, visits bigint"
SEASONALITY = "service_category string, kind string, position int, factor double, visits bigint"


def wait_drivers(cleaned: DataFrame, capacity: DataFrame) -> DataFrame:
    """Minutes that each service, priority and month, and the load, add to the wait.

    Least squares over all visits. Spark sums the products of every two terms,
    so what reaches the driver is one row per pair of levels, whatever the
    number of visits. Null is a level of its own; a service-month without a
    known load counts as 0. Effects of a factor add up to 0 over the visits.
    """
    cells = cleaned.groupBy(*FACTORS).agg(F.count(F.lit(1)).alias("n"), F.sum("wait_time_minutes").alias("wait"))
    load = capacity.select("service_category", "year_month", F.col("capacity_utilization_pct").alias("load"))
    cells = cells.join(load, ["service_category", "year_month"], "left").fillna(0.0, ["load"])

    def term(factor, level, value):
        return F.struct(F.lit(factor).alias("factor"), level.cast("string").alias("level"), value.cast("double").alias("value"))

    one, all_visits = F.lit(1.0), F.lit("All")
    terms = [term("base", all_visits, one), *[term(name, F.col(name), one) for name in FACTORS], term("load", all_visits, F.col("load") / 100)]
    products = (
        cells.select("n", "wait", F.array(*terms).alias("terms"))
        .select("n", "wait", "terms", F.explode("terms").alias("a"))
        .select("n", "wait", "a", F.explode("terms").alias("b"))
        .groupBy("a.factor", "a.level", F.col("b.factor").alias("other"), F.col("b.level").alias("other_level"))
        .agg(
            F.sum(F.col("n") * F.col("a.value") * F.col("b.value")).alias("product"),
            F.sum(F.col("wait") * F.col("a.value")).alias("wait"),
            F.sum("n").alias("visits"),
        )
        .collect()
    )
    return cleaned.sparkSession.createDataFrame(_effects(products), WAIT_DRIVERS)


def _effects(products: list) -> list[tuple]:
    """Solve the sums of products for the effect of every term."""
    own = {(r.factor, r.level): r for r in products if (r.factor, r.level) == (r.other, r.other_level)}
    if not own:
        return []
    place = {term: i for i, term in enumerate(own)}
    matrix = np.zeros((len(own), len(own)))
    for r in products:
        matrix[place[r.factor, r.level], place[r.other, r.other_level]] = r.product
    # Terms of equal length keep the solution exact where levels are rare.
    scale = 1 / np.sqrt(np.maximum(np.diag(matrix), 1e-300))
    waits = np.array([float(r.wait) for r in own.values()])
    effects = scale * np.linalg.lstsq(matrix * np.outer(scale, scale), waits * scale, rcond=1e-12)[0]
    visits = np.array([r.visits for r in own.values()])
    base = place["base", "All"]
    for factor in FACTORS:
        levels = [i for (name, _), i in place.items() if name == factor]
        mean = np.average(effects[levels], weights=visits[levels])
        effects[levels] -= mean
        effects[base] += mean
    effects[place["load", "All"]] /= 100
    return [(*term, float(effects[i]), int(visits[i])) for term, i in place.items()]


def demand_seasonality(cleaned: DataFrame) -> DataFrame:
    """How strongly each service's daily visits follow the calendar month and the weekday.

    A day's expected visits are level * month factor * weekday factor. The
    factors are fitted in turn until every month and weekday has as many
    expected as actual visits; factors average 1. A task gets at most 84
    counts per service.
    """
    days = pd.Series(pd.date_range(config.PERIOD_START, config.PERIOD_END))
    calendar = np.zeros((12, 7))
    np.add.at(calendar, (days.dt.month - 1, days.dt.weekday), 1)

    def fit(service: pd.DataFrame) -> pd.DataFrame:
        actual = np.zeros((12, 7), np.int64)
        actual[service["month"] - 1, service["weekday"]] = service["visits"]
        by_month, by_weekday = actual.sum(1), actual.sum(0)
        month, weekday = np.ones(12), np.ones(7)
        for _ in range(1000):
            month = by_month / (calendar @ weekday)
            before, weekday = weekday, by_weekday / (month @ calendar)
            if np.allclose(before, weekday, rtol=1e-14, atol=0):
                break
        level = month.mean() * weekday.mean()
        return pd.DataFrame({
            "service_category": service["service_category"].iloc[0],
            "kind": ["level"] + ["month"] * 12 + ["weekday"] * 7,
            "position": [0, *range(1, 13), *range(1, 8)],
            "factor": [level, *month / month.mean(), *weekday / weekday.mean()],
            "visits": [actual.sum(), *by_month, *by_weekday],
        })

    counts = cleaned.where(F.col("service_category").isNotNull()).groupBy(
        "service_category", F.month("visit_date").alias("month"), F.weekday("visit_date").alias("weekday")
    ).agg(F.count(F.lit(1)).alias("visits"))
    return counts.groupBy("service_category").applyInPandas(fit, SEASONALITY)
