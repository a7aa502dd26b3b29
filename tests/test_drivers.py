"""Effects on waits and demand against direct solutions and planted values."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepulse import jobs
from carepulse.operators import drivers


@pytest.mark.parametrize("which", ["small", "odd"])
def test_wait_drivers_equal_a_direct_solution(spark, request, which):
    folder = request.getfixturevalue(which)
    m = jobs._model(spark, folder)
    load = m.capacity.select("year_month", "service_category", "capacity_utilization_pct")
    visits = m.cleaned.join(load, ["year_month", "service_category"]).select(*drivers.FACTORS, "capacity_utilization_pct", "wait_time_minutes").toPandas()
    columns = [np.ones(len(visits)), visits["capacity_utilization_pct"]]
    for factor in drivers.FACTORS:
        values = visits[factor].astype(object).where(visits[factor].notna(), None)
        columns += [np.array([v == level for v in values], float) for level in set(values)]
    waits = visits["wait_time_minutes"].to_numpy(float)
    design = np.column_stack(columns)
    direct = design @ np.linalg.lstsq(design, waits, rcond=None)[0]

    rows = jobs.wait_drivers(spark, folder).collect()
    effect = {(r.factor, r.level): r.effect_minutes for r in rows}
    expected = effect["base", "All"] + effect["load", "All"] * visits["capacity_utilization_pct"].to_numpy(float)
    for factor in drivers.FACTORS:
        expected += np.array([effect[factor, None if v != v else v] for v in visits[factor]])
        own = [r for r in rows if r.factor == factor]
        assert sum(r.visits for r in own) == len(visits)
        assert abs(sum(r.visits * r.effect_minutes for r in own)) < 1e-6 * len(visits)
    assert np.abs(expected - direct).max() < 1e-6


def test_no_visits_no_drivers(spark, small):
    m = jobs._model(spark, small)
    assert drivers.wait_drivers(m.cleaned.where("false"), m.capacity).count() == 0
    assert drivers.demand_seasonality(m.cleaned.where("false")).count() == 0


def test_planted_seasonality_is_found(spark):
    month = [1, 2, 3, 1, 0, 1, 2, 4, 1, 1, 2, 1]
    weekday = [3, 2, 1, 1, 2, 0, 0]
    days = [datetime.date(2024, 1, 1) + datetime.timedelta(days=i) for i in range(731)]
    visits = [("Skin", day, month[day.month - 1] * weekday[day.weekday()]) for day in days]
    visits = spark.createDataFrame(visits, "service_category string, visit_date date, n int").where("n > 0")
    rows = drivers.demand_seasonality(visits.withColumn("copy", F.explode(F.sequence(F.lit(1), "n")))).collect()
    got = {(r.kind, r.position): r.factor for r in rows}
    assert len(rows) == 20 and abs(got["level", 0] - np.mean(month) * np.mean(weekday)) < 1e-9
    assert all(abs(got["month", i + 1] - n / np.mean(month)) < 1e-9 for i, n in enumerate(month))
    assert all(abs(got["weekday", i + 1] - n / np.mean(weekday)) < 1e-9 for i, n in enumerate(weekday))


def test_expected_visits_add_up_to_actual_ones(spark, odd):
    days = [datetime.date(2024, 1, 1) + datetime.timedelta(days=i) for i in range(731)]
    rows = jobs.demand_seasonality(spark, odd).collect()
    for service in {r.service_category for r in rows}:
        own = {(r.kind, r.position): r for r in rows if r.service_category == service}
        expected = dict.fromkeys(own, 0.0)
        for day in days:
            places = [("level", 0), ("month", day.month), ("weekday", day.weekday() + 1)]
            n = np.prod([own[p].factor for p in places])
            for p in places:
                expected[p] += n
        assert all(abs(expected[p] - own[p].visits) < 1e-6 for p in own)
