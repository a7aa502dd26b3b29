"""Forecasts held against the months that followed."""

from __future__ import annotations

import pytest

from carepulse import jobs
from carepulse.operators import forecast


@pytest.mark.parametrize("which", ["small", "medium"])
def test_better_than_repeating_last_year(spark, request, which):
    m = jobs._shared(spark, request.getfixturevalue(which))
    actual = {(r[0], r[1]): r[2] for r in m.cleaned.groupBy("service_category", "year_month").count().collect()}
    counts = spark.createDataFrame([(*key, i) for key, n in actual.items() for i in range(n)], "service_category string, year_month string, i int")
    counts = counts.checkpoint()
    error = repeated = within = total = 0
    for as_of in ["2024-12", *[f"2025-{month:02d}" for month in range(1, 10)]]:
        rows = forecast.demand_forecast(counts, m.services, as_of).collect()
        assert len(rows) == 3 * m.services.select("service_category").distinct().count()
        for r in rows:
            n = actual.get((r.service_category, r.year_month), 0)
            year, month = r.year_month.split("-")
            assert 0 <= r.low <= r.expected_visits <= r.high and r.year_month > as_of
            error += abs(r.expected_visits - n)
            repeated += abs(actual.get((r.service_category, f"{int(year) - 1}-{month}"), 0) - n)
            within += r.low <= n <= r.high
            total += 1
    assert error <= repeated
    assert 0.65 <= within / total <= 0.95


def test_later_visits_have_no_bearing(spark, small):
    m = jobs._model(spark, small)
    early = m.cleaned.where("year_month <= '2025-03'")
    got = [sorted(map(tuple, df.collect())) for df in (jobs.demand_forecast(spark, small, "2025-03"), forecast.demand_forecast(early, m.services))]
    assert got[0] == got[1]


def test_short_and_empty_histories(spark):
    services = spark.createDataFrame([("Skin", 5), ("Skin", 6), ("Eyes", 7)], "service_category string, monthly_capacity long")
    visits = spark.createDataFrame([("Skin", "2024-11")] * 40 + [("Skin", "2024-12")] * 20, "service_category string, year_month string")
    rows = {(r.service_category, r.year_month): r for r in forecast.demand_forecast(visits, services).collect()}
    assert sorted(rows) == [(s, f"2025-0{i}") for s in ("Eyes", "Skin") for i in (1, 2, 3)]
    assert abs(rows["Skin", "2025-01"].expected_visits - 30) < 3 and rows["Skin", "2025-01"].monthly_capacity == 11
    assert rows["Eyes", "2025-02"].expected_visits == 0
    assert forecast.demand_forecast(visits.where("false"), services).count() == 0
    assert {r.expected_visits for r in forecast.demand_forecast(visits, services, "2023-01").collect()} == {0.0}
