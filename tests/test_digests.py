"""Periods answered from daily digests against the visits themselves."""

from __future__ import annotations

import datetime
import random

import pytest

from carepulse import jobs
from carepulse.operators import digests


def check(row, visits):
    """``row`` against the (day, person, wait) visits of its period."""
    held = [v for v in visits if row.from_date <= v[0] <= row.to_date]
    assert row.visits == len(held)
    people = len({v[1] for v in held})
    assert abs(row.people - people) <= 0.05 * people
    waits = sorted(v[2] for v in held)
    assert row.median_wait in waits
    middle, room = len(waits) / 2, max(1, len(waits) / 100)
    assert waits.index(row.median_wait) - room <= middle <= waits.index(row.median_wait) + waits.count(row.median_wait) + room


@pytest.mark.parametrize("which", ["small", "odd"])
def test_every_period(spark, request, which):
    folder = request.getfixturevalue(which)
    visits = [tuple(r) for r in jobs._model(spark, folder).cleaned.select("visit_date", "student_id", "wait_time_minutes").collect()]
    rows = jobs.period_sketch_store(spark, folder).collect()
    for row in rows:
        check(row, visits)
    count = lambda key: len({key(v[0]) for v in visits})
    kinds = {
        "week": count(lambda d: d.isocalendar()[:2]), "month": count(lambda d: (d.year, d.month)),
        "quarter": count(lambda d: (d.year, (d.month - 1) // 3)), "year": count(lambda d: d.year), "all": 1,
    }
    assert {kind: sum(r.period_kind == kind for r in rows) for kind in kinds} == kinds
    assert all((r.to_date - r.from_date).days == 6 and r.from_date.weekday() == 0 for r in rows if r.period_kind == "week")
    rng = random.Random(5)
    for _ in range(4):
        first = datetime.date(2024, 1, 1) + datetime.timedelta(days=rng.randrange(600))
        last = first + datetime.timedelta(days=rng.randrange(130))
        (row,) = jobs.period_sketch_store(spark, folder, first, last).collect()
        assert (row.period_kind, row.from_date, row.to_date) == ("custom", first, last)
        check(row, visits)


def test_a_period_without_visits_has_no_row(spark, small):
    day = datetime.date(2031, 1, 1)
    assert jobs.period_sketch_store(spark, small, day, day).count() == 0
    with pytest.raises(ValueError):
        digests.period_figures(spark.range(0), day)
