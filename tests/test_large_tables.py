"""Tables that grow with the visits are joined by shuffle, however well their files compress."""

from __future__ import annotations

import re

import pytest

from carepulse import jobs
from carepulse.operators import lookup
from carepulse.plans import model as visit_model
from carepulse.plans.model import VisitModel


def broadcast_rows(df) -> int:
    """Most rows that the executed plan of ``df`` broadcasts."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    found, waiting = [0], [plan]
    while waiting:
        node = waiting.pop()
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            waiting.append(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            waiting.append(node.plan())
        elif name == "BroadcastExchangeExec":
            found.append(node.metrics().apply("numOutputRows").value())
        children = node.children()
        waiting += [children.apply(i) for i in range(children.size())]
    return max(found)


@pytest.mark.parametrize("job", ["top_hostel", "visits_by_population_group", "student_hostel_profile", "quality_fault_injection", "monthly_visits_by_population_group", "symptom_matrix", "student_segment_profile"])
def test_people_and_first_copies_are_not_broadcast(spark, medium, monkeypatch, job):
    monkeypatch.setattr(lookup, "BROADCAST_ROW_LIMIT", 500)
    monkeypatch.setattr(lookup, "_checked_rows", {})
    assert broadcast_rows(getattr(jobs, job)(spark, medium)) <= 500


def test_shared_visits_are_computed_once(spark, small):
    """Jobs that read the visits several times read a written table, and only the columns they need."""
    model = VisitModel.from_folder(spark, small)
    wanted = sorted(model.cleaned.select("visit_id", "year_month").collect(), key=repr)
    for once in (model.shared(), model.audited_once()):
        found = once.cleaned.select("visit_id", "year_month")
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "FileScan parquet" in plan and "Join" not in plan and "symptom_category" not in plan
        assert sorted(found.collect(), key=repr) == wanted


def test_rejected_rows_stay_readable_after_cleaning_again(spark, small):
    rejected = jobs.rejected_visit_rows(spark, small)
    rows = rejected.count()
    jobs.clean_visits(spark, small)
    assert rejected.count() == rows > 0


@pytest.mark.parametrize("job", ["monthly_performance"])
def test_dates_are_read_from_the_text_once(spark, small, monkeypatch, job):
    """Reading text takes most of the time of cleaning, so no later check repeats it."""
    computed = []
    monkeypatch.setattr(visit_model, "checkpointed", lambda df: computed.append(df) or df)
    result = getattr(jobs, job)(spark, small)
    plan = (computed or [result])[0]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1
