"""Ordered catalogue of the nineteen named analyses.

Each entry maps a name to a function of the visit model, so a batch can run
all of them over one materialised cleaned table and capacity table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from carepulse.operators import analyses as a
from carepulse.plans.model import VisitModel

NAMED_ANALYSES: list[tuple[str, Callable[[VisitModel], DataFrame]]] = [
    ("monthly_visit_volume", lambda m: a.monthly_visit_volume(m.cleaned)),
    ("service_utilization", lambda m: a.service_utilization(m.cleaned, m.services)),
    ("average_waiting_time", lambda m: a.average_waiting_time(m.cleaned)),
    ("department_level_utilization", lambda m: a.department_level_utilization(m.cleaned, m.members)),
    ("hostel_level_utilization", lambda m: a.hostel_level_utilization(m.cleaned, m.members)),
    ("student_segment_analysis", lambda m: a.student_segment_analysis(m.cleaned, m.members)),
    ("referral_rate_by_service", lambda m: a.referral_rate_by_service(m.cleaned)),
    ("follow_up_rate_by_service", lambda m: a.follow_up_rate_by_service(m.cleaned)),
    ("satisfaction_trends", lambda m: a.satisfaction_trends(m.cleaned)),
    ("capacity_pressure_top3", lambda m: a.capacity_pressure_top3(m.capacity)),
    ("access_restriction_rate", lambda m: a.access_restriction_rate(m.access_grid)),
    ("access_barriers", lambda m: a.access_barriers(m.access_grid)),
    ("monthly_performance", lambda m: a.monthly_performance(m.cleaned)),
    ("high_workload_periods", lambda m: a.high_workload_periods(m.capacity)),
    ("exception_identification", lambda m: a.exception_identification(m.cleaned, m.services)),
    ("population_group_utilization", lambda m: a.population_group_utilization(m.cleaned, m.members)),
    ("student_hostel_distribution", lambda m: a.student_hostel_distribution(m.cleaned, m.members)),
    ("symptom_profile_by_group", lambda m: a.symptom_profile_by_group(m.cleaned, m.members)),
    (
        "monthly_visits_by_population_group",
        lambda m: a.monthly_visits_by_population_group(m.cleaned, m.members),
    ),
]


def analysis_names() -> list[str]:
    """Names of the analyses in catalogue order."""
    return [name for name, _ in NAMED_ANALYSES]


def run_named(model: VisitModel) -> list[tuple[str, DataFrame]]:
    """Every analysis of the catalogue as (name, lazy DataFrame), in order."""
    return [(name, build(model)) for name, build in NAMED_ANALYSES]
