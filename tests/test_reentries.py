"""Visits entered twice, planted among unrelated ones. All visits are made up."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from carepulse import jobs
from carepulse.plans import review

SCHEMA = (
    "line_no long, visit_id string, student_id string, visit_date date, service_category string, symptom_category string, "
    "visit_category string, priority string, outcome string, wait_time_minutes int, consultation_duration int, satisfaction_score double"
)
DAY = datetime.date(2024, 5, 6)


def _visit(draw: random.Random, line: int, person: str) -> list:
    service = draw.choice(["Skin", "Respiratory", "Dental", "Injury"])
    return [
        line, f"V{line}", person, DAY, service, service if draw.random() < 0.9 else "Skin", draw.choice(["Walk-in", "Scheduled"]),
        draw.choice(["Low", "Routine", "Routine"]), draw.choice(["Resolved", "Resolved", None]),
        draw.randrange(60), draw.randrange(5, 30), draw.randrange(10, 51) / 10,
    ]


@pytest.fixture(scope="module")
def visits():
    draw = random.Random(4)
    rows = [_visit(draw, 2 * i + k, f"P{i}") for i in range(400) for k in range(1 + (i % 2))]
    rows += [_visit(draw, 5000 + i, "WALK-IN") for i in range(300)]
    return rows


def test_review_list_keeps_decisions(spark, odd):
    found = jobs.reentered_visit_review(spark, odd)
    assert found.columns == ["visit_id", "reentered_as", "match_probability"]
    before = sorted(map(tuple, found.collect()))
    root = jobs.job_output_dir(spark, "reentered_visit_review", odd)
    keys = ["visit_id", "reentered_as"]
    review.decide(found.select(*keys, F.lit("confirmed").alias("decision")).limit(1), root, keys)
    assert sorted(map(tuple, jobs.reentered_visit_review(spark, odd).collect())) == before
    assert review.reviews(spark, root).where("decision = 'confirmed'").count() == 1
