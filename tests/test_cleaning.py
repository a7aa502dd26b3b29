"""Cleaning: hand-made edge rows, the issue-log laws and the DuckDB statement."""

from __future__ import annotations

import datetime as dt

import pytest
from tests.support import duckdb_over, normalise

from carepulse import jobs
from carepulse.operators import cleaning
from carepulse.operators.model_sql import over_model
from carepulse.sources.tables import MEMBERS_SCHEMA, RAW_VISITS_SCHEMA, SERVICE_CATALOG_SCHEMA

T0 = dt.datetime(2024, 3, 1, 9, 0, tzinfo=dt.timezone.utc)


def raw_row(line_no, visit_id, student="STU1", date="2024-03-01", category="Skin", wait="10",
            duration="15", outcome="Resolved", follow="False", referral="False", sat="4.5"):
    return (visit_id, student, date, "March", 2024, category, "Walk-in", "Skin", "Routine", wait,
            duration, outcome, follow, referral, sat, T0, line_no)


@pytest.fixture()
def edge_model(spark):
    # Made-up rows: each exercises one cleaning rule.
    rows = [
        raw_row(5, "V1", wait="12.5"),                      # kept, wait rounds half-even to 12
        raw_row(2, "V1", wait="99"),                        # smaller line_no arriving later: this copy wins
        raw_row(3, None, student="STU2"),                   # null ids form one group: first kept
        raw_row(9, None, student="STU2"),                   # later null-id copy
        raw_row(4, "V2", student=None),                     # missing student
        raw_row(6, "V3", student="stu1"),                   # case matters: unknown id
        raw_row(7, "V4", date="2024-06-12 14:30:00"),       # bad date shape
        raw_row(8, "V5", date="2026-01-02"),                # out of range
        raw_row(10, "V6", category="Resp"),                 # alias -> Respiratory, kept
        raw_row(11, "V7", category="Dental Surgery"),       # unknown category
        raw_row(12, "V8", wait="-1", duration="0"),         # first failure: wait
        raw_row(13, "V9", duration="240"),                  # duration
        raw_row(14, "V10", sat="6.0"),                      # satisfaction
        raw_row(15, "V11", referral="TRUE", outcome=None),  # outcome corrected to Referred
        raw_row(16, "V12", outcome="Follow-up Advised", follow="yes"),  # flag corrected to true
        raw_row(17, "V13", wait=" 15", duration="30.0", sat="4.25"),
    ]
    raw = spark.createDataFrame(rows, RAW_VISITS_SCHEMA)
    members = spark.createDataFrame(
        [("STU1", "CS", "B.Sc", 1, "Hall 1", "First Year", "Student"),
         ("STU2", "CS", "B.Sc", 2, "Hall 1", "Hostel Resident", "Student")], MEMBERS_SCHEMA)
    services = spark.createDataFrame(
        [("SVC-05", "Dermatology", "Skin", 100, 30), ("SVC-02", "Chest", "Respiratory", 50, 30)],
        SERVICE_CATALOG_SCHEMA)
    return cleaning.audit_visits(raw, members, services)


def test_reasons_follow_first_failing_step(edge_model):
    reasons = {r["line_no"]: r["reason"] for r in edge_model.select("line_no", "reason").collect()}
    assert reasons == {
        2: None, 5: "Duplicate visit IDs", 3: None, 9: "Duplicate visit IDs",
        4: "Missing student ID", 6: "Invalid synthetic student ID", 7: "Invalid visit date",
        8: "Out-of-range visit date", 10: None, 11: "Invalid service category",
        12: "Negative or missing wait time", 13: "Impossible consultation duration",
        14: "Invalid satisfaction", 15: None, 16: None, 17: None,
    }


def test_corrections_and_typing(edge_model):
    kept = {r["line_no"]: r for r in edge_model.where("reason IS NULL").collect()}
    assert kept[2]["wait_time_minutes"] == 99
    assert kept[10]["service_category"] == "Respiratory"
    assert kept[15]["outcome"] == "Referred" and kept[15]["referral_required"] is True
    assert kept[16]["follow_up_required"] is True
    assert (kept[17]["wait_time_minutes"], kept[17]["consultation_duration"]) == (15, 30)
    assert kept[17]["satisfaction_score"] == 4.2
    assert kept[2]["month"] == "March" and kept[2]["year_month"] == "2024-03" and kept[2]["month_num"] == 3


def test_issue_log_counts_and_order(edge_model):
    log = [tuple(r) for r in cleaning.issue_log_from_audit(edge_model).collect()]
    assert log[0] == (1, "Duplicate visit IDs", 2, "Kept first occurrence")
    assert [r[1] for r in log[-3:]] == [
        "Referral flag inconsistent with outcome",
        "Follow-up outcome inconsistent with flag",
        "Cleaned dataset row count",
    ]
    assert log[-1][2:] == (10, "6 rows retained from 16")
    assert [r[0] for r in log] == list(range(1, len(log) + 1))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_clean_visits_matches_duckdb(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = duckdb_over(folder).execute(over_model("SELECT * FROM clean_visits")).fetchall()
    got = jobs.clean_visits(spark, folder).collect()
    assert normalise(got) == normalise(expected)


def test_rejected_and_log_agree(spark, odd):
    rejected = jobs.rejected_visit_rows(spark, odd)
    log = {r["issue"]: r["rows_affected"] for r in jobs.cleaning_issue_log(spark, odd).collect()}
    per_reason = {r["reason"]: r["count"] for r in rejected.groupBy("reason").count().collect()}
    removed = {k: v for k, v in log.items() if k in per_reason}
    assert removed == per_reason
    raw_rows = spark.read.parquet(f"{odd}/visit_records.parquet").count()
    assert rejected.count() + jobs.clean_visits(spark, odd).count() == raw_rows
    assert log["Cleaned dataset row count"] == rejected.count()


def test_result_independent_of_partitioning(spark, small):
    base = normalise(jobs.clean_visits(spark, small).collect())
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ["1", "13"]:
            spark.conf.set("spark.sql.shuffle.partitions", n)
            assert normalise(jobs.clean_visits(spark, small).collect()) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_walk_in_account_is_split_over_tasks(spark, data_root, scratch_dir):
    """With members joined by shuffle, adaptive execution divides the account's rows."""
    from carepulse.operators import analyses
    from carepulse.plans.model import VisitModel

    model = VisitModel.from_folder(spark, f"{data_root}/sf0.1")
    # Spark splits an account along the files it arrived in, so there must be several.
    model.raw_visits.repartition(16).write.parquet(f"{scratch_dir}/visits")
    visits = spark.read.parquet(f"{scratch_dir}/visits")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        cleaned = cleaning.clean_visits(visits, model.members, model.services)
        for result in (analyses.monthly_visit_volume(cleaned), analyses.department_level_utilization(cleaned, model.members)):
            result.collect()
            assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
