"""Each named analysis against its DuckDB statement (plain joins over visit rows)."""

from __future__ import annotations

import pytest
from tests.support import normalise

from carepulse import jobs
from carepulse.operators import (
     capacity, members,
)

# Building blocks of other statements, not queries of their own.
_PARTS = {"AUDITED_VISITS_SQL", "CLEAN_VISITS_SQL", "CAPACITY_UTILIZATION_SQL"}
# Statements written over the model names rather than wrapped at definition.
_OVER_MODEL = {
    "SERVICE_MONTH_RUNNING_LOAD_SQL", "ACCESS_MATRIX_BUILD_SQL", "PERIOD_SNAPSHOT_SQL",
    "PERIOD_SERVICE_SUMMARY_SQL", "PERIOD_CAPACITY_TOP_SQL", "CLEANING_ISSUE_LOG_SQL", "REJECTED_VISIT_ROWS_SQL",
}


def test_shares_sum_to_hundred(spark, small):
    shares = [r["share_of_total_visits"] for r in jobs.service_utilization(spark, small).collect()]
    assert abs(sum(shares) - 100.0) <= 0.01 * len(shares)


def test_capacity_counts_add_up_to_cleaned_rows(spark, small):
    total = jobs.capacity_utilization(spark, small).agg({"visit_count": "sum"}).first()[0]
    assert total == jobs.clean_visits(spark, small).count()


def test_aggregates_do_not_depend_on_partitioning(spark, odd):
    names = ["kpi_summary", "monthly_kpis", "symptom_profile_by_group", "duplicate_visit_report"]
    base = {n: normalise(getattr(jobs, n)(spark, odd).collect()) for n in names}
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        for n in names:
            assert normalise(getattr(jobs, n)(spark, odd).collect()) == base[n], n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
