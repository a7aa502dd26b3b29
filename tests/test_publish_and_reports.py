"""Publishing, rebuild-if-missing, batch exports and sketch bounds."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from carepulse import jobs
from carepulse.operators.approx import approx_median_wait_by_service, approx_monthly_unique_visitors
from carepulse.sources import read_table


def test_sketches_stay_within_bounds(spark, medium):
    cleaned = jobs.clean_visits(spark, medium)
    exact = cleaned.groupBy("year_month", "service_category").agg(
        F.count_distinct("student_id").alias("exact"),
        F.sort_array(F.collect_list("wait_time_minutes")).alias("waits"),
    )
    est = approx_monthly_unique_visitors(cleaned).join(exact, ["year_month", "service_category"])
    worst = est.select(F.max(F.abs(F.col("approx_unique_students") - F.col("exact")) / F.col("exact"))).first()[0]
    assert worst <= 0.15
    q = approx_median_wait_by_service(cleaned).join(exact, ["year_month", "service_category"]).toPandas()
    for row in q.itertuples():
        waits = pd.Series(row.waits)
        n = len(waits)
        slack = max(1, int(0.01 * n))
        for value, p in [(row.median_wait, 0.5), (row.p90_wait, 0.9)]:
            ranks = [i for i, w in enumerate(waits, start=1) if w == value]
            target = p * n
            assert any(abs(r - target) <= slack + 1 for r in ranks), (row.year_month, row.service_category, p)
