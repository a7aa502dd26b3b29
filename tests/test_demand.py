"""Backlog, wait alerts and access drift on small rows with results worked out by hand."""

from __future__ import annotations

import datetime
import statistics
from calendar import monthrange

from pyspark.sql import functions as F

from carepulse import jobs
from carepulse.operators import demand
from carepulse.operators.capacity import running_position
from carepulse.plans import review


def test_backlog_equals_a_day_by_day_simulation(spark, small):
    visits = {(r[0], r[1]): r[2] for r in jobs._model(spark, small).cleaned.groupBy(
        "service_category", "visit_date").count().collect()}
    got = {(r[0], r[1], r[2]): tuple(r[3:]) for r in jobs.capacity_backlog_whatif(spark, small).collect()}
    services = jobs._model(spark, small).services.collect()
    assert len(got) == len(services) * 3 * 24
    for service in services:
        for extra in (0, 10, 25):
            backlog, day = 0.0, demand.FIRST_DAY
            for month in range(24):
                length = monthrange(day.year, day.month)[1]
                key, total, levels = day.strftime("%Y-%m"), 0, []
                for _ in range(length):
                    n = visits.get((service.service_category, day), 0)
                    backlog = max(0.0, backlog + n - service.monthly_capacity * (1 + extra / 100) / length)
                    total += n
                    levels.append(backlog)
                    day += datetime.timedelta(days=1)
                n, peak, end, days = got[service.service_category, extra, key]
                assert (n, days) == (total, sum(level > 0.001 for level in levels))
                assert abs(peak - max(levels)) < 2e-6 and abs(end - backlog) < 2e-6


def _waits(spark, waits):
    start = datetime.date(2024, 3, 1)
    rows = [("Skin", start + datetime.timedelta(days=i), w) for i, w in enumerate(waits) if w is not None]
    return spark.createDataFrame(rows, "service_category string, visit_date date, wait_time_minutes int")


def test_a_wait_far_above_its_history_is_an_alert(spark):
    waits = [10, 12] * 7 + [None, 40, 12]
    (alert,) = demand.wait_spike_review(_waits(spark, waits)).collect()
    assert alert.visit_date == datetime.date(2024, 3, 16) and alert.mean_wait == 40.0
    assert abs(alert.alert_above - (11 + 3 * statistics.stdev([10, 12] * 7))) < 1e-9
    # Thirteen days of history are too few; equal waits still leave a minute of room.
    assert demand.wait_spike_review(_waits(spark, [10] * 13 + [90])).count() == 0
    assert demand.wait_spike_review(_waits(spark, [10] * 14 + [11])).count() == 0


def test_decisions_survive_a_new_run(spark, scratch_dir):
    alerts = demand.wait_spike_review(_waits(spark, [10, 12] * 7 + [40]))
    assert review.refresh_reviews(alerts, scratch_dir).count() == 1
    review.decide(alerts.select(*review.ALERT, F.lit("dismissed").alias("decision")), scratch_dir)
    review.refresh_reviews(alerts, scratch_dir)
    assert [r.decision for r in review.reviews(spark, scratch_dir).collect()] == ["dismissed"]
    assert review.refresh_reviews(alerts.where("false"), scratch_dir).count() == 0
    assert [(r.decision, r.active) for r in review.reviews(spark, scratch_dir).collect()] == [("dismissed", False)]


def test_drift_flags_cells_whose_survey_lags(spark):
    schema = "student_segment string, service_category string, access_status string, access_barrier string, expected_wait_time int"
    surveyed = spark.createDataFrame(
        [("A", "Skin", "Available", "None", 10)] * 2
        + [("A", "Injury", "Referred", "Referral", 5), ("B", "Skin", "Restricted", "Capacity", 9)],
        schema,
    )
    derived = spark.createDataFrame(
        [("A", "Skin", "Delayed", "Capacity", 25), ("A", "Injury", "Restricted", "Capacity", 5), ("A", "Other", "Delayed", "None", 1)],
        schema,
    )
    rows = {(r[0], r[1]): r for r in demand.access_matrix_drift(surveyed, derived).collect()}
    assert len(rows) == 4
    skin = rows["A", "Skin"]
    assert (skin.status_differs, skin.wait_gap, skin.lags_demand, skin.segment_lagging_cells) == (True, 15, True, 1)
    assert not rows["A", "Injury"].lags_demand and rows["A", "Injury"].status_differs
    assert rows["B", "Skin"].derived_status is None and rows["B", "Skin"].segment_lagging_cells == 0


def test_running_position_does_not_depend_on_exchange_reuse(spark):
    rows = spark.range(5000).select((F.col("id") % 3).alias("g"), F.col("id").cast("string").alias("name"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = running_position(rows, ["g"], ["name"]).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    for group in range(3):
        ordered = sorted((r.name, r.running_count) for r in got if r.g == group)
        assert [n for _, n in ordered] == list(range(1, len(ordered) + 1))
