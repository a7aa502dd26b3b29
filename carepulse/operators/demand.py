"""What visits ask of staff and services: workload against targets, backlog behind
capacity, return visits after a follow-up was advised, unusual waits, and how far the
surveyed access grid lags the demand.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions import safe_divide
from carepulse.operators.lookup import bounded_broadcast
from carepulse.operators.model_sql import over_model

# Access statuses from the least to the most restricted.
STATUS_ORDER = ["Available", "Delayed", "Restricted"]
FIRST_DAY = datetime.date(2024, 1, 1)
LAST_DAY = datetime.date(2025, 12, 31)
# A backlog below this many visits is rounding noise of the running sum.
BACKLOG_NOISE = 0.001


def staff_workload_vs_target(cleaned: DataFrame, staff: DataFrame, handling: DataFrame) -> DataFrame:
    """Visits handled per service area and month against the area's monthly targets.

    Log entries count when both the visit and the person are known; repeated
    entries of one person for one visit count once. Every area appears in every
    month, also with nothing handled.
    """
    areas = staff.groupBy("service_area").agg(F.sum("monthly_target").alias("monthly_target"))
    months = cleaned.select("year_month").distinct()
    handled = (
        handling.join(bounded_broadcast(staff.select("staff_id", "service_area")), "staff_id")
        .join(cleaned.select("visit_id", "year_month"), "visit_id")
        .groupBy("visit_id", "service_area", "year_month")
        .agg(F.count_distinct("staff_id").alias("people"))
        .groupBy("service_area", "year_month")
        .agg(F.count(F.lit(1)).alias("visits_handled"), F.sum("people").alias("staff_visits"))
    )
    # Areas and months are a few dozen each.
    return (
        areas.crossJoin(months)
        .join(handled, ["service_area", "year_month"], "left")
        .select(
            "service_area",
            "year_month",
            F.coalesce("visits_handled", F.lit(0)).cast("long").alias("visits_handled"),
            F.coalesce("staff_visits", F.lit(0)).cast("long").alias("staff_visits"),
            "monthly_target",
            safe_divide(100 * F.coalesce("staff_visits", F.lit(0)), F.col("monthly_target")).alias("target_pct"),
        )
    )


def access_matrix_drift(surveyed: DataFrame, derived: DataFrame) -> DataFrame:
    """Surveyed and derived access side by side per segment and service."""
    cell = ["student_segment", "service_category"]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *cell,
            F.col("access_status").alias(f"{name}_status"),
            F.col("access_barrier").alias(f"{name}_barrier"),
            F.col("expected_wait_time").alias(f"{name}_wait"),
        ).distinct()

    statuses = F.array(*[F.lit(s) for s in STATUS_ORDER])
    before = F.array_position(statuses, F.col("surveyed_status"))
    after = F.array_position(statuses, F.col("derived_status"))
    lags = F.coalesce((before > 0) & (after > before), F.lit(False))
    return (
        side(surveyed, "surveyed")
        .join(side(derived, "derived"), cell, "full")
        .withColumn("lags_demand", lags)
        .select(
            *cell,
            "surveyed_status",
            "derived_status",
            "surveyed_barrier",
            "derived_barrier",
            "surveyed_wait",
            "derived_wait",
            (~F.col("surveyed_status").eqNullSafe(F.col("derived_status"))).alias("status_differs"),
            (F.col("derived_wait") - F.col("surveyed_wait")).alias("wait_gap"),
            "lags_demand",
            F.count_if("lags_demand").over(Window.partitionBy("student_segment")).alias("segment_lagging_cells"),
        )
    )


def capacity_backlog_whatif(
    cleaned: DataFrame, services: DataFrame, extra_pct: tuple[int, ...] = (0, 10, 25)
) -> DataFrame:
    """How far each service falls behind its capacity, day by day, with extra capacity.

    A backlog that never falls below zero equals the running sum of (visits -
    capacity) minus the lowest value that sum has had so far (0 at the start),
    so the simulation is two window functions over at most 731 days a service.
    """
    daily = cleaned.groupBy("service_category", F.col("visit_date").alias("day")).agg(
        F.count(F.lit(1)).alias("visits")
    )
    days = (
        services.groupBy("service_category")
        .agg(F.sum("monthly_capacity").alias("monthly_capacity"))
        .withColumn("extra_pct", F.explode(F.array(*[F.lit(e) for e in extra_pct])))
        .withColumn("day", F.explode(F.sequence(F.lit(FIRST_DAY), F.lit(LAST_DAY))))
        .join(daily, ["service_category", "day"], "left")
        .withColumn("visits", F.coalesce("visits", F.lit(0)))
    )
    so_far = (
        Window.partitionBy("service_category", "extra_pct")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    capacity = F.col("monthly_capacity") * (1 + F.col("extra_pct") / 100) / F.day(F.last_day("day"))
    backlog = F.col("behind") - F.least(F.min("behind").over(so_far), F.lit(0.0))
    return (
        days.withColumn("behind", F.sum(F.col("visits") - capacity).over(so_far))
        .withColumn("backlog", backlog)
        .groupBy("service_category", "extra_pct", F.date_format("day", "yyyy-MM").alias("year_month"))
        .agg(
            F.sum("visits").alias("visits"),
            F.round(F.max("backlog"), 6).alias("peak_backlog"),
            F.round(F.max_by("backlog", "day"), 6).alias("end_backlog"),
            F.count_if(F.col("backlog") > BACKLOG_NOISE).cast("int").alias("backlog_days"),
        )
    )


def follow_up_return(cleaned: DataFrame, days: int = 30) -> DataFrame:
    """Follow-ups per month and service that led to a return visit within ``days`` days.

    Visits are first counted per person, day and service. The next visit is then
    looked up among a person's days, at most 731 even for the shared account.
    """
    by_service = cleaned.groupBy("student_id", "visit_date", "service_category").agg(
        F.count_if("follow_up_required").alias("follow_ups")
    )
    by_day = by_service.groupBy("student_id", "visit_date").agg(
        F.collect_list(F.struct("service_category", "follow_ups")).alias("services")
    )
    next_day = F.lead("visit_date").over(Window.partitionBy("student_id").orderBy("visit_date"))
    latest = cleaned.agg(F.max("visit_date").alias("latest"))
    gap = F.date_diff("next_day", "visit_date")
    returned = F.coalesce(gap <= days, F.lit(False))
    is_open = ~returned & (F.date_add("visit_date", days) > F.col("latest"))
    n = F.col("follow_ups")
    return (
        by_day.withColumn("next_day", next_day)
        .select("visit_date", "next_day", F.inline("services"))
        .where(n > 0)
        .crossJoin(F.broadcast(latest))  # one row
        .groupBy(F.date_format("visit_date", "yyyy-MM").alias("year_month"), "service_category")
        .agg(
            F.sum(n).alias("follow_ups"),
            F.sum(F.when(returned, n).otherwise(0)).alias("returned"),
            F.sum(F.when(is_open, n).otherwise(0)).alias("still_open"),
            F.sum(F.when(~returned & ~is_open, n).otherwise(0)).alias("not_returned"),
            safe_divide(F.sum(F.when(returned, gap * n)), F.sum(F.when(returned, n))).alias("avg_days_to_return"),
        )
    )


def wait_spike_review(
    cleaned: DataFrame, window_days: int = 28, min_history: int = 14, factor: float = 3.0
) -> DataFrame:
    """Days on which a service's mean wait was far above that of the days before.

    A day is flagged when its mean exceeds the usual wait by ``factor`` standard
    deviations and by at least one minute.
    """
    daily = cleaned.groupBy("visit_date", "service_category").agg(
        F.count(F.lit(1)).alias("visits"), F.avg("wait_time_minutes").alias("mean_wait")
    )
    history = (
        Window.partitionBy("service_category").orderBy(F.unix_date("visit_date")).rangeBetween(-window_days, -1)
    )
    spread = F.stddev_samp("mean_wait").over(history)
    return (
        daily.withColumn("days", F.count("mean_wait").over(history))
        .withColumn("usual_wait", F.avg("mean_wait").over(history))
        .withColumn("alert_above", F.col("usual_wait") + F.greatest(factor * spread, F.lit(1.0)))
        .where((F.col("days") >= min_history) & (F.col("mean_wait") > F.col("alert_above")))
        .select("visit_date", "service_category", "visits", "mean_wait", "usual_wait", "alert_above")
    )


# --- Reference statements in DuckDB SQL ------------------------------------

STAFF_WORKLOAD_VS_TARGET_SQL = over_model(r"""
WITH pairs AS (
  SELECT DISTINCT s.service_area, v.year_month, v.visit_id, s.staff_id
  FROM visit_handling h JOIN clean_visits v ON v.visit_id = h.visit_id JOIN care_staff s ON s.staff_id = h.staff_id),
areas AS (SELECT service_area, sum(monthly_target) AS monthly_target FROM care_staff GROUP BY service_area)
SELECT a.service_area, m.year_month, count(DISTINCT p.visit_id) AS visits_handled, count(p.visit_id) AS staff_visits,
       a.monthly_target, 100.0 * count(p.visit_id) / nullif(a.monthly_target, 0) AS target_pct
FROM areas a CROSS JOIN (SELECT DISTINCT year_month FROM clean_visits) m
LEFT JOIN pairs p ON p.service_area = a.service_area AND p.year_month = m.year_month
GROUP BY a.service_area, m.year_month, a.monthly_target
""")

FOLLOW_UP_RETURN_SQL = over_model(r"""
WITH f AS (
  SELECT v.*, (SELECT min(w.visit_date) FROM clean_visits w
               WHERE w.student_id = v.student_id AND w.visit_date > v.visit_date) - v.visit_date AS gap,
         (SELECT max(visit_date) FROM clean_visits) AS latest
  FROM clean_visits v WHERE follow_up_required)
SELECT year_month, service_category, count(*) AS follow_ups, count(*) FILTER (WHERE gap <= 30) AS returned,
       count(*) FILTER (WHERE coalesce(gap > 30, true) AND visit_date + 30 > latest) AS still_open,
       count(*) FILTER (WHERE coalesce(gap > 30, true) AND visit_date + 30 <= latest) AS not_returned,
       avg(gap) FILTER (WHERE gap <= 30) AS avg_days_to_return
FROM f GROUP BY year_month, service_category
""")
