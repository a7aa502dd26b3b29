"""Frames behind the interactive pages (overview, population, capacity and
access, workload, individual) and the monthly report's charts.

Frames that need member attributes first aggregate the visits per
``student_id`` (plus the frame's own keys), then join members on their unique
key, so the hot walk-in account is one row per key before the join.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse import config
from carepulse.functions import exact_mean, percent_of, round_half_even, safe_divide
from carepulse.operators.analyses import visit_measures
from carepulse.operators.capacity import capacity_with_wait
from carepulse.operators.model_sql import exact_mean_sql, over_model


def _with_member(cleaned: DataFrame, members: DataFrame, keys: list[str], attrs: list[str]) -> DataFrame:
    """Per-member visit measures split by ``keys``, left-joined with member ``attrs``."""
    measures = visit_measures(cleaned, ["student_id", *keys])
    return measures.join(members.select("student_id", *attrs), "student_id", "left")


def _mean_wait() -> F.Column:
    return safe_divide(F.sum("wait_sum"), F.sum("wait_n"))


def monthly_volume_and_wait(cleaned: DataFrame) -> DataFrame:
    """Visits and exact mean wait per month."""
    return cleaned.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("visits"), F.avg("wait_time_minutes").alias("avg_wait_time")
    )


def visits_by_population_group(cleaned: DataFrame, members: DataFrame) -> DataFrame:
    """Visit counts per population group (visits without a group are not counted)."""
    return (
        _with_member(cleaned, members, [], ["population_group"])
        .where(F.col("population_group").isNotNull())
        .groupBy("population_group")
        .agg(F.sum("rows").alias("visits"))
    )


def top_services(cleaned: DataFrame, n: int = config.TOP_SERVICES_ROWS) -> DataFrame:
    """The ``n`` most used categories (ties at the cut broken by category text)."""
    return (
        cleaned.groupBy("service_category")
        .agg(F.count(F.lit(1)).alias("visits"))
        .orderBy(F.col("visits").desc(), F.col("service_category"))
        .limit(n)
    )


def student_hostel_profile(cleaned: DataFrame, members: DataFrame) -> DataFrame:
    """Student visits per residence: count and mean wait (1 decimal, half-even)."""
    return (
        _with_member(cleaned, members, [], ["hostel", "population_group"])
        .where((F.col("population_group") == config.STUDENT_GROUP) & F.col("hostel").isNotNull())
        .groupBy("hostel")
        .agg(F.sum("visits").alias("visits"), round_half_even(_mean_wait(), 1).alias("avg_wait"))
    )


def population_scorecard(cleaned: DataFrame, members: DataFrame) -> DataFrame:
    """Per population group: volumes, people, means and flag rates."""
    joined = _with_member(cleaned, members, [], ["population_group"])
    agg = joined.where(F.col("population_group").isNotNull()).groupBy("population_group").agg(
        F.sum("visits").alias("total_visits"),
        F.count(F.lit(1)).alias("unique_people"),
        _mean_wait().alias("w"),
        safe_divide(F.sum("dur_sum"), F.sum("dur_n")).alias("d"),
        (safe_divide(F.sum("sat_tenths"), F.sum("sat_n")) / F.lit(10.0)).alias("s"),
        F.sum("referrals").alias("referrals"),
        F.sum("follow_ups").alias("follow_ups"),
    )
    return agg.select(
        "population_group",
        "total_visits",
        "unique_people",
        round_half_even(F.col("w"), 1).alias("avg_wait_time"),
        round_half_even(F.col("d"), 1).alias("avg_duration"),
        round_half_even(F.col("s"), 2).alias("avg_satisfaction"),
        "referrals",
        "follow_ups",
        round_half_even(percent_of(F.col("referrals"), F.col("total_visits")), 1).alias("referral_rate_pct"),
        round_half_even(percent_of(F.col("follow_ups"), F.col("total_visits")), 1).alias("follow_up_rate_pct"),
    )


def symptom_column(category: str) -> str:
    """Column name of a symptom category: lower case, spaces and hyphens as underscores."""
    return re.sub(r"[ -]", "_", category.lower())


def symptom_matrix(cleaned: DataFrame, members: DataFrame) -> DataFrame:
    """Population group x symptom category visit counts, zero-filled, fixed columns."""
    per_member = (
        _with_member(cleaned, members, ["symptom_category"], ["population_group"])
        .where(F.col("population_group").isNotNull())
    )
    wide = per_member.groupBy("population_group").pivot(
        "symptom_category", config.SERVICE_CATEGORIES
    ).agg(F.sum("rows"))
    return wide.select(
        "population_group",
        *[
            F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("long").alias(symptom_column(c))
            for c in config.SERVICE_CATEGORIES
        ],
    )


def student_segment_profile(cleaned: DataFrame, members: DataFrame) -> DataFrame:
    """Student visits per segment: visits, students, mean wait and satisfaction."""
    joined = _with_member(cleaned, members, [], ["student_segment", "population_group"])
    return (
        joined.where(F.col("population_group") == config.STUDENT_GROUP)
        .groupBy("student_segment")
        .agg(
            F.sum("visits").alias("visits"),
            F.count(F.lit(1)).alias("unique_students"),
            round_half_even(_mean_wait(), 1).alias("avg_wait"),
            round_half_even(safe_divide(F.sum("sat_tenths"), F.sum("sat_n")) / F.lit(10.0), 2).alias(
                "avg_satisfaction"
            ),
        )
    )


def access_status_counts(access_grid: DataFrame) -> DataFrame:
    """Rows per access status."""
    return access_grid.groupBy("access_status").agg(F.count(F.lit(1)).alias("combinations"))


def utilization_by_service(capacity: DataFrame) -> DataFrame:
    """Mean utilisation per service over the months present."""
    return capacity.groupBy("service_category").agg(
        F.avg("capacity_utilization_pct").alias("avg_utilization_pct"),
        F.count(F.lit(1)).alias("months"),
    )


def priority_workload(cleaned: DataFrame) -> DataFrame:
    """Visits and mean wait (1 decimal) per triage priority; NULL priority not listed."""
    return (
        cleaned.where(F.col("priority").isNotNull())
        .groupBy("priority")
        .agg(
            F.count("visit_id").alias("visits"),
            round_half_even(F.avg("wait_time_minutes"), 1).alias("avg_wait"),
        )
    )


def outcome_counts(cleaned: DataFrame) -> DataFrame:
    """Visits per outcome after correction; NULL outcome not listed."""
    return (
        cleaned.where(F.col("outcome").isNotNull())
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def workload_cards(cleaned: DataFrame, capacity: DataFrame) -> DataFrame:
    """Mean and median wait, mean consultation and the over-capacity count, one row."""
    visits = cleaned.agg(
        F.avg("wait_time_minutes").alias("avg_wait_time"),
        F.median("wait_time_minutes").alias("median_wait_time"),
        F.avg("consultation_duration").alias("avg_consultation"),
    )
    events = capacity.agg(
        F.count_if(F.col("capacity_utilization_pct") > config.OVER_CAPACITY_PCT).alias("n")
    )
    parts = visits.select(
        F.col("avg_wait_time").cast("double").alias("avg_wait_time"),
        F.col("median_wait_time").cast("double").alias("median_wait_time"),
        F.col("avg_consultation").cast("double").alias("avg_consultation"),
        F.lit(None).cast("long").alias("high_pressure_events"),
    ).unionByName(
        events.select(
            F.lit(None).cast("double").alias("avg_wait_time"),
            F.lit(None).cast("double").alias("median_wait_time"),
            F.lit(None).cast("double").alias("avg_consultation"),
            F.col("n").cast("long").alias("high_pressure_events"),
        )
    )
    return parts.agg(
        F.max("avg_wait_time").alias("avg_wait_time"),
        F.max("median_wait_time").alias("median_wait_time"),
        F.max("avg_consultation").alias("avg_consultation"),
        F.coalesce(F.max("high_pressure_events"), F.lit(0)).cast("long").alias("high_pressure_events"),
    )


def access_cards(access_grid: DataFrame, capacity: DataFrame) -> DataFrame:
    """Delayed / restricted shares, mean expected wait and the over-capacity count."""
    status = F.col("access_status")
    grid = access_grid.agg(
        percent_of(F.count_if(status == config.DELAYED), F.count(F.lit(1))).alias("d"),
        percent_of(F.count_if(status == config.RESTRICTED), F.count(F.lit(1))).alias("r"),
        F.avg("expected_wait_time").alias("w"),
    )
    events = capacity.agg(
        F.count_if(F.col("capacity_utilization_pct") > config.OVER_CAPACITY_PCT).alias("n")
    )
    parts = grid.select(
        "d", "r", "w", F.lit(None).cast("long").alias("n")
    ).unionByName(
        events.select(
            F.lit(None).cast("double").alias("d"),
            F.lit(None).cast("double").alias("r"),
            F.lit(None).cast("double").alias("w"),
            F.col("n").cast("long").alias("n"),
        )
    )
    return parts.agg(
        F.max("d").alias("delayed_access_pct"),
        F.max("r").alias("restricted_access_pct"),
        F.max("w").alias("avg_expected_wait"),
        F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("capacity_exceeded"),
    )


def target_vs_actual(cleaned: DataFrame, services: DataFrame) -> DataFrame:
    """Per capacity service: mean utilisation, mean target wait and actual mean wait."""
    per_month = capacity_with_wait(cleaned, services)
    return per_month.groupBy("service_category").agg(
        round_half_even(exact_mean(F.col("capacity_utilization_pct"), 2), 1).alias("actual_utilization"),
        round_half_even(F.avg("target_wait_time"), 1).alias("target_wait_time"),
        round_half_even(safe_divide(F.sum("wait_sum"), F.sum("wait_n")), 1).alias("actual_wait_time"),
    )


def visits_by_department(cleaned: DataFrame, members: DataFrame) -> DataFrame:
    """Visit counts per department as stored; visits without a department not counted."""
    return (
        _with_member(cleaned, members, [], ["department"])
        .where(F.col("department").isNotNull())
        .groupBy("department")
        .agg(F.sum("rows").alias("visits"))
    )


def filter_options(cleaned: DataFrame, members: DataFrame) -> DataFrame:
    """Selectable population groups and months with their position in text order."""
    groups = (
        members.where(F.col("population_group").isNotNull())
        .select(F.lit("population_group").alias("kind"), F.col("population_group").alias("value"))
        .distinct()
    )
    months = (
        cleaned.where(F.col("year_month").isNotNull())
        .select(F.lit("year_month").alias("kind"), F.col("year_month").alias("value"))
        .distinct()
    )
    # Both lists are small (groups, months), so ranking within a kind is cheap.
    position = F.row_number().over(Window.partitionBy("kind").orderBy("value"))
    return groups.unionByName(months).withColumn("position", position.cast("int"))


def filtered_visits(
    cleaned: DataFrame, members: DataFrame, population: str = "All", period: str = "All"
) -> DataFrame:
    """Cleaned visits of one population group and / or one month ('All' keeps everything).

    The group filter is a semi join with the members of that group; the month
    filter is a plain predicate that prunes ``year_month`` partitions when the
    visits are read from the published table.
    """
    visits = cleaned
    if period != "All":
        visits = visits.where(F.col("year_month") == period)
    if population != "All":
        chosen = members.where(F.col("population_group") == population).select("student_id")
        visits = visits.join(chosen, "student_id", "left_semi")
    return visits


def filtered_visit_overview(
    cleaned: DataFrame, members: DataFrame, population: str = "All", period: str = "All"
) -> DataFrame:
    """Overview KPIs of the filtered visits: volume, people, mean wait, latest growth."""
    visits = filtered_visits(cleaned, members, population, period)
    monthly = visits.groupBy("year_month").agg(F.count(F.lit(1)).alias("n"))
    previous = F.lag("n").over(Window.orderBy("year_month"))
    latest = (
        monthly.select("year_month", "n", previous.alias("prev"))
        .orderBy(F.col("year_month").desc())
        .limit(1)
        .select(
            F.lit(None).cast("long").alias("total_visits"),
            F.lit(None).cast("long").alias("unique_students"),
            F.lit(None).cast("double").alias("average_wait_time"),
            percent_of(F.col("n") - F.col("prev"), F.col("prev")).alias("monthly_growth"),
        )
    )
    totals = visits.agg(
        F.count(F.lit(1)).alias("total_visits"),
        F.count_distinct("student_id").alias("unique_students"),
        F.avg("wait_time_minutes").alias("average_wait_time"),
    ).select(
        "total_visits",
        "unique_students",
        "average_wait_time",
        F.lit(None).cast("double").alias("monthly_growth"),
    )
    return totals.unionByName(latest).agg(
        F.max("total_visits").alias("total_visits"),
        F.max("unique_students").alias("unique_students"),
        round_half_even(F.max("average_wait_time"), 2).alias("average_wait_time"),
        round_half_even(F.max("monthly_growth"), 2).alias("monthly_growth"),
    )


# --- Reference statements in DuckDB SQL ------------------------------------
# Plain joins of visit rows with members (no pre-aggregation).

MONTHLY_VOLUME_AND_WAIT_SQL = over_model(r"""
SELECT year_month, count(*) AS visits, avg(wait_time_minutes) AS avg_wait_time FROM clean_visits GROUP BY year_month
""")

VISITS_BY_POPULATION_GROUP_SQL = over_model(r"""
SELECT m.population_group, count(*) AS visits
FROM clean_visits v LEFT JOIN members m ON v.student_id = m.student_id
WHERE m.population_group IS NOT NULL GROUP BY m.population_group
""")

STUDENT_HOSTEL_PROFILE_SQL = over_model(r"""
SELECT m.hostel, count(v.visit_id) AS visits, round_even(avg(v.wait_time_minutes), 1) AS avg_wait
FROM clean_visits v LEFT JOIN members m ON v.student_id = m.student_id
WHERE m.population_group = 'Student' AND m.hostel IS NOT NULL GROUP BY m.hostel
""")

POPULATION_SCORECARD_SQL = over_model(r"""
SELECT m.population_group, count(v.visit_id) AS total_visits, count(DISTINCT v.student_id) AS unique_people,
       round_even(avg(v.wait_time_minutes), 1) AS avg_wait_time,
       round_even(avg(v.consultation_duration), 1) AS avg_duration,
       round_even(avg(v.satisfaction_score), 2) AS avg_satisfaction,
       count(*) FILTER (WHERE v.referral_required) AS referrals,
       count(*) FILTER (WHERE v.follow_up_required) AS follow_ups,
       round_even(100.0 * (CAST(count(*) FILTER (WHERE v.referral_required) AS DOUBLE) / NULLIF(count(v.visit_id), 0)), 1) AS referral_rate_pct,
       round_even(100.0 * (CAST(count(*) FILTER (WHERE v.follow_up_required) AS DOUBLE) / NULLIF(count(v.visit_id), 0)), 1) AS follow_up_rate_pct
FROM clean_visits v LEFT JOIN members m ON v.student_id = m.student_id
WHERE m.population_group IS NOT NULL GROUP BY m.population_group
""")

SYMPTOM_MATRIX_SQL = over_model(r"""
SELECT m.population_group,
  count(*) FILTER (WHERE v.symptom_category = 'General Consultation') AS general_consultation,
  count(*) FILTER (WHERE v.symptom_category = 'Respiratory') AS respiratory,
  count(*) FILTER (WHERE v.symptom_category = 'Gastrointestinal') AS gastrointestinal,
  count(*) FILTER (WHERE v.symptom_category = 'Musculoskeletal') AS musculoskeletal,
  count(*) FILTER (WHERE v.symptom_category = 'Skin') AS skin,
  count(*) FILTER (WHERE v.symptom_category = 'Injury') AS injury,
  count(*) FILTER (WHERE v.symptom_category = 'Preventive Care') AS preventive_care,
  count(*) FILTER (WHERE v.symptom_category = 'Follow-up') AS follow_up,
  count(*) FILTER (WHERE v.symptom_category = 'Referral Coordination') AS referral_coordination,
  count(*) FILTER (WHERE v.symptom_category = 'Other') AS other
FROM clean_visits v LEFT JOIN members m ON v.student_id = m.student_id
WHERE m.population_group IS NOT NULL GROUP BY m.population_group
""")

STUDENT_SEGMENT_PROFILE_SQL = over_model(r"""
SELECT m.student_segment, count(v.visit_id) AS visits, count(DISTINCT v.student_id) AS unique_students,
       round_even(avg(v.wait_time_minutes), 1) AS avg_wait, round_even(avg(v.satisfaction_score), 2) AS avg_satisfaction
FROM clean_visits v LEFT JOIN members m ON v.student_id = m.student_id
WHERE m.population_group = 'Student' GROUP BY m.student_segment
""")

ACCESS_CARDS_SQL = over_model(r"""
SELECT 100.0 * (CAST((SELECT count(*) FROM access_grid WHERE access_status = 'Delayed') AS DOUBLE) / NULLIF((SELECT count(*) FROM access_grid), 0)) AS delayed_access_pct,
       100.0 * (CAST((SELECT count(*) FROM access_grid WHERE access_status = 'Restricted') AS DOUBLE) / NULLIF((SELECT count(*) FROM access_grid), 0)) AS restricted_access_pct,
       (SELECT avg(expected_wait_time) FROM access_grid) AS avg_expected_wait,
       (SELECT count(*) FROM capacity_utilization WHERE capacity_utilization_pct > 100) AS capacity_exceeded
""")

ACCESS_STATUS_COUNTS_SQL = r"""
SELECT access_status, count(*) AS combinations FROM access_grid GROUP BY access_status
"""

UTILIZATION_BY_SERVICE_SQL = over_model(r"""
SELECT service_category, avg(capacity_utilization_pct) AS avg_utilization_pct, count(*) AS months
FROM capacity_utilization GROUP BY service_category
""")

PRIORITY_WORKLOAD_SQL = over_model(r"""
SELECT priority, count(visit_id) AS visits, round_even(avg(wait_time_minutes), 1) AS avg_wait
FROM clean_visits WHERE priority IS NOT NULL GROUP BY priority
""")

OUTCOME_COUNTS_SQL = over_model(r"""
SELECT outcome, count(*) AS visits FROM clean_visits WHERE outcome IS NOT NULL GROUP BY outcome
""")

UTILIZATION_VS_WAIT_SQL = over_model(r"""
SELECT c.year_month, c.service_category, c.capacity_utilization_pct, avg(v.wait_time_minutes) AS avg_wait_time
FROM capacity_utilization c LEFT JOIN clean_visits v
  ON v.year_month = c.year_month AND v.service_category = c.service_category
GROUP BY c.year_month, c.service_category, c.capacity_utilization_pct
""")

WORKLOAD_CARDS_SQL = over_model(r"""
SELECT (SELECT avg(wait_time_minutes) FROM clean_visits) AS avg_wait_time,
       (SELECT CAST(median(wait_time_minutes) AS DOUBLE) FROM clean_visits) AS median_wait_time,
       (SELECT avg(consultation_duration) FROM clean_visits) AS avg_consultation,
       (SELECT count(*) FROM capacity_utilization WHERE capacity_utilization_pct > 100) AS high_pressure_events
""")

TARGET_VS_ACTUAL_SQL = over_model(r"""
""" + f"SELECT c.service_category, {exact_mean_sql('c.capacity_utilization_pct', 2, 1)} AS actual_utilization," + r"""
       round_even(avg(c.target_wait_time), 1) AS target_wait_time,
       round_even((SELECT avg(v.wait_time_minutes) FROM clean_visits v WHERE v.service_category = c.service_category), 1)
         AS actual_wait_time
FROM capacity_utilization c GROUP BY c.service_category
""")

VISITS_BY_DEPARTMENT_SQL = over_model(r"""
SELECT m.department, count(*) AS visits
FROM clean_visits v LEFT JOIN members m ON v.student_id = m.student_id
WHERE m.department IS NOT NULL GROUP BY m.department
""")

FILTER_OPTIONS_SQL = over_model(r"""
WITH o(kind, value) AS (
  SELECT DISTINCT 'population_group', population_group FROM members WHERE population_group IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'year_month', year_month FROM clean_visits WHERE year_month IS NOT NULL)
SELECT kind, value, CAST(row_number() OVER (PARTITION BY kind ORDER BY value) AS INTEGER) AS position FROM o
""")

FILTERED_VISIT_OVERVIEW_SQL = over_model(r"""
WITH monthly AS (SELECT year_month, count(*) AS n FROM clean_visits GROUP BY year_month),
growth AS (SELECT 100.0 * (CAST(n - prev AS DOUBLE) / prev) AS g FROM (
  SELECT year_month, n, lag(n) OVER (ORDER BY year_month) AS prev FROM monthly) ORDER BY year_month DESC LIMIT 1)
SELECT count(*) AS total_visits, count(DISTINCT student_id) AS unique_students,
       round_even(avg(wait_time_minutes), 2) AS average_wait_time, round_even((SELECT g FROM growth), 2) AS monthly_growth
FROM clean_visits
""")

TOP_SERVICES_SQL = over_model(r"""
SELECT service_category, count(*) AS visits FROM clean_visits GROUP BY service_category
ORDER BY visits DESC, service_category LIMIT 10
""")
