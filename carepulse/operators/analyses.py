"""The nineteen named analyses over the cleaned visit model.

Design rules applied throughout:

* Visits are aggregated *before* any join with ``members``. Members grow with
  the visits and are never broadcast, and the shared walk-in account holds a
  large share of all visits; pre-aggregating per ``student_id`` turns that hot
  key into one row before the shuffle join, and the join itself is on a unique
  key on both sides.
* Left joins from members keep people without visits: a member with no visit
  contributes one joined row with no visit, which is why the rate denominators
  below add ``greatest(rows, 1)`` per member.
* Windows only run over aggregated frames (months, service-months), never
  over the visit fact.
* Averages and rates are reported with :func:`round_report`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse import config
from carepulse.functions import percent_of, rate_pct, round_report, safe_divide
from carepulse.operators.capacity import capacity_with_wait
from carepulse.operators.lookup import bounded_broadcast
from carepulse.operators.model_sql import over_model


def visit_measures(cleaned: DataFrame, keys: list[str]) -> DataFrame:
    """Additive per-group measures of cleaned visits, exact under re-aggregation.

    ``rows`` counts joined rows, ``visits`` rows with a visit_id, and the
    satisfaction sum is kept in tenths (scores carry one decimal) so sums are
    integers and do not depend on addition order.
    """
    return cleaned.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("visit_id").alias("visits"),
        F.sum("wait_time_minutes").alias("wait_sum"),
        F.count("wait_time_minutes").alias("wait_n"),
        F.sum("consultation_duration").alias("dur_sum"),
        F.count("consultation_duration").alias("dur_n"),
        F.sum(F.round(F.col("satisfaction_score") * 10).cast("long")).alias("sat_tenths"),
        F.count("satisfaction_score").alias("sat_n"),
        F.count_if(F.col("referral_required")).alias("referrals"),
        F.count_if(F.col("follow_up_required")).alias("follow_ups"),
    )


def _mean_wait() -> F.Column:
    return safe_divide(F.sum("wait_sum"), F.sum("wait_n"))


def _mean_satisfaction() -> F.Column:
    return safe_divide(F.sum("sat_tenths"), F.sum("sat_n")) / F.lit(10.0)


def members_with_visits(cleaned: DataFrame, members: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """members LEFT JOIN per-member visit measures (optionally split by ``keys``)."""
    measures = visit_measures(cleaned, ["student_id", *(keys or [])])
    return members.join(measures, "student_id", "left")


def _member_rollup(cleaned: DataFrame, members: DataFrame, group: str, served_name: str) -> DataFrame:
    joined = members_with_visits(cleaned, members)
    return joined.groupBy(group).agg(
        F.coalesce(F.sum("visits"), F.lit(0)).alias("total_visits"),
        F.count_if(F.col("rows") > 0).alias(served_name),
        _mean_wait().alias("_wait"),
        _mean_satisfaction().alias("_sat"),
        F.sum(F.coalesce("referrals", F.lit(0))).alias("_referrals"),
        F.sum(F.greatest(F.coalesce("rows", F.lit(0)), F.lit(1))).alias("_joined_rows"),
    )


def monthly_visit_volume(cleaned: DataFrame) -> DataFrame:
    """Visits, distinct visitors and mean wait per month."""
    return cleaned.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("total_visits"),
        F.count_distinct("student_id").alias("unique_students"),
        round_report(F.avg("wait_time_minutes")).alias("avg_wait_time"),
    )


def service_utilization(cleaned: DataFrame, services: DataFrame) -> DataFrame:
    """Visits per catalogue service and its share of all visits."""
    names = bounded_broadcast(services.select("service_category", "service_name"))
    per_category = cleaned.groupBy("service_category").agg(F.count(F.lit(1)).alias("n"))
    counts = (
        per_category.join(names, "service_category")
        .groupBy("service_category", "service_name")
        .agg(F.sum("n").alias("visits"))
    )
    # One row per catalogue service: a window over all of it stays tiny.
    total = F.sum("visits").over(Window.partitionBy())
    return counts.select(
        "service_category",
        "service_name",
        "visits",
        round_report(percent_of(F.col("visits"), total)).alias("share_of_total_visits"),
    )


def average_waiting_time(cleaned: DataFrame) -> DataFrame:
    """Mean wait and share of waits over 45 minutes, services with at least 100 visits."""
    return (
        cleaned.groupBy("service_category")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            round_report(F.avg("wait_time_minutes")).alias("avg_wait_time"),
            round_report(rate_pct(F.col("wait_time_minutes") > 45)).alias("pct_over_45_minutes"),
        )
        .where(F.col("_n") >= 100)
        .drop("_n")
    )


def department_level_utilization(cleaned: DataFrame, members: DataFrame) -> DataFrame:
    """Every department (as stored), including those whose members never visited."""
    agg = _member_rollup(cleaned, members, "department", "students_served")
    return agg.select(
        "department",
        "total_visits",
        "students_served",
        round_report(safe_divide(F.col("total_visits"), F.col("students_served"))).alias(
            "visits_per_served_student"
        ),
    )


def hostel_level_utilization(cleaned: DataFrame, members: DataFrame) -> DataFrame:
    """Every residence (as stored), including those without visits."""
    agg = _member_rollup(cleaned, members, "hostel", "students_served")
    return agg.select(
        "hostel", "total_visits", "students_served", round_report(F.col("_wait")).alias("avg_wait_time")
    )


def student_segment_analysis(cleaned: DataFrame, members: DataFrame) -> DataFrame:
    """Per segment; members who never visited count in the referral-rate denominator."""
    agg = _member_rollup(cleaned, members, "student_segment", "students_served")
    return agg.select(
        "student_segment",
        "total_visits",
        "students_served",
        round_report(F.col("_wait")).alias("avg_wait_time"),
        round_report(percent_of(F.col("_referrals"), F.col("_joined_rows"))).alias("referral_rate_pct"),
    )


def referral_rate_by_service(cleaned: DataFrame) -> DataFrame:
    """Visits, referrals and referral rate per service."""
    return cleaned.groupBy("service_category").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(F.col("referral_required")).alias("referrals"),
        round_report(rate_pct(F.col("referral_required"))).alias("referral_rate_pct"),
    )


def follow_up_rate_by_service(cleaned: DataFrame) -> DataFrame:
    """Visits, follow-ups and follow-up rate per service."""
    return cleaned.groupBy("service_category").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(F.col("follow_up_required")).alias("follow_ups"),
        round_report(rate_pct(F.col("follow_up_required"))).alias("follow_up_rate_pct"),
    )


def satisfaction_trends(cleaned: DataFrame) -> DataFrame:
    """Mean satisfaction and mean wait per month."""
    return cleaned.groupBy("year_month").agg(
        round_report(F.avg("satisfaction_score")).alias("avg_satisfaction"),
        round_report(F.avg("wait_time_minutes")).alias("avg_wait_time"),
    )


def capacity_pressure_top3(capacity: DataFrame) -> DataFrame:
    """The three most pressured services of each month; ties share a rank."""
    rank = F.rank().over(
        Window.partitionBy("year_month").orderBy(F.col("capacity_utilization_pct").desc())
    )
    return (
        capacity.select(
            "year_month",
            "service_category",
            "visit_count",
            "monthly_capacity",
            "capacity_utilization_pct",
            rank.cast("int").alias("pressure_rank"),
        )
        .where(F.col("pressure_rank") <= 3)
    )


def access_restriction_rate(access_grid: DataFrame) -> DataFrame:
    """Per segment: access combinations and the share restricted or delayed."""
    status = F.col("access_status")
    return access_grid.groupBy("student_segment").agg(
        F.count(F.lit(1)).alias("segment_service_combinations"),
        round_report(rate_pct(status == config.RESTRICTED)).alias("restricted_rate_pct"),
        round_report(rate_pct(status == config.DELAYED)).alias("delayed_rate_pct"),
    )


def access_barriers(access_grid: DataFrame) -> DataFrame:
    """Occurrences of each barrier per service; the literal 'None' means no barrier."""
    return (
        access_grid.where(
            F.col("access_barrier").isNotNull() & (F.col("access_barrier") != config.NO_BARRIER)
        )
        .groupBy("service_category", "access_barrier")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def monthly_performance(cleaned: DataFrame) -> DataFrame:
    """Monthly visits with the change against the previous month present."""
    monthly = cleaned.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("total_visits"),
        round_report(F.avg("wait_time_minutes")).alias("avg_wait_time"),
        round_report(F.avg("satisfaction_score")).alias("avg_satisfaction"),
        round_report(rate_pct(F.col("referral_required"))).alias("referral_rate_pct"),
    )
    # One row per month: ordering the whole aggregate in one window is cheap.
    previous = F.lag("total_visits").over(Window.orderBy("year_month"))
    return monthly.select(
        "year_month",
        "total_visits",
        (F.col("total_visits") - previous).alias("visit_change"),
        "avg_wait_time",
        "avg_satisfaction",
        "referral_rate_pct",
    )


def high_workload_periods(capacity: DataFrame) -> DataFrame:
    """Service-months at or above full capacity (rounded percentage >= 100)."""
    return capacity.where(F.col("capacity_utilization_pct") >= config.HIGH_WORKLOAD_PCT).select(
        "year_month", "service_category", "visit_count", "monthly_capacity", "capacity_utilization_pct"
    )


def exception_identification(cleaned: DataFrame, services: DataFrame) -> DataFrame:
    """Service-months over capacity or waiting over 1.5x target, labelled by type.

    Counts and mean waits come from one service-month aggregation; the
    comparisons use the unrounded mean.
    """
    pct = F.col("capacity_utilization_pct")
    wait = F.col("mean_wait")
    target = F.col("target_wait_time")
    label = (
        F.when(pct > config.CRITICAL_PRESSURE_PCT, F.lit("Critical capacity pressure"))
        .when(pct > config.OVER_CAPACITY_PCT, F.lit("Capacity exceeded"))
        .otherwise(F.lit("Wait-time exception"))
    )
    return (
        capacity_with_wait(cleaned, services)
        .where(F.col("monthly_capacity").isNotNull())
        .where((pct > config.OVER_CAPACITY_PCT) | (wait > target * config.WAIT_EXCEPTION_FACTOR))
        .select(
            "year_month",
            "service_category",
            "capacity_utilization_pct",
            round_report(wait).alias("avg_wait_time"),
            "target_wait_time",
            label.alias("exception_type"),
        )
    )


def population_group_utilization(cleaned: DataFrame, members: DataFrame) -> DataFrame:
    """Per population group; members who never visited count in the rate denominator."""
    agg = _member_rollup(cleaned, members, "population_group", "unique_individuals")
    return agg.select(
        "population_group",
        "total_visits",
        "unique_individuals",
        round_report(F.col("_wait")).alias("avg_wait_time"),
        round_report(F.col("_sat")).alias("avg_satisfaction"),
        round_report(percent_of(F.col("_referrals"), F.col("_joined_rows"))).alias("referral_rate_pct"),
    )


def student_hostel_distribution(cleaned: DataFrame, members: DataFrame) -> DataFrame:
    """Students only: visits, people, mean wait and satisfaction per residence with visits."""
    students = members.where(F.col("population_group") == config.STUDENT_GROUP)
    joined = students.join(visit_measures(cleaned, ["student_id"]), "student_id")
    return joined.groupBy("hostel").agg(
        F.sum("visits").alias("total_visits"),
        F.count(F.lit(1)).alias("individuals_served"),
        round_report(_mean_wait()).alias("avg_wait_time"),
        round_report(_mean_satisfaction()).alias("avg_satisfaction"),
    )


def symptom_profile_by_group(cleaned: DataFrame, members: DataFrame) -> DataFrame:
    """Visits per symptom within each population group and the symptom's share of the group."""
    per_member = cleaned.groupBy("student_id", "symptom_category").agg(
        F.count("visit_id").alias("n")
    )
    counts = (
        per_member.join(members.select("student_id", "population_group"), "student_id")
        .groupBy("population_group", "symptom_category")
        .agg(F.sum("n").alias("visit_count"))
    )
    group_total = F.sum("visit_count").over(Window.partitionBy("population_group"))
    return counts.select(
        "population_group",
        "symptom_category",
        "visit_count",
        round_report(percent_of(F.col("visit_count"), group_total)).alias("group_share_pct"),
    )


def monthly_visits_by_population_group(cleaned: DataFrame, members: DataFrame) -> DataFrame:
    """Visits and mean wait per month and population group."""
    per_member = visit_measures(cleaned, ["student_id", "year_month"])
    return (
        per_member.join(members.select("student_id", "population_group"), "student_id")
        .groupBy("year_month", "population_group")
        .agg(F.sum("visits").alias("total_visits"), round_report(_mean_wait()).alias("avg_wait_time"))
    )


# --- Reference statements in DuckDB SQL ------------------------------------
# Plain joins over visit rows (no pre-aggregation), so they check the
# aggregate-first plans above independently. R2(x) is written out as
# round(CAST(x AS DECIMAL(38,8)), 2).

MONTHLY_VISIT_VOLUME_SQL = over_model("""
SELECT year_month, count(*) AS total_visits, count(DISTINCT student_id) AS unique_students,
       CAST(round(CAST(avg(wait_time_minutes) AS DECIMAL(38,8)), 2) AS DOUBLE) AS avg_wait_time
FROM clean_visits GROUP BY year_month
""")

SERVICE_UTILIZATION_SQL = over_model("""
SELECT v.service_category, s.service_name, count(*) AS visits,
       CAST(round(CAST(100.0 * (CAST(count(*) AS DOUBLE) / sum(count(*)) OVER ()) AS DECIMAL(38,8)), 2)
            AS DOUBLE) AS share_of_total_visits
FROM clean_visits v JOIN service_catalog s ON v.service_category = s.service_category
GROUP BY v.service_category, s.service_name
""")

AVERAGE_WAITING_TIME_SQL = over_model("""
SELECT service_category,
       CAST(round(CAST(avg(wait_time_minutes) AS DECIMAL(38,8)), 2) AS DOUBLE) AS avg_wait_time,
       CAST(round(CAST(100.0 * avg(CASE WHEN wait_time_minutes > 45 THEN 1.0 ELSE 0.0 END)
            AS DECIMAL(38,8)), 2) AS DOUBLE) AS pct_over_45_minutes
FROM clean_visits GROUP BY service_category HAVING count(*) >= 100
""")

DEPARTMENT_LEVEL_UTILIZATION_SQL = over_model("""
SELECT m.department, count(v.visit_id) AS total_visits, count(DISTINCT v.student_id) AS students_served,
       CAST(round(CAST(CAST(count(v.visit_id) AS DOUBLE) / NULLIF(count(DISTINCT v.student_id), 0)
            AS DECIMAL(38,8)), 2) AS DOUBLE) AS visits_per_served_student
FROM members m LEFT JOIN clean_visits v ON m.student_id = v.student_id
GROUP BY m.department
""")

HOSTEL_LEVEL_UTILIZATION_SQL = over_model("""
SELECT m.hostel, count(v.visit_id) AS total_visits, count(DISTINCT v.student_id) AS students_served,
       CAST(round(CAST(avg(v.wait_time_minutes) AS DECIMAL(38,8)), 2) AS DOUBLE) AS avg_wait_time
FROM members m LEFT JOIN clean_visits v ON m.student_id = v.student_id
GROUP BY m.hostel
""")

STUDENT_SEGMENT_ANALYSIS_SQL = over_model("""
SELECT m.student_segment, count(v.visit_id) AS total_visits,
       count(DISTINCT v.student_id) AS students_served,
       CAST(round(CAST(avg(v.wait_time_minutes) AS DECIMAL(38,8)), 2) AS DOUBLE) AS avg_wait_time,
       CAST(round(CAST(100.0 * avg(CASE WHEN v.referral_required THEN 1.0 ELSE 0.0 END)
            AS DECIMAL(38,8)), 2) AS DOUBLE) AS referral_rate_pct
FROM members m LEFT JOIN clean_visits v ON m.student_id = v.student_id
GROUP BY m.student_segment
""")

REFERRAL_RATE_BY_SERVICE_SQL = over_model("""
SELECT service_category, count(*) AS visits, count(*) FILTER (WHERE referral_required) AS referrals,
       CAST(round(CAST(100.0 * avg(CASE WHEN referral_required THEN 1.0 ELSE 0.0 END)
            AS DECIMAL(38,8)), 2) AS DOUBLE) AS referral_rate_pct
FROM clean_visits GROUP BY service_category
""")

FOLLOW_UP_RATE_BY_SERVICE_SQL = over_model("""
SELECT service_category, count(*) AS visits, count(*) FILTER (WHERE follow_up_required) AS follow_ups,
       CAST(round(CAST(100.0 * avg(CASE WHEN follow_up_required THEN 1.0 ELSE 0.0 END)
            AS DECIMAL(38,8)), 2) AS DOUBLE) AS follow_up_rate_pct
FROM clean_visits GROUP BY service_category
""")

SATISFACTION_TRENDS_SQL = over_model("""
SELECT year_month,
       CAST(round(CAST(avg(satisfaction_score) AS DECIMAL(38,8)), 2) AS DOUBLE) AS avg_satisfaction,
       CAST(round(CAST(avg(wait_time_minutes) AS DECIMAL(38,8)), 2) AS DOUBLE) AS avg_wait_time
FROM clean_visits GROUP BY year_month
""")

CAPACITY_PRESSURE_TOP3_SQL = over_model("""
SELECT * FROM (
  SELECT year_month, service_category, visit_count, monthly_capacity, capacity_utilization_pct,
         CAST(rank() OVER (PARTITION BY year_month ORDER BY capacity_utilization_pct DESC) AS INTEGER)
           AS pressure_rank
  FROM capacity_utilization) WHERE pressure_rank <= 3
""")

ACCESS_RESTRICTION_RATE_SQL = """
SELECT student_segment, count(*) AS segment_service_combinations,
       CAST(round(CAST(100.0 * avg(CASE WHEN access_status = 'Restricted' THEN 1.0 ELSE 0.0 END)
            AS DECIMAL(38,8)), 2) AS DOUBLE) AS restricted_rate_pct,
       CAST(round(CAST(100.0 * avg(CASE WHEN access_status = 'Delayed' THEN 1.0 ELSE 0.0 END)
            AS DECIMAL(38,8)), 2) AS DOUBLE) AS delayed_rate_pct
FROM access_grid GROUP BY student_segment
"""

ACCESS_BARRIERS_SQL = """
SELECT service_category, access_barrier, count(*) AS occurrences
FROM access_grid WHERE access_barrier <> 'None'
GROUP BY service_category, access_barrier
"""

MONTHLY_PERFORMANCE_SQL = over_model("""
SELECT year_month, count(*) AS total_visits,
       count(*) - lag(count(*)) OVER (ORDER BY year_month) AS visit_change,
       CAST(round(CAST(avg(wait_time_minutes) AS DECIMAL(38,8)), 2) AS DOUBLE) AS avg_wait_time,
       CAST(round(CAST(avg(satisfaction_score) AS DECIMAL(38,8)), 2) AS DOUBLE) AS avg_satisfaction,
       CAST(round(CAST(100.0 * avg(CASE WHEN referral_required THEN 1.0 ELSE 0.0 END)
            AS DECIMAL(38,8)), 2) AS DOUBLE) AS referral_rate_pct
FROM clean_visits GROUP BY year_month
""")

HIGH_WORKLOAD_PERIODS_SQL = over_model("""
SELECT year_month, service_category, visit_count, monthly_capacity, capacity_utilization_pct
FROM capacity_utilization WHERE capacity_utilization_pct >= 100
""")

EXCEPTION_IDENTIFICATION_SQL = over_model("""
SELECT c.year_month, c.service_category, c.capacity_utilization_pct,
       CAST(round(CAST(avg(v.wait_time_minutes) AS DECIMAL(38,8)), 2) AS DOUBLE) AS avg_wait_time,
       s.target_wait_time,
       CASE WHEN c.capacity_utilization_pct > 115 THEN 'Critical capacity pressure'
            WHEN c.capacity_utilization_pct > 100 THEN 'Capacity exceeded'
            ELSE 'Wait-time exception' END AS exception_type
FROM capacity_utilization c
JOIN service_catalog s ON c.service_category = s.service_category
LEFT JOIN clean_visits v ON v.year_month = c.year_month AND v.service_category = c.service_category
GROUP BY c.year_month, c.service_category, c.capacity_utilization_pct, s.target_wait_time
HAVING c.capacity_utilization_pct > 100 OR avg(v.wait_time_minutes) > s.target_wait_time * 1.5
""")

POPULATION_GROUP_UTILIZATION_SQL = over_model("""
SELECT m.population_group, count(v.visit_id) AS total_visits,
       count(DISTINCT v.student_id) AS unique_individuals,
       CAST(round(CAST(avg(v.wait_time_minutes) AS DECIMAL(38,8)), 2) AS DOUBLE) AS avg_wait_time,
       CAST(round(CAST(avg(v.satisfaction_score) AS DECIMAL(38,8)), 2) AS DOUBLE) AS avg_satisfaction,
       CAST(round(CAST(100.0 * avg(CASE WHEN v.referral_required THEN 1.0 ELSE 0.0 END)
            AS DECIMAL(38,8)), 2) AS DOUBLE) AS referral_rate_pct
FROM members m LEFT JOIN clean_visits v ON m.student_id = v.student_id
GROUP BY m.population_group
""")

STUDENT_HOSTEL_DISTRIBUTION_SQL = over_model("""
SELECT m.hostel, count(v.visit_id) AS total_visits, count(DISTINCT v.student_id) AS individuals_served,
       CAST(round(CAST(avg(v.wait_time_minutes) AS DECIMAL(38,8)), 2) AS DOUBLE) AS avg_wait_time,
       CAST(round(CAST(avg(v.satisfaction_score) AS DECIMAL(38,8)), 2) AS DOUBLE) AS avg_satisfaction
FROM members m JOIN clean_visits v ON m.student_id = v.student_id
WHERE m.population_group = 'Student'
GROUP BY m.hostel
""")

SYMPTOM_PROFILE_BY_GROUP_SQL = over_model("""
SELECT m.population_group, v.symptom_category, count(v.visit_id) AS visit_count,
       CAST(round(CAST(100.0 * (CAST(count(v.visit_id) AS DOUBLE)
            / NULLIF(sum(count(v.visit_id)) OVER (PARTITION BY m.population_group), 0))
            AS DECIMAL(38,8)), 2) AS DOUBLE) AS group_share_pct
FROM members m JOIN clean_visits v ON m.student_id = v.student_id
GROUP BY m.population_group, v.symptom_category
""")

MONTHLY_VISITS_BY_POPULATION_GROUP_SQL = over_model("""
SELECT v.year_month, m.population_group, count(v.visit_id) AS total_visits,
       CAST(round(CAST(avg(v.wait_time_minutes) AS DECIMAL(38,8)), 2) AS DOUBLE) AS avg_wait_time
FROM clean_visits v JOIN members m ON m.student_id = v.student_id
GROUP BY v.year_month, m.population_group
""")
