"""Per-individual frames: profile with visit summary, history, daily timeline, service mix.

All of them are computed for every individual at once with ``groupBy`` on
``student_id`` (partial aggregation keeps the walk-in account's share small).
``plans/history.py`` keeps the histories of single persons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions import round_half_even, safe_divide
from carepulse.operators.capacity import running_position
from carepulse.operators.model_sql import over_model

HISTORY_COLUMNS = [
    "visit_id",
    "visit_date",
    "service_category",
    "visit_category",
    "priority",
    "wait_time_minutes",
    "consultation_duration",
    "outcome",
    "follow_up_required",
    "referral_required",
    "satisfaction_score",
]


def member_visit_summary(cleaned: DataFrame, members: DataFrame) -> DataFrame:
    """Every member with visit count, last visit, mean wait, follow-ups and referrals."""
    per_member = cleaned.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.max("visit_date").alias("last_visit_date"),
        F.sum("wait_time_minutes").alias("wait_sum"),
        F.count("wait_time_minutes").alias("wait_n"),
        F.count_if(F.col("follow_up_required")).alias("follow_ups"),
        F.count_if(F.col("referral_required")).alias("referrals"),
    )
    return members.join(per_member, "student_id", "left").select(
        "student_id",
        "department",
        "program",
        "year_of_study",
        "hostel",
        "student_segment",
        "population_group",
        F.coalesce(F.col("visits"), F.lit(0)).cast("long").alias("visits"),
        "last_visit_date",
        round_half_even(safe_divide(F.col("wait_sum"), F.col("wait_n")), 1).alias("avg_wait"),
        F.coalesce(F.col("follow_ups"), F.lit(0)).cast("long").alias("follow_ups"),
        F.coalesce(F.col("referrals"), F.lit(0)).cast("long").alias("referrals"),
    )


def member_visit_timeline(cleaned: DataFrame) -> DataFrame:
    """Visits per (individual, day) for everyone."""
    return cleaned.groupBy("student_id", "visit_date").agg(F.count(F.lit(1)).alias("visits"))


def member_service_mix(cleaned: DataFrame) -> DataFrame:
    """Visits per (individual, service) for everyone."""
    return cleaned.groupBy("student_id", "service_category").agg(F.count(F.lit(1)).alias("visits"))


def population_members(members: DataFrame) -> DataFrame:
    """Every individual with their place among all members and in their population group.

    Ids are in code point order; a page shows the slice of positions it needs.
    """
    ids = members.select("student_id", "population_group")
    overall = running_position(ids, [], ["student_id"]).withColumnRenamed("running_count", "position")
    return running_position(overall, ["population_group"], ["student_id"]).withColumnRenamed(
        "running_count", "group_position"
    )


# --- Reference statements in DuckDB SQL ------------------------------------

MEMBER_VISIT_SUMMARY_SQL = over_model(r"""
SELECT m.student_id, m.department, m.program, m.year_of_study, m.hostel, m.student_segment, m.population_group,
       count(v.student_id) AS visits, max(v.visit_date) AS last_visit_date,
       round_even(avg(v.wait_time_minutes), 1) AS avg_wait,
       count(*) FILTER (WHERE v.follow_up_required) AS follow_ups,
       count(*) FILTER (WHERE v.referral_required) AS referrals
FROM members m LEFT JOIN clean_visits v ON m.student_id = v.student_id
GROUP BY ALL
""")

MEMBER_VISIT_TIMELINE_SQL = over_model(r"""
SELECT student_id, visit_date, count(*) AS visits FROM clean_visits GROUP BY student_id, visit_date
""")

MEMBER_SERVICE_MIX_SQL = over_model(r"""
SELECT student_id, service_category, count(*) AS visits FROM clean_visits GROUP BY student_id, service_category
""")

POPULATION_MEMBERS_SQL = r"""
SELECT student_id, population_group, row_number() OVER (ORDER BY student_id) AS position,
       row_number() OVER (PARTITION BY population_group ORDER BY student_id) AS group_position
FROM members
"""
