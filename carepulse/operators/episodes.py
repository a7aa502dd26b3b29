"""Episodes of care: visits of one person that follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.operators.model_sql import over_model

GAP_DAYS = 14


def care_episodes(cleaned: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """One row per person and episode; a visit more than ``gap_days`` after the last one opens a new episode.

    Visits are first summed per person and day, before any shuffle. A person
    then has at most one row for each day of the calendar, so the shared
    walk-in account takes no more room in a task than a very frequent visitor.
    """
    days = cleaned.groupBy("student_id", "visit_date").agg(
        F.count(F.lit(1)).alias("visits"),
        F.collect_set("service_category").alias("services"),
        F.sum(F.col("consultation_duration").cast("long")).alias("minutes"),
        F.max("referral_required").alias("referred"),
    )
    in_order = Window.partitionBy("student_id").orderBy("visit_date")
    gap = F.datediff("visit_date", F.lag("visit_date").over(in_order))
    numbered = days.withColumn("opens", (gap.isNull() | (gap > gap_days)).cast("int")).withColumn(
        "episode_no", F.sum("opens").over(in_order).cast("int")
    )
    episodes = numbered.groupBy("student_id", "episode_no").agg(
        F.min("visit_date").alias("first_date"),
        F.max("visit_date").alias("last_date"),
        F.sum("visits").alias("visits"),
        F.size(F.array_distinct(F.flatten(F.collect_list("services")))).alias("services"),
        F.sum("minutes").alias("consultation_minutes"),
        F.coalesce(F.max("referred"), F.lit(False)).alias("referred"),
    )
    latest = cleaned.agg(F.max("visit_date").alias("latest"))
    return episodes.join(F.broadcast(latest)).select(
        *episodes.columns, (F.date_add("last_date", gap_days) > F.col("latest")).alias("still_open")
    )


CARE_EPISODES_SQL = over_model(r"""
WITH gaps AS (
  SELECT *, visit_date - lag(visit_date) OVER (PARTITION BY student_id ORDER BY visit_date, visit_id) AS gap
  FROM clean_visits
),
numbered AS (
  SELECT *, CAST(count(*) FILTER (WHERE gap IS NULL OR gap > 14)
    OVER (PARTITION BY student_id ORDER BY visit_date, visit_id ROWS UNBOUNDED PRECEDING) AS INTEGER) AS episode_no
  FROM gaps
)
SELECT student_id, episode_no, min(visit_date) AS first_date, max(visit_date) AS last_date, count(*) AS visits,
       CAST(count(DISTINCT service_category) AS INTEGER) AS services,
       CAST(sum(consultation_duration) AS BIGINT) AS consultation_minutes, bool_or(referral_required) AS referred,
       max(visit_date) + 14 > (SELECT max(visit_date) FROM clean_visits) AS still_open
FROM numbered GROUP BY student_id, episode_no
""")
