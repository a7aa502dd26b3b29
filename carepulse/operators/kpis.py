"""Headline KPIs, monthly KPIs, the action table and the calculated insights.

The fifteen KPIs come from several small aggregates (visits, per-member
counts, months, capacity rows, catalogue, access grid). Each aggregate is
reduced to one row, written as (ingredient, value) rows, stacked with
``unionByName`` and pivoted back into a single row, so they meet without a
cross join and the visit fact is scanned by one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse import config
from carepulse.functions import exact_mean, percent_of, rate_pct, round_half_even, safe_divide
from carepulse.operators.capacity import capacity_with_wait
from carepulse.operators.lookup import bounded_broadcast
from carepulse.operators.model_sql import exact_mean_sql, over_model


def _long(agg: DataFrame, names: list[str]) -> DataFrame:
    """One-row aggregate -> (name, value DOUBLE) rows."""
    entries = F.array(
        *[F.struct(F.lit(n).alias("name"), F.col(n).cast("double").alias("value")) for n in names]
    )
    return agg.select(F.inline(entries))


def kpi_ingredients(cleaned: DataFrame, capacity: DataFrame, services: DataFrame, access_grid: DataFrame) -> DataFrame:
    """Every number the headline KPIs are made of, as one wide row."""
    visits = cleaned.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("wait_time_minutes").alias("avg_wait"),
        F.median("wait_time_minutes").alias("median_wait"),
        F.avg("consultation_duration").alias("avg_duration"),
        exact_mean(F.col("satisfaction_score"), 1).alias("avg_satisfaction"),
        rate_pct(F.col("referral_required")).alias("referral_rate"),
        rate_pct(F.col("follow_up_required")).alias("follow_up_rate"),
        F.count_distinct("year_month").alias("months"),
    )
    people = (
        cleaned.where(F.col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count(F.lit(1)).alias("served"), F.count_if(F.col("n") > 1).alias("repeaters"))
    )
    caps = capacity.agg(
        exact_mean(F.col("capacity_utilization_pct"), 2).alias("mean_pct"),
        F.count_if(F.col("capacity_utilization_pct") > config.OVER_CAPACITY_PCT).alias("exceptions"),
    )
    catalogue = services.agg(F.sum("monthly_capacity").alias("total_capacity"))
    access = access_grid.agg(
        F.coalesce(rate_pct(F.col("access_status") == config.RESTRICTED), F.lit(0.0)).alias("restricted"),
        F.coalesce(rate_pct(F.col("access_status") == config.DELAYED), F.lit(0.0)).alias("delayed"),
    )
    growth = latest_growth(cleaned)
    stacked = (
        _long(visits, ["rows", "avg_wait", "median_wait", "avg_duration", "avg_satisfaction",
                       "referral_rate", "follow_up_rate", "months"])
        .unionByName(_long(people, ["served", "repeaters"]))
        .unionByName(_long(caps, ["mean_pct", "exceptions"]))
        .unionByName(_long(catalogue, ["total_capacity"]))
        .unionByName(_long(access, ["restricted", "delayed"]))
        .unionByName(_long(growth, ["growth"]))
    )
    names = ["rows", "avg_wait", "median_wait", "avg_duration", "avg_satisfaction", "referral_rate",
             "follow_up_rate", "months", "served", "repeaters", "mean_pct", "exceptions",
             "total_capacity", "restricted", "delayed", "growth"]
    return stacked.groupBy().pivot("name", names).agg(F.first("value"))


def latest_growth(cleaned: DataFrame) -> DataFrame:
    """Growth of the latest month over the previous month present (NULL with one month).

    The window runs over the monthly aggregate (one row per month).
    """
    monthly = cleaned.groupBy("year_month").agg(F.count(F.lit(1)).alias("n"))
    previous = F.lag("n").over(Window.orderBy("year_month"))
    with_prev = monthly.select("year_month", "n", previous.alias("prev"))
    return (
        with_prev.orderBy(F.col("year_month").desc())
        .limit(1)
        .select(percent_of(F.col("n") - F.col("prev"), F.col("prev")).alias("growth"))
    )


def _r2(value: Column) -> Column:
    return round_half_even(value, 2)


def kpi_summary(cleaned: DataFrame, capacity: DataFrame, services: DataFrame, access_grid: DataFrame) -> DataFrame:
    """The fifteen headline KPIs as one row, doubles rounded half-even to 2 decimals."""
    k = kpi_ingredients(cleaned, capacity, services, access_grid)
    service_use = safe_divide(
        safe_divide(F.col("rows"), F.col("total_capacity")), F.col("months")
    ) * F.lit(100.0)
    return k.select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("total_visits"),
        F.coalesce(F.col("served"), F.lit(0)).cast("long").alias("unique_students_served"),
        _r2(percent_of(F.col("repeaters"), F.col("served"))).alias("repeat_visit_rate"),
        _r2(F.col("avg_wait")).alias("average_wait_time"),
        _r2(F.col("median_wait")).alias("median_wait_time"),
        _r2(F.col("avg_duration")).alias("average_consultation_duration"),
        _r2(service_use).alias("service_utilization"),
        _r2(F.col("mean_pct")).alias("capacity_utilization"),
        _r2(F.col("referral_rate")).alias("referral_rate"),
        _r2(F.col("follow_up_rate")).alias("follow_up_rate"),
        _r2(F.col("avg_satisfaction")).alias("average_satisfaction"),
        _r2(F.coalesce(F.col("restricted"), F.lit(0.0))).alias("access_restriction_rate"),
        _r2(F.coalesce(F.col("delayed"), F.lit(0.0))).alias("delayed_access_rate"),
        _r2(F.col("growth")).alias("monthly_growth"),
        F.coalesce(F.col("exceptions"), F.lit(0)).cast("long").alias("exception_count"),
    )


def kpi_long_form(summary: DataFrame) -> DataFrame:
    """The headline KPIs as (position, metric, value) rows in report order."""
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(label).alias("metric"),
                F.col(column).cast("double").alias("value"),
            )
            for i, (column, label) in enumerate(config.KPI_METRICS)
        ]
    )
    return summary.select(F.inline(entries))


def monthly_kpis(cleaned: DataFrame, capacity: DataFrame) -> DataFrame:
    """Per-month KPIs; growth against the previous month present (0 for the first)."""
    monthly = cleaned.groupBy("year_month").agg(
        F.count("visit_id").alias("total_visits"),
        F.count_distinct("student_id").alias("unique_students"),
        F.avg("wait_time_minutes").alias("avg_wait_time"),
        F.median("wait_time_minutes").alias("median_wait_time"),
        rate_pct(F.col("referral_required")).alias("referral_rate"),
        rate_pct(F.col("follow_up_required")).alias("follow_up_rate"),
        exact_mean(F.col("satisfaction_score"), 1).alias("avg_satisfaction"),
    )
    cap = capacity.groupBy("year_month").agg(
        exact_mean(F.col("capacity_utilization_pct"), 2).alias("avg_capacity_utilization_pct")
    )
    previous = F.lag("total_visits").over(Window.orderBy("year_month"))
    growth = F.coalesce(
        F.lit(100.0) * (safe_divide(F.col("total_visits"), previous) - F.lit(1.0)), F.lit(0.0)
    )
    return monthly.join(cap, "year_month", "left").select(
        "year_month",
        "total_visits",
        "unique_students",
        _r2(F.col("avg_wait_time")).alias("avg_wait_time"),
        _r2(F.col("median_wait_time")).alias("median_wait_time"),
        _r2(F.col("referral_rate")).alias("referral_rate"),
        _r2(F.col("follow_up_rate")).alias("follow_up_rate"),
        _r2(F.col("avg_satisfaction")).alias("avg_satisfaction"),
        _r2(F.col("avg_capacity_utilization_pct")).alias("avg_capacity_utilization_pct"),
        _r2(growth).alias("monthly_growth_pct"),
    )


def _one_decimal(value: Column) -> Column:
    return F.format_string("%.1f", round_half_even(value, 1))


def priority_band(pct: Column) -> Column:
    """'Medium' for 0..100, 'High' up to 115, 'Critical' up to 999, else NULL."""
    band = F.when(pct < 0, F.lit(None).cast("string"))
    for upper, label in config.PRIORITY_BANDS:
        band = band.when(pct <= upper, F.lit(label))
    return band


def action_required(capacity: DataFrame, services: DataFrame) -> DataFrame:
    """High-pressure service-months with priority band and recommended action.

    Rows at or above the action threshold; when there is none, the ten most
    pressured service-months (ties: earlier month, then category). The capacity
    table has one row per service-month, so the windows below stay small.
    """
    pct = F.col("capacity_utilization_pct")
    everything = Window.partitionBy()
    order = Window.orderBy(pct.desc_nulls_last(), F.col("year_month"), F.col("service_category"))
    picked = capacity.select(
        "year_month",
        "service_category",
        "capacity_utilization_pct",
        F.max(pct).over(everything).alias("_max"),
        F.row_number().over(order).alias("_pos"),
    ).where(
        (pct >= config.ACTION_THRESHOLD_PCT)
        | (
            ~F.coalesce(F.col("_max") >= config.ACTION_THRESHOLD_PCT, F.lit(False))
            & (F.col("_pos") <= config.ACTION_FALLBACK_ROWS)
        )
    )
    names = bounded_broadcast(services.select("service_category", "service_name"))
    return picked.join(names, "service_category", "left").select(
        "year_month",
        "service_category",
        F.col("service_name").alias("service_area"),
        F.lit(config.ACTION_METRIC).alias("metric"),
        F.concat(_one_decimal(pct), F.lit("%")).alias("actual"),
        F.lit(config.ACTION_TARGET_TEXT).alias("target"),
        F.concat(_one_decimal(pct - F.lit(config.ACTION_TARGET_PCT)), F.lit(" pp")).alias("gap"),
        priority_band(pct).alias("priority"),
        F.when(pct >= config.STRONG_ACTION_PCT, F.lit(config.ACTION_STRONG))
        .otherwise(F.lit(config.ACTION_REVIEW))
        .alias("recommended_action"),
    )


# --- calculated insights -------------------------------------------------------


def busiest_month(cleaned: DataFrame) -> DataFrame:
    """Month with the most visits; ties go to the earliest month."""
    return (
        cleaned.groupBy("year_month")
        .agg(F.count(F.lit(1)).alias("visits"))
        .orderBy(F.col("visits").desc(), F.col("year_month").asc())
        .limit(1)
    )


def top_service(cleaned: DataFrame) -> DataFrame:
    """Category with the most visits (ties: first category in text order)."""
    return (
        cleaned.groupBy("service_category")
        .agg(F.count(F.lit(1)).alias("visits"))
        .orderBy(F.col("visits").desc(), F.col("service_category").asc())
        .limit(1)
    )


def peak_capacity_pressure(capacity: DataFrame) -> DataFrame:
    """Service-month with the highest utilisation; ties to the smallest (month, category)."""
    return (
        capacity.where(F.col("capacity_utilization_pct").isNotNull())
        .orderBy(
            F.col("capacity_utilization_pct").desc(), F.col("year_month"), F.col("service_category")
        )
        .limit(1)
        .select("year_month", "service_category", "capacity_utilization_pct")
    )


def segment_delay(access_grid: DataFrame) -> DataFrame:
    """Segment with the most delayed or restricted combinations, or 'No segment' with 0."""
    counts = (
        access_grid.where(F.col("access_status").isin(config.DELAYED, config.RESTRICTED))
        .groupBy("student_segment")
        .agg(F.count(F.lit(1)).alias("combinations"))
        .withColumn("_fallback", F.lit(1))
    )
    fallback = access_grid.sparkSession.createDataFrame(
        [("No segment", 0, 0)], "student_segment string, combinations bigint, _fallback int"
    )
    return (
        counts.unionByName(fallback)
        .orderBy(F.col("_fallback").desc(), F.col("combinations").desc(), F.col("student_segment"))
        .limit(1)
        .drop("_fallback")
    )


def utilization_wait_pairs(cleaned: DataFrame, services: DataFrame) -> DataFrame:
    """Each capacity row with the exact mean wait of its service-month (NULL if none)."""
    return capacity_with_wait(cleaned, services).select(
        "year_month", "service_category", "capacity_utilization_pct", F.col("mean_wait").alias("avg_wait_time")
    )


def utilization_wait_correlation(cleaned: DataFrame, services: DataFrame) -> DataFrame:
    """Pearson correlation of service-month utilisation and mean wait over complete pairs."""
    pairs = utilization_wait_pairs(cleaned, services).where(
        F.col("capacity_utilization_pct").isNotNull() & F.col("avg_wait_time").isNotNull()
    )
    x, y = F.col("capacity_utilization_pct"), F.col("avg_wait_time")
    agg = pairs.agg(
        F.corr(x, y).alias("c"),
        F.count(F.lit(1)).alias("pairs"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
    )
    defined = (F.col("pairs") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return agg.select(
        F.when(defined, F.col("c")).alias("correlation"), F.col("pairs").cast("long").alias("pairs")
    )


def top_hostel(cleaned: DataFrame, members: DataFrame) -> DataFrame:
    """Residence whose members made the most visits (visits without a residence ignored)."""
    per_member = cleaned.groupBy("student_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_member.join(members.select("student_id", "hostel"), "student_id")
        .where(F.col("hostel").isNotNull())
        .groupBy("hostel")
        .agg(F.sum("n").alias("visits"))
        .orderBy(F.col("visits").desc(), F.col("hostel"))
        .limit(1)
    )


# --- Reference statements in DuckDB SQL ------------------------------------

KPI_SUMMARY_SQL = over_model(r"""
WITH v AS (SELECT * FROM clean_visits),
people AS (SELECT student_id, count(*) AS n FROM v WHERE student_id IS NOT NULL GROUP BY student_id),
monthly AS (SELECT year_month, count(*) AS n FROM v GROUP BY year_month),
growth AS (
  SELECT 100.0 * (CAST(n - prev AS DOUBLE) / prev) AS g FROM (
    SELECT year_month, n, lag(n) OVER (ORDER BY year_month) AS prev FROM monthly)
  ORDER BY year_month DESC LIMIT 1)
SELECT
  (SELECT count(*) FROM v) AS total_visits,
  (SELECT count(*) FROM people) AS unique_students_served,
  round_even((SELECT 100.0 * (CAST(count(*) FILTER (WHERE n > 1) AS DOUBLE) / count(*)) FROM people), 2) AS repeat_visit_rate,
  round_even((SELECT avg(wait_time_minutes) FROM v), 2) AS average_wait_time,
  round_even((SELECT CAST(median(wait_time_minutes) AS DOUBLE) FROM v), 2) AS median_wait_time,
  round_even((SELECT avg(consultation_duration) FROM v), 2) AS average_consultation_duration,
  round_even((SELECT 100.0 * ((CAST(count(*) AS DOUBLE) / (SELECT sum(monthly_capacity) FROM service_catalog))
                               / count(DISTINCT year_month)) FROM v), 2) AS service_utilization,
  """ + f"(SELECT {exact_mean_sql('capacity_utilization_pct', 2, 2)} FROM capacity_utilization) AS capacity_utilization," + r"""
  round_even((SELECT 100.0 * avg(CASE WHEN referral_required THEN 1.0 ELSE 0.0 END) FROM v), 2) AS referral_rate,
  round_even((SELECT 100.0 * avg(CASE WHEN follow_up_required THEN 1.0 ELSE 0.0 END) FROM v), 2) AS follow_up_rate,
  """ + f"(SELECT {exact_mean_sql('satisfaction_score', 1, 2)} FROM v) AS average_satisfaction," + r"""
  round_even(coalesce((SELECT 100.0 * avg(CASE WHEN access_status = 'Restricted' THEN 1.0 ELSE 0.0 END) FROM access_grid), 0.0), 2) AS access_restriction_rate,
  round_even(coalesce((SELECT 100.0 * avg(CASE WHEN access_status = 'Delayed' THEN 1.0 ELSE 0.0 END) FROM access_grid), 0.0), 2) AS delayed_access_rate,
  round_even((SELECT g FROM growth), 2) AS monthly_growth,
  (SELECT count(*) FROM capacity_utilization WHERE capacity_utilization_pct > 100) AS exception_count
""")

MONTHLY_KPIS_SQL = over_model(r"""
WITH m AS (
  SELECT year_month, count(visit_id) AS total_visits, count(DISTINCT student_id) AS unique_students,
         avg(wait_time_minutes) AS w, CAST(median(wait_time_minutes) AS DOUBLE) AS mw,
         100.0 * avg(CASE WHEN referral_required THEN 1.0 ELSE 0.0 END) AS rr,
         100.0 * avg(CASE WHEN follow_up_required THEN 1.0 ELSE 0.0 END) AS fr,
""" + f"         {exact_mean_sql('satisfaction_score', 1, 2)} AS s" + r"""
  FROM clean_visits GROUP BY year_month),
""" + f"c AS (SELECT year_month, {exact_mean_sql('capacity_utilization_pct', 2, 2)} AS cu FROM capacity_utilization GROUP BY year_month)" + r"""
SELECT m.year_month, total_visits, unique_students, round_even(w, 2) AS avg_wait_time,
       round_even(mw, 2) AS median_wait_time, round_even(rr, 2) AS referral_rate, round_even(fr, 2) AS follow_up_rate,
       s AS avg_satisfaction, cu AS avg_capacity_utilization_pct,
       round_even(coalesce(100.0 * (CAST(total_visits AS DOUBLE) / NULLIF(lag(total_visits) OVER (ORDER BY m.year_month), 0) - 1.0), 0.0), 2)
         AS monthly_growth_pct
FROM m LEFT JOIN c ON m.year_month = c.year_month
""")

ACTION_REQUIRED_SQL = over_model(r"""
WITH picked AS (
  SELECT * FROM capacity_utilization WHERE capacity_utilization_pct >= 95
  UNION ALL
  SELECT * FROM (SELECT * FROM capacity_utilization
                 ORDER BY capacity_utilization_pct DESC NULLS LAST, year_month, service_category LIMIT 10)
  WHERE NOT EXISTS (SELECT 1 FROM capacity_utilization WHERE capacity_utilization_pct >= 95)
)
SELECT p.year_month, p.service_category, s.service_name AS service_area,
       'Monthly capacity utilization' AS metric,
       printf('%.1f', round_even(p.capacity_utilization_pct, 1)) || '%' AS actual,
       '90% or lower' AS target,
       printf('%.1f', round_even(p.capacity_utilization_pct - 90, 1)) || ' pp' AS gap,
       CASE WHEN p.capacity_utilization_pct < 0 THEN NULL
            WHEN p.capacity_utilization_pct <= 100 THEN 'Medium'
            WHEN p.capacity_utilization_pct <= 115 THEN 'High'
            WHEN p.capacity_utilization_pct <= 999 THEN 'Critical' END AS priority,
       CASE WHEN p.capacity_utilization_pct >= 115
            THEN 'Add temporary capacity or extend service hours during peak months'
            ELSE 'Review scheduling and redistribute staff coverage' END AS recommended_action
FROM picked p LEFT JOIN service_catalog s ON p.service_category = s.service_category
""")

BUSIEST_MONTH_SQL = over_model(r"""
SELECT year_month, count(*) AS visits FROM clean_visits GROUP BY year_month
ORDER BY visits DESC, year_month LIMIT 1
""")

PEAK_CAPACITY_PRESSURE_SQL = over_model(r"""
SELECT year_month, service_category, capacity_utilization_pct FROM capacity_utilization
WHERE capacity_utilization_pct IS NOT NULL
ORDER BY capacity_utilization_pct DESC, year_month, service_category LIMIT 1
""")

UTILIZATION_WAIT_CORRELATION_SQL = over_model(r"""
WITH pairs AS (
  SELECT c.capacity_utilization_pct AS x, w.y FROM capacity_utilization c
  LEFT JOIN (SELECT year_month, service_category, avg(wait_time_minutes) AS y FROM clean_visits GROUP BY ALL) w
    ON c.year_month = w.year_month AND c.service_category = w.service_category
  WHERE c.capacity_utilization_pct IS NOT NULL AND w.y IS NOT NULL)
SELECT CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation,
       count(*) AS pairs
FROM pairs
""")

TOP_SERVICE_SQL = over_model(r"""
SELECT service_category, count(*) AS visits FROM clean_visits GROUP BY service_category
ORDER BY visits DESC, service_category LIMIT 1
""")

SEGMENT_DELAY_SQL = r"""
SELECT coalesce(max(student_segment), 'No segment') AS student_segment, coalesce(max(n), 0) AS combinations
FROM (SELECT student_segment, count(*) AS n FROM access_grid WHERE access_status IN ('Delayed', 'Restricted')
      GROUP BY student_segment ORDER BY n DESC, student_segment LIMIT 1)
"""

TOP_HOSTEL_SQL = over_model(r"""
SELECT m.hostel, count(*) AS visits FROM clean_visits v JOIN members m ON m.student_id = v.student_id
WHERE m.hostel IS NOT NULL GROUP BY m.hostel ORDER BY visits DESC, m.hostel LIMIT 1
""")
