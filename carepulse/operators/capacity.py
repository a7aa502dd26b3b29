"""Service-month capacity, the derived access matrix and per-visit running load.

All three start by aggregating the visit fact down to service-month (or
service-month-day) counts, so the joins with the catalogue only ever see
aggregated rows and a hot service never reaches a join or a window unreduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse import config
from carepulse.functions import parse_date, percent_of, round_half_even, safe_divide
from carepulse.operators.lookup import bounded_broadcast
from carepulse.session import checkpointed

CAPACITY_COLUMNS = [
    "year_month",
    "service_category",
    "visit_count",
    "monthly_capacity",
    "target_wait_time",
    "capacity_utilization_pct",
    "capacity_flag",
]


def catalog_limits(services: DataFrame) -> DataFrame:
    """Capacity and target per category, broadcast behind a row-count check."""
    return bounded_broadcast(
        services.select("service_category", "monthly_capacity", "target_wait_time")
    )


def _capacity_from_counts(counts: DataFrame, services: DataFrame, keep: list[str] | None = None) -> DataFrame:
    pct = round_half_even(percent_of(F.col("visit_count"), F.col("monthly_capacity")), 2)
    return (
        counts.join(catalog_limits(services), "service_category", "left")
        .withColumn("capacity_utilization_pct", pct)
        .withColumn(
            "capacity_flag",
            F.coalesce(F.col("capacity_utilization_pct") > config.OVER_CAPACITY_PCT, F.lit(False)),
        )
        .select(*CAPACITY_COLUMNS, *(keep or []))
    )


def service_month_stats(cleaned: DataFrame) -> DataFrame:
    """Visit count and wait sums per occurring (year_month, service_category)."""
    return (
        cleaned.where(F.col("year_month").isNotNull() & F.col("service_category").isNotNull())
        .groupBy("year_month", "service_category")
        .agg(
            F.count(F.lit(1)).alias("visit_count"),
            F.sum("wait_time_minutes").alias("wait_sum"),
            F.count("wait_time_minutes").alias("wait_n"),
        )
    )


def capacity_with_wait(cleaned: DataFrame, services: DataFrame) -> DataFrame:
    """Capacity rows plus the exact mean wait (and its sums) of each service-month.

    Count and wait come from one aggregation, so jobs that need both read
    the cleaned visits once.
    """
    stats = service_month_stats(cleaned).withColumn(
        "mean_wait", safe_divide(F.col("wait_sum"), F.col("wait_n"))
    )
    return _capacity_from_counts(stats, services, keep=["wait_sum", "wait_n", "mean_wait"])


def capacity_utilization(cleaned: DataFrame, services: DataFrame) -> DataFrame:
    """Visits per occurring (year_month, service_category) against monthly capacity."""
    counts = (
        cleaned.where(F.col("year_month").isNotNull() & F.col("service_category").isNotNull())
        .groupBy("year_month", "service_category")
        .agg(F.count(F.lit(1)).alias("visit_count"))
    )
    return _capacity_from_counts(counts, services)


def capacity_from_raw(raw: DataFrame, services: DataFrame) -> DataFrame:
    """Service-month capacity straight from raw rows: no dedup, no alias mapping.

    Rows whose date does not parse or whose category is NULL are left out;
    out-of-range dates stay, unknown labels get NULL capacity.
    """
    day = parse_date(F.col("visit_date"))
    counts = (
        raw.select(F.date_format(day, "yyyy-MM").alias("year_month"), "service_category")
        .where(F.col("year_month").isNotNull() & F.col("service_category").isNotNull())
        .groupBy("year_month", "service_category")
        .agg(F.count(F.lit(1)).alias("visit_count"))
    )
    return _capacity_from_counts(counts, services)


def raw_capacity_from_audit(audited: DataFrame, services: DataFrame) -> DataFrame:
    """:func:`capacity_from_raw` read off an audited frame (raw label, parsed date)."""
    counts = (
        audited.where(F.col("year_month").isNotNull() & F.col("raw_category").isNotNull())
        .groupBy("year_month", F.col("raw_category").alias("service_category"))
        .agg(F.count(F.lit(1)).alias("visit_count"))
    )
    return _capacity_from_counts(counts, services)


def service_pressure(cleaned: DataFrame, services: DataFrame) -> DataFrame:
    """Per catalogue category of the survey: mean monthly visits / capacity and target.

    The mean runs over the months in which the service has visits; a service
    without visits has pressure 0, one missing from the catalogue takes the
    default capacity and target.
    """
    monthly = (
        cleaned.groupBy("service_category", "year_month")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("service_category")
        .agg(F.avg("n").alias("mean_monthly_visits"))
    )
    categories = cleaned.sparkSession.createDataFrame(
        [(c,) for c in config.SERVICE_CATEGORIES], "service_category string"
    )
    return (
        categories.join(monthly, "service_category", "left")
        .join(catalog_limits(services), "service_category", "left")
        .select(
            "service_category",
            F.coalesce(
                F.col("mean_monthly_visits")
                / F.coalesce("monthly_capacity", F.lit(config.ACCESS_DEFAULT_CAPACITY)),
                F.lit(0.0),
            ).alias("pressure"),
            F.coalesce("target_wait_time", F.lit(config.ACCESS_DEFAULT_TARGET)).alias("target"),
        )
    )


def access_matrix(cleaned: DataFrame, members: DataFrame, services: DataFrame) -> DataFrame:
    """Segment-by-service access status, barrier and expected wait from demand pressure.

    Each segment row is expanded with the fixed list of survey categories
    (a generator, not a join), then joined with the ten-row pressure table.
    """
    segments = (
        members.select("student_segment")
        .where(F.col("student_segment").isNotNull())
        .dropDuplicates(["student_segment"])
    )
    grid = segments.select(
        "student_segment",
        F.explode(F.array(*[F.lit(c) for c in config.SERVICE_CATEGORIES])).alias("service_category"),
    )
    p = F.col("pressure")
    seg = F.col("student_segment")
    svc = F.col("service_category")
    status = F.lit("Available")
    barrier = F.lit(config.NO_BARRIER)
    status, barrier = (
        F.when(p > config.ACCESS_DELAY_PRESSURE, F.lit(config.DELAYED)).otherwise(status),
        F.when(p > config.ACCESS_DELAY_PRESSURE, F.lit("Capacity")).otherwise(barrier),
    )
    status, barrier = (
        F.when(p > config.ACCESS_RESTRICT_PRESSURE, F.lit(config.RESTRICTED)).otherwise(status),
        F.when(p > config.ACCESS_RESTRICT_PRESSURE, F.lit("Waiting Time")).otherwise(barrier),
    )
    referral = svc == config.ACCESS_REFERRAL_SERVICE
    status, barrier = (
        F.when(referral, F.lit("Referred")).otherwise(status),
        F.when(referral, F.lit("Referral")).otherwise(barrier),
    )
    scheduling = (
        seg.isin(*config.ACCESS_SCHEDULING_SEGMENTS)
        & (status == "Available")
        & (p > config.ACCESS_SCHEDULING_PRESSURE)
    )
    status, barrier = (
        F.when(scheduling, F.lit(config.DELAYED)).otherwise(status),
        F.when(scheduling, F.lit("Scheduling")).otherwise(barrier),
    )
    day_scholar = (
        (seg == config.ACCESS_DAY_SCHOLAR)
        & svc.isin(*config.ACCESS_DAY_SCHOLAR_SERVICES)
        & (status == "Available")
    )
    barrier = F.when(day_scholar, F.lit("Scheduling")).otherwise(barrier)
    wait = F.col("target") * (
        F.lit(1.0) + F.greatest(p - F.lit(config.ACCESS_WAIT_BASE_PRESSURE), F.lit(0.0))
    )
    return grid.join(F.broadcast(service_pressure(cleaned, services)), "service_category").select(
        "student_segment",
        "service_category",
        status.alias("access_status"),
        barrier.alias("access_barrier"),
        round_half_even(wait, 0).cast("int").alias("expected_wait_time"),
    )


def running_position(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Adds ``running_count`` = 1 + rows of the same ``group`` ordered before the row.

    The rows are range-partitioned on ``group + order`` (Spark samples the
    bounds), so every partition holds one contiguous, bounded slice of the
    global order and a large group spans many partitions. Each row's position
    inside its (partition, group) slice comes from a window over that slice;
    the sizes of earlier slices of the same group are prefix-summed over the
    small (partition, group) aggregate and added. NULLs order first.

    The sliced rows are checkpointed: both branches then read the same slices,
    also when a lost executor makes Spark partition the rows again.
    """
    keys = [*group, *order]
    sliced = checkpointed(
        df.repartitionByRange(*[F.col(k).asc_nulls_first() for k in keys])
        .withColumn("_slice", F.spark_partition_id())
    )
    within = F.row_number().over(
        Window.partitionBy("_slice", *group).orderBy(*[F.col(k).asc_nulls_first() for k in order])
    )
    positioned = sliced.withColumn("_within", within)
    sizes = sliced.groupBy("_slice", *group).agg(F.count(F.lit(1)).alias("_size"))
    before = F.coalesce(
        F.sum("_size").over(
            Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    offsets = sizes.select(
        F.col("_slice").alias("_s"), *[F.col(g).alias(f"_g_{g}") for g in group], before.alias("_offset")
    )
    on = F.col("_slice") == F.col("_s")
    for g in group:
        on = on & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    return (
        positioned.join(F.broadcast(offsets), on)  # a few rows for each slice
        .withColumn("running_count", (F.col("_offset") + F.col("_within")).cast("long"))
        .drop("_slice", "_within", "_s", "_offset", *[f"_g_{g}" for g in group])
    )


def running_load(cleaned: DataFrame, services: DataFrame) -> DataFrame:
    """Each visit's running position in its service-month and the load it puts on capacity.

    The position is ordered by (visit_date, visit_id) and computed with
    :func:`running_position`, so no task holds a whole service-month (or
    service-day) however busy it is.
    """
    group = ["year_month", "service_category"]
    # The monthly aggregate has one row per month, so a window over all of it is tiny.
    monthly = cleaned.groupBy("year_month").agg(F.count(F.lit(1)).alias("month_visits"))
    all_months = Window.partitionBy()
    mean_month = F.sum("month_visits").over(all_months) / F.count(F.lit(1)).over(all_months)
    month_pressure = monthly.select(
        "year_month", safe_divide(F.col("month_visits"), mean_month).alias("month_pressure")
    )
    positioned = running_position(
        cleaned.select("visit_id", *group, "visit_date"), group, ["visit_date", "visit_id"]
    )
    capacity = catalog_limits(services).select("service_category", "monthly_capacity")
    return (
        positioned.join(capacity, "service_category", "left")
        .join(month_pressure, "year_month", "left")
        .select(
            "visit_id",
            "year_month",
            "service_category",
            "running_count",
            safe_divide(
                F.col("running_count"), F.greatest(F.col("monthly_capacity"), F.lit(1))
            ).alias("utilization_pressure"),
            "month_pressure",
        )
    )


# Reference statement in DuckDB SQL over the cleaned visits (``clean_visits``)
# and the catalogue; tests compare it with :func:`capacity_utilization`.
CAPACITY_UTILIZATION_SQL = r"""
SELECT c.year_month, c.service_category, c.visit_count, s.monthly_capacity, s.target_wait_time,
       round_even(100.0 * (CAST(c.visit_count AS DOUBLE) / s.monthly_capacity), 2)
         AS capacity_utilization_pct,
       coalesce(round_even(100.0 * (CAST(c.visit_count AS DOUBLE) / s.monthly_capacity), 2) > 100, false)
         AS capacity_flag
FROM (SELECT year_month, service_category, count(*) AS visit_count
      FROM clean_visits GROUP BY year_month, service_category) c
LEFT JOIN service_catalog s ON s.service_category = c.service_category
"""

CAPACITY_FROM_RAW_SQL = r"""
SELECT c.year_month, c.service_category, c.visit_count, s.monthly_capacity, s.target_wait_time,
       round_even(100.0 * (CAST(c.visit_count AS DOUBLE) / s.monthly_capacity), 2)
         AS capacity_utilization_pct,
       coalesce(round_even(100.0 * (CAST(c.visit_count AS DOUBLE) / s.monthly_capacity), 2) > 100, false)
         AS capacity_flag
FROM (SELECT strftime(CAST(try_strptime(visit_date, '%Y-%m-%d') AS DATE), '%Y-%m') AS year_month,
             service_category, count(*) AS visit_count
      FROM visit_records
      WHERE regexp_full_match(visit_date, '\d{4}-\d{2}-\d{2}')
        AND try_strptime(visit_date, '%Y-%m-%d') IS NOT NULL
        AND service_category IS NOT NULL
      GROUP BY 1, 2) c
LEFT JOIN service_catalog s ON s.service_category = c.service_category
"""

SERVICE_MONTH_RUNNING_LOAD_SQL = r"""
WITH v AS (SELECT * FROM clean_visits),
m AS (SELECT year_month, count(*) AS n FROM v GROUP BY year_month),
mean_month AS (SELECT CAST(sum(n) AS DOUBLE) / count(*) AS mm FROM m)
SELECT v.visit_id, v.year_month, v.service_category,
       count(*) OVER (PARTITION BY v.year_month, v.service_category ORDER BY v.visit_date, v.visit_id NULLS FIRST
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count,
       CAST(count(*) OVER (PARTITION BY v.year_month, v.service_category ORDER BY v.visit_date, v.visit_id NULLS FIRST
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / greatest(coalesce(s.monthly_capacity, 1), 1) AS utilization_pressure,
       CAST(m.n AS DOUBLE) / (SELECT mm FROM mean_month) AS month_pressure
FROM v JOIN m ON v.year_month = m.year_month
LEFT JOIN service_catalog s ON s.service_category = v.service_category
"""

ACCESS_MATRIX_BUILD_SQL = r"""
WITH cats(service_category) AS (VALUES ('General Consultation'), ('Respiratory'), ('Gastrointestinal'),
  ('Musculoskeletal'), ('Skin'), ('Injury'), ('Preventive Care'), ('Follow-up'), ('Referral Coordination'), ('Other')),
monthly AS (SELECT service_category, avg(n) AS mean_n FROM (
  SELECT service_category, year_month, count(*) AS n FROM clean_visits GROUP BY ALL) GROUP BY service_category),
p AS (SELECT c.service_category,
        coalesce(m.mean_n / coalesce(s.monthly_capacity, 1), 0.0) AS pressure,
        coalesce(s.target_wait_time, 25) AS target
      FROM cats c LEFT JOIN monthly m ON m.service_category = c.service_category
      LEFT JOIN service_catalog s ON s.service_category = c.service_category),
segs AS (SELECT DISTINCT student_segment FROM members WHERE student_segment IS NOT NULL),
g AS (SELECT * FROM segs, p),
s1 AS (SELECT *, CASE WHEN pressure > 1.18 THEN 'Restricted' WHEN pressure > 1.02 THEN 'Delayed' ELSE 'Available' END AS st,
                 CASE WHEN pressure > 1.18 THEN 'Waiting Time' WHEN pressure > 1.02 THEN 'Capacity' ELSE 'None' END AS ba FROM g),
s2 AS (SELECT * REPLACE (
         CASE WHEN service_category = 'Referral Coordination' THEN 'Referred' ELSE st END AS st,
         CASE WHEN service_category = 'Referral Coordination' THEN 'Referral' ELSE ba END AS ba) FROM s1),
s3 AS (SELECT * REPLACE (
         CASE WHEN student_segment IN ('First Year', 'Hostel Resident') AND st = 'Available' AND pressure > 0.88 THEN 'Delayed' ELSE st END AS st,
         CASE WHEN student_segment IN ('First Year', 'Hostel Resident') AND st = 'Available' AND pressure > 0.88 THEN 'Scheduling' ELSE ba END AS ba) FROM s2),
s4 AS (SELECT * REPLACE (
         CASE WHEN student_segment = 'Day Scholar' AND service_category IN ('Follow-up', 'Preventive Care') AND st = 'Available'
              THEN 'Scheduling' ELSE ba END AS ba) FROM s3)
SELECT student_segment, service_category, st AS access_status, ba AS access_barrier,
       CAST(round_even(target * (1 + greatest(pressure - 0.8, 0.0)), 0) AS INTEGER) AS expected_wait_time
FROM s4
"""
