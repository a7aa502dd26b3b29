"""Sketch-based aggregates for dashboards over very large visit tables.

Both keep exact row counts and replace only the expensive part (distinct
visitors, percentiles) by a mergeable sketch, so partial aggregation works
and memory per group stays bounded however large a service-month grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ target relative standard deviation (well under the 5% bound).
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error about 1 / accuracy of the group size.
PERCENTILE_ACCURACY = 10_000


def approx_monthly_unique_visitors(cleaned: DataFrame) -> DataFrame:
    """Exact visits and estimated distinct visitors per (year_month, service_category)."""
    return cleaned.groupBy("year_month", "service_category").agg(
        F.count(F.lit(1)).alias("total_visits"),
        F.approx_count_distinct("student_id", rsd=DISTINCT_RSD).alias("approx_unique_students"),
    )


def approx_median_wait_by_service(cleaned: DataFrame) -> DataFrame:
    """Exact visits and sketch median / 90th percentile wait per service-month."""
    quantiles = F.percentile_approx("wait_time_minutes", [0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        cleaned.groupBy("year_month", "service_category")
        .agg(F.count(F.lit(1)).alias("visits"), quantiles.alias("q"))
        .select(
            "year_month",
            "service_category",
            "visits",
            F.col("q")[0].cast("int").alias("median_wait"),
            F.col("q")[1].cast("int").alias("p90_wait"),
        )
    )
