"""How late visits reach the export, per visit month.

Incremental and streaming loads must keep a closed month open as long as its
visits still arrive; this profile shows, for each visit month, how many
cleaned visits arrived on the day, within 90 days, within 400 days, or later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions import percent_of, round_half_even
from carepulse.operators.model_sql import over_model

# Arrival-delay bands in days after the visit: (label, largest delay or None).
ARRIVAL_BANDS = [("same day", 0), ("1-90 days", 90), ("91-400 days", 400), ("over 400 days", None)]


def _band(delay: F.Column) -> F.Column:
    band = F.when(delay.isNull(), F.lit(None).cast("string"))
    for label, upper in ARRIVAL_BANDS:
        band = band.when(delay <= upper, F.lit(label)) if upper is not None else band.otherwise(F.lit(label))
    return band


def late_arrival_profile(audited: DataFrame, raw: DataFrame) -> DataFrame:
    """Cleaned visits per (visit month, arrival band) and the band's share of the month.

    The delay is whole UTC days from the visit date to ``recorded_at``
    (negative delays count as same day). The share window runs over the
    per-month band aggregate (at most four rows per month).
    """
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds("recorded_at") / F.lit(86400)).cast("int"))
    kept = audited.where(F.col("reason").isNull()).select("line_no", "visit_date", "year_month")
    joined = kept.join(raw.select("line_no", "recorded_at"), "line_no")
    counts = (
        joined.select("year_month", _band(F.datediff(arrived, F.col("visit_date"))).alias("arrival_band"))
        .groupBy("year_month", "arrival_band")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    month_total = F.sum("visits").over(Window.partitionBy("year_month"))
    return counts.select(
        "year_month",
        "arrival_band",
        "visits",
        round_half_even(percent_of(F.col("visits"), month_total), 2).alias("share_pct"),
    )


# Reference statement in DuckDB SQL over the input tables.
LATE_ARRIVAL_PROFILE_SQL = over_model(r"""
WITH d AS (
  SELECT strftime(a.vdate, '%Y-%m') AS year_month,
         date_diff('day', a.vdate, CAST(timezone('UTC', r.recorded_at) AS DATE)) AS delay
  FROM audited_visits a JOIN visit_records r ON a.line_no = r.line_no
  WHERE a.reason IS NULL),
b AS (
  SELECT year_month, CASE WHEN delay <= 0 THEN 'same day' WHEN delay <= 90 THEN '1-90 days'
                          WHEN delay <= 400 THEN '91-400 days' ELSE 'over 400 days' END AS arrival_band
  FROM d)
SELECT year_month, arrival_band, count(*) AS visits,
       round_even(100.0 * (CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY year_month)), 2) AS share_pct
FROM b GROUP BY year_month, arrival_band
""")
