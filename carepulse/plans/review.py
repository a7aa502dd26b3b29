"""Review tables of alerts and suspected errors that people confirm or dismiss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.sources.store import current_slot, free_slot, materialize, read_table, switch_to_slot

ALERT = ["visit_date", "service_category"]
OPEN = "open"


def reviews(spark: SparkSession, root: str) -> DataFrame | None:
    """Alerts with their ``decision``; ``active`` is false once the data no longer show the alert."""
    folder = current_slot(spark, root)
    return None if folder is None else read_table(spark, f"{folder}/alerts")


def _replace(table: DataFrame, root: str) -> DataFrame:
    folder = free_slot(table.sparkSession, root)
    written = materialize(table, f"{folder}/alerts")
    switch_to_slot(table.sparkSession, root, folder)
    return written


def refresh_reviews(alerts: DataFrame, root: str, keys: list[str] = ALERT) -> DataFrame:
    """Store today's ``alerts``, identified by ``keys``, new ones as open, and return them.

    Decisions people made stay, also those on alerts that are no longer found.
    """
    earlier = reviews(alerts.sparkSession, root)
    found = alerts.withColumn("active", F.lit(True))
    if earlier is None:
        table = found.withColumn("decision", F.lit(OPEN))
    else:
        decided = earlier.where(F.col("decision") != OPEN)
        known = found.join(decided.select(*keys, "decision"), keys, "left").withColumn(
            "decision", F.coalesce("decision", F.lit(OPEN))
        )
        gone = decided.join(found.select(*keys), keys, "left_anti").withColumn("active", F.lit(False))
        table = known.unionByName(gone)
    return _replace(table, root).where("active").select(*alerts.columns)


def decide(decisions: DataFrame, root: str, keys: list[str] = ALERT) -> None:
    """Record ``decisions`` (``keys`` and a decision) on stored alerts."""
    table = reviews(decisions.sparkSession, root)
    if table is None:
        raise ValueError(f"no alerts are stored under {root}")
    made = decisions.select(*keys, F.col("decision").alias("made"))
    _replace(table.join(made, keys, "left").withColumn("decision", F.coalesce("made", "decision")).drop("made"), root)
