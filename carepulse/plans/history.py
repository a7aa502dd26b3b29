"""One person's visits, read without reading those of others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators.members import HISTORY_COLUMNS
from carepulse.sources.store import read_table, table_complete

# Readers skip whole row groups, so these are smaller than usual.
ROW_GROUP_BYTES = 8 << 20


def write_histories(cleaned: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Write all visits sorted by person, the newest first.

    Ranges are cut within a person too, so the shared walk-in account fills
    many files. Each row group carries the range of its ids and a Bloom filter.
    """
    order = [F.col("student_id"), F.col("visit_date").desc(), F.col("visit_id")]
    ordered = cleaned.select("student_id", *HISTORY_COLUMNS).repartitionByRange(*order).sortWithinPartitions(*order)
    writer = ordered.write.mode("overwrite").option("parquet.bloom.filter.enabled#student_id", "true")
    writer.option("parquet.block.size", row_group_bytes).parquet(path)


def visit_history(spark: SparkSession, path: str, student_id: str) -> DataFrame:
    """All visits of one person from the table at ``path``, newest first."""
    found = read_table(spark, path).where(F.col("student_id") == student_id)
    return found.select(*HISTORY_COLUMNS).orderBy(F.col("visit_date").desc(), "visit_id")


def most_frequent_visitor(spark: SparkSession, path: str) -> str | None:
    """The person with the most visits, the first by id among equals."""
    counts = read_table(spark, path).groupBy("student_id").count()
    top = counts.orderBy(F.col("count").desc(), "student_id").first()
    return top.student_id if top else None


def build_if_needed(cleaned: DataFrame, path: str) -> None:
    """Write the table at ``path`` unless a complete one is there."""
    if not table_complete(cleaned.sparkSession, path):
        write_histories(cleaned, path)
