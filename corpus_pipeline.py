"""From raw documents to training shards: the stages of one corpus build.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go
on. ``run`` writes every stage's result to shared storage before the next one
starts, so a stage never depends on executors that ran an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepulse.llm import decontamination, jaccard, mixing, sharding, toxicity
from carepulse.llm.storage import read_table, stored_result

SHARDS = 24


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity."""
    return toxicity.remove_toxic(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return decontamination.remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask."""
    return mixing.mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their shard and their place in it."""
    return sharding.shard_documents(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored_result(lambda: stage(spark, docs, folder))
    return docs
