"""Each operator applied to a folder of corpus tables.

Every function takes ``(spark, folder)``, reads whole tables and returns one
row per document or vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepulse.llm import classngrams, decontamination, embeddings, jaccard, language, lines, mixing, secrets, sharding, toxicity, whitening
from carepulse.llm.storage import read_table


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials left in documents, by kind and place."""
    return secrets.secret_summary(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 24 shards of near equal bytes."""
    return sharding.shard_assignment(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of several lines that another document has too."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return lines.remove_repeated_lines(docs)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return language.predicted_languages(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take of every document so that sources meet their target weights."""
    return mixing.mixture(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, disguised insults included."""
    return toxicity.toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a class-based bigram model."""
    return classngrams.text_scores(read_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings at a cosine of 0.9 or more."""
    return embeddings.near_embeddings(read_table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles are 75 percent alike."""
    return jaccard.similar_documents(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings in the 32 leading coordinates that have no correlation and unit variance."""
    return whitening.whitened_components(read_table(spark, folder, "embeddings"))
