"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.storage import stored


def _point_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Each node's neighbours (only larger or only smaller ones) linked to its smallest neighbour.

    ``edges`` has high > low. The smallest neighbour of a node is an aggregate,
    combined before the shuffle, so a node with very many edges costs no task
    more than its share.
    """
    if larger_only:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy(F.col("high").alias("node")).agg(F.least(F.min("low"), F.col("node")).alias("least"))
        # (node, larger neighbour) pairs are the edges seen from their low end.
        moved = edges.join(least, edges.low == least.node).select("high", F.col("least").alias("low"))
    else:
        least = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        joined = edges.join(least, edges.high == least.node)
        moved = joined.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
            least.select(F.col("node").alias("high"), F.col("least").alias("low"))
        )
    return moved.filter("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), the component being its smallest node.

    Alternates two steps that point neighbours at the smallest node in sight
    until only stars remain, which takes few rounds even for long chains. Null
    ends and links of a node with itself are ignored.
    """
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"), "a", "b").dropna()
    edges = stored(edges.filter("high > low").select("high", "low").distinct())
    state = None
    while True:
        # Unchanged edges have the same number and the same sum of hashes.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        edges = stored(_point_to_least(_point_to_least(edges, True), False))
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
