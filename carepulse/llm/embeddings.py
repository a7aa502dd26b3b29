"""Near duplicates among embeddings by random-hyperplane sign hashing.

In each of several tables a vector falls into the bucket given by the sides of
random hyperplanes it lies on. Vectors that share a bucket are compared by
exact cosine; links form a graph whose connected components are the groups.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.components import connected_components
from carepulse.llm.runs import sorted_runs, spread
from carepulse.llm.storage import stored

# Chance that a pair right at the threshold shares no bucket in any table.
MISSED = 1e-4
# Vectors expected in a bucket, and the number from which a bucket is compared in blocks.
BUCKET_ROWS = 12
BLOCK_ROWS = 1024


def table_plan(vectors: int, threshold: float) -> tuple[int, int]:
    """(hyperplanes per table, tables) for this many distinct vectors."""
    planes = max(4, round(math.log2(max(vectors, 1) / BUCKET_ROWS + 1)))
    same_side = 1 - math.acos(threshold) / math.pi
    return planes, math.ceil(math.log(MISSED) / math.log(1 - same_side**planes))


def hyperplanes(dimensions: int, planes: int, tables: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dimensions]).standard_normal((dimensions, tables * planes), np.float32)


def sign_codes(vectors: np.ndarray, planes: int, tables: int, seed: int) -> np.ndarray:
    """Bucket of each vector in each table."""
    sides = (vectors.astype(np.float32) @ hyperplanes(vectors.shape[1], planes, tables, seed)) > 0
    return sides.reshape(len(vectors), tables, planes) @ (1 << np.arange(planes, dtype=np.int64))


def _buckets(distinct: DataFrame, planes: int, tables: int, seed: int) -> DataFrame:
    """(bucket, node, copies, vector) for every table; vectors of different lengths never meet."""

    def place(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                lengths = np.array([len(v) // 4 for v in part["vector"].to_pylist()])
                for length in np.unique(lengths):
                    same = part.take(np.flatnonzero(lengths == length))
                    vectors = np.frombuffer(b"".join(same["vector"].to_pylist()), np.float32).reshape(-1, length)
                    codes = sign_codes(vectors / np.abs(vectors).max(1, keepdims=True), planes, tables, seed)
                    for table in range(tables):
                        key = ((int(length) * tables + table) << planes) | codes[:, table]
                        yield pa.RecordBatch.from_arrays([pa.array(key), *same.columns], ["bucket", *same.schema.names])

    return distinct.select("node", "copies", "vector").mapInArrow(place, "bucket long, node long, copies long, vector binary")


def _compare(planes: int, tables: int, threshold: float, seed: int):
    """Task function: for each bucket, links counted in the first table where they meet, and local groups."""

    def compare(batches):
        for table, edges in sorted_runs(batches, ["bucket", "first", "second"]):
            columns = {name: table[name].to_numpy() for name in ("bucket", "first", "second", "block", "node", "copies")}
            vectors = table["vector"].to_pylist()
            out = {"node": [], "links": [], "root": []}
            for start, end in zip(edges[:-1], edges[1:]):
                if end - start < 2:
                    continue
                raw = np.frombuffer(b"".join(vectors[start:end]), np.float32).reshape(end - start, -1)
                exact = raw.astype(np.float64)
                exact /= np.abs(exact).max(1, keepdims=True)
                exact /= np.linalg.norm(exact, axis=1, keepdims=True)
                linked = exact @ exact.T >= threshold
                np.fill_diagonal(linked, False)
                if columns["first"][start] != columns["second"][start]:
                    block = columns["block"][start:end]
                    linked &= block[:, None] != block[None, :]
                found = np.flatnonzero(linked.any(1))
                if not len(found):
                    continue
                linked, node = linked[np.ix_(found, found)], columns["node"][start:end][found]
                number = int(columns["bucket"][start] >> planes) % tables
                codes = sign_codes(raw[found] / np.abs(raw[found]).max(1, keepdims=True), planes, tables, seed)
                fresh = linked.copy()
                for earlier in codes[:, :number].T:
                    fresh &= earlier[:, None] != earlier[None, :]
                out["node"].append(node)
                out["links"].append(fresh @ columns["copies"][start:end][found])
                out["root"].append(node[spread(linked)])
            if out["node"]:
                yield pa.RecordBatch.from_pydict({k: np.concatenate(v).astype(np.int64) for k, v in out.items()})

    return compare


def near_vectors(vectors: DataFrame, threshold: float = 0.9, seed: int = 11) -> DataFrame:
    """(vec_id, n_links, component_id): one row per row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other rows found at a cosine of ``threshold`` or
    more, ``component_id`` is the smallest vec_id that links reach. Equal
    vectors are compared once and counted as often as they occur. Vectors that
    are null, empty, zero or hold null or non-finite values link with nothing.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(whole & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select(
        "vec_id", F.when(usable, F.xxhash64("embedding")).alias("h1"), F.when(usable, F.hash("embedding")).alias("h2"), "embedding"
    )
    pack = F.arrow_udf(lambda v: pa.array([np.array(x, np.float32).tobytes() for x in v.to_pylist()], pa.binary()), "binary")
    distinct = rows.filter("h1 is not null").groupBy("h1", "h2")
    distinct = distinct.agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    distinct = stored(
        distinct.select("h1", "h2", "least", "copies", pack("embedding").alias("vector"), F.monotonically_increasing_id().alias("node"))
    )
    planes, tables = table_plan(distinct.count(), threshold)
    buckets = _buckets(distinct, planes, tables, seed)
    # At most one row per full block of a table, and empty unless a bucket is crowded.
    crowded = buckets.groupBy("bucket").count().filter(F.col("count") > BLOCK_ROWS)
    crowded = stored(crowded.select("bucket", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    placed = buckets.join(crowded, "bucket", "left").withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "bucket", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "block", "node", "copies", "vector"
    )
    group = ["bucket", "first", "second"]
    links = stored(
        paired.repartition(*group)
        .sortWithinPartitions(*group)
        .mapInArrow(_compare(planes, tables, threshold, seed), "node long, links long, root long")
        .groupBy("node", "root")
        .agg(F.sum("links").alias("links"))
    )
    reached = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    joined = distinct.drop("vector").join(counts, "node", "left").join(reached, "node", "left")
    joined = stored(joined.withColumn("component", F.coalesce("component", "node")))
    smallest = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    found = joined.join(smallest, "component").select(
        "h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    return rows.join(found, ["h1", "h2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def near_embeddings(vectors: DataFrame) -> DataFrame:
    """Links and group of every vector; the first vector of each group is kept."""
    return near_vectors(vectors).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
