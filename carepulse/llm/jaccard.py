"""Near-duplicate documents: an n-gram Jaccard join over token groups.

Similar documents are first brought together by sketches of their shingle
sets. Inside such a bucket documents form groups; the token-group matrix holds
every group's union of shingles. A document's overlap with a union bounds its
overlap with each member, so only groups that pass the bound are opened and
compared, by exact Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.components import connected_components
from carepulse.llm.runs import sorted_runs
from carepulse.llm.storage import stored

SHINGLE_WORDS = 5
# A link is 100 * intersection >= PERCENT * union.
PERCENT = 75
# Sketches of three minima each. A pair at the threshold shares none of them
# with a chance of (1 - 0.75**3) ** 30, below one in ten million.
SKETCH_MINIMA = 3
SKETCHES = 30
# Sketches that the first round of linking uses; the second uses all.
FIRST_SKETCHES = 3
# Documents and shingles of a bucket from which it is compared in blocks.
BLOCK_DOCS = 1024
BLOCK_SHINGLES = 1 << 20
_WORDS_HELD = 400_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, kept for words that come again."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > _WORDS_HELD:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingles(text: bytes | None, hashes: WordHashes, n: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's word n-grams; of all its words if they are fewer.

    Bytes are split at ASCII white space and lower-cased for A-Z only.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(n, len(words))
    grams = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        grams = (grams ^ codes[i : len(codes) - size + 1 + i]) * _MIX
        grams ^= grams >> np.uint64(29)
    return np.unique(grams)


def sketch(grams: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One hash per sketch, equal for two sets with the chance that all its minima agree."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(grams), 2048):
        np.minimum(least, (factors[:, None] * grams[None, start : start + 2048]).min(1), out=least)
    rows = least.reshape(SKETCHES, SKETCH_MINIMA)
    keys = np.arange(SKETCHES, dtype=np.uint64)
    for i in range(SKETCH_MINIMA):
        keys = (keys ^ rows[:, i]) * _MIX
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def _factors() -> np.ndarray:
    return np.random.default_rng(5).integers(0, 1 << 63, SKETCHES * SKETCH_MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)


def sketched(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_shingles, s1, s2, sketches); s1 and s2 identify the shingle set."""

    def describe(batches):
        hashes, factors = WordHashes(), _factors()
        for batch in batches:
            sizes, first, second, keys = [], [], [], []
            for text in batch["bytes"]:
                grams = shingles(text.as_py(), hashes)
                sizes.append(len(grams))
                digest = xxhash.xxh3_128_digest(grams.tobytes())
                first.append(int.from_bytes(digest[:8], "big", signed=True))
                second.append(int.from_bytes(digest[8:], "big", signed=True))
                keys.append(sketch(grams, factors) if len(grams) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(first), pa.array(second), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "n_shingles", "s1", "s2", "sketches"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    source = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("bytes"))
    return source.mapInArrow(describe, f"doc_id {kind}, text_key long, n_shingles long, s1 long, s2 long, sketches array<long>")


def link_bucket(sets: list[np.ndarray], known: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that join all documents of one bucket that are similar, directly or through others.

    ``known`` labels documents already known to be joined. Every pair is either
    compared, excluded by its group's bound, or joined already.
    """
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    tokens, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    column = np.cumsum(shared) - 1
    ends = np.cumsum([len(s) for s in sets])
    # Only shingles that two documents share can count towards an overlap.
    rows = [column[p[shared[p]]] for p in np.split(place, ends[:-1])]
    matrix = np.zeros((len(sets), int(shared.sum())), bool)
    groups: list[list[int]] = []
    for doc in range(len(sets)):
        size, home = len(sets[doc]), None
        overlap = matrix[: len(groups), rows[doc]].sum(1)
        for group in np.flatnonzero(100 * overlap >= PERCENT * size):
            for other in groups[group]:
                if root(int(known[doc])) == root(int(known[other])):
                    home = group if home is None else home
                    continue
                both = len(np.intersect1d(rows[doc], rows[other], assume_unique=True))
                if 100 * both >= PERCENT * (size + len(sets[other]) - both):
                    parent[root(int(known[doc]))] = root(int(known[other]))
                    home = group if home is None else home
                    yield doc, other
        if home is None:
            home = len(groups)
            groups.append([])
        groups[home].append(doc)
        matrix[home, rows[doc]] = True


def _link(batches):
    """Task function: (a, b) links of all buckets in the task."""
    for table, edges in sorted_runs(batches, ["bucket", "first", "second"]):
        node, known, packed = table["node"].to_numpy(), table["component"].to_numpy(), table["grams"].to_pylist()
        links = []
        for start, end in zip(edges[:-1], edges[1:]):
            if end - start > 1 and (known[start:end] != known[start]).any():
                sets = [np.frombuffer(x, np.uint64) for x in packed[start:end]]
                links += [(node[start + a], node[start + b]) for a, b in link_bucket(sets, known[start:end])]
        if links:
            a, b = zip(*links)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _linked(members: DataFrame, grams: DataFrame) -> DataFrame:
    group = ["bucket", "first", "second"]
    rows = members.join(grams, "node").select(*group, "node", "component", "grams")
    return rows.repartition(*group).sortWithinPartitions(*group).mapInArrow(_link, "a long, b long")


def _shingle_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, grams) of the given (node, doc_id, text_key)."""

    def pack(batches):
        hashes = WordHashes()
        for batch in batches:
            grams = [shingles(text.as_py(), hashes).tobytes() for text in batch["bytes"]]
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(grams, pa.binary())], ["node", "grams"])

    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"), F.col("text").cast("binary").alias("bytes"))
    wanted = texts.join(nodes, (F.col("key") == F.col("text_key")) & F.col("id").eqNullSafe(F.col("doc_id")))
    return wanted.select("node", "bytes").mapInArrow(pack, "node long, grams binary").dropDuplicates(["node"])


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    Documents whose sets of five-word shingles have a Jaccard similarity of
    0.75 or more are linked; ``component_id`` is the smallest doc_id that links
    reach. Equal sets count as one document until the end. Documents without
    words link with nothing, so they are their own component.
    """
    rows = stored(sketched(docs))
    distinct = rows.filter("n_shingles > 0").groupBy("s1", "s2").agg(
        F.min(F.struct("doc_id", "text_key")).alias("one"), F.min("doc_id").alias("least"), F.first("n_shingles").alias("n"), F.first("sketches").alias("sketches")
    )
    distinct = stored(distinct.select("s1", "s2", "one.*", "least", "n", "sketches", F.monotonically_increasing_id().alias("node")))
    placed = distinct.select("node", "n", F.posexplode("sketches").alias("number", "bucket"))
    shared = placed.groupBy("bucket").agg(
        F.min("number").alias("number"), F.count("*").alias("docs"), F.sum("n").alias("total"), F.bit_xor(F.xxhash64("node")).alias("same")
    ).filter("docs > 1")
    # Documents that share several sketches meet in several buckets; one of equal buckets is enough.
    shared = shared.groupBy("same", "docs", "total").agg(F.min(F.struct("number", "bucket")).alias("first"))
    blocks = F.ceil(F.greatest(F.col("docs") / BLOCK_DOCS, F.col("total") / BLOCK_SHINGLES)).cast("int")
    members = stored(placed.join(shared.select("first.bucket", blocks.alias("blocks")), "bucket"))
    grams = stored(_shingle_sets(docs, distinct.select("node", "doc_id", "text_key").join(members.select("node").distinct(), "node")))

    # First round: a few sketches, each crowded bucket in blocks that meet other documents in every sketch.
    block = F.pmod(F.xxhash64("node", "bucket"), F.col("blocks")).cast("int")
    once = members.filter(F.col("number") < FIRST_SKETCHES).select("bucket", block.alias("first"), F.lit(0).alias("second"), "node", F.col("node").alias("component"))
    links = stored(_linked(once, grams))
    reached = connected_components(links)

    # Second round: all sketches, but only buckets whose documents are not all joined yet.
    # There every document outside the bucket's largest component meets all others.
    known = members.join(reached, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = known.groupBy("bucket", "component").agg(F.count("*").alias("docs"), F.sum("n").alias("total"))
    open_ = parts.groupBy("bucket").agg(
        F.max_by("component", F.struct("docs", "component")).alias("largest"), F.max("docs").alias("most"), F.sum("docs").alias("docs"), F.count("*").alias("parts")
    ).filter("parts > 1")
    small = F.ceil((F.col("docs") - F.col("most")) * 2 / BLOCK_DOCS).cast("int")
    open_ = open_.select("bucket", "largest", F.least(small, F.col("docs").cast("int")).alias("small"))
    mine = lambda n: F.pmod(F.xxhash64("node", "bucket"), n).cast("int")
    again = known.join(open_, "bucket").withColumn("large", F.col("blocks"))
    outside = F.col("component") != F.col("largest")
    others = F.sequence(F.lit(0), F.col("small") - 1)
    mates = F.when(
        outside,
        F.concat(
            F.transform(F.sequence(F.lit(0), F.col("large") - 1), lambda i: F.struct(mine(F.col("small")).alias("first"), i.alias("second"))),
            F.transform(others, lambda i: F.struct(F.least(mine(F.col("small")), i).alias("first"), (-1 - F.greatest(mine(F.col("small")), i)).alias("second"))),
        ),
    ).otherwise(F.transform(others, lambda i: F.struct(i.alias("first"), mine(F.col("large")).alias("second"))))
    more = _linked(again.select("bucket", F.explode(mates).alias("at"), "node", "component").select("bucket", "at.*", "node", "component"), grams)
    joined = reached.select(F.col("node").alias("a"), F.col("component").alias("b"))
    reached = connected_components(joined.unionByName(more))

    found = stored(distinct.select("s1", "s2", "least", "node").join(reached, "node", "left").withColumn("component", F.coalesce("component", "node")))
    smallest = found.groupBy("component").agg(F.min("least").alias("component_id"))
    named = found.join(smallest, "component").select("s1", "s2", "component_id")
    return rows.select("doc_id", "n_shingles", "s1", "s2").join(named, ["s1", "s2"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns kept.

    The smallest doc_id stays, null ids last; repeated rows count as duplicates.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("_row"), F.col("component_id").alias("_group"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = rows.select("_row", "doc_id").join(groups, "_row").groupBy("_group").agg(F.min_by("_row", order).alias("_row"))
    return rows.join(first.select("_row"), "_row", "left_semi").select(*docs.columns)
