"""Prefix tree of conversations: which ones begin alike, and what sharing the beginnings saves.

A conversation is a path of turns, and a node of the tree is a distinct
beginning. Distinct paths are dealt by ranges, so in a sorted shard all members
of a node lie side by side and one walk completes it. Only beginnings of the
few paths that separate the shards can have members in several of them. Every
task knows those nodes and sends partial figures for them, which are added up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from carepulse.llm.storage import stored

# A turn in a path: 128 bits for role and text, then the text's length in code points.
TURN_BYTES = 20
# Most distinct paths in a shard, and paths drawn for each shard to find the separating ones.
SHARD_PATHS = 500_000
DRAWN_PATHS = 40

NODES = pa.schema(
    {
        "node": pa.binary(),
        "parent": pa.binary(),
        "depth": pa.int64(),
        "chars": pa.int64(),
        "least": pa.int64(),
        "members": pa.int64(),
        "children": pa.int64(),
        "leaves": pa.int64(),
        "saved": pa.int64(),
        "parent_least": pa.int64(),
        "partial": pa.bool_(),
    }
)


def conversation_paths(turns: DataFrame) -> DataFrame:
    """(conv_id, path): one row per conversation of ``turns`` (conv_id, turn, role, text).

    ``path`` holds ``TURN_BYTES`` for each turn, in order of turn, null first.
    Turns with the same number are ordered by role, then by a checksum. Null
    roles and texts count as empty. Rows without a conv_id belong to no
    conversation. Texts don't move; one task must be able to hold a path.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))
    code = F.concat(content, F.lpad(F.hex(F.char_length(text)), 8, "0"))
    turn = F.struct("turn", role.alias("role"), code.alias("code"))
    ordered = turns.filter("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return ordered.select("conv_id", F.unhex(F.array_join("turns.code", "")).alias("path"))


def separating_paths(drawn: Iterable[bytes], shards: int) -> list[bytes]:
    """Paths that cut a sample into ``shards`` ranges, each as short as tells it from the path before."""
    ordered, found = sorted(set(drawn)), set()
    for at in {i * len(ordered) // shards for i in range(1, shards)} - {0}:
        before, after = ordered[at - 1], ordered[at]
        same = next(k for k in range(0, len(after), TURN_BYTES) if before[k : k + TURN_BYTES] != after[k : k + TURN_BYTES])
        found.add(after[: same + TURN_BYTES])
    return sorted(found)


def prefix_ids(paths: Iterable[bytes]) -> set[bytes]:
    """Ids of all nodes on ``paths``, the root included."""
    return {hashlib.md5(path[:end]).digest() for path in [b"", *paths] for end in range(0, len(path) + 1, TURN_BYTES)}


class _Node:
    """A node on the current path, with sums over what was read below it."""

    __slots__ = ("children", "chars", "done", "ids", "least", "leaves", "members", "node", "saved")

    def __init__(self, ids, chars: int):
        self.ids, self.node, self.chars = ids, ids.digest(), chars
        self.least, self.members, self.children, self.leaves, self.saved, self.done = None, 0, 0, 0, 0, []


def walk(rows: Iterable[tuple[bytes, int, int]], shared: set[bytes]) -> Iterator[tuple]:
    """Rows of ``NODES`` from sorted distinct ``rows`` (path, least conv_id, conversations).

    Nodes in ``shared`` come out partial: their leaves, children and savings
    cover the other nodes next below them only.
    """
    open_nodes, path = [_Node(hashlib.md5(), 0)], b""

    def close() -> Iterator[tuple]:
        node = open_nodes.pop()
        above, partial = open_nodes[-1] if open_nodes else None, node.node in shared
        if not partial:
            node.leaves += not node.children
            node.saved += (node.members - 1) * node.chars
        yield from ((*row, None if partial else node.least, False) for row in node.done)
        row = (
            node.node, above.node if above else None, len(open_nodes), node.chars, node.least, node.members, node.children, node.leaves, node.saved
        )
        if above:
            above.least = node.least if above.least is None else min(above.least, node.least)
            above.members += node.members
        if partial or not above:
            yield (*row, None, partial)
        else:
            above.children += 1
            above.leaves += node.leaves
            above.saved += node.saved
            if above.node in shared:
                yield (*row, None, False)
            else:  # the parent's least conv_id is known when the parent closes
                above.done.append(row)

    some = False
    for following, least, members in rows:
        some, same, shorter = True, 0, min(len(path), len(following))
        while same < shorter and path[same : same + TURN_BYTES] == following[same : same + TURN_BYTES]:
            same += TURN_BYTES
        while len(open_nodes) > same // TURN_BYTES + 1:
            yield from close()
        for at in range(same, len(following), TURN_BYTES):
            turn, ids = following[at : at + TURN_BYTES], open_nodes[-1].ids.copy()
            ids.update(turn)
            open_nodes.append(_Node(ids, int.from_bytes(turn[-4:])))
        path, end = following, open_nodes[-1]
        end.least = least if end.least is None else min(end.least, least)
        end.members += members
    while some and open_nodes:
        yield from close()


def _completed(partial: DataFrame) -> dict[bytes, list]:
    """Full rows of the nodes that several shards share, by id.

    There are no more of them than turns in the separating paths.
    """
    sums = [F.min("least").alias("least"), *(F.sum(name).alias(name) for name in ("members", "children", "leaves", "saved"))]
    rows = partial.groupBy("node", "parent", "depth", "chars").agg(*sums).collect()
    nodes = {bytes(r.node): r.asDict() for r in rows}
    for node in sorted(nodes.values(), key=lambda n: -n["depth"]):
        node["leaves"] += not node["children"]
        node["saved"] += (node["members"] - 1) * node["chars"]
        above = nodes[bytes(node["parent"])] if node["parent"] is not None else None
        node["parent_least"] = above["least"] if above else None
        if above:
            above["children"] += 1
            above["leaves"] += node["leaves"]
            above["saved"] += node["saved"]
    return nodes


def prefix_tree(paths: DataFrame, shard_paths: int = SHARD_PATHS) -> DataFrame:
    """One row per node of the tree over ``paths`` (conv_id, path), the root included.

    Columns: node (id: MD5 of its path), parent, depth, chars (of its last
    text), least (smallest conv_id among its members), parent_least, members,
    children, leaves (childless nodes below it, or itself), saved (characters
    that its subtree would repeat if members didn't share it). A conversation
    without turns is a member of the root only. Without rows there is no root.
    """
    spark = paths.sparkSession
    distinct = stored(paths.groupBy("path").agg(F.min("conv_id").alias("least"), F.count("*").alias("members")))
    count = distinct.count()
    shards = max(count // shard_paths, min(spark.sparkContext.defaultParallelism, count // 2000)) + 1
    share = max(1, count // (shards * DRAWN_PATHS))
    drawn = distinct.filter(F.pmod(F.xxhash64("path"), F.lit(share)) == 0).select("path").collect() if shards > 1 else []
    cuts = separating_paths((bytes(r.path) for r in drawn), shards)
    shared = prefix_ids(cuts)

    def deal(batches):
        for batch in batches:
            shard = pa.array([bisect_right(cuts, path) for path in batch["path"].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([shard, *batch.columns], ["shard", *batch.schema.names])

    def grow(batches):
        held = []
        for node in walk((row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))), shared):
            held.append(node)
            if len(held) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), NODES)], schema=NODES)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), NODES)], schema=NODES)

    dealt = distinct.mapInArrow(deal, "shard long, path binary, least long, members long").repartition(shards, "shard")
    ordered = dealt.sortWithinPartitions("path").select("path", "least", "members")
    nodes = stored(ordered.mapInArrow(grow, from_arrow_schema(NODES)))

    completed = _completed(nodes.filter("partial"))
    names = [name for name in NODES.names if name != "partial"]
    whole = spark.createDataFrame([[n[name] for name in names] for n in completed.values()], nodes.select(names).schema)
    above = F.broadcast(whole.select(F.col("node").alias("parent"), F.col("least").alias("found")))
    rest = nodes.filter("not partial").join(above, "parent", "left").withColumn("parent_least", F.coalesce("parent_least", "found"))
    return rest.select(names).unionByName(whole)


def id_list_digests(ends: DataFrame) -> DataFrame:
    """(node, digest): SHA-256 of the comma-joined, ascending conv_ids of each node of ``ends`` (node, conv_id).

    Tasks over sorted ranges join up to one batch of ids each, so a node where
    very many conversations end takes few rows in the task that hashes it.
    """

    def join(batches):
        for batch in batches:
            rows = zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist())
            parts = [(node, [conv_id for _, conv_id in part]) for node, part in groupby(rows, lambda r: r[0])]
            if parts:
                texts = [",".join(map(str, ids)) for _, ids in parts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([n for n, _ in parts]), pa.array([ids[0] for _, ids in parts]), pa.array(texts)], ["node", "first", "ids"]
                )

    def digest(batches):
        rows = (row for batch in batches for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()))
        held = []
        for node, texts in groupby(rows, lambda r: r[0]):
            found = hashlib.sha256(next(texts)[1].encode())
            for _, text in texts:
                found.update(b"," + text.encode())
            held.append((node, found.hexdigest()))
            if len(held) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*held)], ["node", "digest"])
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*held)], ["node", "digest"])

    ranges = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    texts = ranges.mapInArrow(join, "node binary, first long, ids string").repartition("node").sortWithinPartitions("node", "first")
    return texts.mapInArrow(digest, "node binary, digest string")


def shared_beginnings(paths: DataFrame) -> DataFrame:
    """Every node of the prefix tree with its figures and a digest of the conversations that end there."""
    paths = stored(paths.select("conv_id", "path"))
    digests = id_list_digests(paths.select("conv_id", F.unhex(F.md5("path")).alias("node")))
    return prefix_tree(paths).join(digests, "node", "left").select(
        F.col("least").alias("conv_id"),
        "depth",
        F.col("parent_least").alias("parent_conv_id"),
        F.col("members").alias("n_convs"),
        F.col("children").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
