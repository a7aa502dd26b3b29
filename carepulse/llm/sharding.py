"""Shards of near equal bytes by histogram sort.

Documents are ordered by a key made of the text's hash, then a hash of their
id, so equal texts stand together and yet no key holds many documents. Shard
boundaries are found before any document moves: each round counts the exact
bytes below evenly spaced probes inside the brackets that still hold a
boundary, until every boundary is as near to its place as asked. The documents
are then exchanged once.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.llm.storage import stored

KEY_BITS = 63
ROW_BITS = 24
# Bits by which a round narrows a bracket: 512 probes in each.
ROUND_BITS = 9
# A shard's slices are sorted and numbered apart; bytes of one at most, on average.
SLICE_BYTES = 128 << 20


def text_size(text: Column, overhead: int = 8) -> Column:
    """UTF-8 bytes of a text (none for null) and the bytes that store its length."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("long")


def sort_key(text: Column, doc_id: Column) -> Column:
    """Key from 0 to 2**63 - 1: 39 bits from the text, 24 from the document's id."""
    of_text = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 64 - KEY_BITS + ROW_BITS), ROW_BITS)
    return of_text.bitwiseOR(F.shiftrightunsigned(F.xxhash64(doc_id), 64 - ROW_BITS))


def find_splitters(sizes: DataFrame, shards: int, tolerance: float = 0.001) -> list[int]:
    """``shards - 1`` keys that cut ``sizes`` (key, size) into near equal parts.

    A boundary is settled once the bytes below it miss their due by at most
    ``tolerance`` of a shard, or once its bracket is a single key. The driver
    receives at most 512 sums per boundary and round.
    """
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    if not total:
        return [0] * (shards - 1)
    due = [total * i / shards for i in range(1, shards)]
    allowed = tolerance * total / shards
    settled: dict[int, int] = {}
    brackets = {0: 0}  # prefix of the keys in a bracket: bytes below it
    place = {i: 0 for i in range(shards - 1)}  # bracket of each open boundary
    bits = KEY_BITS
    while place:
        width = max(0, bits - ROUND_BITS)
        inside = sizes.filter(F.shiftright("key", bits).isin(list(brackets))) if bits < KEY_BITS else sizes
        sums = inside.groupBy(F.shiftright("key", width).alias("probe")).agg(F.sum("size").alias("size")).collect()
        narrower: dict[int, int] = {}
        for prefix, below in brackets.items():
            found = sorted((r.probe, r.size) for r in sums if r.probe >> (bits - width) == prefix)
            edges = [below, *accumulate((size for _, size in found), initial=below)][1:]
            for i in [i for i, bracket in place.items() if bracket == prefix]:
                at = min(bisect_right(edges, due[i]), len(found)) - 1
                probe, low, high = found[at][0], edges[at], edges[at + 1]
                nearest = probe if due[i] - low <= high - due[i] else probe + 1
                if min(due[i] - low, high - due[i]) <= allowed or not width:
                    settled[i] = nearest << width
                    del place[i]
                else:
                    place[i] = probe
                    narrower[probe] = low
        brackets, bits = narrower, width
    return [min(settled[i], (1 << KEY_BITS) - 1) for i in range(shards - 1)]


def shard_documents(docs: DataFrame, shards: int, tolerance: float = 0.001) -> DataFrame:
    """``docs`` with columns ``shard`` (0 to ``shards - 1``) and ``slot`` (from 0, without gaps).

    Input columns of these names are replaced. A null text takes only the bytes
    that store its length. Equal texts share a shard unless that would break
    the balance; rows that are equal in doc_id too always do. Without rows the
    result is empty. The documents move once, when the result is read.
    """
    docs = docs.drop("shard", "slot", "_key", "_slice", "_rank", "_start")
    key = sort_key(F.col("text"), F.col("doc_id"))
    sizes = stored(docs.select(key.alias("key"), text_size(F.col("text")).alias("size")))
    splitters = find_splitters(sizes, shards, tolerance)
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    slices = total // (shards * SLICE_BYTES) + 1

    def place(key: str) -> dict[str, Column]:
        below = F.filter(F.array(*map(F.lit, splitters)), lambda s: s <= F.col(key)) if splitters else F.array()
        return {"shard": F.size(below), "_slice": F.pmod(key, F.lit(slices))}

    # One row per slice, of which there is one for each 128 MB.
    before = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumns(place("key")).groupBy("shard", "_slice").agg(F.count("*").alias("n"))
    starts = stored(starts.select("shard", "_slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy("shard", "_slice").orderBy("_key", "doc_id")
    exchanged = docs.withColumn("_key", key).withColumns(place("_key")).repartition(shards * slices, "shard", "_slice")
    ranked = exchanged.withColumn("_rank", F.row_number().over(within)).join(starts, ["shard", "_slice"])
    return ranked.select(*docs.columns, "shard", (F.col("_start") + F.col("_rank") - 1).cast("long").alias("slot"))


def shard_assignment(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Where every document went, with its size and a checksum of the text that was moved."""
    text = F.coalesce("text", F.lit(""))
    return shard_documents(docs.select("doc_id", "text"), shards).select(
        "doc_id",
        text_size(F.col("text")).alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
