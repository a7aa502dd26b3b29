"""Mixing sources to target weights by subset-sum budget fitting.

Each source gets a budget of words. Documents are counted by exact length;
whole passes over a source are taken first, then a share of every length, and
a bounded knapsack over the lengths left fits the rest of the budget to the
word. Which documents of a length are taken follows from a seeded hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.llm.storage import stored

# Words of a source's budget that the exact knapsack fits.
EXACT_WORDS = 1 << 15


def fill_targets(sizes: Sequence[float], weights: Sequence[float], total: float, most: float = 2.0) -> list[float]:
    """Targets in proportion to ``weights`` that sum to ``total``, none above ``most`` times its size.

    What a capped source cannot take is shared out again among the others.
    """
    caps = [most * size for size in sizes]
    targets, is_open = [0.0] * len(caps), set(range(len(caps)))
    left = min(total, sum(caps))
    while is_open:
        scale = left / sum(weights[i] for i in is_open)
        full = {i for i in is_open if scale * weights[i] >= caps[i]}
        for i in full or is_open:
            targets[i] = caps[i] if full else scale * weights[i]
        left -= sum(targets[i] for i in full)
        is_open = is_open - full if full else set()
    return targets


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0) -> np.ndarray:
    """How many documents of each length to take so that their words sum to ``budget``,
    or to the nearest sum below it that the last step can reach."""
    taken = np.zeros(len(lengths), np.int64)
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.astype(np.int64)
    if budget <= 0:
        return taken
    taken = np.minimum((counts * (budget / total)).astype(np.int64), counts)
    left = budget - int((taken * lengths).sum())
    for i in np.random.default_rng(seed).permutation(len(lengths)):
        if taken[i] < counts[i] and 0 < lengths[i] <= left - EXACT_WORDS:
            taken[i] += 1
            left -= int(lengths[i])
    # Bounded knapsack on bits: bit w of ``reach`` says whether w words can be reached.
    reach, within, steps = 1, (1 << (left + 1)) - 1, []
    for i in np.flatnonzero((taken < counts) & (lengths > 0) & (lengths <= left)):
        length, spare, part = int(lengths[i]), int(min(counts[i] - taken[i], left // lengths[i])), 1
        while spare:
            part = min(part, spare)
            steps.append((i, part, reach))
            reach |= (reach << (part * length)) & within
            spare, part = spare - part, 2 * part
        if reach >> left & 1:
            break
    at = reach.bit_length() - 1
    for i, part, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += part
            at -= part * int(lengths[i])
    return taken


def _cuts(rows: DataFrame, quotas: DataFrame) -> DataFrame:
    """Where the first ``quota`` rows of each (origin, size) end, in order of the keys k0 to k3.

    Each level counts rows by one key and keeps the value at which the quota
    runs out; the next level looks only inside that value. No group is ever
    sorted as a whole.
    """
    group, cuts = ["origin", "size"], quotas.withColumnRenamed("quota", "left")
    for level in range(4):
        key, earlier = f"k{level}", [f"k{i}" for i in range(level)]
        counted = rows.groupBy(*group, *earlier, key).agg(F.count("*").alias("n")).join(cuts, [*group, *earlier])
        running = F.sum("n").over(Window.partitionBy(*group).orderBy(key))
        beyond = counted.withColumn("running", running).filter(F.col("running") > F.col("left"))
        first = F.min_by(F.struct(key, *earlier, (F.col("left") - F.col("running") + F.col("n")).alias("left")), key)
        cuts = stored(beyond.groupBy(*group).agg(first.alias("cut")).select(*group, "cut.*"))
    return cuts


def mix_sources(docs: DataFrame, size: Column, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 0) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``repeats``, the times the mix takes each.

    Sources, ordered by code point with null last, take the ``weights`` in
    turn, so there is one row per source on the driver. The mix holds
    ``share`` times the words of all documents and no document more than
    ``most`` times. Input columns of these four names are replaced. Documents
    without words count as taken with the rest of their source but add nothing.
    """
    names = ["size", "source_size", "target", "repeats"]
    kept = [name for name in docs.columns if name not in names]
    origin = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    order = F.xxhash64(F.lit(seed), "doc_id")
    place = F.monotonically_increasing_id()
    rows = docs.select(*kept, size.cast("long").alias("size")).withColumns(
        {"origin": origin, "k0": F.shiftrightunsigned(order, 48), "k1": order, "k2": F.shiftright(place, 33), "k3": place}
    )
    narrow = stored(rows.select("origin", "size", "k0", "k1", "k2", "k3"))
    lengths = stored(narrow.groupBy("origin", "size").agg(F.count("*").alias("n")))
    sources = lengths.groupBy("origin").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()
    sources = sorted(sources, key=lambda r: (r.origin == "", r.origin))
    words = [r.words for r in sources]
    targets = fill_targets(words, [weights[i % len(weights)] for i in range(len(words))], share * sum(words), most)
    passes = [int(t // w) if w else 0 for t, w in zip(targets, words)]
    plan = docs.sparkSession.createDataFrame(
        [(r.origin, w, float(t), p, round(t - p * w)) for r, w, t, p in zip(sources, words, targets, passes)],
        "origin string, source_size long, target double, passes int, budget long",
    )

    def fit(source: pd.DataFrame) -> pd.DataFrame:
        source = source.sort_values("size")
        quota = fit_budget(source["size"].to_numpy(), source["n"].to_numpy(), int(source["budget"].iloc[0]), seed)
        return source[["origin", "size", "n"]].assign(quota=quota)

    # One row per distinct length and source, however many documents there are.
    quotas = stored(lengths.join(plan, "origin").groupBy("origin").applyInPandas(fit, "origin string, size long, n long, quota long"))
    cuts = _cuts(narrow, quotas.filter((F.col("quota") > 0) & (F.col("quota") < F.col("n"))).select("origin", "size", "quota"))
    ends = cuts.select("origin", "size", F.struct("k0", "k1", "k2", "k3").alias("end"))
    # A written table, so that Spark sees its size and can split a length that very many documents have.
    chosen = stored(quotas.join(ends, ["origin", "size"], "left").select("origin", "size", (F.col("quota") == F.col("n")).alias("all"), "end"))
    first = F.coalesce(F.struct("k0", "k1", "k2", "k3") < F.col("end"), F.col("all"))
    mixed = rows.join(chosen, ["origin", "size"]).join(plan, "origin")
    return mixed.select(*kept, "size", "source_size", "target", (F.col("passes") + first.cast("int")).alias("repeats"))


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mixture(docs: DataFrame) -> DataFrame:
    """Words that the mix takes of every document, beside its source's size and target."""
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("words")))
    return mix_sources(sized, F.col("words")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs``."""
    mixed = mix_sources(docs, word_count(F.col("text"))).filter(F.col("repeats") > 0)
    copies = F.explode(F.sequence(F.lit(1), F.col("repeats")))
    return mixed.withColumn("repeats", copies).select(*docs.columns)
