"""Removal of passages of several lines that repeat across documents.

Every passage of two or more lines consists of pairs of neighbouring lines, so
a passage repeats exactly where all its pairs do. Each pair is looked up in the
whole corpus, which finds passages of any length wherever they begin and end.
The first place of a pair is never touched, also where its lines belong to
other repeated passages, so nothing disappears from the corpus altogether.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.llm.storage import stored
from carepulse.llm.words import let


def line_pairs(text: Column) -> Column:
    """Array of (key, first, last) for each line with content and the next such line; null for null.

    ``first`` and ``last`` are line numbers from 1. The key is the SHA-256
    digest of both lines and the blank ones between them, so equal keys mean
    equal text. The last line with content has no next one and a null key.
    """

    def pair(lines: Column, first: Column, last: Column) -> Column:
        passage = F.array_join(F.slice(lines, first, last - first + 1), "\n")
        return F.struct(F.unhex(F.sha2(passage, 256)).alias("key"), first.alias("first"), last.alias("last"))

    def pairs(lines: Column) -> Column:
        full = F.filter(F.sequence(F.lit(1), F.size(lines)), lambda i: F.get(lines, i - 1).rlike(r"\S"))
        return let(full, lambda n: F.zip_with(n, F.slice(n, F.lit(2), F.size(n)), lambda a, b: pair(lines, a, b)))

    return F.when(text.isNotNull(), let(F.split(text, "\n", -1), pairs))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without passages of two or more lines that an earlier document or place has too.

    Blank lines inside a passage go with it but do not count as its lines. Of
    every two neighbouring lines, the copy with the smallest doc_id stays whole,
    null ids last; copies within one document count as well unless they overlap
    the first. Adds n_lines,
    n_removed_lines and n_removed_chunks (runs of removed lines), replacing
    input columns of these names. A null text stays null, with 0 lines.
    """
    docs = docs.drop("n_lines", "n_removed_lines", "n_removed_chunks")
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    pairs = numbered.select("_row", "doc_id", F.explode(line_pairs(F.col("text"))).alias("pair")).filter("pair.key is not null")
    place = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "_row", "pair.first", "pair.last")
    places = pairs.select("pair.key", place.alias("place"))
    origins = places.groupBy("key").agg(F.min("place").alias("origin"), F.count("*").alias("n")).filter("n > 1")
    # As a written table it meets the places in a join whose frequent keys Spark can split.
    origins = stored(origins.select("key", "origin"))
    overlaps = (F.col("place._row") == F.col("origin._row")) & (F.col("place.first") <= F.col("origin.last"))
    copies = places.join(origins, "key").filter(~overlaps).select("place.*", F.lit(True).alias("again"))
    lines = copies.unionByName(origins.select("origin.*", F.lit(False).alias("again"))).withColumn("lines", F.sequence("first", "last"))
    sides = [F.flatten(F.collect_list(F.when(F.col("again") == again, F.col("lines")))) for again in (True, False)]
    removed = lines.groupBy("_row").agg(F.array_except(*sides).alias("_removed")).filter(F.size("_removed") > 0)

    def without(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(1), F.size(lines)), F.col("_removed"))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i - 1)), "\n")

    lines = F.split("text", "\n", -1)
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(let(lines, without))
    runs = F.array_except("_removed", F.transform("_removed", lambda i: i + 1))
    count = lambda found: F.coalesce(F.size(found), F.lit(0)).cast("long")
    return numbered.join(removed, "_row", "left").select(
        *[text.alias("text") if c == "text" else F.col(c) for c in docs.columns],
        F.when(F.col("text").isNull(), F.lit(0)).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        count(F.col("_removed")).alias("n_removed_lines"),
        count(runs).alias("n_removed_chunks"),
    )
