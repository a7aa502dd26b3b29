"""Passages of test items inside documents, found with a positional inverted index.

Documents are indexed by the places of rare test words: every passage of an
item is looked up by its two rarest words. Their postings, each set back by the
word's place in the item, must agree on where the item would start; only those
alignments are compared with the document word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.llm.storage import stored
from carepulse.llm.words import ascii_lower, let

NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A word before its letters are lower-cased.
A_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
RAREST = 2


def words(text: Column) -> Column:
    """Words of digits, letters and characters beyond ASCII, A-Z in lower case; none for null."""
    found = F.filter(F.split(ascii_lower(text), NOT_A_WORD), lambda w: w != "")
    return F.coalesce(found, F.array().cast("array<string>"))


def rare_anchors(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """(item, start, length, anchors) of each passage, ``anchors`` being the places of its rarest words.

    Passages with a word that no document has are left out.
    """
    terms = items.select("item", F.size("words").alias("n"), F.posexplode("words").alias("place", "term"))
    # As a written table the test vocabulary has a known size, by which Spark
    # decides whether to send it to all executors or to shuffle.
    vocabulary = stored(terms.select("term").distinct())
    counts = docs.select(F.explode(words(F.col("text"))).alias("term")).join(vocabulary, "term").groupBy("term").count()
    length = F.least(F.lit(window), F.col("n"))
    starts = F.sequence(F.greatest(F.lit(0), F.col("place") - length + 1), F.least(F.col("place"), F.col("n") - length))
    passages = terms.join(counts, "term").select("item", length.alias("length"), F.explode(starts).alias("start"), "place", "count")
    return (
        passages.groupBy("item", "start", "length")
        .agg(F.array_sort(F.collect_list(F.struct("count", "place"))).alias("places"))
        .filter(F.size("places") == F.col("length"))
        .select("item", "start", "length", F.slice("places.place", 1, RAREST).alias("anchors"))
    )


def alignments(docs: DataFrame, items: DataFrame, passages: DataFrame) -> DataFrame:
    """(text_key, item, shift, found): places of an item's anchors that a text has when the item starts at ``shift``."""
    places = passages.select("item", F.explode("anchors").alias("place")).distinct()
    anchors = stored(
        items.select("item", F.posexplode("words").alias("place", "term")).join(places, ["item", "place"])
    )
    tokens = docs.select(F.xxhash64("text").alias("text_key"), F.posexplode(words(F.col("text"))).alias("position", "term"))
    index = stored(tokens.join(anchors.select("term").distinct(), "term"))
    shift = (F.col("position") - F.col("place")).alias("shift")
    return (
        index.join(anchors, "term")
        .select("text_key", "item", shift, "place")
        .groupBy("text_key", "item", "shift")
        .agg(F.collect_set("place").alias("found"))
    )


def likely_passages(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """(text_key, candidates): passages whose rarest words a text has at the right distance, to be compared.

    A written table with one row for each such text, however many documents hold it.
    """
    items = items.select("item_id", words(F.col("text")).alias("words")).filter(F.size("words") > 0).distinct()
    items = stored(items.withColumn("item", F.monotonically_increasing_id()))
    passages = stored(rare_anchors(docs, items, window))
    by_item = passages.groupBy("item").agg(F.collect_list(F.struct("start", "length", "anchors")).alias("passages"))
    by_item = stored(by_item.join(items, "item"))
    likely = F.filter(
        "passages", lambda p: (F.size(F.array_except(p["anchors"], F.col("found"))) == 0) & (p["start"] + F.col("shift") >= 0)
    )
    return stored(
        alignments(docs, items, passages)
        .join(by_item, "item")
        .select("text_key", "item_id", "shift", "words", F.transform(likely, lambda p: F.struct(p["start"], p["length"])).alias("likely"))
        .filter(F.size("likely") > 0)
        .groupBy("text_key")
        .agg(F.collect_list(F.struct("item_id", "shift", "words", "likely")).alias("candidates"))
    )


def passages_of_texts(docs: DataFrame, items: DataFrame, window: int, slack: int) -> DataFrame:
    """(text_key, matches) of each different text that has passages, as a written table.

    Only texts with likely passages move, and equal ones are compared once.
    """
    likely = likely_passages(docs, items, window)
    keyed = docs.select(F.xxhash64("text").alias("text_key"), "text")
    suspects = keyed.join(likely.select("text_key"), "text_key", "left_semi").dropDuplicates(["text_key"])

    def check(found: Column, candidate: Column, passage: Column) -> Column:
        start, length = passage["start"] + candidate["shift"], passage["length"]
        wanted = F.slice(candidate["words"], passage["start"] + 1, length)
        first = F.greatest(F.lit(0), start - slack)
        exact = F.slice(found, start + 1, length) == wanted
        near = F.size(F.array_except(wanted, F.slice(found, first + 1, start - first + length + slack))) == 0
        return F.struct(
            candidate["item_id"].alias("item_id"), start.alias("start"), length.alias("length"), exact.alias("exact"), near.alias("near")
        )

    def compare(found: Column) -> Column:
        compared = F.flatten(F.transform("candidates", lambda c: F.transform(c["likely"], lambda p: check(found, c, p))))
        return F.transform(F.filter(compared, lambda m: m["exact"] | m["near"]), lambda m: m.dropFields("near"))

    matches = suspects.join(likely, "text_key").select("text_key", let(words(F.col("text")), compare).alias("matches"))
    return stored(matches.filter(F.size("matches") > 0))


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 3) -> DataFrame:
    """``docs`` with an array ``matches`` of (item_id, start, length, exact).

    A passage is ``window`` consecutive words of an item, or the whole item if
    it is shorter. Exact matches are complete: every occurrence is found.
    Proximity matches (``exact`` false) keep the distance of the passage's two
    rarest words and have its other words in any order at most ``slack`` words
    outside. ``items`` has item_id and text; items without words match nothing.
    Different texts may share an item_id or have none: each is looked up by itself.
    An input column ``matches`` is replaced; null texts have no matches.
    """
    return _with_matches(docs.withColumn("_text_key", F.xxhash64("text")), passages_of_texts(docs, items, window, slack))


def _with_matches(keyed: DataFrame, found: DataFrame) -> DataFrame:
    kept = [c for c in keyed.columns if c not in ("matches", "_text_key")]
    joined = keyed.select(*kept, "_text_key").join(found.withColumnRenamed("text_key", "_text_key"), "_text_key", "left")
    return joined.select(*kept, F.coalesce("matches", F.array()).alias("matches"))


def _exact() -> Column:
    return F.filter("matches", lambda m: m["exact"])


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: its words, those inside a passage of an item, and the items found."""
    n_words = F.coalesce(F.regexp_count("text", F.lit(A_WORD)), F.lit(0)).cast("long")
    narrow = docs.select("doc_id", n_words.alias("n_words"), F.xxhash64("text").alias("_text_key"))
    found = _with_matches(narrow, passages_of_texts(docs, items, window=10, slack=3))
    hit = F.flatten(F.transform(_exact(), lambda m: F.sequence(m["start"], m["start"] + m["length"] - 1)))
    ids = F.array_sort(F.array_distinct(F.transform(_exact(), lambda m: m["item_id"].cast("string"))))
    near = F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string")))
    n_hit = F.size(F.array_distinct(hit)).cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        F.size(F.array_except(near, ids)).cast("long").alias("n_near_items"),
    )


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without those that hold an exact passage of an item; all columns stay.

    Only the keys of contaminated texts meet the documents again.
    """
    found = passages_of_texts(docs, items, window, slack=0).filter(F.size(_exact()) > 0)
    contaminated = stored(found.select(F.col("text_key").alias("_text_key")))
    return docs.withColumn("_text_key", F.xxhash64("text")).join(contaminated, "_text_key", "left_anti").select(*docs.columns)
