"""Toxicity of texts that may hide their insults.

Disguised words are read as the output of a noisy channel: look-alike symbols
stand for letters, letters repeat, separators stand between them. A Viterbi
search over the possible readings, under a letter trigram model of the whole
corpus, restores the likeliest word; the restored words are then scored with a
lexicon learned from labelled documents. How much evidence makes a document
toxic is learned as well, since a long clean text has a suspicious word by
chance.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.llm.language import trigram_counts
from carepulse.llm.letters import SLOT_BITS, SLOT_TABLE, SLOTS, TRIGRAMS
from carepulse.llm.words import held_out

# Letters that a look-alike symbol can stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c",
}
REPEATED = re.compile(r"([^\W\d_])\1\1")
DOUBLED = re.compile(r"([^\W\d_])\1")
# Single characters apart from each other; punctuation may stand before and after them.
SPACED = re.compile(r"(?<!\S)[^\w\s]*\S(?:\s+\S){3,}(?=[^\w\s]*(?!\S))")
_EDGES = string.punctuation.replace("@", "").replace("$", "")
_PUNCTUATION = "".join(c for c in string.punctuation if c not in LOOKALIKES)

# Most labelled documents that the lexicon is learned from.
SAMPLE_ROWS = 20_000
# About as many of them fit the three weights of a document's score.
WEIGHT_ROWS = 5_000
# Nats of evidence from which a word counts as a sign of toxicity and not as chance.
EVIDENCE = 12.0
# Share of toxic documents among those with a sign, from which it enters the lexicon.
RELIABLE = 0.75
# Score of a text without any sign of toxicity.
FLOOR = 0.01
# Log odds beyond which more evidence changes nothing.
MOST_EVIDENCE = 20.0
# Weights of (1, evidence, log words) before any document is seen: the plain sum of evidence.
PLAIN_SUM = (0.0, 1.0, 0.0)
PREFIXES = (4, 5, 6, 7, 8)
_WORDS_HELD = 400_000


@dataclass(frozen=True)
class LetterModel:
    """Counts of letter trigrams over the corpus."""

    codes: np.ndarray
    counts: np.ndarray

    def log_probabilities(self) -> np.ndarray:
        """Smoothed log P(third | first, second) of every trigram code. With slot 0
        in second place, which no counted trigram has, it is the chance of a first letter."""
        table = np.zeros(TRIGRAMS, np.float32)
        table[self.codes] = self.counts
        cube = table.reshape(SLOTS, SLOTS, SLOTS)
        cube[:, 0, :] = cube[0].sum(1)
        cube += 0.1
        return np.log(cube / cube.sum(2, keepdims=True)).reshape(-1)


def fit_letters(docs: DataFrame) -> LetterModel:
    """Trigram counts of all texts; at most 2**21 numbers reach the driver."""
    table = trigram_counts(docs.select(F.lit("").alias("lang"), "text")).toPandas()
    return LetterModel(table["code"].to_numpy(np.int32), table["n"].to_numpy(np.float32))


def restore(noisy: str, log_p: np.ndarray) -> str:
    """Likeliest plain reading of a disguised word or of letters set apart.

    Each character offers its letters; one that repeats its predecessor may
    also be dropped, and a separator is dropped or ends a word. The search
    keeps the best path for each pair of last letters, so time is linear.
    """
    slots = SLOT_TABLE
    paths = {(0, 0): (0.0, None)}
    previous = ""
    for symbol in noisy:
        letters = symbol if symbol.isalpha() else LOOKALIKES.get(symbol, "")
        options = [(letter, int(slots[ord(letter)])) for letter in letters] or [(" ", 0)]
        silent = not letters or symbol == previous
        previous = symbol
        best: dict = {}
        for (a, b), (score, path) in paths.items():
            steps = [((b, slot), score + float(log_p[(a << 2 * SLOT_BITS) | (b << SLOT_BITS) | slot]), (letter, path)) for letter, slot in options]
            if silent:
                steps.append(((a, b), score - 1.0, path))
            for state, value, way in steps:
                if state not in best or value > best[state][0]:
                    best[state] = (value, way)
        paths = best
    ends = ((score + float(log_p[(a << 2 * SLOT_BITS) | (b << SLOT_BITS)]), path) for (a, b), (score, path) in paths.items())
    path = max(ends, key=lambda x: x[0])[1]
    letters = []
    while path:
        letters.append(path[0])
        path = path[1]
    return "".join(reversed(letters))


class Reader:
    """Distinct plain words of texts, disguised ones restored."""

    def __init__(self, letters: LetterModel) -> None:
        self.log_p = letters.log_probabilities()

    def plain(self, token: str) -> list[str]:
        """Words that a token without white space may stand for, if any.

        A symbol at its edge may be punctuation or a letter, and a doubled
        letter may be meant, so such a token has a reading for either case.
        """
        core, wide = token.strip(_EDGES), token.strip(_PUNCTUATION)
        found = []
        if core.isalpha() and not REPEATED.search(core):
            found = [core, DOUBLED.sub(r"\1", core)] if DOUBLED.search(core) else [core]
        elif len(core) >= 3 and any(c.isalpha() for c in core):
            found = restore(core, self.log_p).split()
        if wide != core and len(wide) >= 3 and any(c.isalpha() for c in core):
            found += restore(wide, self.log_p).split()
        return found

    def words(self, text: str | None, ignored: set[str] | frozenset[str] = frozenset()) -> dict[str, list[str]]:
        """Plain words by the token they were read from, for all tokens not in ``ignored``."""
        if not text:
            return {}
        lowered = text.lower()
        found = {token: self.plain(token) for token in set(lowered.split()) - ignored}
        for apart in SPACED.findall(f" {lowered} "):
            found[apart] = restore(apart.strip(), self.log_p).split()
        return found


def signs(word: str) -> list[str]:
    """The word and its beginnings, which cover inflected forms."""
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) >= n)]


def sign_counts(labelled: DataFrame, letters: LetterModel) -> DataFrame:
    """(sign, toxic, clean): labelled documents of either kind that have each sign."""

    def count(batches):
        reader = Reader(letters)
        held = (Counter(), Counter())

        def flush():
            names = list(held[0].keys() | held[1].keys())
            columns = {"sign": pa.array(names, pa.string())}
            columns |= {k: pa.array([c[x] for x in names], pa.int64()) for k, c in zip(("clean", "toxic"), held)}
            held[0].clear(), held[1].clear()
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = {word for plain in reader.words(text.as_py()).values() for word in plain}
                held[toxic.as_py()].update({sign for word in words for sign in signs(word)})
                if len(held[0]) + len(held[1]) > _WORDS_HELD:
                    yield flush()
        yield flush()

    counted = labelled.select("text", "toxic").mapInArrow(count, "sign string, clean long, toxic long")
    return counted.groupBy("sign").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_ROWS) -> DataFrame:
    """(text, toxic) of about ``most`` labelled documents, chosen by a hash of doc_id.

    Labels that are null are left out; of several for one document the largest holds.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    known = known.groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    share = min(1.0, most / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    # About ``most`` pairs of numbers, so the sample is small enough to send to every executor.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


@dataclass(frozen=True)
class ToxicityModel:
    """``lexicon`` has the share of toxic documents by sign, ``weights`` those of :func:`features`."""

    letters: LetterModel
    lexicon: dict[str, float]
    weights: tuple[float, ...] = PLAIN_SUM


def features(shares: Iterable[float], words: int) -> tuple[float, ...]:
    """Constant, summed log odds of the suspicious words, and log length of a text."""
    return 1.0, min(MOST_EVIDENCE, sum(math.log(share / (1 - share)) for share in shares)), math.log1p(words)


def fit_weights(rows: np.ndarray, toxic: np.ndarray, pull: float = 0.1, steps: int = 2000) -> tuple[float, ...]:
    """Logistic regression of ``toxic`` on ``rows``, pulled towards the plain sum of evidence.

    Every step uses the same bound on the curvature, so the fit always
    improves, also where a feature separates the classes.
    """
    weights = prior = np.array(PLAIN_SUM)
    bound = np.linalg.inv(rows.T @ rows / 4 + pull * np.eye(len(prior)))
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -40, 40)))
        step = bound @ (rows.T @ (toxic - chance) - pull * (weights - prior))
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(weights.tolist())


def fit_toxicity(docs: DataFrame, labels: DataFrame, training: Column | None = None) -> ToxicityModel:
    """Letter statistics of all ``docs`` and a lexicon from a sample of ``labels``.

    ``training`` selects the labels to learn from. A sign enters the lexicon
    when most documents that have it are toxic and the log-likelihood ratio
    against the base rate rules out chance, so the size of the sample bounds
    the lexicon. A part of the sample, three numbers
    for each document, then fits the weights of evidence and length.
    """
    letters = fit_letters(docs)
    sample = labelled_sample(docs, labels if training is None else labels.filter(training))
    size, positive = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    rate = (positive + 0.5) / (size + 1)
    share = (F.col("toxic") + 0.5) / (F.col("toxic") + F.col("clean") + 1)
    evidence = F.col("toxic") * F.log(share / rate) + F.col("clean") * F.log((1 - share) / (1 - rate))
    strong = (
        sign_counts(sample, letters)
        .select("sign", share.alias("share"), evidence.alias("evidence"))
        .filter((F.col("share") >= max(RELIABLE, rate)) & (F.col("evidence") >= EVIDENCE))
    )
    model = ToxicityModel(letters, {row.sign: row.share for row in strong.collect()})
    if not model.lexicon:
        return model
    part = F.pmod(F.xxhash64("text"), F.lit(size)) < WEIGHT_ROWS
    seen = sample.filter(part).select("toxic", toxicity(F.col("text"), model).alias("found"))
    seen = seen.select("toxic", "found.evidence", "found.length").filter("evidence > 0").orderBy("toxic", "evidence", "length").toPandas()
    rows = np.column_stack([np.ones(len(seen)), seen["evidence"], seen["length"]])
    return replace(model, weights=fit_weights(rows, seen["toxic"].to_numpy()))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct (score, words, evidence, length) of each text: its chance of being toxic,
    the restored words behind it and the features it follows from.

    Null and empty texts, and texts without a sign, score 0.01.
    """
    result = pa.struct([("score", pa.float64()), ("words", pa.list_(pa.string())), ("evidence", pa.float64()), ("length", pa.float64())])

    @F.arrow_udf("score double, words array<string>, evidence double, length double")
    def score(texts: pa.Array) -> pa.Array:
        reader, lexicon = Reader(model.letters), model.lexicon
        harmless: set[str] = set()
        rows = []
        for text in (x.as_py() or "" for x in texts):
            found: dict[str, float] = {}
            for token, words in reader.words(text, harmless).items():
                shares = {word: max(lexicon.get(sign, 0.0) for sign in signs(word)) for word in words}
                # Readings of one token are alternatives, so only the worst one counts.
                worst = max(shares, key=lambda word: (shares[word], word), default="")
                if shares.get(worst):
                    found[worst] = shares[worst]
                else:
                    harmless.add(token)
            if len(harmless) > _WORDS_HELD:
                harmless.clear()
            values = features(found.values(), len(text.split()) if found else 0)
            odds = sum(weight * value for weight, value in zip(model.weights, values))
            chance = 1 / (1 + math.exp(-max(-40.0, min(40.0, odds)))) if found else FLOOR
            rows.append({"score": chance, "words": sorted(found), "evidence": values[1], "length": values[2]})
        return pa.array(rows, result)

    return score(text)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score of every document, learned from the four fifths of labels that are not held out."""
    test = held_out(F.col("doc_id"), 5)
    model = fit_toxicity(docs, labels, ~test)
    scored = docs.select("doc_id", test.alias("held_out"), toxicity(F.col("text"), model).alias("found"))
    score = F.round("found.score", 6)
    return scored.select("doc_id", "held_out", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), F.col("found.words").alias("words"))


def remove_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more; all columns stay."""
    model = fit_toxicity(docs, labels)
    return docs.filter(toxicity(F.col("text"), model)["score"] < threshold)
