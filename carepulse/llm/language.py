"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram's vector binds its
letters' vectors, each rotated by its place; a text's or a language's vector
bundles (adds) its trigrams' vectors. The language whose prototype has the
largest cosine with the text wins.

Bundling is linear, so the product of a text with a prototype is the sum of
its trigrams' products with that prototype. Those are computed once per
trigram; scoring a text then only looks up its trigrams.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.llm.letters import SLOT_BITS, SLOTS, TRIGRAMS, letter_trigrams
from carepulse.llm.words import held_out

DIMENSIONS = 2048
UNDETERMINED = "und"
# Languages whose counts a task holds at once, 8 MB each, before it hands them on.
LANGUAGES_HELD = 16


@dataclass(frozen=True)
class LanguageModel:
    """``products[i, j]``: trigram ``codes[i]`` times the unit prototype of ``languages[j]``."""

    languages: list[str]
    codes: np.ndarray
    products: np.ndarray


def trigram_counts(labelled: DataFrame) -> DataFrame:
    """(lang, code, n): trigram counts of all texts of each language."""

    def count(batches):
        held: dict[str, np.ndarray] = {}

        def flush():
            for lang, counts in held.items():
                codes = np.flatnonzero(counts)
                yield pa.RecordBatch.from_pydict(
                    {"lang": pa.array([lang] * len(codes), pa.string()), "code": codes.astype(np.int32), "n": counts[codes]}
                )
            held.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                lang = lang.as_py()
                if lang not in held:
                    if len(held) >= LANGUAGES_HELD:
                        yield from flush()
                    held[lang] = np.zeros(TRIGRAMS, np.int64)
                codes = letter_trigrams(text.as_py())
                np.add.at(held[lang], codes, 1)
        yield from flush()

    counted = labelled.select("lang", "text").dropna().mapInArrow(count, "lang string, code int, n long")
    return counted.groupBy("lang", "code").agg(F.sum("n").alias("n"))


def letter_vectors(dimensions: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (SLOTS, dimensions))


def trigram_vectors(codes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Bound vectors of the given trigrams."""
    first, second, third = codes >> (2 * SLOT_BITS), (codes >> SLOT_BITS) & (SLOTS - 1), codes & (SLOTS - 1)
    return np.roll(letters, 2, 1)[first] * np.roll(letters, 1, 1)[second] * letters[third]


def fit_languages(labelled: DataFrame, dimensions: int = DIMENSIONS, seed: int = 7) -> LanguageModel:
    """Prototypes from all rows of ``labelled`` (lang, text) that have both values.

    The driver receives one count per language and trigram, at most 2**21 per
    language, whatever the size of the corpus.
    """
    table = trigram_counts(labelled).toPandas()
    languages = sorted(table["lang"].unique())
    codes = np.unique(table["code"].to_numpy(np.int64))
    counts = np.zeros((len(languages), len(codes)))
    counts[np.searchsorted(languages, table["lang"]), np.searchsorted(codes, table["code"])] = table["n"]
    shares = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    letters = letter_vectors(dimensions, seed)
    blocks = [codes[i : i + 4096] for i in range(0, len(codes), 4096)]
    prototypes = np.zeros((len(languages), dimensions))
    for i, block in enumerate(blocks):
        prototypes += shares[:, i * 4096 : i * 4096 + len(block)] @ trigram_vectors(block, letters)
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-12)
    products = [trigram_vectors(block, letters) @ prototypes.T for block in blocks]
    products = np.concatenate(products) if products else np.zeros((0, len(languages)))
    return LanguageModel(languages, codes.astype(np.int32), (products / np.sqrt(dimensions)).astype(np.float32))


def cosines(text: str | None, place: np.ndarray, products: np.ndarray) -> np.ndarray | None:
    """Cosine of ``text`` with each prototype; None for a text without letters.

    ``place`` gives a trigram's row in ``products``, whose last row is zero and
    stands for trigrams that no language has: random vectors of this length
    are almost orthogonal. For the same reason the squared length of a text's
    vector is taken as the sum of its squared trigram counts.
    """
    codes = letter_trigrams(text) if text else ()
    if not len(codes):
        return None
    ordered = np.sort(codes)
    edges = np.flatnonzero(np.diff(ordered, prepend=-1, append=-1))
    length = np.sqrt((np.diff(edges).astype(np.float64) ** 2).sum())
    return products[place[codes]].sum(0, dtype=np.float64) / length


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Struct (lang, score) of each text; score is the winner's cosine, held to 0..1.

    Texts that are null or have no letter get ``und`` with score 0, as do all
    texts when no language was learned. Equal cosines go to the first language
    by code point.
    """
    result = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        products = np.vstack([model.products, np.zeros((1, len(model.languages)), np.float32)])
        place = np.full(TRIGRAMS, len(model.codes), np.int32)
        place[model.codes] = np.arange(len(model.codes))
        found = []
        for text in texts:
            cosine = cosines(text.as_py(), place, products) if model.languages else None
            best = None if cosine is None else int(np.argmax(cosine))
            found.append(
                {"lang": UNDETERMINED, "score": 0.0}
                if best is None
                else {"lang": model.languages[best], "score": float(np.clip(cosine[best], 0, 1))}
            )
        return pa.array(found, result)

    return predict(text)


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Language of every document, learned from the two thirds that are not held out."""
    test = held_out(F.col("doc_id"), 3, 1)
    model = fit_languages(docs.filter(~test))
    guess = docs.select("doc_id", test.alias("held_out"), predict_language(F.col("text"), model).alias("guess"))
    return guess.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score"))
