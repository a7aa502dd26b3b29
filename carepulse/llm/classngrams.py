"""Text probabilities under a Brown class-based bigram model.

Words fall into classes; a text's probability is that of its chain of classes
times that of each word within its class. Exchange clustering finds the
classes: words move, one at a time, to the class that raises the likelihood of
the corpus most. Frequent words are exchanged first, many times over; then every
other word of the corpus moves once, to the class that its own neighbours make
likeliest. Only words that the corpus lacks get their class from their ending.

Counts and classes grow with the corpus. Only a bounded set of common words is
sent to every task; those of all other words reach the texts through a join.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.storage import stored
from carepulse.llm.words import held_out

# Units of clustering: frequent words, groups of other words by ending, the end of a text.
FREQUENT = 768
ENDINGS = 255
END = FREQUENT + ENDINGS
UNITS = END + 1
CLASSES = 64
SWEEPS = 6
# Most words whose counts every task holds.
COMMON_WORDS = 300_000
# Distinct words that a task counts before it hands them on.
_WORDS_HELD = 100_000
# Neighbours whose gains a task holds at a time; each takes one number per class.
_NEIGHBOURS_HELD = 16_384
SMOOTHING = 0.1


def ending_unit(word: bytes) -> int:
    return FREQUENT + xxhash.xxh32_intdigest(word[-3:]) % ENDINGS


class Lookup(dict):
    """Number of each common word; for others, -1 less the unit of their ending."""

    def __missing__(self, word: bytes) -> int:
        return -1 - ending_unit(word)


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all ``texts`` (bytes); words are split at ASCII white space, A-Z in lower case."""

    def count(batches):
        held: Counter = Counter()

        def flush():
            batch = pa.RecordBatch.from_pydict({"word": pa.array(list(held), pa.binary()), "n": pa.array(list(held.values()), pa.int64())})
            held.clear()
            return batch

        for batch in batches:
            for text in batch["bytes"]:
                held.update((text.as_py() or b"").lower().split())
                if len(held) > _WORDS_HELD:
                    yield flush()
        yield flush()

    return texts.select("bytes").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def exchange_classes(bigrams: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of each unit, given ``bigrams[i, j]``, how often unit j follows unit i.

    The last unit, the end of a text, keeps the last class for itself.
    """
    units, end = len(bigrams), classes - 1
    weight = bigrams.sum(0)
    of = np.empty(units, np.int64)
    of[np.argsort(-weight[:-1], kind="stable")] = np.arange(units - 1) % end
    of[-1] = end
    member = np.eye(classes)[of]
    after, before = bigrams @ member, bigrams.T @ member
    between = member.T @ after

    def h(x):
        return x * np.log(np.maximum(x, 1))

    for _ in range(sweeps):
        moved = 0
        for unit in range(units - 1):
            own, a = bigrams[unit, unit], of[unit]
            out, into = after[unit].copy(), before[unit].copy()
            out[a] -= own
            into[a] -= own
            between[a] -= out
            between[:, a] -= into
            between[a, a] -= own
            rows, columns = h(between + out).sum(1) - h(between).sum(1), h(between + into[:, None]).sum(0) - h(between).sum(0)
            corner = np.diag(between)
            gain = rows + columns + h(corner + out + into + own) - h(corner + out) - h(corner + into) + h(corner)
            # Other classes keep this unit as a neighbour wherever it goes.
            left, right = between.sum(1) + into, between.sum(0) + out
            gain -= h(left + out.sum() + own) - h(left) + h(right + into.sum() + own) - h(right)
            b = int(np.argmax(gain[:end]))
            b = a if gain[b] <= gain[a] + 1e-9 else b
            between[b] += out
            between[:, b] += into
            between[b, b] += own
            if b != a:
                moved += 1
                of[unit] = b
                after[:, a] -= bigrams[:, unit]
                after[:, b] += bigrams[:, unit]
                before[:, a] -= bigrams[unit]
                before[:, b] += bigrams[unit]
        if not moved:
            break
    return of


@dataclass(frozen=True)
class ClassModel:
    """What every task needs to score texts, and the table of less common words.

    ``rare``: (word, n, class) of all training words that are not in ``common``.
    ``endings``: class of unknown words by ending. ``chain[i, j]``: log10
    probability that class j follows class i. ``mass[c]``: log10 of the smoothed
    number of words in class c.
    """

    rare: DataFrame
    texts: int
    tokens: int
    words: int
    common: list[bytes]
    common_counts: np.ndarray
    common_classes: np.ndarray
    endings: np.ndarray
    chain: np.ndarray
    mass: np.ndarray


class Vocabulary:
    """Values of words: from a table for common ones, by ending for all others."""

    def __init__(self, common: list[bytes], values: np.ndarray, endings: np.ndarray):
        self.lookup = Lookup(zip(common, range(len(common))))
        self.values, self.endings = values, endings

    def read(self, text: bytes | None) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Words of a text, their numbers (negative unless common) and values."""
        words = (text or b"").lower().split()
        numbers = np.fromiter(map(self.lookup.__getitem__, words), np.int64, len(words))
        found, is_common = np.empty(len(words), np.int64), numbers >= 0
        found[is_common] = self.values[numbers[is_common]]
        found[~is_common] = self.endings[-1 - numbers[~is_common] - FREQUENT]
        return words, numbers, found


def _follower_counts(texts: DataFrame, common: list[bytes], values: np.ndarray, endings: np.ndarray, size: int) -> np.ndarray:
    """``[i, j]``: how often value j follows value i; the end of a text has the last value.

    At most ``size`` squared rows reach the driver, whatever the corpus.
    """

    def count(batches):
        vocabulary, table = Vocabulary(common, values, endings), np.zeros(size * size, np.int64)
        for batch in batches:
            for text in batch["bytes"]:
                path = np.concatenate([[size - 1], vocabulary.read(text.as_py())[2], [size - 1]])
                np.add.at(table, path[:-1] * size + path[1:], 1)
        seen = np.flatnonzero(table)
        yield pa.RecordBatch.from_pydict({"pair": seen, "n": table[seen]})

    seen = texts.select("bytes").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(size * size)
    table[seen["pair"].to_numpy()] = seen["n"].to_numpy()
    return table.reshape(size, size)


def _chain(between: np.ndarray) -> np.ndarray:
    """Log10 probabilities of each class after each, smoothed by how often classes occur."""
    often = between.sum(0) + SMOOTHING
    return np.log10((between + often / often.sum()) / (between.sum(1, keepdims=True) + 1))


def neighbour_gains(between: np.ndarray) -> np.ndarray:
    """Gain of putting a word into each class: row ``64 * a + b`` for a word between classes a and b."""
    chain = _chain(between)
    before = chain - np.log10(between.sum(0) + SMOOTHING)
    gains = (before[:, None] + chain.T[None]).reshape(-1, CLASSES)
    gains[:, -1] = -np.inf  # the class of the end of a text
    return gains


def likeliest_classes(starts: np.ndarray, code: np.ndarray, n: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """Class of each word that its neighbours make likeliest.

    The neighbours of word i are those from ``starts[i]`` on: ``code`` is their
    row in ``gains``, ``n`` how often they occur. Few neighbours are looked at
    together, however many there are.
    """
    best, ends, first = np.empty(len(starts), np.int32), np.append(starts[1:], len(code)), 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _NEIGHBOURS_HELD, "right")))
        held = slice(starts[first], ends[last - 1])
        gain = gains[code[held]]
        gain *= n[held, None]
        best[first:last] = np.add.reduceat(gain, starts[first:last] - starts[first]).argmax(1)
        first = last
    return best


def word_classes(texts: DataFrame, common: list[bytes], classes: np.ndarray, endings: np.ndarray, gains: np.ndarray) -> DataFrame:
    """(number, word, n, class) of every word that is not among the frequent ones.

    Each goes to the class that its neighbours in the whole corpus make
    likeliest. ``number`` is that of a common word, whose ``word`` is null.
    """

    def row_batch(numbers, words, code, n):
        return pa.RecordBatch.from_arrays([numbers, words, pa.array(code.astype(np.int32)), pa.array(n)], ["number", "word", "code", "n"])

    def neighbours(batches):
        vocabulary = Vocabulary(common, classes, endings)
        held: Counter = Counter()
        codes, waiting = [], 0

        def flush():
            nonlocal waiting
            keys, n = np.unique(np.concatenate([*codes, np.empty(0, np.int64)]), return_counts=True)
            codes.clear()
            waiting = 0
            yield row_batch(pa.array(keys // CLASSES**2), pa.nulls(len(keys), pa.binary()), keys % CLASSES**2, n)
            words = pa.array((word for word, _ in held), pa.binary(), size=len(held))
            code = np.fromiter((code for _, code in held), np.int64, len(held))
            n = np.fromiter(held.values(), np.int64, len(held))
            held.clear()
            yield row_batch(pa.nulls(len(words), pa.int64()), words, code, n)

        for batch in batches:
            for text in batch["bytes"]:
                words, numbers, found = vocabulary.read(text.as_py())
                path = np.concatenate([[CLASSES - 1], found, [CLASSES - 1]])
                between = path[:-2] * CLASSES + path[2:]
                middling, rare = numbers >= FREQUENT, np.flatnonzero(numbers < 0)
                codes.append(numbers[middling] * CLASSES**2 + between[middling])
                waiting += len(codes[-1])
                held.update(zip([words[i] for i in rare], between[rare].tolist()))
                if len(held) > _WORDS_HELD or waiting > 10 * _WORDS_HELD:
                    yield from flush()
        yield from flush()

    def choose(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            met = batch["met"]
            starts = met.offsets.to_numpy()[:-1] - met.offsets[0].as_py()
            code, n = (met.flatten().field(name).to_numpy() for name in ("code", "n"))
            best = likeliest_classes(starts, code, n, gains)
            yield pa.RecordBatch.from_arrays([batch["number"], batch["word"], batch["n"], pa.array(best)], ["number", "word", "n", "class"])

    found = texts.select("bytes").mapInArrow(neighbours, "number long, word binary, code int, n long")
    met = found.groupBy("number", "word", "code").agg(F.sum("n").alias("n")).groupBy("number", "word").agg(
        F.sum("n").alias("n"), F.collect_list(F.struct("code", "n")).alias("met")
    )
    return met.mapInArrow(choose, "number long, word binary, n long, class int")


def fit_classes(texts: DataFrame) -> ClassModel:
    """Model learned from all ``texts`` (bytes). An empty corpus gives a model that knows no word."""
    counts = stored(word_counts(texts))
    spread = sorted(counts.groupBy("n").agg(F.count("*").alias("words")).collect(), reverse=True)
    total = sum(r.n * r.words for r in spread)
    distinct, held, least = sum(r.words for r in spread), 0, None
    for r in spread:
        held += r.words
        if held > COMMON_WORDS:
            break
        least = r.n
    common = counts.filter(F.col("n") >= least if least else F.lit(False)).toArrow()
    common = sorted(zip(common["word"].to_pylist(), common["n"].to_pylist()), key=lambda x: (-x[1], x[0]))
    common, common_counts = [word for word, _ in common], np.array([n for _, n in common], np.int64)

    # Frequent words are units of their own; all others start out together with those of their ending.
    units = np.array([i if i < FREQUENT else ending_unit(word) for i, word in enumerate(common)], np.int64)
    bigrams = _follower_counts(texts, common, units, np.arange(FREQUENT, END), UNITS)
    unit_classes = exchange_classes(bigrams)
    member = np.eye(CLASSES)[unit_classes]
    classes, endings = unit_classes[units], unit_classes[FREQUENT:END]

    learned = stored(word_classes(texts, common, classes, endings, neighbour_gains(member.T @ bigrams @ member)))
    for r in learned.filter("number is not null").select("number", "class").toLocalIterator():
        classes[r.number] = r["class"]
    rare = learned.filter("number is null").select("word", "n", "class")
    between = _follower_counts(texts, common, classes, endings, CLASSES)
    # One unknown word per class is allowed for.
    mass = np.full(CLASSES, SMOOTHING)
    np.add.at(mass, classes, common_counts + SMOOTHING)
    for r in rare.groupBy("class").agg((F.sum("n") + F.count("*") * SMOOTHING).alias("mass")).collect():
        mass[r["class"]] += r.mass
    documents = int(bigrams[:, END].sum())
    return ClassModel(
        rare, documents, total + documents, distinct + (documents > 0), common, common_counts, classes, endings, _chain(between), np.log10(mass)
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """``docs`` with n_tokens, n_known, base_score and score.

    A token is a word or the end of a text. ``score`` is the log10 probability
    under the class model, ``base_score`` that under smoothed single-word
    frequencies. Null texts count as empty: one token, the end. Input columns
    of these names, and ``text``, are dropped.
    """
    own = ["n_tokens", "n_known", "base_score", "score"]
    kept = [c for c in docs.columns if c not in [*own, "text"]]
    common, common_classes, endings, chain, mass = model.common, model.common_classes, model.endings, model.chain, model.mass
    weight = np.log10(model.common_counts + SMOOTHING)

    def read(batches):
        vocabulary = Vocabulary(common, common_classes, endings)
        for batch in batches:
            # Few texts at a time, as their words take far more room than the texts.
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                known, sums, paths, places, rare, ends = [], [], [], [np.empty(0, np.int64)], [], [0]
                for text in part["bytes"]:
                    words, numbers, path = vocabulary.read(text.as_py())
                    is_common = numbers >= 0
                    known.append(int(is_common.sum()))
                    sums.append(float(weight[numbers[is_common]].sum()))
                    paths.append(path.astype(np.uint8).tobytes())
                    places.append(np.flatnonzero(~is_common))
                    rare += [words[i] for i in places[-1]]
                    ends.append(len(rare))
                place = pa.array(np.concatenate(places), pa.int32())
                found = pa.StructArray.from_arrays([place, pa.array(rare, pa.binary())], ["at", "word"])
                arrays = [pa.array(known, pa.int64()), pa.array(sums, pa.float64()), pa.array(paths, pa.binary()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)]
                yield pa.RecordBatch.from_arrays([part["row"], part["kept"], *arrays], ["row", "kept", "known", "words", "path", "rare"])

    def follow(batches):
        for batch in batches:
            scores = []
            for path, found in zip(batch["path"], batch["found"]):
                path = np.frombuffer(path.as_py(), np.uint8).astype(np.int64)
                if found.is_valid:
                    path[found.values.field("at").to_numpy()] = found.values.field("class").to_numpy()
                path = np.concatenate([[CLASSES - 1], path, [CLASSES - 1]])
                scores.append(float(chain[path[:-1], path[1:]].sum() - mass[path[1:-1]].sum()))
            yield pa.RecordBatch.from_arrays([*[batch[name] for name in figures], pa.array(scores, pa.float64())], [*figures, "chain"])

    # One pass over the texts; what it leaves carries every other column along.
    kept_row = F.struct(*kept).alias("kept") if kept else F.lit(0).alias("kept")
    source = docs.select(F.monotonically_increasing_id().alias("row"), kept_row, F.col("text").cast("binary").alias("bytes"))
    kept_type = source.schema["kept"].dataType.simpleString()
    read_rows = stored(source.mapInArrow(read, f"row long, kept {kept_type}, known long, words double, path binary, rare array<struct<at:int,word:binary>>"))
    rare = read_rows.select("row", F.inline("rare")).join(model.rare, "word")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + SMOOTHING)).alias("rare_words"), F.collect_list(F.struct("at", "class")).alias("found"))
    figures = ["kept", "tokens", "known", "words"]
    known = F.col("known") + F.when(F.col("found").isNull(), 0).otherwise(F.size("found"))
    unknown = (F.length("path") - known) * float(np.log10(SMOOTHING))
    rows = read_rows.drop("rare").join(rare, "row", "left").select(
        "kept",
        (F.length("path") + 1).cast("long").alias("tokens"),
        known.cast("long").alias("known"),
        (F.col("words") + F.coalesce("rare_words", F.lit(0.0)) + unknown).alias("words"),
        "path",
        "found",
    )
    end = float(np.log10(model.texts + SMOOTHING))
    base = float(np.log10(model.tokens + SMOOTHING * (model.words + 1)))
    return rows.mapInArrow(follow, f"kept {kept_type}, tokens long, known long, words double, chain double").select(
        *[F.col("kept")[name].alias(name) for name in kept],
        F.col("tokens").alias("n_tokens"),
        (F.col("known") + int(model.texts > 0)).alias("n_known"),
        (F.col("words") + end - F.col("tokens") * base).alias("base_score"),
        (F.col("words") + F.col("chain")).alias("score"),
    )


def text_scores(docs: DataFrame) -> DataFrame:
    """Scores of all documents under a model of the nine tenths that are not held out."""
    docs = docs.select("doc_id", held_out(F.col("doc_id"), 10).alias("held_out"), "text")
    model = fit_classes(docs.filter(~F.col("held_out")).select(F.col("text").cast("binary").alias("bytes")))
    return score_texts(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
