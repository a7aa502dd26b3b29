"""Operators on single texts: secrets, language, toxicity, probabilities. All rows are made up."""

import math
import random
import re
import string
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from carepulse.llm import classngrams, language, secrets, toxicity

SCHEMA = "doc_id long, text string, lang string, secrets string, score string"
ODD = [(1, None, "aa", "x", "y"), (1, "", None, "x", "y"), (None, "same text", "aa", "x", "y"), (None, "same text", "aa", "x", "y"), (2, "!! 12", "bb", "x", "y")]


def test_secret_places(spark):
    # Invented credentials.
    key = "AKIA" + "Q7" * 8
    token = "k3Jx9QpLz0VbT7wRmY2c"
    text = f"é password = 'hunter22' {key} token=abc {'ab12' * 7} {token} abcdefghijklmnopqrstuvwx"
    docs = spark.createDataFrame([(7, text, None, None, None), *ODD], SCHEMA)
    found = {r.doc_id: r.secrets for r in secrets.find_secrets(docs).filter("text like 'é%'").collect()}[7]
    assert [(s.kind, s.value) for s in found] == [
        ("assign", "password = 'hunter22"), ("access", key), ("hex", "ab12" * 7), ("entropy", token)
    ]
    assert all(text[s.start : s.end] == s.value for s in found)
    summary = secrets.secret_summary(docs)
    assert summary.count() == 6
    empty = summary.filter("doc_id = 1").collect()
    assert {(r.n_assign, r.n_hex, r.spans) for r in empty} == {(0, 0, "")}


def test_random_keys_of_small_alphabets(spark):
    # Invented keys.
    draw = random.Random(5)
    upper, lower, digits = string.ascii_uppercase, string.ascii_lowercase, string.digits
    for symbols in (upper + digits, lower + digits, upper + "234567", upper + lower + digits):
        for length in (20, 32):
            keys = ["".join(draw.choices(symbols, k=length)) for _ in range(200)]
            docs = spark.createDataFrame([(f"see {k} there",) for k in keys], "text string")
            assert secrets.find_secrets(docs).filter("size(secrets) > 0").count() >= 190
    names = "spark_sql_files_maxPartitionBytes2 getElementsByClassName4 internationalization2024"
    assert secrets.find_secrets(spark.createDataFrame([(names,)], "text string")).first().secrets == []


def test_random_keys_beside_public_strings(spark):
    # Invented keys; the last one has letters only.
    keys = ["k3Jx9QpLz0VbT7wRmY2c", "zq7Xv2Kp9Wm4Jt8Rb5Ng", "QxZvKjWpGfTbYhMqRkXdLzJw"]
    texts = [f"hooks/example/{keys[0]}", f"placeholder_{keys[1]}", f"a {keys[2]} b", "org/apache/hadoop/mapreduce/lib/input", "Donaudampfschifffahrtsgesellschaft"]
    found = secrets.find_secrets(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)).collect()
    values = {r.text: [s.value for s in r.secrets] for r in found}
    assert all(len(values[t]) == 1 and k in values[t][0] for t, k in zip(texts, keys))
    assert values[texts[3]] == values[texts[4]] == []


def test_entropy_windows_match_a_plain_computation():
    string = "aaaaaaaaaaaaaaaaaaaaaaaaab3Xk9QpLz0VbT7wRmY2cJhNaaaaaaaaaaaaaaaaaaaaaaaaaaaa"

    def entropy(s):
        return -sum(n / len(s) * math.log2(n / len(s)) for n in Counter(s).values())

    wanted = {i for a in range(len(string) - 19) if entropy(string[a : a + 20]) >= 3.9 for i in range(a, a + 20)}
    found = {i for a, b in secrets.random_windows(string, 3.9) for i in range(a, b)}
    assert found == wanted and wanted


def test_language_of_held_out_texts(spark):
    north, south = "blik smork trask wolk ", "aleo mirua soleia vaneo "
    rows = [(i, (north if i % 2 else south) * (1 + i % 3), "nn" if i % 2 else "ss", None, None) for i in range(60)]
    docs = spark.createDataFrame(rows + ODD, SCHEMA)
    found = language.predicted_languages(docs).collect()
    assert len(found) == 65
    assert all(r.lang_pred == ("nn" if r.doc_id % 2 else "ss") for r in found if r.held_out and r.doc_id > 2)
    assert all(0 <= r.score <= 1 for r in found)
    assert Counter(r.lang_pred for r in found)["und"] == 3
    none = language.predicted_languages(docs.filter("false"))
    assert none.collect() == []


def test_disguised_insults(spark):
    # "grobnik" is an invented insult; the other words are harmless filler.
    plain = ["the garden is green", "we walk along the river", "tea and bread for all", "old maps of the coast"]
    rows = [(i, plain[i % 4] + (" grobnik" if i % 5 == 0 else "") + f" w{i}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    tries = ["you gr0bn1k", "grooobnik!", "g r o b n i k", "g.r.o.b.n.i.k", "the garden", "", None, "x" * 5000]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(tries)], "doc_id long, text string")
    from pyspark.sql import functions as F

    scores = dict(frame.select("doc_id", toxicity.toxicity(F.col("text"), model)["score"]).collect())
    assert [scores[i] >= 0.5 for i in range(8)] == [True] * 4 + [False] * 4
    assert toxicity.remove_toxic(docs, labels).count() == 240
    assert toxicity.toxicity_scores(docs.filter("false"), labels).count() == 0
    assert {r.predicted for r in toxicity.toxicity_scores(docs, labels.filter("false")).collect()} == {0}


def test_disguises_at_edges_and_doubled_letters(spark):
    # "idrobnik" is an invented insult; the other words are harmless filler.
    plain = ["the garden is green", "we walk along the river", "tea and bread for all", "old maps of the coast"]
    rows = [(i, plain[i % 4] + (" idrobnik" if i % 5 == 0 else "") + f" w{i}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, docs.selectExpr("doc_id", "cast(doc_id % 5 = 0 as int) AS toxic"))
    bad = [
        "you !drobnik", "|drobnik.", "idroobnik", "iddroobbnik!", "(idrobnik)", "i d r o b n i k", "so\ni d r o b n i k.", "i  d\tr o  b n i k\nyes",
        'an "i d r o b n i k", they say', "!dr0bn|k",
    ]
    clean = ["the garden!", "(tea) + bread", "a b c d e", "look! |river|", "wood and grass", "1 2 3 4 5 6"]
    frame = spark.createDataFrame(list(enumerate(bad + clean)), "doc_id long, text string")
    scores = dict(frame.select("doc_id", toxicity.toxicity(frame.text, model)["score"]).collect())
    assert [scores[i] >= 0.5 for i in range(len(bad + clean))] == [True] * len(bad) + [False] * len(clean)


def test_token_counts_and_base_score(spark):
    rows = [(i, "the cat Sat on the mat" if i % 2 else "un chat É noir dort") for i in range(40)]
    rows += [(None, None), (41, ""), (41, "unseen words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = classngrams.text_scores(docs).collect()
    assert len(found) == len(rows)
    held = {r.doc_id: r.held_out for r in found}
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or "")
    lower = lambda t: "".join(c.lower() if c < "\x80" else c for c in t or "")
    counts = Counter(w for i, t in rows if not held[i] for w in [*words(lower(t)), None])
    total, size = sum(counts.values()), len(counts)
    assert {r.train_tokens for r in found} == {total}
    wanted = sorted(
        sum(math.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (size + 1))) for w in [*words(lower(t)), None]) for _, t in rows
    )
    assert sorted(r.base_score for r in found) == pytest.approx(wanted)
    assert sum(r.score for r in found) > sum(r.base_score for r in found)
    assert classngrams.text_scores(docs.filter("false")).count() == 0


def test_an_exchange_sweep_equals_trying_every_class():
    draw = np.random.default_rng(3)
    bigrams = draw.poisson(draw.gamma(0.4, 4, (14, 14))).astype(float)

    def likelihood(of):
        between = np.zeros((4, 4))
        np.add.at(between, (of[:, None], of[None, :]), bigrams)
        h = lambda x: (x * np.log(np.maximum(x, 1))).sum()
        return h(between) - h(between.sum(0)) - h(between.sum(1))

    of = classngrams.exchange_classes(bigrams, classes=4, sweeps=0)
    for unit in range(13):
        tried = [likelihood(np.where(np.arange(14) == unit, c, of)) for c in range(3)]
        if max(tried) > tried[of[unit]] + 1e-9:
            of[unit] = int(np.argmax(tried))
    assert classngrams.exchange_classes(bigrams, classes=4, sweeps=1).tolist() == of.tolist()


def test_every_word_joins_the_class_of_its_neighbours(spark):
    draw = np.random.default_rng(8)
    common = [b"frequent%d" % i for i in range(classngrams.FREQUENT)] + [b"common%d" % i for i in range(5)]
    classes, endings = draw.integers(0, 63, len(common)), draw.integers(0, 63, classngrams.ENDINGS)
    between = draw.gamma(0.3, 40, (classngrams.CLASSES, classngrams.CLASSES))
    gains = classngrams.neighbour_gains(between)
    words = [w.decode() for w in common[:40] + common[-5:]] + [f"seldom{i}" for i in range(20)]
    rows = [" ".join(draw.choice(words, n)) for n in (0, 1, 2, 60, 300)] + [None]

    class_of = lambda w: int(classes[common.index(w)]) if w in common else int(endings[classngrams.ending_unit(w) - classngrams.FREQUENT])
    wanted, seen = {}, Counter()
    for text in rows:
        text = (text or "").encode().split()
        path = [classngrams.CLASSES - 1, *map(class_of, text), classngrams.CLASSES - 1]
        for i, word in enumerate(text):
            if word not in common[: classngrams.FREQUENT]:
                seen[word] += 1
                wanted[word] = wanted.get(word, 0) + gains[classngrams.CLASSES * path[i] + path[i + 2]]
    docs = spark.createDataFrame([(None if t is None else bytearray(t.encode()),) for t in rows], "bytes binary")
    found = classngrams.word_classes(docs, common, classes, endings, gains).collect()
    got = {common[r.number] if r.word is None else bytes(r.word): (r.n, r["class"]) for r in found}
    assert got == {word: (seen[word], int(np.argmax(gain))) for word, gain in wanted.items()}


def test_choosing_classes_takes_little_memory_however_many_neighbours():
    draw = np.random.default_rng(4)
    gains = draw.normal(size=(classngrams.CLASSES**2, classngrams.CLASSES))
    sizes = draw.integers(1, 200, 4000)
    starts, code = np.append(0, np.cumsum(sizes)[:-1]), draw.integers(0, len(gains), sizes.sum())
    n = draw.integers(1, 50, len(code))
    tracemalloc.start()
    best = classngrams.likeliest_classes(starts, code, n, gains)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40e6
    for i in range(0, 4000, 37):
        own = slice(starts[i], starts[i] + sizes[i])
        assert best[i] == np.argmax(n[own] @ gains[code[own]])


def test_word_probabilities_of_a_class_add_up_to_one(spark, monkeypatch):
    # Few common words, so that most counts and classes come from the table.
    monkeypatch.setattr(classngrams, "COMMON_WORDS", 30)
    draw = np.random.default_rng(2)
    texts = [" ".join(f"w{int(n)}" for n in draw.geometric(0.02, 80)) for _ in range(30)]
    model = classngrams.fit_classes(spark.createDataFrame([(bytearray(t.encode()),) for t in texts], "bytes binary"))
    counts = Counter(w for t in texts for w in t.split())
    rare = model.rare.collect()
    assert len(model.common) <= 30 and {bytes(r.word).decode(): r.n for r in rare} == {w: n for w, n in counts.items() if w.encode() not in model.common}
    share = np.zeros(classngrams.CLASSES)
    for n, c in [*zip(model.common_counts, model.common_classes), *[(r.n, r["class"]) for r in rare]]:
        share[c] += (n + 0.1) / 10 ** model.mass[c]
    assert share + 0.1 / 10**model.mass == pytest.approx(1)
    assert (10**model.chain).sum(1) == pytest.approx(1)


def test_weak_signs_count_less_in_clean_texts():
    # Toxic texts have three weak signs, clean ones a single one by chance.
    rows = [toxicity.features([0.9] * 3, 50)] * 40 + [toxicity.features([0.9], 900)] * 60
    weights = toxicity.fit_weights(np.array(rows), np.array([1] * 40 + [0] * 60))
    odds = np.array([rows[0], rows[-1]]) @ weights
    assert odds[0] > 0 > odds[1]
    assert toxicity.fit_weights(np.zeros((0, 3)), np.zeros(0)) == toxicity.PLAIN_SUM
