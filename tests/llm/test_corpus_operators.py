"""Operators over whole corpora, held against plain computations. All rows are made up."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepulse.llm import components, decontamination, embeddings, jaccard, lines, mixing, sharding

SCHEMA = "doc_id long, text string, source string, size string, slot string, matches string"


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts with exact and near copies, repeated and null ids, null and empty texts."""
    draw = random.Random(3)
    rows = []
    for i in range(120):
        words = [f"w{draw.randrange(400)}" for _ in range(draw.choice([1, 3, 5, 40, 200]))]
        rows.append((i, words))
        for copy in range(draw.choice([0, 0, 1, 4])):
            near = list(words)
            for _ in range(draw.randrange(6)):
                near[draw.randrange(len(near))] = "edit"
            rows.append((1000 + 10 * i + copy, near))
    rows = [(i, " ".join(w), f"s{(i or 0) % 4}", "x", "y", "z") for i, w in rows]
    rows += [rows[5], rows[5], (None, rows[9][1], None, "x", "y", "z"), (5000, None, None, "x", "y", "z"), (5001, "", "s1", "x", "y", "z")]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).persist()


def test_near_duplicates_match_all_pairs(docs):
    rows = docs.select("doc_id", "text").collect()
    sets = []
    for r in rows:
        words = (r.text or "").lower().split()
        n = min(5, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = group[a], group[b]
            group = [new if g == old else g for g in group]
    least = {}
    for r, g in zip(rows, group):
        if r.doc_id is not None:
            least[g] = min(least.get(g, r.doc_id), r.doc_id)
    wanted = sorted(((r.doc_id, len(s), least.get(g)) for r, s, g in zip(rows, sets, group)), key=str)
    assert sorted(map(tuple, jaccard.similar_documents(docs.select("doc_id", "text")).collect()), key=str) == wanted
    kept = jaccard.one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_shards_are_balanced_and_numbered(docs):
    found = sharding.shard_documents(docs, 4)
    assert found.count() == docs.count()
    size = sharding.text_size(F.col("text"))
    shards = found.groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("slots"), F.max("slot").alias("last"), F.sum(size).alias("bytes"))
    shards = shards.collect()
    assert all(r.n == r.slots == r.last + 1 for r in shards)
    sizes = [r.bytes for r in shards]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 2 * 1300
    assert sharding.shard_documents(docs.filter("false"), 4).count() == 0


def test_mix_meets_targets(docs):
    found = mixing.mix_sources(docs, mixing.word_count(F.col("text")))
    assert set(docs.columns) - {"size"} <= set(found.columns) and found.count() == docs.count()
    for r in found.groupBy("source").agg(F.sum(F.col("size") * F.col("repeats")).alias("taken"), F.first("target").alias("target"), F.max("repeats").alias("most")).collect():
        assert r.most <= 2 and abs(r.taken - r.target) <= max(5, 0.02 * r.target)
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixture(docs.filter("false")).count() == 0


def test_targets_and_budgets():
    assert mixing.fill_targets([10, 100, 100], [5, 2, 1], 315) == pytest.approx([20, 590 / 3, 295 / 3])
    lengths, counts = np.array([0, 7, 11, 400]), np.array([3, 5, 4, 2])
    for budget in range(60, 100):
        taken = mixing.fit_budget(lengths, counts, budget)
        reachable = max(7 * a + 11 * b for a in range(6) for b in range(5) if 7 * a + 11 * b <= budget)
        assert (taken <= counts).all() and (taken * lengths).sum() == reachable


def test_passages_of_items(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    items = spark.createDataFrame([(1, item), (2, "Short Item"), (3, None), (4, "")], "item_id long, text string")
    moved = item.replace("eight nine", "nine eight")
    rows = [(1, f"x {item.upper()} y"), (2, "a short, item here"), (3, "short of an item"), (4, None), (5, "z " + " ".join(moved.split()[:10])), (None, f"x {item.upper()} y")]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, matches string")
    found = {r.doc_id: r for r in decontamination.contamination(docs, items).collect()}
    assert [(found[i].n_words, found[i].n_hit, found[i].n_items) for i in (1, 2, 3, 4, 5, None)] == [
        (14, 12, 1), (4, 2, 1), (4, 0, 0), (0, 0, 0), (11, 0, 0), (14, 12, 1)
    ]
    assert found[5].n_near_items == 1
    assert sorted(r.doc_id for r in decontamination.remove_contaminated(docs, items).collect()) == [3, 4, 5]
    assert decontamination.contamination(docs, items.filter("false")).filter("contaminated").count() == 0


def test_items_that_share_an_id_or_have_none(spark):
    texts = [" ".join(f"{name}{i}" for i in range(12)) for name in ("red", "blue", "green", "grey")]
    items = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (2, texts[2]), (None, texts[3])]
    docs = spark.createDataFrame([(i, f"x {t} y") for i, t in enumerate(texts)] + [(4, "clean")], "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contamination(docs, items).collect()
    assert sorted((r.doc_id, r.n_hit, r.n_items) for r in found) == [(0, 12, 1), (1, 12, 1), (2, 12, 1), (3, 12, 1), (4, 0, 0)]
    assert [r.doc_id for r in decontamination.remove_contaminated(docs, items).collect()] == [4]


def test_repeated_lines(spark):
    passage = "\n".join(f"line {i}" for i in range(30))
    rows = [(1, f"top\n{passage}"), (2, f"other\nhead\n{passage}\nfoot"), (3, None), (4, ""), (5, "alone\n\nhere")]
    docs = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, n_lines long")
    found = {r.doc_id: r for r in lines.remove_repeated_lines(docs).collect()}
    assert [found[i].text for i in (1, 3, 4, 5)] == [rows[0][1], None, "", "alone\n\nhere"]
    assert found[2].n_removed_lines > 15 and found[2].n_lines == 33
    assert found[2].text.startswith("other\nhead") and found[2].text.endswith("foot")


def test_short_and_long_passages_go_whole(spark):
    # Every passage stands between lines that no other document has.
    rows, wanted = [], []
    for n in range(2, 12):
        passage = [f"passage {n} line {i}" for i in range(n)]
        passage.insert(1, "")
        for copy in range(3):
            own = [f"own {n} {copy} {i}" for i in range(4)]
            rows.append((10 * n + copy, "\n".join(own[:2] + passage + own[2:])))
            wanted.append((10 * n + copy, "\n".join(own) if copy else rows[-1][1], (n + 1) * (copy > 0), int(copy > 0)))
    # One common line, also before a blank one, is no passage; a run keeps its first two lines.
    single = [(200, "a1\ncommon\n\na2"), (201, "b1\ncommon\n\nb2"), (202, "x\nx\nx"), (203, "y\ny\ny\ny")]
    wanted += [(*r, 0, 0) for r in single[:3]] + [(203, "y\ny", 2, 1)]
    found = lines.remove_repeated_lines(spark.createDataFrame(rows + single, "doc_id long, text string"))
    assert sorted((r.doc_id, r.text, r.n_removed_lines, r.n_removed_chunks) for r in found.collect()) == wanted


def test_no_passage_disappears(spark):
    rows = [(2, "B\nC"), (3, "Z\nA"), (5, "Z\nA\nB\nC"), (7, "x\nA\nB\ny")]
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {2: "B\nC", 3: "Z\nA", 5: "A\nB", 7: "x\ny"}

    draw = random.Random(6)
    rows = [(i, "\n".join(draw.choice("abcdefghij") for _ in range(draw.randrange(12)))) for i in range(60)]

    def pairs(texts):
        return Counter(pair for text in texts for pair in zip(text.split("\n"), text.split("\n")[1:]))

    before = pairs(text for _, text in rows)
    kept = pairs(r.text for r in lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert {pair for pair, n in before.items() if n > 1} <= set(kept) and kept.total() < 0.8 * before.total()


def test_near_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(4)
    base = draw.standard_normal((60, 16))
    vectors = np.concatenate([base, base[:30] + 0.25 * draw.standard_normal((30, 16)), base[:5], 3 * base[:5]]).astype(np.float32)
    odd = [(500, None), (501, []), (502, [0.0] * 16), (503, [float("nan")] * 16), (504, [None] * 16), (505, [float("inf")] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    found = {r.vec_id: r for r in embeddings.near_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    assert [found[i].n_links for i in range(len(vectors))] == links.tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i, _ in odd)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 180)] + [(500, i) for i in range(501, 560)] + [(7, 7), (None, 3)]
    found = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 100 for i in range(100, 181)} | {i: 500 for i in range(500, 560)}
