"""All stages in a row on a small corpus, and operators on executors that lack the package."""

import os
import subprocess
import sys
from pathlib import Path

import corpus_pipeline
from pyspark.sql import functions as F

from carepulse.llm import decontamination, jaccard, storage

ROOT = Path(__file__).resolve().parents[2]


def test_stages_keep_what_they_should(spark, small):
    docs = storage.read_table(spark, small, "documents")
    # Made-up additions: a passage of the benchmark, and a copy of a document under a new id.
    item = storage.read_table(spark, small, "benchmark").where("length(text) > 80").select("text").first().text
    long = docs.where("length(text) > 500").orderBy("doc_id").first()
    planted = spark.createDataFrame([(10**6, f"So it goes: {item}", *long[2:]), (10**6 + 1, *long[1:])], docs.schema)
    before = docs = docs.unionByName(planted)
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        after = storage.stored_result(lambda: stage(spark, docs, small))
        if name != "sharding":
            assert after.columns == before.columns and after.join(docs, ["doc_id", "text"], "left_anti").count() == 0
        kept[name], docs = {r.doc_id for r in after.select("doc_id").collect()}, after
    assert 10**6 in kept["near duplicates"] and 10**6 not in kept["benchmark decontamination"]
    assert not {long.doc_id, 10**6 + 1} <= kept["near duplicates"]
    assert len(kept["toxicity"]) > 0.9 * before.count() and kept["sharding"] == kept["source mixing"]
    assert docs.groupBy("shard").agg((F.max("slot") + 1 - F.count("*")).alias("gap")).where("gap <> 0").count() == 0
    unique = docs.dropDuplicates(["doc_id"])
    assert jaccard.one_of_each_group(unique).count() == unique.count()
    assert decontamination.contamination(unique, storage.read_table(spark, small, "benchmark")).where("contaminated").count() == 0


def test_finished_steps_leave_no_tables(spark):
    before = len(storage._written)
    found = storage.stored_result(lambda: storage.stored(storage.stored(spark.range(5)).where("id > 1")))
    assert found.count() == 3 and len(storage._written) == before + 1


def test_executors_need_no_copy_of_the_package(tmp_path):
    # Workers start in an empty folder, and only the driver's own path names the package.
    program = f"""
import sys; sys.path.insert(0, {str(ROOT)!r})
from carepulse.session import build_session
from carepulse.llm import language, toxicity
spark = build_session("local[2]", **{{"spark.sql.shuffle.partitions": "2", "spark.checkpoint.dir": {str(tmp_path / "shared")!r}}})
docs = spark.createDataFrame([(i, "the cat and the dog" if i % 2 else "der Hund und die Katze", "en" if i % 2 else "de", i) for i in range(40)], "doc_id long, text string, lang string, source long")
labels = docs.selectExpr("doc_id", "0 AS quality", "cast(doc_id % 2 as int) AS toxic")
print("rows", len(language.predicted_languages(docs).collect()), len(toxicity.toxicity_scores(docs, labels).collect()))
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", program], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert "rows 40 40" in done.stdout, done.stderr[-3000:]
