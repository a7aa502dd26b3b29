"""Quality audits against brute-force pandas versions on the test tables."""

from __future__ import annotations

import pandas as pd
from tests.support import normalise

from carepulse import jobs


def test_duplicate_report_matches_brute_force(spark, odd):
    raw = pd.read_parquet(f"{odd}/visit_records.parquet")
    key = raw["visit_id"].fillna("\x00null")
    counts = key.map(key.value_counts())
    listed = raw[counts > 1].copy()
    listed["k"] = key[counts > 1]
    listed["copies"] = counts[counts > 1]
    listed["copy_rank"] = listed.groupby("k")["line_no"].rank(method="first").astype(int)
    content = [c for c in raw.columns if c not in ("recorded_at", "line_no")]
    same = listed.groupby("k")[content].apply(lambda g: len(g.astype(str).drop_duplicates()) == 1)
    listed["same_content"] = listed["k"].map(same)
    expected = [
        (int(r.line_no), None if pd.isna(r.visit_id) else r.visit_id, int(r.copies), int(r.copy_rank), bool(r.same_content))
        for r in listed.itertuples()
    ]
    got = jobs.duplicate_visit_report(spark, odd).collect()
    assert normalise(got) == normalise(expected)


def test_rule_report_on_cleaned_rows_passes_rules_one_to_nine(spark, odd):
    report = jobs.quality_before_after(spark, odd)
    cleaned = {r["rule_id"]: r["failed_rows"] for r in report.where("stage = 'cleaned'").collect()}
    assert all(cleaned[f"RULE {i}"] == 0 for i in [1, 2, 3, 4, 6, 7, 8, 9])
    raw = {r["rule_id"]: r for r in report.where("stage = 'raw'").collect()}
    assert raw["RULE 5"]["failed_rows"] == jobs.duplicate_visit_report(spark, odd).count()


def test_reference_checks(spark, odd):
    rows = {(r["stage"], r["relation"]): (r["orphan_rows"], r["orphan_values"]) for r in jobs.foreign_key_check(spark, odd).collect()}
    assert rows[("cleaned", "student_id->members")] == (0, 0)
    assert rows[("cleaned", "service_category->service_catalog")] == (0, 0)
    raw = pd.read_parquet(f"{odd}/visit_records.parquet")
    members = set(pd.read_parquet(f"{odd}/members.parquet")["student_id"])
    orphans = raw["student_id"].dropna()
    orphans = orphans[~orphans.isin(members)]
    assert rows[("raw", "student_id->members")] == (len(orphans), orphans.nunique())


def test_reconcile_is_balanced(spark, odd):
    row = jobs.reconcile_counts(spark, odd).first()
    assert row["balanced"] and row["raw_rows"] == 50150


def test_running_position_handles_a_hot_group_across_partitionings(spark):
    import datetime as dt

    from carepulse.operators.capacity import running_position

    # Made-up rows: one group holds most rows, dates repeat, one id is NULL.
    rows = [("m1", "hot", dt.date(2024, 1, 1 + i % 5), f"V{i:05d}") for i in range(600)]
    rows += [("m1", "cold", dt.date(2024, 1, 2), f"C{i}") for i in range(7)]
    rows += [("m1", "hot", dt.date(2024, 1, 3), None)]
    df = spark.createDataFrame(rows, "ym string, cat string, d date, v string")
    pdf = pd.DataFrame(rows, columns=["ym", "cat", "d", "v"])
    pdf["key"] = pdf["v"].fillna("")
    pdf = pdf.sort_values(["ym", "cat", "d", "key"], kind="stable")
    pdf["pos"] = pdf.groupby(["ym", "cat"]).cumcount() + 1
    expected = {(c, v): p for c, v, p in zip(pdf["cat"], pdf["v"], pdf["pos"])}
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ["1", "7", "23"]:
            spark.conf.set("spark.sql.shuffle.partitions", n)
            got = running_position(df, ["ym", "cat"], ["d", "v"]).collect()
            assert {(r["cat"], r["v"]): r["running_count"] for r in got} == expected, n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
