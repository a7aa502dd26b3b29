"""Report frames and single histories against figures worked out apart from them."""

from __future__ import annotations

import duckdb
import pyarrow.parquet as pq
import pytest
from pathlib import Path

from tests.support import duckdb_over, normalise

from carepulse import config, jobs
from carepulse.operators import kpis
from carepulse.operators.model_sql import over_model
from carepulse.plans import history


@pytest.fixture(scope="module")
def odd_tables(odd) -> duckdb.DuckDBPyConnection:
    con = duckdb_over(odd)
    for name in ("clean_visits", "capacity_utilization"):
        con.execute(f"CREATE TABLE saved_{name} AS {over_model(f'SELECT * FROM {name}')}")
    return con


def _order(row: dict) -> tuple:
    return row["priority"] is None, row["priority"] or "", -int(row["year_month"].replace("-", "")), row["service_category"]


def test_actions_come_by_priority_and_month(spark, odd, odd_tables):
    cursor = odd_tables.execute(kpis.ACTION_REQUIRED_SQL)
    names = [d[0] for d in cursor.description]
    rows = sorted((dict(zip(names, r)) for r in cursor.fetchall()), key=_order)
    found = [r.asDict() for r in jobs.actions_top(spark, odd).orderBy("position").collect()]
    assert found == [{"position": i, **r} for i, r in enumerate(rows[:12], 1)]


def test_nulls_are_counted_in_every_column(spark, odd, odd_tables):
    found = {(r.table_name, r.column_name): (r.null_count, r.passed) for r in jobs.not_null_check(spark, odd).collect()}
    sources = {"members": "members", "care_staff": "care_staff", "service_catalog": "service_catalog", "access_grid": "access_grid",
               "visits": "saved_clean_visits", "capacity_utilization": "saved_capacity_utilization"}
    wanted = {}
    for table, source in sources.items():
        for column, *_ in odd_tables.execute(f"DESCRIBE {source}").fetchall():
            nulls = odd_tables.execute(f"SELECT count(*) FROM {source} WHERE {column} IS NULL").fetchone()[0]
            wanted[table, column] = (nulls, nulls == 0)
    assert found == wanted and any(n for n, _ in found.values())


def test_headline_kpis_as_rows(spark, odd, odd_tables):
    cursor = odd_tables.execute(kpis.KPI_SUMMARY_SQL)
    summary = dict(zip([d[0] for d in cursor.description], cursor.fetchone()))
    rows = jobs.kpi_long_form(spark, odd).collect()
    assert [r.position for r in rows] == list(range(1, 16))
    assert [(r.metric, r.value) for r in rows] == [(label, float(summary[column])) for column, label in config.KPI_METRICS]


def test_report_states_the_months_figures(spark, odd, odd_tables):
    period = "2024-11"
    facts = {(r.section, r.label): r.value for r in jobs.management_report(spark, odd, period).collect()}
    visits, people, wait = odd_tables.execute(
        f"SELECT count(*), count(DISTINCT student_id), avg(wait_time_minutes) FROM saved_clean_visits WHERE year_month = '{period}'"
    ).fetchone()
    assert (facts["snapshot", "Visits"], facts["snapshot", "Unique students"]) == (str(visits), str(people))
    assert abs(float(facts["snapshot", "Average wait time"]) - wait) <= 0.051
    services = odd_tables.execute(
        f"SELECT service_category, count(visit_id) FROM saved_clean_visits WHERE year_month = '{period}' GROUP BY ALL"
    ).fetchall()
    assert {label: int(v.split()[0]) for (s, label), v in facts.items() if s == "service_summary"} == dict(services)
    pressure = odd_tables.execute(
        f"SELECT service_category, capacity_utilization_pct FROM saved_capacity_utilization WHERE year_month = '{period}'"
    ).fetchall()
    stated = {label: float(v.rstrip("%")) for (s, label), v in facts.items() if s == "capacity_top"}
    assert stated == dict(pressure) and len([s for s, _ in facts if s == "actions"]) == 12


def test_answers_name_the_leaders(spark, odd, odd_tables):
    answers = {r.question_no: r.answer for r in jobs.business_answers(spark, odd).collect()}
    assert sorted(answers) == list(range(1, 11))

    def first(sql: str) -> tuple:
        return odd_tables.execute(sql).fetchone()

    month, n = first("SELECT year_month, count(*) n FROM saved_clean_visits GROUP BY 1 ORDER BY n DESC, 1 LIMIT 1")
    assert month in answers[1] and f"{n:,}" in answers[1]
    service, n = first("SELECT service_category, count(*) n FROM saved_clean_visits GROUP BY 1 ORDER BY n DESC, 1 LIMIT 1")
    assert service in answers[2] and f"{n:,}" in answers[2]
    slowest, _ = first(
        "SELECT service_category, avg(wait_time_minutes) w FROM saved_clean_visits GROUP BY 1 HAVING count(*) >= 100 ORDER BY w DESC LIMIT 1"
    )
    assert slowest in answers[5]
    hostel, _ = first(
        "SELECT hostel, count(*) n FROM saved_clean_visits JOIN members USING (student_id) WHERE hostel IS NOT NULL GROUP BY 1 ORDER BY n DESC, 1 LIMIT 1"
    )
    assert hostel in answers[4]


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_kpis_do_not_depend_on_the_order_of_rows(spark, odd, odd_tables, parts):
    model = jobs._model(spark, odd)
    cleaned, capacity = (df.repartition(parts) for df in (model.cleaned, model.capacity))
    assert normalise(kpis.monthly_kpis(cleaned, capacity).collect()) == normalise(odd_tables.execute(kpis.MONTHLY_KPIS_SQL).fetchall())


def test_a_history_skips_the_visits_of_others(spark, medium, scratch_dir):
    model = jobs._model(spark, medium)
    history.write_histories(model.cleaned, scratch_dir, row_group_bytes=64 << 10)
    groups = []
    for file in Path(scratch_dir).glob("*.parquet"):
        meta = pq.ParquetFile(file).metadata
        groups += [(g.num_rows, g.column(0).statistics.min, g.column(0).statistics.max) for g in map(meta.row_group, range(meta.num_row_groups))]
    total = sum(n for n, _, _ in groups)
    someone = model.members.where("student_id <> 'STU00000000'").orderBy("student_id").collect()[2000].student_id
    assert sum(n for n, low, high in groups if low <= someone <= high) < total / 10
    walk_in = [n for n, low, high in groups if low <= "STU00000000" <= high]
    assert len(walk_in) > 1 and sum(walk_in) < total / 4
    for student_id in (someone, "STU00000000", "nobody"):
        found = history.visit_history(spark, scratch_dir, student_id)
        wanted = model.cleaned.where(model.cleaned.student_id == student_id).select(*found.columns)
        assert normalise(found.collect()) == normalise(wanted.collect())
    assert "EqualTo(student_id" in found._jdf.queryExecution().toString()


def test_history_of_the_most_frequent_visitor(spark, odd, odd_tables):
    found = jobs.member_visit_history(spark, odd).collect()
    (most,) = odd_tables.execute("SELECT count(*) n FROM saved_clean_visits GROUP BY student_id ORDER BY n DESC LIMIT 1").fetchone()
    assert len(found) == most and [r.visit_date for r in found] == sorted((r.visit_date for r in found), reverse=True)
