"""Combinations of filters from the index against counting people in the visits."""

from __future__ import annotations

from pyspark.sql import functions as F

from carepulse import jobs
from carepulse.operators import people_index
from carepulse.sources.store import materialize

FILTERS = {
    "service_category": ["Respiratory", "General Consultation"],
    "population_group": ["Student"],
    "priority": ["Urgent", "Routine", "High", "Medium", "Low"],
}


def _met(visits, field, values):
    return {r.student_id for r in visits if r[field] in values}


def test_filters_of_three_fields_equal_a_count_over_visits(spark, odd):
    m = jobs._model(spark, odd)
    attributes = m.members.select("student_id", *people_index.MEMBER_FIELDS)
    visits = m.cleaned.join(attributes, "student_id").select("student_id", *people_index.VISIT_FIELDS, *people_index.MEMBER_FIELDS).collect()
    among = set.intersection(*[_met(visits, field, values) for field, values in FILTERS.items()])
    assert among
    got = {tuple(r)[:4]: r.people for r in jobs.people_filter_index(spark, odd, FILTERS).collect()}
    months = sorted({r.year_month for r in visits})
    for month in months[:3]:
        for service in {r.service_category for r in visits}:
            both = among & _met(visits, "year_month", [month]) & _met(visits, "service_category", [service])
            assert got.get(("service_category", service, "year_month", month), 0) == len(both)
    assert got["population_group", "Student", "population_group", "Student"] == len(among)


def test_people_in_many_blocks(spark, scratch_dir):
    # Numbers leave gaps and run over several bitmaps; 7 meets nobody else's value.
    met = [F.struct(F.lit("hostel").alias("field"), (F.col("id") % n).cast("string").alias("value")) for n in (2, 3)]
    people = spark.range(0, 100_000, 1, 3).select((F.col("id") * 3).alias("number"), F.array_distinct(F.array(*met)).alias("conditions"))
    index = materialize(people_index.condition_bitmaps(people), f"{scratch_dir}/index")
    got = {(r.value_1, r.value_2): r.people for r in people_index.people_by_condition_pair(index).collect()}
    expected = {}
    for i in range(100_000):
        values = sorted({str(i % 2), str(i % 3)})
        for a in values:
            for b in values:
                if a <= b:
                    expected[a, b] = expected.get((a, b), 0) + 1
    assert got == expected
    assert people_index.count_people(index, {"hostel": ["2", "1"]}) == sum(i % 2 == 1 or i % 3 > 0 for i in range(100_000))
    assert people_index.count_people(index, {"hostel": ["2"], "priority": ["Low"]}) == 0
    assert people_index.people_by_condition_pair(index.where("false")).count() == 0
