"""Suggestions for unknown service labels against a comparison of every label with every name."""

from __future__ import annotations

import pytest

from carepulse import config, jobs
from carepulse.operators import labels


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def compared(visits: list[str | None], categories: list[str], most: int = 2) -> list[tuple]:
    names = [(c, c) for c in categories] + [(a, c) for a, c in config.CATEGORY_ALIASES.items() if c in categories]
    found = []
    for label in {v for v in visits if v is not None} - set(categories) - set(config.CATEGORY_ALIASES):
        near = [(edits(label.strip().lower(), name.lower()), category) for name, category in names]
        distance, category = min(near, default=(most + 1, None))
        found.append((label, visits.count(label), *((category, distance) if distance <= most else (None, None))))
    return sorted(found)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_equals_comparing_all_names(spark, request, which):
    folder = request.getfixturevalue(which)
    model = jobs._model(spark, folder)
    visits = [r[0] for r in model.raw_visits.select("service_category").collect()]
    categories = [r.service_category for r in model.services.collect()]
    found = jobs.service_label_suggestions(spark, folder)
    assert found.columns == ["label", "visits", "suggested_category", "distance"]
    assert sorted(map(tuple, found.collect())) == compared(visits, categories)


def test_made_up_labels(spark):
    categories = ["Skin", "Skim", "Éar Care", "Respiratory"]
    visits = ["Skin", "skiN ", "\tSKIP", "Resp", "rsp", "", " ", "ear care", "Éar Caress", "kkin", "resp iratori", None, "sk", "x" * 500]
    raw = spark.createDataFrame([(v,) for v in visits * 2], "service_category string")
    services = spark.createDataFrame([(c,) for c in [*categories, "Skin"]], "service_category string")
    found = sorted(map(tuple, labels.service_label_suggestions(raw, services).collect()))
    assert found == compared(visits * 2, categories)
    assert {r[0]: r[2] for r in found}["\tSKIP"] == "Skim"  # equally near to Skin
    assert labels.service_label_suggestions(raw, services.where("false")).where("distance is not null").count() == 0
