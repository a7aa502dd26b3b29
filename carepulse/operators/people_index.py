"""Exact numbers of people for any combination of filters, from an index of who meets what.

The index holds one bitmap per condition (a field and one of its values) and
block of people. Combinations are answered by combining bitmaps, so the visits
are read once, when the index is built.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.operators.model_sql import over_model

VISIT_FIELDS = ["year_month", "service_category", "symptom_category", "priority", "outcome"]
MEMBER_FIELDS = ["population_group", "department", "hostel", "student_segment"]
PAIR = ["field_1", "value_1", "field_2", "value_2"]
# Bytes of each bitmap that are unpacked at a time.
_SLICE = 512


def visitor_conditions(cleaned: DataFrame, members: DataFrame) -> DataFrame:
    """(student_id, conditions): what each person with visits meets; null is no value.

    Each task first reduces a person's visits to their distinct values, so the
    shared walk-in account is no larger than other rows when people meet.
    """
    met = cleaned.groupBy("student_id").agg(*[F.collect_set(name).alias(name) for name in VISIT_FIELDS])
    attributes = members.select("student_id", *[F.array_compact(F.array(name)).alias(name) for name in MEMBER_FIELDS])
    conditions = [
        F.transform(name, lambda value: F.struct(F.lit(name).alias("field"), value.alias("value")))
        for name in VISIT_FIELDS + MEMBER_FIELDS
    ]
    return met.join(attributes, "student_id").select("student_id", F.flatten(F.array(*conditions)).alias("conditions"))


def condition_bitmaps(people: DataFrame) -> DataFrame:
    """(field, value, block, people) from people with a fixed ``number`` and their ``conditions``."""
    return (
        people.select("number", F.inline("conditions"))
        .groupBy("field", "value", F.bitmap_bucket_number("number").alias("block"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("people"))
    )


def people_meeting(index: DataFrame, within: dict[str, list[str]]) -> DataFrame:
    """(block, among): people who meet, for every field in ``within``, one of its listed values."""
    listed = reduce(
        lambda a, b: a | b,
        [(F.col("field") == field) & F.col("value").isin(list(values)) for field, values in within.items()],
    )
    either = index.where(listed).groupBy("block", "field").agg(F.bitmap_or_agg("people").alias("people"))
    every = either.groupBy("block").agg(F.bitmap_and_agg("people").alias("among"), F.count(F.lit(1)).alias("fields"))
    return every.where(F.col("fields") == len(within)).select("block", "among")


def count_people(index: DataFrame, within: dict[str, list[str]]) -> int:
    """Exact number of people who meet, for every field, one of its listed values."""
    total = people_meeting(index, within).agg(F.sum(F.bitmap_count("among")))
    return total.first()[0] or 0


def people_by_condition_pair(index: DataFrame, within: dict[str, list[str]] | None = None) -> DataFrame:
    """People who meet both conditions, for every pair that somebody meets.

    A condition paired with itself counts everyone who meets it. With
    ``within``, only people who also meet those filters count.
    """

    def count_pairs(block: pd.DataFrame) -> pd.DataFrame:
        # Python orders text by code point.
        block = block.sort_values(["field", "value"], ignore_index=True)
        bits = np.frombuffer(b"".join(block["people"]), np.uint8).reshape(len(block), -1)
        if "among" in block:
            bits = bits & np.frombuffer(block["among"][0], np.uint8)
        together = np.zeros((len(block), len(block)), np.int64)
        for start in range(0, bits.shape[1], _SLICE):
            # At most 4,096 people at a time: exact in single precision.
            people = np.unpackbits(bits[:, start : start + _SLICE], axis=1).astype(np.float32)
            together += (people @ people.T).astype(np.int64)
        first, second = np.nonzero(np.triu(together))
        columns = [block[name].to_numpy()[rows] for rows in (first, second) for name in ("field", "value")]
        return pd.DataFrame({**dict(zip(PAIR, columns)), "people": together[first, second]})

    if within:
        index = index.join(people_meeting(index, within), "block")
    schema = ", ".join(f"{name} string" for name in PAIR) + ", people bigint"
    return index.groupBy("block").applyInPandas(count_pairs, schema).groupBy(*PAIR).agg(F.sum("people").alias("people"))


# Reference statement in DuckDB SQL: every person's conditions are paired one by one.
PEOPLE_FILTER_INDEX_SQL = over_model(r"""
WITH met AS (
  SELECT DISTINCT c.student_id,
         unnest(['year_month', 'service_category', 'symptom_category', 'priority', 'outcome',
                 'population_group', 'department', 'hostel', 'student_segment']) AS field,
         unnest([c.year_month, c.service_category, c.symptom_category, c.priority, c.outcome,
                 m.population_group, m.department, m.hostel, m.student_segment]) AS value
  FROM clean_visits c JOIN members m ON m.student_id = c.student_id)
SELECT a.field AS field_1, a.value AS value_1, b.field AS field_2, b.value AS value_2, count(*) AS people
FROM met a JOIN met b ON a.student_id = b.student_id
WHERE a.value IS NOT NULL AND b.value IS NOT NULL
  AND (a.field < b.field OR (a.field = b.field AND a.value <= b.value))
GROUP BY ALL
""")
