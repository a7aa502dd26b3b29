"""Composition of the DuckDB reference statements.

A reference query over the derived tables is written against the names
``audited_visits``, ``clean_visits``, ``capacity_utilization`` and
``raw_capacity``;
:func:`over_model` prefixes it with the statements that define them, so the
result is one self-contained query over the input tables.
"""

from __future__ import annotations

from carepulse.operators.capacity import CAPACITY_FROM_RAW_SQL, CAPACITY_UTILIZATION_SQL
from carepulse.operators.cleaning import AUDITED_VISITS_SQL, CLEAN_VISITS_SQL


def over_model(body: str) -> str:
    """``WITH audited_visits, clean_visits, capacity_utilization, raw_capacity`` + ``body``."""
    head = (
        f"WITH audited_visits AS ({AUDITED_VISITS_SQL}),\n"
        f"clean_visits AS ({CLEAN_VISITS_SQL}),\n"
        f"capacity_utilization AS ({CAPACITY_UTILIZATION_SQL}),\n"
        f"raw_capacity AS ({CAPACITY_FROM_RAW_SQL})"
    )
    text = body.strip()
    if text[:4].upper() == "WITH":
        # The body's own common table expressions continue the list.
        return f"{head},\n{text[4:]}"
    return f"{head}\n{text}"


def exact_mean_sql(value: str, decimals: int, digits: int) -> str:
    """Mean of a double with at most ``decimals`` decimals, rounded half to even in whole numbers.

    For values that are not negative.
    """
    total = f"CAST(sum(CAST(round({value} * {10**decimals}) AS HUGEINT)) AS HUGEINT) * {10 ** max(0, digits - decimals)}"
    rows = f"(nullif(count({value}), 0) * {10 ** max(0, decimals - digits)})"
    whole, rest = f"(({total}) // {rows})", f"(({total}) % {rows})"
    up = f"CASE WHEN 2 * {rest} > {rows} OR (2 * {rest} = {rows} AND {whole} % 2 = 1) THEN 1 ELSE 0 END"
    return f"CAST({whole} + {up} AS DOUBLE) / {10**digits}"
