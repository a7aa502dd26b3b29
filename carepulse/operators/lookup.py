"""Joins against dimension tables.

Only tables whose row count is checked at plan time are broadcast; anything
larger goes through a shuffle join, where adaptive execution can still split a
skewed key at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) that is broadcast on purpose. The service catalogue
# and the access grid are a few dozen rows; members grow with the visits and
# are never broadcast by this helper once they pass the bound.
BROADCAST_ROW_LIMIT = 100_000


# Row counts already checked in this process, keyed by the plan's semantic hash
# and the size of its tables, so a dimension is counted once until it changes.
_checked_rows: dict[tuple[int, str], int] = {}


def _holds_at_most(df: DataFrame, row_limit: int) -> bool:
    size = str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    key = (df.semanticHash(), size)
    rows = _checked_rows.get(key)
    if rows is None:
        rows = df.limit(row_limit + 1).count()
        _checked_rows[key] = rows
    return rows <= row_limit


def bounded_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``row_limit`` rows, else ``df`` joined by shuffle.

    The check reads at most ``row_limit + 1`` rows, so it stays cheap even
    when the table turns out to be large.
    """
    return F.broadcast(df) if _holds_at_most(df, row_limit) else never_broadcast(df)


def never_broadcast(df: DataFrame) -> DataFrame:
    """``df`` joined by shuffle wherever it is joined, also after a selection.

    Spark broadcasts by the size of the files. Ids compress to a few bytes each, so
    a table of millions of rows can look small and yet fill the driver's memory.
    """
    return df.hint("merge")


def grown_table(df: DataFrame) -> DataFrame:
    """``df``, kept from being broadcast once it holds more than :data:`BROADCAST_ROW_LIMIT` rows."""
    return df if _holds_at_most(df, BROADCAST_ROW_LIMIT) else never_broadcast(df)


def key_marker(df: DataFrame, key: str, marker: str) -> DataFrame:
    """Distinct non-null values of ``key`` with a constant true ``marker`` column.

    Joining this on ``key`` tags rows whose value exists in ``df`` without ever
    multiplying them, even if the dimension repeats a key.
    """
    return (
        df.select(key)
        .where(F.col(key).isNotNull())
        .dropDuplicates([key])
        .withColumn(marker, F.lit(True))
    )
