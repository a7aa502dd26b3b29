"""Helpers shared by the tests: DuckDB views over the test tables, row normalising."""

from __future__ import annotations

INPUT_TABLES = ["visit_records", "members", "service_catalog", "care_staff", "access_grid", "visit_handling"]


def duckdb_over(folder: str):
    import duckdb

    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def normalise(rows, digits: int = 6):
    """Rows as sorted tuples with floats rounded, NaN as None, for order-free comparison."""
    import math

    def norm(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, digits)
        return v

    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)
