"""Readers and writers of the visit model's tables."""

from carepulse.sources.tables import (
    ACCESS_GRID_SCHEMA,
    CAPACITY_SCHEMA,
    CARE_STAFF_SCHEMA,
    CLEAN_VISITS_SCHEMA,
    MEMBERS_SCHEMA,
    RAW_VISITS_SCHEMA,
    SERVICE_CATALOG_SCHEMA,
    read_table,
)

__all__ = [
    "ACCESS_GRID_SCHEMA",
    "CAPACITY_SCHEMA",
    "CARE_STAFF_SCHEMA",
    "CLEAN_VISITS_SCHEMA",
    "MEMBERS_SCHEMA",
    "RAW_VISITS_SCHEMA",
    "SERVICE_CATALOG_SCHEMA",
    "read_table",
]
