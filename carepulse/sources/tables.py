"""Declared schemas of the model and the reader of the input tables.

Inputs are read with a fixed schema, never inferred, so a column that changes
type in the export fails loudly instead of shifting every downstream result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw visit export: fifteen visit columns as delivered (text except year),
# plus arrival time and position in the export.
RAW_VISITS_SCHEMA = _schema(
    ("visit_id", _S),
    ("student_id", _S),
    ("visit_date", _S),
    ("month", _S),
    ("year", _I),
    ("service_category", _S),
    ("visit_category", _S),
    ("symptom_category", _S),
    ("priority", _S),
    ("wait_time_minutes", _S),
    ("consultation_duration", _S),
    ("outcome", _S),
    ("follow_up_required", _S),
    ("referral_required", _S),
    ("satisfaction_score", _S),
    ("recorded_at", T.TimestampType()),
    ("line_no", _L),
)

MEMBERS_SCHEMA = _schema(
    ("student_id", _S),
    ("department", _S),
    ("program", _S),
    ("year_of_study", _I),
    ("hostel", _S),
    ("student_segment", _S),
    ("population_group", _S),
)

SERVICE_CATALOG_SCHEMA = _schema(
    ("service_id", _S),
    ("service_name", _S),
    ("service_category", _S),
    ("monthly_capacity", _I),
    ("target_wait_time", _I),
)

CARE_STAFF_SCHEMA = _schema(
    ("staff_id", _S),
    ("staff_role", _S),
    ("service_area", _S),
    ("assigned_shift", _S),
    ("monthly_target", _I),
)

ACCESS_GRID_SCHEMA = _schema(
    ("student_segment", _S),
    ("service_category", _S),
    ("access_status", _S),
    ("access_barrier", _S),
    ("expected_wait_time", _I),
)

# Log of who handled which visit.
VISIT_HANDLING_SCHEMA = _schema(
    ("handling_id", _L),
    ("visit_id", _S),
    ("staff_id", _S),
)

# Cleaned visit table, the input of every analysis.
CLEAN_VISITS_SCHEMA = _schema(
    ("visit_id", _S),
    ("student_id", _S),
    ("visit_date", T.DateType()),
    ("month", _S),
    ("year", _I),
    ("service_category", _S),
    ("visit_category", _S),
    ("symptom_category", _S),
    ("priority", _S),
    ("wait_time_minutes", _I),
    ("consultation_duration", _I),
    ("outcome", _S),
    ("follow_up_required", _B),
    ("referral_required", _B),
    ("satisfaction_score", _D),
    ("month_num", _I),
    ("year_month", _S),
)

# Service-month capacity table.
CAPACITY_SCHEMA = _schema(
    ("year_month", _S),
    ("service_category", _S),
    ("visit_count", _L),
    ("monthly_capacity", _I),
    ("target_wait_time", _I),
    ("capacity_utilization_pct", _D),
    ("capacity_flag", _B),
)

INPUT_SCHEMAS = {
    "visit_records": RAW_VISITS_SCHEMA,
    "members": MEMBERS_SCHEMA,
    "service_catalog": SERVICE_CATALOG_SCHEMA,
    "care_staff": CARE_STAFF_SCHEMA,
    "access_grid": ACCESS_GRID_SCHEMA,
    "visit_handling": VISIT_HANDLING_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of input table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(folder, name))
