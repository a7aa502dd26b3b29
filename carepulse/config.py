"""Business constants of the visit model.

Every value that decides a result lives here, named, so a job never hides a
threshold or a label inside an expression.
"""

from __future__ import annotations

import datetime as _dt

# Reporting window of the cleaned visit table (both ends inclusive).
PERIOD_START = _dt.date(2024, 1, 1)
PERIOD_END = _dt.date(2025, 12, 31)

# Known misspellings of service categories and the canonical category each
# stands for (exact, case-sensitive match on the raw label).
CATEGORY_ALIASES = {
    "Gen Consultation": "General Consultation",
    "general consultation": "General Consultation",
    "Resp": "Respiratory",
    "Gastro": "Gastrointestinal",
    "Muskuloskeletal": "Musculoskeletal",
    "Preventative Care": "Preventive Care",
    "Referral": "Referral Coordination",
}

# The ten service categories of the access survey, in catalogue order.
SERVICE_CATEGORIES = [
    "General Consultation",
    "Respiratory",
    "Gastrointestinal",
    "Musculoskeletal",
    "Skin",
    "Injury",
    "Preventive Care",
    "Follow-up",
    "Referral Coordination",
    "Other",
]

# Flag text that means "true" once lower-cased; any other text is false.
TRUE_FLAG_TEXT = ["true", "1"]

# Validity ranges of the typed measures (inclusive).
DURATION_RANGE = (1, 120)
SATISFACTION_RANGE = (1, 5)

# Outcome labels the consistency rules refer to.
OUTCOME_REFERRED = "Referred"
OUTCOME_FOLLOW_UP = "Follow-up Advised"

# Cleaning issue texts, in the order the steps run.
ISSUE_DUPLICATE = "Duplicate visit IDs"
ISSUE_REMOVALS = [
    "Missing student ID",
    "Invalid synthetic student ID",
    "Invalid visit date",
    "Out-of-range visit date",
    "Invalid service category",
    "Negative or missing wait time",
    "Impossible consultation duration",
    "Invalid satisfaction",
]
ISSUE_REFERRAL_FIX = "Referral flag inconsistent with outcome"
ISSUE_FOLLOW_UP_FIX = "Follow-up outcome inconsistent with flag"
ISSUE_ROW_COUNT = "Cleaned dataset row count"
ACTION_DUPLICATE = "Kept first occurrence"
ACTION_REMOVED = "Rows removed from cleaned visits"
ACTION_REFERRAL_FIX = "Outcome corrected to Referred"
ACTION_FOLLOW_UP_FIX = "Follow-up flag corrected to True"

# Business rules audited on raw and cleaned visits: (rule id, description).
BUSINESS_RULES = [
    ("RULE 1", "Wait is recorded and not below zero"),
    ("RULE 2", "Consultation lasted 1 to 120 minutes"),
    ("RULE 3", "Visitor is a registered member"),
    ("RULE 4", "Service is in the catalogue"),
    ("RULE 5", "Visit number occurs once"),
    ("RULE 6", "Visits marked for referral ended in one"),
    ("RULE 7", "Satisfaction lies on the 1 to 5 scale"),
    ("RULE 8", "Visit day is readable and in 2024 or 2025"),
    ("RULE 9", "Visits advised to return carry the follow-up flag"),
    ("RULE 10", "Service-months beyond their capacity, for review"),
]

# Capacity thresholds (percent of monthly capacity). They differ on purpose:
# the flag and the exception list use "over", the workload list "at or over",
# the action table starts earlier and measures the gap to a lower target.
OVER_CAPACITY_PCT = 100.0
HIGH_WORKLOAD_PCT = 100.0
CRITICAL_PRESSURE_PCT = 115.0
WAIT_EXCEPTION_FACTOR = 1.5
ACTION_THRESHOLD_PCT = 95.0
ACTION_TARGET_PCT = 90.0
ACTION_FALLBACK_ROWS = 10
STRONG_ACTION_PCT = 115.0

# Action table texts.
ACTION_METRIC = "Monthly capacity utilization"
ACTION_TARGET_TEXT = "90% or lower"
ACTION_STRONG = "Add temporary capacity or extend service hours during peak months"
ACTION_REVIEW = "Review scheduling and redistribute staff coverage"
# Priority bands of utilisation: (upper bound inclusive, label), from 0 up.
PRIORITY_BANDS = [(100.0, "Medium"), (115.0, "High"), (999.0, "Critical")]

# Access matrix derivation.
ACCESS_DELAY_PRESSURE = 1.02
ACCESS_RESTRICT_PRESSURE = 1.18
ACCESS_SCHEDULING_PRESSURE = 0.88
ACCESS_WAIT_BASE_PRESSURE = 0.8
ACCESS_REFERRAL_SERVICE = "Referral Coordination"
ACCESS_SCHEDULING_SEGMENTS = ["First Year", "Hostel Resident"]
ACCESS_DAY_SCHOLAR = "Day Scholar"
ACCESS_DAY_SCHOLAR_SERVICES = ["Follow-up", "Preventive Care"]
ACCESS_DEFAULT_CAPACITY = 1
ACCESS_DEFAULT_TARGET = 25
NO_BARRIER = "None"

# Access statuses counted as impaired access.
DELAYED = "Delayed"
RESTRICTED = "Restricted"

# Population group whose residences the hostel analyses describe.
STUDENT_GROUP = "Student"

# The fifteen headline KPIs: (column of the one-row summary, report label).
KPI_METRICS = [
    ("total_visits", "Total Visits"),
    ("unique_students_served", "Unique Students Served"),
    ("repeat_visit_rate", "Repeat Visit Rate"),
    ("average_wait_time", "Average Wait Time"),
    ("median_wait_time", "Median Wait Time"),
    ("average_consultation_duration", "Average Consultation Duration"),
    ("service_utilization", "Service Utilization"),
    ("capacity_utilization", "Capacity Utilization"),
    ("referral_rate", "Referral Rate"),
    ("follow_up_rate", "Follow-up Rate"),
    ("average_satisfaction", "Average Satisfaction"),
    ("access_restriction_rate", "Access Restriction Rate"),
    ("delayed_access_rate", "Delayed Access Rate"),
    ("monthly_growth", "Monthly Growth"),
    ("exception_count", "Exception Count"),
]

# Row limits that are part of a report's definition.
TOP_SERVICES_ROWS = 10
PERIOD_CAPACITY_ROWS = 10
REPORT_ACTION_ROWS = 12
