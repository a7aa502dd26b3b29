"""Deduplication, validation, correction and typing of the raw visit export.

The whole cleaning chain is one lazy plan over *every* raw row:

1. keep-first: per ``visit_id`` (NULL ids form one group) the row with the
   smallest ``line_no`` survives; later copies are charged to the duplicate step.
   The minimum is found with a hash aggregate (partial aggregation collapses a
   hot id map-side) and joined back on ``line_no``, which is unique, so no task
   ever holds all copies of one id.
2. the removal checks run as one ordered ``CASE`` ladder, so each rejected row is
   charged to its *first* failing check, exactly as a sequence of filters would.
3. the two corrections and the typing run on the kept rows.

``audit_visits`` returns that annotated frame; the cleaned table, the issue log
and the quarantine of rejected rows are projections of it, so all three always
agree and come from a single scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse import config
from carepulse.functions import parse_date, parse_flag, parse_number, round_half_even
from carepulse.operators.lookup import bounded_broadcast, key_marker, never_broadcast

CLEAN_COLUMNS = [
    "visit_id",
    "student_id",
    "visit_date",
    "month",
    "year",
    "service_category",
    "visit_category",
    "symptom_category",
    "priority",
    "wait_time_minutes",
    "consultation_duration",
    "outcome",
    "follow_up_required",
    "referral_required",
    "satisfaction_score",
    "month_num",
    "year_month",
]


def canonical_category(label: Column) -> Column:
    """Map a known alias to its canonical category; every other label passes through."""
    pairs = [F.lit(x) for kv in config.CATEGORY_ALIASES.items() for x in kv]
    return F.coalesce(F.create_map(*pairs)[label], label)


def first_copies(raw: DataFrame) -> DataFrame:
    """``line_no`` of the first copy (smallest line_no) of every visit_id, NULL ids as one group."""
    return raw.groupBy("visit_id").agg(F.min("line_no").alias("line_no"))


def mark_first_copies(raw: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """All raw rows (or ``rows``, the same ones with more columns) with ``is_first_copy``: true for the kept copy of its visit_id.

    The raw rows are hash-partitioned by ``line_no`` up front: the join with the
    first-copy list needs exactly that exchange, and making it explicit means
    that what follows runs spread over all partitions even when the export
    arrives as a few large files.
    """
    firsts = first_copies(raw).select("line_no", F.lit(True).alias("is_first_copy"))
    return (
        (raw if rows is None else rows).repartition("line_no")
        .join(never_broadcast(firsts), "line_no", "left")
        .withColumn("is_first_copy", F.coalesce("is_first_copy", F.lit(False)))
    )


def first_of_batches(raw: DataFrame, rows: DataFrame, batch: str) -> DataFrame:
    """The ``rows``, those of ``raw`` with more columns, that are the first copy of their visit_id within their ``batch``."""
    keys = ["line_no", batch]
    firsts = raw.groupBy(batch, "visit_id").agg(F.min("line_no").alias("line_no")).select(*keys)
    found = rows.repartition(*keys).join(never_broadcast(firsts), keys, "left_semi")
    return found.withColumn("is_first_copy", F.lit(True))


def _removal_reason(v: dict[str, Column]) -> Column:
    """First failing removal check of a first copy, as the issue text; NULL if it passes."""
    lo_d, hi_d = config.DURATION_RANGE
    lo_s, hi_s = config.SATISFACTION_RANGE
    start, end = F.lit(config.PERIOD_START), F.lit(config.PERIOD_END)
    checks = [
        v["student_id"].isNull(),
        ~v["known_student"],
        v["date"].isNull(),
        ~v["date"].between(start, end),
        ~v["known_service"],
        v["wait"].isNull() | (v["wait"] < 0),
        v["duration"].isNull() | ~v["duration"].between(lo_d, hi_d),
        v["satisfaction"].isNull() | ~v["satisfaction"].between(lo_s, hi_s),
    ]
    ladder = F.when(~v["is_first_copy"], F.lit(config.ISSUE_DUPLICATE))
    for check, issue in zip(checks, config.ISSUE_REMOVALS):
        ladder = ladder.when(check, F.lit(issue))
    return ladder


def audit_visits(
    raw: DataFrame, members: DataFrame, services: DataFrame, batch: str | None = None
) -> DataFrame:
    """Every raw row, typed, with ``reason`` (NULL when kept) and the corrected values.

    Output columns: ``line_no``, the raw ``visit_id`` / ``student_id`` /
    ``outcome`` text, ``reason``, the corrected clean columns, and the two
    correction flags ``referral_fixed`` / ``follow_up_fixed``. With ``batch``,
    the name of a column that follows as it is, only the first copy of each
    visit_id within each batch is in the frame.
    """
    carried = () if batch is None else (batch,)
    # ``student_id`` is unique among members. The walk-in account holds a large share
    # of all visits: joined first, straight from the scan and followed by an exchange
    # on line_no, its rows can be split over many tasks.
    known_students = members.where(F.col("student_id").isNotNull()).select("student_id", F.lit(True).alias("known_student"))
    of_members = raw.join(known_students, "student_id", "left")
    known_services = bounded_broadcast(
        key_marker(services, "service_category", "known_service")
    )
    # Read from the text once, before the exchange on line_no. Expressions that follow an
    # exchange without another one are merged, and would read the text again at each use.
    read = of_members.select(
        "line_no",
        "visit_id",
        "student_id",
        "service_category",
        "visit_category",
        "symptom_category",
        "priority",
        "outcome",
        F.coalesce("known_student", F.lit(False)).alias("known_student"),
        parse_date(F.col("visit_date")).alias("date"),
        parse_number(F.col("wait_time_minutes")).alias("wait"),
        parse_number(F.col("consultation_duration")).alias("duration"),
        parse_number(F.col("satisfaction_score")).alias("satisfaction"),
        parse_flag(F.col("referral_required")).alias("referral"),
        parse_flag(F.col("follow_up_required")).alias("follow_up"),
        *carried,
    )
    firsts = mark_first_copies(raw, read) if batch is None else first_of_batches(raw, read, batch)
    raw_labels = known_services.select(
        F.col("service_category").alias("raw_category"), F.col("known_service").alias("raw_known_service")
    )
    typed = (
        firsts.withColumn("raw_category", F.col("service_category"))
        .withColumn("service_category", canonical_category(F.col("service_category")))
        .join(known_services, "service_category", "left")
        .join(raw_labels, "raw_category", "left")
        .withColumn("raw_known_service", F.coalesce("raw_known_service", F.lit(False)))
        .withColumn("known_service", F.coalesce("known_service", F.lit(False)))
    )
    values = {name: F.col(name) for name in typed.columns}
    referral = F.col("referral")
    follow_up = F.col("follow_up")
    outcome = F.col("outcome")
    referral_fix = referral & F.coalesce(outcome != config.OUTCOME_REFERRED, F.lit(True))
    fixed_outcome = F.when(referral_fix, F.lit(config.OUTCOME_REFERRED)).otherwise(outcome)
    follow_fix = ~follow_up & F.coalesce(fixed_outcome == config.OUTCOME_FOLLOW_UP, F.lit(False))
    visit_date = F.col("date")
    return typed.select(
        "line_no",
        "visit_id",
        "student_id",
        F.col("outcome").alias("raw_outcome"),
        _removal_reason(values).alias("reason"),
        visit_date.alias("visit_date"),
        F.date_format(visit_date, "MMMM").alias("month"),
        F.year(visit_date).alias("year"),
        "service_category",
        "visit_category",
        "symptom_category",
        "priority",
        round_half_even(F.col("wait"), 0).try_cast("int").alias("wait_time_minutes"),
        round_half_even(F.col("duration"), 0).try_cast("int").alias("consultation_duration"),
        fixed_outcome.alias("outcome"),
        (follow_up | follow_fix).alias("follow_up_required"),
        referral.alias("referral_required"),
        round_half_even(F.col("satisfaction"), 1).alias("satisfaction_score"),
        F.month(visit_date).alias("month_num"),
        F.date_format(visit_date, "yyyy-MM").alias("year_month"),
        referral_fix.alias("referral_fixed"),
        follow_fix.alias("follow_up_fixed"),
        # Raw-stage readings, for the rule report on the export as delivered.
        "raw_category",
        "raw_known_service",
        "known_student",
        F.col("wait").alias("raw_wait"),
        F.col("duration").alias("raw_duration"),
        F.col("satisfaction").alias("raw_satisfaction"),
        follow_up.alias("raw_follow_up"),
        *carried,
    )


def audit_references(audited: DataFrame, members: DataFrame, services: DataFrame) -> DataFrame:
    """An audited frame judged anew by the ``members`` and ``services`` of today.

    For frames of first copies only: a person or service may have become known,
    or unknown, since the rows were audited; the values in them stay as they are.
    """
    known_students = members.where(F.col("student_id").isNotNull()).select("student_id", F.lit(True).alias("_member"))
    known = bounded_broadcast(key_marker(services, "service_category", "_service"))
    raw_known = known.select(F.col("service_category").alias("raw_category"), F.col("_service").alias("_raw_service"))
    rows = audited.join(known_students, "student_id", "left").join(known, "service_category", "left").join(raw_known, "raw_category", "left")
    flags = {"known_student": "_member", "known_service": "_service", "raw_known_service": "_raw_service"}
    rows = rows.withColumns({name: F.coalesce(found, F.lit(False)) for name, found in flags.items()})
    values = {"date": "visit_date", "wait": "raw_wait", "duration": "raw_duration", "satisfaction": "raw_satisfaction"}
    columns = {name: F.col(values.get(name, name)) for name in ("student_id", "known_student", "known_service", *values)}
    return rows.withColumn("reason", _removal_reason({**columns, "is_first_copy": F.lit(True)})).select(*audited.columns)


def cleaned_from_audit(audited: DataFrame) -> DataFrame:
    """Kept rows of an audited frame, in the cleaned table's column order."""
    return audited.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def clean_visits(raw: DataFrame, members: DataFrame, services: DataFrame) -> DataFrame:
    """The cleaned visit table every analysis reads (one row per kept visit)."""
    return cleaned_from_audit(audit_visits(raw, members, services))


def rejected_from_audit(audited: DataFrame) -> DataFrame:
    """Quarantine: every removed raw row with the issue text of the step that removed it."""
    return audited.where(F.col("reason").isNotNull()).select(
        "line_no", "visit_id", "student_id", "reason"
    )


def issue_log_from_audit(audited: DataFrame, rows_seen: int | None = None) -> DataFrame:
    """Rows each step removed or corrected; a step is listed only when its count is positive.

    One aggregate over the audited frame; the steps become an array that is
    filtered and exploded, so positions are assigned without a global window.
    When ``audited`` holds one row per visit_id (an incrementally kept state),
    ``rows_seen`` gives the number of input rows, and every row beyond the
    state's rows is a later copy.
    """
    reason = F.col("reason")
    kept = reason.isNull()
    duplicate = reason == config.ISSUE_DUPLICATE
    if rows_seen is not None:
        duplicate = F.lit(False)
    steps = [(config.ISSUE_DUPLICATE, config.ACTION_DUPLICATE, duplicate)]
    steps += [(issue, config.ACTION_REMOVED, reason == issue) for issue in config.ISSUE_REMOVALS]
    steps += [
        (config.ISSUE_REFERRAL_FIX, config.ACTION_REFERRAL_FIX, kept & F.col("referral_fixed")),
        (config.ISSUE_FOLLOW_UP_FIX, config.ACTION_FOLLOW_UP_FIX, kept & F.col("follow_up_fixed")),
    ]
    totals = audited.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(kept).alias("kept_rows"),
        *[F.count_if(cond).alias(f"n{i}") for i, (_, _, cond) in enumerate(steps)],
    )
    if rows_seen is not None:
        totals = totals.withColumn("n0", F.lit(rows_seen) - F.col("input_rows")).withColumn(
            "input_rows", F.lit(rows_seen).cast("long")
        )
    entries = F.array(
        *[
            F.struct(
                F.lit(issue).alias("issue"),
                F.col(f"n{i}").alias("rows_affected"),
                F.lit(action).alias("action"),
            )
            for i, (issue, action, _) in enumerate(steps)
        ]
    )
    listed = F.filter(entries, lambda e: e["rows_affected"] > 0)
    summary = F.struct(
        F.lit(config.ISSUE_ROW_COUNT).alias("issue"),
        (F.col("input_rows") - F.col("kept_rows")).alias("rows_affected"),
        F.format_string(
            "%d rows retained from %d", F.col("kept_rows"), F.col("input_rows")
        ).alias("action"),
    )
    rows = totals.select(F.posexplode(F.concat(listed, F.array(summary))).alias("pos", "e"))
    return rows.select(
        (F.col("pos") + 1).cast("int").alias("step"),
        F.col("e.issue").alias("issue"),
        F.col("e.rows_affected").cast("long").alias("rows_affected"),
        F.col("e.action").alias("action"),
    )


# --- Reference statements in DuckDB SQL ------------------------------------
# The same rules written as plain row-level SQL over the input tables
# (visit_records, members, service_catalog registered as views). Tests run
# them in DuckDB and compare with the Spark plans above.

AUDITED_VISITS_SQL = r"""
SELECT t.*,
  CASE WHEN NOT is_first THEN 'Duplicate visit IDs'
       WHEN student_id IS NULL THEN 'Missing student ID'
       WHEN NOT known_student THEN 'Invalid synthetic student ID'
       WHEN vdate IS NULL THEN 'Invalid visit date'
       WHEN vdate < DATE '2024-01-01' OR vdate > DATE '2025-12-31' THEN 'Out-of-range visit date'
       WHEN NOT known_service THEN 'Invalid service category'
       WHEN wait IS NULL OR wait < 0 THEN 'Negative or missing wait time'
       WHEN dur IS NULL OR dur < 1 OR dur > 120 THEN 'Impossible consultation duration'
       WHEN sat IS NULL OR sat < 1 OR sat > 5 THEN 'Invalid satisfaction'
  END AS reason,
  referral AND outcome IS DISTINCT FROM 'Referred' AS referral_fixed,
  CASE WHEN referral AND outcome IS DISTINCT FROM 'Referred' THEN 'Referred' ELSE outcome END AS fixed_outcome
FROM (
  SELECT p.*,
    coalesce(p.category IN (SELECT service_category FROM service_catalog), false) AS known_service
  FROM (
    SELECT r.*,
      r.line_no IN (SELECT min(line_no) FROM visit_records GROUP BY visit_id) AS is_first,
      coalesce(r.student_id IN (SELECT student_id FROM members WHERE student_id IS NOT NULL), false)
        AS known_student,
      CASE r.service_category
        WHEN 'Gen Consultation' THEN 'General Consultation'
        WHEN 'general consultation' THEN 'General Consultation'
        WHEN 'Resp' THEN 'Respiratory'
        WHEN 'Gastro' THEN 'Gastrointestinal'
        WHEN 'Muskuloskeletal' THEN 'Musculoskeletal'
        WHEN 'Preventative Care' THEN 'Preventive Care'
        WHEN 'Referral' THEN 'Referral Coordination'
        ELSE r.service_category END AS category,
      CASE WHEN regexp_full_match(r.visit_date, '\d{4}-\d{2}-\d{2}')
           THEN CAST(try_strptime(r.visit_date, '%Y-%m-%d') AS DATE) END AS vdate,
      TRY_CAST(NULLIF(regexp_extract(r.wait_time_minutes,
        '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*$', 1), '') AS DOUBLE) AS wait,
      TRY_CAST(NULLIF(regexp_extract(r.consultation_duration,
        '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*$', 1), '') AS DOUBLE) AS dur,
      TRY_CAST(NULLIF(regexp_extract(r.satisfaction_score,
        '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*$', 1), '') AS DOUBLE) AS sat,
      coalesce(lower(r.referral_required) IN ('true', '1'), false) AS referral,
      coalesce(lower(r.follow_up_required) IN ('true', '1'), false) AS follow_up
    FROM visit_records r
  ) p
) t
"""

CLEAN_VISITS_SQL = r"""
SELECT visit_id, student_id, vdate AS visit_date, strftime(vdate, '%B') AS month,
       CAST(year(vdate) AS INTEGER) AS year, category AS service_category, visit_category,
       symptom_category, priority,
       CAST(round_even(wait, 0) AS INTEGER) AS wait_time_minutes,
       CAST(round_even(dur, 0) AS INTEGER) AS consultation_duration,
       fixed_outcome AS outcome,
       follow_up OR coalesce(fixed_outcome = 'Follow-up Advised', false) AS follow_up_required,
       referral AS referral_required,
       round_even(sat, 1) AS satisfaction_score,
       CAST(month(vdate) AS INTEGER) AS month_num,
       strftime(vdate, '%Y-%m') AS year_month
FROM audited_visits WHERE reason IS NULL
"""

CLEANING_ISSUE_LOG_SQL = r"""
WITH counts AS (
  SELECT
    count(*) FILTER (WHERE reason = 'Duplicate visit IDs') AS n_dup,
    count(*) FILTER (WHERE reason = 'Missing student ID') AS n1,
    count(*) FILTER (WHERE reason = 'Invalid synthetic student ID') AS n2,
    count(*) FILTER (WHERE reason = 'Invalid visit date') AS n3,
    count(*) FILTER (WHERE reason = 'Out-of-range visit date') AS n4,
    count(*) FILTER (WHERE reason = 'Invalid service category') AS n5,
    count(*) FILTER (WHERE reason = 'Negative or missing wait time') AS n6,
    count(*) FILTER (WHERE reason = 'Impossible consultation duration') AS n7,
    count(*) FILTER (WHERE reason = 'Invalid satisfaction') AS n8,
    count(*) FILTER (WHERE reason IS NULL AND referral_fixed) AS n9,
    count(*) FILTER (WHERE reason IS NULL AND NOT follow_up
                     AND coalesce(fixed_outcome = 'Follow-up Advised', false)) AS n10,
    count(*) AS input_rows,
    count(*) FILTER (WHERE reason IS NULL) AS kept_rows
  FROM audited_visits
),
steps(ord, issue, rows_affected, action) AS (
  SELECT 0, 'Duplicate visit IDs', n_dup, 'Kept first occurrence' FROM counts
  UNION ALL SELECT 1, 'Missing student ID', n1, 'Rows removed from cleaned visits' FROM counts
  UNION ALL SELECT 2, 'Invalid synthetic student ID', n2, 'Rows removed from cleaned visits' FROM counts
  UNION ALL SELECT 3, 'Invalid visit date', n3, 'Rows removed from cleaned visits' FROM counts
  UNION ALL SELECT 4, 'Out-of-range visit date', n4, 'Rows removed from cleaned visits' FROM counts
  UNION ALL SELECT 5, 'Invalid service category', n5, 'Rows removed from cleaned visits' FROM counts
  UNION ALL SELECT 6, 'Negative or missing wait time', n6, 'Rows removed from cleaned visits' FROM counts
  UNION ALL SELECT 7, 'Impossible consultation duration', n7, 'Rows removed from cleaned visits' FROM counts
  UNION ALL SELECT 8, 'Invalid satisfaction', n8, 'Rows removed from cleaned visits' FROM counts
  UNION ALL SELECT 9, 'Referral flag inconsistent with outcome', n9, 'Outcome corrected to Referred' FROM counts
  UNION ALL SELECT 10, 'Follow-up outcome inconsistent with flag', n10, 'Follow-up flag corrected to True' FROM counts
  UNION ALL SELECT 11, 'Cleaned dataset row count', input_rows - kept_rows,
    CAST(kept_rows AS VARCHAR) || ' rows retained from ' || CAST(input_rows AS VARCHAR) FROM counts
)
SELECT CAST(row_number() OVER (ORDER BY ord) AS INTEGER) AS step, issue, rows_affected, action
FROM steps WHERE rows_affected > 0 OR ord = 11
"""

REJECTED_VISIT_ROWS_SQL = r"""
SELECT line_no, visit_id, student_id, reason FROM audited_visits WHERE reason IS NOT NULL
"""
