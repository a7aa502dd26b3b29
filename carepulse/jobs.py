"""Query entry points: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the input tables (``visit_records``, ``members``,
``service_catalog``, ``care_staff``, ``access_grid``, one Parquet table each).
Every function builds the model lazily from those tables, so its work grows
with them; nothing is computed until the caller acts on the result.
"""

from __future__ import annotations

import os
import secrets
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators import (
    analyses, approx, cleaning, demand, digests, drivers, episodes, extract, forecast, kpis, labels, members, page_cube,
    people_index, quality, reentries, views,
)
from carepulse.operators import capacity as capacity_ops
from carepulse.operators.lookup import never_broadcast
from carepulse.plans import history, office, publish, report, report_history, review
from carepulse.plans.model import VisitModel
from carepulse.session import checkpointed, job_output_dir
from carepulse.sources import read_table
from carepulse.sources.store import materialize, path_exists, table_complete, table_stamp, write_table
from carepulse.sources.tables import table_path


def _model(spark: SparkSession, folder: str) -> VisitModel:
    return VisitModel.from_folder(spark, folder)


def _shared(spark: SparkSession, folder: str) -> VisitModel:
    """Model whose cleaned visits are computed once, for jobs that read them several times."""
    return VisitModel.from_folder(spark, folder).shared()


def _dir_for_inputs(spark: SparkSession, folder: str, job: str) -> str:
    """Output folder of ``job`` that changes when the visits, members or services do."""
    inputs = [table_path(folder, name) for name in ("visit_records", "members", "service_catalog")]
    return f"{job_output_dir(spark, job, folder)}/{'.'.join(table_stamp(spark, path) for path in inputs)}"


# --- cleaning -----------------------------------------------------------------


def clean_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated, validated, corrected and typed visits.

    Runs the whole cleaning step: writes the cleaned table (partitioned by
    year_month, sorted by visit_date and visit_id), the issue log, the
    quarantine of removed rows and the raw / cleaned rule reports side by
    side, and returns the written cleaned table.
    """
    root = job_output_dir(spark, "clean_visits", folder)
    publish.publish_cleaning_outputs(_model(spark, folder), root)
    return publish.read_published(spark, root, "visits")


def cleaning_issue_log(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed or corrected by each cleaning step."""
    return cleaning.issue_log_from_audit(_model(spark, folder).audited)


def rejected_visit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of raw rows that cleaning removed, written beside the cleaned visits."""
    rejected = cleaning.rejected_from_audit(_model(spark, folder).audited)
    return materialize(rejected, f"{job_output_dir(spark, 'clean_visits', folder)}/rejected_visit_rows")


# --- capacity -------------------------------------------------------------------


def capacity_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Service-month visit counts against monthly capacity, written as the capacity table."""
    root = job_output_dir(spark, "capacity_utilization", folder)
    return materialize(_model(spark, folder).capacity, f"{root}/capacity_utilization")


def capacity_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Service-month capacity straight from raw visit rows."""
    m = _model(spark, folder)
    return capacity_ops.capacity_from_raw(m.raw_visits, m.services)


def service_month_running_load(spark: SparkSession, folder: str) -> DataFrame:
    """Running position of each visit in its service-month and the load it implies."""
    m = _shared(spark, folder)
    return capacity_ops.running_load(m.cleaned, m.services)


# --- the nineteen named analyses -------------------------------------------------


def monthly_visit_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Visits, distinct visitors and mean wait per month."""
    return analyses.monthly_visit_volume(_model(spark, folder).cleaned)


def service_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per service with its share of all visits."""
    m = _model(spark, folder)
    return analyses.service_utilization(m.cleaned, m.services)


def average_waiting_time(spark: SparkSession, folder: str) -> DataFrame:
    """Mean wait and share over 45 minutes for services with at least 100 visits."""
    return analyses.average_waiting_time(_model(spark, folder).cleaned)


def department_level_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and people served for every department."""
    m = _model(spark, folder)
    return analyses.department_level_utilization(m.cleaned, m.members)


def hostel_level_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Visits, people served and mean wait for every residence."""
    m = _model(spark, folder)
    return analyses.hostel_level_utilization(m.cleaned, m.members)


def student_segment_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Visits, people served, mean wait and referral rate per segment."""
    m = _model(spark, folder)
    return analyses.student_segment_analysis(m.cleaned, m.members)


def referral_rate_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Visits, referrals and referral rate per service."""
    return analyses.referral_rate_by_service(_model(spark, folder).cleaned)


def follow_up_rate_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Visits, follow-ups and follow-up rate per service."""
    return analyses.follow_up_rate_by_service(_model(spark, folder).cleaned)


def satisfaction_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Mean satisfaction and mean wait per month."""
    return analyses.satisfaction_trends(_model(spark, folder).cleaned)


def capacity_pressure_top3(spark: SparkSession, folder: str) -> DataFrame:
    """Three most pressured services of each month, ties sharing a rank."""
    return analyses.capacity_pressure_top3(_model(spark, folder).capacity)


def access_restriction_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Access combinations and restricted / delayed shares per segment."""
    return analyses.access_restriction_rate(_model(spark, folder).access_grid)


def access_barriers(spark: SparkSession, folder: str) -> DataFrame:
    """Barrier occurrences per service."""
    return analyses.access_barriers(_model(spark, folder).access_grid)


def monthly_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly visits with change against the previous month, wait, satisfaction, referrals."""
    return analyses.monthly_performance(_model(spark, folder).cleaned)


def high_workload_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Service-months at or above full capacity."""
    return analyses.high_workload_periods(_model(spark, folder).capacity)


def exception_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Service-months over capacity or over 1.5x target wait."""
    m = _model(spark, folder)
    return analyses.exception_identification(m.cleaned, m.services)


def population_group_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Visits, people, wait, satisfaction and referral rate per population group."""
    m = _model(spark, folder)
    return analyses.population_group_utilization(m.cleaned, m.members)


def student_hostel_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Students only: visits, people, wait and satisfaction per residence."""
    m = _model(spark, folder)
    return analyses.student_hostel_distribution(m.cleaned, m.members)


def symptom_profile_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per symptom within each population group, with its share."""
    m = _model(spark, folder)
    return analyses.symptom_profile_by_group(m.cleaned, m.members)


def monthly_visits_by_population_group(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and mean wait per month and population group."""
    m = _model(spark, folder)
    return analyses.monthly_visits_by_population_group(m.cleaned, m.members)


# --- data quality ------------------------------------------------------------------


def data_quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten business rules evaluated on the raw visits."""
    m = _model(spark, folder)
    return quality.rule_report_from_checks(
        quality.raw_checks_from_audit(m.audited),
        capacity_ops.raw_capacity_from_audit(m.audited, m.services),
    )


def quality_before_after(spark: SparkSession, folder: str) -> DataFrame:
    """Rule report on raw and on cleaned visits, stacked with a stage label."""
    m = _model(spark, folder).audited_once()
    raw = quality.rule_report_from_checks(
        quality.raw_checks_from_audit(m.audited),
        capacity_ops.raw_capacity_from_audit(m.audited, m.services),
    )
    cleaned = quality.rule_report_from_checks(
        quality.cleaned_rule_checks(m.cleaned, m.members, m.services), m.capacity
    )
    columns = ["stage", "rule_id", "total_rows", "passed_rows", "failed_rows", "pass_rate_pct"]
    root = job_output_dir(spark, "quality_before_after", folder)
    raw = materialize(raw, f"{root}/quality_raw")
    cleaned = materialize(cleaned, f"{root}/quality_cleaned")
    return (
        raw.withColumn("stage", F.lit("raw"))
        .unionByName(cleaned.withColumn("stage", F.lit("cleaned")))
        .select(*columns)
    )


def primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Declared primary keys of members, staff, services and cleaned visits."""
    m = _model(spark, folder)
    return quality.primary_key_report(
        [
            ("members", "student_id", m.members),
            ("care_staff", "staff_id", m.staff),
            ("service_catalog", "service_id", m.services),
            ("visits", "visit_id", m.cleaned),
        ]
    )


def not_null_check(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of every declared-not-null column of the model tables."""
    m = _shared(spark, folder)
    return quality.not_null_report(
        [
            ("members", m.members),
            ("care_staff", m.staff),
            ("service_catalog", m.services),
            ("access_grid", m.access_grid),
            ("visits", m.cleaned),
            ("capacity_utilization", m.capacity),
        ]
    )


def unique_category_check(spark: SparkSession, folder: str) -> DataFrame:
    """Service categories that appear in more than one catalogue row."""
    return quality.unique_category_report(_model(spark, folder).services)


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan references to members and services, on raw and cleaned visits."""
    m = _model(spark, folder)
    return quality.foreign_key_report(
        [("raw", m.raw_visits), ("cleaned", m.cleaned)], m.members, m.services
    )


def duplicate_visit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row whose visit_id is repeated, with copy rank and content agreement."""
    return quality.duplicate_visit_report(_model(spark, folder).raw_visits)


def service_label_suggestions(spark: SparkSession, folder: str, max_distance: int = 2) -> DataFrame:
    """Unknown service labels with the catalogue category each probably means."""
    m = _model(spark, folder)
    return labels.service_label_suggestions(m.raw_visits, m.services, max_distance)


def reentered_visit_review(spark: SparkSession, folder: str) -> DataFrame:
    """Visits probably typed in twice, written to a review table that keeps people's decisions."""
    found = reentries.reentered_visits(_model(spark, folder).audited.where(F.col("reason").isNull()))
    root = job_output_dir(spark, "reentered_visit_review", folder)
    return review.refresh_reviews(found, root, ["visit_id", "reentered_as"])


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, removed, cleaned and published row counts in balance (publishes the visits)."""
    m = _model(spark, folder).audited_once()
    root = job_output_dir(spark, "reconcile_counts", folder)
    write_table(m.cleaned, f"{root}/visits", ["year_month"])
    return publish.reconcile_counts(m, publish.read_published(spark, root, "visits"))


# --- KPI, actions and insights ----------------------------------------------------


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Fifteen headline KPIs in one row."""
    m = _shared(spark, folder)
    return kpis.kpi_summary(m.cleaned, m.capacity, m.services, m.access_grid)


def kpi_long_form(spark: SparkSession, folder: str) -> DataFrame:
    """The headline KPIs as (position, metric, value) rows."""
    return kpis.kpi_long_form(kpi_summary(spark, folder))


def monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Per-month KPIs with growth."""
    m = _shared(spark, folder)
    return kpis.monthly_kpis(m.cleaned, m.capacity)


def action_required(spark: SparkSession, folder: str) -> DataFrame:
    """Action table of high-pressure service-months."""
    m = _model(spark, folder)
    return kpis.action_required(m.capacity, m.services)


def busiest_month(spark: SparkSession, folder: str) -> DataFrame:
    """Month with the most cleaned visits."""
    return kpis.busiest_month(_model(spark, folder).cleaned)


def top_service(spark: SparkSession, folder: str) -> DataFrame:
    """Service category with the most cleaned visits."""
    return kpis.top_service(_model(spark, folder).cleaned)


def peak_capacity_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """Service-month with the highest utilisation."""
    return kpis.peak_capacity_pressure(_model(spark, folder).capacity)


def segment_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Segment with the most delayed or restricted access combinations."""
    return kpis.segment_delay(_model(spark, folder).access_grid)


def utilization_wait_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of service-month utilisation and mean wait."""
    m = _model(spark, folder)
    return kpis.utilization_wait_correlation(m.cleaned, m.services)


def top_hostel(spark: SparkSession, folder: str) -> DataFrame:
    """Residence whose members made the most visits."""
    m = _model(spark, folder)
    return kpis.top_hostel(m.cleaned, m.members)


# --- capacity and access ------------------------------------------------------------


def access_matrix_build(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the segment-by-service access matrix and write it as the access table."""
    m = _model(spark, folder)
    matrix = capacity_ops.access_matrix(m.cleaned, m.members, m.services)
    root = job_output_dir(spark, "access_matrix_build", folder)
    return materialize(matrix, f"{root}/access")


def approx_monthly_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct visitors per month and service."""
    return approx.approx_monthly_unique_visitors(_model(spark, folder).cleaned)


def approx_median_wait_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch median and 90th percentile wait per month and service."""
    return approx.approx_median_wait_by_service(_model(spark, folder).cleaned)


# --- view frames ------------------------------------------------------------------------


def monthly_volume_and_wait(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and mean wait per month (overview chart)."""
    return views.monthly_volume_and_wait(_model(spark, folder).cleaned)


def visits_by_population_group(spark: SparkSession, folder: str) -> DataFrame:
    """Visit counts per population group."""
    m = _model(spark, folder)
    return views.visits_by_population_group(m.cleaned, m.members)


def top_services(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most used service categories."""
    return views.top_services(_model(spark, folder).cleaned)


def student_hostel_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Student visits and mean wait per residence."""
    m = _model(spark, folder)
    return views.student_hostel_profile(m.cleaned, m.members)


def population_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per population group scorecard."""
    m = _model(spark, folder)
    return views.population_scorecard(m.cleaned, m.members)


def symptom_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Population group by symptom visit-count matrix."""
    m = _model(spark, folder)
    return views.symptom_matrix(m.cleaned, m.members)


def student_segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Student visits per segment."""
    m = _model(spark, folder)
    return views.student_segment_profile(m.cleaned, m.members)


def access_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Access page headline figures."""
    m = _model(spark, folder)
    return views.access_cards(m.access_grid, m.capacity)


def access_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per access status."""
    return views.access_status_counts(_model(spark, folder).access_grid)


def utilization_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Mean monthly utilisation per service."""
    return views.utilization_by_service(_model(spark, folder).capacity)


def priority_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and mean wait per triage priority."""
    return views.priority_workload(_model(spark, folder).cleaned)


def outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per outcome after cleaning."""
    return views.outcome_counts(_model(spark, folder).cleaned)


def utilization_vs_wait(spark: SparkSession, folder: str) -> DataFrame:
    """Each service-month's utilisation with its mean wait."""
    m = _model(spark, folder)
    return kpis.utilization_wait_pairs(m.cleaned, m.services)


def workload_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Workload page headline figures."""
    m = _shared(spark, folder)
    return views.workload_cards(m.cleaned, m.capacity)


def target_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Per service: mean utilisation, target and actual wait."""
    m = _model(spark, folder)
    return views.target_vs_actual(m.cleaned, m.services)


def visits_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Visit counts per department."""
    m = _model(spark, folder)
    return views.visits_by_department(m.cleaned, m.members)


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Selectable population groups and months."""
    m = _model(spark, folder)
    return views.filter_options(m.cleaned, m.members)


def filtered_visit_overview(
    spark: SparkSession, folder: str, population: str = "All", period: str = "All"
) -> DataFrame:
    """Overview KPIs for an optional population group and month."""
    m = _shared(spark, folder)
    return views.filtered_visit_overview(m.cleaned, m.members, population, period)


def page_filter_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Figures of all pages for every population group and month, written for the pages.

    The table is sorted by population and period, so a page reads only its own row groups.
    """
    m = _shared(spark, folder)
    selection = ["population", "period", "breakdown", "label"]
    cube = page_cube.page_filter_cube(m.cleaned, m.members)
    ordered = cube.repartitionByRange(*selection).sortWithinPartitions(*selection)
    return materialize(ordered, f"{job_output_dir(spark, 'page_filter_cube', folder)}/cube")


# --- demand ------------------------------------------------------------------------------


def staff_workload_vs_target(spark: SparkSession, folder: str) -> DataFrame:
    """Visits handled per service area and month against the staff's targets."""
    m = _shared(spark, folder)
    return demand.staff_workload_vs_target(m.cleaned, m.staff, read_table(spark, folder, "visit_handling"))


def access_matrix_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Surveyed access grid against the matrix derived from visits, cell by cell."""
    m = _model(spark, folder)
    return demand.access_matrix_drift(m.access_grid, capacity_ops.access_matrix(m.cleaned, m.members, m.services))


def capacity_backlog_whatif(
    spark: SparkSession, folder: str, extra_pct: tuple[int, ...] = (0, 10, 25)
) -> DataFrame:
    """Backlog of each service and month under its capacity plus ``extra_pct`` percent."""
    m = _model(spark, folder)
    return demand.capacity_backlog_whatif(m.cleaned, m.services, extra_pct)


def follow_up_return(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Follow-ups per month and service that led to a return visit in time."""
    return demand.follow_up_return(_shared(spark, folder).cleaned, days)


def wait_spike_review(spark: SparkSession, folder: str) -> DataFrame:
    """Days with unusually long waits, written to a review table that keeps people's decisions."""
    spikes = demand.wait_spike_review(_model(spark, folder).cleaned)
    return review.refresh_reviews(spikes, job_output_dir(spark, "wait_spike_review", folder))


# --- individuals -------------------------------------------------------------------------


def member_visit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every member's profile with a visit summary."""
    m = _model(spark, folder)
    return members.member_visit_summary(m.cleaned, m.members)


def member_visit_history(spark: SparkSession, folder: str, student_id: str | None = None) -> DataFrame:
    """Cleaned visits of one individual (default: the member with most visits).

    The first call after the input tables changed writes all histories, sorted
    by person; others read only the part that holds the individual.
    """
    path = _dir_for_inputs(spark, folder, "member_visit_history")
    history.build_if_needed(_model(spark, folder).cleaned, path)
    return history.visit_history(spark, path, student_id or history.most_frequent_visitor(spark, path) or "")


def member_visit_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per individual and day."""
    return members.member_visit_timeline(_model(spark, folder).cleaned)


def member_service_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per individual and service."""
    return members.member_service_mix(_model(spark, folder).cleaned)


def care_episodes(spark: SparkSession, folder: str, gap_days: int = episodes.GAP_DAYS) -> DataFrame:
    """Each person's visits grouped into episodes of care."""
    return episodes.care_episodes(_shared(spark, folder).cleaned, gap_days)


def people_filter_index(spark: SparkSession, folder: str, within: dict[str, list[str]] | None = None) -> DataFrame:
    """People who meet each pair of filter values, optionally among those who meet further filters.

    The first call after the input tables changed writes the index; others read only that.
    """
    root = _dir_for_inputs(spark, folder, "people_filter_index")
    if not table_complete(spark, f"{root}/index"):
        m = _model(spark, folder)
        # People keep the numbers under which they are written.
        numbered = people_index.visitor_conditions(m.cleaned, m.members).withColumn("number", F.monotonically_increasing_id())
        people = materialize(numbered, f"{root}/people")
        write_table(people_index.condition_bitmaps(people), f"{root}/index")
    return people_index.people_by_condition_pair(spark.read.parquet(f"{root}/index"), within)


def period_sketch_store(
    spark: SparkSession, folder: str, from_date: date | None = None, to_date: date | None = None
) -> DataFrame:
    """Visits, people and median wait of every calendar period, or from one date to another.

    The first call after the input tables changed writes the daily digests; others read only those.
    """
    path = f"{_dir_for_inputs(spark, folder, 'period_sketch_store')}/digests"
    if not table_complete(spark, path):
        write_table(digests.daily_digests(_model(spark, folder).cleaned), path)
    return digests.period_figures(spark.read.parquet(path), from_date, to_date)


def wait_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes that service, priority, month and load each add to the wait."""
    m = _shared(spark, folder)
    return drivers.wait_drivers(m.cleaned, m.capacity)


def demand_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """How each service's demand rises and falls with the calendar month and the weekday."""
    return drivers.demand_seasonality(_model(spark, folder).cleaned)


def demand_forecast(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """Expected visits of each service in the three months after ``as_of``, with its capacity."""
    m = _model(spark, folder)
    return forecast.demand_forecast(m.cleaned, m.services, as_of)


def population_members(spark: SparkSession, folder: str) -> DataFrame:
    """Individuals of each population group in id order, to choose a person from."""
    return members.population_members(read_table(spark, folder, "members"))


# --- reports ---------------------------------------------------------------------------


def period_snapshot(spark: SparkSession, folder: str, period: str | None = None) -> DataFrame:
    """Snapshot of one reporting period (default: latest month)."""
    m = _shared(spark, folder)
    return report.period_snapshot(m.cleaned, m.capacity, report.resolve_period(m.cleaned, period))


def period_service_summary(spark: SparkSession, folder: str, period: str | None = None) -> DataFrame:
    """Per service figures of one reporting period."""
    m = _shared(spark, folder)
    return report.period_service_summary(m.cleaned, report.resolve_period(m.cleaned, period))


def period_capacity_top(spark: SparkSession, folder: str, period: str | None = None) -> DataFrame:
    """Ten most pressured services of one reporting period."""
    m = _shared(spark, folder)
    return report.period_capacity_top(m.capacity, report.resolve_period(m.cleaned, period))


def actions_top(spark: SparkSession, folder: str) -> DataFrame:
    """First twelve rows of the action table."""
    m = _model(spark, folder)
    return report.actions_top(kpis.action_required(m.capacity, m.services))


def management_report(spark: SparkSession, folder: str, period: str | None = None) -> DataFrame:
    """The monthly management report as labelled facts."""
    m = _shared(spark, folder)
    return report.management_report(m, report.resolve_period(m.cleaned, period))


def business_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Ten stakeholder questions answered in one sentence each."""
    return report.business_answers(_shared(spark, folder))


def named_analysis_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write each of the nineteen analyses to its own output; one row per analysis."""
    root = job_output_dir(spark, "named_analysis_export", folder)
    model = report.materialized_model(_model(spark, folder), f"{root}/_model")
    rows = report.export_named_analyses(model, f"{root}/analyses")
    return spark.createDataFrame(rows, "position int, name string, row_count bigint")


def monthly_report_batch(spark: SparkSession, folder: str, period: str | None = None) -> DataFrame:
    """Save every report frame for one period; one row per saved frame."""
    root = job_output_dir(spark, "monthly_report_batch", folder)
    model = report.materialized_model(_model(spark, folder), f"{root}/_model")
    chosen = report.resolve_period(model.cleaned, period)
    rows = report.save_report_batch(model, f"{root}/frames", chosen)
    return spark.createDataFrame(rows, "frame string, period string, row_count bigint")


def report_history_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the saved reports of all months and the latest one; one row per month."""
    root = job_output_dir(spark, "report_history_refresh", folder)
    model = report.materialized_model(_model(spark, folder), f"{root}/_model")
    months = report_history.refresh_report_history(model, root)
    if months is None:
        return spark.createDataFrame([], report_history.MONTHS)
    return months


def csv_report_export(spark: SparkSession, folder: str, period: str | None = None) -> DataFrame:
    """Save the reports as CSV files for spreadsheets; one row per file."""
    root = job_output_dir(spark, "csv_report_export", folder)
    source = _model(spark, folder)
    audited = materialize(source.audited, f"{root}/_audited")
    model = report.materialized_model(source.with_tables(cleaning.cleaned_from_audit(audited)), f"{root}/_model")
    chosen = report.resolve_period(model.cleaned, period) or "none"
    return spark.createDataFrame(office.save_csv_reports(model, audited, chosen, f"{root}/csv"), "file string, row_count bigint")


def published_run_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check published tables, analyses and reports before people use them; a job that never ran is run first."""
    made = {}
    for job in (publish_model_tables, named_analysis_export, report_history_refresh):
        made[job] = job_output_dir(spark, job.__name__, folder)
        if not path_exists(spark, made[job]):
            job(spark, folder)
    tables, analyses, reports = made.values()
    checks = office.check_run(_model(spark, folder), tables, f"{analyses}/analyses", reports)
    return spark.createDataFrame(checks, "position int, check_name string, observed bigint, passed boolean")


# --- publishing ---------------------------------------------------------------------------


def ingest_visit_records(spark: SparkSession, folder: str) -> DataFrame:
    """Store the raw export unchanged as the bronze table."""
    m = _model(spark, folder)
    root = job_output_dir(spark, "ingest_visit_records", folder)
    return publish.ingest_visit_records(m.raw_visits, f"{root}/bronze_visits")


def publish_model_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the six model tables; one row per table with rows written."""
    root = job_output_dir(spark, "publish_model_tables", folder)
    rows = publish.publish_model_tables(_model(spark, folder), root)
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def rebuild_if_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Reuse complete published tables or rebuild the whole chain."""
    root = job_output_dir(spark, "rebuild_if_missing", folder)
    rows = publish.rebuild_if_missing(_model(spark, folder), root)
    return spark.createDataFrame(rows, "table_name string, rebuilt boolean, row_count bigint")


def deidentified_visit_extract(
    spark: SparkSession, folder: str, secret: str | None = None, k: int = 10
) -> DataFrame:
    """Written extract of the visits for use outside the clinic.

    ``secret`` defaults to the environment variable CAREPULSE_EXTRACT_SECRET. Without
    either, a random one is used once, and tokens then match within this extract only.
    """
    key = (secret or os.environ.get("CAREPULSE_EXTRACT_SECRET") or secrets.token_hex(32)).encode()
    m = _shared(spark, folder)
    visits = extract.deidentified_visits(m.cleaned, m.members, key, k)
    return materialize(visits, f"{job_output_dir(spark, 'deidentified_visit_extract', folder)}/extract")


def incremental_visit_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw visits month by month into the cleaned table by merging on visit_id."""
    from carepulse.streaming.incremental import incremental_visit_merge as merge

    m = _model(spark, folder)
    root = job_output_dir(spark, "incremental_visit_merge", folder)
    return merge(spark, m.raw_visits, m.members, m.services, f"{root}/visit_state")


def visit_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """What each monthly delivery added, changed or removed among the cleaned visits."""
    from carepulse.streaming.incremental import visit_change_feed as feed

    m = _model(spark, folder)
    root = job_output_dir(spark, "visit_change_feed", folder)
    return feed(spark, m.raw_visits, m.members, m.services, f"{root}/visit_state")


def quality_fault_injection(spark: SparkSession, folder: str) -> DataFrame:
    """A corrupted copy of the cleaned visits with the default defect counts."""
    from carepulse.operators.fault_injection import as_export_rows, inject_faults

    m = _model(spark, folder)
    arrivals = never_broadcast(m.raw_visits.select("line_no", "recorded_at"))
    kept = m.audited.where(F.col("reason").isNull()).join(arrivals, "line_no")
    return inject_faults(checkpointed(as_export_rows(kept)))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned visits per visit month and arrival-delay band, with the band's share."""
    from carepulse.operators.arrivals import late_arrival_profile as profile

    m = _model(spark, folder)
    return profile(m.audited, m.raw_visits)
