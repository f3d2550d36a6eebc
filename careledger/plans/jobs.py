"""Runnable jobs: each takes a Spark session and the folder holding the source
tables (``snapshot_lines``, ``vob_feed``, ``billing_feed``, ``roster_feed`` and,
for jobs on whole files, ``archive_files`` and ``feed_files`` as Parquet) and returns a DataFrame.  Jobs that publish files write under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``) unless a root is
given.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.operators import followup, history, quality, reports
from careledger.plans import changes
from careledger.plans import checks as declared
from careledger.plans import loads
from careledger.plans.warehouse import DEFAULT_RUN_TIME, Sources, Warehouse, build, ingest, published_tables
from careledger.session import checkpoint_dir, configure
from careledger.sources import archive, audit, batches, csv_files, export, feeds, masking


def sources(spark: SparkSession, folder: str) -> Sources:
    """The source tables in ``folder``, read with the session settings the warehouse needs."""
    configure(spark)
    return Sources.from_tables(spark, folder)


def warehouse(spark: SparkSession, folder: str, root: str | None = None) -> Warehouse:
    """The warehouse over the source tables in ``folder``.

    Shared tables are written under ``root``, or else in a new folder under the
    cluster's checkpoint folder; without either the plan stays fully lazy.
    """
    store = _root(spark, root, "work") if root or checkpoint_dir(spark) else None
    return Warehouse(sources(spark, folder), store=store)


def _files(spark: SparkSession, folder: str, table: str):
    configure(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def _root(spark: SparkSession, root: str | None, purpose: str) -> str:
    """``root`` as given, or a new folder under the cluster's checkpoint folder."""
    if root:
        return root.rstrip("/")
    base = checkpoint_dir(spark)
    if not base:
        raise ValueError("Give a root folder or set spark.checkpoint.dir to a shared folder")
    return f"{base.rstrip('/')}/careledger-{purpose}-{uuid.uuid4().hex}"


# -- staging ------------------------------------------------------------------


def stg_customers(spark, folder):
    return warehouse(spark, folder).stg.customers


def stg_providers(spark, folder):
    return warehouse(spark, folder).stg.providers


def stg_patients(spark, folder):
    return warehouse(spark, folder).stg.patients


def stg_programs(spark, folder):
    return warehouse(spark, folder).stg.programs


def stg_enrollments(spark, folder):
    return warehouse(spark, folder).stg.enrollments


def stg_consents(spark, folder):
    return warehouse(spark, folder).stg.consents


def stg_timer_sessions(spark, folder):
    return warehouse(spark, folder).stg.timer_sessions


def stg_device_orders(spark, folder):
    return warehouse(spark, folder).stg.device_orders


def stg_coordinator_notes(spark, folder):
    return warehouse(spark, folder).stg.coordinator_notes


def stg_vob_files(spark, folder):
    return warehouse(spark, folder).stg.vob_files


def stg_billing_exports(spark, folder):
    return warehouse(spark, folder).stg.billing_exports


def stg_customer_roster_uploads(spark, folder):
    return warehouse(spark, folder).stg.customer_roster_uploads


# -- grain building blocks ------------------------------------------------------


def observed_months(spark, folder):
    return warehouse(spark, folder).observed_months()


def latest_enrollment(spark, folder):
    return warehouse(spark, folder).latest_enrollment()


def latest_consent(spark, folder):
    return warehouse(spark, folder).latest_consent()


def latest_device_order(spark, folder):
    return warehouse(spark, folder).latest_device_order()


def monthly_activity(spark, folder):
    return warehouse(spark, folder).monthly_activity()


def monthly_billing(spark, folder):
    return warehouse(spark, folder).monthly_billing()


# -- marts --------------------------------------------------------------------


def mart_patient_month(spark, folder):
    return warehouse(spark, folder).patient_month


def mart_enrollment_funnel(spark, folder):
    return warehouse(spark, folder).enrollment_funnel


def mart_billable_activity(spark, folder):
    return warehouse(spark, folder).billable_activity


def mart_customer_performance(spark, folder):
    return warehouse(spark, folder).customer_performance


def mart_data_quality_issues(spark, folder):
    return warehouse(spark, folder).data_quality_issues


# -- data-quality rules ---------------------------------------------------------


def dq_missing_provider(spark, folder):
    return quality.dq_missing_provider(warehouse(spark, folder).stg)


def dq_missing_consent(spark, folder):
    return quality.dq_missing_consent(warehouse(spark, folder).stg)


def dq_invalid_enrollment_status(spark, folder):
    return quality.dq_invalid_enrollment_status(warehouse(spark, folder).stg)


def dq_invalid_consent_status(spark, folder):
    return quality.dq_invalid_consent_status(warehouse(spark, folder).stg)


def dq_invalid_device_status(spark, folder):
    return quality.dq_invalid_device_status(warehouse(spark, folder).stg)


def dq_duplicate_patient_external_id(spark, folder):
    return quality.dq_duplicate_patient_external_id(warehouse(spark, folder).stg)


def dq_missing_customer_mapping(spark, folder):
    return quality.dq_missing_customer_mapping(warehouse(spark, folder).stg)


# -- reports and KPIs -------------------------------------------------------------


def billable_patient_months(spark, folder):
    return warehouse(spark, folder).billable_report


def billable_patient_months_filtered(spark, folder, patient_month=None, customer_id=None, program_code=None, provider_id=None):
    return reports.report_filter(
        warehouse(spark, folder).billable_report,
        patient_month=patient_month,
        customer_id=customer_id,
        program_code=program_code,
        provider_id=provider_id,
    )


def enrollment_funnel_by_customer(spark, folder):
    return reports.enrollment_funnel_by_customer(warehouse(spark, folder).enrollment_funnel)


def consent_conversion_by_program(spark, folder):
    return reports.consent_conversion_by_program(warehouse(spark, folder).patient_month_once())


def timer_utilization_by_provider(spark, folder):
    return warehouse(spark, folder).utilization_report


def patients_at_minimum_by_provider(spark, folder):
    return reports.patients_at_minimum_by_provider(warehouse(spark, folder).utilization_report)


def customer_performance_summary(spark, folder):
    return reports.customer_performance_summary(warehouse(spark, folder).customer_performance)


def data_quality_report(spark, folder):
    return warehouse(spark, folder).dq_report


def issues_by_customer(spark, folder):
    return reports.issues_by_customer(warehouse(spark, folder).dq_report)


def providers_below_full_utilization(spark, folder):
    return reports.providers_below_full_utilization(warehouse(spark, folder).utilization_report)


def candidates_not_ready(spark, folder):
    return reports.candidates_not_ready(warehouse(spark, folder).patient_month)


def readiness_by_month(spark, folder):
    return reports.readiness_by_month(warehouse(spark, folder).customer_performance)


def billable_rows_by_alignment(spark, folder):
    return reports.billable_rows_by_alignment(warehouse(spark, folder).billable_report)


def report_cards(spark, folder):
    return warehouse(spark, folder).report_cards()


def kpi_active_patients(spark, folder):
    return reports.kpi_active_patients(warehouse(spark, folder).patient_month_once())


def kpi_consented_patients(spark, folder):
    return reports.kpi_consented_patients(warehouse(spark, folder).patient_month_once())


def kpi_device_delay(spark, folder):
    return reports.kpi_device_delay(warehouse(spark, folder).patient_month_once())


def kpi_enrollment_conversion(spark, folder):
    return reports.kpi_enrollment_conversion(warehouse(spark, folder).enrollment_funnel)


def kpi_timer_utilization(spark, folder):
    return reports.kpi_timer_utilization(warehouse(spark, folder).patient_month_once())


# -- follow-up lists ---------------------------------------------------------------


def billable_coverage(spark, folder):
    """The payer coverage on record at the end of each billable patient-month."""
    wh = warehouse(spark, folder)
    return followup.billable_coverage(wh.billable_activity, wh.stg.vob_files)


def care_gaps(spark, folder, last_month: dt.date | None = None):
    """Runs of months without timed care for actively enrolled patients, through ``last_month``."""
    if last_month is None:
        raise ValueError("last_month is required")
    wh = warehouse(spark, folder)
    wh.replay_together("enrollments", "timer_sessions", "programs")
    return followup.care_gaps(wh.latest_enrollment(), wh.monthly_activity(), wh.stg.programs, last_month)


def intake_journey(spark, folder):
    """How far every rostered patient has come from upload to care."""
    wh = warehouse(spark, folder)
    wh.replay_together("enrollments", "consents", "timer_sessions")
    stg = wh.stg
    return followup.intake_journey(stg.customer_roster_uploads, stg.vob_files, stg.enrollments, stg.consents, stg.timer_sessions)


def status_at_month_end(spark, folder):
    """Every patient-month by the statuses that held when it ended."""
    wh = warehouse(spark, folder)
    mart = wh.patient_month
    own = F.col("file_path").rlike("^mongo/(enrollments|consents|device_orders)/")
    versions = wh.materialize("status_history", archive.document_versions(wh.archive_lines.where(own), wh.archive_files), ["source_collection"])
    return history.status_at_month_end(mart, versions)


# -- changes to a running warehouse ---------------------------------------------------


def network_onboarding(spark, folder, root: str | None = None):
    """Load a joining network's stored files on top of the current tables and rebuild the marts."""
    files = _files(spark, folder, "archive_files"), _files(spark, folder, "feed_files")
    return changes.onboard_network(warehouse(spark, folder), *files, _root(spark, root, "onboarding"))


def customer_offboarding(spark, folder, customer_id: str | None = None, root: str | None = None):
    """Take a departing clinic out of the archive and feed files."""
    if customer_id is None:
        raise ValueError("customer_id is required")
    return changes.remove_customer(sources(spark, folder), customer_id, _root(spark, root, "offboarding"))


def patient_month_refresh(spark, folder, day: dt.date | None = None, root: str | None = None):
    """Bring the patient-month mart up to date after one day's archive files."""
    if day is None:
        raise ValueError("day is required")
    return changes.refresh_patient_months(sources(spark, folder), day, _root(spark, root, "refresh"))


def masked_raw_copy(spark, folder):
    """Copy all raw documents and feed records for use outside production."""
    wh = warehouse(spark, folder)
    masked = masking.masked_documents(wh.raw_docs).unionByName(masking.masked_records(wh.sources.feed_records(), wh.feed_outcomes))
    copy = wh.materialize("masked", masked, ["source"])
    masking.check_fields(copy)
    return copy


# -- table checks -------------------------------------------------------------------


def check_not_null(spark, folder):
    wh = warehouse(spark, folder)
    return quality.check_not_null(wh.stg.enrollments, declared.ENROLLMENT_NOT_NULL, "enrollment_id")


def check_unique(spark, folder):
    wh = warehouse(spark, folder)
    return quality.check_unique(wh.stg.tables(declared.DIMENSION_UNIQUE), declared.DIMENSION_UNIQUE)


def check_accepted_values(spark, folder):
    wh = warehouse(spark, folder)
    return quality.check_accepted_values(wh.stg.tables(table for table, _ in declared.STAGING_ACCEPTED_VALUES), declared.STAGING_ACCEPTED_VALUES)


def check_relationships(spark, folder):
    stg = warehouse(spark, folder).stg
    return quality.check_relationships(
        stg.enrollments,
        "enrollment_id",
        [
            ("patient_id", stg.patients, "patient_id"),
            ("customer_id", stg.customers, "customer_id"),
            ("provider_id", stg.providers, "provider_id"),
            ("program_id", stg.programs, "program_id"),
            ("program_code", stg.programs, "program_code"),
        ],
    )


def check_parent_consistency(spark, folder):
    wh = warehouse(spark, folder)
    wh.replay_together(*(c for c in archive.COLLECTIONS if c not in ("customers", "programs")))
    return quality.check_parent_consistency(wh.stg)


def check_domain_coverage(spark, folder):
    wh = warehouse(spark, folder)
    return quality.check_domain_coverage(wh.stg.tables(table for table, _ in declared.DOMAIN_COVERAGE), declared.DOMAIN_COVERAGE)


def check_row_rules(spark, folder):
    wh = warehouse(spark, folder)
    raw = wh.raw_docs  # first, so that staging reads it too
    return quality.check_row_rules(wh.stg, raw)


def check_identifier_pattern(spark, folder):
    return quality.check_identifier_pattern(warehouse(spark, folder).stg)


def check_suite(spark, folder):
    wh = warehouse(spark, folder)
    wh.raw_docs  # every collection is checked, so one replay serves them all
    return declared.run_suite(wh.tables())


def check_suite_on_build(spark, folder, root: str | None = None):
    """Build and publish the warehouse, then run every declared check on the published tables."""
    target = _root(spark, root, "warehouse")
    build(spark, warehouse(spark, folder), target)
    results = declared.run_suite(published_tables(spark, target))
    return results.select(
        F.col("model").alias("table_name"), "column_name", F.col("test_name").alias("check_type"), F.col("failures").alias("failure_count")
    )


# -- archive ----------------------------------------------------------------------


def archive_replay(spark, folder, root: str | None = None):
    """Load the whole archive; the run is added to the audit log under ``root``."""
    wh = warehouse(spark, folder, root)
    docs = wh.raw_docs
    if wh.store:
        wh.log_archive_load(f"{wh.store}/audit")
    return docs


def archive_discover(spark, folder, archive_date=None):
    return archive.discover_files(sources(spark, folder).lines, archive_date)


def archive_validate(spark, folder):
    return archive.validate_lines(sources(spark, folder).lines)


def archive_incremental_load(spark, folder, archive_date: dt.date | None = None, root: str | None = None):
    """Load one date's archive files on top of those of earlier dates, as a run of its own."""
    if archive_date is None:
        raise ValueError("archive_date is required")
    return loads.load_archive_day(sources(spark, folder).lines, archive_date, _root(spark, root, "archive-day"))


def archive_file_load(spark, folder, root: str | None = None):
    """Load the archive files as they are stored; one row per attempted file."""
    return loads.load_archive_files(_files(spark, folder, "archive_files"), _root(spark, root, "archive-files"))


def archive_backfill(spark, folder, root: str | None = None):
    """Load the whole archive, one logged run for each snapshot date."""
    return loads.backfill_archive(sources(spark, folder).lines, _root(spark, root, "backfill"))


def document_history(spark, folder, root: str | None = None):
    """Every document's versions, written as a table and read back."""
    wh = Warehouse(sources(spark, folder), store=_root(spark, root, "history"))
    versions = archive.document_versions(wh.archive_lines, wh.archive_files)
    return wh.materialize("document_history", versions, ["source_collection"]).select(versions.columns)


def enrollment_cohort_conversion(spark, folder):
    """Enrollments by the month they were received: how many became active, and how fast."""
    wh = warehouse(spark, folder)
    versions = archive.document_versions(archive.lines_of(wh.sources.lines, "enrollments"), wh.archive_files)
    return history.enrollment_cohort_conversion(versions)


def readiness_restatement(spark, folder, billing_date: dt.date | None = None):
    """Months closed at ``billing_date`` that documents arriving later have changed."""
    if billing_date is None:
        raise ValueError("billing_date is required")
    now = warehouse(spark, folder)
    then = Warehouse(replace(now.sources, lines=archive.lines_until(now.archive_lines, billing_date)), store=f"{now.store}/then" if now.store else None)
    # The feeds are the same at both times, and so is what each archive file holds.
    then.archive_files = now.archive_files.where(F.col("archive_date") <= F.lit(billing_date))
    then.raw_billing = now.raw_billing
    return history.readiness_restatement(then.patient_month, now.patient_month, billing_date.replace(day=1))


def snapshot_file_fingerprint(spark, folder):
    return archive.file_fingerprints(sources(spark, folder).lines)


def archive_export(spark, folder, archive_date: dt.date | None = None, extracted_at: dt.datetime | None = None, root: str | None = None):
    if archive_date is None or extracted_at is None:
        raise ValueError("archive_date and extracted_at are required")
    wh = warehouse(spark, folder)
    target = _root(spark, root, "archive")
    return export.export_snapshot(spark, wh.raw_docs, target, archive_date, extracted_at)


def archive_export_round_trip(spark, folder, archive_date: dt.date | None = None, extracted_at: dt.datetime | None = None, root: str | None = None):
    """Export the current documents and load them back, which must lose and change nothing."""
    if archive_date is None or extracted_at is None:
        raise ValueError("archive_date and extracted_at are required")
    return export.round_trip(spark, warehouse(spark, folder).raw_docs, _root(spark, root, "round-trip"), archive_date, extracted_at)


def table_archive(spark, folder, tables: tuple[str, ...] = (), archive_date: dt.date | None = None, root: str | None = None):
    """Archive typed tables of the folder as dated document snapshots."""
    if not tables or archive_date is None:
        raise ValueError("tables and archive_date are required")
    read = {name: _files(spark, folder, name) for name in tables}
    return export.archive_tables(spark, read, _root(spark, root, "tables"), archive_date, DEFAULT_RUN_TIME)


def batch_delete(spark, folder, tag: str | None = None):
    if tag is None:
        raise ValueError("tag is required")
    wh = warehouse(spark, folder)
    wh.materialize("documents_without_batch", batches.without_batch(wh.raw_docs, tag), ["source_collection"])
    return batches.batch_delete(wh.raw_docs, tag)


def batch_replace(spark, folder, tag: str | None = None):
    """Replace the documents of a batch with those that the stored archive files hold of it."""
    if tag is None:
        raise ValueError("tag is required")
    files = _files(spark, folder, "archive_files")
    delivered = archive.replay(archive.stored_lines(files), archive.summarize_stored_files(files))
    wh = warehouse(spark, folder)
    return wh.materialize("documents_with_new_batch", batches.batch_replace(wh.raw_docs, batches.tagged(delivered, tag), tag), ["source_collection"])


# -- feeds ---------------------------------------------------------------------------


def feed_load(spark, folder, root: str | None = None):
    """Load the three feeds; the run is added to the audit log under ``root``."""
    wh = warehouse(spark, folder, root)
    if wh.store:
        wh.raw_feed_tables()
        wh.log_feed_load(f"{wh.store}/audit")
    return wh.feed_outcomes.select("feed", "file_name", "attempt", "status", "record_count")


def feed_row_errors(spark, folder):
    src = sources(spark, folder)
    recs = src.feed_records()
    parts = [feeds.record_errors(spec, recs[spec.name]) for spec in feeds.FEEDS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def raw_vob_files(spark, folder):
    return warehouse(spark, folder).raw_vob


def raw_billing_exports(spark, folder):
    return warehouse(spark, folder).raw_billing


def raw_roster_uploads(spark, folder):
    return warehouse(spark, folder).raw_roster


def csv_header_check(spark, folder):
    """Which feed files can load by their headers, and the columns that others lack."""
    return feeds.check_headers(spark, csv_files.read_headers(_files(spark, folder, "feed_files")))


def feed_file_records(spark, folder):
    """Every record of every feed file, loadable or not."""
    return csv_files.split_records(_files(spark, folder, "feed_files"))


def feed_file_load(spark, folder, root: str | None = None):
    """Load the feed files as they were sent; one row per attempted file."""
    return loads.load_feed_files(_files(spark, folder, "feed_files"), _root(spark, root, "feed-files"))


def feed_incremental_load(spark, folder, day: dt.date | None = None, root: str | None = None):
    """Load one day's feed files on top of the raw feed tables of earlier days."""
    if day is None:
        raise ValueError("day is required")
    return loads.load_feed_day(sources(spark, folder).feed_records(), day, _root(spark, root, "feed-day"))


# -- audit ---------------------------------------------------------------------------


def load_errors(spark, folder, root: str | None = None):
    """Run both loaders once and list the files they rejected; runs and errors are added to the audit log."""
    wh = warehouse(spark, folder, root)
    if wh.store:
        wh.log_archive_load(f"{wh.store}/audit")
        wh.log_feed_load(f"{wh.store}/audit")
    return wh.load_errors.select("error_stage", "file_path", "source_file_name", "source_row_number")


def recent_load_runs(spark, folder):
    return audit.recent_load_runs(warehouse(spark, folder).load_runs)


def recent_file_loads(spark, folder):
    return audit.recent_file_loads(warehouse(spark, folder).file_load_history)


def check_load_constraints(spark, folder):
    wh = warehouse(spark, folder)
    wh.raw_docs  # every collection is checked, so one replay serves them all
    return audit.check_load_constraints(
        wh.raw_document_tables(), wh.raw_feed_tables(), wh.load_runs, wh.file_load_history, wh.load_errors
    )


def raw_table_counts(spark, folder):
    wh = warehouse(spark, folder)
    docs = wh.raw_docs.groupBy("source_collection").agg(F.count(F.lit(1)).alias("row_count"))
    names = spark.createDataFrame([(c,) for c in archive.COLLECTIONS], "source_collection string")
    doc_counts = names.join(docs, "source_collection", "left").select(
        F.concat(F.lit("mongo_"), "source_collection").alias("table_name"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
    )
    feed_counts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(table).alias("table_name"), "row_count")
        for table, df in wh.raw_feed_tables().items()
    ]
    out = doc_counts
    for part in feed_counts:
        out = out.unionByName(part)
    return out


def ingest_run(spark, folder, root: str | None = None):
    """Load the archive and then the feeds under ``root``; report each loader's outcome."""
    return ingest(warehouse(spark, folder), _root(spark, root, "ingest"))


def warehouse_build(spark, folder, root: str | None = None):
    """Rebuild and publish the whole warehouse; one row count per published object."""
    return build(spark, warehouse(spark, folder), _root(spark, root, "warehouse"))
