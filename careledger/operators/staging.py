"""Staging: one typed, cleaned row per current raw row; sensitive fields left out.

Document models read the raw document table (``source_collection, source_id,
extracted_at, source_updated_at, raw_doc``) and parse only the fields they
publish with one narrow ``from_json``, so names, birth dates, note text and
tracking references are never even materialized.  Feed models read the typed
raw feed tables.  Nothing is filtered, joined or deduplicated here.

Field rules: *t* trims U+0020 spaces and turns empty text into NULL; *U* is t
then upper case; *ts* reads an Extended-JSON ``{"$date": ...}`` value as a UTC
timestamp (bare strings are NULL).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.functions import (
    clean_code,
    clean_text,
    extended_json_timestamp,
    json_boolean,
    json_fields,
    json_integer,
)


# The document fields that staging reads.  All others, such as names, birth dates and note text, stay behind.
DOCUMENT_FIELDS = {
    "customers": ["customer_code", "customer_name", "region", "timezone", "active", "contract_start_date"],
    "providers": ["provider_external_id", "customer_id", "display_name", "specialty", "active"],
    "patients": ["patient_external_id", "customer_id", "primary_provider_id", "state", "active", "created_at"],
    "programs": ["program_code", "program_name", "requires_device", "monthly_minimum_minutes", "active"],
    "enrollments": ["patient_id", "customer_id", "provider_id", "program_id", "program_code", "status", "received_at", "status_updated_at"],
    "consents": ["enrollment_id", "patient_id", "program_code", "status", "method", "requested_at", "completed_at"],
    "timer_sessions": ["enrollment_id", "patient_id", "provider_id", "program_code", "duration_minutes", "session_date", "activity_type"],
    "device_orders": ["enrollment_id", "patient_id", "customer_id", "program_code", "device_type", "status", "ordered_at", "status_updated_at"],
    "coordinator_notes": ["enrollment_id", "patient_id", "customer_id", "note_type", "created_at"],
}


def _documents(raw: DataFrame, collection: str, *others: str) -> DataFrame:
    return raw.where(F.col("source_collection") == collection).select(
        *others,
        "source_id",
        "extracted_at",
        "source_updated_at",
        json_fields(F.col("raw_doc"), DOCUMENT_FIELDS[collection]).alias("d"),
    )


def _d(name: str) -> Column:
    return F.col(f"d.{name}")


def _t(name: str, alias: str | None = None) -> Column:
    return clean_text(_d(name)).alias(alias or name)


def _u(name: str, alias: str | None = None) -> Column:
    return clean_code(_d(name)).alias(alias or name)


def _ts(name: str, alias: str | None = None) -> Column:
    return extended_json_timestamp(_d(name)).alias(alias or name)


_TAIL = ("extracted_at", "source_updated_at")


def stg_customers(raw: DataFrame) -> DataFrame:
    """Clinics: codes, names, region, time zone, active flag, contract start date."""
    docs = _documents(raw, "customers")
    return docs.select(
        F.col("source_id").alias("customer_id"),
        _t("customer_code"),
        _t("customer_name"),
        _t("region"),
        _t("timezone"),
        json_boolean(_d("active")).alias("is_active"),
        F.to_date(extended_json_timestamp(_d("contract_start_date"))).alias("contract_start_date"),
        *_TAIL,
    )


def stg_providers(raw: DataFrame) -> DataFrame:
    """Care providers with their clinic and specialty."""
    docs = _documents(raw, "providers")
    return docs.select(
        F.col("source_id").alias("provider_id"),
        _t("provider_external_id"),
        _t("customer_id"),
        _t("display_name", "provider_name"),
        _t("specialty"),
        json_boolean(_d("active")).alias("is_active"),
        *_TAIL,
    )


def stg_patients(raw: DataFrame) -> DataFrame:
    """Patients without names or birth dates (those fields are never parsed)."""
    docs = _documents(raw, "patients")
    return docs.select(
        F.col("source_id").alias("patient_id"),
        _t("patient_external_id"),
        _t("customer_id"),
        _t("primary_provider_id"),
        _u("state"),
        json_boolean(_d("active")).alias("is_active"),
        _ts("created_at"),
        *_TAIL,
    )


def stg_programs(raw: DataFrame) -> DataFrame:
    """Care programs with their device rule and monthly minimum minutes."""
    docs = _documents(raw, "programs")
    return docs.select(
        F.col("source_id").alias("program_id"),
        _t("program_code"),
        _t("program_name"),
        json_boolean(_d("requires_device")).alias("requires_device"),
        json_integer(_d("monthly_minimum_minutes")).alias("monthly_minimum_minutes"),
        json_boolean(_d("active")).alias("is_active"),
        *_TAIL,
    )


def stg_enrollments(raw: DataFrame, *others: str) -> DataFrame:
    """Enrollments of patients in programs; a string ``updated_at`` is ignored.

    ``others`` names further columns of ``raw`` to keep, such as a version.
    """
    docs = _documents(raw, "enrollments", *others)
    return docs.select(
        *others,
        F.col("source_id").alias("enrollment_id"),
        _t("patient_id"),
        _t("customer_id"),
        _t("provider_id"),
        _t("program_id"),
        _t("program_code"),
        _u("status", "enrollment_status"),
        _ts("received_at"),
        _ts("status_updated_at"),
        *_TAIL,
    )


def stg_consents(raw: DataFrame, *others: str) -> DataFrame:
    """Consents per enrollment with status, method and request/completion times; ``others`` as in :func:`stg_enrollments`."""
    docs = _documents(raw, "consents", *others)
    return docs.select(
        *others,
        F.col("source_id").alias("consent_id"),
        _t("enrollment_id"),
        _t("patient_id"),
        _t("program_code"),
        _u("status", "consent_status"),
        _u("method", "consent_method"),
        _ts("requested_at"),
        _ts("completed_at"),
        *_TAIL,
    )


def stg_timer_sessions(raw: DataFrame) -> DataFrame:
    """Timed care sessions; zero and negative minutes are kept, quoted numbers cast."""
    docs = _documents(raw, "timer_sessions")
    return docs.select(
        F.col("source_id").alias("timer_session_id"),
        _t("enrollment_id"),
        _t("patient_id"),
        _t("provider_id"),
        _t("program_code"),
        json_integer(_d("duration_minutes")).alias("duration_minutes"),
        F.to_date(extended_json_timestamp(_d("session_date"))).alias("session_date"),
        _u("activity_type"),
        *_TAIL,
    )


def stg_device_orders(raw: DataFrame, *others: str) -> DataFrame:
    """Monitoring device orders without tracking references; ``others`` as in :func:`stg_enrollments`."""
    docs = _documents(raw, "device_orders", *others)
    return docs.select(
        *others,
        F.col("source_id").alias("device_order_id"),
        _t("enrollment_id"),
        _t("patient_id"),
        _t("customer_id"),
        _t("program_code"),
        _t("device_type"),
        _u("status", "order_status"),
        _ts("ordered_at"),
        _ts("status_updated_at"),
        *_TAIL,
    )


def stg_coordinator_notes(raw: DataFrame) -> DataFrame:
    """Coordinator notes as metadata only: no note text, no coordinator name."""
    docs = _documents(raw, "coordinator_notes")
    return docs.select(
        F.col("source_id").alias("coordinator_note_id"),
        _t("enrollment_id"),
        _t("patient_id"),
        _t("customer_id"),
        _u("note_type"),
        _ts("created_at"),
        *_TAIL,
    )


def _ft(name: str, alias: str | None = None) -> Column:
    return clean_text(F.col(name)).alias(alias or name)


def _fu(name: str, alias: str | None = None) -> Column:
    return clean_code(F.col(name)).alias(alias or name)


_FEED_TAIL = ("source_file_name", "source_row_number")


def stg_vob_files(raw_vob: DataFrame) -> DataFrame:
    """Benefits verifications without member references; ids copied untouched."""
    return raw_vob.select(
        "vob_id",
        "patient_id",
        "customer_id",
        _ft("payer_name"),
        _fu("coverage_status"),
        "verified_on",
        _ft("program", "program_code"),
        "estimated_copay",
        *_FEED_TAIL,
    )


def stg_billing_exports(raw_billing: DataFrame) -> DataFrame:
    """Billing exports; the month is kept as sent, ids copied untouched."""
    return raw_billing.select(
        "export_id",
        "patient_id",
        "customer_id",
        "patient_month",
        _ft("program", "program_code"),
        "billable_candidate",
        "amount",
        _fu("currency"),
        "exported_at",
        *_FEED_TAIL,
    )


def stg_customer_roster_uploads(raw_roster: DataFrame) -> DataFrame:
    """Roster uploads without names, birth dates or phones; ids copied untouched."""
    return raw_roster.select(
        "roster_record_id",
        "customer_id",
        "patient_id",
        "provider_id",
        _fu("state"),
        _ft("program_interest", "program_code"),
        "uploaded_at",
        *_FEED_TAIL,
    )


DOCUMENT_MODELS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "stg_customers": stg_customers,
    "stg_providers": stg_providers,
    "stg_patients": stg_patients,
    "stg_programs": stg_programs,
    "stg_enrollments": stg_enrollments,
    "stg_consents": stg_consents,
    "stg_timer_sessions": stg_timer_sessions,
    "stg_device_orders": stg_device_orders,
    "stg_coordinator_notes": stg_coordinator_notes,
}

FEED_MODELS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "stg_vob_files": ("vob_files", stg_vob_files),
    "stg_billing_exports": ("billing_exports", stg_billing_exports),
    "stg_customer_roster_uploads": ("customer_roster_upload", stg_customer_roster_uploads),
}
