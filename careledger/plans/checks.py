"""The declared check suite: not-null, unique, accepted-value and relationship
checks on every staging table and mart, each reported with its failure count.

Checks are data: :data:`DECLARED` lists them per model and column.  The suite
runs all not-null checks of a model in one aggregate over that model, each
unique and accepted-value check as one grouped count, and each relationship as
one anti join against the parent's distinct keys.  Only one row per check
reaches the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.operators.quality import (
    CONSENT_STATUSES,
    COVERAGE_STATUSES,
    CURRENCIES,
    DEVICE_STATUSES,
    ENROLLMENT_STATUSES,
    PROGRAM_CODES,
)

ISSUE_TYPES = (
    "MISSING_PROVIDER",
    "MISSING_CONSENT",
    "INVALID_ENROLLMENT_STATUS",
    "INVALID_CONSENT_STATUS",
    "INVALID_DEVICE_STATUS",
    "DUPLICATE_PATIENT_EXTERNAL_ID",
    "MISSING_CUSTOMER_MAPPING",
)
ALIGNMENT_STATUSES = ("READY_AND_SOURCE_CANDIDATE", "READY_NOT_SOURCE_CANDIDATE")

NN = "not_null"
UQ = "unique"


def rel(parent: str, field: str) -> tuple[str, str, str]:
    """A relationship check to ``parent.field``."""
    return ("relationships", parent, field)


def accepted(*values) -> tuple[str, tuple]:
    """An accepted-values check."""
    return ("accepted_values", values)


# Declared checks per model and column, in declaration order.
DECLARED: dict[str, dict[str, list]] = {
    "stg_customers": {
        "customer_id": [NN, UQ],
        "customer_code": [NN, UQ],
        "customer_name": [NN],
    },
    "stg_providers": {
        "provider_id": [NN, UQ],
        "provider_external_id": [NN, UQ],
        "customer_id": [NN, rel("stg_customers", "customer_id")],
    },
    "stg_patients": {
        "patient_id": [NN, UQ],
        "patient_external_id": [NN, UQ],
        "customer_id": [NN, rel("stg_customers", "customer_id")],
        "primary_provider_id": [NN, rel("stg_providers", "provider_id")],
    },
    "stg_programs": {
        "program_id": [NN, UQ],
        "program_code": [NN, UQ, accepted(*PROGRAM_CODES)],
        "program_name": [NN],
    },
    "stg_enrollments": {
        "enrollment_id": [NN, UQ],
        "patient_id": [NN, rel("stg_patients", "patient_id")],
        "customer_id": [NN, rel("stg_customers", "customer_id")],
        "provider_id": [NN, rel("stg_providers", "provider_id")],
        "program_id": [NN, rel("stg_programs", "program_id")],
        "program_code": [NN, rel("stg_programs", "program_code")],
        "enrollment_status": [NN, accepted(*ENROLLMENT_STATUSES)],
    },
    "stg_consents": {
        "consent_id": [NN, UQ],
        "enrollment_id": [NN, rel("stg_enrollments", "enrollment_id")],
        "patient_id": [NN, rel("stg_patients", "patient_id")],
        "program_code": [NN, rel("stg_programs", "program_code")],
        "consent_status": [NN, accepted(*CONSENT_STATUSES)],
    },
    "stg_timer_sessions": {
        "timer_session_id": [NN, UQ],
        "enrollment_id": [NN, rel("stg_enrollments", "enrollment_id")],
        "patient_id": [NN, rel("stg_patients", "patient_id")],
        "provider_id": [NN, rel("stg_providers", "provider_id")],
        "program_code": [NN, rel("stg_programs", "program_code")],
        "duration_minutes": [NN],
        "session_date": [NN],
    },
    "stg_device_orders": {
        "device_order_id": [NN, UQ],
        "enrollment_id": [NN, rel("stg_enrollments", "enrollment_id")],
        "patient_id": [NN, rel("stg_patients", "patient_id")],
        "customer_id": [NN, rel("stg_customers", "customer_id")],
        "program_code": [NN, rel("stg_programs", "program_code")],
        "order_status": [NN, accepted(*DEVICE_STATUSES)],
    },
    "stg_coordinator_notes": {
        "coordinator_note_id": [NN, UQ],
        "enrollment_id": [NN, rel("stg_enrollments", "enrollment_id")],
        "patient_id": [NN, rel("stg_patients", "patient_id")],
        "customer_id": [NN, rel("stg_customers", "customer_id")],
        "note_type": [NN],
    },
    "stg_vob_files": {
        "vob_id": [NN, UQ],
        "patient_id": [NN, rel("stg_patients", "patient_id")],
        "customer_id": [NN, rel("stg_customers", "customer_id")],
        "program_code": [NN, rel("stg_programs", "program_code")],
        "coverage_status": [NN, accepted(*COVERAGE_STATUSES)],
    },
    "stg_billing_exports": {
        "export_id": [NN, UQ],
        "patient_id": [NN, rel("stg_patients", "patient_id")],
        "customer_id": [NN, rel("stg_customers", "customer_id")],
        "program_code": [NN, rel("stg_programs", "program_code")],
        "patient_month": [NN],
        "billable_candidate": [NN],
        "currency": [NN, accepted(*CURRENCIES)],
    },
    "stg_customer_roster_uploads": {
        "roster_record_id": [NN, UQ],
        "patient_id": [NN, rel("stg_patients", "patient_id")],
        "customer_id": [NN, rel("stg_customers", "customer_id")],
        "provider_id": [NN, rel("stg_providers", "provider_id")],
        "program_code": [NN, rel("stg_programs", "program_code")],
    },
    "mart_enrollment_funnel": {
        "enrollment_funnel_key": [NN, UQ],
        "customer_id": [NN, rel("stg_customers", "customer_id")],
        "provider_id": [NN, rel("stg_providers", "provider_id")],
        "program_id": [NN, rel("stg_programs", "program_id")],
        "enrollment_status": [NN, accepted(*ENROLLMENT_STATUSES)],
        "enrollment_count": [NN],
        "patient_count": [NN],
    },
    "mart_patient_month": {
        "patient_month_key": [NN, UQ],
        "patient_month": [NN],
        "patient_id": [NN, rel("stg_patients", "patient_id")],
        "customer_id": [NN, rel("stg_customers", "customer_id")],
        "provider_id": [NN, rel("stg_providers", "provider_id")],
        "program_id": [NN, rel("stg_programs", "program_id")],
        "enrollment_status": [accepted(*ENROLLMENT_STATUSES)],
        "consent_status": [accepted(*CONSENT_STATUSES)],
        "device_status": [accepted(*DEVICE_STATUSES)],
        "is_active_enrollment": [NN],
        "has_completed_consent": [NN],
        "has_required_minutes": [NN],
        "is_device_ready": [NN],
        "is_billable_ready": [NN],
    },
    "mart_billable_activity": {
        "billable_activity_key": [NN, UQ, rel("mart_patient_month", "patient_month_key")],
        "patient_month": [NN],
        "patient_id": [NN],
        "customer_id": [NN, rel("stg_customers", "customer_id")],
        "program_code": [NN, rel("stg_programs", "program_code")],
        "is_billable_ready": [NN, accepted(True)],
        "billing_alignment_status": [NN, accepted(*ALIGNMENT_STATUSES)],
    },
    "mart_customer_performance": {
        "customer_performance_key": [NN, UQ],
        "patient_month": [NN],
        "customer_id": [NN, rel("stg_customers", "customer_id")],
        "program_id": [NN, rel("stg_programs", "program_id")],
        "patient_count": [NN],
        "active_patient_count": [NN],
        "consented_patient_count": [NN],
        "timer_minutes": [NN],
        "delayed_device_count": [NN],
        "billable_candidate_count": [NN],
        "billable_ready_patient_count": [NN],
        "billable_readiness_rate": [NN],
    },
    "mart_data_quality_issues": {
        "data_quality_issue_key": [NN, UQ],
        "issue_type": [NN, accepted(*ISSUE_TYPES)],
        "record_type": [NN],
        "record_id": [NN],
    },
}

# Single-purpose subsets used by individual check jobs.
ENROLLMENT_NOT_NULL = [c for c, tests in DECLARED["stg_enrollments"].items() if NN in tests]
DIMENSION_UNIQUE = {
    m: [c for c, tests in DECLARED[m].items() if UQ in tests]
    for m in ("stg_customers", "stg_providers", "stg_patients", "stg_programs")
}
STAGING_ACCEPTED_VALUES = {
    ("stg_enrollments", "enrollment_status"): ENROLLMENT_STATUSES,
    ("stg_consents", "consent_status"): CONSENT_STATUSES,
    ("stg_device_orders", "order_status"): DEVICE_STATUSES,
    ("stg_programs", "program_code"): PROGRAM_CODES,
    ("stg_vob_files", "coverage_status"): COVERAGE_STATUSES,
    ("stg_billing_exports", "currency"): CURRENCIES,
}
DOMAIN_COVERAGE = {
    ("stg_programs", "program_code"): PROGRAM_CODES,
    ("stg_enrollments", "enrollment_status"): ENROLLMENT_STATUSES,
    ("stg_consents", "consent_status"): CONSENT_STATUSES,
    ("stg_device_orders", "order_status"): DEVICE_STATUSES,
}


def declared_checks() -> list[tuple[str, str, str, object]]:
    """Flat list of ``(model, column, test, argument)`` in declaration order."""
    out = []
    for model, columns in DECLARED.items():
        for column, tests in columns.items():
            for test in tests:
                if isinstance(test, str):
                    out.append((model, column, test, None))
                else:
                    out.append((model, column, test[0], test[1:]))
    return out


_RESULT = "model string, column_name string, test_name string, failures bigint"


def _result(df: DataFrame, model: str, column: str, test: str, failures: Column) -> DataFrame:
    return df.select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(test).alias("test_name"),
        failures.cast("bigint").alias("failures"),
    )


def run_suite(tables: dict[str, DataFrame]) -> DataFrame:
    """Failure count of every declared check over written staging tables and marts, given by name.

    Columns: ``model, column_name, test_name, failures, status`` (PASS when
    nothing fails).  Not-null and relationship checks count rows, unique and
    accepted-value checks count values.  A NULL passes all but not-null checks.
    """
    parts: list[DataFrame] = []
    for model, columns in DECLARED.items():
        df = tables[model]
        counters: list[tuple[str, str, Column]] = []
        for column, tests in columns.items():
            c = F.col(column)
            for test in tests:
                if test == NN:
                    counters.append((column, NN, F.count(F.when(c.isNull(), F.lit(1)))))
                elif test == UQ:
                    dup_values = df.where(c.isNotNull()).groupBy(c).count().where(F.col("count") > 1)
                    parts.append(_result(dup_values.agg(F.count(F.lit(1)).alias("n")), model, column, UQ, F.col("n")))
                elif test[0] == "accepted_values":
                    others = df.where(~c.isin(*test[1])).select(column).distinct()
                    parts.append(_result(others.agg(F.count(F.lit(1)).alias("n")), model, column, "accepted_values", F.col("n")))
                elif test[0] == "relationships":
                    parent = tables[test[1]].select(F.col(test[2]).alias(column)).where(F.col(column).isNotNull()).distinct()
                    orphans = df.where(c.isNotNull()).select(column).join(parent, column, "left_anti")
                    parts.append(_result(orphans.agg(F.count(F.lit(1)).alias("n")), model, column, "relationships", F.col("n")))
        if counters:
            agg = df.agg(*[expr.alias(f"_c{i}") for i, (_, _, expr) in enumerate(counters)])
            rows = F.explode(
                F.array(
                    *[
                        F.struct(F.lit(col).alias("column_name"), F.lit(test).alias("test_name"), F.col(f"_c{i}").alias("failures"))
                        for i, (col, test, _) in enumerate(counters)
                    ]
                )
            )
            parts.append(
                agg.select(rows.alias("r")).select(
                    F.lit(model).alias("model"), "r.column_name", "r.test_name", F.col("r.failures").cast("bigint").alias("failures")
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")))
