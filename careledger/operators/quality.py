"""Data-quality rules (the review queue) and declared table checks.

The seven ``dq_`` rules flag records for people to review; unlike the table
checks, they treat a NULL reference or status as a problem.  The table checks
return failing rows (an empty result passes) and let NULLs pass where a
database constraint would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.functions import json_fields, surrogate_key
from careledger.operators.layers import Staging

# Supported status and code domains of the warehouse.
ENROLLMENT_STATUSES = ("RECEIVED", "ELIGIBLE", "CONSENTED", "ONBOARDED", "ACTIVE", "DECLINED")
CONSENT_STATUSES = ("PENDING", "COMPLETED", "DECLINED")
DEVICE_STATUSES = ("ORDERED", "SHIPPED", "DELIVERED", "DELAYED")
PROGRAM_CODES = ("RPM", "RTM", "CCM", "CoCM", "APCM")
COVERAGE_STATUSES = ("ACTIVE", "INACTIVE", "PENDING")
CURRENCIES = ("USD",)
# Programs that ship a monitoring device.
DEVICE_PROGRAMS = ("RPM", "RTM")

# Fixed review messages, one per rule.
ISSUE_DETAILS = {
    "MISSING_PROVIDER": "Primary provider is missing or does not map to staging providers.",
    "MISSING_CONSENT": "Enrollment has no matching consent record.",
    "INVALID_ENROLLMENT_STATUS": "Enrollment status is outside the supported status set.",
    "INVALID_CONSENT_STATUS": "Consent status is outside the supported status set.",
    "INVALID_DEVICE_STATUS": "Device status is outside the supported status set.",
    "DUPLICATE_PATIENT_EXTERNAL_ID": "Patient external ID appears on more than one patient record.",
    "MISSING_CUSTOMER_MAPPING": "Patient customer is missing or does not map to staging customers.",
}

ISSUE_COLUMNS = ("issue_type", "record_type", "record_id", "customer_id", "patient_id", "issue_details")


def _issues(df: DataFrame, issue_type: str, record_type: str, record_id: str) -> DataFrame:
    return df.select(
        F.lit(issue_type).alias("issue_type"),
        F.lit(record_type).alias("record_type"),
        F.col(record_id).alias("record_id"),
        F.col("customer_id"),
        F.col("patient_id"),
        F.lit(ISSUE_DETAILS[issue_type]).alias("issue_details"),
    )


def outside(c: Column, values: Sequence[str]) -> Column:
    """NULL or not one of ``values``."""
    return ~F.coalesce(c.isin(*values), F.lit(False))


def dq_missing_provider(stg: Staging) -> DataFrame:
    """Patients whose primary provider is NULL or names no staged provider."""
    known = stg.providers.select(F.col("provider_id").alias("primary_provider_id"))
    orphans = stg.patients.join(known, "primary_provider_id", "left_anti")
    return _issues(orphans, "MISSING_PROVIDER", "patient", "patient_id")


def dq_missing_consent(stg: Staging) -> DataFrame:
    """Enrollments no consent points to by ``enrollment_id``, whatever its status."""
    pointed = stg.consents.select("enrollment_id").where(F.col("enrollment_id").isNotNull())
    orphans = stg.enrollments.join(pointed, "enrollment_id", "left_anti")
    return _issues(orphans, "MISSING_CONSENT", "enrollment", "enrollment_id")


def dq_invalid_enrollment_status(stg: Staging) -> DataFrame:
    """Enrollments whose status is NULL or outside the six supported statuses."""
    bad = stg.enrollments.where(outside(F.col("enrollment_status"), ENROLLMENT_STATUSES))
    return _issues(bad, "INVALID_ENROLLMENT_STATUS", "enrollment", "enrollment_id")


def dq_invalid_consent_status(stg: Staging) -> DataFrame:
    """Consents whose status is NULL or outside the three; customer from the enrollment."""
    bad = stg.consents.where(outside(F.col("consent_status"), CONSENT_STATUSES))
    enrollments = stg.enrollments.select("enrollment_id", "customer_id")
    return _issues(bad.join(enrollments, "enrollment_id", "left"), "INVALID_CONSENT_STATUS", "consent", "consent_id")


def dq_invalid_device_status(stg: Staging) -> DataFrame:
    """Device orders whose status is NULL or outside the four supported statuses."""
    bad = stg.device_orders.where(outside(F.col("order_status"), DEVICE_STATUSES))
    return _issues(bad, "INVALID_DEVICE_STATUS", "device_order", "device_order_id")


def dq_duplicate_patient_external_id(stg: Staging) -> DataFrame:
    """Every patient whose non-NULL external id is carried by two or more patients."""
    shared = (
        stg.patients.where(F.col("patient_external_id").isNotNull())
        .groupBy("patient_external_id")
        .count()
        .where(F.col("count") > 1)
        .select("patient_external_id")
    )
    dups = stg.patients.join(shared, "patient_external_id", "left_semi")
    return _issues(dups, "DUPLICATE_PATIENT_EXTERNAL_ID", "patient", "patient_id")


def dq_missing_customer_mapping(stg: Staging) -> DataFrame:
    """Patients whose customer is NULL or names no staged customer."""
    known = stg.customers.select("customer_id")
    return _issues(stg.patients.join(known, "customer_id", "left_anti"), "MISSING_CUSTOMER_MAPPING", "patient", "patient_id")


DQ_RULES = (
    dq_missing_provider,
    dq_missing_consent,
    dq_invalid_enrollment_status,
    dq_invalid_consent_status,
    dq_invalid_device_status,
    dq_duplicate_patient_external_id,
    dq_missing_customer_mapping,
)


def mart_data_quality_issues(stg: Staging) -> DataFrame:
    """All seven rules stacked, repeats kept, with a stable issue key."""
    stacked = None
    for rule in DQ_RULES:
        part = rule(stg)
        stacked = part if stacked is None else stacked.unionByName(part)
    key = surrogate_key(F.col("issue_type"), F.col("record_type"), F.coalesce(F.col("record_id"), F.lit("MISSING")))
    return stacked.select(key.alias("data_quality_issue_key"), *ISSUE_COLUMNS)


# ---------------------------------------------------------------------------
# Table checks


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def check_not_null(df: DataFrame, columns: Sequence[str], id_column: str) -> DataFrame:
    """One row per (column, record) where a declared not-null column is NULL."""
    return _union_all(
        [
            df.where(F.col(c).isNull()).select(F.lit(c).alias("column_name"), F.col(id_column).cast("string").alias("record_id"))
            for c in columns
        ]
    )


def check_unique(tables: dict[str, DataFrame], declared: dict[str, Sequence[str]]) -> DataFrame:
    """Repeated non-NULL values of declared unique columns with their counts."""
    parts = []
    for table, columns in declared.items():
        for c in columns:
            parts.append(
                tables[table]
                .where(F.col(c).isNotNull())
                .groupBy(F.col(c).cast("string").alias("value"))
                .agg(F.count(F.lit(1)).alias("occurrences"))
                .where(F.col("occurrences") > 1)
                .select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "value", "occurrences")
            )
    return _union_all(parts)


def check_accepted_values(tables: dict[str, DataFrame], domains: dict[tuple[str, str], Sequence[str]]) -> DataFrame:
    """Values outside each declared domain with their row counts; NULL passes."""
    parts = []
    for (table, c), values in domains.items():
        parts.append(
            tables[table]
            .where(F.col(c).isNotNull() & ~F.col(c).isin(*values))
            .groupBy(F.col(c).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "value", "row_count")
        )
    return _union_all(parts)


def check_relationships(child: DataFrame, id_column: str, relations: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Child rows whose non-NULL foreign key names no parent value; NULL passes.

    ``relations`` holds ``(column, parent, parent_column)``.  The parent side is
    its distinct key values, so the anti join never multiplies rows.
    """
    parts = []
    for c, parent, parent_column in relations:
        keys = parent.select(F.col(parent_column).alias(c)).where(F.col(c).isNotNull()).distinct()
        parts.append(
            child.where(F.col(c).isNotNull())
            .join(keys, c, "left_anti")
            .select(F.lit(c).alias("column_name"), F.col(id_column).alias("record_id"), F.col(c).cast("string").alias("value"))
        )
    return _union_all(parts)


def check_parent_consistency(stg: Staging) -> DataFrame:
    """Records whose copied attributes disagree with their parent's, or whose parent is missing.

    Comparisons are NULL-safe; a missing parent fails every rule on the record.
    """
    prov = stg.providers.select(F.col("provider_id").alias("primary_provider_id"), F.col("customer_id").alias("p_customer"))
    pat = stg.patients.select("patient_id", F.col("customer_id").alias("p_customer"), F.col("primary_provider_id").alias("p_provider"))
    enr = stg.enrollments.select("enrollment_id", F.col("patient_id").alias("e_patient"), F.col("program_code").alias("e_program"))

    def rule(df: DataFrame, name: str, id_col: str, ok: Column, found: Column) -> DataFrame:
        return df.where(~(found & ok)).select(F.lit(name).alias("rule"), F.col(id_col).alias("record_id"))

    patients = stg.patients.join(prov.withColumn("_found", F.lit(True)), "primary_provider_id", "left")
    enrollments = stg.enrollments.join(pat.withColumn("_found", F.lit(True)), "patient_id", "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    parts = [
        rule(patients, "PATIENT_PROVIDER_CUSTOMER", "patient_id", F.col("customer_id").eqNullSafe(F.col("p_customer")), found),
        rule(enrollments, "ENROLLMENT_CUSTOMER", "enrollment_id", F.col("customer_id").eqNullSafe(F.col("p_customer")), found),
        rule(enrollments, "ENROLLMENT_PROVIDER", "enrollment_id", F.col("provider_id").eqNullSafe(F.col("p_provider")), found),
    ]
    enr_found = enr.withColumn("_found", F.lit(True))
    consents = stg.consents.join(enr_found, "enrollment_id", "left")
    parts += [
        rule(consents, "CONSENT_PATIENT", "consent_id", F.col("patient_id").eqNullSafe(F.col("e_patient")), found),
        rule(consents, "CONSENT_PROGRAM", "consent_id", F.col("program_code").eqNullSafe(F.col("e_program")), found),
    ]
    for df, name, id_col in (
        (stg.timer_sessions, "SESSION_PATIENT", "timer_session_id"),
        (stg.device_orders, "DEVICE_PATIENT", "device_order_id"),
        (stg.coordinator_notes, "NOTE_PATIENT", "coordinator_note_id"),
    ):
        joined = df.join(enr_found, "enrollment_id", "left")
        parts.append(rule(joined, name, id_col, F.col("patient_id").eqNullSafe(F.col("e_patient")), found))
    return _union_all(parts)


def check_domain_coverage(tables: dict[str, DataFrame], domains: dict[tuple[str, str], Sequence[str]]) -> DataFrame:
    """Differences between observed distinct values and each domain: MISSING or UNEXPECTED.

    A NULL observed value is UNEXPECTED.  The domain side is a handful of
    literals; the observed side is aggregated to distinct values first.
    """
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for (table, c), values in domains.items():
        observed = tables[table].select(F.col(c).cast("string").alias("value")).distinct()
        domain = spark.createDataFrame([(v,) for v in values], "value string")
        missing = domain.join(observed.where(F.col("value").isNotNull()), "value", "left_anti").select(
            "value", F.lit("MISSING").alias("problem")
        )
        unexpected = observed.where(F.col("value").isNull() | ~F.col("value").isin(*values)).select(
            "value", F.lit("UNEXPECTED").alias("problem")
        )
        parts.append(
            missing.unionByName(unexpected).select(
                F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "value", "problem"
            )
        )
    return _union_all(parts)


def check_row_rules(stg: Staging, raw_docs: DataFrame) -> DataFrame:
    """Non-positive session minutes, device orders outside monitoring programs, missing batch tags.

    A NULL value fails.  The batch tag is the raw document's top-level
    ``seed_batch``.
    """
    sessions = stg.timer_sessions.where(~F.coalesce(F.col("duration_minutes") > 0, F.lit(False))).select(
        F.lit("POSITIVE_DURATION").alias("rule"), F.lit("timer_session").alias("record_type"), F.col("timer_session_id").alias("record_id")
    )
    devices = stg.device_orders.where(outside(F.col("program_code"), DEVICE_PROGRAMS)).select(
        F.lit("DEVICE_PROGRAM").alias("rule"), F.lit("device_order").alias("record_type"), F.col("device_order_id").alias("record_id")
    )
    untagged = raw_docs.where(batch_tag(F.col("raw_doc")).isNull()).select(
        F.lit("BATCH_TAG").alias("rule"), F.col("source_collection").alias("record_type"), F.col("source_id").alias("record_id")
    )
    return _union_all([sessions, devices, untagged])


def batch_tag(raw_doc: Column) -> Column:
    """The document's top-level ``seed_batch`` as text (NULL when missing or JSON null)."""
    return json_fields(raw_doc, ["seed_batch"])["seed_batch"]


def check_identifier_pattern(stg: Staging) -> DataFrame:
    """Identifiers that do not look synthetic; a NULL fails (case-sensitive)."""
    def failing(df: DataFrame, rule: str, id_col: str, c: str, ok: Column) -> DataFrame:
        return df.where(~F.coalesce(ok, F.lit(False))).select(
            F.lit(rule).alias("rule"), F.col(id_col).alias("record_id"), F.col(c).alias("value")
        )

    return _union_all(
        [
            failing(stg.customers, "CUSTOMER_CODE", "customer_id", "customer_code", F.col("customer_code").endswith("_DEMO")),
            failing(stg.providers, "PROVIDER_EXTERNAL_ID", "provider_id", "provider_external_id", F.col("provider_external_id").startswith("DEMO-")),
            failing(stg.patients, "PATIENT_EXTERNAL_ID", "patient_id", "patient_external_id", F.col("patient_external_id").startswith("DEMO-")),
        ]
    )
