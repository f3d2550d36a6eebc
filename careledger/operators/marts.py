"""The five marts: patient months, enrollment funnel, billable activity,
customer performance and the data-quality review queue.

Readiness attaches the *current* enrollment, consent and device order of a
patient's program to every observed month; only the flags test the month's
cutoff (the month start plus one calendar month, exclusive).  A later decline
therefore removes earlier readiness, and flags are NULL when the record they
test is missing (SQL three-valued logic).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.functions import cutoff_for, ratio, surrogate_key
from careledger.operators.latest import latest_consent, latest_device_order, latest_enrollment
from careledger.operators.layers import Staging
from careledger.operators.measures import spine_with_measures

PATIENT_MONTH_COLUMNS = (
    "patient_month_key",
    "patient_month",
    "patient_id",
    "customer_id",
    "customer_name",
    "provider_id",
    "provider_name",
    "program_id",
    "program_code",
    "program_name",
    "enrollment_id",
    "enrollment_status",
    "enrollment_received_at",
    "consent_id",
    "consent_status",
    "consent_completed_at",
    "device_order_id",
    "device_type",
    "device_status",
    "requires_device",
    "monthly_minimum_minutes",
    "timer_session_count",
    "timer_minutes",
    "billing_export_count",
    "source_billable_candidate",
    "billing_amount",
    "currency",
    "is_active_enrollment",
    "has_completed_consent",
    "has_required_minutes",
    "is_device_ready",
    "is_billable_ready",
)


def month_text(c: Column) -> Column:
    """A month as ``yyyy-MM-dd`` text for keys."""
    return F.date_format(c, "yyyy-MM-dd")


# ---------------------------------------------------------------------------
# Readiness predicates over a patient-month row


def is_active_enrollment() -> Column:
    """Current enrollment is ACTIVE with its status time (else receipt time) before the cutoff."""
    cutoff = cutoff_for(F.col("patient_month"))
    when = F.coalesce(F.col("enrollment_status_updated_at"), F.col("enrollment_received_at"))
    return (F.col("enrollment_status") == "ACTIVE") & (when < cutoff)


def has_completed_consent() -> Column:
    """Current consent is COMPLETED before the cutoff; no fallback time."""
    return (F.col("consent_status") == "COMPLETED") & (F.col("consent_completed_at") < cutoff_for(F.col("patient_month")))


def has_required_minutes() -> Column:
    """Minutes reach the program minimum, a NULL on either side counting as 0."""
    return F.coalesce(F.col("timer_minutes"), F.lit(0)) >= F.coalesce(F.col("monthly_minimum_minutes"), F.lit(0))


def is_device_ready() -> Column:
    """False without a program; true when no device is required; else delivered before the cutoff."""
    delivered = (F.col("device_status") == "DELIVERED") & (
        F.col("device_status_updated_at") < cutoff_for(F.col("patient_month"))
    )
    return (
        F.when(F.col("program_id").isNull(), F.lit(False))
        .when(F.col("requires_device") == F.lit(False), F.lit(True))
        .otherwise(delivered)
    )


def is_billable_ready() -> Column:
    """Known program and all four readiness flags, in SQL three-valued logic."""
    return (
        F.col("program_id").isNotNull()
        & F.col("is_active_enrollment")
        & F.col("has_completed_consent")
        & F.col("has_required_minutes")
        & F.col("is_device_ready")
    )


# ---------------------------------------------------------------------------
# Marts


def mart_patient_month(stg: Staging) -> DataFrame:
    """One row per patient, program code and observed month with states, measures and flags.

    Joins use plain equality, so NULL keys match nothing; programs are found by
    code, so a repeated code repeats rows.  The customer is the patient's, else
    the enrollment's, else billing's; the provider is the patient's primary
    provider, else the enrollment's.  All joins are left joins of dimension-
    or state-sized sides onto the spine; AQE turns the small ones into
    broadcasts from runtime sizes.
    """
    spine = spine_with_measures(stg.enrollments, stg.consents, stg.timer_sessions, stg.device_orders, stg.billing_exports)
    keys = ["patient_id", "program_code"]
    enr = latest_enrollment(stg.enrollments).select(
        *keys,
        "enrollment_id",
        F.col("customer_id").alias("enrollment_customer_id"),
        F.col("provider_id").alias("enrollment_provider_id"),
        "enrollment_status",
        F.col("received_at").alias("enrollment_received_at"),
        F.col("status_updated_at").alias("enrollment_status_updated_at"),
    )
    con = latest_consent(stg.consents).select(
        *keys, "consent_id", "consent_status", F.col("completed_at").alias("consent_completed_at")
    )
    dev = latest_device_order(stg.device_orders).select(
        *keys,
        "device_order_id",
        "device_type",
        F.col("order_status").alias("device_status"),
        F.col("status_updated_at").alias("device_status_updated_at"),
    )
    patients = stg.patients.select(
        "patient_id",
        F.col("customer_id").alias("patient_customer_id"),
        F.col("primary_provider_id").alias("patient_provider_id"),
    )
    programs = stg.programs.select("program_id", "program_code", "program_name", "requires_device", "monthly_minimum_minutes")
    customers = stg.customers.select("customer_id", "customer_name")
    providers = stg.providers.select("provider_id", "provider_name")

    pm = (
        spine.join(enr, keys, "left")
        .join(con, keys, "left")
        .join(dev, keys, "left")
        .join(patients, "patient_id", "left")
        .join(programs, "program_code", "left")
        .withColumn(
            "customer_id",
            F.coalesce("patient_customer_id", "enrollment_customer_id", "billing_customer_id"),
        )
        .withColumn("provider_id", F.coalesce("patient_provider_id", "enrollment_provider_id"))
        .join(customers, "customer_id", "left")
        .join(providers, "provider_id", "left")
    )
    pm = (
        pm.withColumn("is_active_enrollment", is_active_enrollment())
        .withColumn("has_completed_consent", has_completed_consent())
        .withColumn("has_required_minutes", has_required_minutes())
        .withColumn("is_device_ready", is_device_ready())
        .withColumn("is_billable_ready", is_billable_ready())
        .withColumn(
            "patient_month_key",
            surrogate_key(F.col("patient_id"), F.col("program_code"), month_text(F.col("patient_month"))),
        )
    )
    return pm.select(*PATIENT_MONTH_COLUMNS)


def mart_enrollment_funnel(stg: Staging) -> DataFrame:
    """All enrollments (not only current ones) by customer, provider, program and status.

    Names come from lookups by the enrollment's own ids; programs by id.  The
    key leaves out ``program_code``, so it can repeat.  The distinct patient
    count is planned as a two-level aggregate keyed first by the group and the
    patient, which spreads a very large group over many tasks.
    """
    groups = [
        "customer_id",
        "customer_name",
        "provider_id",
        "provider_name",
        "program_id",
        "program_code",
        "program_name",
        "enrollment_status",
    ]
    joined = (
        stg.enrollments.join(stg.customers.select("customer_id", "customer_name"), "customer_id", "left")
        .join(stg.providers.select("provider_id", "provider_name"), "provider_id", "left")
        .join(stg.programs.select("program_id", "program_name"), "program_id", "left")
    )
    funnel = joined.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("enrollment_count"),
        F.count_distinct("patient_id").alias("patient_count"),
        F.min("received_at").alias("first_received_at"),
        F.max("status_updated_at").alias("latest_status_updated_at"),
    )
    key = surrogate_key(
        F.col("customer_id"), F.col("provider_id"), F.col("program_id"), F.col("enrollment_status"), null_token="MISSING"
    )
    return funnel.select(key.alias("enrollment_funnel_key"), *groups, "enrollment_count", "patient_count",
                         "first_received_at", "latest_status_updated_at")


BILLABLE_COLUMNS = (
    "billable_activity_key",
    "patient_month",
    "patient_id",
    "customer_id",
    "customer_name",
    "provider_id",
    "provider_name",
    "program_id",
    "program_code",
    "program_name",
    "enrollment_id",
    "consent_id",
    "device_order_id",
    "timer_minutes",
    "monthly_minimum_minutes",
    "device_status",
    "source_billable_candidate",
    "billing_amount",
    "currency",
    "is_billable_ready",
    "billing_alignment_status",
)


def mart_billable_activity(pm: DataFrame) -> DataFrame:
    """Ready patient months, labelled by whether the billing export also flags them."""
    return (
        pm.where(F.col("is_billable_ready"))
        .withColumn("billable_activity_key", F.col("patient_month_key"))
        .withColumn(
            "billing_alignment_status",
            F.when(F.col("source_billable_candidate"), F.lit("READY_AND_SOURCE_CANDIDATE")).otherwise(
                F.lit("READY_NOT_SOURCE_CANDIDATE")
            ),
        )
        .select(*BILLABLE_COLUMNS)
    )


def distinct_patients_where(df: DataFrame, groups: list[str], measures: dict[str, Column], sums: dict[str, Column] | None = None) -> DataFrame:
    """Distinct non-NULL patients per group meeting each predicate, without ``Expand``.

    First aggregates to one row per group and patient (``bool_or`` of each
    predicate), then counts patients per group.  Both steps combine map-side,
    so several distinct counts cost two shuffles of narrow rows instead of a
    copy of every row per count.  ``sums`` are plain sums carried through.
    """
    sums = sums or {}
    per_patient = df.groupBy(*groups, "patient_id").agg(
        *[F.max(F.coalesce(pred, F.lit(False))).alias(name) for name, pred in measures.items()],
        *[F.sum(expr).alias(name) for name, expr in sums.items()],
    )
    has_patient = F.col("patient_id").isNotNull()
    return per_patient.groupBy(*groups).agg(
        *[F.count(F.when(has_patient & F.col(name), F.lit(1))).alias(name) for name in measures],
        *[F.sum(name).alias(name) for name in sums],
    )


def mart_customer_performance(pm: DataFrame) -> DataFrame:
    """Per month, customer and program: patients, active, consented, delayed, candidates, ready, minutes.

    ``billable_readiness_rate`` is ready / patients, exact, to 4 places.
    """
    groups = ["patient_month", "customer_id", "customer_name", "program_id", "program_code", "program_name"]
    counted = distinct_patients_where(
        pm,
        groups,
        {
            "patient_count": F.lit(True),
            "active_patient_count": F.col("is_active_enrollment"),
            "consented_patient_count": F.col("has_completed_consent"),
            "delayed_device_count": F.col("device_status") == "DELAYED",
            "billable_candidate_count": F.col("source_billable_candidate"),
            "billable_ready_patient_count": F.col("is_billable_ready"),
        },
        {"timer_minutes": F.col("timer_minutes")},
    )
    key = surrogate_key(F.col("customer_id"), F.col("program_id"), month_text(F.col("patient_month")), null_token="MISSING")
    return counted.select(
        key.alias("customer_performance_key"),
        *groups,
        "patient_count",
        "active_patient_count",
        "consented_patient_count",
        F.col("timer_minutes").cast("bigint").alias("timer_minutes"),
        "delayed_device_count",
        "billable_candidate_count",
        "billable_ready_patient_count",
        ratio(F.col("billable_ready_patient_count"), F.col("patient_count"), 4).alias("billable_readiness_rate"),
    )
