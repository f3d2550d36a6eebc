"""Patient-program-month grain: the observed-month spine and monthly measures.

A patient month is the first day of a UTC calendar month, except that billing
exports keep the month exactly as sent (a mid-month date is its own row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions import month_start

KEYS = ("patient_id", "program_code", "patient_month")


def _activity_months(enrollments: DataFrame, consents: DataFrame, sessions: DataFrame, devices: DataFrame, billing: DataFrame) -> list[DataFrame]:
    return [
        enrollments.select("patient_id", "program_code", month_start(F.col("received_at")).alias("patient_month")),
        consents.select("patient_id", "program_code", month_start(F.col("requested_at")).alias("patient_month")),
        sessions.select("patient_id", "program_code", month_start(F.col("session_date")).alias("patient_month")),
        devices.select("patient_id", "program_code", month_start(F.col("ordered_at")).alias("patient_month")),
        billing.select("patient_id", "program_code", F.col("patient_month")),
    ]


def observed_months(enrollments: DataFrame, consents: DataFrame, sessions: DataFrame, devices: DataFrame, billing: DataFrame) -> DataFrame:
    """Distinct (patient, program code, month) over the five activity sources.

    Rows without a date are dropped; NULL patients or codes are kept as
    values; months without activity are not filled in.
    """
    parts = _activity_months(enrollments, consents, sessions, devices, billing)
    spine = parts[0]
    for part in parts[1:]:
        spine = spine.unionByName(part)
    return spine.where(F.col("patient_month").isNotNull()).distinct()


def monthly_activity(sessions: DataFrame) -> DataFrame:
    """Session count and summed minutes per patient, program code and month.

    NULL keys, including a NULL month, form their own groups; minutes are NULL
    only when every session's minutes are NULL.
    """
    return (
        sessions.groupBy(
            "patient_id", "program_code", month_start(F.col("session_date")).alias("patient_month")
        )
        .agg(
            F.count(F.lit(1)).alias("timer_session_count"),
            F.sum(F.col("duration_minutes").cast("bigint")).alias("timer_minutes"),
        )
    )


def monthly_billing(billing: DataFrame) -> DataFrame:
    """Billing exports per patient, program code and month as sent.

    Any true candidate flag wins over false, false over NULL; amounts are
    summed across candidates and currencies.
    """
    return billing.groupBy("patient_id", "program_code", "patient_month").agg(
        F.max("customer_id").alias("customer_id"),
        F.count(F.lit(1)).alias("billing_export_count"),
        F.max("billable_candidate").alias("source_billable_candidate"),
        F.sum("amount").alias("billing_amount"),
        F.max("currency").alias("currency"),
    )


def spine_with_measures(enrollments: DataFrame, consents: DataFrame, sessions: DataFrame, devices: DataFrame, billing: DataFrame) -> DataFrame:
    """The observed-month spine with session and billing measures, in one aggregate.

    Equivalent to the spine left-joined to :func:`monthly_activity` and
    :func:`monthly_billing` on all three keys, but the five sources are
    projected to one narrow shape, unioned and aggregated once with map-side
    combining.  Spine rows with a NULL patient or program code match no
    measure under plain equality, so their measures are blanked.
    """
    typed_nulls = {
        "sessions": F.lit(None).cast("bigint"),
        "minutes": F.lit(None).cast("bigint"),
        "exports": F.lit(None).cast("bigint"),
        "candidate": F.lit(None).cast("boolean"),
        "amount": F.lit(None).cast("decimal(12,2)"),
        "currency": F.lit(None).cast("string"),
        "bill_customer": F.lit(None).cast("string"),
    }

    def shape(df: DataFrame, month, **measures) -> DataFrame:
        cols = {**typed_nulls, **measures}
        return df.select(
            "patient_id",
            "program_code",
            month.alias("patient_month"),
            *[cols[name].alias(name) for name in typed_nulls],
        )

    parts = [
        shape(enrollments, month_start(F.col("received_at"))),
        shape(consents, month_start(F.col("requested_at"))),
        shape(
            sessions,
            month_start(F.col("session_date")),
            sessions=F.lit(1).cast("bigint"),
            minutes=F.col("duration_minutes").cast("bigint"),
        ),
        shape(devices, month_start(F.col("ordered_at"))),
        shape(
            billing,
            F.col("patient_month"),
            exports=F.lit(1).cast("bigint"),
            candidate=F.col("billable_candidate"),
            amount=F.col("amount"),
            currency=F.col("currency"),
            bill_customer=F.col("customer_id"),
        ),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    agg = (
        stacked.where(F.col("patient_month").isNotNull())
        .groupBy(*KEYS)
        .agg(
            F.sum("sessions").alias("timer_session_count"),
            F.sum("minutes").alias("timer_minutes"),
            F.sum("exports").alias("billing_export_count"),
            F.max("candidate").alias("source_billable_candidate"),
            F.sum("amount").alias("billing_amount"),
            F.max("currency").alias("currency"),
            F.max("bill_customer").alias("billing_customer_id"),
        )
    )
    matched = F.col("patient_id").isNotNull() & F.col("program_code").isNotNull()

    def keep(name: str):
        return F.when(matched, F.col(name)).alias(name)

    return agg.select(
        *KEYS,
        F.coalesce(keep("timer_session_count"), F.lit(0)).cast("bigint").alias("timer_session_count"),
        F.coalesce(keep("timer_minutes"), F.lit(0)).cast("bigint").alias("timer_minutes"),
        F.coalesce(keep("billing_export_count"), F.lit(0)).cast("bigint").alias("billing_export_count"),
        keep("source_billable_candidate"),
        F.coalesce(keep("billing_amount"), F.lit(0)).cast("decimal(12,2)").alias("billing_amount"),
        keep("currency"),
        keep("billing_customer_id"),
    )
