"""Reports that need earlier states: document versions over time and two builds side by side."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careledger.functions import cutoff_for, month_start, ratio
from careledger.operators import marts
from careledger.operators.staging import stg_consents, stg_device_orders, stg_enrollments

_DAY = 86_400_000_000  # in microseconds


def enrollment_cohort_conversion(versions: DataFrame) -> DataFrame:
    """How many enrollments received in a month ever became active, and how fast.

    ``versions`` is the documents' history.  An enrollment belongs to the month
    and program of its current version.  It counts as converted once any version
    is ACTIVE, even if it was declined later; the time runs from receipt to the
    status change, as the first such version gives them.
    """
    none = F.lit(None).cast("timestamp")
    staged = stg_enrollments(versions.withColumns({"extracted_at": none, "source_updated_at": none}), "version")
    first_active = F.when(F.col("enrollment_status") == "ACTIVE", F.struct("version", "received_at", "status_updated_at"))
    enrollments = staged.groupBy("enrollment_id").agg(
        F.max(F.struct("version", "received_at", "program_code")).alias("current"), F.min(first_active).alias("active")
    )
    days = (F.unix_micros("active.status_updated_at") - F.unix_micros("active.received_at")) / F.lit(_DAY)
    cohorts = enrollments.groupBy(month_start(F.col("current.received_at")).alias("cohort_month"), F.col("current.program_code").alias("program_code")).agg(
        F.count("*").alias("enrollment_count"), F.count("active").alias("converted_count"), F.avg(days).alias("average_days_to_active")
    )
    return cohorts.select(
        "cohort_month",
        "program_code",
        "enrollment_count",
        "converted_count",
        ratio(F.col("converted_count"), F.col("enrollment_count"), 2, factor=100).alias("conversion_pct"),
        "average_days_to_active",
    )


def readiness_restatement(then: DataFrame, now: DataFrame, closed_before: dt.date) -> DataFrame:
    """Patient-months before ``closed_before`` whose minutes or readiness differ between two builds of the mart.

    A month that only one build has is ADDED or REMOVED, any other CHANGED.
    Where a repeated program repeats a month, its highest values count.
    """
    key = ["patient_id", "program_code", "patient_month"]
    measures = F.struct("timer_minutes", "is_billable_ready")

    def side(mart: DataFrame, name: str) -> DataFrame:
        closed = mart.where(F.col("patient_month") < F.lit(closed_before))
        return closed.select(*key, F.lit(name).alias("build"), measures.alias("measures"))

    # One grouping finds both rows of a key, null keys included, without a join.
    both = side(then, "then").unionByName(side(now, "now")).groupBy(*key).agg(
        F.max(F.when(F.col("build") == "then", F.col("measures"))).alias("then"),
        F.max(F.when(F.col("build") == "now", F.col("measures"))).alias("now"),
    )
    change = F.when(F.col("then").isNull(), "ADDED").when(F.col("now").isNull(), "REMOVED").otherwise("CHANGED")
    return both.where(~F.col("then").eqNullSafe(F.col("now"))).select(
        *key,
        change.alias("change"),
        F.col("then.timer_minutes").alias("timer_minutes_then"),
        F.col("now.timer_minutes").alias("timer_minutes_now"),
        F.col("then.is_billable_ready").alias("is_billable_ready_then"),
        F.col("now.is_billable_ready").alias("is_billable_ready_now"),
    )


def _held(versions: DataFrame, document: str, time: Column, *columns: Column | str) -> DataFrame:
    """When each version of a document was the one that counted: after ``held_from``, up to ``held_until``.

    That ends with the time of any higher version, which can lie before the
    version's own; such a version never counted.
    """
    timed = versions.withColumn("held_from", time)
    higher = Window.partitionBy(document).orderBy("version").rowsBetween(1, Window.unboundedFollowing)
    held = timed.withColumn("held_until", F.min("held_from").over(higher))
    return held.where("held_from is not null and (held_until is null or held_until > held_from)").select(
        "patient_id", "program_code", "held_from", "held_until", F.struct(*columns).alias("state")
    )


def status_at_month_end(patient_months: DataFrame, versions: DataFrame) -> DataFrame:
    """The statuses that held when each patient-month ended, and whether it was ready to bill then.

    ``patient_months`` is the mart, which judges every month by today's
    statuses; ``versions`` is the documents' history.  Minutes and the program
    stay the mart's, and readiness follows its rules.
    """
    none = F.lit(None).cast("timestamp")
    versions = versions.withColumns({"extracted_at": none, "source_updated_at": none})
    month = ["patient_id", "program_code", "patient_month"]
    # The first columns of each state decide which of a patient's documents is the current one.
    kinds = {
        "enrollment": _held(
            stg_enrollments(versions, "version"), "enrollment_id", F.coalesce("status_updated_at", "received_at"),
            "status_updated_at", "received_at", "enrollment_id", "enrollment_status",
        ),
        "consent": _held(
            stg_consents(versions, "version"), "consent_id", F.coalesce("completed_at", "requested_at"),
            F.coalesce("completed_at", "requested_at").alias("at"), "consent_id", "consent_status", "completed_at",
        ),
        "device": _held(
            stg_device_orders(versions, "version"), "device_order_id", F.coalesce("status_updated_at", "ordered_at"),
            "status_updated_at", "ordered_at", "device_order_id", "order_status",
        ),
    }
    rows = patient_months.select(*month, "program_id", "requires_device", "has_required_minutes", F.col("is_billable_ready").alias("is_ready_now"))
    keys = rows.select(*month).distinct()
    end = cutoff_for(F.col("patient_month")).cast("timestamp")
    for kind, held in kinds.items():
        then = keys.join(held, ["patient_id", "program_code"]).where((F.col("held_from") < end) & (F.col("held_until").isNull() | (F.col("held_until") >= end)))
        rows = rows.join(then.groupBy(*month).agg(F.max("state").alias(kind)), month, "left")
    judged = rows.select(
        "*",
        F.col("enrollment.enrollment_status").alias("enrollment_status"),
        F.col("enrollment.status_updated_at").alias("enrollment_status_updated_at"),
        F.col("enrollment.received_at").alias("enrollment_received_at"),
        F.col("consent.consent_status").alias("consent_status"),
        F.col("consent.completed_at").alias("consent_completed_at"),
        F.col("device.order_status").alias("device_status"),
        F.col("device.status_updated_at").alias("device_status_updated_at"),
    )
    flags = {"is_active_enrollment": marts.is_active_enrollment(), "has_completed_consent": marts.has_completed_consent(), "is_device_ready": marts.is_device_ready()}
    return judged.withColumns(flags).select(
        *month, "enrollment_status", "consent_status", "device_status", marts.is_billable_ready().alias("is_ready_at_month_end"), "is_ready_now"
    )
