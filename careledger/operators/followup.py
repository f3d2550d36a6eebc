"""Lists that care teams and billers work through: missing coverage, missing care and stalled intakes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions import cutoff_for, month_start
from careledger.operators.latest import latest_per_key

_PATIENT_PROGRAM = ["patient_id", "program_code"]


def billable_coverage(billable: DataFrame, verifications: DataFrame) -> DataFrame:
    """The payer coverage on record at the end of each billable patient-month.

    The newest verification before the month's end counts, active or not, so a
    lapse is never hidden behind older coverage.  A month without one has no
    active coverage.
    """
    month = [*_PATIENT_PROGRAM, "patient_month"]
    values = ["payer_name", "coverage_status", "estimated_copay"]
    # One verification a day, so a patient whose coverage is checked all the time adds few rows to a month.
    daily = latest_per_key(verifications.where("verified_on is not null"), [*_PATIENT_PROGRAM, "verified_on"], [F.col("vob_id")], ["vob_id", *values])
    earlier = billable.select(*month).distinct().join(daily, _PATIENT_PROGRAM).where(F.col("verified_on") < cutoff_for(F.col("patient_month")))
    newest = latest_per_key(earlier, month, [F.col("verified_on")], ["verified_on", "vob_id", *values])
    return billable.join(newest, month, "left").select(
        "patient_month",
        *_PATIENT_PROGRAM,
        "customer_id",
        "billing_amount",
        "billing_alignment_status",
        "vob_id",
        "payer_name",
        "coverage_status",
        "verified_on",
        "estimated_copay",
        F.coalesce(F.col("coverage_status") == "ACTIVE", F.lit(False)).alias("has_active_coverage"),
    )


def care_gaps(enrollments: DataFrame, activity: DataFrame, programs: DataFrame, last_month: dt.date) -> DataFrame:
    """Unbroken runs of months in which an actively enrolled patient got no timed care.

    ``enrollments`` are the current ones and ``activity`` the monthly minutes.
    Months count from the one in which the enrollment became active (or was
    received, without that time) through ``last_month``, whether or not
    anything happened in them.  Only programs that ask for minutes count.
    """
    timed = programs.where("monthly_minimum_minutes > 0").select("program_code").distinct()
    active = enrollments.where("enrollment_status = 'ACTIVE' and patient_id is not null").join(timed, "program_code", "left_semi")
    active = active.withColumn("start", month_start(F.coalesce("status_updated_at", "received_at"))).where(F.col("start") <= F.lit(last_month))
    cared = activity.where("timer_minutes > 0").groupBy(*_PATIENT_PROGRAM).agg(F.collect_set("patient_month").alias("months"))
    # A gap lies between two neighbouring months with care; the months around the whole time serve as such.
    inside = F.filter(F.coalesce("months", F.array().cast("array<date>")), lambda month: month.between(F.col("start"), F.lit(last_month)))
    stops = F.concat(F.array(F.add_months("start", -1)), F.array_sort(inside), F.array(F.add_months(F.lit(last_month), 1)))
    gaps = active.join(cared, _PATIENT_PROGRAM, "left").withColumn("stops", stops).withColumn(
        "gap",
        F.explode(F.transform(F.slice("stops", 2, F.size("stops")), lambda stop, k: F.struct(F.add_months(F.get("stops", k), 1).alias("start"), F.add_months(stop, -1).alias("end")))),
    )
    return gaps.where("gap.start <= gap.end").select(
        *_PATIENT_PROGRAM,
        F.col("gap.start").alias("gap_start"),
        F.col("gap.end").alias("gap_end"),
        (F.months_between("gap.end", "gap.start") + 1).cast("int").alias("gap_months"),
        (F.col("gap.end") == F.lit(last_month)).alias("is_ongoing"),
        "customer_id",
        "provider_id",
    )


def intake_journey(rosters: DataFrame, verifications: DataFrame, enrollments: DataFrame, consents: DataFrame, sessions: DataFrame) -> DataFrame:
    """How far every rostered patient has come in a program, with the date of each step.

    ``last_step`` is the furthest step with a date, even if earlier ones are
    missing.  Uploads without a patient or program stay as groups of their own
    that match nothing.
    """
    uploads = rosters.groupBy(*_PATIENT_PROGRAM).agg(
        F.min("uploaded_at").alias("rostered_at"), F.max(F.struct("uploaded_at", "roster_record_id", "customer_id")).alias("newest")
    )
    steps = {
        "coverage_verified_on": (verifications.where("coverage_status = 'ACTIVE'"), "verified_on"),
        "enrolled_at": (enrollments, "received_at"),
        "consented_at": (consents.where("consent_status = 'COMPLETED'"), "completed_at"),
        "first_session_on": (sessions, "session_date"),
    }
    for name, (records, date) in steps.items():
        uploads = uploads.join(records.groupBy(*_PATIENT_PROGRAM).agg(F.min(date).alias(name)), _PATIENT_PROGRAM, "left")
    reached = {"first_session_on": "IN_CARE", "consented_at": "CONSENTED", "enrolled_at": "ENROLLED", "coverage_verified_on": "COVERED"}
    last_step = F.coalesce(*[F.when(F.col(date).isNotNull(), F.lit(step)) for date, step in reached.items()], F.lit("ROSTERED"))
    return uploads.select(*_PATIENT_PROGRAM, F.col("newest.customer_id").alias("customer_id"), "rostered_at", *steps, last_step.alias("last_step"))
