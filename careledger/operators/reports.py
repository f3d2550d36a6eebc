"""Reports, dashboard cards and KPIs read from the marts.

Percentages are exact decimal ratios rounded half away from zero to 2 places
(NULL for a zero denominator).  Ordered reports sort ascending with NULLs last.
Distinct patient counts are computed per (group, patient) first and then
counted, which avoids a row-multiplying ``Expand`` for several distinct
counts and keeps a very large group spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.functions import ratio
from careledger.operators.layers import Staging
from careledger.operators.marts import distinct_patients_where

# Funnel order of enrollment statuses; anything else sorts last as 99.
FUNNEL_STAGES = ("RECEIVED", "ELIGIBLE", "CONSENTED", "ONBOARDED", "ACTIVE", "DECLINED")


def _asc(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]


def pct(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator`` as ``decimal(24,2)``; NULL for a zero denominator."""
    return ratio(numerator, denominator, 2, factor=100)


def funnel_stage_order(status: Column) -> Column:
    """Rank 1-6 of an enrollment status in funnel order; 99 otherwise (NULL included)."""
    expr = F.lit(99)
    for rank, stage in reversed(list(enumerate(FUNNEL_STAGES, start=1))):
        expr = F.when(status == stage, F.lit(rank)).otherwise(expr)
    return expr.cast("int")


def _totals(df: DataFrame, keys: list[str], measures: dict[str, Column]) -> DataFrame:
    """Attach partition totals per ``keys`` (NULLs as one value) to every row.

    The totals are aggregated once and joined back null-safely on the keys,
    instead of a window, so no partition has to hold a whole key's rows.
    """
    totals = df.groupBy(*keys).agg(*[m.alias(n) for n, m in measures.items()])
    renamed = totals.select(*[F.col(k).alias(f"_t_{k}") for k in keys], *measures)
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(renamed[f"_t_{k}"])
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, "left").drop(*[f"_t_{k}" for k in keys])


def enrollment_funnel_by_customer(funnel: DataFrame) -> DataFrame:
    """Enrollments per customer, program and status with funnel order, totals and conversion."""
    groups = ["customer_id", "customer_name", "program_id", "program_code", "program_name", "enrollment_status"]
    by_status = funnel.groupBy(*groups).agg(F.sum("enrollment_count").cast("bigint").alias("enrollment_count"))
    with_totals = _totals(
        by_status,
        ["customer_id", "program_id"],
        {
            "total_enrollment_count": F.sum("enrollment_count").cast("bigint"),
            "active_enrollment_count": F.coalesce(
                F.sum(F.when(F.col("enrollment_status") == "ACTIVE", F.col("enrollment_count"))), F.lit(0)
            ).cast("bigint"),
        },
    )
    return with_totals.select(
        *groups[:5],
        "enrollment_status",
        funnel_stage_order(F.col("enrollment_status")).alias("funnel_stage_order"),
        "enrollment_count",
        "total_enrollment_count",
        "active_enrollment_count",
        pct(F.col("active_enrollment_count"), F.col("total_enrollment_count")).alias("enrollment_conversion_pct"),
    ).orderBy(*_asc("customer_name", "program_code", "funnel_stage_order"))


def consent_conversion_by_program(pm: DataFrame) -> DataFrame:
    """Consent progress per month, customer and program for months with an enrollment."""
    groups = ["patient_month", "customer_id", "customer_name", "program_id", "program_code", "program_name"]
    counted = distinct_patients_where(
        pm.where(F.col("enrollment_id").isNotNull()),
        groups,
        {
            "enrolled_patient_count": F.lit(True),
            "patient_with_consent_record_count": F.col("consent_id").isNotNull(),
            "pending_consent_patient_count": F.col("consent_status") == "PENDING",
            "declined_consent_patient_count": F.col("consent_status") == "DECLINED",
            "completed_consent_patient_count": F.col("has_completed_consent"),
        },
    )
    return counted.select(
        *groups,
        "enrolled_patient_count",
        "patient_with_consent_record_count",
        "pending_consent_patient_count",
        "declined_consent_patient_count",
        "completed_consent_patient_count",
        pct(F.col("completed_consent_patient_count"), F.col("enrolled_patient_count")).alias("consent_conversion_pct"),
    ).orderBy(*_asc("patient_month", "customer_name", "program_code"))


def timer_utilization_by_provider(pm: DataFrame) -> DataFrame:
    """Recorded minutes against program minimums for active months with a positive minimum."""
    groups = [
        "patient_month",
        "customer_id",
        "customer_name",
        "provider_id",
        "provider_name",
        "program_id",
        "program_code",
        "program_name",
    ]
    active = pm.where(F.col("is_active_enrollment") & (F.col("monthly_minimum_minutes") > 0))
    counted = distinct_patients_where(
        active,
        groups,
        {
            "active_patient_count": F.lit(True),
            "patient_at_or_above_minimum_count": F.col("has_required_minutes"),
        },
        {
            "timer_session_count": F.col("timer_session_count"),
            "timer_minutes": F.col("timer_minutes"),
            "required_timer_minutes": F.col("monthly_minimum_minutes").cast("bigint"),
        },
    )
    return counted.select(
        *groups,
        "active_patient_count",
        "patient_at_or_above_minimum_count",
        F.col("timer_session_count").cast("bigint").alias("timer_session_count"),
        F.col("timer_minutes").cast("bigint").alias("timer_minutes"),
        F.col("required_timer_minutes").cast("bigint").alias("required_timer_minutes"),
        pct(F.col("timer_minutes"), F.col("required_timer_minutes")).alias("timer_utilization_pct"),
    ).orderBy(*_asc("patient_month", "customer_name", "provider_name", "program_code"))


BILLABLE_REPORT_COLUMNS = (
    "patient_month",
    "customer_id",
    "customer_name",
    "provider_id",
    "provider_name",
    "program_id",
    "program_code",
    "program_name",
    "patient_id",
    "enrollment_id",
    "consent_id",
    "device_order_id",
    "timer_minutes",
    "monthly_minimum_minutes",
    "timer_minutes_above_minimum",
    "device_status",
    "source_billable_candidate",
    "billing_alignment_status",
    "billing_amount",
    "currency",
)


def billable_patient_months(billable: DataFrame) -> DataFrame:
    """The billing readiness report: ready months, minutes above the minimum, billing alignment."""
    return (
        billable.withColumn(
            "timer_minutes_above_minimum",
            (F.col("timer_minutes") - F.coalesce(F.col("monthly_minimum_minutes"), F.lit(0))).cast("bigint"),
        )
        .withColumn("source_billable_candidate", F.coalesce(F.col("source_billable_candidate"), F.lit(False)))
        .select(*BILLABLE_REPORT_COLUMNS)
        .orderBy(*_asc("patient_month", "customer_name", "provider_name", "program_code", "patient_id"))
    )


def report_filter(
    report: DataFrame,
    patient_month: dt.date | None = None,
    customer_id: str | None = None,
    program_code: str | None = None,
    provider_id: str | None = None,
) -> DataFrame:
    """Keep rows matching every set filter exactly; an unset filter keeps all rows.

    Filters apply to the finished report, so its window totals stay those of
    the whole report.  A NULL value never matches a set filter.
    """
    for name, value in (
        ("patient_month", patient_month),
        ("customer_id", customer_id),
        ("program_code", program_code),
        ("provider_id", provider_id),
    ):
        if value is not None and name in report.columns:
            report = report.where(F.col(name) == F.lit(value))
    return report


def customer_performance_summary(performance: DataFrame) -> DataFrame:
    """Customer performance with percentages of active, consented, delayed and ready patients."""
    return performance.select(
        "patient_month",
        "customer_id",
        "customer_name",
        "program_id",
        "program_code",
        "program_name",
        "patient_count",
        "active_patient_count",
        pct(F.col("active_patient_count"), F.col("patient_count")).alias("active_patient_pct"),
        "consented_patient_count",
        pct(F.col("consented_patient_count"), F.col("patient_count")).alias("consented_patient_pct"),
        "timer_minutes",
        "delayed_device_count",
        pct(F.col("delayed_device_count"), F.col("patient_count")).alias("delayed_device_pct"),
        "billable_candidate_count",
        "billable_ready_patient_count",
        F.round(F.col("billable_readiness_rate") * F.lit(100), 2).cast("decimal(24,2)").alias("billable_readiness_pct"),
    ).orderBy(*_asc("patient_month", "customer_name", "program_code"))


def issue_type_label(issue_type: Column) -> Column:
    """``MISSING_PROVIDER`` -> ``Missing Provider``."""
    return F.initcap(F.lower(F.replace(issue_type, F.lit("_"), F.lit(" "))))


def data_quality_report(issues: DataFrame, customers: DataFrame) -> DataFrame:
    """Every issue with a readable label, its customer's name, and per-type and overall counts.

    Per-type counts are a seven-row aggregate joined back and the overall
    count a scalar subquery, instead of ``count(*) over ()``, which would move
    every issue into one partition.
    """
    labelled = issues.join(customers.select("customer_id", "customer_name"), "customer_id", "left")
    per_type = issues.groupBy("issue_type").agg(F.count(F.lit(1)).alias("issue_type_count"))
    total = issues.select(F.count(F.lit(1))).scalar()
    out = labelled.join(per_type, "issue_type", "left")
    return out.select(
        "data_quality_issue_key",
        issue_type_label(F.col("issue_type")).alias("issue_type_label"),
        "customer_name",
        "issue_type_count",
        total.cast("bigint").alias("total_issue_count"),
        "issue_type",
        "record_type",
        "record_id",
        "customer_id",
        "patient_id",
        "issue_details",
    ).orderBy(*_asc("issue_type", "customer_name", "record_type", "record_id"))


def issues_by_customer(report: DataFrame) -> DataFrame:
    """Issue counts per customer and issue type label."""
    return report.groupBy("customer_id", "customer_name", "issue_type_label").agg(
        F.count(F.lit(1)).alias("issue_count")
    )


def patients_at_minimum_by_provider(utilization: DataFrame) -> DataFrame:
    """Patients at or above their program's minimum per provider and program, over all months and customers."""
    counts = ("patient_at_or_above_minimum_count", "active_patient_count")
    return utilization.groupBy("provider_id", "provider_name", "program_code").agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])


def providers_below_full_utilization(utilization: DataFrame) -> DataFrame:
    """Provider rows of the utilization report below 100 percent (NULL left out)."""
    return utilization.where(F.col("timer_utilization_pct") < F.lit(100))


def candidates_not_ready(pm: DataFrame) -> DataFrame:
    """Months the billing export flags as candidates that are not ready, with the first reason."""
    reason = (
        F.when(F.col("program_id").isNull(), F.lit("NO_PROGRAM"))
        .when(~F.coalesce(F.col("is_active_enrollment"), F.lit(False)), F.lit("NOT_ACTIVE"))
        .when(~F.coalesce(F.col("has_completed_consent"), F.lit(False)), F.lit("NO_CONSENT"))
        .when(F.col("has_required_minutes") == F.lit(False), F.lit("TOO_FEW_MINUTES"))
        .when(~F.coalesce(F.col("is_device_ready"), F.lit(False)), F.lit("DEVICE_NOT_READY"))
    )
    return pm.where(
        F.col("source_billable_candidate") & ~F.coalesce(F.col("is_billable_ready"), F.lit(False))
    ).select(
        "patient_month_key",
        "patient_month",
        "patient_id",
        "customer_id",
        "program_id",
        "program_code",
        "enrollment_status",
        "consent_status",
        "device_status",
        "timer_minutes",
        "monthly_minimum_minutes",
        "billing_amount",
        "is_billable_ready",
        reason.alias("not_ready_reason"),
    )


def readiness_by_month(performance: DataFrame) -> DataFrame:
    """Readiness trend: summed patients and ready patients per month, percentage recomputed."""
    sums = performance.groupBy("patient_month").agg(
        F.sum("patient_count").cast("bigint").alias("patient_count"),
        F.sum("billable_ready_patient_count").cast("bigint").alias("billable_ready_patient_count"),
    )
    return sums.select(
        "patient_month",
        "patient_count",
        "billable_ready_patient_count",
        pct(F.col("billable_ready_patient_count"), F.col("patient_count")).alias("billable_readiness_pct"),
    )


def billable_rows_by_alignment(report: DataFrame) -> DataFrame:
    """Billable months and billed amount per program code and alignment status."""
    return report.groupBy("program_code", "billing_alignment_status").agg(
        F.count(F.lit(1)).alias("billable_rows"),
        F.sum("billing_amount").cast("decimal(22,2)").alias("billing_amount"),
    )


# ---------------------------------------------------------------------------
# KPIs


def kpi_active_patients(pm: DataFrame) -> DataFrame:
    """Distinct patients with an active enrollment per month and customer, across programs."""
    return distinct_patients_where(
        pm, ["patient_month", "customer_id"], {"active_patients": F.col("is_active_enrollment")}
    )


def kpi_consented_patients(pm: DataFrame) -> DataFrame:
    """Distinct patients with a completed consent by month end per month and customer."""
    return distinct_patients_where(
        pm, ["patient_month", "customer_id"], {"consented_patients": F.col("has_completed_consent")}
    )


def kpi_device_delay(pm: DataFrame) -> DataFrame:
    """Distinct patients whose current device order is DELAYED, per month and customer (a count)."""
    return distinct_patients_where(
        pm, ["patient_month", "customer_id"], {"delayed_patients": F.col("device_status") == "DELAYED"}
    )


def kpi_enrollment_conversion(funnel: DataFrame) -> DataFrame:
    """Active share of all enrollments per customer, provider and program."""
    sums = funnel.groupBy("customer_id", "provider_id", "program_id").agg(
        F.sum("enrollment_count").cast("bigint").alias("total_enrollments"),
        F.coalesce(
            F.sum(F.when(F.col("enrollment_status") == "ACTIVE", F.col("enrollment_count"))), F.lit(0)
        ).cast("bigint").alias("active_enrollments"),
    )
    return sums.withColumn(
        "enrollment_conversion_pct", pct(F.col("active_enrollments"), F.col("total_enrollments"))
    )


def kpi_timer_utilization(pm: DataFrame) -> DataFrame:
    """Minutes as a share of program minimums per month, customer and program code, active months."""
    active = pm.where(F.col("is_active_enrollment") & (F.col("monthly_minimum_minutes") > 0))
    sums = active.groupBy("patient_month", "customer_id", "program_code").agg(
        F.sum("timer_minutes").cast("bigint").alias("timer_minutes"),
        F.sum("monthly_minimum_minutes").cast("bigint").alias("required_minutes"),
    )
    return sums.withColumn("timer_utilization_pct", pct(F.col("timer_minutes"), F.col("required_minutes")))


# ---------------------------------------------------------------------------
# Dashboard cards


def report_cards(stg: Staging, pm: DataFrame, funnel: DataFrame, billable_report: DataFrame,
                 utilization: DataFrame, dq_report: DataFrame) -> DataFrame:
    """The dashboard's companion summary cards as ``(card, dimension, value)`` rows.

    Cards: active enrollments and conversion, providers below 100%, total
    minutes, billable rows overall, by program and by alignment, readiness by
    month, active and delayed patients by customer, roster uploads, and issues
    overall, by type and by customer.  Ratios are recomputed from counts.
    Each card is a small aggregate; the values are text so cards stack.
    """
    def card(df: DataFrame, name: str, dimension: Column, value: Column) -> DataFrame:
        return df.select(F.lit(name).alias("card"), dimension.cast("string").alias("dimension"), value.cast("string").alias("value"))

    none = F.lit(None).cast("string")
    conv = funnel.agg(
        F.sum(F.when(F.col("enrollment_status") == "ACTIVE", F.col("enrollment_count"))).alias("active"),
        F.sum("enrollment_count").alias("total"),
    )
    by_month = readiness_by_month(
        distinct_patients_where(
            pm,
            ["patient_month", "customer_id", "customer_name", "program_id", "program_code", "program_name"],
            {"patient_count": F.lit(True), "billable_ready_patient_count": F.col("is_billable_ready")},
        )
    )
    by_customer = distinct_patients_where(
        pm,
        ["customer_id"],
        {"active": F.col("is_active_enrollment"), "delayed": F.col("device_status") == "DELAYED"},
    )
    parts = [
        card(conv, "active_enrollments", none, F.coalesce(F.col("active"), F.lit(0))),
        card(conv, "enrollment_conversion_pct", none, pct(F.coalesce(F.col("active"), F.lit(0)), F.col("total"))),
        card(providers_below_full_utilization(utilization).agg(F.count(F.lit(1)).alias("n")), "providers_below_100_pct", none, F.col("n")),
        card(utilization.agg(F.sum("timer_minutes").alias("m")), "total_timer_minutes", none, F.coalesce(F.col("m"), F.lit(0))),
        card(billable_report.agg(F.count(F.lit(1)).alias("n")), "billable_rows", none, F.col("n")),
        card(billable_report.groupBy("program_code").count(), "billable_rows_by_program", F.col("program_code"), F.col("count")),
        card(billable_report.groupBy("billing_alignment_status").count(), "billable_rows_by_alignment", F.col("billing_alignment_status"), F.col("count")),
        card(by_month, "readiness_pct_by_month", F.col("patient_month"), F.col("billable_readiness_pct")),
        card(by_customer, "active_patients_by_customer", F.col("customer_id"), F.col("active")),
        card(by_customer, "delayed_device_patients_by_customer", F.col("customer_id"), F.col("delayed")),
        card(stg.customer_roster_uploads.agg(F.count(F.lit(1)).alias("n")), "roster_uploads", none, F.col("n")),
        card(dq_report.agg(F.count(F.lit(1)).alias("n")), "issues", none, F.col("n")),
        card(dq_report.groupBy("issue_type_label").count(), "issues_by_type", F.col("issue_type_label"), F.col("count")),
        card(dq_report.groupBy("customer_id").count(), "issues_by_customer", F.col("customer_id"), F.col("count")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
