"""Feed loading, current-record picks and readiness flags.

All records below are made up for the tests.
"""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from careledger.operators import latest, marts
from careledger.sources import feeds

BILLING_COLUMNS = feeds.BILLING.columns


def billing(spark, rows):
    ddl = ", ".join(f"{c} string" for c in BILLING_COLUMNS) + ", file_name string, row_number int"
    return spark.createDataFrame(rows, ddl)


def rec(export_id, amount, file_name, row_number, candidate="true", month="2026-01-01", exported="2026-02-02T08:00:00Z"):
    return (export_id, "p1", "c1", month, "RPM", candidate, amount, "USD ", exported, file_name, row_number)


def test_last_loaded_record_wins_and_a_bad_record_stops_the_run(spark):
    rows = [
        rec("x1", "50.00", "billing_exports_20260202_000.csv", 2),
        rec(" x2", "10", "billing_exports_20260202_000.csv", 3, candidate=" FALSE "),
        rec("x1", "", "billing_exports_20260216_000.csv", 2, month="20260115"),
        # A record with an impossible date fails its whole file.
        rec("x3", "1.00", "billing_exports_20260302_000.csv", 2, month="2026-02-30"),
        rec("x1", "99.00", "billing_exports_20260302_000.csv", 3),
        rec("x4", "1.00", "billing_exports_20260402_000.csv", 2),
    ]
    records = {feeds.BILLING.name: billing(spark, rows)}
    outcomes = feeds.file_outcomes(feeds.all_files(records))
    got = {r.file_name: (r.attempt, r.status, r.record_count) for r in outcomes.collect()}
    assert got == {
        "billing_exports_20260202_000.csv": (1, "LOADED", 2),
        "billing_exports_20260216_000.csv": (2, "LOADED", 1),
        "billing_exports_20260302_000.csv": (3, "FAILED", None),
    }
    raw = {r.export_id: r for r in feeds.upsert(feeds.BILLING, records[feeds.BILLING.name], outcomes).collect()}
    assert set(raw) == {"x1", " x2"}
    assert raw["x1"].amount is None and raw["x1"].patient_month == dt.date(2026, 1, 15)
    assert raw["x1"].source_file_name == "billing_exports_20260216_000.csv"
    assert raw[" x2"].billable_candidate is False and raw[" x2"].amount == decimal.Decimal("10.00")
    assert raw[" x2"].currency == "USD" and raw[" x2"].exported_at == dt.datetime(2026, 2, 2, 8)
    errors = feeds.record_errors(feeds.BILLING, records[feeds.BILLING.name]).collect()
    assert [(e.file_name, e.row_number, e.column_name, e.reason) for e in errors] == [
        ("billing_exports_20260302_000.csv", 2, "patient_month", feeds.BAD_VALUE)
    ]


def test_short_records_and_empty_keys_fail(spark):
    rows = [
        rec("", "1.00", "billing_exports_20260202_000.csv", 2),
        (("x9",) + (None,) * (len(BILLING_COLUMNS) - 1) + ("billing_exports_20260202_000.csv", 3)),
    ]
    errors = feeds.record_errors(feeds.BILLING, billing(spark, rows)).orderBy("row_number").collect()
    assert [(e.row_number, e.column_name, e.reason) for e in errors] == [
        (2, "export_id", feeds.EMPTY_KEY),
        (3, "patient_id", feeds.SHORT_RECORD),
    ]


def test_headers_missing_contract_columns_are_rejected(spark):
    headers = spark.createDataFrame(
        [
            ("billing_exports", "a.csv", list(reversed(BILLING_COLUMNS)) + ["extra"]),
            ("billing_exports", "b.csv", [c for c in BILLING_COLUMNS if c not in ("amount", "currency")]),
        ],
        "feed string, file_name string, header array<string>",
    )
    got = {r.file_name: (r.status, r.missing_columns) for r in feeds.check_headers(spark, headers).collect()}
    assert got == {"a.csv": ("ACCEPTED", []), "b.csv": ("REJECTED", ["amount", "currency"])}


def test_latest_enrollment_orders_nulls_last_and_ids_as_text(spark):
    t = dt.datetime
    rows = [
        ("p1", "RPM", "e10", "c", "v", "g", "ACTIVE", t(2026, 1, 1), t(2026, 2, 1)),
        ("p1", "RPM", "e9", "c", "v", "g", "DECLINED", t(2026, 1, 1), t(2026, 2, 1)),
        ("p1", "RPM", "e1", "c", "v", "g", "RECEIVED", t(2026, 3, 1), None),
        (None, "RPM", "e2", "c", "v", "g", "ACTIVE", t(2026, 1, 1), None),
        (None, "RPM", "e3", "c", "v", "g", "ACTIVE", t(2026, 1, 2), None),
    ]
    ddl = ("patient_id string, program_code string, enrollment_id string, customer_id string, provider_id string, "
           "program_id string, enrollment_status string, received_at timestamp, status_updated_at timestamp")
    got = {(r.patient_id, r.program_code): r.enrollment_id for r in
           latest.latest_enrollment(spark.createDataFrame(rows, ddl)).collect()}
    assert got == {("p1", "RPM"): "e9", (None, "RPM"): "e3"}


def test_readiness_flags_follow_three_valued_logic(spark):
    t = dt.datetime
    ddl = ("patient_month date, program_id string, enrollment_status string, enrollment_status_updated_at timestamp, "
           "enrollment_received_at timestamp, consent_status string, consent_completed_at timestamp, "
           "timer_minutes bigint, monthly_minimum_minutes int, requires_device boolean, device_status string, "
           "device_status_updated_at timestamp")
    jan = dt.date(2026, 1, 1)
    rows = [
        # Everything in place before the cutoff.
        (jan, "g1", "ACTIVE", None, t(2026, 1, 31, 23), "COMPLETED", t(2026, 1, 2), 20, 20, True, "DELIVERED", t(2026, 1, 3)),
        # Activated exactly at the cutoff: not active that month.
        (jan, "g1", "ACTIVE", t(2026, 2, 1), t(2026, 1, 1), "COMPLETED", t(2026, 1, 2), 20, 20, False, None, None),
        # No consent record: the consent flag and the readiness flag are NULL.
        (jan, "g1", "ACTIVE", t(2026, 1, 5), None, None, None, 25, 20, False, None, None),
        # A NULL device rule takes the device-required branch; unknown program is never ready.
        (jan, "g1", "ACTIVE", t(2026, 1, 5), None, "COMPLETED", t(2026, 1, 2), 0, None, None, "SHIPPED", t(2026, 1, 3)),
        (jan, None, "ACTIVE", t(2026, 1, 5), None, "COMPLETED", t(2026, 1, 2), 5, None, None, None, None),
    ]
    df = (
        spark.createDataFrame(rows, ddl)
        .withColumn("is_active_enrollment", marts.is_active_enrollment())
        .withColumn("has_completed_consent", marts.has_completed_consent())
        .withColumn("has_required_minutes", marts.has_required_minutes())
        .withColumn("is_device_ready", marts.is_device_ready())
        .withColumn("is_billable_ready", marts.is_billable_ready())
    )
    flags = ["is_active_enrollment", "has_completed_consent", "has_required_minutes", "is_device_ready", "is_billable_ready"]
    got = [tuple(r) for r in df.select(*flags).collect()]
    assert got == [
        (True, True, True, True, True),
        (False, True, True, True, False),
        (True, None, True, True, None),
        (True, True, True, False, False),
        (True, True, True, False, False),
    ]
