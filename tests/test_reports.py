"""Marts, rules, reports and checks on a small warehouse, against rows worked out by hand.

The four patients, their clinics and all their records are made up for the
tests.  Patient p1 is ready to bill in January.  Patient p2 declined in March,
which also rewrites January.  Patient p3 is in a program whose code is given
twice, with different minimums.  Patient p4 lacks a clinic and a provider.
"""

import datetime as dt
import json
from decimal import Decimal

import pytest

from careledger.plans import jobs
from careledger.plans.warehouse import Sources, Warehouse
from careledger.sources import archive, feeds

JAN, FEB = dt.date(2026, 1, 1), dt.date(2026, 2, 1)


def at(day):
    return {"$date": f"2026-{day}T00:00:00Z"} if day else None


def enrollment(patient, customer, provider, program, code, status, received, updated=None):
    return {"patient_id": patient, "customer_id": customer, "provider_id": provider, "program_id": program, "program_code": code,
            "status": status, "received_at": at(received), "status_updated_at": at(updated)}


def care(enrollment_id, patient, code, **fields):
    return {"enrollment_id": enrollment_id, "patient_id": patient, "program_code": code, **fields}


def session(enrollment_id, patient, provider, code, minutes, day):
    return care(enrollment_id, patient, code, provider_id=provider, duration_minutes=minutes, session_date=at(day), activity_type="CALL")


DOCUMENTS = {
    "customers": {"c1": {"customer_code": "ONE_DEMO", "customer_name": "One"}, "c2": {"customer_code": "TWO", "customer_name": "Two"}},
    "providers": {
        "v1": {"provider_external_id": "DEMO-v1", "customer_id": "c1", "display_name": "Ann"},
        "v2": {"provider_external_id": None, "customer_id": "c2", "display_name": "Bob"},
    },
    "patients": {
        "p1": {"patient_external_id": "DEMO-1", "customer_id": "c1", "primary_provider_id": "v1"},
        "p2": {"patient_external_id": "DEMO-2", "customer_id": "c1", "primary_provider_id": "v9"},
        "p3": {"patient_external_id": "DEMO-2", "customer_id": "c2", "primary_provider_id": "v2"},
        "p4": {"patient_external_id": "X4", "customer_id": None, "primary_provider_id": " ", "seed_batch": None},
    },
    "programs": {
        "g1": {"program_code": "RPM", "program_name": "Remote", "requires_device": True, "monthly_minimum_minutes": 20},
        "g2": {"program_code": "CCM", "program_name": "Chronic", "requires_device": False, "monthly_minimum_minutes": 20},
        "g3": {"program_code": "RTM", "program_name": "Therapy", "requires_device": False, "monthly_minimum_minutes": 10},
        "g4": {"program_code": "RTM", "program_name": "Therapy", "requires_device": False, "monthly_minimum_minutes": 50},
    },
    "enrollments": {
        "e1": enrollment("p1", "c1", "v1", "g1", "RPM", "active", "01-02", "01-05"),
        "e2": enrollment("p2", "c1", "v1", "g2", "CCM", "DECLINED", "01-03", "03-10"),
        "e3": enrollment("p3", "c2", "v2", "g3", "RTM", "ACTIVE", "01-20"),
        "e4": enrollment("p4", None, None, "g2", "CCM", "PAUSED", "01-04"),
    },
    "consents": {
        "n1": care("e1", "p1", "RPM", status="COMPLETED", requested_at=at("01-03"), completed_at=at("01-06")),
        "n2": care("e2", "p2", "CCM", status="PENDING", requested_at=at("01-04"), completed_at=None),
        "n3": care("e3", "p3", "RTM", status="COMPLETED", requested_at=at("01-21"), completed_at=at("02-02")),
        "n9": care("e9", None, "RPM", status="REVOKED", requested_at=None, completed_at=None),
    },
    "timer_sessions": {
        "t1": session("e1", "p1", "v1", "RPM", 15, "01-10"),
        "t2": session("e1", "p1", "v1", "RPM", 10, "01-20"),
        "t3": session("e1", "p1", "v1", "RPM", 5, "02-03"),
        "t4": session("e3", "p3", "v2", "RTM", 20, "02-09"),
        "t5": session("e2", "p2", "v1", "CCM", 0, "01-15"),
    },
    "device_orders": {
        "d1": care("e1", "p1", "RPM", customer_id="c1", status="DELIVERED", ordered_at=at("01-07"), status_updated_at=at("01-30")),
        "d2": care("e2", "p2", "CCM", customer_id="c1", status="DELAYED", ordered_at=at("01-08"), status_updated_at=at("01-08")),
        "d3": care("e3", "p3", "RTM", customer_id="c2", status="RETURNED", ordered_at=at("02-01"), status_updated_at=at("02-01")),
    },
    "coordinator_notes": {"o1": {"enrollment_id": "e1", "patient_id": "p2", "customer_id": "c1", "note_type": "CALL"}},
}
RECORDS = {
    "vob_files": ["f1,p1,c1,Payer,m1,ACTIVE,2026-01-02,RPM,5.00"],
    "billing_exports": ["x1,p1,c1,2026-01-01,RPM,true,50.00,USD,2026-02-02T00:00:00Z", "x2,p3,c2,2026-02-01,RTM,false,,USD,2026-03-02T00:00:00Z"],
    "customer_roster_upload": ["r1,c1,p1,v1,,,,TX,,RPM,2026-01-02T00:00:00Z"],
}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    lines = [
        (f"mongo/{collection}/date=2026-03-30/data-00000.jsonl", number, json.dumps({
            "source_id": source_id, "source_collection": collection, "extracted_at": "2026-03-30T00:00:00Z", "raw_doc": {"seed_batch": "b", **document},
        }))
        for collection, documents in DOCUMENTS.items()
        for number, (source_id, document) in enumerate(documents.items(), 1)
    ]

    def feed(spec):
        rows = [(*record.split(","), f"{spec.name}_20260330_000.csv", number) for number, record in enumerate(RECORDS[spec.name], 2)]
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in spec.columns) + ", file_name string, row_number int")

    sources = Sources(spark.createDataFrame(lines, archive.LINE_SCHEMA), *map(feed, feeds.FEEDS))
    wh = Warehouse(sources, store=str(tmp_path_factory.mktemp("warehouse")))
    wh.raw_docs
    return wh


@pytest.fixture()
def rows(spark, warehouse, monkeypatch):
    """Runs a job over the small warehouse and returns some of its columns, in the job's own order."""
    monkeypatch.setattr(jobs, "warehouse", lambda *_: warehouse)
    return lambda job, *columns: [tuple(row) for row in job(spark, "").select(*columns).collect()]


def test_months_with_activity(rows):
    found = rows(jobs.observed_months, "patient_id", "program_code", "patient_month")
    assert sorted(found) == [
        ("p1", "RPM", JAN), ("p1", "RPM", FEB), ("p2", "CCM", JAN), ("p3", "RTM", JAN), ("p3", "RTM", FEB), ("p4", "CCM", JAN),
    ]


def test_patient_months(rows):
    flags = ("is_active_enrollment", "has_completed_consent", "has_required_minutes", "is_device_ready", "is_billable_ready")
    found = rows(jobs.mart_patient_month, "patient_id", "patient_month", "program_id", "customer_id", "provider_id", "timer_minutes", *flags)
    assert sorted(found) == [
        ("p1", JAN, "g1", "c1", "v1", 25, True, True, True, True, True),
        ("p1", FEB, "g1", "c1", "v1", 5, True, True, False, True, False),
        ("p2", JAN, "g2", "c1", "v9", 0, False, False, False, True, False),
        ("p3", JAN, "g3", "c2", "v2", 0, True, False, False, True, False),
        ("p3", JAN, "g4", "c2", "v2", 0, True, False, False, True, False),
        ("p3", FEB, "g3", "c2", "v2", 20, True, True, True, True, True),
        ("p3", FEB, "g4", "c2", "v2", 20, True, True, False, True, False),
        ("p4", JAN, "g2", None, None, 0, False, None, False, True, False),
    ]


def test_billable_months(rows):
    ready = [("p1", JAN, "g1", "READY_AND_SOURCE_CANDIDATE"), ("p3", FEB, "g3", "READY_NOT_SOURCE_CANDIDATE")]
    assert sorted(rows(jobs.mart_billable_activity, "patient_id", "patient_month", "program_id", "billing_alignment_status")) == ready
    report = rows(jobs.billable_patient_months, "patient_id", "timer_minutes_above_minimum", "source_billable_candidate", "billing_amount")
    assert report == [("p1", 5, True, Decimal("50.00")), ("p3", 10, False, Decimal("0.00"))]
    filtered = lambda *a: jobs.billable_patient_months_filtered(*a, patient_month=FEB, customer_id="c2")
    assert rows(filtered, "patient_id") == [("p3",)]
    assert sorted(rows(jobs.billable_rows_by_alignment, "program_code", "billing_alignment_status")) == [
        ("RPM", "READY_AND_SOURCE_CANDIDATE"), ("RTM", "READY_NOT_SOURCE_CANDIDATE"),
    ]
    assert rows(jobs.candidates_not_ready, "patient_id") == []


def test_customer_performance(rows):
    counts = ("patient_count", "active_patient_count", "consented_patient_count", "delayed_device_count", "billable_candidate_count",
              "billable_ready_patient_count", "timer_minutes")
    found = rows(jobs.mart_customer_performance, "patient_month", "program_id", "customer_id", *counts, "billable_readiness_rate")
    assert sorted(found, key=str) == sorted([
        (JAN, "g1", "c1", 1, 1, 1, 0, 1, 1, 25, Decimal("1.0000")),
        (JAN, "g2", "c1", 1, 0, 0, 1, 0, 0, 0, Decimal("0.0000")),
        (JAN, "g2", None, 1, 0, 0, 0, 0, 0, 0, Decimal("0.0000")),
        (JAN, "g3", "c2", 1, 1, 0, 0, 0, 0, 0, Decimal("0.0000")),
        (JAN, "g4", "c2", 1, 1, 0, 0, 0, 0, 0, Decimal("0.0000")),
        (FEB, "g1", "c1", 1, 1, 1, 0, 0, 0, 5, Decimal("0.0000")),
        (FEB, "g3", "c2", 1, 1, 1, 0, 0, 1, 20, Decimal("1.0000")),
        (FEB, "g4", "c2", 1, 1, 1, 0, 0, 0, 20, Decimal("0.0000")),
    ], key=str)
    summary = rows(jobs.customer_performance_summary, "patient_month", "customer_name", "program_code", "active_patient_pct", "delayed_device_pct")
    none, full = Decimal("0.00"), Decimal("100.00")
    assert summary == [
        (JAN, "One", "CCM", none, full), (JAN, "One", "RPM", full, none), (JAN, "Two", "RTM", full, none), (JAN, "Two", "RTM", full, none),
        (JAN, None, "CCM", none, none), (FEB, "One", "RPM", full, none), (FEB, "Two", "RTM", full, none), (FEB, "Two", "RTM", full, none),
    ]
    # January: one of five counted patients is ready; February: one of three.
    assert sorted(rows(jobs.readiness_by_month, "patient_month", "billable_readiness_pct")) == [(JAN, Decimal("20.00")), (FEB, Decimal("33.33"))]


def test_enrollment_funnel(rows):
    assert sorted(rows(jobs.mart_enrollment_funnel, "program_id", "enrollment_status", "customer_id", "enrollment_count", "patient_count")) == [
        ("g1", "ACTIVE", "c1", 1, 1), ("g2", "DECLINED", "c1", 1, 1), ("g2", "PAUSED", None, 1, 1), ("g3", "ACTIVE", "c2", 1, 1),
    ]
    none, full = Decimal("0.00"), Decimal("100.00")
    assert rows(jobs.enrollment_funnel_by_customer, "customer_name", "program_code", "funnel_stage_order", "enrollment_conversion_pct") == [
        ("One", "CCM", 6, none), ("One", "RPM", 5, full), ("Two", "RTM", 5, full), (None, "CCM", 99, none),
    ]
    assert sorted(rows(jobs.kpi_enrollment_conversion, "program_id", "active_enrollments", "total_enrollments", "enrollment_conversion_pct", "provider_id"), key=str) == [
        ("g1", 1, 1, full, "v1"), ("g2", 0, 1, none, "v1"), ("g2", 0, 1, none, None), ("g3", 1, 1, full, "v2"),
    ]


def test_consent_conversion(rows):
    found = rows(
        jobs.consent_conversion_by_program, "patient_month", "customer_name", "program_code", "enrolled_patient_count",
        "patient_with_consent_record_count", "pending_consent_patient_count", "completed_consent_patient_count", "consent_conversion_pct",
    )
    none, full = Decimal("0.00"), Decimal("100.00")
    assert found == [
        (JAN, "One", "CCM", 1, 1, 1, 0, none), (JAN, "One", "RPM", 1, 1, 0, 1, full), (JAN, "Two", "RTM", 1, 1, 0, 0, none),
        (JAN, "Two", "RTM", 1, 1, 0, 0, none), (JAN, None, "CCM", 1, 0, 0, 0, none),
        (FEB, "One", "RPM", 1, 1, 0, 1, full), (FEB, "Two", "RTM", 1, 1, 0, 1, full), (FEB, "Two", "RTM", 1, 1, 0, 1, full),
    ]


def test_care_time(rows):
    found = rows(jobs.timer_utilization_by_provider, "patient_month", "provider_name", "program_id", "timer_minutes", "required_timer_minutes", "timer_utilization_pct")
    assert sorted(found) == [
        (JAN, "Ann", "g1", 25, 20, Decimal("125.00")), (JAN, "Bob", "g3", 0, 10, Decimal("0.00")), (JAN, "Bob", "g4", 0, 50, Decimal("0.00")),
        (FEB, "Ann", "g1", 5, 20, Decimal("25.00")), (FEB, "Bob", "g3", 20, 10, Decimal("200.00")), (FEB, "Bob", "g4", 20, 50, Decimal("40.00")),
    ]
    below = rows(jobs.providers_below_full_utilization, "patient_month", "program_id")
    assert sorted(below) == [(JAN, "g3"), (JAN, "g4"), (FEB, "g1"), (FEB, "g4")]
    assert sorted(rows(jobs.kpi_timer_utilization, "patient_month", "customer_id", "program_code", "timer_utilization_pct")) == [
        (JAN, "c1", "RPM", Decimal("125.00")), (JAN, "c2", "RTM", Decimal("0.00")), (FEB, "c1", "RPM", Decimal("25.00")), (FEB, "c2", "RTM", Decimal("66.67")),
    ]


def test_patient_counts(rows):
    by_month = lambda job, count: sorted(rows(job, "patient_month", "customer_id", count), key=str)
    months = [(JAN, "c1"), (JAN, "c2"), (JAN, None), (FEB, "c1"), (FEB, "c2")]
    for job, count, expected in [
        (jobs.kpi_active_patients, "active_patients", [1, 1, 0, 1, 1]),
        (jobs.kpi_consented_patients, "consented_patients", [1, 0, 0, 1, 1]),
        (jobs.kpi_device_delay, "delayed_patients", [1, 0, 0, 0, 0]),
    ]:
        assert by_month(job, count) == sorted([(*month, n) for month, n in zip(months, expected, strict=True)], key=str)


def test_data_quality(rows):
    issues = [
        ("DUPLICATE_PATIENT_EXTERNAL_ID", "p2", "c1"), ("DUPLICATE_PATIENT_EXTERNAL_ID", "p3", "c2"), ("INVALID_CONSENT_STATUS", "n9", None),
        ("INVALID_DEVICE_STATUS", "d3", "c2"), ("INVALID_ENROLLMENT_STATUS", "e4", None), ("MISSING_CONSENT", "e4", None),
        ("MISSING_CUSTOMER_MAPPING", "p4", None), ("MISSING_PROVIDER", "p2", "c1"), ("MISSING_PROVIDER", "p4", None),
    ]
    assert sorted(rows(jobs.mart_data_quality_issues, "issue_type", "record_id", "customer_id")) == issues
    rules = [
        jobs.dq_duplicate_patient_external_id, jobs.dq_invalid_consent_status, jobs.dq_invalid_device_status, jobs.dq_invalid_enrollment_status,
        jobs.dq_missing_consent, jobs.dq_missing_customer_mapping, jobs.dq_missing_provider,
    ]
    assert [found for rule in rules for found in sorted(rows(rule, "issue_type", "record_id", "customer_id"))] == issues
    report = rows(jobs.data_quality_report, "issue_type_label", "record_id", "customer_name", "issue_type_count", "total_issue_count")
    assert report[:3] == [("Duplicate Patient External Id", "p2", "One", 2, 9), ("Duplicate Patient External Id", "p3", "Two", 2, 9), ("Invalid Consent Status", "n9", None, 1, 9)]
    assert len(report) == 9
    assert sum(n for _, n in rows(jobs.issues_by_customer, "customer_id", "issue_count")) == 9


def test_dashboard_cards(rows):
    cards = {(card, dimension): value for card, dimension, value in rows(jobs.report_cards, "card", "dimension", "value")}
    assert {card: cards[card, None] for card in ("active_enrollments", "enrollment_conversion_pct", "providers_below_100_pct", "total_timer_minutes", "billable_rows", "issues")} == {
        "active_enrollments": "2", "enrollment_conversion_pct": "50.00", "providers_below_100_pct": "4", "total_timer_minutes": "70", "billable_rows": "2", "issues": "9",
    }


def test_table_checks(rows):
    assert sorted(rows(jobs.check_parent_consistency, "rule", "record_id")) == [
        ("CONSENT_PATIENT", "n9"), ("CONSENT_PROGRAM", "n9"), ("ENROLLMENT_PROVIDER", "e2"), ("NOTE_PATIENT", "o1"),
        ("PATIENT_PROVIDER_CUSTOMER", "p2"), ("PATIENT_PROVIDER_CUSTOMER", "p4"),
    ]
    assert sorted(rows(jobs.check_row_rules, "rule", "record_type", "record_id")) == [
        ("BATCH_TAG", "patients", "p4"), ("DEVICE_PROGRAM", "device_order", "d2"), ("POSITIVE_DURATION", "timer_session", "t5"),
    ]
    assert sorted(rows(jobs.check_identifier_pattern, "rule", "record_id", "value")) == [
        ("CUSTOMER_CODE", "c2", "TWO"), ("PATIENT_EXTERNAL_ID", "p4", "X4"), ("PROVIDER_EXTERNAL_ID", "v2", None),
    ]
    failures = {(m, c, t): n for m, c, t, n in rows(jobs.check_suite, "model", "column_name", "test_name", "failures") if n}
    assert {k: n for k, n in failures.items() if k[2] != "not_null"} == {
        ("stg_patients", "patient_external_id", "unique"): 1,
        ("stg_programs", "program_code", "unique"): 1,
        ("stg_patients", "primary_provider_id", "relationships"): 1,
        ("stg_consents", "enrollment_id", "relationships"): 1,
        ("stg_enrollments", "enrollment_status", "accepted_values"): 1,
        ("stg_consents", "consent_status", "accepted_values"): 1,
        ("stg_device_orders", "order_status", "accepted_values"): 1,
        ("mart_enrollment_funnel", "enrollment_status", "accepted_values"): 1,
        ("mart_patient_month", "patient_month_key", "unique"): 2,
        ("mart_patient_month", "provider_id", "relationships"): 1,
        ("mart_patient_month", "enrollment_status", "accepted_values"): 1,
        ("mart_patient_month", "device_status", "accepted_values"): 1,
    }
    assert failures["stg_enrollments", "customer_id", "not_null"] == 1
