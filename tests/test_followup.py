"""Follow-up lists, month-end statuses and changes to a running warehouse.  All rows are made up for the tests."""

import datetime as dt
import hashlib
import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from careledger.operators import followup, history
from careledger.plans import jobs
from careledger.plans.warehouse import Sources, Warehouse
from careledger.sources import archive, feeds, masking

JAN, FEB, MAR, JUN = (dt.date(2026, month, 1) for month in (1, 2, 3, 6))
DAY = dt.date(2026, 3, 30)


def at(day, hour=0):
    return dt.datetime(2026, *day, hour, tzinfo=dt.timezone.utc)


def test_the_newest_verification_before_the_months_end_counts(spark):
    billable = spark.createDataFrame(
        [(JAN, "p1", "RPM", "c1"), (FEB, "p1", "RPM", "c1"), (JAN, "p2", "RPM", "c1")], "patient_month date, patient_id string, program_code string, customer_id string"
    ).withColumns({"billing_amount": F.lit(1), "billing_alignment_status": F.lit("x")})
    rows = [
        ("v1", "p1", "RPM", dt.date(2026, 1, 2), "ACTIVE"), ("v10", "p1", "RPM", dt.date(2026, 1, 31), "ACTIVE"), ("v2", "p1", "RPM", dt.date(2026, 1, 31), None),
        ("v3", "p1", "RPM", dt.date(2026, 2, 1), "ACTIVE"), ("v4", "p1", "RPM", None, "ACTIVE"), ("v5", "p2", "CCM", dt.date(2026, 1, 1), "ACTIVE"),
    ]
    verifications = spark.createDataFrame(rows, "vob_id string, patient_id string, program_code string, verified_on date, coverage_status string")
    verifications = verifications.withColumns({"payer_name": F.lit("payer"), "estimated_copay": F.lit(5)})
    found = {(r.patient_id, r.patient_month): (r.vob_id, r.has_active_coverage) for r in followup.billable_coverage(billable, verifications).collect()}
    assert found == {("p1", JAN): ("v2", False), ("p1", FEB): ("v3", True), ("p2", JAN): (None, False)}


def test_gaps_are_runs_of_months_without_minutes(spark):
    enrollments = spark.createDataFrame(
        [("p1", "RPM", "ACTIVE", at((1, 31)), None), ("p2", "RPM", "ACTIVE", None, at((6, 5))), ("p3", "RPM", "ACTIVE", None, None), ("p4", "XXX", "ACTIVE", at((1, 1)), None), ("p5", "RPM", "PAUSED", at((1, 1)), None), ("p6", "RPM", "ACTIVE", at((7, 1)), None)],
        "patient_id string, program_code string, enrollment_status string, status_updated_at timestamp, received_at timestamp",
    ).withColumns({"customer_id": F.lit("c"), "provider_id": F.lit("v")})
    activity = spark.createDataFrame([("p1", "RPM", FEB, 5), ("p1", "RPM", MAR, 0), ("p1", "RPM", dt.date(2025, 12, 1), 9), ("p1", "RPM", dt.date(2026, 5, 1), 1)], "patient_id string, program_code string, patient_month date, timer_minutes long")
    programs = spark.createDataFrame([("RPM", 20), ("RPM", 30), ("XXX", 0)], "program_code string, monthly_minimum_minutes int")
    found = sorted(tuple(r)[:6] for r in followup.care_gaps(enrollments, activity, programs, JUN).collect())
    assert found == [
        ("p1", "RPM", JAN, JAN, 1, False), ("p1", "RPM", MAR, dt.date(2026, 4, 1), 2, False), ("p1", "RPM", JUN, JUN, 1, True), ("p2", "RPM", JUN, JUN, 1, True),
    ]


def test_journeys_name_the_furthest_step(spark):
    rosters = spark.createDataFrame(
        [("p1", "RPM", "r1", "old", at((1, 1))), ("p1", "RPM", "r2", "new", at((1, 1))), ("p1", "RPM", "r9", "undated", None), (None, "RPM", "r3", "c", at((1, 2))), ("p2", "RPM", "r4", "c", at((1, 3)))],
        "patient_id string, program_code string, roster_record_id string, customer_id string, uploaded_at timestamp",
    )
    key = "patient_id string, program_code string"
    empty = lambda columns: spark.createDataFrame([], f"{key}, {columns}")
    verifications = spark.createDataFrame([("p2", "RPM", "ACTIVE", JAN), ("p1", "RPM", "LAPSED", JAN), (None, "RPM", "ACTIVE", JAN)], f"{key}, coverage_status string, verified_on date")
    sessions = spark.createDataFrame([("p1", "RPM", FEB), ("p1", "RPM", JAN), ("p2", "RPM", None)], f"{key}, session_date date")
    rows = followup.intake_journey(rosters, verifications, empty("received_at timestamp"), empty("consent_status string, completed_at timestamp"), sessions).collect()
    assert {(r.patient_id, r.customer_id, r.coverage_verified_on, r.first_session_on, r.last_step) for r in rows} == {
        ("p1", "new", None, JAN, "IN_CARE"), (None, "c", None, None, "ROSTERED"), ("p2", "c", JAN, None, "COVERED"),
    }


def test_a_later_decline_leaves_closed_months_ready(spark):
    date = lambda text: {"$date": f"2026-{text}T00:00:00Z"}
    enrollment = lambda status, when: json.dumps({"patient_id": "p1", "program_code": "RPM", "status": status, "received_at": date("01-01"), "status_updated_at": when and date(when)})
    consent = json.dumps({"patient_id": "p1", "program_code": "RPM", "status": "COMPLETED", "completed_at": date("01-31")})
    versions = spark.createDataFrame(
        [("enrollments", "e1", 1, enrollment("ACTIVE", "01-05")), ("enrollments", "e1", 2, enrollment("PAUSED", "04-01")), ("enrollments", "e1", 3, enrollment("DECLINED", "02-01")), ("consents", "n1", 1, consent)],
        "source_collection string, source_id string, version int, raw_doc string",
    )
    months = spark.createDataFrame([("p1", "RPM", month, "g1", False, True, False) for month in (JAN, FEB)] + [(None, "RPM", JAN, None, None, True, False)],
                                   "patient_id string, program_code string, patient_month date, program_id string, requires_device boolean, has_required_minutes boolean, is_billable_ready boolean")
    rows = {(r.patient_id, r.patient_month): (r.enrollment_status, r.consent_status, r.device_status, r.is_ready_at_month_end, r.is_ready_now) for r in history.status_at_month_end(months, versions).collect()}
    assert rows == {("p1", JAN): ("ACTIVE", "COMPLETED", None, True, False), ("p1", FEB): ("DECLINED", "COMPLETED", None, False, False), (None, JAN): (None, None, None, False, False)}


def test_masked_documents_keep_allowed_fields_and_join(spark):
    raw = spark.createDataFrame(
        [("patients", "p1", '{"_id":"p1","first_name":"Ann","patient_external_id":" X1 ","active":true,"state":null}'), ("consents", "n1", '{"patient_id":"p1","status":" done","requested_at":{"$date":"2026-01-01T00:00:00Z"}}'), ("consents", "n2", '{"patient_id":"  "}')],
        "source_collection string, source_id string, raw_doc string",
    )
    copy = masking.masked_documents(raw)
    hidden = lambda text: hashlib.sha256(f"nonprod:{text}".encode()).hexdigest()
    assert {r.record_id: json.loads(r.content) for r in copy.collect()} == {
        hidden("p1"): {"patient_external_id": f" {hidden('X1')} ", "active": True, "state": None},
        "n1": {"patient_id": hidden("p1"), "status": " done", "requested_at": {"$date": "2026-01-01T00:00:00Z"}},
        "n2": {"patient_id": "  "},
    }
    masking.check_fields(copy)
    with pytest.raises(RuntimeError, match="first_name"):
        masking.check_fields(copy.limit(1).withColumn("content", F.lit('{"first_name":"Ann"}')).withColumn("source", F.lit("patients")))


def test_masking_reads_an_id_once(spark):
    raw = spark.createDataFrame([("consents", "n1", '{"patient_id":5,"first_name":"Ann"}')], "source_collection string, source_id string, raw_doc string")
    copy = masking.masked_documents(raw)
    assert [r.content for r in copy.collect()] == ['{"patient_id":"' + hashlib.sha256(b"nonprod:5").hexdigest() + '"}']
    assert copy._jdf.queryExecution().optimizedPlan().toString().count("try_variant_get") == 1


def test_a_joining_network_adds_to_the_marts(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/sf0.001"
    merged = jobs.network_onboarding(spark, folder, scratch_dir).collect()
    current = {(r.patient_month, r.customer_id, r.program_id, r.program_code): r.patient_count for r in jobs.mart_customer_performance(spark, folder).collect()}
    assert {key: count for key, count in (((r.patient_month, r.customer_id, r.program_id, r.program_code), r.patient_count_before) for r in merged) if count} == {k: v for k, v in current.items() if v}
    assert sum(r.patient_count for r in merged) > sum(current.values())
    assert spark.read.parquet(f"{scratch_dir}/audit/load_runs").count() == 2


def test_shared_tables_are_written_once(spark, scratch_dir, monkeypatch):
    line = '{"source_id":"a","source_collection":"consents","extracted_at":"2026-01-05T02:00:00Z","raw_doc":{}}'
    spark.createDataFrame([("mongo/consents/date=2026-01-05/a.jsonl", 1, line)], archive.LINE_SCHEMA).write.parquet(f"{scratch_dir}/snapshot_lines.parquet")
    for spec, name in zip(feeds.FEEDS, ("vob_feed", "billing_feed", "roster_feed")):
        columns = ", ".join(f"{c} string" for c in ("file_name", *spec.columns))
        spark.createDataFrame([], f"{columns}, row_number int").write.parquet(f"{scratch_dir}/{name}.parquet")
    written, write = [], Warehouse.materialize
    monkeypatch.setattr(Warehouse, "materialize", lambda self, name, *rest: written.append(name) or write(self, name, *rest))
    for job in (jobs.check_parent_consistency, jobs.observed_months):
        written.clear()
        job(spark, scratch_dir)
        assert len([name for name in written if name.startswith("mongo_")]) == 1
    written.clear()
    jobs.readiness_restatement(spark, scratch_dir, DAY)
    assert written.count("archive_files") == written.count("csv_billing_exports") == 1


def test_archive_lines_are_parsed_once(spark, scratch_dir, monkeypatch):
    lines = [
        ("mongo/consents/date=2026-01-05/a.jsonl", 1, '{"source_id":"a","source_collection":"consents","extracted_at":"2026-01-05T02:00:00Z","raw_doc":{"v":1}}'),
        ("mongo/consents/date=2026-01-12/a.jsonl", 1, '{"source_id":"a","source_collection":"consents","extracted_at":"2026-01-12T02:00:00Z","raw_doc":{"v":2}}'),
        ("mongo/consents/date=2026-01-19/a.jsonl", 1, "{broken"),
    ]
    wh = Warehouse(Sources(spark.createDataFrame(lines, archive.LINE_SCHEMA), None, None, None), store=scratch_dir)
    parsed, parse = [], archive.parse_lines
    monkeypatch.setattr(archive, "parse_lines", lambda given: parsed.append("line" in given.columns) or parse(given))
    assert [r.raw_doc for r in wh.raw_docs.collect()] == ['{"v":2}']
    assert [r.status for r in wh.archive_outcomes.orderBy("file_path").collect()] == ["LOADED", "LOADED", "FAILED"]
    assert parsed.count(True) == 1


def test_a_mart_with_a_single_reader_is_not_written(spark, scratch_dir, monkeypatch):
    documents = spark.createDataFrame([], "source_collection string, source_id string, extracted_at timestamp, source_updated_at timestamp, raw_doc string")
    records = {spec.name: spark.createDataFrame([], ", ".join(f"{c} string" for c in ("file_name", "row_number", *spec.columns))) for spec in feeds.FEEDS}
    wh = Warehouse.over_raw(documents, {spec.table_name: feeds.typed_records(spec, records[spec.name]) for spec in feeds.FEEDS}, store=scratch_dir)
    written, write = [], Warehouse.materialize
    monkeypatch.setattr(Warehouse, "materialize", lambda self, name, *rest: written.append(name) or write(self, name, *rest))
    wh.utilization_report, wh.billable_report
    assert "mart_billable_activity" in written and not {"mart_patient_month", "stg_billing_exports"} & set(written)
    # Once it is written, later models read the table.
    assert wh.patient_month is wh.patient_month_once()
