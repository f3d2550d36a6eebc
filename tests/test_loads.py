"""Loads of whole files, daily loads, backfill and history.  All contents are made up for the tests."""

import datetime as dt
import hashlib
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from careledger.operators import history
from careledger.sources import archive, feeds

BILLING = ",".join(feeds.BILLING.columns)
DAY = [dt.date(2026, 1, 5), dt.date(2026, 1, 12), dt.date(2026, 1, 19)]


def files(spark, contents):
    return spark.createDataFrame(list(contents.items()), "file_name string, content string").repartition(3)


def export(export_id, amount="1.00", month="2026-01-01", patient="p1"):
    return f"{export_id},{patient},c1,{month},RPM,true,{amount},USD,2026-02-02T08:00:00Z"


def log(spark, root, table):
    return spark.read.parquet(f"{root}/audit/{table}").orderBy(F.col(spark.read.parquet(f"{root}/audit/{table}").columns[0])).collect()


def line(source_id, doc, collection="enrollments"):
    return json.dumps({"source_id": source_id, "source_collection": collection, "extracted_at": "2026-01-05T02:00:00Z", "raw_doc": doc})


def lines_of(spark, contents):
    rows = [(f"mongo/{where}/date={day}/data-{n:05}.jsonl", k, text) for (where, day, n), texts in contents.items() for k, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, archive.LINE_SCHEMA).repartition(4)


def test_history_starts_a_version_only_where_content_changes(spark):
    lines = lines_of(spark, {
        ("enrollments", DAY[0], 0): [line("e1", {"a": 1, "b": [1.5, "é"]}), line("e1", {"b": [1.50, "é"], "a": 1.0}), "", line("e2", {"a": 1})],
        ("enrollments", DAY[1], 0): [line("e1", {"a": 2}), line("e1", {"a": 3})],
        ("enrollments", DAY[2], 0): [line("e1", {"a": 2}), line("e1", {"a": 2}), line("e2", {"a": 1})],
        ("patients", DAY[0], 0): ["{broken"],
        ("timer_sessions", DAY[0], 0): [line("t1", {}, "timer_sessions")],
    })
    rows = archive.document_versions(lines, archive.summarize_files(lines)).collect()
    found = sorted((r.source_id, r.version, r.valid_from, r.valid_to, r.is_current, json.loads(r.raw_doc)["a"]) for r in rows)
    assert found == [
        ("e1", 1, DAY[0], DAY[1], False, 1), ("e1", 2, DAY[1], DAY[1], False, 2), ("e1", 3, DAY[1], DAY[2], False, 3), ("e1", 4, DAY[2], None, True, 2),
        ("e2", 1, DAY[0], None, True, 1),
    ]


def test_history_of_the_given_archive_equals_a_plain_walk(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.001/snapshot_lines.parquet")
    files = archive.summarize_files(table)
    stop = archive.first_failed_path(files)
    expected, last, count = {}, {}, {}
    for path, _, text in sorted(map(tuple, table.select("file_path", "line_number", "line").collect())):
        if (stop is None or path < stop) and text.strip():
            envelope = json.loads(text)
            key = envelope["source_collection"], str(envelope["source_id"])
            if key not in last or last[key] != envelope["raw_doc"]:
                last[key], count[key] = envelope["raw_doc"], count.get(key, 0) + 1
                expected[(*key, count[key])] = (path.split("date=")[1][:10], envelope["raw_doc"])
    rows = archive.document_versions(table, files).collect()
    assert {(r.source_collection, r.source_id, r.version): (str(r.valid_from), json.loads(r.raw_doc)) for r in rows} == expected
    current = {(r.source_collection, r.source_id): json.loads(r.raw_doc) for r in rows if r.is_current}
    assert current == {(r.source_collection, r.source_id): json.loads(r.raw_doc) for r in archive.replay(table, files).collect()} == last


def test_cohorts_count_enrollments_that_were_ever_active(spark):
    def doc(status, received, changed, program="RPM"):
        return json.dumps({"status": status, "program_code": program, "received_at": {"$date": received}, "status_updated_at": {"$date": changed} if changed else None})

    january, february = "2026-01-10T00:00:00Z", "2026-02-01T00:00:00Z"
    rows = [
        ("e1", 1, doc("RECEIVED", january, january)), ("e1", 2, doc("active ", january, "2026-01-11T12:00:00Z")), ("e1", 3, doc("DECLINED", january, "2026-03-01T00:00:00Z")),
        ("e2", 1, doc("ACTIVE", january, "2026-01-09T00:00:00Z")),
        ("e3", 1, doc("ACTIVE", january, None)),
        ("e4", 1, doc("ACTIVE", january, february)), ("e4", 2, doc("ACTIVE", february, february)),
        ("e5", 1, doc("PENDING", "nonsense", None)),
    ]
    versions = spark.createDataFrame([("enrollments", *row) for row in rows], "source_collection string, source_id string, version int, raw_doc string")
    found = {r.cohort_month: tuple(r)[1:] for r in history.enrollment_cohort_conversion(versions).collect()}
    assert found == {
        dt.date(2026, 1, 1): ("RPM", 3, 3, Decimal("100.00"), 0.25),
        dt.date(2026, 2, 1): ("RPM", 1, 1, Decimal("100.00"), 22.0),
        None: ("RPM", 1, 0, Decimal("0.00"), None),
    }


def test_restatement_lists_closed_months_that_differ(spark):
    ddl = "patient_id string, program_code string, patient_month date, timer_minutes bigint, is_billable_ready boolean"
    march, april = dt.date(2026, 3, 1), dt.date(2026, 4, 1)
    then = spark.createDataFrame([("p1", "RPM", march, 10, False), ("p2", "RPM", march, 10, None), (None, "RPM", march, 5, False), ("p4", "RPM", march, 0, False), ("p5", "RPM", april, 1, False)], ddl)
    now = spark.createDataFrame([("p1", "RPM", march, 10, False), ("p2", "RPM", march, 10, False), (None, "RPM", march, 7, False), ("p3", None, march, 0, True), ("p5", "RPM", april, 2, False)], ddl)
    rows = sorted(map(tuple, history.readiness_restatement(then, now, april).collect()), key=str)
    assert rows == sorted([
        ("p2", "RPM", march, "CHANGED", 10, 10, None, False), (None, "RPM", march, "CHANGED", 5, 7, False, False),
        ("p3", None, march, "ADDED", None, 0, None, True), ("p4", "RPM", march, "REMOVED", 0, None, False, None),
    ], key=str)
    assert history.readiness_restatement(now, now, april).count() == 0
