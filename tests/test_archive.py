"""Archive loading: ordered last-arrival-wins replay, all-or-nothing files,
line validation, discovery and file fingerprints.

All documents below are made up for the tests.
"""

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from careledger.sources import archive


def envelope(collection, source_id, extracted_at, doc, updated=None):
    return json.dumps(
        {
            "source_id": source_id,
            "source_collection": collection,
            "extracted_at": extracted_at,
            "source_updated_at": updated,
            "raw_doc": doc,
        }
    )


CUSTOMERS_1 = "mongo/customers/date=2026-01-05/data-00000.jsonl"
CUSTOMERS_2 = "mongo/customers/date=2026-01-12/data-00000.jsonl"
ENROLLMENTS_1 = "mongo/enrollments/date=2026-01-05/data-00000.jsonl"
PATIENTS_1 = "mongo/patients/date=2026-01-05/data-00000.jsonl"

LINES = [
    (CUSTOMERS_1, 1, envelope("customers", "c1", "2026-01-05T02:00:00Z", {"_id": "c1", "customer_name": "first"})),
    (CUSTOMERS_1, 2, "   "),
    (CUSTOMERS_1, 3, envelope("customers", "c2", "2026-01-05T02:00:00+00:00", {"_id": "c2", "v": 1})),
    (CUSTOMERS_1, 4, envelope("customers", "c1", "2026-01-05T02:00:00Z", {"_id": "c1", "customer_name": "second"})),
    # A repeated line is a copy of the same line.
    (CUSTOMERS_1, 4, envelope("customers", "c1", "2026-01-05T02:00:00Z", {"_id": "c1", "customer_name": "second"})),
    # Arrives later with an older extraction time: arrival order still wins.
    (CUSTOMERS_2, 1, "\t" + envelope("customers", "c2", "2025-01-01T00:00:00", {"_id": "c2", "v": 2}) + " "),
    (ENROLLMENTS_1, 1, envelope("enrollments", "e1", "2026-01-05T02:00:00Z", {"_id": "e1"})),
    (ENROLLMENTS_1, 2, '{"source_id": "e2", '),
    (PATIENTS_1, 1, envelope("patients", "p1", "2026-01-05T02:00:00Z", {"_id": "p1"})),
    (PATIENTS_1, 2, envelope("customers", "p2", "2026-01-05T02:00:00Z", {"_id": "p2"})),
    (PATIENTS_1, 3, envelope("patients", None, "2026-01-05T02:00:00Z", {"_id": "p3"})),
    (PATIENTS_1, 4, envelope("patients", "p4", "yesterday", {"_id": "p4"})),
    (PATIENTS_1, 5, envelope("patients", "p5", "2026-01-05T02:00:00Z", {"_id": "p5"}, updated="soon")),
    (PATIENTS_1, 6, "[1, 2]"),
    (PATIENTS_1, 7, envelope("patients", "p7", "2026-01-05T02:00:00Z", {"_id": "p7"}) + " trailing"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, archive.LINE_SCHEMA)


def test_replay_applies_files_in_path_order_and_stops_at_a_bad_file(lines):
    rows = {(r.source_collection, r.source_id): r for r in archive.replay(lines).collect()}
    assert set(rows) == {("customers", "c1"), ("customers", "c2")}
    assert json.loads(rows[("customers", "c1")].raw_doc)["customer_name"] == "second"
    assert json.loads(rows[("customers", "c2")].raw_doc)["v"] == 2
    assert rows[("customers", "c2")].extracted_at == dt.datetime(2025, 1, 1)


def test_replay_is_repeatable(lines):
    first = sorted(archive.replay(lines).collect())
    assert first == sorted(archive.replay(lines).collect())


def test_validation_reports_every_bad_line_with_its_first_reason(lines):
    got = {(r.file_path, r.line_number): r.reason for r in archive.validate_lines(lines).collect()}
    assert got == {
        (ENROLLMENTS_1, 2): archive.BAD_JSON,
        (PATIENTS_1, 2): archive.COLLECTION_MISMATCH,
        (PATIENTS_1, 3): archive.MISSING_FIELD,
        (PATIENTS_1, 4): archive.BAD_TIMESTAMP,
        (PATIENTS_1, 5): archive.BAD_TIMESTAMP,
        (PATIENTS_1, 6): archive.BAD_JSON,
        (PATIENTS_1, 7): archive.BAD_JSON,
    }


def test_file_outcomes_mark_the_failed_file_and_skip_later_ones(lines):
    files = archive.summarize_files(lines)
    got = {r.file_path: r.status for r in archive.file_outcomes(files).collect()}
    assert got == {CUSTOMERS_1: "LOADED", CUSTOMERS_2: "LOADED", ENROLLMENTS_1: "FAILED"}
    counts = {r.file_path: (r.line_count, r.nonblank_lines) for r in files.collect()}
    assert counts[CUSTOMERS_1] == (4, 3)


def test_discovery_ranks_files_in_binary_path_order(lines):
    got = [(r.file_path, r.collection, r.archive_date, r.line_count, r.load_order) for r in
           archive.discover_files(lines).orderBy("load_order").collect()]
    assert [g[0] for g in got] == sorted({p for p, _, _ in LINES})
    assert got[0] == (CUSTOMERS_1, "customers", dt.date(2026, 1, 5), 4, 1)
    with pytest.raises(ValueError):
        archive.discover_files(lines, dt.date(2030, 1, 1))


def test_an_unknown_collection_fails_the_job(spark):
    bad = spark.createDataFrame([("mongo/invoices/date=2026-01-05/data-00000.jsonl", 1, "{}")], archive.LINE_SCHEMA)
    with pytest.raises(Exception, match="Unsupported archive collection"):
        archive.discover_files(bad).collect()


def test_incremental_load_applies_one_date_on_top_of_earlier_dates(spark):
    rows = [
        (CUSTOMERS_1, 1, envelope("customers", "c1", "2026-01-05T02:00:00Z", {"v": 1})),
        (CUSTOMERS_2, 1, envelope("customers", "c1", "2026-01-12T02:00:00Z", {"v": 2})),
        (CUSTOMERS_2, 2, envelope("customers", "c3", "2026-01-12T02:00:00Z", {"v": 3})),
        ("mongo/customers/date=2026-01-19/data-00000.jsonl", 1, envelope("customers", "c1", "2026-01-19T02:00:00Z", {"v": 9})),
    ]
    lines = spark.createDataFrame(rows, archive.LINE_SCHEMA)
    got = {r.source_id: json.loads(r.raw_doc)["v"] for r in archive.incremental_load(lines, dt.date(2026, 1, 12)).collect()}
    assert got == {"c1": 2, "c3": 3}


def test_fingerprints_match_hashlib_over_the_rebuilt_files(lines):
    expected = {}
    for path in {p for p, _, _ in LINES}:
        numbered = dict((n, text) for p, n, text in LINES if p == path)
        data = b"".join((numbered[n] + "\n").encode("utf-8") for n in sorted(numbered))
        expected[path] = (path.rsplit("/", 1)[-1], len(data), hashlib.sha256(data).hexdigest())
    got = {r.file_path: (r.file_name, r.size_bytes, r.sha256) for r in archive.file_fingerprints(lines, 3).collect()}
    assert got == expected


def test_archive_files_round_trip_through_disk(spark, lines, scratch_dir):
    for path in {p for p, _, _ in LINES}:
        numbered = dict((n, text) for p, n, text in LINES if p == path)
        target = f"{scratch_dir}/{path}"
        import os

        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as out:
            out.write("".join(numbered[n] + "\n" for n in sorted(numbered)))
    back = archive.read_archive_files(spark, scratch_dir)
    assert sorted(back.collect()) == sorted(lines.dropDuplicates(["file_path", "line_number"]).collect())
    assert back.where(F.col("file_path") == CUSTOMERS_1).count() == 4


def test_lines_that_only_begin_like_json_are_rejected(spark):
    # Deliberately corrupted lines, made up for the test.
    good = '{"source_id":"1","source_collection":"customers","extracted_at":"2026-01-05","source_updated_at":null,"raw_doc":{"a":1}}'
    bad = [good + good, good.replace('"', "'"), good + " junk}", good + "}", good + ",{}", "[" + good + "]", good[:-1]]
    rows = [("mongo/customers/date=2026-01-05/data-00000.jsonl", k, line) for k, line in enumerate([good, *bad])]
    parsed = archive.parse_lines(spark.createDataFrame(rows, archive.LINE_SCHEMA)).orderBy("line_number").collect()
    assert [row.reason for row in parsed] == [None] + [archive.BAD_JSON] * len(bad)
    assert parsed[0].raw_doc == '{"a":1}'


def test_each_line_is_parsed_once(lines):
    plan = archive.parse_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
