"""Archive files as stored: line ends, encoding, digests and strict fields.  All contents are made up for the tests."""

import hashlib
import json
import os

from careledger.sources import archive

GOOD = '{"source_id":"%s","source_collection":"customers","extracted_at":"2026-01-05","source_updated_at":null,"raw_doc":%s}'
FOLDER = "mongo/customers/date=2026-01-05"


def line(source_id, doc='{"a":1}'):
    return GOOD % (source_id, doc)


def test_lines_end_at_every_kind_of_line_end_and_nothing_else(spark, scratch_dir):
    contents = {
        "a": "one\ntwo\r\nthree\rfour",
        "b": "one\n\n\ntwo\n",
        "c": "",
        "d": "\n",
        "e": "next\x85line stays\x0bhere\r\r\n",
    }
    expected = {
        "a": ["one", "two", "three", "four"],
        "b": ["one", "", "", "two"],
        "d": [""],
        "e": ["next\x85line stays\x0bhere", ""],
    }
    files = spark.createDataFrame([(f"{FOLDER}/{k}.jsonl", bytearray(v.encode())) for k, v in contents.items()], "file_path string, content binary")
    os.makedirs(f"{scratch_dir}/{FOLDER}")
    for name, content in contents.items():
        with open(f"{scratch_dir}/{FOLDER}/{name}.jsonl", "wb") as out:
            out.write(content.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "6")  # several blocks for each file
    try:
        for lines in (archive.stored_lines(files), archive.read_archive_files(spark, scratch_dir)):
            found: dict[str, list[str]] = {}
            for row in sorted(lines.collect()):
                found.setdefault(row.file_path[-7], []).append(row.line)
                assert row.line_number == len(found[row.file_path[-7]])
            assert found == expected
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_summary_of_stored_files(spark):
    contents = {
        "a": f"{line('c1')}\r\n \n{line('c2')}".encode(),
        "b": b"",
        "c": line("c3").encode() + b"\n{broken\n{broken",
        "d": b"{broken\n\xff\xfe",
    }
    files = spark.createDataFrame([(f"{FOLDER}/{k}.jsonl", bytearray(v)) for k, v in contents.items()], "file_path string, content binary")
    rows = {r.file_name[0]: r for r in archive.summarize_stored_files(files).collect()}
    assert {k: (r.line_count, r.nonblank_lines, r.first_error_line, r.first_error_reason) for k, r in rows.items() if k != "d"} == {
        "a": (3, 2, None, None),
        "b": (0, 0, None, None),
        "c": (3, 3, 2, archive.BAD_JSON),
    }
    assert (rows["d"].first_error_line, rows["d"].first_error_reason) == (None, archive.BAD_ENCODING)
    for name, content in contents.items():
        assert (rows[name].size_bytes, rows[name].sha256) == (len(content), hashlib.sha256(content).hexdigest())


def test_times_are_strings_and_string_documents_stay_json(spark):
    texts = [
        line("c1").replace('"2026-01-05"', "20260105"),
        line("c2").replace('"2026-01-05"', '"20260105"'),
        line("c3").replace("null", "20260105"),
        line("c4", '"text with \\"quotes\\""'),
        line("c5", '"{\\"a\\":1}"'),
        line("c6", '{"raw_doc": "inner", "n": 1.50}'),
        line("c7", "12"),
    ]
    lines = spark.createDataFrame([(f"{FOLDER}/a.jsonl", k, x) for k, x in enumerate(texts, 1)], archive.LINE_SCHEMA)
    rows = archive.parse_lines(lines).orderBy("line_number").collect()
    assert [r.reason for r in rows] == [archive.BAD_TIMESTAMP, None, archive.BAD_TIMESTAMP, None, None, None, None]
    for row, text in zip(rows, texts, strict=True):
        assert json.loads(row.raw_doc) == json.loads(text)["raw_doc"]
