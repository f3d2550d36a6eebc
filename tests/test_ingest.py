"""The whole ingest on small made-up archives and feeds."""

import datetime as dt
import json
import os

import pytest

from careledger.plans.warehouse import Sources, Warehouse, ingest
from careledger.sources import feeds

GOOD = {"source_id": "c1", "source_collection": "customers", "extracted_at": "2026-01-05T02:00:00Z", "source_updated_at": None, "raw_doc": {"_id": "c1"}}


@pytest.fixture()
def sources(spark):
    def build(*lines: str) -> Sources:
        rows = [("mongo/customers/date=2026-01-05/data.jsonl", k + 1, line) for k, line in enumerate(lines)]
        archive = spark.createDataFrame(rows, "file_path string, line_number int, line string")

        def feed(spec: feeds.FeedSpec):
            columns = [*spec.columns, "file_name", "row_number"]
            record = ["k1", *[""] * (len(spec.columns) - 1), f"{spec.name}_20260105_000.csv", 2]
            return spark.createDataFrame([tuple(record)], ", ".join(f"{c} {'int' if c == 'row_number' else 'string'}" for c in columns))

        return Sources(archive, *map(feed, feeds.FEEDS))

    return build


def run(sources: Sources, root: str) -> dict:
    rows = ingest(Warehouse(sources, dt.datetime(2026, 1, 6, tzinfo=dt.timezone.utc)), root).collect()
    return {r.source_type: (r.status, r.records_loaded, r.records_rejected, r.files_loaded) for r in rows}


def test_feeds_do_not_load_after_a_failed_archive(spark, sources, scratch_dir):
    assert run(sources(json.dumps(GOOD), "{broken"), scratch_dir) == {"MONGO_ARCHIVE": ("FAILED", 0, 1, 0), "CSV": ("NOT_RUN", 0, 0, 0)}
    assert sorted(os.listdir(f"{scratch_dir}/raw")) == ["documents"]
    assert [r.source_type for r in spark.read.parquet(f"{scratch_dir}/audit/load_runs").collect()] == ["MONGO_ARCHIVE"]
    assert [r.source_row_number for r in spark.read.parquet(f"{scratch_dir}/audit/load_errors").collect()] == [2]


def test_a_second_ingest_adds_to_the_log_and_leaves_the_tables_equal(spark, sources, scratch_dir):
    outcomes, tables = [], []
    for _ in range(2):
        outcomes.append(run(sources(json.dumps(GOOD), ""), scratch_dir))
        names = sorted(os.listdir(f"{scratch_dir}/raw"))
        tables.append({name: spark.read.parquet(f"{scratch_dir}/raw/{name}").collect() for name in names})
    assert outcomes[0] == outcomes[1] == {"MONGO_ARCHIVE": ("SUCCEEDED", 1, 0, 1), "CSV": ("SUCCEEDED", 3, 0, 3)}
    assert tables[0] == tables[1]
    assert len(tables[0]) == 4
    runs = spark.read.parquet(f"{scratch_dir}/audit/load_runs").orderBy("load_run_id").collect()
    assert [(r.load_run_id, r.source_type) for r in runs] == [(1, "MONGO_ARCHIVE"), (2, "CSV"), (3, "MONGO_ARCHIVE"), (4, "CSV")]
    history = spark.read.parquet(f"{scratch_dir}/audit/file_load_history").orderBy("file_load_history_id").collect()
    assert [r.file_load_history_id for r in history] == list(range(1, 9))
    assert history[0].file_size_bytes == len(json.dumps(GOOD)) + 2
