"""Load audit: runs, file history and errors for the archive and feed loaders.

Audit rows are built from per-file outcomes (one row per file), never from
records, so they stay small whatever the data volume.  Run ids, history ids
and clocks are arguments, which keeps a rerun reproducible.

Attempts are those of one run, or of several runs that a column ``run`` numbers
from 1.

* A run is ``SUCCEEDED`` when every attempted file loaded, else ``FAILED``;
  ``records_read`` and ``records_loaded`` are the non-blank lines or records of
  its loaded files (repeats included); ``records_rejected`` counts failed files.
* A file history row is ``LOADED`` with its row count, or ``FAILED`` with none.
* An error row names the failed file and its first failing line or record.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

MONGO_ARCHIVE = "MONGO_ARCHIVE"
CSV = "CSV"
STAGE_BY_SOURCE = {MONGO_ARCHIVE: "LOAD_MONGO_ARCHIVE", CSV: "LOAD_CSV"}
RUN_STATUSES = ("RUNNING", "SUCCEEDED", "FAILED", "PARTIAL")
FILE_STATUSES = ("DISCOVERED", "LOADING", "LOADED", "FAILED", "SKIPPED")


def archive_attempts(outcomes: DataFrame) -> DataFrame:
    """Archive file outcomes in the audit's common shape.

    Columns: ``attempt, file_path, file_name, status, row_count,
    error_row, error_reason``, and ``run`` if the outcomes have it.
    """
    return outcomes.select(
        *["run"] * ("run" in outcomes.columns),
        F.row_number().over(Window.orderBy(*["run"] * ("run" in outcomes.columns), "file_path")).alias("attempt"),
        "file_path",
        "file_name",
        "status",
        F.when(F.col("status") == "LOADED", F.col("nonblank_lines")).cast("bigint").alias("row_count"),
        F.col("first_error_line").cast("int").alias("error_row"),
        F.col("first_error_reason").alias("error_reason"),
    )


def feed_attempts(outcomes: DataFrame) -> DataFrame:
    """Feed file outcomes in the audit's common shape (``file_path`` is the file name)."""
    return outcomes.select(
        "attempt",
        F.col("file_name").alias("file_path"),
        "file_name",
        "status",
        F.col("record_count").alias("row_count"),
        F.col("first_error_row").cast("int").alias("error_row"),
        F.concat_ws(" ", F.col("first_error_reason"), F.col("first_error_column")).alias("error_reason"),
    )


def _run_id(attempts: DataFrame, first: int) -> Column:
    place = F.col("run") - 1 if "run" in attempts.columns else F.lit(0)
    return (F.lit(first) + place).cast("bigint")


def load_run(attempts: DataFrame, run_id: int, source_type: str, source_name: str, started_at: dt.datetime,
             pipeline_name: str = "careledger_ingest") -> DataFrame:
    """The finished row of each run, aggregated from its file attempts; ids count up from ``run_id``."""
    several = "run" in attempts.columns
    agg = attempts.groupBy(*["run"] * several).agg(
        F.coalesce(F.sum(F.when(F.col("status") == "LOADED", F.col("row_count"))), F.lit(0)).cast("bigint").alias("loaded"),
        F.count(F.when(F.col("status") == "FAILED", F.lit(1))).cast("bigint").alias("rejected"),
        F.count(F.when(F.col("status") == "LOADED", F.lit(1))).cast("bigint").alias("files_loaded"),
        F.min(F.when(F.col("status") == "FAILED", F.concat_ws(":", "file_path", F.col("error_row").cast("string"), "error_reason"))).alias("error"),
    )
    ts = F.lit(started_at).cast("timestamp")
    return agg.select(
        _run_id(attempts, run_id).alias("load_run_id"),
        F.lit(pipeline_name).alias("pipeline_name"),
        F.lit(source_type).alias("source_type"),
        F.lit(source_name).alias("source_name"),
        F.when(F.col("rejected") > 0, F.lit("FAILED")).otherwise(F.lit("SUCCEEDED")).alias("status"),
        ts.alias("started_at"),
        ts.alias("completed_at"),
        F.col("loaded").alias("records_read"),
        F.col("loaded").alias("records_loaded"),
        F.col("rejected").alias("records_rejected"),
        F.col("error").alias("error_message"),
        F.to_json(F.create_map(F.lit("files_loaded"), F.col("files_loaded").cast("string"))).alias("metadata"),
        ts.alias("created_at"),
        F.col("files_loaded"),
    )


def file_history(attempts: DataFrame, run_id: int, first_history_id: Column | int, discovered_at: dt.datetime,
                 fingerprints: DataFrame | None = None) -> DataFrame:
    """One history row per attempted file, ids counting up from ``first_history_id``.

    ``fingerprints`` (``file_path, size_bytes, sha256``) fills the checksum and
    size; it is recorded only and never decides whether a file loads.
    """
    ts = F.lit(discovered_at).cast("timestamp")
    base = attempts
    if fingerprints is not None:
        base = base.join(fingerprints.select("file_path", "size_bytes", "sha256"), "file_path", "left")
    else:
        base = base.withColumn("size_bytes", F.lit(None).cast("bigint")).withColumn("sha256", F.lit(None).cast("string"))
    first = first_history_id if isinstance(first_history_id, Column) else F.lit(first_history_id)
    return base.select(
        (first + F.col("attempt") - 1).cast("bigint").alias("file_load_history_id"),
        _run_id(attempts, run_id).alias("load_run_id"),
        "file_name",
        "file_path",
        F.col("sha256").alias("file_checksum"),
        F.col("size_bytes").alias("file_size_bytes"),
        "row_count",
        "status",
        ts.alias("discovered_at"),
        F.when(F.col("status") == "LOADED", ts).alias("loaded_at"),
        F.to_json(F.create_map(F.lit("attempt"), F.col("attempt").cast("string"))).alias("metadata"),
    )


def load_errors(attempts: DataFrame, run_id: int, source_type: str, occurred_at: dt.datetime,
                first_error_id: Column | int = 1) -> DataFrame:
    """One error row per failed file: stage, file, first failing line or record, message."""
    ts = F.lit(occurred_at).cast("timestamp")
    first = first_error_id if isinstance(first_error_id, Column) else F.lit(first_error_id)
    failed = attempts.where(F.col("status") == "FAILED")
    place = F.concat_ws(":", "file_path", F.col("error_row").cast("string"))
    message = F.concat_ws(": ", place, "error_reason")
    return failed.select(
        (first + F.row_number().over(Window.orderBy("attempt")) - 1).cast("bigint").alias("load_error_id"),
        _run_id(attempts, run_id).alias("load_run_id"),
        F.lit(None).cast("string").alias("source_record_id"),
        F.element_at(F.split("file_path", "/"), -1).alias("source_file_name"),
        F.col("error_row").alias("source_row_number"),
        F.lit(STAGE_BY_SOURCE[source_type]).alias("error_stage"),
        F.col("error_reason").alias("error_code"),
        message.alias("error_message"),
        F.to_json(F.struct("file_path", "error_row", "error_reason")).alias("raw_payload"),
        ts.alias("occurred_at"),
        F.col("file_path"),
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written at ``path``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def _last_id(spark: SparkSession, path: str, column: str) -> int:
    """The largest id in a log table; 0 for a table that is not there yet."""
    if not exists(spark, path):
        return 0
    return spark.read.parquet(path).agg(F.max(column)).first()[0] or 0


def append_runs(attempts: DataFrame, folder: str, source_type: str, source_name: str, started_at: dt.datetime,
                fingerprints: DataFrame | None = None) -> list[Row]:
    """Add finished runs, their file history and their errors to the log tables in ``folder``.

    Ids go on from those in the log, so one loader at a time may append.  A run
    is written last: if a load stops in between, its rows keep an id that no
    later run takes.  Returns the rows of the runs.
    """
    spark = attempts.sparkSession
    runs, history, errors = (f"{folder}/{name}" for name in ("load_runs", "file_load_history", "load_errors"))
    run_id = max(_last_id(spark, table, "load_run_id") for table in (runs, history, errors)) + 1
    first_file = _last_id(spark, history, "file_load_history_id") + 1
    first_error = _last_id(spark, errors, "load_error_id") + 1
    attempts = attempts.persist()  # one row for each file, used for all three tables
    try:
        file_history(attempts, run_id, first_file, started_at, fingerprints).write.mode("append").parquet(history)
        load_errors(attempts, run_id, source_type, started_at, first_error).drop("file_path").write.mode("append").parquet(errors)
        finished = load_run(attempts, run_id, source_type, source_name, started_at).orderBy("load_run_id").collect()
    finally:
        attempts.unpersist()
    schema = load_run(attempts, run_id, source_type, source_name, started_at).schema
    spark.createDataFrame(finished, schema).drop("files_loaded").coalesce(1).write.mode("append").parquet(runs)
    return finished


def append_run(attempts: DataFrame, folder: str, source_type: str, source_name: str, started_at: dt.datetime,
               fingerprints: DataFrame | None = None) -> Row:
    """:func:`append_runs` for a single run; returns its row."""
    return append_runs(attempts, folder, source_type, source_name, started_at, fingerprints)[0]


def recent_load_runs(runs: DataFrame, n: int = 10) -> DataFrame:
    """Newest runs by id: source, status and counts."""
    return runs.orderBy(F.col("load_run_id").desc()).limit(n).select(
        "load_run_id", "source_type", "status", "records_loaded", "records_rejected"
    )


def recent_file_loads(history: DataFrame, n: int = 20) -> DataFrame:
    """Newest file loads by history id: path, status and row count."""
    return history.orderBy(F.col("file_load_history_id").desc()).limit(n).select(
        "file_load_history_id", "file_path", "status", "row_count"
    )


def check_load_constraints(raw_tables: dict[str, DataFrame], feed_tables: dict[str, DataFrame],
                           runs: DataFrame, history: DataFrame, errors: DataFrame) -> DataFrame:
    """Violations of the raw and audit tables' declared constraints: ``table_name, rule, record_id``.

    A rule on a NULL value passes, as a ``CHECK`` constraint does; not-null
    rules fail on NULL.  ``raw_tables`` maps ``mongo_<collection>`` to a raw
    document table; ``feed_tables`` maps ``csv_<feed>`` to a raw feed table.
    """
    parts: list[DataFrame] = []

    def violations(df: DataFrame, table: str, rule: str, bad: Column, rid: Column) -> None:
        parts.append(df.where(bad).select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), rid.cast("string").alias("record_id")))

    for table, df in raw_tables.items():
        collection = table.removeprefix("mongo_")
        rid = F.col("source_id")
        violations(df, table, "COLLECTION_MATCHES_TABLE", F.col("source_collection") != F.lit(collection), rid)
        for c in ("source_id", "raw_doc", "extracted_at"):
            violations(df, table, f"NOT_NULL_{c.upper()}", F.col(c).isNull(), rid)
    for table, df in feed_tables.items():
        key = df.columns[0]
        violations(df, table, "NOT_NULL_SOURCE_FILE_NAME", F.col("source_file_name").isNull(), F.col(key))
        violations(df, table, "POSITIVE_SOURCE_ROW_NUMBER", F.col("source_row_number") <= 0, F.col(key))
    rid = F.col("load_run_id")
    violations(runs, "load_runs", "VALID_STATUS", ~F.col("status").isin(*RUN_STATUSES), rid)
    for c in ("records_read", "records_loaded", "records_rejected"):
        violations(runs, "load_runs", f"NON_NEGATIVE_{c.upper()}", F.col(c) < 0, rid)
    violations(runs, "load_runs", "COMPLETED_NOT_BEFORE_STARTED", F.col("completed_at") < F.col("started_at"), rid)
    hid = F.col("file_load_history_id")
    violations(history, "file_load_history", "VALID_STATUS", ~F.col("status").isin(*FILE_STATUSES), hid)
    violations(history, "file_load_history", "NON_NEGATIVE_ROW_COUNT", F.col("row_count") < 0, hid)
    violations(history, "file_load_history", "NON_NEGATIVE_FILE_SIZE", F.col("file_size_bytes") < 0, hid)
    violations(history, "file_load_history", "LOADED_NOT_BEFORE_DISCOVERED", F.col("loaded_at") < F.col("discovered_at"), hid)
    run_ids = runs.select("load_run_id")
    for table, df, id_col in (("file_load_history", history, "file_load_history_id"), ("load_errors", errors, "load_error_id")):
        orphan = df.join(run_ids, "load_run_id", "left_anti")
        parts.append(orphan.select(F.lit(table).alias("table_name"), F.lit("RUN_EXISTS").alias("rule"), F.col(id_col).cast("string").alias("record_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
