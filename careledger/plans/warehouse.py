"""The whole warehouse as one lazily composed plan, plus publishing to storage.

:class:`Warehouse` wires the archive loader, the feed loader, staging, the
marts, the reports and the checks over four source DataFrames.  Every
attribute is a lazy DataFrame, built once and shared, so Catalyst sees one
plan per query and scans each source only for the columns it needs.

:func:`build` publishes a rebuild: the raw tables, the twelve staging tables
and the five marts, each replaced whole, and reads the patient-month mart back
before the marts that depend on it so their plans start from a written table
instead of the full lineage.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from careledger.operators import marts, quality, reports, staging
from careledger.operators.latest import latest_consent, latest_device_order, latest_enrollment
from careledger.operators.layers import MODEL_NAMES, Staging
from careledger.operators.measures import monthly_activity, monthly_billing, observed_months
from careledger.sources import archive, audit, feeds

# Clock used for audit rows when a caller passes none; fixed so reruns match.
DEFAULT_RUN_TIME = dt.datetime(2026, 7, 13, 2, 0, 0, tzinfo=dt.timezone.utc)


MART_NAMES = ("mart_patient_month", "mart_enrollment_funnel", "mart_billable_activity", "mart_customer_performance", "mart_data_quality_issues")


@dataclass
class Sources:
    """The four inputs: archive lines and the three feeds' records."""

    lines: DataFrame
    vob: DataFrame
    billing: DataFrame
    roster: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: str) -> "Sources":
        """Read ``snapshot_lines``, ``vob_feed``, ``billing_feed`` and ``roster_feed`` Parquet tables."""
        def read(name: str) -> DataFrame:
            return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

        return cls(read("snapshot_lines"), read("vob_feed"), read("billing_feed"), read("roster_feed"))

    def feed_records(self) -> dict[str, DataFrame]:
        return {feeds.VOB.name: self.vob, feeds.BILLING.name: self.billing, feeds.ROSTER.name: self.roster}


class Warehouse:
    """Plan of the whole warehouse over one set of sources.

    With a ``store`` folder, the tables many models share -- the outcome of
    each file, the raw documents and feeds, staging and the marts -- are
    written there once, when first used, and read back.  That cuts their
    lineage, so a lost executor costs a re-read instead of a replay.  Without a
    store every attribute stays lazy.

    A model replays only the archive files of its own collection, unless the
    whole raw document table is there already.
    """

    def __init__(self, sources: Sources | None, run_time: dt.datetime = DEFAULT_RUN_TIME, store: str | None = None):
        self.sources = sources
        self.run_time = run_time
        self.store = store.rstrip("/") if store else None
        self._documents: dict[str, DataFrame] = {}

    @classmethod
    def over_raw(cls, documents: DataFrame, raw_feeds: dict[str, DataFrame], store: str | None = None) -> "Warehouse":
        """A warehouse over raw tables that are loaded already; it has no sources to load from."""
        wh = cls(None, store=store)
        wh.raw_docs = documents.select(*archive.RAW_COLUMNS)
        wh.raw_vob, wh.raw_billing, wh.raw_roster = (raw_feeds[spec.table_name] for spec in feeds.FEEDS)
        return wh

    def materialize(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as Parquet under the store and return the table read back (``df`` itself without a store)."""
        if self.store is None:
            return df
        path = f"{self.store}/{name}"
        write_table(df, path, partition_by)
        return read_table(df, path)

    # -- archive loader -------------------------------------------------------

    @cached_property
    def archive_lines(self) -> DataFrame:
        """Archive lines for jobs that need many documents: parsed and written once, unless their files are summarized already."""
        if "archive_files" in self.__dict__:
            return self.sources.lines
        return self.materialize("archive_lines", archive.parse_lines(self.sources.lines))

    @cached_property
    def archive_files(self) -> DataFrame:
        lines = self.__dict__.get("archive_lines", self.sources.lines)
        return self.materialize("archive_files", archive.summarize_files(lines))

    @cached_property
    def archive_outcomes(self) -> DataFrame:
        return archive.file_outcomes(self.archive_files)

    @cached_property
    def raw_docs(self) -> DataFrame:
        docs = archive.replay(self.archive_lines, self.archive_files)
        return self.materialize("raw_documents", docs, ["source_collection"]).select(*archive.RAW_COLUMNS)

    def documents(self, collection: str) -> DataFrame:
        """The current raw documents of one collection."""
        if "raw_docs" in self.__dict__:
            return self.raw_docs.where(F.col("source_collection") == collection)
        if collection not in self._documents:
            docs = archive.replay(archive.lines_of(self.sources.lines, collection), self.archive_files)
            self._documents[collection] = self.materialize(f"mongo_{collection}", docs)
        return self._documents[collection]

    def replay_together(self, *collections: str) -> None:
        """Replay several collections in one pass, before models that need them all."""
        if self.store is None or "raw_docs" in self.__dict__ or set(collections) & set(self._documents):
            return
        own = F.lit(False)
        for collection in collections:
            own = own | F.col("file_path").startswith(f"mongo/{collection}/")
        docs = archive.replay(self.archive_lines.where(own), self.archive_files)
        docs = self.materialize("mongo_" + "_".join(sorted(collections)), docs, ["source_collection"])
        self._documents |= {c: docs.where(F.col("source_collection") == c) for c in collections}

    # -- feed loader ----------------------------------------------------------

    @cached_property
    def feed_files(self) -> DataFrame:
        return self.materialize("feed_files", feeds.all_files(self.sources.feed_records()))

    @cached_property
    def feed_outcomes(self) -> DataFrame:
        return feeds.file_outcomes(self.feed_files)

    def raw_feed(self, spec: feeds.FeedSpec) -> DataFrame:
        rows = feeds.upsert(spec, self.sources.feed_records()[spec.name], self.feed_outcomes)
        return self.materialize(spec.table_name, rows)

    @cached_property
    def raw_vob(self) -> DataFrame:
        return self.raw_feed(feeds.VOB)

    @cached_property
    def raw_billing(self) -> DataFrame:
        return self.raw_feed(feeds.BILLING)

    @cached_property
    def raw_roster(self) -> DataFrame:
        return self.raw_feed(feeds.ROSTER)

    # -- audit ----------------------------------------------------------------

    @cached_property
    def archive_attempts(self) -> DataFrame:
        return audit.archive_attempts(self.archive_outcomes)

    @cached_property
    def feed_attempts(self) -> DataFrame:
        return audit.feed_attempts(self.feed_outcomes)

    @cached_property
    def load_runs(self) -> DataFrame:
        """Run 1 is the archive load, run 2 the feed load (which runs even if the first failed)."""
        runs = audit.load_run(self.archive_attempts, 1, audit.MONGO_ARCHIVE, "mongo", self.run_time)
        runs = runs.unionByName(audit.load_run(self.feed_attempts, 2, audit.CSV, "csv", self.run_time))
        return runs

    @cached_property
    def file_load_history(self) -> DataFrame:
        first_feed_id = self.archive_attempts.select(F.count(F.lit(1)) + 1).scalar()
        return audit.file_history(self.archive_attempts, 1, 1, self.run_time).unionByName(
            audit.file_history(self.feed_attempts, 2, first_feed_id, self.run_time)
        )

    @cached_property
    def load_errors(self) -> DataFrame:
        first_feed_id = self.archive_attempts.where(F.col("status") == "FAILED").select(F.count(F.lit(1)) + 1).scalar()
        return audit.load_errors(self.archive_attempts, 1, audit.MONGO_ARCHIVE, self.run_time).unionByName(
            audit.load_errors(self.feed_attempts, 2, audit.CSV, self.run_time, first_feed_id)
        )

    def log_archive_load(self, folder: str) -> Row:
        """Append this archive load to the audit log in ``folder``; returns its run row."""
        prints = archive.file_fingerprints(self.sources.lines)
        return audit.append_run(self.archive_attempts, folder, audit.MONGO_ARCHIVE, "mongo", self.run_time, prints)

    def log_feed_load(self, folder: str) -> Row:
        """Append this feed load to the audit log in ``folder``; returns its run row."""
        return audit.append_run(self.feed_attempts, folder, audit.CSV, "csv", self.run_time)

    def raw_document_tables(self) -> dict[str, DataFrame]:
        return {f"mongo_{c}": self.documents(c) for c in archive.COLLECTIONS}

    def raw_feed_tables(self) -> dict[str, DataFrame]:
        return {
            feeds.VOB.table_name: self.raw_vob,
            feeds.BILLING.table_name: self.raw_billing,
            feeds.ROSTER.table_name: self.raw_roster,
        }

    # -- staging and marts ----------------------------------------------------

    @cached_property
    def staging_plans(self) -> Staging:
        """Staging models as plans over the raw tables."""
        feed = {feeds.VOB.name: lambda: self.raw_vob, feeds.BILLING.name: lambda: self.raw_billing, feeds.ROSTER.name: lambda: self.raw_roster}
        return Staging.from_raw(self.documents, lambda name: feed[name]())

    @cached_property
    def stg(self) -> Staging:
        """Staging models; those of documents are written to the store the first time they are used.

        Rules and checks filter on staged columns; over a written table those
        filters read columns instead of re-parsing documents in a pushed-down
        Filter.
        """

        def model(name: str):
            # Feed models only tidy a few columns of raw tables that are written already.
            if f"stg_{name}" in staging.FEED_MODELS:
                return lambda: getattr(self.staging_plans, name)
            return lambda: self.materialize(f"stg_{name}", getattr(self.staging_plans, name))

        return Staging(**{name: model(name) for name in MODEL_NAMES})

    @cached_property
    def patient_month(self) -> DataFrame:
        return self.materialize("mart_patient_month", self.patient_month_once())

    def patient_month_once(self) -> DataFrame:
        """The patient-month mart for a single reader: the written table if there is one, else its plan.

        As a plan it is never written, and only the rows and columns that the
        reader wants are carried through its joins.
        """
        if "patient_month" in self.__dict__:
            return self.patient_month
        self.replay_together(*(c for c in archive.COLLECTIONS if c != "coordinator_notes"))
        return marts.mart_patient_month(self.stg)

    @cached_property
    def enrollment_funnel(self) -> DataFrame:
        return self.materialize("mart_enrollment_funnel", marts.mart_enrollment_funnel(self.stg))

    @cached_property
    def billable_activity(self) -> DataFrame:
        return self.materialize("mart_billable_activity", marts.mart_billable_activity(self.patient_month_once()))

    @cached_property
    def customer_performance(self) -> DataFrame:
        return self.materialize("mart_customer_performance", marts.mart_customer_performance(self.patient_month_once()))

    @cached_property
    def data_quality_issues(self) -> DataFrame:
        self.replay_together("customers", "providers", "patients", "enrollments", "consents", "device_orders")
        return self.materialize("mart_data_quality_issues", quality.mart_data_quality_issues(self.stg))

    def tables(self) -> dict[str, DataFrame]:
        """Every staging table and mart by its published name."""
        return {**self.stg.tables(), **{name: getattr(self, name.removeprefix("mart_")) for name in MART_NAMES}}

    def observed_months(self) -> DataFrame:
        self.replay_together("enrollments", "consents", "timer_sessions", "device_orders")
        s = self.stg
        return observed_months(s.enrollments, s.consents, s.timer_sessions, s.device_orders, s.billing_exports)

    def monthly_activity(self) -> DataFrame:
        return monthly_activity(self.stg.timer_sessions)

    def monthly_billing(self) -> DataFrame:
        return monthly_billing(self.stg.billing_exports)

    def latest_enrollment(self) -> DataFrame:
        return latest_enrollment(self.stg.enrollments)

    def latest_consent(self) -> DataFrame:
        return latest_consent(self.stg.consents)

    def latest_device_order(self) -> DataFrame:
        return latest_device_order(self.stg.device_orders)

    # -- reports --------------------------------------------------------------

    @cached_property
    def billable_report(self) -> DataFrame:
        return reports.billable_patient_months(self.billable_activity)

    @cached_property
    def utilization_report(self) -> DataFrame:
        return reports.timer_utilization_by_provider(self.patient_month_once())

    @cached_property
    def dq_report(self) -> DataFrame:
        return reports.data_quality_report(self.data_quality_issues, self.stg.customers)

    def report_cards(self) -> DataFrame:
        return reports.report_cards(
            self.stg, self.patient_month, self.enrollment_funnel, self.billable_report, self.utilization_report, self.dq_report
        )


# ---------------------------------------------------------------------------
# Publishing


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table as Parquet, replacing an earlier one."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(like: DataFrame, path: str) -> DataFrame:
    """A written table with the columns of ``like``; an empty one can lack files that tell them."""
    return like.sparkSession.read.schema(like.schema).parquet(path).select(like.columns)


def ingest(wh: Warehouse, root: str) -> DataFrame:
    """Load the archive, then the feeds if that succeeded; one row per loader.

    Raw tables under ``root`` are replaced whole and the audit log there grows.
    A loader that a failure kept from running writes nothing.  Columns:
    ``source_type, status, records_loaded, records_rejected, files_loaded``.
    """
    base = root.rstrip("/")
    spark = wh.sources.lines.sparkSession
    write_table(wh.raw_docs, f"{base}/raw/documents", ["source_collection"])
    runs = [wh.log_archive_load(f"{base}/audit")]
    if runs[0].status == "SUCCEEDED":
        for name, table in wh.raw_feed_tables().items():
            write_table(table, f"{base}/raw/{name}")
        runs.append(wh.log_feed_load(f"{base}/audit"))
    rows = [(r.source_type, r.status, r.records_loaded, r.records_rejected, r.files_loaded) for r in runs]
    if len(rows) == 1:
        rows.append((audit.CSV, "NOT_RUN", 0, 0, 0))
    return spark.createDataFrame(rows, "source_type string, status string, records_loaded bigint, records_rejected bigint, files_loaded bigint")


def build(spark: SparkSession, wh: Warehouse, root: str) -> DataFrame:
    """Rebuild and publish the warehouse under ``root``; return ``(layer, object_name, row_count)``.

    Staging tables are written and registered as temporary views by name;
    the patient-month mart is written first and read back for the marts
    built from it.  Every object is replaced whole.  Only one row count per
    object reaches the driver.
    """
    base = root.rstrip("/")
    wh.raw_docs  # every collection is staged, so one replay serves them all
    stg = wh.staging_plans
    counts: list[tuple[str, str, int]] = []
    published: dict[str, DataFrame] = {}
    for name, df in stg.tables().items():
        path = f"{base}/staging/{name}"
        write_table(df, path)
        published[name] = spark.read.parquet(path)
        published[name].createOrReplaceTempView(name)
    stg = Staging(**{name.removeprefix("stg_"): df for name, df in published.items()})
    for name, df in published.items():
        counts.append(("staging", name, df.count()))

    def mart(name: str, df: DataFrame) -> DataFrame:
        path = f"{base}/marts/{name}"
        write_table(df, path)
        out = spark.read.parquet(path)
        out.createOrReplaceTempView(name)
        counts.append(("marts", name, out.count()))
        return out

    pm = mart("mart_patient_month", marts.mart_patient_month(stg))
    mart("mart_enrollment_funnel", marts.mart_enrollment_funnel(stg))
    mart("mart_billable_activity", marts.mart_billable_activity(pm))
    mart("mart_customer_performance", marts.mart_customer_performance(pm))
    mart("mart_data_quality_issues", quality.mart_data_quality_issues(stg))
    return spark.createDataFrame(counts, "layer string, object_name string, row_count bigint")


def published_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables that :func:`build` left under ``root``, by name."""
    staging = {f"stg_{name}": f"{root}/staging/stg_{name}" for name in MODEL_NAMES}
    marts = {name: f"{root}/marts/{name}" for name in MART_NAMES}
    return {name: spark.read.parquet(path) for name, path in (staging | marts).items()}
