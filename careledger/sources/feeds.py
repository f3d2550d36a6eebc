"""CSV feeds sent by clinics and payers: benefits checks, billing exports, rosters.

A feed arrives as files of text records.  The functions here take a feed as a
DataFrame of string columns plus ``file_name`` and ``row_number`` (the record's
number in its file, the first data record being 2) -- split from whole files by
:mod:`careledger.sources.csv_files` or handed over as a table.

Loading rules:

* feeds load in :data:`FEEDS` order, files in ascending ``file_name``, records
  in ``row_number`` order;
* a record fails when a field is missing (a short record), a non-empty field
  breaks its type rule, or its key is empty; one failing record fails its file
  and stops the whole run, across feeds;
* a loaded record replaces every column of its key's row (NULLs included), so
  the last record in ``(file_name, row_number)`` order wins.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careledger.functions import (
    distinct_numbers,
    parse_iso_date,
    parse_iso_timestamp,
    rstrip_spaces,
    strict_boolean,
    typed_decimal,
)

SHORT_RECORD = "SHORT_RECORD"
BAD_VALUE = "BAD_VALUE"
EMPTY_KEY = "EMPTY_KEY"
MISSING_COLUMNS = "MISSING_COLUMNS"  # in a file's header


@dataclass(frozen=True)
class FeedSpec:
    """Contract of one feed: its name, raw table, key, columns and column types.

    ``types`` maps a column to ``date``, ``decimal``, ``boolean``,
    ``timestamp`` or ``char<N>``; other columns are text taken as sent.
    """

    name: str
    table_name: str
    key: str
    columns: tuple[str, ...]
    types: dict[str, str] = field(default_factory=dict)
    order: int = 0


FEEDS = (
    FeedSpec(
        name="vob_files",
        table_name="csv_vob_files",
        key="vob_id",
        columns=(
            "vob_id",
            "patient_id",
            "customer_id",
            "payer_name",
            "member_reference",
            "coverage_status",
            "verified_on",
            "program",
            "estimated_copay",
        ),
        types={"verified_on": "date", "estimated_copay": "decimal"},
        order=1,
    ),
    FeedSpec(
        name="billing_exports",
        table_name="csv_billing_exports",
        key="export_id",
        columns=(
            "export_id",
            "patient_id",
            "customer_id",
            "patient_month",
            "program",
            "billable_candidate",
            "amount",
            "currency",
            "exported_at",
        ),
        types={
            "patient_month": "date",
            "billable_candidate": "boolean",
            "amount": "decimal",
            "currency": "char3",
            "exported_at": "timestamp",
        },
        order=2,
    ),
    FeedSpec(
        name="customer_roster_upload",
        table_name="csv_customer_roster_uploads",
        key="roster_record_id",
        columns=(
            "roster_record_id",
            "customer_id",
            "patient_id",
            "provider_id",
            "first_name",
            "last_name",
            "date_of_birth",
            "state",
            "phone",
            "program_interest",
            "uploaded_at",
        ),
        types={"date_of_birth": "date", "state": "char2", "uploaded_at": "timestamp"},
        order=3,
    ),
)
FEED_BY_NAME = {spec.name: spec for spec in FEEDS}
VOB, BILLING, ROSTER = FEEDS


def feed_of(file_name: Column) -> Column:
    """The feed that a file belongs to, by the start of its name; any other file fails the job."""
    known = F.coalesce(*[F.when(file_name.startswith(f"{spec.name}_"), F.lit(spec.name)) for spec in FEEDS])
    return F.coalesce(known, F.raise_error(F.concat(F.lit("Unsupported feed file "), file_name)))


def file_date(file_name: Column) -> Column:
    """The date in a file's name, its eight digits."""
    return F.try_to_date(F.regexp_extract(file_name, r"_(\d{8})(?:_|\.|$)", 1), "yyyyMMdd")


def typed_value(kind: str | None, c: Column) -> Column:
    """The typed value of one non-empty field; NULL when it breaks its rule."""
    if kind is None:
        return c
    if kind == "date":
        return parse_iso_date(c)
    if kind == "decimal":
        return typed_decimal(c)
    if kind == "boolean":
        return strict_boolean(c)
    if kind == "timestamp":
        return parse_iso_timestamp(c)
    if kind.startswith("char"):
        width = int(kind[4:])
        kept = rstrip_spaces(c)
        return F.when(F.length(kept) <= width, kept)
    raise ValueError(f"Unknown feed column type {kind!r}")


def _typed_column(spec: FeedSpec, name: str) -> Column:
    raw = F.col(name)
    return F.when(raw == "", F.lit(None)).otherwise(typed_value(spec.types.get(name), raw))


def record_error(spec: FeedSpec) -> Column:
    """Struct ``(column_name, reason)`` of a record's first failing column, or NULL."""
    checks = []
    for name in spec.columns:
        raw = F.col(name)
        kind = spec.types.get(name)
        bad = F.lit(False) if kind is None else (raw != "") & typed_value(kind, raw).isNull()
        checks.append(
            F.when(raw.isNull(), F.struct(F.lit(name).alias("column_name"), F.lit(SHORT_RECORD).alias("reason")))
            .when(bad, F.struct(F.lit(name).alias("column_name"), F.lit(BAD_VALUE).alias("reason")))
        )
    checks.append(
        F.when(
            F.col(spec.key) == "",
            F.struct(F.lit(spec.key).alias("column_name"), F.lit(EMPTY_KEY).alias("reason")),
        )
    )
    return F.coalesce(*checks)


def record_errors(spec: FeedSpec, records: DataFrame) -> DataFrame:
    """Every record of one feed the typed load rejects, whatever its file's outcome.

    Columns: ``feed, file_name, row_number, column_name, reason``.
    """
    err = record_error(spec)
    return (
        records.select("file_name", "row_number", err.alias("e"))
        .where(F.col("e").isNotNull())
        .dropDuplicates(["file_name", "row_number"])
        .select(
            F.lit(spec.name).alias("feed"),
            "file_name",
            F.col("row_number").cast("int").alias("row_number"),
            F.col("e.column_name").alias("column_name"),
            F.col("e.reason").alias("reason"),
        )
    )


def summarize_files(spec: FeedSpec, records: DataFrame) -> DataFrame:
    """One row per feed file: record count and its first failing record.

    Columns: ``feed, feed_order, file_name, record_count, first_error_row,
    first_error_column, first_error_reason``.  Repeated copies of one
    ``(file_name, row_number)`` count once.
    """
    err = record_error(spec)
    failed = F.when(F.col("e").isNotNull(), F.struct("row_number", "e"))
    per_stretch = records.withColumn("e", err).groupBy("file_name", F.bitmap_bucket_number("row_number").alias("stretch")).agg(
        distinct_numbers("row_number", F.lit(True)).alias("record_count"), F.min(failed).alias("first")
    )
    return per_stretch.groupBy("file_name").agg(F.sum("record_count").alias("record_count"), F.min("first").alias("first")).select(
        F.lit(spec.name).alias("feed"),
        F.lit(spec.order).alias("feed_order"),
        "file_name",
        "record_count",
        F.col("first.row_number").alias("first_error_row"),
        F.col("first.e.column_name").alias("first_error_column"),
        F.col("first.e.reason").alias("first_error_reason"),
    )


def all_files(feeds: dict[str, DataFrame]) -> DataFrame:
    """:func:`summarize_files` of every feed given, stacked."""
    parts = [summarize_files(spec, feeds[spec.name]) for spec in FEEDS if spec.name in feeds]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def file_outcomes(files: DataFrame) -> DataFrame:
    """Attempted feed files with ``attempt`` (1-based) and ``status`` LOADED or FAILED.

    Files after the first failing file, in any feed, are not attempted and are
    left out.  ``record_count`` is NULL for the failed file.
    """
    order = F.struct("feed_order", "file_name")
    stop = files.where(F.col("first_error_reason").isNotNull()).select(F.min(order)).scalar()
    status = F.when(stop.isNull() | (order < stop), F.lit("LOADED")).when(order == stop, F.lit("FAILED"))
    attempted = files.withColumn("status", status).where(F.col("status").isNotNull())
    return attempted.select(
        "feed",
        "feed_order",
        "file_name",
        F.row_number().over(Window.orderBy("feed_order", "file_name")).cast("int").alias("attempt"),
        "status",
        F.when(F.col("status") == "LOADED", F.col("record_count")).cast("bigint").alias("record_count"),
        "first_error_row",
        "first_error_column",
        "first_error_reason",
    )


def typed_records(spec: FeedSpec, records: DataFrame) -> DataFrame:
    """Typed columns of a feed's records: empty text is NULL, typed columns cast."""
    return records.select(
        *[_typed_column(spec, c).alias(c) for c in spec.columns],
        F.col("file_name").alias("source_file_name"),
        F.col("row_number").cast("int").alias("source_row_number"),
    )


def upsert(spec: FeedSpec, records: DataFrame, loaded_files: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Current raw table of one feed after loading the LOADED files' records.

    One row per key (exact text): the values of the last record in
    ``(file_name, row_number)`` order.  ``current`` is an earlier raw table that
    the new records overwrite.  The semi-join side is one row per file.
    """
    loaded = records.join(
        loaded_files.where((F.col("feed") == spec.name) & (F.col("status") == "LOADED")).select("file_name"),
        "file_name",
        "left_semi",
    )
    typed = typed_records(spec, loaded)
    payload = [c for c in typed.columns if c != spec.key]
    version = F.struct(
        F.lit(1).alias("generation"),
        F.col("source_file_name").alias("order_file"),
        F.col("source_row_number").alias("order_row"),
        *[F.col(c) for c in payload],
    )
    rows = typed.select(spec.key, version.alias("v"))
    if current is not None:
        rows = current.select(
            spec.key,
            F.struct(
                F.lit(0).alias("generation"),
                F.lit("").alias("order_file"),
                F.lit(0).alias("order_row"),
                *[F.col(c) for c in payload],
            ).alias("v"),
        ).unionByName(rows)
    latest = rows.groupBy(spec.key).agg(F.max("v").alias("v"))
    return latest.select(spec.key, *[F.col(f"v.{c}").alias(c) for c in payload])


def header_problems(spec: FeedSpec, header: list[str] | Column) -> Column:
    """Sorted contract columns missing from a file header (an array; empty passes)."""
    have = header if isinstance(header, Column) else F.array(*[F.lit(h) for h in header])
    want = F.array(*[F.lit(c) for c in spec.columns])
    return F.array_sort(F.array_except(want, have))


def check_headers(spark: SparkSession, headers: DataFrame) -> DataFrame:
    """Check file headers against the feed contracts.

    ``headers`` has ``feed, file_name, header`` (an array of column names).  An
    unknown feed is rejected.  Output adds ``missing_columns`` (sorted) and
    ``status``: ACCEPTED, or REJECTED when a contract column is missing.
    Extra and reordered columns pass.
    """
    specs = spark.createDataFrame(
        [(s.name, list(s.columns)) for s in FEEDS], "feed string, contract array<string>"
    )
    joined = headers.join(specs, "feed", "left")
    missing = F.array_sort(F.array_except(F.col("contract"), F.col("header")))
    return joined.select(
        "feed",
        "file_name",
        F.when(F.col("contract").isNull(), F.array().cast("array<string>")).otherwise(missing).alias("missing_columns"),
        F.when(F.col("contract").isNull(), F.lit("UNKNOWN_FEED"))
        .when(F.size(missing) > 0, F.lit("REJECTED"))
        .otherwise(F.lit("ACCEPTED"))
        .alias("status"),
    )
