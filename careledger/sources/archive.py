"""Document archive: snapshot files of JSON envelopes, one line per document.

An archive is a set of files ``mongo/<collection>/date=<YYYY-MM-DD>/<name>.jsonl``.
Each non-blank line is an envelope ``{source_id, source_collection,
extracted_at, source_updated_at, raw_doc}``.  The functions here take the
archive as a DataFrame of lines ``(file_path, line_number, line)`` -- read from
disk with :func:`read_archive_files` or handed over as a table -- and never
collect lines to the driver.

Loading rules:

* files apply in ascending binary ``file_path`` order, lines in line order;
* a line that fails validation fails its whole file, and no later file is
  attempted;
* each applied line replaces or inserts the row for ``(source_collection,
  source_id)``: the last arrival wins, whatever its timestamps; nothing is
  deleted.

Last-arrival-wins is a ``max`` of a struct led by ``(file_path, line_number)``
per key, so map-side partial aggregation keeps a key that holds a large share
of all lines from landing whole in one task.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careledger.functions import distinct_numbers, parse_iso_timestamp

# The nine document collections of the care-management source system.
COLLECTIONS = (
    "customers",
    "providers",
    "patients",
    "programs",
    "enrollments",
    "consents",
    "timer_sessions",
    "device_orders",
    "coordinator_notes",
)

# Line rejection reasons, in the order the checks run.
BAD_JSON = "BAD_JSON"
COLLECTION_MISMATCH = "COLLECTION_MISMATCH"
MISSING_FIELD = "MISSING_FIELD"
BAD_TIMESTAMP = "BAD_TIMESTAMP"
BAD_ENCODING = "BAD_ENCODING"  # of a whole file

RAW_COLUMNS = ("source_collection", "source_id", "extracted_at", "source_updated_at", "raw_doc")

_ENVELOPE = T.StructType(
    [
        T.StructField("source_id", T.StringType()),
        T.StructField("source_collection", T.StringType()),
        T.StructField("extracted_at", T.StringType()),
        T.StructField("source_updated_at", T.StringType()),
        T.StructField("raw_doc", T.StringType()),
        T.StructField("_end", T.BooleanType()),
    ]
)
# White space a line may carry around its envelope: the characters Python's
# str.strip removes (tab, line feed, vertical tab, form feed, carriage return,
# the four information separators, space, next line, no-break space and the
# Unicode space separators).  A line made only of these is blank and skipped.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

LINE_SCHEMA = "file_path string, line_number int, line string"


def path_collection(file_path: Column) -> Column:
    """The collection named by an archive path's second segment."""
    return F.split(file_path, "/").getItem(1)


def path_date(file_path: Column) -> Column:
    """The snapshot date after ``date=`` in an archive path's third segment."""
    return F.regexp_extract(F.split(file_path, "/").getItem(2), r"^date=(\d{4}-\d{2}-\d{2})$", 1).try_cast("date")


def _json_text(line: Column, field: str, text: Column) -> Column:
    """A field's JSON text, given ``text``, which lacks the quotes of a JSON string.

    The line is parsed once more only where it shows a string for the field.
    """
    quoted = F.to_json(F.try_variant_get(F.try_parse_json(line), f"$.{field}", "variant"))
    return F.when(line.rlike(rf'"{field}"\s*:\s*"'), F.coalesce(quoted, text)).otherwise(text)


def _is_number(line: Column, field: str, text: Column) -> Column:
    """Whether a time that reads like a compact date is a JSON number instead of a string."""
    value = F.try_variant_get(F.try_parse_json(line), f"$.{field}", "variant")
    return F.when((F.length(text) <= 9) & text.rlike(r"^\d{8}$"), F.coalesce(F.schema_of_variant(value) != "STRING", F.lit(False))).otherwise(F.lit(False))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate every line.

    Adds ``collection``, ``archive_date``, ``is_blank``, the envelope fields
    (timestamps parsed to UTC) and ``reason``: NULL for a good or blank line,
    else the first failing check of BAD_JSON, COLLECTION_MISMATCH,
    MISSING_FIELD and BAD_TIMESTAMP.  Lines that are parsed already are
    returned as they are, so every function here takes them too.
    """
    if "reason" in lines.columns:
        return lines
    line = F.col("line")
    trimmed = F.when(line.startswith("{") & line.endswith("}"), line).otherwise(F.btrim(line, F.lit(WHITE_SPACE)))
    # The parser stops after a first complete value.  Between brackets and
    # before an end marker, whatever follows the object counts as well.
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    values = F.from_json(F.concat(F.lit("["), F.col("text"), F.lit(',{"_end":true}]')), T.ArrayType(_ENVELOPE), strict)
    # Costly values are columns of their own; written into the expressions that use them, they would run once for each use.
    read = lines.select("file_path", "line_number", trimmed.alias("text")).withColumn("values", values)
    text, values = F.col("text"), F.col("values")
    env = F.get(values, F.lit(0))
    parsed = read.select(
        "file_path",
        "line_number",
        "text",
        path_collection(F.col("file_path")).alias("collection"),
        path_date(F.col("file_path")).alias("archive_date"),
        (text == "").alias("is_blank"),
        F.coalesce((F.size(values) == 2) & F.get(values, F.lit(1))["_end"] & text.startswith("{"), F.lit(False)).alias("is_object"),
        env["source_id"].alias("source_id"),
        env["source_collection"].alias("source_collection"),
        env["extracted_at"].alias("extracted_at_text"),
        env["source_updated_at"].alias("source_updated_at_text"),
        _json_text(text, "raw_doc", env["raw_doc"]).alias("raw_doc"),
    ).withColumns(
        {
            "extracted_at": parse_iso_timestamp(F.col("extracted_at_text")),
            "source_updated_at": parse_iso_timestamp(F.col("source_updated_at_text")),
            "has_number": _is_number(text, "extracted_at", F.col("extracted_at_text")) | _is_number(text, "source_updated_at", F.col("source_updated_at_text")),
        }
    )
    extracted, updated = F.col("extracted_at"), F.col("source_updated_at")
    reason = (
        F.when(F.col("is_blank"), F.lit(None).cast("string"))
        .when(~F.col("is_object"), F.lit(BAD_JSON))
        .when(
            F.col("source_collection").isNull() | (F.col("source_collection") != F.col("collection")),
            F.lit(COLLECTION_MISMATCH),
        )
        .when(
            F.col("source_id").isNull() | F.col("raw_doc").isNull() | F.col("extracted_at_text").isNull(),
            F.lit(MISSING_FIELD),
        )
        .when(
            F.col("has_number") | extracted.isNull() | (F.col("source_updated_at_text").isNotNull() & updated.isNull()),
            F.lit(BAD_TIMESTAMP),
        )
    )
    return parsed.select(
        "file_path",
        "line_number",
        "collection",
        "archive_date",
        "is_blank",
        "source_id",
        "source_collection",
        "extracted_at",
        "source_updated_at",
        "raw_doc",
        reason.alias("reason"),
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Every line a loader would reject, with its reason: ``(file_path, line_number, reason)``.

    Blank lines are never reported.  A file with a row here is a file the
    loader fails.
    """
    # Copies of one line share its reason.  Filtering after the aggregate keeps
    # the parse from being copied into a Filter and run twice.
    return (
        parse_lines(lines)
        .groupBy("file_path", "line_number")
        .agg(F.max("reason").alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def _known_collection(collection: Column, file_path: Column) -> Column:
    return F.when(
        collection.isin(*COLLECTIONS),
        collection,
    ).otherwise(
        F.raise_error(F.concat(F.lit("Unsupported archive collection in "), file_path))
    )


def summarize_files(lines: DataFrame) -> DataFrame:
    """One row per archive file with what loaders and the audit need.

    Columns: ``file_path, file_name, collection, archive_date, line_count``
    (largest line number, blank lines included), ``nonblank_lines``,
    ``first_error_line`` and ``first_error_reason`` (NULL when every line is
    good).  A repeated line number counts once.  An unknown collection fails the
    job.
    """
    failed = F.when(F.col("reason").isNotNull(), F.struct("line_number", "reason"))
    per_stretch = parse_lines(lines).groupBy("file_path", F.bitmap_bucket_number("line_number").alias("stretch")).agg(
        F.first("collection").alias("collection"),
        F.first("archive_date").alias("archive_date"),
        F.max("line_number").alias("last_line"),
        distinct_numbers("line_number", ~F.col("is_blank")).alias("nonblank_lines"),
        F.min(failed).alias("first_error"),
    )
    per_file = per_stretch.groupBy("file_path").agg(
        F.first("collection").alias("collection"),
        F.first("archive_date").alias("archive_date"),
        F.max("last_line").cast("bigint").alias("line_count"),
        F.sum("nonblank_lines").alias("nonblank_lines"),
        F.min("first_error").alias("first_error"),
    ).withColumns({"first_error_line": F.col("first_error.line_number"), "first_error_reason": F.col("first_error.reason")})
    return per_file.select(
        "file_path",
        F.element_at(F.split("file_path", "/"), -1).alias("file_name"),
        _known_collection(F.col("collection"), F.col("file_path")).alias("collection"),
        "archive_date",
        "line_count",
        "nonblank_lines",
        "first_error_line",
        "first_error_reason",
    )


def discover_files(lines: DataFrame, archive_date: dt.date | None = None) -> DataFrame:
    """List snapshot files with collection, date, line count and load order.

    ``load_order`` ranks ``file_path`` ascending (binary order).  With
    ``archive_date`` only that date's files are listed, and finding none raises
    ``ValueError``.  The ranking window runs over one row per file, not over
    lines.
    """
    files = summarize_files(lines)
    if archive_date is not None:
        files = files.where(F.col("archive_date") == F.lit(archive_date))
        if files.isEmpty():
            raise ValueError(f"No archive files for date {archive_date.isoformat()}")
    ordered = F.row_number().over(_file_order())
    return files.select(
        "file_path",
        "collection",
        "archive_date",
        "line_count",
        ordered.cast("int").alias("load_order"),
    )


def _file_order():
    return Window.orderBy("file_path")


def first_failed_path(files: DataFrame) -> str | None:
    """The first file in load order that fails, or None when every file is good.

    One value reaches the driver; as a literal it lets later filters on
    ``file_path`` reach the Parquet scan.
    """
    return files.where(F.col("first_error_reason").isNotNull()).agg(F.min("file_path")).first()[0]


def _before(stop: str | None) -> Column:
    return F.lit(True) if stop is None else F.col("file_path") < F.lit(stop)


def file_outcomes(files: DataFrame) -> DataFrame:
    """Attempted files with ``status`` LOADED or FAILED, in load order.

    Files after the first failed file are not attempted and are left out.
    """
    stop = first_failed_path(files)
    status = F.when(_before(stop), F.lit("LOADED"))
    if stop is not None:
        status = status.when(F.col("file_path") == F.lit(stop), F.lit("FAILED"))
    return files.withColumn("status", status).where(F.col("status").isNotNull())


def _good() -> Column:
    """Whether a parsed line applies: neither blank nor rejected.

    Rows are never filtered by this.  Catalyst would copy the parse into a
    Filter below it and parse every line twice.
    """
    return ~F.col("is_blank") & F.col("reason").isNull()


def replay_by_date(lines: DataFrame) -> DataFrame:
    """Raw document table after applying lines in the order of their snapshot dates.

    ``lines`` are those of files that apply.  Columns: :data:`RAW_COLUMNS` and
    ``first_loaded_on``, the earliest date that brought the document.
    """
    version = F.struct("archive_date", "file_path", "line_number", "extracted_at", "source_updated_at", "raw_doc")
    latest = parse_lines(lines).groupBy("source_collection", "source_id").agg(
        F.max(F.when(_good(), version)).alias("v"), F.min("archive_date").alias("first_loaded_on")
    )
    return latest.where(F.col("v").isNotNull()).select(
        "source_collection", "source_id", "v.extracted_at", "v.source_updated_at", "v.raw_doc", "first_loaded_on"
    )


def document_versions(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every document's history: a version for each arrival that changed it.

    ``files`` is :func:`summarize_files` of the lines; the same files apply as
    in :func:`replay`.  Documents are compared as parsed JSON with the arrival
    just before, so a return to older content is a new version.  Columns:
    ``source_collection, source_id, version`` (from 1), ``valid_from,
    valid_to, is_current, raw_doc``; dates are those of the snapshots.
    """
    stop = first_failed_path(files)
    parsed = parse_lines(lines.where(_before(stop)))
    # Reading JSON into a variant sorts keys and drops spaces; a document that repeats a key stays as it is.
    content = F.sha2(F.coalesce(F.to_json(F.try_parse_json("raw_doc")), F.col("raw_doc")), 256)
    arrivals = parsed.select(
        "source_collection",
        # Blank lines have no id.  Each gets one of its own, so that they do not meet in one task.
        F.coalesce("source_id", F.concat_ws(":", "file_path", F.col("line_number").cast("string"))).alias("source_id"),
        "file_path", "line_number", "archive_date", "raw_doc",
        F.when(_good(), content).alias("content"),
    )
    document = Window.partitionBy("source_collection", "source_id")
    arrival = document.orderBy("file_path", "line_number")
    changed = F.col("content").isNotNull() & ~F.lag("content").over(arrival).eqNullSafe(F.col("content"))
    versions = arrivals.withColumn("changed", changed).where("changed")
    following = F.lead("archive_date").over(arrival)
    last = F.row_number().over(document.orderBy(F.desc("file_path"), F.desc("line_number"))) == 1
    return versions.select(
        "source_collection",
        "source_id",
        F.row_number().over(arrival).alias("version"),
        F.col("archive_date").alias("valid_from"),
        following.alias("valid_to"),
        last.alias("is_current"),
        "raw_doc",
    )


def replay(lines: DataFrame, files: DataFrame | None = None, base: DataFrame | None = None) -> DataFrame:
    """Current raw document table after applying the archive lines.

    ``files`` is :func:`summarize_files` of the same lines (computed when not
    given).  ``base`` is an earlier raw table the lines apply on top of.
    Output: one row per ``(source_collection, source_id)`` with
    :data:`RAW_COLUMNS`.
    """
    if files is None:
        files = summarize_files(lines)
    stop = first_failed_path(files)
    # Blank and rejected lines carry a NULL version, which max ignores.
    parsed = parse_lines(lines.where(_before(stop)))
    applied = parsed.select(
        "source_collection",
        "source_id",
        F.when(
            _good(),
            F.struct(
                F.lit(1).alias("generation"),
                "file_path",
                "line_number",
                "extracted_at",
                "source_updated_at",
                "raw_doc",
            ),
        ).alias("version"),
    )
    if base is not None:
        applied = base.select(
            "source_collection",
            "source_id",
            F.struct(
                F.lit(0).alias("generation"),
                F.lit("").alias("file_path"),
                F.lit(0).alias("line_number"),
                "extracted_at",
                "source_updated_at",
                "raw_doc",
            ).alias("version"),
        ).unionByName(applied)
    latest = applied.groupBy("source_collection", "source_id").agg(F.max("version").alias("v")).where(F.col("v").isNotNull())
    return latest.select(
        "source_collection",
        "source_id",
        F.col("v.extracted_at").alias("extracted_at"),
        F.col("v.source_updated_at").alias("source_updated_at"),
        F.col("v.raw_doc").alias("raw_doc"),
    )


def lines_of(lines: DataFrame, collection: str) -> DataFrame:
    """Lines of one collection's files; the path test reaches the scan as a filter."""
    return lines.where(F.col("file_path").startswith(f"mongo/{collection}/"))


def lines_until(lines: DataFrame, archive_date: dt.date) -> DataFrame:
    """Lines of files dated ``archive_date`` or earlier."""
    return lines.where(path_date(F.col("file_path")) <= F.lit(archive_date))


def lines_before(lines: DataFrame, archive_date: dt.date) -> DataFrame:
    """Lines of files dated strictly before ``archive_date``."""
    return lines.where(path_date(F.col("file_path")) < F.lit(archive_date))


def lines_on(lines: DataFrame, archive_date: dt.date) -> DataFrame:
    """Lines of files dated ``archive_date``; the path test reaches the scan as a filter."""
    return lines.where(F.col("file_path").contains(f"/date={archive_date.isoformat()}/"))


def incremental_load(lines: DataFrame, archive_date: dt.date, base: DataFrame | None = None) -> DataFrame:
    """Apply one snapshot date's files on top of the table built from earlier dates.

    ``base`` is the current raw table; when not given it is rebuilt by
    :func:`replay` from the files dated before ``archive_date``.  Files dated
    later are never read.  Loading the same date again changes no row.
    """
    if base is None:
        base = replay(lines_before(lines, archive_date))
    return replay(lines_on(lines, archive_date), base=base)


# ---------------------------------------------------------------------------
# File fingerprints


_FINGERPRINT_SCHEMA = "file_path string, file_name string, size_bytes bigint, sha256 string"


def _hash_sorted_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stream lines sorted by (file_path, line_number) and hash each file.

    The lines that a batch has of one file are hashed together, and the digest
    goes on with the next batch, so memory stays at one Arrow batch however
    large a file is.  A repeated (file_path, line_number) row is a copy of the
    same line and is hashed once.
    """
    current, digest, size, last_line = None, hashlib.sha256(), 0, None
    done: list[tuple[str, str, int, str]] = []

    def finish() -> None:
        if current is not None:
            done.append((current, current.rsplit("/", 1)[-1], size, digest.hexdigest()))

    for batch in batches:
        for path, part in batch.drop_duplicates(["file_path", "line_number"]).groupby("file_path", sort=False):
            if path != current:
                finish()
                current, digest, size, last_line = path, hashlib.sha256(), 0, None
            texts = part["line"].iloc[1:] if part["line_number"].iloc[0] == last_line else part["line"]
            last_line = part["line_number"].iloc[-1]
            data = "".join(text + "\n" for text in texts).encode()
            digest.update(data)
            size += len(data)
        if len(done) >= 1024:
            yield pd.DataFrame(done, columns=["file_path", "file_name", "size_bytes", "sha256"])
            done = []
    finish()
    if done:
        yield pd.DataFrame(done, columns=["file_path", "file_name", "size_bytes", "sha256"])


def file_fingerprints(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """Name, byte size and SHA-256 of every archive file rebuilt from its lines.

    A file is its lines in line order, each followed by a line feed, in UTF-8.
    Files are hash-partitioned by path and sorted within partitions, then each
    task streams its files through one incremental digest.
    """
    n = partitions or lines.sparkSession.sparkContext.defaultParallelism
    ordered = (
        lines.select("file_path", "line_number", "line")
        .repartition(n, "file_path")
        .sortWithinPartitions("file_path", "line_number")
    )
    return ordered.mapInPandas(_hash_sorted_files, _FINGERPRINT_SCHEMA)


# ---------------------------------------------------------------------------
# Stored files


def stored_lines(files: DataFrame) -> DataFrame:
    """Numbered lines of files handed over whole as ``(file_path, content)``, content being their bytes.

    A line ends at a line feed, a carriage return or both; the last one may
    lack its end.
    """
    text = F.col("content").cast("string")
    ended = F.regexp_replace(text, r"(?:\r\n|[\r\n])\z", "")
    pieces = F.when(text != "", F.split(ended, r"\r\n|[\r\n]", -1))
    return files.select("file_path", F.posexplode(pieces).alias("place", "line")).select(
        "file_path", (F.col("place") + 1).alias("line_number"), "line"
    )


def summarize_stored_files(files: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """:func:`summarize_files` of files handed over whole, with ``size_bytes`` and ``sha256`` of their bytes.

    ``lines`` is :func:`stored_lines` of the files, if it is at hand.
    A file without lines is good.  A file that is not UTF-8 fails as a whole,
    so it has a reason but no line.
    """
    stored = files.select(
        "file_path",
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
        F.is_valid_utf8(F.col("content").cast("string")).alias("is_text"),
    )
    read = summarize_files(stored_lines(files) if lines is None else lines).drop("file_name", "collection", "archive_date")
    path = F.col("file_path")
    return stored.join(read, "file_path", "left").select(
        "file_path",
        F.element_at(F.split(path, "/"), -1).alias("file_name"),
        _known_collection(path_collection(path), path).alias("collection"),
        path_date(path).alias("archive_date"),
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
        F.coalesce("nonblank_lines", F.lit(0)).alias("nonblank_lines"),
        F.when(F.col("is_text"), F.col("first_error_line")).alias("first_error_line"),
        F.when(F.col("is_text"), F.col("first_error_reason")).otherwise(F.lit(BAD_ENCODING)).alias("first_error_reason"),
        "size_bytes",
        "sha256",
    )


def read_archive_files(spark: SparkSession, root: str) -> DataFrame:
    """Read ``<root>/mongo/<collection>/date=*/*.jsonl`` into archive lines.

    Large files are read in blocks by several tasks.  A line's number is its
    place in its block plus the lines of the blocks before.  Lines end as in
    :func:`stored_lines`.  Paths are reported relative to ``root``; leftover
    temporary files are ignored.
    """
    texts = spark.read.text(f"{root.rstrip('/')}/mongo", pathGlobFilter="*.jsonl", recursiveFileLookup=True)
    block = [F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start")]
    # Ids count up within a task, which reads a block from its first line to its last.
    lines = texts.select(*block, F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    blocks = lines.groupBy("path", "start").agg(F.min("id").alias("first_id"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
    return lines.join(blocks, ["path", "start"]).select(
        F.regexp_extract("path", r"(mongo/[^/]+/[^/]+/[^/]+)$", 1).alias("file_path"),
        (F.col("before") + F.col("id") - F.col("first_id") + 1).cast("int").alias("line_number"),
        "line",
    )
