"""Taking a departing clinic out of the archive and the feed files.

A line or record goes if it names the clinic, or if it belongs to one of the
clinic's patients or enrollments.  Whose a patient or enrollment is follows
from the last readable line of its document.  Lines that cannot be read could
hold anything, so they leave the archive for quarantine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.functions import distinct_numbers, json_fields
from careledger.sources.archive import BAD_JSON, parse_lines


def line_ids(lines: DataFrame) -> DataFrame:
    """What each archive line names: ``file_name, number, is_blank, is_readable, collection, source_id`` and trimmed ids."""
    fields = json_fields(F.col("raw_doc"), ["customer_id", "patient_id", "enrollment_id"])
    parsed = parse_lines(lines).withColumn("named", fields)
    readable = ~F.col("is_blank") & ~F.col("reason").eqNullSafe(BAD_JSON) & F.col("source_id").isNotNull() & F.col("raw_doc").isNotNull()
    return parsed.select(
        F.col("file_path").alias("file_name"),
        F.col("line_number").alias("number"),
        "is_blank",
        readable.alias("is_readable"),
        "collection",
        *[F.when(readable, F.trim(c)).alias(c.split(".")[-1]) for c in ("source_id", "named.customer_id", "named.patient_id", "named.enrollment_id")],
    )


def record_ids(records: dict[str, DataFrame]) -> DataFrame:
    """What each feed record names, in the columns of :func:`line_ids`."""
    none = F.lit(None).cast("string")
    parts = [
        feed.select(
            "file_name", F.col("row_number").alias("number"), F.lit(False).alias("is_blank"), F.lit(True).alias("is_readable"), none.alias("collection"),
            none.alias("source_id"), F.trim("customer_id").alias("customer_id"), F.trim("patient_id").alias("patient_id"), none.alias("enrollment_id"),
        )
        for feed in records.values()
    ]
    return reduce(DataFrame.unionByName, parts)


def owned_documents(ids: DataFrame, customer_id: str) -> DataFrame:
    """The clinic's patients and enrollments, as ``owned`` (kind and id)."""
    last = (
        ids.where("is_readable and collection in ('patients', 'enrollments')")
        .groupBy("collection", "source_id")
        .agg(F.max(F.struct("file_name", "number", "customer_id", "patient_id")).alias("last"))
    )
    patients = last.where((F.col("collection") == "patients") & (F.col("last.customer_id") == customer_id)).select(F.col("source_id").alias("patient_id"))
    enrollments = last.where("collection = 'enrollments'").select("source_id", F.col("last.customer_id").alias("customer_id"), F.col("last.patient_id").alias("patient_id"))
    own = enrollments.where(F.col("customer_id") == customer_id).unionByName(enrollments.join(patients, "patient_id", "left_semi"))
    return patients.select(_id("patient", "patient_id").alias("owned")).union(own.select(_id("enrollment", "source_id").alias("owned")).distinct())


def _id(kind: str, column: str) -> Column:
    return F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id"))


def removals(ids: DataFrame, owned: DataFrame, customer_id: str) -> DataFrame:
    """The lines and records that go: ``file_name, number``, each once."""
    place = ["file_name", "number"]
    direct = (F.col("customer_id") == customer_id) | (F.col("collection") == "customers") & (F.col("source_id") == customer_id)
    named = F.array(
        F.when(F.col("patient_id").isNotNull(), _id("patient", "patient_id")),
        F.when(F.col("enrollment_id").isNotNull(), _id("enrollment", "enrollment_id")),
        F.when(F.col("collection") == "patients", _id("patient", "source_id")),
        F.when(F.col("collection") == "enrollments", _id("enrollment", "source_id")),
    )
    indirect = ids.where("is_readable").select(*place, F.explode(F.array_compact(named)).alias("owned")).join(owned, "owned", "left_semi")
    return ids.where(F.col("is_readable") & direct).select(*place).union(indirect.select(*place)).distinct()


def count_files(ids: DataFrame, removed: DataFrame) -> DataFrame:
    """Lines or records of each file, how many go and how many cannot be read; a repeated line number counts once."""
    stretch = F.bitmap_bucket_number("number").alias("stretch")
    counted = ids.groupBy("file_name", stretch).agg(
        distinct_numbers("number", ~F.col("is_blank")).alias("records"), distinct_numbers("number", ~F.col("is_blank") & ~F.col("is_readable")).alias("unreadable")
    )
    files = counted.groupBy("file_name").agg(F.sum("records").alias("record_count"), F.sum("unreadable").alias("unreadable_count"))
    gone = removed.groupBy("file_name").agg(F.count("*").alias("removed"))
    return files.join(gone, "file_name", "left").select("file_name", "record_count", F.coalesce("removed", F.lit(0)).alias("removed_count"), "unreadable_count")
