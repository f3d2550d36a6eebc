"""Batch maintenance of the raw document table by the documents' ``seed_batch`` tag.

A document carries a tag when its top-level ``seed_batch`` is exactly that
string (case and spaces matter); a NULL or missing tag never matches, so
untagged documents always survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.operators.quality import batch_tag
from careledger.sources.archive import COLLECTIONS


def carries(tag: str) -> Column:
    """True for documents tagged ``tag``; false (never NULL) otherwise."""
    return batch_tag(F.col("raw_doc")).eqNullSafe(F.lit(tag))


def tagged(raw: DataFrame, tag: str) -> DataFrame:
    """The documents carrying ``tag``."""
    return raw.where(carries(tag))


def without_batch(raw: DataFrame, tag: str) -> DataFrame:
    """The raw table with every document carrying ``tag`` removed."""
    return raw.where(~carries(tag))


def batch_delete(raw: DataFrame, tag: str) -> DataFrame:
    """Removed and remaining documents per collection, all nine listed.

    Columns: ``collection, removed_count, remaining_count``; the rewritten
    table itself is :func:`without_batch`.
    """
    counts = raw.groupBy(F.col("source_collection").alias("collection")).agg(
        F.count(F.when(carries(tag), F.lit(1))).alias("removed_count"),
        F.count(F.when(~carries(tag), F.lit(1))).alias("remaining_count"),
    )
    names = raw.sparkSession.createDataFrame([(c,) for c in COLLECTIONS], "collection string")
    return names.join(counts, "collection", "left").select(
        "collection",
        F.coalesce("removed_count", F.lit(0)).cast("bigint").alias("removed_count"),
        F.coalesce("remaining_count", F.lit(0)).cast("bigint").alias("remaining_count"),
    )


def batch_replace(raw: DataFrame, new_batch: DataFrame, tag: str) -> DataFrame:
    """Drop the documents carrying ``tag`` and add ``new_batch``; all others stay.

    ``new_batch`` has the raw table's columns.  When it repeats a key the raw
    table keeps, the new document wins, so the result has one row per key.
    """
    kept = without_batch(raw, tag).join(
        new_batch.select("source_collection", "source_id"), ["source_collection", "source_id"], "left_anti"
    )
    return kept.unionByName(new_batch.select(*raw.columns))
