"""Exact token totals of a corpus for every context limit.

Documents are reduced to a histogram of their encoded lengths, which answers
for any context limit how many documents fit, how many tokens remain when
longer ones are cut, and which share of documents is shorter.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careledger.llm.bpe import text_length, tokenizer

LENGTHS_PER_BLOCK = 1024


def lengths(documents: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """One row per document: ``n_tokens`` of its whole text; 0 for a null or empty one."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(shared.value)
        for batch in batches:
            counts = [text_length(encoder, x.as_py() or "") for x in batch["text"]]
            yield pa.record_batch({"n_tokens": pa.array(counts, pa.int64())})

    return documents.select(F.col(text).alias("text")).mapInArrow(count, "n_tokens long")


def by_context_limit(lengths: DataFrame) -> DataFrame:
    """One row for each length that occurs, taken as a context limit.

    ``documents`` have exactly that length; ``fitting_documents`` and
    ``fitting_tokens`` are at most as long; ``longer_documents`` are cut to
    the limit; ``kept_tokens`` is the corpus total after the cut; ``quantile``
    is the share of documents at or below the limit.  Between two limits in
    the result, ``kept_tokens`` rises by ``longer_documents`` a token.  An
    empty table gives no rows.

    Running sums are taken within blocks of lengths and over the blocks'
    totals, so no task orders the whole histogram.
    """
    histogram = lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))
    histogram = histogram.withColumn("block", F.floor(F.col("n_tokens") / LENGTHS_PER_BLOCK))
    tokens = F.col("n_tokens") * F.col("documents")
    blocks = histogram.groupBy("block").agg(F.sum("documents").alias("n"), F.sum(tokens).alias("t"))
    every, before = Window.partitionBy(F.lit(0)), Window.partitionBy(F.lit(0)).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("t").over(before), F.lit(0)).alias("t_before"),
        F.sum("n").over(every).alias("n_all"),
    )
    within = Window.partitionBy("block").orderBy("n_tokens")
    return (
        histogram.join(blocks, "block")
        .withColumn("fitting_documents", F.col("n_before") + F.sum("documents").over(within))
        .withColumn("fitting_tokens", F.col("t_before") + F.sum(tokens).over(within))
        .select(
            F.col("n_tokens").alias("context_limit"),
            "documents",
            "fitting_documents",
            "fitting_tokens",
            (F.col("n_all") - F.col("fitting_documents")).alias("longer_documents"),
            (F.col("fitting_tokens") + F.col("n_tokens") * (F.col("n_all") - F.col("fitting_documents"))).alias("kept_tokens"),
            (F.col("fitting_documents") / F.col("n_all")).alias("quantile"),
        )
    )
