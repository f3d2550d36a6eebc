"""Shards of nearly equal size, with equal texts kept in one shard.

The groups of equal texts cannot be divided, so filling the shards is number
partitioning.  Karmarkar-Karp differencing solves it: every load starts as a
partial partition of its own, with all other shards empty; the two partial
partitions with the largest spread are combined in opposite order, fullest
shard upon emptiest, until one is left.

Spark adds up the groups.  A group that holds a noticeable share of the whole
is a load by itself, and all smaller groups are dealt into a fixed number of
loads by hash.  So the differencing sees at most twice :data:`LOADS` loads for
each shard, however large the corpus is.
"""

from __future__ import annotations

import heapq
import itertools
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careledger.session import checkpoint_dir

LOADS = 256  # for each shard; a shard is filled to within a small part of one load


def differencing(loads: list[int], shards: int) -> list[int]:
    """The shard of each load, by Karmarkar-Karp differencing."""
    order = itertools.count()  # equal spreads are taken in the order they came
    partial = []
    for place, load in enumerate(loads):
        parts = [(0, [])] * (shards - 1) + [(load, [place])]
        partial.append((-load, next(order), parts))
    heapq.heapify(partial)
    while len(partial) > 1:
        (_, _, one), (_, _, other) = heapq.heappop(partial), heapq.heappop(partial)
        merged = []
        for (low, few), (high, many) in zip(one, reversed(other), strict=True):
            few, many = sorted((few, many), key=len)
            if few:
                many.extend(few)
            merged.append((low + high, many))
        merged.sort(key=lambda part: part[0])
        heapq.heappush(partial, (merged[0][0] - merged[-1][0], next(order), merged))
    found = [0] * len(loads)
    for shard, (_, places) in enumerate(partial[0][2] if partial else []):
        for place in places:
            found[place] = shard
    return found


def assign(rows: DataFrame, group: Column, size: Column, shards: int) -> DataFrame:
    """``rows`` with ``shard``, from 0: rows of equal ``group`` together, the sums of ``size`` nearly equal.

    Rows whose group is null form one group; a null size counts as 0.  An
    existing column ``shard`` is replaced.  ``rows`` is read twice.
    """
    spark = rows.sparkSession
    # Should two groups ever share a hash, they only stay together as well.
    tagged = rows.drop("shard").select(F.struct("*").alias("row"), F.xxhash64(group).alias("group"), F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    sums = tagged.groupBy("group").agg(F.sum("size").alias("size"))
    whole = tagged.agg(F.sum("size")).first()[0] or 0
    most = LOADS * shards
    alone = F.col("size") >= F.lit(whole // most + 1)
    dealt = F.pmod(F.xxhash64("group"), F.lit(most))
    loads = sums.groupBy(alone.alias("alone"), F.when(alone, F.col("group")).otherwise(dealt).alias("load")).agg(F.sum("size").alias("size")).collect()
    loads.sort(key=lambda row: (row.alone, row.load))
    placed = [(row.alone, row.load, shard) for row, shard in zip(loads, differencing([row["size"] for row in loads], shards), strict=True)]
    # Each of the two tables has at most one row for each load.
    large = spark.createDataFrame([x[1:] for x in placed if x[0]], "group long, large int")
    small = spark.createDataFrame([x[1:] for x in placed if not x[0]], "load long, small int")
    found = tagged.join(F.broadcast(large), "group", "left").withColumn("load", dealt).join(F.broadcast(small), "load", "left")
    return found.select("row.*", F.coalesce("large", "small").alias("shard"))


def write(rows: DataFrame, group: Column, size: Column, shards: int, folder: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet, one folder for each shard, and return them with ``shard`` and ``slot``.

    ``slot`` counts the rows of a shard from 0 without gaps.  It follows from a
    row's place in its file, so no shard has to pass through one task.  Without
    a ``folder``, the files go to the shared checkpoint folder.  Columns named
    ``shard`` or ``slot`` are replaced; see :func:`assign` for nulls.  ``rows``
    is read three times, so it should be a written table.
    """
    spark = rows.sparkSession
    path = folder or f"{checkpoint_dir(spark).rstrip('/')}/shards-{uuid.uuid4().hex}"
    placed = assign(rows.drop("slot"), group, size, shards)
    # Gathers each shard's rows in files of Spark's preferred size, however many rows it has.
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    stored = spark.read.schema(placed.schema).parquet(path)
    stored = stored.select(F.struct("*").alias("row"), "shard", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    files = stored.groupBy("shard", "file").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    before = files.select("file", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    return stored.join(before, "file").select("row.*", (F.col("before") + F.col("place")).alias("slot"))
