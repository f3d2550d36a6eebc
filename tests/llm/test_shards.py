"""Balanced shards against sums worked out from the rows, with odd rows made up for the test."""

import itertools
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from careledger.llm import shards


def test_differencing_is_close_to_the_best_partition():
    loads = [8, 7, 6, 5, 4, 11, 3]
    best = min(
        max(sums) - min(sums)
        for places in itertools.product(range(3), repeat=len(loads))
        for sums in [[sum(x for x, p in zip(loads, places) if p == k) for k in range(3)]]
    )
    places = shards.differencing(loads, 3)
    sums = [sum(x for x, p in zip(loads, places) if p == k) for k in range(3)]
    assert sum(sums) == sum(loads)
    assert max(sums) - min(sums) <= best + 1
    assert shards.differencing([], 4) == []
    assert shards.differencing([5], 1) == [0]


def test_equal_texts_stay_together_in_even_gapless_shards(spark):
    texts = [None, "", "x" * 5000] + ["same passage"] * 700 + [f"text {k} " * (k % 13) for k in range(2000)]
    frame = spark.createDataFrame([(k, text, "clash", -1) for k, text in enumerate(texts)], "doc_id long, text string, row string, shard int")
    frame = frame.union(frame.where("doc_id = 2")).repartition(5)
    size = F.octet_length("text") + 1
    rows = shards.write(frame, F.col("text"), size, 4).collect()
    assert Counter(r.doc_id for r in rows) == Counter([*range(len(texts)), 2])
    assert {r.row for r in rows} == {"clash"}
    homes, slots, totals = defaultdict(set), defaultdict(list), Counter()
    for r in rows:
        homes[r.text].add(r.shard)
        slots[r.shard].append(r.slot)
        totals[r.shard] += len(r.text) + 1 if r.text is not None else 0
    assert all(len(x) == 1 for x in homes.values())
    assert sorted(slots) == [0, 1, 2, 3]
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(totals.values()) - min(totals.values()) <= 0.001 * sum(totals.values())


def test_a_group_larger_than_a_shard_has_one_to_itself(spark):
    frame = spark.createDataFrame([("copy", 1)] * 5000 + [(str(k), 1) for k in range(5000)], "text string, size int")
    sums = {r.shard: r.total for r in shards.assign(frame, F.col("text"), F.col("size"), 5).groupBy("shard").agg(F.sum("size").alias("total")).collect()}
    assert sorted(sums.values()) == [1250, 1250, 1250, 1250, 5000]


def test_no_rows(spark):
    empty = spark.createDataFrame([], "text string")
    assert shards.write(empty, F.col("text"), F.length("text"), 3).count() == 0
