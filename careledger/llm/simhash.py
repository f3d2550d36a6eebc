"""SimHash fingerprints and the groups of documents they link.

A fingerprint has 64 bits; documents link when at most a few bits differ.
Linked pairs are found by walking the binary trie of all distinct fingerprints
against itself: two nodes are followed together while the bits in which their
paths differ stay within the limit.  Spark deals out pairs of nodes near the
root, and each task walks the subtries of its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.llm.columns import schema_with
from careledger.llm.components import components, join_groups

BITS = 64
NODE_FINGERPRINTS = 1 << 20  # fingerprints below one dealt-out node, about
LEAST_DEPTH = 4
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: bytes, shingle: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(min(shingle, len(words)))), strict=False)
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], "<u8")
    ones = np.zeros(BITS, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = hashes[first : first + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, key: Column, shingle: int, text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` (long) of every row; a null text counts as empty."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_buffer().to_pybytes() if x.is_valid else b"", shingle) for x in batch["text"]]
            yield pa.record_batch({"key": batch["key"], "fingerprint": pa.array(found, pa.int64())})

    source = documents.select(key.alias("key"), F.col(text).alias("text"))
    return source.mapInArrow(each, schema_with(source.select("key"), "fingerprint long"))


class Trie:
    """Sorted distinct fingerprints as a binary trie, a level for each leading bit."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self._levels: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def level(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """First value of each node at ``depth`` (then the total), and each value's node."""
        if depth not in self._levels:
            prefix = self.values >> np.uint64(BITS - depth) if depth else np.zeros(len(self.values), np.uint64)
            new = np.ones(len(prefix), bool)
            new[1:] = prefix[1:] != prefix[:-1]
            self._levels[depth] = np.append(np.flatnonzero(new), len(prefix)), np.cumsum(new) - 1
        return self._levels[depth]

    def children(self, nodes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """The children of ``nodes`` for a next bit of 0 and of 1, or -1."""
        starts, _ = self.level(depth)
        _, below = self.level(depth + 1)
        first, last = below[starts[nodes]], below[starts[nodes + 1] - 1]
        ones = (self.values[starts[nodes + 1] - 1] >> np.uint64(BITS - depth - 1)) & np.uint64(1) == 1
        zeros = (self.values[starts[nodes]] >> np.uint64(BITS - depth - 1)) & np.uint64(1) == 0
        return np.where(zeros, first, -1), np.where(ones, last, -1)


def close_pairs(left: Trie, right: Trie, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes of all values of two tries that differ in at most ``distance`` bits, in bounded parts."""
    if not len(left.values) or not len(right.values):
        return
    zero = np.zeros(1, np.int64)
    waiting = [(0, zero, zero, zero)]
    while waiting:
        depth, a, b, differing = waiting.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            waiting += [(depth, a[:half], b[:half], differing[:half]), (depth, a[half:], b[half:], differing[half:])]
            continue
        starts_a, starts_b = left.level(depth)[0], right.level(depth)[0]
        single = (starts_a[a + 1] - starts_a[a] == 1) & (starts_b[b + 1] - starts_b[b] == 1)
        if single.any():
            x, y = starts_a[a[single]], starts_b[b[single]]
            near = np.bitwise_count(left.values[x] ^ right.values[y]) <= distance
            if near.any():
                yield x[near], y[near]
            a, b, differing = a[~single], b[~single], differing[~single]
        if not len(a):
            continue
        a0, a1 = left.children(a, depth)
        b0, b1 = right.children(b, depth)
        parts = [(a0, b0, differing), (a1, b1, differing), (a0, b1, differing + 1), (a1, b0, differing + 1)]
        x, y, total = (np.concatenate(column) for column in zip(*parts, strict=True))
        alive = (x >= 0) & (y >= 0) & (total <= distance)
        if alive.any():
            waiting.append((depth + 1, x[alive], y[alive], total[alive]))


def links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints at most ``distance`` bits apart.

    A task sends no more links than it has fingerprints: each goes to the
    smallest that it is connected with there.
    """
    depth = max(LEAST_DEPTH, math.ceil(math.log2(max(1, distinct.count()) / NODE_FINGERPRINTS)))
    node = F.shiftrightunsigned("fingerprint", BITS - depth)
    flips = [sum(1 << k for k in chosen) for chosen in _choices(depth, distance)]
    other = F.explode(F.transform(F.array(*[F.lit(x).cast("long") for x in flips]), lambda x: x.bitwiseXOR(F.col("node"))))
    dealt = distinct.select("fingerprint", node.alias("node")).select("fingerprint", "node", other.alias("other"))
    dealt = dealt.select("fingerprint", F.least("node", "other").alias("low"), F.greatest("node", "other").alias("high"))

    def walk(table: pa.Table) -> pa.Table:
        values = np.sort(table["fingerprint"].to_numpy().astype(np.int64).view(np.uint64))
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        cut = len(values) if low == high else int(np.searchsorted(values, np.uint64(high << (BITS - depth))))
        left = Trie(values[:cut])
        right = left if low == high else Trie(values[cut:])
        groups = np.arange(len(values))
        for a, b in close_pairs(left, right, distance):
            groups = join_groups(groups, a, b if low == high else b + cut)
        linked = np.flatnonzero(groups != np.arange(len(values)))
        return pa.table({"a": values[linked].view(np.int64), "b": values[groups[linked]].view(np.int64)})

    return dealt.groupBy("low", "high").applyInArrow(walk, "a long, b long")


def _choices(depth: int, distance: int) -> Iterator[tuple[int, ...]]:
    """The sets of at most ``distance`` of ``depth`` bits."""
    from itertools import combinations

    return (chosen for size in range(min(distance, depth) + 1) for chosen in combinations(range(depth), size))


def near_duplicates(documents: DataFrame, key: Column, shingle: int, distance: int, text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (long) and ``component``, the smallest key that links lead to.

    Equal fingerprints are one node of the graph, so a text copied any number
    of times adds nothing to the search.  Rows with a null key are grouped
    too, but name a component only if it has no other key.
    """
    found = fingerprints(documents, key, shingle, text).checkpoint()
    smallest = found.groupBy("fingerprint").agg(F.min("key").alias("key"))
    linked = components(links(smallest.select("fingerprint"), distance))
    grouped = smallest.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "fingerprint")).checkpoint()
    names = grouped.groupBy("component").agg(F.min("key").alias("name"))
    named = grouped.join(names, "component").select("fingerprint", F.col("name").alias("component"))
    return found.join(named, "fingerprint", "left").select("key", "fingerprint", "component")


def keep_first(documents: DataFrame, shingle: int, distance: int, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``documents`` with one row of each group of near-duplicates, that of the smallest id.

    Rows of one id and text are copies too; of equal ids, the text with the
    smaller hash stays.
    """
    key = F.struct(F.col(id_column).alias("id"), F.xxhash64(F.col(text)).alias("hash"))
    first = near_duplicates(documents, key, shingle, distance, text).select(F.col("component").alias("_key")).distinct()
    return documents.withColumn("_key", key).join(first, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")
