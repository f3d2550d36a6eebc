"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

Candidates are dealt into trees of some thousand vectors.  Each vector gets one
more coordinate that brings all of a tree to the same norm, so they lie on a
sphere and an inner product is the cosine of an angle times two known norms.
The trees are cover trees: a node's children are centres that lie far from each
other, found farthest first, and each knows the angle that covers all vectors
below it.  With an anchor's angle to a centre this bounds the inner products of
the whole node from both sides.

Anchors of similar direction descend a tree together, the node with the highest
bound first.  Each skips the nodes that lie outside all of its score windows,
or below what it has found in them already; the vectors of a leaf are compared
exactly, with one matrix product for all anchors that still need it.  Anchors
are taken in blocks, each block against all trees.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careledger.llm.columns import written

TREE_VECTORS = 8192  # about so many vectors in a tree
LEAF_VECTORS = 256
CHILDREN = 16
ANCHORS_AT_ONCE = 20_000
TOGETHER = 128  # anchors that descend a tree together
_EXACT = 2**53  # whole numbers up to here are exact as doubles
_LOWEST, _HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
_SLACK = 1e-7  # rounding of angles, as a share of the largest possible score


def _numbers(vectors: np.ndarray) -> np.ndarray:
    """Whole numbers as doubles, whose products are faster, if those stay exact; else as integers."""
    most = np.abs(vectors).max(initial=0)
    return vectors if most * most * max(1, vectors.shape[1]) < _EXACT / 4 else vectors.astype(np.int64)


class CoverTree:
    """Vectors with ``ids`` and ``labels`` in the order of the tree's leaves.

    Node ``n`` holds the vectors ``first[n]`` to ``last[n]``; its children are
    the nodes ``child[n]`` to ``child_end[n]``, none for a leaf.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        squares = (vectors * vectors).sum(axis=1)
        self.norm = float(np.sqrt(squares.max(initial=0))) or 1.0
        lift = np.sqrt(np.maximum(self.norm**2 - squares, 0))
        sphere = np.column_stack((vectors, lift)) / self.norm
        order = np.arange(len(ids))
        nodes = [[0, len(ids), 0, 0]]
        centres, angles = [sphere[0]], [self._angles(sphere, sphere[0]).max()]
        node = 0
        while node < len(nodes):
            first, last = nodes[node][:2]
            if last - first > LEAF_VECTORS and angles[node] > _SLACK:
                members = order[first:last].copy()
                homes, picked = self._spread(sphere[members])
                order[first:last] = members[np.argsort(homes, kind="stable")]
                ends = first + np.cumsum(np.bincount(homes, minlength=len(picked)))
                nodes[node][2:] = len(nodes), len(nodes) + len(picked)
                for start, end, centre in zip([first, *ends[:-1]], ends, sphere[members[picked]], strict=True):
                    nodes.append([start, end, 0, 0])
                    centres.append(centre)
                    angles.append(self._angles(sphere[order[start:end]], centre).max())
            node += 1
        self.first, self.last, self.child, self.child_end = np.array(nodes, np.int64).T
        self.centres, self.angles = np.array(centres)[:, :-1], np.array(angles)
        self.ids, self.labels, self.vectors = ids[order], labels[order], _numbers(vectors[order])

    @staticmethod
    def _angles(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
        return np.arccos(np.clip(points @ centre, -1, 1))

    @staticmethod
    def _spread(points: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Up to :data:`CHILDREN` centres, each the point farthest from those before, and every point's nearest."""
        picked, homes = [0], np.zeros(len(points), np.int64)
        nearest = points @ points[0]
        nearest[0] = np.inf
        while len(picked) < CHILDREN:
            far = int(nearest.argmin())
            if nearest[far] >= 1 - _SLACK:
                break
            cosines = points @ points[far]
            cosines[far] = np.inf
            closer = cosines > nearest
            homes[closer], nearest[closer] = len(picked), cosines[closer]
            picked.append(far)
        return homes, picked

    def search(self, anchors: "Anchors", same_label: bool, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """The ``k`` best vectors by inner product with each anchor in each of its windows.

        ``low`` and ``high`` have a row for each anchor and a column for each
        window.  Only vectors of the anchor's own label count, or only those of
        other labels; never the anchor itself.  Returns anchor, window, score
        and id of what is found; equal scores go by smaller id.
        """
        top = slice(self.child[0], self.child_end[0]) if self.child_end[0] else slice(0, 1)
        directions = np.argsort((anchors.vectors @ self.centres[top].T).argmax(axis=1), kind="stable")
        found = [self._descend(anchors, directions[n : n + TOGETHER], same_label, low, high, k) for n in range(0, len(directions), TOGETHER)]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _descend(self, anchors: "Anchors", group: np.ndarray, same_label: bool, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        vectors, ids, labels = anchors.vectors[group], anchors.ids[group], anchors.labels[group]
        exact = vectors if self.vectors.dtype == float and anchors.exact_as_doubles else vectors.astype(np.int64)
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        most = lengths * self.norm
        units, slack = vectors / np.where(lengths > 0, lengths, 1)[:, None], most * _SLACK + 0.5
        needed, high = low[group].copy(), high[group]  # the least score that can still enter each window's result
        windows = low.shape[1]
        searches = np.zeros(0, np.int64)  # anchor and window in one number
        scores, near = searches, searches
        everyone = np.arange(len(group))
        waiting = [(0.0, 0, everyone, np.full(len(group), np.inf), np.full(len(group), -np.inf))]
        while waiting:
            _, node, who, upper, lower = heapq.heappop(waiting)
            wanted = ((upper + slack[who])[:, None] >= needed[who]) & ((lower - slack[who])[:, None] <= high[who])
            who = who[wanted.any(axis=1)]
            if not len(who):
                continue
            if self.child[node] < self.child_end[node]:
                children = np.arange(self.child[node], self.child_end[node])
                apart = np.arccos(np.clip(self.centres[children] @ units[who].T, -1, 1))
                uppers = most[who] * np.cos(np.maximum(apart - self.angles[children][:, None], 0))
                lowers = most[who] * np.cos(np.minimum(apart + self.angles[children][:, None], np.pi))
                for child, one, other in zip(children.tolist(), uppers, lowers, strict=True):
                    heapq.heappush(waiting, (-float(one.max()), child, who, one, other))
                continue
            rows = slice(self.first[node], self.last[node])
            products = exact[who] @ self.vectors[rows].T.astype(exact.dtype, copy=False)
            inside = (products >= needed[who].min(axis=1)[:, None]) & (products <= high[who].max(axis=1)[:, None])
            inside &= (labels[who][:, None] == self.labels[rows]) == same_label
            anchor, row = np.nonzero(inside & (ids[who][:, None] != self.ids[rows]))
            score, anchor = products[anchor, row].astype(np.int64), who[anchor]
            for window in range(windows):
                fits = (score >= needed[anchor, window]) & (score <= high[anchor, window])
                searches = np.concatenate((searches, anchor[fits] * windows + window))
                scores, near = np.concatenate((scores, score[fits])), np.concatenate((near, self.ids[rows][row[fits]]))
            order = np.lexsort((near, -scores, searches))
            searches, scores, near = searches[order], scores[order], near[order]
            rank = np.arange(len(searches)) - np.searchsorted(searches, searches)
            last = rank == k - 1
            needed[np.divmod(searches[last], windows)] = scores[last]
            searches, scores, near = searches[rank < k], scores[rank < k], near[rank < k]
        return group[searches // windows], searches % windows, scores, near


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(len(column), size)


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cover trees over a task's vectors, those of each length by themselves."""
    waiting: dict[int, list[pa.RecordBatch]] = {}

    def tree(size: int) -> pa.RecordBatch:
        rows = pa.Table.from_batches(waiting.pop(size))
        grown = CoverTree(rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], size))
        return pa.record_batch({"size": pa.array([size], pa.int32()), "tree": pa.array([pickle.dumps(grown, protocol=5)], pa.binary())})

    for batch in batches:
        sizes = pc.list_value_length(batch["vector"]).to_numpy()
        for size in np.unique(sizes).tolist():
            part = batch.filter(pa.array(sizes == size))
            for first in range(0, len(part), TREE_VECTORS):
                waiting.setdefault(size, []).append(part.slice(first, TREE_VECTORS))
                if sum(map(len, waiting[size])) >= 2 * TREE_VECTORS:
                    yield tree(size)
    for size in list(waiting):
        yield tree(size)


class Anchors:
    """Anchors with vectors of one length: ``ids``, ``labels`` and ``vectors``."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.exact_as_doubles = _numbers(vectors).dtype == float


def _by_size(table: pa.Table) -> dict[int, Anchors]:
    sizes = pc.list_value_length(table["vector"]).to_numpy()
    parts = {size: table.filter(pa.array(sizes == size)) for size in np.unique(sizes).tolist()}
    return {size: Anchors(x["id"].to_numpy(), x["label"].to_numpy(), _matrix(x["vector"], size)) for size, x in parts.items()}


def _positives(shared, k: int):
    """Each anchor's best vectors of its own label in every tree of a task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, packed in zip(batch["size"].to_pylist(), batch["tree"], strict=True):
                anchors = shared.value.get(size)
                if anchors:
                    shape = (len(anchors.ids), 1)
                    anchor, _, scores, near = pickle.loads(packed.as_buffer()).search(anchors, True, np.full(shape, _LOWEST), np.full(shape, _HIGHEST), k)
                    yield pa.record_batch([anchors.ids[anchor], near, scores], names=["anchor_id", "positive_id", "positive_score"])

    return search


def _negatives(shared, k: int):
    """The best vectors of other labels in every positive's window, in every tree of a task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, packed in zip(batch["size"].to_pylist(), batch["tree"], strict=True):
                if size in shared.value:
                    anchors, positives, low, high = shared.value[size]
                    anchor, window, scores, near = pickle.loads(packed.as_buffer()).search(anchors, False, low, high, k)
                    columns = [anchors.ids[anchor], positives[anchor, window], high[anchor, window], near, scores]
                    yield pa.record_batch(columns, names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return search


def _windows(anchors: Anchors, found: pa.Table, positives: int, least_percent: int) -> tuple[Anchors, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors' positives and the scores that each of them allows; windows without a positive allow none."""
    order = np.argsort(anchors.ids)
    ids, rank = found["anchor_id"].to_numpy(), found["rank"].to_numpy() - 1
    own = np.isin(ids, anchors.ids)
    at = order[np.searchsorted(anchors.ids[order], ids[own])], rank[own]
    shape = (len(anchors.ids), positives)
    near, low, high = np.zeros(shape, np.int64), np.full(shape, _HIGHEST), np.full(shape, _LOWEST)
    near[at], high[at] = found["positive_id"].to_numpy()[own], found["positive_score"].to_numpy()[own]
    low[at] = -(-least_percent * high[at] // 100)
    return anchors, near, low, high


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
         id_column: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    Vectors hold whole numbers, so that scores, their inner products with an
    anchor, are exact; they must fit 64 bits.  An anchor's positives are the ``positives`` other rows
    of its label that score highest.  A positive's hard negatives are the
    ``negatives`` highest rows of other labels that score at most as high as it
    and at least ``least_percent`` of that.  Columns: ``anchor_id,
    positive_id, rank`` (from 1), ``negative_id, positive_score,
    negative_score``.  Equal scores are ranked by smaller id.

    Rows with a null id, label or vector, or with a component that is null or
    not finite, take no part.  Vectors are compared with those of their own
    length.  Rows that repeat another in all three columns count once.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    known = vectors.where(F.col(id_column).isNotNull() & F.col(label).isNotNull() & finite).select(
        F.col(id_column).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )
    parts = max(1, -(-known.count() // TREE_VECTORS))
    known = written(known.repartition(parts, "id").dropDuplicates(["id", "label", "vector"]))
    trees = written(known.select("id", "label", "vector").repartition(parts, "id").mapInArrow(_plant, "size int, tree binary"))
    anchors = known.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    blocks = max(1, -(-anchors.count() // ANCHORS_AT_ONCE))
    result = None
    for block in range(blocks):
        chosen = _by_size(anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow())
        found = trees.mapInArrow(_positives(spark.sparkContext.broadcast(chosen), positives), "anchor_id long, positive_id long, positive_score long")
        best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
        nearest = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives).toArrow()  # a few rows for each anchor of the block
        windows = {size: _windows(x, nearest, positives, least_percent) for size, x in chosen.items()}
        found = trees.mapInArrow(
            _negatives(spark.sparkContext.broadcast(windows), negatives),
            "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
        )
        best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
        found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
        result = found if result is None else result.union(found)
    return result.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
