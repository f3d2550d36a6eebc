"""Approximate nearest neighbours along several Hilbert curves.

Vectors are projected to a few random directions, shifted at random, and
ordered along a Hilbert curve, on which vectors close to each other tend to
stand close together.  Spark cuts every ordering into ranges; a query meets
the vectors of its own range and of the two beside it.  What one curve tears
apart another keeps together, so the candidates of all curves are merged and
ranked by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CURVES = 24
RANGES = 40
DIRECTIONS = 6
BITS = 6
LEAST_VECTORS = 12  # in a range, on average; short tables get fewer ranges
GROUP_VECTORS = 20_000  # vectors of a range that one task compares at a time
_TIE = 1e-9


def _hilbert_keys(cells: np.ndarray) -> np.ndarray:
    """Positions on the Hilbert curve of integer cells, one in each row, with ``BITS`` bits a coordinate.

    The Gray-code construction: from the highest bit down, undo the rotation
    and reflection of the sub-cube that a cell lies in.
    """
    axes = [cells[:, k].astype(np.int64) for k in range(cells.shape[1])]
    for bit in reversed(range(1, BITS)):
        low = (1 << bit) - 1
        for k, axis in enumerate(axes):
            reflected = (axis >> bit & 1).astype(bool)
            swap = np.where(reflected, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(reflected, axes[0] ^ low, axes[0] ^ swap)
            if k:
                axes[k] = axis ^ swap
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    turned = np.zeros_like(axes[0])
    for bit in range(1, BITS):
        turned ^= np.where(axes[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    key = np.zeros_like(turned)
    for bit in reversed(range(BITS)):
        for axis in axes:
            key = key << 1 | (axis ^ turned) >> bit & 1
    return key


def _curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Unit vectors' places on one curve."""
    random = np.random.default_rng([curve, vectors.shape[1]])
    directions = np.linalg.qr(random.normal(size=(vectors.shape[1], min(DIRECTIONS, vectors.shape[1]))))[0]
    spread = vectors @ directions * np.sqrt(vectors.shape[1])
    shares = 1 / (1 + np.exp(-1.7 * spread))  # about uniform for projections that are about normal
    shifted = (shares + random.random(directions.shape[1]) / 2) / 1.5
    return _hilbert_keys(np.clip(shifted * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64))


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors by cosine for each query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Queries are rows of ``vectors`` themselves, and every other row is a
    candidate.  Vectors that are null, zero or not finite take no part, nor do
    rows without id; where lengths differ, vectors are compared with those of
    their own length.  Equal scores are ranked by the smaller id.  Rows that
    repeat an id and vector count once.
    """
    known = vectors.where(F.col(id_column).isNotNull() & usable(F.col(vector)))
    known = known.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("query"),
    ).dropDuplicates(["id", "vector"])
    placed = known.mapInArrow(_place, "id long, vector array<double>, query boolean, size int, keys array<long>").checkpoint()
    placed = placed.select("id", "vector", "query", "size", F.posexplode("keys").alias("curve", "key"))
    cuts = placed.groupBy("size", "curve").agg(
        F.percentile_approx("key", [x / RANGES for x in range(1, RANGES)], 10_000).alias("cuts"), F.count("*").alias("rows")
    )
    # One row for each curve and length of vectors.
    placed = placed.join(F.broadcast(cuts), ["size", "curve"])
    ranges = F.greatest(F.lit(1), F.least(F.lit(RANGES), F.floor(F.col("rows") / LEAST_VECTORS)))
    place = F.size(F.filter("cuts", lambda x: x < F.col("key")))
    placed = placed.withColumn("range", F.floor(place * ranges / RANGES).cast("int"))
    filled = placed.groupBy("size", "curve", "range").agg(F.ceil(F.count("*") / GROUP_VECTORS).cast("int").alias("parts"))
    around = F.explode(F.array(F.col("range") - 1, F.col("range"), F.col("range") + 1))
    same = ["size", "curve", "range"]
    queries = placed.where("query").select("id", "vector", "size", "curve", around.alias("range")).join(F.broadcast(filled), same)
    queries = queries.select(*same, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "id", "vector")
    others = placed.join(F.broadcast(filled), same).select(*same, F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), "id", "vector")
    group = [*same, "part"]
    others = others.toDF(*others.columns)  # columns of its own, so that the two sides can be told apart
    found = queries.groupBy(*group).cogroup(others.groupBy(*group)).applyInArrow(_compare(k), "query_id long, vec_id long, score double")
    best = found.distinct().groupBy("query_id").agg(F.collect_set(F.struct((-F.col("score")).alias("far"), "vec_id")).alias("found"))
    ranked = best.select("query_id", F.posexplode(F.slice(F.array_sort("found"), 1, k)).alias("place", "near"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), F.col("near.vec_id").alias("vec_id"), (-F.col("near.far")).alias("score"))


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every vector's place on each curve."""
    for batch in batches:
        sizes = pc.list_value_length(batch["vector"]).to_numpy()
        for size in np.unique(sizes).tolist():
            part = batch.filter(pa.array(sizes == size))
            units = _units(_matrix(part["vector"], size))
            keys = np.stack([_curve_keys(units, curve) for curve in range(CURVES)], axis=1)
            added = [pa.array(np.full(len(units), size, np.int32)), pa.array(keys.tolist(), pa.list_(pa.int64()))]
            yield pa.record_batch([*part.columns, *added], names=[*part.schema.names, "size", "keys"])


def _compare(k: int):
    def compare(queries: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(others):
            size = queries["size"][0].as_py()
            others = others.sort_by("id")
            ids, units = others["id"].to_numpy(), _units(_matrix(others["vector"], size))
            query_ids, query_units = queries["id"].to_numpy(), _units(_matrix(queries["vector"], size))
            for first in range(0, len(query_ids), 256):
                scores = query_units[first : first + 256] @ units.T
                scores[query_ids[first : first + 256, None] == ids] = -2
                kth = -np.partition(-scores, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
                for row, least in enumerate(kth):
                    # Products of equal vectors can differ in the last digit, so ties are ranked by sums taken alike.
                    near = np.flatnonzero((scores[row] >= least - _TIE) & (scores[row] > -2))
                    exact = np.clip((units[near] * query_units[first + row]).sum(axis=1), -1, 1)
                    order = np.lexsort((ids[near], -exact))[:k]
                    found.append((np.full(len(order), query_ids[first + row]), ids[near[order]], exact[order]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return compare
