"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is the
product of their vectors, each permuted by its place, and a text is the sum of
its runs.  Sums of labelled texts are the languages' prototypes; a text is
given the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.llm.columns import schema_with, slices

DIMENSIONS = 1024
UNKNOWN = "und"
_COLUMNS = 8192  # letter runs multiplied at once


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=100_000)
def _letter_vector(code: int) -> np.ndarray:
    """A letter's vector; code 0 stands for everything that is not a letter."""
    return np.random.default_rng([11, code]).integers(0, 2, DIMENSIONS, np.int8) * np.int8(2) - np.int8(1)


class Runs:
    """Counts of three-letter runs: ``row`` (text), ``run`` (index into ``vectors``) and ``count``."""

    def __init__(self, texts: list[str | None], groups: np.ndarray | None = None):
        codes = [np.frombuffer((" " + (x or "").lower() + " ").encode("utf-32-le", "replace"), np.uint32) for x in texts]
        row = np.repeat(np.arange(len(codes)) if groups is None else groups, [len(x) for x in codes])
        code = np.concatenate(codes)
        code = np.where(_letters()[code], code, 0)
        used = np.zeros(0x110000, bool)
        used[code] = used[0] = True
        self.alphabet = np.flatnonzero(used)
        letter = (np.cumsum(used) - 1)[code]
        size = len(self.alphabet)
        middle = np.flatnonzero(code[1:-1]) + 1
        run = (letter[middle - 1] * size + letter[middle]) * size + letter[middle + 1]
        found, self.count = np.unique(row[middle] * size**3 + run, return_counts=True)
        self.row = found // size**3
        self.runs, self.run = np.unique(found % size**3, return_inverse=True)

    def vectors(self, first: int, last: int) -> np.ndarray:
        """Vectors of the runs from ``first`` to ``last``, one in each row."""
        size, runs = len(self.alphabet), self.runs[first:last]
        table = np.stack([_letter_vector(int(c)) for c in self.alphabet])
        return np.roll(table, 2, axis=1)[runs // size**2] * np.roll(table, 1, axis=1)[runs // size % size] * table[runs % size]

    def sums(self, rows: int) -> np.ndarray:
        """The bundled vector of each text."""
        total = np.zeros((rows, DIMENSIONS), np.float32)
        for first in range(0, len(self.runs), _COLUMNS):
            last = min(first + _COLUMNS, len(self.runs))
            here = (self.run >= first) & (self.run < last)
            counts = np.zeros((rows, last - first), np.float32)
            counts[self.row[here], self.run[here] - first] = self.count[here]
            total += counts @ self.vectors(first, last).astype(np.float32)
        return total


def learn(documents: DataFrame, text: str = "text", language: str = "lang") -> dict[str, np.ndarray]:
    """Unit prototypes of the languages that ``documents`` are labelled with.

    Rows without text or label are left out.  Every task sends one sum for
    each language, so a prototype costs :data:`DIMENSIONS` numbers however
    many texts it has; the result holds one vector per language code.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for first, last in slices(batch["text"]):
                part = batch.slice(first, last - first)
                labels, group = np.unique(np.array(part["lang"].to_pylist(), str), return_inverse=True)
                bundled = Runs(part["text"].to_pylist(), group).sums(len(labels))
                for label, vector in zip(labels.tolist(), bundled, strict=True):
                    sums[label] = sums.get(label, 0) + vector.astype(np.float64)
        yield pa.record_batch({"lang": pa.array(list(sums), pa.string()), "sums": pa.array([x.tolist() for x in sums.values()], pa.list_(pa.float64()))})

    labelled = documents.select(F.col(text).alias("text"), F.col(language).cast("string").alias("lang")).dropna()
    parts = labelled.mapInArrow(bundle, "lang string, sums array<double>").select("lang", F.posexplode("sums").alias("place", "value"))
    totals = parts.groupBy("lang", "place").agg(F.sum("value").alias("value"))
    found = totals.groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "value"))), lambda x: x["value"]).alias("sums"))
    vectors = {row["lang"]: np.array(row["sums"]) for row in found.orderBy("lang").collect()}
    return {label: vector / np.linalg.norm(vector) for label, vector in vectors.items() if vector.any()}


def predict(documents: DataFrame, prototypes: dict[str, np.ndarray], text: Column | str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, the cosine with the language's prototype, at least 0.

    A text that is null or has no letters is ``und`` with score 0, and so is
    every text when there are no prototypes.  Ties go to the first language in
    alphabetical order.  Columns of these names are replaced.
    """
    kept = documents.drop("lang_pred", "score")
    labels = sorted(prototypes)
    table = np.stack([prototypes[x] for x in labels]).astype(np.float32) if labels else np.zeros((0, DIMENSIONS), np.float32)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for first, last in slices(batch["_text"]):
                sums = Runs(batch["_text"].slice(first, last - first).to_pylist()).sums(last - first)
                norms = np.linalg.norm(sums, axis=1)
                cosines = (sums @ table.T) / np.maximum(norms, 1e-9)[:, None]
                for norm, row in zip(norms, cosines, strict=True):
                    known = norm > 0 and len(labels) > 0
                    names.append(labels[int(row.argmax())] if known else UNKNOWN)
                    scores.append(float(np.clip(row.max(), 0, 1)) if known else 0.0)
            yield batch.drop_columns(["_text"]).append_column("lang_pred", pa.array(names, pa.string())).append_column("score", pa.array(scores, pa.float64()))

    source = kept.withColumn("_text", F.col(text) if isinstance(text, str) else text)
    return source.mapInArrow(compare, schema_with(kept, "lang_pred string, score double"))
