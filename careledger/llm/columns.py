"""Byte-level word splitting, hashing and small helpers shared by the text operators.

Arrow hands Python workers a column's UTF-8 bytes in one buffer.  Words are
found and hashed on that buffer with numpy, a few megabytes at a time, so the
cost per word is a few machine instructions and memory stays bounded however
many rows a batch holds.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careledger.session import checkpoint_dir

SLICE_BYTES = 1 << 19

# ASCII white space: the space and the control characters from tab to carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_ASCII_LOWER = np.arange(256, dtype=np.uint8)
_ASCII_LOWER[ord("A") : ord("Z") + 1] += 32

_ODD = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**64, 256, np.uint64)


def schema_with(frame: DataFrame, added: str) -> StructType:
    """The columns of ``frame`` and those that ``added`` declares, which may hold nulls."""
    return StructType([*frame.schema.fields, *StructType.fromDDL(added).fields])


def written(frame: DataFrame) -> DataFrame:
    """``frame`` as a compressed table in the shared checkpoint folder, read back.

    This cuts lineage as ``checkpoint()`` does, in a fraction of the space.
    """
    folder = checkpoint_dir(frame.sparkSession)
    if not folder:
        raise ValueError("Set spark.checkpoint.dir to a folder that all machines share")
    path = f"{folder.rstrip('/')}/table-{uuid.uuid4().hex}"
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether ``crc32`` of the id as text leaves ``fold`` when divided by ``folds``; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes of text; a longer text is a range of its own."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64)
    ends = np.cumsum(lengths)
    first = 0
    while first < len(lengths):
        start = ends[first] - lengths[first]
        last = max(first + 1, int(np.searchsorted(ends, start + most, "right")))
        yield first, last
        first = last


class Words:
    """The words of a run of texts: ``row`` (index into the run), ``start`` and ``end`` byte, ``hash``.

    Words are the runs of bytes outside ``separators``, with ASCII letters
    lower-cased.  ``counts`` has the number of words of each text, and
    ``first`` the index of each text's first word.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray = WHITE_SPACE):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        texts = pa.concat_arrays([texts])
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        self.bytes = _ASCII_LOWER[raw]
        inside = ~separators[raw]
        before, after = np.zeros(len(raw), bool), np.zeros(len(raw), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        filled = offsets[1:] > offsets[:-1]
        before[offsets[:-1][filled]] = False
        after[offsets[1:][filled] - 1] = False
        self.start = np.flatnonzero(inside & ~before)
        self.end = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.start, offsets[:-1])
        self.counts = np.diff(np.append(self.first, len(self.start)))
        self.row = np.repeat(np.arange(len(texts)), self.counts)
        self.hash = self._hashes()

    def _hashes(self) -> np.ndarray:
        """A polynomial hash of each word, from prefix sums over all bytes."""
        n = len(self.bytes)
        if not n:
            return np.zeros(0, np.uint64)
        powers, inverses = _powers(n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.bytes] * powers[:n], out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * inverses[self.start])


_cached_powers: tuple[np.ndarray, np.ndarray] = (np.ones(0, np.uint64), np.ones(0, np.uint64))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, up to ``n`` of them."""
    global _cached_powers
    if len(_cached_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        grown = []
        for base in (_ODD, pow(_ODD, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            grown.append(np.multiply.accumulate(steps))
        if size > 8 * SLICE_BYTES:
            return grown[0], grown[1]
        _cached_powers = (grown[0], grown[1])
    return _cached_powers


def run_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of one text, and the index of each run's first word.

    A text of fewer words gives one run of all of them; a text without words gives none.
    """
    n = len(words.hash)
    lengths = np.repeat(words.counts, words.counts)
    place = np.arange(n) - np.repeat(words.first, words.counts)
    starts = np.flatnonzero((place == 0) | (place + size <= lengths))
    total = np.zeros(len(starts), np.uint64)
    for k in range(size):
        there = place[starts] + k < lengths[starts]
        value = words.hash[np.minimum(starts + k, max(n - 1, 0))] if n else total
        total = mix(total * np.uint64(_ODD) + np.where(there, value, np.uint64(k + 1)))
    return total, starts
