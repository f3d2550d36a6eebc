"""An interpolated, modified Kneser-Ney model of word pairs.

Spark counts the pairs: tasks send sorted arrays of word hashes, already
counted, to shards, and each shard adds them up.  The counts are stored as
arrays sorted by hash, a file a shard, in a folder that all workers share.
Workers map these files into memory and look up a text's pairs there, so a
worker reads only the pages it needs and holds no copy of the model.

The probability of a word after another is its discounted count, plus the
discounts' share of a lower-order estimate: in how many different places the
word follows another one.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.llm.columns import Words, mix, schema_with, slices

START, END = np.uint64(1), np.uint64(2)  # stand for the beginning and the end of a text
PAIRS_AT_ONCE = 3_000_000
_ODD = np.uint64(0xC2B2AE3D27D4EB4F)

PAIR = np.dtype([("key", "<u8"), ("count", "<u4")])
WORD = np.dtype([("key", "<u8"), ("count", "<i8"), ("after", "<i8"), ("once", "<u4"), ("twice", "<u4"), ("more", "<u4"), ("before", "<u4")])


@dataclass(frozen=True)
class Model:
    """The folder of count files and the totals that hold for the whole corpus."""

    folder: str
    shards: int
    tokens: int
    words: int
    pairs: int
    discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    word_discounted: float


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's text, its hash and that of the token before it; every text ends with an end token."""
    words = Words(texts)
    ends = words.first + words.counts
    token = np.insert(words.hash, ends, END)
    row = np.insert(words.row, ends, np.arange(len(texts)))
    before = np.empty_like(token)
    before[1:] = token[:-1]
    before[words.first + np.arange(len(texts))] = START
    return row, token, before


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return (keys >> np.uint64(33)).astype(np.int64) % shards


def _pair_keys(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(before * _ODD + token)


def _counted(columns: list[np.ndarray], weights: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows in order of their columns, the last one first, with their summed weights."""
    order = np.lexsort(columns)
    columns = [x[order] for x in columns]
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.logical_or.reduce([x[1:] != x[:-1] for x in columns])
    starts = np.flatnonzero(new)
    if weights is None:
        counts = np.diff(np.append(starts, len(order)))
    else:
        counts = np.add.reduceat(weights[order], starts) if len(order) else weights[:0]
    return [x[starts] for x in columns], counts


def _pack(*columns: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(b"".join(x.tobytes() for x in columns))


def learn(documents: DataFrame, folder: str, text: str = "text", shards: int | None = None) -> Model:
    """Count the texts' tokens and pairs into a new folder below ``folder``.

    ``folder`` is a path or ``file:`` address that every worker can open, such
    as a mounted file system.  ``shards``, by default the session's number of
    shuffle partitions, should grow with the corpus: a task adds up one shard
    in memory.  A null text counts as an empty one, which has its end token.
    """
    spark = documents.sparkSession
    parts = urlsplit(folder)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"Workers cannot map files of {folder} into memory; give a folder that is mounted on all of them")
    root = os.path.join(parts.path, f"pairs-{uuid.uuid4().hex}")
    os.makedirs(root)
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for first, last in slices(batch["text"]):
                _, token, before = _tokens(batch["text"].slice(first, last - first))
                waiting.append((token, before))
                size += len(token)
                if size > PAIRS_AT_ONCE:
                    yield send(waiting)
                    waiting, size = [], 0
        if waiting:
            yield send(waiting)

    def send(waiting: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        token, before = (np.concatenate(x) for x in zip(*waiting, strict=True))
        # A word's pairs go to a few shards, so that no very frequent word fills one.
        shard = _shard(before + (token & np.uint64(7)) * _ODD, shards)
        (token, before, shard), counts = _counted([token, before, shard])
        ends = np.searchsorted(shard, np.arange(shards + 1))
        filled = np.flatnonzero(np.diff(ends))
        packed = [_pack(before[a:b], token[a:b], counts[a:b].astype("<u4")) for a, b in zip(ends[filled], ends[filled + 1], strict=True)]
        return pa.record_batch({"shard": pa.array(filled, pa.int32()), "pairs": pa.array(packed, pa.binary())})

    def add_pairs(table: pa.Table) -> pa.Table:
        """Write a shard's pairs and send on what it knows of each word."""
        reader, columns = zstandard.ZstdDecompressor(), ([], [], [])
        for packed in table["pairs"]:
            raw = reader.decompress(packed.as_py())
            n = len(raw) // 20
            for column, (kind, at) in zip(columns, (("<u8", 0), ("<u8", 8 * n), ("<u4", 16 * n)), strict=True):
                column.append(np.frombuffer(raw, kind, n, at))
        before, token, counts = map(np.concatenate, columns)
        del columns
        (token, before), counts = _counted([token, before], counts.astype(np.int64))
        pairs = np.empty(len(token), PAIR)
        pairs["key"], pairs["count"] = _pair_keys(before, token), np.minimum(counts, 2**32 - 1)
        _write(f"{root}/pairs-{table['shard'][0].as_py()}", pairs[np.argsort(pairs["key"])])
        words = np.zeros(len(pairs) * 2, WORD)
        first, second = words[: len(pairs)], words[len(pairs) :]
        first["key"], first["after"] = before, counts
        first["once"], first["twice"], first["more"] = counts == 1, counts == 2, counts > 2
        second["key"], second["count"], second["before"] = token, counts, 1
        words = _added(words)
        shard = _shard(words["key"], shards)
        order = np.argsort(shard, kind="stable")
        ends = np.searchsorted(shard[order], np.arange(shards + 1))
        packed = [_pack(words[order[a:b]]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        frequencies = [int((counts == n).sum()) for n in range(1, 5)]
        return pa.table({
            "shard": pa.array(range(shards), pa.int32()),
            "words": pa.array(packed, pa.binary()),
            "frequencies": pa.array([frequencies] + [[0] * 4] * (shards - 1), pa.list_(pa.int64())),
        })

    def add_words(table: pa.Table) -> pa.Table:
        """Write a shard's words; the row sent on has its totals."""
        reader = zstandard.ZstdDecompressor()
        words = _added(np.concatenate([np.frombuffer(reader.decompress(x.as_py()), WORD) for x in table["words"]]))
        _write(f"{root}/words-{table['shard'][0].as_py()}", words)
        seen = words["before"][words["count"] > 0]
        totals = [words["count"].sum(), len(seen), seen.sum(), *[(seen == n).sum() for n in range(1, 5)], (seen > 2).sum()]
        frequencies = np.sum(table["frequencies"].to_pylist(), axis=0)
        return pa.table({"totals": pa.array([[int(x) for x in [*totals, *frequencies]]], pa.list_(pa.int64()))})

    pairs = documents.select(F.col(text).alias("text")).mapInArrow(count_pairs, "shard int, pairs binary")
    words = pairs.groupBy("shard").applyInArrow(add_pairs, "shard int, words binary, frequencies array<long>")
    totals = words.groupBy("shard").applyInArrow(add_words, "totals array<long>")
    sums = totals.select(*[F.coalesce(F.sum(F.get("totals", F.lit(k))), F.lit(0)) for k in range(12)]).first()
    tokens, distinct, followed, *rest = sums
    low = _discounts(rest[:4])
    taken = low[0] * rest[0] + low[1] * rest[1] + low[2] * rest[4]
    return Model(root, shards, tokens, distinct, followed, _discounts(rest[5:]), low, taken)


def _discounts(frequencies: list[int]) -> tuple[float, float, float]:
    """What is taken from counts of one, two and more, by how many things were counted one to four times."""
    one, two, three, four = (max(x, 1) for x in frequencies)
    share = one / (one + 2 * two)
    return tuple(min(max(x, 0.1), n - 0.1) for n, x in ((1, 1 - 2 * share * two / one), (2, 2 - 3 * share * three / two), (3, 3 - 4 * share * four / three)))


def _added(words: np.ndarray) -> np.ndarray:
    """One record for each word, in order of their hashes."""
    order = np.argsort(words["key"], kind="stable")
    words = words[order]
    starts = np.flatnonzero(np.append(True, words["key"][1:] != words["key"][:-1])) if len(words) else np.zeros(0, np.int64)
    total = np.zeros(len(starts), WORD)
    total["key"] = words["key"][starts]
    for name in WORD.names[1:]:
        total[name] = np.add.reduceat(words[name], starts) if len(starts) else 0
    return total


def _write(path: str, records: np.ndarray) -> None:
    """Write a file whole or not at all, so that a task may run again."""
    own = f"{path}.{uuid.uuid4().hex}"
    records.tofile(own)
    os.replace(own, path)


def _look_up(model: Model, kind: str, record: np.dtype, keys: np.ndarray, shard: np.ndarray, files: dict) -> np.ndarray:
    """The records of the given keys; zeros for those that were never counted."""
    distinct, inverse = np.unique(keys, return_inverse=True)
    at = np.zeros(len(distinct), np.int64)
    at[inverse] = shard
    found = np.zeros(len(distinct), record)
    order = np.argsort(at, kind="stable")
    ends = np.searchsorted(at[order], np.arange(model.shards + 1))
    for number in np.flatnonzero(np.diff(ends)).tolist():
        path = f"{model.folder}/{kind}-{number}"
        if path not in files:
            filled = os.path.exists(path) and os.path.getsize(path)
            files[path] = np.memmap(path, record, "r") if filled else np.zeros(0, record)
        stored, wanted = files[path], order[ends[number] : ends[number + 1]]
        if len(stored):
            place = np.minimum(np.searchsorted(stored["key"], distinct[wanted]), len(stored) - 1)
            records = stored[place]
            known = records["key"] == distinct[wanted]
            found[wanted[known]] = records[known]
    return found[inverse]


def score(documents: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``documents`` with the likelihood of their whole texts.

    ``n_tokens`` counts words and the end; ``n_known`` those that were counted;
    ``base_score`` is the log10 probability by single tokens with one added to
    each count; ``score`` that by the pair model.  Perplexity is
    ``10 ** (-score / n_tokens)``.  A null text counts as an empty one.
    Columns of these names are replaced.
    """
    kept = documents.drop("n_tokens", "n_known", "base_score", "score")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files: dict[str, np.ndarray] = {}
        for batch in batches:
            parts = [_likelihoods(batch["_text"].slice(a, b - a), model, files) for a, b in slices(batch["_text"])]
            if parts:
                columns = [np.concatenate(x) for x in zip(*parts, strict=True)]
                rest = batch.drop_columns(["_text"])
                yield pa.record_batch([*rest.columns, *map(pa.array, columns)], names=[*rest.schema.names, "n_tokens", "n_known", "base_score", "score"])

    source = kept.withColumn("_text", F.col(text))
    return source.mapInArrow(each, schema_with(kept, "n_tokens long, n_known long, base_score double, score double"))


def _likelihoods(texts: pa.Array, model: Model, files: dict) -> tuple[np.ndarray, ...]:
    row, token, before = _tokens(texts)
    n = len(texts)
    count, pair = _probabilities(token, before, model, files)
    base = np.log10((count + 1) / (model.tokens + model.words + 1))
    known = np.bincount(row, count > 0, n).astype(np.int64)
    return np.bincount(row, minlength=n), known, np.bincount(row, base, n), np.bincount(row, np.log10(pair), n)


def next_probabilities(model: Model, tokens: np.ndarray, before: int) -> np.ndarray:
    """The probability of each of ``tokens`` (hashes) after the token ``before``."""
    return _probabilities(tokens, np.full(len(tokens), before, np.uint64), model, {})[1]


def _probabilities(token: np.ndarray, before: np.ndarray, model: Model, files: dict) -> tuple[np.ndarray, np.ndarray]:
    """How often each token was counted, and its probability after the token before it."""
    words = _look_up(model, "words", WORD, token, _shard(token, model.shards), files)
    context = _look_up(model, "words", WORD, before, _shard(before, model.shards), files)
    shard = _shard(before + (token & np.uint64(7)) * _ODD, model.shards)
    counts = _look_up(model, "pairs", PAIR, _pair_keys(before, token), shard, files)["count"].astype(np.float64)
    discount, low = np.array([0.0, *model.discounts]), np.array([0.0, *model.word_discounts])
    places = words["before"].astype(np.float64)
    every = max(model.pairs, 1)
    unseen = (model.word_discounted / every if model.pairs else 1.0) / (model.words + 1)
    lower = (places - low[np.minimum(places, 3).astype(int)]) / every + unseen
    after = np.maximum(context["after"], 1)
    freed = context["once"] * discount[1] + context["twice"] * discount[2] + context["more"] * discount[3]
    share = np.where(context["after"] > 0, freed / after, 1.0)
    return words["count"], (counts - discount[np.minimum(counts, 3).astype(int)]) / after + share * lower
