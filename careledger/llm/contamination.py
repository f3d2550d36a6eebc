"""Benchmark passages in a corpus.

A document is compared with every benchmark item through windows as long as
the item.  Windows and items have SimHash fingerprints of their words, and an
index over blocks of the fingerprints' bits finds every item within a set
number of differing bits; the pairs it finds are then compared shingle by
shingle.  One edited word in the middle of a short item changes too many
shingles for that, so such items are also compared word by word.

Only windows that can pass that last comparison are fingerprinted: those in
which enough shingles occur anywhere in the benchmark.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.llm.columns import Words, run_hashes, schema_with, slices

SHINGLE = 5
SIMILARITY = 0.8
EDITED_WORDS = 16  # from this length on, an item with one word put in, left out or replaced is found
DISTANCE = 17  # differing bits; a pair at the least similarity has about 10, and rarely more than 17
BLOCKS = [(0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10)]  # first bit and width
BLOCK_DISTANCE = DISTANCE // len(BLOCKS)  # some block of any pair within DISTANCE has no more differing bits
ITEMS_AT_ONCE = 50_000


def _sums(hashes: np.ndarray) -> np.ndarray:
    """How many more ones than zeros each bit has in the first 0, 1, 2 ... hashes."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(2 * bits.astype(np.int32) - 1, axis=0, out=sums[1:])
    return sums


def _prints(balance: np.ndarray) -> np.ndarray:
    """Fingerprints from the balance of ones and zeros of each bit."""
    return np.packbits(balance > 0, axis=1, bitorder="little").view("<u8")[:, 0]


class Items:
    """Benchmark items with their shingles, fingerprints and the index over blocks of bits."""

    def __init__(self, ids: list, texts: list[str]):
        words = Words(pa.array(texts, pa.string()))
        hashes, starts = run_hashes(words, SHINGLE)
        rows = words.row[starts]
        filled = np.unique(rows)
        self.ids = [ids[row] for row in filled]
        self.shingles = [hashes[rows == row] for row in filled]
        self.bags = [Counter(x.tolist()) for x in self.shingles]
        self.sizes = np.array([len(x) for x in self.shingles], np.int64)
        self.known = np.unique(hashes)
        self.words = [words.hash[words.first[row] : words.first[row] + words.counts[row]] for row in filled]
        self.prints = np.array([_prints(_sums(x)[-1:])[0] for x in self.words], np.uint64)
        self.blocks = []
        for first, width in BLOCKS:
            flips = [sum(1 << k for k in x) for n in range(BLOCK_DISTANCE + 1) for x in combinations(range(width), n)]
            values = (self.prints >> np.uint64(first)).astype(np.int64) & (1 << width) - 1
            near = (values[:, None] ^ np.array(flips)).ravel()
            order = np.argsort(near, kind="stable")
            self.blocks.append((np.searchsorted(near[order], np.arange((1 << width) + 1)), order // len(flips)))

    def within(self, fingerprint: np.uint64, size: int) -> np.ndarray:
        """Items of ``size`` shingles whose fingerprints differ in at most :data:`DISTANCE` bits."""
        found = []
        for (first, width), (ends, items) in zip(BLOCKS, self.blocks, strict=True):
            value = int(fingerprint) >> first & (1 << width) - 1
            found.append(items[ends[value] : ends[value + 1]])
        items = np.unique(np.concatenate(found))
        items = items[self.sizes[items] == size]
        return items[np.bitwise_count(self.prints[items] ^ fingerprint) <= DISTANCE]


def _one_edit(item: np.ndarray, text: np.ndarray) -> bool:
    """Whether ``text`` starts with the item, but for one word that is put in, left out or replaced."""
    n = min(len(item), len(text))
    same = item[:n] == text[:n]
    first = n if same.all() else int(np.argmin(same))
    rest = item[first:]
    return any(np.array_equal(a, text[start : start + len(a)]) for a, start in ((rest, first + 1), (rest[1:], first), (rest[1:], first + 1)))


def _passages(texts: pa.Array, items: Items) -> Iterator[tuple[int, int, int, int, float]]:
    """Row, item, first word, differing bits and similarity of the best window for each item in each text."""
    words = Words(texts)
    hashes, starts = run_hashes(words, SHINGLE)
    if not len(hashes) or not len(items.known):
        return
    place = np.minimum(np.searchsorted(items.known, hashes), len(items.known) - 1)
    shared = items.known[place] == hashes
    rows = words.row[starts]
    for row in np.unique(rows[shared]).tolist():
        first, last = np.searchsorted(rows, [row, row + 1])
        here, hits = hashes[first:last], np.concatenate(([0], np.cumsum(shared[first:last])))
        text = words.hash[words.first[row] : words.first[row] + words.counts[row]]
        best: dict[int, tuple[float, int, int]] = {}
        sums = None
        for size in np.unique(items.sizes).tolist():
            window = min(size, len(here))  # a shorter document is compared as a whole
            editable = size + SHINGLE - 1 >= EDITED_WORDS
            # At a similarity of s, two bags have s / (1 + s) of all their shingles in common; one edit changes at most five.
            least = SIMILARITY / (1 + SIMILARITY) * (size + window)
            if window < (size - 1 if editable else size) and window < SIMILARITY * size:
                break
            enough = np.flatnonzero(hits[window:] - hits[: len(hits) - window] >= (min(least, size - SHINGLE) if editable else least) - 1e-9)
            if not len(enough):
                continue
            sums = _sums(text) if sums is None else sums
            ends = np.minimum(enough + window + SHINGLE - 1, len(text))
            for start, fingerprint in zip(enough.tolist(), _prints(sums[ends] - sums[enough]), strict=True):
                candidates = items.within(fingerprint, size)
                bag = Counter(here[start : start + window].tolist()) if len(candidates) else None
                for item in candidates.tolist():
                    common = (bag & items.bags[item]).total()
                    similarity, word = common / (size + window - common), start
                    if similarity < SIMILARITY and editable:
                        for word in (start, start + 1):
                            if _one_edit(items.words[item], text[word:]):
                                similarity = 1 - 1 / len(items.words[item])
                                break
                    if similarity >= SIMILARITY and similarity > best.get(item, (0,))[0]:
                        best[item] = (similarity, word, int(np.bitwise_count(items.prints[item] ^ fingerprint)))
        for item, (similarity, word, bits) in best.items():
            yield row, item, word, bits, similarity


def _blocks(benchmark: DataFrame, item_column: str, text: str) -> Iterator[Items]:
    """The benchmark, at most about :data:`ITEMS_AT_ONCE` items at a time."""
    texts = benchmark.select(F.col(item_column).alias("item"), F.col(text).alias("text")).where("text is not null").distinct()
    parts = max(1, -(-texts.count() // ITEMS_AT_ONCE))
    for part in range(parts):
        rows = texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        yield Items([row["item"] for row in rows], [row["text"] for row in rows])


def passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", id_column: str = "doc_id", item_column: str = "item_id") -> DataFrame:
    """Where documents hold benchmark items: a row for each document and item.

    ``first_word`` is where the most similar window starts, counted from 0,
    ``differing_bits`` its fingerprint's distance and ``similarity`` the share
    of five-word shingles in common, at least 0.8; where an item of at least
    :data:`EDITED_WORDS` words has one edited word, it is the share of the others.
    An item of fewer than five words is found only where it is the whole document.  Null texts hold and
    match nothing.  A benchmark larger than :data:`ITEMS_AT_ONCE` is compared
    in parts, each with the whole corpus.
    """
    source = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    names = benchmark.select(F.col(item_column).alias("item"))
    result = schema_with(source.select("id").join(names.limit(0), how="cross"), "first_word int, differing_bits int, similarity double")
    found = None
    for items in _blocks(benchmark, item_column, text):
        shared = documents.sparkSession.sparkContext.broadcast(items)

        def each(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, last in slices(batch["text"]):
                    hits = list(_passages(batch["text"].slice(first, last - first), shared.value))
                    if hits:
                        row, item, word, bits, similarity = zip(*hits, strict=True)
                        ids = batch["id"].take(pa.array([first + x for x in row]))
                        named = pa.array([shared.value.ids[x] for x in item]).cast(item_type)
                        columns = [ids, named, pa.array(word, pa.int32()), pa.array(bits, pa.int32()), pa.array(similarity)]
                        yield pa.record_batch(columns, names=["id", "item", "first_word", "differing_bits", "similarity"])

        item_type = names.limit(0).toArrow().schema.field("item").type
        part = source.mapInArrow(each, result)
        found = part if found is None else found.union(part)
    return found.withColumnsRenamed({"id": id_column, "item": item_column})


def without_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", item_column: str = "item_id") -> DataFrame:
    """The documents that hold no benchmark item, with the columns they had."""
    for items in _blocks(benchmark, item_column, text):
        shared = documents.sparkSession.sparkContext.broadcast(items)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                free = np.ones(len(batch), bool)
                for first, last in slices(batch[text]):
                    for row, *_ in _passages(batch[text].slice(first, last - first), shared.value):
                        free[first + row] = False
                yield batch.filter(pa.array(free))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents
