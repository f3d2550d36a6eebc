"""The highest-ranking documents for each of a set of texts, by words in common.

Documents are ranked by BM25 (``k1`` 0.8, ``b`` 0.9) in whole numbers, so that
scores are the same on every machine and ties are real ties.

Spark counts each document's search terms once.  Every task then indexes the
documents it reads, some millions of counts at a time: for each term a list of
documents by falling impact, and beside it a table that gives a document's
impact and its place in the list.  The Best Position Algorithm reads all lists
of an item side by side and looks every new document up in all the other
lists.  A lookup also tells where the document stands there, so a list's *best
position*, up to which every place has been seen, runs ahead of the last place
read.  A document not seen yet stands behind the best position of every list,
so its score is at most the sum of the impacts there.  Once that sum is
strictly below the k-th best score, reading stops.  The best of all tasks are
merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careledger.llm.columns import Words, slices, written

ITEMS_AT_ONCE = 20_000  # texts to search for in one pass over the documents
INDEXED_COUNTS = 2_000_000  # counts that a task indexes at a time
FIRST_DEPTH = 32  # places read of each list at first; doubled from then on

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
SEPARATORS = np.ones(256, bool)
SEPARATORS[128:] = False
SEPARATORS[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = False


def _terms(texts: pa.Array) -> tuple[Words, pa.Array]:
    """The terms of a run of texts: their places and their bytes."""
    words = Words(texts, SEPARATORS)
    ends = np.concatenate(([0], np.cumsum(words.end - words.start, dtype=np.int64)))
    inside = words.bytes[~SEPARATORS[words.bytes]]
    return words, pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words.start), [None, pa.py_buffer(ends), pa.py_buffer(inside)])


class Items:
    """Texts to search for: ``ids``, the ``vocabulary`` of all and each text's distinct terms in it."""

    def __init__(self, rows: list):
        self.ids = [row["item"] for row in rows]
        words, terms = _terms(pa.array([" ".join(row["texts"]) for row in rows], pa.string()))
        coded = terms.dictionary_encode()
        self.vocabulary = coded.dictionary
        codes = coded.indices.to_numpy()
        self.terms = [np.unique(codes[first : first + count]) for first, count in zip(words.first, words.counts, strict=True)]


def _blocks(items: DataFrame, item_column: str, text: str) -> Iterator[Items]:
    """The items, about :data:`ITEMS_AT_ONCE` at a time."""
    texts = items.select(F.col(item_column).alias("item"), F.col(text).alias("text")).where("item is not null and text is not null")
    texts = texts.groupBy("item").agg(F.sort_array(F.collect_set("text")).alias("texts"))
    parts = max(1, -(-texts.count() // ITEMS_AT_ONCE))
    for part in range(parts):
        yield Items(texts.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).collect())


def _count(vocabulary):
    """Each document's number of terms, and how often it holds those of the vocabulary."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch["text"]):
                words, terms = _terms(batch["text"].slice(first, last - first))
                codes = pc.index_in(terms, value_set=vocabulary.value)
                known = codes.is_valid().to_numpy(zero_copy_only=False)
                pairs = words.row[known] * len(vocabulary.value) + codes.drop_null().to_numpy().astype(np.int64)
                pairs, times = np.unique(pairs, return_counts=True)
                rows, found = np.divmod(pairs, max(1, len(vocabulary.value)))
                ends = pa.array(np.searchsorted(rows, np.arange(last - first + 1)).astype(np.int32))
                yield pa.record_batch({
                    "id": batch["id"].slice(first, last - first),
                    "n_terms": pa.array(words.counts.astype(np.int64)),
                    "terms": pa.ListArray.from_arrays(ends, pa.array(found.astype(np.int32))),
                    "times": pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32))),
                })

    return counts


class ImpactLists:
    """An index of some documents: each term's documents by falling impact, and their places by document."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, times: np.ndarray, weights: np.ndarray):
        self.ids = ids
        documents = np.repeat(np.arange(len(ids)), sizes)
        times = times.astype(np.int64)
        impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * lengths[documents]))
        filled = impacts > 0
        documents, terms, impacts = documents[filled], terms[filled].astype(np.int64), impacts[filled]
        order = np.argsort(terms, kind="stable")
        self.keys = terms[order] * len(ids) + documents[order]  # ascending by term, then document
        self.by_document = impacts[order]
        ranked = np.lexsort((documents, -impacts, terms))
        self.documents, self.impacts = documents[ranked], impacts[ranked]
        place = np.empty(len(ranked), np.int64)
        place[ranked] = np.arange(len(ranked))
        self.places = place[order]
        self.ends = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        self.unread = np.ones(len(ranked), bool)
        self.new = np.ones(len(ids), bool)

    def look_up(self, terms: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """The documents' scores, by direct access to every term's list; marks the places they hold."""
        wanted = terms[:, None] * len(self.ids) + documents
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        there = self.keys[at] == wanted
        self.unread[self.places[at[there]]] = False
        return np.where(there, self.by_document[at], 0).sum(axis=0)

    def best(self, terms: np.ndarray, k: int, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of the documents here and those given, highest score first, then smallest id."""
        terms = terms[self.ends[terms] < self.ends[terms + 1]].astype(np.int64)
        firsts, ends = self.ends[terms], self.ends[terms + 1]
        positions, depth, met = firsts.copy(), FIRST_DEPTH, []
        while True:
            open_lists = positions < ends
            most = self.impacts[positions[open_lists]].sum()
            if not open_lists.any() or len(scores) == k and most < scores[-1]:
                break
            read = np.unique(np.concatenate([self.documents[a : min(a + depth, b)] for a, b in zip(positions, ends, strict=True)]))
            read = read[self.new[read]]
            self.new[read] = False
            met.append(read)
            scores, ids = np.concatenate((scores, self.look_up(terms, read))), np.concatenate((ids, self.ids[read]))
            order = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[order], ids[order]
            for i in np.flatnonzero(open_lists):
                ahead = self.unread[positions[i] : ends[i]]
                step = int(ahead.argmax())
                positions[i] += step if ahead[step] else len(ahead)
            depth *= 2
        for a, b in zip(firsts, ends, strict=True):
            self.unread[a:b] = True
        for read in met:
            self.new[read] = True
        return scores, ids


def _indexes(batches: Iterator[pa.RecordBatch], weights: np.ndarray, documents: int, all_terms: int) -> Iterator[ImpactLists]:
    """Indexes of a task's documents, each of about :data:`INDEXED_COUNTS` counts."""
    waiting, size = [], 0

    def index() -> ImpactLists:
        table = pa.Table.from_batches(waiting).combine_chunks()
        sizes = pc.list_value_length(table["terms"]).to_numpy()
        lengths = 10 + 90 * table["n_terms"].to_numpy() * documents // all_terms
        return ImpactLists(table["id"].to_numpy(), lengths, sizes, pc.list_flatten(table["terms"]).to_numpy(), pc.list_flatten(table["times"]).to_numpy(), weights)

    for batch in batches:
        waiting.append(batch)
        size += len(pc.list_flatten(batch["terms"]))
        if size >= INDEXED_COUNTS:
            yield index()
            waiting, size = [], 0
    if waiting:
        yield index()


def _search(items, weights: np.ndarray, documents: int, all_terms: int, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = items.value
        nothing = np.zeros(0, np.int64)
        best = [(nothing, nothing)] * len(wanted.terms)
        for index in _indexes(batches, weights, documents, all_terms):
            best = [index.best(terms, k, *found) for terms, found in zip(wanted.terms, best, strict=True)]
        counts = [len(scores) for scores, _ in best]
        if sum(counts):
            yield pa.record_batch({
                "place": pa.array(np.repeat(np.arange(len(best), dtype=np.int32), counts)),
                "id": pa.array(np.concatenate([ids for _, ids in best])),
                "score": pa.array(np.concatenate([scores for scores, _ in best])),
            })

    return search


def search(documents: DataFrame, items: DataFrame, k: int = 10, text: str = "text", id_column: str = "doc_id", item_column: str = "item_id") -> DataFrame:
    """The ``k`` best documents for each item: item, ``rank`` (from 1), document and ``score``.

    Only documents that share a term of some weight with the item are ranked,
    so an item can have fewer than ``k``, or none.  Equal scores are ranked by
    the smaller document id, which must be an integer.  Null texts have no
    terms.  Rows without id take no part; documents that repeat an id are
    ranked one by one, while items that repeat an id are searched as one text.
    More than :data:`ITEMS_AT_ONCE` items are searched in parts, each with all
    documents.
    """
    spark = documents.sparkSession
    source = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    item_type = items.select(F.col(item_column).alias("item")).schema["item"].dataType.simpleString()
    result = None
    for block in _blocks(items, item_column, text):
        vocabulary = spark.sparkContext.broadcast(block.vocabulary)
        counted = written(source.mapInArrow(_count(vocabulary), "id long, n_terms long, terms array<int>, times array<int>").where("n_terms > 0"))
        size = counted.agg(F.count("*").alias("documents"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
        held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # at most one row for each term searched
        weights = np.zeros(len(block.vocabulary), np.int64)
        for row in held:
            weights[row["term"]] = math.floor(1000 * math.log((2 * size.documents + 2) / (2 * row["count"] + 1)))
        found = counted.mapInArrow(_search(spark.sparkContext.broadcast(block), weights, size.documents, size.terms, k), "place int, id long, score long")
        best = Window.partitionBy("place").orderBy(F.desc("score"), "id")
        found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(block.ids)), f"place int, item {item_type}")
        found = found.join(F.broadcast(names), "place").select("item", "rank", "id", "score")
        result = found if result is None else result.union(found)
    return result.withColumnsRenamed({"item": item_column, "id": id_column})
