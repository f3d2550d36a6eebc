"""Ranked search against a plain version that scores every document, on rows made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from careledger.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {k: k + 32 for k in range(ord("A"), ord("Z") + 1)}


def plain(documents, items, k):
    """Every document's score for every item, from the definition."""
    terms = [(doc_id, Counter(TERM.findall((text or "").translate(UPPER)))) for doc_id, text in documents]
    terms = [x for x in terms if x[1]]
    n, total = len(terms), sum(x.total() for _, x in terms)
    held = Counter(t for _, x in terms for t in x)
    found = []
    for item, text in items:
        scored = []
        for doc_id, counts in terms:
            m = 10 + 90 * counts.total() * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in set(TERM.findall((text or "").translate(UPPER)))
                if t in counts
            )
            if score > 0:
                scored.append((-score, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return found


@pytest.fixture()
def corpus():
    draw = random.Random(5)
    words = [f"w{k}" for k in range(300)] + ["Ünï", "Ü", "ÉTÉ", "x-y", "你好"]
    weights = [1 / (k + 1) for k in range(len(words))]
    documents = [(k, " ".join(draw.choices(words, weights, k=draw.choice([1, 5, 40, 200])))) for k in range(700)]
    documents += [(k, documents[3][1]) for k in range(700, 760)]  # more copies than are asked for
    documents += [(760, None), (761, ""), (762, "..."), (763, "W1 " * 5000)]
    items = [(k, " ".join(draw.choices(words, weights, k=draw.choice([1, 8, 30])))) for k in range(40)]
    return documents, items + [(40, documents[3][1]), (41, "absent"), (42, None), (43, "")]


def test_equals_scoring_every_document(spark, corpus, monkeypatch):
    documents, items = corpus
    frame = spark.createDataFrame([(*x, "clash") for x in documents], "doc_id long, text string, id string").repartition(3)
    wanted = spark.createDataFrame([(*x, 1) for x in items], "item_id long, text string, rank int")
    found = ranked_search.search(frame, wanted, 10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(plain(documents, items, 10))
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", 15)
    assert sorted(map(tuple, ranked_search.search(frame, wanted, 3).collect())) == sorted(plain(documents, items, 3))


def test_reading_stops_before_the_lists_end():
    sizes = np.ones(20_000, np.int64)
    index = ranked_search.ImpactLists(np.arange(20_000), np.full(20_000, 100_000), sizes, np.zeros(20_000, np.int64), np.arange(20_000) + 1, np.array([5]))
    looked_up = []
    plain_look_up = index.look_up
    index.look_up = lambda terms, documents: looked_up.append(len(documents)) or plain_look_up(terms, documents)
    scores, ids = index.best(np.array([0]), 5, np.zeros(0, np.int64), np.zeros(0, np.int64))
    assert ids.tolist() == [19_999, 19_998, 19_997, 19_996, 19_995]
    assert sum(looked_up) < 1000


def test_repeated_rows_and_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, "c"), (3, "c d")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "a"), (7, "a"), (7, "d"), (None, "a")], "item_id long, text string")
    found = ranked_search.search(documents, items).orderBy("rank").collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in found] == [(7, 1, 3), (7, 2, 1), (7, 3, 1)]
    assert ranked_search.search(documents.limit(0), items).count() == 0
    assert ranked_search.search(documents, items.limit(0)).count() == 0
