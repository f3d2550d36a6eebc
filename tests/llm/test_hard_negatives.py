"""Hard negatives against comparing every pair, on vectors made up for the test."""

import numpy as np
import pytest

from careledger.llm import hard_negatives


def plain(rows, anchors, positives=5, negatives=5, percent=80):
    found = []
    for own, label, vector in rows:
        if own not in anchors:
            continue
        scored = sorted((-sum(int(a) * int(b) for a, b in zip(vector, v)), i, l) for i, l, v in rows if i != own and len(v) == len(vector))
        for score, near, _ in [x for x in scored if x[2] == label][:positives]:
            inside = [(s, i) for s, i, l in scored if l != label and percent * -score <= 100 * -s <= 100 * -score]
            found += [(own, near, rank, i, -score, -s) for rank, (s, i) in enumerate(inside[:negatives], 1)]
    return sorted(found)


@pytest.fixture()
def rows():
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 6)) * 400
    vectors = np.floor(centres[draw.integers(0, 12, 900)] + draw.normal(size=(900, 6)) * 90)
    vectors[100:160] = vectors[100]  # equal vectors, so many ties
    return [(k, int(draw.integers(0, 4)), vector.tolist()) for k, vector in enumerate(vectors)]


def test_equals_comparing_every_pair(spark, rows, monkeypatch):
    rows += [(900, 1, [3.0, 4.0]), (901, 2, [3.0, 3.0]), (902, 1, [3.0, 4.0]), (910, 3, [0.0] * 6)]
    unusable = [(920, None, [1.0] * 6), (930, 1, None), (940, 1, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (950, 1, [float("nan")] * 6), (None, 1, [900.0] * 6)]
    frame = spark.createDataFrame([(*x, "clash") for x in rows + unusable + rows[:50]], "vec_id long, label int, embedding array<double>, anchor string")
    expected = plain(rows, set(range(0, 920, 10)))
    assert expected
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 40)
    found = hard_negatives.mine(frame, frame.vec_id % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected
    assert hard_negatives.mine(frame.limit(0), frame.vec_id % 10 == 0).count() == 0


def test_tree_skips_nodes_outside_the_windows():
    draw = np.random.default_rng(4)
    vectors = np.floor((draw.normal(size=(12, 6)) * 400)[draw.integers(0, 12, 3600)] + draw.normal(size=(3600, 6)) * 20)
    tree = hard_negatives.CoverTree(np.arange(len(vectors)) + 1, np.zeros(len(vectors), np.int64), vectors)
    anchors = hard_negatives.Anchors(np.array([0]), np.array([1]), vectors[:1])
    compared = []

    class Watched(np.ndarray):
        def __getitem__(self, rows):
            part = np.asarray(super().__getitem__(rows))
            compared.append(len(part))
            return part

    tree.vectors = tree.vectors.view(Watched)
    scores = np.sort(vectors @ vectors[0]).astype(np.int64)
    _, _, found, _ = tree.search(anchors, False, scores[None, [-40]], scores[None, [-20]], 3)
    assert found.tolist() == scores[scores <= scores[-20]][:-4:-1].tolist()
    assert len(tree.first) > 16
    assert sum(compared) < len(vectors) / 4


def test_large_components_stay_exact(spark):
    big = 2.0**29
    rows = [(0, 1, [big, 1.0]), (1, 1, [big, 3.0]), (2, 2, [big, 2.0]), (3, 2, [big, 4.0])]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    assert sorted(map(tuple, hard_negatives.mine(frame, frame.vec_id == 0).collect())) == plain(rows, {0})
