"""Vectors found through the cluster tree, against a comparison with all of them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlake.llm import vector_search
from adlake.llm.vector_search import nearest_vectors

VECTORS = "vec_id long, embedding array<float>, rank int, leaf string"


def search(spark, vectors, k, every=5, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 0, "own") for i, v in zip(ids, vectors)]
    found = nearest_vectors(spark.createDataFrame(rows, VECTORS).repartition(3), F.col("vec_id") % every == 0, k, "vec_id", "embedding").collect()
    return {query: [(r.id, r.score) for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] for query in {r.query_id for r in found}}


def by_hand(vectors, k, every=5):
    whole = np.array(vectors, dtype=np.float32).astype(np.float64)
    scores = {q: (whole * whole[q]).sum(axis=1) for q in range(0, len(whole), every)}
    return {q: [(i, s[i]) for i in sorted((i for i in range(len(s)) if i != q), key=lambda i: (-s[i], i))[:k]] for q, s in scores.items()}


@pytest.mark.parametrize("same_length", [True, False])
def test_recall_against_all_vectors(spark, monkeypatch, same_length):
    monkeypatch.setattr(vector_search, "PART_ROWS", 300)
    monkeypatch.setattr(vector_search, "PART_QUERIES", 50)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 20)
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(30, 16))[draw.integers(0, 30, 3000)] + draw.normal(size=(3000, 16))
    vectors *= 1 / np.linalg.norm(vectors, axis=1)[:, None] if same_length else draw.uniform(0.1, 3, 3000)[:, None]
    got, want = search(spark, vectors, 10), by_hand(vectors, 10)
    assert got.keys() == want.keys() and all(len(rows) == 10 for rows in got.values())
    recall = np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 10 for q in want])
    assert recall >= 0.9
    for q, rows in got.items():
        score = dict(by_hand_scores(vectors, q))
        assert all(abs(s - score[i]) < 1e-12 for i, s in rows)
        assert rows == sorted(rows, key=lambda row: (-row[1], row[0]))


def by_hand_scores(vectors, q):
    whole = np.array(vectors, dtype=np.float32).astype(np.float64)
    return enumerate(whole @ whole[q])


def test_copies_ties_and_odd_rows(spark):
    """Made-up vectors: many copies of one, repeated rows, and rows that take no part."""
    draw = np.random.default_rng(2)
    sound = [[1.0, 0.0]] * 60 + [[0.5, 0.5]] * 3 + draw.normal(size=(20, 2)).tolist()
    odd = [None, [0.0, 0.0], [float("nan"), 1.0], [float("inf"), 1.0], [None, 1.0], [1.0], []]
    got, want = search(spark, sound + odd, 7), by_hand(sound, 7)
    assert {q: [i for i, _ in rows] for q, rows in got.items()} == {q: [i for i, _ in rows] for q, rows in want.items()}
    ids = [0, 0, 1, 2, 2, None]
    repeated = search(spark, [[1, 0], [1, 0], [0, 1], [1, 1], [1, 1], [9, 9]], 5, ids=ids)
    assert repeated == {0: [(2, 1.0), (1, 0.0)]}


def test_too_few_rows(spark):
    assert search(spark, [], 5) == {}
    assert search(spark, [[1.0]], 5) == {}
    assert search(spark, [None, [0.0]], 5) == {}
