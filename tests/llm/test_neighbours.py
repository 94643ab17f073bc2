"""Nearest neighbours against a scan of all vectors."""

import numpy as np
import pytest

from sprintlens.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score double, mark string"


def brute_force(vectors, queries, k):
    """``{query: [(distance, id), ...]}`` over a ``{id: vector}`` table."""
    ids = np.array(sorted(vectors))
    table = np.array([vectors[i] for i in ids], "f8")
    found = {}
    for q in queries:
        distance = np.sqrt(((table - np.array(vectors[q], "f8")) ** 2).sum(axis=1))
        found[q] = [(distance[j], ids[j]) for j in np.lexsort((ids, distance)) if ids[j] != q][:k]
    return found


def search(spark, rows, **options):
    table = spark.createDataFrame([(*r, 0.0, "x") for r in rows], SCHEMA)
    found = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), **options).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(found[r.query_id])
    return found


def test_the_transform_keeps_lengths_and_angles():
    rows = np.random.default_rng(1).normal(size=(5, 16))
    assert np.allclose(neighbours.hadamard(rows) @ neighbours.hadamard(rows).T, rows @ rows.T)


def test_recall_on_unclustered_vectors(spark):
    draw = np.random.default_rng(2).normal(size=(3000, 64)).astype("f4")
    draw /= np.linalg.norm(draw, axis=1, keepdims=True)
    vectors = {k: v.tolist() for k, v in enumerate(draw)}
    found, true = search(spark, vectors.items()), brute_force(vectors, range(0, 3000, 20), 10)
    assert found.keys() == true.keys() and all(len(f) == 10 for f in found.values())
    hits = [len({i for _, i in found[q]} & {i for _, i in true[q]}) for q in true]
    assert np.mean(hits) >= 9
    for q, pairs in found.items():
        assert all(score == pytest.approx(np.linalg.norm(draw[i].astype("f8") - draw[q]), rel=1e-12) for score, i in pairs)


def test_copies_ties_and_vectors_that_cannot_be_compared(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 7)
    vectors = {k: [1.0, 0.0, 0.0] for k in range(400)}  # one vector stored many times
    vectors |= {400 + k: [float(k % 3), float(k % 5), -1.0] for k in range(30)}
    odd = [(500, None), (501, []), (502, [0.0, 0.0, 0.0]), (520, [1.0, None, 0.0]), (540, [float("nan"), 1.0, 0.0])]
    found = search(spark, [*vectors.items(), *odd, (0, vectors[0])], k=12, probes=8)
    true = brute_force(vectors, range(0, 430, 20), 12)
    assert found.keys() == true.keys()
    for q in true:
        assert [i for _, i in found[q]] == [i for _, i in true[q]]


def test_fewer_vectors_than_asked_for(spark):
    assert search(spark, [(0, [1.0, 2.0]), (3, [-1.0]), (4, [2.0, 2.0])]) == {0: [(1.0, 4), (pytest.approx(8**0.5), 3)]}
    assert search(spark, []) == {}
