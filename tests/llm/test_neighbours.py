"""Neighbour search against brute force."""

import numpy as np

import pytest

from cinestat.llm.best import Best
from cinestat.llm.neighbours import Probes, nearest_neighbours
from tests.conftest import data_dir


def exact(rows, query, k):
    scores = sorted(((-float(np.dot(v, query[1])), i) for i, v in rows if i != query[0]))
    return scores[:k]


def test_recall_and_scores(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 48))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[:900] = vectors[0]  # a third of all rows are one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found = {}
    for r in nearest_neighbours(frame, frame.filter("vec_id % 60 = 0"), k=10, query_rows=20).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    hits = 0
    for i in range(0, 3000, 60):
        got = sorted(found[i])
        assert [r for r, _, _ in got] == list(range(1, 11))
        assert all(abs(s - vectors[i] @ vectors[j]) < 1e-12 for _, j, s in got)
        want = exact(rows, rows[i], 10)
        if i < 900:
            assert [j for _, j, _ in got] == [j for j in range(11) if j != i][:10]
            hits += 10
        else:
            hits += len({j for _, j, _ in got} & {j for _, j in want})
    assert hits >= 0.9 * 500


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]),
            (7, [None, 1.0]), (None, [1.0, 1.0]), (8, [1.0, 2.0, 3.0]), (9, [-1.0, 5.0]), (9, [-1.0, 5.0]), (10, [1.0, 0.0])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, size int")
    found = nearest_neighbours(frame, frame, k=2).collect()
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in found if r.query_id in (0, 8)} == {
        (0, 1, 1, 2.0), (0, 2, 10, 1.0)}
    assert nearest_neighbours(frame.limit(0), frame.limit(0)).collect() == []


def test_only_rows_of_probed_buckets_are_scored():
    vectors = np.random.default_rng(6).normal(size=(2000, 48))
    lengths = np.linalg.norm(vectors, axis=1)
    asked = Probes(np.arange(50), vectors[:50], tables=4, probes=2, longest=np.quantile(lengths, 0.99), seed=11)
    best = Best(50, 5)
    scored = asked.search(vectors, np.arange(2000), best)
    assert all(len(ids) == 5 for ids in best.ids) and 250 <= scored < 50 * 2000 / 4
    # the longest rows may be near to any query
    assert asked.candidates(vectors)[lengths > asked.longest * 1.001].all()


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_most_true_neighbours_are_found(spark, folder):
    frame = spark.read.parquet(f"{data_dir(folder)}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in frame.collect() if r.embedding and np.isfinite(np.array(r.embedding, float)).all()]
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    found = {}
    for r in nearest_neighbours(frame, frame.filter("vec_id % 20 = 0")).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert set(found) == {i for i in ids.tolist() if i % 20 == 0}
    hits = 0
    for i, v in zip(ids, vectors):
        if i % 20 == 0:
            order = np.argsort(-np.where(ids == i, -np.inf, vectors @ v))[:20]
            hits += len(found[i] & set(ids[order].tolist()))
    assert hits >= 0.95 * 20 * len(found)
