"""Clusters against a direct computation, and the curve and boxes behind them."""

import hashlib
import math

import numpy as np

from cinestat.llm.centroids import candidates, cluster_vectors
from cinestat.llm.vector_blocks import Frame, hilbert_blocks, hilbert_codes, whole_vectors
from tests.conftest import data_dir


def direct(rows, k, rounds, scale):
    """Plain Python over lists of whole numbers."""
    rows = [(i, [math.floor(scale * x) for x in v]) for i, v in rows]
    digest = lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest()
    centroids = [v for _, v in sorted(rows, key=lambda r: (digest(r[0]), r[1]))[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in rows:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(x) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centroids)]
    found = [(i, *nearest(v)) for i, v in rows]
    inertia = lambda n=None: sum(d for _, d, m in found if n in (None, m))
    return sorted((i, n, d, inertia(n), inertia(), hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
                  for i, d, n in found)


def test_curve_visits_each_cell_once_and_steps_to_neighbours():
    for dims, bits in ((2, 4), (3, 3), (7, 1), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims, indexing="ij"), -1).reshape(-1, dims)
        codes = hilbert_codes(cells, bits)
        assert sorted(codes) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(codes)], axis=0)).sum(1) == 1).all()


def test_boxes_leave_out_no_nearest_centroid():
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(50, 5)) * 10
    vectors = rng.normal(size=(200, 5)) + centroids[7]
    nearest = ((vectors[:, None] - centroids) ** 2).sum(2).argmin(1)
    left = candidates(vectors.min(0), vectors.max(0), centroids)
    assert set(nearest) <= set(left) and len(left) < 25


def test_small_clusters(spark):
    rng = np.random.default_rng(4)
    groups = rng.normal(size=(6, 4))
    rows = [(i, (groups[i % 6] + rng.normal(size=4) * 0.05).tolist()) for i in range(600)]
    rows += [(i, rows[0][1]) for i in range(600, 900)] + [rows[5]] * 3  # a third are one vector; a repeated row
    frame = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<double>, label int, code int")
    found = sorted(tuple(r) for r in cluster_vectors(frame.repartition(5), k=9, dims=4, block_rows=50).collect())
    assert found == direct(rows, 9, 5, 256)


def test_given_vectors(spark):
    frame = spark.read.parquet(f"{data_dir('odd')}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in frame.collect() if r.embedding and len(r.embedding) == 64 and all(
        x is not None and math.isfinite(x) for x in r.embedding)]
    assert sorted(tuple(r) for r in cluster_vectors(frame).collect()) == direct(rows, 40, 5, 256)


def test_odd_vectors_take_no_part(spark):
    nan = float("nan")
    rows = [(1, [1.0, 2.0]), (2, None), (3, []), (4, [nan, 1.0]), (5, [None, 1.0]), (None, [1.0, 1.0]), (6, [1.0]), (7, [-0.5, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = cluster_vectors(frame, dims=2)
    assert {r.vec_id for r in found.collect()} == {1, 7} and {r.distance for r in found.collect()} == {0}
    assert cluster_vectors(frame.filter("vec_id = 2"), dims=2).collect() == []


def test_blocks_hold_all_vectors_and_near_ones_together(spark):
    rng = np.random.default_rng(8)
    vectors = np.concatenate([rng.normal(size=(500, 3)) + 40 * i for i in range(4)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    whole = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3), 3, 10)
    blocks, frame = hilbert_blocks(whole, 3, block_rows=100)
    found = blocks.collect()
    assert isinstance(frame, Frame) and sorted(i for b in found for i in b.ids) == list(range(2000))
    assert all(len(b.ids) <= 100 for b in found)
    assert sum(len({i // 500 for i in b.ids}) == 1 for b in found) >= len(found) - 4
