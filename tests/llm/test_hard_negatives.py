"""Hard negatives against a direct search, and the bounds along anchor trees."""

import math

import numpy as np

from cinestat.llm.hard_negatives import AnchorTree, hard_negatives
from tests.conftest import data_dir


def direct(rows, anchors, positives=5, negatives=3, scale=256):
    """Plain Python over all pairs."""
    rows = {(i, tuple(math.floor(scale * x) for x in v), label) for i, v, label in rows}
    out = []
    for i, a, label in sorted(r for r in rows if r[0] in anchors):
        score = lambda v: sum(x * y for x, y in zip(a, v))
        ranked = sorted((-score(v), j, other) for j, v, other in rows)
        for s, p, _ in [r for r in ranked if r[2] == label and r[1] != i][:positives]:
            near = [r for r in ranked if r[2] != label and 50 * -s <= 100 * -r[0] <= 95 * -s][:negatives]
            out += [(i, p, n + 1, j, -s, -t) for n, (t, j, _) in enumerate(near)]
    return sorted(out)


def test_children_score_only_rows_within_their_bounds():
    rng = np.random.default_rng(2)
    vectors = np.floor(256 * np.concatenate([rng.normal(size=(40, 8)) * 0.02 + c for c in rng.normal(size=(5, 8))]))
    rows = np.floor(256 * rng.normal(size=(500, 8)))
    tree = AnchorTree(np.arange(200), np.zeros(200), vectors)
    assert sorted(tree.order) == list(range(200)) and 1 <= (tree.parent < 0).sum() <= 5
    exact, found = vectors @ rows.T, {}

    def wanted(a, low, high):
        assert (low <= exact[a]).all() and (exact[a] <= high).all()
        return high >= 150000

    scored = tree.visit(rows, wanted, lambda a, at, scores: found.setdefault(a, dict(zip(at, scores))))
    assert scored < 0.5 * exact.size
    for a in range(200):
        assert {j: s for j, s in found.get(a, {}).items() if s >= 150000} == {
            j: exact[a, j] for j in np.flatnonzero(exact[a] >= 150000)}


def test_near_copies_and_a_vector_held_by_a_third_of_all_rows(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 6))
    rows = [(i, (centres[i % 30] + rng.normal(size=6) * 0.1).tolist(), int(rng.integers(3))) for i in range(600)]
    rows += [(i, rows[0][1], i % 4) for i in range(600, 900)]
    frame = spark.createDataFrame([(*r, 0) for r in [*rows, rows[7], rows[50]]],
                                  "vec_id long, embedding array<double>, label int, slot int").repartition(5)
    found = hard_negatives(frame, frame.filter("vec_id % 50 = 0"), dims=6, tree_rows=5, at_once=2)
    assert sorted(tuple(r) for r in found.collect()) == direct(rows, range(0, 900, 50))


def test_given_vectors(spark):
    frame = spark.read.parquet(f"{data_dir('odd')}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding, r.label) for r in frame.collect() if r.embedding and r.label is not None and all(
        x is not None and math.isfinite(x) for x in r.embedding)]
    found = hard_negatives(frame, frame.filter("vec_id % 50 = 0"))
    assert sorted(tuple(r) for r in found.collect()) == direct(rows, range(0, 500, 50))


def test_odd_rows_take_no_part(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.1], 1), (2, [0.7, 0.0], 2), (3, [0.8, nan], 2), (4, None, 2), (5, [0.8, 0.0], None),
            (6, [0.8], 2), (None, [0.8, 0.0], 2), (7, [-1.0, 0.0], 3), (8, [-1.0, 0.0], 3)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = hard_negatives(frame, frame.filter("vec_id in (0, 3, 5)"), dims=2, scale=100)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 10000, 7000)]
    assert hard_negatives(frame.limit(0), frame.limit(0), dims=2).collect() == []
