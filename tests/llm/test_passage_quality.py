"""Gradients against finite differences, and held-out accuracy on planted junk."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cinestat.llm.packed import texts_of
from cinestat.llm.passage_quality import N_MEASURES, AttentionModel, passages, quality_scores


def test_gradients():
    rng = np.random.default_rng(1)
    measures, cuts, labels = rng.normal(size=(9, N_MEASURES)), np.array([0, 1, 5, 9]), np.array([1, 0, 1])
    model = AttentionModel(4, 2)

    def loss():
        p = model.scores(measures, cuts)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in model.gradients(measures, cuts, labels).items():
        weight = model.weights[name]
        for at in list(np.ndindex(weight.shape))[:6]:
            old = weight[at]
            weight[at] = old + 1e-5
            up = loss()
            weight[at] = old - 1e-5
            down = loss()
            weight[at] = old
            assert gradient[at] == pytest.approx((up - down) / 2e-5, abs=1e-7)


def test_passages_do_not_depend_on_their_neighbours():
    texts = ["", "a b c a b c a b c", None, "One TWO 33 $ é " * 40, "x"]
    together, cuts = passages(texts_of(pa.array(texts)), 7)
    for i, text in enumerate(texts):
        alone, _ = passages(texts_of(pa.array([text], pa.string())), 7)
        assert np.allclose(together[cuts[i]:cuts[i + 1]], alone)


def test_held_out_documents(spark):
    """Junk is made up for the test: one passage of signs inside an ordinary text."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8)))
    rows = []
    for i in range(700):
        words = [word() for _ in range(rng.randint(30, 400))]
        if i % 4 == 0:
            at = rng.randrange(len(words))
            words[at:at] = [word() + "%%%" for _ in range(60)]
        rows.append((i, " ".join(words), 1.0))
    odd = [(None, None, None), (1000, "", None), (1000, "", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, label double").repartition(4)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(500)] + [(None, 1), (3, None)], "doc_id long, quality int")
    found = quality_scores(docs, labels).collect()
    assert len(found) == 703 and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.doc_id is not None and 500 <= r.doc_id < 700]
    assert sum((r.score >= 0.7) == (r.doc_id % 4 > 0) for r in held) >= 194
    assert {r.score for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert quality_scores(docs.limit(0), labels).collect() == []
