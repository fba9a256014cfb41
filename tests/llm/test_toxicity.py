"""Toxicity models against a direct Kneser-Ney, and held-out accuracy."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cinestat.llm.packed import texts_of
from cinestat.llm.toxicity import ClassModels, _grams, _lower_words, toxicity_scores


def direct_ratio(word, counts, order, discount=0.75):
    """Log-likelihood ratio of one word from plain dictionaries."""
    def probability(own, gram, level):
        if level == 0:
            return 1 / 256
        context = {g: n for g, n in own[level].items() if g[:-1] == gram[:-1]}
        total = sum(context.values())
        below = probability(shared, gram[1:], level - 1)
        if not total:
            return below
        kinds = sum(n > 0 for n in context.values())
        return max(own[level].get(gram, 0) - discount, 0) / total + discount * kinds / total * below

    shared = {}
    longest = set(counts[0]) | set(counts[1])
    for level in range(order - 1, 0, -1):
        shared[level] = Counter(g[1:] for g in longest)
        longest = set(shared[level])
    padded = bytes(order - 1) + word + b"\0"
    grams = [padded[i:i + order] for i in range(len(word) + 1)]
    return sum(np.log(probability({order: counts[1]}, g, order)) - np.log(probability({order: counts[0]}, g, order))
               for g in grams)


def test_ratios_match_a_direct_computation():
    train = [(0, "the cat sat on the mat"), (1, "bad cat bad dog"), (0, "a dog and a cat, a log")]
    order, counts, packed = 3, [Counter(), Counter()], [Counter(), Counter()]
    for kind, text in train:
        for word in text.replace(",", "").encode().split():
            padded = bytes(order - 1) + word + b"\0"
            counts[kind].update(padded[i:i + order] for i in range(len(word) + 1))
        texts, words, _ = _lower_words(texts_of(pa.array([text])))
        packed[kind].update(_grams(texts, words.starts, words.ends, order)[0].tolist())
    keys = sorted(set(packed[0]) | set(packed[1]))
    model = ClassModels(np.array(keys), *(np.array([c[k] for k in keys]) for c in packed[::-1]), order)
    texts, words, codes = _lower_words(texts_of(pa.array(["Bad cats sat, zebra", "dog"])))
    expected = [direct_ratio(w, counts, order) for w in (b"bad", b"cats", b"sat", b"zebra", b"dog")]
    assert model.word_ratios(texts, words, codes) == pytest.approx(expected, abs=1e-5)


def test_held_out_documents(spark):
    """Rude words are made up for the test, with endings that training has not seen."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "ten", "ar"]) for _ in range(rng.randint(1, 4)))
    rows = []
    for i in range(600):
        words = [word() for _ in range(rng.randint(20, 200))]
        if i % 6 == 0:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(["zurg", "bleck"]) + word()
        rows.append((i, " ".join(words), "s"))
    odd = [(None, None, None), (1000, "", None), (1000, "", None), (1001, "?!", "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score string").repartition(4)
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    found = toxicity_scores(docs, labels).collect()
    assert len(found) == 604 and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.doc_id is not None and 400 <= r.doc_id < 600]
    assert sum((r.score >= 0.7) == (r.doc_id % 6 == 0) for r in held) >= 195
    assert {r.score for r in toxicity_scores(docs, labels.filter("toxic = 0")).collect()} == {0.0}
    assert toxicity_scores(docs.limit(0), labels).collect() == []
