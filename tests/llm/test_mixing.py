"""Targets, seats and takes of a mix against direct computations."""

import random

from pyspark.sql import functions as F

from cinestat.llm.mixing import apportion, mix_sources, source_targets, take_words


def plain_targets(sizes, weights, share, repeats):
    """Share out again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, free, out = share * sum(sizes.values()), set(names), {}
    while free:
        total = sum(weight[s] for s in free)
        full = {s for s in free if left * weight[s] / total > repeats * sizes[s]}
        if not full:
            out |= {s: left * weight[s] / total for s in free}
            break
        out |= {s: float(repeats * sizes[s]) for s in full}
        left -= sum(repeats * sizes[s] for s in full)
        free -= full
    return out


def test_targets_match_sharing_by_rounds(spark):
    rng = random.Random(1)
    for _ in range(4):
        sizes = {rng.choice("abcé") + str(i): rng.choice([0, 5, 100, 5000]) for i in range(9)} | {None: 40}
        frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {r.source: r.target for r in source_targets(frame, (3, 1, 2), 1.5, 2).collect()}
        want = plain_targets(sizes, (3, 1, 2), 1.5, 2)
        assert found.keys() == want.keys() and all(abs(found[s] - want[s]) < 1e-6 for s in want)


def test_seats_go_to_the_highest_quotients(spark):
    rng = random.Random(2)
    rows, want = [], {}
    for shard in range(12):
        votes = {f"s{i}": float(rng.choice([0, 1, 3, 50, 700, rng.randint(1, 9999)])) for i in range(rng.randint(1, 9))}
        seats = rng.choice([0, 1, 7, 100, 333]) if sum(votes.values()) else 0
        won = dict.fromkeys(votes, 0)
        for _ in range(seats):
            best = min(votes, key=lambda s: (-votes[s] / (2 * won[s] + 1), s))
            won[best] += 1
        rows += [(shard, s, v, seats) for s, v in votes.items()]
        want |= {(shard, s): n for s, n in won.items()}
    found = apportion(spark.createDataFrame(rows, "shard int, source string, votes double, seats long"))
    assert {(r.shard, r.source): r.quota for r in found.collect()} == want


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.randint(0, 300)), "hot" if i % 3 else f"s{i % 7}", 1) for i in range(1500)]
    rows += [(2000, None, "hot", 1), (2001, "a b", None, 1), (2001, "a b", None, 1), (None, "x y z", "s1", 1), (2002, "", "none", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken int").repartition(5)
    mix = mix_sources(docs, shard_docs=300)
    found = mix.collect()
    assert len(found) == len(rows) and all(0 <= r.taken <= 2 * r["size"] for r in found)
    sizes, taken = {}, {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
    target = plain_targets(sizes, (3, 1, 2), 1.5, 2)
    for r in found:
        assert r.source_size == sizes[r.source] and abs(r.target - target[r.source]) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 16 * 6 for s in sizes)
    texts = take_words(docs, mix)
    assert texts.columns == docs.columns
    words = {r.source: r.n for r in texts.groupBy("source").agg(
        F.sum(F.size(F.split("text", r"\s+"))).alias("n")).collect()}
    assert words == {s: n for s, n in taken.items() if n}
    assert sorted(map(str, mix_sources(docs, shard_docs=300).collect())) == sorted(map(str, found))
    empty = docs.limit(0)
    assert take_words(empty, mix_sources(empty)).count() == 0


def test_rare_source_meets_its_target_over_many_shards(spark):
    rows = [(i, "w " * 40, "common") for i in range(3000)]
    rows += [(5000 + i, "x y z", "short") for i in range(60)] + [(6000 + i, "v " * 11, "small") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    found = mix_sources(docs, shard_docs=50)
    sums = found.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert len(sums) == 3 and all(abs(r.taken - r.target) <= 16 for r in sums)
    assert found.filter("taken < 0 or taken > 2 * size").count() == 0
