"""Fingerprints, links and groups against direct computations."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from cinestat.llm.components import components
from cinestat.llm.simhash import close_pairs, fingerprint, keep_one_of_each, near_duplicates


def plain_fingerprint(text, size):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def reachable(values, near):
    """Smallest member that each value reaches over links."""
    root = {v: v for v in values}
    def find(v):
        while root[v] != v:
            v = root[v]
        return v
    for a in values:
        for b in values:
            if near(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {v: find(v) for v in values}


def test_fingerprint_matches_its_definition():
    for text in ("", " \n", "One", "a b c", "a b c d", "The cat É sat\ton THE  mat", "x y " * 50):
        for size in (1, 4):
            assert fingerprint(text.encode(), size) == plain_fingerprint(text, size)


def test_close_pairs_finds_every_pair(spark):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(60)} | {0, 1, (1 << 64) - 1}
    for value in list(values):
        for _ in range(6):
            near = value
            for _ in range(rng.randint(1, 6)):
                near ^= 1 << rng.randrange(64)
            values.add(near)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    frame = spark.createDataFrame([(signed(v),) for v in values], "fp long")
    for most in (0, 1, 3, 4, 7):
        expected = {tuple(sorted((signed(a), signed(b)))) for a in values for b in values
                    if a != b and (a ^ b).bit_count() <= most}
        assert {(r.a, r.b) for r in close_pairs(frame, most).collect()} == expected


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (-5, 200), (200, 129)]
    rng = random.Random(1)
    rng.shuffle(links)
    pairs = set(links) | {(b, a) for a, b in links}
    expected = reachable(sorted({x for p in links for x in p}), lambda a, b: (a, b) in pairs)
    found = components(spark.createDataFrame(links, "a long, b long"))
    assert {r.a: r.root for r in found.collect()} == expected


def made_up_docs(spark):
    """Documents made up for the test: copies, near copies and odd rows."""
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice("red green blue dark light old new sea".split()) + str(rng.randrange(40))
                              for _ in range(n))
    rows = [(i, text(200)) for i in range(30)]
    for i in range(40):
        words = rows[i % 5][1].split()
        words[rng.randrange(200)] = "changed"
        rows.append((100 + i, " ".join(words)))
    rows += [(300, None), (301, ""), (299, " "), (302, rows[7][1].upper()), (303, "one"), (303, "one"), (None, "two")]
    return rows, spark.createDataFrame(
        [(i, t, "x", k) for k, (i, t) in enumerate(rows)], "doc_id long, text string, doc string, fp int").repartition(4)


def test_groups_match_brute_force(spark):
    rows, docs = made_up_docs(spark)
    found = near_duplicates(docs)
    prints = {v for v in (plain_fingerprint(t, 4) for _, t in rows)}
    root = reachable(sorted(prints), lambda a, b: (a ^ b).bit_count() <= 4)
    least = {}
    for i, t in rows:
        key = root[plain_fingerprint(t, 4)]
        if i is not None:
            least[key] = min(i, least.get(key, i))
    expected = sorted(((i, f"{plain_fingerprint(t, 4):016x}", least.get(root[plain_fingerprint(t, 4)]))
                       for i, t in rows), key=str)
    assert sorted(((r.doc_id, r.fingerprint, r.component_id) for r in found.collect()), key=str) == expected
    kept = keep_one_of_each(docs, found)
    assert kept.columns == docs.columns
    ids = sorted((r.doc_id for r in kept.select("doc_id").collect()), key=str)
    assert ids == sorted([*least.values(), None], key=str)
    assert docs.filter(F.lit(False)).transform(lambda d: keep_one_of_each(d, near_duplicates(d))).count() == 0
