"""Removal of repeated passages against a direct reading of all windows."""

import hashlib
import random
import re

from cinestat.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, length):
    """Expected (doc_id, n_words, n_removed, hash) for rows with distinct ids."""
    first = {}
    order = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    words = {i: WORD.findall(text or "") for i, text in order}
    for i, _ in order:
        for s in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][s:s + length]), (i, s))
    out = set()
    for i, w in words.items():
        gone = set()
        for s in range(len(w) - length + 1):
            if first[tuple(w[s:s + length])] != (i, s):
                gone.update(range(s, s + length))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out.add((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return out


def made_up_rows(seed=3):
    """Texts made up for the test: shared passages, copies, loops and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 4)))
    passages = [[word() for _ in range(rng.randint(5, 60))] for _ in range(6)]
    rows = []
    for i in range(150):
        parts = []
        for _ in range(rng.randint(0, 6)):
            parts += rng.choice(passages) if rng.random() < 0.5 else [word() for _ in range(rng.randint(1, 30))]
        rows.append((i, rng.choice([" ", "  ", "\n", " \t"]).join(parts)))
    rows += [(200, None), (201, ""), (202, " \n "), (203, "loop " * 500), (204, rows[3][1]), (205, rows[3][1]),
             (None, rows[5][1]), (206, "  no break   spaces " * 9), (207, "x" * 5000)]
    return rows


def test_matches_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, spans string").repartition(5)
    for length, anchor in ((20, 8), (6, 3), (3, 3)):
        found = {(r.doc_id, r.n_words, r.n_removed, r.kept_sha256)
                 for r in remove_repeated_passages(docs, length, anchor).collect()}
        assert found == brute_force(rows, length)


def test_full_copies_of_a_row_keep_each_other(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeated_passages(docs).collect()] == [0, 0]


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
