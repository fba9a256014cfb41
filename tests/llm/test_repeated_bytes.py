"""Removal of repeated byte strings against a direct reading of all windows."""

import hashlib
import random
from collections import Counter

import numpy as np

from cinestat.llm.repeated_bytes import remove_later_passages, remove_repeated_bytes, suffix_ranks
from tests.llm.test_repeated_passages import WORD
from tests.llm.test_repeated_passages import made_up_rows as rows_of_words


def brute_force(rows, length):
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[s:s + length] for _, b in data for s in range(len(b) - length + 1))
    out = []
    for i, b in data:
        gone = np.zeros(len(b) + 1, bool)
        for s in range(len(b) - length + 1):
            if seen[b[s:s + length]] > 1:
                gone[s:s + length] = True
        spans = int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if len(b) else 0
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out.append((i, len(b), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def made_up_rows():
    """Texts made up for the test: shared strings, near copies, loops and odd rows."""
    rng = random.Random(5)
    some = lambda n: "".join(rng.choice("ab é\n") for _ in range(n))
    shared = [some(rng.randint(20, 200)) for _ in range(8)]
    rows = []
    for i in range(120):
        text = "".join(rng.choice(shared) if rng.random() < 0.5 else some(rng.randint(1, 80))
                       for _ in range(rng.randint(0, 6)))
        rows.append((i, text))
    long = some(600)
    rows += [(200 + k, long[:k * 9] + "XYZ"[k % 3] + long[k * 9:]) for k in range(40)]
    rows += [(300, None), (301, ""), (302, "z" * 900), (303, "ab" * 300), (304, rows[1][1]), (305, "q" * 39),
             (305, "q" * 39), (None, long)]
    return rows


def test_matches_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for length, trigger, part in ((40, 8, 2000), (40, 8, 3), (100, 16, 20)):
        found = sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
                        for r in remove_repeated_bytes(docs, length, trigger, part).collect()), key=str)
        assert found == brute_force(rows, length)


def test_suffix_ranks_follow_the_order_of_prefixes():
    data = np.frombuffer(b"banana bandana banana cabana" * 3, np.uint8)
    for length in (8, 13, 40):
        prefixes = [data[i:i + length].tobytes().ljust(length, b"\0") for i in range(len(data))]
        rank = suffix_ranks(data, length)
        assert [sorted(prefixes).index(p) + 1 for p in prefixes] == rank.tolist()


def without_later_passages(rows, length):
    """The expected texts, for rows with distinct ids."""
    order = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    words = {i: list(WORD.finditer(text or "")) for i, text in order}
    seen, out = {}, {}
    for i, text in order:
        w, gone = words[i], set()
        for s in range(len(w) - length + 1):
            if seen.setdefault(tuple(x[0] for x in w[s:s + length]), (i, s)) != (i, s):
                gone.update(range(s, s + length))
        left, at = [], 0
        for k, word in enumerate(w):
            if k in gone:
                if k - 1 not in gone:
                    left.append(text[at:word.start()])
                at = word.end()
        out[i] = text and "".join(left) + text[at:]
    return out


def test_later_passages_go_and_the_rest_stays_as_it_was(spark):
    rows = rows_of_words()
    docs = spark.createDataFrame([(i, "x", t, i) for i, t in rows], "doc_id long, spans string, text string, doc long").repartition(5)
    for length, trigger, part in ((20, 8, 2000), (6, 3, 2), (3, 3, 20)):
        found = remove_later_passages(docs, length, trigger, part)
        assert found.columns == docs.columns
        assert {r.doc_id: r.text for r in found.collect()} == without_later_passages(rows, length)
    assert remove_later_passages(docs.limit(0)).collect() == []


def test_full_copies_of_a_row_keep_their_passages(spark):
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text + " and")], "doc_id long, text string")
    assert sorted(r.text for r in remove_later_passages(docs).collect()) == [" and", text, text]


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).collect() == []
