"""Byte-level BPE against an independent encoder, and exact round trips."""

import os
import random
import time

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cinestat.llm.bpe import Encoder, Vocabulary, decode, encode, merge_pieces

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = Vocabulary.load(RANKS)
OTHER = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=VOCABULARY.ranks, special_tokens={})
ODD = ["", " ", "  \n\n x", "don't  we'll 'S 's", "a b \x1c c　　d", "<|endoftext|> 12½ ", "\r\n\t é€😀👍🏽",
       "ab" * 3000, "!?" * 700, "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "日本語のテキスト " * 40, "\x00\x7f\x85"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(max_size=60) | st.text(" \n'sltdm.ab1é", max_size=60), max_size=4))
def test_ids_match_on_any_text(texts):
    encoder = Encoder(VOCABULARY, memory=20)
    for _ in range(2):
        ids, ends = encoder.encode(texts)
        assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])] == [OTHER.encode_ordinary(t) for t in texts]


def test_small_passes_give_the_same_ids():
    pieces = [b"indivisibility", b"zzzzzzzzzzz", b"qwertyuiop" * 9]
    expected = [x.tolist() for x in merge_pieces(pieces, VOCABULARY)]
    assert [x.tolist() for x in merge_pieces(pieces, VOCABULARY, cells=1)] == expected
    assert expected[0] == [i for p in pieces for i in OTHER.encode_ordinary(p.decode())]


def test_one_very_long_word():
    rng = random.Random(4)
    word = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=160_000))
    started = time.process_time()
    ids, _ = merge_pieces([word.encode()], VOCABULARY)
    assert time.process_time() - started < 10  # 31 s with arrays of length one
    assert ids.tolist() == OTHER.encode_ordinary(word)


def test_many_pieces_side_by_side():
    rng = random.Random(5)
    words = list({"".join(rng.choices("abcdeinorst", k=rng.randint(9, 16))) for _ in range(400)})
    ids, ends = merge_pieces([w.encode() for w in words], VOCABULARY)
    assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])] == [OTHER.encode_ordinary(w) for w in words]


def test_a_vocabulary_needs_every_byte():
    with pytest.raises(ValueError):
        Vocabulary({b"a": 0})


def test_documents_round_trip(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(3, ODD[3], "x"), (None, "no id", None), (99, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    found = decode(encode(docs, RANKS), RANKS).collect()
    expected = sorted(((i, OTHER.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows), key=str)
    assert sorted(((r.doc_id, r.ids, bytes(r.decoded)) for r in found), key=str) == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode(encode(docs, RANKS), RANKS).collect() == []
    assert VOCABULARY.decode(np.empty(0, np.int64))[0].size == 0
