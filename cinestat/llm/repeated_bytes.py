"""Remove long strings of bytes or words that occur more than once, by prefix-free parsing.

Documents are parsed into phrases at triggers that a rolling hash chooses
(:mod:`cinestat.llm.phrases`).  The dictionary holds each distinct phrase once
and the parse says where it occurs, so highly repetitive text is sorted once,
not once per copy.  A suffix array of the dictionary brings all windows into
lexicographic order; equal neighbours, or a phrase that the parse holds twice,
are repeated strings.  No phrase has a window in common with a phrase of
another trigger, so the dictionary is sorted in parts, one for a set of triggers.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql.types import StringType, StructField, StructType

from cinestat.llm.packed import runs, words_of
from cinestat.llm.phrases import (
    LATER,
    Cut,
    covered,
    occurrences,
    phrase_contents,
    phrases,
    repeated_phrases,
    repeated_windows,
    result_type,
    single_windows,
    with_row_key,
    with_spans,
)
from cinestat.session import stored

_SPAN_TYPE = "row_key long, start long, windows int"


def suffix_ranks(symbols: np.ndarray, length: int) -> np.ndarray:
    """Rank, from 1, of every suffix by its first ``length`` symbols; equal prefixes share it.

    Symbols are bytes (``length`` is 8 or more then) or 64-bit codes.  Prefix
    doubling: suffixes sorted by n symbols are sorted by 2n by comparing the
    ranks n symbols further on.  Suffixes that are alone already keep their place.
    """
    size = len(symbols)
    known = 8 // symbols.itemsize
    keys = symbols
    if known > 1:  # eight bytes fill one key
        padded = np.concatenate([symbols, np.zeros(8, np.uint8)])
        keys = np.zeros(size, np.uint64)
        for i in range(known):
            keys = (keys << np.uint64(8)) | padded[i:i + size]
    order = np.argsort(keys)
    rank = np.zeros(size + length, np.int64)  # nothing sorts before the end of the data

    def settle(order: np.ndarray, keys: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Give equal keys one rank; return the suffixes that still share theirs."""
        new = np.ones(len(order), bool)
        new[1:] = keys[1:] != keys[:-1]
        heads = np.flatnonzero(new)
        counts = np.diff(np.append(heads, len(order)))
        rank[order] = np.repeat(first[heads], counts)
        return order[np.repeat(counts > 1, counts)]

    tied = settle(order, keys[order], np.arange(1, size + 1))
    while known < length and len(tied):
        step = min(known, length - known)
        keys = (rank[tied].astype(np.uint64) << np.uint64(32)) | rank[tied + step].astype(np.uint64)
        order = np.argsort(keys)
        keys = keys[order]
        old = (keys >> np.uint64(32)).astype(np.int64)
        new = np.ones(len(old), bool)
        new[1:] = old[1:] != old[:-1]
        heads = np.flatnonzero(new)
        inside = np.arange(len(old)) - np.repeat(heads, np.diff(np.append(heads, len(old))))
        tied = settle(tied[order], keys, old + inside)
        known += step
    return rank[:size]


def _repeated_windows(part: pa.Table, cut: Cut, keep_first: bool) -> pa.Table:
    """Spans of phrases whose windows another phrase of this part of the dictionary has (earlier, if one is kept)."""
    windows = part.column("windows").to_numpy().astype(np.int64)
    texts = part.column("phrase").combine_chunks().cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    symbols = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    if cut.words:
        symbols, bounds = symbols.view(np.uint64), bounds // 8
    rank = suffix_ranks(symbols, cut.length)
    item = np.repeat(np.arange(len(windows)), windows)
    step = np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
    mine = rank[bounds[item] + step]
    if keep_first:
        doc, at = part.column("doc_id").to_numpy()[item], part.column("start").to_numpy()[item] + step
        order = np.lexsort((at, doc, mine))
        new = np.append(True, np.diff(mine[order]) > 0)
        first = order[np.flatnonzero(new)][np.cumsum(new) - 1]
        again = np.zeros(len(item), bool)
        again[order] = (doc[order] != doc[first]) | (at[order] != at[first])
    else:
        again = (np.bincount(mine, minlength=1) > 1)[mine] & part.column("single").to_numpy()[item]
    head = again.copy()
    head[1:] &= ~again[:-1] | (item[1:] != item[:-1])
    tail = again.copy()
    tail[:-1] &= ~again[1:] | (item[1:] != item[:-1])
    first, last = np.flatnonzero(head), np.flatnonzero(tail)
    return pa.table({
        "row_key": part.column("row_key").to_numpy()[item[first]],
        "start": part.column("start").to_numpy()[item[first]] + step[first],
        "windows": (last - first + 1).astype(np.int32),
    })


def repeated_spans(keyed: DataFrame, cut: Cut, part_phrases: int, keep_first: bool) -> DataFrame:
    """Spans (row_key, start, windows) of all windows found more than once, or of all but their first occurrence.

    ``part_phrases`` is about how many phrases of the dictionary one task sorts
    at once.  A trigger with over twice as many phrases is not sorted in one
    place: its windows are counted by hash across all tasks, to the same result.
    """
    again = "copies > 1 or more is not null"
    which = LATER if keep_first else (again,)
    parse = stored(repeated_phrases(phrases(keyed, cut)), "parse")
    distinct = parse.filter("shared and rank = 1").withColumn("single", ~F.expr(again))
    small = F.col("under_trigger") <= 2 * part_phrases
    parts = max(1, math.ceil(distinct.filter(small).count() / part_phrases))
    dictionary = phrase_contents(distinct.filter(small), keyed, cut)
    sorted_parts = dictionary.groupBy(F.pmod("trigger", F.lit(parts))).applyInArrow(
        lambda part: _repeated_windows(part, cut, keep_first), _SPAN_TYPE)
    crowded = repeated_windows(single_windows(distinct.filter(~small), keyed, cut))
    return occurrences(parse, *which).unionByName(sorted_parts).unionByName(occurrences(crowded, *which))


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 400, trigger_bytes: int = 32,
                          part_phrases: int = 2000) -> DataFrame:
    """Remove every byte that lies in a string of ``min_bytes`` bytes found more than once.

    All occurrences go, the first one too; they may overlap or lie in one
    document, and never span two documents.  Strings are judged on the input.
    For ``part_phrases`` see :func:`repeated_spans`.

    Returns one row per document: ``doc_id``, ``text`` (what is left; half a
    character at a cut is left out), ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept_sha256`` (of the exact bytes left).  A
    null text counts as empty.  Repeated rows are copies like any other, so
    all of them lose their long strings.  ``doc`` holds the other columns of the row.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be 8 or more")
    cut = Cut(words=False, length=min_bytes, gram=trigger_bytes)
    keyed = with_row_key(docs)
    spans = repeated_spans(keyed, cut, part_phrases, keep_first=False)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in runs(batch, "text"):
                gone = covered(part.column("spans"), texts.bounds, min_bytes)
                head = np.append(gone, False)
                head[1:-1] &= ~gone[:-1]
                cuts = texts.bounds[:-1][np.diff(texts.bounds) > 0]
                head[cuts] = gone[cuts]
                removed, heads = np.append(0, np.cumsum(gone)), np.append(0, np.cumsum(head))
                kept = texts.data[~gone].tobytes()
                ends = texts.bounds - removed[texts.bounds]
                left = [kept[a:b] for a, b in zip(ends[:-1], ends[1:])]
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array([x.decode("utf-8", "ignore") for x in left]),
                     pa.array(np.diff(texts.bounds)), pa.array(np.diff(removed[texts.bounds])),
                     pa.array(np.diff(heads[texts.bounds])),
                     pa.array([hashlib.sha256(x).hexdigest() for x in left]), part.column("doc")],
                    names=["doc_id", "text", "n_bytes", "n_removed", "n_spans", "kept_sha256", "doc"])

    return with_spans(keyed, spans).mapInArrow(
        apply, result_type(keyed, "n_bytes n_removed n_spans"))


def remove_later_passages(docs: DataFrame, min_words: int = 50, trigger_words: int = 8,
                          part_phrases: int = 2000) -> DataFrame:
    """Cut passages of ``min_words`` words or more out of all texts but the first that has them.

    A word goes if it lies in a window of ``min_words`` consecutive words whose
    sequence also starts earlier: in a document with a smaller id, or further
    up in the same one.  Words are runs of bytes without ASCII white space.
    White space goes with the words on both its sides; all other text stays
    byte for byte, line breaks included.

    Returns the columns of ``docs``, one row per document.  A null text stays
    null, an empty one empty.  A null id counts as larger than any other.
    Rows that share an id are compared like places of one document; full
    copies of a row keep each other.
    """
    cut = Cut(words=True, length=min_words, gram=trigger_words)
    keyed = with_row_key(docs)
    spans = repeated_spans(keyed, cut, part_phrases, keep_first=True)
    left = StructType([StructField("text", StringType()), keyed.schema["doc"]])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in runs(batch, "text"):
                words = words_of(texts)
                gone = covered(part.column("spans"), words.bounds, min_words)
                kept = part.column("text").to_pylist()
                for i in np.flatnonzero(np.add.reduceat(np.append(gone, False), words.bounds[:-1]) * np.diff(words.bounds)):
                    of = slice(words.bounds[i], words.bounds[i + 1])
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[of], [False]]).astype(np.int8)))
                    starts = np.append(texts.bounds[i], words.ends[of][edges[1::2] - 1])
                    ends = np.append(words.starts[of][edges[::2]], texts.bounds[i + 1])
                    kept[i] = b"".join(texts.data[a:b].tobytes() for a, b in zip(starts, ends)).decode()
                yield pa.record_batch([pa.array(kept, pa.string()), part.column("doc")], names=["text", "doc"])

    found = with_spans(keyed, spans).mapInArrow(apply, left)
    return found.select(*[F.col("text").cast(docs.schema[c].dataType).alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])
