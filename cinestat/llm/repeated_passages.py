"""Remove passages of words that an earlier document, or an earlier place, already has.

Documents are joined on winnowed anchors (short runs of words chosen by their
hash).  The stretches of text around an anchor are compared as a whole; where
they differ, every window in them is compared by its hash.  What repeats goes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cinestat.llm.packed import runs, words_of
from cinestat.llm.phrases import (
    LATER,
    Cut,
    covered,
    occurrences,
    phrases,
    repeated_phrases,
    repeated_windows,
    result_type,
    single_windows,
    with_row_key,
    with_spans,
)
from cinestat.session import stored


def remove_repeated_passages(docs: DataFrame, min_words: int = 20, anchor_words: int = 8) -> DataFrame:
    """Keep the first occurrence of every passage of ``min_words`` words or more.

    A word goes if it lies in a window of ``min_words`` consecutive words
    whose sequence also starts earlier: in a document with a smaller id, or
    further up in the same document.  Words are runs of bytes without ASCII
    white space.  Windows are judged on the input.

    Returns one row per document: ``doc_id``, ``text`` (the kept words joined
    by one space), ``n_words``, ``n_removed`` and ``kept_sha256``.  A null or
    empty text has no words.  A null id counts as larger than any other.
    Rows that share an id are compared like places of one document; full
    copies of a row keep each other.  ``doc`` holds the other columns of the row.
    """
    cut = Cut(words=True, length=min_words, gram=anchor_words)
    keyed = with_row_key(docs)
    found = stored(repeated_phrases(phrases(keyed, cut)), "anchors")
    # equal stretches around an anchor repeat as a whole; where they differ, compare window by window
    edges = single_windows(found.filter("shared and rank = 1"), keyed, cut)
    spans = occurrences(found, *LATER).unionByName(occurrences(repeated_windows(edges), *LATER))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in runs(batch, "text"):
                words = words_of(texts)
                gone = covered(part.column("spans"), words.bounds, min_words)
                kept = [b" ".join(
                    texts.data[a:b].tobytes() for a, b in zip(words.starts[i:j][~gone[i:j]], words.ends[i:j][~gone[i:j]]))
                    if gone[i:j].any() else b" ".join(texts.text(k).split())
                    for k, (i, j) in enumerate(zip(words.bounds[:-1], words.bounds[1:]))]
                before = np.append(0, np.cumsum(gone))
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array([x.decode() for x in kept]), pa.array(np.diff(words.bounds)),
                     pa.array(np.diff(before[words.bounds])),
                     pa.array([hashlib.sha256(x).hexdigest() for x in kept]), part.column("doc")],
                    names=["doc_id", "text", "n_words", "n_removed", "kept_sha256", "doc"])

    return with_spans(keyed, spans).mapInArrow(
        apply, result_type(keyed, "n_words n_removed"))
