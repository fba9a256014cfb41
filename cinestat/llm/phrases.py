"""Cut documents into phrases such that every window lies in exactly one.

A window is ``length`` consecutive items (bytes or words) of one document.
Each window picks the smallest-hashed short gram inside it as its trigger, so
equal windows pick equal triggers at equal offsets.  Consecutive windows with
the same trigger form a phrase: the stretch of text that they cover.  Hence

* two equal phrases contain the same windows, all of them repeated, and
* equal windows of different phrases can only meet under one trigger.

Only phrases have to be compared between documents, not windows; there is
about one for every ``(length - gram) / 2`` items.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cinestat.llm.packed import (
    Stretches,
    Texts,
    byte_codes,
    runs,
    smallest_in_window,
    word_codes,
    words_of,
)

_PHRASE_TYPE = ("doc_id long, row_key long, trigger long, content long, start long, windows int, "
                "more array<struct<doc_id:long,row_key:long,start:long>>")
_MORE = pa.list_(pa.struct([("doc_id", pa.int64()), ("row_key", pa.int64()), ("start", pa.int64())]))


@dataclass(frozen=True)
class Cut:
    """How to cut: the unit of a window, its length, and the length of a trigger."""

    words: bool
    length: int
    gram: int

    def __post_init__(self) -> None:
        if not 1 <= self.gram <= self.length:
            raise ValueError("a trigger must fit into a window")

    def items(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all items, and where each text's items begin and end."""
        if not self.words:
            return byte_codes(texts), texts.bounds
        words = words_of(texts)
        return word_codes(texts, words), words.bounds

    def symbols(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """What tells items apart when they are sorted, in as few bytes as possible; and their bounds."""
        return self.items(texts) if self.words else (texts.data, texts.bounds)


def row_key(doc_id: Column, text: Column) -> Column:
    """Identifies a row even where ids repeat; only full copies of a row share it."""
    return F.xxhash64(doc_id, text)


def with_row_key(docs: DataFrame) -> DataFrame:
    """The columns that the comparison of texts needs, and all columns of a row as ``doc``.

    Spark drops ``doc`` from every step that does not ask for it.
    """
    text = docs["text"].cast("string")
    doc_id = docs["doc_id"].cast("long")
    return docs.select(doc_id.alias("doc_id"), row_key(doc_id, text).alias("row_key"), text.alias("text"),
                       F.struct(*[docs[f"`{c}`"] for c in docs.columns if c != "text"]).alias("doc"))


def _rows(part: pa.RecordBatch, owner: np.ndarray, trigger: np.ndarray, content: np.ndarray,
          start: np.ndarray, windows: np.ndarray) -> pa.RecordBatch:
    """Phrases of one run of documents; copies inside the run join their first occurrence."""
    doc_id = part.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()[owner]
    key = part.column("row_key").to_numpy()[owner]
    order = np.lexsort((start, doc_id, content, trigger))
    trigger, content, doc_id, key, start, windows = (
        x[order] for x in (trigger, content, doc_id, key, start, windows))
    head = np.ones(len(order), bool)
    head[1:] = (trigger[1:] != trigger[:-1]) | (content[1:] != content[:-1])
    extra = np.diff(np.append(np.flatnonzero(head), len(head))) - 1
    ends = np.append(0, np.cumsum(extra)).astype(np.int32)
    rest = pa.StructArray.from_arrays([pa.array(x[~head]) for x in (doc_id, key, start)],
                                      ["doc_id", "row_key", "start"])
    more = pa.ListArray.from_arrays(pa.array(ends, mask=np.append(extra == 0, False)), rest, type=_MORE)
    return pa.record_batch(
        [pa.array(x[head]) for x in (doc_id, key, trigger, content, start)]
        + [pa.array(windows[head].astype(np.int32)), more],
        names=["doc_id", "row_key", "trigger", "content", "start", "windows", "more"])


def _cut_run(part: pa.RecordBatch, texts: Texts, cut: Cut) -> pa.RecordBatch | None:
    codes, bounds = cut.items(texts)
    if len(codes) < cut.length:
        return None
    stretches = Stretches(codes)
    at = np.arange(len(codes) - cut.gram + 1)
    grams = stretches.hashes(at, at + cut.gram)
    trigger = smallest_in_window(grams, cut.length - cut.gram + 1)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))[:len(trigger)]
    start = np.flatnonzero(np.arange(len(trigger)) + cut.length <= bounds[owner + 1])
    if not len(start):
        return None
    trigger, owner = trigger[start], owner[start]
    new = np.ones(len(start), bool)
    new[1:] = (trigger[1:] != trigger[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    owner = owner[first]
    content = stretches.hashes(start[first], start[last] + cut.length)
    return _rows(part, owner, grams[trigger[first]].view(np.int64), content.view(np.int64),
                 start[first] - bounds[owner], last - first + 1)


def phrases(keyed: DataFrame, cut: Cut) -> DataFrame:
    """All phrases of ``with_row_key(docs)``: where each starts and how many windows it has.

    Copies of a phrase within about a megabyte of text are one row whose
    column ``more`` lists the later ones, so a passage that a third of all
    documents share does not put a third of all rows under one key.
    A null id counts as larger than any other.
    """
    def cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in runs(batch, "text"):
                found = _cut_run(part, texts, cut)
                if found is not None:
                    yield found

    return keyed.drop("doc").mapInArrow(cut_batches, _PHRASE_TYPE)


def repeated_phrases(found: DataFrame) -> DataFrame:
    """Phrases whose trigger occurs more than once, with what else is there.

    Adds ``rank`` (1 for the first occurrence of equal phrases in document
    order), ``copies`` (rows of equal phrases), ``under_trigger`` (rows of its
    trigger) and ``shared`` (the trigger also has different phrases).  Everything else in a corpus is unique text and
    ends here.
    """
    same_trigger = Window.partitionBy("trigger")
    same = Window.partitionBy("trigger", "content")
    return (
        found.withColumn("rank", F.rank().over(same.orderBy("doc_id", "start")))
        .withColumn("copies", F.count(F.lit(1)).over(same))
        .withColumn("under_trigger", F.count(F.lit(1)).over(same_trigger))
        .withColumn("shared", F.min("content").over(same_trigger) != F.max("content").over(same_trigger))
        .filter("shared or copies > 1 or more is not null")
    )


def repeated_windows(found: DataFrame) -> DataFrame:
    """Single windows that occur more than once, with their ``rank`` and ``copies``.

    Only equal windows meet in one task, however many others share their trigger.
    """
    same = Window.partitionBy("trigger", "content")
    return (
        found.withColumn("rank", F.rank().over(same.orderBy("doc_id", "start")))
        .withColumn("copies", F.count(F.lit(1)).over(same))
        .filter("copies > 1 or more is not null")
    )


def _chosen(part: pa.RecordBatch, fields: tuple[str, ...]) -> tuple[np.ndarray, ...]:
    """Which text each chosen phrase belongs to, and the named fields of all phrases."""
    column = part.column("chosen")
    owner = np.repeat(np.arange(part.num_rows), np.diff(column.offsets.to_numpy()))
    phrases_of = column.flatten()
    return owner, *(phrases_of.field(x).to_numpy(zero_copy_only=False).astype(np.int64) for x in fields)


def phrase_contents(chosen: DataFrame, keyed: DataFrame, cut: Cut) -> DataFrame:
    """The items of chosen phrases as ``phrase``, with the columns that say where each one stands."""
    lists = chosen.groupBy("row_key").agg(
        F.collect_set(F.struct("start", "windows", "trigger", "single")).alias("chosen"))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in runs(batch, "text"):
                symbols, bounds = cut.symbols(texts)
                owner, start, windows, trigger, single = _chosen(part, ("start", "windows", "trigger", "single"))
                at = start + bounds[owner]
                yield pa.record_batch(
                    [part.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()[owner],
                     part.column("row_key").to_numpy()[owner], trigger, start, windows.astype(np.int32), single > 0,
                     pa.array([symbols[a:b].tobytes() for a, b in zip(at, at + windows + cut.length - 1)], pa.binary())],
                    names=["doc_id", "row_key", "trigger", "start", "windows", "single", "phrase"])

    return keyed.drop("doc").join(lists, "row_key").mapInArrow(
        cut_out, "doc_id long, row_key long, trigger long, start long, windows int, single boolean, phrase binary")


def single_windows(chosen: DataFrame, keyed: DataFrame, cut: Cut) -> DataFrame:
    """The windows of chosen phrases, each as a phrase of one window."""
    lists = chosen.groupBy("row_key").agg(
        F.collect_set(F.struct("start", "windows", "trigger")).alias("chosen"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in runs(batch, "text"):
                codes, bounds = cut.items(texts)
                owner, start, windows, trigger = _chosen(part, ("start", "windows", "trigger"))
                item = np.repeat(np.arange(len(start)), windows)
                step = np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
                position = start[item] + step
                at = position + bounds[owner[item]]
                content = Stretches(codes).hashes(at, at + cut.length).view(np.int64)
                yield _rows(part, owner[item], trigger[item], content, position, np.ones(len(item), np.int64))

    return keyed.drop("doc").join(lists, "row_key").mapInArrow(split, _PHRASE_TYPE)


#: Conditions for :func:`occurrences`: every occurrence but the first.
LATER = "rank > 1", "rank > 1 or m.doc_id != doc_id or m.start != start"


def occurrences(found: DataFrame, whole: str, copies: str = "true") -> DataFrame:
    """Spans (row_key, start, windows) of phrases that meet ``whole``, and of their later copies.

    ``copies`` is a condition on a later copy ``m`` of the phrase's row.
    """
    return found.filter(whole).select("row_key", "start", "windows").unionByName(
        found.filter("more is not null").withColumn("m", F.explode("more")).filter(copies)
        .select("m.row_key", "m.start", "windows"))


def with_spans(keyed: DataFrame, spans: DataFrame) -> DataFrame:
    """Documents with their spans as an array of (start, windows); null where there are none."""
    return keyed.join(
        spans.groupBy("row_key").agg(F.collect_set(F.struct("start", "windows")).alias("spans")),
        "row_key", "left")


def result_type(keyed: DataFrame, counts: str) -> StructType:
    """``doc_id``, ``text`` and the named counts, a hash of what was kept, and ``doc``."""
    types = [StructField(c, LongType()) for c in counts.split()]
    return StructType([StructField("doc_id", LongType()), StructField("text", StringType()), *types,
                       StructField("kept_sha256", StringType()), keyed.schema["doc"]])


def covered(spans: pa.ListArray, bounds: np.ndarray, length: int) -> np.ndarray:
    """Which items lie in a window of some span; ``bounds`` tells where each text's items begin."""
    change = np.zeros(int(bounds[-1]) + 1, np.int64)
    counts = pa.compute.fill_null(pa.compute.list_value_length(spans), 0).to_numpy()
    flat = spans.flatten()
    start = flat.field("start").to_numpy(zero_copy_only=False) + np.repeat(bounds[:-1], counts)
    end = start + flat.field("windows").to_numpy(zero_copy_only=False) + length - 1
    np.add.at(change, start, 1)
    np.add.at(change, end, -1)
    return np.cumsum(change[:-1]) > 0
