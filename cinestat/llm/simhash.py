"""Near duplicates by SimHash fingerprints, found with a pigeonring filter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestat.llm.components import components
from cinestat.llm.packed import runs
from cinestat.llm.phrases import row_key, with_row_key
from cinestat.session import stored

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words.

    A bit is set if it is set in more than half of the shingles' hashes.  A
    text with fewer words than a shingle is one shingle.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    count = max(1, len(words) - shingle_words + 1)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts = [0, *(gaps[:count - 1] + 1).tolist()]
    ends = [*gaps[shingle_words - 1:].tolist(), len(line)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, ends)], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(np.uint64)[0])


def fingerprints(keyed: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``row_key`` and the fingerprint (as a signed long) of every document."""
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in runs(batch, "text"):
                values = np.array([fingerprint(texts.text(i), shingle_words) for i in range(len(texts))], np.uint64)
                yield pa.record_batch([part.column("doc_id"), part.column("row_key"), pa.array(values.view(np.int64))],
                                      names=["doc_id", "row_key", "fp"])

    return keyed.mapInArrow(hash_batches, "doc_id long, row_key long, fp long")


def _segments(parts: int) -> list[tuple[int, int]]:
    """Shift and width of each of ``parts`` nearly equal runs of bits, as a ring."""
    edges = [64 * i // parts for i in range(parts + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _bits(value: Column, segment: tuple[int, int]) -> Column:
    shift, width = segment
    return F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << width) - 1))


def close_pairs(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a < b) of distinct fingerprints ``fp`` that differ in at most ``max_bits`` bits.

    The bits form a ring of ``max_bits + 1`` segments.  If two fingerprints
    differ in at most ``max_bits`` bits, then some segment starts a chain in
    which the first l segments together differ in at most
    ``l * max_bits / (max_bits + 1)`` bits, for every l.  So the first segment
    is equal and the second differs in one bit at most: both go into the join
    key.  The longer chains prune the pairs that the join brings, before the
    full distance is taken.
    """
    parts = max_bits + 1
    ring = _segments(parts)
    if max_bits == 0:
        return distinct.select(F.col("fp").alias("a"), F.col("fp").alias("b")).filter("a < b")
    index, probe = [], []
    for i in range(parts):
        (at, width), after = ring[i], ring[(i + 1) % parts]
        key = lambda value: F.struct(
            F.lit(i).alias("i"), (F.shiftleft(_bits(value, ring[i]), 32).bitwiseOR(_bits(value, after))).alias("k"))
        index.append(key(F.col("fp")))
        probe += [key(F.col("fp"))] + [
            key(F.col("fp").bitwiseXOR(F.lit(_signed(1 << bit))))
            for bit in range(after[0], after[0] + after[1])]
    left = distinct.select(F.col("fp").alias("b"), F.explode(F.array(*index)).alias("x")).select("b", "x.i", "x.k")
    right = distinct.select(F.col("fp").alias("a"), F.explode(F.array(*probe)).alias("x")).select("a", "x.i", "x.k")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    chains = F.lit(False)
    for i in range(parts):
        total, holds = F.lit(0), F.col("i") == i
        for length in range(1, parts):
            total = total + F.bit_count(_bits(differ, ring[(i + length - 1) % parts]))
            holds = holds & (total <= length * max_bits // parts)
        chains = chains | holds
    return (
        right.join(left, ["i", "k"]).filter("a < b").filter(chains)
        .filter(F.bit_count(differ) <= max_bits).select("a", "b").distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by small distances.

    Letters A-Z are lower-cased, words are runs of bytes without ASCII white
    space.  Two fingerprints link if they differ in at most ``max_bits`` bits;
    groups are what links connect.  Texts without words (null and empty ones
    too) have fingerprint 0.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 hex digits),
    ``component_id`` (the smallest id of the group; null if all its ids are),
    ``row_key`` and ``group_key`` (which tell rows and groups apart where ids repeat).
    """
    if not 0 <= max_bits < 32 or shingle_words < 1:
        raise ValueError("max_bits must be from 0 to 31 and shingle_words at least 1")
    hashed = stored(fingerprints(with_row_key(docs), shingle_words), "fingerprints")
    least = stored(hashed.groupBy("fp").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    roots = components(close_pairs(least, max_bits)).withColumnRenamed("a", "fp")
    rooted = least.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = rooted.select("fp", "root").join(smallest, "root")
    return hashed.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "row_key",
        F.col("root").alias("group_key"))


def keep_one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """One document of each group that ``near_duplicates(docs)`` found, with all its columns.

    The document with the smallest id stays; a null id counts as larger than any other.
    """
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row_key")
    chosen = groups.groupBy("group_key").agg(F.min(order).alias("first")).select("first.row_key")
    rows = docs.select(row_key(docs["doc_id"].cast("long"), docs["text"].cast("string")).alias("row_key"),
                       F.struct("*").alias("doc"))
    copy = F.row_number().over(Window.partitionBy("row_key").orderBy(F.lit(1)))
    return rows.join(chosen, "row_key").withColumn("copy", copy).filter("copy = 1").select("doc.*")
