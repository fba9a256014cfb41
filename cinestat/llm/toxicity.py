"""Toxicity by two language models: one of toxic text, one of ordinary text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.llm.packed import Texts, Words, runs, word_codes, words_of
from cinestat.session import stored

#: Letters, digits and every byte beyond ASCII make up words; ASCII signs part them.
_LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def _lower_words(texts: Texts) -> tuple[Texts, Words, np.ndarray]:
    texts = Texts(_LOWER[texts.data], texts.bounds)
    words = words_of(texts, _LETTERS)
    return texts, words, word_codes(texts, words)


def _grams(texts: Texts, starts: np.ndarray, ends: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the words, and for their ends: it and the ``order - 1`` bytes before it.

    They are packed into one integer, zero before the word and at its end.
    Also returns where each word's grams begin.
    """
    sizes = ends - starts + 1
    cuts = np.append(0, np.cumsum(sizes))
    inside = np.arange(cuts[-1]) - np.repeat(cuts[:-1], sizes)
    at = np.repeat(starts, sizes) + inside
    data = np.append(texts.data, np.uint8(0))
    grams = np.where(inside < np.repeat(sizes - 1, sizes), data[at], 0).astype(np.uint64)
    for back in range(1, order):
        before = np.where(inside >= back, data[np.maximum(at - back, 0)], 0).astype(np.uint64)
        grams |= before << np.uint64(8 * back)
    return grams.view(np.int64), cuts


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of the wanted keys (sorted ``keys``), 0 where missing, and which were found."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[at] == wanted
    return np.where(found, values[at], 0), found


def _level(grams: np.ndarray, counts: np.ndarray, below: np.ndarray, discount: float) -> tuple[np.ndarray, np.ndarray]:
    """Discounted probability of each gram's last byte, given the lower order, and the share set free."""
    _, context = np.unique(grams >> 8, return_inverse=True)
    total = np.bincount(context, counts)[context]
    kinds = np.bincount(context, counts > 0)[context]
    free = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
    return np.maximum(counts - discount, 0) / np.maximum(total, 1) + free * below, free


class ClassModels:
    """Kneser-Ney models of the bytes of words, one for toxic and one for ordinary text.

    Each class has its own counts of the longest grams.  Whatever it has not
    seen often falls back on shorter grams, counted once for each different
    byte before them, over both classes together; so rare expressions are
    judged by shared counts and tell the classes apart only as far as their
    longest grams do.  Only the difference of log-likelihoods is kept.
    """

    def __init__(self, grams: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray, order: int, discount: float = 0.75):
        order_of = np.argsort(grams)
        grams, toxic, ordinary = grams[order_of], toxic[order_of], ordinary[order_of]
        self.order, self.grams = order, grams
        shared = self._shared(grams, order - 1, discount)
        p_toxic, free_toxic = _level(grams, toxic, shared, discount)
        p_ordinary, free_ordinary = _level(grams, ordinary, shared, discount)
        self.ratios = (np.log(p_toxic) - np.log(p_ordinary)).astype(np.float32)
        self.contexts, first = np.unique(grams >> 8, return_index=True)
        self.unseen = (np.log(free_toxic[first]) - np.log(free_ordinary[first])).astype(np.float32)

    def _shared(self, grams: np.ndarray, order: int, discount: float) -> np.ndarray:
        """Probability of each gram's last byte after the ``order - 1`` bytes before it."""
        if order == 0:
            return np.full(len(grams), 1 / 256)
        shorter, inverse, counts = np.unique(grams & ((1 << 8 * order) - 1), return_inverse=True, return_counts=True)
        return _level(shorter, counts, self._shared(shorter, order - 1, discount), discount)[0][inverse]

    def word_ratios(self, texts: Texts, words: Words, codes: np.ndarray) -> np.ndarray:
        """log p(word | toxic) - log p(word | ordinary) of every word."""
        if not len(codes):
            return np.empty(0)
        _, first, inverse = np.unique(codes, return_index=True, return_inverse=True)
        grams, cuts = _grams(texts, words.starts[first], words.ends[first], self.order)
        ratio, found = _lookup(self.grams, self.ratios, grams)
        ratio[~found] = _lookup(self.contexts, self.unseen, grams[~found] >> 8)[0]
        return np.add.reduceat(ratio, cuts[:-1], dtype=np.float64)[inverse]


def passage_scores(ratios: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood ratio a word: over each whole text, and over its most toxic ``window`` words."""
    sums = np.append(0.0, np.cumsum(ratios))
    sizes = np.diff(bounds)
    whole = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(sizes, 1)
    worst = np.zeros(len(sizes))
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        if b > a:
            width = min(window, b - a)
            worst[i] = (sums[a + width:b + 1] - sums[a:b + 1 - width]).max() / window
    return whole, worst


def _count_grams(labelled: DataFrame, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All grams of the labelled texts with their counts in toxic and in ordinary text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [np.empty(0, np.int64), np.zeros((2, 0), np.int64)]
        for batch in batches:
            for part, texts in runs(batch, "text"):
                texts, words, _ = _lower_words(texts)
                grams, cuts = _grams(texts, words.starts, words.ends, order)
                toxic = np.repeat(part.column("toxic").to_numpy(), np.diff(cuts[words.bounds]))
                merged, at = np.unique(np.concatenate([known[0], grams]), return_inverse=True)
                counts = np.zeros((2, len(merged)), np.int64)
                counts[:, at[:len(known[0])]] = known[1]
                for kind in (0, 1):
                    counts[kind] += np.bincount(at[len(known[0]):], toxic == kind, len(merged)).astype(np.int64)
                known = [merged, counts]
        yield pa.record_batch([known[0], known[1][1], known[1][0]], names=["gram", "toxic", "ordinary"])

    totals = labelled.mapInArrow(count, "gram long, toxic long, ordinary long").groupBy("gram").agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).toArrow()
    return tuple(totals.column(c).to_numpy() for c in ("gram", "toxic", "ordinary"))


def toxicity_scores(docs: DataFrame, labels: DataFrame, order: int = 5, window: int = 10) -> DataFrame:
    """Probability that a document is toxic, by Kneser-Ney models of labelled text.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); all labelled documents
    among ``docs`` are counted, and nothing but their texts and labels is
    learned.  The models hold one number for each different string of
    ``order`` bytes inside words, which a language has a limited stock of, and
    are sent to every task.  A logistic regression over the labelled
    documents turns two length-normalised log-likelihood ratios, of the whole
    text and of its most toxic ``window`` words, into a probability.

    Returns ``doc_id``, ``score``, ``whole`` and ``worst``, one row per
    document.  A text without words (null, empty) has both ratios 0.  Null
    labels are left out; without labels of both kinds every score is 0.
    """
    marks = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).filter(
        "doc_id is not null and toxic in (0, 1)").distinct()
    texts_only = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # labels grow with the corpus, so they are hashed where their texts arrive and never sent to all tasks
    labelled = texts_only.join(marks.hint("shuffle_hash"), "doc_id").select("text", "toxic")
    model = docs.sparkSession.sparkContext.broadcast(ClassModels(*_count_grams(labelled, order), order))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in runs(batch, "text"):
                texts, words, codes = _lower_words(texts)
                ratios = model.value.word_ratios(texts, words, codes)
                yield pa.record_batch([part.column("doc_id"), *passage_scores(ratios, words.bounds, window)],
                                      names=["doc_id", "whole", "worst"])

    measured = stored(texts_only.mapInArrow(score, "doc_id long, whole double, worst double"), "toxicity")
    return calibrated(measured, marks.withColumnRenamed("toxic", "label"), ["whole", "worst"])


def calibrated(measured: DataFrame, marks: DataFrame, measures: list[str]) -> DataFrame:
    """Add ``score``, the probability of ``label`` 1 by a logistic regression on the measures."""
    known = measured.join(marks, "doc_id").select("label", *measures)
    if known.select("label").distinct().count() < 2:
        return measured.withColumn("score", F.lit(0.0))
    vectors = VectorAssembler(inputCols=measures, outputCol="measures")
    fit = LogisticRegression(featuresCol="measures", labelCol="label", regParam=1e-5).fit(vectors.transform(known))
    line = sum((F.lit(float(w)) * F.col(m) for w, m in zip(fit.coefficients, measures)), F.lit(float(fit.intercept)))
    return measured.withColumn("score", 1 / (1 + F.exp(-line)))
