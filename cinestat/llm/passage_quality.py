"""Text quality by attention over passages, learned from labels of whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.llm.packed import Stretches, Texts, mix, runs, word_codes, words_of

#: Kinds of bytes whose shares describe a passage.
_KINDS = [
    np.isin(np.arange(256), list(kind)) for kind in (
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b"!?", b".,;:'\"()-", bytes(range(128, 256)))]
N_MEASURES = len(_KINDS) + 4


def passages(texts: Texts, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """Measures of every passage of ``words_each`` words, and where each text's passages begin.

    A text without words is one passage of zeros.
    """
    words = words_of(texts)
    per_text = np.maximum(1, -(-np.diff(words.bounds) // words_each))
    cuts = np.append(0, np.cumsum(per_text))
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    passage = cuts[owner] + (np.arange(len(owner)) - words.bounds[owner]) // words_each
    total = lambda values=None: np.bincount(passage, values, cuts[-1]).astype(float)
    count, size = total(), total(words.ends - words.starts)
    out = np.zeros((cuts[-1], N_MEASURES))
    for i, kind in enumerate(_KINDS):
        sums = np.append(0, np.cumsum(kind[texts.data]))
        out[:, i] = total(sums[words.ends] - sums[words.starts]) / np.maximum(size, 1)
    codes = word_codes(texts, words)
    first = lambda keys: np.bincount(passage[np.unique(keys, return_index=True)[1]], minlength=cuts[-1])
    here = mix(passage.astype(np.uint64))
    out[:, -4] = size / np.maximum(count, 1) / 10
    out[:, -3] = first(codes ^ here) / np.maximum(count, 1)  # different words in the passage
    at = np.arange(len(codes))
    threes = Stretches(codes).hashes(at, np.minimum(at + 3, words.bounds[owner + 1])) ^ mix(owner.astype(np.uint64))
    out[:, -2] = first(threes) / np.maximum(count, 1)  # runs of three words new to the text
    out[:, -1] = np.log1p(count) / 5
    return out, cuts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class AttentionModel:
    """Gated attention over passages.

    Each passage is encoded, a gate weighs it against the others of its
    document, and the weighted mean of the encodings is scored.
    """

    def __init__(self, hidden: int, seed: int):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
        self.centre, self.scale = np.zeros(N_MEASURES), np.ones(N_MEASURES)
        self.weights = {"encode": draw(N_MEASURES, hidden), "shift": np.zeros(hidden), "look": draw(hidden, hidden),
                        "gate": draw(hidden, hidden), "attend": draw(hidden), "score": draw(hidden), "base": np.zeros(1)}

    def _forward(self, measures: np.ndarray, cuts: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = np.clip((measures - self.centre) / self.scale, -8, 8)
        code = np.tanh(x @ w["encode"] + w["shift"])
        look, gate = np.tanh(code @ w["look"]), _sigmoid(code @ w["gate"])
        raw = (look * gate) @ w["attend"]
        text = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
        part = np.exp(raw - np.maximum.reduceat(raw, cuts[:-1])[text])
        part /= np.add.reduceat(part, cuts[:-1])[text]
        pooled = np.add.reduceat(part[:, None] * code, cuts[:-1])
        return {"x": x, "code": code, "look": look, "gate": gate, "text": text, "part": part, "pooled": pooled,
                "score": _sigmoid(pooled @ w["score"] + w["base"])}

    def scores(self, measures: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        return self._forward(measures, cuts)["score"] if len(cuts) > 1 else np.empty(0)

    def gradients(self, measures: np.ndarray, cuts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy of documents."""
        w, f = self.weights, self._forward(measures, cuts)
        wrong = (f["score"] - labels) / len(labels)
        d_pooled = np.outer(wrong, w["score"])[f["text"]]
        agree = (d_pooled * f["code"]).sum(1)
        d_raw = f["part"] * (agree - np.add.reduceat(f["part"] * agree, cuts[:-1])[f["text"]])
        d_gated = np.outer(d_raw, w["attend"])
        d_look = d_gated * f["gate"] * (1 - f["look"] ** 2)
        d_gate = d_gated * f["look"] * f["gate"] * (1 - f["gate"])
        d_code = f["part"][:, None] * d_pooled + d_look @ w["look"].T + d_gate @ w["gate"].T
        d_in = d_code * (1 - f["code"] ** 2)
        return {"encode": f["x"].T @ d_in, "shift": d_in.sum(0), "look": f["code"].T @ d_look,
                "gate": f["code"].T @ d_gate, "attend": (f["look"] * f["gate"]).T @ d_raw,
                "score": f["pooled"].T @ wrong, "base": wrong.sum(keepdims=True)}

    def fit(self, measures: np.ndarray, cuts: np.ndarray, labels: np.ndarray, steps: int, rate: float = 0.02) -> None:
        """Adam over all documents at once, with a little weight decay."""
        self.centre, self.scale = measures.mean(0), measures.std(0) + 1e-3
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            for k, g in self.gradients(measures, cuts, labels).items():
                g = g + 1e-4 * self.weights[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.weights[k] = self.weights[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)


def quality_scores(docs: DataFrame, labels: DataFrame, max_labelled: int = 4000, passage_words: int = 64,
                   hidden: int = 12, steps: int = 250, seed: int = 7) -> DataFrame:
    """Probability that a document is good, by gated attention over its passages.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1).  The model is fitted to
    at most ``max_labelled`` labelled documents, chosen by a hash of their id;
    it sees their texts and labels only.  All texts are scored whole.

    Returns ``doc_id`` and ``score``, one row per document.  A text without
    words (null, empty) is one empty passage.  Null labels are left out;
    without any label every score is 0.5.
    """
    marks = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("label")).filter(
        "doc_id is not null and label in (0, 1)").distinct()
    sample = F.broadcast(marks.orderBy(F.xxhash64("doc_id", F.lit(seed)), "label").limit(max_labelled))
    texts_only = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in runs(batch, "text"):
                values, cuts = passages(texts, passage_words)
                offsets = pa.array((cuts * N_MEASURES).astype(np.int32))
                yield pa.record_batch([part.column("doc_id"), part.column("label"),
                                       pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))],
                                      names=["doc_id", "label", "measures"])

    known = texts_only.join(sample, "doc_id").mapInArrow(
        measure, "doc_id long, label int, measures array<double>").toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    model = AttentionModel(hidden, seed)
    if known.num_rows:
        lists = known.column("measures").combine_chunks()
        values = lists.flatten().to_numpy().reshape(-1, N_MEASURES)
        cuts = np.append(0, np.cumsum(pa.compute.list_value_length(lists).to_numpy() // N_MEASURES))
        model.fit(values, cuts, known.column("label").to_numpy(), steps)
    else:
        model.weights["score"][:] = 0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in runs(batch, "text"):
                yield pa.record_batch([part.column("doc_id"), pa.array(model.scores(*passages(texts, passage_words)))],
                                      names=["doc_id", "score"])

    return texts_only.mapInArrow(score, "doc_id long, score double")
