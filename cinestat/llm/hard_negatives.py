"""Hard negatives: rows of another label that score nearly as high as an anchor's own kind.

Anchors close to each other score alike.  They are linked to a spanning tree,
and the scores at a parent bound those of its children, so that a child only
scores the rows which may fall into its window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinestat.llm.best import Best, gathered
from cinestat.llm.vector_blocks import hilbert_blocks, matrix, whole_vectors
from cinestat.session import run_path

class AnchorTree:
    """A spanning tree of near anchors, cut where an edge is too long to bound anything.

    By the Cauchy-Schwarz inequality, the scores of a row at both ends of an
    edge differ by the length of the edge times that of the row, at most.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        norms = (vectors ** 2).sum(1)
        count = len(ids)
        self.order, self.parent, self.edge = [], np.full(count, -1), np.zeros(count)
        # Prim: the anchor nearest to the tree joins next; one that is nearer to zero starts a tree
        nearest = norms.copy()
        left = np.ones(count, bool)
        for _ in range(count):
            new = int(np.where(left, nearest, np.inf).argmin())
            left[new] = False
            self.order.append(new)
            self.edge[new] = np.sqrt(nearest[new]) if self.parent[new] >= 0 else 0
            distance = np.maximum(0, norms + norms[new] - 2 * (vectors @ vectors[new]))
            nearer = left & (distance < nearest)
            nearest[nearer], self.parent[nearer] = distance[nearer], new

    def visit(self, rows: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
              take: Callable[[int, np.ndarray, np.ndarray], None]) -> int:
        """Score the rows that each anchor wants; returns how many products were computed.

        ``wanted(anchor, low, high)`` marks rows by the bounds of their scores;
        ``take(anchor, rows, scores)`` gets the exact scores of those.
        """
        lengths = np.sqrt((rows ** 2).sum(1))
        low, high = np.empty((2, len(self.ids), len(rows)))
        roots = np.flatnonzero(self.parent < 0)
        low[roots] = high[roots] = self.vectors[roots] @ rows.T
        scored = len(roots) * len(rows)
        for anchor in self.order:
            above = self.parent[anchor]
            if above >= 0:
                reach = self.edge[anchor] * lengths + 1  # scores are whole numbers; 1 covers rounding
                low[anchor], high[anchor] = low[above] - reach, high[above] + reach
            at = np.flatnonzero(wanted(anchor, low[anchor], high[anchor]))
            if above >= 0:
                low[anchor, at] = high[anchor, at] = rows[at] @ self.vectors[anchor]
                scored += len(at)
            if len(at):
                take(anchor, at, low[anchor, at])
        return scored


def _rows(batch: pa.RecordBatch, dims: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for i in range(batch.num_rows):
        yield (batch.column("ids")[i].values.to_numpy(), batch.column("labels")[i].values.to_numpy(),
               matrix(batch.column("vectors").slice(i, 1), dims))


def _best(blocks: DataFrame, trees: list[AnchorTree], dims: int, k: int, slots: int,
          visit: Callable[[AnchorTree, int, Best, np.ndarray, np.ndarray, np.ndarray], None]) -> DataFrame:
    """Best rows of each slot: (slot, vec_id, score, rank).  ``slots`` is the number of slots an anchor has."""
    sent = blocks.sparkSession.sparkContext.broadcast(trees)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(slots * sum(len(tree.ids) for tree in sent.value), k)
        for batch in batches:
            for ids, labels, vectors in _rows(batch, dims):
                at = 0
                for tree in sent.value:
                    visit(tree, at, best, ids, labels, vectors)
                    at += len(tree.ids)
        found = best.batch()
        yield found.set_column(2, "score", found.column("score").cast(pa.int64()))

    order = Window.partitionBy("slot").orderBy(F.desc("score"), "vec_id")
    return (blocks.select("ids", "labels", "vectors").mapInArrow(search, "slot long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))


def _positives(blocks: DataFrame, trees: list[AnchorTree], dims: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the best rows of each anchor's own label; a missing one has score -1."""
    def visit(tree: AnchorTree, first: int, best: Best, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        tree.visit(vectors,
                   lambda a, low, high: (labels == tree.labels[a]) & (ids != tree.ids[a]) & (high >= best.least(first + a)),
                   lambda a, at, scores: best.add(first + a, scores, ids[at]))

    found = _best(blocks, trees, dims, k, 1, visit).toArrow()
    ids, scores = np.full((2, sum(len(tree.ids) for tree in trees), k), -1)
    place = found.column("slot").to_numpy(), found.column("rank").to_numpy() - 1
    ids[place], scores[place] = found.column("vec_id").to_numpy(), found.column("score").to_numpy()
    return ids, scores


def hard_negatives(embeddings: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95, dims: int = 64, scale: int = 256, tree_rows: int = 1024, at_once: int = 8) -> DataFrame:
    """For each anchor and each of its best positives: the best rows of other labels within a window of scores.

    Both inputs have ``vec_id``, ``embedding`` and ``label``; ``anchors`` are
    rows of ``embeddings``.  A score is the inner product with the anchor,
    over components floor(scale * x).  An anchor's positives are the
    ``positives`` rows of its label with the highest scores, itself left out.
    A negative has another label and ``low`` to ``high`` percent of the
    positive's score.  Higher scores come first, ties go to the smaller id.

    Anchors are searched in groups that fill about ``at_once`` trees of up to
    ``tree_rows`` near anchors.  A group is sent to all tasks and its result stored, so a
    lost executor costs one group at most; vectors are shuffled only once.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Positives without a negative,
    for instance all those with a score below zero, have no row.  Rows without id or label, and vectors
    that are null, hold null or non-finite components or have another length,
    take no part.  Full copies of a row count once.
    """
    prepared = lambda frame: whole_vectors(frame, dims, scale, "label").distinct()
    blocks, _ = hilbert_blocks(prepared(embeddings), dims)
    groups, _ = hilbert_blocks(prepared(anchors), dims, tree_rows)
    spark = embeddings.sparkSession
    path, schema = run_path(spark, "negatives"), (
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    spark.createDataFrame([], schema).write.parquet(path)
    for some in gathered(groups.select("ids", "labels", "vectors").toLocalIterator(), tree_rows * at_once):
        trees = [AnchorTree(np.array(r.ids), np.array(r.labels), np.array(r.vectors, float).reshape(-1, dims)) for r in some]
        ids, scores = _positives(blocks, trees, dims, positives)

        def visit(tree: AnchorTree, first: int, best: Best, row_ids: np.ndarray, labels: np.ndarray,
                  vectors: np.ndarray, scores: np.ndarray = scores) -> None:
            def wanted(a: int, least: np.ndarray, most: np.ndarray) -> np.ndarray:
                have = scores[first + a]
                open_at = [max(low * s / 100, best.least((first + a) * positives + p)) for p, s in enumerate(have) if s >= 0]
                if not open_at:
                    return np.zeros(len(labels), bool)
                return (labels != tree.labels[a]) & (most >= min(open_at)) & (least <= high * have.max() / 100)

            def take(a: int, at: np.ndarray, found: np.ndarray) -> None:
                for p, s in enumerate(scores[first + a]):
                    inside = (low * s <= 100 * found) & (100 * found <= high * s)
                    if s >= 0 and inside.any():
                        best.add((first + a) * positives + p, found[inside], row_ids[at[inside]])

            tree.visit(vectors, wanted, take)

        pairs = spark.createDataFrame(pa.table({
            "slot": np.arange(ids.size), "anchor_id": np.repeat(np.concatenate([t.ids for t in trees]), positives),
            "positive_id": ids.ravel(), "positive_score": scores.ravel()}))
        found = _best(blocks, trees, dims, negatives, positives, visit)
        found.join(F.broadcast(pairs), "slot").select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
