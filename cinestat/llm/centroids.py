"""Clustering of vectors around centroids, exact to the last digit, with blocks ruled out by their boxes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.llm.vector_blocks import Frame, hilbert_blocks, matrix, whole_vectors
from cinestat.session import stored


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to some vector inside a box.

    The nearest centroid of a vector is no further away than the farthest
    corner of the box is from any one centroid.
    """
    gap = np.maximum(0, np.maximum(low - centroids, centroids - high))
    reach = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    near, far = (gap ** 2).sum(1), (reach ** 2).sum(1).min()
    return np.flatnonzero(near <= far * (1 + 1e-9) + 1)  # a margin for rounding


class Centroids:
    """Centroids of whole numbers, and where they stand in the frame of the blocks."""

    def __init__(self, values: np.ndarray, frame: Frame):
        self.values = values.astype(float)
        self.turned = self.values @ frame.axes

    def nearest(self, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid (the smaller one if tied) and the squared distance to it."""
        chosen = candidates(low, high, self.turned)
        few = self.values[chosen]
        # all terms are whole numbers below 2 ** 53, so this is exact
        squares = (vectors ** 2).sum(1)[:, None] + (few ** 2).sum(1) - 2 * (vectors @ few.T)
        best = squares.argmin(1)
        return chosen[best], squares[np.arange(len(vectors)), best].astype(np.int64)


def _blocks(batch: pa.RecordBatch, dims: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    for i in range(batch.num_rows):
        low, high = (batch.column(c)[i].values.to_numpy() for c in ("low", "high"))
        yield batch.column("ids")[i].values.to_numpy(), matrix(batch.column("vectors").slice(i, 1), dims), low, high


def _moved(blocks: DataFrame, centroids: Centroids) -> np.ndarray:
    """Each centroid's vectors, averaged by component and rounded down; centroids without vectors stay."""
    k, dims = centroids.values.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, dims + 1), np.int64)
        for batch in batches:
            for _, vectors, low, high in _blocks(batch, dims):
                cluster, _ = centroids.nearest(vectors, low, high)
                np.add.at(sums, cluster, np.column_stack([vectors, np.ones(len(vectors))]).astype(np.int64))
        yield pa.record_batch([np.arange(k * (dims + 1)), sums.ravel()], names=["place", "total"])

    totals = blocks.select("ids", "vectors", "low", "high").mapInArrow(add, "place long, total long").groupBy(
        "place").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(k * (dims + 1), np.int64)
    sums[totals.column("place").to_numpy()] = totals.column("total").to_numpy()
    sums = sums.reshape(k, dims + 1)
    count = sums[:, -1:]
    return np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), centroids.values.astype(np.int64))


def cluster_vectors(embeddings: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256,
                    salt: str = "2:", block_rows: int = 1024) -> DataFrame:
    """Assign every vector to one of ``k`` centroids after a fixed number of rounds.

    ``embeddings`` has ``vec_id`` and ``embedding``; each component x becomes
    the whole number floor(scale * x).  The first centroids are the k vectors
    with the smallest SHA-256 of ``salt`` and id.  Each round assigns every
    vector to its nearest centroid and moves the centroids to the means of
    their vectors, rounded down.  All sums are whole numbers, so the result
    does not depend on how the work is split.

    Vectors lie in blocks along a Hilbert curve.  The box around a block
    leaves few centroids to compare where the vectors form groups; only k
    centroids and their sums ever reach the Spark driver.

    Returns for each vector ``vec_id``, ``cluster`` and ``distance`` (squared),
    with ``cluster_inertia`` and ``inertia`` (distances summed over its cluster
    and over all) and ``centroid_sha256`` (of the centroid's components in
    decimal, joined by commas).  Repeated rows count each time.  Vectors that
    are null or hold null or non-finite components, and those without an id
    or of another length, take no part; with fewer than k vectors, each
    starts a cluster.  Components of 2 ** 22 or more after scaling raise an error.
    """
    vectors = whole_vectors(embeddings, dims, scale)
    first = vectors.orderBy(F.sha2(F.concat(F.lit(salt), F.col("vec_id").cast("string")), 256), "vector").limit(k)
    start = matrix(first.select("vector").toArrow().column("vector").combine_chunks(), dims)
    blocks, frame = hilbert_blocks(vectors, dims, block_rows)
    centroids = Centroids(start, frame)
    for _ in range(rounds if len(start) else 0):
        centroids = Centroids(_moved(blocks, centroids), frame)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, vectors, low, high in _blocks(batch, dims):
                cluster, distance = centroids.nearest(vectors, low, high)
                yield pa.record_batch([ids, cluster.astype(np.int32), distance], names=["vec_id", "cluster", "distance"])

    found = stored(blocks.select("ids", "vectors", "low", "high").mapInArrow(
        assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(str(int(x)) for x in row).encode()).hexdigest() for row in centroids.values]
    notes = found.sparkSession.createDataFrame(
        [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(notes), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
