"""Approximate nearest neighbours by cross-polytope hashing."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinestat.llm.best import Best, gathered
from cinestat.session import run_path, stored


def _rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Pseudo-random rotation: three rounds of sign flips and a fast Hadamard transform."""
    rows, size = vectors.shape
    for flip in signs:
        vectors = vectors * flip
        half = 1
        while half < size:
            pairs = vectors.reshape(rows, -1, 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(rows, size)
            half *= 2
    return vectors / size ** (len(signs) / 2)


@lru_cache(maxsize=8)
def _signs(size: int, tables: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, size))


def _axes(directions: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """How near each direction is to each signed axis of a table: + and - of axis 0, of axis 1 and so on."""
    turned = _rotate(directions, signs)
    return np.stack([turned, -turned], 2).reshape(len(directions), -1)


class Probes:
    """A group of queries, and which of them look into each bucket of each table.

    A table assigns a row to the signed axis nearest to its rotated direction.
    A query probes its nearest ``probes`` axes of every table and is compared
    with the rows found there.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, tables: int, probes: int, longest: float, seed: int):
        self.ids, self.vectors, self.longest = ids, vectors, longest
        self.lengths = np.sqrt((vectors ** 2).sum(1))
        self.size = 1 << vectors.shape[1].bit_length()
        self.signs = _signs(self.size, tables, seed)
        aims = np.zeros((len(ids), self.size))
        aims[:, :vectors.shape[1]] = vectors / self.lengths[:, None]
        self.probed = np.zeros((tables, 2 * self.size, len(ids)), bool)
        for table, signs in zip(self.probed, self.signs):
            near = _axes(aims, signs)
            nearest = np.argpartition(-near, min(probes, near.shape[1]) - 1, axis=1)[:, :probes]
            table[nearest.T, np.arange(len(ids))] = True

    def candidates(self, rows: np.ndarray) -> np.ndarray:
        """Which queries (columns) meet which rows.

        Rows get one more component, which makes up what they lack to the
        longest, so that angles order them by inner product.  The few rows
        beyond that length meet every query.
        """
        squares = (rows ** 2).sum(1) / self.longest ** 2
        directions = np.zeros((len(rows), self.size))
        directions[:, :rows.shape[1]] = rows / self.longest
        directions[:, rows.shape[1]] = np.sqrt(np.maximum(0, 1 - squares))
        met = np.repeat(squares[:, None] > 1 + 1e-5, len(self.ids), 1)
        for table, signs in zip(self.probed, self.signs):
            met |= table[_axes(directions, signs).argmax(1)]
        return met

    def search(self, rows: np.ndarray, ids: np.ndarray, best: Best) -> int:
        """Take the best candidates among some rows into ``best``; returns how many were scored."""
        met = self.candidates(rows) & (ids[:, None] != self.ids)
        margin = 1e-9 * np.sqrt((rows ** 2).sum(1).max()) * self.lengths  # covers rounding of the fast product
        for i in np.flatnonzero(met.any(0)):
            at = np.flatnonzero(met[:, i])
            rough = rows[at] @ self.vectors[i]
            good = at[rough >= best.least(i) - margin[i]]
            # summed along each row in the same order, so that equal vectors tie
            best.add(i, (rows[good] * self.vectors[i]).sum(1), ids[good])
        return int(met.sum())


def _usable(frame: DataFrame) -> DataFrame:
    values = F.col("embedding").cast("array<double>")
    return frame.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("embedding")).filter(
        "vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    ).withColumn("size", F.size("embedding"))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, k: int = 20, tables: int = 16, probes: int = 16,
                       query_rows: int = 4096, seed: int = 11) -> DataFrame:
    """The k rows with the largest inner product for each query, found through hash tables.

    Both inputs have ``vec_id`` and ``embedding``.  Queries go to all tasks in
    groups of about ``query_rows``, as tables of the buckets they probe.  Each
    row is hashed where it is read and compared with the queries that its
    buckets lead to, so no row is shuffled or copied, equal vectors stay
    spread over all tasks, and only the best k of each query leave a task.

    The defaults suit directions without any structure, the hardest case: of
    500 to 50,000 such vectors with 64 components they find 0.97 to 0.999 of
    the true neighbours and score 0.6 of all pairs.  Vectors that form groups
    need fewer probes.

    Returns ``query_id``, ``rank`` (from 1; ties go to the smaller id),
    ``vec_id`` and ``score``.  A query does not find itself (its own id).
    Null ids, and vectors that are null, empty, zero or hold a null or
    non-finite component, take no part; only vectors of equal length are
    compared.  A repeated row counts once.
    """
    spark = embeddings.sparkSession
    rows = _usable(embeddings)
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    longest = {r.size: r.longest for r in rows.groupBy("size").agg(
        F.percentile_approx(F.sqrt(squares), 0.999, 10000).alias("longest")).collect()}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, query_rows):
                part = batch.slice(at, query_rows)
                for size in np.unique(part.column("size")):
                    same = part.filter(pa.compute.equal(part.column("size"), int(size)))
                    yield pa.record_batch([pa.array([size], pa.int32()), pa.array([same.column("vec_id").to_numpy()]),
                                           pa.array([same.column("embedding").flatten().to_numpy()])],
                                          names=["size", "ids", "vectors"])

    groups = stored(_usable(queries).distinct().mapInArrow(pack, "size int, ids array<long>, vectors array<double>"), "queries")
    path, schema = run_path(spark, "neighbours"), "query_id long, rank int, vec_id long, score double"
    spark.createDataFrame([], schema).write.parquet(path)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    for size, group in ((size, group) for size in longest for group in gathered(
            groups.filter(F.col("size") == size).toLocalIterator(), query_rows)):
        ids, vectors = (np.concatenate([block[c] for block in group]) for c in ("ids", "vectors"))
        sent = spark.sparkContext.broadcast(
            Probes(ids, vectors.reshape(len(ids), size), tables, probes, longest[size], seed))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            asked = sent.value
            best = Best(len(asked.ids), k)
            for batch in batches:
                for at in range(0, batch.num_rows, 1024):
                    part = batch.slice(at, 1024)
                    asked.search(_matrix(part.column("embedding"), asked.vectors.shape[1]), part.column("vec_id").to_numpy(), best)
            found = best.batch()
            yield pa.record_batch([asked.ids[found.column("slot").to_numpy()], found.column("vec_id"), found.column("score")],
                                  names=["query_id", "vec_id", "score"])

        found = rows.filter(F.col("size") == size).select("vec_id", "embedding").mapInArrow(
            search, "query_id long, vec_id long, score double").distinct()
        found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score").write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
