"""Vectors of whole numbers, packed into blocks of near neighbours with a bounding box each.

A Hilbert curve through the directions in which the vectors vary most puts
near vectors next to each other.  Cut into blocks, a table of vectors becomes
a table of zones: each has the least and greatest coordinates of its vectors,
so a search can rule out a whole block by its box.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.session import stored

#: Sums of products of numbers below this stay exact in double precision, up to 128 components.
LARGEST = 1 << 22
_BLOCK_TYPE = "ids array<long>, labels array<int>, vectors array<int>, low array<double>, high array<double>"


def whole_vectors(embeddings: DataFrame, dims: int, scale: int, label: str | None = None) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, with each component x as floor(scale * x).

    Rows without an id, and vectors that are null, hold a null or non-finite
    component or don't have exactly ``dims`` components take no part; with a
    ``label`` column, neither do rows whose label is null.
    """
    labels = F.lit(0) if label is None else embeddings[label].cast("int")
    rows = embeddings.select(embeddings["vec_id"].cast("long").alias("vec_id"), labels.alias("label"),
                             embeddings["embedding"].cast("array<double>").alias("vector"))
    return rows.filter(
        f"vec_id is not null and label is not null and size(vector) = {dims}"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    ).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("int")))


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """The vectors of a list column as doubles; raises where a component is too large for exact sums."""
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims).astype(float)
    if values.size and np.abs(values).max() >= LARGEST:
        raise ValueError(f"a scaled component is {LARGEST} or more; use a smaller scale")
    return values


def hilbert_codes(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each cell (one row of coordinates below 2 ** bits) along a Hilbert curve.

    Cells next to each other on the curve share a side.  Follows J. Skilling,
    "Programming the Hilbert curve" (2004).
    """
    x = [column.copy() for column in cells.T.astype(np.int64)]
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for axis in range(len(x)):
            turn = (x[axis] & q) > 0
            swap = np.where(turn, 0, (x[0] ^ x[axis]) & (q - 1))
            x[0] ^= np.where(turn, q - 1, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros(len(cells), np.int64)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        flip ^= np.where(x[-1] & q, q - 1, 0)
    code = np.zeros(len(cells), np.int64)
    for b in range(bits - 1, -1, -1):
        for column in x:
            code = (code << 1) | (((column ^ flip) >> b) & 1)
    return code


@dataclass(frozen=True)
class Frame:
    """Axes along which vectors vary, most of all along the first, and the cube that the leading ones span."""

    axes: np.ndarray
    low: np.ndarray
    width: float
    bits: int

    @classmethod
    def fitted(cls, sample: np.ndarray, leading: int, bits: int) -> Frame:
        dims = sample.shape[1]
        centred = sample - sample.mean(0) if len(sample) else sample
        axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1] if len(sample) else np.eye(dims)
        turned = (sample if len(sample) else np.zeros((1, dims))) @ axes[:, :leading]
        return cls(axes, turned.min(0), max(np.ptp(turned, axis=0).max(), 1e-9), bits)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        share = (vectors @ self.axes[:, :len(self.low)] - self.low) / self.width
        return hilbert_codes(np.clip(share * (1 << self.bits), 0, (1 << self.bits) - 1).astype(np.int64), self.bits)


def _packed(part: pa.Table, frame: Frame) -> dict[str, pa.Array]:
    part = part.combine_chunks()
    dims = len(frame.axes)
    ids, labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
    vectors = part.column("vector").chunk(0).flatten().to_numpy().reshape(-1, dims)
    turned = vectors @ frame.axes
    return {"ids": ids, "labels": labels, "vectors": vectors.ravel(), "low": turned.min(0), "high": turned.max(0)}


def hilbert_blocks(vectors: DataFrame, dims: int, block_rows: int = 1024,
                   sample_rows: int = 4096, leading: int = 7, bits: int = 9) -> tuple[DataFrame, Frame]:
    """Store ``vectors`` (from :func:`whole_vectors`) as rows of up to ``block_rows`` near vectors.

    The axes are fitted to at most ``sample_rows`` vectors with the smallest
    hash of their id; every vector is then placed on the curve through the
    ``leading`` ones.  Equal vectors are dealt by their ids, so a vector that
    a third of all rows hold fills many blocks in many tasks.

    A block has ``ids``, ``labels`` and ``vectors`` (end to end), and the box
    around them along the axes of the frame, ``low`` and ``high``.
    """
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vector").limit(sample_rows).select("vector").toArrow()
    frame = Frame.fitted(matrix(sample.column("vector").combine_chunks(), dims), leading, bits)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("code", pa.array(frame.codes(matrix(batch.column("vector"), dims))))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def blocks(rows: int) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(waiting)
            waiting.clear()
            at = 0
            while table.num_rows - at >= rows:
                found = _packed(table.slice(at, block_rows), frame)
                yield pa.record_batch([pa.array([x]) for x in found.values()], names=list(found))
                at += block_rows
            if at < table.num_rows:
                waiting.extend(table.slice(at).to_batches())

        for batch in batches:
            waiting.append(batch)
            if sum(x.num_rows for x in waiting) >= block_rows:
                yield from blocks(block_rows)
        if waiting:
            yield from blocks(1)

    placed = vectors.mapInArrow(place, "vec_id long, label int, vector array<int>, code long")
    ordered = placed.repartitionByRange("code", "vec_id", "label").sortWithinPartitions("code", "vec_id", "label")
    return stored(ordered.mapInArrow(pack, _BLOCK_TYPE), "vector-blocks"), frame
