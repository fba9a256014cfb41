"""Repeatable samples and splits of an exact size.

``df.sample`` and ``randomSplit`` only approximate the requested size and
depend on partitioning.  Here every row gets a fixed pseudo-random order key,
``md5('<salt>:<seed>:<key>')``, and a sample is the rows below a cutoff in
that order.  The cutoff is found without a global sort: rows are counted per
16-bit hash prefix (at most 65,536 counts reach the driver), whole buckets
below the boundary are taken, and only the boundary bucket is refined, by the
next 16 bits, until it is small enough to rank directly.  Each refinement
is a filter plus a small aggregate; the final sample is a plain filter.
The input is written to the shared folder once, as parquet, so these passes
read only its keys.  Hashes are computed in each pass: they do not compress,
and would take more room than most rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestat.functions import hash_unit
from cinestat.session import stored

_PREFIX_HEX = 4          # hex digits per refinement level (65,536 buckets)


def order_hash(keys: Sequence[str], seed: int, salt: str) -> Column:
    """The md5 order key of a row; a null key part is skipped."""
    parts = [F.lit(salt), F.lit(str(seed))] + [F.col(k).cast("string") for k in keys]
    return F.md5(F.concat_ws(":", *parts))


def sample_size(n: int, fraction: float, rounding: str) -> int:
    """Target size for n rows: half-to-even rounding or truncation of n x f."""
    product = float(n) * float(fraction)
    if rounding == "half_even":
        return int(round(product))
    if rounding == "floor":
        return int(math.floor(product))
    raise ValueError(f"unknown rounding {rounding!r}")


@dataclass(frozen=True)
class Cutoff:
    """The last (hash, key...) tuple inside a sample; None means empty."""

    hash: str | None
    keys: tuple


def find_cutoff(df: DataFrame, keys: Sequence[str], size: int,
                hash_col: str = "_h", direct_rows: int = 200_000) -> Cutoff:
    """The ``size``-th smallest (hash, keys) of ``df`` (which carries hash_col).

    A boundary bucket of up to ``direct_rows`` rows is ranked as it is, a larger one refined first.
    """
    if size <= 0:
        return Cutoff(None, ())
    scope = df.select(hash_col, *keys)
    need = size
    prefix = ""
    while True:
        start = len(prefix) + 1
        bucket = F.substring(hash_col, start, _PREFIX_HEX)
        level = scope if not prefix else scope.filter(F.col(hash_col).startswith(prefix))
        counts = level.groupBy(bucket.alias("_b")).count().collect()
        counts.sort(key=lambda r: r["_b"])
        before = 0
        chosen = None
        for row in counts:
            if before + row["count"] >= need:
                chosen = row
                break
            before += row["count"]
        if chosen is None:
            raise ValueError("sample larger than the table")
        need -= before
        prefix = prefix + chosen["_b"]
        if chosen["count"] <= direct_rows or len(prefix) >= 32:
            break
    boundary = scope.filter(F.col(hash_col).startswith(prefix))
    last = (boundary.orderBy(F.col(hash_col), *[F.col(k).asc_nulls_first() for k in keys])
            .offset(need - 1).limit(1).collect())
    row = last[0]
    return Cutoff(row[hash_col], tuple(row[k] for k in keys))


def within_cutoff(cut: Cutoff, keys: Sequence[str], hash_col: str = "_h") -> Column:
    """True for rows whose (hash, keys) is at or below the cutoff."""
    if cut.hash is None:
        return F.lit(False)
    h = F.col(hash_col)
    tie = F.lit(True)
    # lexicographic comparison of the key tuple, nulls first
    for key, value in reversed(list(zip(keys, cut.keys))):
        c = F.col(key)
        if value is None:
            tie = c.isNull() & tie
        else:
            tie = c.isNull() | (c < F.lit(value)) | ((c == F.lit(value)) & tie)
    return (h < F.lit(cut.hash)) | ((h == F.lit(cut.hash)) & tie)


def exact_sample(df: DataFrame, fraction: float, seed: int, keys: Sequence[str] = ("row_id",),
                 rounding: str = "half_even", salt: str = "sample",
                 row_keys: DataFrame | None = None) -> DataFrame:
    """Exactly round(n x fraction) rows, uniformly without replacement.

    The same seed selects the same rows under any partitioning or cluster.
    ``keys`` must identify rows (the default is the file position).
    ``row_keys`` may give the keys of all rows of ``df`` where they are found
    at less cost than whole rows; then only they are written.
    """
    keys = list(keys)
    order = order_hash(keys, seed, salt)
    hashed = stored(df if row_keys is None else row_keys, "rows-to-draw").withColumn("_h", order)
    n = hashed.count()
    cut = find_cutoff(hashed, keys, sample_size(n, fraction, rounding))
    rows = hashed if row_keys is None else df.withColumn("_h", order)
    return rows.filter(within_cutoff(cut, keys)).drop("_h")


def exact_split(df: DataFrame, fraction: float, seed: int, keys: Sequence[str] = ("row_id",),
                rounding: str = "floor", salt: str = "split", out: str = "split",
                first: str = "train", second: str = "test") -> DataFrame:
    """Label exactly trunc(n x fraction) rows ``first`` and the rest ``second``.

    Every row appears once.  With ``keys=('title',)`` and non-unique keys the
    split is by key: floor(t x fraction) of the t distinct key values go to
    the first part with all their rows.
    """
    keys = list(keys)
    hashed = stored(df, "rows-to-draw").withColumn("_h", order_hash(keys, seed, salt))
    units = hashed.select("_h", *keys).distinct() if _maybe_repeated(keys) else hashed
    n = units.count()
    cut = find_cutoff(units, keys, sample_size(n, fraction, rounding))
    label = F.when(within_cutoff(cut, keys), F.lit(first)).otherwise(F.lit(second))
    return hashed.withColumn(out, label).drop("_h")


def exact_folds(df: DataFrame, k: int, seed: int, keys: Sequence[str] = ("row_id",),
                salt: str = "fold", out: str = "fold") -> DataFrame:
    """Assign each row to one of k folds at random; sizes differ by at most 1.

    Fold j holds the rows ranked floor(j n / k) to floor((j + 1) n / k) - 1
    in hash order; the k - 1 boundaries are found like a sample cutoff.
    """
    keys = list(keys)
    hashed = stored(df, "rows-to-draw").withColumn("_h", order_hash(keys, seed, salt))
    n = hashed.count()
    fold = F.lit(0)
    for j in range(1, k):
        cut = find_cutoff(hashed, keys, (j * n) // k)
        fold = fold + F.when(within_cutoff(cut, keys), F.lit(0)).otherwise(F.lit(1))
    return hashed.withColumn(out, fold.cast("int")).drop("_h")


def _maybe_repeated(keys: Sequence[str]) -> bool:
    return list(keys) != ["row_id"]


def bernoulli_sample(df: DataFrame, fraction: float, seed: int,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The decision hashes the row's ``columns`` (all by default) with the
    seed, so it is repeatable and equal rows are kept or dropped together.
    That lets the sample be drawn *before* deduplication, which then only
    shuffles the sampled rows.
    """
    cols = list(columns) if columns is not None else df.columns
    parts: list[Column] = [F.lit(seed)]
    for c in cols:
        parts += [F.col(c), F.col(c).isNull()]
    return df.filter(hash_unit(*parts) < F.lit(float(fraction)))
