"""Reusable column expressions.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes null, so that NaN and missing mean the same thing."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def scaled_sum(c: ColumnOrName, scale: int) -> Column:
    """Exact integer sum of a measure recorded in 1/scale steps."""
    return F.sum(F.round(_col(c) * scale).cast("long"))


def exact_mean(c: ColumnOrName, scale: int | None = 10_000) -> Column:
    """Mean of a measure recorded in 1/scale steps (four decimals unless told otherwise), computed exactly.

    The sum is taken over integers and divided once, so equal means compare
    equal and ties are decided on exact values.  ``scale=None`` gives the
    ordinary floating-point average.  Null when there is no value.
    """
    if scale is None:
        return F.avg(_col(c))
    return F.try_divide(scaled_sum(c, scale).cast("double"),
                        F.count(_col(c)).cast("double") * float(scale))


def decade_label(year: ColumnOrName) -> Column:
    """``1990s`` for 1990-1999; a missing year gives ``NAs``."""
    decade = (F.floor(_col(year) / 10) * 10).cast("long").cast("string")
    return F.concat(F.coalesce(decade, F.lit("NA")), F.lit("s"))


_TWO_53 = float(2 ** 53)


def hash_unit(*parts: ColumnOrName) -> Column:
    """A repeatable pseudo-random number in [0, 1) from the given columns.

    Depends only on the values, never on partitioning or task order.
    """
    h = F.xxhash64(*[_col(p) for p in parts])
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_TWO_53)


def row_marks(*columns: ColumnOrName) -> list[Column]:
    """Two hashes, ``_mark0`` and ``_mark1``, that stand for the values of a row: 128 bits together.

    Equal rows have equal marks, null being a value of its own.  Different rows
    do not share both in practice: among 10^12 rows the chance is below 10^-14.
    """
    parts = [p for c in columns for p in (_col(c), _col(c).isNull())]
    return [F.xxhash64(F.lit(i), *parts).alias(f"_mark{i}") for i in range(2)]


def poisson_count(u: Column, mean: float = 1.0) -> Column:
    """Inverse-CDF draw of a Poisson(mean) count from a uniform ``u``.

    Used for bootstrap resampling: each row gets an independent count, so a
    resample is built in one pass without collecting or indexing rows.  The
    table ends where what is left is below the resolution of ``u``.
    """
    cdf = 0.0
    term = math.exp(-mean)
    bounds = []
    while term > 1 / _TWO_53 or len(bounds) <= mean:
        cdf += term
        bounds.append((len(bounds), cdf))
        term *= mean / len(bounds)
    expr = F.lit(len(bounds))
    for k, bound in reversed(bounds):
        expr = F.when(u < F.lit(bound), F.lit(k)).otherwise(expr)
    return expr.cast("int")
