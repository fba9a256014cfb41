"""Category handling: lumping rare levels, one-hot indicators and decoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lump(c: str | Column, keep: Sequence[str], other: str = "Other") -> Column:
    """The value if it is in ``keep``, else ``other`` (a missing value too)."""
    col = F.col(c) if isinstance(c, str) else c
    if not keep:
        return F.lit(other)
    return F.when(col.isin(list(keep)), col).otherwise(F.lit(other))


def top_levels_long(df: DataFrame, columns: Sequence[str] | dict[str, int],
                    n: int | None = None) -> DataFrame:
    """``column, position, value, n``: the most frequent non-null values of
    each column, ties by value in code-point order, in one shuffle.

    ``columns`` is a list (with one ``n`` for all) or a mapping from column
    to its own n.  The columns are unpivoted to (column, value) and counted
    together; each task sends on at most the largest n of each column.
    """
    sizes = dict(columns) if isinstance(columns, dict) else {c: n for c in columns}
    entries = F.explode(F.array(*[F.struct(F.lit(c).alias("column"),
                                           F.col(c).cast("string").alias("value"))
                                  for c in sizes]))
    long = df.select(entries.alias("e")).select("e.*").filter(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column").orderBy(F.desc("n"), F.asc("value"))
    limit = F.lit(None)
    for c, k in sizes.items():
        limit = F.when(F.col("column") == c, F.lit(k)).otherwise(limit)
    # the plain number lets Spark cut each task's rows to the largest top-n before the shuffle
    ranked = (counts.withColumn("position", F.row_number().over(w))
              .filter((F.col("position") <= max(sizes.values())) & (F.col("position") <= limit)))
    return ranked.select("column", F.col("position").cast("int"), "value", "n")


def indicator_label(column: str, level: Column, replace: str) -> Column:
    """Indicator name: column name then level, characters of ``replace`` as dots."""
    label = F.concat(F.lit(column), level)
    return F.translate(label, replace, "." * len(replace)) if replace else label
