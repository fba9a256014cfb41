"""Duplicate removal and keep-first reduction.

Spark does not keep file order, so "first" is always defined by an explicit
order column (``row_id``, the record's file position).

Both operators are built on aggregations, never windows: Spark combines rows
on the map side before the shuffle, so a key that holds a large share of the
table (such as a placeholder title) is reduced to one row per map task
before it reaches a reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cinestat.functions import row_marks

_WORDS = 1 << 20
"""How many 64-bit words mark repeated rows: 16 MB of numbers, whatever the size of the table."""


def dedup_rows(df: DataFrame, order_col: str = "row_id") -> DataFrame:
    """Remove rows equal in every column but ``order_col``; keep the first.

    Null equals null.  The kept row carries the smallest ``order_col``.
    Column order is preserved.
    """
    data_cols = [c for c in df.columns if c != order_col]
    out = df.groupBy(*data_cols).agg(F.min(order_col).alias(order_col))
    return out.select(*df.columns)


def _marked(df: DataFrame, mark: Column, marks: DataFrame) -> tuple[DataFrame, Column]:
    """``df`` with a bit table of the hashes in ``marks``, and whether the bit of a row's ``mark`` is set there.

    Each hash sets one bit in a table of fixed size, which every task gets.
    The bit of another hash may be the same, so a set bit only says "perhaps".
    """
    place = F.col("_mark0").bitwiseAND(F.lit(63)).cast("int")
    word = F.shiftright("_mark0", 6).bitwiseAND(F.lit(_WORDS - 1)).alias("_word")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    words = marks.groupBy(word).agg(F.bit_or(bit).alias("_bits"))
    marked = df.select("*", mark).select("*", word).join(F.broadcast(words), "_word", "left")
    return marked, F.coalesce(F.getbit("_bits", place), F.lit(0)) == 1


def split_by_repeats(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows that certainly equal no other row in ``columns``, and all others.

    Only a hash of each row is shuffled.  Hashes that occur more than once are
    marked in a bit table.  A row whose bit is set by another row's hash lands
    among the others, so the more repeats there are, the more rows without a
    copy are found there too.
    """
    mark = row_marks(*columns)[0]
    repeated = df.groupBy(mark).agg(F.count(F.lit(1)).alias("_copies")).filter("_copies > 1")
    marked, hit = _marked(df, mark, repeated)
    return marked.filter(~hit).select(*df.columns), marked.filter(hit).select(*df.columns)


def dedup_table(df: DataFrame, order_col: str = "row_id") -> DataFrame:
    """The rows of :func:`dedup_rows`, for large tables: rows without a copy are not shuffled.

    ``df`` is read three times, so it should be a stored table.
    """
    single, others = split_by_repeats(df, [c for c in df.columns if c != order_col])
    return single.unionByName(dedup_rows(others, order_col))


def dedup_columns(df: DataFrame, *columns: str | Column, order_col: str = "row_id") -> DataFrame:
    """``order_col`` and the given columns of the rows that :func:`dedup_rows` keeps.

    Rows are compared by two hashes of all their values, so texts that nobody
    asked for are neither held in memory nor shuffled.  ``columns`` may be
    expressions over the row's own values.
    """
    marks = row_marks(*[c for c in df.columns if c != order_col])
    first = df.groupBy(*marks, *columns).agg(F.min(order_col).alias(order_col))
    return first.drop("_mark0", "_mark1")


def first_of_dedup(df: DataFrame, k: int, order_col: str = "row_id") -> tuple[DataFrame, int]:
    """The first k rows of :func:`dedup_rows`, and how many rows it has.

    Both come from one pass over the rows' hashes; then only the copies of the
    k rows are read whole.
    """
    marks = row_marks(*[c for c in df.columns if c != order_col])
    total = Observation()
    firsts = (df.groupBy(*marks).agg(F.min(order_col).alias(order_col))
              .observe(total, F.count(F.lit(1)).alias("rows")))
    chosen = [r["_mark0"] for r in firsts.orderBy(order_col).limit(k).collect()]
    copies = df.filter(marks[0].isin(chosen)) if chosen else df.limit(0)
    return dedup_rows(copies, order_col).orderBy(order_col).limit(k), total.get["rows"]


def keep_first(df: DataFrame, keys: str | Sequence[str],
               order_col: str = "row_id") -> DataFrame:
    """One row per key value: the whole row with the smallest ``order_col``.

    A null key is one group.  ``order_col`` must be unique within a key for
    the result to be a single, well defined row.  Implemented as ``min``
    over a struct that leads with the order column: one aggregation whose
    partial step runs before the shuffle, so a hot key costs one row per
    map task, and the deduplicated input is computed once (a self semi join
    would compute it twice and shuffle it again).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    rest = [c for c in df.columns if c not in keys and c != order_col]
    first = F.min(F.struct(order_col, *rest)).alias("_first")
    out = df.groupBy(*keys).agg(first)
    return out.select(*[F.col(c) if c in keys else F.col(f"_first.{c}").alias(c)
                        for c in df.columns])


def keep_first_table(df: DataFrame, keys: str | Sequence[str],
                     order_col: str = "row_id") -> DataFrame:
    """The rows of :func:`keep_first`, for large tables: most rows that are not kept are neither sorted nor shuffled.

    The smallest ``order_col`` of each key is found first, without the other
    columns, and marked in a bit table that leaves few other rows to compare.
    ``df`` is read twice, so it should be a stored table.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    mark = row_marks(order_col)[0]
    firsts = df.groupBy(*keys).agg(F.min(order_col).alias(order_col))
    marked, hit = _marked(df, mark, firsts.select(mark))
    # null comes before every number in keep_first, while min passes over it
    return keep_first(marked.filter(hit | F.col(order_col).isNull()).select(*df.columns), keys, order_col)
