"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.session import stored


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them (or of the node itself).

    The large star moves neighbours above the node, the small star those below.
    A node with very many neighbours is a partial aggregate and a join, never a list.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not large:
        both = both.filter("b < a")
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = both.join(least, "a")
    if large:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return moved.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """For links (a, b) between long ids: each linked node ``a`` with ``root``, the smallest it can reach.

    Alternating large and small stars end in a number of rounds that grows
    with the logarithm of the number of nodes.  Each round is stored, so a lost
    executor costs one round at most.
    """
    tally = (F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    now = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .filter("a <> b").distinct(), "links")
    before, after = None, tuple(now.agg(*tally).first())
    while after[0] and after != before:
        now = stored(_stars(_stars(now, True), False), "links")
        before, after = after, tuple(now.agg(*tally).first())
    roots = now.select("a", F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("a"), "root").distinct())
