"""Mix sources to target weights by Sainte-Laguë apportionment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestat.llm.phrases import row_key
from cinestat.session import stored

#: A word is a run of characters without ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, repeats: int) -> DataFrame:
    """Words to take from each source, from ``source`` and ``source_size``.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all words.  None gets more than ``repeats`` times its size;
    what that leaves over goes to the others by weight.  The level at which
    the others stand is the highest one that any number of full sources gives.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    by_room = everything.orderBy(F.col("room") / F.col("weight"), F.asc_nulls_last("source"))
    others = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    full = F.coalesce(F.sum("room").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        sizes.withColumn("weight", weight).withColumn("room", F.col("source_size") * repeats)
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", (F.col("total") - full) / others)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least(F.col("room").cast("double"), F.col("level") * F.col("weight"))
                .alias("target"))
    )


def apportion(votes: DataFrame) -> DataFrame:
    """Seats by highest quotients ``votes / (2 * seats + 1)``, in every ``shard`` by itself.

    Needs ``shard``, ``source``, ``votes`` and the shard's number of ``seats``;
    adds ``quota``.  Only quotients around the last seat are listed: at most
    two for each source on average, however many seats there are.
    """
    shard = Window.partitionBy("shard")
    half = F.count(F.when(F.col("votes") > 0, 1)).over(shard) / 2
    total = F.sum("votes").over(shard)
    rounded = lambda seats: F.greatest(F.lit(0), F.floor(
        F.when(total > 0, F.col("votes") * seats / total).otherwise(0) + 0.5)).cast("long")
    bounded = votes.withColumn("sure", rounded(F.col("seats") - half)).withColumn(
        "most", rounded(F.col("seats") + half))
    open_seats = (
        bounded.withColumn("left", F.col("seats") - F.sum("sure").over(shard)).filter("most > sure")
        .withColumn("seat", F.explode(F.sequence(F.col("sure") + 1, F.col("most"))))
        .withColumn("place", F.row_number().over(
            shard.orderBy(F.desc(F.col("votes") / (2 * F.col("seat") - 1)), F.asc_nulls_last("source"), "seat")))
        .filter("place <= left").groupBy("shard", "source").agg(F.count(F.lit(1)).alias("won")))
    won = open_seats.select(F.col("shard").alias("s"), F.col("source").alias("o"), "won")
    return bounded.join(won, (F.col("shard") == F.col("s")) & F.col("source").eqNullSafe(F.col("o")), "left").select(
        *votes.columns, (F.col("sure") + F.coalesce("won", F.lit(0))).alias("quota"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, repeats: int = 2,
                block_words: int = 16, shard_docs: int = 4096, seed: int = 17) -> DataFrame:
    """How many words a mix takes from each document.

    The mix consists of equal blocks of ``block_words`` words, which go to the
    sources by highest quotients, in proportion to ``source_targets``.
    Documents are dealt at random into shards of about ``shard_docs``, and a
    source's words are shared out to its parts in the shards by their size;
    the parts add up to the source's blocks.  In a shard, a source's documents
    stand in seeded order; its first words are taken, after as many whole
    rounds as its share holds.  So one source may hold any share of all
    documents: no task needs more than one shard's part of it.

    Returns per document ``doc_id``, ``source``, ``size`` (its words),
    ``source_size``, ``target`` (of its source), ``taken`` (words, repeats
    counted; at most ``repeats`` times ``size``) and ``row_key``.  A null text
    has no words; null is a source of its own.  Equal rows count one by one.
    """
    text, doc_id = docs["text"].cast("string"), docs["doc_id"].cast("long")
    sized = stored(docs.select(doc_id.alias("doc_id"), docs["source"].cast("string").alias("source"),
                               n_words(text).alias("size"), row_key(doc_id, text).alias("row_key")), "sizes")
    shards = max(1, -(-sized.count() // shard_docs))
    dealt = sized.withColumn("shard", F.pmod(F.xxhash64("row_key", F.lit(seed)), F.lit(shards)))
    parts = dealt.groupBy("shard", "source").agg(F.sum("size").alias("part_size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")),
                             weights, share, repeats)
    seats = F.round(F.sum("target").over(Window.partitionBy("shard")) / block_words).cast("long")
    totals = apportion(targets.withColumn("shard", F.lit(0)).withColumn("votes", F.col("target")).withColumn(
        "seats", seats)).withColumn("total", F.least(F.col("quota") * block_words, F.col("source_size") * repeats))
    # differences of running totals lose nothing to rounding, however small a shard's part is
    until = F.sum("part_size").over(Window.partitionBy("source").orderBy("shard"))
    due = lambda size: F.expr(
        f"coalesce(cast(total as decimal(18, 0)) * cast({size} as decimal(18, 0)) div nullif(source_size, 0), 0)")
    quotas = parts.withColumn("until", until).alias("p").join(
        totals.drop("shard").alias("t"), F.expr("p.source <=> t.source")).select(
        "shard", "p.source", "part_size", "source_size", "target",
        (due("until") - due("until - part_size")).alias("words"))
    line = Window.partitionBy("shard", "source").orderBy(F.xxhash64("row_key", F.lit(seed + 1)), "row_key")
    placed = dealt.withColumn("before", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    rounds = F.when(F.col("part_size") > 0, F.floor(F.col("words") / F.col("part_size"))).otherwise(0)
    rest = F.col("words") - rounds * F.col("part_size") - F.col("before")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.alias("d").join(
        quotas.alias("q"), F.expr("d.shard = q.shard and d.source <=> q.source")).select(
        "doc_id", "d.source", "size", "source_size", "target", taken.cast("long").alias("taken"), "row_key")


def take_words(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The texts that a mix takes, with all columns of ``docs``.

    A document comes once for each whole time it is taken; a part of it is
    its first words, joined by one space.
    """
    text = docs["text"].cast("string")
    rows = docs.select(row_key(docs["doc_id"].cast("long"), text).alias("row_key"), F.struct("*").alias("doc"))
    # full copies of a row share a key: their takes are added up and dealt to one of them
    takes = mix.groupBy("row_key").agg(F.sum("taken").alias("taken"), F.max("size").alias("size")).filter("taken > 0")
    first = F.row_number().over(Window.partitionBy("row_key").orderBy(F.lit(1)))
    whole = F.floor(F.col("taken") / F.col("size"))
    lengths = F.concat(F.array_repeat(F.col("size"), whole.cast("int")),
                       F.filter(F.array(F.col("taken") % F.col("size")), lambda n: n > 0))
    part = F.array_join(F.slice(F.regexp_extract_all("doc.text", F.lit(WORD), F.lit(0)), 1, F.col("n").cast("int")), " ")
    return (
        rows.join(takes, "row_key").withColumn("copy", first).filter("copy = 1")
        .withColumn("n", F.explode(lengths))
        .select(*[F.when(F.col("n") < F.col("size"), part).otherwise(F.col("doc.text")).alias(c) if c == "text"
                  else F.col(f"doc.`{c}`") for c in docs.columns]))
