"""Even out shards by moving as few bytes as possible (minimum-cost flow)."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestat.llm.phrases import row_key


def cheapest_flow(surplus: Sequence[int], room: Sequence[int],
                  cost: Callable[[int, int], int] = lambda a, b: 1) -> dict[tuple[int, int], int]:
    """Bytes to send from each shard to each other one so that all surplus finds room at least cost.

    Successive shortest paths over shards: senders, receivers, and what has
    been sent so far, which a later path may send back.  ``cost`` is the price
    of a byte; by default all moves cost the same, so the fewest bytes move.
    """
    surplus, room = list(surplus), list(room)
    if sum(surplus) > sum(room):
        raise ValueError("the shards have too little room")
    sent: dict[tuple[int, int], int] = {}
    givers, takers = range(len(surplus)), range(len(room))
    while any(surplus):
        far = {("from", a): (0, None) for a in givers if surplus[a]}
        for _ in range(2 * len(surplus)):
            changed = False
            for a in givers:
                if ("from", a) in far:
                    for b in takers:
                        price = far["from", a][0] + cost(a, b)
                        if a != b and price < far.get(("to", b), (float("inf"),))[0]:
                            far["to", b] = (price, ("from", a))
                            changed = True
            for (a, b), amount in sent.items():
                if amount and ("to", b) in far:
                    price = far["to", b][0] - cost(a, b)
                    if price < far.get(("from", a), (float("inf"),))[0]:
                        far["from", a] = (price, ("to", b))
                        changed = True
            if not changed:
                break
        end = min((b for b in takers if room[b] and ("to", b) in far), key=lambda b: (far["to", b][0], b))
        path, node = [], ("to", end)
        while node is not None:
            path.append(node)
            node = far[node][1]
        path.reverse()
        amount = min([surplus[path[0][1]], room[end]] + [
            sent[b[1], a[1]] for a, b in zip(path, path[1:]) if a[0] == "to"])
        for a, b in zip(path, path[1:]):
            if a[0] == "from":
                sent[a[1], b[1]] = sent.get((a[1], b[1]), 0) + amount
            else:
                sent[b[1], a[1]] -= amount
        surplus[path[0][1]] -= amount
        room[end] -= amount
    return {move: amount for move, amount in sent.items() if amount}


def plan_moves(blocks: list[tuple[int, int, int]], capacities: Sequence[int]) -> dict[tuple[int, int], int]:
    """New shard of every block that moves; blocks are (shard, block, bytes).

    The flow says how many bytes each shard sends where.  Whole blocks make
    it up, the largest that still fits first, so what is left over is smaller
    than the smallest block of the sender.
    """
    held = [0] * len(capacities)
    for shard, _, size in blocks:
        held[shard] += size
    flow = cheapest_flow([max(0, h - c) for h, c in zip(held, capacities)],
                         [max(0, c - h) for h, c in zip(held, capacities)])
    wanted: dict[int, list[tuple[int, int]]] = {}
    for (sender, to), amount in flow.items():
        heapq.heappush(wanted.setdefault(sender, []), (-amount, to))
    moves = {}
    for shard, block, size in sorted(blocks, key=lambda x: (-x[2], x[0], x[1])):
        open_sends = wanted.get(shard)
        if open_sends and size <= -open_sends[0][0]:
            amount, to = open_sends[0]
            moves[shard, block] = to
            heapq.heapreplace(open_sends, (amount + size, to))
    return moves


def text_bytes(text: Column) -> Column:
    """Size of a document: the UTF-8 bytes of its text and one more."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _written(rows: DataFrame, path: str) -> DataFrame:
    """Write one folder for each shard; return what lies there."""
    rows.write.partitionBy("shard").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_shards(docs: DataFrame, shards: int, path: str, blocks: int = 4096) -> DataFrame:
    """Write documents into ``shards`` folders by a hash of their text, so equal texts lie together.

    Each file row is ``doc`` (all columns of the input) with its ``size``,
    ``row_key`` and ``block``: the part of a shard that moves as one.  Blocks
    are dealt by row, not by text, so a text with very many copies can be
    shared out between shards; only full copies of a row stay together.
    """
    text = docs["text"].cast("string")
    key = row_key(docs["doc_id"].cast("long"), text)
    return _written(docs.select(
        F.struct("*").alias("doc"), text_bytes(text).alias("size"), key.alias("row_key"),
        # without an id the key is the hash that chose the shard, so other bits of it choose the block
        F.pmod(F.shiftright(key, 16), F.lit(blocks)).alias("block"),
        F.pmod(F.xxhash64(text), F.lit(shards)).cast("int").alias("shard")), path)


def reshard(old: DataFrame, capacities: Sequence[float], path: str) -> DataFrame:
    """Rebalance what ``write_shards`` returned; return all documents from the files that now hold them.

    ``capacities`` are the shares of all bytes that the shards should hold.
    Only shards that give blocks away are written anew, under ``path``,
    with the blocks that others receive; all other files stay as they are.
    The plan handles blocks (at most 4,096 a shard), not documents, and is
    small enough to be sent to every task.

    Returns ``doc``, ``size``, ``row_key``, ``shard``, and what ``with_slots`` needs.
    """
    blocks = old.groupBy("shard", "block").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("docs"))
    known = sorted((r.shard, r.block, r["size"], r.docs) for r in blocks.collect())
    total, scale = sum(b[2] for b in known), sum(capacities)
    ends = [round(total * sum(capacities[:i]) / scale) for i in range(len(capacities) + 1)]
    moves = plan_moves([b[:3] for b in known], [b - a for a, b in zip(ends, ends[1:])])
    filled = [0] * len(capacities)
    plan = []
    for shard, block, _, docs in known:
        to = moves.get((shard, block), shard)
        plan.append((shard, block, to, filled[to]))
        filled[to] += docs
    table = F.broadcast(old.sparkSession.createDataFrame(plan, "old int, old_block long, shard int, first long"))
    senders = sorted({shard for shard, _ in moves})
    given = old.filter(F.col("shard").isin(senders)).alias("d").join(
        table.alias("p"), F.expr("d.shard = p.old and d.block = p.old_block"))
    files = old.filter(~F.col("shard").isin(senders)).withColumn("old", F.col("shard"))
    if senders:
        files = files.unionByName(_written(given.select(
            "doc", "size", "row_key", "block", F.col("d.shard").alias("old"), "p.shard"), path))
    return files.alias("d").join(
        table.select("old", "old_block", "first").alias("p"), F.expr("d.old = p.old and d.block = p.old_block")).select(
        "doc", "size", "row_key", "d.shard", "d.old", "block", "first")


def with_slots(files: DataFrame) -> DataFrame:
    """Number the documents of each shard from 0 without gaps, as ``slot``.

    Each block has its first number from the plan, so no shard is sorted as a
    whole.  Select the columns you need before: they are shuffled.
    """
    inside = F.row_number().over(Window.partitionBy("old", "block").orderBy("row_key")) - 1
    return files.withColumn("slot", (F.col("first") + inside).cast("long")).drop("old", "block", "first")
