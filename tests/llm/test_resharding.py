"""Flows, blocks and files of resharding."""

import itertools
import random

from pyspark.sql import functions as F

from cinestat.llm.resharding import cheapest_flow, plan_moves, reshard, with_slots, write_shards
from cinestat.session import run_path


def test_flow_is_cheapest():
    rng = random.Random(1)
    for _ in range(40):
        surplus, room = [rng.randint(0, 2), 0, rng.randint(0, 2), 0], [0, rng.randint(1, 3), 0, rng.randint(1, 3)]
        while sum(surplus) > sum(room):
            room[1] += 1
        price = {(a, b): rng.randint(1, 9) for a in range(4) for b in range(4)}
        flow = cheapest_flow(surplus, room, lambda a, b: price[a, b])
        units = [a for a in range(4) for _ in range(surplus[a])]
        best = min(sum(price[a, b] for a, b in zip(units, to)) for to in itertools.product((1, 3), repeat=len(units))
                   if all(to.count(b) <= room[b] for b in (1, 3)))
        assert sum(price[m] * n for m, n in flow.items()) == best
        assert all(sum(n for (a, _), n in flow.items() if a == s) == surplus[s] for s in range(4))


def test_moves_only_the_surplus():
    blocks = [(0, i, 10) for i in range(20)] + [(1, i, 10) for i in range(4)] + [(2, 0, 0)]
    moves = plan_moves(blocks, [80, 80, 80])
    assert len(moves) == 12 and {a for a, _ in moves} == {0}
    assert sorted(list(moves.values()).count(to) for to in (1, 2)) == [4, 8]


def test_files_hold_every_document_once(spark):
    rng = random.Random(2)
    rows = [(i, "copy of one text" if i % 3 == 0 else "x" * rng.randint(0, 400), i) for i in range(1200)]
    rows += [(5000, None, 1), (5001, "", 2), (5001, "", 2), (None, "no id", 3), (5002, "long " * 2000, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(4)
    old = write_shards(docs, 4, run_path(spark, "test"), blocks=192)
    found = with_slots(reshard(old, [1, 1, 2, 1], run_path(spark, "test")))
    assert found.select("doc.*").exceptAll(docs).count() == 0 and found.count() == len(rows)
    sizes = dict(found.groupBy("shard").agg(F.sum("size")).collect())
    total = sum(len(t or "") + 1 for _, t, _ in rows)
    assert all(abs(sizes[s] - total * part / 5) < 0.01 * total for s, part in enumerate([1, 1, 2, 1]))
    for shard, slots in found.groupBy("shard").agg(F.sort_array(F.collect_list("slot"))).collect():
        assert slots == list(range(len(slots)))


def test_one_long_text_holds_a_third_of_all_bytes(spark):
    rng = random.Random(3)
    rows = [(i, chr(97 + i % 26) * rng.randint(1, 2000)) for i in range(1200)]
    rows += [(2000 + i, "one long text " * 150) for i in range(sum(len(t) for _, t in rows) // 4200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = reshard(write_shards(docs, 8, run_path(spark, "test")), [1] * 8, run_path(spark, "test"))
    assert found.select("doc.*").exceptAll(docs).count() == 0 and found.count() == len(rows)
    sizes = dict(found.groupBy("shard").agg(F.sum("size")).collect())
    total = sum(len(t) + 1 for _, t in rows)
    assert len(sizes) == 8 and all(abs(size - total / 8) < 0.005 * total for size in sizes.values())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert reshard(write_shards(docs, 3, run_path(spark, "test")), [1, 1, 1], run_path(spark, "test")).collect() == []
