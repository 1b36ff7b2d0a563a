"""Resharding: fewest bytes moved, near-equal shards, gapless slots. Texts are made up for the test."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lodestar.llm import sharding


def test_transfers_move_no_more_than_what_does_not_fit():
    rng = random.Random(2)
    for _ in range(200):
        old = [rng.randint(0, 50) for _ in range(rng.randint(1, 6))]
        new = [rng.randint(0, 60) for _ in range(rng.randint(1, 6))]
        new[-1] += max(0, sum(old) - sum(new))
        flows = sharding.cheapest_transfers(old, new)
        assert [sum(f for (i, _), f in flows.items() if i == k) for k in range(len(old))] == old
        assert all(sum(f for (_, j), f in flows.items() if j == k) <= new[k] for k in range(len(new)))
        stays = sum(min(a, b) for a, b in zip(old, new))
        assert sum(f for (i, j), f in flows.items() if i != j) == sum(old) - stays
    with pytest.raises(ValueError):
        sharding.cheapest_transfers([5], [4])


def test_many_shards_are_solved_at_once():
    rng = random.Random(4)
    old = [rng.randint(0, 10**12) for _ in range(10_000)]
    new = [sum(old) // 12_000 + 1] * 12_000
    flows = sharding.cheapest_transfers(old, new)
    assert sum(f for (i, j), f in flows.items() if i != j) == sum(max(0, a - b) for a, b in zip(old, new))
    assert len(flows) < 32_000


def test_every_row_has_a_slot_and_changed_shards_are_written(spark, scratch):
    rng = random.Random(9)
    rows = [(i, "é" * rng.randint(0, 60), min(3, rng.randint(0, 9))) for i in range(3000)] + [(None, None, 0),
        (None, None, 0), (5, "x", 1), (5, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, old_shard int").withColumn("block",
        F.lit("b")).repartition(5)
    plan = sharding.plan_blocks(docs, 5)
    corpus = sharding.rewrite_shards(docs, plan, f"{scratch}/new")
    out = sharding.list_slots(corpus, plan).collect()
    assert sorted((str(r.doc_id), r.size, r.text_crc32, r.old_shard) for r in out) == sorted(
        (str(d), len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), s) for d, t, s in rows)
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in out:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert set(sizes) == set(range(5)) and max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values()) / 5
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())

    written = spark.read.parquet(f"{scratch}/new")
    assert set(written.columns) == {"doc_id", "text", "block", "old_shard", "shard"}
    assert written.where("block <> 'b'").count() == 0
    changed = {s for r in out if r.old_shard != r.shard for s in (r.old_shard, r.shard)}
    assert {r[0]: r[1] for r in written.groupBy("shard").count().collect()} == {s: len(slots[s]) for s in changed}


def test_shards_that_fit_are_not_written(spark, scratch):
    rows = [(i, "x" * 9, s) for s, n in enumerate((3000, 2000, 1000)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, old_shard int")
    corpus = sharding.rewrite_shards(docs, sharding.plan_blocks(docs, 3), f"{scratch}/some")
    assert {r.shard for r in spark.read.parquet(f"{scratch}/some").select("shard").distinct().collect()} == {0, 2}
    assert corpus.count() == 6000 and corpus.where("shard = 1 and old_shard = 1").count() == 2000


def test_nothing_moves_between_equal_shards_and_empty_tables(spark, scratch):
    docs = spark.createDataFrame([(i, "same", i % 2) for i in range(40)], "doc_id bigint, text string, old_shard int")
    for rows, shards, found in ((docs, 2, 40), (docs.limit(0), 3, 0)):
        plan = sharding.plan_blocks(rows, shards)
        out = sharding.list_slots(sharding.rewrite_shards(rows, plan, f"{scratch}/same{shards}"), plan)
        assert out.count() == found and out.where("old_shard <> shard").count() == 0
