"""Moving a sharded corpus to new shard sizes with the fewest bytes moved.

How much goes from each old shard to each new one is a minimum-cost flow: a byte that stays
costs nothing, a byte that moves costs one. The flow network has one node per shard; everything
that grows with the corpus stays in Spark. Rows are hashed into a fixed number of blocks per
shard, whole blocks are moved along the flows, and only shards that lose or gain rows are rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.joins import materialize

BLOCKS = 4096  # per old shard


def cheapest_transfers(sizes: list[int], capacities: list[int]) -> dict[tuple[int, int], int]:
    """Bytes to go from each old to each new shard, moving as few as possible.

    Old and new shards of the same number are the same place. The cheapest paths of the flow are taken first:
    whatever fits stays. Every byte left then costs one wherever it goes, and sending back what stays would save
    nothing, so the largest surplus goes to the largest room, which keeps the number of transfers low.
    """
    if sum(capacities) < sum(sizes):
        raise ValueError("the new shards are too small for the corpus")
    flow = {(i, i): min(pair) for i, pair in enumerate(zip(sizes, capacities)) if min(pair)}
    left = sorted((size - flow.get((i, i), 0), i) for i, size in enumerate(sizes))
    room = sorted((size - flow.get((i, i), 0), i) for i, size in enumerate(capacities))
    while left:
        surplus, old = left.pop()
        while surplus:
            free, new = room.pop()
            amount = min(surplus, free)
            flow[old, new] = amount
            surplus -= amount
            if free > amount:
                room.append((free - amount, new))
    return flow


def _size() -> Column:
    """UTF-8 bytes of the text and a line end."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint")


def _block(docs: DataFrame) -> Column:
    return F.pmod(F.xxhash64(docs["doc_id"], docs["text"]), F.lit(BLOCKS)).cast("int")


def plan_blocks(docs: DataFrame, shards: int) -> DataFrame:
    """Which shard each block of rows goes to, for ``shards`` shards of near-equal size.

    ``docs`` needs ``doc_id``, ``text`` and ``old_shard`` (0 and up). Returns at most ``BLOCKS`` rows
    per old shard: ``old_shard``, ``block``, ``shard`` and ``n``, the number of rows.
    """
    blocks = materialize(docs.groupBy("old_shard", _block(docs).alias("block")).agg(
        F.sum(_size()).alias("bytes"), F.count(F.lit(1)).alias("n")), "shard_blocks")
    found = {r.old_shard: r.bytes for r in blocks.groupBy("old_shard").agg(F.sum("bytes").alias("bytes")).collect()}
    sizes = [found.get(i, 0) for i in range(max(found, default=0) + 1)]
    total = sum(sizes)
    flows = cheapest_transfers(sizes, [total // shards + (i < total % shards) for i in range(shards)])

    # An old shard's blocks line up, largest first, so that cuts fall between small ones; what stays comes first.
    cuts, ends = [], [0] * len(sizes)
    for (old, new), amount in sorted(flows.items(), key=lambda x: (x[0][0] != x[0][1], x[0])):
        cuts.append((old, ends[old], ends[old] + amount, new))
        ends[old] += amount
    cuts = docs.sparkSession.createDataFrame(cuts, "old_shard int, low bigint, high bigint, shard int")
    line = Window.partitionBy("old_shard").orderBy(F.desc("bytes"), "block")
    middle = F.sum("bytes").over(line.rowsBetween(Window.unboundedPreceding,
                                                  0)) - (F.col("bytes") / 2).cast("bigint") - 1
    placed = blocks.withColumn("middle", F.greatest(middle, F.lit(0))).join(cuts, "old_shard")
    return materialize(placed.where("middle >= low and middle < high").select("old_shard", "block", "shard", "n"),
                       "shard_plan")


def rewrite_shards(docs: DataFrame, plan: DataFrame, path: str) -> DataFrame:
    """Writes new versions of the shards that change, as ``path/shard=N``, and returns the whole corpus as it now lies.

    Shards that neither lose nor gain rows are not written; their rows are read from where they were. The result has the
    columns of ``docs`` and ``shard``, which replaces a column of that name.
    """
    moved = plan.where("old_shard <> shard").select(F.explode(F.array("old_shard", "shard")).alias("changed")).distinct()
    moved = materialize(moved, "changed_shards")
    kept = [c for c in docs.columns if c.lower() != "shard"]
    docs = docs.select(*kept)
    place = (docs["old_shard"] == plan["old_shard"]) & (_block(docs) == plan["block"])
    rows = (docs.join(moved, docs["old_shard"] == moved["changed"], "left_semi").join(plan, place)
            .select(*[docs[c] for c in kept], plan["shard"]))
    rows.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    written = docs.sparkSession.read.schema(rows.schema).parquet(path)
    same = docs.join(moved, docs["old_shard"] == moved["changed"], "left_anti")
    return written.select(*kept, "shard").union(same.select(*kept, F.col("old_shard").alias("shard")))


def list_slots(corpus: DataFrame, plan: DataFrame) -> DataFrame:
    """One row per row of a rewritten corpus: ``doc_id``, ``size``, ``text_crc32``, ``old_shard``, ``shard`` and ``slot``.

    Slots number each shard's rows from 0 without gaps. A null text has size 1 and the checksum of nothing;
    rows without an id and repeated rows have slots of their own.
    """
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = plan.groupBy("shard", "block").agg(F.sum("n").alias("n")).select(
        "shard", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first_slot"))
    crc = F.crc32(F.coalesce(F.col("text").cast("binary"), F.lit(b"")))
    rows = corpus.select("doc_id", _size().alias("size"), crc.alias("text_crc32"), "old_shard", "shard",
                         _block(corpus).alias("block"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32"))
    return (rows.join(materialize(first, "first_slots"), ["shard", "block"])
            .withColumn("slot", F.col("first_slot") + within - 1)
            .select("doc_id", "size", "text_crc32", "old_shard", "shard", "slot"))
