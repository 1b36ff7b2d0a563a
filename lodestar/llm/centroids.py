"""Exact k-means (Lloyd) over integer vectors that are split by dimension.

Vectors are stored in blocks of columns. A task computes the exact partial distances between a block
and the same columns of the centroids; partial distances of a vector are added up across its blocks, and
the least sum names its cluster. Then every block of columns adds up its own vectors by cluster and moves its own
slice of the centroids. So a task holds neither whole vectors nor whole centroids, however many dimensions there are.

Rows travel in batches: one row of the tables here holds the same columns of many vectors.
All arithmetic is in 64-bit integers, so results don't depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.joins import materialize

BLOCK_COLUMNS = 32
BATCH_VECTORS = 4096  # whose columns travel in one row
ROUNDS = 5
_EXACT = 1 << 53  # doubles hold all integers up to here


def _split(columns: int, dimension: int):
    """Rows of ``(batch, block, ids, data)``; ids only go with the first block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = TaskContext.get().partitionId() << 32
        for rows in batches:
            for start in range(0, len(rows), BATCH_VECTORS):
                some = rows.slice(start, BATCH_VECTORS)
                x = some["vector"].flatten().to_numpy().reshape(len(some), dimension)
                parts = [x[:, c:c + columns] for c in range(0, dimension, columns)]
                yield pa.record_batch([
                    pa.array([batch] * len(parts), pa.int64()), pa.array(range(len(parts)), pa.int32()),
                    pa.array([some["vec_id"].to_pylist(), *[None] * (len(parts) - 1)], pa.list_(pa.int64())),
                    pa.array([p.astype("<i8").tobytes() for p in parts], pa.binary())], ["batch", "block", "ids", "data"])
                batch += 1
    return run


def _columns(data: bytes, width: int) -> np.ndarray:
    return np.frombuffer(data, "<i8").reshape(-1, width)


def partial_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two integer matrices, exactly."""
    most = int(max(np.abs(x).max(initial=0), np.abs(centres).max(initial=0)))
    if 4 * most * most * x.shape[1] < _EXACT:
        x, centres = x.astype(float), centres.astype(float)  # fast products that are exact up to this size
    return ((x * x).sum(1)[:, None] + (centres * centres).sum(1) - 2 * (x @ centres.T)).astype(np.int64)


def _assign(blocks: DataFrame, centres: np.ndarray, columns: int) -> DataFrame:
    """``batch``, ``ids``, ``clusters`` and ``distances`` (both packed) of every batch of vectors."""
    shared = blocks.sparkSession.sparkContext.broadcast(
        [np.ascontiguousarray(centres[:, c:c + columns]) for c in range(0, centres.shape[1], columns)])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row in rows.to_pylist():
                centre = shared.value[row["block"]]
                sums = partial_distances(_columns(row["data"], centre.shape[1]), centre)
                yield pa.record_batch([[row["batch"]], pa.array([row["ids"]], pa.list_(pa.int64())), [sums.tobytes()]],
                                      ["batch", "ids", "sums"])

    def nearest(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(s.as_py(), np.int64) for s in group["sums"]).reshape(-1, len(centres))
        cluster = total.argmin(axis=1)  # the first of equals
        distance = np.take_along_axis(total, cluster[:, None], axis=1).ravel()
        return pa.table({"batch": group["batch"][:1], "ids": group["ids"].drop_null(),
                         "clusters": [cluster.astype("<i4").tobytes()], "distances": [distance.astype("<i8").tobytes()]})

    return (blocks.select("batch", "block", "ids", "data")
            .mapInArrow(partial, "batch bigint, ids array<bigint>, sums binary").groupBy("batch")
            .applyInArrow(nearest, "batch bigint, ids array<bigint>, clusters binary, distances binary"))


def _move(blocks: DataFrame, clusters: DataFrame, centres: np.ndarray, columns: int) -> np.ndarray:
    """Every block moves its slice of the centroids to the floored means of their vectors."""
    k, dimension = centres.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for rows in batches:
            for row in rows.to_pylist():
                cluster = np.frombuffer(row["clusters"], "<i4")
                x = _columns(row["data"], min(columns, dimension - row["block"] * columns))
                order = np.argsort(cluster, kind="stable")
                held, first = np.unique(cluster[order], return_index=True)
                mine = sums.setdefault(row["block"], np.zeros((k, x.shape[1] + 1), np.int64))
                mine[held, :-1] += np.add.reduceat(x[order], first)
                mine[:, -1] += np.bincount(cluster, minlength=k)
        for block, total in sums.items():
            yield pa.record_batch([pa.array([block] * k, pa.int32()), pa.array(range(k), pa.int32()),
                                   pa.array(total.tolist(), pa.list_(pa.int64()))], ["block", "cluster", "sums"])

    each = (blocks.join(clusters.select("batch", "clusters"), "batch").select("block", "data", "clusters")
            .mapInArrow(add_up, "block int, cluster int, sums array<bigint>")
            .select("block", "cluster", F.posexplode("sums").alias("column", "value"))
            .groupBy("block", "cluster", "column").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")))
    sums = {(r.block, r.cluster, r.column): int(r.value) for r in each.collect()}  # k numbers for each dimension
    moved = centres.copy()
    for (block, cluster, column), value in sums.items():
        width = min(columns, dimension - block * columns)
        if column < width and (count := sums[block, cluster, width]):
            moved[cluster, block * columns + column] = value // count
    return moved


def cluster_vectors(vectors: DataFrame, start: np.ndarray, rounds: int = ROUNDS,
                    columns: int = BLOCK_COLUMNS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and ``distance`` (squared) of every vector, and the final centroids.

    ``vectors`` needs ``vec_id`` and ``vector`` (integers, as many as ``start`` has columns); other columns are
    ignored, and repeated rows are vectors of their own. ``start`` holds the first centroids, one a row. In each round
    every vector goes to the nearest centroid (of equally near ones the first), then every centroid that has vectors
    moves to their mean, rounded down. At the end the vectors are assigned once more. Squared distances have to fit
    64 bits. Without vectors, or without centroids, the result is empty.
    """
    spark = vectors.sparkSession
    if not len(start):
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint"), start
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("vector").cast("array<bigint>").alias("vector"))
    written = materialize(rows.mapInArrow(_split(columns, start.shape[1]),
                                          "batch bigint, block int, ids array<bigint>, data binary"), "vector_blocks")
    # Kept where the joins need them, so that rounds move clusters and partial distances but no vectors.
    blocks = written.repartition("batch").persist(StorageLevel.DISK_ONLY)
    centres = start.astype(np.int64)
    try:
        for _ in range(rounds):
            centres = _move(blocks, materialize(_assign(blocks, centres, columns), "vector_clusters"), centres, columns)
        last = materialize(_assign(blocks, centres, columns), "vector_clusters")
    finally:
        blocks.unpersist()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for i in range(len(rows)):
                yield pa.record_batch([rows["ids"][i].values, np.frombuffer(rows["clusters"][i].as_py(), "<i4"),
                                       np.frombuffer(rows["distances"][i].as_py(), "<i8")],
                                      ["vec_id", "cluster", "distance"])

    return last.select("ids", "clusters", "distances").mapInArrow(
        unpack, "vec_id bigint, cluster int, distance bigint"), centres
