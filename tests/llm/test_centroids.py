"""Clusters of vectors against plain k-means on Python integers. All vectors are made up for the test."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from lodestar.llm import centroids, queries


def plain(vectors: dict[int, list[int]], centres: list[list[int]], rounds: int):
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min((far(v, c), i) for i, c in enumerate(centres))
    for _ in range(rounds):
        held = {}
        for v in vectors.values():
            held.setdefault(nearest(v)[1], []).append(v)
        centres = [[sum(x) // len(held[i]) for x in zip(*held[i])] if i in held else c for i, c in enumerate(centres)]
    return {i: nearest(v)[::-1] for i, v in vectors.items()}, centres


@pytest.mark.parametrize("scale", [3, 1 << 26])  # many ties; too large for doubles
def test_equals_plain_kmeans(spark, monkeypatch, scale):
    monkeypatch.setattr(centroids, "BATCH_VECTORS", 7)
    x = np.random.default_rng(1).integers(-scale, scale, (150, 5))
    x[:40] = x[0]  # repeated vectors
    vectors = {i: v for i, v in enumerate(x.tolist())}
    start = [*x[[0, 1, 50, 60]].tolist(), [9 * scale] * 5]  # one centroid stays empty
    rows = [(i, v, "x", 1) for i, v in vectors.items()]
    df = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>, batch string, block int").repartition(4)
    got, centres = centroids.cluster_vectors(df, np.array(start), rounds=3, columns=2)
    wanted, moved = plain(vectors, start, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in got.collect()} == wanted
    assert centres.tolist() == moved
    assert centroids.cluster_vectors(df.limit(0), np.array(start), 1)[0].count() == 0
    assert centroids.cluster_vectors(df, np.empty((0, 5)), 1)[0].count() == 0


def test_clusters_of_a_table(spark, scratch):
    x = np.random.default_rng(2).standard_normal((90, 64)).astype(np.float32).tolist()
    odd = [None, [], [1.0], [1.0] * 63, [float("nan")] * 64, [float("inf")] + [0.0] * 63, [None] + [0.0] * 63, [0.0] * 64]
    rows = [(i * 3, v) for i, v in enumerate([*x, *odd])]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    kept = {i: [math.floor(256 * c) for c in v] for i, v in rows[:90] + rows[-1:]}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    wanted, centres = plain(kept, [kept[i] for i in order[:40]], 5)
    got = queries.vector_clusters(spark, scratch).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == wanted
    for r in got:
        assert r.inertia == sum(d for _, d in wanted.values())
        assert r.cluster_inertia == sum(d for c, d in wanted.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()
