"""Neighbour search against a comparison with all vectors. The vectors are made up for the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from lodestar.llm import neighbours
from lodestar.llm.neighbours import nearest_neighbours


def exact(ids, x, query, k=10):
    d = np.sqrt(((x - x[ids.index(query)]) ** 2).sum(axis=1))
    return sorted((d[i], v) for i, v in enumerate(ids) if v != query)[:k]


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    x = (centres[rng.integers(0, 12, 4000)] + 0.5 * rng.standard_normal((4000, 16))).astype(np.float32).astype(float)
    ids = list(range(4000))
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, x)],
                                 "vec_id bigint, embedding array<float>").repartition(4)
    out = nearest_neighbours(docs, F.col("vec_id") % 100 == 0).collect()
    assert len(out) == 400
    hits = 0
    for query in range(0, 4000, 100):
        want = exact(ids, x, query)
        got = sorted((r.rank, r.vec_id, r.score) for r in out if r.query_id == query)
        assert [g[0] for g in got] == list(range(1, 11))
        hits += len({g[1] for g in got} & {w[1] for w in want})
        assert all(abs(s - np.sqrt(((x[v] - x[query]) ** 2).sum())) < 1e-9 for _, v, s in got)
    assert hits / 400 >= 0.95


def test_odd_vectors_and_equal_ones(spark):
    rows = [(i, [1.0, 0.0]) for i in range(1, 40)] + [(100, [1.0, 1.0]), (200, [1.0, 0.0]), (300, None),
                                                      (400, [0.0, 0.0]), (500, [float("nan"), 1.0]),
                                                      (600, [None, 1.0]), (700, [float("inf"), 1.0]), (800, [1.0]),
                                                      (None, [1.0, 2.0]), (100, [1.0, 1.0])]
    docs = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumn("id", F.lit(1))
    out = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in nearest_neighbours(docs,
        F.col("vec_id") % 100 == 0).collect())
    assert out == [(q, k, k, d) for q, d in ((100, 1.0), (200, 0.0)) for k in range(1, 11)]
    assert nearest_neighbours(docs.limit(0), F.lit(True)).count() == 0
    assert nearest_neighbours(docs.where("vec_id = 100"), F.lit(True)).count() == 0


def test_a_narrow_search_widens_until_it_finds_enough(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BEAM", 2)
    x = np.random.default_rng(5).standard_normal((1500, 12))
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    out = neighbours.nearest_neighbours(docs, F.col("vec_id") % 100 == 0).collect()
    hits = sum(len({v for _, v in exact(list(range(1500)), x, query)} & {r.vec_id for r in out if r.query_id == query})
               for query in range(0, 1500, 100))
    assert hits >= neighbours.RECALL * 150


def test_what_a_search_misses_is_found_by_comparing_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BEAM", 2)
    monkeypatch.setattr(neighbours, "BLOCK", 400)
    x = np.random.default_rng(8).standard_normal((1500, 12))
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    out = neighbours.nearest_neighbours(docs, F.col("vec_id") % 3 == 0).collect()
    for query in range(0, 1500, 3):
        got = sorted((r.rank, r.vec_id) for r in out if r.query_id == query)
        assert [v for _, v in got] == [v for _, v in exact(list(range(1500)), x, query)]
