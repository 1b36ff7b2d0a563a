"""Triangles, cores and strongest paths against SQL and plain searches."""

from __future__ import annotations

import heapq
import os
import random
from collections import Counter, defaultdict

import pytest
from lodestar.plans import closeness
from lodestar.plans.graph import load_adjacency
from tests.oracle import assert_same_rows


def peel(links: set[tuple[int, int]]) -> dict[int, int]:
    near = defaultdict(set)
    for a, b in links:
        if a != b:
            near[a].add(b), near[b].add(a)
    core, k = {}, 0
    while near:
        v = min(near, key=lambda x: len(near[x]))
        k = core[v] = max(k, len(near[v]))
        for u in near.pop(v):
            near[u].discard(v)
    return core


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_triangles_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(closeness.run_graph_triangles(spark, data_dir), data_dir, closeness.GRAPH_TRIANGLES_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cores_and_paths_of_the_whole_graph(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    lines = [(r.id, r.neighbors) for r in load_adjacency(spark, data_dir).collect()]
    vertices = {v for i, near in lines for v in (i, *near)}
    core = peel({(i, v) for i, near in lines for v in near})
    assert {r.id: r.core for r in closeness.run_graph_cores(spark, data_dir).collect()} == {v: core.get(v, 0) for v in vertices}

    steps = defaultdict(Counter)
    for i, near in lines:
        steps[i].update(near)
    cost, heap = {}, [(0.0, 5306)]
    while heap:
        c, v = heapq.heappop(heap)
        if v not in cost:
            cost[v] = c
            for u, n in steps[v].items():
                heapq.heappush(heap, (c + 1 / n, u))
    got = {r.id: r for r in closeness.run_strongest_paths(spark, data_dir).collect()}
    assert {i: r.cost for i, r in got.items()} == pytest.approx(cost)
    assert got[5306].previous_id is None and got[5306].cost == 0
    for i, r in got.items():
        assert i == 5306 or r.cost == pytest.approx(got[r.previous_id].cost + 1 / steps[r.previous_id][i])
