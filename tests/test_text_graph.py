"""Word-count and graph jobs: DuckDB statements, brute-force searches and small graphs."""

from __future__ import annotations

import os
import re
from collections import defaultdict, deque

import duckdb
import pytest

from lodestar.operators import graph as g
from lodestar.plans import graph, text
from tests.oracle import assert_same_rows

CASES = [
    (text, "run_word_count", "WORD_COUNT_SQL"),
    (text, "run_top_words", "TOP_WORDS_SQL"),
    (text, "run_word_count_by_language", "WORD_COUNT_BY_LANGUAGE_SQL"),
    (graph, "run_vertex_names", "VERTEX_NAMES_SQL"),
    (graph, "run_vertex_adjacency", "VERTEX_ADJACENCY_SQL"),
    (graph, "run_vertex_degrees", "VERTEX_DEGREES_SQL"),
    (graph, "run_degree_ranking", "DEGREE_RANKING_SQL"),
    (graph, "run_graph_one_hop", "GRAPH_ONE_HOP_SQL"),
    (graph, "run_edges_into_target", "EDGES_INTO_TARGET_SQL"),
    (graph, "run_hop_distances", "HOP_DISTANCES_SQL"),
    (graph, "run_degrees_of_separation", "DEGREES_OF_SEPARATION_SQL"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, data_root, folder, module, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(getattr(module, job)(spark, data_dir), data_dir, getattr(module, sql))


def python_edges(data_dir):
    """Graph lines parsed in plain Python, as an independent brute-force check."""
    adj = []
    for (value,) in duckdb.sql(f"select value from '{data_dir}/graph_lines.parquet'").fetchall():
        toks = re.findall(r"[^ \t]+", value)
        if toks and all(re.fullmatch(r"[+-]?[0-9]+", t) for t in toks):
            ids = [int(t) for t in toks]
            adj.append((ids[0], ids[1:]))
    return adj


def bfs(adj, source, max_depth):
    out = defaultdict(list)
    for v, nb in adj:
        out[v].extend(nb)
    dist = {source: 0}
    queue = deque([source])
    while queue:
        u = queue.popleft()
        if dist[u] == max_depth:
            continue
        for w in out[u]:
            if w not in dist:
                dist[w] = dist[u] + 1
                queue.append(w)
    return dist


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_separation_matches_python_search(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    adj = python_edges(data_dir)
    dist = bfs(adj, 5306, 9)
    into = [dist[u] for u, nb in adj for w in nb if w == 14 and u in dist]
    want_deg = 1 + min(into) if into else None
    want_hits = sum(1 for d in into if want_deg is not None and d == want_deg - 1)
    got = graph.run_degrees_of_separation(spark, data_dir).first()
    assert (got.degrees, got.hit_count) == (want_deg, want_hits)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_union_find(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for v, nb in python_edges(data_dir):
        find(v)
        for w in nb:
            a, b = find(v), find(w)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {v: find(v) for v in list(parent)}
    members = defaultdict(list)
    for v, c in comp.items():
        members[c].append(v)
    want = {v: (min(members[c]), len(members[c])) for v, c in comp.items()}
    got = {r.id: (r.component, r.component_size) for r in graph.run_connected_components(spark, data_dir).collect()}
    assert got == want


@pytest.fixture(scope="module")
def small_graph(spark):
    # Made-up adjacency lines with trailing blanks, a repeated vertex, a tab,
    # a duplicate neighbour, a vertex without neighbours and malformed lines.
    lines = ["1 2 3 ", "2 1 4", "3 1 4", "3\t4 ", "4 2 3 5", "5 4", "6", "", "# comment", "7 x8", "  "]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(lines)], "value string, pos int")
    adjacency, rejects = g.parse_adjacency(df)
    return adjacency, rejects


def test_small_graph_parse_and_degrees(small_graph):
    adjacency, rejects = small_graph
    degrees = {r.id: r.degree for r in graph.degrees(adjacency).collect()}
    assert degrees == {1: 2, 2: 2, 3: 3, 4: 3, 5: 1, 6: 0}
    assert sorted(r.value for r in rejects.collect()) == ["", "  ", "# comment", "7 x8"]


@pytest.mark.parametrize("target,depth,want", [(4, 10, (2, 3)), (5, 10, (3, 1)), (5, 2, (None, 0)),
                                               (6, 10, (None, 0)), (1, 10, (0, 0))])
def test_small_graph_separation(small_graph, target, depth, want):
    edges = g.edges_of(small_graph[0])
    got = graph.degrees_of_separation(edges, 1, target, depth).first()
    assert (got.degrees, got.hit_count) == want


def test_small_graph_hops_and_components(small_graph):
    edges = g.edges_of(small_graph[0])
    assert {r.id: r.distance for r in graph.hop_distances(edges, 1, 10).collect()} == {1: 0, 2: 1, 3: 1, 4: 2, 5: 3}
    assert {r.id: r.distance for r in graph.hop_distances(edges, 1, 1).collect()} == {1: 0, 2: 1, 3: 1}
    comps = {r.id: (r.component, r.component_size) for r in graph.connected_components(small_graph[0]).collect()}
    assert comps == {1: (1, 5), 2: (1, 5), 3: (1, 5), 4: (1, 5), 5: (1, 5), 6: (6, 1)}


def test_names_first_line_wins(spark):
    # Made-up name lines: a repeated id, a quoted comma, lines without quotes or id.
    lines = ['1 "ONE"', '3 "THREE, THE"', '3 "LATER"', 'no quotes here', '"ORPHAN"', '', ' 4  "FOUR/4"', '5 ""']
    df = spark.createDataFrame([(v, i) for i, v in enumerate(lines)], "value string, line_pos int")
    got = {r.id: r.name for r in graph.vertex_names(df).collect()}
    assert got == {1: "ONE", 3: "THREE, THE", 4: "FOUR/4"}


def test_word_count_small(spark):
    df = spark.createDataFrame([(1, 'The cat, the CAT.', "en"), (2, "", "en"), (3, '"don\'t café_2', "fr"),
                                (4, "...", "fr"), (5, None, None)], "doc_id bigint, text string, lang string")
    got = {r.word: r.n for r in text.word_count(df).collect()}
    assert got == {"the": 2, "cat": 2, "don": 1, "t": 1, "caf": 1, "_2": 1}


def test_word_count_keeping_empty_words(spark):
    # Made-up text: an empty line, a line starting with a quote, a line of
    # separators only and a final line break.
    text_value = 'The cat, the CAT.\n\n"don\'t café_2\n...\n'
    df = spark.createDataFrame([(1, text_value, "en"), (2, None, "en")], "doc_id bigint, text string, lang string")
    got = {r.word: r.n for r in text.word_count(df, keep_empty=True).collect()}
    assert got == {"the": 2, "cat": 2, "don": 1, "t": 1, "caf": 1, "_2": 1, "": 2}
    assert "" not in {r.word for r in text.word_count(df).collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_adjacency_keeps_rejected_lines(spark, data_root, scratch, folder):
    data_dir = os.path.join(data_root, folder)
    out = os.path.join(scratch, "rejects")
    good = graph.run_ingest_adjacency(spark, data_dir, out)
    lines = [v for (v,) in duckdb.sql(f"select value from '{data_dir}/graph_lines.parquet'").fetchall()]
    valid = python_edges(data_dir)
    assert good.count() == len(valid)
    want = sorted(v for v in lines
                  if not (re.findall(r"[^ \t]+", v)
                          and all(re.fullmatch(r"[+-]?[0-9]+", t) for t in re.findall(r"[^ \t]+", v))))
    got = sorted(r.value for r in spark.read.parquet(out).where("not valid").collect())
    assert got == want and len(got) + len(valid) == len(lines)


def test_links_of_a_hub_are_split_over_tasks(spark):
    # A made-up graph in which one vertex has most of the links.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2"}
    before = {k: spark.conf.get(k) for k in settings}
    links = spark.range(1, 20000).selectExpr("id as a", "if(id % 10 = 0, id - 1, 0) as b").repartition(16)
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        starred, _ = g._large_star(links)
        starred.collect()
        assert "skew=true" in starred._jdf.queryExecution().executedPlan().toString()
        assert g.connected_components(links.selectExpr("a as id"), links).where("component <> 0").count() == 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_components_leave_only_the_last_links(spark):
    import glob

    from lodestar.session import checkpoint_root, remove_work
    folders = lambda: set(glob.glob(checkpoint_root(spark).removeprefix("file:") + "/lodestar/component*"))
    links = spark.createDataFrame([(i, i + 1) for i in range(60)], "a bigint, b bigint")
    before = folders()
    assert g.connected_components(links.selectExpr("a as id"), links).select("component").distinct().count() == 1
    left = folders() - before
    assert len(left) == 1
    remove_work(spark)
    assert not left & folders()
