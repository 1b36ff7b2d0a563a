"""Co-appearance graph jobs: vertex names, merged adjacency, degrees and the
degree ranking, one-hop expansion, edges into a target, breadth-first distances,
degrees of separation and connected components.

Tables: ``graph_lines(value)`` (a vertex id, then the ids it appears with) and
``hero_name_lines(value)`` (``id "NAME"``). Valid graph lines have at least one
token and only integer tokens; the first token is the vertex, the rest its
neighbours, duplicates kept. Each neighbour entry is one directed edge.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import graph as g
from lodestar.operators.joins import materialize, write_once
from lodestar.operators.ranking import top_k
from lodestar.session import remove_work, work_dir
from lodestar.sources.sinks import write_table
from lodestar.sources.tables import read_lines_table, read_table

# Parsing graph lines in DuckDB, for the SQL statements below.
_DUCK_ADJACENCY = r"""
toks AS (SELECT regexp_extract_all(value, '[^ \t]+') AS t FROM graph_lines),
adjacency AS (
  SELECT TRY_CAST(t[1] AS BIGINT) AS id, list_transform(t[2:], lambda x: TRY_CAST(x AS BIGINT)) AS nb
  FROM toks
  WHERE len(t) > 0
    AND len(list_filter(t, lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)) = 0),
edges AS (SELECT id AS src, unnest(nb) AS dst FROM adjacency)
"""

# Parsing name lines in DuckDB; a single-file scan keeps file order for row_number.
_DUCK_NAMES = r"""
name_lines AS (SELECT value, row_number() OVER () AS pos FROM hero_name_lines),
parsed_names AS (
  SELECT TRY_CAST(trim(split_part(value, '"', 1), ' ') AS BIGINT) AS id, split_part(value, '"', 2) AS name, pos
  FROM name_lines
  WHERE strpos(value, '"') > 0 AND regexp_full_match(trim(split_part(value, '"', 1), ' '), '[+-]?[0-9]+')
    AND split_part(value, '"', 2) <> ''),
names AS (SELECT id, arg_min(name, pos) AS name FROM parsed_names WHERE id IS NOT NULL GROUP BY id)
"""


def load_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    adjacency, _ = g.parse_adjacency(read_table(spark, data_dir, "graph_lines").select("value"))
    return adjacency


def load_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.edges_of(load_adjacency(spark, data_dir))


def vertex_names(name_lines: DataFrame) -> DataFrame:
    """One name per vertex id: the one on the earliest line (``line_pos``)."""
    return g.first_name_per_id(g.parse_quoted_names(name_lines))


VERTEX_NAMES_SQL = "WITH " + _DUCK_NAMES + "SELECT id, name FROM names"


def run_vertex_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return vertex_names(read_lines_table(spark, data_dir, "hero_name_lines"))


def vertex_adjacency(adjacency: DataFrame) -> DataFrame:
    """All neighbour entries of each vertex merged into one sorted list, with its line count."""
    return adjacency.groupBy("id").agg(
        F.sort_array(F.flatten(F.collect_list("neighbors"))).alias("neighbors"),
        F.count(F.lit(1)).alias("n_lines"))


VERTEX_ADJACENCY_SQL = "WITH " + _DUCK_ADJACENCY + """
SELECT id, list_sort(flatten(list(nb))) AS neighbors, count(*) AS n_lines FROM adjacency GROUP BY id
"""


def run_vertex_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return vertex_adjacency(load_adjacency(spark, data_dir))


def degrees(adjacency: DataFrame) -> DataFrame:
    """Neighbour entries over all lines of each vertex that starts a line (0 possible)."""
    return adjacency.groupBy("id").agg(F.sum(F.size("neighbors")).cast("bigint").alias("degree"))


def vertex_degrees(adjacency: DataFrame, name_lines: DataFrame) -> DataFrame:
    """Degree and name (null when none) of every vertex that starts a valid line."""
    return (degrees(adjacency).join(vertex_names(name_lines), "id", "left")
            .select("id", "name", "degree"))


VERTEX_DEGREES_SQL = "WITH " + _DUCK_ADJACENCY + "," + _DUCK_NAMES + """
SELECT a.id, n.name, CAST(sum(len(a.nb)) AS BIGINT) AS degree
FROM adjacency a LEFT JOIN names n ON n.id = a.id GROUP BY a.id, n.name
"""


def run_vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return vertex_degrees(load_adjacency(spark, data_dir), read_lines_table(spark, data_dir, "hero_name_lines"))


def degree_ranking(adjacency: DataFrame, name_lines: DataFrame, top: int = 10, bottom: int = 20) -> DataFrame:
    """The ``top`` most and ``bottom`` least connected vertices, with names.

    Ties by id; ranks count from 1 on each side, and a vertex may be on both.
    Degrees (one row per vertex) are written once and read by both rankings.
    Only the ranked ids (at most top + bottom, a proven bound) are broadcast to
    pick their name lines, so the name file is filtered where it is read.
    """
    d = materialize(degrees(adjacency))
    most = top_k(d, [F.col("degree").desc(), F.col("id").asc()], top, "rank").withColumn("side", F.lit("top"))
    least = top_k(d, [F.col("degree").asc(), F.col("id").asc()], bottom, "rank").withColumn("side", F.lit("bottom"))
    ranked = most.unionByName(least)
    named_lines = g.parse_quoted_names(name_lines).join(F.broadcast(ranked.select("id").distinct()), "id", "left_semi")
    names = g.first_name_per_id(named_lines)
    return (ranked.join(names, "id", "left")
            .select("side", F.col("rank").cast("int").alias("rank"), "id", "name", "degree"))


DEGREE_RANKING_SQL = "WITH " + _DUCK_ADJACENCY + "," + _DUCK_NAMES + """,
deg AS (SELECT id, CAST(sum(len(nb)) AS BIGINT) AS degree FROM adjacency GROUP BY id),
ranked AS (
  SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY degree DESC, id) AS INTEGER) AS rank, id, degree FROM deg
  UNION ALL
  SELECT 'bottom', CAST(row_number() OVER (ORDER BY degree, id) AS INTEGER), id, degree FROM deg)
SELECT r.side, r.rank, r.id, n.name, r.degree
FROM ranked r LEFT JOIN names n ON n.id = r.id
WHERE (r.side = 'top' AND r.rank <= 10) OR (r.side = 'bottom' AND r.rank <= 20)
"""


def run_degree_ranking(spark: SparkSession, data_dir: str, top: int = 10, bottom: int = 20) -> DataFrame:
    return degree_ranking(load_adjacency(spark, data_dir), read_lines_table(spark, data_dir, "hero_name_lines"),
                          top, bottom)


def graph_one_hop(edges: DataFrame, frontier: Iterable[int] = (5306,), distance: int = 0) -> DataFrame:
    """Vertices one directed hop from the frontier, at ``distance + 1``, with their edge counts."""
    ids = sorted({int(v) for v in frontier})
    front = edges.sparkSession.createDataFrame([(v,) for v in ids], "id bigint")
    return g.expand_frontier(front, edges, distance).select("id", "distance", "n_edges")


GRAPH_ONE_HOP_SQL = "WITH " + _DUCK_ADJACENCY + """
SELECT dst AS id, 1 AS distance, count(*) AS n_edges FROM edges WHERE src IN (5306) GROUP BY dst
"""


def run_graph_one_hop(spark: SparkSession, data_dir: str, frontier: Iterable[int] = (5306,),
                      distance: int = 0) -> DataFrame:
    return graph_one_hop(load_edges(spark, data_dir), frontier, distance)


def edges_into_target(edges: DataFrame, target: int = 14) -> DataFrame:
    """Edges landing on ``target`` (duplicates counted) and their distinct sources; zeros when none."""
    into = edges.where(F.col("dst") == F.lit(target))
    return into.agg(F.lit(target).cast("bigint").alias("target"),
                    F.count(F.lit(1)).alias("n_edges"),
                    F.count_distinct("src").alias("n_sources"))


EDGES_INTO_TARGET_SQL = "WITH " + _DUCK_ADJACENCY + """
SELECT CAST(14 AS BIGINT) AS target, count(*) AS n_edges, count(DISTINCT src) AS n_sources
FROM edges WHERE dst = 14
"""


def run_edges_into_target(spark: SparkSession, data_dir: str, target: int = 14) -> DataFrame:
    return edges_into_target(load_edges(spark, data_dir), target)


def hop_distances(edges: DataFrame, source: int = 5306, max_depth: int = 10) -> DataFrame:
    """Fewest hops from ``source`` to every vertex reachable within ``max_depth`` edges.

    Breadth-first, one checkpointed layer per hop (see
    :func:`lodestar.operators.graph.reachable_layers`).
    """
    edges = g.prepare_edges(edges)
    layers = g.reachable_layers(edges, source, max_depth)
    out = layers[0]
    for layer in layers[1:]:
        out = out.unionByName(layer)
    return out.select("id", F.col("distance").cast("int").alias("distance"))


_DUCK_WALK = r""",
walk(id, d) AS (
  SELECT CAST({source} AS BIGINT), 0
  UNION
  SELECT e.dst, w.d + 1 FROM walk w JOIN edges e ON e.src = w.id WHERE w.d < {depth}),
dist AS (SELECT id, min(d) AS d FROM walk GROUP BY id)
"""

HOP_DISTANCES_SQL = ("WITH RECURSIVE " + _DUCK_ADJACENCY + _DUCK_WALK.format(source=5306, depth=10)
                     + "SELECT id, CAST(d AS INTEGER) AS distance FROM dist")


def run_hop_distances(spark: SparkSession, data_dir: str, source: int = 5306, max_depth: int = 10) -> DataFrame:
    return hop_distances(load_edges(spark, data_dir), source, max_depth)


def degrees_of_separation(edges: DataFrame, source: int = 5306, target: int = 14,
                          max_depth: int = 10) -> DataFrame:
    """Hops from ``source`` to ``target`` and the number of edges that reach it on that hop.

    ``degrees`` = 1 + the least distance of a vertex with an edge into the
    target (within ``max_depth`` hops); ``hit_count`` counts those edges,
    duplicates included. Not reached: null and 0. Source equal to target: 0 and 0.
    The search stops at the first layer with an edge into the target, or when a
    layer is empty.
    """
    spark = edges.sparkSession
    degrees_found, hits_found = None, 0
    if source == target:
        degrees_found = 0
    else:
        prepared = g.prepare_edges(edges)
        for depth, _layer, _rows, hits in g.bfs_layers(prepared, source, max_depth, target):
            if hits:
                degrees_found, hits_found = depth, hits
                break
    return spark.range(1).select(
        F.lit(source).cast("bigint").alias("source"), F.lit(target).cast("bigint").alias("target"),
        F.lit(degrees_found).cast("int").alias("degrees"), F.lit(hits_found).cast("bigint").alias("hit_count"))


DEGREES_OF_SEPARATION_SQL = ("WITH RECURSIVE " + _DUCK_ADJACENCY + _DUCK_WALK.format(source=5306, depth=9) + """,
found AS (SELECT 1 + min(x.d) AS degrees FROM edges e JOIN dist x ON x.id = e.src WHERE e.dst = 14)
SELECT CAST(5306 AS BIGINT) AS source, CAST(14 AS BIGINT) AS target, CAST(f.degrees AS INTEGER) AS degrees,
       (SELECT count(*) FROM edges e JOIN dist x ON x.id = e.src WHERE e.dst = 14 AND x.d = f.degrees - 1)
       AS hit_count
FROM found f
""")


def run_degrees_of_separation(spark: SparkSession, data_dir: str, source: int = 5306, target: int = 14,
                              max_depth: int = 10) -> DataFrame:
    return degrees_of_separation(load_edges(spark, data_dir), source, target, max_depth)


def connected_components(adjacency: DataFrame) -> DataFrame:
    """Component (least vertex id) and component size of every vertex, ignoring direction.

    Vertices are the ids that start a valid line or appear as a neighbour. Sizes
    are a grouped count, written and then joined back on the component id, so that
    the vertices of a giant component can be split over several tasks.
    """
    edges = g.edges_of(adjacency)
    vertices = (adjacency.select("id")
                .unionByName(edges.select(F.col("dst").alias("id"))).distinct())
    labels = g.connected_components(vertices, edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    sizes = materialize(labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")), "component_sizes")
    return labels.join(sizes, "component").select("id", "component", "component_size")


def run_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return connected_components(load_adjacency(spark, data_dir))


def ingest_adjacency(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw adjacency lines to ``(id, neighbors)`` rows and the rejected lines with their text.

    One row per valid line (a vertex starting several lines gives several rows).
    """
    adjacency, rejects = g.parse_adjacency(lines.select("value"))
    return adjacency.select("id", "neighbors"), rejects


INGEST_ADJACENCY_SQL = "WITH " + _DUCK_ADJACENCY + "SELECT id, nb AS neighbors FROM adjacency"


def run_ingest_adjacency(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parses the graph lines once into a table split by ``valid``, and returns the valid ones.

    ``<out_dir>/valid=false`` keeps the malformed lines with their text.
    """
    out = out_dir or work_dir(spark, "graph_adjacency")
    lines = g.parse_lines(read_table(spark, data_dir, "graph_lines").select("value"))
    write_table(lines.select("id", "neighbors", F.when(~F.col("valid"), F.col("value")).alias("value"), "valid"), out,
                ["valid"])
    return spark.read.schema("id bigint, neighbors array<bigint>, value string, valid boolean").parquet(out).where("valid").select("id", "neighbors")


def ingest_quoted_names(lines: DataFrame) -> DataFrame:
    """Raw ``id "name"`` lines to ``(id, name)``, one row per qualifying line."""
    return g.parse_quoted_names(lines.select("value")).select("id", "name")


INGEST_QUOTED_NAMES_SQL = r"""
SELECT TRY_CAST(trim(split_part(value, '"', 1), ' ') AS BIGINT) AS id, split_part(value, '"', 2) AS name
FROM hero_name_lines
WHERE strpos(value, '"') > 0 AND regexp_full_match(trim(split_part(value, '"', 1), ' '), '[+-]?[0-9]+')
  AND split_part(value, '"', 2) <> ''
"""


def run_ingest_quoted_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_quoted_names(read_table(spark, data_dir, "hero_name_lines"))


def vertex_influence(edges: DataFrame, vertices: DataFrame, damping: float = 0.85,
                     tolerance: float = 0.001) -> DataFrame:
    """PageRank: a vertex has influence if influential vertices link to it. Sums to 1.

    Vertices without links of their own pass their influence on to all vertices alike, which only
    scales the result; so it is left out of the rounds and made up for at the end. The loop stops
    when no vertex changes by more than ``tolerance`` of its value, a few rounds being run per check.
    """
    spark = edges.sparkSession
    counts = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    leaving = materialize(edges.groupBy("src").agg(F.count(F.lit(1)).alias("out")), "edges_leaving")
    weights = materialize(counts.join(leaving, "src")
                          .select("src", "dst", (F.lit(damping) * F.col("n") / F.col("out")).alias("weight")),
                          "edge_weights")
    vertices = materialize(vertices.select("id").distinct(), "vertices")
    rank, path = write_once(vertices.select("id", F.lit(1.0).alias("rank"), F.lit(0.0).alias("before")), "influence")
    while True:
        now = rank.select("id", "rank")
        for _ in range(4):
            before = now
            received = weights.join(before,
                                    weights["src"] == before["id"]).groupBy("dst").agg(F.sum(F.col("weight") * F.col("rank")).alias("received"))
            now = vertices.join(received, vertices["id"] == received["dst"], "left").select("id",
                (F.lit(1.0) + F.coalesce("received", F.lit(0.0))).alias("rank"))
        new, new_path = write_once(now.join(rank.select("id", F.col("rank").alias("before")), "id"), "influence")
        remove_work(spark, path)
        rank, path = new, new_path
        change, total = rank.agg(F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank")), F.sum("rank")).first()
        if change is None or change <= tolerance:
            return rank.select("id", (F.col("rank") / F.lit(total or 1.0)).alias("influence"))


def run_vertex_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    adjacency = load_adjacency(spark, data_dir)
    edges = g.prepare_edges(g.edges_of(adjacency))
    return vertex_influence(edges, adjacency.select("id").unionByName(edges.select(F.col("dst").alias("id"))))
