"""Graph operators over adjacency lines and edge tables.

A graph arrives as text lines: a vertex id, then the ids it links to. Lines are
parsed with built-in expressions into ``adjacency(id, neighbors)`` and exploded
into ``edges(src, dst)``. Iterative algorithms run one Spark job per round and cut
the lineage every round by writing the round's table under the session's shared
checkpoint folder (:func:`lodestar.operators.joins.materialize`), so a lost
executor recomputes at most one round and the plan does not grow with the number
of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.columns import all_integers, integer_list, parse_integer, tokens
from lodestar.operators.joins import materialize, write_once
from lodestar.session import remove_work


def parse_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Every line with ``valid``, and ``id`` and ``neighbors`` where it is.

    A line is valid when it has at least one token and every token is an integer;
    the first token is the vertex and the rest, in line order with duplicates,
    are its neighbours. All columns of ``lines`` stay.
    """
    parsed = lines.withColumn("_ids", integer_list(tokens(value_col))).withColumn(
        "valid", F.coalesce((F.size("_ids") > 0) & all_integers(F.col("_ids")), F.lit(False)))
    return (parsed.withColumn("id", F.when(F.col("valid"), F.get(F.col("_ids"), 0)))
            .withColumn("neighbors", F.when(F.col("valid"),
                                            F.slice("_ids", F.lit(2), F.greatest(F.size("_ids"), F.lit(1)))))
            .drop("_ids"))


def parse_adjacency(lines: DataFrame, value_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """Splits raw lines into ``(adjacency, rejects)``; see :func:`parse_lines`.

    Extra columns of ``lines`` (such as a line position) are carried to ``adjacency``.
    """
    extra = [c for c in lines.columns if c != value_col]
    parsed = parse_lines(lines, value_col)
    return parsed.where("valid").select("id", "neighbors", *extra), parsed.where("not valid").select(value_col)


def edges_of(adjacency: DataFrame) -> DataFrame:
    """One directed edge per neighbour entry, duplicates kept."""
    return adjacency.select(F.col("id").alias("src"), F.explode("neighbors").alias("dst"))


def parse_quoted_names(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``id "name"`` lines to ``(id, name)``; extra columns are carried along.

    The id is the text before the first double quote with blanks trimmed; the
    name is the text between the first and second quotes, unchanged. Lines
    without a quote, with an empty name or without an integer id give no row.
    """
    extra = [c for c in lines.columns if c != value_col]
    parts = F.split(F.col(value_col), '"', -1)
    return (lines.select(parse_integer(F.trim(F.get(parts, 0))).alias("id"),
                         F.get(parts, 1).alias("name"), *extra)
            .where(F.col("id").isNotNull() & F.col("name").isNotNull() & (F.col("name") != "")))


def first_name_per_id(names: DataFrame, position_col: str = "line_pos") -> DataFrame:
    """One name per id: the one on the earliest line (``min_by`` on the position)."""
    return names.groupBy("id").agg(F.min_by("name", position_col).alias("name"))


def expand_frontier(frontier: DataFrame, edges: DataFrame, distance: int) -> DataFrame:
    """One hop: every vertex with an edge from the frontier, with its edge count.

    ``frontier`` has an ``id`` column. The planner knows the size of a written or
    local frontier and broadcasts a small one, so the edge table is read in place.
    """
    f = frontier.select(F.col("id").alias("src")).distinct()
    hop = edges.join(f, "src", "left_semi")
    return hop.groupBy(F.col("dst").alias("id")).agg(
        F.lit(distance + 1).cast("int").alias("distance"),
        F.count(F.lit(1)).alias("n_edges"))


def prepare_edges(edges: DataFrame) -> DataFrame:
    """Edges written once as a table, so rounds scan them instead of re-parsing the lines."""
    return materialize(edges.select("src", "dst"), "graph_edges")


def _seed(edges: DataFrame, source: int) -> DataFrame:
    spark = edges.sparkSession
    return spark.range(1).select(F.lit(source).cast("bigint").alias("id"),
                                 F.lit(0).cast("int").alias("distance"))


def bfs_layers(edges: DataFrame, source: int, max_depth: int, target: int | None = None):
    """Breadth-first search from ``source``, one round per hop.

    Yields ``(depth, layer, rows, hits)`` for depth 1..max_depth: ``layer`` is
    a written table of the vertices first reached at exactly ``depth`` hops
    (``id``, ``distance``, ``n_edges`` = edges into the vertex from the previous
    layer, duplicates counted), ``rows`` its size and ``hits`` the edge count of
    ``target`` in it (0 when absent; a vertex other than the source first
    appears in the layer at its distance, so this is the number of edges into
    the target on the hop that reaches it). Vertices already reached are removed
    by an anti join against all earlier layers, so each vertex is expanded once.
    Stops after an empty layer. The size and the hit count come from one
    aggregate over the written layer.
    """
    layer = materialize(_seed(edges, source), "bfs_layer")
    seen_parts = [layer.select("id")]
    is_target = F.col("id") == F.lit(target if target is not None else source)
    for depth in range(max_depth):
        hop = expand_frontier(layer, edges, depth)
        seen = seen_parts[0]
        for part in seen_parts[1:]:
            seen = seen.unionByName(part)
        nxt = materialize(hop.join(seen, "id", "left_anti"), "bfs_layer")
        stats = nxt.agg(F.count(F.lit(1)), F.sum(F.when(is_target, F.col("n_edges")))).first()
        rows = int(stats[0])
        hits = int(stats[1] or 0) if target is not None else 0
        yield depth + 1, nxt, rows, hits
        if rows == 0:
            return
        seen_parts.append(nxt.select("id"))
        layer = nxt


def reachable_layers(edges: DataFrame, source: int, max_depth: int) -> list[DataFrame]:
    """All BFS layers within ``max_depth`` hops as ``(id, distance)``, source included at 0."""
    layers = [_seed(edges, source)]
    for _depth, layer, rows, _hits in bfs_layers(edges, source, max_depth):
        if rows:
            layers.append(layer.select("id", "distance"))
    return layers


def _large_star(e: DataFrame) -> tuple[DataFrame, str]:
    # Each vertex links its larger neighbours to the least of its closed neighbourhood.
    both = e.select("a", "b").unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least, path = write_once(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "component_minima")
    return (both.where(F.col("b") > F.col("a")).join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()), path


def _small_star(e: DataFrame) -> tuple[DataFrame, str]:
    # Edges are stored as (larger, smaller). Each vertex links itself and its
    # smaller neighbours to the least of them.
    least, path = write_once(e.groupBy("a").agg(F.min("b").alias("m")), "component_minima")
    linked = e.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
        .where(F.col("a") != F.col("b"))
    return linked.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), path


def connected_components(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Labels each vertex with the least vertex id of its connected component.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) turn the link graph into stars
    centred on each component's least vertex in O(log^2 n) rounds. Every step is a
    grouped minimum, written as a table, and a join with it on a vertex id. As the
    join reads a table, adaptive execution can split the links of a hub vertex over
    several tasks. The loop stops when the edges form a star forest: every
    non-centre vertex has exactly one link, to a vertex that itself links to
    nothing smaller. Each round deletes what the one before it wrote.

    ``vertices`` has an ``id`` column; ``links`` has ``a`` and ``b`` (either
    direction). Returns ``(id, component)``.
    """
    spark = links.sparkSession
    e, path = write_once(links.where(F.col("a") != F.col("b"))
                         .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct(), "component_links")
    while True:
        large, large_minima = _large_star(e)
        large, large_path = write_once(large, "component_links")
        small, small_minima = _small_star(large)
        e, new_path = write_once(small, "component_links")
        remove_work(spark, path, large_path, large_minima, small_minima)
        path = new_path
        parents = e.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
        several = parents.where(F.col("n") > 1).select(F.lit(1).alias("_x"))
        nested = e.join(parents.select(F.col("a").alias("b")), "b", "left_semi").select(F.lit(1).alias("_x"))
        if several.unionByName(nested).limit(1).count() == 0:
            break
    labels = e.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return (vertices.select("id").distinct().join(labels, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))
