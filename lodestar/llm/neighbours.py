"""Nearest neighbours of vectors, over a neighbour graph built by NN-descent.

A vector's neighbours are likely neighbours of its neighbours. Starting from groups that random
hyperplanes cut out, each round joins the graph with itself: the vectors around each vector meet,
are compared with each other, and report those nearer than the neighbours they have. A search then
walks the graph: from its own vertex it follows the edges, in both directions, of the best vectors
seen, until they are all followed. The more even the spread of the vectors, and the more of them there
are, the more it misses; so a fixed number of queries is compared with all vectors. If the searches find too
little of what these comparisons find, every query is compared with the vectors that may be nearer than
those it found, block by block.

Equal vectors are one vertex. Groups that grow too large for a task are dealt into several.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.joins import materialize

FOUND = 10
DEGREE = 20
FEW = 0.15  # of the graph's edges; the rounds end when fewer are new
STARTS = 8  # sets of hyperplanes for the first graph
GROUP = 2048  # vectors compared with each other at the start
AROUND = 64  # vectors that meet around one vertex; more are dealt into several meetings
VERTICES = 1024  # whose surroundings one task compares at a time
BEAM = 224  # best vectors that a search keeps
CHECKED = 100  # queries compared with all vectors, at most
RECALL = 0.95  # of the nearest vectors of the checked queries; if searches find less, blocks are compared
BLOCK = 16384  # queries, and vectors, that one task compares with each other

_EDGES = "a bigint, b bigint, distance double"


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (double); without nulls, zeros, non-finite numbers and odd lengths."""
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.where("vec_id is not null and embedding is not null").select(F.col("vec_id").cast("bigint").alias("vec_id"), vector.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual.n if usual else 0))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy()
    return flat.reshape(len(column), -1).astype(np.float64)


def _nearest(a: np.ndarray, ids: np.ndarray, k: int, within: np.ndarray | None = None) -> pa.Table:
    """The ``k`` nearest rows of each row of one matrix, if nearer than ``within``."""
    k = min(k, len(ids) - 1)
    squares = (a * a).sum(axis=1)
    d = squares[:, None] + squares - 2 * (a @ a.T)
    np.fill_diagonal(d, np.inf)
    near = np.argpartition(d, k - 1, axis=1)[:, :k] if k else np.empty((len(ids), 0), np.int64)
    d = np.sqrt(np.maximum(np.take_along_axis(d, near, axis=1), 0))
    new = (d < within[:, None] if within is not None else np.ones(d.shape, bool)).ravel()
    return pa.table({"a": np.repeat(ids, k)[new], "b": ids[near].ravel()[new], "distance": d.ravel()[new]})


def _first_graph(points: DataFrame, dimension: int) -> DataFrame:
    total = points.count()
    bits = max(0, int(np.log2(max(1, total) / GROUP)))
    planes = np.random.default_rng(7).standard_normal((STARTS, bits, dimension))

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            x = _matrix(pa.chunked_array([rows["vector"]]))
            for start, normals in enumerate(planes):
                side = (x @ normals.T > 0).astype(np.int64) @ (1 << np.arange(bits))
                yield pa.record_batch([rows["id"], rows["vector"], pa.array(side * STARTS + start)],
                                      ["id", "vector", "side"])

    dealt = materialize(points.mapInArrow(sides, "id bigint, vector array<double>, side bigint"), "vector_sides")
    parts = materialize(dealt.groupBy("side").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("parts")), "vector_groups")
    part = F.pmod(F.xxhash64("id", "side"), F.col("parts"))
    return (dealt.join(parts, "side").withColumn("part", part).groupBy("side", "part")
            .applyInArrow(lambda t: _nearest(_matrix(t["vector"]), t["id"].to_numpy(), DEGREE), _EDGES))


def _best(edges: DataFrame) -> DataFrame:
    """The nearest ``DEGREE`` different neighbours of each vertex."""
    rank = F.row_number().over(Window.partitionBy("a").orderBy("distance", "b"))
    edges = edges.groupBy("a", "b").agg(F.min("distance").alias("distance"))
    return edges.withColumn("rank", rank).where(F.col("rank") <= DEGREE).drop("rank")


def _meet(group: pa.Table) -> pa.Table:
    """Compares the vectors around each vertex of a group with each other."""
    around = np.unique(np.stack([group["vertex"].to_numpy(), group["meeting"].to_numpy()]), axis=1,
                       return_inverse=True)[1].ravel()
    order = np.argsort(around, kind="stable")
    x, ids, radius = _matrix(group["vector"])[order], group["id"].to_numpy()[order], group["radius"].to_numpy()[order]
    ends = np.cumsum(np.bincount(around))
    return pa.concat_tables([_nearest(x[s:e], ids[s:e], DEGREE, radius[s:e]) for s, e in zip([0, *ends[:-1]], ends)])


def _descend(graph: DataFrame, points: DataFrame, total: int) -> DataFrame:
    out = graph.select(F.col("a").alias("vertex"), F.col("b").alias("id"))
    both = out.union(out.select("id", "vertex")).distinct()
    meetings = both.groupBy("vertex").agg(F.ceil(F.count(F.lit(1)) / AROUND).alias("meetings"))
    meeting = F.pmod(F.xxhash64("id", "vertex"), F.col("meetings")).alias("meeting")
    invited = both.join(materialize(meetings, "vertex_meetings"), "vertex").select("vertex", "id", meeting)
    groups = F.pmod(F.xxhash64("vertex", "meeting"), F.lit(max(1, total // VERTICES)))
    # A vertex with few neighbours so far takes any.
    radius = graph.groupBy("a").agg(F.when(F.count(F.lit(1)) >= DEGREE,
                                           F.max("distance")).otherwise(F.lit(float("inf"))).alias("radius"))
    known = materialize(points.join(radius.withColumnRenamed("a", "id"), "id"), "vector_radii")
    found = invited.join(known, "id").groupBy(groups.alias("task_group")).applyInArrow(_meet, _EDGES)
    return materialize(_best(graph.union(found)), "neighbour_graph")


def build_graph(points: DataFrame) -> DataFrame:
    """``(a, b, distance)``: near neighbours ``b`` of every ``a`` of ``points`` (``id``, ``vector``)."""
    first = points.first()
    if first is None:
        return points.sparkSession.createDataFrame([], _EDGES)
    total = points.count()
    graph = materialize(_best(_first_graph(points, len(first.vector))), "neighbour_graph")
    while True:
        before, graph = graph, _descend(graph, points, total)
        if graph.join(before, ["a", "b"], "left_anti").count() <= FEW * graph.count():
            return graph


def _distance(a: str, b: str) -> Column:
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x))


def search_graph(queries: DataFrame, edges: DataFrame, points: DataFrame, beam: int) -> DataFrame:
    """``(query, id, distance)``: the best ``beam`` vertices found for each of ``queries`` (``query``, ``start``, ``target``).

    ``edges`` lead from ``id`` to ``next``.
    """
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "id"))
    best = materialize(queries.select("query", F.col("start").alias("id"), F.lit(0.0).alias("distance"),
                                      F.lit(False).alias("followed")), "search_front")
    while True:
        seen = best.select("query", "id")
        new = (best.where("not followed").join(edges, "id").select("query", F.col("next").alias("id")).distinct()
               .join(seen, ["query", "id"], "left_anti")
               .join(points, "id").join(queries.select("query", "target"), "query")
               .select("query", "id", _distance("vector", "target").alias("distance"), F.lit(False).alias("followed")))
        best = materialize(best.withColumn("followed", F.lit(True)).union(new).withColumn("rank", rank)
                           .where(F.col("rank") <= beam).drop("rank"), "search_front")
        if not best.where("not followed").limit(1).count():
            return best


def _reaches(queries: DataFrame, points: DataFrame, found: int) -> DataFrame:
    """How far the ``found`` nearest vertices of up to ``CHECKED`` queries are: ``query``, ``start``, ``reach`` and their number ``n``."""
    checked = queries.orderBy(F.xxhash64("query"), "query").limit(CHECKED).collect()
    names, starts = np.array([q.query for q in checked], np.int64), np.array([q.start for q in checked], np.int64)
    targets = np.array([q.target for q in checked])

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.full((len(names), found), np.inf)
        for rows in batches:
            x = _matrix(pa.chunked_array([rows["vector"]]))
            d = (targets * targets).sum(axis=1)[:, None] + (x * x).sum(axis=1) - 2 * (targets @ x.T)
            d[starts[:, None] == rows["id"].to_numpy()] = np.inf
            least = np.partition(np.concatenate([least, d], axis=1), found - 1, axis=1)[:, :found]
        yield pa.record_batch([np.repeat(names, found), np.repeat(starts, found),
                               np.sqrt(np.maximum(least, 0)).ravel()], ["query", "start", "distance"])

    if not checked:
        return queries.selectExpr("query", "start", "0.0D as reach", "0L as n")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance"))
    rows = points.mapInArrow(nearest, "query bigint, start bigint, distance double").where(F.col("distance") < float("inf"))
    return (rows.withColumn("rank", rank).where(F.col("rank") <= found).groupBy("query", "start")
            .agg(F.max("distance").alias("reach"), F.count(F.lit(1)).alias("n")))


def _compare(queries: pa.Table, points: pa.Table, found: int) -> pa.Table:
    """The ``found`` nearest of ``points`` to each query, if no farther than its ``reach``; ties go to the smaller id."""
    parts = [pa.table({"query": np.empty(0, np.int64), "id": np.empty(0, np.int64), "distance": np.empty(0)})]
    if len(queries) and len(points):
        x, ids = _matrix(points["vector"]), points["id"].to_numpy()
        squares = (x * x).sum(axis=1)
        for s in range(0, len(queries), 256):
            some = queries.slice(s, 256)
            names, targets, reach = some["query"].to_numpy(), _matrix(some["target"]), some["reach"].to_numpy()
            own = (targets * targets).sum(axis=1)
            d = own[:, None] + squares - 2 * (targets @ x.T)
            d[some["start"].to_numpy()[:, None] == ids] = np.inf
            k = min(found, len(ids))
            limit = np.minimum(np.partition(d, k - 1, axis=1)[:, k - 1], reach * reach)
            q, p = np.nonzero((d <= (limit + 1e-12 * (own + squares.max()))[:, None]) & (d < np.inf))  # rounding
            distance = np.sqrt(np.cumsum((x[p] - targets[q]) ** 2, axis=1)[:, -1])  # adds up in the order of _distance
            order = np.lexsort((ids[p], distance, q))
            q, p, distance = q[order], p[order], distance[order]
            first = np.arange(len(q)) - np.searchsorted(q, q) < found
            parts.append(pa.table({"query": names[q[first]], "id": ids[p[first]], "distance": distance[first]}))
    return pa.concat_tables(parts)


def compare_blocks(queries: DataFrame, best: DataFrame, points: DataFrame, found: int) -> DataFrame:
    """Adds to ``best``, the result of a search, all vertices that belong to the ``found`` nearest of each query.

    Queries and points are dealt into blocks, and each block of queries meets each block of points in a task of its own.
    What the search found bounds what a task returns.
    """
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "id"))
    others = best.join(queries.select("query", "start"), "query").where("id <> start").withColumn("rank", rank)
    reach = others.where(F.col("rank") == found).select("query", F.col("distance").alias("reach"))
    queries = queries.join(reach, "query", "left").fillna(float("inf"), ["reach"])
    rows, columns = (max(1, -(-df.count() // BLOCK)) for df in (queries, points))
    block = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = queries.withColumn("row", block("query", rows)).withColumn("column", every(columns))
    points = points.withColumn("column", block("id", columns)).withColumn("row", every(rows))
    nearer = (queries.groupBy("row", "column").cogroup(points.groupBy("row", "column"))
              .applyInArrow(lambda q, p: _compare(q, p, found), "query bigint, id bigint, distance double"))
    return best.select("query", "id", "distance").union(nearer).groupBy("query", "id").agg(F.min("distance").alias("distance"))


def search_until_found(queries: DataFrame, graph: DataFrame, points: DataFrame, found: int = FOUND) -> DataFrame:
    """As :func:`search_graph`, followed by :func:`compare_blocks` unless it finds ``RECALL`` of the ``found`` nearest vertices."""
    edges = graph.select(F.col("a").alias("id"), F.col("b").alias("next"))
    edges = materialize(edges.union(edges.select("next", "id")).distinct(), "search_edges")
    reaches = materialize(_reaches(queries, points, found), "search_reaches")
    wanted = reaches.agg(F.sum("n")).first()[0] or 0
    within = (F.col("id") != F.col("start")) & (F.col("distance") <= F.col("reach") + 1e-6)  # rounding
    best = search_graph(queries, edges, points, BEAM)
    if best.join(reaches, "query").where(within).count() >= RECALL * wanted:
        return best
    return compare_blocks(queries, best, points, found)


def nearest_neighbours(vectors: DataFrame, is_query: Column, found: int = FOUND) -> DataFrame:
    """The nearest other vectors of each vector that ``is_query`` selects, by Euclidean distance.

    ``vectors`` needs ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``
    (the distance in double precision), nearest first, ties to the smaller id. Approximate: see the measured recall.
    Vectors that are null, zero, not finite or of an unusual length take no part. Repeated rows count once.
    """
    rows = _usable(vectors).dropDuplicates(["vec_id", "vector"]).withColumn("is_query",
        F.coalesce(is_query, F.lit(False)))
    least = F.min("vec_id").over(Window.partitionBy("vector"))
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    rows = materialize(rows.withColumn("id", least).withColumn("place", place), "vectors")
    points = rows.where("vec_id = id").select("id", "vector").dropDuplicates(["id"])
    points = materialize(points, "vector_points")
    queries = materialize(rows.where("is_query")
                          .select(F.col("vec_id").alias("query"), F.col("id").alias("start"),
                                  F.col("vector").alias("target")), "vector_queries")
    best = search_until_found(queries, build_graph(points), points, found)

    # Of equal vectors, only the smallest ids can be among the nearest.
    members = rows.where(F.col("place") <= found + 1).select("id", "vec_id")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "vec_id"))
    return (best.join(members, "id").where("vec_id <> query").withColumn("rank", rank).where(F.col("rank") <= found)
            .select(F.col("query").alias("query_id"), "rank", "vec_id", F.col("distance").alias("score")))
