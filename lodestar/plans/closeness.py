"""Co-appearance graph: how closely knit it is, and its strongest paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.density import core_numbers, count_triangles
from lodestar.operators.graph import edges_of
from lodestar.operators.paths import cheapest_paths
from lodestar.plans.graph import _DUCK_ADJACENCY, load_adjacency


def _vertices(adjacency: DataFrame) -> DataFrame:
    return adjacency.select("id").unionByName(adjacency.select(F.explode("neighbors").alias("id"))).distinct()


def _links(adjacency: DataFrame) -> DataFrame:
    return edges_of(adjacency).select(F.col("src").alias("a"), F.col("dst").alias("b"))


def graph_triangles(adjacency: DataFrame) -> DataFrame:
    """Links, triangles and clustering coefficient of every vertex; the last is null with fewer than two links."""
    counted = _vertices(adjacency).join(count_triangles(_links(adjacency)), "id", "left").fillna(0, ["degree", "n_triangles"])
    possible = F.col("degree") * (F.col("degree") - 1) / 2
    return counted.withColumn("clustering", F.when(F.col("degree") >= 2, F.col("n_triangles") / possible))


GRAPH_TRIANGLES_SQL = "WITH " + _DUCK_ADJACENCY + """,
v AS (SELECT id FROM adjacency UNION SELECT dst FROM edges),
e AS (SELECT src AS a, dst AS b FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
d AS (SELECT a AS id, count(*) AS degree FROM e GROUP BY 1),
t AS (SELECT x.a AS id, count(*) AS n FROM e x JOIN e y ON x.a = y.a AND x.b < y.b JOIN e z ON z.a = x.b AND z.b = y.b GROUP BY 1)
SELECT v.id, coalesce(degree, 0) AS degree, coalesce(n, 0) AS n_triangles,
       CASE WHEN degree >= 2 THEN coalesce(n, 0) / (degree * (degree - 1) / 2) END AS clustering
FROM v LEFT JOIN d USING (id) LEFT JOIN t USING (id)
"""


def run_graph_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_triangles(load_adjacency(spark, data_dir))


def graph_cores(adjacency: DataFrame) -> DataFrame:
    """Core number of every vertex, 0 for one without links to others."""
    return _vertices(adjacency).join(core_numbers(_links(adjacency)), "id", "left").fillna(0, ["core"])


def run_graph_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_cores(load_adjacency(spark, data_dir))


def strongest_paths(edges: DataFrame, source: int = 5306) -> DataFrame:
    """Cheapest path from ``source`` to every vertex it reaches; a step costs less the more often it is named."""
    costs = edges.groupBy("src", "dst").agg((F.lit(1.0) / F.count(F.lit(1))).alias("cost"))
    return cheapest_paths(costs, source, step=1.0)


def run_strongest_paths(spark: SparkSession, data_dir: str, source: int = 5306) -> DataFrame:
    return strongest_paths(edges_of(load_adjacency(spark, data_dir)), source)
