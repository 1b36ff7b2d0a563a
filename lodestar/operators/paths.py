"""Cheapest paths over edges with costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.joins import materialize, write_once
from lodestar.session import remove_work


def cheapest_paths(edges: DataFrame, source: int, step: float) -> DataFrame:
    """``id``, ``cost`` and ``previous_id`` of every vertex that can be reached from ``source``.

    ``edges`` has ``src``, ``dst`` and a positive ``cost``. Each round follows the edges of vertices that became
    cheaper since they were last followed, but only of those within ``step`` of the cheapest such vertex: dearer ones are
    likely to get cheaper still (delta-stepping; Meyer and Sanders, 2003). The search ends when no vertex is left to follow.
    """
    spark = edges.sparkSession
    edges = materialize(edges.select("src", "dst", F.col("cost").alias("more")), "edge_costs")
    none = F.lit(None)
    reached, path = write_once(spark.range(1).select(F.lit(source).cast("bigint").alias("id"), F.lit(0.0).alias("cost"),
                                                     none.cast("bigint").alias("previous_id"), F.lit(True).alias("waits")), "paths")
    while (least := reached.where("waits").agg(F.min("cost")).first()[0]) is not None:
        followed = F.col("waits") & (F.col("cost") <= least + step)
        found = (reached.where(followed).join(edges, F.col("id") == F.col("src"))
                 .groupBy("dst").agg(F.min(F.struct((F.col("cost") + F.col("more")).alias("cost"), F.col("src").alias("previous_id"))).alias("new")))
        cheaper = F.col("new").isNotNull() & (F.col("cost").isNull() | (F.col("new.cost") < F.col("cost")))
        merged = reached.withColumn("waits", F.col("waits") & ~followed).join(found, F.col("id") == F.col("dst"), "full_outer").select(
            F.coalesce("id", "dst").alias("id"), F.when(cheaper, F.col("new.cost")).otherwise(F.col("cost")).alias("cost"),
            F.when(cheaper, F.col("new.previous_id")).otherwise(F.col("previous_id")).alias("previous_id"),
            (cheaper | F.coalesce("waits", F.lit(False))).alias("waits"))
        new, new_path = write_once(merged, "paths")
        remove_work(spark, path)
        reached, path = new, new_path
    return reached.select("id", "cost", "previous_id")
