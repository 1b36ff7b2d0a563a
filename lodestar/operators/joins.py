"""Join helpers with explicit semantics.

Where no size bound is known, joins are left to the planner: adaptive execution
measures the shuffled sides at run time, turns a join into a broadcast join only
when a side is really under ``spark.sql.adaptive.autoBroadcastJoinThreshold``, and
splits skewed partitions of the other side. It can only split a partition that the
join itself asked for: an aggregate on the join key, joined right away, pins its rows
to one task per key. Such aggregates are written first (:func:`materialize`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import work_dir

def write_once(df: DataFrame, name: str = "intermediate") -> tuple[DataFrame, str]:
    """As :func:`materialize`, with the table's folder, for callers that delete it again."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    # The schema is known, so reading back needs no footer inference.
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Writes an intermediate result once as a Parquet table and reads it back.

    The table goes to a new folder under the session's shared checkpoint
    folder. Used for results that several branches of a plan read (a ranking
    and the names looked up for it) and for the rounds of iterative jobs: the
    readers scan the written rows instead of recomputing the inputs, the plan
    stops growing, and the rows survive a lost executor. Unlike an eager
    ``checkpoint()``, which evaluates the plan once to count it and again to
    write it, the plan is evaluated once.
    """
    return write_once(df, name)[0]


def anti_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str | None = None) -> DataFrame:
    """Rows of ``left`` whose key equals the key of no ``right`` row.

    Written as ``left_anti`` rather than a left join and a null test: Catalyst does
    not rewrite the latter, and the anti join never multiplies rows.
    """
    right_key = right_key or left_key
    keys = right.select(F.col(right_key).alias("_anti_key"))
    return left.join(keys, left[left_key] == keys["_anti_key"], "left_anti")


def semi_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str | None = None) -> DataFrame:
    """Rows of ``left`` whose key equals the key of some ``right`` row, each kept once."""
    right_key = right_key or left_key
    keys = right.select(F.col(right_key).alias("_semi_key"))
    return left.join(keys, left[left_key] == keys["_semi_key"], "left_semi")


def flag_matches(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                 flag: str) -> DataFrame:
    """Adds a boolean ``flag``: does the key occur in ``right``?

    The right keys are made distinct first (a partial aggregate, so a key repeated
    many times costs one row per task), which keeps the left join from
    multiplying rows.
    """
    keys = (right.where(F.col(right_key).isNotNull())
            .groupBy(F.col(right_key).alias("_flag_key")).agg(F.lit(True).alias(flag)))
    joined = left.join(keys, left[left_key] == keys["_flag_key"], "left")
    return joined.drop("_flag_key").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
