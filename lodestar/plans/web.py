"""Reports on what visitors do in the web shop."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.joins import materialize
from lodestar.operators.timelines import split_at_pauses
from lodestar.sources.tables import read_table


def user_sessions(events: DataFrame, minutes: int = 30) -> DataFrame:
    """Each user's events grouped into visits that end when ``minutes`` pass without an event.

    An event delivered several times counts once; events without user or time are left out.
    """
    known = events.where("user_id is not null and ts is not null").select("event_id", "user_id", "ts").dropDuplicates(["event_id"])
    return split_at_pauses(known, "user_id", "ts", minutes).withColumnRenamed("n_rows", "n_events")


USER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, ts FROM web_events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, coalesce(ts - lag(ts) OVER w >= INTERVAL 30 MINUTE, true)::INTEGER AS starts FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS session FROM s)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events FROM n GROUP BY user_id, session
"""


def run_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_sessions(read_table(spark, data_dir, "web_events"))


def _kind(value: Column) -> Column:
    """How a JSON value is written: string, number, boolean, null, object or array."""
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    known = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
    return F.coalesce(F.create_map(*[F.lit(x) for pair in known.items() for x in pair])[name], F.lit("number"))


def event_properties(events: DataFrame) -> DataFrame:
    """Every place in the events' JSON details with its value types, the number of values, and of events that have one.

    A path joins keys by ``.``; ``[]`` stands for the elements of an array. Details that are no JSON object, or name a key
    twice, are counted together as ``malformed``. An event delivered several times counts once.

    No schema is given: each round opens the objects and arrays that the one before it found, until none are left.
    """
    texts = events.where("props is not null").select("event_id", "props").dropDuplicates(["event_id"])
    # Spark ignores what follows a complete value. Only a single value is valid both as an element and as a member.
    element = F.try_parse_json(F.concat(F.lit("["), "props", F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"props":'), "props", F.lit("}")))
    value = F.when(member.isNotNull(), F.try_variant_get(element, "$[0]", "variant"))
    parsed = texts.select("event_id", value.alias("value")).withColumn("kind", F.when(F.col("value").isNotNull(), _kind(F.col("value"))))
    found = materialize(parsed.select("event_id", F.lit(None).cast("string").alias("path"), "value",
                                      F.when(F.col("kind") == "object", "root").otherwise("malformed").alias("kind")), "event_details")
    levels = [found.where("kind = 'malformed'")]
    while found.where(F.col("kind").isin("root", "object", "array")).limit(1).count():
        inside = found.where(F.col("kind").isin("root", "object", "array")).select("event_id", "path", F.col("value").alias("whole"))
        parts = inside.lateralJoin(events.sparkSession.tvf.variant_explode(F.col("whole").outer()))
        path = F.when(F.col("key").isNull(), F.concat("path", F.lit("[]"))).otherwise(F.concat_ws(".", "path", "key"))
        found = materialize(parts.select("event_id", path.alias("path"), "value", _kind(F.col("value")).alias("kind")), "event_details")
        levels.append(found)
    every = reduce(DataFrame.unionByName, levels)
    return (every.groupBy("event_id", "path", F.col("kind").alias("value_type")).agg(F.count(F.lit(1)).alias("n"))
            .groupBy("path", "value_type").agg(F.sum("n").alias("n_values"), F.count(F.lit(1)).alias("n_events")))


def run_event_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_properties(read_table(spark, data_dir, "web_events"))
