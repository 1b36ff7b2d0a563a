"""Joins and groupings along time that also split the rows of a single hot key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.joins import materialize


def last_before(rows: DataFrame, history: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """For each key and time in ``rows``, the latest ``history`` row of that key strictly before (an as-of join).

    Returns ``key``, ``time``, ``previous_time`` and ``previous_value``, one row for each different key and time that has
    an earlier row; of several at one time the greatest ``value`` counts. Null keys and times take no part.

    Both sides form one timeline, dealt to tasks by ranges of key and time, so a key with many rows is cut into
    stretches of time. Within a stretch a window finds the latest earlier row. Where a stretch starts with questions,
    the answer is the last row of the stretches before it, of which there is one a task.
    """
    asked = rows.select(key, time).distinct().withColumn("value", F.lit(None).cast(history.schema[value].dataType))
    known = history.groupBy(key, time).agg(F.max(value).alias("value"))
    timeline = (asked.withColumn("known", F.lit(False)).unionByName(known.withColumn("known", F.lit(True)))
                .where(F.col(key).isNotNull() & F.col(time).isNotNull()))
    timeline = materialize(timeline.repartitionByRange(key, time).withColumn("stretch", F.spark_partition_id()), "timeline")

    latest = F.max(F.when(F.col("known"), F.struct(F.col(time).alias("at"), "value")))
    before = Window.partitionBy(key).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = materialize(timeline.groupBy(key, "stretch").agg(latest.alias("last"))
                          .select(key, "stretch", F.max("last").over(before).alias("carried")).where("carried is not null"), "carried_rows")
    # Questions come before rows of the same time, which are not earlier.
    within = Window.partitionBy(key, "stretch").orderBy(time, "known")
    found = timeline.withColumn("found", latest.over(within)).where("not known").join(carried, [key, "stretch"], "left")
    previous = F.coalesce("found", "carried")
    return found.select(key, time, previous["at"].alias("previous_time"), previous["value"].alias("previous_value")).where(
        "previous_time is not null")


def split_at_pauses(rows: DataFrame, key: str, time: str, minutes: int) -> DataFrame:
    """Sessions of each key: rows of which each follows the one before it within less than ``minutes``.

    Returns ``key``, ``session_start``, ``session_end`` and ``n_rows``. Null keys and times take no part.

    Rows in one clock interval of that length are never that far apart, so they are counted together first. What a
    window then orders is at most one row for each interval of the calendar, however many rows a key has.
    """
    pause = F.expr(f"interval {int(minutes)} minutes")
    slots = (rows.where(F.col(key).isNotNull()).groupBy(key, F.window(time, f"{int(minutes)} minutes").alias("slot"))
             .agg(F.min(time).alias("first"), F.max(time).alias("last"), F.count(F.lit(1)).alias("n")))
    in_order = Window.partitionBy(key).orderBy("first")
    starts = F.coalesce(F.col("first") >= F.lag("last").over(in_order) + pause, F.lit(True))
    return (slots.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(in_order))
            .groupBy(key, "session").agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                                         F.sum("n").alias("n_rows")).drop("session"))


def overlapping_pairs(spans: DataFrame, owner: str, first: str, last: str, bin_days: int = 7) -> DataFrame:
    """Pairs of spans of days of two owners that share a day, each pair once, the smaller owner first.

    Returns ``a`` and ``b`` (structs of ``owner``, ``first`` and ``last``), ``shared_from`` and ``shared_to``.

    Spans meet in bins of ``bin_days`` and are reported from the bin in which the common days start. A span should not be
    much longer than a bin. The spans are written first, so that a bin in which many meet can be split.
    """
    number = lambda day: F.floor(F.unix_date(day) / bin_days)
    binned = materialize(spans.select(F.struct(F.col(owner).alias("owner"), F.col(first).alias("first"), F.col(last).alias("last")).alias("a"),
                                      F.explode(F.sequence(number(F.col(first)), number(F.col(last)))).alias("bin")), "binned_spans")
    start, end = F.greatest("a.first", "b.first"), F.least("a.last", "b.last")
    return (binned.join(binned.withColumnRenamed("a", "b"), "bin")
            .where((F.col("a.owner") < F.col("b.owner")) & (start <= end) & (F.col("bin") == number(start)))
            .select("a", "b", start.alias("shared_from"), end.alias("shared_to")))
