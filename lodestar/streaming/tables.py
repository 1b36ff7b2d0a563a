"""Streaming sources and result tables.

Sources are Parquet folders read as file streams: every new file adds rows, and
the stream's checkpoint records which files were taken, so a restarted query
neither loses nor re-reads rows.

Results of running aggregates are kept as a *changelog*: every micro-batch
writes the rows whose value changed into its own folder ``batch_id=<n>`` under
the table, replacing that folder if the batch is replayed after a failure, so a
replay writes the same rows again instead of adding them twice. The current
table is the latest version of every key. Every :data:`COMPACT_EVERY` batches the
latest versions are written together as a snapshot, so reading the table takes one
snapshot and the few batches after it, however long the query has run. A replayed
batch writes its snapshot again from the one before it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_source_path(spark: SparkSession, path: str) -> str:
    """The path a file stream should watch.

    A folder is watched as it is. A single file is watched through a glob on its
    own name (its last character as a one-letter class), because file streams
    need a folder or pattern.
    """
    if not _is_file(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def table_stream(spark: SparkSession, path: str, schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files at ``path``.

    The schema is taken from the files present at start unless given.
    """
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_source_path(spark, path))


COMPACT_EVERY = 16


class ChangelogTable:
    """A result table stored as per-batch changed rows, keyed by ``keys``.

    ``query`` is the streaming query that fills it: still running if it was started with a trigger.
    """

    def __init__(self, path: str, keys: Sequence[str], schema: StructType, compact_every: int = COMPACT_EVERY):
        self.path = path.rstrip("/")
        self.snapshots = f"{self.path}_snapshots"
        self.compact_every = compact_every
        self.query = None
        self.keys = list(keys)
        self.schema = schema

    def write_batch(self, changed: DataFrame, batch_id: int) -> None:
        changed.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(
            f"{self.path}/batch_id={int(batch_id)}")
        if (batch_id + 1) % self.compact_every == 0:
            self.current(changed.sparkSession, batch_id).write.mode("overwrite").parquet(
                f"{self.snapshots}/batch_id={int(batch_id)}")

    def _read(self, spark: SparkSession, path: str) -> DataFrame:
        schema = StructType([*self.schema.fields, StructField("batch_id", IntegerType())])
        return spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)

    def versions(self, spark: SparkSession, last_batch: int | None = None) -> DataFrame:
        """The rows that the current table is made of: the last snapshot and all later changes.

        With ``last_batch``, as that batch left them; its own snapshot is not used.
        """
        snapshots, changes = self._read(spark, self.snapshots), self._read(spark, self.path)
        if last_batch is not None:
            snapshots, changes = snapshots.where(F.col("batch_id") < last_batch), changes.where(F.col("batch_id") <= last_batch)
        last = snapshots.agg(F.max("batch_id")).first()[0]
        if last is None:
            return changes
        return snapshots.where(F.col("batch_id") == last).unionByName(changes.where(F.col("batch_id") > last))

    def current(self, spark: SparkSession, last_batch: int | None = None) -> DataFrame:
        """The latest version of every key (as ``last_batch`` left it, if given)."""
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        latest = self.versions(spark, last_batch).groupBy(*self.keys).agg(F.max_by(F.struct(*values),
            "batch_id").alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values]) \
            .select(*self.schema.fieldNames())


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def run_to_changelog(aggregated: DataFrame, table: ChangelogTable, checkpoint: str,
                     keep: Callable[[DataFrame], DataFrame] | None = None,
                     trigger: dict | None = None, query_name: str | None = None):
    """Runs a streaming aggregate in update mode into ``table``.

    ``keep`` may filter the changed rows before they are written. With the
    default trigger the query processes everything available and stops; pass
    e.g. ``{"processingTime": "1 minute"}`` to keep it running.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(keep(batch) if keep else batch, batch_id)

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = table.query = writer.start()
    if not trigger:
        query.awaitTermination()
    return query
