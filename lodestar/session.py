"""Session settings and the shared work folder.

Jobs that must cut lineage (iterative graph searches) or keep files (streaming
progress, CSV and quarantine output) write under the folder that the cluster names
in ``spark.checkpoint.dir``. That folder must be visible to every executor, so it
is read from the session and never replaced by a machine-local default here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Runtime settings that the jobs rely on for skew and join planning. Adaptive
# execution re-plans joins from real shuffle sizes (broadcasting a side only when
# its measured size is under the threshold), splits skewed shuffle partitions, and
# coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Target size of a shuffle partition after adaptive coalescing and splitting.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (seen sale ids, running totals per key) kept on executor
    # disk rather than in memory, so it can grow with the data.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "lodestar",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    ``spark.checkpoint.dir`` sets the SparkContext checkpoint folder at start-up;
    a folder set later with ``setCheckpointDir`` is honoured too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor "
            "can reach (for example on HDFS or object storage)")
    return root.rstrip("/")


_made: set[str] = set()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    path = f"{checkpoint_root(spark)}/lodestar/{name}-{uuid.uuid4().hex}"
    _made.add(path)
    return path


def remove_work(spark: SparkSession, *paths: str) -> None:
    """Deletes work folders: the given ones, or all that this process made.

    Call it without paths once the results of the jobs have been used or stored,
    as they may still read these folders. Only folders from :func:`work_dir` in
    this process are deleted. Spark has no call for deleting files, so this goes
    to the Hadoop file system that it writes with.
    """
    for path in set(paths or _made) & _made:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        _made.discard(path)
