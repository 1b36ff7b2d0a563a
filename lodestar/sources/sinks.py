"""File sinks.

Writes go through Spark's committers: task output becomes visible only when the
job commits, so a task retried after a lost executor leaves no partial files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str) -> None:
    """A CSV folder with one header line per file; earlier output in ``path`` is replaced.

    Values are written unchanged: Spark's CSV writer would otherwise trim leading
    and trailing blanks. Nulls are written as empty fields and empty strings as
    ``""``, so the two stay apart when read back.
    """
    (df.write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv(spark, path: str, schema) -> DataFrame:
    """Reads a CSV folder written by :func:`write_csv` with the given schema.

    An unquoted empty field reads as null and a quoted ``""`` as an empty
    string. The reader's null marker is set to a character that cannot occur in
    the data (NUL); with the default marker, the empty string, both would read
    as null.
    """
    return (spark.read.schema(schema).option("header", True).option("nullValue", "\u0000")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """A Parquet table; earlier output in ``path`` is replaced."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
