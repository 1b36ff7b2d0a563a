"""Parquet tables by name.

A data folder holds one Parquet file or folder per table, named ``<table>.parquet``.
Columns are not listed here on purpose: each job selects what it needs and
Catalyst prunes the scan to those columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def file_position() -> Column:
    """Position of a row in its Parquet input: file path, then row index.

    Must be selected directly over a Parquet scan. Unlike
    ``monotonically_increasing_id`` it does not depend on how files are packed
    into partitions, so "earliest line in the file" is well defined.
    """
    return F.struct(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.row_index").alias("row"))


def read_lines_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A one-column text table with the position of every line, as ``line_pos``."""
    return read_table(spark, data_dir, name).select("value", file_position().alias("line_pos"))
