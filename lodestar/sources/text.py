"""Text sources: reading line files and parsing delimited lines into typed tables.

Lines are read with ``spark.read.text`` (split across tasks by file blocks) and
parsed with built-in string expressions: fields are taken by position from
``split``, empty fields become null, and values are cast to the declared types.
Nothing is inferred from the data, and no row passes through Python.

Parse modes, after Spark's own CSV reader:

* ``permissive`` (default): a field that does not parse becomes null;
* ``dropmalformed``: rows with a non-empty field that does not parse are dropped;
* ``failfast``: such a field fails the job (strict ANSI casts).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.columns import INTEGER_PATTERN, SALE_TIME_FORMAT, decode_utf8, parse_integer, time_of
from lodestar.operators.joins import materialize
from lodestar.sources.tables import read_table

MODES = ("permissive", "dropmalformed", "failfast")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``, in column ``value``.

    Lines end at a line feed only, so a carriage return or any other character
    inside a line is kept as text; empty lines give empty strings.
    """
    return spark.read.option("lineSep", "\n").text(path)


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """As :func:`read_lines`, with ``line_pos``, which orders the lines as the files do.

    A position is the file, the block that the line was read from, and the line's
    place in it, so it holds however the files are divided between tasks.
    """
    return read_lines(spark, path).select("value", F.struct(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row")).alias("line_pos"))


def scan_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no`` (from 1, without gaps, in file order) and the bytes (``raw``) of every line.

    Lines are counted per block; a line's number is its place in its block plus the lines
    of all blocks before it, so nothing is sorted or gathered. Several files count on in
    the order of their paths.
    """
    lines = materialize(read_ordered_lines(spark, path)
                        .select(F.col("value").cast("binary").alias("raw"), "line_pos.*"), "ordered_lines")
    blocks = lines.groupBy("file", "block").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    earlier = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)  # a row per block of the files
    starts = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    return lines.join(starts, ["file",
                               "block"]).select((F.col("row") - F.col("first") + F.col("before") + 1).alias("line_no"),
                                                "raw")


def _convert(raw: Column, dtype: str, mode: str, ts_format: str | None) -> Column:
    if dtype == "string":
        return raw
    if dtype == "money":
        raw = F.replace(raw, F.lit("$"), F.lit(""))
        dtype = "decimal(18,2)"
    if dtype == "timestamp_ntz":
        if not ts_format:
            raise ValueError("a timestamp field needs a format")
        if mode == "failfast":
            return F.to_timestamp_ntz(raw, F.lit(ts_format))
        return time_of(raw, ts_format)
    if mode == "failfast":
        return raw.cast(dtype)
    if dtype == "bigint":
        return parse_integer(raw)
    return raw.try_cast(dtype)


def parse_delimited(lines: DataFrame, separator: str, fields: Sequence[tuple[str, str]],
                    ts_format: str | None = None, mode: str = "permissive",
                    value_col: str = "value") -> DataFrame:
    """Splits each line on ``separator`` (a literal) and types the fields by position.

    ``fields`` lists ``(name, type)`` in file order; the types are Spark SQL
    types plus ``money`` (a decimal(18,2) written with ``$`` signs). Missing
    trailing fields and empty fields are null, fields beyond the list are
    ignored, and text is neither trimmed nor case-changed.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    # Typing a field reads its text several times, so lines are split in a step of their own.
    parts = lines.select(F.split(F.col(value_col), re.escape(separator), -1).alias("_parts"))
    raws = [f"_raw{i}" for i in range(len(fields))]
    texts = parts.select(*[F.nullif(F.get("_parts", i), F.lit("")).alias(raw) for i, raw in enumerate(raws)])
    typed = [_convert(F.col(raw), dtype, mode, ts_format).alias(name) for raw, (name, dtype) in zip(raws, fields)]
    out = texts.select(*typed, *raws)
    if mode == "dropmalformed":
        bad = F.lit(False)
        for i, (name, dtype) in enumerate(fields):
            if dtype != "string":
                bad = bad | (F.col(f"_raw{i}").isNotNull() & F.col(name).isNull())
        out = out.where(~bad)
    return out.select(*[name for name, _ in fields])


PURCHASE_FIELDS = [("transaction_id", "bigint"), ("customer_id", "bigint"), ("product_id", "bigint"),
                   ("ts", "timestamp_ntz"), ("total_amount", "money"), ("total_quantity", "bigint")]
REFUND_FIELDS = [("refund_id", "bigint"), ("original_transaction_id", "bigint"), ("customer_id", "bigint"),
                 ("product_id", "bigint"), ("ts", "timestamp_ntz"), ("refund_amount", "money"),
                 ("refund_quantity", "bigint")]
PRODUCT_FIELDS = [("product_id", "bigint"), ("name", "string"), ("product_type", "string"), ("version", "string"),
                  ("price", "money")]
CUSTOMER_FIELDS = [("customer_id", "bigint"), ("first_name", "string"), ("last_name", "string"), ("phone", "string")]
PEOPLE_FIELDS = [("id", "bigint"), ("name", "string"), ("age", "bigint"), ("num_friends", "bigint")]
RATING_FIELDS = [("user_id", "bigint"), ("item_id", "bigint"), ("rating", "bigint"), ("rated_at", "bigint")]
READING_FIELDS = [("station_id", "string"), ("obs_date", "string"), ("element", "string"), ("value", "bigint"),
                  ("m_flag", "string"), ("q_flag", "string"), ("s_flag", "string"), ("obs_time", "string")]
CUSTOMER_ORDER_FIELDS = [("customer_id", "bigint"), ("item_id", "string"), ("amount", "decimal(18,2)")]


def ingest_pipe_purchases(lines: DataFrame, ts_format: str = SALE_TIME_FORMAT, mode: str = "permissive") -> DataFrame:
    """``transaction_id|customer_id|product_id|ts|$amount|quantity`` lines to typed sale rows."""
    return parse_delimited(lines, "|", PURCHASE_FIELDS, ts_format=ts_format, mode=mode)


def ingest_pipe_refunds(lines: DataFrame, ts_format: str = SALE_TIME_FORMAT, mode: str = "permissive") -> DataFrame:
    """``refund_id|original_transaction_id|customer_id|product_id|ts|$amount|quantity`` lines to typed refunds."""
    return parse_delimited(lines, "|", REFUND_FIELDS, ts_format=ts_format, mode=mode)


def ingest_pipe_products(lines: DataFrame, mode: str = "permissive") -> DataFrame:
    """``product_id|name|product_type|version|$price`` lines to the typed catalogue."""
    return parse_delimited(lines, "|", PRODUCT_FIELDS, mode=mode)


def ingest_pipe_customers(lines: DataFrame, mode: str = "permissive") -> DataFrame:
    """``customer_id|first_name|last_name|phone`` lines to the typed customer master."""
    return parse_delimited(lines, "|", CUSTOMER_FIELDS, mode=mode)


def ingest_comma_people(lines: DataFrame, mode: str = "permissive") -> DataFrame:
    """Headerless ``id,name,age,num_friends`` lines to typed people rows."""
    return parse_delimited(lines, ",", PEOPLE_FIELDS, mode=mode)


def ingest_tab_ratings(lines: DataFrame, mode: str = "permissive") -> DataFrame:
    """Tab-separated ``user_id, item_id, rating, rated_at`` lines to typed ratings."""
    return parse_delimited(lines, "\t", RATING_FIELDS, mode=mode)


def ingest_comma_readings(lines: DataFrame, mode: str = "permissive") -> DataFrame:
    """``station,date,element,value,m_flag,q_flag,s_flag,obs_time`` lines to typed readings."""
    return parse_delimited(lines, ",", READING_FIELDS, mode=mode)


def ingest_comma_customer_orders(lines: DataFrame, mode: str = "permissive") -> DataFrame:
    """``customer_id,item_id,amount`` lines to typed orders; item ids stay text."""
    return parse_delimited(lines, ",", CUSTOMER_ORDER_FIELDS, mode=mode)


def title_lines_to_fields(title_lines: DataFrame) -> DataFrame:
    """Decodes raw film-list lines and splits them into fields.

    Each invalid UTF-8 byte becomes U+FFFD. Trailing empty fields are dropped before
    counting fields (``\\z`` anchors at the very end, so a final carriage return
    stays part of the last field).
    """
    fields = F.split(F.regexp_replace(decode_utf8("raw"), r"\|+\z", ""), r"\|", -1)
    return title_lines.select("line_no", fields.alias("fields"))


def ingest_titles(title_lines: DataFrame) -> DataFrame:
    """One title per film id; for an id on several lines the greatest ``line_no`` wins.

    Lines with fewer than two fields or a first field that is not an integer
    are skipped. The film list is a small, fixed catalogue, so the per-id
    aggregate is cheap; it is still a distributed ``max_by``.
    """
    f = title_lines_to_fields(title_lines)
    first = F.get(F.col("fields"), 0)
    parsed = f.select(F.when(first.rlike(INTEGER_PATTERN), first.try_cast("bigint")).alias("item_id"),
                      F.get(F.col("fields"), 1).alias("title"), "line_no",
                      F.size("fields").alias("_n"))
    valid = parsed.where((F.col("_n") >= 2) & F.col("item_id").isNotNull())
    return valid.groupBy("item_id").agg(F.max_by("title", "line_no").alias("title"))


def run_ingest_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_titles(read_table(spark, data_dir, "title_lines"))
