"""Streaming jobs: running totals that stay correct while rows arrive.

Every job reads its table as a file stream, keeps its progress and state in a
checkpoint folder, and writes results so that a restart after a stop neither
loses nor double-counts rows. No watermark is set: rows may arrive however late
(a sale line delivered days after newer ones still counts toward its own day),
so state is kept per key for the life of the query. On a cluster, set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider so that
state lives on executor disk rather than in memory.

Each ``run_*`` function processes everything available, stops, and returns the
current result table. Pass ``trigger={"processingTime": "1 minute"}`` to the
underlying job functions to keep a query running instead: the table they return
then has it as ``query``, to stop it or see its errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.columns import day_of, raw_words, to_fahrenheit
from lodestar.plans.sales import MONEY_SUM
from lodestar.session import work_dir
from lodestar.sources.tables import table_path
from lodestar.streaming.tables import ChangelogTable, run_to_changelog, table_stream


def _aggregate_into_changelog(aggregated: DataFrame, keys: list[str], work: str, keep=None,
                              trigger: dict | None = None) -> ChangelogTable:
    table = ChangelogTable(f"{work}/table", keys, aggregated.schema)
    run_to_changelog(aggregated, table, f"{work}/checkpoint", keep=keep, trigger=trigger)
    return table


# ---------------------------------------------------------------- running aggregates

def streaming_daily_sales(spark: SparkSession, purchases_path: str, work: str,
                          trigger: dict | None = None, max_files_per_trigger: int | None = None) -> ChangelogTable:
    """Running per-day rows, units and revenue of a sale-line stream."""
    sales = table_stream(spark, purchases_path, max_files_per_trigger=max_files_per_trigger)
    aggregated = sales.groupBy(day_of("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("total_quantity").alias("total_quantity"),
        F.sum("total_amount").cast(MONEY_SUM).alias("total_amount"))
    return _aggregate_into_changelog(aggregated, ["day"], work, trigger=trigger)


def run_streaming_daily_sales(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    work = work or work_dir(spark, "streaming_daily_sales")
    return streaming_daily_sales(spark, table_path(data_dir, "purchases"), work).current(spark)


def streaming_customer_spend(spark: SparkSession, orders_path: str, work: str,
                             trigger: dict | None = None, max_files_per_trigger: int | None = None) -> ChangelogTable:
    """Running order total and order count per customer."""
    orders = table_stream(spark, orders_path, max_files_per_trigger=max_files_per_trigger)
    aggregated = orders.groupBy("customer_id").agg(
        F.sum("amount").cast(MONEY_SUM).alias("total_amount"), F.count(F.lit(1)).alias("n_orders"))
    return _aggregate_into_changelog(aggregated, ["customer_id"], work, trigger=trigger)


def run_streaming_customer_spend(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    work = work or work_dir(spark, "streaming_customer_spend")
    return streaming_customer_spend(spark, table_path(data_dir, "customer_orders"), work).current(spark)


def streaming_word_count(spark: SparkSession, documents_path: str, work: str,
                         trigger: dict | None = None, max_files_per_trigger: int | None = None) -> ChangelogTable:
    """Running occurrences per word over a document stream (same words as the batch count)."""
    docs = table_stream(spark, documents_path, max_files_per_trigger=max_files_per_trigger)
    aggregated = (docs.select(F.explode(raw_words("text")).alias("_w"))
                  .groupBy(F.lower("_w").alias("word")).agg(F.count(F.lit(1)).alias("n")))
    return _aggregate_into_changelog(aggregated, ["word"], work, trigger=trigger)


def run_streaming_word_count(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    work = work or work_dir(spark, "streaming_word_count")
    return streaming_word_count(spark, table_path(data_dir, "documents"), work).current(spark)


def streaming_max_temperature(spark: SparkSession, readings_path: str, work: str, element: str = "TMAX",
                              trigger: dict | None = None,
                              max_files_per_trigger: int | None = None) -> ChangelogTable:
    """Running greatest ``element`` value per station (raw tenths of a degree)."""
    readings = table_stream(spark, readings_path, max_files_per_trigger=max_files_per_trigger)
    aggregated = (readings.where((F.col("element") == F.lit(element)) & F.col("value").isNotNull())
                  .groupBy("station_id").agg(F.max("value").alias("max_value")))
    return _aggregate_into_changelog(aggregated, ["station_id"], work, trigger=trigger)


def run_streaming_max_temperature(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    work = work or work_dir(spark, "streaming_max_temperature")
    table = streaming_max_temperature(spark, table_path(data_dir, "readings"), work)
    return table.current(spark).select("station_id", to_fahrenheit("max_value").alias("max_f"))


def streaming_rating_histogram(spark: SparkSession, ratings_path: str, work: str, trigger: dict | None = None,
                               max_files_per_trigger: int | None = None) -> ChangelogTable:
    """Running rows per rating value."""
    ratings = table_stream(spark, ratings_path, max_files_per_trigger=max_files_per_trigger)
    aggregated = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    return _aggregate_into_changelog(aggregated, ["rating"], work, trigger=trigger)


def run_streaming_rating_histogram(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    work = work or work_dir(spark, "streaming_rating_histogram")
    return streaming_rating_histogram(spark, table_path(data_dir, "ratings"), work).current(spark)


def streaming_same_day_repeats(spark: SparkSession, purchases_path: str, work: str, min_count: int = 2,
                               trigger: dict | None = None,
                               max_files_per_trigger: int | None = None) -> ChangelogTable:
    """(customer, product, day) groups, written once they reach ``min_count`` rows and on every later change."""
    sales = table_stream(spark, purchases_path, max_files_per_trigger=max_files_per_trigger)
    aggregated = sales.groupBy("customer_id", "product_id", day_of("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    return _aggregate_into_changelog(aggregated, ["customer_id", "product_id", "day"], work,
                                     keep=lambda b: b.where(F.col("n_rows") >= min_count), trigger=trigger)


def run_streaming_same_day_repeats(spark: SparkSession, data_dir: str, work: str | None = None,
                                   min_count: int = 2) -> DataFrame:
    work = work or work_dir(spark, "streaming_same_day_repeats")
    return streaming_same_day_repeats(spark, table_path(data_dir, "purchases"), work, min_count).current(spark)


def _run_append(df: DataFrame, path: str, checkpoint: str, trigger: dict | None):
    query = (df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(**(trigger or {"availableNow": True})).start())
    if not trigger:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- deduplication

def streaming_dedup_purchases(spark: SparkSession, purchases_path: str, work: str, trigger: dict | None = None,
                              max_files_per_trigger: int | None = None):
    """Passes each sale on once per transaction id into an append-only Parquet table.

    ``dropDuplicates`` keeps the ids already seen in the state store, and the
    file sink commits each batch's files in its own log, so replayed batches
    write nothing twice. Returns the running query (finished unless a trigger
    that keeps it alive is given).
    """
    sales = table_stream(spark, purchases_path, max_files_per_trigger=max_files_per_trigger)
    return _run_append(sales.dropDuplicates(["transaction_id"]), f"{work}/table", f"{work}/checkpoint", trigger)


def run_streaming_dedup_purchases(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    work = work or work_dir(spark, "streaming_dedup_purchases")
    streaming_dedup_purchases(spark, table_path(data_dir, "purchases"), work)
    return spark.read.parquet(f"{work}/table")


# ---------------------------------------------------------------- sales net of refunds

def streaming_unrefunded_daily_sales(spark: SparkSession, purchases_path: str, refunds_path: str, work: str,
                                     trigger: dict | None = None,
                                     max_files_per_trigger: int | None = None) -> ChangelogTable:
    """Per-day rows and revenue of sales never refunded, with sales and refunds both streaming.

    Two streaming queries, both on JVM operators, chained through a table:

    1. the sale rows of refunded sales: the sale stream inner-joined with the
       refund stream reduced to its first refund per sale (``dropDuplicates``).
       Without a watermark both sides stay in state, so a refund that arrives
       long after its sale (or a sale delivered after its refund) still meets
       it, and each sale row matches once; the rows are appended to
       ``refunded_rows``;
    2. running per-day totals over the sale stream and the stream of
       ``refunded_rows`` together (a tagged union): rows and amounts of all
       sales and of refunded sales, side by side.

    The net table is the difference per day (:func:`unrefunded_daily_totals`).
    Run in this order each query's input is complete, so the net is exact once
    both have caught up.
    """
    def sale_rows() -> DataFrame:
        return table_stream(spark, purchases_path, max_files_per_trigger=max_files_per_trigger).select(
            F.col("transaction_id").alias("tx"), day_of("ts").alias("day"), "total_amount")

    refunds = table_stream(spark, refunds_path, max_files_per_trigger=max_files_per_trigger)
    first_refunds = refunds.select(F.col("original_transaction_id").alias("tx")).dropDuplicates(["tx"])
    matched = sale_rows().join(first_refunds, "tx", "inner").select("day", "total_amount")
    _run_append(matched, f"{work}/refunded_rows", f"{work}/checkpoints/refunded_rows", trigger)

    refunded_rows = spark.readStream.schema("day date, total_amount decimal(18,2)").parquet(f"{work}/refunded_rows")
    tagged = (sale_rows().select("day", "total_amount", F.lit(False).alias("_refunded"))
              .unionByName(refunded_rows.select("day", "total_amount", F.lit(True).alias("_refunded"))))
    refunded, amount = F.col("_refunded"), F.col("total_amount")
    per_day = tagged.groupBy("day").agg(
        F.count_if(~refunded).alias("all_rows"),
        F.sum(F.when(~refunded, amount)).cast(MONEY_SUM).alias("all_amount"),
        F.count_if(refunded).alias("refunded_rows"),
        F.sum(F.when(refunded, amount)).cast(MONEY_SUM).alias("refunded_amount"))
    return _aggregate_into_changelog(per_day, ["day"], f"{work}/per_day", trigger=trigger)


def unrefunded_daily_totals(spark: SparkSession, per_day: ChangelogTable) -> DataFrame:
    """Current per-day totals of unrefunded sales: all sales minus refunded ones.

    Null amounts count as nothing, so a day whose unrefunded rows all lack an
    amount shows 0.00.
    """
    zero = F.lit(0).cast(MONEY_SUM)
    t = per_day.current(spark)
    net = t.select("day", (F.col("all_rows") - F.col("refunded_rows")).alias("n_rows"),
                   (F.coalesce("all_amount", zero) - F.coalesce("refunded_amount", zero)).cast(MONEY_SUM)
                   .alias("total_amount"))
    return net.where(F.col("n_rows") > 0)


def run_streaming_unrefunded_daily_sales(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    work = work or work_dir(spark, "streaming_unrefunded_daily_sales")
    per_day = streaming_unrefunded_daily_sales(spark, table_path(data_dir, "purchases"),
                                               table_path(data_dir, "refunds"), work)
    return unrefunded_daily_totals(spark, per_day)


UNREFUNDED_DAILY_SALES_SQL = """
SELECT CAST(p.ts AS DATE) AS day, count(*) AS n_rows,
       CAST(COALESCE(SUM(p.total_amount), 0) AS DECIMAL(28,2)) AS total_amount
FROM purchases p
WHERE NOT EXISTS (SELECT 1 FROM refunds r WHERE r.original_transaction_id = p.transaction_id)
GROUP BY 1
"""

# Final results of the running aggregates, for DuckDB over the same tables.

DAILY_SALES_SQL = """
SELECT CAST(ts AS DATE) AS day, count(*) AS n_rows, CAST(SUM(total_quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(total_amount) AS DECIMAL(28,2)) AS total_amount
FROM purchases GROUP BY 1
"""

CUSTOMER_SPEND_SQL = """
SELECT customer_id, CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount, count(*) AS n_orders
FROM customer_orders GROUP BY customer_id
"""

SAME_DAY_REPEATS_SQL = """
SELECT customer_id, product_id, CAST(ts AS DATE) AS day, count(*) AS n_rows
FROM purchases GROUP BY customer_id, product_id, CAST(ts AS DATE) HAVING count(*) >= 2
"""
