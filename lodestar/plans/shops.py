"""Reports that bring the main shop and the outlet shop together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.columns import month_of
from lodestar.operators.joins import materialize
from lodestar.operators.timelines import last_before
from lodestar.plans.sales import MONEY_SUM
from lodestar.session import work_dir
from lodestar.sources.sinks import write_table
from lodestar.sources.tables import read_table


def previous_purchase_of_outlet_sale(outlet_sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each outlet sale with the same customer's latest purchase in the main shop strictly before it.

    A sale delivered several times counts once. Of purchases at one time the one with the greatest id is named;
    without an earlier purchase, or without a time, both columns are null.
    """
    sales = outlet_sales.select("transaction_id", "customer_id", "ts").dropDuplicates(["transaction_id"])
    found = last_before(sales, purchases, "customer_id", "ts", "transaction_id")
    return sales.join(materialize(found, "previous_purchases"), ["customer_id", "ts"], "left").selectExpr(
        "transaction_id", "customer_id", "ts", "previous_value as previous_transaction_id", "previous_time as previous_ts")


PREVIOUS_PURCHASE_OF_OUTLET_SALE_SQL = """
SELECT o.transaction_id, o.customer_id, o.ts, p.id AS previous_transaction_id, p.ts AS previous_ts
FROM (SELECT DISTINCT transaction_id, customer_id, ts FROM outlet_sales) o
ASOF LEFT JOIN (SELECT customer_id, ts, max(transaction_id) AS id FROM purchases GROUP BY ALL) p
  ON o.customer_id = p.customer_id AND o.ts > p.ts
"""


def run_previous_purchase_of_outlet_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    return previous_purchase_of_outlet_sale(read_table(spark, data_dir, "outlet_sales"), read_table(spark, data_dir, "purchases"))


def _money(amount: Column) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(MONEY_SUM)


def write_sales_ledger(purchases: DataFrame, outlet_sales: DataFrame, refunds: DataFrame, out_dir: str) -> DataFrame:
    """Books the sales of both shops and returns net revenue per shop and month of sale.

    ``<out_dir>/accepted`` gets every sale that has a time and an amount, once, with the sum of its refunds, whenever
    they were made. ``<out_dir>/quarantine`` gets all other sales, and refunds that have no amount or no accepted sale in the
    main shop, each with a ``reason``. Both tables are replaced as a whole, so running the job again doubles nothing.
    """
    spark = purchases.sparkSession
    columns = ["transaction_id", "customer_id", "product_id", "ts", "total_amount", "total_quantity"]
    shop = lambda sales, name: sales.select(F.lit(name).alias("shop"), *columns).dropDuplicates(["transaction_id"])
    reason = F.when(F.col("ts").isNull(), "no time").when(F.col("total_amount").isNull(), "no amount")
    sales = materialize(shop(purchases, "main").unionByName(shop(outlet_sales, "outlet")).withColumn("reason", reason), "delivered_sales")
    refunded = materialize(refunds.where("refund_amount is not null").groupBy(F.col("original_transaction_id").alias("refunded_id"))
                           .agg(F.sum("refund_amount").alias("refunded_amount")), "refunded_sales")
    belongs = (F.col("shop") == "main") & (F.col("transaction_id") == F.col("refunded_id"))
    write_table(sales.where("reason is null").join(refunded, belongs, "left")
                .select("shop", *columns, _money(F.col("refunded_amount")).alias("refunded_amount")), f"{out_dir}/accepted")
    accepted = spark.read.parquet(f"{out_dir}/accepted")

    known = accepted.where("shop = 'main'").select(F.col("transaction_id").alias("original_transaction_id"))
    no_sale = refunds.where("refund_amount is not null").join(known, "original_transaction_id", "left_anti")
    refused = (refunds.where("refund_amount is null").withColumn("reason", F.lit("no amount"))
               .unionByName(no_sale.select(*refunds.columns).withColumn("reason", F.lit("no accepted sale"))))
    quarantine = (sales.where("reason is not null").select(F.lit("sale").alias("kind"), "shop", F.col("transaction_id").alias("id"),
                                                           "ts", F.col("total_amount").alias("amount"), "reason")
                  .unionByName(refused.select(F.lit("refund").alias("kind"), F.lit("main").alias("shop"), F.col("refund_id").alias("id"),
                                              "ts", F.col("refund_amount").alias("amount"), "reason")))
    write_table(quarantine, f"{out_dir}/quarantine")
    books = accepted.groupBy("shop", month_of("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_sales"), F.sum("total_amount").cast(MONEY_SUM).alias("gross_amount"),
        F.sum("refunded_amount").cast(MONEY_SUM).alias("refunded_amount"))
    return books.withColumn("net_amount", (F.col("gross_amount") - F.col("refunded_amount")).cast(MONEY_SUM))


SALES_LEDGER_SQL = """
WITH s AS (
  SELECT DISTINCT 'main' AS shop, transaction_id, ts, total_amount FROM purchases
  UNION ALL SELECT DISTINCT 'outlet', transaction_id, ts, total_amount FROM outlet_sales),
r AS (SELECT 'main' AS shop, original_transaction_id AS transaction_id, sum(refund_amount) AS refunded FROM refunds GROUP BY ALL)
SELECT shop, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS n_sales, CAST(sum(total_amount) AS DECIMAL(28,2)) AS gross_amount,
       CAST(coalesce(sum(refunded), 0) AS DECIMAL(28,2)) AS refunded_amount,
       CAST(sum(total_amount) - coalesce(sum(refunded), 0) AS DECIMAL(28,2)) AS net_amount
FROM s LEFT JOIN r USING (shop, transaction_id) WHERE ts IS NOT NULL AND total_amount IS NOT NULL GROUP BY ALL
"""


def run_sales_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    purchases, outlet_sales, refunds = (read_table(spark, data_dir, t) for t in ("purchases", "outlet_sales", "refunds"))
    return write_sales_ledger(purchases, outlet_sales, refunds, out_dir or work_dir(spark, "sales_ledger"))


def customer_overview(customers: DataFrame, purchases: DataFrame, outlet_sales: DataFrame, refunds: DataFrame,
                      web_events: DataFrame) -> DataFrame:
    """One row for every customer that any of the tables names: sales in both shops, refunds and the last visit.

    Sales delivered several times count once. The tables are added up together, so a customer with very many rows costs one
    row per task, and only totals are joined with the names.
    """
    sold = [t.select("transaction_id", "customer_id", "ts", "total_amount").dropDuplicates(["transaction_id"])
            .select("customer_id", F.lit(1).alias("sale"), F.col("total_amount").alias("amount"), F.col("ts").alias("sold_at"))
            for t in (purchases, outlet_sales)]
    facts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        *sold, refunds.select("customer_id", F.lit(1).alias("refund"), F.col("refund_amount").alias("refunded")),
        web_events.select(F.col("user_id").alias("customer_id"), F.col("ts").alias("seen_at"))])
    totals = facts.where("customer_id is not null").groupBy("customer_id").agg(
        F.sum("sale").alias("n_sales"), F.sum("amount").alias("total_amount"), F.max("sold_at").alias("last_sale"),
        F.sum("refund").alias("n_refunds"), F.sum("refunded").alias("refunded_amount"), F.max("seen_at").alias("last_visit"))
    names = customers.where("customer_id is not null").select("customer_id", "first_name", "last_name")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return names.join(totals, "customer_id", "full_outer").select(
        "customer_id", "first_name", "last_name", count("n_sales"), _money(F.col("total_amount")).alias("total_amount"), "last_sale",
        count("n_refunds"), _money(F.col("refunded_amount")).alias("refunded_amount"), "last_visit")


CUSTOMER_OVERVIEW_SQL = """
WITH s AS (SELECT customer_id, count(*) AS n, sum(total_amount) AS amount, max(ts) AS last FROM (
  SELECT DISTINCT 1, transaction_id, customer_id, ts, total_amount FROM purchases
  UNION ALL SELECT DISTINCT 2, transaction_id, customer_id, ts, total_amount FROM outlet_sales) GROUP BY 1),
r AS (SELECT customer_id, count(*) AS n, sum(refund_amount) AS amount FROM refunds GROUP BY 1),
w AS (SELECT user_id AS customer_id, max(ts) AS last FROM web_events GROUP BY 1),
ids AS (SELECT customer_id FROM customers UNION SELECT customer_id FROM s UNION SELECT customer_id FROM r UNION SELECT customer_id FROM w)
SELECT ids.customer_id, first_name, last_name, coalesce(s.n, 0) AS n_sales, CAST(coalesce(s.amount, 0) AS DECIMAL(28,2)) AS total_amount,
       s.last AS last_sale, coalesce(r.n, 0) AS n_refunds, CAST(coalesce(r.amount, 0) AS DECIMAL(28,2)) AS refunded_amount, w.last AS last_visit
FROM ids LEFT JOIN customers USING (customer_id) LEFT JOIN s USING (customer_id) LEFT JOIN r USING (customer_id) LEFT JOIN w USING (customer_id)
WHERE ids.customer_id IS NOT NULL
"""


def run_customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_overview(*(read_table(spark, data_dir, t) for t in
                               ("customers", "purchases", "outlet_sales", "refunds", "web_events")))
