"""Sales reports: enriched sale lines, yearly and daily summaries, refunds per
product and per year, monthly sales by product type, customer activity and
repeat buyers.

Same tables and plan rules as :mod:`lodestar.plans.sales`: aggregate first, join
dimensions on the aggregated rows, keep joins with the refunds as ``left_anti`` or
a left join to the *distinct* refund keys so no sale row is multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.columns import clean_currency, day_of, month_of
from lodestar.operators.joins import flag_matches, semi_join
from lodestar.operators.ranking import dense_rank_within
from lodestar.plans.sales import MONEY_SUM, _zero_money, unrefunded
from lodestar.sources.tables import read_table

SALE_COLUMNS = ["transaction_id", "customer_id", "product_id", "ts", "total_amount", "total_quantity"]
CUBE_ROWS = 1 << 19  # sale rows that one task adds up for the sales cube


def enrich_purchases(purchases: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every sale row with its customer's names and its product's details.

    Unknown customers or products keep their sale rows, with nulls. Both
    dimensions have unique keys, so the row count is that of ``purchases``.
    The sale rows of a customer who holds a large share of them are split over
    tasks by adaptive execution. The product catalogue is a fixed-size
    dimension, which the planner broadcasts by its size.
    """
    names = customers.select("customer_id", "first_name", "last_name")
    details = products.select("product_id", F.col("name").alias("product_name"), "product_type", "price")
    return (purchases.select(*SALE_COLUMNS).join(names, "customer_id", "left")
            .join(details, "product_id", "left")
            .select(*SALE_COLUMNS, "first_name", "last_name", "product_name", "product_type", "price"))


ENRICH_PURCHASES_SQL = """
SELECT s.transaction_id, s.customer_id, s.product_id, s.ts, s.total_amount, s.total_quantity,
       c.first_name, c.last_name, p.name AS product_name, p.product_type, p.price
FROM purchases s
LEFT JOIN customers c ON c.customer_id = s.customer_id
LEFT JOIN products p ON p.product_id = s.product_id
"""


def run_enrich_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_purchases(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "customers"),
                            read_table(spark, data_dir, "products"))


def sales_refund_summary(purchases: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per calendar year: rows, refunded rows, gross, refunded and net amounts.

    Refund amounts play no part: a sale is either refunded or not. Sums over no
    non-null amount are 0.00, so gross = refunded + net always holds.
    """
    flagged = flag_matches(purchases.select("transaction_id", "ts", "total_amount"), refunds,
                           "transaction_id", "original_transaction_id", "refunded")
    amount = F.col("total_amount")
    refunded = F.col("refunded")
    return (flagged.groupBy(F.year("ts").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(refunded).alias("n_refunded_rows"),
        F.coalesce(F.sum(amount).cast(MONEY_SUM), _zero_money()).alias("gross_amount"),
        F.coalesce(F.sum(F.when(refunded, amount)).cast(MONEY_SUM), _zero_money()).alias("refunded_amount"),
        F.coalesce(F.sum(F.when(~refunded, amount)).cast(MONEY_SUM), _zero_money()).alias("net_amount")))


SALES_REFUND_SUMMARY_SQL = """
WITH flagged AS (
  SELECT p.ts, p.total_amount,
         EXISTS (SELECT 1 FROM refunds r WHERE r.original_transaction_id = p.transaction_id) AS refunded
  FROM purchases p)
SELECT CAST(year(ts) AS INTEGER) AS year, count(*) AS n_rows,
       count(*) FILTER (WHERE refunded) AS n_refunded_rows,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(28,2)) AS gross_amount,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE refunded), 0) AS DECIMAL(28,2)) AS refunded_amount,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE NOT refunded), 0) AS DECIMAL(28,2)) AS net_amount
FROM flagged GROUP BY year(ts)
"""


def run_sales_refund_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_refund_summary(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "refunds"))


def customer_net_spend_ranking(purchases: DataFrame, refunds: DataFrame, customers: DataFrame) -> DataFrame:
    """Each known customer's unrefunded spend per year, dense-ranked within the year.

    The rank is computed by :func:`dense_rank_within`, which never ranks a whole
    year in one task.
    """
    rows = unrefunded(purchases.select("transaction_id", "customer_id", "ts", "total_amount"), refunds)
    totals = rows.groupBy(F.year("ts").alias("year"), "customer_id").agg(
        F.coalesce(F.sum("total_amount").cast(MONEY_SUM), _zero_money()).alias("total_amount"))
    known = totals.join(customers.select("customer_id", "first_name", "last_name"), "customer_id", "inner")
    ranked = dense_rank_within(known, ["year"], "total_amount", "dense_rank", descending=True)
    return ranked.select("year", "customer_id", "first_name", "last_name", "total_amount", "dense_rank")


CUSTOMER_NET_SPEND_RANKING_SQL = """
WITH t AS (
  SELECT CAST(year(p.ts) AS INTEGER) AS year, p.customer_id,
         CAST(COALESCE(SUM(p.total_amount), 0) AS DECIMAL(28,2)) AS total_amount
  FROM purchases p
  WHERE NOT EXISTS (SELECT 1 FROM refunds r WHERE r.original_transaction_id = p.transaction_id)
  GROUP BY 1, 2)
SELECT t.year, t.customer_id, c.first_name, c.last_name, t.total_amount,
       CAST(dense_rank() OVER (PARTITION BY t.year ORDER BY t.total_amount DESC) AS INTEGER) AS dense_rank
FROM t JOIN customers c ON c.customer_id = t.customer_id
"""


def run_customer_net_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_net_spend_ranking(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "refunds"),
                                      read_table(spark, data_dir, "customers"))


def refund_rate_by_product(purchases: DataFrame, refunds: DataFrame, products: DataFrame) -> DataFrame:
    """Per sold product id: sale rows, refunded sale rows, refund share, refunded amount.

    Repeated deliveries of a sale are copies with one transaction id, so sale rows
    are first collapsed per transaction id (a partial aggregate: a sale delivered
    many times costs one row per task). That table is joined to the refund
    amounts summed per original sale, both sides hash-partitioned on the
    transaction id, so each refund is counted once however often its sale was
    delivered.
    """
    per_sale = purchases.groupBy("transaction_id").agg(
        F.min("product_id").alias("product_id"), F.count(F.lit(1)).alias("_n"))
    refunded = refunds.groupBy("original_transaction_id").agg(F.sum("refund_amount").alias("_amount"))
    joined = per_sale.join(refunded, per_sale["transaction_id"] == refunded["original_transaction_id"], "left")
    per_product = joined.groupBy("product_id").agg(
        F.sum("_n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("original_transaction_id").isNotNull(), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("n_refunded"),
        F.coalesce(F.sum("_amount").cast(MONEY_SUM), _zero_money()).alias("refunded_amount"))
    return (per_product.join(products.select("product_id", "name"), "product_id", "left")
            .select("product_id", "name", "n_rows", "n_refunded",
                    (F.col("n_refunded") / F.col("n_rows")).cast("double").alias("refund_share"),
                    "refunded_amount"))


REFUND_RATE_BY_PRODUCT_SQL = """
WITH per_sale AS (
  SELECT transaction_id, min(product_id) AS product_id, count(*) AS n FROM purchases GROUP BY transaction_id),
refunded AS (
  SELECT original_transaction_id, SUM(refund_amount) AS amount FROM refunds GROUP BY original_transaction_id),
per_product AS (
  SELECT s.product_id, SUM(s.n) AS n_rows,
         COALESCE(SUM(CASE WHEN r.original_transaction_id IS NOT NULL THEN s.n END), 0) AS n_refunded,
         COALESCE(SUM(r.amount), 0) AS refunded_amount
  FROM per_sale s LEFT JOIN refunded r ON r.original_transaction_id = s.transaction_id
  GROUP BY s.product_id)
SELECT pp.product_id, p.name, CAST(pp.n_rows AS BIGINT) AS n_rows, CAST(pp.n_refunded AS BIGINT) AS n_refunded,
       CAST(pp.n_refunded AS DOUBLE) / pp.n_rows AS refund_share,
       CAST(pp.refunded_amount AS DECIMAL(28,2)) AS refunded_amount
FROM per_product pp LEFT JOIN products p ON p.product_id = pp.product_id
"""


def run_refund_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return refund_rate_by_product(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "refunds"),
                                  read_table(spark, data_dir, "products"))


def daily_sales(purchases: DataFrame) -> DataFrame:
    """Per calendar day of ``ts``: rows, distinct customers, units and revenue."""
    return (purchases.groupBy(day_of("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("total_amount").cast(MONEY_SUM).alias("total_amount"))
        .orderBy("day"))


DAILY_SALES_SQL = """
SELECT CAST(ts AS DATE) AS day, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers,
       CAST(SUM(total_quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(total_amount) AS DECIMAL(28,2)) AS total_amount
FROM purchases GROUP BY 1 ORDER BY 1
"""


def run_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_sales(read_table(spark, data_dir, "purchases"))


def monthly_sales_by_product_type(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Rows, units and revenue per (month, product type); unknown products dropped.

    Sales are first summed per (month, product id), so the join to the catalogue
    sees one row per product and month rather than one per sale line.
    """
    per_product = purchases.groupBy(month_of("ts").alias("month"), "product_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_quantity").alias("_q"), F.sum("total_amount").alias("_a"))
    typed = per_product.join(products.select("product_id", "product_type"), "product_id", "inner")
    return typed.groupBy("month", "product_type").agg(
        F.sum("_n").alias("n_rows"),
        F.sum("_q").alias("total_quantity"),
        F.sum("_a").cast(MONEY_SUM).alias("total_amount"))


MONTHLY_SALES_BY_PRODUCT_TYPE_SQL = """
SELECT CAST(date_trunc('month', s.ts) AS DATE) AS month, p.product_type, count(*) AS n_rows,
       CAST(SUM(s.total_quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(s.total_amount) AS DECIMAL(28,2)) AS total_amount
FROM purchases s JOIN products p ON p.product_id = s.product_id
GROUP BY 1, 2
"""


def run_monthly_sales_by_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_sales_by_product_type(read_table(spark, data_dir, "purchases"),
                                         read_table(spark, data_dir, "products"))


def customer_purchase_span(purchases: DataFrame) -> DataFrame:
    """Per customer: first and last sale time, active days, rows and distinct products."""
    return purchases.groupBy("customer_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_distinct(day_of("ts")).alias("n_days"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("product_id").alias("n_products"))


CUSTOMER_PURCHASE_SPAN_SQL = """
SELECT customer_id, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT CAST(ts AS DATE)) AS n_days,
       count(*) AS n_rows, count(DISTINCT product_id) AS n_products
FROM purchases GROUP BY customer_id
"""


def run_customer_purchase_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_purchase_span(read_table(spark, data_dir, "purchases"))


def repeat_buyers(purchases: DataFrame, min_days: int = 2) -> DataFrame:
    """(customer, product) pairs bought on at least ``min_days`` distinct days.

    Two partial aggregates, per (customer, product, day) and then per pair, so a
    customer with many sale rows is combined inside each task first.
    """
    per_day = purchases.groupBy("customer_id", "product_id", day_of("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("_n"))
    return (per_day.groupBy("customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("n_days"), F.sum("_n").alias("n_rows"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))
        .where(F.col("n_days") >= min_days))


REPEAT_BUYERS_SQL = """
SELECT customer_id, product_id, count(DISTINCT CAST(ts AS DATE)) AS n_days, count(*) AS n_rows,
       min(CAST(ts AS DATE)) AS first_day, max(CAST(ts AS DATE)) AS last_day
FROM purchases GROUP BY customer_id, product_id
HAVING count(DISTINCT CAST(ts AS DATE)) >= 2
"""


def run_repeat_buyers(spark: SparkSession, data_dir: str, min_days: int = 2) -> DataFrame:
    return repeat_buyers(read_table(spark, data_dir, "purchases"), min_days)


def refund_lag_stats(refunds: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per calendar year of the refund: refunds, matched refunds, least and greatest lag in days.

    Only sales that some refund names are read back (a semi join on the
    transaction id), then collapsed to one sale date per id, so repeated
    deliveries of a sale count once.
    """
    keys = refunds.select("original_transaction_id")
    sales = semi_join(purchases.select("transaction_id", "ts"), keys, "transaction_id", "original_transaction_id")
    sale_day = sales.groupBy("transaction_id").agg(F.min(day_of("ts")).alias("_sale_day"))
    r = refunds.where(F.col("ts").isNotNull()).select(
        "original_transaction_id", F.year("ts").alias("year"), day_of("ts").alias("_refund_day"))
    joined = r.join(sale_day, r["original_transaction_id"] == sale_day["transaction_id"], "left")
    lag = F.datediff("_refund_day", "_sale_day")
    return joined.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_refunds"),
        F.count("transaction_id").alias("n_matched"),
        F.min(lag).cast("int").alias("min_lag_days"),
        F.max(lag).cast("int").alias("max_lag_days"))


REFUND_LAG_STATS_SQL = """
WITH sale AS (SELECT transaction_id, min(CAST(ts AS DATE)) AS sale_day FROM purchases GROUP BY transaction_id)
SELECT CAST(year(r.ts) AS INTEGER) AS year, count(*) AS n_refunds, count(s.transaction_id) AS n_matched,
       CAST(min(CAST(r.ts AS DATE) - s.sale_day) AS INTEGER) AS min_lag_days,
       CAST(max(CAST(r.ts AS DATE) - s.sale_day) AS INTEGER) AS max_lag_days
FROM refunds r LEFT JOIN sale s ON s.transaction_id = r.original_transaction_id
WHERE r.ts IS NOT NULL
GROUP BY 1
"""


def run_refund_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return refund_lag_stats(read_table(spark, data_dir, "refunds"), read_table(spark, data_dir, "purchases"))


def daily_refunds(refund_lines: DataFrame) -> DataFrame:
    """Refunds per day from raw ``refund_id|...|ts|$amount|quantity`` lines; the day stays text, as written.

    Lines without a time form one group with a null day.
    """
    fields = F.split("value", r"\|", -1)
    day = F.nullif(F.substring_index(F.get(fields, 4), " ", 1), F.lit(""))
    return refund_lines.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_refunds"),
        F.coalesce(F.sum(clean_currency(F.get(fields, 5))), F.lit(0)).cast(MONEY_SUM).alias("total_amount"))


def sales_cube(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Sales by month and product type with all subtotals.

    ``level`` tells a subtotal from products without a type: ``month_type``, ``month``, ``type`` or ``all``. Sales are added up
    by customer first. All totals of a customer then lie in one task, which adds them up for each level, so that customers
    are counted without another shuffle. A task gets about ``CUBE_ROWS`` rows, however many there are.
    """
    tasks = purchases.count() // CUBE_ROWS + 1
    keys = ["month", "product_type", "customer_id"]
    sales = purchases.join(products.select("product_id", "product_type"), "product_id").select(
        month_of("ts").alias("month"), "product_type", "customer_id", "total_amount")
    by_customer = (sales.repartition(tasks, *keys).groupBy(*keys)
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount")).repartition(tasks, "customer_id"))
    levels = F.explode(F.array(*map(F.lit, ["month_type", "month", "type", "all"])))
    per_level = by_customer.withColumn("level", levels).select(
        "level", F.when(F.col("level").isin("month_type", "month"), F.col("month")).alias("month"),
        F.when(F.col("level").isin("month_type", "type"), F.col("product_type")).alias("product_type"), "customer_id", "n", "amount")
    groups = ["level", "month", "product_type"]
    return (per_level.groupBy(*groups, "customer_id").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
            .groupBy(*groups).agg(F.sum("n").alias("n_rows"), F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
                                  F.count("customer_id").alias("n_customers")))


SALES_CUBE_SQL = """
SELECT CASE grouping_id(month, product_type) WHEN 0 THEN 'month_type' WHEN 1 THEN 'month' WHEN 2 THEN 'type' ELSE 'all' END AS level,
       month, product_type, count(*) AS n_rows, CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_amount, count(DISTINCT customer_id) AS n_customers
FROM (SELECT CAST(date_trunc('month', s.ts) AS DATE) AS month, product_type, total_amount, customer_id FROM purchases s JOIN products USING (product_id))
GROUP BY GROUPING SETS ((month, product_type), (month), (product_type), ()) HAVING count(*) > 0
"""


def run_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_cube(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "products"))
