"""Retail sales jobs: totals net of refunds, top customers, product reports,
unsold products, same-day repeat purchases and order totals per customer.

Tables: ``purchases`` (sale lines), ``refunds``, ``customers``, ``products`` and
``customer_orders``. Money is ``decimal(18,2)``, so sums are exact
``decimal(28,2)`` and do not depend on the order rows are added in.

Plan shape, for large inputs:

* Sales are aggregated *before* they are joined to a dimension, so a join sees one
  row per customer or product instead of one per sale line, and a customer
  holding a large share of all sales costs one partial-aggregate row per task.
* "Not refunded" is a ``left_anti`` join on the transaction id. Adaptive
  execution broadcasts the refund keys when they turn out small and shuffles
  them otherwise.
* Year filters are ranges on ``ts``, which reach the Parquet scan as pushed filters.
* Rankings use ``orderBy().limit()`` (``TakeOrderedAndProject``): each task keeps
  its best n rows only.

SQL constants beside each job state the same result for DuckDB over tables of
the same names, with default parameters.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.columns import day_of, in_period, in_year
from lodestar.operators.joins import anti_join, materialize
from lodestar.operators.ranking import nth_in_order, top_k
from lodestar.sources.sinks import write_csv
from lodestar.sources.tables import read_table
from lodestar.session import work_dir

MONEY_SUM = "decimal(28,2)"


def _zero_money():
    return F.lit(Decimal("0.00")).cast(MONEY_SUM)


def unrefunded(purchases: DataFrame, refunds: DataFrame, refund_key: str = "original_transaction_id") -> DataFrame:
    """Sale rows whose transaction id matches no refund (any amount, date or nulls)."""
    return anti_join(purchases, refunds, "transaction_id", refund_key)


# ---------------------------------------------------------------- net totals

def net_sales_total(purchases: DataFrame, refunds: DataFrame, year: int = 2013) -> DataFrame:
    """Total amount of the year's sales that were never refunded; null when none.

    Every sale row counts, repeated deliveries included; null amounts add nothing.
    """
    rows = purchases.where(in_year("ts", year)).select("transaction_id", "total_amount")
    return unrefunded(rows, refunds).agg(F.sum("total_amount").cast(MONEY_SUM).alias("total_amount"))


NET_SALES_TOTAL_SQL = """
SELECT CAST(SUM(p.total_amount) AS DECIMAL(28,2)) AS total_amount
FROM purchases p
WHERE year(p.ts) = 2013
  AND NOT EXISTS (SELECT 1 FROM refunds r WHERE r.original_transaction_id = p.transaction_id)
"""


def run_net_sales_total(spark: SparkSession, data_dir: str, year: int = 2013) -> DataFrame:
    return net_sales_total(read_table(spark, data_dir, "purchases"),
                           read_table(spark, data_dir, "refunds"), year)


def net_sales_total_by_key(purchases: DataFrame, refunds: DataFrame, year: int = 2013,
                           refund_key: str = "original_transaction_id") -> DataFrame:
    """As :func:`net_sales_total`, matching sales against a chosen refund column; 0.00 when empty.

    ``refund_key="refund_id"`` compares transaction ids with refund ids, which
    reproduces a historical job that keyed its refund lookup on the wrong column.
    """
    if refund_key not in ("original_transaction_id", "refund_id"):
        raise ValueError(f"refund_key must be original_transaction_id or refund_id, not {refund_key!r}")
    rows = purchases.where(in_year("ts", year)).select("transaction_id", "total_amount")
    total = F.coalesce(F.sum("total_amount").cast(MONEY_SUM), _zero_money())
    return unrefunded(rows, refunds, refund_key).agg(total.alias("total_amount"))


NET_SALES_TOTAL_BY_KEY_SQL = """
SELECT CAST(COALESCE(SUM(p.total_amount), 0) AS DECIMAL(28,2)) AS total_amount
FROM purchases p
WHERE year(p.ts) = 2013
  AND NOT EXISTS (SELECT 1 FROM refunds r WHERE r.original_transaction_id = p.transaction_id)
"""


def run_net_sales_total_by_key(spark: SparkSession, data_dir: str, year: int = 2013,
                               refund_key: str = "original_transaction_id") -> DataFrame:
    return net_sales_total_by_key(read_table(spark, data_dir, "purchases"),
                                  read_table(spark, data_dir, "refunds"), year, refund_key)


# ---------------------------------------------------------------- customers

def customer_year_totals(purchases: DataFrame, refunds: DataFrame, customers: DataFrame,
                         year: int) -> DataFrame:
    """Unrefunded spend of each known customer in a year, with the customer's names."""
    rows = unrefunded(purchases.where(in_year("ts", year)).select("transaction_id", "customer_id", "total_amount"),
                      refunds)
    totals = rows.groupBy("customer_id").agg(F.sum("total_amount").cast(MONEY_SUM).alias("total_amount"))
    names = customers.select("customer_id", "first_name", "last_name")
    return totals.join(names, "customer_id", "inner")


def nth_top_customer(purchases: DataFrame, refunds: DataFrame, customers: DataFrame,
                     year: int = 2013, n: int = 2) -> DataFrame:
    """The known customer at position min(n, customers) by unrefunded spend in a year.

    Ordered by total descending (null totals last), ties by customer id. A tie for
    first place can return the first amount again, and a lone customer is
    returned for any n; no customer gives no row.
    """
    known = customer_year_totals(purchases, refunds, customers, year)
    order = [F.col("total_amount").desc_nulls_last(), F.col("customer_id").asc()]
    reverse = [F.col("total_amount").asc_nulls_first(), F.col("customer_id").desc()]
    return nth_in_order(known, order, reverse, n).select("customer_id", "first_name", "last_name", "total_amount")


NTH_TOP_CUSTOMER_SQL = """
WITH totals AS (
  SELECT p.customer_id, SUM(p.total_amount) AS total_amount
  FROM purchases p
  WHERE year(p.ts) = 2013
    AND NOT EXISTS (SELECT 1 FROM refunds r WHERE r.original_transaction_id = p.transaction_id)
  GROUP BY p.customer_id),
ranked AS (
  SELECT t.customer_id, c.first_name, c.last_name, t.total_amount,
         row_number() OVER (ORDER BY t.total_amount DESC NULLS LAST, t.customer_id) AS pos,
         count(*) OVER () AS n_all
  FROM totals t JOIN customers c ON c.customer_id = t.customer_id)
SELECT customer_id, first_name, last_name, CAST(total_amount AS DECIMAL(28,2)) AS total_amount
FROM ranked WHERE pos = LEAST(2, n_all)
"""


def run_nth_top_customer(spark: SparkSession, data_dir: str, year: int = 2013, n: int = 2) -> DataFrame:
    return nth_top_customer(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "refunds"),
                            read_table(spark, data_dir, "customers"), year, n)


def top_customers_by_spend(purchases: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the largest all-time purchase total, ranked 1..k.

    Unknown customers are ranked too (with null names); customers whose total is
    null are not. The k winners are written once; their ids (a proven bound of
    k rows) are broadcast to pick their rows from ``customers`` where it is read.
    """
    totals = (purchases.groupBy("customer_id")
              .agg(F.sum("total_amount").cast(MONEY_SUM).alias("total_amount"))
              .where(F.col("total_amount").isNotNull()))
    best = materialize(top_k(totals, [F.col("total_amount").desc(), F.col("customer_id").asc()], k, "rank"))
    names = customers.select("customer_id", "first_name", "last_name").join(
        F.broadcast(best.select("customer_id")), "customer_id", "left_semi")
    return (best.join(names, "customer_id", "left")
            .select("rank", "customer_id", "first_name", "last_name", "total_amount"))


TOP_CUSTOMERS_BY_SPEND_SQL = """
WITH totals AS (
  SELECT customer_id, SUM(total_amount) AS total_amount FROM purchases GROUP BY customer_id),
ranked AS (
  SELECT customer_id, total_amount,
         row_number() OVER (ORDER BY total_amount DESC, customer_id) AS rnk
  FROM totals WHERE total_amount IS NOT NULL)
SELECT CAST(r.rnk AS INTEGER) AS rank, r.customer_id, c.first_name, c.last_name,
       CAST(r.total_amount AS DECIMAL(28,2)) AS total_amount
FROM ranked r LEFT JOIN customers c ON c.customer_id = r.customer_id
WHERE r.rnk <= 10
"""


def run_top_customers_by_spend(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return top_customers_by_spend(read_table(spark, data_dir, "purchases"),
                                  read_table(spark, data_dir, "customers"), k)


def customer_spend(customer_orders: DataFrame) -> DataFrame:
    """Total order amount per customer, smallest first; negatives and repeats included."""
    return (customer_orders.groupBy("customer_id")
            .agg(F.sum("amount").cast(MONEY_SUM).alias("total_amount"))
            .orderBy(F.col("total_amount").asc_nulls_first(), "customer_id"))


CUSTOMER_SPEND_SQL = """
SELECT customer_id, CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount
FROM customer_orders GROUP BY customer_id
ORDER BY total_amount NULLS FIRST, customer_id
"""


def run_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_spend(read_table(spark, data_dir, "customer_orders"))


# ---------------------------------------------------------------- products

def product_totals(purchases: DataFrame) -> DataFrame:
    """All-time revenue and units per product id (refunds ignored)."""
    return purchases.groupBy("product_id").agg(
        F.sum("total_amount").cast(MONEY_SUM).alias("total_amount"),
        F.sum("total_quantity").alias("total_quantity"))


_PRODUCT_COLUMNS = ["name", "product_id", "price", "product_type", "total_amount", "total_quantity"]


def sales_by_product(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units of every catalogue product that sold, by product id.

    The amount is the line total and is not multiplied by the quantity.
    """
    catalogue = products.select("product_id", "name", "price", "product_type")
    return (product_totals(purchases).join(catalogue, "product_id", "inner")
            .select(*_PRODUCT_COLUMNS).orderBy("product_id"))


SALES_BY_PRODUCT_SQL = """
SELECT p.name, p.product_id, p.price, p.product_type,
       CAST(SUM(s.total_amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(SUM(s.total_quantity) AS BIGINT) AS total_quantity
FROM purchases s JOIN products p ON p.product_id = s.product_id
GROUP BY p.name, p.product_id, p.price, p.product_type
ORDER BY p.product_id
"""


def run_sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_product(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "products"))


def catalog_sales_report(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Every catalogue product with its all-time totals (null when unsold), by type then id.

    Types sort by code point, so case matters, and a null type comes first.
    """
    catalogue = products.select("product_id", "name", "price", "product_type")
    return (catalogue.join(product_totals(purchases), "product_id", "left")
            .select(*_PRODUCT_COLUMNS)
            .orderBy(F.col("product_type").asc_nulls_first(), "product_id"))


CATALOG_SALES_REPORT_SQL = """
WITH t AS (
  SELECT product_id, SUM(total_amount) AS total_amount, SUM(total_quantity) AS total_quantity
  FROM purchases GROUP BY product_id)
SELECT p.name, p.product_id, p.price, p.product_type,
       CAST(t.total_amount AS DECIMAL(28,2)) AS total_amount,
       CAST(t.total_quantity AS BIGINT) AS total_quantity
FROM products p LEFT JOIN t ON t.product_id = p.product_id
ORDER BY p.product_type NULLS FIRST, p.product_id
"""


def run_catalog_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_sales_report(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "products"))


def unsold_products(products: DataFrame, purchases: DataFrame, start=None, end=None) -> DataFrame:
    """Catalogue products with no sale row in ``[start, end)`` (default: ever).

    A refunded sale still counts as sold. Sales with a null time never fall in a
    given period.
    """
    sold = purchases
    if start is not None or end is not None:
        sold = purchases.where(in_period("ts", start, end))
    # Each task sends a product once, however often it sold.
    return anti_join(products.select("product_id", "name"), sold.select("product_id").distinct(), "product_id")


UNSOLD_PRODUCTS_SQL = """
SELECT p.product_id, p.name FROM products p
WHERE NOT EXISTS (SELECT 1 FROM purchases s WHERE s.product_id = p.product_id)
"""


def run_unsold_products(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        start=None, end=None) -> DataFrame:
    """Computes the unsold products and saves them as a CSV folder with a header.

    ``out_dir`` is replaced; by default a new folder under the checkpoint root.
    """
    result = unsold_products(read_table(spark, data_dir, "products"),
                             read_table(spark, data_dir, "purchases"), start, end)
    result = materialize(result, "unsold_products")
    write_csv(result, out_dir or work_dir(spark, "unsold_products"))
    return result


# ---------------------------------------------------------------- repeats

def same_day_repeat_groups(purchases: DataFrame, min_count: int = 2) -> DataFrame:
    """(customer, product, day) groups with at least ``min_count`` sale rows."""
    return (purchases.groupBy("customer_id", "product_id", day_of("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("total_quantity").alias("total_quantity"))
            .where(F.col("n_rows") >= min_count))


SAME_DAY_REPEAT_GROUPS_SQL = """
SELECT customer_id, product_id, CAST(ts AS DATE) AS day, count(*) AS n_rows,
       CAST(SUM(total_quantity) AS BIGINT) AS total_quantity
FROM purchases GROUP BY customer_id, product_id, CAST(ts AS DATE)
HAVING count(*) >= 2
"""


def run_same_day_repeat_groups(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    return same_day_repeat_groups(read_table(spark, data_dir, "purchases"), min_count)


def same_day_repeats(purchases: DataFrame, min_count: int = 2) -> DataFrame:
    """Number of (customer, product, day) groups with at least ``min_count`` rows.

    A count of groups, not of customers; quantity and amount play no part.
    """
    groups = (purchases.groupBy("customer_id", "product_id", day_of("ts").alias("day"))
              .agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= min_count))
    return groups.agg(F.count(F.lit(1)).alias("n_groups"))


SAME_DAY_REPEATS_SQL = """
SELECT count(*) AS n_groups FROM (
  SELECT 1 FROM purchases GROUP BY customer_id, product_id, CAST(ts AS DATE) HAVING count(*) >= 2)
"""


def run_same_day_repeats(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    return same_day_repeats(read_table(spark, data_dir, "purchases"), min_count)
