"""Data-quality jobs over incoming sale lines: classify rows as accepted,
repeated or rejected; list repeated deliveries; find refunds without a sale,
refunds that disagree with their sale, and ids missing from the master tables.

A single sale may be delivered many times, and one such group of copies can be a
large share of all rows. Every job here therefore groups with partial aggregates
(copies collapse inside each task before the shuffle) and never ranks or buffers
the rows of one group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.joins import anti_join, semi_join
from lodestar.plans.sales import MONEY_SUM
from lodestar.plans.sales_reports import SALE_COLUMNS
from lodestar.session import work_dir
from lodestar.sources.sinks import write_table
from lodestar.sources.tables import read_table

# Copies of one row are re-emitted in chunks of this many rows, each chunk in its
# own task, so even a very large group of copies is spread over the cluster.
COPY_CHUNK_ROWS = 100_000

VALIDATED_COLUMNS = SALE_COLUMNS + ["status", "reason"]


def _first_null(cols: list[str]):
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])


def validate_purchases(purchases: DataFrame, chunk_rows: int = COPY_CHUNK_ROWS) -> DataFrame:
    """Classifies every sale row as ``accepted``, ``duplicate`` or ``rejected``.

    A row with a null in any column is rejected, with the name of its first null
    column (in table order) as ``reason``. Among the other rows, rows equal in
    every column form a set: one is accepted and the rest are duplicates.

    Equal rows are indistinguishable, so instead of numbering them with a window
    (one task per set) each set is counted with a partial aggregate and re-emitted:
    the first copy as accepted, the others as duplicates, in chunks of
    ``chunk_rows``. Only sets of several chunks are spread over tasks again.
    """
    rows = purchases.select(*SALE_COLUMNS).withColumn("reason", _first_null(SALE_COLUMNS))
    rejected = rows.where(F.col("reason").isNotNull()).withColumn("status", F.lit("rejected"))

    sets = rows.where(F.col("reason").isNull()).groupBy(*SALE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    chunk = F.lit(chunk_rows).cast("bigint")
    several = sets.where(F.col("_n") > chunk_rows).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.call_function("div", F.col("_n") - 1, chunk))))
    chunks = (sets.where(F.col("_n") <= chunk_rows).withColumn("_chunk", F.lit(0).cast("bigint"))
              .unionByName(several.repartition("transaction_id", "_chunk")))
    first = F.col("_chunk") * chunk
    last = F.least((F.col("_chunk") + 1) * chunk, F.col("_n")) - 1
    copies = chunks.withColumn("_i", F.explode(F.sequence(first, last)))
    kept = copies.select(*SALE_COLUMNS,
                         F.when(F.col("_i") == 0, F.lit("accepted")).otherwise(F.lit("duplicate")).alias("status"),
                         F.lit(None).cast("string").alias("reason"))
    return kept.unionByName(rejected.select(*VALIDATED_COLUMNS)).select(*VALIDATED_COLUMNS)


VALIDATE_PURCHASES_SQL = """
SELECT transaction_id, customer_id, product_id, ts, total_amount, total_quantity,
       CASE WHEN reason IS NOT NULL THEN 'rejected'
            WHEN row_number() OVER (PARTITION BY transaction_id, customer_id, product_id, ts,
                                                 total_amount, total_quantity) = 1 THEN 'accepted'
            ELSE 'duplicate' END AS status,
       reason
FROM (SELECT *, CASE WHEN transaction_id IS NULL THEN 'transaction_id'
                     WHEN customer_id IS NULL THEN 'customer_id'
                     WHEN product_id IS NULL THEN 'product_id'
                     WHEN ts IS NULL THEN 'ts'
                     WHEN total_amount IS NULL THEN 'total_amount'
                     WHEN total_quantity IS NULL THEN 'total_quantity' END AS reason
      FROM purchases)
"""


def run_validate_purchases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classifies the sale rows and writes them once, partitioned by status.

    ``<out_dir>/status=accepted`` is the accepted table, ``<out_dir>/status=rejected``
    the quarantine (with ``reason``) and ``<out_dir>/status=duplicate`` the repeated
    deliveries. Returns the classified rows read back from that table.
    """
    out = out_dir or work_dir(spark, "validated_purchases")
    write_table(validate_purchases(read_table(spark, data_dir, "purchases")), out, partition_by=["status"])
    return spark.read.parquet(out).select(*VALIDATED_COLUMNS)


def duplicate_purchases(purchases: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once: copies, and distinct complete rows among them."""
    per_row = purchases.groupBy(*SALE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy("transaction_id").agg(
        F.sum("_n").alias("n_copies"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_copies") >= 2))


DUPLICATE_PURCHASES_SQL = """
SELECT transaction_id, CAST(SUM(n) AS BIGINT) AS n_copies, count(*) AS n_distinct
FROM (SELECT transaction_id, count(*) AS n FROM purchases
      GROUP BY transaction_id, customer_id, product_id, ts, total_amount, total_quantity)
GROUP BY transaction_id HAVING SUM(n) >= 2
"""


def run_duplicate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_purchases(read_table(spark, data_dir, "purchases"))


def orphan_refunds(refunds: DataFrame, purchases: DataFrame) -> DataFrame:
    """Refund rows whose original transaction id is the id of no sale row."""
    return anti_join(refunds, purchases, "original_transaction_id", "transaction_id")


ORPHAN_REFUNDS_SQL = """
SELECT * FROM refunds r
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.transaction_id = r.original_transaction_id)
"""


def run_orphan_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_refunds(read_table(spark, data_dir, "refunds"), read_table(spark, data_dir, "purchases"))


def purchase_reference_gaps(purchases: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Customer and product ids used by sales but absent from their master tables.

    Sales are summed per id first; only those per-id rows meet the master table
    in the anti join.
    """
    def gaps(key: str, master: DataFrame, kind: str) -> DataFrame:
        per_id = purchases.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"),
                                            F.sum("total_amount").cast(MONEY_SUM).alias("total_amount"))
        return anti_join(per_id, master, key).select(F.lit(kind).alias("kind"), F.col(key).alias("id"),
                                                     "n_rows", "total_amount")

    return gaps("customer_id", customers, "customer").unionByName(gaps("product_id", products, "product"))


PURCHASE_REFERENCE_GAPS_SQL = """
SELECT 'customer' AS kind, customer_id AS id, count(*) AS n_rows,
       CAST(SUM(total_amount) AS DECIMAL(28,2)) AS total_amount
FROM purchases p WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = p.customer_id)
GROUP BY customer_id
UNION ALL
SELECT 'product' AS kind, product_id AS id, count(*) AS n_rows,
       CAST(SUM(total_amount) AS DECIMAL(28,2)) AS total_amount
FROM purchases p WHERE NOT EXISTS (SELECT 1 FROM products x WHERE x.product_id = p.product_id)
GROUP BY product_id
"""


def run_purchase_reference_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_reference_gaps(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "customers"),
                                   read_table(spark, data_dir, "products"))


def refund_amount_checks(refunds: DataFrame, purchases: DataFrame) -> DataFrame:
    """Refunds that disagree with their sale: a larger amount, or another customer.

    Each refund is compared with its original sale (copies of a sale are
    identical, so the sale is collapsed to one row per transaction id first, a
    partial aggregate). One row per refund with a matching sale and at least one
    disagreement; refunds without a sale are :func:`orphan_refunds`.
    """
    sale = (semi_join(purchases.select("transaction_id", "customer_id", "total_amount"), refunds,
                      "transaction_id", "original_transaction_id")
            .groupBy("transaction_id").agg(F.min("customer_id").alias("sale_customer_id"),
                                           F.max("total_amount").alias("sale_amount")))
    joined = refunds.join(sale, refunds["original_transaction_id"] == sale["transaction_id"], "inner")
    exceeds = F.coalesce(F.col("refund_amount") > F.col("sale_amount"), F.lit(False))
    other_customer = ~F.col("customer_id").eqNullSafe(F.col("sale_customer_id"))
    return (joined.select("refund_id", "original_transaction_id", "refund_amount", "sale_amount",
                          F.col("customer_id").alias("refund_customer_id"), "sale_customer_id",
                          exceeds.alias("amount_exceeds_sale"), other_customer.alias("customer_differs"))
            .where(F.col("amount_exceeds_sale") | F.col("customer_differs")))


REFUND_AMOUNT_CHECKS_SQL = """
WITH sale AS (
  SELECT transaction_id, min(customer_id) AS sale_customer_id, max(total_amount) AS sale_amount
  FROM purchases GROUP BY transaction_id),
checked AS (
  SELECT r.refund_id, r.original_transaction_id, r.refund_amount, s.sale_amount,
         r.customer_id AS refund_customer_id, s.sale_customer_id,
         COALESCE(r.refund_amount > s.sale_amount, false) AS amount_exceeds_sale,
         r.customer_id IS DISTINCT FROM s.sale_customer_id AS customer_differs
  FROM refunds r JOIN sale s ON s.transaction_id = r.original_transaction_id)
SELECT * FROM checked WHERE amount_exceeds_sale OR customer_differs
"""


def run_refund_amount_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return refund_amount_checks(read_table(spark, data_dir, "refunds"), read_table(spark, data_dir, "purchases"))
