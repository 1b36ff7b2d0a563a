"""Customer reports: cleaned master data, retention, segments and products bought together."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.columns import day_of, month_of
from lodestar.operators.joins import materialize
from lodestar.operators.ranking import count_lower
from lodestar.plans.sales import MONEY_SUM, unsold_products
from lodestar.sources.tables import read_table


def clean_name(name: str | Column) -> Column:
    """A name in lower case without white space at its ends."""
    return F.lower(F.regexp_replace(name, r"^[ \t\r\n]+|[ \t\r\n]+\z", ""))


def clean_phone(phone: str | Column) -> Column:
    """The digit groups of a phone number joined by hyphens; null without digits."""
    return F.nullif(F.array_join(F.regexp_extract_all(phone, F.lit("[0-9]+"), F.lit(0)), "-"), F.lit(""))


def customer_name_cleanup(customers: DataFrame) -> DataFrame:
    """Customers with one spelling of names and phones; ``changed`` marks rows that were different."""
    clean = {"first_name": clean_name("first_name"), "last_name": clean_name("last_name"),
             "phone": clean_phone("phone")}
    same = F.lit(True)
    for name, value in clean.items():
        same = same & F.col(name).eqNullSafe(value)
    return customers.select("customer_id", *[v.alias(k) for k, v in clean.items()], (~same).alias("changed"))


CUSTOMER_NAME_CLEANUP_SQL = r"""
WITH c AS (
  SELECT customer_id, lower(trim(first_name, E' \t\r\n')) AS f, lower(trim(last_name, E' \t\r\n')) AS l,
         nullif(array_to_string(regexp_extract_all(phone, '[0-9]+'), '-'), '') AS p, first_name, last_name, phone
  FROM customers)
SELECT customer_id, f AS first_name, l AS last_name, p AS phone,
       first_name IS DISTINCT FROM f OR last_name IS DISTINCT FROM l OR phone IS DISTINCT FROM p AS changed
FROM c
"""


def run_customer_name_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_name_cleanup(read_table(spark, data_dir, "customers"))


def run_unsold_products_in_period(spark: SparkSession, data_dir: str, year: int = 2013) -> DataFrame:
    """Catalogue products that the outlet shop did not sell in a calendar year."""
    return unsold_products(read_table(spark, data_dir, "products"), read_table(spark, data_dir, "outlet_sales"),
                           f"{year}-01-01 00:00:00", f"{year + 1}-01-01 00:00:00")


UNSOLD_PRODUCTS_IN_PERIOD_SQL = """
SELECT product_id, name FROM products p
WHERE NOT EXISTS (SELECT 1 FROM outlet_sales s WHERE s.product_id = p.product_id AND year(s.ts) = 2013)
"""


def customer_retention(purchases: DataFrame) -> DataFrame:
    """How many of the customers who first bought in a month buy again, by months since then.

    Sales collapse to one row per customer and month before anything is joined.
    """
    active = materialize(purchases.select("customer_id", month_of("ts").alias("month")).distinct(), "active_months")
    first = materialize(active.groupBy("customer_id").agg(F.min("month").alias("cohort_month")), "first_months")
    months = lambda day: F.year(day) * 12 + F.month(day)
    back = (active.join(first, "customer_id")
            .groupBy("cohort_month", (months("month") - months("cohort_month")).cast("int").alias("month_offset"))
            .agg(F.count(F.lit(1)).alias("n_customers")))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return back.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "n_customers", "cohort_size",
                                                   (F.col("n_customers") / F.col("cohort_size")).alias("retention"))


CUSTOMER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', ts) AS DATE) AS m FROM purchases),
f AS (SELECT customer_id, min(m) AS c FROM a GROUP BY 1), s AS (SELECT c, count(*) AS n FROM f GROUP BY 1)
SELECT f.c AS cohort_month, CAST(date_diff('month', f.c, a.m) AS INTEGER) AS month_offset, count(*) AS n_customers,
       any_value(s.n) AS cohort_size, count(*) / any_value(s.n) AS retention
FROM a JOIN f USING (customer_id) JOIN s ON s.c = f.c GROUP BY 1, 2
"""


def run_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_retention(read_table(spark, data_dir, "purchases"))


def customer_segments(purchases: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each customer buys.

    A score says in which fifth of all customers a value lies, by the number of customers with a
    lower one; equal values score equally.
    """
    per_day = purchases.groupBy("customer_id", day_of("ts").alias("day")).agg(F.sum("total_amount").alias("amount"))
    customers = materialize(per_day.groupBy("customer_id").agg(
        F.max("day").alias("last_day"), F.count("day").alias("n_days"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("total_amount")), "customer_totals")
    total = customers.count()
    out = customers
    for value, score in (("last_day", "recency_score"), ("n_days", "frequency_score"),
                         ("total_amount", "amount_score")):
        lower = materialize(count_lower(customers, value, "_lower"), score)
        out = out.join(lower, value, "left").withColumn(
            score, (F.lit(1) + F.call_function("div", F.lit(5) * F.coalesce("_lower", F.lit(0)),
                                               F.lit(max(1, total)))).cast("int")).drop("_lower")
    return out.select("customer_id", "last_day", "n_days", "total_amount", "recency_score", "frequency_score",
                      "amount_score")


CUSTOMER_SEGMENTS_SQL = """
WITH c AS (
  SELECT customer_id, max(CAST(ts AS DATE)) AS last_day, count(DISTINCT CAST(ts AS DATE)) AS n_days,
         CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS total_amount
  FROM purchases GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY n_days) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER () AS INTEGER) AS amount_score
FROM c
"""


def run_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_segments(read_table(spark, data_dir, "purchases"))


def products_bought_together(purchases: DataFrame, min_share: str = "0.0005") -> DataFrame:
    """Pairs of products that a customer often buys on one day, with their lift over chance.

    A pair is no more frequent than its rarer product, so products below ``min_share`` go before
    pairs are formed. That leaves few products per basket, even in those of a very active customer.
    """
    rows = materialize(purchases.select("customer_id", day_of("ts").alias("day"), "product_id").distinct(), "baskets")
    total = rows.select("customer_id", "day").distinct().count()
    least = F.lit(Decimal(min_share) * total)
    often = materialize(rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least),
                        "frequent_products")
    kept = rows.join(often.select("product_id"), "product_id", "left_semi")
    a, b = (kept.select("customer_id", "day", F.col("product_id").alias(name)) for name in ("product_a", "product_b"))
    pairs = (a.join(b, (a["customer_id"].eqNullSafe(b["customer_id"])) & (a["day"].eqNullSafe(b["day"])) & (a["product_a"] < b["product_b"]))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_baskets"))
             .where(F.col("n_baskets") >= least))
    n_a, n_b = (often.select(F.col("product_id").alias(name), F.col("n").alias(f"_{name}")) for name in ("product_a",
        "product_b"))
    lift = F.col("n_baskets").cast("double") * total / (F.col("_product_a").cast("double") * F.col("_product_b"))
    return pairs.join(n_a, "product_a").join(n_b, "product_b").select("product_a", "product_b", "n_baskets",
        lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT customer_id, CAST(ts AS DATE) AS d, product_id FROM purchases),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, d FROM b)), p AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
q AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS n FROM b x JOIN b y
      ON x.customer_id = y.customer_id AND x.d = y.d AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT q.a AS product_a, q.b AS product_b, q.n AS n_baskets, CAST(q.n AS DOUBLE) * n.n / (CAST(pa.n AS DOUBLE) * pb.n) AS lift
FROM q, n, p pa, p pb WHERE pa.product_id = q.a AND pb.product_id = q.b AND q.n * 10000 >= 5 * n.n
"""


def run_products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return products_bought_together(read_table(spark, data_dir, "purchases"))


def active_customers(purchases: DataFrame, days: int = 28) -> DataFrame:
    """For every calendar date, how many customers bought something on it or the ``days`` - 1 dates before it.

    A purchase keeps its customer active until their next one, for ``days`` dates at most. So activity is a set of
    spans that don't overlap, and the number of active customers is that of spans begun less that of spans ended. What is
    ordered together is one row per date, for each customer and at the end for all.
    """
    bought = purchases.select("customer_id", day_of("ts").alias("day")).where("customer_id is not null and day is not null").distinct()
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    end = F.least(F.date_add("day", days), F.coalesce(following, F.date_add("day", days)))
    changes = (bought.select("day", end.alias("end")).select(F.inline(F.array(
        F.struct("day", F.lit(1).alias("change")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("change"))))).groupBy("day").agg(F.sum("change").alias("change")))
    span = purchases.agg(F.min(day_of("ts")).alias("first"), F.max(day_of("ts")).alias("last")).where("first is not null")
    dates = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    return dates.join(changes, "day", "left").select(
        "day", F.coalesce(F.sum("change").over(Window.orderBy("day")), F.lit(0)).alias("n_active"))


ACTIVE_CUSTOMERS_SQL = """
WITH b AS (SELECT DISTINCT customer_id, CAST(ts AS DATE) AS day FROM purchases),
d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT d.day, count(DISTINCT customer_id) AS n_active FROM d LEFT JOIN b ON b.day <= d.day AND b.day > d.day - 28 GROUP BY 1
"""


def run_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_customers(read_table(spark, data_dir, "purchases"))
