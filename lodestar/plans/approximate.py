"""Approximate answers over sale lines, and Bernoulli sampling.

These trade a bounded error for memory that does not grow with the data:
HyperLogLog sketches for distinct counts and Greenwald-Khanna style summaries
(``percentile_approx``) for quantiles. Both are mergeable, so every task builds a
partial sketch and only sketches cross the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.columns import day_of, month_of
from lodestar.operators.joins import materialize
from lodestar.sources.tables import read_table


def approx_distinct_customers_per_day(purchases: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per calendar day; the set of days is exact.

    Each day gets an Apache DataSketches HLL sketch (``hll_sketch_agg``) with
    2^``lg_k`` buckets: about 0.8% relative standard error on large days. A
    sketch first keeps its hashed values as a list and only turns into buckets
    when it grows, so days with few customers are counted practically exactly
    (a single lost customer would be several percent there). Sketches are
    updated in constant time per row and merged across tasks, so only sketches
    cross the shuffle.
    """
    return purchases.groupBy(day_of("ts").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("double").alias("approx_customers"))


def run_approx_distinct_customers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_customers_per_day(read_table(spark, data_dir, "purchases"))


def approx_amount_quantiles(purchases: DataFrame, probabilities: Sequence[float] = (0.5, 0.9, 0.99),
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the non-null sale amounts, one row per probability.

    The rank of each returned amount is within N/``accuracy`` of p*N.
    """
    probs = [float(p) for p in probabilities]
    summary = purchases.where(F.col("total_amount").isNotNull()).agg(
        F.percentile_approx("total_amount", probs, accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("probability"), F.col("_q").alias("amount"))
    return summary.select(F.inline(pairs)).select(F.col("probability").cast("double"),
                                                  F.col("amount").cast("decimal(18,2)"))


def run_approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_amount_quantiles(read_table(spark, data_dir, "purchases"))


def sample_purchases(purchases: DataFrame, fraction: float = 0.01, seed: int | None = 42) -> DataFrame:
    """Keeps each sale row independently with probability ``fraction``, rows unchanged.

    Spark's Bernoulli sampler runs inside each task, so the sample costs one
    pass and no shuffle; a fixed seed with the same input partitioning repeats it.
    """
    return purchases.sample(withReplacement=False, fraction=fraction, seed=seed)


def run_sample_purchases(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return sample_purchases(read_table(spark, data_dir, "purchases"), fraction, seed)


def customers_shared_by_months(purchases: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Estimated customers that any two months have in common, from one theta sketch of each month's customers.

    The rows are read once. Sketches hold up to 2 ** ``lg_entries`` hashes; months with fewer customers are exact.
    """
    sketches = materialize(purchases.where("ts is not null").groupBy(month_of("ts").alias("month"))
                           .agg(F.theta_sketch_agg("customer_id", lg_entries).alias("sketch")), "month_sketches")
    last = sketches.agg(F.max("month")).first()[0]
    later = F.explode(F.sequence(F.add_months("month", 1), F.lit(last), F.expr("interval 1 month")))
    pairs = sketches.where(F.col("month") < F.lit(last)).select(F.col("month").alias("month_a"), F.col("sketch").alias("a"), later.alias("month_b"))
    return pairs.join(sketches.select(F.col("month").alias("month_b"), F.col("sketch").alias("b")), "month_b").select(
        "month_a", "month_b", F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double").alias("approx_customers"))


def run_customers_shared_by_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers_shared_by_months(read_table(spark, data_dir, "purchases"))
