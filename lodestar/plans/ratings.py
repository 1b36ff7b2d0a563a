"""Film-rating jobs: rating histogram, most-rated film, ratings per film with
titles, per-film and per-user statistics, and a rating model.

Tables: ``ratings(user_id, item_id, rating, rated_at)`` and ``title_lines``, the
raw film list (see :func:`lodestar.sources.text.ingest_titles`). Counts are
grouped aggregates with map-side combining, so a film or user with a large share
of all ratings costs one partial row per task. Titles are attached after the
counts, to one row per film.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.ranking import top_k
from lodestar.sources.tables import read_table
from lodestar.sources.text import ingest_titles


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per rating value, by rating."""
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n")).orderBy("rating")


RATING_HISTOGRAM_SQL = "SELECT rating, count(*) AS n FROM ratings GROUP BY rating ORDER BY rating"


def run_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_histogram(read_table(spark, data_dir, "ratings"))


def ratings_per_item(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Rows per rated film, with its title (null when the film list has none)."""
    counts = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(titles, "item_id", "left").select("item_id", "title", "n")


def run_ratings_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_per_item(read_table(spark, data_dir, "ratings"),
                            ingest_titles(read_table(spark, data_dir, "title_lines")))


def most_rated_item(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """The film with the most rating rows; on a tie the larger id wins."""
    counts = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    best = top_k(counts, [F.col("n").desc(), F.col("item_id").desc()], 1)
    return best.join(titles, "item_id", "left").select("item_id", "title", "n")


def run_most_rated_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_rated_item(read_table(spark, data_dir, "ratings"),
                           ingest_titles(read_table(spark, data_dir, "title_lines")))


def item_rating_stats(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Per rated film: rows, mean rating, distinct users, latest rating time and title."""
    stats = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
        F.count_distinct("user_id").alias("n_users"),
        F.max("rated_at").alias("last_rated_at"))
    return stats.join(titles, "item_id", "left").select("item_id", "title", "n", "mean_rating", "n_users",
                                                        "last_rated_at")


def run_item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_rating_stats(read_table(spark, data_dir, "ratings"),
                             ingest_titles(read_table(spark, data_dir, "title_lines")))


def user_rating_activity(ratings: DataFrame) -> DataFrame:
    """Per user: rows, distinct films, mean rating, first and last rating time."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("item_id").alias("n_items"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
        F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at"))


USER_RATING_ACTIVITY_SQL = """
SELECT user_id, count(*) AS n, count(DISTINCT item_id) AS n_items, avg(CAST(rating AS DOUBLE)) AS mean_rating,
       min(rated_at) AS first_at, max(rated_at) AS last_at
FROM ratings GROUP BY user_id
"""


def run_user_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_rating_activity(read_table(spark, data_dir, "ratings"))


def top_items(ratings: DataFrame, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """Approximately the k most-rated films, with estimated rating counts.

    A frequent-items sketch (``approx_top_k``, Apache DataSketches) is built per
    task and merged, so per-film counts are never shuffled. Its estimates are
    upper bounds, above the true count by at most a few ten-thousandths of all
    rows when ``tracked`` is 10,000; while fewer films than that are rated, they
    are exact.
    """
    top = ratings.agg(F.call_function("approx_top_k", F.col("item_id"), F.lit(k), F.lit(tracked)).alias("_top"))
    return top.select(F.inline("_top")).select(F.col("item").cast("bigint").alias("item_id"),
                                               F.col("count").cast("bigint").alias("approx_n"))


def run_approx_top_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return top_items(read_table(spark, data_dir, "ratings"), k)
