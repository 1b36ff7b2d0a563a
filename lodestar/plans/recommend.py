"""A rating model: baseline biases plus alternating least squares.

The prediction for user u and film i is ``mu + b_i + b_u + p_u . q_i``: the mean
rating, a film bias and a user bias (each shrunk toward zero by a prior weight,
so a film with few ratings keeps a bias near zero), plus latent factors that
Spark ML's ALS fits to what the biases leave unexplained (Koren, Bell and
Volinsky, "Matrix Factorization Techniques for Recommender Systems", 2009).

Biases are grouped aggregates joined back on the film or user id; ALS solves
blocked least-squares problems across the cluster and checkpoints its
iterations to the session's checkpoint folder. Nothing is gathered in one place.
ALS takes 32-bit ids only, so users and films with longer ids are numbered for it.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.operators.joins import materialize
from lodestar.sources.tables import read_table


_UNSEEN = -2**31  # stands for films and users without a known rating


@dataclass
class RatingModel:
    mean: float
    item_bias: DataFrame
    user_bias: DataFrame
    factors: ALSModel


def _with_short_ids(biases: DataFrame, column: str, short: str, parts: int = 1024) -> DataFrame:
    """Adds an int id to each film or user: its own id where all of them fit, else numbers from 0 without gaps."""
    least, most = biases.agg(F.min(column), F.max(column)).first()
    if least is None or _UNSEEN < least and most < 2**31:
        return biases.withColumn(short, F.col(column).cast("int"))
    dealt = biases.withColumn("_part", F.pmod(F.xxhash64(column), F.lit(parts)))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row a part
    first = dealt.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_first"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(column)) - 1
    numbered = dealt.withColumn("_place", place).join(F.broadcast(first), "_part")
    return materialize(numbered.select(*biases.columns, (F.col("_first") + F.col("_place")).cast("int").alias(short)), "short_ids")


def fit_rating_model(ratings: DataFrame, rank: int = 8, max_iter: int = 10, reg: float = 0.5,
                     item_prior: float = 25.0, user_prior: float = 10.0, seed: int = 42) -> RatingModel:
    """Fits biases and latent factors on ``(user_id, item_id, rating)`` rows."""
    r = ratings.select("user_id", "item_id", F.col("rating").cast("double").alias("rating"))
    mean = r.agg(F.avg("rating")).first()[0]
    # Biases are written before they are joined, so that the ratings of one film or user can be split over tasks.
    item_bias = materialize(r.groupBy("item_id").agg(
        (F.sum(F.col("rating") - F.lit(mean)) / (F.lit(item_prior) + F.count(F.lit(1)))).alias("b_item")),
                            "item_biases")
    item_bias = _with_short_ids(item_bias, "item_id", "short_item")
    with_item = r.join(item_bias, "item_id")
    user_bias = materialize(with_item.groupBy("user_id").agg(
        (F.sum(F.col("rating") - F.lit(mean) - F.col("b_item")) / (F.lit(user_prior) + F.count(F.lit(1))))
        .alias("b_user")), "user_biases")
    user_bias = _with_short_ids(user_bias, "user_id", "short_user")
    residual = (with_item.join(user_bias, "user_id")
                .select("short_user", "short_item",
                        (F.col("rating") - F.lit(mean) - F.col("b_item") - F.col("b_user")).alias("residual")))
    als = ALS(userCol="short_user", itemCol="short_item", ratingCol="residual", rank=rank, maxIter=max_iter,
              regParam=reg, seed=seed, coldStartStrategy="nan", checkpointInterval=5)
    return RatingModel(mean, item_bias, user_bias, als.fit(residual))


def predict_ratings(model: RatingModel, pairs: DataFrame, low: float = 1.0, high: float = 5.0) -> DataFrame:
    """Adds ``prediction`` to each ``(user_id, item_id)`` row, clipped to the rating scale.

    Films or users unseen in training contribute no bias and no factor term, so
    every pair keeps its row.
    """
    known = pairs.join(model.item_bias, "item_id", "left").join(model.user_bias, "user_id", "left")
    scored = model.factors.transform(known.fillna(_UNSEEN, ["short_item", "short_user"]))
    factor = F.when(F.isnan("prediction"), F.lit(0.0)).otherwise(F.col("prediction"))
    raw = (F.lit(model.mean) + F.coalesce("b_item", F.lit(0.0)) + F.coalesce("b_user", F.lit(0.0))
           + F.coalesce(factor, F.lit(0.0)))
    return (scored.withColumn("prediction", F.least(F.greatest(raw, F.lit(low)), F.lit(high)).cast("double"))
            .drop("b_item", "b_user", "short_item", "short_user"))


def rating_prediction(ratings: DataFrame, test_fraction: float = 0.2, seed: int = 42, **params) -> DataFrame:
    """Fits on a random share of the ratings and predicts every held-out row.

    Returns ``(user_id, item_id, rating, prediction)``.
    """
    train, test = ratings.randomSplit([1.0 - test_fraction, test_fraction], seed)
    model = fit_rating_model(train, seed=seed, **params)
    return predict_ratings(model, test.select("user_id", "item_id", "rating")).select(
        "user_id", "item_id", "rating", "prediction")


def rmse(predictions: DataFrame) -> float:
    return predictions.agg(F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2))).first()[0]


def run_rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_prediction(read_table(spark, data_dir, "ratings"))


def film_scores(ratings: DataFrame) -> DataFrame:
    """One score per user and film: the mean of that user's ratings."""
    return ratings.groupBy("user_id", "item_id").agg(F.avg("rating").alias("score"))


def _prime_up_to(most: int) -> int:
    return next((p for p in range(most, 1, -1) if all(p % q for q in range(2, p))), 1)


def film_groups(partitions: int, scores: int) -> int:
    """The greatest prime p for which p * (p + 1) tasks fit the shuffle partitions; above 11, each task also gets a million scores."""
    return _prime_up_to(max(2, min((isqrt(4 * partitions + 1) - 1) // 2, max(11, scores // 1_000_000))))


def similar_films(ratings: DataFrame, min_users: int = 10, groups: int | None = None) -> DataFrame:
    """Pairs of films that at least ``min_users`` users have both rated, with the cosine of their scores.

    Films with fewer users cannot be in such a pair and go first. The others are dealt over a grid of ``groups`` rows and
    columns, and every straight line through it, of whatever slope, is a task: it gets what each user rated on the line, forms
    the pairs and sums them up. Two cells share exactly one line if ``groups`` is a prime, so other numbers are lowered to one.
    Each score is sent ``groups + 1`` times, once for each slope, however many films its user rated, and no pair is sent at
    all. By default there are about as many lines as shuffle partitions.
    """
    scores = materialize(film_scores(ratings), "film_scores")
    known = materialize(scores.groupBy("item_id").count().where(F.col("count") >= min_users), "known_films")
    if groups is None:
        partitions = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        groups = film_groups(partitions, known.agg(F.sum("count")).first()[0] or 0)
    groups = _prime_up_to(groups)

    def cell(film: str | Column) -> Column:
        return F.pmod(F.xxhash64(film), F.lit(groups * groups)).cast("int")

    def on_line(film: Column) -> Column:
        row, column = F.floor(cell(film["item_id"]) / groups).cast("int"), cell(film["item_id"]) % groups
        return F.when(F.col("slope") == groups, column).otherwise((row + F.col("slope") * column) % groups)

    rated = scores.where("user_id IS NOT NULL").join(known, "item_id", "left_semi").groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("item_id", "score"))).alias("films"))
    # A user's list is cut up as it is; sorting every score once for each slope would spill.
    sloped = rated.select("films", F.explode(F.sequence(F.lit(0), F.lit(groups))).alias("slope")).select("slope", F.transform(
        "films", lambda film: F.struct(film["item_id"].alias("item_id"), film["score"].alias("score"), on_line(film).alias("line"))).alias("films"))
    lines = F.transform(F.sequence(F.lit(0), F.lit(groups - 1)), lambda line: F.filter("films", lambda film: film["line"] == line))
    met = (sloped.select("slope", F.posexplode(lines).alias("line", "films")).where(F.size("films") > 1)
           .select((F.col("slope") * groups + F.col("line")).alias("task"), F.col("films.item_id").alias("items"), F.col("films.score").alias("scores"))
           .repartitionById(groups * (groups + 1), F.col("task")))  # plain arrays take half the room of structs
    films = F.arrays_zip(F.col("items").alias("item"), F.col("scores").alias("score"), F.transform("items", cell).alias("cell"))
    firsts = met.select("task", films.alias("films")).select("task", "films", F.posexplode("films").alias("at", "a"))
    # Films of one cell meet on every line through it. They count on one only, whose slope follows from the first film.
    home = F.pmod(F.xxhash64("a.item", F.lit(1)), F.lit(groups + 1)) == F.expr(f"task div {groups}")
    pairs = (firsts.select("task", "a", home.alias("home"), F.explode(F.slice("films", F.col("at") + 2, F.size("films"))).alias("b"))
             .where("home OR a.cell <> b.cell"))
    sums = (pairs.groupBy("task", F.col("a.item").alias("item_a"), F.col("b.item").alias("item_b")).agg(
        F.count(F.lit(1)).alias("n_users"), F.sum(F.col("a.score") * F.col("b.score")).alias("_ab"),
        F.sum(F.col("a.score") * F.col("a.score")).alias("_aa"), F.sum(F.col("b.score") * F.col("b.score")).alias("_bb"))
            .where(F.col("n_users") >= min_users))
    root = F.sqrt(F.col("_aa") * F.col("_bb"))
    return sums.select("item_a", "item_b", "n_users", F.when(root > 0, F.least(F.col("_ab") / root, F.lit(1.0))).alias("similarity"))


SIMILAR_FILMS_SQL = """
WITH s AS (SELECT user_id, item_id, avg(rating) AS v FROM ratings GROUP BY 1, 2)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_users, least(sum(a.v * b.v) / sqrt(sum(a.v * a.v) * sum(b.v * b.v)), 1.0) AS similarity
FROM s a JOIN s b ON a.user_id = b.user_id AND a.item_id < b.item_id GROUP BY 1, 2 HAVING count(*) >= 10
"""


def run_similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_films(read_table(spark, data_dir, "ratings"))


def film_recommendations(ratings: DataFrame, k: int = 10, item_prior: float = 25.0,
                         user_prior: float = 10.0) -> DataFrame:
    """The ``k`` films that each user has not rated and is predicted to rate highest.

    The prediction is the mean rating plus a bias of the film and one of the user, both shrunk towards
    zero when they rest on few ratings. As a user's bias lifts all films alike, every user meets the
    films in the same order, and the first k + (films rated) of them hold the k best unrated ones.
    So the work grows with the ratings, not with users times films.
    """
    scores = materialize(film_scores(ratings), "film_scores")
    mean = scores.agg(F.avg("score")).first()[0]
    deviation = F.col("score") - F.lit(mean)
    films = scores.groupBy("item_id").agg((F.sum(deviation) / (F.lit(item_prior) + F.count(F.lit(1)))).alias("film"))
    films = materialize(films.withColumn("place", F.row_number().over(Window.orderBy(F.desc("film"), "item_id"))),
                        "ranked_films")  # the catalogue
    n_films = films.count()
    users = scores.join(films, "item_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rated"),
        (F.sum(deviation - F.col("film")) / (F.lit(user_prior) + F.count(F.lit(1)))).alias("user"))
    first = users.withColumn("place",
                             F.explode(F.sequence(F.lit(1), F.least(F.col("rated") + k, F.lit(n_films)).cast("int"))))
    unrated = first.join(films, "place").join(scores.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    return unrated.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "user_id", "rank", "item_id", (F.lit(mean) + F.col("film") + F.col("user")).alias("predicted_rating"))


def run_film_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return film_recommendations(read_table(spark, data_dir, "ratings"))


def rating_forecast(ratings: DataFrame, test_from: int = 962409600, rank: int = 8, reg: float = 0.1, max_iter: int = 15) -> DataFrame:
    """Predicts the ratings given from ``test_from`` on (Unix seconds) from the earlier ones.

    Returns one row for each later rating, with its ``predicted_rating``. Members' tastes are strong here, so the factors
    are held back less than by default. Unknown members and films get what is known of the other side.
    """
    model = fit_rating_model(ratings.where(F.col("rated_at") < test_from), rank=rank, reg=reg, max_iter=max_iter)
    later = ratings.where(F.col("rated_at") >= test_from).select("user_id", "item_id", "rated_at", "rating")
    return predict_ratings(model, later).select("user_id", "item_id", "rated_at", "rating", F.col("prediction").alias("predicted_rating"))


def run_rating_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_forecast(read_table(spark, data_dir, "club_ratings"))
