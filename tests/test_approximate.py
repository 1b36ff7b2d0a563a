"""Approximate answers against exact counts, sampling laws and held-out model accuracy."""

from __future__ import annotations

import math
import os

import duckdb

from lodestar.plans import approximate, ratings, recommend, text, weather


def test_distinct_customers_per_day_within_5_percent(spark, sf01_dir):
    exact = dict(duckdb.sql(f"select cast(ts as date), count(distinct customer_id) "
                            f"from '{sf01_dir}/purchases.parquet' group by 1").fetchall())
    got = {r.day: r.approx_customers for r in approximate.run_approx_distinct_customers_per_day(spark,
        sf01_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def _rank_ok(values, v, lo_p, hi_p):
    n = len(values)
    lo, hi = math.floor(lo_p * n), math.ceil(hi_p * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(lo <= r <= hi for r in ranks)


def test_amount_quantiles_rank_error(spark, sf01_dir):
    values = sorted(r[0] for r in duckdb.sql(f"select total_amount from '{sf01_dir}/purchases.parquet' "
                                             f"where total_amount is not null").fetchall())
    rows = approximate.run_approx_amount_quantiles(spark, sf01_dir).collect()
    assert [r.probability for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        assert _rank_ok(values, r.amount, r.probability - 0.001, r.probability + 0.001)


def test_station_median(spark, sf01_dir):
    rows = duckdb.sql(f"select station_id, value from '{sf01_dir}/readings.parquet' "
                      f"where element = 'TMAX' and value is not null and value <> -9999").fetchall()
    by = {}
    for s, v in rows:
        by.setdefault(s, []).append(v)
    got = weather.run_approx_station_median_tmax(spark, sf01_dir).collect()
    assert {r.station_id for r in got} == set(by)
    for r in got:
        vals = sorted(by[r.station_id])
        assert r.n == len(vals)
        assert _rank_ok(vals, r.median_value, 0.49, 0.51)


def test_distinct_words_within_2_percent(spark, sf01_dir):
    exact = text.run_word_count(spark, sf01_dir).count()
    got = text.run_approx_distinct_words(spark, sf01_dir).first().approx_words
    assert abs(got - exact) <= 0.02 * exact


def test_top_items_bounds(spark, sf01_dir):
    counts = dict(duckdb.sql(f"select item_id, count(*) from '{sf01_dir}/ratings.parquet' group by 1").fetchall())
    n = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[9]
    got = {r.item_id: r.approx_n for r in ratings.run_approx_top_items(spark, sf01_dir).collect()}
    assert len(got) == 10
    for item, est in got.items():
        assert counts[item] <= est <= counts[item] + 0.001 * n
        assert counts[item] >= kth - 0.002 * n
    assert all(i in got for i, c in counts.items() if c > kth + 0.001 * n)


def test_sample_size_and_subset(spark, sf01_dir):
    base = spark.read.parquet(os.path.join(sf01_dir, "purchases.parquet"))
    n = base.count()
    for f in (0.01, 0.3):
        s = approximate.sample_purchases(base, f, seed=7)
        k = s.count()
        assert abs(k - f * n) <= 4 * math.sqrt(n * f * (1 - f))
        assert s.exceptAll(base).count() == 0


def test_rating_model_learns_planted_taste(spark):
    # Made-up ratings: two taste groups of users and of films; a user rates films
    # of their own group high and the others low, with some noise. Odd rows: a
    # user with one rating and a film rated once.
    import random
    rnd = random.Random(3)
    rows = []
    for u in range(80):
        for i in range(40):
            if rnd.random() < 0.6:
                base = 5 if (u % 2) == (i % 2) else 1
                rows.append((u, i, min(5, max(1, base + rnd.choice([-1, 0, 0, 0, 1]))), 880000000 + len(rows)))
    rows += [(500, 3, 4, 1), (7, 900, 2, 2)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating bigint, rated_at bigint")
    preds = recommend.rating_prediction(df, seed=11)
    train, test = df.randomSplit([0.8, 0.2], 11)
    assert preds.count() == test.count()
    mean = train.agg({"rating": "avg"}).first()[0]
    baseline = math.sqrt(sum((r.rating - mean) ** 2 for r in test.collect()) / test.count())
    assert recommend.rmse(preds) < 0.6 * baseline
    assert preds.where("prediction < 1 or prediction > 5 or prediction is null").count() == 0


def test_rating_models_take_ids_of_64_bits(spark):
    # Made-up ratings: users like the films whose number is even or odd as theirs is.
    far = 1 << 40
    rows = [(u + far * (u % 3), i - far * (i % 2), 5 if (u + i) % 2 else 1, 100 if (u * 7 + i) % 5 else 200)
            for u in range(40) for i in range(30)] + [(far * 9, 3, 4, 200), (5, far * 9, 4, 200)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating bigint, rated_at bigint")
    out = recommend.rating_forecast(df, test_from=200).collect()
    assert sorted((r.user_id, r.item_id, r.rating) for r in out) == sorted(r[:3] for r in rows if r[3] == 200)
    assert sum((r.predicted_rating - r.rating) ** 2 for r in out) / len(out) < 1
    assert recommend.rmse(recommend.rating_prediction(df)) < 1


def test_rating_prediction_keeps_rows_with_ids_of_64_bits(spark, scratch):
    # Made-up ratings: three groups of users and films, the later two with ids beyond 32 bits. Every 50th row comes twice.
    far = 10**10
    rows = [(u + far * c, i + far * c, (u * i + c) % 5 + 1) for c in range(3) for u in range(1, 41) for i in range(1, 31)]
    path = os.path.join(scratch, "ratings.parquet")
    spark.createDataFrame(rows + rows[::50], "user_id bigint, item_id bigint, rating bigint").write.parquet(path)
    df = spark.read.parquet(path)
    preds = recommend.rating_prediction(df).collect()
    held_out = df.randomSplit([0.8, 0.2], 42)[1].collect()
    assert sorted(r[:3] for r in preds) == sorted(tuple(r) for r in held_out)
    assert max(r.user_id for r in preds) > 2**31
    assert all(1 <= r.prediction <= 5 for r in preds)


def test_rating_model_on_ratings_table(spark, sf01_dir):
    # The ratings table carries no taste signal, so the model may not beat the
    # mean by much; it must predict every held-out row and stay close to it.
    preds = recommend.run_rating_prediction(spark, sf01_dir)
    base = spark.read.parquet(os.path.join(sf01_dir, "ratings.parquet"))
    train, test = base.randomSplit([0.8, 0.2], 42)
    assert preds.count() == test.count()
    mean = train.agg({"rating": "avg"}).first()[0]
    baseline = math.sqrt(sum((r.rating - mean) ** 2 for r in test.collect()) / test.count())
    assert recommend.rmse(preds) < 1.02 * baseline
