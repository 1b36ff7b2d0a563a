"""Customer reports, recommendations and influence on fixed rows, and jobs that start from text files.

All names, phone numbers and sales here are made up for the test.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.functions.columns import SALE_TIME_FORMAT, day_of, in_year, int_divide
from lodestar.plans import customers, graph, ratings, recommend, sales, sales_reports, weather
from lodestar.sources import text


def test_clean_names_and_phones(spark):
    rows = [(1, " Zoë\t", "O'NEIL", "(555) 0119-8066"), (2, None, "lee", "555-0113"), (3, "ann", " \n", "none"),
            (4, "ann", "lee", None)]
    out = customers.customer_name_cleanup(spark.createDataFrame(rows,
                                                                "customer_id bigint, first_name string, last_name string, phone string"))
    assert sorted(map(tuple, out.collect())) == [
        (1, "zoë", "o'neil", "555-0119-8066", True), (2, None, "lee", "555-0113", False), (3, "ann", "", None, True),
                                                 (4, "ann", "lee", None, False)]
    assert out.exceptAll(customers.customer_name_cleanup(out)
                         .withColumn("changed", F.lit(False))).where("not changed").count() == 0


def sales_rows(spark, rows):
    return spark.createDataFrame(rows, "customer_id bigint, product_id bigint, ts string, total_amount int").select(
        "customer_id", "product_id", F.col("ts").cast("timestamp_ntz").alias("ts"),
        F.col("total_amount").cast("decimal(18,2)").alias("total_amount"))


def test_retention_segments_and_baskets(spark):
    df = sales_rows(spark, [(1, 1, "2013-01-31 10:00:00", 5), (1, 2, "2013-01-31 23:59:59", None),
                            (1, 1, "2013-03-01 00:00:00", 1),
                            (2, 1, "2013-01-02 10:00:00", 7), (2, 2, "2013-01-02 10:00:00", 7),
                            (3, 2, "2013-02-01 10:00:00", None)])
    day = datetime.date
    assert sorted(map(tuple, customers.customer_retention(df).collect())) == [
        (day(2013, 1, 1), 0, 2, 2, 1.0), (day(2013, 1, 1), 2, 1, 2, 0.5), (day(2013, 2, 1), 0, 1, 1, 1.0)]
    assert sorted((r.customer_id, r.n_days, r.total_amount, r.recency_score, r.frequency_score, r.amount_score)
                  for r in customers.customer_segments(df).collect()) == [
        (1, 2, Decimal(6), 4, 4, 2), (2, 1, Decimal(14), 1, 1, 4), (3, 1, Decimal(0), 2, 1, 1)]
    assert [tuple(r) for r in customers.products_bought_together(df, "0.5").collect()] == [(1, 2, 2, 2 * 4 / (3 * 3))]


def test_heat_waves_cross_months_and_end_at_gaps(spark):
    rows = [("S", d, "TMAX", v, None) for d,
            v in (("19920228", 300), ("19920229", 310), ("19920301", 305), ("19920301", 320), ("19920303", 400),
                                                    ("19920304", 400), ("19920231", 999), ("19920305", 299))]
    rows += [("S", "19920302", "TMAX", 500, "X"), ("S", "19920302", "TMIN", 500, None),
             ("S", "19920302", "TMAX", -9999, None)]
    out = weather.heat_waves(spark.createDataFrame(rows,
                                                   "station_id string, obs_date string, element string, value bigint, q_flag string")).collect()
    assert [tuple(r) for r in out] == [("S", datetime.date(1992, 2, 28), datetime.date(1992, 3, 1), 3,
                                        Decimal("89.60"))]


def test_influence_equals_a_dense_solution(spark):
    rng = np.random.default_rng(5)
    links = [(int(a), int(b)) for a, b in zip(rng.integers(0, 20, 120), rng.integers(0, 30, 120) ** 2 // 30)] + [(1, 1),
        (2, 3), (2, 3)]
    ids = sorted({x for link in links for x in link})
    at, n = {v: i for i, v in enumerate(ids)}, len(ids)
    step = np.zeros((n, n))
    for a, b in links:
        step[at[b], at[a]] += 1
    out = step.sum(axis=0)
    step = np.where(out > 0, step / np.maximum(out, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
    edges = spark.createDataFrame(links, "src bigint, dst bigint")
    got = dict(graph.vertex_influence(edges, edges.selectExpr("src as id").union(edges.select("dst"))).collect())
    assert set(got) == set(ids) and all(abs(got[v] - want[at[v]]) < 0.005 * want[at[v]] for v in ids)


def test_recommended_films_are_the_best_unrated_ones(spark, sf01_dir):
    rows = [(1, 10, 5), (1, 11, 5), (2, 10, 4), (2, 12, 1), (3, 13, 3), (1, 10, 5), (4, 10, 1), (4, 11, 1), (4, 12, 1),
            (4, 13, 1)]
    out = recommend.film_recommendations(spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating bigint"),
                                         k=2).collect()
    got = {u: [r.item_id for r in sorted(out, key=lambda r: r.rank) if r.user_id == u] for u in (1, 2, 3, 4)}
    assert set(got[1]) == {12, 13} and set(got[2]) == {11,
                                                       13} and len(got[3]) == 2 and 13 not in got[3] and got[4] == []
    assert all(a.predicted_rating >= b.predicted_rating for a in out for b in out if a.user_id == b.user_id and a.rank < b.rank)
    ratings_table = spark.read.parquet(f"{sf01_dir}/ratings.parquet")
    full = recommend.film_recommendations(ratings_table)
    assert full.join(ratings_table, ["user_id", "item_id"], "left_semi").count() == 0
    assert full.groupBy("user_id").count().where("count <> 10").count() == 0


def test_lines_are_numbered_whatever_the_splits(spark, scratch):
    body = b"".join(b"line %d \xff\r\n" % i if i % 7 else b"\n" for i in range(5000))
    with open(f"{scratch}/lines.txt", "wb") as f:
        f.write(body)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
        rows = text.scan_numbered_lines(spark, f"{scratch}/lines.txt").orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.line_no for r in rows] == list(range(1, 5001))
    assert b"".join(bytes(r.raw) + b"\n" for r in rows) == body


def test_reports_start_from_text_files(spark, scratch):
    files = {
        "sales": "1|7|70|04/02/2013 10:00:00|$10.50|1\n2|8|71|12/31/2013 23:59:59|$4.00|2\n3|7|70|01/01/2014 00:00:00|$99.00|1\n4|9|70|05/05/2013 01:00:00||1\n",
        "refunds": "1|2|8|71|04/03/2014 10:00:00|$4.00|2\n2|5|8|71||$1.25|1\n",
             "customers": "7|Ann|Lee|555\n8|Bo||\n9|Cy|Day|\n",
        "products": "70|Cup $5|kitchen||$3.00\n", "ratings": "1\t50\t5\t900\n2\t50\t3\t901\n1\t51\t4\t902\n",
             "films": "50|First (1990)|x\n51|Other (1991)|x\n50|Last (1990)|x\n",
        "names": "5306 \"HERO\"\n14 \"OLD\"\n14 \"NEW\"\n", "graph": "5306 14 14 7\n14 5306\n7 14 \n"}
    for name, body in files.items():
        with open(f"{scratch}/{name}.txt", "w") as f:
            f.write(body)
    lines = lambda name: text.read_lines(spark, f"{scratch}/{name}.txt")
    sold, refunded = text.ingest_pipe_purchases(lines("sales")), text.ingest_pipe_refunds(lines("refunds"))
    people = text.ingest_pipe_customers(lines("customers"))
    assert sales.net_sales_total(sold, refunded, 2013).first()[0] == Decimal("10.50")
    assert sales.nth_top_customer(sold, refunded, people, year=2013, n=1).first().first_name == "Ann"
    assert text.ingest_pipe_products(lines("products")).first() == (70, "Cup $5", "kitchen", None, Decimal("3.00"))
    assert sorted(map(tuple, sales_reports.daily_refunds(lines("refunds")).collect()), key=str) == [
        ("04/03/2014", 1, Decimal("4.00")), (None, 1, Decimal("1.25"))]
    titles = text.scan_numbered_lines(spark, f"{scratch}/films.txt")
    top = ratings.most_rated_item(text.ingest_tab_ratings(lines("ratings")), text.ingest_titles(titles)).first()
    assert (top.item_id, top.title, top.n) == (50, "Last (1990)", 2)
    adjacency, _ = graph.ingest_adjacency(lines("graph"))
    ranked = graph.degree_ranking(adjacency, text.read_ordered_lines(spark, f"{scratch}/names.txt"), top=2,
                                  bottom=1).collect()
    assert sorted((r.side, r.rank, r.name, r.degree) for r in ranked) == [("bottom", 1, None, 1), ("top", 1, "HERO", 3),
        ("top", 2, None, 1)]
    assert graph.vertex_names(text.read_ordered_lines(spark,
                                                      f"{scratch}/names.txt")).where("id = 14").first().name == "OLD"


def test_times_as_text_and_integer_division(spark):
    df = spark.createDataFrame([("04/02/2013 10:00:00", -7, 2), ("bad", 7, -2), (None, 7, 0)],
                               "t string, a bigint, b bigint")
    out = df.select(day_of("t", SALE_TIME_FORMAT), in_year("t", 2013, SALE_TIME_FORMAT),
                    int_divide(F.col("a"), F.col("b"))).collect()
    assert [tuple(r) for r in out] == [(datetime.date(2013, 4, 2), True, -3), (None, None, -3), (None, None, None)]


@pytest.mark.parametrize("broadcast", ["-1", "10m"])
def test_joins_on_fixed_rows(spark, scratch, broadcast):
    from lodestar.plans import building_blocks as bb
    spark.createDataFrame([(50, 1), (50, 2), (51, 1)],
                          "item_id bigint, user_id bigint").write.parquet(f"{scratch}/ratings.parquet")
    spark.createDataFrame([(1, bytearray(b"50|A|x")), (2, bytearray(b"51")), (3, bytearray(b"junk")),
                           (4, bytearray(b""))],
                          "line_no bigint, raw binary").write.parquet(f"{scratch}/title_lines.parquet")
    spark.createDataFrame([(1,), (2,), (3,)], "transaction_id bigint").write.parquet(f"{scratch}/purchases.parquet")
    spark.createDataFrame([(2,), (2,), (None,)],
                          "original_transaction_id bigint").write.parquet(f"{scratch}/refunds.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
        assert sorted(map(tuple, bb.rated_items_with_titles(spark, scratch).collect())) == [(50, 2, "A"), (51, 1, None)]
        assert [(r.line_no, r.fields) for r in bb.title_lines_with_fields(spark, scratch).collect()] == [(1,
            ["50", "A", "x"])]
        assert sorted(r[0] for r in bb.unrefunded_sales_broadcast(spark, scratch).collect()) == [1, 3]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
