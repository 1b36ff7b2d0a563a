"""Reports over both shops, months and customers, against SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lodestar.plans import approximate, customers, recommend, sales_reports, shops
from tests.oracle import assert_same_rows, duck

JOBS = [(shops.run_sales_ledger, shops.SALES_LEDGER_SQL), (shops.run_customer_overview, shops.CUSTOMER_OVERVIEW_SQL),
        (customers.run_active_customers, customers.ACTIVE_CUSTOMERS_SQL), (sales_reports.run_sales_cube, sales_reports.SALES_CUBE_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("rows", [1000, 10_000])
def test_sales_cube_bounds_the_rows_of_a_task(spark, data_root, monkeypatch, rows):
    monkeypatch.setattr(sales_reports, "CUBE_ROWS", rows)
    data_dir = os.path.join(data_root, "odd")
    out = sales_reports.run_sales_cube(spark, data_dir)
    tasks = duck(data_dir).execute("SELECT count(*) FROM purchases").fetchone()[0] // rows + 1
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(customer_id" in plan and plan.count(f", {tasks}), REPARTITION_BY_NUM") == 2
    assert_same_rows(out, data_dir, sales_reports.SALES_CUBE_SQL)


def test_ledger_keeps_every_row_once(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    first = shops.run_sales_ledger(spark, data_dir, scratch).collect()
    again = shops.run_sales_ledger(spark, data_dir, scratch).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    accepted, refused = (spark.read.parquet(f"{scratch}/{t}") for t in ("accepted", "quarantine"))
    con = duck(data_dir)
    count = lambda sql: con.execute(sql).fetchone()[0]
    assert accepted.count() + refused.where("kind = 'sale'").count() == count(
        "SELECT (SELECT count(DISTINCT transaction_id) FROM purchases) + (SELECT count(DISTINCT transaction_id) FROM outlet_sales)")
    known = "SELECT transaction_id FROM purchases WHERE ts IS NOT NULL AND total_amount IS NOT NULL"
    wanted = {"no amount": count("SELECT count(*) FROM refunds WHERE refund_amount IS NULL"), "no accepted sale": count(
        f"SELECT count(*) FROM refunds WHERE refund_amount IS NOT NULL AND original_transaction_id NOT IN ({known})")}
    assert {r.reason: r["count"] for r in refused.where("kind = 'refund'").groupBy("reason").count().collect()} == wanted


@pytest.mark.parametrize("lg_entries", [14, 10])
def test_shared_customers_are_close_to_exact(spark, sf01_dir, lg_entries):
    got = {(r.month_a, r.month_b): r.approx_customers for r in
           approximate.customers_shared_by_months(spark.read.parquet(f"{sf01_dir}/purchases.parquet"), lg_entries).collect()}
    months = duck(sf01_dir).execute("SELECT CAST(date_trunc('month', ts) AS DATE), list(DISTINCT customer_id) FROM purchases GROUP BY 1").fetchall()
    held = {m: set(ids) for m, ids in months}
    assert set(got) == {(a, b) for a in held for b in held if a < b}
    assert all(abs(n - len(held[a] & held[b])) <= 0.05 * len(held[a] | held[b]) for (a, b), n in got.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_is_better_than_film_means(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    error = F.avg((F.col("rating") - F.col("predicted_rating")) ** 2)
    out = recommend.run_rating_forecast(spark, data_dir).cache()
    plain, n = duck(data_dir).execute("""
        WITH k AS (SELECT * FROM club_ratings WHERE rated_at < 962409600), f AS (SELECT item_id, avg(rating) AS m FROM k GROUP BY 1)
        SELECT avg((rating - coalesce(m, (SELECT avg(rating) FROM k))) ** 2), count(*) FROM club_ratings LEFT JOIN f USING (item_id)
        WHERE rated_at >= 962409600""").fetchone()
    assert out.agg(error).first()[0] <= 0.7 * plain and out.count() == n
    assert out.where("predicted_rating is null or isnan(predicted_rating)").count() == 0
