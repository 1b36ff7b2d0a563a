"""Sales jobs against DuckDB statements over the same tables, and on small invented rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest

from lodestar.plans import sales
from tests.oracle import assert_same_rows

ORACLE_CASES = [
    ("run_net_sales_total", "NET_SALES_TOTAL_SQL"),
    ("run_net_sales_total_by_key", "NET_SALES_TOTAL_BY_KEY_SQL"),
    ("run_nth_top_customer", "NTH_TOP_CUSTOMER_SQL"),
    ("run_top_customers_by_spend", "TOP_CUSTOMERS_BY_SPEND_SQL"),
    ("run_customer_spend", "CUSTOMER_SPEND_SQL"),
    ("run_sales_by_product", "SALES_BY_PRODUCT_SQL"),
    ("run_catalog_sales_report", "CATALOG_SALES_REPORT_SQL"),
    ("run_same_day_repeat_groups", "SAME_DAY_REPEAT_GROUPS_SQL"),
    ("run_same_day_repeats", "SAME_DAY_REPEATS_SQL"),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES)
def test_matches_sql(spark, sf01_dir, job, sql):
    assert_same_rows(getattr(sales, job)(spark, sf01_dir), sf01_dir, getattr(sales, sql))


def test_unsold_products_writes_csv(spark, sf01_dir, scratch):
    out = os.path.join(scratch, "unsold")
    os.makedirs(out)
    open(os.path.join(out, "stale.csv"), "w").write("old output\n")
    df = sales.run_unsold_products(spark, sf01_dir, out_dir=out)
    assert_same_rows(df, sf01_dir, sales.UNSOLD_PRODUCTS_SQL)
    files = glob.glob(os.path.join(out, "*.csv"))
    assert not os.path.exists(os.path.join(out, "stale.csv"))
    assert all(open(f).readline().strip() == "product_id,name" for f in files)
    back = spark.read.option("header", True).csv(out)
    assert back.count() == df.count()


def _ts(s):
    return dt.datetime.strptime(s, "%m/%d/%Y %H:%M:%S")


@pytest.fixture(scope="module")
def shop(spark):
    # Invented sale lines: sale 4 is from another year, sale 7 has an unknown
    # customer and product, and sale 3 is refunded twice.
    sales_rows = [
        (1, 10, 100, _ts("03/01/2013 09:00:00"), Decimal("100"), 1),
        (2, 10, 100, _ts("03/01/2013 17:30:00"), Decimal("200"), 2),
        (3, 20, 101, _ts("04/02/2013 10:00:00"), Decimal("500"), 1),
        (4, 20, 100, _ts("05/02/2012 10:00:00"), Decimal("100"), 1),
        (5, 30, 101, _ts("06/03/2013 11:00:00"), Decimal("250"), 1),
        (6, 20, 101, _ts("07/03/2013 12:00:00"), Decimal("50"), 1),
        (7, 99, 999, _ts("08/03/2013 13:00:00"), Decimal("900"), 3),
    ]
    p = spark.createDataFrame(sales_rows, "transaction_id bigint, customer_id bigint, product_id bigint, "
                                          "ts timestamp_ntz, total_amount decimal(18,2), total_quantity bigint")
    r = spark.createDataFrame([(1, 3), (2, 3)], "refund_id bigint, original_transaction_id bigint")
    prod = spark.createDataFrame([(100, "Kettle", "kitchen", Decimal("100")), (101, "Lamp", "home", Decimal("250")),
                                  (102, "Rake", "garden", Decimal("40"))],
                                 "product_id bigint, name string, product_type string, price decimal(18,2)")
    cust = spark.createDataFrame([(10, "Ada", "Lane"), (20, "Bo", "Reed"), (30, "Cy", "Moss")],
                                 "customer_id bigint, first_name string, last_name string")
    return p, r, prod, cust


def test_net_totals_small(shop):
    p, r, _, _ = shop
    assert sales.net_sales_total(p, r, 2013).first()[0] == Decimal("1500.00")
    assert sales.net_sales_total(p, r, 2020).first()[0] is None
    assert sales.net_sales_total_by_key(p, r, 2013).first()[0] == Decimal("1500.00")
    assert sales.net_sales_total_by_key(p, r, 2013, "refund_id").first()[0] == Decimal("1700.00")
    assert sales.net_sales_total_by_key(p, r, 2020).first()[0] == Decimal("0.00")


def test_nth_top_customer_small(shop):
    p, r, _, cust = shop
    assert tuple(sales.nth_top_customer(p, r, cust, 2013, 2).first()) == (30, "Cy", "Moss", Decimal("250.00"))
    assert tuple(sales.nth_top_customer(p, r, cust, 2012, 2).first()) == (20, "Bo", "Reed", Decimal("100.00"))
    assert sales.nth_top_customer(p, r, cust, 2020, 2).count() == 0


def test_product_reports_small(shop):
    p, _, prod, _ = shop
    got = [(x.product_id, x.total_amount, x.total_quantity) for x in sales.sales_by_product(p, prod).collect()]
    assert got == [(100, Decimal("400.00"), 4), (101, Decimal("800.00"), 3)]
    order = [x.product_id for x in sales.catalog_sales_report(p, prod).collect()]
    assert order == [102, 101, 100]
    assert [tuple(x) for x in sales.unsold_products(prod, p).collect()] == [(102, "Rake")]
    assert sales.same_day_repeats(p).first()[0] == 1


def test_customer_spend_small(spark):
    orders = spark.createDataFrame([(1, "501", Decimal("10.10")), (2, "502", Decimal("5.25")),
                                    (1, "503", Decimal("0.20"))],
                                   "customer_id bigint, item_id string, amount decimal(18,2)")
    assert [tuple(x) for x in sales.customer_spend(orders).collect()] == [(2, Decimal("5.25")), (1, Decimal("10.30"))]


def test_year_filter_reaches_scan(spark, sf01_dir):
    plan = sales.run_net_sales_total(spark, sf01_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in plan


def test_unsold_products_in_a_period(shop):
    p, _, prod, _ = shop
    in_2013 = {r.product_id for r in sales.unsold_products(prod, p, "2013-01-01 00:00:00",
                                                           "2014-01-01 00:00:00").collect()}
    assert in_2013 == {102}
    in_2012 = {r.product_id for r in sales.unsold_products(prod, p, "2012-01-01 00:00:00",
                                                           "2013-01-01 00:00:00").collect()}
    assert in_2012 == {101, 102}
    # The end is exclusive: a sale at exactly the end time does not count.
    edge = {r.product_id for r in sales.unsold_products(prod, p, "2012-05-02 10:00:00",
                                                        "2013-03-01 09:00:00").collect()}
    assert edge == {101, 102}
