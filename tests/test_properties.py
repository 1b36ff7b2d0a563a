"""Laws that hold for any input, checked on small generated tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lodestar.plans import ratings, sales, sales_reports

SALE_SCHEMA = ("transaction_id bigint, customer_id bigint, product_id bigint, ts timestamp_ntz, "
               "total_amount decimal(18,2), total_quantity bigint")

sale_rows = st.lists(
    st.tuples(st.integers(1, 30), st.integers(1, 5), st.integers(1, 6),
              st.datetimes(dt.datetime(2012, 12, 30), dt.datetime(2014, 1, 2)),
              st.one_of(st.none(), st.decimals(Decimal("0.01"), Decimal("999.99"), places=2)),
              st.one_of(st.none(), st.integers(0, 9))),
    min_size=0, max_size=40)
refund_ids = st.lists(st.integers(1, 40), max_size=10)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _tables(spark, rows, refunds):
    p = spark.createDataFrame(rows, SALE_SCHEMA)
    r = spark.createDataFrame([(i + 1000, t) for i, t in enumerate(refunds)],
                              "refund_id bigint, original_transaction_id bigint")
    return p, r


@SETTINGS
@given(rows=sale_rows, refunds=refund_ids)
def test_gross_is_refunded_plus_net(spark, rows, refunds):
    p, r = _tables(spark, rows, refunds)
    summary = {s.year: s for s in sales_reports.sales_refund_summary(p, r).collect()}
    for year, s in summary.items():
        assert s.gross_amount == s.refunded_amount + s.net_amount
        net = sales.net_sales_total_by_key(p, r, year).first().total_amount
        assert net == s.net_amount
    want_rows = {}
    for _, _, _, ts, _, _ in rows:
        want_rows[ts.year] = want_rows.get(ts.year, 0) + 1
    assert {y: s.n_rows for y, s in summary.items()} == want_rows


@SETTINGS
@given(rows=sale_rows)
def test_sold_and_unsold_split_the_catalogue(spark, rows):
    p = spark.createDataFrame(rows, SALE_SCHEMA)
    catalogue = spark.createDataFrame([(i, f"product {i}", "t", Decimal("1.00")) for i in range(1, 9)],
                                      "product_id bigint, name string, product_type string, price decimal(18,2)")
    sold = {x.product_id for x in sales.sales_by_product(p, catalogue).collect()}
    unsold = {x.product_id for x in sales.unsold_products(catalogue, p).collect()}
    assert sold.isdisjoint(unsold) and sold | unsold == set(range(1, 9))


@SETTINGS
@given(values=st.lists(st.integers(1, 5), max_size=60), parts=st.integers(1, 7))
def test_histogram_sums_to_rows_whatever_the_partitioning(spark, values, parts):
    df = spark.createDataFrame([(i, i % 7, v, i) for i, v in enumerate(values)],
                               "user_id bigint, item_id bigint, rating bigint, rated_at bigint")
    one = [tuple(x) for x in ratings.rating_histogram(df).collect()]
    many = [tuple(x) for x in ratings.rating_histogram(df.repartition(parts)).collect()]
    assert one == many
    assert sum(n for _, n in one) == len(values)


@SETTINGS
@given(rows=sale_rows, parts=st.integers(1, 5))
def test_same_day_repeats_do_not_depend_on_partitioning(spark, rows, parts):
    p = spark.createDataFrame(rows, SALE_SCHEMA)
    a = sales.same_day_repeats(p).first().n_groups
    b = sales.same_day_repeats(p.repartition(parts, "transaction_id")).first().n_groups
    assert a == b == sales.same_day_repeat_groups(p).count()
