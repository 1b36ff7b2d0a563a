"""Sales reports and data-quality jobs against DuckDB statements, plus laws and small cases."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from lodestar.plans import data_quality, sales, sales_reports
from tests.oracle import assert_same_rows

CASES = [
    (sales_reports, "run_enrich_purchases", "ENRICH_PURCHASES_SQL"),
    (sales_reports, "run_sales_refund_summary", "SALES_REFUND_SUMMARY_SQL"),
    (sales_reports, "run_customer_net_spend_ranking", "CUSTOMER_NET_SPEND_RANKING_SQL"),
    (sales_reports, "run_refund_rate_by_product", "REFUND_RATE_BY_PRODUCT_SQL"),
    (sales_reports, "run_daily_sales", "DAILY_SALES_SQL"),
    (sales_reports, "run_monthly_sales_by_product_type", "MONTHLY_SALES_BY_PRODUCT_TYPE_SQL"),
    (sales_reports, "run_customer_purchase_span", "CUSTOMER_PURCHASE_SPAN_SQL"),
    (sales_reports, "run_repeat_buyers", "REPEAT_BUYERS_SQL"),
    (sales_reports, "run_refund_lag_stats", "REFUND_LAG_STATS_SQL"),
    (data_quality, "run_duplicate_purchases", "DUPLICATE_PURCHASES_SQL"),
    (data_quality, "run_orphan_refunds", "ORPHAN_REFUNDS_SQL"),
    (data_quality, "run_purchase_reference_gaps", "PURCHASE_REFERENCE_GAPS_SQL"),
    (data_quality, "run_refund_amount_checks", "REFUND_AMOUNT_CHECKS_SQL"),
]


@pytest.mark.parametrize("module,job,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, sf01_dir, module, job, sql):
    assert_same_rows(getattr(module, job)(spark, sf01_dir), sf01_dir, getattr(module, sql))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validate_purchases(spark, data_root, scratch, folder):
    data_dir = os.path.join(data_root, folder)
    out = os.path.join(scratch, "validated")
    df = data_quality.run_validate_purchases(spark, data_dir, out)
    assert_same_rows(df, data_dir, data_quality.VALIDATE_PURCHASES_SQL)
    accepted = spark.read.parquet(os.path.join(out, "status=accepted"))
    assert accepted.count() == accepted.select("transaction_id").distinct().count()


def test_validate_spreads_large_copy_sets(spark):
    row = (1, 2, 3, dt.datetime(2013, 1, 1), Decimal("1.00"), 1)
    df = spark.createDataFrame([row] * 25 + [(2, None, 3, dt.datetime(2013, 1, 1), None, 1)],
                               "transaction_id bigint, customer_id bigint, product_id bigint, ts timestamp_ntz, "
                               "total_amount decimal(18,2), total_quantity bigint")
    got = data_quality.validate_purchases(df, chunk_rows=4)
    counts = {r[0]: r[1] for r in got.groupBy("status").count().collect()}
    assert counts == {"accepted": 1, "duplicate": 24, "rejected": 1}
    assert got.where("status = 'rejected'").first().reason == "customer_id"


def test_refund_summary_law(spark, sf01_dir):
    summary = sales_reports.run_sales_refund_summary(spark, sf01_dir)
    for r in summary.collect():
        assert r.gross_amount == r.refunded_amount + r.net_amount
    y2013 = summary.where("year = 2013").first().net_amount
    assert y2013 == sales.run_net_sales_total(spark, sf01_dir, 2013).first()[0]
