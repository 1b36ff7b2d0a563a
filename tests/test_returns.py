"""Unreturned sales while rows arrive, against the batch answer over what has arrived. All sales are made up for the test."""

from __future__ import annotations

import datetime
import os
import random
from decimal import Decimal

import pytest

from lodestar.streaming import returns
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_final_list_matches_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(returns.run_streaming_unreturned_sales(spark, data_dir), data_dir, returns.UNRETURNED_SALES_SQL)


def test_list_grows_and_shrinks_as_rows_arrive(spark, scratch):
    rng = random.Random(3)
    day = lambda n: datetime.datetime(2015, 1, 1) + datetime.timedelta(days=n)
    sales, refunds, lists = {}, [], []
    for step in range(5):
        new = [(step * 100 + i, 1, 2, day(step * 20 + rng.randrange(-30, 20)), Decimal("1.00"), 1) for i in range(40)]
        new += rng.sample(sorted(sales.values()), min(5, len(sales)))  # delivered again
        sales |= {s[0]: s for s in new}
        # Refunds of earlier, present and later sales, some of them very late.
        back = [(rng.randrange(500), day(step * 20 + rng.randrange(-80, 20)) if rng.random() < 0.9 else None) for _ in range(25)]
        refunds += back
        spark.createDataFrame(new, returns.SALE).coalesce(1).write.mode("append").parquet(f"{scratch}/purchases.parquet")
        spark.createDataFrame(back, "original_transaction_id bigint, ts timestamp_ntz").coalesce(1).write.mode("append").parquet(
            f"{scratch}/refunds.parquet")
        # Each run takes up where the last one stopped.
        got = {r.transaction_id for r in returns.run_streaming_unreturned_sales(spark, scratch, f"{scratch}/work").collect()}
        month = datetime.timedelta(days=30)
        now = max([s[3] for s in sales.values()] + [t for _, t in refunds if t])
        assert got == {i for i, s in sales.items() if s[3] + month < now
                       and not any(r == i and t and t <= s[3] + month for r, t in refunds)}
        lists.append(got)
    assert any(a - b for a, b in zip(lists, lists[1:])) and len(lists[-1]) > len(lists[1]) > 0
