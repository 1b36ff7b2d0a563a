"""Streaming jobs: final results equal the batch answers, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from lodestar.plans import ratings, sales, sales_reports, text, weather
from lodestar.streaming import jobs
from tests.oracle import assert_same_rows, rows_of_spark


def _row_key(r):
    return tuple((x is None, str(x)) for x in r)


def same(a, b):
    key = _row_key
    assert sorted(rows_of_spark(a), key=key) == sorted(rows_of_spark(b), key=key)


def test_running_aggregates_equal_batch(spark, sf01_dir, scratch):
    def w(name):
        return os.path.join(scratch, name)

    same(jobs.run_streaming_daily_sales(spark, sf01_dir, w("daily")),
         sales_reports.run_daily_sales(spark, sf01_dir).drop("n_customers"))
    same(jobs.run_streaming_customer_spend(spark, sf01_dir, w("spend")),
         spark.read.parquet(f"{sf01_dir}/customer_orders.parquet").groupBy("customer_id")
         .agg({"amount": "sum", "*": "count"}).selectExpr("customer_id", "cast(`sum(amount)` as decimal(28,2))",
                                                          "`count(1)`"))
    same(jobs.run_streaming_word_count(spark, sf01_dir, w("words")), text.run_word_count(spark, sf01_dir))
    same(jobs.run_streaming_max_temperature(spark, sf01_dir, w("tmax")), weather.run_max_temperature(spark, sf01_dir))
    same(jobs.run_streaming_rating_histogram(spark, sf01_dir, w("hist")), ratings.run_rating_histogram(spark, sf01_dir))
    same(jobs.run_streaming_same_day_repeats(spark, sf01_dir, w("repeat")),
         sales.run_same_day_repeat_groups(spark, sf01_dir).drop("total_quantity"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dedup_and_unrefunded(spark, data_root, scratch, folder):
    data_dir = os.path.join(data_root, folder)
    dedup = jobs.run_streaming_dedup_purchases(spark, data_dir, os.path.join(scratch, "dedup"))
    base = spark.read.parquet(f"{data_dir}/purchases.parquet")
    assert dedup.count() == base.select("transaction_id").distinct().count()
    assert dedup.exceptAll(base).count() == 0
    assert_same_rows(jobs.run_streaming_unrefunded_daily_sales(spark, data_dir, os.path.join(scratch, "net")),
                     data_dir, jobs.UNREFUNDED_DAILY_SALES_SQL)


def _split(src: str, dst: str, parts: int) -> list[str]:
    """Writes the rows of one Parquet file as ``parts`` files, in file order."""
    table = pq.read_table(src)
    step = (table.num_rows + parts - 1) // parts
    os.makedirs(dst, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(dst, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_restart_neither_loses_nor_repeats(spark, sf01_dir, scratch):
    staged = _split(f"{sf01_dir}/purchases.parquet", os.path.join(scratch, "staged"), 3)
    refunds_staged = _split(f"{sf01_dir}/refunds.parquet", os.path.join(scratch, "refunds_staged"), 2)
    src, rsrc = os.path.join(scratch, "src"), os.path.join(scratch, "rsrc")
    os.makedirs(src)
    os.makedirs(rsrc)
    work, net, dedup = (os.path.join(scratch, n) for n in ("work", "net", "dedup"))
    os.link(staged[0], os.path.join(src, "part-0.parquet"))
    # A refund file arrives before the sales it refunds.
    os.link(refunds_staged[1], os.path.join(rsrc, "part-1.parquet"))
    jobs.streaming_daily_sales(spark, src, work)
    net_tables = jobs.streaming_unrefunded_daily_sales(spark, src, rsrc, net)
    jobs.streaming_dedup_purchases(spark, src, dedup)
    for i in (1, 2):
        os.link(staged[i], os.path.join(src, f"part-{i}.parquet"))
        table = jobs.streaming_daily_sales(spark, src, work)
        jobs.streaming_unrefunded_daily_sales(spark, src, rsrc, net)
        jobs.streaming_dedup_purchases(spark, src, dedup)
    os.link(refunds_staged[0], os.path.join(rsrc, "part-0.parquet"))
    net_tables = jobs.streaming_unrefunded_daily_sales(spark, src, rsrc, net)
    # A restart with nothing new changes nothing.
    table = jobs.streaming_daily_sales(spark, src, work)
    jobs.streaming_dedup_purchases(spark, src, dedup)
    same(table.current(spark), sales_reports.run_daily_sales(spark, sf01_dir).drop("n_customers"))
    assert_same_rows(jobs.unrefunded_daily_totals(spark, net_tables), sf01_dir, jobs.UNREFUNDED_DAILY_SALES_SQL)
    out = spark.read.parquet(os.path.join(dedup, "table"))
    base = spark.read.parquet(f"{sf01_dir}/purchases.parquet")
    assert out.count() == base.select("transaction_id").distinct().count()


def test_several_micro_batches_in_one_run(spark, sf01_dir, scratch):
    src = os.path.join(scratch, "src")
    _split(f"{sf01_dir}/purchases.parquet", src, 4)
    work = os.path.join(scratch, "work")
    table = jobs.streaming_daily_sales(spark, src, work, max_files_per_trigger=1)
    batches = [d for d in os.listdir(os.path.join(work, "table")) if d.startswith("batch_id=")]
    assert len(batches) == 4
    same(table.current(spark), sales_reports.run_daily_sales(spark, sf01_dir).drop("n_customers"))
    repeats = jobs.streaming_same_day_repeats(spark, src, os.path.join(scratch, "rep"), max_files_per_trigger=1)
    same(repeats.current(spark), sales.run_same_day_repeat_groups(spark, sf01_dir).drop("total_quantity"))


def test_compaction_bounds_what_is_read_and_survives_a_replay(spark, scratch):
    from lodestar.streaming.tables import ChangelogTable
    schema = spark.createDataFrame([], "k int, n bigint").schema
    table, want = ChangelogTable(f"{scratch}/t", ["k"], schema, compact_every=4), {}

    def write(batch):
        rows = [(batch % 5, batch * 10), (batch, batch)]
        table.write_batch(spark.createDataFrame(dict(rows).items(), schema), batch)
        want.update(dict(rows))

    for batch in range(12):
        write(batch)
    write(11)  # stopped right after compaction: the last batch runs again
    assert dict(table.current(spark).collect()) == want
    write(12)
    restarted = ChangelogTable(f"{scratch}/t", ["k"], schema, compact_every=4)
    assert dict(restarted.current(spark).collect()) == want
    assert restarted.versions(spark).select("batch_id").distinct().count() <= 5


def test_running_query_is_returned(spark, sf01_dir, scratch):
    from lodestar.streaming import jobs
    table = jobs.streaming_rating_histogram(spark, f"{sf01_dir}/ratings.parquet", scratch,
                                            trigger={"processingTime": "1 second"})
    assert table.query.isActive
    table.query.processAllAvailable()
    table.query.stop()
    assert sum(r.n for r in table.current(spark).collect()) == spark.read.parquet(f"{sf01_dir}/ratings.parquet").count()
