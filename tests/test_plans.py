"""Physical plans: no Python evaluation, no cartesian products, bounded top-k, pushed filters."""

from __future__ import annotations

import inspect

import pytest

from lodestar.plans import (approximate, building_blocks, closeness, customers, data_quality, graph, people, ratings,
                            recommend, sales, sales_reports, shops, staff, text, weather, web)

MODULES = [approximate, building_blocks, closeness, customers, data_quality, graph, people, ratings, recommend, sales,
           sales_reports, shops, staff, text, weather, web]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]
# Jobs that write files as part of their work are left out of the plan sweep.
WRITERS = {"run_unsold_products", "run_validate_purchases", "run_sales_ledger", "export_catalogue_csv"}


def _jobs():
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name in WRITERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                yield f"{module.__name__.rsplit('.', 1)[1]}.{name}", fn


JOBS = dict(_jobs())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_or_cartesian(spark, small_dir, name):
    plan = _plan(JOBS[name](spark, small_dir))
    assert not [bad for bad in FORBIDDEN if bad in plan]


@pytest.mark.parametrize("job", [text.run_top_words, sales.run_nth_top_customer, ratings.run_most_rated_item,
                                 building_blocks.first_products])
def test_top_k_keeps_k_rows_per_task(spark, small_dir, job):
    assert "TakeOrderedAndProject" in _plan(job(spark, small_dir))


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(sales.run_net_sales_total(spark, small_dir))
    assert "ReadSchema: struct<transaction_id:bigint,ts:timestamp_ntz,total_amount:decimal(18,2)>" in plan
    assert "ReadSchema: struct<original_transaction_id:bigint>" in plan


def test_unsold_products_sends_each_product_once_per_task(spark, small_dir):
    plan = _plan(sales.unsold_products(spark.read.parquet(f"{small_dir}/products.parquet"),
                                       spark.read.parquet(f"{small_dir}/purchases.parquet")))
    assert plan.index("Exchange hashpartitioning(product_id") < plan.rindex("HashAggregate(keys=[product_id")
    assert plan.count("FileScan") == 2


def test_enriched_sales_are_read_once(spark, small_dir):
    assert _plan(sales_reports.run_enrich_purchases(spark, small_dir)).count("transaction_id:bigint,customer_id") == 1


def test_film_pairs_are_summed_where_they_form(spark, small_dir):
    plan = _plan(recommend.run_similar_films(spark, small_dir))
    assert plan.index("Generate explode") < plan.index("Exchange")  # no pair is sent to another task


def test_film_scores_are_sent_to_as_many_tasks_as_there_are_partitions(spark, small_dir):
    plan = _plan(recommend.run_similar_films(spark, small_dir))
    assert plan.count("Join") == 1  # with the known films; what a user rated is not joined with itself
    assert [recommend.film_groups(n, 10**6) for n in (1, 8, 12, 100, 200, 5000)] == [2, 2, 3, 7, 11, 11]
    assert recommend.film_groups(5000, 10**9) == 67
