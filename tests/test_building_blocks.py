"""Each building-block job against its DuckDB statement, on sf0.01 and on the odd tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from lodestar.plans import building_blocks as bb
from tests.oracle import assert_same_rows

PAIRS = sorted(name.lower() for name in dir(bb) if name.endswith("_SQL") and callable(getattr(bb, name[:-4].lower(),
    None)))
PAIRS = [p[:-4] for p in PAIRS]


def test_every_statement_has_a_job():
    assert len(PAIRS) >= 40


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", PAIRS)
def test_job_matches_sql(spark, data_root, folder, job):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(getattr(bb, job)(spark, data_dir), data_dir, getattr(bb, job.upper() + "_SQL"))


def test_broadcast_variants_match(spark, sf01_dir):
    a = bb.unrefunded_sales(spark, sf01_dir)
    b = bb.unrefunded_sales_broadcast(spark, sf01_dir)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    plan = b._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_rated_films_get_their_titles(spark, sf01_dir):
    """Against counts and titles that plain Python finds."""
    titles = {}
    for r in spark.read.parquet(f"{sf01_dir}/title_lines.parquet").orderBy("line_no").collect():
        fields = "".join(c if ord(c) < 0xDC80 else "\ufffd" for c in bytes(r.raw).decode("utf-8", "surrogateescape")).rstrip("|").split("|")
        if len(fields) > 1 and fields[0].isdigit():
            titles[int(fields[0])] = fields[1]
    counts = Counter(r.item_id for r in spark.read.parquet(f"{sf01_dir}/ratings.parquet").select("item_id").collect())
    got = {r.item_id: (r["count"], r.title) for r in bb.rated_items_with_titles(spark, sf01_dir).collect()}
    assert got == {i: (n, titles.get(i)) for i, n in counts.items()}


def test_short_lines_are_dropped(spark, sf01_dir):
    lines = spark.read.parquet(f"{sf01_dir}/title_lines.parquet").collect()
    wanted = {r.line_no for r in lines if b"|" in bytes(r.raw).rstrip(b"|")}
    assert 0 < len(wanted) < len(lines)
    assert {r.line_no for r in bb.title_lines_with_fields(spark, sf01_dir).collect()} == wanted
