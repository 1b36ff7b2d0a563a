"""Joins and groupings along time: whole tables against SQL, and made-up rows of one hot key."""

from __future__ import annotations

import datetime
import os
import random

import pytest

from lodestar.operators import timelines
from lodestar.plans import shops, weather, web
from tests.oracle import assert_same_rows

JOBS = [(shops.run_previous_purchase_of_outlet_sale, shops.PREVIOUS_PURCHASE_OF_OUTLET_SALE_SQL),
        (web.run_user_sessions, web.USER_SESSIONS_SQL),
        (weather.run_overlapping_heat_waves, weather.OVERLAPPING_HEAT_WAVES_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def at(minute: float) -> datetime.datetime:
    return datetime.datetime(2015, 10, 1) + datetime.timedelta(minutes=minute)


def test_latest_earlier_row_across_stretches(spark):
    rng = random.Random(1)
    history = [(1, at(rng.randrange(3000)), i) for i in range(2000)] + [(2, at(5), 7), (2, at(5), 9), (None, at(1), 1), (2, None, 3)]
    asked = [(1, at(m)) for m in range(0, 6000, 3)] + [(1, at(5999))] * 500 + [(2, at(5)), (2, at(6)), (3, at(6)), (2, None), (None, at(2))]
    found = timelines.last_before(spark.createDataFrame(asked, "k bigint, ts timestamp_ntz"),
                                  spark.createDataFrame(history, "k bigint, ts timestamp_ntz, id bigint"), "k", "ts", "id")
    got = {(r.k, r.ts): (r.previous_time, r.previous_value) for r in found.collect()}
    wanted = {}
    for k, ts in asked:
        earlier = [(t, i) for key, t, i in history if ts and t and k is not None and key == k and t < ts]
        if earlier:
            wanted[k, ts] = max(earlier)
    assert got == wanted


def test_pause_of_exactly_the_limit_ends_a_session(spark):
    minutes = [0, 29.9, 59.89, 89.89, 200, 200, 229, 230.5, 10_000]
    rows = spark.createDataFrame([(1, at(m)) for m in minutes] + [(None, at(0)), (2, None)], "k bigint, ts timestamp_ntz")
    got = timelines.split_at_pauses(rows, "k", "ts", 30).orderBy("session_start").collect()
    assert [(r.session_start, r.session_end, r.n_rows) for r in got] == [
        (at(0), at(59.89), 3), (at(89.89), at(89.89), 1), (at(200), at(230.5), 4), (at(10_000), at(10_000), 1)]


def test_spans_in_many_bins_meet_once(spark):
    rng = random.Random(2)
    day = lambda n: datetime.date(1969, 12, 1) + datetime.timedelta(days=n)
    spans = [(rng.choice("abc"), first, first + rng.randrange(40)) for first in (rng.randrange(300) for _ in range(80))]
    df = spark.createDataFrame([(o, day(a), day(b)) for o, a, b in spans], "owner string, first date, last date")
    got = sorted((r.a.owner, r.a.first, r.a.last, r.b.owner, r.b.first, r.b.last, r.shared_from, r.shared_to)
                 for r in timelines.overlapping_pairs(df, "owner", "first", "last", 7).collect())
    assert got == sorted((a[0], day(a[1]), day(a[2]), b[0], day(b[1]), day(b[2]), day(max(a[1], b[1])), day(min(a[2], b[2])))
                         for a in spans for b in spans if a[0] < b[0] and a[1] <= b[2] and b[1] <= a[2])
