"""Ratings, people, weather and staff jobs: DuckDB statements, brute-force checks, small cases."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from lodestar.plans import people, ratings, staff, weather
from lodestar.plans.recommend import similar_films
from lodestar.sources.text import ingest_titles
from tests.oracle import assert_same_rows

CASES = [
    (ratings, "run_rating_histogram", "RATING_HISTOGRAM_SQL"),
    (ratings, "run_user_rating_activity", "USER_RATING_ACTIVITY_SQL"),
    (people, "run_avg_friends", "AVG_FRIENDS_SQL"),
    (people, "run_avg_friends_by_age", "AVG_FRIENDS_BY_AGE_SQL"),
    (people, "run_people_in_age_range", "PEOPLE_IN_AGE_RANGE_SQL"),
    (people, "run_people_profile", "PEOPLE_PROFILE_SQL"),
    (weather, "run_max_temperature", "MAX_TEMPERATURE_SQL"),
    (weather, "run_max_temperature_report", "MAX_TEMPERATURE_REPORT_SQL"),
    (weather, "run_station_element_summary", "STATION_ELEMENT_SUMMARY_SQL"),
    (weather, "run_station_daily_range", "STATION_DAILY_RANGE_SQL"),
    (staff, "run_department_salary_summary", "DEPARTMENT_SALARY_SUMMARY_SQL"),
    (staff, "run_multi_department_employees", "MULTI_DEPARTMENT_EMPLOYEES_SQL"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, data_root, folder, module, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(getattr(module, job)(spark, data_dir), data_dir, getattr(module, sql))


def python_titles(data_dir):
    """Film titles decoded in plain Python, as an independent brute-force check."""
    rows = duckdb.sql(f"select line_no, raw from '{data_dir}/title_lines.parquet'").fetchall()
    best = {}
    for line_no, raw in rows:
        fields = bytes(raw).decode("utf-8", errors="replace").split("|")
        while fields and fields[-1] == "":
            fields.pop()
        if len(fields) < 2 or not re.fullmatch(r"[+-]?[0-9]+", fields[0]):
            continue
        item = int(fields[0])
        if item not in best or line_no > best[item][0]:
            best[item] = (line_no, fields[1])
    return {k: v[1] for k, v in best.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_titles_and_item_jobs(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = python_titles(data_dir)
    got = {r.item_id: r.title for r in ingest_titles(spark.read.parquet(f"{data_dir}/title_lines.parquet")).collect()}
    assert got == want
    counts = Counter(r[0] for r in duckdb.sql(f"select item_id from '{data_dir}/ratings.parquet'").fetchall())
    per_item = {r.item_id: (r.title, r.n) for r in ratings.run_ratings_per_item(spark, data_dir).collect()}
    assert per_item == {i: (want.get(i), n) for i, n in counts.items()}
    top = max(counts.items(), key=lambda kv: (kv[1], kv[0]))
    assert tuple(ratings.run_most_rated_item(spark, data_dir).first()) == (top[0], want.get(top[0]), top[1])
    stats = {r.item_id: r for r in ratings.run_item_rating_stats(spark, data_dir).collect()}
    some = duckdb.sql(f"select item_id, count(*), avg(rating), count(distinct user_id), max(rated_at) "
                      f"from '{data_dir}/ratings.parquet' group by 1").fetchall()
    for item, n, mean, users, last in some:
        r = stats[item]
        assert (r.n, r.n_users, r.last_rated_at, r.title) == (n, users, last, want.get(item))
        assert abs(r.mean_rating - mean) < 1e-9


def test_titles_repair_invalid_bytes(spark):
    # Made-up film-list lines: an invalid byte, a later corrected line, junk,
    # a one-field line and a carriage return in the last field.
    rows = [(1, bytearray(b"7|Seventh|x")), (2, bytearray(b"9|Old title|x")), (3, bytearray(b"9|Ninth|x")),
            (4, bytearray(b"junk")), (5, bytearray(b"65|")), (6, bytearray(b"5|A\xe9B|")),
            (7, bytearray(b"8|Eighth\r"))]
    df = spark.createDataFrame(rows, "line_no bigint, raw binary")
    got = {r.item_id: r.title for r in ingest_titles(df).collect()}
    assert got == {7: "Seventh", 9: "Ninth", 5: "A�B", 8: "Eighth\r"}


def test_people_small(spark):
    df = spark.createDataFrame([(0, "Ann", 15, 10), (1, "Ann", 19, 15), (2, "Ben", 14, 7), (3, "Ben", 20, 8),
                                (4, "Cal", 21, 0), (5, "Cal", 19, 3), (6, None, None, None), (7, "7", 30, -7),
                                (8, "7", 31, 0)],
                               "id bigint, name string, age bigint, num_friends bigint")
    assert [tuple(r) for r in people.avg_friends(df).collect()] == [(None, None), ("7", -3), ("Ann", 12),
                                                                    ("Ben", 7), ("Cal", 1)]
    assert sorted(r.id for r in people.people_in_age_range(df, 15, 19).collect()) == [0, 1, 5]
    assert df.sparkSession.sql("SELECT count(*) FROM people").first()[0] == 9
    prof = people.people_profile(df)
    assert prof.where("result = 'age_counts'").agg(F.sum("n")).first()[0] == 9
    assert {r.id: r.value for r in prof.where("result = 'name_plus_ten'").collect()}[7] == 17.0


def test_max_temperature_small(spark):
    df = spark.createDataFrame([("ST1", "18000101", "TMAX", -75), ("ST1", "18000102", "TMAX", 323),
                                ("ST1", "18000102", "PRCP", 999), ("ST2", "18000101", "TMAX", -200),
                                ("ST3", "18000101", "TMIN", 10), ("ST3", "18000101", "TMAX ", 10),
                                ("ST4", "18000101", "TMAX", None)],
                               "station_id string, obs_date string, element string, value bigint")
    assert [tuple(r) for r in weather.max_temperature(df).collect()] == [("ST1", Decimal("90.14")),
                                                                         ("ST2", Decimal("-4.00"))]
    assert weather.max_temperature_report(df).first().line == "ST1 max temperature: 90.14 F"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nest_employees(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = duckdb.sql(f"select * from '{data_dir}/employees.parquet'").fetchall()
    want = defaultdict(list)
    for dept_id, dept_name, first, last, email, salary in rows:
        want[(dept_id, dept_name)].append((first, last, email, salary))

    def key(p):
        return tuple((x is not None, x if x is not None else 0 if i == 3 else "") for i, x in enumerate(p))

    want = {k: sorted(v, key=key) for k, v in want.items()}
    got = {(r.department.id, r.department.name): [tuple(e) for e in r.employees]
           for r in staff.run_nest_employees(spark, data_dir).collect()}
    assert got == want


def test_similar_films_of_few_and_many_groups(spark):
    rows = [(u, i * 2**33, 1 + (u * i) % 5) for u in range(12) for i in range(1, 9) if (u + i) % 3] + [(1, 2**33, 5), (1, 2**33, 2)]
    ratings = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating bigint")
    given = {}
    for u, i, r in rows:
        given.setdefault((u, i), []).append(r)
    score = {k: sum(v) / len(v) for k, v in given.items()}
    want = {}
    for a in sorted({i for _, i in score}):
        for b in sorted({i for _, i in score if i > a}):
            both = [(score[u, a], score[u, b]) for u in range(12) if (u, a) in score and (u, b) in score]
            if len(both) >= 5:
                want[a, b] = (len(both), sum(x * y for x, y in both) / (sum(x * x for x, _ in both) * sum(y * y for _, y in both)) ** 0.5)
    assert want
    for groups in (1, 3):
        got = [tuple(r) for r in similar_films(ratings, min_users=5, groups=groups).collect()]
        assert sorted(r[:3] for r in got) == sorted((*k, n) for k, (n, _) in want.items())
        assert all(abs(s - want[a, b][1]) < 1e-9 for a, b, _, s in got)


@pytest.mark.parametrize("groups", [None, 1, 2, 4, 5, 16])
def test_similar_films_with_missing_values(spark, groups):
    rows = [(u, i, u + i) for u in (1, 2) for i in (1, 2)] + [(3, 1, 5), (3, 2, None)]  # a missing rating adds nothing, its user counts
    rows += [(None, i, 4) for i in (1, 2)] * 3 + [(u, None, 4) for u in (1, 2, 3)]
    ratings = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating bigint")
    (row,) = similar_films(ratings, min_users=3, groups=groups).collect()
    assert tuple(row)[:3] == (1, 2, 3)
    assert row.similarity == pytest.approx((2 * 3 + 3 * 4) / ((4 + 9 + 25) * (9 + 16)) ** 0.5)
    assert similar_films(ratings.limit(0), groups=groups).count() == 0
