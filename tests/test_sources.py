"""Text readers and file sinks on small invented files, malformed lines included."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from lodestar.sources import sinks, text


def _write(path: str, lines: list[str], ending: str = "\n") -> str:
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(ending.join(lines) + ending)
    return path


def test_read_lines_keeps_blanks_tabs_and_carriage_returns(spark, scratch):
    path = _write(os.path.join(scratch, "lines.txt"), ["a b ", "", "\tx", "ends with cr\r", "  "])
    got = [r.value for r in text.read_lines(spark, path).collect()]
    assert sorted(got) == sorted(["a b ", "", "\tx", "ends with cr\r", "  "])


@pytest.mark.parametrize("mode", text.MODES)
def test_each_line_is_split_once(spark, mode):
    # Made-up lines: none at all, an empty one, one cut short and one with a field too many.
    lines = spark.createDataFrame([(None,), ("",), ("7|8",), ("1|2|3|03/01/2013 09:00:00|$4|5|6",)], "value string")
    parsed = text.ingest_pipe_purchases(lines, mode=mode)
    if mode != "dropmalformed":  # its filter moves below the split and splits again
        assert parsed._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    nothing = (None,) * 6
    assert [tuple(r) for r in parsed.collect()] == [
        nothing, nothing, (7, 8, None, None, None, None), (1, 2, 3, dt.datetime(2013, 3, 1, 9), Decimal("4.00"), 5)]


def test_pipe_purchases_parse(spark, scratch):
    # Made-up sale lines: an empty amount, a malformed id and a bad timestamp.
    path = _write(os.path.join(scratch, "sales.txt"), [
        "1|10|100|03/01/2013 09:00:00|$100.50|1",
        "2|10|100|03/01/2013 17:30:00||2",
        "x3|20|101|04/02/2013 10:00:00|$5|1",
        "4|20|100|13/45/2012 10:00:00|$1,000|1",
    ])
    lines = text.read_lines(spark, path)
    parsed = text.ingest_pipe_purchases(lines).collect()
    assert len(parsed) == 4
    first = [r for r in parsed if r.transaction_id == 1][0]
    assert first.ts == dt.datetime(2013, 3, 1, 9, 0) and first.total_amount == Decimal("100.50")
    assert [r for r in parsed if r.transaction_id == 2][0].total_amount is None
    bad_id = [r for r in parsed if r.transaction_id is None][0]
    assert (bad_id.customer_id, bad_id.total_amount) == (20, Decimal("5.00"))
    bad_ts = [r for r in parsed if r.transaction_id == 4][0]
    assert bad_ts.ts is None and bad_ts.total_amount is None
    kept = text.ingest_pipe_purchases(lines, mode="dropmalformed").collect()
    assert sorted(r.transaction_id for r in kept) == [1, 2]
    with pytest.raises(Exception):
        text.ingest_pipe_purchases(lines, mode="failfast").collect()


def test_comma_readings_missing_trailing_fields(spark, scratch):
    path = _write(os.path.join(scratch, "readings.txt"), [
        "ST1,18000101,TMAX,-75,,,E", "ST1,18000102,TMAX ,323", "ST2,18000101,PRCP,", "ST3"])
    got = {(r.station_id, r.element): r for r in text.ingest_comma_readings(text.read_lines(spark, path)).collect()}
    assert got[("ST1", "TMAX")].value == -75 and got[("ST1", "TMAX")].s_flag == "E"
    assert got[("ST1", "TMAX ")].value == 323 and got[("ST1", "TMAX ")].obs_time is None
    assert got[("ST2", "PRCP")].value is None
    assert got[("ST3", None)].obs_date is None


def test_tab_ratings_and_comma_people_and_orders(spark, scratch):
    ratings = _write(os.path.join(scratch, "r.txt"), ["1\t7\t5\t880000000", "2\t7\t3\t880000001", "2\t7\t3\t880000001"])
    assert text.ingest_tab_ratings(text.read_lines(spark, ratings)).count() == 3
    people = _write(os.path.join(scratch, "p.txt"), ["0,Ann ,15,10", "1,,19,", "2,Ben,x,7,extra"])
    got = {r.id: r for r in text.ingest_comma_people(text.read_lines(spark, people)).collect()}
    assert got[0].name == "Ann " and got[1].name is None and got[1].num_friends is None and got[2].age is None
    orders = _write(os.path.join(scratch, "o.txt"), ["1,007,10.10", "2, 5,-5.25", "3,,0.20"])
    got = {r.customer_id: r for r in text.ingest_comma_customer_orders(text.read_lines(spark, orders)).collect()}
    assert got[1].item_id == "007" and got[2].item_id == " 5" and got[2].amount == Decimal("-5.25")
    assert got[3].item_id is None


def test_csv_round_trip_keeps_blanks_nulls_and_quotes(spark, scratch):
    rows = [(1, "Kettle  ", "kitchen", Decimal("1.50")), (2, None, "home", None), (3, 'A "big", lamp', None,
                                                                                     Decimal("0.10")),
            (4, "", " x ", Decimal("2.00"))]
    df = spark.createDataFrame(rows, "product_id bigint, name string, product_type string, price decimal(18,2)")
    out = os.path.join(scratch, "csv")
    sinks.write_csv(df, out)
    sinks.write_csv(df, out)
    back = sinks.read_csv(spark, out, df.schema)
    assert sorted(back.collect(), key=lambda r: r.product_id) == sorted(df.collect(), key=lambda r: r.product_id)
    first_lines = {open(os.path.join(out, f)).readline().strip() for f in os.listdir(out) if f.endswith(".csv")}
    assert first_lines == {"product_id,name,product_type,price"}


def test_each_invalid_byte_of_a_title_is_marked(spark):
    # Made-up titles: Latin-1, a cut-off euro sign, a lone continuation, an overlong form, a surrogate and a valid emoji.
    raw = [b"Caf\xe9", b"5 \xe2\x82", b"\xe2\x82x\x80y", b"\xc0\xaf", b"\xed\xa0\x80", "€ 😀 é".encode(), b"\xf0\x9f\x98 a\xff" * 3000]
    wanted = ["Caf\ufffd", "5 \ufffd\ufffd", "\ufffd\ufffdx\ufffdy", "\ufffd\ufffd", "\ufffd" * 3, "€ 😀 é",
              "\ufffd\ufffd\ufffd a\ufffd" * 3000]
    lines = spark.createDataFrame([(i, b"%d|" % i + t + b"|x") for i, t in enumerate(raw)], "line_no bigint, raw binary")
    got = {r.item_id: r.title for r in text.ingest_titles(lines).collect()}
    assert [got[i] for i in range(len(raw))] == wanted
