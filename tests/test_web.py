"""What the details of web shop events contain, against Python's JSON reader."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pytest

from lodestar.plans import web


def expected(events: dict[int, str]) -> dict[tuple, tuple[int, int]]:
    def once(pairs):
        if len({k for k, _ in pairs}) < len(pairs):
            raise ValueError("a key occurs twice")
        return dict(pairs)

    def refuse(name):
        raise ValueError(name)

    found = defaultdict(list)

    def visit(event, path, value):
        kind = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}.get(type(value), "number")
        if path is not None:
            found[path, kind].append(event)
        if isinstance(value, dict):
            for k, v in value.items():
                visit(event, k if path is None else f"{path}.{k}", v)
        if isinstance(value, list):
            for v in value:
                visit(event, f"{path}[]", v)

    for event, text in events.items():
        try:
            value = json.loads(text, object_pairs_hook=once, parse_constant=refuse)
        except ValueError:
            value = None
        if isinstance(value, dict):
            visit(event, None, value)
        else:
            found[None, "malformed"].append(event)
    return {k: (len(v), len(set(v))) for k, v in found.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_properties_of_the_whole_table(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = spark.read.parquet(f"{data_dir}/web_events.parquet").where("props is not null").collect()
    got = {(r.path, r.value_type): (r.n_values, r.n_events) for r in web.run_event_properties(spark, data_dir).collect()}
    assert got == expected({r.event_id: r.props for r in rows})


def test_odd_details(spark):
    # Details made up for the test.
    texts = ['{"a":1,"a":2}', '{"a":1} xx', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1},"b":2', '{"a":1}]', '{"a":1}}', "[1]", "null", "7", "",
             '{"a":NaN}', ' {"a":1.5, "b":[1,[2,"x"],{"c":null}], "":true, "A":{}, "d":[]}\n', '{"a":"2","a.b":false}', "{}", '{"b":[{"b":[]}]}']
    df = spark.createDataFrame([*enumerate(texts), (12, texts[12]), (99, None)], "event_id bigint, props string")
    got = {(r.path, r.value_type): (r.n_values, r.n_events) for r in web.event_properties(df).collect()}
    assert got == expected(dict(enumerate(texts)))
    assert web.event_properties(df.limit(0)).count() == 0
