"""Repeated passages against a plain search over all windows. All texts are made up for the test."""

from __future__ import annotations

import random

from lodestar.llm import repeats


def brute_force(rows, size):
    order = lambda i: float("inf") if i is None else i
    first = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        for k in range(len(words) - size + 1):
            key = tuple(words[k:k + size])
            first[key] = min(first.get(key, float("inf")), order(doc_id))
    out = []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - size + 1):
            if first[tuple(words[k:k + size])] < order(doc_id):
                gone[k:k + size] = [True] * size
        out.append((doc_id, len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode()))
    return sorted(out, key=str)


def test_removes_what_a_search_over_all_windows_finds(spark, monkeypatch):
    monkeypatch.setattr(repeats, "RANGE_TEXT_BYTES", 4000)  # several hash ranges
    rng = random.Random(5)
    words = [rng.choice(["ä", "b", "cc", "Dé", "e."]) * rng.randint(1, 3) for _ in range(60)]
    passage = " ".join(rng.choice(words) for _ in range(9))
    rows = []
    for i in range(150):
        body = " ".join(rng.choice(words) for _ in range(rng.randint(0, 80)))
        rows.append((i, body + ("\n\t" + passage + " " if i % 3 == 0 else "")))
    rows += [(200 + i, rows[7][1]) for i in range(20)]  # copies
    rows += [(7, rows[7][1]), (9, rows[7][1]), (None, passage), (None, None), (300, None), (301, ""), (302, " \n")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    got = repeats.remove_repeats(docs, 4).select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows, 4)
    assert any(r.n_removed for r in got)


def test_intervals_are_maximal(spark):
    rows = [(1, "a b c d e f"), (2, "x a b c d y c d e f")]
    out = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"),
                                 3).orderBy("doc_id").collect()
    assert out[0].removed == [] and out[0].kept_text == "a b c d e f"
    assert [tuple(i) for i in out[1].removed] == [(1, 5), (6, 10)] and out[1].kept_text == "x y"


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, row_key string, answers int")
    assert repeats.remove_repeats(docs).count() == 0
