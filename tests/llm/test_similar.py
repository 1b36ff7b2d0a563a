"""Similar documents against a comparison of all pairs. All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from lodestar.llm import similar


def shingles(text, size=3):
    words = (text or "").lower().encode().split() if (text or "").isascii() else [w.lower() for w in (text or "").encode().split()]
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, percent):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), float("inf")), float("inf") if doc_id is None else doc_id)
    return sorted((str(d), len(sets[i]), least[find(i)]) for i, (d, _) in enumerate(rows))


def near_copies(rng, lengths, copies, edits):
    out = []
    for n in lengths:
        base = [rng.choice("abcdefghijklmnop") * rng.randint(1, 4) for _ in range(n)]
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randint(0, edits)):
                words[rng.randrange(n)] = f"é{rng.randint(0, 99)}"
            if rng.random() < 0.3:
                words = words[:-1] or words
            out.append(" ".join(words).upper() if rng.random() < 0.2 else "\n".join(words))
    return out


@pytest.mark.parametrize("percent,piece", [(90, 1 << 21), (80, 700)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, percent, piece):
    monkeypatch.setattr(similar, "PIECE_SHINGLES", piece)  # the small value splits families between tasks
    rng = random.Random(percent)
    texts = near_copies(rng, [1, 2, 3, 5, 11, 12, 15, 20, 21, 22, 23, 24, 35, 60, 61, 120, 200, 320], 9, 3)
    rows = list(enumerate(texts)) + [(900, texts[50]), (901, texts[50]), (902, None), (903, ""), (904, " \n "),
                                     (5, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    got = sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in similar.link_similar(docs, 3,
        percent).collect())
    assert got == brute_force(rows, percent)


def test_similar_sets_always_share_a_key():
    rng = np.random.default_rng(1)
    for percent in (80, 90):
        for size in [*range(1, 60), 100, 101, 250, 777, 5000]:
            for _ in range(6):
                a = rng.integers(0, 2**63, size).astype(np.uint64)
                lost = rng.integers(0, size - -(-size * percent // 100) + 1)
                added = 0
                while 100 * (size - lost) >= percent * (size + added + 1):
                    added += 1
                b = np.append(a[lost:], rng.integers(0, 2**63, added).astype(np.uint64))
                assert np.intersect1d(similar.candidate_keys(a, percent),
                                      similar.candidate_keys(b, percent)).size, (percent, size, lost, added)


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (4, "A b c d"), (None, "x y"), (None, None)],
                                 "doc_id bigint, text string")
    got = similar.link_similar(docs, size=3).select("doc_id", "component_id", "n_shingles").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, 4, 2), (4, 4, 2), (None, None, 1), (None, None, 0)],
                                                      key=str)
    assert similar.link_similar(docs.limit(0)).count() == 0


def test_sets_that_meet_without_anything_in_common(spark):
    # A family task may hold sets of which no shingle occurs twice.
    rows = pa.table({"set_key": [1, 2], "piece": [0, 0], "one": [0, 0], "two": [0, 0], "text": ["a b c", "d e f"]})
    assert similar._overlaps(3, 90)(rows)["n_links"].to_pylist() == [0, 0]
