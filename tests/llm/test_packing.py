"""Packing: nothing lost, nothing overlapping, and no worse than simple packing. Texts are made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from lodestar.llm import packing, queries
from lodestar.llm.token_counts import PieceCounter, load_vocabulary


def test_every_word_has_one_place(spark):
    rng = random.Random(6)
    rows = [(i, "w \n" * rng.choice([0, 1, 3, 10, 30, 64, 65, 500, rng.randint(0, 150)])) for i in range(500)] + [(7,
        "a b"), (None, "x y z"), (900, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("size", F.lit("x")).repartition(3)
    out = packing.pack_documents(docs, lengths=(16, 32, 64)).collect()

    per_doc, per_sequence = defaultdict(int), defaultdict(list)
    for r in out:
        per_doc[r.doc_id] += r.size
        if r.size:
            per_sequence[r.sequence_id, r.sequence_length].append((r.offset, r.offset + r.size))
        else:
            assert r.sequence_id is None
    expected = defaultdict(int)
    for doc_id, text in rows:
        expected[doc_id] += len((text or "").split())
    assert per_doc == expected
    for (_, length), spans in per_sequence.items():
        spans.sort()
        assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
        assert length in (16, 32, 64) and spans[-1][1] <= length and (length == 16 or spans[-1][1] > length // 2)
    assert len({s for s, _ in per_sequence}) == len(per_sequence)
    room = sum(length for _, length in per_sequence)
    assert sum(expected.values()) / room > 0.95


def test_sequences_are_filled_by_tokens(spark, scratch):
    texts = ["漢字仮名交じり文" * 1500, "unbelievably long-winded sentences " * 900, "short"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    out = queries.pack_sequences(spark, scratch).collect()
    counter = PieceCounter(load_vocabulary())
    for i, text in enumerate(texts):
        pieces = sorted((r.first, r.size) for r in out if r.doc_id == i)
        assert [p[0] for p in pieces] == list(range(0, counter.text(text), 4096))
        assert sum(p[1] for p in pieces) == counter.text(text)


def test_best_fit_chooses_the_tightest_room_and_the_cheapest_length():
    packer = packing.BestFit((10, 20), lambda c: c + 1)
    assert packer.add(9) == (0, 0) and packer.add(7) == (0, 9)  # a length of 20 holds two of 9 at less cost each
    assert packer.add(8) == (1, 0)
    assert packer.add(3) == (0, 16)
    assert packer.final_length(0) == 20 and packer.final_length(1) == 10


def test_empty_table_and_given_sizes(spark):
    docs = spark.createDataFrame([(1, 5), (2, None), (3, -4)], "doc_id int, tokens int")
    assert sorted((r.doc_id, r.size) for r in packing.pack_documents(docs, F.col("tokens")).collect()) == [(1, 5),
        (2, 0), (3, 0)]
    assert packing.pack_documents(docs.limit(0), F.col("tokens")).count() == 0
