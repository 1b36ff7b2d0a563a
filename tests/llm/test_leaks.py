"""Leaked benchmark items. All questions and documents are made up for the test."""

from __future__ import annotations

import random

from lodestar.llm.leaks import find_leaks

ITEM = "Yesterday evening the farmer Tom sold 12 apples for 5 dollars each, and then Tom bought 12 pears at the old market in Leeds."


def filler(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n))


def test_copies_and_rewordings_are_found(spark):
    rng = random.Random(3)
    other = "How many days does " + filler(rng, 20) + "?"
    docs = [
        (1, filler(rng, 50) + " " + ITEM.upper().lower() + " " + filler(rng, 30)),
        (2, filler(rng, 5) + " " + ITEM + " " + filler(rng, 5)),
        (3, filler(rng, 9) + ". " + ITEM.replace("Tom", "Ann").replace("12", "77").replace("dollars",
            "euros").replace("Leeds", "Rome")),
        # Names and numbers are repeated inconsistently, and no eight words in a row are the same.
        (4, ITEM.replace("Tom sold 12", "Ann sold 13").replace("5", "6").replace("12", "14").replace("Leeds", "Rome")),
        (5, filler(rng, 400)), (6, None), (7, ""), (8, ITEM[:30]), (9, "12 " * 500),
            (10, other.replace("many", "m-any")),
        (None, ITEM), (2, filler(rng, 5)),
    ]
    docs += [(100 + i, docs[1][1]) for i in range(30)]
    items = [(1, ITEM), (2, other), (3, None), (4, "too short"), (None, filler(rng, 20))]
    leaks = find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 as item_id",
        "2 as first"),
                       spark.createDataFrame(items, "item_id bigint, text string")).collect()
    found = {(r.doc_id, r.item_id): r.reworded for r in leaks}
    assert found.pop((2, 1)) is False and found.pop((3, 1)) is True and found.pop((None, 1)) is False and found.pop((10,
        2)) is False
    assert found.pop((1, 1)) is False
    assert set(found) == {(100 + i, 1) for i in range(30)}


def test_copies_in_another_case_nearly_equal_ones_and_short_items(spark):
    short, sum_, accents = "Who wrote the Iliad?", "12 + 30 + 7 = 49", "Où est née Élodie, la fille aînée des Éluard à Évian?"
    docs = [(1, "so: " + ITEM.upper()), (2, ITEM.lower()), (3, ITEM.replace("Tom sold 12", "Ann sold 13")),
            (4, "Quiz. who wrote the iliad? Homer. Who wrote the Iliad?"), (5, "Who wrote the Odyssey?"),
            (6, "We know that 12 + 30 + 7 = 49."), (7, "12 + 30 + 8 = 50"), (8, accents.upper())]
    items = [(1, ITEM), (2, short), (3, sum_), (4, accents)]
    leaks = find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"),
                       spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.reworded) for r in leaks) == [
        (1, 1, False), (2, 1, False), (3, 1, True), (4, 2, False), (6, 3, False), (8, 4, False)]
    assert {r.share for r in leaks if r.doc_id != 3} == {1.0}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, ITEM)], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, ITEM)], "item_id bigint, text string")
    assert find_leaks(docs, items).count() == 1
    assert find_leaks(docs.limit(0), items).count() == 0 and find_leaks(docs, items.limit(0)).count() == 0


def test_short_items_that_are_ordinary_phrases_prove_nothing(spark):
    rng = random.Random(8)
    docs = [(i, filler(rng, 20) + (" in the middle of it " if i % 2 else " ") + filler(rng, 5)) for i in range(100)]
    docs += [(200, "True love and war"), (201, "Say: what did Zeno prove?")]
    items = [(1, "True"), (2, "In the middle of it"), (3, "What did Zeno prove?"), (None, "love and"), (5, ITEM)]
    leaks = find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"),
                       spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert [(r.doc_id, r.item_id) for r in leaks if r.certain] == [(201, 3)]
    assert sorted((str(r.item_id), r.doc_id) for r in leaks if not r.certain) == sorted(
        [("1", 200), ("None", 200), *[("2", i) for i in range(1, 100, 2)]])


def test_word_for_word_copies_against_a_plain_search(spark):
    """A phrase that many items and documents share, and copied stretches of every length."""
    rng = random.Random(9)
    shared = filler(rng, 8)
    items = {i: (shared.split() if i % 2 else []) + filler(rng, rng.randint(12, 25)).split() for i in range(30)}
    docs = {}
    for d in range(240):
        words = items[rng.randrange(30)]
        start = rng.randrange(len(words))
        docs[d] = filler(rng, 9).split() + words[start:start + rng.randint(5, 30)] + filler(rng, 9).split() + (shared.split() if d % 3 else [])
    table = lambda rows, name: spark.createDataFrame([(i, " ".join(w)) for i, w in rows.items()], f"{name} bigint, text string")
    windows = lambda w: [tuple(w[k:k + 8]) for k in range(len(w) - 7)]
    wanted = set()
    for d, text in docs.items():
        held = set(windows(text))
        wanted |= {(d, i) for i, w in items.items() if sum(x in held for x in windows(w)) >= 0.3 * len(windows(w))}
    got = find_leaks(table(docs, "doc_id"), table(items, "item_id")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == wanted and len(wanted) > 50
