"""Repair of conversations against a plain search. All turns and damages are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

from lodestar.llm import turns


def search(rows):
    """Cheapest edits of ``(role, text, fault)`` rows by trying all, without tables."""
    sound = re.compile("(s?(ua)+)?")
    names = {"u": "user", "a": "assistant"}

    @lru_cache(None)
    def best(i, tail, inserted):
        """``tail``: the initials so far, of which only the last and whether there are any matter."""
        options = []
        if i == len(rows) and sound.fullmatch(tail):
            options.append((0, "", ()))
        after = "u" if tail[-1:] in ("", "s", "a") else "a"
        add = lambda cost, edit, row, rest: options.append((cost + rest[0], edit + rest[1], (*row, *rest[2])))
        short = lambda t: "ua" if t.endswith("a") else t[-1:]
        if inserted < 3:
            add(5, "I", [(names[after], "")], best(i, short(tail + after), inserted + 1))
        if i < len(rows):
            role, text, fault = rows[i]
            add(2, "D", [], best(i + 1, tail, 0))
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                if role[:1] == after or (role[:1] == "s" and not tail):
                    add(more, "K", [(role, text)], best(i + 1, short(tail + role[:1]), 0))
                add(1 + more, "R", [(names[after], text)], best(i + 1, short(tail + after), 0))
        return min(options, default=(10**9, "", ()))
    return best(0, "", 0)


def expected(rows):
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, judged, counts = set(), [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else ""
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        judged.append((role, text, fault))
    cost, audit, repaired = search(tuple(judged))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *counts.values(), illegal, cost, audit), list(repaired)


def made_up(rng, n):
    texts = ["Yes.", "No!", "cut off", " \n", "", "Why? ", "Well ", None, "a" * 40 + "1.", "a" * 40 + "2."]
    turn = lambda i: None if rng.random() < 0.05 else i + rng.choice([0, 0, 0, 1, 2])
    return [(turn(i), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]),
             rng.choice(texts) if rng.random() < 0.5 else f"Turn {i}.") for i in range(n)]


def test_repairs_equal_a_plain_search(spark):
    rng = random.Random(9)
    given = {c: made_up(rng, rng.choice([1, 2, 3, 5, 8, 13])) for c in range(400)}
    given[1000] = made_up(rng, 150)  # spread over several tasks
    given[1001] = [(1, "user", "Same.")] * 50
    rows = [(c, *r, "x") for c, turns_ in given.items() for r in turns_] + [(None, 1, "user", "Nobody's.", "x")]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, code string").repartition(7)
    report, repaired = turns.repair_conversations(df)
    assert report.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    got = {r[0]: tuple(r[1:]) for r in report.collect()}
    after = {}
    for r in repaired.orderBy("conv_id", "position").collect():
        after.setdefault(r.conv_id, []).append((r.role, r.text))
    assert set(got) == set(given)
    sums = {r.conv_id: r.sha256 for r in turns.conversation_checksums(repaired).collect()}
    for c, turns_ in given.items():
        wanted, text = expected(turns_)
        assert got[c] == wanted
        assert after.get(c, []) == text
        if text:
            assert sums[c] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in text).encode()).hexdigest()


def test_no_conversations(spark):
    df = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    report, repaired = turns.repair_conversations(df)
    assert report.count() == 0 and turns.conversation_checksums(repaired).count() == 0


def test_long_conversation_by_blocks():
    rng = random.Random(2)
    codes = bytes(rng.randrange(16) for _ in range(50_001))
    cost, edits = turns.cheapest_edits(codes)
    assert len(edits) == len(codes)
    paid = {"I": 5, "D": 2, "R": 1, "K": 0}
    kept = sum(5 for e, c in zip(edits, codes) if "D" not in e and c >> 2 == turns.TRUNCATED)
    assert cost == sum(paid[e] for text in edits for e in text) + kept
