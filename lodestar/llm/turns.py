"""Repair of damaged conversations with the cheapest edits.

A sound conversation is an optional system turn, then user and assistant turns in alternation, ending with
the assistant; or it is empty. Every turn is kept (0), given the other role (1) or deleted (2), and empty user or
assistant turns may be inserted (5 each). Blank and repeated turns have to go; a cut-off turn that stays costs 5.

What the rest of a conversation costs depends on the roles so far only through four states. These four costs, less
the least of them, take few different values, so tables state beforehand what every block of ``BLOCK`` turns
turns each into (the method of the Four Russians). A conversation is read from its end, a block a lookup. Then the
blocks are expanded in the opposite order, which picks the edits from first to last: of equally cheap ones the first
in the alphabet.

Texts take no part in this. Turns are sorted and packed as codes of one byte, and only the codes of a
conversation come together, as its list of edits does in the result. A long conversation is packed by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.operators.joins import materialize

RETYPE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
BLOCK = 4
START, SYSTEM, USER, ASSISTANT = range(4)  # what came last; also the codes of roles, START for any other role
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)  # faults; a turn's code is 4 * fault + role
_FORCED = (USER, USER, ASSISTANT, USER)  # the state after an inserted or retyped turn
_KEPT = {(START, SYSTEM): SYSTEM, (START, USER): USER, (SYSTEM, USER): USER, (ASSISTANT, USER): USER, (USER, ASSISTANT): ASSISTANT}
_KINDS = 9  # of turns: must go, or one of four roles, whole or cut off
_KIND = np.array([1 + code if code < 8 else 0 for code in range(16)])
_END = (0, 2 * INSERT, INSERT, 0)
_LAST = ("", "II", "I", "")
_NAMES = {USER: "user", ASSISTANT: "assistant"}
_WORD = r"[^\x20\x09-\x0D]"


def _step(kind: int, after: tuple[int, ...]) -> tuple[list[int], list[tuple[str, int]]]:
    """For each state before a turn: the least cost from there on, and the edits up to this turn with the state after it."""
    options = []
    for state in range(4):
        here = [(DELETE + after[state], "D", state)]
        if kind:
            cut_off, role = divmod(kind - 1, 4)
            if (state, role) in _KEPT:
                here.append((CUT_OFF * cut_off + after[_KEPT[state, role]], "K", _KEPT[state, role]))
            here.append((RETYPE + CUT_OFF * cut_off + after[_FORCED[state]], "R", _FORCED[state]))
        options.append(here)
    best = [min(here) for here in options]
    for _ in range(2):  # two insertions lead from any state to any that they can reach
        best = [min([*options[s], (INSERT + best[_FORCED[s]][0], "I" + best[_FORCED[s]][1], best[_FORCED[s]][2])]) for s in range(4)]
    return [b[0] for b in best], [b[1:] for b in best]


@lru_cache
def _tables() -> tuple[list, list, list, list, np.ndarray, np.ndarray]:
    """All cost vectors, what one turn makes of each (vector, added cost, edits), and what a block does."""
    vectors, number, then, added, edits = [_END], {_END: 0}, [], [], []
    for vector in vectors:  # grows while it is read
        steps = [_step(kind, vector) for kind in range(_KINDS)]
        rest = [tuple(c - min(costs) for c in costs) for costs, _ in steps]
        for new in rest:
            if new not in number:
                number[new] = len(vectors)
                vectors.append(new)
        then.append([number[new] for new in rest])
        added.append([min(costs) for costs, _ in steps])
        edits.append([e for _, e in steps])
    one, cost = np.array(then), np.array(added)
    blocks, costs = one, cost
    for _ in range(BLOCK - 1):  # an earlier turn is a higher digit of the block's number
        costs = (costs[:, None, :] + cost[blocks].swapaxes(1, 2)).reshape(len(vectors), -1)
        blocks = one[blocks].swapaxes(1, 2).reshape(len(vectors), -1)
    return vectors, then, added, edits, blocks, costs


def cheapest_edits(codes: bytes) -> tuple[int, list[str]]:
    """Cost and edits of a conversation: for each turn, insertions before it (I) and then K, R or D.

    The edits of the last turn end with what is inserted after it.
    """
    vectors, then, added, edits, block_then, block_added = _tables()
    kinds = _KIND[np.frombuffer(codes, np.uint8)]
    rest = len(kinds) % BLOCK
    blocks = kinds[rest:].reshape(-1, BLOCK)
    at, cost, ends = 0, 0, []
    for block in (blocks @ _KINDS ** np.arange(BLOCK - 1, -1, -1))[::-1].tolist():
        ends.append(at)
        cost += int(block_added[at, block])
        at = int(block_then[at, block])
    out, state, first = [], START, kinds[:rest].tolist()
    for part, end in [(first, at), *zip(blocks.tolist(), reversed(ends))]:
        after = [end]
        for kind in reversed(part):
            cost += added[after[-1]][kind] if part is first else 0
            after.append(then[after[-1]][kind])
        at = after[-1] if part is first else at
        for kind, vector in zip(part, after[-2::-1]):
            text, state = edits[vector][kind][state]
            out.append(text)
    if out:
        out[-1] += _LAST[state]
    return cost + vectors[at][START], out


_remembered = lru_cache(1 << 16)(cheapest_edits)  # short conversations are much alike


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns, one row for each stretch of a conversation within a batch; copies of a turn follow each other."""
    stretch = TaskContext.get().partitionId() << 32
    for rows in batches:
        copies = rows["copies"].to_numpy()
        row = np.repeat(np.arange(len(rows)), copies)
        code = rows["code"].to_numpy()[row].astype(np.uint8)
        again = np.append(False, row[1:] == row[:-1]) & (code < 4 * BLANK)
        code[again] = 4 * DUPLICATE + code[again] % 4
        conversation = rows["conv_id"].to_numpy()[row]
        bounds = np.flatnonzero(np.concatenate([[True], conversation[1:] != conversation[:-1], [True]]))
        lists = lambda values: pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values.take(pa.array(row)))
        yield pa.record_batch([
            pa.array(conversation[bounds[:-1]]), pa.array(stretch + np.arange(len(bounds) - 1)),
            pa.array([code[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()),
            lists(rows["same_a"]), lists(rows["same_b"])], ["conv_id", "stretch", "codes", "same_a", "same_b"])
        stretch += len(bounds) - 1


def _decided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits and faults of sorted stretches. What holds for a whole conversation stands with its first stretch."""
    names = ["conv_id", "stretch", "edits", "state", "position", "n_blank", "n_duplicate", "n_truncated", "n_illegal", "cost"]
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.int32(), *[pa.int64()] * 6]
    rows = ((c, s, k) for b in batches for c, s, k in zip(*(b[n].to_pylist() for n in ("conv_id", "stretch", "codes"))))
    out = []
    for conversation, parts in groupby(rows, itemgetter(0)):
        parts = list(parts)
        codes = b"".join(p[2] for p in parts)
        cost, edits = (_remembered if len(codes) < 64 else cheapest_edits)(codes)
        values = np.frombuffer(codes, np.uint8)
        fault, role = np.bincount(values >> 2, minlength=4), values & 3
        sound = [(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)]
        illegal = len(values) - 1 - sum(int(((role[:-1] == a) & (role[1:] == b)).sum()) for a, b in sound)
        counts = (int(fault[BLANK]), int(fault[DUPLICATE]), int(fault[TRUNCATED]), illegal, cost)
        state, position, at = START, 0, 0
        for _, stretch, part in parts:
            mine = edits[at:at + len(part)]
            out.append((conversation, stretch, mine, state, position, *(counts if not at else [0] * 5)))
            at += len(part)
            for _, state in _results(mine, state, part):
                position += 1
        if len(out) >= 10_000:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)
            out = []
    if out:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)


def _results(edits: list[str], state: int, codes: bytes) -> Iterator[tuple[tuple[int, str], int]]:
    """For each turn that results from edits: the turn that it comes from with its edit, and the state after it."""
    for i, text in enumerate(edits):
        for edit in text:
            if edit != "D":
                state = codes[i] & 3 if edit == "K" else _FORCED[state]
                yield (i, edit), state


def _applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "position", "edit", "new_role", "same_a", "same_b"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
    for rows in batches:
        out = []
        for r in rows.to_pylist():
            for k, ((i, edit), state) in enumerate(_results(r["edits"], r["state"], r["codes"])):
                same = (None, None) if edit == "I" else (r["same_a"][i], r["same_b"][i])
                out.append((r["conv_id"], r["position"] + k, edit, None if edit == "K" else _NAMES[state], *same))
        if out:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)


def _code(text: Column, role: Column) -> Column:
    """A turn's role and the fault that it has by itself in one number; see :data:`SOUND`."""
    fault = (F.when(~text.rlike(_WORD), BLANK)
             .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(SOUND))
    initial = F.substring(role, 1, 1)
    return 4 * fault + F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(START)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and its turns after the cheapest repair.

    ``turns`` needs ``conv_id``, ``turn`` (their order), ``role`` and ``text``; other columns are ignored. Null roles
    and texts count as one space. Turns without a number come first; turns with the same number are ordered by role
    and text. Roles count by their initials s, u and a. Rows without ``conv_id`` belong to no conversation.

    The first result has a row for each conversation: ``conv_id``, ``gaps`` (numbers missing between the first and the
    last turn), ``blank``, ``duplicate`` and ``truncated`` (turns by their first fault), ``illegal`` (neighbours whose
    roles may not follow each other), ``cost`` and ``audit`` (the edits in order: D, I, K or R for delete, insert, keep
    and retype). The second has a row for each turn left: ``conv_id``, ``position`` (from 0), ``edit``, ``role`` and ``text``.
    """
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), blank("role"), blank("text"))
    rows = rows.withColumns({"same_a": F.xxhash64("role", "text"), "same_b": F.xxhash64(F.lit(1), "text", "role")})
    key = ["conv_id", "same_a", "same_b"]
    order = ["conv_id", "turn", "role", "start", "same_a", "same_b"]
    coded = materialize(rows.select(*order[:3], F.substring("text", 1, 32).alias("start"), *key[1:],
                                    _code(F.col("text"), F.col("role")).alias("code"))
                        .groupBy(*order, "code").agg(F.count(F.lit(1)).alias("copies")), "coded_turns")
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    first = materialize(coded.groupBy(*key).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
                        .where("n > 1").drop("n"), "repeated_turns")
    again = (F.col("code") < 4 * BLANK) & F.coalesce(place > F.col("first"), F.lit(False))
    code = F.when(again, 4 * DUPLICATE + F.col("code") % 4).otherwise(F.col("code")).alias("code")
    packed = materialize(
        coded.join(first, key, "left").select(*order, code, "copies").repartitionByRange(*order).sortWithinPartitions(*order)
        .select("conv_id", "code", "copies", "same_a", "same_b")
        .mapInArrow(_packed, "conv_id bigint, stretch bigint, codes binary, same_a array<bigint>, same_b array<bigint>"),
        "packed_turns")
    decided = materialize(
        packed.select("conv_id", "stretch", "codes").repartition("conv_id").sortWithinPartitions("conv_id", "stretch")
        .mapInArrow(_decided, "conv_id bigint, stretch bigint, edits array<string>, state int, position bigint, n_blank bigint, "
                    "n_duplicate bigint, n_truncated bigint, n_illegal bigint, cost bigint"), "turn_edits")

    numbers = coded.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    parts = F.array_sort(F.collect_list(F.struct("stretch", F.array_join("edits", "").alias("edits"))))
    report = decided.groupBy("conv_id").agg(
        *[F.sum(name).alias(name.removeprefix("n_")) for name in ("n_blank", "n_duplicate", "n_truncated", "n_illegal", "cost")],
        F.array_join(F.transform(parts, lambda p: p["edits"]), "").alias("audit"))
    report = numbers.join(report, "conv_id")

    edited = materialize(packed.join(decided.select("conv_id", "stretch", "edits", "state", "position"), ["conv_id", "stretch"])
                         .mapInArrow(_applied, "conv_id bigint, position bigint, edit string, new_role string, same_a bigint, same_b bigint"),
                         "edited_turns")
    texts = rows.groupBy(*key).agg(F.first("role").alias("role"), F.first("text").alias("text"))
    kept = edited.where("edit <> 'I'").join(texts, key).select(
        "conv_id", "position", "edit", F.coalesce("new_role", "role").alias("role"), "text")
    added = edited.where("edit = 'I'").select("conv_id", "position", "edit", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return report, kept.union(added)


def conversation_checksums(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` (hex) of each conversation's ``role:text`` lines in order of ``position``.

    A checksum needs its lines one after another, so one task reads them; it holds one batch of lines at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, total = None, None
        for rows in batches:
            done = []
            for conversation, lines in groupby(zip(rows["conv_id"].to_pylist(), rows["line"].to_pylist()), itemgetter(0)):
                text = "\n".join(line for _, line in lines).encode()
                if total and conversation == last:
                    total.update(b"\n" + text)
                    continue
                if total:
                    done.append((last, total.hexdigest()))
                last, total = conversation, hashlib.sha256(text)
            yield pa.record_batch([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.int64(), pa.string()))],
                                  ["conv_id", "sha256"])
        if total:
            yield pa.record_batch([[last], [total.hexdigest()]], ["conv_id", "sha256"])

    lines = turns.select("conv_id", "position", F.concat("role", F.lit(":"), "text").alias("line"))
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "line")
            .mapInArrow(run, "conv_id bigint, sha256 string"))
