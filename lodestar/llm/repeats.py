"""Removal of passages that an earlier document already holds.

Every window of ``size`` words is hashed (Rabin-Karp) and the hashes are counted
over the corpus. A window that also starts in a document with a smaller id is
repeated; touching and overlapping repeated windows merge into maximal intervals,
which are cut from the text.

The hashes travel packed, by range: each task sends one row per hash range and
batch of documents. Within a batch only the document with the smallest id sends a
hash, as the others already know that they are repeats, so a passage that a third
of all documents share costs one entry per batch rather than one per document.
Answers come back as one flag per hash sent, in hash order, which lets a document
match them to its windows without positions being sent.

Two windows count as equal when their 64-bit hashes are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.hashing import text_bytes, window_hashes, word_hashes, word_spans

WINDOW_WORDS = 13
RANGE_TEXT_BYTES = 32 << 20  # text whose hashes one task compares at a time
BATCH_WINDOWS = 1 << 20
SENT_BYTES = 7  # low bytes of a hash; the range gives the top bits
KNOWN = -1  # in place of a hash range: flags that the batch itself could set

_REQUEST = ("task_range int, hash_range int, batch bigint, ids array<bigint>, keys array<bigint>, "
            "counts array<int>, payload binary")
_ANSWER = "batch bigint, hash_range int, keys array<bigint>, counts array<int>, flags binary"
_ANSWER_ARROW = pa.schema([("batch", pa.int64()), ("hash_range", pa.int32()), ("keys", pa.list_(pa.int64())),
                           ("counts", pa.list_(pa.int32())), ("flags", pa.binary())])
_PARTS = "array<struct<hash_range: int, flags: binary>>"


def _pack(hashes: np.ndarray) -> bytes:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SENT_BYTES].tobytes()


def _unpack(payload: bytes) -> np.ndarray:
    wide = np.zeros((len(payload) // SENT_BYTES, 8), np.uint8)
    wide[:, :SENT_BYTES] = np.frombuffer(payload, np.uint8).reshape(-1, SENT_BYTES)
    return wide.view("<u8").ravel()


def _ranges(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)


def _starts(*columns: np.ndarray) -> np.ndarray:
    """True where a run of equal rows starts."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def _batch_requests(ids: list[int], keys: list[int], windows: list[np.ndarray], bits: int,
                    batch: int) -> Iterator[tuple]:
    by_id = np.argsort(np.array(ids), kind="stable")
    ids, keys = np.array(ids)[by_id], np.array(keys)[by_id]
    lengths = np.array([len(windows[i]) for i in by_id])
    hashes, doc = np.concatenate([windows[i] for i in by_id]), np.repeat(np.arange(len(ids)), lengths)

    order = np.argsort(hashes, kind="stable")  # the smallest id leads each run of equal hashes
    h, d = hashes[order], doc[order]
    run = np.maximum.accumulate(np.where(_starts(h), np.arange(len(h)), 0))
    known = ids[d] > ids[d[run]]
    flags = np.empty(len(h), np.uint8)
    flags[order] = known
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    for i in np.unique(d[known]):
        yield int(keys[i] % (1 << bits)), KNOWN, batch, [], [int(keys[i])], [], flags[offsets[i]:offsets[i + 1]].tobytes()

    h, d = h[~known], d[~known]
    send = _starts(h, d)
    h, d = h[send], d[send]
    bounds = np.searchsorted(_ranges(h, bits), np.arange((1 << bits) + 1))
    for r, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
        if low < high:
            by_doc = np.argsort(d[low:high], kind="stable")
            docs, counts = np.unique(d[low:high], return_counts=True)
            yield r, r, batch, ids[docs], keys[docs], counts, _pack(h[low:high][by_doc])


def _requests(size: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = ["task_range", "hash_range", "batch", "ids", "keys", "counts", "payload"]
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()),
                 pa.binary()]
        batch, held, ids, keys, windows = TaskContext.get().partitionId() << 32, 0, [], [], []

        def sent():
            rows = list(_batch_requests(ids, keys, windows, bits, batch))
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], fields)

        for rows in batches:
            for doc_id, key, data in zip(rows["order_id"].to_pylist(), rows["row_key"].to_pylist(),
                                         text_bytes(rows["text"])):
                found = window_hashes(word_hashes(data, *word_spans(data)), size)
                if len(found):
                    ids.append(doc_id), keys.append(key), windows.append(found)
                    held += len(found)
                if held >= BATCH_WINDOWS:
                    yield sent()
                    batch, held, ids, keys, windows = batch + 1, 0, [], [], []
        if held:
            yield sent()
    return run


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy()


def _answer(group: pa.Table) -> pa.Table:
    """For each hash sent: was it also sent by a document with a smaller id? One row per batch, on documents with a yes."""
    is_known = pc.equal(group["hash_range"], KNOWN)
    known, sent = group.filter(is_known), group.filter(pc.invert(is_known))
    rows = [(r["batch"], KNOWN, r["keys"], [len(r["payload"])],
             r["payload"]) for r in known.select(["batch", "keys", "payload"]).to_pylist()]
    if len(sent):
        ids, counts = _flat(sent, "ids"), _flat(sent, "counts")
        hashes = np.concatenate([_unpack(p.as_py()) for p in sent["payload"]])
        order = np.argsort(hashes)
        runs = np.flatnonzero(_starts(hashes[order]))
        owner = np.repeat(ids, counts)[order]
        least = np.repeat(np.minimum.reduceat(owner, runs), np.diff(np.append(runs, len(owner))))
        flags = np.empty(len(hashes), np.uint8)
        flags[order] = owner > least
        at = 0
        for row in sent.select(["batch", "hash_range", "keys", "counts"]).to_batches(1):
            counts = row["counts"][0].values.to_numpy()
            mine = flags[at:at + counts.sum()]
            at += len(mine)
            told = np.maximum.reduceat(mine, np.cumsum(counts) - counts) > 0
            if told.any():
                rows.append((row["batch"][0].as_py(), row["hash_range"][0].as_py(),
                             row["keys"][0].values.to_numpy()[told],
                             counts[told], mine[np.repeat(told, counts)].tobytes()))
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 5, _ANSWER_ARROW)],
                    schema=_ANSWER_ARROW)


def _per_document(group: pa.Table) -> pa.Table:
    """Brings the answers to one batch together by document."""
    keys, counts = _flat(group, "keys"), _flat(group, "counts").astype(np.int64)
    ranges = np.repeat(group["hash_range"].to_numpy(), pc.list_value_length(group["keys"]).to_numpy())
    flags = np.frombuffer(b"".join(group["flags"].to_pylist()), np.uint8)
    order = np.lexsort((ranges, keys))
    ends = np.cumsum(counts[order])
    within = np.arange(len(flags)) - np.repeat(ends - counts[order], counts[order])
    flags = flags[np.repeat((np.cumsum(counts) - counts)[order], counts[order]) + within]
    packed = pa.Array.from_buffers(pa.binary(), len(order),
                                   [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(flags)])
    parts = pa.StructArray.from_arrays([pa.array(ranges[order], pa.int32()), packed], ["hash_range", "flags"])
    first = np.flatnonzero(_starts(keys[order]))
    return pa.table({"row_key": keys[order][first],
                     "parts": pa.ListArray.from_arrays(np.append(first, len(order)).astype(np.int32), parts)})


def _covered(words: np.ndarray, answers: list[dict], size: int, bits: int) -> np.ndarray:
    """Which words lie in a repeated window."""
    hashes = window_hashes(words, size)
    parts = {a["hash_range"]: np.frombuffer(a["flags"], np.uint8) > 0 for a in answers}
    repeated = parts.pop(KNOWN, np.zeros(len(hashes), bool)).copy()
    sent, back = np.unique(hashes[~repeated], return_inverse=True)
    told = np.zeros(len(sent), bool)
    bounds = np.searchsorted(_ranges(sent, bits), np.arange((1 << bits) + 1))
    for r, flags in parts.items():
        told[bounds[r]:bounds[r + 1]] = flags
    repeated[~repeated] = told[back]
    edge = np.zeros(len(words) + 1, np.int64)
    edge[:len(repeated)] += repeated
    edge[size:size + len(repeated)] -= repeated
    return np.cumsum(edge[:-1]) > 0


def _cut(size: int, bits: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out = []
            for data, answers in zip(text_bytes(rows["text"]), rows["answers"].to_pylist()):
                starts, ends = word_spans(data)
                gone = np.zeros(len(starts), bool)
                if answers:
                    gone = _covered(word_hashes(data, starts, ends), answers, size, bits)
                edge = np.zeros(len(data) + 2, np.int8)  # a kept word and the white space after it
                edge[starts[~gone]] += 1
                edge[ends[~gone] + 1] -= 1
                spaced = np.append(data, np.uint8(0x20))
                spaced[ends] = 0x20
                kept = spaced[np.cumsum(edge[:-1]) > 0][:-1].tobytes()
                turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                out.append((len(starts), int(gone.sum()),
                            [{"start": a, "end": b} for a, b in turns.reshape(-1, 2).tolist()], kept.decode()))
            made = [pa.array(c, schema.field(n).type) for c,
                    n in zip(zip(*out), ("n_words", "n_removed", "removed", "kept_text"))] if out else []
            if out:
                yield pa.record_batch([rows["doc_id"], *made], schema=schema)
    return run


def remove_repeats(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Cuts every word covered by a window that a document with a smaller id holds too.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (maximal intervals of word positions,
    end exclusive) and ``kept_text`` (the words left, joined by single spaces).

    A null text has no words. A null id counts as larger than every other. Rows that share an id
    never remove words from each other. Texts shorter than a window are kept whole.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(1, total) / RANGE_TEXT_BYTES)))
    key = F.xxhash64("doc_id", "text").alias("row_key")

    requests = (rows.where(F.col("text").isNotNull())
                .select(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("order_id"), key, "text")
                .mapInArrow(_requests(size, bits), _REQUEST))
    answers = (requests.groupBy("task_range").applyInArrow(_answer, _ANSWER)
               .groupBy("batch").applyInArrow(_per_document, f"row_key bigint, parts {_PARTS}")
               .groupBy("row_key").agg(F.first("parts").alias("answers")))  # repeated rows get the same answers
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                        ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                        ("kept_text", pa.string())])
    return (rows.withColumn("row_key", key).join(answers, "row_key", "left").select("doc_id", "text", "answers")
            .mapInArrow(_cut(size, bits, schema), "doc_id bigint, n_words bigint, n_removed bigint, "
                        "removed array<struct<start: bigint, end: bigint>>, kept_text string"))
