"""Packing documents into training sequences of several permitted lengths.

Best fit, longest document first: a document goes to the open sequence that it fills best.
If none has room, a new sequence opens with the length that costs least per document of this
size. At the end every sequence shrinks to the shortest permitted length that holds its contents.
A document longer than the longest sequence is cut into full sequences and a rest.

Each task packs the documents that it reads, so nothing is shuffled and only ids and lengths
reach the packer. Room left between sequences of different tasks is the price: less than one
sequence of each length per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096)


def sequence_cost(length: int) -> float:
    """Relative training cost of a sequence: linear layers, attention, and a fixed share for each sequence."""
    return length * (1 + length / 65536) + 32


class BestFit:
    """Packs pieces, given longest first; see the module's description."""

    def __init__(self, lengths: tuple[int, ...], cost: Callable[[int], float]):
        self.lengths, self.cost = sorted(lengths), cost
        self.room: dict[int, list[int]] = {}  # room left -> open sequences with just that much
        self.rooms = 0  # the same rooms as bits, to find the smallest that is enough
        self.used: list[int] = []

    def add(self, size: int) -> tuple[int, int]:
        """The sequence that takes a piece, and the piece's offset in it."""
        if enough := self.rooms >> size:
            room = size + (enough & -enough).bit_length() - 1
            sequence = self.room[room].pop()
            if not self.room[room]:
                self.rooms ^= 1 << room
        else:
            room = min((c for c in self.lengths if c >= size), key=lambda c: (self.cost(c) / (c // size), c))
            sequence = len(self.used)
            self.used.append(0)
        if left := room - size:
            self.room.setdefault(left, []).append(sequence)
            self.rooms |= 1 << left
        offset = self.used[sequence]
        self.used[sequence] += size
        return sequence, offset

    def final_length(self, sequence: int) -> int:
        return next(c for c in self.lengths if c >= self.used[sequence])


def count_words(text: Column) -> Column:
    """Number of words (runs without ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def pack_documents(docs: DataFrame, size: Column | None = None, lengths: tuple[int, ...] = SEQUENCE_LENGTHS,
                   cost: Callable[[int], float] = sequence_cost) -> DataFrame:
    """Where each piece of each document goes.

    ``docs`` needs ``doc_id``, and ``text`` unless ``size`` gives the documents' lengths (by default, words).
    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``first`` (position of the piece in its document),
    ``size``, ``sequence_id``, ``sequence_length`` and ``offset`` in the sequence. A document of null or no length
    keeps one row with size 0 and no sequence. Repeated rows are packed each on their own.
    """
    longest = max(lengths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = [(b["doc_id"].cast(pa.int64()).fill_null(-1).to_numpy(),
                 b["doc_id"].is_valid().to_numpy(zero_copy_only=False), b["size"].to_numpy()) for b in batches]
        if not read:
            return
        ids, valid, sizes = map(np.concatenate, zip(*read))
        pieces = np.maximum(1, -(-sizes // longest))
        doc = np.repeat(np.arange(len(ids)), pieces)
        piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        length = np.minimum(longest, sizes[doc] - piece * longest)
        order = np.lexsort((piece, ids[doc], -length))
        packer, task = BestFit(lengths, cost), TaskContext.get().partitionId() << 40
        placed = np.zeros((len(doc), 2), np.int64)
        held = length[order] > 0
        for i, size in zip(order[held].tolist(), length[order[held]].tolist()):
            placed[i] = packer.add(size)
        final = np.array([packer.final_length(s) for s in range(len(packer.used))] or [0])
        empty = length == 0
        column = lambda values, mask: pa.array(values, pa.int64(), mask=mask)
        yield pa.record_batch([
            column(ids[doc], ~valid[doc]), pa.array(piece), pa.array(piece * longest), pa.array(length),
            column(task + placed[:, 0], empty), column(final[placed[:, 0]], empty), column(placed[:, 1], empty),
        ], ["doc_id", "piece", "first", "size", "sequence_id", "sequence_length", "offset"])

    size = count_words(F.col("text")) if size is None else F.greatest(F.coalesce(size, F.lit(0)),
        F.lit(0)).cast("bigint")
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), size.alias("size")).mapInArrow(
        run, "doc_id bigint, piece bigint, first bigint, size bigint, sequence_id bigint, sequence_length bigint, offset bigint")
