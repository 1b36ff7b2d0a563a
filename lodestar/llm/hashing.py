"""Word and window hashes of UTF-8 text, computed on whole arrays.

Words are the runs of bytes other than ASCII white space. A word's hash is a
polynomial in its bytes; a window's hash is a polynomial in its word hashes, so
it rolls along the text (Rabin-Karp). All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 4 << 20
_LONGEST_PERIOD = 1 << 16  # powers repeat after so many bytes of one word


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_POWERS = np.concatenate([np.ones(1, np.uint64), np.full(_LONGEST_PERIOD - 1, _BASE, np.uint64)]).cumprod()


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text, one row at least.

    Spark cuts batches by rows, and texts may be long. What a task makes of a small batch is small too, and when
    the rows are through, unused memory goes back to the machine rather than staying with the worker.
    """
    for rows in batches:
        sizes = pc.fill_null(pc.binary_length(rows[column]), 0).to_numpy()
        bounds = np.flatnonzero(np.diff(np.cumsum(sizes) // most, prepend=-1, append=-1))
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield rows.slice(start, end - start)
        del rows
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text, without copying; a null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for start, end in zip(offsets[:-1], offsets[1:]):
        yield data[start:end]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of every word."""
    solid = np.zeros(len(data) + 2, np.int8)
    solid[1:-1] = ~_SPACE[data]
    edge = np.diff(solid)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each ``data[start:end]``; the spans are disjoint and in order."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    within = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
    letters = data[within + np.repeat(starts, lengths)]
    return mix(np.add.reduceat(_BYTE_VALUES[letters] * _POWERS[within & (_LONGEST_PERIOD - 1)], first))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, by its first word.

    Hashes of 1, 2, 4, ... words are joined, so the work grows with log(size).
    """
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total, done, block, width = np.zeros(count, np.uint64), 0, words, 1
    while True:
        if size & width:
            total += np.uint64(pow(_BASE, done, 1 << 64)) * block[done:done + count]
            done += width
        if done == size:
            return mix(total)
        block = block[:-width] + np.uint64(pow(_BASE, width, 1 << 64)) * block[width:]
        width *= 2
