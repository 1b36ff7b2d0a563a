"""SentencePiece encoding and decoding with merge-based (BPE) models, on whole arrays.

The words of a batch of texts are made distinct, and their symbols lie in one flat array. Each round
finds the best pair of neighbouring symbols in every word, merges it in all words at once and drops
the words that have no pair left. A word that repeats is merged once per batch.

Within a word the order of merges matters. The best pair goes first and, among equals, the leftmost. Equal pairs
of a word are merged together only if no symbol that they make can take part in a better pair.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lodestar.llm.hashing import small_batches

SPACE = "▁"
UNKNOWN_TEXT = " ⁇ "  # what an unknown token is decoded to
_NONE = np.iinfo(np.int32).max


class Pieces(NamedTuple):
    """A model as arrays. Symbols are piece ids, then characters that only occur inside pieces."""
    texts: list[str]  # by piece id; "" for control pieces
    unknown: int
    first_byte: int  # id of the piece of byte 0, or -1 where characters without a piece are unknown
    bytes: np.ndarray  # by piece id: the byte that it stands for, or -1
    characters: np.ndarray  # code points that are symbols, ascending
    symbols: np.ndarray  # and their symbols
    pairs: np.ndarray  # left symbol << 32 | right symbol, ascending
    merged: np.ndarray  # what each pair becomes
    rank: np.ndarray  # by piece id, 0 for the piece that is merged first
    settled: np.ndarray  # by rank: does every larger piece around this one rank behind it?


def load_pieces(path: str | None = None) -> Pieces:
    """Reads a SentencePiece BPE model file, by default one in the folder ``TOKENIZER_DIR``.

    Models that rewrite characters, drop white space or mark word ends instead of starts are refused.
    """
    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    probe = "   ﬁ Å\n"
    if model.normalize(probe) != SPACE + probe.replace(" ", SPACE):
        raise ValueError("only models that leave the text as it is are supported")
    ids = range(model.get_piece_size())
    if any(model.is_unused(i) for i in ids):
        raise ValueError("models with unused pieces are not supported")
    texts = [model.id_to_piece(i) for i in ids]
    normal = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    in_bytes = np.full(len(texts), -1, np.int16)
    for i in ids:
        if model.is_byte(i):
            in_bytes[i] = int(texts[i][3:-1], 16)
    first_byte = int(np.flatnonzero(in_bytes == 0)[0]) if (in_bytes >= 0).any() else -1

    symbol = {texts[i]: i for i in normal}
    for character in sorted({c for i in normal for c in texts[i]} - symbol.keys()):
        symbol[character] = len(texts) + len(symbol)
    rank = np.full(len(texts), _NONE, np.int32)
    # Equal scores rank alike: only their places in a word decide between them.
    rank[normal] = np.unique([-model.get_score(i) for i in normal], return_inverse=True)[1]
    settled = np.ones(int(rank[normal].max(initial=0)) + 1, bool)
    pairs = []
    for i in normal:
        piece = texts[i]
        for cut in range(1, len(piece)):
            left, right = symbol.get(piece[:cut]), symbol.get(piece[cut:])
            if left is not None and right is not None:
                pairs.append((left << 32 | right, i))
                for part in (left, right):
                    if part < len(texts) and rank[part] >= rank[i]:
                        settled[rank[part]] = False
    pairs = np.array(sorted(pairs), np.int64).reshape(-1, 2)
    single = sorted((ord(text), s) for text, s in symbol.items() if len(text) == 1)
    characters, symbols = np.array(single, np.int64).reshape(-1, 2).T
    control = lambda i: model.is_control(i) or model.is_byte(i)
    return Pieces(["" if control(i) else UNKNOWN_TEXT if model.is_unknown(i) else texts[i].replace(SPACE, " ") for i in ids],
                  model.unk_id(), first_byte, in_bytes, characters, symbols, pairs[:, 0].copy(), pairs[:, 1].copy(),
                  rank, settled)


def _found(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands among sorted ones, and whether it is there."""
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


def merge_words(symbols: np.ndarray, word: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Merges flat symbols, each with the number of its word (ascending), until no pair is left."""
    if not len(pieces.pairs):
        return symbols, word
    done = []

    def look_up(at: np.ndarray) -> None:
        """Finds what the symbols at some places become with their right neighbours."""
        at = at[(at >= 0) & (at < len(symbols))]
        right = np.minimum(at + 1, len(symbols) - 1)
        where, known = _found(pieces.pairs, symbols[at] << 32 | symbols[right])
        known &= (right > at) & (word[at] == word[right])
        merged[at] = np.where(known, pieces.merged[where], -1)
        rank[at] = np.where(known, pieces.rank[pieces.merged[where]], _NONE)

    rank, merged = np.empty(len(symbols), np.int32), np.empty(len(symbols), np.int64)
    look_up(np.arange(len(symbols)))
    while len(symbols):
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        lengths = np.diff(np.append(starts, len(word)))
        best = np.minimum.reduceat(rank, starts)
        if (best == _NONE).sum() * 4 >= len(best):  # words without a pair leave the arrays
            over = np.repeat(best == _NONE, lengths)
            done.append((symbols[over], word[over]))
            symbols, word, rank, merged = symbols[~over], word[~over], rank[~over], merged[~over]
            continue
        at = np.flatnonzero((rank == np.repeat(best, lengths)) & (rank != _NONE))
        first = np.diff(word[at], prepend=-1) != 0
        # Of touching pairs every second one is free, from the left: "aaaa" holds "aa" twice.
        turn = np.diff(at, prepend=-2) != 1
        since = np.arange(len(at)) - np.maximum.accumulate(np.where(turn, np.arange(len(at)), 0))
        at = at[first | (pieces.settled[rank[at]] & (since % 2 == 0))]
        symbols[at] = merged[at]
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        at -= np.arange(len(at))  # places after the right halves are gone
        symbols, word, rank, merged = symbols[left], word[left], rank[left], merged[left]
        look_up(at)
        look_up(at - 1)
    symbols, word = (np.concatenate(parts) for parts in zip(*done)) if done else (symbols, word)
    order = np.argsort(word, kind="stable")
    return symbols[order], word[order]


def _flat(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` of runs, one run after another."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def _word_ids(words: pa.Array, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of distinct words, flat, and how many each word has."""
    text = "".join(words.to_pylist())
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    word = np.repeat(np.arange(len(words)), pc.utf8_length(words).to_numpy())
    codes[codes == 0x20] = ord(SPACE)
    at, known = _found(pieces.characters, codes)
    unknown = 1 << 31  # characters without a symbol, told apart by their code points
    symbols, word = merge_words(np.where(known, pieces.symbols[at], unknown + codes), word, pieces)

    odd = np.flatnonzero(symbols >= len(pieces.texts))
    if pieces.first_byte < 0:
        symbols[odd] = pieces.unknown
        repeated = (symbols[1:] == pieces.unknown) & (symbols[:-1] == pieces.unknown) & (word[1:] == word[:-1])
        symbols, word = symbols[np.append(True, ~repeated)], word[np.append(True, ~repeated)]
    elif len(odd):
        inside = pieces.symbols >= len(pieces.texts)
        inner = dict(zip(pieces.symbols[inside].tolist(), pieces.characters[inside].tolist()))
        spelled = [chr(inner[s] if s in inner else s - unknown).encode() for s in symbols[odd].tolist()]
        lengths = np.ones(len(symbols), np.int64)
        lengths[odd] = [len(b) for b in spelled]
        in_bytes = np.repeat(symbols >= len(pieces.texts), lengths)
        symbols, word = np.repeat(symbols, lengths), np.repeat(word, lengths)
        symbols[in_bytes] = np.frombuffer(b"".join(spelled), np.uint8) + np.int64(pieces.first_byte)
    return symbols.astype(np.int32), np.bincount(word, minlength=len(words))


class _Encoded(NamedTuple):
    """Texts as places in a list of distinct words."""
    ids: np.ndarray  # tokens of the distinct words, flat
    counts: np.ndarray  # and how many each has
    words: np.ndarray  # which distinct word stands at each place of the texts
    bounds: np.ndarray  # place of the first word of each text, then the number of places
    empty: np.ndarray  # texts whose only word is the space that encoding puts before a text


def _encode(texts: pa.Array, pieces: Pieces) -> _Encoded:
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    empty = pc.equal(texts, "").to_numpy(zero_copy_only=False)
    before, after = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    texts = pc.replace_substring(pc.binary_join_element_wise(before, texts, after), SPACE, " ")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[:offsets[-1]]
    # A word is a run of spaces and what follows it: no piece has a space after another character.
    space = data == 0x20
    start = space.copy()
    start[1:] &= ~space[:-1]
    start[offsets[:-1]] = True
    first = np.flatnonzero(start)
    words = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(np.append(first, len(data))), texts.buffers()[2])
    words = words.dictionary_encode()
    return _Encoded(*_word_ids(words.dictionary, pieces), words.indices.to_numpy(), np.searchsorted(first, offsets), empty)


def encode_texts(texts: pa.Array, pieces: Pieces) -> pa.Array:
    """Token ids of each text; a null counts as empty, and an empty text has none."""
    ids, counts, words, bounds, empty = _encode(texts, pieces)
    lengths = np.where(np.repeat(empty, np.diff(bounds)), 0, counts[words])
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths))[bounds], pa.int32()),
                                    pa.array(ids[_flat(lengths, (np.cumsum(counts) - counts)[words])], pa.int32()))


def count_texts(texts: pa.Array, pieces: Pieces) -> np.ndarray:
    """How many token ids each text has."""
    _, counts, words, bounds, empty = _encode(texts, pieces)
    return np.where(empty, 0, np.diff(np.append(0, np.cumsum(counts[words]))[bounds]))


def _decode(ids: np.ndarray, pieces: Pieces) -> str:
    """The text of one list of ids, without the space that encoding puts before a text.

    Bytes that are no valid UTF-8 become one replacement character each.
    """
    out, at = [], 0
    in_bytes = pieces.bytes[ids]
    edges = np.flatnonzero(np.diff(in_bytes >= 0)) + 1
    for end in [*edges.tolist(), len(ids)]:
        if in_bytes[at] < 0:
            out += map(pieces.texts.__getitem__, ids[at:end].tolist())
        else:
            out.append(_valid_text(in_bytes[at:end].astype(np.uint8).tobytes()))
        at = end
    text = "".join(out)
    first = next((i for i in ids.tolist() if pieces.texts[i] or pieces.bytes[i] >= 0), pieces.unknown)
    return text[1:] if first != pieces.unknown and pieces.texts[first].startswith(" ") else text


def _valid_text(data: bytes) -> str:
    out = []
    while data:
        try:
            return "".join(out) + data.decode()
        except UnicodeDecodeError as wrong:
            out += [data[:wrong.start].decode(), "�"]
            data = data[wrong.start + 1:]
    return "".join(out)


def decode_ids(ids: pa.Array, pieces: Pieces) -> pa.Array:
    """The text of each list of ids; a null or empty list gives an empty text."""
    flat = ids.flatten().to_numpy()
    ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy()).tolist()
    return pa.array([_decode(flat[start:end], pieces) if start < end else "" for start, end in zip([0, *ends], ends)],
                    pa.string())


def _each_text(docs: DataFrame, name: str, kind: str, made: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``doc_id`` and a column that is made from the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in small_batches(batches):
            yield pa.record_batch([rows["doc_id"], made(rows["text"])], ["doc_id", name])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {name} {kind}")


def encode_documents(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id`` and ``ids`` (token ids, without marks for begin and end) of every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or empty text has no ids.
    Repeated rows are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    return _each_text(docs, "ids", "array<int>", lambda texts: encode_texts(texts, shared.value))


def measure_documents(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """As :func:`encode_documents`, but only ``n_tokens``, the number of ids."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    return _each_text(docs, "n_tokens", "bigint", lambda texts: pa.array(count_texts(texts, shared.value), pa.int64()))


def decode_documents(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with its ``text``. Null or empty ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield pa.record_batch([rows["doc_id"], rows["ids"], decode_ids(rows["ids"], shared.value)],
                                  ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", F.col("ids").cast("array<int>").alias("ids")).mapInArrow(
        run, f"doc_id {kind}, ids array<int>, text string")
