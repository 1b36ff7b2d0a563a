"""How many tokens a unigram tokenizer makes of each text, without making them.

A unigram tokenizer splits a word into the pieces with the highest total score. An
Aho-Corasick automaton over the vocabulary yields all pieces that end at each character,
and dynamic programming carries only the best score and its piece count. Ties go the way
the ``tokenizers`` library decides them: of equal scores the longest last piece wins.
A character without a piece of its own is one token for each of its UTF-8 bytes, if the
vocabulary has byte pieces.

Words repeat, so each task remembers the counts of the words it has seen.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
UNKNOWN_PENALTY = 10.0  # below the least score, as in the tokenizers library
MOST_WORDS = 1_000_000  # remembered by a task; then it starts anew
LONGEST_WORD = 64  # remembered; in scripts without spaces, a word may be a whole text
BYTES = frozenset(f"<0x{b:02X}>" for b in range(256))


def load_vocabulary(path: str | None = None) -> list[tuple[str, float]]:
    """Pieces and scores from a SentencePiece model file, by default one in the folder ``TOKENIZER_DIR``.

    Merge-based models rank pieces but give no probabilities; by Zipf's law, rank r gets the score -log(r).
    Control and unknown pieces are left out. Byte pieces have the score 0; it is never used.
    """
    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    in_bytes = [(model.id_to_piece(i), 0.0) for i in range(model.get_piece_size()) if model.is_byte(i)]
    return in_bytes + [(p, -math.log(rank)) for rank, p in enumerate(pieces, 2)]


class _Seen(dict):
    """Counts of words; one that is missing is counted and remembered."""

    def __init__(self, count: Callable[[str], int]):
        self.count = count

    def __missing__(self, word: str) -> int:
        found = self.count(SPACE + word)
        if len(word) <= LONGEST_WORD:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[word] = found
        return found


class PieceCounter:
    """Counts the pieces of words under a unigram vocabulary of ``(piece, score)``."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.has_bytes = BYTES <= {piece for piece, _ in vocabulary}
        if self.has_bytes:
            vocabulary = [(piece, score) for piece, score in vocabulary if piece not in BYTES]
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min((s for _, s in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.seen = _Seen(self.word)

    def word(self, word: str) -> int:
        """Pieces of one word. Without byte pieces, neighbouring unknown characters are one piece."""
        ends: list[list] = [[] for _ in word]
        singles = set()
        for end, match in self.pieces.iter(word):
            ends[end].append(match)
            if match[0] == 1:
                singles.add(end)
        score, count, unknown = [0.0], [0], [False]
        for end, matches in enumerate(ends):
            best = None
            for length, gain in sorted(matches, reverse=True) if len(matches) > 1 else matches:
                start = end + 1 - length
                if best is None or score[start] + gain > best:
                    best, pieces, odd = score[start] + gain, count[start] + 1, False
            if end not in singles and (best is None or score[end] + self.unknown > best):
                more = len(word[end].encode()) if self.has_bytes else not unknown[end]
                best, pieces, odd = score[end] + self.unknown, count[end] + more, True
            score.append(best), count.append(pieces), unknown.append(odd)
        return count[-1]

    def text(self, text: str) -> int:
        """Pieces of a text: a word is what follows a space, and the text starts as if after one."""
        if not text:
            return 0
        return sum(map(self.seen.__getitem__, text.replace(SPACE, " ").removeprefix(" ").split(" ")))


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``n_chars`` of every row of ``docs`` (``doc_id``, ``text``).

    A null or empty text has 0 tokens. Other columns are ignored; repeated rows are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value)
        for rows in batches:
            counts = [counter.text(t.as_py() or "") for t in rows["text"]]
            yield pa.record_batch([rows["doc_id"], pa.array(counts, pa.int64()), rows["n_chars"]],
                                  ["doc_id", "n_tokens", "n_chars"])

    return (docs.select("doc_id", F.col("text").cast("string").alias("text"),
                        F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("n_chars"))
            .mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, n_chars bigint"))
