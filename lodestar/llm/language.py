"""Language of a text by cross-parsing entropy.

For every language, a suffix automaton holds all substrings of a sample of labelled
text. A text is cut greedily into the longest phrases that the sample contains; the
better the sample's language fits, the fewer phrases it takes (Ziv-Merhav parsing).
With the phrase count weighted by the bits that point into the sample, the language with
the lowest cost wins.

The automata are tables of fixed size, so many texts are parsed side by side with array
operations. Long texts are cut into stretches for that, and their phrases added up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lodestar.llm.hashing import small_batches

UNKNOWN = "und"
SAMPLE_TEXTS = 64  # labelled texts a language
SAMPLE_CHARS = 500  # characters of each
MOST_LETTERS = 250  # most frequent letters of all samples; others match nothing
STRETCH = 512
_LANES = 1 << 14
_OTHER, _GAP = 0, 1  # symbols of a letter in no sample and of anything between letters


@lru_cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _symbols(codes: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """One symbol per letter and one for everything between two letters."""
    out = alphabet[codes]
    again = np.zeros(len(out), bool)
    again[1:] = (out[1:] == _GAP) & (out[:-1] == _GAP)
    return out[~again]


def _alphabet(samples: dict[str, list[str]]) -> np.ndarray:
    count = Counter(c for texts in samples.values() for t in texts for c in t.lower() if c.isalpha())
    symbol = {c: i + 2 for i, (c, _) in enumerate(sorted(count.items(), key=lambda x: (-x[1], x[0]))[:MOST_LETTERS])}
    table = np.where(_letters(), _OTHER, _GAP).astype(np.uint8)
    for c, i in symbol.items():
        for form in {c, c.upper(), c.title()}:
            if len(form) == 1:
                table[ord(form)] = i
    return table


def suffix_automaton(symbols: list[int], width: int) -> np.ndarray:
    """Transitions ``[state, symbol]`` of the automaton of all substrings; -1 where there is none. State 0 is the start."""
    follow, link, length = [{}], [-1], [0]
    last = 0
    for s in symbols:
        new = len(follow)
        follow.append({}), link.append(0), length.append(length[last] + 1)
        p = last
        while p >= 0 and s not in follow[p]:
            follow[p][s] = new
            p = link[p]
        if p >= 0:
            q = follow[p][s]
            if length[q] > length[p] + 1:
                copy = len(follow)
                follow.append(dict(follow[q])), link.append(link[q]), length.append(length[p] + 1)
                link[q] = copy
                while p >= 0 and follow[p].get(s) == q:
                    follow[p][s] = copy
                    p = link[p]
                q = copy
            link[new] = q
        last = new
    table = np.full((len(follow), width), -1, np.int32)
    for state, edges in enumerate(follow):
        for s, to in edges.items():
            table[state, s] = to
    return table


class LanguageModel:
    """Suffix automata of each language's sample, in one table."""

    def __init__(self, samples: dict[str, list[str]]):
        self.alphabet = _alphabet(samples)
        width = int(self.alphabet.max()) + 1
        self.languages, tables, bits = [], [], []
        for language in sorted(samples):
            sample = _symbols(_codes(" ".join(samples[language])), self.alphabet)
            if (sample > _GAP).any():
                tables.append(suffix_automaton([s for s in sample.tolist() if s != _OTHER], width))
                bits.append(np.log2(len(sample) + 1))
                self.languages.append(language)
        self.starts = np.cumsum([0, *map(len, tables)])[:-1].astype(np.int32)
        self.table = np.concatenate([np.where(t >= 0, t + s, -1) for t,
                                     s in zip(tables, self.starts)]).astype(np.int32) if tables else np.empty((0,
                                         width), np.int32)
        self.bits = np.array(bits)

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """``[text, language]``: how many longest-match phrases each text takes."""
        cuts = [(i, t[k:k + STRETCH]) for i, t in enumerate(texts) for k in range(0, len(t), STRETCH)]
        cuts.sort(key=lambda c: -len(c[1]))
        out = np.zeros((len(texts), len(self.languages)), np.int64)
        width = self.table.shape[1]
        flat = self.table.ravel()
        for first in range(0, len(cuts), _LANES):
            some = cuts[first:first + _LANES]
            lengths = np.array([len(c) for _, c in some])
            grid = np.zeros((lengths[0], len(some)), np.int32)
            for lane, (_, c) in enumerate(some):
                grid[:len(c), lane] = c
            active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # lanes longer than each step
            state = np.repeat(self.starts[:, None], len(some), axis=1)
            count = np.zeros((len(self.languages), len(some)), np.int32)
            for step, lanes in enumerate(active):
                symbol, now = grid[step, :lanes], state[:, :lanes]
                to = flat[now * width + symbol]
                missed, fresh = to < 0, now == self.starts[:, None]
                again = flat[self.starts[:, None] * width + symbol]  # the next phrase starts with this symbol
                state[:, :lanes] = np.where(missed, np.where(again < 0, self.starts[:, None], again), to)
                count[:, :lanes] += missed | fresh
            np.add.at(out, [i for i, _ in some], count.T)
        return out

    def identify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text, and by how much it beats the next one, from 0 to 1."""
        symbols = [_symbols(_codes(t or ""), self.alphabet) for t in texts]
        names, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        known = [i for i, s in enumerate(symbols) if (s != _GAP).any()]
        if self.languages and known:
            cost = self.phrases([symbols[i] for i in known]) * self.bits
            ranked = np.sort(cost, axis=1)
            names[known] = np.array(self.languages, object)[cost.argmin(axis=1)]
            score[known] = 1 - ranked[:, 0] / ranked[:, 1] if len(self.languages) > 1 else 1.0
        return names.tolist(), score


def own_passages(samples: dict[str, list[str]], words: int = 15) -> dict[str, list[str]]:
    """The samples without passages in another language, such as quotations and common notices.

    Each half of the samples judges the passages of the other half. A language keeps everything if nothing would be left.
    """
    halves = [{k: v[i::2] for k, v in samples.items()} for i in (0, 1)]
    kept: dict[str, list[str]] = {language: [] for language in samples}
    for judge, judged in (halves, halves[::-1]):
        model = LanguageModel(judge)
        for language, texts in judged.items():
            split = [t.split() for t in texts]
            passages = [" ".join(w[i:i + words]) for w in split for i in range(0, len(w), words)]
            names, _ = model.identify(passages)
            kept[language] += [p for p, name in zip(passages, names) if name == language]
    return {language: passages or samples[language] for language, passages in kept.items()}


def learn_languages(labelled: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Learns from ``text`` and ``lang``: ``texts`` texts a language, ``chars`` characters of each.

    The sample is the text with the least hash in each of ``texts`` hash slots, from a place that the hash
    names too, so it does not depend on how rows are stored. Only the sample reaches the driver. Rows without text or label are not used.
    """
    rows = labelled.where("text is not null and lang is not null").select("lang", "text",
        F.xxhash64("text").alias("pick"))
    slot = F.pmod(F.col("pick"), F.lit(texts))
    picks = [r[0] for r in rows.groupBy("lang", slot).agg(F.min("pick")).select("min(pick)").collect()]
    start = F.lit(1) + F.pmod(F.col("pick"), F.greatest(F.length("text") - chars + 1, F.lit(1)))
    chosen = (rows.where(F.col("pick").isin(picks)) if picks else rows.limit(0)).select("lang", "pick",
        F.substring(F.col("text"), start.cast("int"), F.lit(chars)).alias("text"))
    samples: dict[str, list[str]] = {}
    for r in chosen.dropDuplicates(["lang", "pick"]).orderBy("lang", "pick").collect():
        samples.setdefault(r.lang, []).append(r.text)
    return LanguageModel(own_passages(samples))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred`` and ``lang_score`` (0 to 1), from ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0. Columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in small_batches(batches):
            names, scores = shared.value.identify(rows["text"].to_pylist())
            yield pa.record_batch([*rows.columns, pa.array(names, pa.string()), pa.array(scores)],
                                  [*rows.schema.names, "lang_pred", "lang_score"])

    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()),
                         StructField("lang_score", DoubleType())])
    return docs.mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by id, which no model learns from."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(4)) == 2
